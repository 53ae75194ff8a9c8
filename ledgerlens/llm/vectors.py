"""Embedding vectors as whole numbers, and sums over all of them.

Whole numbers make sums, distances and ties exact, so results don't depend on
how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import extended, stored

STEPS = "steps"


def vectors_in_steps(rows: DataFrame, vector: str, scale: int) -> tuple[DataFrame, int, int]:
    """``rows`` with ``steps``, each component as ``floor(scale * x)``, in place of ``vector``.

    Rows whose vector is null or holds a null, NaN or infinite component are
    left out.  Also returns the length of the vectors and the largest absolute
    step.  Vectors of different lengths, or steps of 2^31 or more, are an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    kept = [c for c in rows.columns if c not in (vector, STEPS)]
    rows = rows.where(F.col(vector).isNotNull() & finite).select(*kept, F.col(vector).cast("array<double>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            steps = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
            if len(steps) and np.abs(steps).max() >= 1 << 31:
                raise ValueError(f"a component is too large: floor({scale} * x) must stay below 2^31")
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.ListArray.from_arrays(ends, steps.astype(np.int64))], [*kept, STEPS])

    whole = stored(rows.mapInArrow(run, extended(rows.drop(vector).schema, f"{STEPS} array<long>")), "vectors")
    found = whole.agg(F.min(F.size(STEPS)).alias("shortest"), F.max(F.size(STEPS)).alias("longest"),
                      F.max(F.greatest(F.abs(F.array_min(STEPS)), F.abs(F.array_max(STEPS)))).alias("largest")).first()
    if found.shortest != found.longest:
        raise ValueError(f"vectors have between {found.shortest} and {found.longest} components")
    return whole, found.longest or 0, found.largest or 0


def matrix(column: pa.ListArray, kind=np.int64) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def add_up(rows: DataFrame, partial, width: int, kind: str = "long") -> dict[int, tuple[int, np.ndarray]]:
    """Sums over all ``rows``: what ``partial(batch)`` gives, added up per key.

    ``partial`` returns ``keys, counts, sums`` with ``width`` sums a key.  Each
    task adds up its own rows first, so little is shuffled; the keys must be
    few, as their sums come to the driver.
    """
    schema = f"key int, n long, sums array<{kind}>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list] = {}
        for batch in batches:
            for key, n, sums in zip(*partial(batch)):
                had = total.get(int(key))
                total[int(key)] = [int(n), sums] if had is None else [had[0] + int(n), had[1] + sums]
        if total:
            yield pa.RecordBatch.from_pylist([{"key": k, "n": n, "sums": s.tolist()} for k, (n, s) in total.items()],
                                             schema=pa.schema([("key", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(
                                                 pa.int64() if kind == "long" else pa.float64()))]))

    added = rows.mapInArrow(run, schema).groupBy("key").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    return {r.key: (r.n, np.array(r.sums, np.int64 if kind == "long" else np.float64)) for r in added.collect()}
