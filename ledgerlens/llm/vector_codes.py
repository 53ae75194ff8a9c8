"""Vectors compressed to a few bytes: each part is replaced by its nearest codebook entry.

The codebooks come from k-means, with balls to spare distances.  An entry and
the parts assigned to it form a ball.  A part at distance ``d`` from its entry
can only be nearer to entries within ``2 d`` of that one, so

* entries beyond twice the ball's radius are no neighbours and are never tried;
* parts in the ball's core, at less than half the distance to its nearest
  neighbour, stay where they are;
* the rest lies in rings: the further out, the more neighbours are tried.

All arithmetic is on whole numbers, so this finds exactly what trying every
entry would, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import discard, extended, stored
from ledgerlens.llm.vectors import STEPS, add_up, matrix, vectors_in_steps

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
BATCH_ROWS = 1 << 16


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Between each point and each entry."""
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


class Balls:
    """A codebook with the distances between its entries."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = squared_distances(entries, entries)
        np.fill_diagonal(gaps, -1)
        # The entry itself comes first and is left out.
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.neighbours, 1)

    def nearest(self, points: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry, the lowest among equals, and its squared distance.

        ``start`` has any entry for each point; the nearer it is, the less is tried.
        """
        if start is None:
            return self._try_all(points)
        index = start.astype(np.int64)
        own = ((points - self.entries[index]) ** 2).sum(1)
        best = own.copy()
        # Balls one after another, each from its outermost point inwards.
        order = np.lexsort((-own, index))
        edges = np.searchsorted(index[order], np.arange(len(self.entries) + 1))
        for ball in np.flatnonzero(np.diff(edges)):
            members = order[edges[ball]:edges[ball + 1]]
            # How many neighbours are within reach; none for the ball's core.
            reach = np.searchsorted(self.gaps[ball], 4 * own[members], side="right")
            at, core = 0, np.searchsorted(-reach, 0)
            while at < core:
                end = min(core, np.searchsorted(-reach, -(reach[at] // 2), side="right")) if reach[at] > 8 else core
                ring = members[at:end]
                tried = np.sort(self.neighbours[ball, :reach[at]])
                found = squared_distances(points[ring], self.entries[tried])
                first = found.argmin(1)
                found, first = found[np.arange(len(ring)), first], tried[first]
                better = (found < own[ring]) | ((found == own[ring]) & (first < ball))
                index[ring[better]], best[ring[better]] = first[better], found[better]
                at = end
        return index, best

    def _try_all(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [(d.argmin(1), d.min(1)) for i in range(0, len(points), 8192)
                 for d in [squared_distances(points[i:i + 8192], self.entries)]]
        return tuple(np.concatenate(x) for x in zip(*found))


def _first_entries(rows: DataFrame, ident: str, entries: int) -> np.ndarray:
    first = rows.orderBy(F.col(ident).asc_nulls_last(), STEPS).select(STEPS).limit(entries).toArrow()
    return matrix(first.column(STEPS).combine_chunks())


def _assign(rows: DataFrame, codebooks: np.ndarray, kind) -> DataFrame:
    """``rows`` with ``code`` (an index of one byte a part) and ``error``, starting from the code they have."""
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)  # a fixed number of entries
    kept = [c for c in rows.columns if c not in ("code", "error")]
    seen = "code" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(book.astype(kind)) for book in shared.value]
        for batch in _larger(batches):
            points = np.split(matrix(batch.column(STEPS), kind), len(balls), axis=1)
            start = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, len(balls)).T \
                if seen else [None] * len(balls)
            index, errors = zip(*(b.nearest(p, s) for b, p, s in zip(balls, points, start)))
            code = np.stack(index, 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([c.tobytes() for c in code], pa.binary()),
                 pa.array(sum(errors).astype(np.int64))], [*kept, "code", "error"])

    return rows.mapInArrow(run, extended(rows.select(*kept).schema, "code binary, error long"))


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined up to ``BATCH_ROWS`` rows: balls pay when they have many members."""
    held, size = [], 0
    for batch in batches:
        held, size = [*held, batch], size + len(batch)
        if size >= BATCH_ROWS:
            yield pa.concat_batches(held)
            held, size = [], 0
    if size:
        yield pa.concat_batches(held)


def _moved(codebooks: np.ndarray, coded: DataFrame) -> np.ndarray:
    """Codebooks with every used entry at the mean of its parts, each component rounded down."""
    parts, entries, width = codebooks.shape

    def partial(batch: pa.RecordBatch):
        steps = matrix(batch.column(STEPS)).reshape(-1, parts, width)
        code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
        keys = (code + np.arange(parts) * entries).ravel()
        order = np.argsort(keys, kind="stable")
        used, first, counts = np.unique(keys[order], return_index=True, return_counts=True)
        return used, counts, np.add.reduceat(steps.reshape(-1, width)[order], first, axis=0)

    moved = codebooks.copy()
    for key, (n, sums) in add_up(coded.select(STEPS, "code"), partial, width).items():
        moved[divmod(key, entries)] = sums // n
    return moved


def compress_vectors(rows: DataFrame, vector: str = "embedding", ident: str = "vec_id", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error``, and the codebooks (parts x entries x components of a part).

    Components become ``floor(scale * x)`` and each vector is cut into ``parts``
    equal parts.  A codebook starts as that part of the vectors with the
    smallest ids (null ids last) and is refined for ``rounds`` rounds.  ``code``
    has a byte for each part, ``error`` is the squared distance to what the code
    stands for, in steps.

    Rows without a whole, finite vector are left out; repeated rows and ids
    count like any others.  With fewer vectors than ``entries`` the codebooks
    have an entry for each; an empty table has none.  ``vector`` is dropped,
    columns called ``code``, ``error`` or ``steps`` are replaced, and all others
    pass through.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code byte tells at most 256 entries apart")
    rows, length, largest = vectors_in_steps(rows.drop("code", "error"), vector, scale)
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    if length * (4 * largest) ** 2 >= 1 << 63:
        raise ValueError("components are too large for exact distances")
    kind = np.float64 if length * (4 * largest) ** 2 < 1 << 53 else np.int64
    if not length:
        empty = rows.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")})
        return empty.drop(STEPS), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.stack(np.split(_first_entries(rows, ident, entries), parts, axis=1))
    for _ in range(rounds):
        coded = stored(_assign(rows, codebooks, kind), "codes")
        codebooks = _moved(codebooks, coded)
        discard(rows)
        rows = coded
    coded = stored(_assign(rows, codebooks, kind).drop(STEPS), "codes")
    discard(rows)
    return coded, codebooks
