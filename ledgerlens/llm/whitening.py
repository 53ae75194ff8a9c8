"""Embedding vectors projected on their leading components and scaled to unit variance.

The components are eigenvectors of the vectors' covariance, found by slicing its
spectrum.  The signs of the pivots in an LDLᵀ factorisation of ``V - s I`` tell
how many eigenvalues lie above ``s``; halving an interval by such counts isolates
the eigenvalue of a wanted number.  Rayleigh quotient iteration then converges
to it within a few steps, and two more counts, just above and just below, prove
that the eigenvalue found has that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import extended, stored
from ledgerlens.llm.vectors import STEPS, add_up, matrix, vectors_in_steps

COMPONENTS, SCALE = 4, 256
ADDED = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
         "identity_error": "double"}
# From this ratio of the largest diagonal to the largest other entry on, a single pivot is stable.
SINGLE_PIVOT = (1 + 17 ** 0.5) / 8
EPS = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    Pivots of one or two rows are chosen from the whole remainder, so growth is
    bounded.  A pivot of two rows always has one eigenvalue of each sign.
    """
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        one = int(diagonal.argmax())
        others = np.abs(a - np.diag(np.diag(a)))
        i, j = divmod(int(others.argmax()), len(a))
        if others[i, j] == 0:
            return above + int((np.diag(a) > 0).sum())
        pivot = [one] if diagonal[one] >= SINGLE_PIVOT * others[i, j] else [i, j]
        above += a[one, one] > 0 if len(pivot) == 1 else 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return int(above)


def _rayleigh(v: np.ndarray, shift: float, found: np.ndarray, close: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to the rows of ``found``."""
    def unit(x):
        for _ in range(2):
            x = x - found.T @ (found @ x)
            x = x / np.linalg.norm(x)
        return x

    x = unit(np.random.default_rng(len(found)).normal(size=len(v)))
    for step in range(30):
        try:
            x = unit(np.linalg.solve(v - shift * np.eye(len(v)), x))
        except np.linalg.LinAlgError:
            shift += close
            continue
        value = float(x @ v @ x)
        if np.linalg.norm(v @ x - value * x) <= close:
            break
        # The first steps stay at the middle of the interval, so as not to leave for another eigenvalue.
        shift = value if step else shift
    return value, x


def leading_eigenpairs(v: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get orthogonal vectors.  Those that are zero up to
    rounding have no direction and are left out.
    """
    top = float(np.abs(v).sum(1).max()) if v.size else 0.0
    close = 8 * len(v) * EPS * top
    values, vectors = np.zeros(0), np.zeros((0, len(v)))
    for number in range(1, min(wanted, len(v)) + 1):
        low, high = 100 * close, top + close
        if top == 0 or count_above(v, low) < number:
            break
        above_low, above_high = len(v), 0
        while True:
            middle = (low + high) / 2
            above = count_above(v, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            if above_low - above_high > 1 and high - low > close:
                continue
            value, x = _rayleigh(v, (low + high) / 2, vectors, close)
            if (low - close <= value <= high + close and count_above(v, value + 2 * close) < number
                    <= count_above(v, value - 2 * close)):
                break
            if high - low <= close / 8:
                raise ArithmeticError(f"eigenvalue {number} could not be isolated")
        values, vectors = np.append(values, value), np.vstack([vectors, x])
    return values, vectors


def _scatter(fit: DataFrame, project, width: int, n: int) -> np.ndarray:
    """Covariance of ``project(steps)`` over ``fit``; what it returns must be centred."""
    def partial(batch: pa.RecordBatch):
        y = project(matrix(batch.column(STEPS)))
        return range(width), [len(y)] * width, y.T @ y

    sums = add_up(fit, partial, width, "double")
    return np.stack([sums[i][1] for i in range(width)]) / n


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """A row for each row of ``rows`` and leading component of its vectors.

    Components become ``floor(scale * c)``.  Mean and covariance are those of
    the distinct vectors, each counted once.  Added columns:

    * ``component``: 1 for the direction of the largest variance, and so on
    * ``n``: how many distinct vectors there are
    * ``deviation``: sum of ``(n * x - sum of all x)^2`` over the dimensions, exact;
      null from 2^63 on
    * ``whitened``: the centred vector along the component, over its standard deviation
    * ``explained``: the component's share of the total variance
    * ``identity_error``: how far the covariance of ``whitened``, measured over all
      distinct vectors, is from the identity, in its worst entry

    Rows without a whole, finite vector are left out.  Components without any
    variance don't exist, so a single distinct vector or an empty table gives no
    rows.  ``vector`` is dropped, columns of the names above are replaced, and
    all others pass through.
    """
    rows, width, _ = vectors_in_steps(rows.drop(*(c for c in ADDED if c != vector)), vector, scale)
    fit = stored(rows.select(STEPS).distinct(), "distinct-vectors")
    sums = add_up(fit, lambda b: ([0], [len(b)], [matrix(b.column(STEPS)).sum(0)]), width) if width else {}
    n, total = sums.get(0, (0, np.zeros(width, np.int64)))
    covariance = _scatter(fit, lambda x: x - total / n, width, n) if n else np.zeros((0, 0))
    values, vectors = leading_eigenpairs(covariance, components)
    found = len(values)
    axes = (vectors / np.sqrt(values)[:, None]).T if found else np.zeros((width, 0))
    error = float(np.abs(_scatter(fit, lambda x: (x - total / n) @ axes, found, n) - np.eye(found)).max()) if found else 0.0
    kept = [c for c in rows.columns if c != STEPS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explained = values / np.trace(covariance)
        for batch in batches if found else ():
            x = matrix(batch.column(STEPS))
            # Whole numbers wrap around at 2^64, which leaves sums below 2^63 exact.
            off = x * np.int64(n) - total
            rough = ((x * float(n) - total) ** 2).sum(1)
            deviation = pa.array((off * off).sum(1), mask=rough >= 2.0 ** 63)
            whitened = (x - total / n) @ axes
            each = np.repeat(np.arange(len(batch)), found)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(each)) for c in kept),
                 pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(each), n, np.int64)), deviation.take(pa.array(each)), pa.array(whitened.ravel()),
                 pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(each), error))], [*kept, *ADDED])

    return rows.mapInArrow(run, extended(rows.select(*kept).schema,
                                         ", ".join(f"{c} {t}" for c, t in ADDED.items())))
