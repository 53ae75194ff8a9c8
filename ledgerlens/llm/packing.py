"""Packing token sequences into fixed windows by minimum bin slack.

A long document first fills whole windows of its own; only its tail, shorter
than a window, has to share.  Tails are packed in pools of bounded size.  For
each window a bitset subset-sum program finds the multiset of tail lengths that
comes closest to the capacity; walking back through its layers gives how many
tails of each length go in.  What is left over at the end of a pool waits for
the next one, so only a task's last window is usually short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
POOL = 4096


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Which multiset of lengths fills ``capacity`` with the least slack.

    ``counts`` has the number of pieces of each length.  The longest piece is
    always taken, so pools shrink from the top.  Bit ``s`` of a layer says that
    the sum ``s`` can be reached; each length adds layers for 1, 2, 4, ...
    copies, and the walk back turns them into counts.
    """
    longest = max(counts)
    room, full = capacity - longest, (1 << (capacity - longest + 1)) - 1
    layers, reach = [], 1
    for length in sorted(counts, reverse=True):
        left, step = min(counts[length] - (length == longest), room // length), 1
        while left > 0:
            take = min(step, left)
            layers.append((length, take, reach))
            reach |= (reach << (length * take)) & full
            left, step = left - take, step * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(layers):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    chosen[longest] += 1
    return dict(chosen)


def fill_windows(pool: dict[int, list], capacity: int, last: bool) -> Iterator[list]:
    """Take windows off ``pool`` (pieces by length); keep a short one unless ``last``."""
    while pool:
        counts = {n: len(p) for n, p in pool.items()}
        fill = closest_fill(counts, capacity)
        if not last and sum(n * k for n, k in fill.items()) < capacity and sum(counts.values()) < POOL // 4:
            return
        # The same fill serves again while the pool has the pieces for it.
        for _ in range(max(1, min(counts[n] // k for n, k in fill.items()))):
            yield [pool[n].pop() for n, k in fill.items() for _ in range(k)]
        for n in fill:
            if not pool[n]:
                del pool[n]


def pack_tokens(docs: DataFrame, encoder: Callable[[], Callable[[list], Iterator[np.ndarray]]],
                text: str = "text", ident: str = "doc_id", end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """Tokenize whole texts and pack them into windows of ``window`` tokens.

    ``encoder()`` returns, in a task, a function from texts to id arrays;
    ``end_id`` closes every document, also an empty or null one.  Returns a row
    per piece: ``doc_id, start, length, ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset``.  Pieces of a sequence lie one after
    the other from offset 0.  Repeated rows are packed like any other.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema(list(zip(names, [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(), TaskContext.get().partitionId() << 40
        pool, waiting = defaultdict(list), 0
        out: list[tuple] = []

        def place(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def taken() -> pa.RecordBatch:
            rows = [pa.array(c, f.type) for c, f in zip(zip(*out), schema)]
            out.clear()
            return pa.RecordBatch.from_arrays(rows, schema=schema)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    place([(doc, start, ids[start:start + window], len(ids))])
                if whole < len(ids):
                    pool[len(ids) - whole].append((doc, whole, ids[whole:].copy(), len(ids)))
                    waiting += 1
                if waiting >= POOL:
                    for pieces in fill_windows(pool, window, last=False):
                        place(pieces)
                        waiting -= len(pieces)
                if len(out) >= POOL:
                    yield taken()
        for pieces in fill_windows(pool, window, last=True):
            place(pieces)
        if out:
            yield taken()

    return (docs.select(F.col(ident).cast("long").alias("i"), F.coalesce(F.col(text), F.lit("")).alias("t"))
            .mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))
