"""Near-duplicate documents through HyperMinHash registers.

Each distinct set of word shingles gets ``REGISTERS`` buckets.  A bucket keeps,
of its least hash, the number of leading zeros and a few mantissa bits: two
bytes in place of eight.  Buckets that no shingle fell into borrow from one
that has a value.  Groups of registers form bands, and sets that agree on a
band are candidates.  The share of equal registers, corrected for chance
collisions, discards hopeless pairs of large sets; every other pair is
confirmed on the full shingle sets.

A band shared by many sets never yields all its pairs.  Its members are compared
with one pivot, the one that shares most bands with others and so lies in the
middle of its group.  What the pivot links is one component.  For the rest, only
the shingles in which a set differs from the pivot matter: if X isn't linked to
the pivot, X and Y can only be similar enough when their differences overlap,
and by how much follows from the sizes.  So the first few shingles of every
difference, new ones before missing ones, lead to all pairs that could still add
a link, and to hardly any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored, utf8_texts
from ledgerlens.llm.components import connected

REGISTERS, BANDS = 384, 56
# Chance that a pair right at the asked similarity agrees on one band.
BAND_CHANCE = 0.2
MANTISSA_BITS = 10
# Expected share of unequal minima that fall on the same register.
COLLISIONS = 0.17 / 2 ** MANTISSA_BITS
KNOWN_WORDS = 500_000
DIFFERENCE = "mark long, place int, short int, changed int, n int, key binary, root binary"
ROUNDING = 1e-6
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_hashes = _WordHashes()


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles, with A-Z in lower case.

    Words are what white space in ASCII separates.  A shorter text is one
    shingle; one without words has none.
    """
    words = text.lower().split()
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    take = min(size, len(h))
    if not take:
        return h
    out = _mix(h[:len(h) - take + 1] + np.uint64(take))
    for k in range(1, take):
        out = _mix(out + h[k:len(h) - take + 1 + k])
    return np.unique(out)


def _donors() -> np.ndarray:
    """For each bucket, the buckets it asks for a value, itself first."""
    order = np.random.default_rng(7)
    return np.array([[b, *order.permutation(REGISTERS)] for b in range(REGISTERS)])


DONORS = _donors()


def band_rows(similarity: int) -> np.ndarray:
    """Registers of every band; the less similar the pairs to find, the shorter the bands."""
    length = max(1, round(np.log(BAND_CHANCE) / np.log(min(similarity, 99) / 100)))
    rng = np.random.default_rng(11)
    return np.array([rng.permutation(REGISTERS)[:min(length, 40)] for _ in range(BANDS)])


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty sorted set of hashes."""
    high = (hashes >> np.uint64(32)) * np.uint64(REGISTERS)
    bucket = (high >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    # Where the least hash lies within its bucket, as a fraction.
    within = ((high[first] & np.uint64(0xFFFFFFFF)).astype(float) / 2 ** 32
              + (hashes[first] & np.uint64(0xFFFFFFFF)).astype(float) * REGISTERS / 2 ** 64 + 2.0 ** -60)
    mantissa, exponent = np.frexp(within)
    values = np.zeros(REGISTERS, np.uint16)
    values[bucket[first]] = ((-exponent).clip(0, 62) + 1 << MANTISSA_BITS) + (
        (mantissa * 2 - 1) * 2 ** MANTISSA_BITS).astype(np.int64)
    if len(first) < REGISTERS:
        asked = values[DONORS] > 0
        values = values[DONORS[np.arange(REGISTERS), asked.argmax(1)]]
    return values


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity from the share of equal registers, less chance collisions."""
    return max(0.0, ((a == b).mean() - COLLISIONS) / (1 - COLLISIONS))


def _differences(batches: Iterator[pa.RecordBatch], size: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """Leading shingles of each set's difference from its pivot; rows are ``key, root, text, middle``.

    Sets of m and n shingles are linked when they differ in at most c (m + n).
    Let X differ from the pivot P in more than that.  If X and Y are linked,
    their differences dX and dY from P then share more than
    (dY - c Y + c P) / 2 shingles, and at least (dX - c X - c P) / (1 + c).
    Two lists in one order that share k entries have one in common before
    their last k - 1, so the others needn't be looked at.
    """
    c = (100 - similarity) / (100 + similarity)
    full = lru_cache(64)(lambda t: shingles(t, size))
    for batch in batches:
        keys, roots, texts, middles = (x.to_pylist() for x in batch.columns)
        for key, root, text, middle in zip(keys, roots, texts, middles):
            own, other = shingles(text.encode(), size), full(middle.encode())
            new = np.setdiff1d(own, other, assume_unique=True)
            changed = np.concatenate([new, np.setdiff1d(other, own, assume_unique=True)])
            n = len(changed)
            short = n + 1 - max(1, math.ceil((n - c * len(own) + c * len(other)) / 2 - ROUNDING))
            excess = n - c * (len(own) + len(other))
            take = short if excess <= ROUNDING else max(short, n + 1 - max(1, math.ceil(excess / (1 + c) - ROUNDING)))
            # The pivot goes into the hash, as only differences from the same one compare.
            mark = _mix(changed[:take] + np.uint64(xxhash.xxh3_64_intdigest(middle)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(mark.view(np.int64)), pa.array(np.arange(1, take + 1, dtype=np.int32)),
                 *(pa.array(np.full(take, x, np.int32)) for x in (short, n, len(own))),
                 pa.array([key] * take, pa.binary()), pa.array([root] * take, pa.binary())],
                ["mark", "place", "short", "changed", "n", "key", "root"])


def _overlapping(differences: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``a, b`` of separate components whose differences may overlap enough for a link."""
    c = (100 - similarity) / (100 + similarity)
    x, y = differences.alias("x"), differences.alias("y")
    needed = (F.col("x.changed") + F.col("y.changed") - c * (F.col("x.n") + F.col("y.n"))) / 2 - ROUNDING
    left = 1 + F.least(F.col("x.changed") - F.col("x.place"), F.col("y.changed") - F.col("y.place"))
    return (x.join(y, (F.col("x.mark") == F.col("y.mark")) & (F.col("x.key") < F.col("y.key"))
                   & (F.col("x.root") != F.col("y.root")) & (left >= needed)
                   & ((F.col("x.place") <= F.col("x.short")) | (F.col("y.place") <= F.col("y.short"))))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())


def near_copies(docs: DataFrame, text: str = "text", ident: str = "doc_id", size: int = 5,
                similarity: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Sets are linked when their intersection has at least ``similarity`` percent
    of their union.  ``component_id`` is the smallest id that links lead to,
    ``kept`` marks the row that has it.  Documents without words are linked
    with nothing.  Null texts count as empty; a null id is smallest only among
    nulls.
    """
    rows = docs.select(F.col(ident).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    chosen = band_rows(similarity)
    schema = pa.schema([("doc_id", pa.int64()), ("key", pa.binary()), ("n_shingles", pa.int64()),
                        ("registers", pa.binary()), ("sha", pa.binary())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, t in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                s = shingles(t, size)
                key = xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                out.append((i, key, len(s), registers(s).tobytes() if len(s) else None, xxhash.xxh3_128_digest(t)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)],
                                                 schema=schema)

    def with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array(map(xxhash.xxh3_128_digest, utf8_texts(batch.column(1))), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, digests], ["doc_id", "text", "sha"])

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(values), BANDS))
            for column in chosen.T:
                band = _mix(band * _ODD + values[:, column])
            yield pa.RecordBatch.from_arrays([pa.array(band.ravel().view(np.int64)),
                                              keys.take(pa.array(np.repeat(np.arange(len(keys)), band.shape[1])))],
                                             ["band", "key"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = lru_cache(64)(lambda t: shingles(t, size))
        for batch in batches:
            a, b, ra, rb, ta, tb = (c.to_pylist() for c in batch.columns)
            linked = []
            for i in range(len(a)):
                x, y = np.frombuffer(ra[i], np.uint16), np.frombuffer(rb[i], np.uint16)
                s = full(ta[i].encode())
                if len(s) > 2 * REGISTERS and estimated_jaccard(x, y) < similarity / 100 - 0.25:
                    linked.append(False)
                    continue
                t = full(tb[i].encode())
                both = len(np.intersect1d(s, t, assume_unique=True))
                linked.append(100 * both >= similarity * (len(s) + len(t) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked))

    marks = stored(rows.mapInArrow(sketch, "doc_id long, key binary, n_shingles long, registers binary, sha binary"),
                   "sketches")
    sets = marks.where("key is not null").groupBy("key").agg(F.min(F.struct("doc_id", "sha", "registers")).alias("own"))
    member = stored(sets.select("key", "own.registers").mapInArrow(bands, "band long, key binary"), "bands")
    open_bands = member.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    member = member.join(open_bands, "band")
    company = member.groupBy("key").agg(F.sum("n").alias("company"))
    member = stored(member.drop("n").join(company, "key").select("band", "key", "company"), "bands")
    wanted = sets.join(member.select("key").distinct(), "key", "left_semi").select("key", "own.*")
    texts = stored(rows.mapInArrow(with_digest, "doc_id long, text string, sha binary").alias("t")
                   .join(wanted.alias("w"), F.col("t.sha").eqNullSafe(F.col("w.sha"))
                         & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")))
                   .select("key", "registers", "text"), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("key").alias("a"), F.col("registers").alias("ra"), F.col("text").alias("ta"))
        right = texts.select(F.col("key").alias("b"), F.col("registers").alias("rb"), F.col("text").alias("tb"))
        return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "ra", "rb", "ta", "tb")
                      .mapInArrow(confirm, "a binary, b binary"), "links")

    pivots = stored(member.groupBy("band").agg(F.max(F.struct("company", "key")).alias("p"))
                    .select("band", F.col("p.key").alias("pivot")), "pivots")
    member = member.join(pivots, "band").where("key != pivot").select("band", "pivot", "key")
    links = confirmed(member.select(F.least("key", "pivot").alias("a"), F.greatest("key", "pivot").alias("b")).distinct())
    roots = connected(links)
    member = stored(member.join(roots.select(F.col("a").alias("key"), "b"), "key", "left")
                    .select("band", "pivot", "key", F.coalesce("b", "key").alias("root")), "bands")
    still = member.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y")
    apart = member.join(still.select("band"), "band", "left_semi").select("pivot", "key", "root").distinct()
    differences = stored(
        apart.join(texts.select("key", "text"), "key")
        .join(texts.select(F.col("key").alias("pivot"), F.col("text").alias("middle")), "pivot")
        .select("key", "root", "text", "middle")
        .mapInArrow(partial(_differences, size=size, similarity=similarity), DIFFERENCE), "differences")
    links = links.unionByName(confirmed(_overlapping(differences, similarity)))
    roots = connected(links)

    owners = marks.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("least"))
    owners = owners.join(roots.select(F.col("a").alias("key"), "b"), "key", "left").select(
        "key", "least", F.coalesce("b", "key").alias("root"))
    smallest = owners.groupBy("root").agg(F.min("least").alias("component_id"))
    owners = owners.join(smallest, "root").select("key", "component_id")
    return (marks.select("doc_id", "n_shingles", "key").join(owners, "key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
