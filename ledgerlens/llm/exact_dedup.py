"""Exact duplicates through compressed radix tries.

Texts are dealt to partitions by length and content hash, after each Arrow
batch has merged its own copies, so a text copied by a third of the corpus
travels once per batch and not once per row.  Spark's external sort then brings
the strings in the order of length and hash, equal ones next to each other.
They are inserted into a trie, which finds the equal ones byte by byte.  Once it
holds ``SUBTREE_BYTES``, it is complete and leaves memory at the next border
between hashes, so a task holds one such subtree however many texts the
partition has; what waits lies in Spark's own spill files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import utf8_texts


# Text a trie takes in before it is written out.
SUBTREE_BYTES = 8 << 20


class RadixTrie:
    """A compressed radix trie over byte strings; terminals hold the id to keep and a count.

    A node is ``[label, children by first byte, terminal or None]``; a terminal
    is ``[kept id, strings inserted]``.
    """

    def __init__(self, keep=max):
        self.root, self.keep = [b"", {}, None], keep

    def insert(self, key: bytes, ident: int | None, count: int = 1) -> list:
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                at = len(key)
            else:
                shared = _common_prefix(child[0], key, at)
                if shared < len(child[0]):
                    lower = [child[0][shared:], child[1], child[2]]
                    child[:] = [child[0][:shared], {lower[0][0]: lower}, None]
                at += shared
            node = child
        if node[2] is None:
            node[2] = [ident, 0]
        elif ident is not None:
            node[2][0] = ident if node[2][0] is None else self.keep(node[2][0], ident)
        node[2][1] += count
        return node[2]


def _common_prefix(label: bytes, key: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``key[at:]``, by bisection."""
    most = min(len(label), len(key) - at)
    if label[:most] == key[at:at + most]:
        return most
    low, high = 0, most
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if label[low:middle] == key[at + low:at + middle] else (low, middle)
    return low


def copy_groups(docs: DataFrame, text: str = "text", ident: str = "doc_id", keep: str = "max") -> DataFrame:
    """One row per distinct text: ``text_sha256, keep_id, group_size``.

    ``keep`` is ``"max"`` or ``"min"``: which id of equal texts stays.  A null
    text counts as empty; a null id is counted but kept only if the group has
    no other.  Repeated rows count as copies.
    """
    choose = {"max": max, "min": min}[keep]

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for t, i in zip(utf8_texts(batch.column(0)), batch.column(1).to_pylist()):
                had = found.setdefault(t, [None, 0])
                had[0] = i if had[0] is None else had[0] if i is None else choose(had[0], i)
                had[1] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array([x[0] for x in found.values()], pa.int64()),
                 pa.array([x[1] for x in found.values()], pa.int64())], ["body", "ident", "copies"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, trie, terminals, size = None, RadixTrie(choose), {}, 0

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"text_sha256": sha, "keep_id": t[0], "group_size": t[1]} for sha, t in terminals.values()],
                schema=pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())]))
        ready: list[pa.RecordBatch] = []
        for batch in batches:
            for length, digest, body, i, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (length, digest) != last and size >= SUBTREE_BYTES:
                    ready.append(finished())
                    trie, terminals, size = RadixTrie(choose), {}, 0
                last = length, digest
                terminal = trie.insert(body, i, n)
                if terminals.setdefault(id(terminal), (digest, terminal))[1][1] == n:
                    size += length
            if ready:
                yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
                ready = []
        if terminals:
            yield finished()

    merged = docs.select(F.col(text).alias("t"), F.col(ident).cast("long").alias("i")).mapInArrow(
        merge_copies, "body binary, ident long, copies long")
    keyed = merged.select(F.length("body").alias("length"), F.sha2("body", 256).alias("digest"),
                          "body", "ident", "copies")
    return (keyed.repartition("length", "digest").sortWithinPartitions("length", "digest")
            .mapInArrow(build, "text_sha256 string, keep_id long, group_size long"))


def mark_copies(docs: DataFrame, text: str = "text", ident: str = "doc_id", keep: str = "max") -> DataFrame:
    """Every row of ``docs`` with ``text_sha256, keep_id, group_size, kept``.

    ``kept`` is true for the row whose id is ``keep_id``; other columns pass
    through, except that columns of these four names are replaced.  Rows that
    repeat an id and its text are all marked kept.
    """
    added = ["text_sha256", "keep_id", "group_size", "kept"]
    rows = docs.drop(*[c for c in added if c not in (text, ident)])
    rows = rows.withColumn("text_sha256", F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    return (rows.join(copy_groups(docs, text, ident, keep), "text_sha256", "left")
            .withColumn("kept", F.col(ident).eqNullSafe(F.col("keep_id")))
            .select(*[c for c in rows.columns if c != "text_sha256"], *added))
