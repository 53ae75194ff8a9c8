"""Removing repeated runs of lines by winnowing.

A run counts as text of its own if it has ``run`` lines or, with fewer lines,
at least ``chars`` characters; shorter ones repeat by chance in any language.
Every such run selects the line with the least hash in it as its fingerprint.
Equal runs select the same line, so runs whose fingerprint occurs once can't
repeat and are dropped before any place is sent for them.  The others are
compared whole; runs that overlap join up, which extends a match in both
directions as far as it goes.

Blocks of documents merge equal fingerprints and equal runs before they ask for
them, so the commonest line costs a shard one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import (MESSAGE_SCHEMA, answer, ask, extended, message, messages, shard_count, stored,
                                   text_blocks, with_answers)
from ledgerlens.llm.passages import _cuts

CHARS = 20
PLACE = ["last", "ident", "line"]
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


def _lines(texts: list[str]) -> tuple[np.ndarray, ...]:
    """``text, line, hash, characters`` of every line that holds text; space around it doesn't count."""
    found = [(n, k, xxhash.xxh3_64_intdigest(x), len(x)) for n, t in enumerate(texts)
             for k, x in enumerate(map(str.strip, t.split("\n"))) if x]
    return tuple(np.array(c, kind) for c, kind in zip(zip(*found) if found else [()] * 4,
                                                      (np.int64, np.int64, np.uint64, np.int64)))


def _runs(lines: tuple[np.ndarray, ...], run: int, chars: int) -> tuple[np.ndarray, ...]:
    """``first, size, selected, key`` of every run to compare; the first and the selected line are positions."""
    text, _, h, length = lines
    found = [[np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)]]
    for size in range(1, min(run, len(h)) + 1):
        n = len(h) - size + 1
        key, least, total = _mix(h[:n] + np.uint64(size)), np.arange(n), length[:n]
        for k in range(1, size):
            key, total = _mix(key + h[k:k + n]), total + length[k:k + n]
            least = np.where(h[k:k + n] < h[least], np.arange(k, k + n), least)
        first = np.flatnonzero((text[:n] == text[size - 1:]) & ((total >= chars) | (size == run)))
        found.append([first, np.full(len(first), size), least[first], key[first]])
    return tuple(np.concatenate(x) for x in zip(*found))


def _first_places(key: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, each with the least of its places."""
    order = np.lexsort([*place[::-1], key])
    own = key[order]
    first = order[np.concatenate([[True], own[1:] != own[:-1]])[:len(own)]]
    return key[first], *(p[first] for p in place)


def repeated_lines(docs: DataFrame, text: str = "text", ident: str = "doc_id", run: int = 3,
                   chars: int = CHARS) -> DataFrame:
    """Per row ``doc_id, n_lines, n_removed, text`` without later copies of repeated runs.

    A run is ``run`` or more consecutive lines, or fewer that have ``chars``
    characters or more, not counting blank lines and ignoring space around
    them.  The copy in the smallest id, and there the first, stays.  A null
    text counts as empty; rows with null ids come after all others; of rows
    that share an id, all count as one place.
    """
    rows = docs.select(F.col(ident).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = text_blocks(rows, "text")
    shards = shard_count(blocks)

    def by_shard(block: int, key: np.ndarray, **columns: np.ndarray) -> pa.Table:
        cut = _cuts(key, shards)
        return messages([message(s, block, key=key[cut[s]:cut[s + 1]],
                                 **{name: c[cut[s]:cut[s + 1]] for name, c in columns.items()})
                         for s in range(shards) if cut[s] < cut[s + 1]])

    def places(own: pa.Table, lines: tuple[np.ndarray, ...], first: np.ndarray) -> list[np.ndarray]:
        ids = own.column("doc_id")
        at = lines[0][first]
        return [ids.is_null().to_numpy()[at].astype(np.uint8), ids.fill_null(0).to_numpy()[at], lines[1][first]]

    def ask_fingerprints(block: int, own: pa.Table) -> pa.Table:
        lines = _lines(own.column("text").to_pylist())
        key, times = np.unique(lines[2][np.unique(_runs(lines, run, chars)[2])], return_counts=True)
        return by_shard(block, key, times=times)

    def tell_fingerprints(shard: int, asked: list) -> list[dict]:
        """Those a block asked for that occur more than once in the corpus."""
        keys = [t.column("key").to_numpy() for _, t in asked]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        again = np.bincount(at, np.concatenate([t.column("times").to_numpy() for _, t in asked]))[at] > 1
        return [message(shard, b, fingerprint=k[a])
                for (b, _), k, a in zip(asked, keys, np.split(again, np.cumsum([len(k) for k in keys])[:-1]))]

    def ask_runs(block: int, own: pa.Table, replies: list) -> pa.Table:
        lines = _lines(own.column("text").to_pylist())
        first, _, selected, key = _runs(lines, run, chars)
        shared = np.concatenate([np.empty(0, np.uint64), *(r.column("fingerprint").to_numpy() for _, r in replies)])
        keep = np.isin(lines[2][selected], shared)
        key, *place = _first_places(key[keep], *places(own, lines, first[keep]))
        return by_shard(block, key, **dict(zip(PLACE, place)))

    def tell_runs(shard: int, asked: list) -> list[dict]:
        """The first place in the corpus of every run a block asked for."""
        distinct, *place = _first_places(*(np.concatenate([t.column(c).to_numpy() for _, t in asked])
                                           for c in ("key", *PLACE)))
        out = []
        for b, t in asked:
            at = np.searchsorted(distinct, t.column("key").to_numpy())
            out.append(message(shard, b, key=distinct[at], **{name: p[at] for name, p in zip(PLACE, place)}))
        return out

    def cut(block: int, own: pa.Table, replies: list) -> pa.Table:
        texts = own.column("text").to_pylist()
        lines = _lines(texts)
        first, size, _, key = _runs(lines, run, chars)
        gone = np.zeros(len(lines[0]) + 1, np.int64)
        if replies:
            known, *place = (np.concatenate([r.column(c).to_numpy() for _, r in sorted(replies, key=lambda x: x[0])])
                             for c in ("key", *PLACE))
            at = np.searchsorted(known, key).clip(max=len(known) - 1)
            elsewhere = np.any([p[at] != q for p, q in zip(place, places(own, lines, first))], axis=0)
            later = np.flatnonzero((known[at] == key) & elsewhere)
            np.add.at(gone, first[later], 1)
            np.add.at(gone, first[later] + size[later], -1)
        gone = np.cumsum(gone[:-1]) > 0
        removed: dict[int, set[int]] = {}
        for n, k in zip(lines[0][gone].tolist(), lines[1][gone].tolist()):
            removed.setdefault(n, set()).add(k)
        left = [t if n not in removed else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in removed[n])
                for n, t in enumerate(texts)]
        return pa.table({"doc_id": own.column("doc_id"), "text": pa.array(left, pa.string()),
                         "n_lines": np.bincount(lines[0], minlength=len(texts)),
                         "n_removed": np.bincount(lines[0][gone], minlength=len(texts))})

    shared = stored(answer(ask(blocks, ask_fingerprints), tell_fingerprints), "fingerprints")
    firsts = answer(with_answers(blocks, shared, ask_runs, MESSAGE_SCHEMA), tell_runs)
    return (with_answers(blocks, firsts, cut, extended(rows.schema, "n_lines long, n_removed long"))
            .select("doc_id", "n_lines", "n_removed", "text"))
