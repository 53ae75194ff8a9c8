"""Removing passages that occur more than once, by sampled suffix sorting.

A byte is removed if some string of ``match`` bytes covers it that also starts
anywhere else in the corpus.  Sorting every suffix of the corpus would need
tuples worth many times its size, so only sampled suffixes are sorted and the
order of the others is induced from them:

1. Every window of ``match`` bytes owns the 32-byte gram with the least hash in
   it.  Equal windows own equal grams at equal offsets, so the suffixes at
   these grams are a sample that no repeat escapes.  Grams that occur once
   settle all their windows at once.
2. Suffixes at repeated grams go, with ``match`` bytes to the right and the
   bytes back to their first window, to the shard of their gram.  The shard
   sorts them and takes the common prefixes of neighbours.
3. The suffixes one byte further left follow by induction: a stable sort by
   that byte keeps the order of what follows it, and a common prefix grows by
   one over the least value in between.  A suffix repeats where a neighbour
   shares ``match`` bytes or more.

A gram in more than ``hot`` places would gather too many suffixes in one shard.
Its windows are compared by hash instead; equal hashes are merged in every
block first, so no shard sees more than one entry per block and window.
Window and gram hashes have 64 bits, besides the bits that choose the shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ledgerlens.llm.common import (MESSAGE_SCHEMA, answer, ask, extended, message, messages, shard_count, stored,
                                   text_blocks, utf8_texts, with_answers)

GRAM = 32
SLICE = 1 << 19
HOT = 20_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xD6E8FEB86659FD93)


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * _ODD
    return h ^ (h >> np.uint64(31))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from every position, by doubling."""
    h, size = _mix(data.astype(np.uint64) + np.uint64(1)), 1
    while size < GRAM:
        h, size = _mix(h[:-size]) + h[size:] * _ODD2, size * 2
    return _mix(h)


def sampled_suffixes(data: np.ndarray, ends: np.ndarray, match: int) -> tuple[np.ndarray, ...]:
    """``position, first window, last window, gram hash`` of the sampled suffixes.

    ``ends`` are the ends of the texts in ``data``; no window crosses one.
    """
    width, found = match - GRAM + 1, [[np.empty(0, np.int64)] * 3 + [np.empty(0, np.uint64)]]
    valid = np.zeros(len(data) + 1, np.int8)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    long = ends - starts >= match
    np.add.at(valid, starts[long], 1)
    np.add.at(valid, ends[long] - match + 1, -1)
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    for begin in range(0, len(data), SLICE):
        windows = np.flatnonzero(valid[begin:begin + SLICE])
        if not len(windows):
            continue
        h = _gram_hashes(data[begin:begin + SLICE + match])
        # The least hash wins, and the leftmost of equal ones.
        least, size = (h & ~np.uint64(0xFFFFFF)) | np.arange(len(h), dtype=np.uint64), 1
        while size * 2 <= width:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        windows = windows[windows + width - size < len(least)]
        at = (np.minimum(least[windows], least[windows + width - size]) & np.uint64(0xFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(new[1:], len(at)) - 1
        found.append([at[new] + begin, windows[new] + begin, windows[last] + begin, _mix(h[at[new]])])
    at, first, last, gram = (np.concatenate(x) for x in zip(*found))
    # Windows on both sides of a slice's border may own the same gram: it is one suffix.
    new, end = np.flatnonzero(np.diff(at, prepend=-1)), np.flatnonzero(np.diff(at, append=-1))
    return at[new], first[new], last[end], gram[new]


def _cuts(ordered: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's share of sorted hashes begins."""
    bounds = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    return np.append(np.searchsorted(ordered, bounds), len(ordered))


def _range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least of ``values[first..last]`` for every pair."""
    if not len(first):
        return np.empty(0, values.dtype)
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in range(int(level.max()) + 1):
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(values[first[here]], values[last[here] - (1 << k) + 1])
        if len(values) > 1 << k:
            values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return out


def induced_repeats(right: np.ndarray, right_size: np.ndarray, left: np.ndarray, left_size: np.ndarray,
                    match: int) -> np.ndarray:
    """Whether the window that starts ``d`` bytes before each suffix repeats, for every ``d``.

    ``right`` and ``left`` hold one suffix a row, padded with zeros, ``left``
    from the suffix outwards.  Rows are distinct.
    """
    n, reach = left.shape
    hits = np.zeros((n, reach + 1), bool)
    order = np.argsort(np.ascontiguousarray(np.column_stack([right, right_size.astype(np.uint8)]))
                       .view(f"V{right.shape[1] + 1}").ravel(), kind="stable")
    common = np.zeros(n + 1, np.int16)  # with the suffix before; the last entry closes the list
    for i in range(1, n, 20_000):
        a, b = order[i - 1:min(n, i + 20_000) - 1], order[i:i + 20_000]
        same = right[a] == right[b]
        prefix = np.where(same.all(1), right.shape[1], np.argmin(same, 1))
        common[i:i + len(b)] = np.minimum(prefix, np.minimum(right_size[a], right_size[b]))
    for d in range(reach + 1):
        best = np.maximum(common[:-1], common[1:])
        hits[order[best >= match], d] = True
        if d == reach:
            break
        # Common prefixes grow by one a step: drop what can't reach the length any more.
        go = np.flatnonzero((left_size[order] > d) & (best + (reach - d) >= match))
        byte = left[order[go], d]
        by_byte = np.argsort(byte, kind="stable")
        go, byte = go[by_byte], byte[by_byte]
        grown = np.zeros(len(go) + 1, np.int16)
        same = np.flatnonzero(byte[1:] == byte[:-1]) + 1
        grown[same] = _range_min(common, go[same - 1] + 1, go[same]) + 1
        order, common = order[go], grown
        if not len(order):
            break
    return hits


def _data(rows: pa.Table, position: int) -> tuple[np.ndarray, np.ndarray]:
    texts = utf8_texts(rows.column(position))
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts], dtype=np.int64)


def repeated_passages(docs: DataFrame, text: str = "text", match: int = 200, hot: int = HOT,
                      as_text: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` and ``kept_bytes``.

    ``removed`` lists the maximal runs to remove as ``start, end`` in bytes of
    the UTF-8 text, ``kept_bytes`` is what remains.  With ``as_text`` that comes
    as text, ``kept_text``, without what a cut has left of a character.  All copies of a passage
    go, the first one too; texts under ``match`` bytes, empty and null ones
    lose nothing.  Other columns pass through.
    """
    if not GRAM <= match <= 255:
        raise ValueError(f"passages to match have between {GRAM} and 255 bytes")
    position, reach = docs.columns.index(text), match - GRAM
    width = match + reach + 2
    blocks = text_blocks(docs, text)
    shards = shard_count(blocks)

    def ask_grams(block: int, rows: pa.Table) -> pa.Table:
        grams, times = np.unique(sampled_suffixes(*_data(rows, position), match)[3], return_counts=True)
        cut = _cuts(grams, shards)
        return messages([message(s, block, key=grams[cut[s]:cut[s + 1]], times=times[cut[s]:cut[s + 1]])
                         for s in range(shards) if cut[s] < cut[s + 1]])

    def count(asked: list) -> tuple[list[np.ndarray], np.ndarray]:
        """Corpus-wide count of every asked key."""
        sizes = np.cumsum([t.num_rows for _, t in asked])[:-1]
        keys, at = np.unique(np.concatenate([t.column("key").to_numpy() for _, t in asked]), return_inverse=True)
        total = np.bincount(at, np.concatenate([t.column("times").to_numpy() for _, t in asked]), len(keys))
        return np.split(total[at], sizes)

    def tell_grams(shard: int, asked: list) -> list[dict]:
        return [message(shard, b, state=((total > 1).astype(np.uint8) + (total > hot)).astype(np.uint8))
                for (b, _), total in zip(asked, count(asked))]

    def candidates(rows: pa.Table, replies: list):
        """What a block asks in the second pass: per shard a table, and the places each of its rows stands for."""
        data, ends = _data(rows, position)
        at, first, last, gram = sampled_suffixes(data, ends, match)
        state = [r.column("state").to_numpy() for s, r in sorted(replies, key=lambda x: x[0])
                 if "state" in r.column_names]
        grams, which = np.unique(gram, return_inverse=True)
        state = np.concatenate(state)[which] if state else np.zeros(0, np.uint8)
        keep = np.flatnonzero(state == 1)
        keep = keep[np.argsort(gram[keep], kind="stable")]
        text_end = ends[np.searchsorted(ends, at, side="right")] if len(at) else at
        cut = _cuts(gram[keep], shards)
        for s in range(shards):
            mine = keep[cut[s]:cut[s + 1]]
            if not len(mine):
                continue
            suffixes = np.zeros((len(mine), width), np.uint8)
            for i, k in enumerate(mine):
                a = at[k]
                r, m = data[a:min(a + match, text_end[k])], data[first[k]:a][::-1]
                suffixes[i, 0], suffixes[i, 1] = len(r), len(m)
                suffixes[i, 2:2 + len(r)], suffixes[i, 2 + match:2 + match + len(m)] = r, m
            distinct, which, times = np.unique(suffixes.view(f"V{width}").ravel(), return_inverse=True,
                                               return_counts=True)
            yield s, {"key": pa.array(distinct.tolist(), pa.binary(width)), "times": times}, (at[mine], which)
        windows = [np.arange(first[k], last[k] + 1) for k in np.flatnonzero(state == 2)]
        if windows:
            windows = np.concatenate(windows)
            view = memoryview(data)
            keys, which, times = np.unique(
                np.fromiter((xxhash.xxh3_64_intdigest(view[w:w + match]) for w in windows.tolist()), np.uint64,
                            len(windows)), return_inverse=True, return_counts=True)
            cut = _cuts(keys, shards)
            for s in range(shards):
                if cut[s] < cut[s + 1]:
                    mine = np.flatnonzero((which >= cut[s]) & (which < cut[s + 1]))
                    yield (shards + s, {"key": keys[cut[s]:cut[s + 1]], "times": times[cut[s]:cut[s + 1]]},
                           (windows[mine], which[mine] - cut[s]))

    def ask_suffixes(block: int, rows: pa.Table, replies: list) -> pa.Table:
        return messages([message(s, block, **columns) for s, columns, _ in candidates(rows, replies)])

    def tell_suffixes(shard: int, asked: list) -> list[dict]:
        if shard >= shards:
            return [message(shard, b, repeats=(total > 1).astype(np.uint8))
                    for (b, _), total in zip(asked, count(asked))]
        keys = np.concatenate([np.frombuffer(b"".join(t.column("key").to_pylist()), f"V{width}") for _, t in asked])
        distinct, which = np.unique(keys, return_inverse=True)
        times = np.bincount(which, np.concatenate([t.column("times").to_numpy() for _, t in asked]), len(distinct))
        rows = distinct.view(np.uint8).reshape(-1, width)
        right_size, left_size = rows[:, 0].astype(np.int16), rows[:, 1].astype(np.int16)
        hits = induced_repeats(rows[:, 2:2 + match], right_size, rows[:, 2 + match:], left_size, match)
        back = np.arange(reach + 1)
        hits |= (times > 1)[:, None] & (back <= left_size[:, None]) & (back + right_size[:, None] >= match)
        bits, at = np.packbits(hits, axis=1), 0
        out = []
        for b, t in asked:
            own = bits[which[at:at + t.num_rows]]
            out.append(message(shard, b, repeats=pa.array([x.tobytes() for x in own], pa.binary(bits.shape[1]))))
            at += t.num_rows
        return out

    def finish(block: int, rows: pa.Table, replies: list) -> pa.Table:
        data, ends = _data(rows, position)
        cover = np.zeros(len(data) + 1, np.int32)
        got = {s: r.column("repeats") for s, r in replies if "repeats" in r.column_names}
        for shard, _, (places, which) in candidates(rows, replies):
            if shard >= shards:
                start = places[got[shard].to_numpy()[which] > 0]
            else:
                size = (reach + 8) // 8
                bits = np.frombuffer(b"".join(got[shard].to_pylist()), np.uint8).reshape(-1, size)
                row, back = np.nonzero(np.unpackbits(bits, axis=1, count=reach + 1)[which])
                start = np.unique(places[row] - back)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + match, -1)
        gone = np.cumsum(cover[:-1]) > 0
        removed, kept, begin = [], [], 0
        for end in ends.tolist():
            own = np.concatenate([[False], gone[begin:end], [False]])
            edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(data[begin:end][~gone[begin:end]].tobytes())
            begin = end
        remains = (pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text
                   else pa.array(kept, pa.binary()))
        out = rows.drop_columns([c for c in added if c in rows.column_names])
        sizes = np.diff(np.concatenate([[0], ends])).astype(np.int64)
        for name, column in zip(added, (pa.array(sizes), pa.array(removed, spans), remains)):
            out = out.append_column(name, column)
        return out

    added = ["n_bytes", "removed", "kept_text" if as_text else "kept_bytes"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    grams = stored(answer(ask(blocks, ask_grams), tell_grams), "grams")
    suffixes = answer(with_answers(blocks, grams, ask_suffixes, MESSAGE_SCHEMA), tell_suffixes)
    return with_answers(blocks, grams.unionByName(suffixes), finish,
                        extended(docs.schema, "n_bytes long, removed array<struct<start: long, end: long>>, "
                                              + ("kept_text string" if as_text else "kept_bytes binary")))
