"""Byte-pair encoding of a corpus through a table of its distinct words.

Splitting is cheap and merging is dear, so words are merged once: blocks of
documents send the distinct words they contain to the shard of the word table
that owns them, the shard encodes each word once, and the blocks join the ids
back by word position.  Decoding looks every id up in the table of pieces.

A *word* here is what lies between two single spaces, with the space before
it.  The tokenizer's own split never merges across such a border, so ids of
words can be strung together.  Where white space touches a space (``"a  b"``,
``"a \\nb"``) the border is not certain, and the stretch stays one word; so
does one that touches a special token.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import answer, ask, extended, message, messages, shard_count, text_blocks, with_answers

# A space whose neighbours are both other than white space.
BORDER = re.compile(r"(?<=\S) (?=\S)")
UNSURE = re.compile(r"\s |\s$| \s|^ ")
SPACES = re.compile(r"\s+")
# A word after a single space, without any other white space.
PLAIN_WORD = re.compile(r" \S+")
# The faster encoder's split backtracks over every white-space character of a run, and fails at about a million.
LONG_SPACES = 100_000
# How byte-level tokenizers split text before merging.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def split_words(text: str) -> list[str]:
    """Words of ``text``, each but the first with its leading space left off."""
    return BORDER.split(text) if UNSURE.search(text) else text.split(" ")


def long_spaces(text: str) -> bool:
    """Whether ``text`` has a white-space run of ``LONG_SPACES`` characters or more."""
    return len(text) >= LONG_SPACES and any(m.end() - m.start() >= LONG_SPACES for m in SPACES.finditer(text))


class Encoder:
    """Encodes strings as the tokenizers library does, without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = _merger(path)
        self.lengths = np.array([len(p) for p in piece_table(path)]) if self.merge else None

    def table(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Ids of each word, as :meth:`words` gives them, for very many words at once.

        Words that begin with a single space are strung together and encoded in
        one go: nothing merges across their borders, and the lengths of the
        pieces tell where each word's ids end.
        """
        listed = words.to_pylist()
        if not self.merge:
            return pa.array(self.words(listed), pa.large_binary())
        joined = np.array([bool(PLAIN_WORD.fullmatch(w)) and not self.whole(w) for w in listed], bool)
        ids = np.zeros(len(listed), object)
        ids[~joined] = self.words([w for w, j in zip(listed, joined) if not j])
        chosen = np.flatnonzero(joined)
        for part in np.array_split(chosen, len(chosen) // 20_000 + 1):
            data = [listed[i] for i in part.tolist()]
            found = self.merge("".join(data)).astype("<u4")
            ends = np.searchsorted(np.cumsum(self.lengths[found]), np.cumsum([len(w.encode()) for w in data])) + 1
            raw, ends = found.tobytes(), (4 * ends).tolist()
            ids[part] = [raw[a:b] for a, b in zip([0, *ends], ends)]
        return pa.array(ids.tolist(), pa.large_binary())

    def words(self, words: list[str]) -> list[bytes]:
        """Ids of each string as little-endian unsigned 32-bit integers."""
        return [self.merge(w).astype("<u4").tobytes() if self.merge and not self.whole(w) and not long_spaces(w) else
                np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]

    def whole(self, text: str) -> bool:
        """Whether ``text`` must be encoded in one piece."""
        return any(s in text for s in self.special)

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            yield np.frombuffer(self.words([text])[0], "<u4")


@lru_cache(2)
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def tokenizer_file(spark, path: str) -> str:
    """Ship a tokenizer file to the executors; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids as little-endian unsigned 32-bit integers.

    The ids are those the tokenizers library gives for the whole text without
    added special tokens.  Null counts as empty and has no ids.  Other columns
    pass through.  ``decoded`` adds what :func:`decode` makes of the ids, in the
    same Python process: two at a time need twice the memory.
    """
    name = tokenizer_file(docs.sparkSession, tokenizer)
    position = docs.columns.index(text)
    added = {"ids": "binary", "decoded": "string"} if decoded else {"ids": "binary"}
    blocks = text_blocks(docs, text)
    shards = shard_count(blocks, 16 << 20)

    def words_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Where each text's words end, the word at every place, and the distinct words."""
        texts, special = rows.column(position), _special_tokens(SparkFiles.get(name))
        parts, words = _split(["" if t is None else t for t in texts.to_pylist()], special)
        ends = np.cumsum(parts)
        first = np.zeros(len(words), bool)
        first[ends[parts > 0] - parts[parts > 0]] = True
        # A text's first word has no space before it, so it is a word of its own kind.
        begin, later = (words.filter(pa.array(x)).dictionary_encode() for x in (first, ~first))
        places = np.zeros(len(words), np.int64)
        places[first] = begin.indices.to_numpy()
        places[~first] = later.indices.to_numpy() + len(begin.dictionary)
        return ends, places, begin.dictionary.to_pylist() + [" " + w for w in later.dictionary.to_pylist()]

    def by_shard(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        owner = np.fromiter((xxhash.xxh3_64_intdigest(w) % shards for w in words), np.int64, len(words))
        order = np.argsort(owner, kind="stable")
        return order, np.searchsorted(owner[order], np.arange(shards + 1))

    def new_words(block: int, rows: pa.Table) -> pa.Table:
        words = words_of(rows)[2]
        order, ends = by_shard(words)
        ordered = pa.array(words, pa.large_string()).take(pa.array(order))
        return messages([message(s, block, word=ordered[ends[s]:ends[s + 1]]) for s in range(shards)
                         if ends[s] < ends[s + 1]])

    def reply(shard: int, asked: list) -> list[dict]:
        words = pa.concat_arrays([c for _, t in asked for c in t.column("word").chunks]).dictionary_encode()
        ids, out, at = shared_encoder(SparkFiles.get(name)).table(words.dictionary), [], 0
        for block, t in asked:
            out.append(message(shard, block, ids=ids.take(words.indices[at:at + t.num_rows])))
            at += t.num_rows
        return out

    def finish(block: int, rows: pa.Table, replies: list) -> pa.Table:
        ends, places, words = words_of(rows)
        order, _ = by_shard(words)
        # Answers come in the order of the questions: by shard, and there as the words stood.
        got = [c for _, r in sorted(replies, key=lambda x: x[0]) for c in r.column("ids").chunks]
        at = np.empty(len(words), np.int64)
        at[order] = np.arange(len(words))
        ids = pa.concat_arrays(got) if got else pa.array([], pa.large_binary())
        found = _strung_together(ids, at[places], ends).cast(pa.binary())
        out = rows.drop_columns([c for c in added if c in rows.column_names]).append_column("ids", found)
        return out.append_column("decoded", _decoded(found, shared_pieces(SparkFiles.get(name)))) if decoded else out

    return with_answers(blocks, answer(ask(blocks, new_words), reply), finish,
                        extended(docs.schema, ", ".join(f"{c} {kind}" for c, kind in added.items())))


def _split(texts: list[str], special: list[str]) -> tuple[np.ndarray, pa.Array]:
    """Number of words of every text, and all words one after another."""
    counts, words = [], [pa.array([], pa.large_string())]
    for start in range(0, len(texts), 200):
        split = [[] if not t else [t] if any(s in t for s in special) else split_words(t)
                 for t in texts[start:start + 200]]
        counts += map(len, split)
        words.append(pa.array(list(chain.from_iterable(split)), pa.large_string()))
    return np.array(counts, np.int64), pa.concat_arrays(words)


def _strung_together(values: pa.LargeBinaryArray, at: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """``values[at]`` joined up to each of ``ends``: taken values lie one after another in memory already."""
    taken = values.take(pa.array(at))
    if not len(taken):
        return pa.array([b""] * len(ends), pa.large_binary())
    _, offsets, data = taken.buffers()
    borders = np.frombuffer(offsets, np.int64)[taken.offset:][np.concatenate([[0], ends])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(borders.tobytes()), data])


def _merger(path: str):
    """A faster encoder of ordinary text for vocabularies that number their pieces in merging order.

    Returns None for any other vocabulary.
    """
    import tiktoken
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    vocabulary, split = model["model"]["vocab"], model["pre_tokenizer"] or {}
    merges = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
             and not model["normalizer"] and not model["post_processor"])
    if not plain or any(vocabulary[a + b] != 256 + n for n, (a, b) in enumerate(merges)):
        return None
    special = {t["id"] for t in model["added_tokens"]}
    ranks = {p: i for i, p in enumerate(piece_table(path)) if i not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks,
                             special_tokens={}).encode_to_numpy


@lru_cache(2)
def _special_tokens(path: str) -> list[str]:
    with open(path, encoding="utf-8") as f:
        return [t["content"] for t in json.load(f)["added_tokens"]]


def piece_table(path: str) -> list[bytes]:
    """Id to piece: the bytes every token stands for.

    Byte-level vocabularies write each byte as one printable character: those
    that print stand for themselves, the rest follow from code point 256.
    """
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    pieces = {i: bytes(byte[c] for c in p) for p, i in model["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


@lru_cache(2)
def shared_pieces(path: str) -> pa.LargeBinaryArray:
    """The table of pieces, one for all tasks of a Python worker."""
    return pa.array(piece_table(path), pa.large_binary())


def _decoded(ids: pa.Array, pieces: pa.LargeBinaryArray) -> pa.StringArray:
    """The text of each row's ids, joined to their pieces by position in the table."""
    rows = [x or b"" for x in ids.to_pylist()]
    texts = _strung_together(pieces, np.frombuffer(b"".join(rows), "<u4"), np.cumsum([len(x) // 4 for x in rows]))
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # not all of it is UTF-8
        return pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text its ids stand for.

    The table of pieces is as large as the vocabulary, whatever the corpus, so
    every task holds it and joins each id to its piece.  Bytes that are not
    UTF-8 become replacement characters; no ids give an empty text.
    """
    name = tokenizer_file(encoded.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def join_pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _decoded(column, shared_pieces(SparkFiles.get(name)))

    return encoded.withColumn("decoded", join_pieces(F.col(ids)))


def encoder(spark, path: str):
    """What tasks call for a function from texts to arrays of token ids."""
    name = tokenizer_file(spark, path)
    return lambda: shared_encoder(SparkFiles.get(name))
