"""Quality rules as a short-circuit cascade.

Rules look at measures of a text that are computed when first asked for.  The
time each rule takes and the share of texts it rejects are estimated on a
sample; rules then run in the order of rejections per second, and a text leaves
at the first rule that rejects it.  The order changes the work, never the
verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import extended

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_hashes: dict[str, int] = {}


def _hash(word: str) -> int:
    if word not in _hashes:
        if len(_hashes) > 500_000:
            _hashes.clear()
        _hashes[word] = xxhash.xxh3_64_intdigest(word)
    return _hashes[word]


class Measures:
    """What the rules ask about one text."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split("\n") if WORD.search(x)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 8-word windows that the text has twice or more."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        h = np.fromiter(map(_hash, self.words), np.uint64, self.n_words)
        windows = h[:n].copy()
        for k in range(1, WINDOW):
            windows = (windows ^ (windows >> np.uint64(29))) * _ODD + h[k:n + k]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        start = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        cover = np.zeros(self.n_words + 1, np.int64)
        cover[start] += 1
        np.add.at(cover, start + WINDOW, -1)
        return int((np.cumsum(cover[:-1]) > 0).sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before."""
        return sum(map(str.__eq__, self.words, self.words[1:]))

    @cached_property
    def n_shouted(self) -> int:
        """Words of two or more letters without a small one."""
        return sum(w.isupper() and len(w) > 2 for w in self.words)


# Name and test of each rule; a text is rejected if the test holds.
RULES: dict[str, Callable[[Measures], bool]] = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > 3 * m.n_words,
    "shouting": lambda m: 2 * m.n_shouted > m.n_words,
    "stutter": lambda m: 10 * m.n_stutters > 3 * m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.text.count("\n") + 1,
    "word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
}
BASE_RULES = ("few_words", "repeated_words")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(texts: list[str], rules: dict[str, Callable[[Measures], bool]] = RULES) -> list[str]:
    """Names of ``rules`` by rejections per second on ``texts``, best first."""
    def gain(name: str) -> float:
        began = time.perf_counter()
        rejected = sum(rules[name](Measures(t)) for t in texts)
        return rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=gain, reverse=True) if texts else list(rules)


def grade(docs: DataFrame, text: str = "text", measures: tuple[str, ...] = MEASURES, sample: int = 500) -> DataFrame:
    """``docs`` with ``rejected_by`` and the asked ``measures``.

    ``rejected_by`` is the first rule of the cascade that rejects the text, or
    null.  Null texts count as empty and are rejected.  The order is estimated
    on at most ``sample`` texts; every text is judged in full.  Other columns
    pass through, those with clashing names are replaced.
    """
    order = order_rules([r[0] for r in docs.select(F.coalesce(F.col(text), F.lit("")))
                         .limit(sample).collect()])
    kept = [c for c in docs.columns if c not in (*measures, "rejected_by", text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, numbers = [], []
            for t in batch.column(len(kept)).to_pylist():
                m = Measures(t or "")
                verdicts.append(next((name for name in order if RULES[name](m)), None))
                numbers.append([getattr(m, x) for x in measures])
            columns = [pa.array(c, pa.int64()) for c in zip(*numbers)] or [pa.array([], pa.int64()) for _ in measures]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(verdicts, pa.string()), *columns],
                                             [*kept, text, "rejected_by", *measures])

    rows = docs.select(*kept, text)
    return rows.mapInArrow(run, extended(rows.schema, ", ".join(["rejected_by string", *[f"{m} long" for m in measures]])))
