"""Toxicity scores from a small convolutional text classifier.

Words and their first four and five letters are hashed into a table of
embeddings and added up, so that unseen forms of a known stem are recognised.
Filters over one, two and three
words slide along the whole text, and each keeps its strongest response; a
logistic layer turns these into a score.  The network is trained in numpy on a
bounded random sample of labelled texts.  Part of the sample is held back to
calibrate a threshold for each language, which is told from the text's own
function words; scores are shifted so that every threshold lies at 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import extended

BUCKETS, DEPTH, FILTERS, WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
TRAINING_ROWS = 8_000
WORD = re.compile(r"\w+")
FUNCTION_WORDS = {
    "en": "the of and to in is that for it with as was on are by this",
    "de": "der die und ist das den von mit ein eine dem nicht sich auf",
    "fr": "le les et des un une du est pour que dans qui sur pas",
    "es": "el los las y en por con una para es del se lo su",
}
PARTS = 3
_ids: dict[str, bytes] = {}


def word_ids(text: str) -> np.ndarray:
    """Embedding rows of each word of a text: for the word and two stems, ignoring case."""
    if len(_ids) > 500_000:
        _ids.clear()
    words = WORD.findall(text.lower())
    for w in words:
        if w not in _ids:
            _ids[w] = np.array([xxhash.xxh3_64_intdigest(x) % BUCKETS for x in (w, w[:4] + "*", w[:5] + "**")],
                               np.int32).tobytes()
    return np.frombuffer(b"".join(map(_ids.__getitem__, words)), np.int32).reshape(-1, PARTS)


_LANGUAGES = [word_ids(words)[:, 0] for words in FUNCTION_WORDS.values()]
_LANGUAGE_OF = np.zeros(BUCKETS, np.int8)
for _n, _rows in enumerate(_LANGUAGES):
    _LANGUAGE_OF[_rows] = _n + 1


def language(ids: np.ndarray) -> int:
    """Index of the language most function words belong to; 0 if there are none."""
    counts = np.bincount(_LANGUAGE_OF[ids[:, 0]], minlength=len(_LANGUAGES) + 1)[1:]
    return int(counts.argmax()) + 1 if counts.any() else 0


@dataclass
class Classifier:
    """Weights of the network and the threshold, as a logit, of every language."""

    table: np.ndarray = field(default_factory=lambda: np.random.default_rng(5).normal(
        0, 0.1, (BUCKETS, DEPTH)).astype(np.float32))
    filters: list = field(default_factory=lambda: [np.random.default_rng(w).normal(
        0, 0.4, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS])
    bias: np.ndarray = field(default_factory=lambda: np.full((len(WIDTHS), FILTERS), 0.05, np.float32))
    out: np.ndarray = field(default_factory=lambda: np.random.default_rng(9).normal(
        0, 0.4, (len(WIDTHS), FILTERS)).astype(np.float32))
    base: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(_LANGUAGES) + 1))

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter and the word at which it begins."""
        best = np.zeros(self.out.shape, np.float32)
        where = np.full(self.out.shape, -1)
        rows = self.table[ids].sum(1)
        for n, (w, f) in enumerate(zip(WIDTHS, self.filters)):
            if len(ids) >= w:
                reply = rows[:len(ids) - w + 1] @ f[0]
                for k in range(1, w):
                    reply += rows[k:len(ids) - w + 1 + k] @ f[k]
                where[n] = reply.argmax(0)
                best[n] = reply[where[n], np.arange(FILTERS)] + self.bias[n]
        return np.maximum(best, 0), where

    def logit(self, ids: np.ndarray) -> float:
        return float((self.pooled(ids)[0] * self.out).sum() + self.base)

    def score(self, text: str) -> float:
        """0 to 1; at least 0.5 means toxic.  A text without words gets the base rate's score."""
        ids = word_ids(text)
        return float(1 / (1 + np.exp(-np.clip(self.logit(ids) - self.thresholds[language(ids)], -30, 30))))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 20_000, rate: float = 0.05) -> Classifier:
        """Adagrad over single texts; only the words that won a filter learn."""
        held = np.arange(len(texts)) % 5 == 4
        order, rng = np.flatnonzero(~held), np.random.default_rng(3)
        share = labels[~held].mean() if len(order) else 0.0
        if not 0 < share < 1:
            self.base = 6.0 if share == 1 else -6.0
            self.out[:] = 0
            return self
        weight = np.sqrt((1 - share) / share)
        self.base = float(np.log(share / (1 - share)))
        seen = np.zeros(BUCKETS, bool)
        memory = [np.full_like(x, 1e-2) for x in (self.table, *self.filters, self.bias, self.out)]
        base_memory = 1e-2

        def step(value, past, grad, at=...):
            past[at] += grad * grad
            value[at] -= rate * grad / np.sqrt(past[at])

        for _ in range(max(4, steps // len(order))):
            for i in rng.permutation(order):
                ids = texts[i]
                seen[ids] = True
                best, where = self.pooled(ids)
                p = 1 / (1 + np.exp(-np.clip((best * self.out).sum() + self.base, -30, 30)))
                error = (p - labels[i]) * (weight if labels[i] else 1.0)
                back = error * self.out * (best > 0)
                step(self.out, memory[-1], error * best + 1e-5 * self.out)
                step(self.bias, memory[-2], back)
                base_memory += error * error
                self.base -= rate * error / np.sqrt(base_memory)
                if not back.any():
                    continue
                # Gradients of the winning words, gathered over all filters.
                words = {}
                for n, w in enumerate(WIDTHS):
                    for k in range(w if back[n].any() else 0):
                        to_words = self.filters[n][k].T * back[n][:, None]
                        step(self.filters[n], memory[1 + n], self.table[ids[where[n] + k]].sum(1).T * back[n], k)
                        for at, grad in zip((where[n] + k).tolist(), to_words):
                            words[at] = words[at] + grad if at in words else grad
                step(self.table, memory[0], np.stack(list(words.values()))[:, None], ids[list(words)])
        self.table[~seen] = 0  # words never met say nothing
        self._calibrate([texts[i] for i in np.flatnonzero(held)], labels[held])
        return self

    def _calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        logits, spoken = np.array([self.logit(t) for t in texts]), np.array([language(t) for t in texts])

        def best(mine: np.ndarray) -> float:
            """The border with the fewest errors, in the middle of its gap."""
            order = np.argsort(logits[mine])
            values, truth = logits[mine][order], labels[mine][order]
            errors = np.concatenate([[0], np.cumsum(truth)]) + np.append(np.cumsum((1 - truth)[::-1])[::-1], 0)
            ties = np.flatnonzero(errors == errors.min())
            edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
            cut = ties[len(ties) // 2]
            return float((edges[cut] + edges[cut + 1]) / 2)

        if 0 < labels.sum() < len(labels):
            self.thresholds[:] = best(np.ones(len(labels), bool))
            for n in range(len(self.thresholds)):
                mine = spoken == n
                if min(labels[mine].sum(), (1 - labels[mine]).sum()) >= 20:
                    self.thresholds[n] = best(mine)


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                    ident: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with a label, for training: those of at most ``rows`` labels, drawn by a hash of their ids.

    The labels are drawn before any text is read, so only they are sent to the
    documents, and no text is shuffled.  Null labels are left out.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col(ident).isNotNull()).select(ident, label)
             .orderBy(F.xxhash64(ident), label).limit(rows))
    return docs.select(ident, text).join(F.broadcast(drawn), ident)  # at most ``rows`` rows


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", ident: str = "doc_id",
          rows: int = TRAINING_ROWS) -> Classifier:
    """A classifier fitted on at most ``rows`` labelled texts, drawn by a hash of their ids.

    Null labels are left out and null texts count as empty.  Without rows, or
    with one label only, every text gets the same score.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [word_ids(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["label", "ids"])

    drawn = (labelled.where(F.col(label).isNotNull())
             .select(F.col(label).cast("double").alias("label"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                     F.xxhash64(F.col(ident)).alias("draw"))
             .orderBy("draw", "text").limit(rows).select("label", "text"))
    sample = drawn.mapInArrow(hashed, "label double, ids binary").toArrow()
    return Classifier().fit([np.frombuffer(x, np.int32).reshape(-1, PARTS) for x in sample.column("ids").to_pylist()],
                            sample.column("label").to_numpy())


def score(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored, and nothing but the text is looked at.  Null counts
    as empty.  Other columns pass through; those two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted", text)]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(t or "") for t in batch.column(len(kept)).to_pylist()], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                [*kept, text, "score", "predicted"])

    rows = docs.select(*kept, text)
    return rows.mapInArrow(run, extended(rows.schema, "score double, predicted int"))
