"""The ready-to-run corpus queries against plain Python, over tables with nulls and repeated rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import queries

import brute

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def docs(odd_dir):
    table = pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return [(r["doc_id"], r["text"] or "") for r in table]


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_archived_pages(spark, odd_dir):
    pages = [(r["page_id"], (r["html"] or "").encode()) for r in
             pq.read_table(f"{odd_dir}/pages.parquet", columns=["page_id", "html"]).to_pylist()]
    first = {}
    for page, payload in sorted(pages):
        first.setdefault(payload, page)
    want = []
    for page, payload in pages:
        response = len(payload) < 100 or first[payload] == page
        want.append((page, len(payload), sha(payload), "response" if response else "revisit",
                     None if response else first[payload]))
    assert rows(queries.archived_pages(spark, odd_dir), "page_id", "payload_bytes", "payload_digest", "record_type",
                "refers_to") == sorted(want, key=repr)


def test_near_duplicate_documents(spark, odd_dir, docs):
    sets = {i: brute.shingle_set(text, 3) for i, text in docs}
    group = brute.components(sets, 85)
    want = [(i, len(sets[i]), group[i], group[i] == i) for i, _ in docs]
    got = rows(queries.near_duplicate_documents(spark, odd_dir), "doc_id", "n_shingles", "component_id", "kept")
    assert got == sorted(want, key=repr)


def test_document_tokens(spark, odd_dir, docs, encode):
    tokenizer, ids_of = encode
    want = []
    for i, text in docs:
        ids = ids_of(text)
        want.append((i, len(ids), sha(packed(ids)), sha(tokenizer.decode(ids, skip_special_tokens=False))))
    assert rows(queries.document_tokens(spark, odd_dir), "doc_id", "n_tokens", "ids_sha256",
                "decoded_sha256") == sorted(want, key=repr)


def test_documents_without_repeated_passages(spark, odd_dir, docs):
    want = []
    for (i, text), gone in zip(docs, brute.repeats([t for _, t in docs], 200)):
        data = text.encode()
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.append((i, len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g))))
    got = rows(queries.documents_without_repeated_passages(spark, odd_dir), "doc_id", "n_bytes", "n_removed", "n_spans",
               "kept_sha256")
    assert got == sorted(want, key=repr)


def test_packed_documents(spark, odd_dir, docs, encode):
    ids = {i: [*encode[1](text), 1] for i, text in docs}
    pieces = queries.packed_documents(spark, odd_dir).collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = ids[p.doc_id][p.start:p.start + p.length]
        assert p.length == len(own) > 0 and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(packed(own))
        covered[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(covered) == set(ids)
    for spans, total in [(covered[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == total if total else end <= 2048


def test_duplicate_documents(spark, odd_dir, docs):
    size, last = Counter(text for _, text in docs), {}
    for i, text in docs:
        last[text] = max(i, last.get(text, i))
    want = [(i, last[text], size[text], last[text] == i, sha(text)) for i, text in docs]
    assert rows(queries.duplicate_documents(spark, odd_dir), "doc_id", "keep_id", "group_size", "kept",
                "text_sha256") == sorted(want, key=repr)


def test_document_toxicity(spark, odd_dir, docs):
    got = queries.document_toxicity(spark, odd_dir).collect()
    assert sorted((r.doc_id, r.held_out) for r in got) == sorted(
        (i, zlib.crc32(str(i).encode()) % 5 == 0) for i, _ in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_document_quality(spark, odd_dir, docs):
    want = []
    for i, text in docs:
        words = WORD.findall(text)
        windows = [tuple(words[n:n + 8]) for n in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {n + k for n, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                     len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    got = queries.document_quality(spark, odd_dir)
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed") == sorted(want, key=repr)
    assert got.where("base_failed AND kept").isEmpty()


def test_whitened_vectors(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/embeddings.parquet", columns=["vec_id", "embedding"]).to_pylist()
    kept = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(int) for r in table
            if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])}
    fit = np.unique(np.array(list(kept.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    signs = {}
    got = queries.whitened_vectors(spark, odd_dir).collect()
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in kept for c in (1, 2, 3, 4)}
    for r in got:
        x, k = kept[r.vec_id], r.component - 1
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x - total)
        value = (x - total / n) @ vectors[:, k] / values[k] ** 0.5
        if abs(value) > 1e-6:
            assert signs.setdefault(k, np.sign(value * r.whitened)) == np.sign(value * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(value), abs=1e-7)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-4) and r.identity_error <= 1e-4
