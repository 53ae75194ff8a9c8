"""Token files: exact round trips, and the reported places against encoding text by text."""

import io
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, queries, token_files


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("count", [1, 7, 8, 1000])
def test_planes(count, bits):
    ids = np.random.default_rng(count).integers(0, 2 ** 32, count).astype("<u4")
    assert (token_files.ids_of(token_files.planes_of(ids, bits), count) == ids).all()
    small = ids % 200
    assert token_files.planes_of(small)[1:] == [b""] * 3


@pytest.mark.parametrize("bits", [False, True])
def test_any_stretch_is_readable(bits):
    class Kept(io.BytesIO):
        def close(self):
            self.whole = self.getvalue()

    texts = [np.arange(n, dtype="<u4") * 7 for n in (0, 3, 10, 0, 25, 1, 0)]
    out = Kept()
    writer = token_files.TokenFileWriter(out, bits, chunk_ids=10)
    for ids in texts:
        writer.add(ids)
    writer.close(pa.array(range(len(texts))))
    file, joined = token_files.TokenFile(pa.BufferReader(out.whole)), np.concatenate(texts)
    assert [c["count"] for c in file.chunks] == [10, 10, 10, 9]
    for start in range(len(joined) + 1):
        for count in range(len(joined) - start + 1):
            assert (file.read(start, count) == joined[start:start + count]).all()


def plain(rows, vocabulary, end):
    tokenizer, at, out = Tokenizer.from_file(vocabulary), 0, []
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for ident, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + end, "<u4")
        out.append((ident, at, len(ids), ids.tobytes()))
        at += len(ids)
    return out


def test_odd_texts(spark, odd_docs, no_docs, vocabulary, scratch):
    encoder = bpe.encoder(spark, vocabulary)
    # Rows that share an id may stand in either order.
    docs = odd_docs.dropDuplicates(["doc_id"])
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    for end in (2, None):
        files = token_files.write_token_files(docs, encoder, os.path.join(scratch, str(end)), end=end)
        got = sorted(map(tuple, token_files.read_token_files(files).collect()))
        assert [(i, s, n, bytes(x)) for i, s, n, x in got] == plain(rows, vocabulary, [] if end is None else [end])
    files = token_files.write_token_files(odd_docs, encoder, os.path.join(scratch, "all"))
    assert token_files.read_token_files(files).count() == odd_docs.count()
    none = token_files.write_token_files(no_docs, encoder, os.path.join(scratch, "none"))
    assert token_files.read_token_files(none).count() == 0


def test_long_text_over_many_splits(spark, vocabulary, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SPLIT_CHUNKS", 1)
    docs = spark.createDataFrame([(None, "first"), (1, "word " * 200_000), (2, "last")], "doc_id long, text string")
    files = token_files.write_token_files(docs.coalesce(1), bpe.encoder(spark, vocabulary), scratch)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], vocabulary, [2])
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == expected


def test_document_token_files_query(spark, odd_dir, vocabulary):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())
    got = sorted(map(tuple, queries.document_token_files(spark, odd_dir).collect()))
    assert got == [(i, s, n, zlib.crc32(x)) for i, s, n, x in plain(rows, vocabulary, [2])]
