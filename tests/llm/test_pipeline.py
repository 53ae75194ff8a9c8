import random

import pytest

import corpus_pipeline

FILTERS = [corpus_pipeline.drop_toxic, corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies,
           corpus_pipeline.cut_repeated_passages]


def _prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    a, b, c = map(_prose, range(3))
    docs = _docs(spark, [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (None, c), (4, "short"), (4, "short")])
    once = corpus_pipeline.drop_copies(spark, docs, "")
    want = [(1, a), (3, c), (4, "short"), (None, b)]
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=str) == sorted(want, key=str)
    cut = corpus_pipeline.cut_repeated_passages(spark, once, "")
    assert sorted(r.text for r in cut.collect()) == sorted(t for _, t in want)


def test_near_copies_keep_one_row_also_without_ids(spark):
    a, b, c, d = map(_prose, range(4))
    docs = _docs(spark, [(None, a), (None, b), (None, b + " end"), (7, c), (7, c + " end"), (7, d), (5, d + " end"),
                         (None, d + " close"), (None, "")])
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(got) == 5 and {(None, a), (5, d + " end"), (None, "")} < set(got)
    assert len({t for _, t in got} & {b, b + " end"}) == len({t for _, t in got} & {c, c + " end"}) == 1


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents with columns named like those that operators add; "vile" marks the toxic ones."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _prose(i, 60) + (" vile" if i % 4 == 0 else ""), 0, i, "s", True, -i) for i in range(400)]
    rows += [(900, rows[1][1], 0, 900, "s", False, 0), (901, None, 0, 901, None, None, None), (902, "", 0, 902, "s", True, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, score long, group_size string, "
                                       "kept boolean, row_number int")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 4 = 0 and doc_id < 900) toxic").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", FILTERS)
def test_filters_return_the_columns_they_got(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = stage(spark, docs, tables)
    assert got.dtypes == docs.dtypes
    before = {r.doc_id: r[3:] for r in docs.collect()}
    rows = got.collect()
    assert len(rows) > 290 and all(r[3:] == before[r.doc_id] for r in rows)


@pytest.mark.parametrize("stage", [*FILTERS, corpus_pipeline.pack])
def test_stages_take_an_empty_table(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    assert stage(spark, docs, tables).count() == 0


def test_whole_run_keeps_clean_texts_and_packs_them(spark, tables, vocabulary):
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = {r.doc_id for r in pieces}
    clean = {i for i in range(400) if i % 4}
    assert len(clean - kept) <= 6 and len(kept & set(range(0, 400, 4))) <= 6
    assert len(kept & {1, 900}) == 1
    assert all(r.offset + r.length <= 2048 for r in pieces)


def test_cuts_leave_real_replacement_characters(spark):
    shared = _prose(9, 60)
    docs = _docs(spark, [(1, "before \ufffd é " + shared), (2, shared + " after \ufffd")])
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got[1].startswith("before \ufffd é") and got[2].endswith("after \ufffd")
