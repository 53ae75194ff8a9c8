"""Vector compression and whitening against plain numpy, on vectors made up for the test."""

import hashlib
import os

import numpy as np
import pytest

from ledgerlens.llm import queries, vector_codes, whitening

SCHEMA = "vec_id long, label int, embedding array<double>, code string, component int"


def table(spark, vectors):
    """Rows with a hot label and columns named like the results."""
    return spark.createDataFrame([(i, None if i % 3 == 0 else i % 5, v, "own", 7) for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, np.round(rng.normal(size=8), 2).tolist()) for i in range(60)]
    rows += [(70 + i, rows[5][1]) for i in range(20)]  # copies
    rows += [(95, None), (96, [None] + [1.0] * 7), (97, [float("nan")] + [0.0] * 7), (98, [float("-inf")] + [0.0] * 7),
             rows[3], (99, [-0.0] * 8)]
    return table(spark, rows)


def whole(df):
    return sorted((r.vec_id, r.embedding) for r in df.collect()
                  if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding))


def plain_codes(rows, parts, entries, rounds, scale):
    steps = np.stack([np.floor(np.asarray(v, float) * scale).astype(np.int64) for _, v in rows])
    codes, books, errors = [], [], 0
    for part in np.split(steps, parts, axis=1):
        book = part[:entries].copy()
        for left in range(rounds, -1, -1):
            distances = ((part[:, None] - book[None]) ** 2).sum(2)
            near = distances.argmin(1)
            for k in set(near) if left else ():
                book[k] = part[near == k].sum(0) // (near == k).sum()
        codes.append(near)
        books.append(book)
        errors = errors + distances.min(1)
    return [bytes(c) for c in np.stack(codes, 1).astype(np.uint8)], errors.tolist(), np.stack(books)


@pytest.mark.parametrize("entries", [4, 16, 256])
def test_codes_are_those_of_trying_every_entry(odd_vectors, entries):
    coded, books = vector_codes.compress_vectors(odd_vectors, entries=entries)
    rows = whole(odd_vectors)
    codes, errors, expected = plain_codes(rows, 4, entries, 4, 1024)
    assert (books == expected).all()
    assert coded.columns == ["vec_id", "label", "component", "code", "error"]
    got = sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect())
    assert got == sorted((i, c, e) for (i, _), c, e in zip(rows, codes, errors))


def test_balls_find_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(8)
    points, entries = rng.integers(-9, 9, (3000, 3)).astype(float), rng.integers(-9, 9, (60, 3)).astype(float)
    balls = vector_codes.Balls(entries)
    index, distance = balls.nearest(points)
    for start in (np.zeros(3000, np.uint8), rng.integers(0, 60, 3000), index):
        again = balls.nearest(points, start)
        assert (again[0] == index).all() and (again[1] == distance).all()


def test_no_vectors(odd_vectors):
    for none in (odd_vectors.where("false"), odd_vectors.where("vec_id = 95")):
        coded, books = vector_codes.compress_vectors(none)
        assert coded.count() == 0 and books.size == 0
        assert whitening.whiten(none).count() == 0


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="between 4 and 8"):
        vector_codes.compress_vectors(table(spark, [(1, [0.0] * 4), (2, [0.0] * 8)]))


def test_whitened_vectors(odd_vectors):
    rows = whole(odd_vectors)
    x = np.stack([np.floor(np.asarray(v) * 256).astype(int) for _, v in rows])
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    centred = distinct - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    whitened = (x - total / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = whitening.whiten(odd_vectors)
    assert got.columns == ["vec_id", "label", "code", *whitening.ADDED]
    got = sorted(got.collect(), key=lambda r: (r.component, r.vec_id))
    assert len(got) == 4 * len(rows)
    for k in range(4):
        mine = got[k * len(rows):(k + 1) * len(rows)]
        assert {(r.component, r.n) for r in mine} == {(k + 1, n)}
        assert [r.deviation for r in mine] == ((n * x - total) ** 2).sum(1).tolist()
        value, expected = np.array([r.whitened for r in mine]), whitened[:, k]
        assert min(abs(value - expected).max(), abs(value + expected).max()) < 1e-9
        assert mine[0].explained == pytest.approx(values[::-1][k] / values.sum(), rel=1e-9)
        assert mine[0].identity_error < 1e-9


def test_components_without_variance_do_not_exist(spark):
    on_a_line = table(spark, [(i, [float(i), 2.0 * i, 1.0, 0.0]) for i in range(5)])
    assert {r.component for r in whitening.whiten(on_a_line).collect()} == {1}
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


@pytest.mark.parametrize("values", [[3.0] * 6, [9, 9, 9, 1, 1, 1], [5, 4, 3, 2, 1, 0], [1e9, 1, 1e-3, 0, 0, 0]])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))[0]
    v = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.leading_eigenpairs((v + v.T) / 2, 4)
    expected = [x for x in values[:4] if x > 1e-11 * values[0]]
    assert np.allclose(found, expected[:len(found)], rtol=1e-6) and len(found) >= len([x for x in expected if x > 1e-5 * values[0]])
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(v @ vectors.T, vectors.T * found, atol=1e-12 * values[0])


def test_compressed_vectors_query(spark, odd_dir):
    got = queries.compressed_vectors(spark, odd_dir).collect()
    source = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet"))
    labels = {r.vec_id: r.label for r in source.collect()}
    rows = whole(source)
    codes, errors, books = plain_codes(rows, 4, 256, 4, 1024)
    total = {}
    for (i, _), e in zip(rows, errors):
        total[labels[i]] = total.get(labels[i], 0) + e
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert sorted(map(tuple, got)) == [(i, c.hex(), e, total[labels[i]], digest)
                                       for (i, _), c, e in sorted(zip(rows, codes, errors))]
