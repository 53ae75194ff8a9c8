import random

import numpy as np
from brute import components, later_runs, repeats, shingle_set
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import RadixTrie, mark_copies
from ledgerlens.llm.lines import repeated_lines
from ledgerlens.llm.near_dedup import estimated_jaccard, near_copies, registers
from ledgerlens.llm.passages import repeated_passages


def _docs(spark, texts, parts=3):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)


def test_trie_keeps_one_terminal_per_string():
    trie, words = RadixTrie(max), [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b"a" * 99, b"a" * 98 + b"b", b""]
    terminals = [trie.insert(w, i) for i, w in enumerate(words)]
    for i, w in enumerate(words):
        same = [j for j, x in enumerate(words) if x == w]
        assert terminals[i] == [max(same), len(same)]


def test_copies_of_odd_rows(odd_docs, no_docs):
    rows = mark_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count() and mark_copies(no_docs).count() == 0
    for r in rows:
        same = [x for x in rows if (x.text or "") == (r.text or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(x.doc_id for x in same), len(same),
                                                     r.doc_id == max(x.doc_id for x in same))


def _near(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([4, 8, 60, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            own = list(base)
            for _ in range(rng.choice([0, 1, len(own) // 30])):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    return [*texts, "", None, "Word", "word", "a b", "A\tB"]


def test_near_copies_match_all_pairs(spark):
    for size, similarity in ((3, 85), (5, 80)):
        texts = _near(size)
        sets = {i: shingle_set(t, size) for i, t in enumerate(texts)}
        want = components(sets, similarity)
        got = near_copies(_docs(spark, texts), size=size, similarity=similarity).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
            i: (len(sets[i]), c, i == c) for i, c in want.items()}


def test_near_copies_far_from_the_middle_of_their_group(spark):
    rng = random.Random(8)
    base, texts = [f"w{i}" for i in range(150)], []
    for _ in range(25):
        # Made-up edits of one text: enough to leave its group, but pairs of them share most.
        edits = {rng.randrange(150): f"x{rng.random()}" for _ in range(rng.choice([2, 5, 7]))}
        for _ in range(3):
            own = edits | {rng.randrange(150): f"y{rng.random()}" for _ in range(rng.choice([0, 2, 4]))}
            texts.append(" ".join(own.get(i, w) for i, w in enumerate(base)))
    want = components({i: shingle_set(t, 3) for i, t in enumerate(texts)}, 85)
    assert 3 < len(set(want.values())) < len(texts)
    got = near_copies(_docs(spark, texts), size=3, similarity=85).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    assert near_copies(odd_docs).count() == odd_docs.count() and near_copies(no_docs).count() == 0


def test_register_estimate_is_close():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2 ** 63, 6000).astype(np.uint64) * np.uint64(2)
    a, b = registers(np.unique(pool[:5000])), registers(np.unique(pool[1000:]))
    assert abs(estimated_jaccard(a, b) - 4 / 6) < 0.15


def _passages(seed):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [prose(n) for n in (30, 45, 80, 300)]
    texts = [prose(rng.randrange(200)) + rng.choice(shared) + prose(rng.randrange(9)) + rng.choice(shared)
             + prose(rng.randrange(90)) for _ in range(60)]
    return [*texts, texts[0], shared[0], "a" * 500, "\x00" * 90, "\x00" * 95, None, ""]


def test_repeated_passages_match_brute_force(spark):
    for hot in (20_000, 3):
        texts = _passages(hot)
        for match in (40, 64):
            want = repeats(texts, match)
            for r in repeated_passages(_docs(spark, texts), match=match, hot=hot).collect():
                data, gone = (texts[r.doc_id] or "").encode(), want[r.doc_id]
                own = [False] * len(data)
                for a, b in r.removed:
                    own[a:b] = [True] * (b - a)
                assert own == gone and r.n_bytes == len(data)
                assert r.kept_bytes == bytes(x for x, g in zip(data, gone) if not g)


def test_long_unique_text_loses_only_its_repeats(spark):
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefgh", k=1_200_000))
    text += text[5000:5300]  # made up, with one repeat
    gone = repeats([text], 200)[0]
    edges = [i for i, (a, b) in enumerate(zip([False, *gone], [*gone, False])) if a != b]
    row = repeated_passages(_docs(spark, [text], 1)).first()
    assert [x for span in row.removed for x in span] == edges and len(edges) == 4


def test_passages_of_odd_rows(odd_docs, no_docs):
    got = repeated_passages(odd_docs)
    assert got.count() == odd_docs.count() and repeated_passages(no_docs).count() == 0
    assert got.where("doc_id in (9, 90)").agg(F.sum(F.length("kept_bytes"))).first()[0] == 0


def test_repeated_lines_match_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = ["\n".join(rng.choice(["a", "b", " a ", "", "c d"]) for _ in range(rng.randrange(9))) for _ in range(40)]
    want = later_runs(list(enumerate(texts)), 3)
    for r in repeated_lines(_docs(spark, texts)).collect():
        assert r.text == "\n".join(x for k, x in enumerate(texts[r.doc_id].split("\n")) if k not in want[r.doc_id])
        assert r.n_removed == len(want[r.doc_id])
    assert repeated_lines(odd_docs).count() == odd_docs.count() and repeated_lines(no_docs).count() == 0


def test_long_lines_repeat_alone_or_in_pairs(spark):
    rng = random.Random(5)
    pool = ["a", "b c", "ten chars.", "eleven char", " a line of more than twenty characters", ""]
    texts = ["\n".join(rng.choice([*pool, f"only {rng.random()}"]) for _ in range(rng.randrange(7))) for _ in range(60)]
    want = later_runs(list(enumerate(texts)), 3, 20)
    for r in repeated_lines(_docs(spark, texts)).collect():
        assert r.text == "\n".join(x for k, x in enumerate(texts[r.doc_id].split("\n")) if k not in want[r.doc_id])
        assert r.n_removed == len(want[r.doc_id])
