import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, html_text, packing, quality, toxicity, warc


def _ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_tokenizer_and_decodes(odd_docs, no_docs, vocabulary):
    rows = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).collect()
    assert len(rows) == odd_docs.count() and bpe.encode(no_docs, vocabulary).count() == 0
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == _ids(vocabulary, r.text)
        assert r.decoded == (r.text or "") and r.score in ("kept", "x", None)
    both = bpe.encode(odd_docs.withColumn("decoded", odd_docs.n_words), vocabulary, decoded=True)
    assert sorted(map(str, both.select(*rows[0].__fields__).collect())) == sorted(map(str, rows))


def test_word_borders_never_change_ids(vocabulary):
    rng, encoder = random.Random(2), bpe.Encoder(vocabulary)
    texts = ["".join(rng.choice(["a", "it's", "'s", " ", "  ", "\n", "\t", "é", "7", "...", " ", "　", "\x1c"])
                     for _ in range(rng.randrange(30))) for _ in range(2000)]
    for t, got in zip(texts, encoder(texts)):
        first, *rest = bpe.split_words(t)
        want = encoder.tokenizer.encode(t, add_special_tokens=False).ids
        assert got.tolist() == want, repr(t)
        assert b"".join(encoder.words([first, *[" " + w for w in rest]])) == np.array(want, "<u4").tobytes(), repr(t)


def test_words_encoded_at_once_equal_single_ones(vocabulary):
    rng, encoder = random.Random(4), bpe.Encoder(vocabulary)
    words = [first + "".join(rng.choice(["a", "it", "'s", "é", "7", "...", "\n", "\x1c", "　", " b", "<|endoftext|>", "漢"])
                             for _ in range(rng.randrange(1, 6))) for first in ("", " ", "  ") for _ in range(2000)]
    assert encoder.table(pa.array(words)).to_pylist() == encoder.words(words)


def test_very_long_white_space_is_encoded(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    for text in ("a" + " " * 1_100_000 + "b", "\n" * 1_100_000, "a \t" + " " * 99_990 + "b"):
        assert next(encoder([text])).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_closest_fill_is_optimal():
    rng = random.Random(3)
    for _ in range(200):
        counts, capacity = Counter(rng.randrange(1, 30) for _ in range(rng.randrange(1, 8))), 30
        fill = packing.closest_fill(counts, capacity)
        assert all(0 < k <= counts[n] for n, k in fill.items())
        sums = {max(counts)}
        left = counts - Counter([max(counts)])
        for n in left.elements():
            sums |= {s + n for s in sums if s + n <= capacity}
        assert sum(n * k for n, k in fill.items()) == max(sums)


def test_packing_covers_every_token_once(odd_docs, no_docs, vocabulary, spark):
    rows = packing.pack_tokens(odd_docs, bpe.encoder(spark, vocabulary), window=64).collect()
    assert packing.pack_tokens(no_docs, bpe.encoder(spark, vocabulary)).count() == 0
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc in odd_docs.groupBy("doc_id").count().where("count = 1").select("doc_id").collect():
        pieces = sorted(by_doc[doc[0]], key=lambda r: r.start)
        text = odd_docs.where(odd_docs.doc_id == doc[0]).first().text
        assert b"".join(p.ids for p in pieces) == np.array([*_ids(vocabulary, text), 1], "<u4").tobytes()
        assert [p.start for p in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at and p.length == len(p.ids) // 4
            at += p.length
        assert at <= 64


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<nav><a href="/">Home</a></nav><header>Site name</header><div class="cookie-notice">We use cookies, lots of them.</div>
%s<aside>Read this other story too</aside><div id="comments"><p>First! A long comment by a reader of this page.</p></div>
<form><label>Mail</label></form><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("body", [
    "<article><h1>Head  &amp; more</h1><p>One <b>bold</b>\n word.<p>El.</p><div class=ad>Buy now</div><p>Two</p></article>",
    "<div><h1>Head  &amp; more</h1><p>One <b>bold</b>\n word.<p>El.</p><p>Two</p></div>",
    "<main><script>var t='</p>';</script><h1>Head &#38; more</h1>One bold word.<br><p>El.</p><ul><li>Two</ul></main>",
])
def test_main_text(body):
    assert html_text.main_text(PAGE % body) == "Head & more\nOne bold word.\nEl.\nTwo"


LONG = ["A made-up first paragraph of the story, long enough to count as text.",
        "A second one goes on about the same matter for quite a while.",
        "The third one comes after the advert and is as long as the others."]


@pytest.mark.parametrize("body", [
    "<div><p>%s</p><div class=ad>Buy now</div><p>%s</p><aside>Read on</aside><form>Mail</form><p>%s</p></div>",
    "<div class='page has-sidebar'><div class='post comment-status-open'><p>%s<p>%s<p>%s</div></div>",
    "<div class='widget'><p>%s</p><p>%s</p><p>%s</p></div>",
    "<ul><li>Home<li>News<li>Sport<li>Help</ul><hr><p>%s<p>%s<p>%s<ul><li>Terms<li>Jobs<li>Press<li>Shop</ul>",
])
def test_article_without_its_own_element_stays_whole(body):
    text = html_text.main_text("<body><nav>Menu</nav>" + body % tuple(LONG) + "<footer>End</footer></body>")
    lines = text.split("\n")
    assert [x for x in lines if x in LONG] == LONG
    # At most two short lines on either side share a window with the text.
    assert not {"Menu", "Buy now", "Read on", "Mail", "End", "Home", "News", "Press", "Shop"} & set(lines)


TALK = "<p>" + "A made-up comment that goes on and on about nothing much. " * 20 + "</p>"


@pytest.mark.parametrize("body, text", [
    # Comments and adverts stay out however long they are, inside the article or beside it.
    ("<article><h1>Head</h1><p>Short news.</p><div class=comments>%s</div></article>" % TALK, "Head\nShort news."),
    ("<article><p>Short news of today.</p><div class='ad-slot'>%s</div></article>" % TALK, "Short news of today."),
    ("<div><h1>Head</h1><p>%s</p></div><section id=comments>%s</section>" % (LONG[0], TALK), "Head\n" + LONG[0]),
    # A class counts as a whole, not for a word in it.
    ("<article><p>Shares fell.</p><p class='share-price'>12.50</p><div class='ad-hoc'>An ad hoc note.</div></article>",
     "Shares fell.\n12.50\nAn ad hoc note."),
    # A longer teaser is not the article.
    ("<article><h1>Head</h1><p>%s</p></article><article class=teaser><h2>Next</h2>%s</article>" % (LONG[0], TALK),
     "Head\n" + LONG[0]),
    ("<article><h1>Head</h1><p>%s</p></article><article><h2>Next</h2>%s</article>" % (LONG[0], TALK), "Head\n" + LONG[0]),
    # What wraps the whole page is no form, and many empty blocks don't end an article.
    ("<form><div><h1>Head</h1><p>%s</p></div></form>" % LONG[0], "Head\n" + LONG[0]),
    ("<article><p>One.</p>" + "<aside>Read on</aside>" * 9 + "<p>Two.</p></article>", "One.\nTwo."),
])
def test_article_without_what_surrounds_it(body, text):
    page = "<body><header><h1>Site</h1></header><nav>Menu</nav>%s<footer>End</footer></body>"
    assert html_text.main_text(page % body) == text


def test_unclosed_tags_take_linear_time():
    began = time.process_time()
    assert html_text.main_text("<ul>" + "<li>one <b>x</i>" * 20_000).startswith("one x\none x")
    assert time.process_time() - began < 1


def test_pages_of_odd_rows(odd_docs, no_docs):
    pages = odd_docs.withColumnRenamed("text", "html").withColumnRenamed("score", "text")
    assert html_text.extract_text(pages).count() == pages.count()
    assert html_text.main_text("plain < text & more") == "plain < text & more"
    assert html_text.main_text("<div><p></p></div>") == ""


def test_archives_round_trip(spark, odd_docs, no_docs, scratch):
    pages = odd_docs.selectExpr("doc_id page_id", "text html", "score url", "n_words")
    files = warc.write_archives(pages, scratch)
    for split in (100, 1 << 20):
        got = warc.read_archives(files, split_bytes=split).collect()
        assert len(got) == pages.count()
        want = Counter((f"urn:page:{p.page_id}", hashlib.sha256((p.html or "").encode()).hexdigest(),
                        len((p.html or "").encode())) for p in pages.collect())
        assert Counter((r.record_id, r.payload_digest, r.payload_bytes) for r in got) == want
        assert [(r.record_id, r.refers_to) for r in got if r.record_type == "revisit"] == [("urn:page:90", "urn:page:9")]
    assert warc.read_archives(warc.write_archives(no_docs.selectExpr("doc_id page_id", "text html", "score url"),
                                                  scratch)).count() == 0


def test_archives_are_read_once_and_in_parallel(spark, scratch):
    pages = spark.range(4000).selectExpr("id page_id", "repeat(sha2(string(id), 256), 1 + id % 40) html", "null url")
    files = warc.write_archives(pages.coalesce(1), scratch)
    path, size = files.select("path", "n_bytes").first()
    split = size // 7
    assert warc.read_archives(files, split_bytes=split).rdd.getNumPartitions() == 8
    data, fetched, found = open(path.removeprefix("file:"), "rb").read(), [], 0
    for start in range(0, size, split):
        end = min(size, start + split)
        read = warc.Buffered(lambda at, n: fetched.append(n) or data[at:at + n], size, end)
        found += len(list(warc.records_from(read, start, end)))
    assert found == 4000 and sum(fetched) < 2 * size


def test_false_magic_is_no_record():  # made-up bytes between the records
    raw = warc._member(warc._record("a", "response", None, None, "0", 3, b"abc"))
    data = warc.MAGIC + b"junk" + warc.MAGIC + raw + raw + warc._member(b"no record")
    read = lambda at, n: data[at:at + n]
    assert len(list(warc.records_from(read, 0, len(data)))) == 2
    assert len(list(warc.records_from(read, 11, len(data)))) == 1


def test_quality_measures_match_plain_counts(odd_docs, no_docs):
    rows = quality.grade(odd_docs).collect()
    assert len(rows) == odd_docs.count() and quality.grade(no_docs).count() == 0
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        again = {k for i, w in enumerate(windows) if count[w] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in r.text or "")


def test_rule_order_never_changes_verdicts():
    texts = ["word " * 50, "SHOUT IT " * 20, "a b c", " ".join(f"fine words {i} here" for i in range(20))]
    order = quality.order_rules(texts)
    assert sorted(order) == sorted(quality.RULES)
    verdict = lambda t: any(quality.RULES[n](quality.Measures(t)) for n in order)
    assert [verdict(t) for t in texts] == [True, True, True, False]


def test_training_rows_are_drawn_before_texts_are_read(spark):
    docs = spark.createDataFrame([(i % 90, f"text {i}", "x") for i in range(100)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2 if i < 80 else None) for i in range(100)] + [(None, 1)],
                                   "doc_id long, toxic int")
    sample = toxicity.labelled_sample(docs, labels, rows=20)
    drawn = {r.doc_id: r.toxic for r in sample.collect()}
    assert len(drawn) == 20 and all(t == i % 2 and i < 80 for i, t in drawn.items())
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_toxicity_learns_and_handles_odd_rows(spark, odd_docs, no_docs):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for i in range(1500):  # made-up texts: "vile" marks the toxic ones
        text, toxic = [word() for _ in range(40)], int(rng.random() < 0.3)
        if toxic:
            text[rng.randrange(40)] = "vile"
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id % 5 != 0"))
    held = toxicity.score(docs.where("doc_id % 5 = 0"), model).collect()
    assert sum(r.toxic == r.predicted for r in held) > 0.95 * len(held)
    assert toxicity.score(odd_docs, model).count() == odd_docs.count()
    assert toxicity.score(no_docs, toxicity.train(docs.where("false"))).count() == 0
