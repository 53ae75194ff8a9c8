"""Ready-to-run corpus jobs over a data folder.

Each function takes a session and a folder with the tables ``documents``,
``pages``, ``labels`` and ``embeddings`` as Parquet, applies one operator to a whole table and
returns a compact digest of its result.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (bpe, exact_dedup, html_text, lines, near_dedup, packing, passages, quality, token_files,
                            toxicity, vector_codes, warc, whitening)

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def vocabulary(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: what each record holds or refers to."""
    files = warc.write_archives(_table(spark, data_dir, "pages"), warc.archive_folder(spark))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(files).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by the group of near copies they belong to: 85 percent of three-word shingles shared."""
    return near_dedup.near_copies(_texts(spark, data_dir), size=3, similarity=85)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    return bpe.encode(_texts(spark, data_dir), vocabulary(), decoded=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in stretches of 200 bytes, and a digest of the rest."""
    return passages.repeated_passages(_texts(spark, data_dir)).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return (html_text.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("long")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without long lines, or runs of three or more lines, that an earlier place has."""
    return lines.repeated_lines(_texts(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_tokens(_texts(spark, data_dir), bpe.encoder(spark, vocabulary())).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by the group of identical texts they belong to; the largest id stays."""
    return exact_dedup.mark_copies(_texts(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a classifier that never saw a fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _texts(spark, data_dir).withColumn("held_out", held_out)
    model = toxicity.train(toxicity.labelled_sample(docs, _table(spark, data_dir, "labels").where(~held_out)))
    return toxicity.score(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality.grade(_texts(spark, data_dir)).select(
        "doc_id", *quality.MEASURES, base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, its error, and the error summed over each label."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = vector_codes.compress_vectors(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    # A label may be that of very many vectors: its rows are dealt to parts, each of which gets the label's total.
    dealt = coded.withColumn("part", F.pmod(F.xxhash64("vec_id", "code"), F.lit(256)))
    by_part = dealt.groupBy("label", "part").agg(F.sum("error").alias("error"))
    totals = by_part.groupBy("label").agg(F.sum("error").alias("label_error"))
    same = lambda a, b, *names: [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]
    spread = by_part.alias("p").join(totals.alias("t"), same("p", "t", "label")).select("p.label", "part", "label_error")
    return dealt.alias("d").join(spread.alias("s"), same("d", "s", "label", "part")).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written to binary files of token ids and read back: where each lies, and a checksum of its ids."""
    files = token_files.write_token_files(_texts(spark, data_dir), bpe.encoder(spark, vocabulary()),
                                          token_files.token_folder(spark))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, each scaled to unit variance."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(rows).select("vec_id", *whitening.ADDED)
