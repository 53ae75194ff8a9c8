"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; it is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, exact_dedup, near_dedup, packing, passages, toxicity
from ledgerlens.llm.common import stored
from ledgerlens.llm.queries import vocabulary


def _with(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with its columns ``used``, and all others out of the way in one: operators add columns of any name."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("others"))


def _as_before(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """``rows`` with the columns of ``docs``; the counterpart of :func:`_with`."""
    return rows.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents the toxicity classifier accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(toxicity.labelled_sample(docs, labels))
    return _as_before(toxicity.score(_with(docs, "text"), model).where("predicted = 0"), docs, "text")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts, also where rows share an id or have none."""
    kept = exact_dedup.mark_copies(_with(docs, "doc_id", "text")).where("kept")
    # Grouped by the digest's bytes, not its text: the join's partitions stay free to be split when one is large.
    once = kept.withColumn("digest", F.unhex("text_sha256")).dropDuplicates(["digest"])
    return _as_before(once, docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    The smallest id stays.  Rows are told apart by a number of their own, as ids may repeat or be null.
    """
    rows = stored(_with(docs, "doc_id", "text").withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    groups = (near_dedup.near_copies(rows.select("row_number", "text"), ident="row_number")
              .select(F.col("doc_id").alias("row_number"), "component_id"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_number")
    kept = (rows.select("row_number", "doc_id").join(groups, "row_number").groupBy("component_id")
            .agg(F.min(place).alias("first")).select(F.col("first.row_number").alias("row_number")))
    return _as_before(rows.join(kept, "row_number", "left_semi"), docs, "doc_id", "text")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without stretches of 200 bytes that occur elsewhere; emptied ones go.

    A cut may fall inside a character; what is left of it is dropped.
    """
    cut = passages.repeated_passages(_with(docs, "text", "n_chars"), as_text=True)
    whole = F.size("removed") == 0
    rows = (cut.where(whole | (F.length(F.trim("kept_text")) > 0))
            .withColumn("text", F.when(whole, F.col("text")).otherwise(F.col("kept_text")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))
    return _as_before(rows, docs, "text", "n_chars")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048, a row per piece of a document."""
    return packing.pack_tokens(docs, bpe.encoder(spark, vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
