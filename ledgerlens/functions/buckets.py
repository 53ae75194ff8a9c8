"""Intermediate tables stored in hash buckets, so that joins leave them where they are.

An iterative job joins the same large table in every round.  Stored in buckets
on the join keys, that table is read in place and only the other, smaller side
is shuffled to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import checkpoint_dir

# Spark's own default limit of spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000

# Fewer rows than this aren't worth a file and a task of their own in every round.
BUCKET_ROWS = 50_000


class BucketStore:
    """Bucketed tables that live as long as a ``with`` block.

    They are managed tables of a database of their own, placed in the shared
    checkpoint folder, so they survive lost executors.  Leaving the block drops
    the database with its files; a result needed later must be stored elsewhere
    before.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self.spark = spark
        self.buckets = min(MAX_BUCKETS, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.database = f"ledgerlens_{uuid.uuid4().hex}"

    def __enter__(self) -> BucketStore:
        location = f"{checkpoint_dir(self.spark).rstrip('/')}/{self.database}"
        self.spark.sql(f"CREATE DATABASE {self.database} LOCATION '{location}'")
        return self

    def __exit__(self, *error) -> None:
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")

    def fit(self, rows: int) -> None:
        """Use no more buckets from now on than tables of about ``rows`` rows fill."""
        self.buckets = max(1, min(self.buckets, -(-rows // BUCKET_ROWS)))

    def put(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Store ``rows`` in one file per bucket of ``keys`` and read them back."""
        name = f"{self.database}.t{uuid.uuid4().hex}"
        rows.repartition(self.buckets, *keys).write.bucketBy(self.buckets, *keys).saveAsTable(name)
        return self.spark.table(name)
