"""Readers for the raw tables.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers project onto the declared schema, so a scan reads
only the columns a query uses and typed filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types."""
    schema = RAW_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` under its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export with a header row under the declared schema.

    Blank cells read as NULL (CSV cannot tell ``''`` from a missing value;
    both normalise to NULL in the stored tables).  Surrounding spaces are
    kept, and ``NA`` is a value, never a null.
    """
    schema = RAW_SCHEMAS[name]
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
