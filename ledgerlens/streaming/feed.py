"""Tables read as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import RAW_SCHEMAS


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed; see :func:`read_table_stream`."""
    return read_table_stream(spark, path, "pii_changes", max_files_per_trigger)


def read_table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream rows of ``table`` from a folder of Parquet files (or one local file).

    New files dropped into the folder are picked up by later micro-batches.
    A single local file is read through its folder with a name filter, since
    a file stream source watches folders.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
