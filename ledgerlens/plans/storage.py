"""Storage patterns shared by the batch jobs and the streams.

* **Versioned tables.**  A table is written to a fresh ``v=<version>`` folder
  and only then recorded in a small append-only version log.  Readers take the
  newest logged version, so a run stopped mid-write leaves the previous
  version readable and whole, and a rerun replaces it with identical content.
* **Idempotent appends.**  Rows keyed by ``id`` are appended to a table
  partitioned by day only if their id is not stored yet.  Copies of a change
  share their timestamp, hence their day, so the anti-join reads only the day
  partitions the new rows touch (dynamic partition pruning).
* **Keyed state.**  A snapshot kept under a change feed stores, per key, the
  ``change_id`` that set it and a tombstone for deletes, so a late or replayed
  change with a lower id never overwrites a newer one.  The state is split into
  parts by a hash of the key, each with a version of its own, so a batch reads
  and rewrites only the parts that hold its keys.

Old versions are kept; retention is left to the operator of the storage.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.changes import latest_changes
from ledgerlens.sources.schemas import PRIMARY_KEYS, RAW_SCHEMAS

VERSION_LOG = "_versions"


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return False
        raise


def new_version(spark: SparkSession, base: str, log_name: str = VERSION_LOG) -> int:
    """A version number above every logged one, whichever application wrote it."""
    log = f"{base.rstrip('/')}/{log_name}"
    newest = spark.read.parquet(log).agg(F.max("version")).first()[0] if path_exists(spark, log) else 0
    return max(time.time_ns(), (newest or 0) + 1)


def write_version(df: DataFrame, base: str, version: int | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``base``; return its folder.

    The data is committed first and the version log second, so the switch to
    the new version happens only once the new data is complete.
    """
    spark = df.sparkSession
    version = new_version(spark, base) if version is None else version
    path = f"{base.rstrip('/')}/v={version}_{time.time_ns()}"
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    (spark.createDataFrame([(version, path)], "version long, path string")
     .coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/{VERSION_LOG}"))
    return path


def current_version_path(spark: SparkSession, base: str) -> str | None:
    log = f"{base.rstrip('/')}/{VERSION_LOG}"
    if not path_exists(spark, log):
        return None
    row = spark.read.parquet(log).orderBy(F.desc("version"), F.desc("path")).select("path").first()
    return None if row is None else row.path


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest complete version of the table at ``base``, or None."""
    path = current_version_path(spark, base)
    return None if path is None else spark.read.parquet(path)


def append_new_ids(batch: DataFrame, path: str, day_column: str, key: str = "id", near: Column | None = None) -> None:
    """Append rows of ``batch`` whose ``key`` is not stored at ``path`` yet.

    ``path`` is partitioned by ``day_column``.  Safe to repeat: a replayed
    batch finds its rows already stored and appends nothing.  ``near`` is a
    condition that all stored copies of the batch's rows meet; without it, the
    days of the batch are searched.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        if near is None:
            stored = stored.join(fresh.select(day_column).distinct(), day_column, "left_semi")
        else:
            stored = stored.where(near)
        fresh = fresh.join(stored.select(key), key, "left_anti")
    fresh.write.mode("append").partitionBy(day_column).parquet(path)


STATE_COLUMNS = ["_change_id", "_deleted"]


def initial_state(snapshot: DataFrame) -> DataFrame:
    """Keyed state of a snapshot with no changes applied yet."""
    return (snapshot.withColumn("_change_id", F.lit(None).cast("bigint"))
            .withColumn("_deleted", F.lit(False)))


def merge_changes(state: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Apply feed rows to keyed state; a change wins only over an older one.

    Deletes become tombstones carrying their ``change_id``, so a late insert
    or update with a lower id cannot bring the key back.
    """
    key = PRIMARY_KEYS[table]
    columns = [f.name for f in RAW_SCHEMAS[table].fields]
    winners = latest_changes(changes, table)
    incoming = winners.select(
        *[(F.col("record_id") if c == key else F.col(f"image.{c}")).alias(c) for c in columns],
        F.col("change_id").alias("_change_id"),
        (F.col("operation") == "DELETE").alias("_deleted"))
    current = state.select(*columns, *STATE_COLUMNS)
    prior = current.select(F.col(key), F.col("_change_id").alias("_prior_id"))
    accepted = (incoming.join(prior, key, "left")
                .where(F.col("_prior_id").isNull() | (F.col("_change_id") > F.col("_prior_id")))
                .drop("_prior_id"))
    kept = current.join(accepted.select(key), key, "left_anti")
    return kept.unionByName(accepted)


PART_LOG = "_part_versions"

# Parts of a keyed state.  Fixed: stored parts would not match another number.
STATE_PARTS = 256


def _part(key: str):
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(STATE_PARTS)).cast("int")


def part_paths(spark: SparkSession, base: str) -> dict[int, str]:
    """The folder with the newest complete version of every part that has rows."""
    log = f"{base.rstrip('/')}/{PART_LOG}"
    if not path_exists(spark, log):
        return {}
    newest = spark.read.parquet(log).groupBy("part").agg(F.max(F.struct("version", "path")).alias("v"))
    return {r.part: r.path for r in newest.select("part", "v.path").collect()}


def read_state(spark: SparkSession, base: str, table: str, parts: set[int] | None = None) -> DataFrame | None:
    """The keyed state at ``base``, or only its ``parts``; None before the first batch."""
    paths = part_paths(spark, base)
    if not paths:
        return read_current(spark, base)  # a state from before it was split, if any
    chosen = [path for part, path in sorted(paths.items()) if parts is None or part in parts]
    schema = initial_state(spark.createDataFrame([], RAW_SCHEMAS[table])).schema
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def update_state(spark: SparkSession, base: str, table: str, snapshot: DataFrame, changes: DataFrame) -> None:
    """Merge a batch of changes into the keyed state at ``base``, which starts from ``snapshot``.

    All new parts are logged in one file once their data is complete, so a run
    stopped before leaves the state as it was, and a replayed batch merges to
    the same.
    """
    key, parts = PRIMARY_KEYS[table], None
    if part_paths(spark, base):
        parts = {r.part for r in latest_changes(changes, table).select(_part("record_id").alias("part")).distinct().collect()}
        if not parts:
            return
    state = read_state(spark, base, table, parts)
    merged = merge_changes(initial_state(snapshot) if state is None else state, changes, table)
    version = new_version(spark, base, PART_LOG)
    path = f"{base.rstrip('/')}/parts-{version}_{time.time_ns()}"
    merged.withColumn("part", _part(key)).repartition("part").write.partitionBy("part").parquet(path)
    written = spark.read.parquet(path).select("part").distinct()
    (written.select(F.lit(version).alias("version"), "part", F.concat(F.lit(f"{path}/part="), F.col("part")).alias("path"))
     .coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/{PART_LOG}"))


def visible(state: DataFrame, table: str) -> DataFrame:
    """The snapshot a reader sees: live rows, table columns only."""
    columns = [f.name for f in RAW_SCHEMAS[table].fields]
    return state.where(~F.col("_deleted")).select(*columns)
