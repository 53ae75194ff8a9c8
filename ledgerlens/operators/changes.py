"""Snapshots of the personal-data tables under a change feed, and table checks.

A table has no in-place UPDATE or DELETE here: a batch of changes produces the
next snapshot.  Per key the applicable change with the highest ``change_id`` wins,
whatever its timestamp; DELETE removes the key and INSERT or UPDATE sets the
row to the feed's full row image (an UPDATE of an unknown key adds it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import blank_to_null, parse_date
from ledgerlens.operators.audit import OPERATIONS
from ledgerlens.sources.schemas import (DATE_COLUMNS, OPTIONAL_COLUMNS, PRIMARY_KEYS, RAW_SCHEMAS, REFERENCES,
                                        ROW_IMAGE_COLUMN)


# Tables whose inserts and updates count only with a row image under their own key.  In the others, a change
# without an image leaves a row that holds nothing but its key.
IMAGE_REQUIRED = ("customers",)


def applicable_changes(changes: DataFrame, table: str) -> DataFrame:
    """Feed rows that can be applied to ``table``; the rest count as never sent."""
    rows = changes.where((F.col("target_table") == table) & F.col("operation").isin(*OPERATIONS))
    if table not in IMAGE_REQUIRED:
        return rows
    image_key = F.col(f"{ROW_IMAGE_COLUMN[table]}.{PRIMARY_KEYS[table]}")
    return rows.where((F.col("operation") == "DELETE") | (image_key == F.col("record_id")))


def latest_changes(changes: DataFrame, table: str) -> DataFrame:
    """The winning change per key of ``table``: ``record_id, change_id, operation, image``.

    ``max`` over a struct led by ``change_id`` is a plain aggregate, so its
    map-side partial step absorbs a key that changes very often.
    """
    image_col = ROW_IMAGE_COLUMN[table]
    return (applicable_changes(changes, table).groupBy("record_id")
            .agg(F.max(F.struct("change_id", "operation", F.col(image_col).alias("image"))).alias("w"))
            .select("record_id", "w.change_id", "w.operation", "w.image"))


def apply_changes(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """The next snapshot of ``table`` after the feed's changes to it.

    Repeated feed rows are harmless: the winner per key is the same row.
    Changes that cannot be applied are ignored; see :func:`applicable_changes`,
    and :func:`ledgerlens.operators.audit.quarantine_reasons`, which reports them.
    """
    key = PRIMARY_KEYS[table]
    columns = [f.name for f in RAW_SCHEMAS[table].fields]
    winners = latest_changes(changes, table)
    kept = snapshot.join(winners.select(F.col("record_id").alias(key)), key, "left_anti")
    upserts = (winners.where(F.col("operation").isin("INSERT", "UPDATE"))
               .select(*[(F.col("record_id") if c == key else F.col(f"image.{c}")).alias(c) for c in columns]))
    return kept.select(*columns).unionByName(upserts)


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Net INSERT, UPDATE and DELETE per key between two snapshots.

    A key in both with any column different (NULL equal to NULL) is an UPDATE;
    unchanged keys, and keys inserted then deleted, give no row.
    """
    others = [c for c in before.columns if c != key]
    b = before.select(key, F.lit(True).alias("_in_before"), *[F.col(c).alias(f"_b_{c}") for c in others])
    a = after.select(key, F.lit(True).alias("_in_after"), *[F.col(c).alias(f"_a_{c}") for c in others])
    same = reduce(lambda x, y: x & y, [F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")) for c in others], F.lit(True))
    joined = b.join(a, key, "full_outer")
    op = (F.when(F.col("_in_before").isNull(), F.lit("INSERT"))
          .when(F.col("_in_after").isNull(), F.lit("DELETE"))
          .when(~same, F.lit("UPDATE")))
    return joined.select(key, op.alias("operation")).where(F.col("operation").isNotNull())


def normalize_table(df: DataFrame, table: str) -> DataFrame:
    """``''`` to NULL in text columns and date text to dates; nothing else changes."""
    dates = set(DATE_COLUMNS.get(table, ()))
    out = []
    for f in df.schema.fields:
        if f.name in dates:
            out.append(parse_date(f.name).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(blank_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, every stored row included."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys, missing required values and orphan references per table, rule and column.

    Counts only; one row per violated (table, rule, column).  Missing means
    NULL, or ``''`` in a text column, in any column but the optional ones.
    """
    parts = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1)
               .agg(F.sum("n").alias("violation_count"))
               .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                       F.lit(key).alias("column_name"), "violation_count"))
        parts.append(dup)
        required = [f for f in df.schema.fields if f.name not in OPTIONAL_COLUMNS.get(name, ())]
        if required:
            missing = df.agg(*[F.count_if(
                F.col(f.name).isNull() | (F.col(f.name) == "") if isinstance(f.dataType, T.StringType)
                else F.col(f.name).isNull()).alias(f.name) for f in required])
            parts.append(missing.select(F.explode(F.array(*[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("violation_count"))
                for f in required])).alias("m"))
                .select(F.lit(name).alias("table_name"), F.lit("missing").alias("rule"),
                        "m.column_name", "m.violation_count"))
    for child, column, parent, parent_key in REFERENCES:
        if child in tables and parent in tables:
            orphans = (tables[child].where(F.col(column).isNotNull())
                       .join(tables[parent].select(F.col(parent_key).alias(column)), column, "left_anti")
                       .agg(F.count(F.lit(1)).alias("violation_count"))
                       .select(F.lit(child).alias("table_name"), F.lit("orphan").alias("rule"),
                               F.lit(column).alias("column_name"), "violation_count"))
            parts.append(orphans)
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.col("violation_count") > 0).withColumn("violation_count", F.col("violation_count").cast("bigint"))
