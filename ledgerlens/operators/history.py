"""What the change feed did to single customer records, and its erasure.

Auditors see which columns a write altered, never their values.  Erasure takes
the personal data of deleted customers out of every table that has a copy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import DEFAULT_ACTOR
from ledgerlens.functions.lineage import cut_lineage
from ledgerlens.operators.changes import applicable_changes
from ledgerlens.sources.schemas import CUSTOMERS

# Change ids per slice.  One customer's changes are put in order slice by slice, however many there are.
SLICE = 100_000


def customer_change_history(customers: DataFrame, changes: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Each change to a customer with its version number and the names of the columns it altered.

    ``customers`` is the table before the feed.  ``changed_columns`` is ``''``
    if nothing differs, and null for a DELETE or a record that didn't exist
    before.  Only the last record of each slice of the feed is passed on to the
    next, so a customer with very many changes is spread over many tasks.
    """
    columns = CUSTOMERS.fieldNames()
    key = ["customer_id", "slice"]
    rows = (applicable_changes(changes, "customers")
            .select("change_id", F.col("record_id").alias("customer_id"), "changed_at",
                    F.coalesce("actor", F.lit(DEFAULT_ACTOR)).alias("actor"), "operation",
                    F.when(F.col("operation") != "DELETE", F.col("customer_row")).alias("record"),
                    F.floor(F.col("change_id") / F.lit(slice_size)).alias("slice"))
            .repartition(*key).dropDuplicates([*key, "change_id"]))
    # The record as given counts as a slice before all others.
    given = customers.select("customer_id", F.lit(None).cast("long").alias("slice"), F.lit(0).cast("long").alias("writes"),
                             F.struct(*columns).alias("record"))
    ends = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("writes"),
                                   F.max(F.struct("change_id", "record")).getField("record").alias("record")))
    slices = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("slice"))
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    passed_on = (given.unionByName(ends)
                 .select(*key, F.coalesce(F.sum("writes").over(earlier), F.lit(0)).alias("versions_before"),
                         F.lag("record").over(slices).alias("record_before"))
                 .where(F.col("slice").isNotNull()))
    within = Window.partitionBy(*key).orderBy("change_id")
    placed = rows.withColumns({"place": F.row_number().over(within), "previous": F.lag("record").over(within)})
    before = F.when(F.col("place") == 1, F.col("record_before")).otherwise(F.col("previous"))
    altered = F.concat_ws(",", *[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"record.{c}")), F.lit(c)) for c in columns])
    return (placed.join(passed_on, key).withColumn("before", before)
            .select("change_id", "customer_id", (F.col("versions_before") + F.col("place")).alias("version"), "changed_at",
                    "actor", "operation",
                    F.when(F.col("before").isNotNull() & F.col("record").isNotNull(), altered).alias("changed_columns")))


def deleted_customers(changes: DataFrame) -> DataFrame:
    """Ids of customers whose last applicable change is a DELETE."""
    return (applicable_changes(changes, "customers").groupBy(F.col("record_id").alias("customer_id"))
            .agg(F.max_by("operation", "change_id").alias("last")).where(F.col("last") == "DELETE").select("customer_id"))


@dataclass
class Erasure:
    """Tables without the personal data of deleted customers, and what was removed for each of them."""

    customers: DataFrame
    payment_instruments: DataFrame
    pii_changes: DataFrame
    removed: DataFrame


def erase_deleted_customers(customers: DataFrame, instruments: DataFrame, changes: DataFrame) -> Erasure:
    """Remove deleted customers from the party tables and from the row images of the change feed.

    A change is about a customer if one of its images names them or it is a
    write to their record.  It stays in the feed without images, so the audit
    log doesn't change.  Only ids are compared; whole feed rows meet nothing but
    the ids of the changes to clear.
    """
    erased = cut_lineage(deleted_customers(changes))
    named = F.array(F.col("customer_row.customer_id"), F.col("instrument_row.customer_id"),
                    F.when(F.col("target_table") == "customers", F.col("record_id")))
    has_image = F.col("customer_row").isNotNull() | F.col("instrument_row").isNotNull()
    about = cut_lineage(changes.where(has_image).select("change_id", F.explode(F.array_distinct(named)).alias("customer_id"))
                        .join(erased, "customer_id", "left_semi").distinct())
    cleared = about.select("change_id").distinct().withColumn("cleared", F.lit(True))
    feed = changes.join(cleared, "change_id", "left")
    for image in ("customer_row", "instrument_row"):
        feed = feed.withColumn(image, F.when(F.col("cleared").isNull(), F.col(image)))
    counts = [about.groupBy("customer_id").agg(F.count(F.lit(1)).alias("images_removed")),
              instruments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("instruments_removed"))]
    removed = reduce(lambda left, right: left.join(right, "customer_id", "left"), counts, erased)
    return Erasure(customers.join(erased, "customer_id", "left_anti").select(*customers.columns),
                   instruments.join(erased, "customer_id", "left_anti").select(*instruments.columns),
                   feed.select(*changes.columns),
                   removed.select("customer_id", *[F.coalesce(c, F.lit(0)).alias(c)
                                                   for c in ("instruments_removed", "images_removed")]))
