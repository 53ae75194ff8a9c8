"""Typed, de-duplicated views of the repayment ledger.

Installment rows can arrive twice with one ``installment_id``.  Every ledger
query counts such a row once.  The de-duplication shuffles the ledger by
``plan_id`` (copies share their plan), so the plan-level aggregates and the
join to ``plans`` that follow reuse that partitioning instead of shuffling the
ledger a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import AS_OF, is_defaulted, is_matured, parse_date


def typed_installments(installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Installments with parsed dates and the two flags every query uses.

    Adds ``is_defaulted`` (status exactly late, missed or written_off) and
    ``is_matured`` (due date on or before ``as_of``).  Rows are not yet
    de-duplicated, so filters can still be applied before the shuffle.
    """
    return (installments
            .withColumn("due_date", parse_date("due_date"))
            .withColumn("paid_date", parse_date("paid_date"))
            .withColumn("is_defaulted", is_defaulted("status"))
            .withColumn("is_matured", is_matured("due_date", as_of)))


def distinct_installments(typed: DataFrame, clustered: bool = False) -> DataFrame:
    """One row per ``installment_id``, partitioned by ``plan_id``.

    ``clustered`` says the input is already hash-partitioned (bucketed) by
    ``plan_id``, as written by the layout job; the de-duplication then runs
    without any shuffle.
    """
    if not clustered:
        typed = typed.repartition("plan_id")
    return typed.dropDuplicates(["plan_id", "installment_id"])


def ledger(installments: DataFrame, as_of: str = AS_OF, where: Column | None = None,
           clustered: bool = False, matured_only: bool = False, paid_only: bool = False) -> DataFrame:
    """Typed installments, optionally filtered, each ``installment_id`` once.

    ``matured_only`` and ``paid_only`` add filters on the raw text columns that
    the Parquet reader can evaluate against row-group statistics.  Strict
    ``yyyy-MM-dd`` text orders like the date it spells, so a matured
    installment always has ``due_date <= as_of`` as text; the typed filter in
    ``where`` still decides.
    """
    if matured_only:
        installments = installments.where(F.col("due_date") <= F.lit(as_of))
    if paid_only:
        installments = installments.where(F.col("paid_date").isNotNull() & (F.col("paid_date") != ""))
    typed = typed_installments(installments, as_of)
    if where is not None:
        typed = typed.where(where)
    return distinct_installments(typed, clustered)


def typed_plans(plans: DataFrame) -> DataFrame:
    """Plans with ``created_at`` parsed to a date (NULL when blank or invalid)."""
    return plans.withColumn("created_at", parse_date("created_at"))


def plan_counts(installments: DataFrame, as_of: str = AS_OF, clustered: bool = False) -> DataFrame:
    """Per plan: all, defaulted, matured and matured-defaulted installment counts.

    Aggregating the ledger to one row per plan before any join keeps the joins
    that follow at plan grain rather than installment grain.
    """
    return (ledger(installments, as_of, clustered=clustered)
            .groupBy("plan_id")
            .agg(F.count(F.lit(1)).alias("installments"),
                 F.count_if("is_defaulted").alias("defaulted"),
                 F.count_if("is_matured").alias("matured"),
                 F.count_if(F.col("is_matured") & F.col("is_defaulted")).alias("matured_defaulted")))
