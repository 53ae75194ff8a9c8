"""Losses to expect from installments that aren't due yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import AS_OF
from ledgerlens.operators.ledger import ledger, typed_plans
from ledgerlens.operators.repayment import months_on_book


def loss_forecast(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Vintage curves completed with installments still to come, and the loss to provision for those.

    An open installment counts as defaulted to the share that matured ones of
    the same month on book did, over all cohorts; where no cohort has reached
    that month, to the share of all matured ones.  The ledger is summed up per
    cohort and month first, so rates and running totals are worked out on one
    row per pair of calendar months, however large the ledger.
    """
    due = ledger(installments, as_of, where=F.col("due_date").isNotNull())
    cohorts = typed_plans(plans).where(F.col("created_at").isNotNull()).select("plan_id", "created_at")
    defaulted, matured, amount = F.col("is_defaulted"), F.col("is_matured"), F.col("amount_due_usd")
    still_open = ~defaulted & ~matured & ~F.coalesce(F.col("status") == "paid", F.lit(False))
    months = (due.join(cohorts, "plan_id")
              .groupBy(F.date_format("created_at", "yyyy-MM").alias("cohort_month"),
                       months_on_book("due_date", "created_at").alias("months_on_book"))
              .agg(F.count(F.lit(1)).alias("due"),
                   F.count_if(defaulted).alias("defaults"),
                   F.count_if(matured).alias("matured"),
                   F.count_if(matured & defaulted).alias("matured_defaults"),
                   F.count_if(~matured).alias("unmatured_installments"),
                   F.count_if(still_open).alias("open"),
                   F.coalesce(F.sum(F.when(~matured & defaulted, amount)), F.lit(0.0)).alias("lost_amount"),
                   F.coalesce(F.sum(F.when(still_open, amount)), F.lit(0.0)).alias("open_amount")))

    def default_share(over):
        return F.sum("matured_defaults").over(over) / F.nullif(F.sum("matured").over(over), F.lit(0))

    share = F.coalesce(default_share(Window.partitionBy("months_on_book")), default_share(Window.partitionBy(F.lit(0))),
                       F.lit(0.0))
    so_far = (Window.partitionBy("cohort_month").orderBy("months_on_book")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (months.withColumn("share", share)
            .withColumn("installments_due", F.sum("due").over(so_far))
            .withColumn("expected_defaults", F.sum(F.col("defaults") + F.col("open") * F.col("share")).over(so_far))
            .select("cohort_month", "months_on_book", "installments_due",
                    (F.col("expected_defaults") / F.col("installments_due")).alias("expected_default_rate"),
                    "unmatured_installments",
                    (F.col("lost_amount") + F.col("open_amount") * F.col("share")).alias("expected_loss")))
