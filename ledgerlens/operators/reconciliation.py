"""Plans whose installments contradict the plan's terms or themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import AS_OF, parse_date
from ledgerlens.operators.ledger import ledger

FIRST_DUE_DAYS = 30
# Largest difference in dollars that is put down to rounding.
ROUNDING = 0.005


def plan_issues(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row ``plan_id, issue, affected`` per plan and kind of contradiction; a sound plan has none.

    * ``missing_number``: numbers from 1 to ``num_installments`` that no installment has
    * ``extra_installment``: installments with another number, or one that is taken
    * ``wrong_total``: 1 if the amounts due don't add up to what the plan repays
    * ``wrong_first_due``: first installments not due 30 days after the plan began
    * ``undated_payment``: paid installments without a valid payment date
    * ``stale_schedule``: installments still scheduled though their due date has come
    * ``unfounded_fee``: late fees on installments that never were late
    """
    terms = plans.select("plan_id", "num_installments", "total_repayable_usd",
                         parse_date("created_at").alias("created"))
    due = ledger(installments, as_of).withColumn("found", F.lit(True))
    number, status = F.col("installment_no"), F.coalesce("status", F.lit(""))
    planned = F.when(number.between(1, F.col("num_installments")), number)
    on_time = F.coalesce(F.col("due_date") == F.date_add("created", FIRST_DUE_DAYS), F.lit(False))
    found = (terms.join(due, "plan_id", "left")
             .groupBy("plan_id", "num_installments", "total_repayable_usd")
             .agg(F.count("found").alias("installments"),
                  F.count_distinct(planned).alias("numbers"),
                  F.coalesce(F.sum("amount_due_usd"), F.lit(0.0)).alias("amount"),
                  F.count_if((number == 1) & ~on_time).alias("wrong_first_due"),
                  F.count_if((status == "paid") & F.col("paid_date").isNull()).alias("undated_payment"),
                  F.count_if((status == "scheduled") & F.col("is_matured")).alias("stale_schedule"),
                  F.count_if((F.col("late_fee_usd") > 0) & ~F.col("is_defaulted")).alias("unfounded_fee")))
    off = F.abs(F.col("amount") - F.col("total_repayable_usd")) > ROUNDING
    counts = {"missing_number": F.col("num_installments") - F.col("numbers"),
              "extra_installment": F.col("installments") - F.col("numbers"),
              "wrong_total": off.cast("int"),
              **{c: F.col(c) for c in ("wrong_first_due", "undated_payment", "stale_schedule", "unfounded_fee")}}
    issues = F.array(*[F.struct(F.lit(name).alias("issue"), n.cast("long").alias("affected")) for name, n in counts.items()])
    return found.select("plan_id", F.inline(issues)).where(F.col("affected") > 0)


def with_standing(rows: DataFrame, plans: DataFrame, issues: DataFrame) -> DataFrame:
    """``rows`` of plans or installments with their plan's ``standing``: sound, disputed or, without a plan, orphaned."""
    disputed = issues.select("plan_id").distinct().withColumn("disputed", F.lit(True))
    known = (plans.select("plan_id").distinct().join(disputed, "plan_id", "left")
             .select("plan_id", F.when(F.col("disputed"), "disputed").otherwise("sound").alias("standing")))
    return (rows.join(known, "plan_id", "left")
            .select(*rows.columns, F.coalesce("standing", F.lit("orphaned")).alias("standing")))
