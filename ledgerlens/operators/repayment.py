"""Repayment analytics over the installment ledger.

Each operator takes raw ``plans`` / ``installments`` (and ``merchants``)
DataFrames as they arrive, with dates as ISO text, and returns a result
DataFrame.  Defaulted means a status of exactly ``late``, ``missed`` or
``written_off``; matured means a due date on or before ``as_of``.  Installment
rows repeated under one ``installment_id`` count once.

Plans are joined at plan grain wherever the result allows it, and global ranks
run only over one row per merchant, so no step funnels the ledger into a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import AS_OF, ratio_half_up
from ledgerlens.operators.ledger import ledger, plan_counts, typed_plans

VINTAGE_COLUMNS = ["cohort_month", "months_on_book", "installments_due", "cumulative_default_rate"]


def months_on_book(due: str, created: str):
    return ((F.year(due) - F.year(created)) * 12 + (F.month(due) - F.month(created))).cast("int")


def _vintage(plans: DataFrame, installments: DataFrame, as_of: str, by: list[str]) -> DataFrame:
    matured = (ledger(installments, as_of, where=F.col("is_matured"), matured_only=True)
               .select("plan_id", "due_date", "is_defaulted"))
    cohorts = (typed_plans(plans)
               .where(F.col("created_at").isNotNull())
               .select("plan_id", "created_at", *by))
    per_month = (matured.join(cohorts, "plan_id")
                 .groupBy(*by,
                          F.date_format("created_at", "yyyy-MM").alias("cohort_month"),
                          months_on_book("due_date", "created_at").alias("months_on_book"))
                 .agg(F.count(F.lit(1)).alias("due"),
                      F.count_if("is_defaulted").alias("defaults")))
    running = (Window.partitionBy(*by, "cohort_month").orderBy("months_on_book")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_month
            .withColumn("installments_due", F.sum("due").over(running))
            .withColumn("cumulative_defaults", F.sum("defaults").over(running))
            .select(*by, "cohort_month", "months_on_book", "installments_due",
                    ratio_half_up("cumulative_defaults", "installments_due")
                    .alias("cumulative_default_rate")))


def vintage_curve(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Cumulative default rate of matured installments by origination month and months on book.

    ``months_on_book`` is 12 x the year difference plus the month difference of
    due date and plan creation, ignoring days.  ``installments_due`` is the
    running count of matured installments of the cohort up to that month, and
    the rate is running defaults over it, rounded half up to 4 places.
    """
    return _vintage(plans, installments, as_of, [])


def merchant_vintage_curve(plans: DataFrame, installments: DataFrame,
                           merchant_id: int | DataFrame | None = None,
                           as_of: str = AS_OF) -> DataFrame:
    """The vintage curve of one merchant's plans; ``None`` means every plan.

    ``merchant_id`` may also be a one-column DataFrame of merchant ids, which
    selects the plans by a semi-join without bringing the id to the driver.
    """
    if merchant_id is None:
        chosen = plans
    elif isinstance(merchant_id, DataFrame):
        chosen = plans.join(merchant_id.select("merchant_id"), "merchant_id", "left_semi")
    else:
        chosen = plans.where(F.col("merchant_id") == F.lit(merchant_id))
    return _vintage(chosen, installments, as_of, [])


def all_merchant_vintage_curves(plans: DataFrame, installments: DataFrame,
                                as_of: str = AS_OF) -> DataFrame:
    """Every merchant's vintage curve in one pass, keyed by ``merchant_id``."""
    return _vintage(plans, installments, as_of, ["merchant_id"])


def missed_streaks(installments: DataFrame) -> DataFrame:
    """Every run of consecutive defaulted installment numbers within a plan.

    A non-defaulted installment or a missing number ends a run.  Two rows of
    one plan with the same number count once if either is defaulted.  Runs are
    found as islands: ``installment_no - row_number()`` is constant along a run.
    """
    defaulted = (ledger(installments, where=F.col("is_defaulted"))
                 .select("plan_id", "installment_no")
                 .where(F.col("installment_no").isNotNull())
                 .distinct())
    in_plan = Window.partitionBy("plan_id").orderBy("installment_no")
    return (defaulted
            .withColumn("island", F.col("installment_no") - F.row_number().over(in_plan))
            .groupBy("plan_id", "island")
            .agg(F.count(F.lit(1)).alias("streak_length"),
                 F.min("installment_no").alias("start_no"),
                 F.max("installment_no").alias("end_no"))
            .select("plan_id", "streak_length", "start_no", "end_no"))


def longest_missed_streak(plans: DataFrame, installments: DataFrame) -> DataFrame:
    """Each plan's longest run of defaulted installments, or 0 with NULL bounds.

    Ties in length go to the run that starts first.  Every plan appears,
    including plans without installments.
    """
    longest_first = Window.partitionBy("plan_id").orderBy(F.desc("streak_length"), "start_no")
    best = (missed_streaks(installments)
            .withColumn("pick", F.row_number().over(longest_first))
            .where(F.col("pick") == 1))
    return (plans.select("plan_id").join(best, "plan_id", "left")
            .select("plan_id",
                    F.coalesce("streak_length", F.lit(0)).cast("bigint").alias("longest_missed_streak"),
                    F.col("start_no").alias("streak_start_installment_no"),
                    F.col("end_no").alias("streak_end_installment_no")))


def daily_collections(plans: DataFrame, installments: DataFrame) -> DataFrame:
    """Cash collected per merchant and calendar day.

    An installment counts when it has a paid date, whatever its status; a
    missing amount counts as 0.  The map-side partial aggregate absorbs a
    merchant that carries a large share of the plans.
    """
    paid = (ledger(installments, where=F.col("paid_date").isNotNull(), paid_only=True)
            .select("plan_id", "paid_date", "paid_amount_usd"))
    return (paid.join(plans.select("plan_id", "merchant_id"), "plan_id")
            .groupBy("merchant_id", "paid_date")
            .agg(F.sum(F.coalesce("paid_amount_usd", F.lit(0.0))).alias("collected_that_day")))


def rolling_collections(plans: DataFrame, installments: DataFrame, window_days: int = 30) -> DataFrame:
    """Trailing ``window_days`` calendar-day cash collected, on each day with payments.

    The frame is a numeric range over day numbers, so days without payments
    still fall inside it.  The window runs per merchant over already-daily
    rows, so a partition holds at most one row per calendar day.
    """
    days = (Window.partitionBy("merchant_id").orderBy(F.unix_date("paid_date"))
            .rangeBetween(-(window_days - 1), 0))
    return (daily_collections(plans, installments)
            .withColumn("rolling_30d_collected", F.sum("collected_that_day").over(days)))


def _merchant_counts(merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                     as_of: str) -> DataFrame:
    per_merchant = (plan_counts(installments, as_of)
                    .join(plans.select("plan_id", "merchant_id"), "plan_id")
                    .groupBy("merchant_id")
                    .agg(*[F.sum(c).alias(c) for c in
                           ("installments", "defaulted", "matured", "matured_defaulted")]))
    counts = merchants.select("merchant_id", "name").join(per_merchant, "merchant_id", "left")
    return counts.fillna(0, subset=["installments", "defaulted", "matured", "matured_defaulted"])


def merchant_delinquency(merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                         as_of: str = AS_OF) -> DataFrame:
    """Naive and seasoned default rate of every merchant.

    Naive is defaulted over all installments.  Seasoned divides all defaults,
    whatever their due date, by matured installments, so it can exceed 1 (see
    :func:`matured_merchant_delinquency` for the consistent variant).  An
    undefined rate is 0.0.
    """
    return (_merchant_counts(merchants, plans, installments, as_of)
            .select("merchant_id", "name",
                    ratio_half_up("defaulted", "installments", when_undefined=F.lit(0.0)).alias("naive_rate"),
                    ratio_half_up("defaulted", "matured", when_undefined=F.lit(0.0)).alias("seasoned_rate")))


def _exact_rate(num: str, den: str):
    return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")), F.lit(0.0))


def merchant_delinquency_ranking(merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                                 as_of: str = AS_OF) -> DataFrame:
    """Rank merchants by naive and by seasoned rate and report the move between them.

    Ranks are descending with gaps on the unrounded rates; ``rank_delta`` is
    naive rank minus seasoned rank.  The rank windows are global but their
    input is one row per merchant.
    """
    counts = (_merchant_counts(merchants, plans, installments, as_of)
              .withColumn("naive_exact", _exact_rate("defaulted", "installments"))
              .withColumn("seasoned_exact", _exact_rate("defaulted", "matured")))
    ranked = (counts
              .withColumn("naive_rank", F.rank().over(Window.orderBy(F.desc("naive_exact"))))
              .withColumn("seasoned_rank", F.rank().over(Window.orderBy(F.desc("seasoned_exact")))))
    return ranked.select(
        "merchant_id", "name",
        ratio_half_up("defaulted", "installments", when_undefined=F.lit(0.0)).alias("naive_rate"),
        "naive_rank",
        ratio_half_up("defaulted", "matured", when_undefined=F.lit(0.0)).alias("seasoned_rate"),
        "seasoned_rank",
        (F.col("naive_rank") - F.col("seasoned_rank")).alias("rank_delta"))


def material_rank_changes(merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                          min_abs_delta: int = 5, as_of: str = AS_OF) -> DataFrame:
    """Ranking rows whose absolute rank change is at least ``min_abs_delta``.

    Ranks are taken over all merchants before the filter.
    """
    return (merchant_delinquency_ranking(merchants, plans, installments, as_of)
            .where(F.abs("rank_delta") >= F.lit(min_abs_delta)))


def matured_merchant_delinquency(merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                                 as_of: str = AS_OF) -> DataFrame:
    """Seasoned merchant rate counting only matured defaults, so it never exceeds 1."""
    counts = (_merchant_counts(merchants, plans, installments, as_of)
              .withColumn("exact", _exact_rate("matured_defaulted", "matured")))
    return counts.select(
        "merchant_id",
        F.col("matured").alias("matured_installments"),
        F.col("matured_defaulted").alias("matured_defaults"),
        ratio_half_up("matured_defaulted", "matured", when_undefined=F.lit(0.0)).alias("seasoned_rate"),
        F.rank().over(Window.orderBy(F.desc("exact"))).alias("seasoned_rank"))


def plan_maturity(installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Matured and matured-defaulted installment counts of every plan with installments."""
    return plan_counts(installments, as_of).select(
        "plan_id",
        F.col("matured").alias("matured_count"),
        F.col("matured_defaulted").alias("defaulted_count"))


def cohort_delinquency(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF,
                       clustered: bool = False) -> DataFrame:
    """Plan count and seasoned default rate per origination month.

    Only plans with installments count.  ``cohort_month`` is the first day of
    the month; the rate is NULL when nothing in the cohort has matured.  With
    ``clustered`` both tables are bucketed alike on ``plan_id`` and the
    plan-level join needs no exchange.
    """
    per_plan = (plan_counts(installments, as_of, clustered)
                .join(typed_plans(plans).select("plan_id", "created_at"), "plan_id")
                .where(F.col("created_at").isNotNull()))
    return (per_plan
            .groupBy(F.trunc("created_at", "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("total_plans"),
                 F.sum("matured").alias("total_matured_installments"),
                 F.sum("matured_defaulted").alias("total_matured_defaulted"))
            .withColumn("seasoned_delinquency_rate",
                        ratio_half_up("total_matured_defaulted", "total_matured_installments")))


def default_timing(plans: DataFrame, installments: DataFrame, min_clean: int = 3,
                   as_of: str = AS_OF) -> DataFrame:
    """Classify each customer's first matured default by the clean history before it.

    A customer's matured installments, over all their plans, are ordered by due
    date then installment id.  ``clean_before_first_default`` counts those
    before the first defaulted one.  ``timing`` is ``early`` (0), ``bust_out``
    (at least ``min_clean``), ``other``, or ``none`` without a matured default.
    Every customer with plans appears.
    """
    matured = (ledger(installments, as_of, where=F.col("is_matured"), matured_only=True)
               .select("plan_id", "installment_id", "due_date", "is_defaulted"))
    # One pass per customer; plans without matured installments come last and count nothing.
    in_order = Window.partitionBy("customer_id").orderBy(F.col("due_date").asc_nulls_last(), "installment_id")
    ranked = (plans.select("plan_id", "customer_id").join(matured, "plan_id", "left")
              .withColumn("before", F.rank().over(in_order) - 1))
    first = F.min(F.when(F.col("is_defaulted"), F.struct("before", "due_date")))
    timed = (ranked.groupBy("customer_id")
             .agg(F.count("due_date").alias("matured_installments"), first.alias("first"))
             .select("customer_id", "matured_installments",
                     F.col("first.before").cast("bigint").alias("clean_before_first_default"),
                     F.col("first.due_date").alias("first_default_due")))
    return timed.withColumn(
        "timing",
        F.when(F.col("clean_before_first_default").isNull(), F.lit("none"))
        .when(F.col("clean_before_first_default") == 0, F.lit("early"))
        .when(F.col("clean_before_first_default") >= F.lit(min_clean), F.lit("bust_out"))
        .otherwise(F.lit("other")))


def roll_rates(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Month-by-month roll and cure rates between consecutive matured installments.

    For each plan, consecutive matured installment numbers ``n`` and ``n + 1``
    form a pair dated by the month of ``n + 1``'s due date (a missing number
    breaks the pair; two rows with one number count once, defaulted if either
    is).  Per merchant and month: ``current_pairs`` start from a paid or
    pending installment and ``rolled_to_default`` of them move into default;
    ``defaulted_pairs`` start from a default and ``cured`` of them do not stay
    in default.  Rates are rounded half up to 4 places, NULL without pairs.
    The lag window runs per plan on the ledger's plan partitioning.
    """
    per_no = (ledger(installments, as_of, where=F.col("is_matured"), matured_only=True)
              .groupBy("plan_id", "installment_no")
              .agg(F.max(F.col("is_defaulted").cast("int")).alias("d"), F.min("due_date").alias("due_date")))
    in_plan = Window.partitionBy("plan_id").orderBy("installment_no")
    pairs = (per_no
             .withColumn("prev_no", F.lag("installment_no").over(in_plan))
             .withColumn("prev_d", F.lag("d").over(in_plan))
             .where(F.col("prev_no") == F.col("installment_no") - 1))
    counts = (pairs.join(plans.select("plan_id", "merchant_id"), "plan_id")
              .groupBy("merchant_id", F.date_format("due_date", "yyyy-MM").alias("month"))
              .agg(F.count_if(F.col("prev_d") == 0).alias("current_pairs"),
                   F.count_if((F.col("prev_d") == 0) & (F.col("d") == 1)).alias("rolled_to_default"),
                   F.count_if(F.col("prev_d") == 1).alias("defaulted_pairs"),
                   F.count_if((F.col("prev_d") == 1) & (F.col("d") == 0)).alias("cured")))
    return counts.select("merchant_id", "month", "current_pairs", "rolled_to_default",
                         ratio_half_up("rolled_to_default", "current_pairs").alias("roll_rate"),
                         "defaulted_pairs", "cured", ratio_half_up("cured", "defaulted_pairs").alias("cure_rate"))


def overdue_aging(plans: DataFrame, installments: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Unpaid overdue balance per merchant and bucket of days past due, without late fees."""
    unpaid = F.coalesce(F.col("paid_date"), F.lit("")) == ""
    due = ledger(installments.where(unpaid & ~F.col("status").eqNullSafe("paid")), as_of, where=F.col("is_matured"),
                 matured_only=True)
    days = F.date_diff(F.lit(as_of).cast("date"), F.col("due_date"))
    bucket = (F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("over 90"))
    return (due.select("plan_id", "amount_due_usd", bucket.alias("bucket"))
            .join(plans.select("plan_id", "merchant_id", "customer_id"), "plan_id")
            .groupBy("merchant_id", "bucket", "customer_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount_due_usd").alias("amount"))
            .groupBy("merchant_id", "bucket")
            .agg(F.sum("n").alias("overdue_installments"), F.count("customer_id").alias("customers"),
                 F.sum("amount").alias("overdue_amount")))


def merchant_profitability(merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                           as_of: str = AS_OF) -> DataFrame:
    """Discount fees each merchant earns against what matured defaults of its customers leave unpaid."""
    lost = (ledger(installments, as_of, where=F.col("is_matured") & F.col("is_defaulted"), matured_only=True)
            .groupBy("plan_id")
            .agg(F.sum(F.coalesce("amount_due_usd", F.lit(0.0)) - F.coalesce("paid_amount_usd", F.lit(0.0)))
                 .alias("lost")))
    sums = (plans.select("plan_id", "merchant_id", "order_amount_usd").join(lost, "plan_id", "left")
            .groupBy("merchant_id").agg(F.sum("order_amount_usd").alias("ordered"), F.sum("lost").alias("lost")))
    return (merchants.join(sums, "merchant_id", "left")
            .withColumn("order_amount", F.coalesce("ordered", F.lit(0.0)))
            .withColumn("discount_fees", F.col("order_amount") * F.col("mdr_bps") / 10000)
            .withColumn("unpaid_default_amount", F.round(F.coalesce("lost", F.lit(0.0)), 2))
            .select("merchant_id", "name", "order_amount", "discount_fees", "unpaid_default_amount",
                    F.try_divide("unpaid_default_amount", "discount_fees").alias("loss_to_fee_ratio")))
