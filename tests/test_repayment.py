import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import repayment as R
from ledgerlens.operators import repayment_sql as S
from ledgerlens.sources.schemas import INSTALLMENTS, MERCHANTS, PLANS
from ledgerlens.sources.tables import read_table

from compare import assert_matches_sql

CASES = [
    ("vintage_curve", lambda t: R.vintage_curve(t["plans"], t["installments"]), S.VINTAGE_CURVE_SQL,
     ["cohort_month", "months_on_book"]),
    ("all_merchant_vintage_curves", lambda t: R.all_merchant_vintage_curves(t["plans"], t["installments"]),
     S.ALL_MERCHANT_VINTAGE_CURVES_SQL, ["merchant_id", "cohort_month", "months_on_book"]),
    ("missed_streaks", lambda t: R.missed_streaks(t["installments"]), S.MISSED_STREAKS_SQL,
     ["plan_id", "start_no"]),
    ("longest_missed_streak", lambda t: R.longest_missed_streak(t["plans"], t["installments"]),
     S.LONGEST_MISSED_STREAK_SQL, ["plan_id"]),
    ("daily_collections", lambda t: R.daily_collections(t["plans"], t["installments"]),
     S.DAILY_COLLECTIONS_SQL, ["merchant_id", "paid_date"]),
    ("rolling_collections", lambda t: R.rolling_collections(t["plans"], t["installments"]),
     S.ROLLING_COLLECTIONS_SQL, ["merchant_id", "paid_date"]),
    ("merchant_delinquency", lambda t: R.merchant_delinquency(t["merchants"], t["plans"], t["installments"]),
     S.MERCHANT_DELINQUENCY_SQL, ["merchant_id"]),
    ("merchant_delinquency_ranking",
     lambda t: R.merchant_delinquency_ranking(t["merchants"], t["plans"], t["installments"]),
     S.MERCHANT_DELINQUENCY_RANKING_SQL, ["merchant_id"]),
    ("material_rank_changes",
     lambda t: R.material_rank_changes(t["merchants"], t["plans"], t["installments"]),
     S.MATERIAL_RANK_CHANGES_SQL, ["merchant_id"]),
    ("matured_merchant_delinquency",
     lambda t: R.matured_merchant_delinquency(t["merchants"], t["plans"], t["installments"]),
     S.MATURED_MERCHANT_DELINQUENCY_SQL, ["merchant_id"]),
    ("overdue_aging", lambda t: R.overdue_aging(t["plans"], t["installments"]), S.OVERDUE_AGING_SQL,
     ["merchant_id", "bucket"]),
    ("merchant_profitability", lambda t: R.merchant_profitability(t["merchants"], t["plans"], t["installments"]),
     S.MERCHANT_PROFITABILITY_SQL, ["merchant_id"]),
    ("plan_maturity", lambda t: R.plan_maturity(t["installments"]), S.PLAN_MATURITY_SQL, ["plan_id"]),
    ("cohort_delinquency", lambda t: R.cohort_delinquency(t["plans"], t["installments"]),
     S.COHORT_DELINQUENCY_SQL, ["cohort_month"]),
    ("default_timing", lambda t: R.default_timing(t["plans"], t["installments"]),
     S.DEFAULT_TIMING_SQL, ["customer_id"]),
    ("roll_rates", lambda t: R.roll_rates(t["plans"], t["installments"]), S.ROLL_RATES_SQL,
     ["merchant_id", "month"]),
]


def _tables(spark, folder):
    return {n: read_table(spark, folder, n) for n in ("merchants", "plans", "installments")}


@pytest.mark.parametrize("name,build,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, build, sql, key):
    path = request.getfixturevalue(folder)
    assert_matches_sql(build(_tables(spark, path)), path, sql, key)


def _ledger(spark, rows):
    """Installments given as (plan_id, no, due, status[, paid_date, paid_amount])."""
    data = []
    for i, r in enumerate(rows):
        plan_id, no, due, status = r[:4]
        paid = r[4] if len(r) > 4 else ""
        amount = r[5] if len(r) > 5 else None
        data.append((1000 + i, plan_id, no, due, 10.0, paid, amount, 0.0, status))
    return spark.createDataFrame(data, INSTALLMENTS)


def _plans(spark, rows):
    """Plans given as (plan_id, customer_id, merchant_id, created_at)."""
    return spark.createDataFrame(
        [(p, c, m, "pay_in_4", 4, 100.0, 100.0, 0, created, "active") for p, c, m, created in rows], PLANS)


def test_vintage_counts_calendar_months(spark):
    plans = _plans(spark, [(1, 1, 1, "2025-01-01"), (2, 1, 1, "2025-01-31")])
    inst = _ledger(spark, [
        (1, 1, "2025-01-31", "paid"), (1, 2, "2025-02-14", "paid"), (1, 3, "2025-02-28", "written_off"),
        (2, 1, "2025-03-02", "paid"), (2, 2, "2025-03-16", "late"), (2, 3, "2025-03-30", "paid"),
        (2, 4, "2025-04-13", "missed"),
        # due after the reporting date, so not counted
        (2, 5, "2026-07-02", "missed"),
    ])
    got = sorted((r.months_on_book, r.installments_due, r.cumulative_default_rate)
                 for r in R.vintage_curve(plans, inst).collect())
    assert got == [(0, 1, 0.0), (1, 3, 0.3333), (2, 6, 0.3333), (3, 7, 0.4286)]


def test_streaks_ties_gaps_and_clean_plans(spark):
    plans = _plans(spark, [(1, 1, 1, "2025-01-01"), (2, 1, 1, "2025-01-01"),
                           (3, 1, 1, "2025-01-01"), (4, 1, 1, "2025-01-01")])
    inst = _ledger(spark, [
        (1, 1, "2025-02-01", "late"), (1, 2, "2025-03-01", "missed"), (1, 3, "2025-04-01", "paid"),
        (1, 4, "2025-05-01", "missed"), (1, 5, "2025-06-01", "written_off"),
        (2, 1, "2025-02-01", "missed"), (2, 3, "2025-04-01", "missed"), (2, 4, "2025-05-01", "missed"),
        (3, 1, "2025-02-01", "paid"),
    ])
    got = {r.plan_id: (r.longest_missed_streak, r.streak_start_installment_no, r.streak_end_installment_no)
           for r in R.longest_missed_streak(plans, inst).collect()}
    assert got == {1: (2, 1, 2), 2: (2, 3, 4), 3: (0, None, None), 4: (0, None, None)}


def test_repeated_rows_count_once(spark):
    plans = _plans(spark, [(1, 1, 1, "2025-01-01")])
    inst = _ledger(spark, [(1, 1, "2025-02-01", "missed")])
    twice = inst.unionByName(inst)
    assert [tuple(r) for r in R.plan_maturity(twice).collect()] == [(1, 1, 1)]
    assert R.missed_streaks(twice).collect()[0].streak_length == 1


def test_rolling_frame_is_thirty_calendar_days(spark):
    plans = _plans(spark, [(1, 1, 7, "2025-01-01")])
    inst = _ledger(spark, [
        (1, 1, "2025-01-01", "paid", "2025-01-01", 1.0),
        (1, 2, "2025-01-30", "paid", "2025-01-30", 10.0),
        (1, 3, "2025-01-31", "paid", "2025-01-31", 100.0),
        # a late payment is collected cash; a paid row without a date is not
        (1, 4, "2025-02-28", "late", "2025-03-05", None),
        (1, 5, "2025-03-28", "paid", "", 5.0),
    ])
    got = sorted((r.paid_date, r.rolling_30d_collected) for r in R.rolling_collections(plans, inst).collect())
    assert got == [(dt.date(2025, 1, 1), 1.0), (dt.date(2025, 1, 30), 11.0),
                   (dt.date(2025, 1, 31), 110.0), (dt.date(2025, 3, 5), 0.0)]


def test_ranking_dilution_and_merchants_without_plans(spark):
    merchants = spark.createDataFrame(
        [(m, f"m{m}", "Home", "NA", 250, "2024-01-01", "t", "1980-01-01", "e", "f") for m in (1, 2, 3, 4)],
        MERCHANTS)
    plans = _plans(spark, [(10, 1, 1, "2025-01-01"), (20, 1, 2, "2025-01-01")])
    inst = _ledger(spark, [
        (10, 1, "2025-02-01", "missed"), (10, 2, "2026-08-01", "scheduled"),
        (10, 3, "2026-09-01", "scheduled"), (10, 4, "2026-10-01", "scheduled"),
        (20, 1, "2025-02-01", "missed"), (20, 2, "2025-03-01", "missed"),
        (20, 3, "2025-04-01", "paid"), (20, 4, "2025-05-01", "paid"),
    ])
    got = {r.merchant_id: (r.naive_rate, r.naive_rank, r.seasoned_rate, r.seasoned_rank, r.rank_delta)
           for r in R.merchant_delinquency_ranking(merchants, plans, inst).collect()}
    assert got == {1: (0.25, 2, 1.0, 1, 1), 2: (0.5, 1, 0.5, 2, -1),
                   3: (0.0, 3, 0.0, 3, 0), 4: (0.0, 3, 0.0, 3, 0)}


def test_seasoned_rate_counts_future_defaults(spark):
    merchants = spark.createDataFrame(
        [(1, "m", "Home", "NA", 250, "2024-01-01", "t", "1980-01-01", "e", "f")], MERCHANTS)
    plans = _plans(spark, [(10, 1, 1, "2025-01-01")])
    inst = _ledger(spark, [(10, 1, "2025-02-01", "missed"), (10, 2, "2026-08-01", "missed")])
    assert R.merchant_delinquency(merchants, plans, inst).collect()[0].seasoned_rate == 2.0
    assert R.matured_merchant_delinquency(merchants, plans, inst).collect()[0].seasoned_rate == 1.0


def test_young_cohort_has_null_rate(spark):
    plans = _plans(spark, [(1, 1, 1, "2026-06-20")])
    inst = _ledger(spark, [(1, 1, "2026-07-20", "scheduled")])
    row = R.cohort_delinquency(plans, inst).collect()[0]
    assert (row.cohort_month, row.total_plans, row.total_matured_installments,
            row.seasoned_delinquency_rate) == (dt.date(2026, 6, 1), 1, 0, None)


def test_default_timing_classes(spark):
    plans = _plans(spark, [(1, 1, 1, "2025-01-01"), (2, 2, 1, "2025-01-01"), (3, 3, 1, "2025-01-01"),
                           (4, 4, 1, "2025-01-01"), (5, 5, 1, "2026-06-30")])
    inst = _ledger(spark, [
        (1, 1, "2025-02-01", "late"),
        (2, 1, "2025-02-01", "paid"), (2, 2, "2025-03-01", "paid"), (2, 3, "2025-04-01", "paid"),
        (2, 4, "2025-05-01", "missed"),
        (3, 1, "2025-02-01", "paid"), (3, 2, "2025-03-01", "written_off"),
        (4, 1, "2025-02-01", "paid"),
        (5, 1, "2026-07-30", "missed"),
    ])
    got = {r.customer_id: (r.matured_installments, r.clean_before_first_default, r.timing)
           for r in R.default_timing(plans, inst).collect()}
    assert got == {1: (1, 0, "early"), 2: (4, 3, "bust_out"), 3: (2, 1, "other"),
                   4: (1, None, "none"), 5: (0, None, "none")}


def test_merchant_curve_filters_before_aggregating(spark):
    plans = _plans(spark, [(1, 1, 0, "2025-01-01"), (2, 1, 5, "2025-01-01")])
    inst = _ledger(spark, [(1, 1, "2025-02-01", "missed"), (2, 1, "2025-02-01", "paid")])
    zero = R.merchant_vintage_curve(plans, inst, 0).collect()
    assert [(r.installments_due, r.cumulative_default_rate) for r in zero] == [(1, 1.0)]
    everything = R.merchant_vintage_curve(plans, inst, None).collect()
    assert [(r.installments_due, r.cumulative_default_rate) for r in everything] == [(2, 0.5)]
    by_frame = R.merchant_vintage_curve(plans, inst, spark.range(5, 6).select(F.col("id").alias("merchant_id")))
    assert [(r.installments_due, r.cumulative_default_rate) for r in by_frame.collect()] == [(1, 0.0)]


def test_roll_rates_by_brute_force(spark):
    plans = _plans(spark, [(1, 1, 7, "2025-01-01"), (2, 1, 7, "2025-01-01")])
    rows = [(1, 1, "2025-02-01", "paid"), (1, 2, "2025-03-01", "missed"), (1, 3, "2025-04-01", "late"),
            (1, 4, "2025-05-01", "paid"), (1, 6, "2025-07-01", "missed"),
            # a repeated number counts once, defaulted because one copy is
            (2, 1, "2025-02-01", "paid"), (2, 2, "2025-03-01", "paid"), (2, 2, "2025-03-01", "written_off"),
            # not yet due, so no pair
            (2, 3, "2026-08-01", "missed")]
    inst = _ledger(spark, rows)
    per_no = {}
    for plan, no, due, status in rows:
        if due <= "2026-07-01":
            d, first_due = per_no.get((plan, no), (0, due))
            per_no[(plan, no)] = (max(d, int(status in ("late", "missed", "written_off"))), min(first_due, due))
    expected = {}
    for (plan, no), (d, due) in per_no.items():
        if (plan, no - 1) in per_no:
            prev = per_no[(plan, no - 1)][0]
            c = expected.setdefault(due[:7], [0, 0, 0, 0])
            c[0] += prev == 0
            c[1] += prev == 0 and d == 1
            c[2] += prev == 1
            c[3] += prev == 1 and d == 0
    got = {r.month: [r.current_pairs, r.rolled_to_default, r.defaulted_pairs, r.cured]
           for r in R.roll_rates(plans, inst).collect()}
    assert got == expected
    april = [r for r in R.roll_rates(plans, inst).collect() if r.month == "2025-04"][0]
    assert (april.roll_rate, april.cure_rate) == (None, 0.0)
