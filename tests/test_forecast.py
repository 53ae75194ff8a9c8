"""Loss forecast and the plans kept apart from the ledger."""

import pytest

from ledgerlens.operators import forecast, reconciliation, repayment, repayment_sql
from ledgerlens.plans import jobs, storage
from ledgerlens.sources.schemas import INSTALLMENTS, PLANS
from ledgerlens.sources.tables import read_table

from compare import assert_matches_sql


@pytest.fixture(params=["sf_dir", "odd_dir"])
def ledger(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, read_table(spark, folder, "plans"), read_table(spark, folder, "installments")


def test_loss_forecast(ledger):
    folder, plans, installments = ledger
    assert_matches_sql(forecast.loss_forecast(plans, installments), folder, repayment_sql.LOSS_FORECAST_SQL,
                       ["cohort_month", "months_on_book"])


def test_forecast_continues_the_vintage_curve(spark, sf_dir):
    plans, installments = (read_table(spark, sf_dir, n) for n in ("plans", "installments"))
    known = {(r.cohort_month, r.months_on_book): r for r in repayment.vintage_curve(plans, installments).collect()}
    open_cohorts = set()
    checked = 0
    for r in forecast.loss_forecast(plans, installments).orderBy("cohort_month", "months_on_book").collect():
        if r.unmatured_installments:
            open_cohorts.add(r.cohort_month)
        if r.cohort_month not in open_cohorts:
            curve = known[r.cohort_month, r.months_on_book]
            assert r.installments_due == curve.installments_due
            assert r.expected_default_rate == pytest.approx(curve.cumulative_default_rate, abs=0.00005001)
            checked += 1
    assert checked and open_cohorts


def test_plan_issues(spark, ledger, scratch):
    folder, plans, installments = ledger
    issues = jobs.ledger_reconciliation_job(spark, plans, installments, scratch)
    assert_matches_sql(issues, folder, repayment_sql.PLAN_ISSUES_SQL, ["plan_id", "issue"])
    stored = {n: storage.read_current(spark, f"{scratch}/{n}") for n in ("plans", "installments")}
    assert stored["plans"].drop("standing").exceptAll(plans).isEmpty() and stored["plans"].count() == plans.count()
    assert stored["installments"].count() == installments.count()
    sound = [stored[n].where("standing = 'sound'").drop("standing") for n in ("plans", "installments")]
    assert reconciliation.plan_issues(*sound).isEmpty()
    assert sound[0].join(issues, "plan_id", "left_semi").isEmpty()
    orphans = stored["installments"].where("standing = 'orphaned'").count()
    assert orphans == installments.join(plans, "plan_id", "left_anti").count()


def test_each_kind_of_issue(spark):
    plans = spark.createDataFrame([(p, 1, 1, "pay_in_3", 3, 30.0, 30.0, 0, created, "active")
                                   for p, created in [(1, "2026-01-01"), (2, "2026-01-01"), (3, ""), (4, "2026-01-01")]], PLANS)

    def row(i, plan, no, due, status="paid", paid="2026-02-01", fee=0.0, amount=10.0):
        return (i, plan, no, due, amount, paid, amount, fee, status)

    installments = spark.createDataFrame(
        [row(1, 1, 1, "2026-01-31"), row(2, 1, 2, "2026-02-14"), row(3, 1, 3, "2026-02-28"), row(3, 1, 3, "2026-02-28"),
         row(4, 2, 1, "2026-01-30"), row(5, 2, 1, "2026-01-31", "late", fee=5.0), row(6, 2, 9, "2026-02-28", paid="", fee=5.0),
         row(7, 2, 2, "2026-07-01", "scheduled", None, amount=0.01),
         row(8, 3, 1, "2026-01-31"), row(9, 3, 2, "2026-02-14"), row(10, 3, 3, "2026-07-02", "scheduled", None)], INSTALLMENTS)
    got = {(r.plan_id, r.issue): r.affected for r in reconciliation.plan_issues(plans, installments).collect()}
    assert got == {(2, "missing_number"): 1, (2, "extra_installment"): 2, (2, "wrong_total"): 1, (2, "wrong_first_due"): 1,
                   (2, "undated_payment"): 1, (2, "stale_schedule"): 1, (2, "unfounded_fee"): 1,
                   (3, "wrong_first_due"): 1, (4, "missing_number"): 3, (4, "wrong_total"): 1}
