"""The default risk model: what it may know, and how well it ranks customers it never saw."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import default_risk
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import read_table

TABLES = ("plans", "installments", "customers", "merchants")


def _auc(rows):
    ranked = rows.select("outcome", F.col("default_probability").alias("p")).toPandas()
    ranks = ranked.p.rank()
    positive = ranked.outcome == 1
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(ranked) - n))


def test_held_out_customers_are_ranked_and_calibrated(spark, data_root, scratch):
    plans, installments, customers, merchants = (read_table(spark, f"{data_root}/sf0.1", n) for n in TABLES)
    scored = jobs.default_risk_job(spark, plans, installments, customers, merchants, scratch)
    assert scored.count() == plans.count()
    assert scored.where("default_probability IS NULL OR default_probability NOT BETWEEN 0 AND 1").isEmpty()
    share = scored.select("customer_id", F.col("held_out").cast("int").alias("h")).distinct().agg(F.avg("h")).first()[0]
    assert 0.1 < share < 0.3
    unseen = scored.where("held_out AND outcome IS NOT NULL")
    assert unseen.count() > 1000
    assert _auc(unseen) > 0.66
    real, expected = unseen.agg(F.avg("outcome"), F.avg("default_probability")).first()
    assert expected == pytest.approx(real, rel=0.2)
    again = default_risk.score(default_risk.plan_features(plans.limit(50), installments, customers, merchants),
                               jobs.current_risk_model(spark, scratch))
    assert again.where("default_probability IS NULL").isEmpty() and again.count() == 50


def test_features_know_nothing_of_the_future(spark, odd_dir):
    plans, installments, customers, merchants = (read_table(spark, odd_dir, n) for n in TABLES)
    cut = "2025-09-01"
    later = F.col("due_date") >= cut
    # Made-up futures: from the cut on, nobody pays and every installment is written off.
    bleak = installments.withColumns({"status": F.when(later, "written_off").otherwise(F.col("status")),
                                      "paid_date": F.when(later, None).otherwise(F.col("paid_date"))})
    early = plans.where(F.col("created_at") <= cut).select("plan_id")

    def features(ledger):
        return sorted(default_risk.plan_features(plans, ledger, customers, merchants).join(early, "plan_id", "left_semi").collect())

    assert features(installments) == features(bleak) != []


def test_outcomes(spark, odd_dir):
    plans, installments = (read_table(spark, odd_dir, n) for n in TABLES[:2])
    rows = {}
    for r in installments.collect():
        rows.setdefault(r.plan_id, []).append(r)
    for r in default_risk.plan_outcomes(plans, installments).collect():
        own = rows.get(r.plan_id, [])
        known = own and all(i.due_date and i.due_date <= "2026-07-01" for i in own)
        assert r.outcome == (int(any(i.status in ("late", "missed", "written_off") for i in own)) if known else None)
