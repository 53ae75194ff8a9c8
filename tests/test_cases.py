"""Exposure, backtest, joint bust-outs, case evidence and the daily refresh."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cases, cases_sql, changes, collusion, identity
from ledgerlens.plans import jobs, storage
from ledgerlens.sources.schemas import LEDGER_AND_PARTY_TABLES
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import order_stream

from compare import assert_matches_sql


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def world(request, spark):
    folder = request.getfixturevalue(request.param)
    t = {n: read_table(spark, folder, n) for n in LEDGER_AND_PARTY_TABLES}
    comp = identity.cut_lineage(
        identity.identity_components(t["customers"], t["merchants"], t["payment_instruments"]))
    return folder, t, comp


def test_merchant_exposure(world):
    folder, t, comp = world
    assert_matches_sql(cases.merchant_exposure(comp, t["plans"], t["installments"]), folder,
                       cases_sql.MERCHANT_EXPOSURE_SQL, ["merchant_id", "due_month"])


def test_case_file_backtest(world):
    folder, t, comp = world
    case_file = collusion.cluster_case_file(comp, t["plans"], t["installments"])
    assert_matches_sql(cases.case_file_backtest(case_file, comp, t["customers"]), folder,
                       cases_sql.CASE_FILE_BACKTEST_SQL, ["severity_score"])


def test_coordinated_bust_outs(world):
    folder, t, comp = world
    assert_matches_sql(cases.coordinated_bust_outs(comp, t["plans"], t["installments"]), folder,
                       cases_sql.COORDINATED_BUST_OUTS_SQL, ["component_id"])


def test_case_evidence(spark, world, scratch):
    folder, t, comp = world
    members = jobs.case_evidence_job(spark, t, scratch)
    assert_matches_sql(members, folder, cases_sql.CASE_MEMBERS_SQL, ["node_uid"])
    shared = storage.read_current(spark, f"{scratch}/shared_identifiers")
    holders = (identity.node_identifiers(t["customers"], t["merchants"], t["payment_instruments"])
               .join(comp.select("node_uid", "component_id"), "node_uid")
               .groupBy("component_id", "id_type", "id_value_hash").count().where("count > 1"))
    assert sorted(map(tuple, shared.collect())) == sorted(map(tuple, holders.collect()))


def test_refresh_reports_moved_cases(spark, odd_dir, scratch):
    t = {n: read_table(spark, odd_dir, n) for n in LEDGER_AND_PARTY_TABLES}
    feed = read_table(spark, odd_dir, "pii_changes")
    got = {r.component_id: r for r in jobs.case_file_refresh_job(spark, t, feed, scratch).collect()}

    def scores(tables):
        comp = identity.identity_components(tables["customers"], tables["merchants"], tables["payment_instruments"])
        return {r.component_id: (r["rank"], r.severity_score)
                for r in collusion.cluster_case_file(comp, t["plans"], t["installments"]).collect()}

    old = scores(t)
    new = scores({n: changes.apply_changes(t[n], feed, n) for n in ("customers", "merchants", "payment_instruments")})
    assert set(got) == set(old) | set(new)
    for key, r in got.items():
        assert (r.old_rank, r.old_score) == old.get(key, (None, None))
        assert (r.new_rank, r.new_score) == new.get(key, (None, None))
        expected = ("new" if key not in old else "gone" if key not in new else
                    "same" if r.old_score == r.new_score else "higher" if r.new_score > r.old_score else "lower")
        assert r.change == expected


def test_identifiers_are_hashed_before_they_are_stored(spark, odd_dir):
    c, m, i = (read_table(spark, odd_dir, n) for n in ("customers", "merchants", "payment_instruments"))
    ids = identity.node_identifiers(c, m, i)
    assert "id_value" not in ids.columns
    assert ids.where(~F.col("id_value_hash").rlike("^[0-9a-f]{64}$")).isEmpty()


def test_fraud_proximity(world):
    folder, t, _ = world
    ids = identity.cut_lineage(identity.node_identifiers(t["customers"], t["merchants"], t["payment_instruments"]))
    nodes = identity.identity_nodes(t["customers"], t["merchants"])
    assert_matches_sql(cases.fraud_proximity(nodes, ids, t["customers"]), folder, cases_sql.FRAUD_PROXIMITY_SQL,
                       ["node_uid"])


def test_self_dealing_orders_survive_a_restart(spark, world, scratch):
    folder, t, comp = world
    parts = t["plans"].randomSplit([0.5, 0.5], seed=1)
    for part in parts:
        part.write.mode("append").parquet(f"{scratch}/orders")
        order_stream.self_dealing_orders_stream(spark, f"{scratch}/orders", comp, f"{scratch}/flagged", f"{scratch}/ck",
                                                max_files_per_trigger=1).awaitTermination()
    assert_matches_sql(order_stream.read_flagged_orders(spark, f"{scratch}/flagged"), folder,
                       cases_sql.SELF_DEALING_ORDERS_SQL, ["plan_id"])
