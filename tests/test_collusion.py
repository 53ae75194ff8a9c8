import pytest

from ledgerlens.operators import collusion as C
from ledgerlens.operators import collusion_sql as S
from ledgerlens.operators import identity as G
from ledgerlens.sources.schemas import CUSTOMERS, INSTALLMENTS, MERCHANTS, PAYMENT_INSTRUMENTS, PLANS
from ledgerlens.sources.tables import read_table

from compare import assert_matches_sql

NAMES = ("customers", "merchants", "payment_instruments", "plans", "installments", "cleared_parties")


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def world(request, spark):
    folder = request.getfixturevalue(request.param)
    t = {n: read_table(spark, folder, n) for n in NAMES}
    comp = G.cut_lineage(G.identity_components(t["customers"], t["merchants"], t["payment_instruments"]))
    return folder, t, comp


def test_customer_concentration(world):
    folder, t, comp = world
    m = C.riskiest_merchant(t["merchants"], t["plans"], t["installments"])
    assert_matches_sql(C.customer_concentration(t["plans"], m), folder, S.CUSTOMER_CONCENTRATION_SQL,
                       ["customer_id"])


def test_customer_delinquency(world):
    folder, t, comp = world
    assert_matches_sql(C.customer_delinquency(t["plans"], t["installments"]), folder,
                       S.CUSTOMER_DELINQUENCY_SQL, ["customer_id"])


def test_merchant_collusion(world):
    folder, t, comp = world
    m = C.riskiest_merchant(t["merchants"], t["plans"], t["installments"])
    assert_matches_sql(C.merchant_collusion(comp, t["plans"], t["installments"], m), folder,
                       S.MERCHANT_COLLUSION_SQL, ["customer_id"])


def test_all_merchant_collusion(world):
    folder, t, comp = world
    assert_matches_sql(C.all_merchant_collusion(comp, t["plans"], t["installments"]), folder,
                       S.ALL_MERCHANT_COLLUSION_SQL, ["merchant_id", "customer_id"])


def test_cluster_concentration(world):
    folder, t, comp = world
    assert_matches_sql(C.cluster_concentration(comp, t["plans"]), folder, S.CLUSTER_CONCENTRATION_SQL,
                       ["component_id"])


def test_cluster_spend_concentration(world):
    folder, t, comp = world
    assert_matches_sql(C.cluster_spend_concentration(comp, t["plans"]), folder,
                       S.CLUSTER_SPEND_CONCENTRATION_SQL, ["component_id"])


def test_cluster_delinquency(world):
    folder, t, comp = world
    assert_matches_sql(C.cluster_delinquency(comp, t["plans"], t["installments"]), folder,
                       S.CLUSTER_DELINQUENCY_SQL, ["component_id"])


def test_cluster_case_file(world):
    folder, t, comp = world
    assert_matches_sql(C.cluster_case_file(comp, t["plans"], t["installments"]), folder,
                       S.CLUSTER_CASE_FILE_SQL, ["component_id"])


def test_cluster_loss_exposure(world):
    folder, t, comp = world
    assert_matches_sql(C.cluster_loss_exposure(comp, t["customers"], t["plans"], t["installments"]), folder,
                       S.CLUSTER_LOSS_EXPOSURE_SQL, ["component_id"])


def test_triage_queue(world):
    folder, t, comp = world
    assert_matches_sql(C.triage_queue(comp, t["plans"], t["installments"], t["cleared_parties"]), folder,
                       S.TRIAGE_QUEUE_SQL, ["component_id"])


def test_cluster_default_timing(world):
    folder, t, comp = world
    assert_matches_sql(C.cluster_default_timing(comp, t["plans"], t["installments"]), folder,
                       S.CLUSTER_DEFAULT_TIMING_SQL, ["component_id"])


# ---- hand-built cases --------------------------------------------------------

def _party(spark, customers, merchants):
    cust = spark.createDataFrame(
        [(cid, "2024-01-01", "NA", "A", 1000.0, "active", tax, "1990-01-01", email, 0)
         for cid, email, tax in customers], CUSTOMERS)
    merch = spark.createDataFrame(
        [(mid, f"shop {mid}", "Home", "NA", 250, "2024-01-01", tax, "1980-01-01", email, card)
         for mid, email, tax, card in merchants], MERCHANTS)
    inst = spark.createDataFrame([], PAYMENT_INSTRUMENTS)
    return cust, merch, G.identity_components(cust, merch, inst)


def _plans(spark, rows):
    return spark.createDataFrame(
        [(p, c, m, "pay_in_4", 4, 100.0, 100.0, 0, "2025-01-01", "active") for p, c, m in rows], PLANS)


def test_severity_score_from_unrounded_rates(spark):
    # 8 customers and 1 merchant share a made-up tax id: 9 nodes
    cust, merch, comp = _party(spark, [(k, f"c{k}@x.test", "T") for k in range(1, 9)], [(50, "m@x.test", "T", "F")])
    # 38 of 43 plans at the cluster's own merchant; every matured installment defaulted
    rows = [(p, 1 + p % 8, 50 if p < 38 else 99) for p in range(43)]
    plans = _plans(spark, rows)
    inst = spark.createDataFrame([(p * 10, p, 1, "2025-02-01", 25.0, "", None, 7.0, "missed") for p in range(43)],
                                 INSTALLMENTS)
    row = C.cluster_case_file(comp, plans, inst).collect()[0]
    assert (row.cluster_size, row.concentration_metric, row.seasoned_delinquency_rate, row.severity_score,
            row.rank) == (9, 0.8837, 1.0, 278.37, 1)


def test_merchant_only_cluster_scores_its_size(spark):
    cust, merch, comp = _party(spark, [(1, "a@x.test", "t1")],
                               [(7, "same@x.test", "t7", "f7"), (8, "same@x.test", "t8", "f8")])
    plans = _plans(spark, [(1, 1, 7)])
    inst = spark.createDataFrame([], INSTALLMENTS)
    got = [tuple(r) for r in C.cluster_case_file(comp, plans, inst).collect()]
    assert got == [("m_7", 2, 0.0, 0.0, 20.0, 1)]


def test_collusion_threshold_and_customers_without_plans(spark):
    cust, merch, comp = _party(spark, [(1, "a@x.test", "T"), (2, "b@x.test", "T"), (3, "c@x.test", "T")],
                               [(7, "m@x.test", "T", "f7")])
    plans = _plans(spark, [(1, 1, 7), (2, 1, 8), (3, 2, 7), (4, 2, 8), (5, 2, 9)])
    inst = spark.createDataFrame([], INSTALLMENTS)
    got = C.merchant_collusion(comp, plans, inst, 7).collect()
    assert [(r.customer_id, r.plans_at_merchant, r.order_concentration, r.seasoned_default_rate) for r in got] == [
        (1, 1, 0.5, 0.0)]
    every = C.all_merchant_collusion(comp, plans, inst).collect()
    assert [(r.merchant_id, r.customer_id) for r in every] == [(7, 1)]
