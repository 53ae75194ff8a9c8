"""Physical plans of the queries: built-in expressions only, no all-pairs joins."""

import pytest

from ledgerlens import catalog

PURE = [
    "vintage_curve", "merchant_vintage_curve", "all_merchant_vintage_curves", "missed_streaks",
    "longest_missed_streak", "daily_collections", "rolling_collections", "merchant_delinquency",
    "merchant_delinquency_ranking", "material_rank_changes", "matured_merchant_delinquency", "plan_maturity",
    "cohort_delinquency", "default_timing", "roll_rates", "identity_nodes", "node_identifiers", "identity_edges",
    "link_evidence", "identity_components", "hub_identifiers", "component_sizes", "component_members",
    "component_edges", "customer_concentration", "customer_delinquency", "merchant_collusion",
    "all_merchant_collusion", "cluster_concentration", "cluster_spend_concentration", "cluster_delinquency",
    "cluster_case_file", "cluster_loss_exposure", "triage_queue", "cluster_default_timing",
    "normalize_table", "constraint_violations", "table_counts", "apply_changes", "snapshot_changes",
    "masked_customers", "masked_merchants", "masked_payment_instruments", "audit_log", "off_hours_writes",
    "write_bursts", "unticketed_writes", "security_alerts",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def small_dir(data_root):
    import os
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PURE)
def test_plan_uses_no_python_and_no_all_pairs_join(spark, small_dir, name):
    df = getattr(catalog, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_scans_read_only_the_needed_columns(spark, small_dir):
    plan = catalog.plan_maturity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<installment_id:bigint,plan_id:bigint,due_date:string,status:string>" in plan
    assert "LessThanOrEqual(due_date" not in plan  # plan counts need every due date
    matured = catalog.vintage_curve(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(due_date,2026-07-01)" in matured


@pytest.mark.parametrize("name", ["default_timing", "all_merchant_collusion", "merchant_collusion"])
def test_ledger_tables_are_scanned_once(spark, small_dir, name):
    # Spark may scan a table's keys once more to build a bloom filter, where it expects that to pay.
    spark.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "false")
    try:
        plan = getattr(catalog, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.optimizer.runtime.bloomFilter.enabled")
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert [sum(f"{table}.parquet" in line for line in scans) for table in ("/plans", "/installments")] == [1, 1]
