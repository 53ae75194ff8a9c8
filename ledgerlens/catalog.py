"""Ready-to-run queries over a data folder.

Each function takes a ``SparkSession`` and a folder holding the raw tables as
``<table>.parquet`` and returns the query's result as a DataFrame.  Queries
that need a merchant examine the one with the highest seasoned default rate
(ties to the smallest id); graph traversals start from every merchant.  Jobs
that store tables write them under the session's output folder (see
:func:`ledgerlens.session.output_root`), in a folder keyed by the data folder, and
return what they stored.  A later application finds the same folder, so streams
go on where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (audit, cases, changes, collusion, forecast, history, identity, privacy, refresh,
                                   repayment)
from ledgerlens.plans import jobs
from ledgerlens.plans.storage import write_version
from ledgerlens.session import checkpoint_dir, dataset_output_dir
from ledgerlens.sources.schemas import LEDGER_AND_PARTY_TABLES
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import audit_stream, order_stream, snapshot_stream


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _out(spark: SparkSession, data_dir: str, job: str) -> str:
    checkpoint_dir(spark)
    return dataset_output_dir(spark, data_dir, job)


def _riskiest(spark: SparkSession, data_dir: str) -> int | None:
    merchants, plans, installments = _t(spark, data_dir, "merchants", "plans", "installments")
    return collusion.riskiest_merchant(merchants, plans, installments)


def _components(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    customers, merchants, instruments = _t(spark, data_dir, "customers", "merchants", "payment_instruments")
    return identity.cut_lineage(identity.identity_components(customers, merchants, instruments, **kw))


def _graph(spark: SparkSession, data_dir: str):
    """Nodes and the identifier table, materialised once because several joins read it."""
    customers, merchants, instruments = _t(spark, data_dir, "customers", "merchants", "payment_instruments")
    ids = identity.cut_lineage(identity.node_identifiers(customers, merchants, instruments))
    return identity.identity_nodes(customers, merchants), ids


# ---- repayment -------------------------------------------------------------

def vintage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.vintage_curve(*_t(spark, data_dir, "plans", "installments"))


def merchant_vintage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    plans, installments = _t(spark, data_dir, "plans", "installments")
    return repayment.merchant_vintage_curve(plans, installments, _riskiest(spark, data_dir))


def all_merchant_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.all_merchant_vintage_curves(*_t(spark, data_dir, "plans", "installments"))


def missed_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.missed_streaks(*_t(spark, data_dir, "installments"))


def longest_missed_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.longest_missed_streak(*_t(spark, data_dir, "plans", "installments"))


def daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.daily_collections(*_t(spark, data_dir, "plans", "installments"))


def rolling_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.rolling_collections(*_t(spark, data_dir, "plans", "installments"))


def merchant_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.merchant_delinquency(*_t(spark, data_dir, "merchants", "plans", "installments"))


def merchant_delinquency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.merchant_delinquency_ranking(*_t(spark, data_dir, "merchants", "plans", "installments"))


def material_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.material_rank_changes(*_t(spark, data_dir, "merchants", "plans", "installments"))


def matured_merchant_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.matured_merchant_delinquency(*_t(spark, data_dir, "merchants", "plans", "installments"))


def plan_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.plan_maturity(*_t(spark, data_dir, "installments"))


def cohort_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.cohort_delinquency(*_t(spark, data_dir, "plans", "installments"))


def default_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.default_timing(*_t(spark, data_dir, "plans", "installments"))


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.roll_rates(*_t(spark, data_dir, "plans", "installments"))


def overdue_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.overdue_aging(*_t(spark, data_dir, "plans", "installments"))


def merchant_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.merchant_profitability(*_t(spark, data_dir, "merchants", "plans", "installments"))


def loss_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.loss_forecast(*_t(spark, data_dir, "plans", "installments"))


def ledger_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ledger_reconciliation_job(spark, *_t(spark, data_dir, "plans", "installments"),
                                          _out(spark, data_dir, "ledger_reconciliation_job"))


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.default_risk_job(spark, *_t(spark, data_dir, "plans", "installments", "customers", "merchants"),
                                 _out(spark, data_dir, "default_risk_model"))


# ---- identity graph --------------------------------------------------------

def identity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_nodes(*_t(spark, data_dir, "customers", "merchants"))


def node_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.node_identifiers(*_t(spark, data_dir, "customers", "merchants", "payment_instruments"))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_edges(_graph(spark, data_dir)[1])


def link_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.link_evidence(_graph(spark, data_dir)[1])


def link_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.link_classes(_graph(spark, data_dir)[1])


def reachable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, ids = _graph(spark, data_dir)
    roots = nodes.where(F.col("node_type") == "merchant").select("node_uid")
    return identity.reachable_nodes(nodes, ids, roots)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(spark, data_dir).select("node_type", "node_id", "component_id")


def true_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(spark, data_dir, max_hops=None).select("node_type", "node_id", "component_id")


def hub_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.hub_identifiers(
        identity.node_identifiers(*_t(spark, data_dir, "customers", "merchants", "payment_instruments")))


def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(spark, data_dir, max_identifier_degree=25).select("node_type", "node_id", "component_id")


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.component_sizes(_components(spark, data_dir))


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.component_members(_components(spark, data_dir), merchant_id=_riskiest(spark, data_dir))


def component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    members = identity.component_members(_components(spark, data_dir), merchant_id=_riskiest(spark, data_dir))
    return identity.component_edges(_graph(spark, data_dir)[1], members)


def cluster_review_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.cluster_review_pack(spark, *_t(spark, data_dir, "customers", "merchants", "payment_instruments"),
                                    _out(spark, data_dir, "cluster_review_pack"))


def nightly_component_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.nightly_component_refresh(
        spark, *_t(spark, data_dir, "customers", "merchants", "payment_instruments"),
        _out(spark, data_dir, "nightly_component_refresh"))


def incremental_component_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the components of the tables as they are, then bring them up to date from the change feed."""
    out = _out(spark, data_dir, "incremental_component_refresh")
    parties = dict(zip(refresh.PARTIES, _t(spark, data_dir, *refresh.PARTIES)))
    given = write_version(refresh.clustered_components(*parties.values()), f"{out}/components")
    return jobs.incremental_component_refresh(spark, spark.read.parquet(given), parties,
                                              read_table(spark, data_dir, "pii_changes"), out)


# ---- collusion -------------------------------------------------------------

def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.customer_concentration(*_t(spark, data_dir, "plans"), _riskiest(spark, data_dir))


def customer_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.customer_delinquency(*_t(spark, data_dir, "plans", "installments"))


def merchant_collusion(spark: SparkSession, data_dir: str) -> DataFrame:
    plans, installments = _t(spark, data_dir, "plans", "installments")
    return collusion.merchant_collusion(_components(spark, data_dir), plans, installments,
                                        _riskiest(spark, data_dir))


def all_merchant_collusion(spark: SparkSession, data_dir: str) -> DataFrame:
    plans, installments = _t(spark, data_dir, "plans", "installments")
    return collusion.all_merchant_collusion(_components(spark, data_dir), plans, installments)


def cluster_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.cluster_concentration(_components(spark, data_dir), *_t(spark, data_dir, "plans"))


def cluster_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.cluster_spend_concentration(_components(spark, data_dir), *_t(spark, data_dir, "plans"))


def cluster_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.cluster_delinquency(_components(spark, data_dir), *_t(spark, data_dir, "plans", "installments"))


def cluster_case_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.cluster_case_file(_components(spark, data_dir), *_t(spark, data_dir, "plans", "installments"))


def cluster_loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.cluster_loss_exposure(_components(spark, data_dir),
                                           *_t(spark, data_dir, "customers", "plans", "installments"))


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.triage_queue(_components(spark, data_dir),
                                  *_t(spark, data_dir, "plans", "installments", "cleared_parties"))


def cluster_default_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return collusion.cluster_default_timing(_components(spark, data_dir),
                                            *_t(spark, data_dir, "plans", "installments"))


def collusion_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = dict(zip(LEDGER_AND_PARTY_TABLES, _t(spark, data_dir, *LEDGER_AND_PARTY_TABLES)))
    return jobs.collusion_case_job(spark, tables, _out(spark, data_dir, "collusion_case_job"))


def merchant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.merchant_exposure(_components(spark, data_dir), *_t(spark, data_dir, "plans", "installments"))


def case_file_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, plans, installments = _t(spark, data_dir, "customers", "plans", "installments")
    components = _components(spark, data_dir)
    return cases.case_file_backtest(collusion.cluster_case_file(components, plans, installments), components, customers)


def coordinated_bust_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.coordinated_bust_outs(_components(spark, data_dir), *_t(spark, data_dir, "plans", "installments"))


def case_evidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = dict(zip(LEDGER_AND_PARTY_TABLES, _t(spark, data_dir, *LEDGER_AND_PARTY_TABLES)))
    return jobs.case_evidence_job(spark, tables, _out(spark, data_dir, "case_evidence_job"))


def case_file_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = dict(zip(LEDGER_AND_PARTY_TABLES, _t(spark, data_dir, *LEDGER_AND_PARTY_TABLES)))
    return jobs.case_file_refresh_job(spark, tables, read_table(spark, data_dir, "pii_changes"),
                                      _out(spark, data_dir, "case_file_refresh_job"))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.fraud_proximity(*_graph(spark, data_dir), read_table(spark, data_dir, "customers"))


def self_dealing_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "self_dealing_orders_stream")
    components = identity.cut_lineage(_components(spark, data_dir))
    query = order_stream.self_dealing_orders_stream(spark, table_path(data_dir, "plans"), components, f"{out}/orders",
                                                    f"{out}/checkpoint")
    query.awaitTermination()
    return order_stream.read_flagged_orders(spark, f"{out}/orders")


# ---- tables ----------------------------------------------------------------

def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_raw_tables(spark, data_dir, _out(spark, data_dir, "load_raw_tables"))


def normalize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.normalize_table(*_t(spark, data_dir, "installments"), "installments")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.constraint_violations(dict(zip(LEDGER_AND_PARTY_TABLES,
                                                  _t(spark, data_dir, *LEDGER_AND_PARTY_TABLES))))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.table_counts(dict(zip(LEDGER_AND_PARTY_TABLES, _t(spark, data_dir, *LEDGER_AND_PARTY_TABLES))))


def write_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    names = jobs.write_layout(spark, *_t(spark, data_dir, "plans", "installments"),
                              _out(spark, data_dir, "write_layout"))
    return jobs.layout_counts(spark, names)


def cohort_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.cohort_summary_job(spark, *_t(spark, data_dir, "plans", "installments"),
                                   _out(spark, data_dir, "cohort_summary_job"))


def repayment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.repayment_report(spark, *_t(spark, data_dir, "merchants", "plans", "installments"),
                                 _out(spark, data_dir, "repayment_report"))


# ---- changes and snapshots -------------------------------------------------

def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_changes(*_t(spark, data_dir, "customers", "pii_changes"), "customers")


def apply_merchant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_changes(*_t(spark, data_dir, "merchants", "pii_changes"), "merchants")


def apply_instrument_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.apply_changes(*_t(spark, data_dir, "payment_instruments", "pii_changes"), "payment_instruments")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, feed = _t(spark, data_dir, "customers", "pii_changes")
    return changes.snapshot_changes(customers, changes.apply_changes(customers, feed, "customers"), "customer_id")


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_change_history(*_t(spark, data_dir, "customers", "pii_changes"))


def erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.erasure_job(spark, *_t(spark, data_dir, "customers", "payment_instruments", "pii_changes"),
                            _out(spark, data_dir, "erasure_job"))


def change_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.change_feed_quarantine(spark, *_t(spark, data_dir, "pii_changes"),
                                       _out(spark, data_dir, "change_feed_quarantine"))


def snapshot_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "snapshot_upsert_stream")
    customers = read_table(spark, data_dir, "customers")
    query = snapshot_stream.snapshot_upsert_stream(spark, table_path(data_dir, "pii_changes"), customers,
                                                   f"{out}/state", f"{out}/checkpoint")
    query.awaitTermination()
    current = snapshot_stream.read_snapshot(spark, f"{out}/state")
    return customers if current is None else current


# ---- privacy and audit -----------------------------------------------------

def masked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.masked_customers(*_t(spark, data_dir, "customers"))


def masked_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.masked_merchants(*_t(spark, data_dir, "merchants"))


def masked_payment_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.masked_payment_instruments(*_t(spark, data_dir, "payment_instruments"))


def privacy_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("customers", "merchants", "payment_instruments")
    return jobs.privacy_views_job(spark, dict(zip(names, _t(spark, data_dir, *names))),
                                  _out(spark, data_dir, "privacy_views_job"))


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_log(read_table(spark, data_dir, "pii_changes"))


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audit(spark, data_dir)


def audit_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("customers", "merchants", "payment_instruments")
    return jobs.audit_capture_job(spark, read_table(spark, data_dir, "pii_changes"),
                                  dict(zip(names, _t(spark, data_dir, *names))),
                                  _out(spark, data_dir, "audit_capture_job"))


def _run_audit_stream(spark: SparkSession, data_dir: str, job: str, night_only: bool) -> DataFrame:
    out = _out(spark, data_dir, job)
    query = audit_stream.audit_log_stream(spark, table_path(data_dir, "pii_changes"), f"{out}/audit",
                                          f"{out}/checkpoint", night_only=night_only)
    query.awaitTermination()
    return audit_stream.read_audit_table(spark, f"{out}/audit")


def audit_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_audit_stream(spark, data_dir, "audit_log_stream", night_only=False)


def off_hours_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.off_hours_writes(_audit(spark, data_dir))


def off_hours_writes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_audit_stream(spark, data_dir, "off_hours_writes_stream", night_only=True)


def write_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.write_bursts(_audit(spark, data_dir))


def write_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _out(spark, data_dir, "write_bursts_stream")
    query = audit_stream.write_bursts_stream(spark, table_path(data_dir, "pii_changes"), f"{out}/writes",
                                             f"{out}/bursts", f"{out}/checkpoint")
    query.awaitTermination()
    return audit_stream.read_burst_windows(spark, f"{out}/bursts")


def unticketed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.unticketed_writes(_audit(spark, data_dir), read_table(spark, data_dir, "access_tickets"))


def ticket_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ticket_usage(*_t(spark, data_dir, "pii_changes", "access_tickets"))


def security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night-time, burst and unticketed writes; the audit rows are de-duplicated once for all three."""
    rows = identity.cut_lineage(_audit(spark, data_dir))
    return audit.security_alerts(rows, read_table(spark, data_dir, "access_tickets"))
