"""Whole runs: read inputs, compute, and store result tables.

Each job writes its tables under ``out_dir`` as versioned tables (see
:mod:`ledgerlens.plans.storage`) and returns a small summary or the main
result read back from storage.  Jobs that apply changes keep keyed state, so
running them again on the same or an overlapping batch is safe.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cases, collusion, default_risk, identity, privacy, refresh, repayment
from ledgerlens.operators.audit import accepted_changes, audit_log, quarantine_reasons
from ledgerlens.operators.changes import apply_changes, constraint_violations, normalize_table
from ledgerlens.operators.history import erase_deleted_customers
from ledgerlens.operators.reconciliation import plan_issues, with_standing
from ledgerlens.plans.storage import append_new_ids, read_current, read_state, update_state, visible, write_version
from ledgerlens.sources.schemas import AUDITED_TABLES, LEDGER_AND_PARTY_TABLES
from ledgerlens.sources.tables import read_csv_table, read_table
from ledgerlens.streaming.audit_stream import DAY, read_audit_table, with_action_date


def _counts(spark: SparkSession, label: str, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def load_raw_tables(spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the five raw tables under declared schemas, normalise, validate and store them.

    Blank text becomes NULL and date text becomes dates; exact repeated rows
    are stored once.  The constraint report of the raw tables is stored
    beside them.  Returns ``table_name, rows_read, rows_written``.
    """
    raw = {}
    for name in LEDGER_AND_PARTY_TABLES:
        raw[name] = (read_table(spark, source_dir, name) if fmt == "parquet"
                     else read_csv_table(spark, f"{source_dir.rstrip('/')}/{name}.csv", name))
    write_version(constraint_violations(raw), f"{out_dir}/constraint_violations")
    rows = []
    for name, df in raw.items():
        path = write_version(normalize_table(df, name).distinct(), f"{out_dir}/{name}")
        rows.append((name, df.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def _table_name(out_dir: str, table: str) -> str:
    return f"ledger_{table}_{hashlib.sha1(out_dir.encode('utf-8')).hexdigest()[:12]}"


def write_layout(spark: SparkSession, plans: DataFrame, installments: DataFrame, out_dir: str,
                 buckets: int | None = None) -> dict[str, str]:
    """Store plans and installments bucketed and sorted by ``plan_id`` into the same buckets.

    Content is unchanged, repeated rows included.  Joins and plan-level
    aggregates over the two stored tables then need no exchange.  Rows are dealt
    by bucket first, so each bucket is one file.  Returns the
    catalog names of the two tables.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = {}
    for table, df in (("plans", plans), ("installments", installments)):
        name = _table_name(out_dir, table)
        (df.repartition(n, "plan_id").write.mode("overwrite").bucketBy(n, "plan_id").sortBy("plan_id")
         .option("path", f"{out_dir}/{table}").saveAsTable(name))
        names[table] = name
    return names


def layout_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    return _counts(spark, "table_name", [(t, spark.table(n).count()) for t, n in names.items()])


def cohort_summary_job(spark: SparkSession, plans: DataFrame, installments: DataFrame, out_dir: str) -> DataFrame:
    """Store the ledger bucketed by plan, then store and return the cohort delinquency table."""
    names = write_layout(spark, plans, installments, f"{out_dir}/ledger")
    cohorts = repayment.cohort_delinquency(spark.table(names["plans"]), spark.table(names["installments"]),
                                           clustered=True)
    return spark.read.parquet(write_version(cohorts, f"{out_dir}/cohort_delinquency"))


def repayment_report(spark: SparkSession, merchants: DataFrame, plans: DataFrame, installments: DataFrame,
                     out_dir: str) -> DataFrame:
    """Store the vintage curve, longest streaks, rolling collections and delinquency ranking."""
    results = {
        "vintage_curve": repayment.vintage_curve(plans, installments),
        "longest_missed_streak": repayment.longest_missed_streak(plans, installments),
        "rolling_collections": repayment.rolling_collections(plans, installments),
        "merchant_delinquency_ranking": repayment.merchant_delinquency_ranking(merchants, plans, installments),
    }
    rows = []
    for name, df in results.items():
        rows.append((name, spark.read.parquet(write_version(df, f"{out_dir}/{name}")).count()))
    return _counts(spark, "result_name", rows)


def privacy_views_job(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str,
                      secret: str | None = None) -> DataFrame:
    """Store the three masked tables analysts read in place of raw personal data."""
    rows = []
    for view, (source, mask) in privacy.MASKED_VIEWS.items():
        path = write_version(mask(sources[source], secret), f"{out_dir}/{view}")
        rows.append((view, spark.read.parquet(path).count()))
    return _counts(spark, "table_name", rows)


def nightly_component_refresh(spark: SparkSession, customers: DataFrame, merchants: DataFrame,
                              instruments: DataFrame, out_dir: str) -> DataFrame:
    """Recompute identity components and store them as the table scoring jobs read.

    The new table replaces the previous one only once it is complete.
    """
    comp = identity.identity_components(customers, merchants, instruments)
    path = write_version(comp.select("node_type", "node_id", "node_uid", "component_id"), f"{out_dir}/components")
    return spark.read.parquet(path)


def incremental_component_refresh(spark: SparkSession, stored: DataFrame, parties: dict[str, DataFrame],
                                  changes: DataFrame, out_dir: str) -> DataFrame:
    """Bring ``stored`` components up to date from the change feed; return the accounts that moved.

    ``stored`` holds the components of ``parties`` as they are, from
    :func:`ledgerlens.operators.refresh.clustered_components` or from the table
    this job wrote the day before.  The changed party tables and the new
    components are stored under ``out_dir``, each replaced only once complete.
    """
    after = {n: spark.read.parquet(write_version(apply_changes(parties[n], changes, n), f"{out_dir}/{n}"))
             for n in AUDITED_TABLES}
    result = refresh.refresh_components(stored, parties, after, changes)
    write_version(result.components, f"{out_dir}/components")
    return spark.read.parquet(write_version(result.moved, f"{out_dir}/moved"))


def collusion_case_job(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                       merchant_id: int | None = None) -> DataFrame:
    """Components, one merchant's collusion evidence and the ranked case file, all stored.

    The merchant defaults to the one with the highest seasoned rate.  Returns
    the stored case file.
    """
    comp = nightly_component_refresh(spark, tables["customers"], tables["merchants"],
                                     tables["payment_instruments"], out_dir)
    if merchant_id is None:
        merchant_id = collusion.riskiest_merchant(tables["merchants"], tables["plans"], tables["installments"])
    if merchant_id is not None:
        evidence = collusion.merchant_collusion(comp, tables["plans"], tables["installments"], merchant_id)
        write_version(evidence.withColumn("merchant_id", F.lit(merchant_id).cast("bigint")),
                      f"{out_dir}/merchant_collusion")
    case_file = collusion.cluster_case_file(comp, tables["plans"], tables["installments"])
    return spark.read.parquet(write_version(case_file, f"{out_dir}/cluster_case_file"))


def case_evidence_job(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Cases, their members with masked personal data, and the hashed identifiers members share, all stored.

    Returns the stored members.
    """
    party = tables["customers"], tables["merchants"], tables["payment_instruments"]
    ids = identity.cut_lineage(identity.node_identifiers(*party))
    comp = identity.cut_lineage(identity.components_from_identifiers(identity.identity_nodes(*party[:2]), ids))
    case_file = collusion.cluster_case_file(comp, tables["plans"], tables["installments"])
    stored = spark.read.parquet(write_version(case_file, f"{out_dir}/cases"))
    write_version(cases.shared_identifiers(ids, comp), f"{out_dir}/shared_identifiers")
    members = cases.case_members(stored, comp, ids, *party[:2])
    return spark.read.parquet(write_version(members, f"{out_dir}/members"))


def case_file_refresh_job(spark: SparkSession, tables: dict[str, DataFrame], changes: DataFrame,
                          out_dir: str) -> DataFrame:
    """Apply the change feed, score all clusters anew and report which cases are new, gone or moved.

    The changed party tables and the new case file are stored under
    ``out_dir``; ``tables`` stay as they are, so a second run gives the same.
    """
    def case_file(party: dict[str, DataFrame]) -> DataFrame:
        comp = identity.cut_lineage(identity.identity_components(*[party[n] for n in AUDITED_TABLES]))
        return collusion.cluster_case_file(comp, tables["plans"], tables["installments"])

    changed = {n: spark.read.parquet(write_version(apply_changes(tables[n], changes, n), f"{out_dir}/{n}"))
               for n in AUDITED_TABLES}
    new = spark.read.parquet(write_version(case_file(changed), f"{out_dir}/cluster_case_file"))
    moved = cases.compare_case_files(case_file(tables), new)
    return spark.read.parquet(write_version(moved, f"{out_dir}/case_changes"))


def cluster_review_pack(spark: SparkSession, customers: DataFrame, merchants: DataFrame, instruments: DataFrame,
                        out_dir: str) -> DataFrame:
    """Members and links of the largest cluster, without personal data, stored for drawing."""
    ids = identity.node_identifiers(customers, merchants, instruments)
    comp = identity.cut_lineage(identity.components_from_identifiers(identity.identity_nodes(customers, merchants),
                                                                     ids))
    members = identity.component_members(comp, component_id=identity.largest_component(comp))
    members_path = write_version(members, f"{out_dir}/members")
    stored = spark.read.parquet(members_path)
    write_version(identity.component_edges(ids, stored), f"{out_dir}/links")
    return stored


def audit_capture_job(spark: SparkSession, changes: DataFrame, snapshots: dict[str, DataFrame],
                      out_dir: str) -> DataFrame:
    """Append audit rows for a change batch, then apply the batch to the personal-data tables.

    The audit log is written first.  Both steps are replay-safe: audit rows
    are appended only for ids not yet stored, and each table keeps the change
    id that set every key, so an older change never overwrites a newer one.
    Returns the audit log after the run.
    """
    log_path = f"{out_dir}/audit_log"
    append_new_ids(with_action_date(audit_log(changes)), log_path, DAY)
    for table in AUDITED_TABLES:
        update_state(spark, f"{out_dir}/{table}", table, snapshots[table], changes)
    return read_audit_table(spark, log_path)


def current_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """A personal-data table as maintained by :func:`audit_capture_job`."""
    state = read_state(spark, f"{out_dir}/{table}", table)
    return None if state is None else visible(state, table)


def change_feed_quarantine(spark: SparkSession, changes: DataFrame, out_dir: str) -> DataFrame:
    """Store bad feed rows (with reasons) apart from the accepted ones; return the bad ones."""
    bad = spark.read.parquet(write_version(quarantine_reasons(changes), f"{out_dir}/quarantine"))
    write_version(accepted_changes(changes), f"{out_dir}/accepted")
    return bad


def ledger_reconciliation_job(spark: SparkSession, plans: DataFrame, installments: DataFrame, out_dir: str) -> DataFrame:
    """Store the ledger with contradictory plans set apart; return the issues found.

    The tables ``plans`` and ``installments`` are partitioned by ``standing``:
    risk reports read only ``sound`` rows.  The installments of unknown plans are
    ``orphaned``.  Rows are stored as they came, copies included.
    """
    issues = spark.read.parquet(write_version(plan_issues(plans, installments), f"{out_dir}/issues"))
    for name, rows in (("plans", plans), ("installments", installments)):
        write_version(with_standing(rows, plans, issues), f"{out_dir}/{name}", partition_by=("standing",))
    return issues


def erasure_job(spark: SparkSession, customers: DataFrame, instruments: DataFrame, changes: DataFrame,
                out_dir: str) -> DataFrame:
    """Store the party tables and the change feed without the personal data of deleted customers.

    Returns what was removed per customer.  The tables given, and versions
    stored by earlier runs, still hold the data: delete them once the new
    tables are in use.
    """
    result = erase_deleted_customers(customers, instruments, changes)
    for name in ("customers", "payment_instruments", "pii_changes"):
        write_version(getattr(result, name), f"{out_dir}/{name}")
    return spark.read.parquet(write_version(result.removed, f"{out_dir}/removed"))


def default_risk_job(spark: SparkSession, plans: DataFrame, installments: DataFrame, customers: DataFrame,
                     merchants: DataFrame, out_dir: str) -> DataFrame:
    """Learn from finished plans how likely a plan is to default, store the model and score every plan.

    Returns the stored scores, beside them each plan's outcome where it is known.
    """
    features = identity.cut_lineage(default_risk.plan_features(plans, installments, customers, merchants))
    outcomes = identity.cut_lineage(default_risk.plan_outcomes(plans, installments))
    model = default_risk.train(features, outcomes)
    path = f"{out_dir}/models/{time.time_ns()}"
    model.save(path)
    write_version(spark.createDataFrame([(path,)], "path string"), f"{out_dir}/current_model")
    scores = (default_risk.score(features, model).join(outcomes, "plan_id")
              .select("plan_id", "customer_id", "held_out", "outcome", "default_probability"))
    return spark.read.parquet(write_version(scores, f"{out_dir}/scores"))


def current_risk_model(spark: SparkSession, out_dir: str) -> PipelineModel | None:
    """The model that :func:`default_risk_job` stored last, to score new orders with."""
    found = read_current(spark, f"{out_dir}/current_model")
    return None if found is None else PipelineModel.load(found.first().path)
