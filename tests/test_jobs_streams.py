"""Stored jobs and streams: replay safety, restarts, versioned replacement and layout."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audit as A
from ledgerlens.operators import changes as CH
from ledgerlens.operators import identity as G
from ledgerlens.operators import repayment as R
from ledgerlens.plans import jobs, storage
from ledgerlens.sources.schemas import CUSTOMERS, PII_CHANGES
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import audit_stream, snapshot_stream

PARTY = ("customers", "merchants", "payment_instruments")


def _same(a, b):
    def key(row):
        return tuple((v is None, str(v)) for v in row)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.select(*a.columns).collect()), key=key)


def test_versioned_table_keeps_previous_until_complete(spark, scratch):
    base = os.path.join(scratch, "t")
    assert storage.read_current(spark, base) is None
    storage.write_version(spark.range(3), base)
    storage.write_version(spark.range(5), base)
    assert storage.read_current(spark, base).count() == 5
    # a write that fails before its log entry leaves the previous version current
    with pytest.raises(Exception):
        storage.write_version(spark.range(2).select((F.col("id") / F.lit(0)).cast("int").alias("id"))
                              .where(F.raise_error("stopped") .isNull()), base)
    assert storage.read_current(spark, base).count() == 5


def test_component_refresh_rerun_is_identical(spark, sf_dir, scratch):
    c, m, i = (read_table(spark, sf_dir, n) for n in PARTY)
    first = jobs.nightly_component_refresh(spark, c, m, i, scratch)
    second = jobs.nightly_component_refresh(spark, c, m, i, scratch)
    assert _same(first, second)
    assert _same(storage.read_current(spark, f"{scratch}/components"), second)


def test_audit_capture_replays_without_duplicates(spark, odd_dir, scratch):
    feed = read_table(spark, odd_dir, "pii_changes")
    snaps = {n: read_table(spark, odd_dir, n) for n in PARTY}
    half = feed.where(F.col("change_id") % 2 == 0)
    jobs.audit_capture_job(spark, half, snaps, scratch)
    jobs.audit_capture_job(spark, half, snaps, scratch)
    log = jobs.audit_capture_job(spark, feed, snaps, scratch)
    assert log.count() == log.select("id").distinct().count()
    assert _same(log, A.audit_log(feed))
    for table in PARTY:
        expected = CH.apply_changes(snaps[table], feed, table)
        assert _same(jobs.current_table(spark, scratch, table), expected), table


def test_late_lower_change_id_never_overwrites(spark):
    """A change with a lower id arriving after a higher one is ignored by the keyed state."""
    customers = spark.createDataFrame([], CUSTOMERS)
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def change(cid, op, limit):
        image = (7, "2024-01-01", "NA", "A", limit, "active", "t", "1990-01-01", "e@x.test", 0) if limit else None
        return spark.createDataFrame([(cid, t, "a", "customers", op, 7, image, None, None)], PII_CHANGES)

    state = storage.initial_state(customers)
    state = storage.merge_changes(state, change(20, "DELETE", None), "customers")
    state = storage.merge_changes(state, change(10, "UPDATE", 5.0), "customers")
    assert storage.visible(state, "customers").isEmpty()
    state = storage.merge_changes(state, change(30, "INSERT", 9.0), "customers")
    assert [r.credit_limit_usd for r in storage.visible(state, "customers").collect()] == [9.0]


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark, odd_dir, scratch):
    customers, feed = (read_table(spark, odd_dir, n) for n in ("customers", "pii_changes"))
    storage.update_state(spark, scratch, "customers", customers, feed.where("false"))
    before = storage.part_paths(spark, scratch)
    assert len(before) > 100
    touched = feed.where("target_table = 'customers' AND operation = 'DELETE'").limit(3)
    touched = spark.createDataFrame(touched.collect(), feed.schema)
    storage.update_state(spark, scratch, "customers", customers, touched)
    after = storage.part_paths(spark, scratch)
    assert 1 <= sum(before.get(p) != path for p, path in after.items()) <= 3
    storage.update_state(spark, scratch, "customers", customers, feed.where("false"))
    assert storage.part_paths(spark, scratch) == after
    got = storage.visible(storage.read_state(spark, scratch, "customers"), "customers")
    assert _same(got, CH.apply_changes(customers, touched, "customers"))


def test_audit_stream_restart_holds_each_id_once(spark, sf_dir, scratch):
    feed = table_path(sf_dir, "pii_changes")
    sink, ckpt = f"{scratch}/audit", f"{scratch}/ckpt"
    audit_stream.audit_log_stream(spark, feed, sink, ckpt).awaitTermination()
    audit_stream.audit_log_stream(spark, feed, sink, ckpt).awaitTermination()
    # a fresh checkpoint replays the whole feed into the same table
    audit_stream.audit_log_stream(spark, feed, sink, f"{scratch}/ckpt2").awaitTermination()
    got = audit_stream.read_audit_table(spark, sink)
    assert _same(got, A.audit_log(read_table(spark, sf_dir, "pii_changes")))


def test_night_stream_equals_batch(spark, sf_dir, scratch):
    feed = table_path(sf_dir, "pii_changes")
    audit_stream.audit_log_stream(spark, feed, f"{scratch}/night", f"{scratch}/ck", night_only=True).awaitTermination()
    expected = A.off_hours_writes(A.audit_log(read_table(spark, sf_dir, "pii_changes")))
    assert _same(audit_stream.read_audit_table(spark, f"{scratch}/night"), expected)


def test_burst_stream_in_small_batches_equals_one_pass(spark, sf_dir, scratch):
    """Feed the stream in many files so that late rows arrive in later batches."""
    raw = read_table(spark, sf_dir, "pii_changes")
    folder = f"{scratch}/feed"
    raw.repartition(6, "change_id").write.parquet(folder)
    audit_stream.write_bursts_stream(spark, folder, f"{scratch}/rows", f"{scratch}/bursts", f"{scratch}/ck",
                                     threshold=5, max_files_per_trigger=1).awaitTermination()
    got = audit_stream.read_burst_windows(spark, f"{scratch}/bursts")
    audit = A.audit_log(raw)
    expected = (audit.select("actor", F.window("action_timestamp", "60 seconds", "10 seconds").alias("w"))
                .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "actor")
                .agg(F.count(F.lit(1)).alias("writes")).where("writes > 5"))
    assert expected.count() > 0
    assert _same(got, expected)


def test_burst_batches_read_only_the_hours_around_their_windows(spark, scratch):
    hour = 3_600
    feed = [[(1, 5), (2, 9)], [(3, 200 * hour), (2, 9)], [(4, 200 * hour - 20), (5, 12)]]
    for n, batch in enumerate(feed):
        rows = spark.createDataFrame([(i, dt.datetime.fromtimestamp(t, dt.timezone.utc), "customers", "UPDATE", "ann")
                                      for i, t in batch], "id long, action_timestamp timestamp, target_table string, "
                                                          "operation string, actor string")
        for _ in range(2):  # the second time as after a failure
            hours = audit_stream.store_slot_counts(rows, n, scratch)
    assert hours == [(0, hour), (199 * hour, 200 * hour)]
    counts = audit_stream.slot_counts(spark, scratch, hours, 2)
    assert {(r.slot, r.writes, r.touched) for r in counts.collect()} == {
        (0, 2, False), (1, 1, True), (20 * hour - 2, 1, True), (20 * hour, 1, False)}
    near = audit_stream.slot_counts(spark, scratch, [(0, hour)], 2)
    assert {r.slot for r in near.collect()} == {0, 1}
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(slot,-6)" in plan and "LessThan(slot,366)" in plan


def test_burst_windows_sum_each_window_once_without_multiplying_rows(spark):
    """Made-up counts around the borders of hours (every 360 slots), before 1970 too."""
    chance = random.Random(5)
    counts = {(actor, slot): (chance.randint(1, 9), chance.random() < 0.3)
              for actor in "ab" for slot in chance.sample(range(-370, 740), 500)}
    expected = {}
    for actor, start in {(actor, slot - n) for actor, slot in counts for n in range(6)}:
        inside = [counts[actor, slot] for slot in range(start, start + 6) if (actor, slot) in counts]
        if sum(n for n, _ in inside) > 12 and any(touched for _, touched in inside):
            expected[actor, start] = sum(n for n, _ in inside)
    rows = spark.createDataFrame([(*k, *v) for k, v in counts.items()], "actor string, slot long, writes long, touched boolean")
    got = audit_stream.burst_windows(rows, 12)
    assert sorted((r.actor, r.start, r.writes) for r in got.collect()) == sorted((*k, n) for k, n in expected.items())
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_snapshot_stream_equals_batch_apply(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "pii_changes")
    folder = f"{scratch}/feed"
    raw.repartition(4).write.parquet(folder)
    customers = read_table(spark, odd_dir, "customers")
    for _ in range(2):
        snapshot_stream.snapshot_upsert_stream(spark, folder, customers, f"{scratch}/state", f"{scratch}/ck",
                                               max_files_per_trigger=1).awaitTermination()
    got = snapshot_stream.read_snapshot(spark, f"{scratch}/state")
    assert _same(got, CH.apply_changes(customers, raw, "customers"))


def test_layout_removes_the_ledger_exchange(spark, sf_dir, scratch):
    plans, inst = read_table(spark, sf_dir, "plans"), read_table(spark, sf_dir, "installments")
    names = jobs.write_layout(spark, plans, inst, scratch, buckets=8)
    assert {r.table_name: r.row_count for r in jobs.layout_counts(spark, names).collect()} == {
        "plans": plans.count(), "installments": inst.count()}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        bucketed = R.cohort_delinquency(spark.table(names["plans"]), spark.table(names["installments"]),
                                        clustered=True)
        plan = bucketed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # only the final per-month aggregate shuffles; the ledger and plans do not
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert _same(bucketed, R.cohort_delinquency(plans, inst))


def test_cohort_job_and_review_pack(spark, sf_dir, scratch):
    plans, inst = read_table(spark, sf_dir, "plans"), read_table(spark, sf_dir, "installments")
    assert _same(jobs.cohort_summary_job(spark, plans, inst, scratch), R.cohort_delinquency(plans, inst))
    c, m, i = (read_table(spark, sf_dir, n) for n in PARTY)
    members = jobs.cluster_review_pack(spark, c, m, i, scratch)
    comp = G.identity_components(c, m, i)
    largest = G.component_sizes(comp, 1).orderBy(F.desc("cluster_size"), "component_id").first()
    assert members.count() == largest.cluster_size
    assert set(members.columns) == {"node_uid", "node_type", "node_id", "component_id", "label"}


def test_load_raw_tables_reports_counts(spark, odd_dir, scratch):
    summary = {r.table_name: (r.rows_read, r.rows_written)
               for r in jobs.load_raw_tables(spark, odd_dir, scratch).collect()}
    inst = read_table(spark, odd_dir, "installments")
    assert summary["installments"] == (inst.count(), inst.distinct().count())
    stored = storage.read_current(spark, f"{scratch}/installments")
    assert dict(stored.dtypes)["due_date"] == "date"
    assert storage.read_current(spark, f"{scratch}/constraint_violations").count() > 0


def test_quarantine_keeps_bad_rows_apart(spark, odd_dir, scratch):
    feed = read_table(spark, odd_dir, "pii_changes")
    bad = jobs.change_feed_quarantine(spark, feed, scratch)
    accepted = storage.read_current(spark, f"{scratch}/accepted")
    assert accepted.join(bad.select("change_id"), "change_id", "left_semi").isEmpty()
    assert accepted.count() + bad.select("change_id").distinct().count() == feed.select("change_id").distinct().count()


def test_load_from_csv_round_trips(spark, sf_dir, scratch):
    """Export the raw tables to CSV with a header and load them back under the declared schemas."""
    from ledgerlens.sources.schemas import LEDGER_AND_PARTY_TABLES
    from ledgerlens.sources.tables import read_csv_table
    for name in LEDGER_AND_PARTY_TABLES:
        raw = read_table(spark, sf_dir, name)
        (raw.write.option("header", True).option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{scratch}/{name}.csv"))
        back = read_csv_table(spark, f"{scratch}/{name}.csv", name)
        assert back.schema == raw.schema
        assert _same(CH.normalize_table(back, name), CH.normalize_table(raw, name)), name
    summary = {r.table_name: r.rows_read for r in jobs.load_raw_tables(spark, scratch, f"{scratch}/out", "csv").collect()}
    assert summary["installments"] == read_table(spark, sf_dir, "installments").count()


def _feed(spark, folder, start, rows):
    """Made-up changes of customer 1: ``(target_table, hour, email)`` with rising ids."""
    image = {f.name: None for f in CUSTOMERS.fields}
    data = [(start + i, dt.datetime(2026, 1, 5, hour), "ann", table, "UPDATE", 1,
             {**image, "customer_id": 1, "email": email} if table == "customers" else None, None, None)
            for i, (table, hour, email) in enumerate(rows)]
    spark.createDataFrame(data, PII_CHANGES).coalesce(1).write.mode("append").parquet(folder)


def test_streams_without_qualifying_rows_return_none(spark, scratch):
    feed = f"{scratch}/feed"
    _feed(spark, feed, 1, [("plans", 12, None)])
    audit_stream.audit_log_stream(spark, feed, f"{scratch}/a", f"{scratch}/ca", night_only=True).awaitTermination()
    assert audit_stream.read_audit_table(spark, f"{scratch}/a").columns == A.AUDIT_COLUMNS
    assert audit_stream.read_audit_table(spark, f"{scratch}/a").count() == 0
    audit_stream.write_bursts_stream(spark, feed, f"{scratch}/b", f"{scratch}/r", f"{scratch}/cb").awaitTermination()
    assert audit_stream.read_burst_windows(spark, f"{scratch}/r").count() == 0


def test_snapshot_under_a_new_checkpoint_keeps_newer_changes(spark, scratch):
    feed, base = f"{scratch}/feed", f"{scratch}/state"
    customers = spark.createDataFrame([], CUSTOMERS)
    for n, email in enumerate(["a@x", "b@x", "c@x"]):
        _feed(spark, feed, n + 1, [("customers", 12, email)])
        snapshot_stream.snapshot_upsert_stream(spark, feed, customers, base, f"{scratch}/c1").awaitTermination()
    _feed(spark, feed, 9, [("customers", 13, "new@x")])
    snapshot_stream.snapshot_upsert_stream(spark, feed, customers, base, f"{scratch}/c2").awaitTermination()
    assert [r.email for r in snapshot_stream.read_snapshot(spark, base).collect()] == ["new@x"]


def test_layout_writes_one_file_per_bucket(spark, sf_dir, scratch):
    plans, installments = (read_table(spark, sf_dir, n).repartition(6) for n in ("plans", "installments"))
    jobs.write_layout(spark, plans, installments, scratch, buckets=4)
    assert len([f for f in os.listdir(f"{scratch}/plans") if f.endswith(".parquet")]) <= 4
