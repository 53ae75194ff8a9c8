import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ranges import count_below
from ledgerlens.operators import audit as A
from ledgerlens.operators import audit_sql as AS
from ledgerlens.operators import changes as CH
from ledgerlens.operators import changes_sql as CS
from ledgerlens.operators import privacy as P
from ledgerlens.operators import privacy_sql as PS
from ledgerlens.sources.schemas import ACCESS_TICKETS, CUSTOMERS, PII_CHANGES
from ledgerlens.sources.tables import read_table

from compare import assert_matches_sql

NAMES = ("customers", "merchants", "payment_instruments", "plans", "installments", "pii_changes",
         "access_tickets")


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def world(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, {n: read_table(spark, folder, n) for n in NAMES}


def test_masked_views(world):
    folder, t = world
    assert_matches_sql(P.masked_customers(t["customers"]), folder, PS.MASKED_CUSTOMERS_SQL, ["customer_id"])
    assert_matches_sql(P.masked_merchants(t["merchants"]), folder, PS.MASKED_MERCHANTS_SQL, ["merchant_id"])
    assert_matches_sql(P.masked_payment_instruments(t["payment_instruments"]), folder,
                       PS.MASKED_PAYMENT_INSTRUMENTS_SQL, ["instrument_id"])


def test_no_raw_personal_value_survives_masking(world):
    folder, t = world
    for view, (source, mask) in P.MASKED_VIEWS.items():
        raw = t[source]
        masked = mask(raw)
        hidden = [c for c in P.PERSONAL_COLUMNS[source] if "dob" not in c]
        values = raw.select(F.explode(F.array(*[F.col(c) for c in hidden])).alias("v")).where(
            F.length("v") > 1).distinct()
        cells = masked.select(F.explode(F.array(*[F.col(c).cast("string") for c in masked.columns])).alias("v"))
        assert cells.join(values, "v", "left_semi").isEmpty(), view
        for c in masked.columns:
            if c.endswith("dob_masked"):
                assert masked.where((F.month(c) != 1) | (F.dayofmonth(c) != 1)).isEmpty()


def test_audit_log(world):
    folder, t = world
    assert_matches_sql(A.audit_log(t["pii_changes"]), folder, AS.AUDIT_LOG_SQL, ["id"])


def test_off_hours(world):
    folder, t = world
    assert_matches_sql(A.off_hours_writes(A.audit_log(t["pii_changes"])), folder, AS.OFF_HOURS_WRITES_SQL, ["id"])


def test_write_bursts(world):
    folder, t = world
    assert_matches_sql(A.write_bursts(A.audit_log(t["pii_changes"])), folder, AS.WRITE_BURSTS_SQL, ["id"])


def test_unticketed(world):
    folder, t = world
    assert_matches_sql(A.unticketed_writes(A.audit_log(t["pii_changes"]), t["access_tickets"]), folder,
                       AS.UNTICKETED_WRITES_SQL, ["id"])


def test_security_alerts(world):
    folder, t = world
    assert_matches_sql(A.security_alerts(A.audit_log(t["pii_changes"]), t["access_tickets"]), folder,
                       AS.SECURITY_ALERTS_SQL, ["id", "alert_type"])


def test_quarantine(world):
    folder, t = world
    assert_matches_sql(A.quarantine_reasons(t["pii_changes"]), folder, AS.CHANGE_FEED_QUARANTINE_SQL,
                       ["change_id", "reason"])


@pytest.mark.parametrize("table,sql", [("customers", CS.APPLY_CHANGES_SQL),
                                       ("merchants", CS.APPLY_MERCHANT_CHANGES_SQL),
                                       ("payment_instruments", CS.APPLY_INSTRUMENT_CHANGES_SQL)])
def test_apply_changes(world, table, sql):
    folder, t = world
    from ledgerlens.sources.schemas import PRIMARY_KEYS
    assert_matches_sql(CH.apply_changes(t[table], t["pii_changes"], table), folder, sql, [PRIMARY_KEYS[table]])


def test_snapshot_changes(world):
    folder, t = world
    after = CH.apply_changes(t["customers"], t["pii_changes"], "customers")
    assert_matches_sql(CH.snapshot_changes(t["customers"], after, "customer_id"), folder,
                       CS.SNAPSHOT_CHANGES_SQL, ["customer_id"])


def test_normalize_and_counts(world):
    folder, t = world
    assert_matches_sql(CH.normalize_table(t["installments"], "installments"), folder,
                       CS.NORMALIZE_INSTALLMENTS_SQL,
                       ["installment_id", "plan_id", "installment_no", "due_date", "amount_due_usd", "paid_date",
                        "paid_amount_usd", "late_fee_usd", "status"])
    five = {n: t[n] for n in ("merchants", "customers", "payment_instruments", "plans", "installments")}
    assert_matches_sql(CH.table_counts(five), folder, CS.TABLE_COUNTS_SQL, ["table_name"])
    assert_matches_sql(CH.constraint_violations(five), folder, CS.CONSTRAINT_VIOLATIONS_SQL,
                       ["table_name", "rule", "column_name"])


# ---- hand-built cases --------------------------------------------------------

def test_masks_of_odd_values(spark):
    # made-up personal values for the test
    rows = [(1, "abc", "1984-11-23", "kim@a@b.example"), (2, "", "", ""), (3, None, None, None),
            (4, "x", "1984-13-01", "nope")]
    customers = spark.createDataFrame(
        [(k, "2024-01-01", "NA", "A", 1.0, "active", tax, dob, email, 0) for k, tax, dob, email in rows], CUSTOMERS)
    got = {r.customer_id: (r.tax_id_hashed, r.dob_masked, r.email_masked)
           for r in P.masked_customers(customers).collect()}
    assert got[1][0].startswith("ba7816bf") and got[1][1:] == (dt.date(1984, 1, 1), "k***@a@b.example")
    assert got[2] == (None, None, None) and got[3] == (None, None, None)
    assert got[4][1:] == (None, "n***@")
    salted = P.masked_customers(customers, secret="s3cret").where("customer_id = 1").first()
    assert salted.tax_id_hashed != got[1][0]


def _feed(spark, rows):
    """Change rows given as (change_id, 'HH:MM:SS', actor, table, operation, record_id, credit_limit)."""
    out = []
    for cid, hms, actor, table, op, rid, limit in rows:
        ts = dt.datetime.fromisoformat(f"2026-03-01T{hms}+00:00")
        image = None
        if table == "customers" and op in ("INSERT", "UPDATE"):
            image = (rid, "2024-01-01", "NA", "A", limit, "active", "t", "1990-01-01", "e@x.test", 0)
        out.append((cid, ts, actor, table, op, rid, image, None, None))
    return spark.createDataFrame(out, PII_CHANGES)


def test_insert_update_delete_round_trip(spark):
    customers = spark.createDataFrame(
        [(1, "2024-01-01", "NA", "A", 100.0, "active", "t", "1990-01-01", "e@x.test", 0)], CUSTOMERS)
    feed = _feed(spark, [(10, "09:00:00", None, "customers", "INSERT", 9999, 5000.0),
                         (11, "09:00:01", "ana", "customers", "UPDATE", 9999, 6000.0),
                         (12, "09:00:02", "ana", "customers", "DELETE", 9999, None),
                         (13, "09:00:03", "ana", "plans", "UPDATE", 5, None),
                         # a copy of change 11 delivered late
                         (11, "09:00:01", "ana", "customers", "UPDATE", 9999, 6000.0)])
    audit = A.audit_log(feed).orderBy("id").collect()
    assert [(r.id, r.operation, r.actor) for r in audit] == [
        (10, "INSERT", "sqlite_session_user"), (11, "UPDATE", "ana"), (12, "DELETE", "ana")]
    after = CH.apply_changes(customers, feed, "customers")
    assert sorted(tuple(r) for r in after.collect()) == sorted(tuple(r) for r in customers.collect())
    assert CH.snapshot_changes(customers, after, "customer_id").isEmpty()


def test_latest_change_wins_whatever_its_time(spark):
    customers = spark.createDataFrame([], CUSTOMERS)
    feed = _feed(spark, [(20, "10:00:00", "a", "customers", "UPDATE", 7, 1.0),
                         (21, "08:00:00", "a", "customers", "UPDATE", 7, 2.0)])
    assert [r.credit_limit_usd for r in CH.apply_changes(customers, feed, "customers").collect()] == [2.0]


def test_off_hours_and_burst_bounds(spark):
    feed = _feed(spark, [(1, "21:59:59", "a", "customers", "UPDATE", 1, 1.0),
                         (2, "22:00:00", "a", "customers", "UPDATE", 1, 1.0),
                         (3, "05:59:59", "a", "customers", "UPDATE", 1, 1.0),
                         (4, "06:00:00", "a", "customers", "UPDATE", 1, 1.0)])
    assert sorted(r.id for r in A.off_hours_writes(A.audit_log(feed)).collect()) == [2, 3]
    burst = _feed(spark, [(100 + k, f"12:00:{k:02d}", "svc", "customers", "UPDATE", 1, 1.0) for k in range(51)])
    got = A.write_bursts(A.audit_log(burst), threshold=50).collect()
    assert [(r.id, r.writes_in_window) for r in got] == [(150, 51)]
    spread = _feed(spark, [(200, "12:00:00", "svc", "customers", "UPDATE", 1, 1.0),
                           (201, "12:01:00", "svc", "customers", "UPDATE", 1, 1.0),
                           (202, "12:00:59", "svc", "customers", "UPDATE", 1, 1.0)])
    counts = {r.id: r.writes_in_window for r in A.write_bursts(A.audit_log(spread), threshold=0).collect()}
    assert counts == {200: 1, 202: 2, 201: 2}


def test_ticket_coverage(spark):
    feed = _feed(spark, [(1, "10:00:00", "ana", "customers", "UPDATE", 1, 1.0),
                         (2, "11:00:00", "ana", "customers", "UPDATE", 1, 1.0),
                         (3, "10:30:00", "bob", "customers", "UPDATE", 1, 1.0),
                         (4, "10:30:00", None, "customers", "UPDATE", 1, 1.0)])
    t0 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    tickets = spark.createDataFrame([
        (1, "T-1", "ana", "customers", t0, t0 + dt.timedelta(hours=1), "approved", "made-up ticket"),
        (2, "T-2", "bob", "customers", t0, t0 + dt.timedelta(hours=1), "pending", "made-up ticket"),
        (3, "T-3", "bob", "customers", t0 + dt.timedelta(hours=1), t0, "approved", "made-up ticket"),
    ], ACCESS_TICKETS)
    got = sorted(r.id for r in A.unticketed_writes(A.audit_log(feed), tickets).collect())
    assert got == [2, 3, 4]


def test_ticket_usage(world):
    folder, t = world
    assert_matches_sql(A.ticket_usage(t["pii_changes"], t["access_tickets"]), folder, AS.TICKET_USAGE_SQL, ["ticket_id"])


def test_overlapping_tickets_are_counted_without_pairing_them_with_writes(spark):
    """Made-up writes of few records under many overlapping tickets, some days long."""
    chance, t0 = random.Random(3), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

    def minute(n):
        return t0 + dt.timedelta(minutes=n)

    writes = [(n, minute(chance.randrange(4_000)), chance.choice("ab"), "customers", "UPDATE", chance.choice([*range(9), None]))
              for n in range(300)]
    feed = spark.createDataFrame(writes + writes[:20], "change_id long, changed_at timestamp, actor string, "
                                                       "target_table string, operation string, record_id long")
    spans = [(chance.randrange(4_000), chance.choice([-5, 0, 1, 60, 500, 3_000])) for _ in range(80)]
    tickets = [(n, f"T-{n}", chance.choice("abc"), "customers", minute(begin), minute(begin + length), "approved", "made up")
               for n, (begin, length) in enumerate(spans)]
    expected = {}
    for ticket, _, actor, _, begin, end, *_ in tickets:
        under = [(at, record) for _, at, who, _, _, record in writes if who == actor and begin <= at < end]
        times = [at for at, _ in under]
        expected[ticket] = (len(under), len({record for _, record in under} - {None}), min(times, default=None),
                            max(times, default=None))
    used = A.ticket_usage(feed, spark.createDataFrame(tickets, ACCESS_TICKETS))
    seconds = [F.unix_seconds(c).alias(c) for c in ("first_write_at", "last_write_at")]
    got = {r[0]: tuple(r[1:]) for r in used.select("ticket_id", "writes", "records", *seconds).collect()}
    assert got == {k: (n, m, a and a.timestamp(), b and b.timestamp()) for k, (n, m, a, b) in expected.items()}
    # The one join adds the counts to the tickets.
    assert used._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_count_below_equals_a_plain_count():
    chance = np.random.default_rng(1)
    for size in (0, 1, 2, 7, 8, 9, 100):
        values, limits = chance.integers(0, 20, size), chance.integers(-1, 22, 50)
        starts = chance.integers(0, size + 1, 50)
        ends = np.minimum(size, starts + chance.integers(0, size + 1, 50))
        assert count_below(values, starts, ends, limits).tolist() == [
            (values[a:b] < limit).sum() for a, b, limit in zip(starts, ends, limits)]


def test_unusable_customer_changes_count_as_never_sent(spark):
    before = [(1, "2024-01-01", "NA", "A", 100.0, "active", "t", "1990-01-01", "e@x.test", 0)]
    customers = spark.createDataFrame(before, CUSTOMERS)
    feed = _feed(spark, [(30, "09:00:00", "a", "customers", "UPDATE", 1, 5.0),
                         (31, "09:00:01", "a", "customers", "UPDATE", 1, 6.0),
                         (32, "09:00:02", "a", "customers", "INSERT", 2, 7.0),
                         (33, "09:00:03", "a", "customers", "update", 1, 8.0)])
    # The image of change 31 is lost; that of change 32 belongs to another customer.
    image = F.when(F.col("change_id") != 31, F.col("customer_row"))
    feed = feed.withColumn("customer_row", image).withColumn(
        "record_id", F.when(F.col("change_id") == 32, F.lit(3)).otherwise(F.col("record_id")).cast("long"))
    got = CH.apply_changes(customers, feed, "customers").collect()
    assert [(r.customer_id, r.credit_limit_usd) for r in got] == [(1, 5.0)]


def test_overlapping_tickets_merge_within_time_slices(spark):
    t = lambda h, m=0: dt.datetime(2026, 3, 1, h, m, tzinfo=dt.timezone.utc)
    tickets = spark.createDataFrame(  # made-up tickets: two overlap, one touches them, one lies apart, one is refused
        [(1, t(8, 30), t(10, 15), "approved"), (2, t(9, 50), t(11), "approved"), (3, t(11), t(11, 20), "approved"),
         (4, t(11, 40), t(11, 50), "approved"), (5, t(11, 20), t(11, 40), "refused"), (6, t(9), t(9), "approved")],
        "ticket_id long, valid_from timestamp, valid_to timestamp, status string").selectExpr(
            "*", "'ann' actor", "'customers' target_table")
    got = sorted((r.starts // 60_000_000 % 1440, r.ends // 60_000_000 % 1440) for r in A.covered_intervals(tickets).collect())
    assert got == [(510, 540), (540, 600), (600, 660), (660, 680), (700, 710)]
