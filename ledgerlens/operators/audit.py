"""Audit log of writes to personal data, and detectors over it.

The change feed (``pii_changes``) has one row per changed row of a table.  An
audit row is kept for every insert, update or delete of ``customers``,
``merchants`` or ``payment_instruments``, whether or not a personal column
changed.  Rows delivered twice under one ``change_id`` count once, and the
audit id, time and actor all come from the feed, so a replay of the same feed
gives the same log.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import DEFAULT_ACTOR
from ledgerlens.functions.ranges import count_below
from ledgerlens.sources.schemas import AUDITED_TABLES, PRIMARY_KEYS, ROW_IMAGE_COLUMN

OPERATIONS = ("INSERT", "UPDATE", "DELETE")
AUDIT_COLUMNS = ["id", "action_timestamp", "target_table", "operation", "actor"]


def audited_changes(changes: DataFrame) -> Column:
    """Feed rows that belong in the audit log."""
    return F.col("target_table").isin(*AUDITED_TABLES) & F.col("operation").isin(*OPERATIONS)


def audit_projection(changes: DataFrame) -> DataFrame:
    """Audit columns of the kept feed rows, without de-duplication (stream-safe)."""
    return (changes.where(audited_changes(changes))
            .select(F.col("change_id").alias("id"),
                    F.col("changed_at").alias("action_timestamp"),
                    "target_table", "operation",
                    F.coalesce("actor", F.lit(DEFAULT_ACTOR)).alias("actor")))


def audit_log(changes: DataFrame) -> DataFrame:
    """One audit row per kept change, each ``change_id`` once."""
    return audit_projection(changes).dropDuplicates(["id"])


def utc_hour(ts: str | Column) -> Column:
    """Hour of day in UTC of an instant, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def zone_hour(ts: str | Column, zone: str, session_zone: str) -> Column:
    """Hour of day of an instant in ``zone``."""
    if zone.upper() in ("UTC", "Z", "GMT"):
        return utc_hour(ts)
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(F.from_utc_timestamp(F.to_utc_timestamp(c, session_zone), zone))


def off_hours_condition(start: int = 22, end: int = 6, zone: str = "UTC", session_zone: str = "UTC") -> Column:
    h = zone_hour("action_timestamp", zone, session_zone)
    return (h >= F.lit(start)) | (h < F.lit(end)) if start > end else (h >= F.lit(start)) & (h < F.lit(end))


def off_hours_writes(audit: DataFrame, start: int = 22, end: int = 6, zone: str = "UTC") -> DataFrame:
    """Audit rows written at night: hour ``>= start`` or ``< end`` in ``zone``."""
    session_zone = audit.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    return audit.where(off_hours_condition(start, end, zone, session_zone))


def _burst_counts(audit: DataFrame, seconds: int) -> DataFrame:
    span = seconds * 1_000_000
    rows = (audit.withColumn("us", F.unix_micros("action_timestamp"))
            .withColumn("bucket", F.floor(F.col("us") / F.lit(span))))
    own = rows.withColumn("is_query", F.lit(True))
    carried = rows.withColumn("bucket", F.col("bucket") + 1).withColumn("is_query", F.lit(False))
    frame = Window.partitionBy("actor", "bucket").orderBy("us").rangeBetween(-(span - 1), 0)
    return (own.unionByName(carried)
            .withColumn("writes_in_window", F.count(F.lit(1)).over(frame))
            .where(F.col("is_query")))


def write_bursts(audit: DataFrame, threshold: int = 50, seconds: int = 60) -> DataFrame:
    """Writes whose actor made more than ``threshold`` writes in ``(t - seconds, t]``.

    A window partitioned by actor alone would put the busiest service account
    in one task.  Instead time is cut into buckets of ``seconds``: each row is
    counted in its own bucket and copied as context into the next one, so a
    partition holds at most two buckets of one actor, and every window
    ``(t - seconds, t]`` lies inside the partition of ``t``'s bucket.
    """
    return (_burst_counts(audit, seconds)
            .where(F.col("writes_in_window") > F.lit(threshold))
            .select("id", "actor", "action_timestamp", "writes_in_window"))


# Writes and tickets meet within slices of time this long, so no task holds a whole day of a busy account.
SLICE_SECONDS = 3_600

# Use of tickets is counted within longer ones: a ticket then takes part in few, and each costs a call.
USAGE_SLICE_SECONDS = 6 * 3_600


def _slice_numbers(micros: Column, seconds: int = SLICE_SECONDS) -> Column:
    return F.floor(micros / F.lit(seconds * 1_000_000))


def _ticket_slices(tickets: DataFrame, seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each ticket cut at the borders of time slices: ``slice`` and ``starts, ends`` in microseconds.

    A ticket gives a row for every slice it lasts.
    """
    width = F.lit(seconds * 1_000_000)
    numbers = F.sequence(_slice_numbers(F.col("begin"), seconds), _slice_numbers(F.col("end") - 1, seconds))
    return (tickets.withColumns({"begin": F.unix_micros("valid_from"), "end": F.unix_micros("valid_to")})
            .where(F.col("end") > F.col("begin"))
            .withColumn("slice", F.explode(numbers))
            .withColumns({"starts": F.greatest("begin", F.col("slice") * width),
                          "ends": F.least("end", (F.col("slice") + 1) * width)})
            .drop("end", "valid_from", "valid_to"))


def covered_intervals(tickets: DataFrame) -> DataFrame:
    """When each actor may write to each table: disjoint intervals ``starts, ends`` within each time slice.

    However many tickets overlap, a slice they fill gives one row, and already
    every task of the first stage keeps only one.
    """
    key = ["actor", "target_table", "slice"]
    pieces = _ticket_slices(tickets.where(F.col("status") == "approved")).select(*key, "starts", "ends").distinct()
    in_order = Window.partitionBy(*key).orderBy("starts", "ends")
    reached = F.max("ends").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("gap", F.when(F.col("starts") <= reached, 0).otherwise(1))
            .withColumn("island", F.sum("gap").over(in_order))
            .groupBy(*key, "island").agg(F.min("starts").alias("starts"), F.max("ends").alias("ends")).drop("island"))


def _usage_in_slice(rows: pa.Table) -> pa.Table:
    """Writes, records and first and last write that each ticket gains in one time slice of one account and table.

    ``rows`` are the writes, without ``ticket_id``, and the tickets' pieces.  A
    record counts where its write before lies outside the ticket, so each counts
    once per ticket, in whatever slice it is met first.
    """
    is_write = pc.is_null(rows["ticket_id"])
    writes, pieces = rows.filter(is_write).sort_by("starts"), rows.filter(pc.invert(is_write))
    at, record = writes["starts"].to_numpy(), pc.fill_null(writes["record_id"], 0).to_numpy()
    unnamed = pc.is_null(writes["record_id"]).to_numpy()
    order = np.lexsort((at, record, unnamed))
    again = np.flatnonzero((np.diff(record[order]) == 0) & (np.diff(unnamed[order].astype(int)) == 0))
    before = np.full(len(at), np.iinfo(np.int64).min)
    before[order[again + 1]] = at[order[again]]
    before[unnamed] = np.iinfo(np.int64).max
    first, end = (np.searchsorted(at, pieces[c].to_numpy()) for c in ("starts", "ends"))
    records = count_below(before, first, end, pieces["begin"].to_numpy())
    used = np.flatnonzero(end > first)
    return pa.table({"ticket_id": pieces["ticket_id"].take(used), "writes": (end - first)[used], "records": records[used],
                     "first_at": at[first[used]], "last_at": at[end[used] - 1]})


def ticket_usage(changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Personal-data writes made under each approved ticket, also tickets nobody used.

    Writes and tickets meet by actor, table and time slice.  They are never
    paired: each slice is sorted by time, and a ticket looks up where it begins
    and ends there, so the work grows with writes and tickets, not with how
    many tickets overlap.  To tell new records from those a ticket has met in an
    earlier slice, a record's last write is also carried into the next slice
    that writes to it.
    """
    approved = tickets.where(F.col("status") == "approved").select(
        "ticket_id", "ticket_ref", "actor", "target_table", "valid_from", "valid_to")
    account = ["actor", "target_table"]
    writes = (changes.where(audited_changes(changes) & F.col("actor").isNotNull())
              .dropDuplicates(["change_id"])
              .select(*account, "record_id", F.unix_micros("changed_at").alias("starts"))
              .withColumn("slice", _slice_numbers(F.col("starts"), USAGE_SLICE_SECONDS)))
    next_slice = F.lead("slice").over(Window.partitionBy(*account, "record_id").orderBy("slice"))
    carried = (writes.groupBy(*account, "record_id", "slice").agg(F.max("starts").alias("starts"))
               .withColumn("slice", next_slice).where(F.col("slice").isNotNull()))
    pieces = _ticket_slices(approved.drop("ticket_ref"), USAGE_SLICE_SECONDS).where(F.col("ticket_id").isNotNull())
    used = (writes.unionByName(carried).unionByName(pieces, allowMissingColumns=True)
            .groupBy(*account, "slice")
            .applyInArrow(_usage_in_slice, "ticket_id long, writes long, records long, first_at long, last_at long")
            .groupBy("ticket_id")
            .agg(F.sum("writes").alias("writes"), F.sum("records").alias("records"),
                 F.timestamp_micros(F.min("first_at")).alias("first_write_at"),
                 F.timestamp_micros(F.max("last_at")).alias("last_write_at")))
    return (approved.join(used, "ticket_id", "left")
            .select("ticket_id", "ticket_ref", "actor", "target_table", F.coalesce("writes", F.lit(0)).alias("writes"),
                    F.coalesce("records", F.lit(0)).alias("records"), "first_write_at", "last_write_at"))


def unticketed_writes(audit: DataFrame, tickets: DataFrame) -> DataFrame:
    """Audit rows covered by no approved ticket of the same actor and table at that time.

    Coverage is ``valid_from <= t < valid_to``; tickets whose window is empty
    cover nothing, and the default actor of writes without one matches no
    ticket.  See :func:`covered_intervals` for how tickets are merged first.
    """
    covered = covered_intervals(tickets.where(F.col("actor") != F.lit(DEFAULT_ACTOR))).alias("c")
    writes = (audit.withColumn("at", F.unix_micros("action_timestamp"))
              .withColumn("slice", _slice_numbers(F.col("at"))).alias("w"))
    same = [F.col(f"w.{k}") == F.col(f"c.{k}") for k in ("actor", "target_table", "slice")]
    return writes.join(covered, [*same, F.col("at") >= F.col("starts"), F.col("at") < F.col("ends")],
                       "left_anti").select(*AUDIT_COLUMNS)


def security_alerts(audit: DataFrame, tickets: DataFrame, threshold: int = 50, seconds: int = 60,
                    start: int = 22, end: int = 6) -> DataFrame:
    """One table of night-time, burst and unticketed writes, one row per id and alert type."""
    cols = ["id", "alert_type", "actor", "action_timestamp", "target_table"]
    night = off_hours_writes(audit, start, end).withColumn("alert_type", F.lit("off_hours")).select(*cols)
    bursts = (_burst_counts(audit, seconds).where(F.col("writes_in_window") > F.lit(threshold))
              .withColumn("alert_type", F.lit("burst")).select(*cols))
    unticketed = unticketed_writes(audit, tickets).withColumn("alert_type", F.lit("unticketed")).select(*cols)
    return night.unionByName(bursts).unionByName(unticketed)


def quarantine_reasons(changes: DataFrame) -> DataFrame:
    """Feed rows of personal-data tables that cannot be audited or applied, with each reason.

    ``bad_operation``: not exactly INSERT, UPDATE or DELETE.  ``missing_image``:
    an INSERT or UPDATE without a row image for its table.  ``key_mismatch``:
    the image's key differs from ``record_id``.  Rows of other tables are
    never bad.
    """
    distinct = changes.dropDuplicates(["change_id"])
    has_image = F.coalesce(*[F.when(F.col("target_table") == t, F.col(c).isNotNull())
                             for t, c in ROW_IMAGE_COLUMN.items()], F.lit(False))
    image_key = F.coalesce(*[F.when(F.col("target_table") == t, F.col(f"{c}.{PRIMARY_KEYS[t]}"))
                             for t, c in ROW_IMAGE_COLUMN.items()])
    flagged = distinct.where(F.col("target_table").isin(*AUDITED_TABLES)).select(
        "change_id", "target_table",
        F.array(
            F.when(~F.coalesce(F.col("operation").isin(*OPERATIONS), F.lit(False)), F.lit("bad_operation")),
            F.when(F.col("operation").isin("INSERT", "UPDATE") & ~has_image, F.lit("missing_image")),
            F.when(has_image & ~image_key.eqNullSafe(F.col("record_id")), F.lit("key_mismatch")),
        ).alias("reasons"))
    return (flagged.select("change_id", "target_table", F.explode("reasons").alias("reason"))
            .where(F.col("reason").isNotNull()))


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Feed rows, each ``change_id`` once, less those with a quarantine reason."""
    bad = quarantine_reasons(changes).select("change_id").distinct()
    return changes.dropDuplicates(["change_id"]).join(bad, "change_id", "left_anti")
