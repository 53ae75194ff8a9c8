"""Audit log and write detectors kept continuously from the change feed.

The streams hold no unbounded state: each micro-batch is appended to a table
partitioned by day, keeping only ids not stored yet.  Copies of a change share
its timestamp and so its day, which keeps the duplicate check to the day
partitions a batch touches.  Nothing has a watermark, so late rows are never
dropped, and a restart resumes from the checkpoint; a batch replayed after a
failure finds its rows already stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.audit import AUDIT_COLUMNS, audit_projection, off_hours_condition
from ledgerlens.plans.storage import append_new_ids, path_exists
from ledgerlens.sources.schemas import PII_CHANGES
from ledgerlens.streaming.feed import read_change_stream

DAY = "action_date"


def with_action_date(audit: DataFrame) -> DataFrame:
    day = F.floor(F.unix_micros("action_timestamp") / F.lit(86_400_000_000)).cast("int")
    return audit.withColumn(DAY, F.date_from_unix_date(day))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def audit_log_stream(spark: SparkSession, feed_path: str, sink_path: str, checkpoint: str,
                     night_only: bool = False, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append audit rows (optionally only night-time ones) to ``sink_path``, each id once."""
    session_zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    audit = audit_projection(read_change_stream(spark, feed_path, max_files_per_trigger))
    if night_only:
        audit = audit.where(off_hours_condition(session_zone=session_zone))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_ids(with_action_date(batch), sink_path, DAY)

    return _start(audit, handle, checkpoint, available_now)


def read_audit_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """The stored audit rows; none if nothing has qualified yet."""
    if not path_exists(spark, sink_path):
        return audit_projection(spark.createDataFrame([], PII_CHANGES)).select(*AUDIT_COLUMNS)
    return spark.read.parquet(sink_path).select(*AUDIT_COLUMNS)


SLOT_SECONDS, WINDOW_SLOTS = 10, 6
HOUR_SECONDS = 3_600
# Above this many hours, a batch's rows are looked up in one range from the first to the last.
MAX_RANGES = 50


def busy_hours(audit: DataFrame) -> list[tuple[int, int]]:
    """Ranges of seconds since the epoch, whole hours, that hold all rows of ``audit``."""
    hours = audit.select(F.floor(F.unix_micros("action_timestamp") / F.lit(HOUR_SECONDS * 1_000_000)).alias("hour"))
    found = sorted(r.hour for r in hours.distinct().limit(MAX_RANGES + 1).collect())
    if len(found) > MAX_RANGES:
        first, last = hours.agg(F.min("hour"), F.max("hour")).first()
        return [(first * HOUR_SECONDS, (last + 1) * HOUR_SECONDS)]
    return [(h * HOUR_SECONDS, (h + 1) * HOUR_SECONDS) for h in found]


def within(ranges: list[tuple[int, int]], seconds: Column, moment, margin: int = 0) -> Column:
    """Whether a stored row lies in one of ``ranges``, widened by ``margin`` seconds on both sides.

    Both conditions of a range are plain comparisons with constants: the one on
    the day prunes partitions, and the one on ``seconds``, a stored column that
    ``moment`` turns a range's border into, prunes row groups.
    """
    def one(start: int, end: int) -> Column:
        days = [F.date_from_unix_date(F.lit(t // 86_400)) for t in (start, end - 1)]
        return F.col(DAY).between(*days) & (seconds >= moment(start)) & (seconds < moment(end))

    return reduce(lambda a, b: a | b, [one(start - margin, end + margin) for start, end in ranges], F.lit(False))


def store_slot_counts(batch: DataFrame, batch_id: int, store_path: str) -> list[tuple[int, int]]:
    """Store the new audit rows of a batch and their number per actor and ten seconds; return its busy hours.

    Counts are taken from the stored rows that bear the batch's number, so a
    replayed batch stores the same counts again, and readers take the largest
    per batch.
    """
    spark = batch.sparkSession
    hours = busy_hours(batch)
    if not hours:
        return hours
    rows_path = f"{store_path}/rows"
    near = within(hours, F.col("action_timestamp"), lambda t: F.timestamp_seconds(F.lit(t)))
    append_new_ids(with_action_date(batch).withColumn("batch", F.lit(batch_id).cast("long")), rows_path, DAY, near=near)
    slot = F.floor(F.unix_micros("action_timestamp") / F.lit(SLOT_SECONDS * 1_000_000))
    (spark.read.parquet(rows_path).where(near & (F.col("batch") == batch_id))
     .groupBy(DAY, "actor", "batch", slot.alias("slot")).agg(F.count(F.lit(1)).alias("writes"))
     .write.mode("append").partitionBy(DAY).parquet(f"{store_path}/counts"))
    return hours


def slot_counts(spark: SparkSession, store_path: str, hours: list[tuple[int, int]], batch_id: int) -> DataFrame:
    """Stored writes per ``actor, slot`` in ``hours`` and the minute around each; ``touched`` if the batch added some."""
    near = within(hours, F.col("slot"), lambda t: F.lit(t // SLOT_SECONDS), margin=SLOT_SECONDS * WINDOW_SLOTS)
    return (spark.read.parquet(f"{store_path}/counts").where(near)
            .groupBy("actor", "slot", "batch").agg(F.max("writes").alias("writes"))
            .groupBy("actor", "slot").agg(F.sum("writes").alias("writes"),
                                          F.max(F.col("batch") == batch_id).alias("touched")))


def burst_windows(counts: DataFrame, threshold: int) -> DataFrame:
    """Touched windows of an actor with more than ``threshold`` writes: ``actor, start, writes``.

    An actor's slots are sorted within each hour, together with the few after
    it that windows of the hour reach into.  Each slot sums up the windows it
    is the first to fill, so none is summed twice and rows are not multiplied.
    """
    last = WINDOW_SLOTS - 1

    def hour(slot: Column) -> Column:
        return F.floor(slot * SLOT_SECONDS / HOUR_SECONDS)

    in_order = Window.partitionBy("actor", "hour").orderBy("slot")

    def window(earlier: int) -> Column:
        """The window that starts ``earlier`` slots before the row's own."""
        reached = in_order.rangeBetween(-earlier, last - earlier)
        return F.struct((F.col("slot") - earlier).alias("start"), F.sum("writes").over(reached).alias("sum"),
                        F.max("touched").over(reached).alias("is_new"))

    return (counts.withColumn("hour", F.explode(F.array_distinct(F.array(hour(F.col("slot")), hour(F.col("slot") - last)))))
            .select("actor", "hour", F.lag("slot").over(in_order).alias("before"),
                    F.array(*[window(n) for n in range(WINDOW_SLOTS)]).alias("windows"))
            .select("actor", "hour", "before", F.inline("windows"))
            .where(F.col("is_new") & (F.col("sum") > threshold) & (hour(F.col("start")) == F.col("hour"))
                   & (F.col("before").isNull() | (F.col("before") < F.col("start"))))
            .select("actor", "start", F.col("sum").alias("writes")))


def write_bursts_stream(spark: SparkSession, feed_path: str, store_path: str, result_path: str,
                        checkpoint: str, threshold: int = 50, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Actors with more than ``threshold`` writes in sliding one-minute windows every 10 s.

    Writes are kept as counts per actor and ten seconds, six of which make a
    window.  A batch adds its own counts, then sums up the windows they lie in
    from the counts of those hours alone, so late rows raise the count of the
    window they belong to.  Counts only grow, so the result keeps the largest
    count seen per window and actor; a replayed batch adds nothing new.  Fixed
    windows can miss a burst that straddles their edges;
    :func:`ledgerlens.operators.audit.write_bursts` is the exact rule.
    """
    audit = (audit_projection(read_change_stream(spark, feed_path, max_files_per_trigger))
             .where(F.col("action_timestamp").isNotNull()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours = store_slot_counts(batch, batch_id, store_path)
        if not hours:
            return  # no write to personal data in this batch
        windows = burst_windows(slot_counts(spark, store_path, hours, batch_id), threshold)
        (windows.select(F.timestamp_seconds(F.col("start") * SLOT_SECONDS).alias("window_start"),
                        F.timestamp_seconds((F.col("start") + WINDOW_SLOTS) * SLOT_SECONDS).alias("window_end"),
                        "actor", "writes", F.lit(batch_id).alias("batch_id"))
         .write.mode("append").parquet(result_path))

    return _start(audit, handle, checkpoint, available_now)


def read_burst_windows(spark: SparkSession, result_path: str) -> DataFrame:
    """Current burst windows: the largest count recorded per window and actor."""
    if not path_exists(spark, result_path):
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, actor string, writes bigint")
    return (spark.read.parquet(result_path)
            .groupBy("window_start", "window_end", "actor").agg(F.max("writes").alias("writes")))
