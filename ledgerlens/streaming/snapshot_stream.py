"""A personal-data snapshot kept current from the change feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.storage import read_state, update_state, visible
from ledgerlens.streaming.feed import read_change_stream


def snapshot_upsert_stream(spark: SparkSession, feed_path: str, snapshot: DataFrame, state_base: str,
                           checkpoint: str, table: str = "customers", available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch of changes into the stored keyed state of ``table``.

    The highest ``change_id`` per key wins whatever the arrival order: state
    keeps the id that set each key and tombstones for deletes, so a late
    change with a lower id is ignored.  Each batch writes a new version of the
    parts that hold its keys and logs them after the data is complete; a replayed
    batch merges to the same state.  The first batch starts from ``snapshot``.
    """
    feed = read_change_stream(spark, feed_path, max_files_per_trigger).where(f"target_table = '{table}'")

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_state(spark, state_base, table, snapshot, batch)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_snapshot(spark: SparkSession, state_base: str, table: str = "customers") -> DataFrame | None:
    """The current snapshot kept by :func:`snapshot_upsert_stream`."""
    state = read_state(spark, state_base, table)
    return None if state is None else visible(state, table)
