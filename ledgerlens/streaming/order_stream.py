"""New orders checked against identity clusters as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.collusion import customer_components, merchant_components
from ledgerlens.plans.storage import path_exists
from ledgerlens.streaming.feed import read_table_stream

COLUMNS = ["plan_id", "customer_id", "merchant_id", "component_id", "order_amount_usd", "created_at"]


def self_dealing_orders(orders: DataFrame, components: DataFrame) -> DataFrame:
    """Orders placed by a customer at a merchant of their own identity cluster.

    Orders first meet their customer's cluster and then, by merchant and
    cluster, their merchant, so the orders of a busy merchant are spread over
    the clusters of its customers.
    """
    return (orders.join(customer_components(components), "customer_id")
            .join(merchant_components(components), ["merchant_id", "component_id"]).select(*COLUMNS))


def self_dealing_orders_stream(spark: SparkSession, orders_path: str, components: DataFrame, sink_path: str,
                               checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append self-dealing orders to ``sink_path`` as they arrive.

    ``components`` is read anew by every batch, so keep it stored.  An order needs
    nothing but its own row, so no state is kept.  The file sink records which
    batches are complete, and a restart neither loses nor repeats an order.
    """
    orders = read_table_stream(spark, orders_path, "plans", max_files_per_trigger)
    writer = (self_dealing_orders(orders, components).writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_flagged_orders(spark: SparkSession, sink_path: str) -> DataFrame:
    """The orders flagged so far; none before the first batch."""
    if not path_exists(spark, sink_path):
        return spark.createDataFrame([], "plan_id long, customer_id long, merchant_id long, component_id string, "
                                         "order_amount_usd double, created_at string")
    return spark.read.parquet(sink_path).select(*COLUMNS)
