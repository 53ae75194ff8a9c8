"""Global ranking and running totals without funnelling rows through one task.

A window without partitions sorts every row in a single task.  That is
acceptable for a fixed dimension such as the merchants, but not for a table
that grows with the data, such as the identity clusters.  :func:`totals_by_score`
spreads the work over partitions:

1. sum up per distinct score (a partial aggregate);
2. range-partition the distinct scores, best first, and take running totals
   inside each partition;
3. add the total of all better partitions, from one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.lineage import cut_lineage


def totals_by_score(df: DataFrame, score: str, measures: dict[str, Column],
                    partitions: int | None = None) -> DataFrame:
    """Per distinct ``score``: the sum of each measure there, and as ``<name>_above`` over all higher scores."""
    sums = df.groupBy(score).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(name) for name, m in measures.items()])
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges, which keeps the partition ids in score order.
    by_range = (sums.repartitionByRange(partitions, F.desc(score)) if partitions
                else sums.repartitionByRange(F.desc(score)))
    ranged = cut_lineage(by_range.withColumn("_pid", F.spark_partition_id()))
    higher = Window.partitionBy("_pid").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(*[F.sum(name).alias(name) for name in measures])
               .select("_pid", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}_before")
                                 for name in measures]))
    local = ranged.select("*", *[F.coalesce(F.sum(name).over(higher), F.lit(0)).alias(f"_{name}_here")
                                 for name in measures])
    return (local.join(F.broadcast(offsets), "_pid")
            .select(score, *measures, *[(F.col(f"_{name}_here") + F.col(f"_{name}_before")).alias(f"{name}_above")
                                        for name in measures]))


def distributed_rank(df: DataFrame, score: str, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + number of rows with a strictly higher ``score``."""
    counts = totals_by_score(df, score, {"_n": F.lit(1)}, partitions)
    return df.join(counts.select(score, (F.lit(1) + F.col("_n_above")).cast("int").alias(rank_col)), score)
