"""Identity components brought up to date from a change feed.

A change can only move accounts of clusters it touches: those of the changed
accounts themselves and those of accounts that hold an identifier a changed
account now has.  These clusters are worked out anew, all others carried over.

Labels with a hop cap don't tell where a cluster ends, as a long chain carries
several.  The stored table therefore also has ``cluster_id``, the smallest
``node_uid`` of the whole connected component.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import BucketStore
from ledgerlens.functions.columns import node_uid
from ledgerlens.functions.lineage import cut_lineage
from ledgerlens.operators.changes import latest_changes
from ledgerlens.operators.identity import (attach_dealt, capped_and_whole_labels, identity_nodes, node_identifiers,
                                           store_memberships)

IDENTIFIER = ["id_type", "id_value_hash"]
PARTIES = ("customers", "merchants", "payment_instruments")


def clustered_components(customers: DataFrame, merchants: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every node with its ``component_id`` (ten links at most) and ``cluster_id`` (any number of links)."""
    nodes = identity_nodes(customers, merchants)
    with BucketStore(nodes.sparkSession) as store:
        members = store_memberships(store, cut_lineage(node_identifiers(customers, merchants, instruments)))
        labels = capped_and_whole_labels(store, members)
    return (nodes.join(labels, "node_uid", "left")
            .select("node_type", "node_id", "node_uid", F.coalesce("component_id", "node_uid").alias("component_id"),
                    F.coalesce("cluster_id", "node_uid").alias("cluster_id")))


def changed_nodes(instruments: DataFrame, changes: DataFrame) -> DataFrame:
    """``node_uid`` of accounts that the feed adds, alters or removes, or whose instruments it does.

    ``instruments`` are those before the changes: an instrument that goes, or
    moves to another customer, also touches the one who had it.
    """
    def uid(kind: str, ident) -> DataFrame:
        return node_uid(F.lit(kind), ident).alias("node_uid")

    moved = latest_changes(changes, "payment_instruments").select("record_id", "image.customer_id")
    had = instruments.join(moved.select(F.col("record_id").alias("instrument_id")), "instrument_id", "left_semi")
    return (latest_changes(changes, "customers").select(uid("customer", F.col("record_id")))
            .unionByName(latest_changes(changes, "merchants").select(uid("merchant", F.col("record_id"))))
            .unionByName(moved.select(uid("customer", F.col("customer_id"))))
            .unionByName(had.select(uid("customer", F.col("customer_id"))))
            .where(F.col("node_uid").isNotNull()).distinct())


def _rows_of(parties: dict[str, DataFrame], nodes: DataFrame) -> list[DataFrame]:
    """The rows of each party table that belong to ``nodes``."""
    owner = {"customers": ("customer", "customer_id"), "merchants": ("merchant", "merchant_id"),
             "payment_instruments": ("customer", "customer_id")}
    return [parties[name].withColumn("node_uid", node_uid(F.lit(kind), F.col(key)))
            .join(nodes, "node_uid", "left_semi").drop("node_uid") for name, (kind, key) in owner.items()]


@dataclass
class Refresh:
    """``components`` is the whole new table, ``moved`` lists the nodes whose label differs from before."""

    components: DataFrame
    moved: DataFrame


def refresh_components(stored: DataFrame, before: dict[str, DataFrame], after: dict[str, DataFrame],
                       changes: DataFrame) -> Refresh:
    """Components of the party tables ``after`` the feed's ``changes``, given the ``stored`` ones of ``before``.

    ``stored`` comes from :func:`clustered_components` or an earlier refresh.
    The new table equals a full run.  ``moved`` has ``node_uid,
    old_component_id, new_component_id``; the old one is null for a new node,
    the new one for a node that is gone.
    """
    changed = cut_lineage(changed_nodes(before["payment_instruments"], changes))
    now_held = node_identifiers(*_rows_of(after, changed)).select(*IDENTIFIER).distinct()
    beside = node_identifiers(*[after[n] for n in PARTIES]).join(now_held, IDENTIFIER, "left_semi").select("node_uid")
    touched = changed.unionByName(beside).distinct()
    clusters = stored.join(touched, "node_uid", "left_semi").select("cluster_id").distinct()
    old = cut_lineage(attach_dealt(stored, clusters, "cluster_id").select("node_uid", "component_id"))
    redone = cut_lineage(clustered_components(*_rows_of(after, old.select("node_uid").unionByName(changed).distinct())))
    components = (stored.join(old.select("node_uid"), "node_uid", "left_anti").select(*redone.columns)
                  .unionByName(redone))
    moved = (old.withColumnRenamed("component_id", "old_component_id")
             .join(redone.select("node_uid", F.col("component_id").alias("new_component_id")), "node_uid", "full_outer")
             .where(~F.col("old_component_id").eqNullSafe(F.col("new_component_id")))
             .select("node_uid", "old_component_id", "new_component_id"))
    return Refresh(components, moved)
