"""Identity graph of customers and merchants.

Nodes are customers (``c_<customer_id>``) and merchants (``m_<merchant_id>``).
Two nodes are linked when they hold an equal, non-blank identifier of the same
type: an email, a tax id, a card fingerprint or a bank-account fingerprint.
Matching is exact (case and spaces kept); birth date and region never link.

The graph is never materialised as node pairs to find clusters.  Components
are computed by min-label propagation over the node-to-identifier table: each
round takes the smallest label per identifier, then the smallest per node, so
after ``k`` rounds a node carries the smallest ``node_uid`` within ``k`` links.
The memberships are stored once, in buckets on the join keys, and stay there:
a round shuffles only the labels that changed.  An identifier shared by very
many nodes (a placeholder email, say) is split into salted chunks of at most
``chunk`` members, so no task ever receives a whole hot identifier.  Every
round's labels are stored in the shared checkpoint folder, so a lost executor
costs no more than the round it was working on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import BucketStore
from ledgerlens.functions.columns import blank_to_null, node_uid, sha256_hex
from ledgerlens.functions.lineage import cut_lineage

# Identifier types that link nodes.
ID_TYPES = ("email", "tax_id", "card", "bank")

# Largest number of memberships of one identifier handled by one task in a join.
SALT_CHUNK = 10_000

MAX_HOPS = 10

# Parts that the rows of any value are dealt to before the value is looked up.
DEALT_PARTS = 256


def identity_nodes(customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every customer and every merchant as a node, linked or not."""
    c = customers.select(F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id"))
    m = merchants.select(F.lit("merchant").alias("node_type"), F.col("merchant_id").alias("node_id"))
    return c.unionByName(m).withColumn("node_uid", node_uid("node_type", "node_id"))


def _pairs(*pairs: tuple[str, str]):
    return F.explode(F.array(*[F.struct(F.lit(t).alias("id_type"), F.col(c).alias("id_value"))
                               for t, c in pairs]))


def node_identifiers(customers: DataFrame, merchants: DataFrame, instruments: DataFrame,
                     id_types: tuple[str, ...] = ID_TYPES, extra: DataFrame | None = None) -> DataFrame:
    """One row per node and distinct non-blank identifier it holds, as a SHA-256 hex digest.

    Returns ``node_type, node_id, node_uid, id_type, id_value_hash``.  Instruments of
    customers missing from ``customers`` are ignored, so they cannot add a
    phantom node.  ``extra`` adds identifier types kept elsewhere (a phone, a
    device or an IP address): rows of ``node_type, node_id, id_type, id_value``
    for known customers or merchants; name their types in ``id_types`` too.
    Values are hashed here, before anything is shuffled or checkpointed, so no
    stored intermediate holds personal data; equal digests stand for equal values.
    """
    cust = customers.select(
        F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id"),
        _pairs(("email", "email"), ("tax_id", "tax_id")).alias("i"))
    merch = merchants.select(
        F.lit("merchant").alias("node_type"), F.col("merchant_id").alias("node_id"),
        _pairs(("email", "owner_email"), ("tax_id", "owner_tax_id"),
               ("card", "business_card_fingerprint")).alias("i"))
    known = instruments.join(customers.select("customer_id"), "customer_id", "left_semi")
    inst = known.select(
        F.lit("customer").alias("node_type"), F.col("customer_id").alias("node_id"),
        F.struct(
            F.when(F.col("instrument_type") == "card", F.lit("card"))
            .when(F.col("instrument_type") == "bank", F.lit("bank")).alias("id_type"),
            F.when(F.col("instrument_type") == "card", F.col("card_fingerprint"))
            .when(F.col("instrument_type") == "bank", F.col("bank_account_fingerprint")).alias("id_value"),
        ).alias("i"))
    ids = (cust.unionByName(merch).unionByName(inst)
           .select("node_type", "node_id", "i.id_type", blank_to_null("i.id_value").alias("id_value")))
    if extra is not None:
        known = (identity_nodes(customers, merchants).select("node_type", "node_id"))
        ids = ids.unionByName(extra.select("node_type", F.col("node_id").cast("bigint"), "id_type",
                                           blank_to_null("id_value").alias("id_value"))
                              .join(known, ["node_type", "node_id"], "left_semi"))
    ids = ids.where(F.col("id_value").isNotNull() & F.col("id_type").isin(*id_types))
    return (ids.select("node_type", "node_id", node_uid("node_type", "node_id").alias("node_uid"), "id_type",
                       sha256_hex("id_value").alias("id_value_hash"))
            .dropDuplicates(["node_type", "node_id", "id_type", "id_value_hash"]))


def identifier_degrees(identifiers: DataFrame) -> DataFrame:
    """Distinct nodes per identifier, split by node type.

    A plain aggregate: its map-side partial counts absorb a hot identifier.
    """
    return (identifiers.groupBy("id_type", "id_value_hash")
            .agg(F.count(F.lit(1)).alias("node_count"),
                 F.count_if(F.col("node_type") == "customer").alias("num_customers"),
                 F.count_if(F.col("node_type") == "merchant").alias("num_merchants")))


def hub_identifiers(identifiers: DataFrame, min_nodes: int = 25) -> DataFrame:
    """Identifier values held by at least ``min_nodes`` distinct nodes, hashed."""
    return (identifier_degrees(identifiers)
            .where(F.col("node_count") >= F.lit(min_nodes))
            .select("id_type", "id_value_hash",
                    "node_count", "num_customers", "num_merchants"))


def attach_dealt(rows: DataFrame, keyed: DataFrame, *keys: str) -> DataFrame:
    """Join ``rows`` to ``keyed``, which has one row per value of ``keys``, however common a value is.

    The rows of every value are dealt to ``DEALT_PARTS`` parts by their node.
    ``keyed`` is first joined to the parts that exist, at most that many rows
    per value, and then to the rows by value and part, so no task receives all
    rows of a common value.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("node_uid"), F.lit(DEALT_PARTS)))
    parts = dealt.select(*keys, "part").distinct().join(keyed, [*keys])
    return dealt.join(parts, [*keys, "part"]).drop("part")


def _explode_salts(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)))


@dataclass
class Memberships:
    """Which node holds which linking identifier, stored twice for joins from either side.

    ``by_node`` is bucketed by ``node_uid``, ``by_identifier`` by ``ident, salt``.
    Both have ``node_uid``, the identifier's number ``ident``, its salt count
    ``nsalt = ceil(holders / chunk)`` and the node's own ``salt`` below that, so
    the holders of a hot identifier lie in ``nsalt`` buckets.
    """

    by_node: DataFrame
    by_identifier: DataFrame


def store_memberships(store: BucketStore, identifiers: DataFrame, max_identifier_degree: int | None = None,
                      chunk: int = SALT_CHUNK) -> Memberships:
    """Store the memberships of identifiers that link at least two nodes.

    Identifiers held by more than ``max_identifier_degree`` nodes link nothing
    when that limit is given.  The store's buckets are fitted to the number of
    memberships, usually far below that of the nodes.
    """
    degrees = identifier_degrees(identifiers).where(F.col("node_count") >= 2)
    if max_identifier_degree is not None:
        degrees = degrees.where(F.col("node_count") <= F.lit(max_identifier_degree))
    keyed = cut_lineage(degrees
                        .withColumn("ident", F.monotonically_increasing_id())
                        .withColumn("nsalt", F.ceil(F.col("node_count") / F.lit(chunk)).cast("int"))
                        .select("id_type", "id_value_hash", "ident", "nsalt", "node_count"))
    store.fit(keyed.agg(F.sum("node_count")).first()[0] or 0)
    members = (attach_dealt(identifiers.select("node_uid", "id_type", "id_value_hash"), keyed, "id_type", "id_value_hash")
               .select("node_uid", "ident", "nsalt",
                       F.pmod(F.xxhash64("node_uid"), F.col("nsalt")).cast("int").alias("salt")))
    by_node = store.put(members, "node_uid")
    return Memberships(by_node, store.put(by_node, "ident", "salt"))


def offers_over_links(members: Memberships, changed: DataFrame) -> DataFrame:
    """The smallest ``label`` that ``changed`` nodes hold out to each node they share an identifier with.

    Labels travel through identifiers: first the smallest per identifier, then
    that to all its holders.  Only labels are shuffled; the memberships stay in
    their buckets.
    """
    pushed = (members.by_node.join(changed.select("node_uid", "label"), "node_uid")
              .groupBy("ident").agg(F.min("label").alias("offer"), F.max("nsalt").alias("nsalt")))
    return (_explode_salts(pushed).select("ident", "salt", "offer")
            .join(members.by_identifier.select("ident", "salt", "node_uid"), ["ident", "salt"])
            .select("node_uid", "offer"))


def offers_by_jumping(labels: DataFrame, changed: DataFrame) -> DataFrame:
    """Offers that skip links: each label is the name of a node, and that node has a label too.

    * Every node is offered its label's own label.
    * When a node leaves a label for a smaller one, the node it was named after
      is offered the smaller one, and with it, a round later, all others named
      after it.

    Every round so doubles the distance labels have travelled.
    """
    left = (changed.where(F.col("label") < F.col("previous"))
            .select(F.col("previous").alias("node_uid"), F.col("label").alias("offer")))
    # Nodes named after themselves have nothing further to offer.
    named = labels.where(F.col("label") != F.col("node_uid"))
    further = named.select(F.col("node_uid").alias("label"), F.col("label").alias("offer"))
    return left.unionByName(attach_dealt(named.select("node_uid", "label"), further, "label").select("node_uid", "offer"))


def next_labels(members: Memberships, labels: DataFrame, jump: bool) -> DataFrame:
    """One round: ``node_uid, label, previous, changed`` from the stored labels of the round before.

    Labels only decrease, and all earlier offers have been taken, so only nodes
    that changed in the last round make new ones.
    """
    changed = labels.where("changed")
    offers = offers_over_links(members, changed)
    if jump:
        offers = offers.unionByName(offers_by_jumping(labels, changed))
    best = offers.groupBy("node_uid").agg(F.min("offer").alias("offer"))
    return (labels.select("node_uid", F.col("label").alias("previous")).join(best, "node_uid", "left")
            .select("node_uid", F.least("previous", "offer").alias("label"), "previous",
                    F.coalesce(F.col("offer") < F.col("previous"), F.lit(False)).alias("changed")))


def own_labels(store: BucketStore, members: Memberships) -> DataFrame:
    """The labels before the first round: every linked node names itself."""
    return store.put(members.by_node.select("node_uid").distinct()
                     .select("node_uid", F.col("node_uid").alias("label"), F.col("node_uid").alias("previous"),
                             F.lit(True).alias("changed")), "node_uid")


def label_rounds(store: BucketStore, members: Memberships, labels: DataFrame,
                 max_hops: int | None) -> tuple[DataFrame, bool]:
    """The stored ``labels`` after ``max_hops`` more rounds, and whether they have settled before.

    With ``max_hops=None`` labels also jump (see :func:`offers_by_jumping`) and
    rounds run until none changes.
    """
    if labels.isEmpty():
        return labels, True  # no node is linked; Spark reports no counts for an empty table
    for _ in count() if max_hops is None else range(max_hops):
        moved = Observation()
        labels = store.put(next_labels(members, labels, jump=max_hops is None)
                           .observe(moved, F.count_if("changed").alias("nodes")), "node_uid")
        if not moved.get["nodes"]:
            return labels, True
    return labels, False


def propagate_min_labels(store: BucketStore, members: Memberships, max_hops: int | None = MAX_HOPS) -> DataFrame:
    """Smallest ``node_uid`` within ``max_hops`` links of each linked node: ``node_uid, label``.

    ``max_hops=None`` gives true connected components, in a number of rounds
    that grows with the logarithm of the longest chain.
    """
    labels, _ = label_rounds(store, members, own_labels(store, members), max_hops)
    return cut_lineage(labels.select("node_uid", "label"))


def capped_and_whole_labels(store: BucketStore, members: Memberships, max_hops: int = MAX_HOPS) -> DataFrame:
    """Each linked node's smallest ``node_uid`` within ``max_hops`` links, and within any number.

    Returns ``node_uid, component_id, cluster_id``.  The second search goes on
    where the first one stopped, and is over already if its labels had settled.
    """
    capped, settled = label_rounds(store, members, own_labels(store, members), max_hops)
    whole = capped if settled else label_rounds(store, members, capped, None)[0]
    return cut_lineage(capped.select("node_uid", F.col("label").alias("component_id"))
                       .join(whole.select("node_uid", F.col("label").alias("cluster_id")), "node_uid"))


def components_from_identifiers(nodes: DataFrame, identifiers: DataFrame, max_hops: int | None = MAX_HOPS,
                                max_identifier_degree: int | None = None,
                                chunk: int = SALT_CHUNK) -> DataFrame:
    """A component label for every node; isolated nodes name themselves.

    Returns ``node_type, node_id, node_uid, component_id``.
    """
    with BucketStore(nodes.sparkSession) as store:
        labels = propagate_min_labels(store, store_memberships(store, identifiers, max_identifier_degree, chunk), max_hops)
    return (nodes.join(labels, "node_uid", "left")
            .select("node_type", "node_id", "node_uid",
                    F.coalesce("label", "node_uid").alias("component_id")))


def identity_components(customers: DataFrame, merchants: DataFrame, instruments: DataFrame,
                        max_hops: int | None = MAX_HOPS, max_identifier_degree: int | None = None,
                        chunk: int = SALT_CHUNK) -> DataFrame:
    """Component of every node: the smallest ``node_uid`` within ``max_hops`` links.

    ``max_hops=None`` gives uncapped connected components.  With the default
    cap of 10, a chain longer than 10 links can carry several labels.
    """
    nodes = identity_nodes(customers, merchants)
    ids = cut_lineage(node_identifiers(customers, merchants, instruments))
    return components_from_identifiers(nodes, ids, max_hops, max_identifier_degree, chunk)


def _salted_members(identifiers: DataFrame, chunk: int) -> DataFrame:
    """Identifier rows with ``nsalt`` and ``salt`` for pair-producing self-joins."""
    keyed = (identifiers.groupBy("id_type", "id_value_hash").agg(F.count(F.lit(1)).alias("node_count"))
             .where(F.col("node_count") >= 2)
             .select("id_type", "id_value_hash", F.ceil(F.col("node_count") / F.lit(chunk)).cast("int").alias("nsalt")))
    return (attach_dealt(identifiers, keyed, "id_type", "id_value_hash")
            .withColumn("salt", F.pmod(F.xxhash64("node_uid"), F.col("nsalt")).cast("int")))


def linked_pairs(identifiers: DataFrame, chunk: int = SALT_CHUNK) -> DataFrame:
    """Ordered pairs of distinct nodes sharing an identifier, one row per shared identifier.

    The output of a hub identifier is quadratic in its holders by nature; the
    salted self-join spreads it over ``nsalt`` tasks instead of one.
    """
    m = _salted_members(identifiers, chunk)
    src = m.select("id_type", "id_value_hash", "salt",
                   F.col("node_type").alias("source_type"), F.col("node_id").alias("source_id"),
                   F.col("node_uid").alias("source_uid"))
    dst = _explode_salts(m.select("id_type", "id_value_hash", "nsalt",
                                  F.col("node_type").alias("target_type"), F.col("node_id").alias("target_id"),
                                  F.col("node_uid").alias("target_uid")))
    return (src.join(dst, ["id_type", "id_value_hash", "salt"])
            .where(F.col("source_uid") != F.col("target_uid"))
            .select("source_type", "source_id", "source_uid", "target_type", "target_id", "target_uid",
                    "id_type"))


def identity_edges(identifiers: DataFrame, id_types: tuple[str, ...] = ID_TYPES,
                   chunk: int = SALT_CHUNK) -> DataFrame:
    """Distinct ordered pairs of linked nodes, both directions, no self-pairs."""
    ids = identifiers.where(F.col("id_type").isin(*id_types))
    return (linked_pairs(ids, chunk).drop("id_type")
            .dropDuplicates(["source_uid", "target_uid"]))


def link_evidence(identifiers: DataFrame, chunk: int = SALT_CHUNK) -> DataFrame:
    """Per unordered linked pair, the identifier types they share (never the values)."""
    pairs = linked_pairs(identifiers, chunk).where(F.col("source_uid") < F.col("target_uid"))
    return (pairs.groupBy(F.col("source_uid").alias("node_uid_a"), F.col("target_uid").alias("node_uid_b"))
            .agg(F.array_sort(F.collect_set("id_type")).alias("types"))
            .select("node_uid_a", "node_uid_b", F.array_join("types", ",").alias("matched_types"),
                    F.size("types").alias("type_count")))


def link_classes(identifiers: DataFrame) -> DataFrame:
    """All links of the graph without listing pairs: a row per node and identifier that it shares.

    Two nodes are linked when they have an ``id_type, id_value_hash`` in common.
    ``linked_nodes`` says how many others share it.  Where pairs grow with the
    square of an identifier's holders, these rows grow with their number.
    """
    shared = (identifier_degrees(identifiers).where(F.col("node_count") >= 2)
              .select("id_type", "id_value_hash", (F.col("node_count") - 1).alias("linked_nodes")))
    return (attach_dealt(identifiers, shared, "id_type", "id_value_hash")
            .select("node_uid", "node_type", "node_id", "id_type", "id_value_hash", "linked_nodes"))


def _as_roots(spark: SparkSession, roots) -> DataFrame:
    if isinstance(roots, DataFrame):
        return roots.select(F.col("node_uid").cast("string").alias("root_uid"))
    return spark.createDataFrame([(str(r),) for r in roots], "root_uid string")


def reachable_nodes(nodes: DataFrame, identifiers: DataFrame, roots, max_hops: int = MAX_HOPS,
                    chunk: int = SALT_CHUNK) -> DataFrame:
    """Nodes within ``max_hops`` links of each root, with the fewest links needed.

    ``roots`` is a list of ``node_uid`` values or a DataFrame with a
    ``node_uid`` column.  Roots that are not nodes give nothing.

    All searches run at once, breadth first.  Roots are numbered, and a row
    carries 64 of them as the bits of one number, so where many roots reach the
    same nodes a hop moves one row for all of them.
    """
    numbered = cut_lineage(_as_roots(nodes.sparkSession, roots).distinct()
                           .join(nodes.select(F.col("node_uid").alias("root_uid")), "root_uid", "left_semi")
                           .withColumn("number", F.monotonically_increasing_id())
                           .select("root_uid", F.shiftright("number", 6).alias("word"),
                                   F.pmod("number", F.lit(64)).cast("int").alias("bit")))
    one_bit = F.expr("shiftleft(1L, bit)")
    reached = cut_lineage(numbered.select(F.col("root_uid").alias("node_uid"), "word", one_bit.alias("bits"),
                                          F.lit(0).alias("depth")))
    fresh, hops = reached, [reached]
    with BucketStore(nodes.sparkSession) as store:
        members = store_memberships(store, identifiers, None, chunk)
        for depth in range(1, max_hops + 1):
            carried = (members.by_node.join(fresh, "node_uid").groupBy("ident", "word")
                       .agg(F.bit_or("bits").alias("bits"), F.max("nsalt").alias("nsalt")))
            offered = (_explode_salts(carried).select("ident", "salt", "word", "bits")
                       .join(members.by_identifier.select("ident", "salt", "node_uid"), ["ident", "salt"])
                       .select("node_uid", "word", "bits", F.lit(0).cast("long").alias("seen")))
            known = reduce(DataFrame.unionByName, hops).select("node_uid", "word", F.lit(0).cast("long").alias("bits"),
                                                               F.col("bits").alias("seen"))
            fresh = cut_lineage(offered.unionByName(known).groupBy("node_uid", "word")
                                .agg(F.bit_or("bits").alias("bits"), F.bit_or("seen").alias("seen"))
                                .select("node_uid", "word", F.expr("bits & ~seen").alias("bits"), F.lit(depth).alias("depth"))
                                .where(F.col("bits") != 0))
            if fresh.isEmpty():
                break
            hops.append(fresh)
    bit = F.explode(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda b: F.getbit("bits", b) == 1))
    found = reduce(DataFrame.unionByName, hops).select("node_uid", "word", bit.alias("bit"), "depth")
    return attach_dealt(found, numbered, "word", "bit").select("root_uid", "node_uid", "depth")


def component_sizes(components: DataFrame, min_size: int = 2) -> DataFrame:
    """Node, merchant and customer counts of each component with at least ``min_size`` nodes."""
    return (components.groupBy("component_id")
            .agg(F.count(F.lit(1)).alias("cluster_size"),
                 F.count_if(F.col("node_type") == "merchant").alias("num_merchants"),
                 F.count_if(F.col("node_type") == "customer").alias("num_customers"))
            .where(F.col("cluster_size") >= F.lit(min_size)))


def selected_components(components: DataFrame, component_id=None, merchant_id=None) -> DataFrame:
    """Component ids chosen by id or by a merchant they contain (either suffices).

    Each selector is a scalar or a one-column DataFrame (``component_id`` /
    ``merchant_id``); NULL or ``None`` means unused.  At most a handful of rows.
    """
    spark = components.sparkSession
    picks = []
    if isinstance(component_id, DataFrame):
        picks.append(component_id.select("component_id"))
    elif component_id is not None:
        picks.append(spark.createDataFrame([(str(component_id),)], "component_id string"))
    if isinstance(merchant_id, DataFrame):
        picks.append(components.where(F.col("node_type") == "merchant")
                     .join(merchant_id.select(F.col("merchant_id").alias("node_id")), "node_id", "left_semi")
                     .select("component_id"))
    elif merchant_id is not None:
        picks.append(components.where((F.col("node_type") == "merchant") & (F.col("node_id") == merchant_id))
                     .select("component_id"))
    if not picks:
        return spark.createDataFrame([], "component_id string")
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out.distinct()


def component_members(components: DataFrame, component_id=None, merchant_id=None) -> DataFrame:
    """Members of the chosen components with labels free of personal data."""
    chosen = selected_components(components, component_id, merchant_id)
    return (components.join(chosen, "component_id", "left_semi")
            .select("node_uid", "node_type", "node_id", "component_id",
                    F.concat(F.initcap("node_type"), F.lit(" "), F.col("node_id").cast("string"))
                    .alias("label")))


def component_edges(identifiers: DataFrame, members: DataFrame, chunk: int = SALT_CHUNK) -> DataFrame:
    """Links among ``members`` (both directions), the data behind a cluster drawing."""
    among = identifiers.join(members.select("node_uid"), "node_uid", "left_semi")
    return identity_edges(among, chunk=chunk).select("source_uid", "target_uid")


def largest_component(components: DataFrame) -> DataFrame:
    """The id of the component with most nodes; ties go to the smallest id."""
    sizes = component_sizes(components, min_size=1)
    return sizes.orderBy(F.desc("cluster_size"), "component_id").limit(1).select("component_id")
