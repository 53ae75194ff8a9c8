import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.buckets import BucketStore
from ledgerlens.operators import identity as G
from ledgerlens.operators import identity_sql as S
from ledgerlens.sources.schemas import CUSTOMERS, MERCHANTS, PAYMENT_INSTRUMENTS
from ledgerlens.sources.tables import read_table

from compare import assert_matches_sql


def _graph(spark, folder):
    c, m, i = (read_table(spark, folder, n) for n in ("customers", "merchants", "payment_instruments"))
    return c, m, i, G.identity_nodes(c, m), G.node_identifiers(c, m, i)


@pytest.fixture(scope="module", params=["sf_dir", "odd_dir"])
def graph(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, _graph(spark, folder)


def test_nodes(graph):
    folder, (c, m, i, nodes, ids) = graph
    assert_matches_sql(nodes, folder, S.IDENTITY_NODES_SQL, ["node_uid"])


def test_node_identifiers_are_hashed(graph):
    folder, (c, m, i, nodes, ids) = graph
    assert_matches_sql(ids, folder, S.NODE_IDENTIFIERS_SQL,
                       ["node_uid", "id_type", "id_value_hash"])


def test_edges(graph):
    folder, (c, m, i, nodes, ids) = graph
    assert_matches_sql(G.identity_edges(ids), folder, S.IDENTITY_EDGES_SQL, ["source_uid", "target_uid"])


def test_link_evidence(graph):
    folder, (c, m, i, nodes, ids) = graph
    assert_matches_sql(G.link_evidence(ids), folder, S.LINK_EVIDENCE_SQL, ["node_uid_a", "node_uid_b"])


def test_capped_components(graph):
    folder, (c, m, i, nodes, ids) = graph
    comp = G.components_from_identifiers(nodes, ids).select("node_type", "node_id", "component_id")
    assert_matches_sql(comp, folder, S.IDENTITY_COMPONENTS_SQL, ["node_type", "node_id"])


def test_true_components(graph):
    folder, (c, m, i, nodes, ids) = graph
    comp = G.components_from_identifiers(nodes, ids, max_hops=None).select("node_type", "node_id", "component_id")
    assert_matches_sql(comp, folder, S.TRUE_IDENTITY_COMPONENTS_SQL, ["node_type", "node_id"])


def test_component_sizes(graph):
    folder, (c, m, i, nodes, ids) = graph
    sizes = G.component_sizes(G.components_from_identifiers(nodes, ids))
    assert_matches_sql(sizes, folder, S.COMPONENT_SIZES_SQL, ["component_id"])


def test_reachable_from_merchants(graph):
    folder, (c, m, i, nodes, ids) = graph
    roots = m.select(F.concat(F.lit("m_"), F.col("merchant_id").cast("string")).alias("node_uid"))
    assert_matches_sql(G.reachable_nodes(nodes, ids, roots), folder, S.REACHABLE_FROM_MERCHANTS_SQL,
                       ["root_uid", "node_uid"])


def test_components_with_salting_match(graph):
    folder, (c, m, i, nodes, ids) = graph
    plain = G.components_from_identifiers(nodes, ids).select("node_uid", "component_id")
    salted = G.components_from_identifiers(nodes, ids, chunk=2).select("node_uid", "component_id")
    assert plain.exceptAll(salted).isEmpty() and salted.exceptAll(plain).isEmpty()


# ---- hand-built graphs -------------------------------------------------------

def _customers(spark, rows):
    """Customers given as (customer_id, email, tax_id); all other columns are filler."""
    return spark.createDataFrame(
        [(cid, "2024-01-01", "NA", "A", 1000.0, "active", tax, "1990-01-01", email, 0) for cid, email, tax in rows],
        CUSTOMERS)


def _merchants(spark, rows):
    """Merchants given as (merchant_id, email, tax_id, card)."""
    return spark.createDataFrame(
        [(mid, f"shop {mid}", "Home", "NA", 250, "2024-01-01", tax, "1980-01-01", email, card)
         for mid, email, tax, card in rows], MERCHANTS)


def _instruments(spark, rows):
    """Instruments given as (instrument_id, customer_id, type, card, bank)."""
    return spark.createDataFrame([(iid, cid, t, card, bank, "2024-01-01") for iid, cid, t, card, bank in rows],
                                 PAYMENT_INSTRUMENTS)


def _components(spark, customers, merchants, instruments, **kw):
    comp = G.identity_components(customers, merchants, instruments, **kw)
    return {r.node_uid: r.component_id for r in comp.collect()}


def test_chain_is_split_by_the_hop_cap(spark):
    # c_10 .. c_22 in a chain: customer k holds card{k} and card{k-1}, so k links to k-1
    chain = [(k, f"e{k}@x.test", f"tax{k}") for k in range(10, 23)]
    customers = _customers(spark, chain)
    instruments = _instruments(spark, [(100 + k, k, "card", f"card{k}", None) for k in range(10, 23)]
                               + [(200 + k, k, "card", f"card{k - 1}", None) for k in range(11, 23)])
    merchants = _merchants(spark, [])
    capped = _components(spark, customers, merchants, instruments)
    assert {capped[f"c_{k}"] for k in range(10, 21)} == {"c_10"}
    assert capped["c_21"] == "c_11" and capped["c_22"] == "c_12"
    uncapped = _components(spark, customers, merchants, instruments, max_hops=None)
    assert set(uncapped.values()) == {"c_10"}


def _chain(spark, length):
    """Customers 1000, 1001, ... each sharing a card with the one before."""
    ids = range(1000, 1000 + length)
    held = [(k, j) for k in ids for j in (k, k - 1)]
    return (_customers(spark, [(k, f"e{k}@x.test", f"tax{k}") for k in ids]), _merchants(spark, []),
            _instruments(spark, [(n, k, "card", f"card{j}", None) for n, (k, j) in enumerate(held)]))


def test_labels_jump_along_a_long_chain(spark, monkeypatch):
    rounds, once = [], G.next_labels
    monkeypatch.setattr(G, "next_labels", lambda *a, **kw: rounds.append(1) or once(*a, **kw))
    assert set(_components(spark, *_chain(spark, 101), max_hops=None).values()) == {"c_1000"}
    assert len(rounds) <= 12


def _ancestors(plan, wanted):
    """For each line of a plan that ``wanted`` accepts, the operators between it and the next join above."""
    above = []
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        while above and above[-1][0] >= depth:
            above.pop()
        if wanted(line):
            names = [text for _, text in reversed(above)]
            yield names[:next(i for i, text in enumerate(names) if "Join" in text)]
        above.append((depth, line))


def test_a_round_leaves_memberships_in_their_buckets(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    customers, merchants, instruments = _chain(spark, 12)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        with BucketStore(spark) as store:
            members = G.store_memberships(store, G.node_identifiers(customers, merchants, instruments))
            labels = store.put(members.by_node.select("node_uid").distinct().selectExpr(
                "node_uid", "node_uid AS label", "node_uid AS previous", "true AS changed"), "node_uid")
            for jump in (False, True):
                plan = G.next_labels(members, labels, jump)._jdf.queryExecution().executedPlan().toString()
                scans = list(_ancestors(plan, lambda line: "FileScan" in line and "ident#" in line))
                assert len(scans) == 2
                assert not [line for scan in scans for line in scan if "Exchange" in line]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("length", [4, 40])
def test_whole_components_go_on_from_the_capped_labels(spark, monkeypatch, length):
    jumps, round_of = [], G.next_labels
    with BucketStore(spark) as store:
        members = G.store_memberships(store, G.node_identifiers(*_chain(spark, length)))
        assert store.buckets == 1  # so few memberships need no more
        expected = [{r.node_uid: r.label for r in G.propagate_min_labels(store, members, hops).collect()}
                    for hops in (G.MAX_HOPS, None)]
        monkeypatch.setattr(G, "next_labels", lambda m, labels, jump: jumps.append(jump) or round_of(m, labels, jump))
        got = G.capped_and_whole_labels(store, members).collect()
    assert [{r.node_uid: r[column] for r in got} for column in ("component_id", "cluster_id")] == expected
    # Labels that settle within the cap need no second search.
    assert any(jumps) == (length > G.MAX_HOPS) and jumps.count(False) <= G.MAX_HOPS


def test_many_roots_reach_the_same_nodes(spark):
    # 70 merchants and 3 customers behind one made-up owner email; one merchant is two links away
    merchants = _merchants(spark, [(k, "owner@x.test", f"t{k}", f"f{k}") for k in range(70)]
                           + [(200, "other@x.test", "t5", "f200")])
    customers = _customers(spark, [(k, "owner@x.test", f"c{k}") for k in range(3)])
    nodes = G.identity_nodes(customers, merchants)
    ids = G.node_identifiers(customers, merchants, _instruments(spark, []))
    got = {(r.root_uid, r.node_uid): r.depth for r in
           G.reachable_nodes(nodes, ids, nodes.where("node_type = 'merchant'"), chunk=20).collect()}
    near = [f"m_{k}" for k in range(70)] + [f"c_{k}" for k in range(3)]
    assert len(got) == 70 * 74 + 74
    assert all(got[a, b] == (a != b) for a in near[:70] for b in near)
    assert got["m_200", "m_5"] == got["m_5", "m_200"] == 1 and got["m_200", "c_1"] == got["m_9", "m_200"] == 2


def test_string_order_cycle_and_non_links(spark):
    customers = _customers(spark, [(9, "a@x.test", "T1"), (10, "A@x.test", "T2"), (11, "", None),
                                   (12, " a@x.test", "")])
    merchants = _merchants(spark, [(1, "m@x.test", "T2", "F1")])
    instruments = _instruments(spark, [(1, 9, "card", "F1", None), (2, 10, "bank", None, "F1"),
                                       (3, 12, "CARD", "F1", None),
                                       # an instrument of an unknown customer bridges nothing
                                       (4, 99, "card", "F1", None), (5, 99, "card", "T1", None)])
    comp = _components(spark, customers, merchants, instruments)
    # c_9 -card- m_1 -tax- c_10; emails differ by case or spaces and never link
    assert comp == {"c_9": "c_10", "c_10": "c_10", "m_1": "c_10", "c_11": "c_11", "c_12": "c_12"}


def test_hub_identifiers_and_exclusion(spark):
    # a made-up placeholder email held by 30 customers
    customers = _customers(spark, [(k, "noemail@placeholder.invalid", f"t{k}") for k in range(30)]
                           + [(100, "pair@x.test", "p1"), (101, "pair@x.test", "p2")])
    merchants = _merchants(spark, [])
    instruments = _instruments(spark, [])
    ids = G.node_identifiers(customers, merchants, instruments)
    hubs = G.hub_identifiers(ids, min_nodes=25).collect()
    assert [(h.id_type, h.node_count, h.num_customers, h.num_merchants) for h in hubs] == [("email", 30, 30, 0)]
    comp = _components(spark, customers, merchants, instruments, max_identifier_degree=25)
    assert comp["c_5"] == "c_5" and comp["c_101"] == "c_100"
    merged = _components(spark, customers, merchants, instruments, chunk=4)
    assert {merged[f"c_{k}"] for k in range(30)} == {"c_0"}


def test_members_edges_and_selection(spark):
    customers = _customers(spark, [(1, "a@x.test", "t1"), (2, "a@x.test", "t2"), (3, "b@x.test", "t3")])
    merchants = _merchants(spark, [(7, "m@x.test", "t2", "f7"), (8, "n@x.test", "t8", "f8")])
    instruments = _instruments(spark, [])
    comp = G.identity_components(customers, merchants, instruments)
    ids = G.node_identifiers(customers, merchants, instruments)
    members = G.component_members(comp, merchant_id=7)
    assert sorted((r.node_uid, r.label) for r in members.collect()) == [
        ("c_1", "Customer 1"), ("c_2", "Customer 2"), ("m_7", "Merchant 7")]
    both = G.component_members(comp, component_id="c_3", merchant_id=7)
    assert both.count() == 4
    assert G.component_members(comp).count() == 0
    edges = sorted(tuple(r) for r in G.component_edges(ids, members).collect())
    assert edges == [("c_1", "c_2"), ("c_2", "c_1"), ("c_2", "m_7"), ("m_7", "c_2")]
    assert G.largest_component(comp).collect()[0].component_id == "c_1"


def test_reachable_depths_and_unknown_roots(spark):
    customers = _customers(spark, [(1, "a@x.test", "t1"), (2, "a@x.test", "t2"), (3, "b@x.test", "t2"),
                                   (4, "b@x.test", "t4")])
    merchants = _merchants(spark, [])
    instruments = _instruments(spark, [])
    nodes = G.identity_nodes(customers, merchants)
    ids = G.node_identifiers(customers, merchants, instruments)
    got = sorted(tuple(r) for r in G.reachable_nodes(nodes, ids, ["c_1", "c_404"], max_hops=2).collect())
    assert got == [("c_1", "c_1", 0), ("c_1", "c_2", 1), ("c_1", "c_3", 2)]


def test_extra_identifier_types_link_nodes(spark):
    customers = _customers(spark, [(1, "a@x.test", "t1"), (2, "b@x.test", "t2"), (3, "c@x.test", "t3")])
    merchants = _merchants(spark, [])
    instruments = _instruments(spark, [])
    # made-up phone numbers; customer 99 is unknown and must not bridge anything
    phones = spark.createDataFrame([("customer", 1, "phone", "+1-555-0100"), ("customer", 2, "phone", "+1-555-0100"),
                                    ("customer", 99, "phone", "+1-555-0199"), ("customer", 3, "phone", "+1-555-0199")],
                                   "node_type string, node_id long, id_type string, id_value string")
    ids = G.node_identifiers(customers, merchants, instruments, id_types=G.ID_TYPES + ("phone",), extra=phones)
    comp = G.components_from_identifiers(G.identity_nodes(customers, merchants), ids)
    assert {r.node_uid: r.component_id for r in comp.collect()} == {"c_1": "c_1", "c_2": "c_1", "c_3": "c_3"}


def test_link_classes_hold_every_link(graph):
    folder, (c, m, i, nodes, ids) = graph
    classes = G.link_classes(ids)
    assert_matches_sql(classes, folder, S.LINK_CLASSES_SQL, ["node_uid", "id_type", "id_value_hash"])
    holders = {}
    for r in classes.collect():
        holders.setdefault((r.id_type, r.id_value_hash), set()).add(r.node_uid)
    pairs = {(a, b) for together in holders.values() for a in together for b in together if a != b}
    assert pairs == {(r.source_uid, r.target_uid) for r in G.identity_edges(ids).collect()}
