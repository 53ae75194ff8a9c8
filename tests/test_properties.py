"""Properties checked against plain-Python brute force on small generated inputs."""

import datetime as dt
from collections import defaultdict, deque
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio_half_up
from ledgerlens.functions.ranking import distributed_rank
from ledgerlens.operators import identity as G
from ledgerlens.operators import repayment as R
from ledgerlens.sources.schemas import CUSTOMERS, INSTALLMENTS, MERCHANTS, PAYMENT_INSTRUMENTS, PLANS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_distributed_rank_equals_rank_with_gaps(spark, scores, partitions):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, score int")
    got = {r.id: r.rank for r in distributed_rank(df, "score", partitions=partitions).collect()}
    assert got == {i: 1 + sum(1 for t in scores if t > s) for i, s in enumerate(scores)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=30))
def test_half_up_rounding_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r.q for r in df.select(ratio_half_up("a", "b").alias("q")).collect()]
    for (a, b), q in zip(pairs, got):
        if b == 0:
            assert q is None
        else:
            exact = Fraction(a, b) * 10000
            assert q == float((exact + Fraction(1, 2)).__floor__()) / 10000


def _min_within(adj, nodes, hops):
    out = {}
    for v in nodes:
        seen, frontier = {v}, deque([(v, 0)])
        while frontier:
            u, d = frontier.popleft()
            if hops is not None and d == hops:
                continue
            for w in adj[u]:
                if w not in seen:
                    seen.add(w)
                    frontier.append((w, d + 1))
        out[v] = min(seen)
    return out


graphs = st.lists(st.tuples(st.integers(1, 14), st.integers(0, 6)), min_size=1, max_size=30)


@SETTINGS
@given(graphs, st.sampled_from([1, 2, 3, None]), st.sampled_from([1, 2, 10_000]))
def test_components_equal_bounded_search(spark, holdings, hops, chunk):
    # customer k holds a made-up email e<j>@x.test for each (k, j) pair
    emails = defaultdict(set)
    for k, j in holdings:
        emails[k].add(j)
    customers = spark.createDataFrame(
        [(k, "2024-01-01", "NA", "A", 1.0, "active", f"t{k}", "1990-01-01", "", 0) for k in range(1, 15)],
        CUSTOMERS)
    instruments = spark.createDataFrame(
        [(100 * k + j, k, "card", f"card{j}", None, "2024-01-01") for k, js in emails.items() for j in js],
        PAYMENT_INSTRUMENTS)
    merchants = spark.createDataFrame([], MERCHANTS)
    uids = [f"c_{k}" for k in range(1, 15)]
    adj = defaultdict(set)
    holders = defaultdict(set)
    for k, js in emails.items():
        for j in js:
            holders[j].add(f"c_{k}")
    for hs in holders.values():
        for a in hs:
            adj[a] |= hs - {a}
    expected = _min_within(adj, uids, hops)
    comp = G.identity_components(customers, merchants, instruments, max_hops=hops, chunk=chunk)
    assert {r.node_uid: r.component_id for r in comp.collect()} == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 90), st.integers(1, 50)), min_size=1, max_size=25))
def test_rolling_collections_equal_brute_force(spark, payments):
    base = dt.date(2025, 1, 1)
    plans = spark.createDataFrame([(1, 1, 3, "pay_in_4", 4, 1.0, 1.0, 0, "2025-01-01", "active")], PLANS)
    inst = spark.createDataFrame(
        [(i, 1, i + 1, "2025-01-01", 1.0, (base + dt.timedelta(days=d)).isoformat(), float(a), 0.0, "paid")
         for i, (d, a) in enumerate(payments)], INSTALLMENTS)
    per_day = defaultdict(float)
    for d, a in payments:
        per_day[d] += a
    expected = {base + dt.timedelta(days=d): sum(v for e, v in per_day.items() if d - 29 <= e <= d)
                for d in per_day}
    got = {r.paid_date: r.rolling_30d_collected for r in R.rolling_collections(plans, inst).collect()}
    assert got == expected


@SETTINGS
@given(st.integers(1, 4))
def test_results_do_not_depend_on_partitioning(spark, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        plans = spark.createDataFrame(
            [(p, p % 3, p % 2, "pay_in_4", 4, 1.0, 1.0, 0, f"2025-0{1 + p % 3}-01", "active") for p in range(12)],
            PLANS)
        inst = spark.createDataFrame(
            [(10 * p + j, p, j, f"2025-0{4 + j}-01", 1.0, "", None, 0.0, ["paid", "missed", "late"][(p + j) % 3])
             for p in range(12) for j in range(1, 4)], INSTALLMENTS)
        got = sorted(tuple(r) for r in R.vintage_curve(plans, inst).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(tuple(r) for r in R.vintage_curve(plans, inst).collect())
    assert got == expected
