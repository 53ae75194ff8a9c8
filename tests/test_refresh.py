"""Components brought up to date from a change feed equal those worked out anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import refresh as R
from ledgerlens.operators.changes import apply_changes
from ledgerlens.operators.identity import identity_components
from ledgerlens.plans import jobs, storage
from ledgerlens.sources.schemas import CUSTOMERS, MERCHANTS, PAYMENT_INSTRUMENTS, PII_CHANGES
from ledgerlens.sources.tables import read_table


def _labels(df, column="component_id"):
    return {r.node_uid: r[column] for r in df.select("node_uid", column).collect()}


def _moved(df):
    return {r.node_uid: (r.old_component_id, r.new_component_id) for r in df.collect()}


def _difference(old, new):
    return {n: (old.get(n), new.get(n)) for n in old.keys() | new.keys() if old.get(n) != new.get(n)}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_refresh_equals_a_full_run(request, spark, folder, scratch):
    folder = request.getfixturevalue(folder)
    parties = {n: read_table(spark, folder, n) for n in R.PARTIES}
    changes = read_table(spark, folder, "pii_changes")
    stored = R.clustered_components(*parties.values())
    moved = jobs.incremental_component_refresh(spark, stored, parties, changes, scratch)
    full = identity_components(*[apply_changes(parties[n], changes, n) for n in R.PARTIES])
    now = storage.read_current(spark, f"{scratch}/components")
    assert now.count() == full.count()
    assert _labels(now) == _labels(full)
    assert _moved(moved) == _difference(_labels(stored), _labels(full))


@pytest.fixture()
def parties(spark):
    """Made-up accounts: 1-2-3 joined by emails and tax ids, 4-5 by a card, 6 and 7 alone."""
    people = [(1, "a@x.test", "t1"), (2, "a@x.test", "t2"), (3, "c@x.test", "t2"), (4, "d@x.test", "t4"),
              (5, "e@x.test", "t5"), (6, "f@x.test", "t6"), (7, "g@x.test", "t7")]
    return {"customers": spark.createDataFrame([_customer(*p) for p in people], CUSTOMERS),
            "merchants": spark.createDataFrame([], MERCHANTS),
            "payment_instruments": spark.createDataFrame([(1, 4, "card", "F", None, "2024-01-01"),
                                                          (2, 5, "card", "F", None, "2024-01-01")], PAYMENT_INSTRUMENTS)}


def _customer(ident, email, tax):
    return ident, "2024-01-01", "NA", "A", 1000.0, "active", tax, "1990-01-01", email, 0


def _feed(spark, *changes):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(n, at, "a", table, operation, record, image if table == "customers" else None, None,
          image if table == "payment_instruments" else None)
         for n, (table, operation, record, image) in enumerate(changes)], PII_CHANGES)


def _refresh(spark, parties, changes):
    after = {n: apply_changes(parties[n], changes, n) for n in R.PARTIES}
    return R.refresh_components(R.clustered_components(*parties.values()), parties, after, changes)


def test_deleted_account_splits_its_cluster_and_others_are_carried_over(spark, parties, monkeypatch):
    redone, whole = [], R.clustered_components
    stored = whole(*parties.values())
    monkeypatch.setattr(R, "clustered_components",
                        lambda c, *rest: redone.append({r.customer_id for r in c.collect()}) or whole(c, *rest))
    changes = _feed(spark, ("customers", "DELETE", 2, None))
    after = {n: apply_changes(parties[n], changes, n) for n in R.PARTIES}
    got = R.refresh_components(stored, parties, after, changes)
    assert _moved(got.moved) == {"c_2": ("c_1", None), "c_3": ("c_1", "c_3")}
    assert redone == [{1, 3}]
    assert _labels(got.components) == {"c_1": "c_1", "c_3": "c_3", "c_4": "c_4", "c_5": "c_4", "c_6": "c_6", "c_7": "c_7"}


def test_new_identifiers_join_clusters(spark, parties):
    changes = _feed(spark, ("customers", "UPDATE", 6, _customer(6, "d@x.test", "t6")),
                    ("customers", "INSERT", 0, _customer(0, "g@x.test", "t0")))
    got = _refresh(spark, parties, changes)
    assert _moved(got.moved) == {"c_6": ("c_6", "c_4"), "c_0": (None, "c_0"), "c_7": ("c_7", "c_0")}
    assert _labels(got.components, "cluster_id")["c_5"] == "c_4"


def test_an_instrument_that_changes_hands_touches_both_owners(spark, parties):
    changes = _feed(spark, ("payment_instruments", "UPDATE", 2, (2, 7, "card", "F", None, "2024-01-01")))
    assert _moved(_refresh(spark, parties, changes).moved) == {"c_5": ("c_4", "c_5"), "c_7": ("c_7", "c_4")}


def test_an_empty_feed_moves_nobody(spark, parties):
    got = _refresh(spark, parties, spark.createDataFrame([], PII_CHANGES))
    assert got.moved.isEmpty() and got.components.where(F.col("component_id") == "c_1").count() == 3
