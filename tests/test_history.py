"""Change history of customer records and erasure of deleted ones."""

import datetime as dt

import pytest

from ledgerlens.operators import changes_sql, history
from ledgerlens.operators.audit import audit_log
from ledgerlens.plans import jobs, storage
from ledgerlens.sources.schemas import CUSTOMERS, PII_CHANGES
from ledgerlens.sources.tables import read_table

from compare import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("slice_size", [history.SLICE, 50])
def test_history_names_the_altered_columns(spark, request, folder, slice_size):
    folder = request.getfixturevalue(folder)
    got = history.customer_change_history(read_table(spark, folder, "customers"), read_table(spark, folder, "pii_changes"),
                                          slice_size)
    assert_matches_sql(got, folder, changes_sql.CUSTOMER_CHANGE_HISTORY_SQL, ["change_id"])


def test_history_of_one_customer_across_slices(spark):
    def record(email, region="NA"):
        return (7, "2024-01-01", region, "A", 100.0, "active", "t", "1990-01-01", email, 0)

    at = dt.datetime(2026, 1, 1)
    feed = spark.createDataFrame(
        [(1, at, "ann", "customers", "UPDATE", 7, record("b"), None, None),
         (5, at, None, "customers", "UPDATE", 7, record("b"), None, None),
         (5, at, None, "customers", "UPDATE", 7, record("b"), None, None),
         (19, at, "ann", "customers", "UPDATE", 7, record(None, "EU"), None, None),
         (20, at, "ann", "customers", "UPDATE", 7, None, None, None),  # without a row image: never happened
         (31, at, "ann", "customers", "DELETE", 7, None, None, None),
         (32, at, "ann", "customers", "INSERT", 7, record("c"), None, None)], PII_CHANGES)
    got = history.customer_change_history(spark.createDataFrame([record("a")], CUSTOMERS), feed, slice_size=10)
    assert [(r.change_id, r.version, r.changed_columns) for r in got.orderBy("change_id").collect()] == [
        (1, 1, "email"), (5, 2, ""), (19, 3, "region,email"), (31, 4, None), (32, 5, None)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_erasure(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    names = ("customers", "payment_instruments", "pii_changes")
    customers, instruments, feed = (read_table(spark, folder, n) for n in names)
    removed = jobs.erasure_job(spark, customers, instruments, feed, scratch)
    assert_matches_sql(removed, folder, changes_sql.ERASED_CUSTOMERS_SQL, ["customer_id"])
    gone = {r.customer_id for r in removed.collect()}
    assert gone
    purged = {n: storage.read_current(spark, f"{scratch}/{n}") for n in names}
    for name, before in (("customers", customers), ("payment_instruments", instruments)):
        kept = [r for r in before.collect() if r.customer_id not in gone]
        assert sorted(map(repr, purged[name].collect())) == sorted(map(repr, kept))
    named = purged["pii_changes"].selectExpr("customer_row.customer_id a", "instrument_row.customer_id b").distinct()
    assert not gone & {i for r in named.collect() for i in r}
    assert purged["pii_changes"].count() == feed.count()
    assert sorted(audit_log(purged["pii_changes"]).collect()) == sorted(audit_log(feed).collect())
    untouched = "merchant_row IS NOT NULL"
    assert feed.where(untouched).exceptAll(purged["pii_changes"].where(untouched)).isEmpty()
