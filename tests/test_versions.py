"""Row versions on hand-made rows: several within a millisecond, and moved creation times."""

import datetime as dt

import pytest

from txlens.operators import changes, normalize, reports
from txlens.functions.columns import is_ipv4
from txlens.plans import storage, sync
from txlens.schemas import SPECS
from txlens.session import fresh_dir
from txlens.streaming import jobs
from txlens.streaming.feed import transactions_stream

T0 = dt.datetime(2026, 2, 1, 12, 0, 0, 100)


def later(**delta):
    return T0 + dt.timedelta(**delta)


def rows(spark, table, *given):
    names = SPECS[table].columns
    return spark.createDataFrame([tuple((dict.fromkeys(names) | r)[n] for n in names) for r in given],
                                 SPECS[table].schema)


def two_in_a_millisecond(spark, table, key):
    return rows(spark, table, {key: 1, "updated_at": T0}, {key: 1, "updated_at": T0},
                {key: 1, "updated_at": later(microseconds=50)}, {key: 2, "updated_at": later(hours=2)})


@pytest.mark.parametrize("table, key, expected", [
    ("users", "user_id", 3), ("wallets", "wallet_id", 3), ("transactions", "transaction_id", 2)])
def test_only_transactions_collapse_within_a_millisecond(spark, table, key, expected):
    clean = getattr(normalize, f"normalize_{table}")(two_in_a_millisecond(spark, table, key))
    assert clean.count() == expected


@pytest.mark.parametrize("page", [None, 1, 2])
def test_any_page_size_gives_the_same_tables_and_ends(spark, page):
    tx = rows(spark, "transactions",
              {"transaction_id": 1, "updated_at": T0, "status": "early"},
              {"transaction_id": 1, "updated_at": later(microseconds=50), "status": "late"},
              {"transaction_id": 2, "updated_at": later(minutes=5), "status": "other"})
    sources = {t: rows(spark, t) for t in ("merchants", "alerts")} | {
        "transactions": tx, "users": two_in_a_millisecond(spark, "users", "user_id"),
        "wallets": two_in_a_millisecond(spark, "wallets", "wallet_id")}
    root, store = fresh_dir(spark, "t-sync"), fresh_dir(spark, "t-store")
    sync.sync_until_current(spark, sources, root, store, page)
    read = sync.analytics_table(spark, root, store, "transactions").select("transaction_id", "status")
    assert sorted(map(tuple, read.collect())) == [(1, "late"), (2, "other")]
    assert sync.analytics_table(spark, root, store, "wallets").count() == 3


def test_a_transaction_that_left_the_range_is_not_scanned(spark):
    march = dt.datetime(2026, 3, 20)
    tx = rows(spark, "transactions", {"transaction_id": 1, "created_at": T0, "updated_at": T0},
              {"transaction_id": 1, "created_at": march, "updated_at": later(days=1)},
              {"transaction_id": 2, "created_at": T0, "updated_at": T0})
    folder = fresh_dir(spark, "t-tables")
    for t in SPECS:
        (tx if t == "transactions" else rows(spark, t)).write.parquet(f"{folder}/{t}.parquet")
    out = storage.scan_time_range_job(spark, folder, "2026-02-01", "2026-03-01")
    assert [r.transaction_id for r in out.collect()] == [2]


def test_stream_keeps_the_later_version_across_batches(spark):
    feed, history = fresh_dir(spark, "t-feed"), fresh_dir(spark, "t-history")
    for status, at in (("early", T0), ("late", later(microseconds=50))):
        batch = rows(spark, "transactions", {"transaction_id": 1, "updated_at": at, "status": status})
        batch.coalesce(1).write.mode("append").parquet(feed)
        query = jobs.continuous_sync(spark, transactions_stream(spark, feed), history,
                                     f"{history}-progress", available_now=True)
        query.awaitTermination()
    assert [r.status for r in jobs.read_history(spark, history).collect()] == ["late"]


def test_only_whole_json_objects_and_addresses_count(spark):
    # made-up values, some broken on purpose
    texts = ['{"a": 1, "b": "x"}', "{'a': 1}", '{"a": 1} junk', '{"a": 1} {"b": 2}', "[1]", "", None, "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    found = [r[0] for r in df.select(changes.parse_object("c")).collect()]
    assert found == [{"a": "1", "b": "x"}] + [{}] * 7
    df = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",)], "c string")
    assert [r[0] for r in df.select(is_ipv4("c")).collect()] == [True, False]


def test_alerts_closed_later_were_pending_then(spark):
    alerts = rows(spark, "alerts",
                  {"alert_id": 1, "severity": "high", "status": "resolved", "created_at": T0, "resolved_at": later(days=9)},
                  {"alert_id": 2, "severity": "high", "status": "resolved", "created_at": T0, "resolved_at": later(hours=1)})
    assert [r.alert_count for r in reports.alert_backlog(alerts, later(days=2)).collect()] == [1]
