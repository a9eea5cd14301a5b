import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from tests.conftest import data_dir, duck
from txlens.operators import changes, normalize, versions
from txlens.plans import storage, sync, upkeep
from txlens.session import fresh_dir
from txlens.sources import manifest
from txlens.sources.extract import page_cursor, paged_extract
from txlens.sources.tables import read_source, read_sources

CASES = [
    (sync.paged_extract_job, sync.PAGED_EXTRACT_SQL),
    (sync.sync_cycle_job, sync.SYNC_CYCLE_SQL),
    (storage.partition_transactions_job, storage.PARTITION_TRANSACTIONS_SQL),
    (storage.scan_time_range_job, storage.SCAN_TIME_RANGE_SQL),
    (storage.export_snapshot_job, storage.EXPORT_SNAPSHOT_SQL),
    (storage.apply_retention_job, storage.APPLY_RETENTION_SQL),
    (upkeep.reconcile_counts_job, upkeep.RECONCILE_COUNTS_SQL),
    (upkeep.compact_tables_job, upkeep.COMPACT_TABLES_SQL),
    (upkeep.read_compacted_tables_job, upkeep.READ_COMPACTED_TABLES_SQL),
    (upkeep.delete_users_job, upkeep.DELETE_USERS_SQL),
    (upkeep.audit_diff_job, upkeep.AUDIT_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    got = rows_of(job(spark, root))
    want = duck(root).execute(sql).fetchall()
    assert len(want) > 0
    same_rows(got, want)


def test_paging_returns_every_version_once(spark):
    root = data_dir("sf0.001")
    tx = read_source(spark, root, "transactions")
    expected = sorted((r.updated_at, r.transaction_id) for r in
                      tx.select("updated_at", "transaction_id").distinct().collect())
    seen, cursor = [], None
    while True:
        page = paged_extract(tx, cursor, 97).cache()
        rows = page.orderBy("page_rank").collect()
        if not rows:
            break
        assert [r.page_rank for r in rows] == list(range(1, len(rows) + 1))
        seen += [(r.updated_at, r.transaction_id) for r in rows]
        cursor = page_cursor(page)
    assert seen == expected


def test_shared_timestamp_across_page_boundary(spark):
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(i, t) for i in range(1, 26)] + [(26, t + dt.timedelta(seconds=1))] * 2
    df = spark.createDataFrame(rows, "transaction_id long, updated_at timestamp")
    got, cursor = [], None
    for _ in range(10):
        page = paged_extract(df, cursor, 10)
        part = [(r.updated_at, r.transaction_id) for r in page.orderBy("page_rank").collect()]
        if not part:
            break
        got += part
        cursor = part[-1]
    assert got == sorted(set(rows), key=lambda r: (r[1], r[0])) or \
        got == [(u, i) for i, u in sorted(set(rows), key=lambda r: (r[1], r[0]))]
    assert len(got) == 26


def _analytics_rows(spark, root, store, table):
    rows = [tuple(r) for r in sync.analytics_table(spark, root, store, table).collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_any_page_size_gives_the_same_tables(spark):
    root = data_dir("sf0.001")
    sources = read_sources(spark, root, sync.SYNCED)
    a_root, a_store = sync.sync_folders(spark, "t-full")
    sync.sync_cycle(spark, sources, a_root, a_store).collect()
    b_root, b_store = sync.sync_folders(spark, "t-paged")
    cycles = sync.sync_until_current(spark, sources, b_root, b_store, page_size=300)
    assert cycles > 1
    for table in ("users", "wallets", "transactions"):
        assert _analytics_rows(spark, a_root, a_store, table) == \
            _analytics_rows(spark, b_root, b_store, table)


def test_repeated_cycles_and_restart_add_nothing(spark):
    root = data_dir("sf0.001")
    sources = read_sources(spark, root, sync.SYNCED)
    a_root, a_store = sync.sync_folders(spark, "t-repeat")
    sync.sync_cycle(spark, sources, a_root, a_store).collect()
    before = _analytics_rows(spark, a_root, a_store, "transactions")
    # A crash after writing a batch but before its commit: the batch folder
    # exists without a commit record, and the next cycle rewrites it.
    tx = normalize.normalize_transactions(sources["transactions"]).limit(5)
    tx.write.mode("overwrite").parquet(f"{a_root}/transactions/batch=000000000002")
    second = {r.table_name: r.rows_written for r in
              sync.sync_cycle(spark, sources, a_root, a_store).collect()}
    assert second["transactions"] == 0 and second["users"] == 0
    assert _analytics_rows(spark, a_root, a_store, "transactions") == before


def test_late_rows_behind_cursor_are_picked_up(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    schema = read_source(spark, data_dir("sf0.001"), "transactions").schema
    base = read_source(spark, data_dir("sf0.001"), "transactions").limit(3).collect()
    first = [r.asDict() for r in base[:2]]
    for i, r in enumerate(first):
        r.update(transaction_id=1000 + i, updated_at=t0 + dt.timedelta(minutes=i))
    late = base[2].asDict()
    late.update(transaction_id=2000, updated_at=t0 - dt.timedelta(minutes=5))
    sources = read_sources(spark, data_dir("sf0.001"), sync.SYNCED)
    a_root, a_store = sync.sync_folders(spark, "t-late")
    sources["transactions"] = spark.createDataFrame(first, schema)
    sync.sync_cycle(spark, sources, a_root, a_store, lookback="1 hour").collect()
    sources["transactions"] = spark.createDataFrame(first + [late], schema)
    summary = {r.table_name: r.rows_written for r in
               sync.sync_cycle(spark, sources, a_root, a_store, lookback="1 hour").collect()}
    assert summary["transactions"] == 1
    ids = sorted(r.transaction_id for r in
                 sync.analytics_table(spark, a_root, a_store, "transactions").collect())
    assert ids == [1000, 1001, 2000]


def test_time_range_scan_prunes_months(spark, sf001):
    current = versions.current_transactions(read_source(spark, sf001, "transactions"))
    path = fresh_dir(spark, "t-current")
    storage.partition_transactions(spark, current, path).collect()
    scan = storage.scan_time_range(spark, path, "2026-02-10 00:00:00", "2026-03-05 00:00:00")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    part = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "yyyymm" in part and "202602" in part and "202603" in part
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "created_at" in pushed
    assert spark.sql("SELECT count(*) FROM transactions").first()[0] == current.count()


def test_partition_layout_round_trips_and_sorts(spark, sf001):
    history = normalize.normalize_transactions(read_source(spark, sf001, "transactions"))
    path = fresh_dir(spark, "t-layout")
    storage.partition_transactions(spark, history, path).collect()
    back = spark.read.parquet(path).drop("yyyymm")
    assert back.exceptAll(history.select(*back.columns)).count() == 0
    assert history.select(*back.columns).exceptAll(back).count() == 0
    for f in back.inputFiles()[:5]:
        part = spark.read.parquet(f).select("user_id", "created_at", "transaction_id").collect()
        assert part == sorted(part, key=lambda r: (r[0], r[1], r[2]))


def test_retention_rewrites_only_the_month_of_the_bound(spark):
    history = normalize.normalize_transactions(read_source(spark, data_dir("sf0.001"), "transactions"))
    laid, store = fresh_dir(spark, "t-ret"), fresh_dir(spark, "t-store")
    storage.partition_transactions(spark, history, laid).collect()
    manifest.publish(spark, store, "transactions", 0, manifest.month_folders(spark, laid))
    before = manifest.latest(spark, store, "transactions")

    def retained():
        rows = storage.apply_retention(spark, store, "2026-07-01 00:00:00", "90 days", fresh_dir(spark, "t-ret1"))
        return sorted(map(str, rows.collect())), manifest.latest(spark, store, "transactions")

    rows, after = retained()
    bound = dt.datetime(2026, 4, 2)
    assert rows == sorted(str(r) for r in history.collect() if r.created_at is None or r.created_at >= bound)
    later = {f for f in before.folders if f[0] is None or f[0] > 202604}
    assert later and later < set(after.folders)
    assert {m for m, _ in after.folders} == {m for m, _ in later} | {202604}
    assert retained() == (rows, after)


def test_readers_see_the_same_rows_around_compactions(spark):
    sources = read_sources(spark, data_dir("sf0.001"), sync.SYNCED)
    root, store = sync.sync_folders(spark, "t-compact")
    late = dt.datetime(2026, 5, 1)
    early = {t: d.filter(d.updated_at <= late) if t in sync.VERSIONED else d for t, d in sources.items()}

    def seen():
        current = {t: sorted(map(str, sync.current_table(spark, root, store, t).collect())) for t in sync.VERSIONED}
        return current, _analytics_rows(spark, root, store, "transactions"), _analytics_rows(spark, root, store, "alerts")

    sync.sync_cycle(spark, early, root, store).collect()
    before = seen()
    # a compaction that stopped after writing its files, before its manifest
    stopped = storage.compact_tables(spark, {t: sync.written_versions(spark, root, store, t).limit(3)
                                             for t in upkeep.COMPACTED}, f"{root}/compacted-stopped")
    assert stopped.count() == 4 and seen() == before
    upkeep.compact_analytics(spark, root, store)
    assert seen() == before
    files = sync.current_table(spark, root, store, "users").inputFiles()
    assert files and not any("batch=" in f for f in files)
    sync.sync_cycle(spark, sources, root, store).collect()
    after = seen()
    assert after != before
    for table, view in (("users", versions.current_users), ("transactions", versions.current_transactions)):
        assert after[0][table] == sorted(map(str, view(sources[table]).collect()))
    upkeep.compact_analytics(spark, root, store)
    assert seen() == after


def test_snapshot_rewrite_replaces_only_its_folder(spark, sf001):
    tables = read_sources(spark, sf001)
    dest = fresh_dir(spark, "t-snap")
    storage.export_snapshot(spark, tables, dest, "2026-06-01 00:00:00").collect()
    first = storage.export_snapshot(spark, tables, dest, "2026-07-01 00:00:00").collect()
    again = storage.export_snapshot(spark, tables, dest, "2026-07-01 00:00:00").collect()
    assert first == again
    other = spark.read.parquet(storage.snapshot_folder(dest, "2026-06-01 00:00:00") + "/users")
    assert other.count() > 0


def test_apply_updates_is_idempotent(spark):
    schema = "user_id long, name string, updated_at timestamp"
    t = dt.datetime(2026, 1, 1)
    base = spark.createDataFrame([(1, "a", t), (2, "b", t)], schema)
    chg = spark.createDataFrame([(2, "b", t), (3, "c", t)], schema)
    as_of = "2026-07-02 00:00:00"
    once = changes.apply_updates(base, chg, "user_id", as_of)
    got = {r.user_id: (r.name, r.action, r.updated_at) for r in once.collect()}
    stamp = dt.datetime(2026, 7, 2)
    assert got == {1: ("a", "keep", t), 2: ("b", "update", stamp), 3: ("c", "insert", stamp)}
    twice = changes.apply_updates(once.drop("action"), chg, "user_id", as_of)
    assert sorted(r[:3] for r in twice.collect()) == sorted(r[:3] for r in once.collect())


def _python_field_changes(rows):
    """Brute-force field comparison of audit updates with the json module."""
    def parse(text):
        if text is None:
            return {}
        try:
            v = json.loads(text)
        except ValueError:
            return {}
        return v if isinstance(v, dict) else {}

    def text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))

    out = set()
    for r in rows:
        if (r.action or "").strip().lower() != "update":
            continue
        old, new = parse(r.old_values), parse(r.new_values)
        for k in set(old) | set(new):
            if (k in old) != (k in new) or text(old.get(k)) != text(new.get(k)):
                out.add((r.log_id, k, text(old.get(k)) if k in old else None,
                         text(new.get(k)) if k in new else None))
    return out


def test_audit_field_changes_match_json_module(spark, sf001):
    got = upkeep.audit_field_changes_job(spark, sf001).collect()
    raw = read_source(spark, sf001, "audit_log").collect()
    want = _python_field_changes(raw)
    have = {(r.log_id, r.field, r.old_value, r.new_value) for r in got}
    assert {(a, b) for a, b, _, _ in have} == {(a, b) for a, b, _, _ in want}
    numeric_safe = {x for x in want if all(v is None or not v[:1].isdigit() for v in x[2:])}
    assert numeric_safe <= have


def test_audit_field_changes_odd_json(spark):
    # Made-up audit rows for the test: invalid JSON, arrays and JSON nulls.
    rows = [
        (1, None, "UPDATE ", "users", 7, '{"a": 1, "b": "x"}', '{"a": 2, "b": "x", "c": null}',
         None, dt.datetime(2026, 1, 1)),
        (2, None, "update", "users", 8, '{"a": 1', '{"a": 1}', None, dt.datetime(2026, 1, 1)),
        (3, None, "Update", "users", 9, '[1, 2]', '{"n": {"k": [1, 2]}}', None, dt.datetime(2026, 1, 1)),
        (4, None, "INSERT", "users", 9, None, '{"n": 1}', None, dt.datetime(2026, 1, 1)),
        (5, None, "update", "users", 9, '{"a": NaN}', '{"b": 2}', None, dt.datetime(2026, 1, 1)),
        (6, None, "update", "users", 9, r'{"a1": 1.10, "b": -1e5, "c": "7.0 \" 8.0", "d": 0.12345678901234567890123, "e": 3}',
         r'{"a1": 1.1, "b": -100000, "c": "7.0 \" 8.00", "d": 0.12345678901234567890124, "e": 3}', None,
         dt.datetime(2026, 1, 1)),
        (7, None, "update", "users", 9, '{"a": 01}', '{1: 2}', None, dt.datetime(2026, 1, 1)),
    ]
    schema = read_source(spark, data_dir("sf0.001"), "audit_log").schema
    df = spark.createDataFrame(rows, schema)
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    got = {(r.log_id, r.field, r.old_value, r.new_value)
           for r in changes.audit_field_changes(df).collect()}
    assert got == {(1, "a", "1", "2"), (1, "c", None, None), (2, "a", None, "1"),
                   (3, "n", None, '{"k":[1,2]}'), (5, "b", None, "2"),
                   (6, "a1", "1.10", "1.1"), (6, "b", "-1e5", "-100000"), (6, "c", '7.0 " 8.0', '7.0 " 8.00'),
                   (6, "d", "0.12345678901234567890123", "0.12345678901234567890124")}


def test_raise_alerts_rerun_adds_nothing(spark, sf001):
    from txlens.operators import detect, versions
    from txlens.plans import analytics
    from txlens.sources.sinks import read_table, write_table
    alerts = normalize.normalize_alerts(read_source(spark, sf001, "alerts"))
    report = detect.anomaly_report(analytics.current_transactions_view(spark, sf001))
    new = detect.raise_alerts(report, alerts, "2026-07-01 00:00:00")
    first = new.collect()
    assert first and len({r.alert_id for r in first}) == len(first)
    existing = {r.alert_id for r in alerts.select("alert_id").collect()}
    assert not existing & {r.alert_id for r in first}
    path = fresh_dir(spark, "t-alerts")
    write_table(alerts.unionByName(new), path)
    again = detect.raise_alerts(report, read_table(spark, path), "2026-07-01 00:00:00")
    assert again.count() == 0
