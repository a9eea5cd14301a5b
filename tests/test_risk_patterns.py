"""Split payments, linked accounts, spreading risk, tests of alert rules and active users."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import rows_of, same_rows
from tests.conftest import duck
from txlens.operators import accounts, activity, detect, funds
from txlens.plans import investigations, reporting
from txlens.session import fresh_dir

CASES = [
    (investigations.split_payments_job, investigations.SPLIT_PAYMENTS_SQL),
    (investigations.backtest_alert_rules_job, investigations.BACKTEST_ALERT_RULES_SQL),
    (investigations.linked_accounts_job, investigations.LINKED_ACCOUNTS_SQL),
]
T0 = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    want = duck(root).execute(sql).fetchall()
    assert want
    same_rows(rows_of(job(spark, root)), want)


def test_runs_end_where_a_pause_exceeds_the_gap(spark):
    hour, ms = dt.timedelta(hours=1), dt.timedelta(milliseconds=1)
    times = [T0, T0 + 24 * hour, T0 + 48 * hour,                # exactly the gap apart: one run
             T0 + 72 * hour + ms,                               # just over it: a run of its own
             T0 + 73 * hour]
    rows = [(1, t, Decimal(4000)) for t in times]
    rows += [(1, T0 + 60 * hour, Decimal(10_000)), (1, T0 + 60 * hour, Decimal(0)), (1, None, Decimal(9000))]
    rows += [(0, T0, Decimal("9999.99")), (0, T0, Decimal("0.01")), (2, T0, Decimal(9999))]
    tx = spark.createDataFrame(rows, "user_id long, created_at timestamp, usd_amount decimal(18,2)")
    got = {tuple(r) for r in detect.split_payments(tx).collect()}
    assert got == {(1, times[0], times[2], 3, Decimal(12000)), (0, T0, T0, 2, Decimal(10000))}
    assert detect.split_payments(tx.limit(0)).collect() == []


def test_rules_without_hits_or_flags_have_no_shares(spark):
    schema = "user_id long, created_at timestamp, usd_amount decimal(18,2), country_code string, is_flagged int"
    tx = spark.createDataFrame([(1, None, Decimal(200_000), " kp ", 0)], schema)
    got = {(r.alert_type, r.threshold): tuple(r[2:]) for r in detect.backtest_rules(tx).collect()}
    assert len(got) == 10
    assert got["large_transaction", 100_000] == got["high_risk_country", 0] == (1, 0, 0.0, None)
    assert got["rapid_succession", 3] == got["large_transaction", 1_000_000] == (0, 0, None, None)
    assert {tuple(r[2:]) for r in detect.backtest_rules(tx.limit(0)).collect()} == {(0, 0, None, None)}


def test_accounts_link_through_others(spark):
    # made-up addresses and devices
    users = spark.createDataFrame([(5, " Ann@x.org"), (9, "ann@X.org "), (7, "bo@x.org"), (8, "  "), (4, ""),
                                   (0, "bo@x.org")], "user_id long, email string")
    tx = spark.createDataFrame([(1, 9), (2, 7), (3, 0), (4, 70), (5, 71), (6, 72), (7, 4)],
                               "transaction_id long, user_id long")
    devices = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 3), ("b", 7), (None, 4), (None, 5),
                                     ("c", 4), ("c", 5), ("c", 6)], "device_key string, transaction_id long")
    got = {tuple(r) for r in accounts.linked_accounts(users, tx, devices, max_users=2).collect()}
    assert got == {(5, 5, 3, True, False), (9, 5, 3, True, True), (7, 5, 3, False, True)}
    wider = accounts.linked_accounts(users, tx, devices, max_users=3).filter("group_id = 70")
    assert {r.user_id for r in wider.collect()} == {70, 71, 72}


def test_risk_solves_the_equations_of_all_wallets(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(12), draw.randrange(12), Decimal(draw.randrange(300)), int(draw.random() < 0.2))
            for _ in range(60)]
    rows += [(20 + i, 21 + i, Decimal(1), int(i == 0)) for i in range(20)]  # far from the flagged transfer
    rows += [(60, 61, Decimal(5), 0), (61, 60, Decimal(5), 0), (62, 0, Decimal(5), 1), (63, 63, Decimal(5), 1)]
    tx = spark.createDataFrame(rows, "from_wallet_id long, to_wallet_id long, usd_amount decimal(18,2), is_flagged int")
    ids = sorted({w for r in rows for w in r[:2]} - {0})
    place = {w: i for i, w in enumerate(ids)}
    paid, own = np.zeros((len(ids), len(ids))), np.zeros(len(ids))
    for wallet in ids:
        sent = [r[3] for r in rows if r[0] == wallet]
        own[place[wallet]] = sum(sent) / len(sent) if sent else 0
    for sender, receiver, usd, _ in rows:
        if sender and receiver and sender != receiver:
            paid[place[receiver], place[sender]] += float(usd)
    shares = paid / np.where(paid.sum(axis=0) > 0, paid.sum(axis=0), 1)
    want = np.linalg.solve(np.eye(len(ids)) - shares / 2, own)
    got = {r.wallet_id: r for r in funds.spread_wallet_risk(tx).collect()}
    assert sorted(got) == ids
    np.testing.assert_allclose([got[w].own_risk for w in ids], own)
    np.testing.assert_allclose([got[w].risk for w in ids], want, rtol=1e-5, atol=1e-300)
    assert 0 < got[40].risk < 1e-5 and got[60].risk == 0


def test_periods_are_answered_from_stored_days(spark, sf001):
    got = reporting.active_users_by_period_report(spark, sf001).orderBy("day").collect()
    active = {tuple(r) for r in reporting.current_tx(spark, sf001).filter("created_at is not null")
              .selectExpr("to_date(created_at)", "user_id").distinct().collect()}
    first, last = min(active)[0], max(active)[0]
    assert [r.day for r in got] == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for row in got:
        for length, about in ((7, row.users_7d), (30, row.users_30d)):
            exact = len({u for d, u in active if 0 <= (row.day - d).days < length})
            assert abs(about - exact) <= max(2, 0.05 * exact)


def test_a_changed_day_replaces_its_own_summary(spark):
    rows = [(u, T0 + dt.timedelta(days=d)) for d in (0, 1, 40) for u in range(100 * d, 100 * d + 50)] + [(7, None)]
    tx = spark.createDataFrame(rows, "user_id long, created_at timestamp")
    path = fresh_dir(spark, "t-active")
    activity.store_summaries(activity.daily_summaries(tx), path)
    before = set(spark.read.parquet(path).inputFiles())
    activity.store_summaries(activity.daily_summaries(tx.filter("created_at < date'2026-03-02' and user_id < 10")), path)
    stored = spark.read.parquet(path)
    assert {f.split("day=")[1][:10] for f in before - set(stored.inputFiles())} == {"2026-03-01"}
    assert activity.users_between(stored, "2026-03-01", "2026-03-02") == 60
    assert activity.users_between(stored, "2026-03-05", "2026-03-09") == 0
    quiet = {str(r.day): (r.users_7d, r.users_30d) for r in activity.trailing_users(stored).collect()}
    assert len(quiet) == 41 and quiet["2026-03-20"] == (0, 60) and quiet["2026-04-05"] == (0, 0)
    assert activity.trailing_users(stored.limit(0)).collect() == []
