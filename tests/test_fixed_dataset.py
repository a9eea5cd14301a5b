"""Reports on a few transactions made up for the test, with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from txlens.functions.columns import rounded_mean
from txlens.operators import detect, features, joins, normalize, reports, rollups, versions
from txlens.schemas import SPECS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# (transaction id, user id, USD amount, risk score, country, flagged): a score at the
# threshold, a tie, a missing user and country, and means that end in half a cent.
ROWS = [
    (1, 31, "10.00", "70.00", "DE", False),
    (2, 31, "10.00", "70.01", "DE", True),
    (3, 31, "40.00", "10.00", "FR", False),
    (4, 32, "0.00", "90.00", "FR", True),
    (5, 32, "0.00", "90.00", None, False),
    (6, 32, "0.00", "0.00", "FR", False),
    (7, 32, "0.10", "0.10", "FR", False),
    (8, None, "5.00", "30.00", "DE", False),
]


def _tx_rows(rows, **over):
    names = SPECS["transactions"].columns
    out = []
    for tid, uid, usd, risk, *rest in rows:
        country, flagged = rest or (None, False)
        r = dict.fromkeys(names)
        r.update(transaction_id=tid, transaction_hash=f"h{tid}", user_id=uid,
                 amount=Decimal("1"), currency="BTC", usd_amount=Decimal(usd),
                 transaction_type="trade", risk_score=Decimal(risk), is_flagged=flagged,
                 country_code=country,
                 created_at=T0, updated_at=T0)
        r.update(over)
        out.append(tuple(r[n] for n in names))
    return out


@pytest.fixture(scope="module")
def tx(spark):
    df = spark.createDataFrame(_tx_rows(ROWS), SPECS["transactions"].schema)
    return versions.current_transactions(df).cache()


def test_high_risk_is_strict_and_ties_go_to_the_lower_id(tx):
    got = [r.transaction_id for r in reports.high_risk_transactions(tx).collect()]
    assert got == [4, 5, 2]


def test_large_and_velocity_empty(tx):
    assert reports.large_transactions(tx).count() == 0
    assert reports.velocity_anomalies(tx, "2026-07-01 00:00:00").count() == 0


def test_country_stats(tx):
    D = Decimal
    got = [tuple(r) for r in reports.country_stats(tx).collect()]
    assert got == [("FR", 4, D("40.10"), D("25.03"), 1), ("DE", 3, D("25.00"), D("56.67"), 1),
                   ("XX", 1, D("0.00"), D("90.00"), 0)]


def test_overall_summary(tx):
    got = tuple(reports.overall_summary(tx).first())
    assert got == (8, 3, Decimal("65.10"), Decimal("8.14"), 2, Decimal("45.01"))


def test_user_stats_with_half_up_rounding(tx):
    D = Decimal
    assert [tuple(r) for r in reports.user_stats(tx).collect()] == [
        (32, 4, D("0.03"), 0.04, D("0.10"), 1, D("45.03")),
        (31, 3, D("20.00"), 14.14, D("40.00"), 1, D("50.00")),
        (0, 1, D("5.00"), 0.0, D("5.00"), 0, D("30.00")),
    ]


def test_means_are_rounded_once(spark):
    # 9,999 of 20,000 scores are 0.01: the mean lies just below half a cent
    rows = spark.range(20_000).selectExpr(
        "0L AS user_id", "CAST(IF(id < 9999, 0.01, 0) AS DECIMAL(5,2)) AS risk",
        "CAST(IF(id < 10000, -0.01, 0) AS DECIMAL(18,2)) AS usd")
    got = rows.agg(rounded_mean("risk", 10), rounded_mean("usd", 22)).first()
    assert tuple(got) == (Decimal("0.00"), Decimal("-0.01"))


def test_empty_summary(spark):
    empty = versions.current_transactions(spark.createDataFrame([], SPECS["transactions"].schema))
    assert tuple(reports.overall_summary(empty).first()) == (0, 0, Decimal("0.00"), None, 0, None)
    bands = {r.band: (r.tx_count, r.share) for r in rollups.risk_bands(empty).collect()}
    assert bands == {"normal": (0, None), "medium": (0, None), "high": (0, None)}


def test_thresholds_are_strict(spark):
    rows = _tx_rows([(1, 1, "1000000.00", "70.00"), (2, 1, "1000000.01", "70.01")])
    tx = versions.current_transactions(spark.createDataFrame(rows, SPECS["transactions"].schema))
    assert [r.transaction_id for r in reports.high_risk_transactions(tx).collect()] == [2]
    assert [r.transaction_id for r in reports.large_transactions(tx).collect()] == [2]


def test_ties_at_the_limit_keep_lowest_keys(spark):
    rows = _tx_rows([(i, i, "100", "90.00") for i in range(20, 9, -1)])
    tx = versions.current_transactions(spark.createDataFrame(rows, SPECS["transactions"].schema))
    got = [r.transaction_id for r in reports.high_risk_transactions(tx).collect()]
    assert got == list(range(10, 20))


def test_single_transaction_user_has_zero_spread_and_null_zscore(spark):
    rows = _tx_rows([(1, 7, "500", "10")])
    tx = versions.current_transactions(spark.createDataFrame(rows, SPECS["transactions"].schema))
    r = features.amount_vs_baseline(tx).first()
    assert r.std_amount == 0.0 and r.amount_zscore is None and r.amount_ratio == 1.0
    assert reports.user_stats(tx).first().std_amount == 0.0


def test_five_rows_first_exactly_one_hour_old(spark):
    times = [T0 + dt.timedelta(minutes=m) for m in (0, 10, 20, 30, 60)]
    rows = [r for r in _tx_rows([(i, 3, "10", "1") for i in range(1, 6)])]
    names = SPECS["transactions"].columns
    ci = names.index("created_at")
    rows = [tuple(times[k] if j == ci else v for j, v in enumerate(r)) for k, r in enumerate(rows)]
    tx = versions.current_transactions(spark.createDataFrame(rows, SPECS["transactions"].schema))
    hits = [r.transaction_id for r in detect.rapid_succession(tx).collect()]
    assert hits == [5]
    v = reports.velocity_anomalies(tx, T0 + dt.timedelta(hours=1), "1 hour").collect()
    assert [(r.user_id, r.tx_count, r.time_span) for r in v] == [(3, 5, 3600)]


def test_fill_rules_keep_blanks(spark):
    rows = _tx_rows([(1, None, "1", "1"), (2, 2, "1", "1")])
    names = SPECS["transactions"].columns
    rows[0] = tuple({"currency": "", "status": None, "network": " ", "country_code": ""}.get(n, v)
                    for n, v in zip(names, rows[0]))
    df = spark.createDataFrame(rows, SPECS["transactions"].schema)
    got = {r.transaction_id: r for r in normalize.normalize_transactions(df).collect()}
    r = got[1]
    assert (r.user_id, r.currency, r.status, r.network, r.country_code) == (0, "BTC", "pending", " ", "XX")
    again = normalize.normalize_rows(normalize.normalize_transactions(df).withColumn(
        "is_flagged", normalize.F.col("is_flagged") == 1), "transactions")
    assert sorted(map(tuple, again.collect())) == sorted(
        map(tuple, normalize.normalize_transactions(df).collect()))


def test_large_amount_stays_exact(spark):
    names = SPECS["transactions"].columns
    row = _tx_rows([(1, 1, "1", "1")])[0]
    row = tuple(Decimal("123456789012.12345678") if n == "amount" else v for n, v in zip(names, row))
    tx = versions.current_transactions(spark.createDataFrame([row], SPECS["transactions"].schema))
    assert tx.first().amount == Decimal("123456789012.12345678")


def test_omitted_severity_defaults_to_medium_but_null_reads_low(spark):
    alerts = spark.createDataFrame([(1, 5, 7, "round_amount")],
                                   "alert_id long, transaction_id long, user_id long, alert_type string")
    completed = normalize.apply_defaults(alerts, "alerts", "2026-07-01 00:00:00").first()
    assert (completed.severity, completed.status) == ("medium", "open")
    explicit = spark.createDataFrame([(1, 5, 7, "round_amount", None)],
                                     "alert_id long, transaction_id long, user_id long, "
                                     "alert_type string, severity string")
    kept = normalize.apply_defaults(explicit, "alerts", "2026-07-01 00:00:00")
    assert kept.first().severity is None
    assert normalize.normalize_alerts(kept).first().severity == "low"


def test_two_versions_in_one_timestamp_later_batch_wins(spark):
    df = spark.createDataFrame([(1, "old", T0, 1), (1, "new", T0, 2)],
                               "user_id long, name string, updated_at timestamp, _batch_id long")
    got = versions.latest_version(df, "user_id", "updated_at", tiebreak=["_batch_id"]).collect()
    assert [r.name for r in got] == ["new"]


def _tx_at(spark, rows):
    """Transactions from (id, user, risk, created_at, updated_at, flagged) tuples."""
    names = SPECS["transactions"].columns
    out = []
    for tid, uid, risk, created, updated, flagged in rows:
        r = dict.fromkeys(names)
        r.update(transaction_id=tid, transaction_hash=f"h{tid}", user_id=uid,
                 amount=Decimal("1"), currency="BTC", usd_amount=Decimal(100 * tid),
                 transaction_type="payment", risk_score=Decimal(risk), is_flagged=flagged,
                 created_at=created, updated_at=updated)
        out.append(tuple(r[n] for n in names))
    df = spark.createDataFrame(out, SPECS["transactions"].schema)
    return versions.current_transactions(df)


def test_user_risk_drift_periods_and_versions(spark):
    d = dt.datetime
    tx = _tx_at(spark, [
        (1, 1, "10", d(2026, 2, 1), d(2026, 2, 1), False),
        (2, 1, "30", d(2026, 3, 31, 23, 59, 59), d(2026, 3, 31, 23, 59, 59), False),
        (3, 1, "50", d(2026, 4, 1), d(2026, 4, 1), False),           # first instant of "after"
        (4, 2, "40", d(2026, 5, 1), d(2026, 5, 1), False),           # active after only
        (5, 3, "99", d(2026, 7, 1), d(2026, 7, 1), False),           # end is exclusive
        (6, 4, "90", d(2026, 1, 5), d(2026, 1, 5), False),
        (6, 4, "10", d(2026, 1, 5), d(2026, 1, 6), False),           # later version wins
    ])
    got = {r.user_id: tuple(r)[1:] for r in
           reports.user_risk_drift(tx, "2026-01-01 00:00:00", "2026-04-01 00:00:00",
                                   "2026-07-01 00:00:00").collect()}
    assert got == {1: (2, 20.0, 1, 50.0, 30.0), 2: (0, None, 1, 40.0, None),
                   4: (1, 10.0, 0, None, None)}


def test_merchant_risk_trend_counts_a_payment_once_per_level(spark):
    d = dt.datetime
    tx = _tx_at(spark, [
        (1, 1, "10", d(2026, 3, 4, 10), d(2026, 3, 4, 10), False),   # Wednesday
        (2, 1, "80", d(2026, 3, 8, 23), d(2026, 3, 8, 23), True),    # Sunday, same week
        (3, 2, "20", d(2026, 3, 9), d(2026, 3, 9), False),           # unknown merchant only
    ])
    merchants = normalize.normalize_merchants(spark.createDataFrame(
        [(1, "a", "retail", "US", "high", True, T0), (2, "b", "retail", "US", "high", True, T0),
         (3, "c", "retail", "US", "", True, T0)], SPECS["merchants"].schema))
    links = spark.createDataFrame(
        [(1, 1, 1, "card", T0), (2, 1, 2, "card", T0), (3, 1, 3, "card", T0),
         (4, 2, 1, "card", T0), (5, 3, 9, "card", T0), (6, None, 1, "card", T0)],
        SPECS["merchant_transactions"].schema)
    got = sorted(tuple(r) for r in joins.merchant_risk_trend(tx, links, merchants).collect())
    week = dt.date(2026, 3, 2)
    assert got == [(week, "high", 2, Decimal("300.00"), 1, 0.5),
                   (week, "low", 1, Decimal("100.00"), 0, 0.0)]


def test_alert_resolution_closure_rules(spark):
    d = dt.datetime
    # (alert id, type, severity, status, created, resolved); made up for the test
    rows = [
        (1, "rapid_succession", "HIGH ", "resolved", d(2026, 3, 1), d(2026, 3, 2)),  # exactly 24 h
        (2, "rapid_succession", "high", "false_positive", d(2026, 3, 1), d(2026, 3, 3)),
        (3, "rapid_succession", "high", "open", d(2026, 3, 1), None),
        (4, "rapid_succession", "high", "resolved", d(2026, 3, 2), d(2026, 3, 1)),  # before creation
        (5, "", None, None, None, d(2026, 3, 1)),
    ]
    names = SPECS["alerts"].columns
    full = []
    for aid, kind, sev, status, created, resolved in rows:
        r = dict.fromkeys(names)
        r.update(alert_id=aid, transaction_id=aid, user_id=1, alert_type=kind, severity=sev,
                 status=status, created_at=created, resolved_at=resolved)
        full.append(tuple(r[n] for n in names))
    alerts = normalize.normalize_alerts(spark.createDataFrame(full, SPECS["alerts"].schema))
    got = {(r.alert_type, r.severity): tuple(r)[2:]
           for r in reports.alert_resolution(alerts).collect()}
    assert got == {("rapid_succession", "high"): (4, 2, 1, 36.0, 48.0, 1),
                   ("unknown", "low"): (1, 0, 0, None, None, 0)}


def test_wallet_holdings_current_versions_and_active_balance(spark):
    d = dt.datetime
    names = SPECS["wallets"].columns
    # (wallet id, type, currency, balance, active, updated); made up for the test
    rows = [
        (1, "hot", "BTC", "1.5", True, d(2026, 1, 1)),
        (1, "hot", "BTC", "2.5", True, d(2026, 2, 1)),     # later version replaces 1.5
        (2, "hot", "BTC", "4", False, d(2026, 1, 1)),      # inactive: counted, not active
        (3, "", "BTC", None, None, d(2026, 1, 1)),         # blank type reads hot, NULL balance 0
        (4, "cold", "ETH", "10.12345678", True, d(2026, 1, 1)),
    ]
    full = []
    for wid, kind, cur, bal, active, updated in rows:
        r = dict.fromkeys(names)
        r.update(wallet_id=wid, user_id=1, wallet_address=f"a{wid}", wallet_type=kind,
                 currency=cur, balance=None if bal is None else Decimal(bal), is_active=active,
                 created_at=updated, updated_at=updated)
        full.append(tuple(r[n] for n in names))
    wallets = versions.current_wallets(spark.createDataFrame(full, SPECS["wallets"].schema))
    got = {(r.wallet_type, r.currency): tuple(r)[2:]
           for r in reports.wallet_holdings(wallets).collect()}
    D = Decimal
    assert got == {("hot", "BTC"): (3, 1, D("2.5"), D("6.5"), D("4")),
                   ("cold", "ETH"): (1, 1, D("10.12345678"), D("10.12345678"), D("10.12345678"))}


def test_flag_reason_trend_reads_the_current_flag(spark):
    d = dt.datetime
    names = SPECS["transactions"].columns
    # (id, reason, flagged, risk, created, updated); made up for the test
    rows = [
        (1, "Velocity limit", True, "80", d(2026, 3, 2), d(2026, 3, 2)),       # Monday
        (2, "Velocity limit", True, "60", d(2026, 3, 8, 23), d(2026, 3, 8, 23)),
        (3, None, True, "90", d(2026, 3, 9), d(2026, 3, 9)),                   # next week
        (4, "Velocity limit", True, "70", d(2026, 3, 3), d(2026, 3, 3)),
        (4, "Velocity limit", False, "10", d(2026, 3, 3), d(2026, 3, 4)),      # cleared later
    ]
    full = []
    for tid, reason, flagged, risk, created, updated in rows:
        r = dict.fromkeys(names)
        r.update(transaction_id=tid, transaction_hash=f"h{tid}", user_id=1, amount=Decimal("1"),
                 currency="BTC", usd_amount=Decimal(100 * tid), transaction_type="trade",
                 risk_score=Decimal(risk), is_flagged=flagged, flag_reason=reason,
                 created_at=created, updated_at=updated)
        full.append(tuple(r[n] for n in names))
    tx = versions.current_transactions(spark.createDataFrame(full, SPECS["transactions"].schema))
    got = sorted(tuple(r) for r in reports.flag_reason_trend(tx).collect())
    assert got == [(dt.date(2026, 3, 2), "Velocity limit", 2, Decimal("300.00"), 70.0),
                   (dt.date(2026, 3, 9), "", 1, Decimal("300.00"), 90.0)]


def test_groups_per_transaction_collapses_a_hot_transaction(spark):
    # Transaction 1 holds 3,000 of the 3,002 link rows, spread over eight partitions.
    rows = [(1, "high" if i % 3 else "low") for i in range(3000)] + [(2, "low"), (3, None)]
    pairs = spark.createDataFrame(rows, "transaction_id long, risk_level string").repartition(8)
    got = sorted(joins.groups_per_transaction(pairs, "risk_level").collect(),
                 key=lambda r: (r.transaction_id, r.risk_level or ""))
    assert [tuple(r) for r in got] == [(1, "high"), (1, "low"), (2, "low"), (3, None)]


def test_review_workload_reads_the_latest_version(spark):
    d = dt.datetime
    # (id, reviewer, flagged, created, reviewed, updated); made up for the test
    rows = [(1, 7, True, d(2026, 3, 1), d(2026, 3, 2), d(2026, 3, 2)),
            (2, 7, None, d(2026, 3, 2), d(2026, 3, 1, 12), d(2026, 3, 2)),   # reviewed before creation
            (3, 7, True, None, d(2026, 3, 2), d(2026, 3, 2)),
            (3, 8, False, None, d(2026, 3, 3), d(2026, 3, 3)),               # reviewer replaced
            (4, None, True, d(2026, 3, 1), None, d(2026, 3, 1))]
    df = spark.createDataFrame(rows, "transaction_id long, reviewed_by long, is_flagged boolean, "
                                     "created_at timestamp, reviewed_at timestamp, updated_at timestamp")
    got = reports.review_workload(versions.latest_version(df, "transaction_id", "updated_at")).collect()
    assert sorted(map(tuple, got)) == [(7, 2, 0.5, 6.0), (8, 1, 0.0, None)]


def test_kyc_at_transaction_takes_the_version_in_force(spark):
    change = dt.datetime(2026, 3, 1, 12, 0, 0, 500)
    names = SPECS["users"].columns
    history = []
    for level, since in (("basic", T0 - dt.timedelta(days=1)), ("advanced", change)):
        r = dict.fromkeys(names)
        r.update(user_id=1, username="u", email="e", kyc_level=level, is_verified=True, updated_at=since)
        history.append(tuple(r[n] for n in names))
    users = spark.createDataFrame(history, SPECS["users"].schema)
    rows = []
    for tid, uid, made in ((1, 1, change - dt.timedelta(microseconds=1)), (2, 1, change),
                           (3, 1, T0 - dt.timedelta(days=2)), (4, None, T0), (5, 1, None)):
        rows += _tx_rows([(tid, uid, "1", "1")], created_at=made)
    tx = spark.createDataFrame(rows, SPECS["transactions"].schema)
    got = {r.transaction_id: r.kyc_level for r in joins.kyc_at_transaction(tx, users).collect()}
    assert got == {1: "basic", 2: "advanced", 3: None, 4: None, 5: None}
