import math

import pytest

from tests.compare import rows_of, same_rows
from tests.conftest import duck
from txlens.plans import analytics as A
from txlens.plans import reporting as R

CASES = [
    (A.normalized_users, A.NORMALIZED_USERS_SQL),
    (A.normalized_wallets, A.NORMALIZED_WALLETS_SQL),
    (A.normalized_merchants, A.NORMALIZED_MERCHANTS_SQL),
    (A.normalized_transactions, A.NORMALIZED_TRANSACTIONS_SQL),
    (A.normalized_alerts, A.NORMALIZED_ALERTS_SQL),
    (A.current_users_view, A.CURRENT_USERS_VIEW_SQL),
    (A.current_wallets_view, A.CURRENT_WALLETS_VIEW_SQL),
    (A.current_transactions_view, A.CURRENT_TRANSACTIONS_VIEW_SQL),
    (A.hourly_metrics_table, A.HOURLY_METRICS_SQL),
    (A.user_daily_stats_table, A.USER_DAILY_STATS_SQL),
    (A.risk_bands_report, A.RISK_BANDS_SQL),
    (A.large_amount_hits, A.LARGE_AMOUNT_HITS_SQL),
    (A.geographic_hits, A.GEOGRAPHIC_HITS_SQL),
    (A.round_amount_hits, A.ROUND_AMOUNT_HITS_SQL),
    (A.rapid_succession_hits, A.RAPID_SUCCESSION_HITS_SQL),
    (A.anomaly_report_job, A.ANOMALY_REPORT_SQL),
    (A.export_features_table, A.EXPORT_FEATURES_SQL),
    (A.train_test_split_table, A.TRAIN_TEST_SPLIT_SQL),
    (A.amount_vs_baseline_report, A.AMOUNT_VS_BASELINE_SQL),
    (A.daily_frequency_report, A.DAILY_FREQUENCY_SQL),
    (A.time_since_last_report, A.TIME_SINCE_LAST_SQL),
    (A.country_risk_report, A.COUNTRY_RISK_SQL),
    (A.wallet_connections_report, A.WALLET_CONNECTIONS_SQL),
    (A.enrich_transactions_report, A.ENRICH_TRANSACTIONS_SQL),
    (A.kyc_exposure_report, A.KYC_EXPOSURE_SQL),
    (A.merchant_exposure_report, A.MERCHANT_EXPOSURE_SQL),
    (A.merchant_risk_trend_report, A.MERCHANT_RISK_TREND_SQL),
    (A.alert_details_report, A.ALERT_DETAILS_SQL),
    (A.transaction_violations_table, A.TRANSACTION_VIOLATIONS_SQL),
    (A.account_violations_table, A.ACCOUNT_VIOLATIONS_SQL),
    (A.orphan_references_report, A.ORPHAN_REFERENCES_SQL),
    (R.hourly_report_job, A.HOURLY_REPORT_SQL),
    (A.transaction_features_table, A.TRANSACTION_FEATURES_SQL),
    (A.raise_alerts_job, A.RAISE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    got = rows_of(job(spark, root))
    want = duck(root).execute(sql).fetchall()
    assert len(want) > 0
    same_rows(got, want)


def test_approx_daily_users_within_error(spark, sf001):
    got = {r.day: r for r in A.approx_daily_users_report(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "WITH " + A.CURRENT_TRANSACTIONS_SQL +
        " SELECT CAST(created_at AS DATE), count(DISTINCT user_id) FROM tx"
        " WHERE created_at IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day].approx_users - n) <= max(0.05 * n, 2)


def test_amount_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    got = A.amount_quantiles_report(spark, sf001).collect()
    assert got
    for r in got:
        values = sorted(v for (v,) in con.execute(
            "WITH " + A.CURRENT_TRANSACTIONS_SQL +
            " SELECT usd_amount FROM tx WHERE currency = ?", [r.currency]).fetchall())
        n = len(values)
        assert r.tx_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("table", ["users", "wallets", "merchants", "transactions", "alerts"])
def test_normalizing_twice_changes_nothing(spark, odd, table):
    from txlens.operators import normalize
    from txlens.sources.tables import read_source
    once = {"users": normalize.normalize_users, "wallets": normalize.normalize_wallets,
            "merchants": normalize.normalize_merchants,
            "transactions": normalize.normalize_transactions,
            "alerts": normalize.normalize_alerts}[table](read_source(spark, odd, table))
    twice = normalize.normalize_rows(once, table)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
