import pytest

from tests.compare import rows_of, same_rows
from tests.conftest import duck
from txlens.plans import reporting

CASES = [
    (reporting.high_risk_transactions_report, reporting.HIGH_RISK_TRANSACTIONS_SQL, True),
    (reporting.large_transactions_report, reporting.LARGE_TRANSACTIONS_SQL, True),
    (reporting.user_stats_report, reporting.USER_STATS_SQL, True),
    (reporting.country_stats_report, reporting.COUNTRY_STATS_SQL, True),
    (reporting.overall_summary_report, reporting.OVERALL_SUMMARY_SQL, True),
    (reporting.velocity_anomalies_report, reporting.VELOCITY_ANOMALIES_SQL, True),
    (reporting.user_baseline_report, reporting.USER_BASELINE_SQL, False),
    (reporting.current_table_counts, reporting.TABLE_COUNTS_SQL, True),
    (reporting.alert_backlog_report, reporting.ALERT_BACKLOG_SQL, False),
    (reporting.user_risk_drift_report, reporting.USER_RISK_DRIFT_SQL, False),
    (reporting.alert_resolution_report, reporting.ALERT_RESOLUTION_SQL, False),
    (reporting.wallet_holdings_report, reporting.WALLET_HOLDINGS_SQL, False),
    (reporting.flag_reason_trend_report, reporting.FLAG_REASON_TREND_SQL, False),
    (reporting.review_workload_report, reporting.REVIEW_WORKLOAD_SQL, False),
    (reporting.shared_devices_report, reporting.SHARED_DEVICES_SQL, False),
    (reporting.kyc_at_transaction_report, reporting.KYC_AT_TRANSACTION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    root = request.getfixturevalue(which)
    got = rows_of(job(spark, root))
    want = duck(root).execute(sql).fetchall()
    assert len(want) > 0
    same_rows(got, want, ordered=ordered)
