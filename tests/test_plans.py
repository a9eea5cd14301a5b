import pytest

from txlens.plans import analytics, reporting
from txlens.sources.extract import initial_load, next_cursor
from txlens.sources.tables import read_source, scan_table

JOBS = [reporting.overall_summary_report, reporting.user_stats_report,
        reporting.high_risk_transactions_report, reporting.country_stats_report,
        analytics.enrich_transactions_report, analytics.anomaly_report_job,
        analytics.time_since_last_report, analytics.wallet_connections_report,
        analytics.merchant_risk_trend_report, reporting.user_risk_drift_report,
        reporting.alert_resolution_report, reporting.wallet_holdings_report,
        reporting.flag_reason_trend_report]

GROUPED = [analytics.merchant_risk_trend_report, reporting.user_risk_drift_report,
           reporting.alert_resolution_report, reporting.wallet_holdings_report,
           reporting.flag_reason_trend_report]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_report_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reports_prune_columns(spark, sf001):
    df = reporting.overall_summary_report(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "user_agent" not in read and "flag_reason" not in read and "usd_amount" in read


def test_top_k_plans_as_take_ordered(spark, sf001):
    df = reporting.high_risk_transactions_report(spark, sf001)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_latest_version_limits_before_the_shuffle(spark, sf001):
    plan = reporting.overall_summary_report(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_table_registers_a_view(spark, sf001):
    df = scan_table(spark, sf001, "alerts")
    assert spark.sql("SELECT count(*) FROM alerts").first()[0] == df.count()


def test_initial_load_pages_continue_in_cursor_order(spark, sf001):
    tx = read_source(spark, sf001, "transactions")
    first = initial_load(tx, 500)
    assert first.count() == 500
    t, k = next_cursor(first)
    rest = tx.filter((tx.updated_at > t) | ((tx.updated_at == t) & (tx.transaction_id > k)))
    total = tx.select("transaction_id", "updated_at").distinct().count()
    assert rest.select("transaction_id", "updated_at").distinct().count() + 500 == total


@pytest.mark.parametrize("job", GROUPED, ids=[j.__name__ for j in GROUPED])
def test_grouped_reports_combine_before_the_shuffle(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_" in plan


@pytest.mark.parametrize("job", [analytics.merchant_exposure_report,
                                 analytics.merchant_risk_trend_report])
def test_merchant_links_are_deduplicated_before_their_shuffle(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_collect_set" in plan
