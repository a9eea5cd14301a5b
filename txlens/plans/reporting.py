"""Report jobs: read the source tables under ``root`` and return one report.

Each job takes ``(spark, root)``, reads the declared tables, applies the
current-version view and one report operator. Beside each job sits the same
report in DuckDB SQL over the raw tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import activity, joins, reports, versions
from txlens.plans.sql_views import CURRENT_TRANSACTIONS_SQL, CURRENT_WALLETS_SQL, half_up_mean_sql
from txlens.session import fresh_dir, use_utc
from txlens.sources.tables import read_source


def current_tx(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return versions.current_transactions(read_source(spark, root, "transactions"))


def high_risk_transactions_report(spark: SparkSession, root: str, threshold=70, limit=10) -> DataFrame:
    """The riskiest current transactions, top ``limit``."""
    return reports.high_risk_transactions(current_tx(spark, root), threshold, limit)


HIGH_RISK_TRANSACTIONS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id, user_id, currency, usd_amount, risk_score, flag_reason, created_at
FROM tx WHERE risk_score > 70
ORDER BY risk_score DESC, transaction_id LIMIT 10
"""


def large_transactions_report(spark: SparkSession, root: str, threshold=1_000_000, limit=10) -> DataFrame:
    """The largest current transactions above ``threshold``, top ``limit``."""
    return reports.large_transactions(current_tx(spark, root), threshold, limit)


LARGE_TRANSACTIONS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id, user_id, currency, usd_amount, transaction_type, created_at
FROM tx WHERE usd_amount > 1000000
ORDER BY usd_amount DESC, transaction_id LIMIT 10
"""


def user_stats_report(spark: SparkSession, root: str, limit=10) -> DataFrame:
    """Statistics of the most active users."""
    return reports.user_stats(current_tx(spark, root), limit)


USER_STATS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT user_id, count(*) AS total_tx,
       {half_up_mean_sql('usd_amount', 'DECIMAL(22,2)')} AS avg_amount,
       round(stddev_pop(usd_amount::DOUBLE), 2) AS std_amount,
       max(usd_amount) AS max_amount,
       sum(is_flagged)::BIGINT AS flagged_count,
       {half_up_mean_sql('risk_score', 'DECIMAL(10,2)')} AS avg_risk_score
FROM tx GROUP BY user_id
ORDER BY total_tx DESC, user_id LIMIT 10
"""


def country_stats_report(spark: SparkSession, root: str, limit=10) -> DataFrame:
    """Per-country statistics by volume, top ``limit``."""
    return reports.country_stats(current_tx(spark, root), limit)


COUNTRY_STATS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT country_code, count(*) AS tx_count,
       sum(usd_amount)::DECIMAL(28,2) AS total_volume,
       {half_up_mean_sql('risk_score', 'DECIMAL(10,2)')} AS avg_risk,
       sum(is_flagged)::BIGINT AS flagged_count
FROM tx GROUP BY country_code
ORDER BY total_volume DESC, country_code LIMIT 10
"""


def overall_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-row system summary."""
    return reports.overall_summary(current_tx(spark, root))


OVERALL_SUMMARY_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT count(*) AS total_tx, count(DISTINCT user_id) AS unique_users,
       coalesce(sum(usd_amount), 0)::DECIMAL(28,2) AS total_volume,
       {half_up_mean_sql('usd_amount', 'DECIMAL(22,2)')} AS avg_amount,
       coalesce(sum(is_flagged), 0)::BIGINT AS flagged_tx,
       {half_up_mean_sql('risk_score', 'DECIMAL(10,2)')} AS avg_risk
FROM tx
"""


def velocity_anomalies_report(spark: SparkSession, root: str,
                              as_of="2026-07-01 00:00:00", lookback="7 days",
                              min_count=5) -> DataFrame:
    """Users with many transactions in the trailing ``lookback`` before ``as_of``."""
    return reports.velocity_anomalies(current_tx(spark, root), as_of, lookback, min_count)


VELOCITY_ANOMALIES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT user_id, count(*) AS tx_count,
       (epoch(date_trunc('second', max(created_at))) - epoch(date_trunc('second', min(created_at))))::BIGINT AS time_span
FROM tx WHERE created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY user_id HAVING count(*) >= 5
ORDER BY tx_count DESC, user_id
"""


def user_baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-user baseline statistics for features."""
    return reports.user_baseline(current_tx(spark, root))


USER_BASELINE_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT user_id, count(*) AS transaction_count,
       avg(usd_amount::DOUBLE) AS avg_amount,
       stddev_pop(usd_amount::DOUBLE) AS std_amount,
       max(usd_amount) AS max_amount,
       avg(risk_score::DOUBLE) AS avg_risk
FROM tx GROUP BY user_id
"""


def alert_resolution_report(spark: SparkSession, root: str, sla_hours=24.0) -> DataFrame:
    """Closure counts and times of alerts per type and severity, against an SLA."""
    from txlens.operators import normalize
    use_utc(spark)
    alerts = normalize.normalize_alerts(read_source(spark, root, "alerts"))
    return reports.alert_resolution(alerts, sla_hours)


ALERT_RESOLUTION_SQL = """
WITH a AS (
  SELECT coalesce(nullif(alert_type, ''), 'unknown') AS alert_type,
         lower(trim(coalesce(nullif(severity, ''), 'low'))) AS severity,
         lower(trim(coalesce(nullif(status, ''), 'open'))) AS status,
         CASE WHEN date_trunc('millisecond', resolved_at) >= date_trunc('millisecond', created_at)
              THEN (epoch_us(date_trunc('millisecond', resolved_at))
                    - epoch_us(date_trunc('millisecond', created_at))) / 3600000000.0
         END AS hours
  FROM alerts)
SELECT alert_type, severity, count(*) AS alert_count, count(hours) AS closed_count,
       count(*) FILTER (WHERE status = 'false_positive') AS false_positive_count,
       avg(hours) AS avg_hours_to_close, max(hours) AS max_hours_to_close,
       count(*) FILTER (WHERE hours <= 24) AS closed_within_sla
FROM a GROUP BY 1, 2
"""


def wallet_holdings_report(spark: SparkSession, root: str) -> DataFrame:
    """Balances held per wallet type and currency, for custody exposure."""
    use_utc(spark)
    return reports.wallet_holdings(versions.current_wallets(read_source(spark, root, "wallets")))


WALLET_HOLDINGS_SQL = f"""
WITH {CURRENT_WALLETS_SQL}
SELECT wallet_type, currency, count(*) AS wallet_count,
       count(*) FILTER (WHERE is_active = 1) AS active_wallets,
       coalesce(sum(balance) FILTER (WHERE is_active = 1), 0)::DECIMAL(38,8) AS active_balance,
       sum(balance)::DECIMAL(38,8) AS total_balance, max(balance) AS max_balance
FROM cw GROUP BY 1, 2
"""


def flag_reason_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly flagged transactions per flag reason."""
    return reports.flag_reason_trend(current_tx(spark, root))


FLAG_REASON_TREND_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start, flag_reason,
       count(*) AS flagged_count, sum(usd_amount)::DECIMAL(28,2) AS flagged_volume,
       avg(risk_score::DOUBLE) AS avg_risk
FROM tx WHERE is_flagged = 1 GROUP BY 1, 2
"""


def user_risk_drift_report(spark: SparkSession, root: str, start="2026-01-01 00:00:00",
                           split="2026-04-01 00:00:00", end="2026-07-01 00:00:00") -> DataFrame:
    """Each user's risk baseline in one period against the next, for re-review queues."""
    return reports.user_risk_drift(current_tx(spark, root), start, split, end)


USER_RISK_DRIFT_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
p AS (SELECT user_id, risk_score::DOUBLE AS risk,
             created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS before
      FROM tx WHERE created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
                AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
g AS (SELECT user_id, count(*) FILTER (WHERE before) AS before_count,
             avg(risk) FILTER (WHERE before) AS before_avg_risk,
             count(*) FILTER (WHERE NOT before) AS after_count,
             avg(risk) FILTER (WHERE NOT before) AS after_avg_risk
      FROM p GROUP BY user_id)
SELECT *, after_avg_risk - before_avg_risk AS risk_change FROM g
"""


def current_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current rows per analytics table: distinct keys of the versioned tables,
    all rows of the snapshot tables."""
    use_utc(spark)

    def keys(table, key):
        return read_source(spark, root, table).select(key).distinct()

    return reports.table_counts({
        "alerts": read_source(spark, root, "alerts").select("alert_id"),
        "merchants": read_source(spark, root, "merchants").select("merchant_id"),
        "transactions": keys("transactions", "transaction_id"),
        "users": keys("users", "user_id"),
        "wallets": keys("wallets", "wallet_id"),
    })


TABLE_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'alerts' AS table_name, count(*)::BIGINT AS row_count FROM alerts
  UNION ALL SELECT 'merchants', count(*)::BIGINT FROM merchants
  UNION ALL SELECT 'transactions', count(DISTINCT transaction_id)::BIGINT FROM transactions
  UNION ALL SELECT 'users', count(DISTINCT user_id)::BIGINT FROM users
  UNION ALL SELECT 'wallets', count(DISTINCT wallet_id)::BIGINT FROM wallets
) ORDER BY table_name
"""


def hourly_report_job(spark: SparkSession, root: str, day="2026-03-15") -> DataFrame:
    """One day of the hourly rollup, written by the rollup job and read back."""
    from txlens.plans.analytics import hourly_metrics_table
    return reports.hourly_report(hourly_metrics_table(spark, root), day)


def alert_backlog_report(spark: SparkSession, root: str, as_of="2026-07-01 00:00:00") -> DataFrame:
    """Pending alerts by severity and age at ``as_of``, for analyst staffing."""
    from txlens.operators import normalize
    use_utc(spark)
    alerts = normalize.normalize_alerts(read_source(spark, root, "alerts"))
    return reports.alert_backlog(alerts, as_of)


ALERT_BACKLOG_SQL = """
WITH a AS (
  SELECT lower(trim(coalesce(nullif(severity, ''), 'low'))) AS severity,
         date_trunc('millisecond', created_at) AS created_at,
         (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(date_trunc('millisecond', created_at)))
           / 86400000000.0 AS age
  FROM alerts
  WHERE (lower(trim(coalesce(nullif(status, ''), 'open'))) IN ('open', 'investigating')
         OR date_trunc('millisecond', resolved_at) > TIMESTAMPTZ '2026-07-01 00:00:00+00')
    AND created_at IS NOT NULL
    AND date_trunc('millisecond', created_at) <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT severity,
       CASE WHEN age < 1 THEN 'under_1d' WHEN age < 7 THEN '1d_to_7d'
            WHEN age < 30 THEN '7d_to_30d' ELSE 'over_30d' END AS age_bucket,
       count(*) AS alert_count, min(created_at) AS oldest_created_at
FROM a GROUP BY 1, 2
"""


def review_workload_report(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed transactions, flagged share and hours to review per reviewer."""
    use_utc(spark)
    return reports.review_workload(versions.latest_version(
        read_source(spark, root, "transactions"), "transaction_id", "updated_at"))


REVIEW_WORKLOAD_SQL = """
WITH latest AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1)
SELECT reviewed_by, count(*) AS reviewed_count,
       avg(CASE WHEN is_flagged THEN 1.0::DOUBLE ELSE 0 END) AS flagged_share,
       avg((epoch_us(reviewed_at) - epoch_us(created_at)) / 3600000000.0::DOUBLE) AS avg_hours_to_review
FROM latest WHERE reviewed_by IS NOT NULL GROUP BY 1
"""


def shared_devices_report(spark: SparkSession, root: str) -> DataFrame:
    """Devices used by several users, with their transactions and flags."""
    return joins.shared_devices(current_tx(spark, root), read_source(spark, root, "transaction_devices"))


SHARED_DEVICES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
links AS (SELECT DISTINCT device_key, transaction_id FROM transaction_devices WHERE device_key IS NOT NULL)
SELECT device_key, count(DISTINCT nullif(user_id, 0)) AS user_count, count(*) AS tx_count,
       sum(is_flagged)::BIGINT AS flagged_count
FROM links JOIN tx USING (transaction_id) GROUP BY 1 HAVING user_count >= 2
"""


def active_users_by_period_report(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each day's users, and estimate weekly and monthly active users from these."""
    path = fresh_dir(spark, "active-users")
    activity.store_summaries(activity.daily_summaries(current_tx(spark, root)), path)
    return activity.trailing_users(spark.read.schema("users binary, day date").parquet(path))


def kyc_at_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Each current transaction with its user's KYC standing at the time."""
    use_utc(spark)
    return joins.kyc_at_transaction(read_source(spark, root, "transactions"), read_source(spark, root, "users"))


KYC_AT_TRANSACTION_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
made AS (
  SELECT transaction_id, created_at AS made FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1),
t AS (SELECT tx.transaction_id, user_id, usd_amount, made FROM tx JOIN made USING (transaction_id)),
v AS (SELECT DISTINCT user_id, updated_at, coalesce(nullif(kyc_level, ''), 'basic') AS kyc_level,
             CASE WHEN is_verified THEN 1 ELSE 0 END AS is_verified FROM users)
SELECT transaction_id, t.user_id, usd_amount, v.kyc_level, v.is_verified,
       date_trunc('millisecond', v.updated_at) AS kyc_since
FROM t ASOF LEFT JOIN v ON t.user_id = v.user_id AND t.made >= v.updated_at
"""
