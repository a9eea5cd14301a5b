"""Analytics jobs over the source tables under ``root``.

Each job takes ``(spark, root)``, reads the tables it needs with their
declared schemas, and returns a lazy DataFrame. Jobs whose output is a table
in its own right (rollups, features, violation reports) write it under a new
folder in the session's shared folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import (detect, features, joins, normalize, quality, rollups,
                              versions)
from txlens.plans.sql_views import (CURRENT_TRANSACTIONS_SQL, CURRENT_USERS_SQL,
                                    CURRENT_WALLETS_SQL, NORMALIZED_USER_COLUMNS_SQL,
                                    NORMALIZED_WALLET_COLUMNS_SQL, TRANSACTION_HISTORY_SQL,
                                    half_up_mean_sql)
from txlens.schemas import SPECS
from txlens.session import fresh_dir, shared_dir, use_utc
from txlens.sources.sinks import read_table, write_table
from txlens.sources.tables import read_source


def _src(spark, root, table):
    use_utc(spark)
    return read_source(spark, root, table)


def _tx(spark, root):
    return versions.current_transactions(_src(spark, root, "transactions"))


# Columns of the current view that the multi-branch jobs below read.
DETECTOR_COLUMNS = ("transaction_id", "user_id", "created_at", "usd_amount", "country_code")
FEATURE_COLUMNS = DETECTOR_COLUMNS + ("risk_score", "is_flagged")


def _tx_once(spark, root, columns):
    """The current view's ``columns``, computed once and checkpointed.

    Jobs that read the current view along several branches (per-user
    statistics, trailing windows, country aggregates) would otherwise scan
    and shuffle the whole feed once per branch; the checkpoint in the shared
    folder costs one narrow write and also cuts the lineage.
    """
    shared_dir(spark)
    return _tx(spark, root).select(*columns).checkpoint(eager=True)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = write_table(df, fresh_dir(spark, name))
    return read_table(spark, path)


# --- normalization and current views -------------------------------------------------

def normalized_users(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct users version, cleaned as the analytics table stores it."""
    return normalize.normalize_users(_src(spark, root, "users"))


def normalized_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct wallets version, cleaned."""
    return normalize.normalize_wallets(_src(spark, root, "wallets"))


def normalized_merchants(spark: SparkSession, root: str) -> DataFrame:
    """The merchants snapshot, cleaned."""
    return normalize.normalize_merchants(_src(spark, root, "merchants"))


def normalized_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The analytics transaction history: every distinct version, cleaned."""
    return normalize.normalize_transactions(_src(spark, root, "transactions"))


def normalized_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts snapshot, cleaned."""
    return normalize.normalize_alerts(_src(spark, root, "alerts"))


def current_users_view(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each user, cleaned."""
    return versions.current_users(_src(spark, root, "users"))


def current_wallets_view(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each wallet, keyed on wallet_id alone."""
    return versions.current_wallets(_src(spark, root, "wallets"))


def current_transactions_view(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each transaction, cleaned: what every report reads."""
    return _tx(spark, root)


# --- rollups ---------------------------------------------------------------------------

def hourly_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly rollup, written as a table and read back."""
    return _written(spark, rollups.hourly_metrics(_tx(spark, root)), "hourly-metrics")


def user_daily_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-user daily rollup, written as a table and read back."""
    return _written(spark, rollups.user_daily_stats(_tx(spark, root)), "user-daily-stats")


def risk_bands_report(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of current transactions per risk band."""
    return rollups.risk_bands(_tx(spark, root))


def approx_daily_users_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per day."""
    return rollups.approx_daily_users(_tx(spark, root))


def amount_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate USD amount quantiles per currency."""
    return rollups.amount_quantiles(_tx(spark, root))


# --- detectors -------------------------------------------------------------------------

def large_amount_hits(spark: SparkSession, root: str, threshold=10_000_000, z=3) -> DataFrame:
    """Large amounts: above the threshold, or ``z`` deviations above the user's mean."""
    return detect.large_amount_anomalies(_tx(spark, root), threshold, z)


def geographic_hits(spark: SparkSession, root: str) -> DataFrame:
    """Transactions from a high-risk country."""
    return detect.geographic_anomalies(_tx(spark, root))


def round_amount_hits(spark: SparkSession, root: str, unit=10_000) -> DataFrame:
    """Positive exact multiples of a round unit."""
    return detect.round_amount_anomalies(_tx(spark, root), unit)


def rapid_succession_hits(spark: SparkSession, root: str, within="1 hour",
                          min_count=5) -> DataFrame:
    """Transactions preceded by many of the user's own within a short window."""
    return detect.rapid_succession(_tx(spark, root), within, min_count)


def anomaly_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction hit by any rule, with reasons, combined type and severity."""
    return detect.anomaly_report(_tx_once(spark, root, DETECTOR_COLUMNS))


def raise_alerts_job(spark: SparkSession, root: str, as_of="2026-07-01 00:00:00") -> DataFrame:
    """New open alerts for report hits, appended to a copy of the alerts table.

    The alerts table is copied to a new folder, the new alerts are appended
    to it as their own batch, and the new alerts are returned read back.
    """
    alerts = normalize.normalize_alerts(_src(spark, root, "alerts"))
    table = fresh_dir(spark, "alerts")
    write_table(alerts, f"{table}/batch=base")
    current = read_table(spark, table, SPECS["alerts"].schema)
    report = detect.anomaly_report(_tx_once(spark, root, DETECTOR_COLUMNS))
    new = detect.raise_alerts(report, current, as_of)
    write_table(new, f"{table}/batch=raised", mode="overwrite")
    return read_table(spark, f"{table}/batch=raised", SPECS["alerts"].schema)


# --- features --------------------------------------------------------------------------

def export_features_table(spark: SparkSession, root: str) -> DataFrame:
    """The model's input table, written to a folder and read back."""
    return _written(spark, features.export_features(_tx(spark, root)), "features")


def train_test_split_table(spark: SparkSession, root: str, test_size=0.3, seed=0) -> DataFrame:
    """The exported features split 70/30 repeatably; both sides written by split."""
    split = features.train_test_split(features.export_features(_tx(spark, root)),
                                      "transaction_id", test_size, seed)
    path = fresh_dir(spark, "split")
    write_table(split, path, partition_by=["split"])
    return read_table(spark, path).select("transaction_id", "split", "label")


def amount_vs_baseline_report(spark: SparkSession, root: str) -> DataFrame:
    return features.amount_vs_baseline(_tx(spark, root))


def daily_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    return features.daily_frequency(_tx(spark, root))


def time_since_last_report(spark: SparkSession, root: str) -> DataFrame:
    return features.time_since_last(_tx(spark, root))


def country_risk_report(spark: SparkSession, root: str) -> DataFrame:
    return features.country_risk(_tx(spark, root))


def wallet_connections_report(spark: SparkSession, root: str) -> DataFrame:
    return features.wallet_connections(_tx(spark, root))


def transaction_features_table(spark: SparkSession, root: str) -> DataFrame:
    """All per-transaction features with the label, written and read back."""
    return _written(spark, features.transaction_features(_tx_once(spark, root, FEATURE_COLUMNS)),
                    "transaction-features")


# --- joins -----------------------------------------------------------------------------

def enrich_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    return joins.enrich_transactions(_tx(spark, root), current_users_view(spark, root),
                                     current_wallets_view(spark, root))


def kyc_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    return joins.kyc_exposure(_tx(spark, root), current_users_view(spark, root),
                              current_wallets_view(spark, root))


def merchant_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    return joins.merchant_exposure(_tx(spark, root), _src(spark, root, "merchant_transactions"),
                                   normalized_merchants(spark, root))


def merchant_risk_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly merchant payments per risk level, to watch merchant drift."""
    return joins.merchant_risk_trend(_tx(spark, root), _src(spark, root, "merchant_transactions"),
                                     normalized_merchants(spark, root))


def alert_details_report(spark: SparkSession, root: str) -> DataFrame:
    return joins.alert_details(normalized_alerts(spark, root), _tx(spark, root),
                               current_users_view(spark, root))


# --- quality ---------------------------------------------------------------------------

def transaction_violations_table(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of transactions, written as their own table."""
    return _written(spark, quality.transaction_violations(_src(spark, root, "transactions")),
                    "transaction-violations")


def account_violations_table(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of users and wallets, written as their own table."""
    return _written(spark, quality.account_violations(_src(spark, root, "users"),
                                                      _src(spark, root, "wallets")),
                    "account-violations")


def data_quality_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily figures of checked and failing rows of users, wallets and transactions, as a table."""
    return _written(spark, quality.daily_quality({t: _src(spark, root, t) for t in quality.UNIQUE}), "daily-quality")


def orphan_references_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key points at no parent."""
    tables = {t: _src(spark, root, t) for t in
              ("users", "wallets", "transactions", "merchants", "merchant_transactions", "alerts")}
    return quality.orphan_references(tables)


# --- the same jobs in DuckDB SQL over the raw tables, for tests -------------------------

NORMALIZED_USERS_SQL = f"""
SELECT {NORMALIZED_USER_COLUMNS_SQL} FROM users
QUALIFY row_number() OVER (PARTITION BY user_id, updated_at) = 1
"""

NORMALIZED_WALLETS_SQL = f"""
SELECT {NORMALIZED_WALLET_COLUMNS_SQL} FROM wallets
QUALIFY row_number() OVER (PARTITION BY wallet_id, updated_at) = 1
"""

NORMALIZED_MERCHANTS_SQL = """
SELECT merchant_id, merchant_name,
       coalesce(nullif(merchant_category, ''), 'general') AS merchant_category,
       coalesce(nullif(country_code, ''), 'XX') AS country_code,
       coalesce(nullif(risk_level, ''), 'low') AS risk_level,
       CASE WHEN is_active THEN 1 ELSE 0 END::INTEGER AS is_active,
       date_trunc('millisecond', created_at) AS created_at
FROM merchants
"""

NORMALIZED_TRANSACTIONS_SQL = f"""
WITH {TRANSACTION_HISTORY_SQL}
SELECT * FROM history
"""

NORMALIZED_ALERTS_SQL = """
SELECT alert_id, transaction_id, user_id,
       coalesce(nullif(alert_type, ''), 'unknown') AS alert_type,
       coalesce(nullif(severity, ''), 'low') AS severity,
       coalesce(nullif(description, ''), '') AS description,
       coalesce(nullif(status, ''), 'open') AS status,
       assigned_to,
       date_trunc('millisecond', created_at) AS created_at,
       date_trunc('millisecond', resolved_at) AS resolved_at
FROM alerts
"""

CURRENT_USERS_VIEW_SQL = f"WITH {CURRENT_USERS_SQL} SELECT * FROM cu"
CURRENT_WALLETS_VIEW_SQL = f"WITH {CURRENT_WALLETS_SQL} SELECT * FROM cw"
CURRENT_TRANSACTIONS_VIEW_SQL = f"WITH {CURRENT_TRANSACTIONS_SQL} SELECT * FROM tx"

HOURLY_METRICS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT date_trunc('hour', created_at) AS hour, count(*) AS total_transactions,
       sum(usd_amount)::DECIMAL(28,2) AS total_volume_usd,
       sum(is_flagged)::BIGINT AS flagged_transactions,
       {half_up_mean_sql('risk_score', 'DECIMAL(10,2)')} AS avg_risk_score
FROM tx WHERE created_at IS NOT NULL GROUP BY 1
"""

HOURLY_REPORT_SQL = f"""
SELECT * FROM ({HOURLY_METRICS_SQL}) m
WHERE hour >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND hour < TIMESTAMPTZ '2026-03-16 00:00:00+00'
ORDER BY hour DESC
"""

USER_DAILY_STATS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT user_id, CAST(created_at AS DATE) AS day, count(*) AS tx_count,
       sum(usd_amount)::DECIMAL(28,2) AS total_usd, avg(usd_amount::DOUBLE) AS avg_usd,
       max(usd_amount) AS max_usd, sum(is_flagged)::BIGINT AS flagged_count,
       avg(risk_score::DOUBLE) AS avg_risk
FROM tx WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

RISK_BANDS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
bands AS (SELECT * FROM (VALUES ('normal', 1), ('medium', 2), ('high', 3)) b(band, o)),
c AS (SELECT CASE WHEN risk_score <= 30 THEN 'normal' WHEN risk_score <= 70 THEN 'medium'
                  ELSE 'high' END AS band, count(*) AS n FROM tx GROUP BY 1),
t AS (SELECT count(*) AS total FROM tx)
SELECT bands.band, coalesce(c.n, 0)::BIGINT AS tx_count,
       CASE WHEN t.total > 0 THEN coalesce(c.n, 0)::DOUBLE / t.total END AS share
FROM bands LEFT JOIN c USING (band), t ORDER BY bands.o
"""

LARGE_AMOUNT_HITS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
s AS (SELECT user_id, avg(usd_amount::DOUBLE) AS m, stddev_pop(usd_amount::DOUBLE) AS sd
      FROM tx GROUP BY user_id)
SELECT transaction_id, tx.user_id, created_at, usd_amount, 'large_transaction' AS alert_type
FROM tx JOIN s USING (user_id)
WHERE usd_amount > 10000000 OR (sd > 0 AND (usd_amount::DOUBLE - m) / sd > 3)
"""

GEOGRAPHIC_HITS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id, user_id, created_at, usd_amount, 'high_risk_country' AS alert_type
FROM tx WHERE upper(trim(country_code)) IN ('RU', 'CN', 'KP')
"""

ROUND_AMOUNT_HITS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id, user_id, created_at, usd_amount, 'round_amount' AS alert_type
FROM tx WHERE usd_amount > 0 AND usd_amount % 10000 = 0
"""

RAPID_SUCCESSION_HITS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
c AS (SELECT a.transaction_id, count(*) AS n FROM tx a JOIN tx b
        ON a.user_id = b.user_id AND b.created_at BETWEEN a.created_at - INTERVAL 1 HOUR AND a.created_at
      GROUP BY a.transaction_id)
SELECT transaction_id, user_id, created_at, usd_amount, 'rapid_succession' AS alert_type
FROM tx JOIN c USING (transaction_id) WHERE n >= 5
"""

ANOMALY_REPORT_SQL = f"""
WITH hits AS (
  SELECT * FROM ({LARGE_AMOUNT_HITS_SQL})
  UNION ALL SELECT * FROM ({GEOGRAPHIC_HITS_SQL})
  UNION ALL SELECT * FROM ({ROUND_AMOUNT_HITS_SQL})
  UNION ALL SELECT * FROM ({RAPID_SUCCESSION_HITS_SQL})
), r AS (
  SELECT transaction_id, any_value(user_id) AS user_id, any_value(created_at) AS created_at,
         any_value(usd_amount) AS usd_amount, list_sort(list(DISTINCT alert_type)) AS reasons
  FROM hits GROUP BY transaction_id
)
SELECT transaction_id, user_id, created_at, usd_amount,
       CASE WHEN len(reasons) = 1 THEN reasons[1] ELSE 'multiple_flags' END AS alert_type,
       reasons,
       CASE len(reasons) WHEN 1 THEN 'medium' WHEN 2 THEN 'high' ELSE 'critical' END AS severity
FROM r
"""

EXPORT_FEATURES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id, user_id, usd_amount, risk_score, is_flagged AS label, country_code,
       transaction_type FROM tx
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id,
       CASE WHEN ('0x' || substr(md5('0:' || transaction_id::VARCHAR), 1, 8))::BIGINT
                 / 4294967296.0 < 0.3 THEN 'test' ELSE 'train' END AS split,
       is_flagged AS label
FROM tx
"""

AMOUNT_VS_BASELINE_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
s AS (SELECT user_id, avg(usd_amount::DOUBLE) AS avg_amount,
             stddev_pop(usd_amount::DOUBLE) AS std_amount FROM tx GROUP BY user_id)
SELECT transaction_id, user_id, usd_amount, avg_amount, std_amount,
       CASE WHEN avg_amount <> 0 THEN usd_amount::DOUBLE / avg_amount END AS amount_ratio,
       CASE WHEN std_amount <> 0 THEN (usd_amount::DOUBLE - avg_amount) / std_amount END AS amount_zscore
FROM tx JOIN s USING (user_id)
"""

DAILY_FREQUENCY_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT user_id, count(*) AS tx_count, count(DISTINCT CAST(created_at AS DATE)) AS active_days,
       count(*)::DOUBLE / count(DISTINCT CAST(created_at AS DATE)) AS tx_per_active_day
FROM tx WHERE created_at IS NOT NULL GROUP BY user_id
"""

TIME_SINCE_LAST_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id, user_id, created_at,
       (epoch_ms(created_at) - epoch_ms(lag(created_at) OVER (
            PARTITION BY user_id ORDER BY created_at, transaction_id))) / 1000.0 AS seconds_since_prev
FROM tx WHERE created_at IS NOT NULL
"""

COUNTRY_RISK_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
c AS (SELECT transaction_id, coalesce(nullif(upper(trim(country_code)), ''), 'XX') AS country,
             risk_score, is_flagged FROM tx)
SELECT transaction_id, country,
       avg(risk_score::DOUBLE) OVER (PARTITION BY country) AS country_avg_risk,
       avg(is_flagged::DOUBLE) OVER (PARTITION BY country) AS country_flag_rate
FROM c
"""

WALLET_CONNECTIONS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
e AS (SELECT from_wallet_id AS w,
             CASE WHEN to_wallet_id <> 0 THEN 'w:' || to_wallet_id::VARCHAR
                  WHEN to_address <> '' THEN 'a:' || to_address END AS cp,
             to_wallet_id, usd_amount FROM tx WHERE from_wallet_id <> 0),
o AS (SELECT w AS wallet_id, count(DISTINCT cp) AS oc, sum(usd_amount) AS ov
      FROM e WHERE cp IS NOT NULL GROUP BY w),
i AS (SELECT to_wallet_id AS wallet_id, count(DISTINCT w) AS ic, sum(usd_amount) AS iv
      FROM e WHERE to_wallet_id <> 0 GROUP BY to_wallet_id)
SELECT wallet_id, coalesce(oc, 0)::BIGINT AS out_counterparties,
       coalesce(ov, 0)::DECIMAL(28,2) AS out_volume,
       coalesce(ic, 0)::BIGINT AS in_counterparties,
       coalesce(iv, 0)::DECIMAL(28,2) AS in_volume
FROM o FULL OUTER JOIN i USING (wallet_id)
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}, {CURRENT_USERS_SQL}, {CURRENT_WALLETS_SQL}
SELECT tx.transaction_id, tx.user_id, tx.from_wallet_id, tx.usd_amount,
       cu.country_code AS user_country_code, cu.kyc_level, cw.wallet_type
FROM tx LEFT JOIN cu ON cu.user_id = tx.user_id
        LEFT JOIN cw ON cw.wallet_id = tx.from_wallet_id
"""

KYC_EXPOSURE_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}, {CURRENT_USERS_SQL}, {CURRENT_WALLETS_SQL},
e AS (SELECT cu.kyc_level, cw.wallet_type, tx.usd_amount, tx.is_flagged, tx.risk_score
      FROM tx LEFT JOIN cu ON cu.user_id = tx.user_id
              LEFT JOIN cw ON cw.wallet_id = tx.from_wallet_id)
SELECT kyc_level, wallet_type, count(*) AS tx_count, sum(usd_amount)::DECIMAL(28,2) AS total_volume,
       sum(is_flagged)::BIGINT AS flagged_count,
       {half_up_mean_sql('risk_score', 'DECIMAL(10,2)')} AS avg_risk
FROM e GROUP BY ALL
"""

MERCHANT_EXPOSURE_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
m AS ({NORMALIZED_MERCHANTS_SQL}),
p AS (SELECT DISTINCT l.transaction_id, m.merchant_category, m.risk_level
      FROM merchant_transactions l JOIN m ON m.merchant_id = l.merchant_id)
SELECT merchant_category, risk_level, count(*) AS tx_count,
       sum(usd_amount)::DECIMAL(28,2) AS total_volume, sum(is_flagged)::BIGINT AS flagged_count
FROM p JOIN tx USING (transaction_id) GROUP BY ALL
"""

MERCHANT_RISK_TREND_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
m AS ({NORMALIZED_MERCHANTS_SQL}),
p AS (SELECT DISTINCT l.transaction_id, m.risk_level
      FROM merchant_transactions l JOIN m ON m.merchant_id = l.merchant_id)
SELECT date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week_start, risk_level,
       count(*) AS tx_count,
       sum(usd_amount)::DECIMAL(28,2) AS total_volume, sum(is_flagged)::BIGINT AS flagged_count,
       sum(is_flagged)::DOUBLE / count(*) AS flagged_share
FROM p JOIN tx USING (transaction_id) GROUP BY ALL
"""

ALERT_DETAILS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}, {CURRENT_USERS_SQL},
a AS ({NORMALIZED_ALERTS_SQL})
SELECT a.alert_id, a.alert_type, a.severity, a.status, a.transaction_id,
       tx.usd_amount, tx.risk_score, cu.kyc_level
FROM a LEFT JOIN tx ON tx.transaction_id = a.transaction_id
       LEFT JOIN cu ON cu.user_id = a.user_id
"""

TRANSACTION_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM transactions),
shared AS (SELECT transaction_hash FROM (SELECT DISTINCT transaction_hash, transaction_id FROM d
           WHERE transaction_hash IS NOT NULL) GROUP BY 1 HAVING count(*) > 1),
v AS (
  SELECT transaction_id, updated_at, 'transaction_hash' AS column_name, 'length' AS rule FROM d WHERE length(transaction_hash) > 100
  UNION ALL SELECT transaction_id, updated_at, 'to_address', 'length' FROM d WHERE length(to_address) > 100
  UNION ALL SELECT transaction_id, updated_at, 'currency', 'length' FROM d WHERE length(currency) > 10
  UNION ALL SELECT transaction_id, updated_at, 'transaction_type', 'length' FROM d WHERE length(transaction_type) > 20
  UNION ALL SELECT transaction_id, updated_at, 'status', 'length' FROM d WHERE length(status) > 20
  UNION ALL SELECT transaction_id, updated_at, 'network', 'length' FROM d WHERE length(network) > 20
  UNION ALL SELECT transaction_id, updated_at, 'device_id', 'length' FROM d WHERE length(device_id) > 100
  UNION ALL SELECT transaction_id, updated_at, 'country_code', 'length' FROM d WHERE length(country_code) > 2
  UNION ALL SELECT transaction_id, updated_at, 'confirmations', 'range' FROM d WHERE confirmations < 0 OR confirmations > 65535
  UNION ALL SELECT transaction_id, updated_at, 'ip_address', 'ipv4' FROM d WHERE ip_address IS NOT NULL
     AND NOT regexp_full_match(ip_address, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
  UNION ALL SELECT transaction_id, updated_at, 'transaction_hash', 'unique' FROM d JOIN shared USING (transaction_hash)
)
SELECT DISTINCT * FROM v
"""

ACCOUNT_VIOLATIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM users), w AS (SELECT DISTINCT * FROM wallets),
su AS (SELECT username FROM (SELECT DISTINCT username, user_id FROM u WHERE username IS NOT NULL) GROUP BY 1 HAVING count(*) > 1),
se AS (SELECT email FROM (SELECT DISTINCT email, user_id FROM u WHERE email IS NOT NULL) GROUP BY 1 HAVING count(*) > 1),
sw AS (SELECT wallet_address FROM (SELECT DISTINCT wallet_address, wallet_id FROM w WHERE wallet_address IS NOT NULL) GROUP BY 1 HAVING count(*) > 1),
v AS (
  SELECT 'users' AS table_name, user_id AS record_id, updated_at, 'username' AS column_name, 'length' AS rule FROM u WHERE length(username) > 50
  UNION ALL SELECT 'users', user_id, updated_at, 'email', 'length' FROM u WHERE length(email) > 100
  UNION ALL SELECT 'users', user_id, updated_at, 'full_name', 'length' FROM u WHERE length(full_name) > 100
  UNION ALL SELECT 'users', user_id, updated_at, 'country_code', 'length' FROM u WHERE length(country_code) > 2
  UNION ALL SELECT 'users', user_id, updated_at, 'kyc_level', 'length' FROM u WHERE length(kyc_level) > 20
  UNION ALL SELECT 'users', user_id, updated_at, 'username', 'unique' FROM u JOIN su USING (username)
  UNION ALL SELECT 'users', user_id, updated_at, 'email', 'unique' FROM u JOIN se USING (email)
  UNION ALL SELECT 'wallets', wallet_id, updated_at, 'wallet_address', 'length' FROM w WHERE length(wallet_address) > 100
  UNION ALL SELECT 'wallets', wallet_id, updated_at, 'wallet_type', 'length' FROM w WHERE length(wallet_type) > 20
  UNION ALL SELECT 'wallets', wallet_id, updated_at, 'currency', 'length' FROM w WHERE length(currency) > 10
  UNION ALL SELECT 'wallets', wallet_id, updated_at, 'wallet_address', 'unique' FROM w JOIN sw USING (wallet_address)
  UNION ALL SELECT 'wallets', wallet_id, updated_at, 'user_id', 'owner' FROM w WHERE user_id IS NULL
)
SELECT DISTINCT * FROM v
"""

ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'wallets' AS child_table, wallet_id AS child_key, 'user_id' AS column_name, user_id AS missing_id
    FROM wallets WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'transactions', transaction_id, 'user_id', user_id FROM transactions
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'transactions', transaction_id, 'from_wallet_id', from_wallet_id FROM transactions
    WHERE from_wallet_id IS NOT NULL AND from_wallet_id NOT IN (SELECT wallet_id FROM wallets WHERE wallet_id IS NOT NULL)
  UNION ALL SELECT 'merchant_transactions', id, 'transaction_id', transaction_id FROM merchant_transactions
    WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL)
  UNION ALL SELECT 'merchant_transactions', id, 'merchant_id', merchant_id FROM merchant_transactions
    WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
  UNION ALL SELECT 'alerts', alert_id, 'transaction_id', transaction_id FROM alerts
    WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM transactions WHERE transaction_id IS NOT NULL)
  UNION ALL SELECT 'alerts', alert_id, 'user_id', user_id FROM alerts
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
)
"""

TRANSACTION_FEATURES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
s AS (SELECT user_id, avg(usd_amount::DOUBLE) AS m, stddev_pop(usd_amount::DOUBLE) AS sd
      FROM tx GROUP BY user_id),
p AS (SELECT transaction_id,
             (epoch_ms(created_at) - epoch_ms(lag(created_at) OVER (
                 PARTITION BY user_id ORDER BY created_at, transaction_id))) / 1000.0 AS since
      FROM tx WHERE created_at IS NOT NULL),
f AS (SELECT user_id, count(*)::DOUBLE / count(DISTINCT CAST(created_at AS DATE)) AS freq
      FROM tx WHERE created_at IS NOT NULL GROUP BY user_id),
c AS (SELECT coalesce(nullif(upper(trim(country_code)), ''), 'XX') AS country,
             avg(risk_score::DOUBLE) AS car, avg(is_flagged::DOUBLE) AS cfr FROM tx GROUP BY 1)
SELECT tx.transaction_id, tx.user_id, tx.usd_amount,
       CASE WHEN s.m <> 0 THEN tx.usd_amount::DOUBLE / s.m END AS amount_ratio,
       CASE WHEN s.sd <> 0 THEN (tx.usd_amount::DOUBLE - s.m) / s.sd END AS amount_zscore,
       p.since AS seconds_since_prev, f.freq AS user_tx_per_active_day,
       c.car AS country_avg_risk, c.cfr AS country_flag_rate, tx.is_flagged AS label
FROM tx JOIN s USING (user_id)
LEFT JOIN p USING (transaction_id)
LEFT JOIN f ON f.user_id = tx.user_id
JOIN c ON c.country = coalesce(nullif(upper(trim(tx.country_code)), ''), 'XX')
"""

RAISE_ALERTS_SQL = f"""
WITH r AS ({ANOMALY_REPORT_SQL}),
a AS (SELECT transaction_id, lower(trim(alert_type)) AS alert_type FROM alerts
      WHERE transaction_id IS NOT NULL),
base AS (SELECT coalesce(max(alert_id), 0) AS b FROM alerts)
SELECT (base.b + r.transaction_id)::BIGINT AS alert_id, r.transaction_id, r.user_id, r.alert_type,
       r.severity, '' AS description, 'open' AS status, NULL::BIGINT AS assigned_to,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at, NULL::TIMESTAMPTZ AS resolved_at
FROM r, base
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.transaction_id = r.transaction_id
                                    AND a.alert_type = r.alert_type)
"""


def _quality_checks_sql(table: str) -> str:
    """One SELECT per column and rule over ``d_<table>``, the distinct rows of a table."""
    spec = SPECS[table]
    key = spec.key[0]
    checks = [(c, "missing", f"{c} IS NULL OR {c}::VARCHAR = ''") for c in spec.columns]
    checks += [(c, "length", f"length({c}) > {n}") for c, n in spec.lengths.items()]
    checks += [(c, "unique", f"{c} IN (SELECT {c} FROM {table} GROUP BY {c} HAVING count(DISTINCT {key}) > 1)")
               for c in {"users": ("username", "email"), "wallets": ("wallet_address",),
                         "transactions": ("transaction_hash",)}[table]]
    if table != "users":
        checks.append(("user_id", "orphan", "user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)"))
    if table == "transactions":
        checks += [("from_wallet_id", "orphan",
                    "from_wallet_id NOT IN (SELECT wallet_id FROM wallets WHERE wallet_id IS NOT NULL)"),
                   ("confirmations", "range", "confirmations NOT BETWEEN 0 AND 65535"),
                   ("ip_address", "ipv4", "NOT regexp_full_match(ip_address, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|"
                    "[1-9]?[0-9])[.]){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')")]
    return " UNION ALL ".join(
        f"SELECT updated_at::DATE AS day, '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"count(*) AS checked_rows, count(*) FILTER (WHERE {failed}) AS failed_rows FROM d_{table} GROUP BY 1"
        for column, rule, failed in checks)


DATA_QUALITY_MONITOR_SQL = """
WITH d_users AS (SELECT DISTINCT ON (user_id, updated_at) * FROM users),
d_wallets AS (SELECT DISTINCT ON (wallet_id, updated_at) * FROM wallets),
d_transactions AS (SELECT DISTINCT ON (transaction_id, updated_at) * FROM transactions)
""" + " UNION ALL ".join(map(_quality_checks_sql, ("users", "wallets", "transactions")))
