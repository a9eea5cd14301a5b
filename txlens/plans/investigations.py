"""Investigation jobs: split payments, linked accounts, spreading risk and tests of alert rules.

Each job takes ``(spark, root)`` and reads the source tables under ``root``. Beside a job
stands the same query in DuckDB SQL over the raw tables, where SQL can state it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.operators import accounts, detect, funds, versions
from txlens.plans.reporting import current_tx
from txlens.plans.sql_views import CURRENT_TRANSACTIONS_SQL, CURRENT_USERS_SQL
from txlens.session import shared_dir
from txlens.sources.tables import read_source


def split_payments_job(spark: SparkSession, root: str, limit=10_000, gap="24 hours") -> DataFrame:
    """Runs of small transactions by one user that together reach ``limit``."""
    return detect.split_payments(current_tx(spark, root), limit, gap)


SPLIT_PAYMENTS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
s AS (SELECT user_id, created_at, usd_amount,
             coalesce(epoch_ms(created_at) - epoch_ms(lag(created_at) OVER w) > 86400000, true) AS starts
      FROM tx WHERE created_at IS NOT NULL AND usd_amount > 0 AND usd_amount < 10000
      WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
r AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY created_at) AS run FROM s)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS tx_count,
       sum(usd_amount)::DECIMAL(28,2) AS total_amount
FROM r GROUP BY user_id, run HAVING sum(usd_amount) >= 10000
"""


def backtest_alert_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Hits, precision and recall of each alert rule at several thresholds."""
    shared_dir(spark)
    tx = current_tx(spark, root).select("user_id", "created_at", "usd_amount", "country_code", "is_flagged")
    return detect.backtest_rules(tx.checkpoint(eager=True))


BACKTEST_ALERT_RULES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL},
c AS (SELECT *, CASE WHEN created_at IS NOT NULL THEN count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_ms(created_at) RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW) END AS n
      FROM tx),
rules AS (
  SELECT 'large_transaction' AS alert_type, unnest([100000, 1000000, 10000000]) AS threshold
  UNION ALL SELECT 'round_amount', unnest([1000, 10000, 100000])
  UNION ALL SELECT 'rapid_succession', unnest([3, 5, 10])
  UNION ALL SELECT 'high_risk_country', 0),
h AS (SELECT alert_type, threshold, is_flagged, CASE alert_type
        WHEN 'large_transaction' THEN usd_amount > threshold
        WHEN 'round_amount' THEN usd_amount > 0 AND (usd_amount * 100)::BIGINT % nullif(threshold * 100, 0) = 0
        WHEN 'rapid_succession' THEN n >= threshold
        ELSE upper(trim(country_code)) IN ('RU', 'CN', 'KP') END AS hit
      FROM rules LEFT JOIN c ON true)
SELECT alert_type, threshold::BIGINT AS threshold, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit AND is_flagged = 1) AS flagged_hits,
       flagged_hits / nullif(hits, 0) AS precision,
       flagged_hits / nullif(count(*) FILTER (WHERE is_flagged = 1), 0) AS recall
FROM h GROUP BY 1, 2
"""


def linked_accounts_job(spark: SparkSession, root: str, max_users=10) -> DataFrame:
    """Users grouped by shared e-mail addresses and devices."""
    shared_dir(spark)
    return accounts.linked_accounts(versions.current_users(read_source(spark, root, "users")), current_tx(spark, root),
                                    read_source(spark, root, "transaction_devices"), max_users)


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE {CURRENT_TRANSACTIONS_SQL}, {CURRENT_USERS_SQL},
m AS (SELECT 'e' AS kind, lower(trim(email)) AS mark, user_id FROM cu WHERE trim(email) <> '' AND user_id <> 0
      UNION SELECT 'd', device_key::VARCHAR, user_id FROM transaction_devices JOIN tx USING (transaction_id)
      WHERE device_key IS NOT NULL AND user_id <> 0),
k AS (SELECT *, count(*) OVER (PARTITION BY kind, mark) AS n FROM m),
l AS (SELECT * FROM k WHERE n > 1 AND (kind = 'e' OR n <= 10)),
e AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM l a JOIN l b USING (kind, mark)),
reach(u, v) AS (SELECT u, v FROM e UNION SELECT reach.u, e.v FROM reach JOIN e ON reach.v = e.u),
g AS (SELECT u AS user_id, min(v) AS group_id, count(*) AS group_size FROM reach GROUP BY u)
SELECT user_id, group_id, group_size, bool_or(kind = 'e') AS shares_email, bool_or(kind = 'd') AS shares_device
FROM g JOIN l USING (user_id) GROUP BY ALL
"""


def spread_wallet_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Every wallet's own risk and its risk with that passed on by its payers."""
    shared_dir(spark)
    return funds.spread_wallet_risk(current_tx(spark, root).select(
        "from_wallet_id", "to_wallet_id", "usd_amount", "is_flagged").checkpoint(eager=True))
