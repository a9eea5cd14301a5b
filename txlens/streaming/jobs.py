"""Streaming jobs over the transactions feed.

* ``continuous_sync`` appends every new distinct version to the analytics
  history, one folder per micro-batch, so a retried batch replaces only its
  own output.
* ``maintain_rollups`` keeps the hourly and the per-user daily rollups exact
  under updates, replays and late rows (see :mod:`txlens.streaming.maintain`).
* ``maintain_rapid_succession`` keeps exact rapid-succession hits.
* ``stream_alerts`` appends row-rule alerts as they are raised and keeps the
  velocity windows current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.columns import is_multiple_of
from txlens.operators import normalize, versions
from txlens.sources.sinks import PARQUET_OPTIONS
from txlens.streaming import maintain
from txlens.streaming.feed import run_stream

EPOCH = "epoch"


def _epoch_folder(path: str, epoch_id: int) -> str:
    return f"{path}/{EPOCH}={int(epoch_id):012d}"


def _written_before(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    if not maintain._exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col(EPOCH) < F.lit(int(epoch_id)))


def continuous_sync(spark: SparkSession, stream: DataFrame, history: str, checkpoint: str,
                    interval: str | None = "60 seconds", available_now: bool = False):
    """Keep the analytics transaction history current from the feed.

    Each micro-batch is normalized to distinct versions, versions already in
    the history are dropped, and the rest are written as the batch's own folder. Only history rows within
    the batch's version-time range are compared, which Parquet statistics
    narrow to few row groups.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = normalize.versioned_rows(batch, "transactions")
        bounds = rows.agg(F.min("updated_at").alias("lo"), F.max("updated_at").alias("hi")).first()
        if bounds["lo"] is None:
            return
        prior = _written_before(spark, history, epoch_id)
        if prior is not None:
            seen = prior.filter(F.col("updated_at").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
            rows = normalize.unwritten(rows, seen, "transactions")
        (rows.sortWithinPartitions("updated_at").write.mode("overwrite")
             .options(**PARQUET_OPTIONS).parquet(_epoch_folder(history, epoch_id)))

    return run_stream(stream, process, checkpoint, interval, available_now)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The history; of a transaction's versions in one millisecond, the later one."""
    from txlens.schemas import SPECS
    return normalize.later_in_millisecond(spark.read.parquet(history)).select(*SPECS["transactions"].analytics_columns)


def maintain_rollups(spark: SparkSession, stream: DataFrame, state: str, hourly: str,
                     daily: str, checkpoint: str, interval: str | None = "60 seconds",
                     available_now: bool = False):
    """Keep the hourly rollup and the per-user daily rollup current."""
    return maintain.maintain(spark, stream, state,
                             {"hourly": (maintain.HOURLY, hourly),
                              "daily": (maintain.USER_DAILY, daily)},
                             checkpoint, interval, available_now)


def maintain_rapid_succession(spark: SparkSession, stream: DataFrame, state: str, hits: str,
                              checkpoint: str, interval: str | None = "60 seconds",
                              available_now: bool = False):
    """Keep exact rapid-succession hits (1 hour, 5 transactions) current."""
    return maintain.maintain(spark, stream, state, {"hits": (maintain.RAPID, hits)},
                             checkpoint, interval, available_now)


def row_rules():
    """The row rules: large amount, high-risk country, round amount."""
    return (
        ("large_transaction", F.col("usd_amount") > F.lit(10_000_000)),
        ("high_risk_country", F.upper(F.trim("country_code")).isin("RU", "CN", "KP")),
        ("round_amount", is_multiple_of("usd_amount", 10_000)),
    )


def row_rule_hits_from_rows(rows: DataFrame) -> DataFrame:
    """Row-rule hits of normalized transaction versions, with their version time."""
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules()]))
    return rows.select("transaction_id", "user_id", "updated_at", F.explode(hits).alias("alert_type"))


def row_rule_hits(batch: DataFrame) -> DataFrame:
    """Row-rule hits of each distinct version in a raw batch."""
    return row_rule_hits_from_rows(normalize.normalize_transactions(batch))


def stream_alerts(spark: SparkSession, stream: DataFrame, state: str, raised: str,
                  velocity: str, checkpoint: str, interval: str | None = "60 seconds",
                  available_now: bool = False):
    """Append row-rule alerts per micro-batch and keep velocity windows current.

    Row alerts of a batch are written as that batch's own folder, so a
    restart rewrites rather than repeats them. Velocity windows come from
    the current-transactions state, so a transaction counts once, at its
    latest version.
    """
    def process(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        (row_rule_hits(batch).write.mode("overwrite").options(**PARQUET_OPTIONS)
            .parquet(_epoch_folder(raised, epoch_id)))
        _, touched = maintain.merge_state(spark, batch, state, epoch_id)
        maintain.VELOCITY.refresh(spark, state, velocity, touched)

    return run_stream(stream, process, checkpoint, interval, available_now)


def read_alerts(spark: SparkSession, raised: str, velocity: str) -> DataFrame:
    """Current alerts: one row per (transaction, row rule) with the latest hitting
    version's user, and the velocity windows."""
    rows = spark.read.parquet(raised).drop(EPOCH)
    latest = versions.latest_version(rows, ["transaction_id", "alert_type"], "updated_at")
    row_alerts = latest.select("alert_type", "user_id", "transaction_id",
                               F.lit(None).cast("timestamp").alias("window_start"),
                               F.lit(None).cast("bigint").alias("tx_count"))
    if not maintain._exists(spark, velocity):
        return row_alerts
    return row_alerts.unionByName(maintain.read_derived(spark, velocity))


def _sql_views():
    from txlens.plans.sql_views import CURRENT_TRANSACTIONS_SQL, TRANSACTION_HISTORY_SQL
    return CURRENT_TRANSACTIONS_SQL, TRANSACTION_HISTORY_SQL


STREAM_ALERTS_SQL = f"""
WITH {_sql_views()[1]}, {_sql_views()[0]},
hits AS (
  SELECT transaction_id, user_id, updated_at, 'large_transaction' AS alert_type
    FROM history WHERE usd_amount > 10000000
  UNION ALL SELECT transaction_id, user_id, updated_at, 'high_risk_country'
    FROM history WHERE upper(trim(country_code)) IN ('RU', 'CN', 'KP')
  UNION ALL SELECT transaction_id, user_id, updated_at, 'round_amount'
    FROM history WHERE usd_amount > 0 AND usd_amount % 10000 = 0
),
row_alerts AS (
  SELECT alert_type, user_id, transaction_id, NULL::TIMESTAMP AS window_start, NULL::BIGINT AS tx_count
  FROM hits
  QUALIFY row_number() OVER (PARTITION BY transaction_id, alert_type ORDER BY updated_at DESC) = 1
),
placed AS (
  SELECT user_id, transaction_id,
         make_timestamp(((epoch_us(created_at) // 300000000) - k) * 300000000) AS window_start
  FROM tx, range(0, 12) r(k) WHERE created_at IS NOT NULL
)
SELECT * FROM row_alerts
UNION ALL
SELECT 'velocity', user_id, NULL::BIGINT, window_start, count(DISTINCT transaction_id)
FROM placed GROUP BY user_id, window_start HAVING count(DISTINCT transaction_id) >= 5
"""
