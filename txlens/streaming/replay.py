"""Catch up with the transactions feed and read what the streaming jobs maintain.

Each function takes ``(spark, root)``, streams all transaction files under ``root``
until none is left, and returns the maintained table. ``files_per_trigger`` limits the
files in a micro-batch; the result doesn't depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.operators import versions
from txlens.session import fresh_dir, use_utc
from txlens.sources.tables import read_source
from txlens.streaming import jobs, maintain, screening, velocity
from txlens.streaming.feed import run_with_retries, transactions_stream, with_arrival


def _catch_up(spark: SparkSession, root: str, files_per_trigger: int | None, job, *outputs: str) -> list[str]:
    """Run ``job`` over the feed with new folders for ``outputs``; returns the folders."""
    use_utc(spark)
    folders = [fresh_dir(spark, name) for name in outputs]
    progress = fresh_dir(spark, "stream-progress")
    feed = f"{root.rstrip('/')}/transactions*.parquet"
    run_with_retries(lambda: job(spark, transactions_stream(spark, feed, files_per_trigger),
                                 *folders, progress, available_now=True))
    return folders


def synced_history(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every transaction version that the feed delivered, normalized."""
    history, = _catch_up(spark, root, files_per_trigger, jobs.continuous_sync, "stream-history")
    return jobs.read_history(spark, history)


def live_hourly_metrics(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The hourly rollup, maintained from the feed."""
    _, hourly, _ = _catch_up(spark, root, files_per_trigger, jobs.maintain_rollups,
                             "stream-state", "stream-hourly", "stream-daily")
    return maintain.read_derived(spark, hourly)


def live_user_daily_stats(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The daily rollup per user, maintained from the feed."""
    _, _, daily = _catch_up(spark, root, files_per_trigger, jobs.maintain_rollups,
                            "stream-state", "stream-hourly", "stream-daily")
    return maintain.read_derived(spark, daily)


def live_rapid_succession(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Transactions in rapid succession, maintained from the feed."""
    _, hits = _catch_up(spark, root, files_per_trigger, jobs.maintain_rapid_succession,
                        "stream-state", "stream-hits")
    return maintain.read_derived(spark, hits)


def live_alerts(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Alerts raised on the feed: row rules, and velocity per sliding window."""
    _, raised, velocity = _catch_up(spark, root, files_per_trigger, jobs.stream_alerts,
                                    "stream-state", "stream-raised", "stream-velocity")
    return jobs.read_alerts(spark, raised, velocity)


def velocity_alerts(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on users with many transactions in a short time, each raised once while the feed runs."""
    raised, = _catch_up(spark, root, files_per_trigger, velocity.raise_velocity_alerts, "stream-velocity-alerts")
    return velocity.read_velocity_alerts(spark, raised)


def screened_transactions(spark: SparkSession, root: str, cutoff="2026-06-01 00:00:00",
                          files_per_trigger: int | None = None) -> DataFrame:
    """Learn from transactions before ``cutoff`` which ones get flagged, and screen those since on arrival."""
    use_utc(spark)
    model, screened, progress = (fresh_dir(spark, f"screening-{name}") for name in ("model", "results", "progress"))
    known = versions.current_transactions(read_source(spark, root, "transactions"))
    screening.train_screen(spark, known.filter(F.col("created_at") < F.lit(cutoff).cast("timestamp")), model)
    feed = f"{root.rstrip('/')}/transactions*.parquet"
    run_with_retries(lambda: screening.screen_arrivals(
        spark, with_arrival(transactions_stream(spark, feed, files_per_trigger)), model, screened, progress, cutoff,
        available_now=True))
    return screening.read_screened(spark, screened)
