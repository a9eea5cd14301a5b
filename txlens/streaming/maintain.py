"""Incremental maintenance of derived tables from the transactions feed.

Streaming aggregation in Spark adds rows up; it cannot take back the
contribution of a transaction when a later version of it arrives. So each
micro-batch instead:

1. collapses the batch to the latest version per transaction;
2. merges it into a *state* table of current transactions, partitioned by
   the UTC day of creation, with a key index that tells which day holds each
   transaction's current version; only the days the batch touches are read
   and rewritten;
3. recomputes every derived table for the touched days from the state, and
   rewrites just those day partitions.

Every step is a pure function of the state and the batch: re-running a
micro-batch after a failure or a restart gives the same tables, so nothing
is lost or counted twice. Late rows simply touch older days.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.operators import detect, normalize, rollups, versions
from txlens.sources.sinks import PARQUET_OPTIONS

DAY = "_day"
VERSION = "_version"
LIVE = "_live"
RANGE = "_id_range"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def day_filter(days: list) -> F.Column:
    """Partition filter for a list of days, NULL included when listed."""
    known = [d for d in days if d is not None]
    cond = F.col(DAY).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(DAY).isNull()
    return cond


def write_days(df: DataFrame, path: str) -> None:
    """Replace exactly the day partitions present in ``df``."""
    (df.write.mode("overwrite").options(**PARQUET_OPTIONS)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(DAY).parquet(path))


def read_days(spark: SparkSession, path: str, days: list) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(day_filter(days))


def current_versions(batch: DataFrame) -> DataFrame:
    """The batch's latest version per transaction, normalized, with its
    full-precision version time and creation day."""
    latest = versions.latest_version(batch, "transaction_id", "updated_at")
    return (normalize.normalize_rows(latest.withColumn(VERSION, F.col("updated_at")),
                                     "transactions", keep=(VERSION,))
                     .withColumn(DAY, F.to_date("created_at")))


def _id_range(c: str = "transaction_id", width: int = 1_000_000) -> F.Column:
    return F.floor(F.col(c) / F.lit(width)).cast("long")


def merge_state(spark: SparkSession, batch: DataFrame, state_path: str, epoch_id: int,
                id_width: int = 1_000_000) -> tuple[DataFrame, list]:
    """Merge a micro-batch into the state table; returns (touched days' state
    rows, touched days).

    Next to the state, partitioned by creation day, sits a key index of
    (transaction_id, day, version) partitioned by id range: ids are assigned
    in order, so a batch mostly touches the newest ranges, and the index tells
    in which day the current version of a transaction lives, even when a new
    version moves it to another day. The touched days of each epoch are
    logged before anything is rewritten, so a retried epoch refreshes every
    day its first attempt may have changed.
    """
    index_path, log_path = f"{state_path}/_index", f"{state_path}/_epochs"
    days_path = f"{state_path}/days"
    incoming = (current_versions(batch).withColumn(RANGE, _id_range(width=id_width))
                .checkpoint(eager=True))
    seen = incoming.agg(F.collect_set(RANGE).alias("r"), F.collect_set(DAY).alias("d"),
                        F.max(F.col(DAY).isNull().cast("int")).alias("n")).first()
    ranges = list(seen["r"])
    new_days = list(seen["d"]) + ([None] if seen["n"] else [])
    index = None
    if _exists(spark, index_path):
        index = spark.read.parquet(index_path).filter(F.col(RANGE).isin(ranges))
    if index is not None:
        located = index.join(incoming.select("transaction_id"), "transaction_id", "left_semi")
        old_days = [r[DAY] for r in located.select(DAY).distinct().collect()]
    else:
        old_days = []
    touched = _log_epoch(spark, log_path, epoch_id, old_days + new_days)
    state = read_state_days(spark, state_path, touched)
    both = incoming.drop(RANGE) if state is None else state.unionByName(incoming.drop(RANGE))
    merged = versions.latest_version(both, "transaction_id", VERSION).checkpoint(eager=True)
    write_days(_with_markers(spark, merged, touched), days_path)
    if index is not None:
        rows = index.select("transaction_id", DAY, VERSION, RANGE).unionByName(
            incoming.select("transaction_id", DAY, VERSION, RANGE))
    else:
        rows = incoming.select("transaction_id", DAY, VERSION, RANGE)
    new_index = versions.latest_version(rows, "transaction_id", VERSION).checkpoint(eager=True)
    (new_index.write.mode("overwrite").options(**PARQUET_OPTIONS)
              .option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(index_path))
    return merged, touched


def _log_epoch(spark: SparkSession, log_path: str, epoch_id: int, days: list) -> list:
    """Record the epoch's touched days, merged with any earlier attempt's record."""
    folder = f"{log_path}/epoch={int(epoch_id):012d}"
    known = set(days)
    if _exists(spark, folder):
        known |= {r[DAY] for r in spark.read.parquet(folder).collect()}
    out = sorted(known, key=lambda d: (d is None, d))
    (spark.createDataFrame([(d,) for d in out], f"{DAY} date").coalesce(1)
          .write.mode("overwrite").parquet(folder))
    return out


def _with_markers(spark: SparkSession, rows: DataFrame, days: list) -> DataFrame:
    """``rows`` plus one marker row per day, so that every listed day partition
    is rewritten by a dynamic overwrite even when it ends up without rows."""
    live = rows.withColumn(LIVE, F.lit(True))
    markers = spark.createDataFrame([(d,) for d in days], f"{DAY} date")
    for name, dtype in live.dtypes:
        if name not in (DAY, LIVE):
            markers = markers.withColumn(name, F.lit(None).cast(dtype))
    markers = markers.withColumn(LIVE, F.lit(False)).select(*live.columns)
    return live.unionByName(markers)


def read_state_days(spark: SparkSession, state_path: str, days: list) -> DataFrame | None:
    rows = read_days(spark, f"{state_path}/days", days)
    return None if rows is None else rows.filter(F.col(LIVE)).drop(LIVE)


def shifted(days: list, delta: int) -> list:
    return [None if d is None else d + timedelta(days=delta) for d in days]


class Derived:
    """A table derived from the state, recomputed per touched day.

    ``compute`` receives current transactions of the days in ``reach`` around
    each recomputed day and returns rows carrying a ``_day`` column; only the
    rows of recomputed days are kept. ``spread`` lists the day offsets whose
    rows a change can affect (0 for a plain daily rollup, 0 and 1 for a
    trailing window that reaches into the next day).
    """

    def __init__(self, name: str, compute: Callable[[DataFrame], DataFrame],
                 spread=(0,), reach=(0,)):
        self.name, self.compute, self.spread, self.reach = name, compute, spread, reach

    def refresh(self, spark: SparkSession, state_path: str, out_path: str, touched: list) -> None:
        recompute = sorted({d for k in self.spread for d in shifted(touched, k)},
                           key=lambda d: (d is None, d))
        needed = sorted({d for k in self.reach for d in shifted(recompute, k)},
                        key=lambda d: (d is None, d))
        rows = read_state_days(spark, state_path, needed)
        if rows is None:
            return
        out = self.compute(rows.drop(VERSION)).filter(day_filter(recompute))
        write_days(_with_markers(spark, out, recompute).checkpoint(eager=True), out_path)


def hourly_rows(tx: DataFrame) -> DataFrame:
    return rollups.hourly_metrics(tx).withColumn(DAY, F.to_date("hour"))


def user_daily_rows(tx: DataFrame) -> DataFrame:
    return rollups.user_daily_stats(tx).withColumn(DAY, F.col("day"))


def rapid_rows(tx: DataFrame, within: str = "1 hour", min_count: int = 5) -> DataFrame:
    return (detect.rapid_succession(tx, within, min_count)
                  .withColumn(DAY, F.to_date("created_at")))


def velocity_rows(tx: DataFrame, length: str = "1 hour", slide: str = "5 minutes",
                  min_count: int = 5) -> DataFrame:
    """Sliding one-hour windows per user with at least ``min_count`` transactions."""
    w = (tx.filter(F.col("created_at").isNotNull())
           .groupBy("user_id", F.window("created_at", length, slide).alias("w"))
           .agg(F.count_distinct("transaction_id").alias("tx_count"))
           .filter(F.col("tx_count") >= min_count))
    return w.select(F.lit("velocity").alias("alert_type"), "user_id",
                    F.lit(None).cast("bigint").alias("transaction_id"),
                    F.col("w.start").alias("window_start"), "tx_count",
                    F.to_date(F.col("w.start")).alias(DAY))


HOURLY = Derived("hourly_metrics", hourly_rows)
USER_DAILY = Derived("user_daily_stats", user_daily_rows)
RAPID = Derived("rapid_succession", rapid_rows, spread=(0, 1), reach=(-1, 0))
# A window starting late on one day also covers the next day's first hour.
VELOCITY = Derived("velocity", velocity_rows, spread=(-1, 0), reach=(0, 1))


def maintain(spark: SparkSession, stream: DataFrame, state_path: str,
             outputs: dict[str, tuple[Derived, str]], checkpoint: str,
             interval: str | None = "60 seconds", available_now: bool = False):
    """Start a stream that keeps ``outputs`` current; returns the StreamingQuery.

    ``outputs`` maps a name to (derived table, output folder).
    """
    from txlens.streaming.feed import run_stream

    def process(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        _, touched = merge_state(spark, batch, state_path, epoch_id)
        for derived, out_path in outputs.values():
            derived.refresh(spark, state_path, out_path, touched)

    return run_stream(stream, process, checkpoint, interval, available_now)


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a derived table, without partition and marker columns."""
    return spark.read.parquet(path).filter(F.col(LIVE)).drop(DAY, LIVE)
