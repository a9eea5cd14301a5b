"""Table upkeep jobs: month layout, time-range scans, snapshots, retention, compaction.

Jobs that rewrite a table always write a new folder and never delete or
overwrite the folder they read; switching readers to the new folder happens
by publishing a manifest of the new files once the write has completed.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.columns import yyyymm
from txlens.operators import masking, normalize, reports, versions
from txlens.operators.normalize import SOURCE_VERSION
from txlens.schemas import SPECS, SYNCED, VERSIONED, analytics_schema
from txlens.plans.sql_views import CURRENT_TRANSACTIONS_SQL
from txlens.session import fresh_dir, use_utc
from txlens.sources import manifest
from txlens.sources.sinks import read_table, write_partitioned, write_table
from txlens.sources.tables import read_source, read_sources, register_views

HISTORY_ORDER = ("user_id", "created_at", "transaction_id")
ALERT_ORDER = ("severity", "status", "created_at", "alert_id")


def _ts(value) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def _month(value: datetime) -> int:
    return value.year * 100 + value.month


# --- month layout ------------------------------------------------------------------------

def partition_stats(history: DataFrame) -> DataFrame:
    """Per storage month: rows and the range of creation times."""
    return (history.groupBy("yyyymm")
                   .agg(F.count(F.lit(1)).alias("row_count"),
                        F.min("created_at").alias("min_created_at"),
                        F.max("created_at").alias("max_created_at")))


def partition_transactions(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Write the transaction history by month, sorted, and return per-month stats
    of the written table."""
    write_partitioned(history, path, "created_at", HISTORY_ORDER)
    return partition_stats(read_table(spark, path))


def partition_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Lay the normalized transaction history out by month in a new folder."""
    use_utc(spark)
    history = normalize.normalize_transactions(read_source(spark, root, "transactions"))
    return partition_transactions(spark, history, fresh_dir(spark, "history"))


def scan_time_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Transactions created in ``[start, end)``, reading only the overlapping months.

    ``path`` holds the current transactions by month: a later version may change
    the creation time, so the latest one is chosen before the range applies.

    The month bounds are literals on the partition column, so the scan prunes
    every other month folder; the ``created_at`` bounds are pushed into the
    Parquet reader. The whole table is open to SQL as ``transactions``.
    """
    s, e = _ts(start), _ts(end)
    last = e - timedelta(microseconds=1)
    table = read_table(spark, path)
    table.createOrReplaceTempView("transactions")
    rows = table.filter((F.col("yyyymm") >= _month(s)) & (F.col("yyyymm") <= _month(last))
                          & (F.col("created_at") >= F.lit(s)) & (F.col("created_at") < F.lit(e)))
    return rows.select("transaction_id", "user_id", "usd_amount", "risk_score",
                          "is_flagged", "country_code", "created_at")


def scan_time_range_job(spark: SparkSession, root: str, start="2026-02-10 00:00:00",
                        end="2026-03-05 00:00:00") -> DataFrame:
    """Lay out current transactions by month, open the tables to SQL, and scan a time range."""
    use_utc(spark)
    sources = read_sources(spark, root)
    register_views(sources | {
        "users": versions.current_users(sources["users"]),
        "wallets": versions.current_wallets(sources["wallets"]),
        "merchants": normalize.normalize_merchants(sources["merchants"]),
        "alerts": normalize.normalize_alerts(sources["alerts"])})
    path = fresh_dir(spark, "transactions")
    write_partitioned(versions.current_transactions(sources["transactions"]), path, "created_at", HISTORY_ORDER)
    return scan_time_range(spark, path, start, end)


# --- snapshots -------------------------------------------------------------------------------

def snapshot_folder(dest: str, as_of) -> str:
    return f"{dest.rstrip('/')}/as_of={_ts(as_of).strftime('%Y-%m-%dT%H-%M-%S')}"


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], dest: str, as_of) -> DataFrame:
    """Write each source table's current state under a folder named by ``as_of``.

    Versioned tables keep their latest version per key, the others every
    distinct row; values and columns are the source's. Writing the same
    ``as_of`` again replaces that folder's tables only.
    """
    folder = snapshot_folder(dest, as_of)
    counts = {}
    for name in sorted(tables):
        df = tables[name]
        spec = SPECS[name]
        if name in VERSIONED:
            df = versions.latest_version(df, list(spec.key), spec.version)
        else:
            df = df.distinct()
        path = write_table(df.select(*spec.columns), f"{folder}/{name}")
        counts[name] = read_table(spark, path, spec.schema)
    return reports.table_counts(counts)


def export_snapshot_job(spark: SparkSession, root: str, as_of="2026-07-01 00:00:00") -> DataFrame:
    """A dated copy of the business tables and the audit log in a new destination folder."""
    use_utc(spark)
    tables = (*SYNCED, "merchant_transactions", "audit_log")
    return export_snapshot(spark, read_sources(spark, root, tables), fresh_dir(spark, "snapshots"), as_of)


def export_masked_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str, secret: str) -> dict[str, DataFrame]:
    """Write each table under ``dest`` with stand-ins for personal data; returns them read back."""
    return {name: read_table(spark, write_table(masking.masked(df, secret), f"{dest}/{name}"), df.schema)
            for name, df in tables.items()}


def export_masked_tables_job(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Masked copies of current users, wallets and transactions; returns the transactions.

    Without a ``secret`` a new one is drawn and forgotten, so no later copy can be matched with this one.
    """
    use_utc(spark)
    current = {name: normalize.normalize_rows(
        versions.latest_version(read_source(spark, root, name), SPECS[name].key[0], SPECS[name].version), name)
        for name in VERSIONED}
    return export_masked_tables(spark, current, fresh_dir(spark, "masked"), secret or token_hex(32))["transactions"]


# --- retention -------------------------------------------------------------------------------

def apply_retention(spark: SparkSession, store: str, as_of, keep: str, out_path: str) -> DataFrame:
    """Keep compacted transaction versions created at or after ``as_of - keep``, and those
    without a creation time; return them.

    Months wholly before the bound leave the table's manifest unread, later months keep their
    files. Only the month of the bound is rewritten, into ``out_path``, and only if it holds
    older rows; so applying the same bound again changes nothing.
    """
    bound = F.lit(_ts(as_of)).cast("timestamp") - F.expr(f"INTERVAL {keep}")
    bound_month = spark.range(1).select(yyyymm(bound).alias("m")).first()["m"]
    before = manifest.latest(spark, store, "transactions")
    schema = analytics_schema("transactions")
    folders = [f for f in before.folders if f[0] is None or f[0] > bound_month]
    boundary = before._replace(folders=[f for f in before.folders if f[0] == bound_month])
    if boundary.folders:
        # all columns of the files, also those that only the sync reads
        rows = spark.read.parquet(*[path for _, path in boundary.folders])
        if rows.filter(F.col("created_at") < bound).isEmpty():
            folders += boundary.folders
        else:
            write_partitioned(rows.filter(F.col("created_at") >= bound), out_path, "created_at", HISTORY_ORDER)
            folders += manifest.month_folders(spark, out_path)
    if set(folders) != set(before.folders):
        before = manifest.publish(spark, store, "transactions", before.through, sorted(folders, key=str))
    return manifest.read_folders(spark, before, schema)


def apply_retention_job(spark: SparkSession, root: str, as_of="2026-07-01 00:00:00",
                        keep="90 days") -> DataFrame:
    """Lay out the history by month, then keep the last ``keep`` before ``as_of``."""
    use_utc(spark)
    history = normalize.normalize_transactions(read_source(spark, root, "transactions"))
    laid, store = fresh_dir(spark, "history"), fresh_dir(spark, "store")
    write_partitioned(history, laid, "created_at", HISTORY_ORDER)
    manifest.publish(spark, store, "transactions", 0, manifest.month_folders(spark, laid))
    return apply_retention(spark, store, as_of, keep, fresh_dir(spark, "history-retained"))


# --- compaction ------------------------------------------------------------------------------

def write_compacted(df: DataFrame, name: str, path: str) -> str:
    """Write one analytics table into few sorted files, as :func:`compact_tables` lays them out."""
    if name == "transactions":
        return write_partitioned(df, path, "created_at", HISTORY_ORDER)
    if name == "alerts":
        return write_table(df.repartitionByRange(*ALERT_ORDER).sortWithinPartitions(*ALERT_ORDER), path)
    key = SPECS[name].key[0]
    # versions of one millisecond are told apart by their uncut time, if it is there
    uncut = SOURCE_VERSION if SOURCE_VERSION in df.columns else "updated_at"
    latest = versions.latest_version(df, key, uncut)
    return write_table(latest.repartitionByRange(key).sortWithinPartitions(key), path)


def compact_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Rewrite analytics tables into few sorted files in the new folder ``out``.

    Users and wallets keep their latest version per key; transactions keep
    every version, laid out by month and sorted; alerts are kept whole,
    sorted by severity, status, time and id. Columns stay as they are, also the
    uncut version times of synced rows. Returns rows read and written.
    """
    result = []
    for name in ("alerts", "transactions", "users", "wallets"):
        df = tables[name]
        before = df.count()
        path = write_compacted(df, name, f"{out}/{name}")
        after = read_table(spark, path).count()
        result.append((name, before, after))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_before", T.LongType()),
                           T.StructField("rows_after", T.LongType())])
    return spark.createDataFrame(result, schema)


# --- the same jobs in DuckDB SQL over the raw tables, for tests -------------------------

def _history_sql() -> str:
    from txlens.plans.sql_views import TRANSACTION_HISTORY_SQL
    return TRANSACTION_HISTORY_SQL


PARTITION_TRANSACTIONS_SQL = f"""
WITH {_history_sql()}
SELECT (year(created_at) * 100 + month(created_at))::INTEGER AS yyyymm, count(*) AS row_count,
       min(created_at) AS min_created_at, max(created_at) AS max_created_at
FROM history GROUP BY 1
"""

SCAN_TIME_RANGE_SQL = f"""
WITH {CURRENT_TRANSACTIONS_SQL}
SELECT transaction_id, user_id, usd_amount, risk_score, is_flagged, country_code, created_at
FROM tx
WHERE created_at >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""

EXPORT_SNAPSHOT_SQL = """
SELECT * FROM (
  SELECT 'alerts' AS table_name, count(*)::BIGINT AS row_count FROM (SELECT DISTINCT * FROM alerts)
  UNION ALL SELECT 'audit_log', count(*) FROM (SELECT DISTINCT * FROM audit_log)
  UNION ALL SELECT 'merchant_transactions', count(*) FROM (SELECT DISTINCT * FROM merchant_transactions)
  UNION ALL SELECT 'merchants', count(*) FROM (SELECT DISTINCT * FROM merchants)
  UNION ALL SELECT 'transactions', count(DISTINCT transaction_id) FROM transactions
  UNION ALL SELECT 'users', count(DISTINCT user_id) FROM users
  UNION ALL SELECT 'wallets', count(DISTINCT wallet_id) FROM wallets
) ORDER BY table_name
"""

APPLY_RETENTION_SQL = f"""
WITH {_history_sql()}
SELECT * FROM history
WHERE created_at IS NULL
   OR created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 90 DAY
"""
