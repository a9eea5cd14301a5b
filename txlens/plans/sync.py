"""Incremental sync from the source tables into the analytics tables.

Layout under an analytics folder ``root``::

    root/<table>/batch=<id>/      one folder per written batch, ZSTD Parquet
    store/<table>/batch=<id>/     the commit record of that batch: its cursor

A batch is visible only once its commit record exists; readers take every
committed batch of a versioned table and the latest committed batch of a
snapshot table. A crash between the data write and the commit leaves an
uncommitted folder that the retry, computing the same batch id and cursor,
overwrites; so a restart neither loses nor repeats a version. Once a table has been
compacted, readers take the folders of its manifest and only the batches after it.

Each cycle visits users, wallets, merchants, transactions and alerts in that
order. Versioned tables are read by cursor: rows whose (updated_at, key) is
strictly after the committed cursor, plus, with a lookback, rows up to that
far behind it that were not yet written (late commits). The page is
written with each row's full-precision version time in a hidden column, and
the new cursor and row count are observed on the rows as the write consumes
them, so the cursor and the written rows always come from the same data, even
if the source changes, without a second pass over the batch.
Merchants and alerts have no change time and are replaced in full.
"""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.operators import normalize
from txlens.operators.normalize import SOURCE_VERSION
from txlens.operators.versions import latest_version
from txlens.schemas import SPECS, SYNCED, VERSIONED, analytics_schema
from txlens.session import shared_dir
from txlens.sources import manifest
from txlens.sources.extract import after_cursor, next_page_keys
from txlens.sources.sinks import append_batch, write_table

NORMALIZERS = {
    "users": normalize.normalize_users,
    "wallets": normalize.normalize_wallets,
    "merchants": normalize.normalize_merchants,
    "transactions": normalize.normalize_transactions,
    "alerts": normalize.normalize_alerts,
}

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("cursor_ts", T.TimestampType()),
    T.StructField("cursor_key", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("cursor_ts", T.TimestampType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def last_commit(spark: SparkSession, store: str, table: str):
    """The latest commit record of ``table`` as a Row, or ``None``."""
    path = f"{store}/{table}"
    if not _exists(spark, path):
        return None
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(path)
    return commits.orderBy(F.col("batch_id").desc()).first()


def commit(spark: SparkSession, store: str, table: str, batch_id: int, cursor_ts,
           cursor_key, rows: int) -> None:
    # A one-row local relation is already a single partition: one file, one task.
    record = spark.createDataFrame([(batch_id, cursor_ts, cursor_key, rows)], COMMIT_SCHEMA)
    write_table(record, f"{store}/{table}/batch={batch_id:012d}")


def analytics_table(spark: SparkSession, root: str, store: str, table: str) -> DataFrame:
    """Committed rows of an analytics table: all versions of a versioned table (of users and
    wallets those that compaction left), the latest batch of a snapshot table."""
    return settled_versions(spark, root, store, table).select(*SPECS[table].analytics_columns)


def current_table(spark: SparkSession, root: str, store: str, table: str) -> DataFrame:
    """The latest version of each row of a versioned analytics table, for reports."""
    spec = SPECS[table]
    return latest_version(written_versions(spark, root, store, table), list(spec.key),
                          SOURCE_VERSION).select(*spec.analytics_columns)


def settled_versions(spark: SparkSession, root: str, store: str, table: str) -> DataFrame:
    """Written rows; where batches hold several versions of a transaction in one
    millisecond, only the later one.

    Compaction settled its own rows. Of those only the ones that a later batch touches
    are looked at again, so the compacted history isn't shuffled.
    """
    compacted, batches = _stored(spark, root, store, table)
    if table != "transactions":
        return compacted.unionByName(batches)
    moment = ["transaction_id", "updated_at"]
    new = batches.select(*moment).distinct()
    return compacted.join(new, moment, "left_anti").unionByName(
        normalize.later_in_millisecond(compacted.join(new, moment, "left_semi").unionByName(batches)).select(
            compacted.columns))


def written_versions(spark: SparkSession, root: str, store: str, table: str) -> DataFrame:
    """All committed rows as written; those of versioned tables with ``SOURCE_VERSION``."""
    compacted, batches = _stored(spark, root, store, table)
    return compacted.unionByName(batches)


def _stored(spark: SparkSession, root: str, store: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of the table's compacted folders, and those of the batches written since.

    A later batch of a snapshot table replaces all rows before it.
    """
    schema = analytics_schema(table)
    if table in VERSIONED:
        schema = schema.add(SOURCE_VERSION, T.TimestampType())
    none = spark.createDataFrame([], schema)
    base, last = manifest.latest(spark, store, table), last_commit(spark, store, table)
    through = base.through if base else 0
    newest = int(last["batch_id"]) if last else 0
    if newest <= through:
        return (manifest.read_folders(spark, base, schema) if base else none), none
    oldest = through + 1 if table in VERSIONED else newest
    batches = (spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).option("basePath", f"{root}/{table}")
                    .parquet(f"{root}/{table}/batch=*").filter(F.col("batch").between(oldest, newest)).drop("batch"))
    return (manifest.read_folders(spark, base, schema) if base and table in VERSIONED else none), batches


def sync_table(spark: SparkSession, source: DataFrame, root: str, store: str, table: str,
               page_size: int | None = None, lookback: str | None = None) -> tuple[int, object]:
    """Extract, normalize, append and commit one batch of ``table``.

    Returns (rows written, cursor time). An empty extract writes nothing and
    leaves the cursor where it was.
    """
    spec = SPECS[table]
    last = last_commit(spark, store, table)
    batch_id = 1 if last is None else int(last["batch_id"]) + 1
    normalizer = NORMALIZERS[table]
    if table not in VERSIONED:
        seen = Observation(f"{table}-batch-{batch_id}")
        rows = normalizer(source).observe(seen, F.count(F.lit(1)).alias("n"))
        append_batch(rows, root, table, batch_id, spec.analytics_columns)
        n = int(seen.get["n"])
        commit(spark, store, table, batch_id, None, None, n)
        return n, None

    ts, key = spec.version, spec.key[0]
    cursor = None if last is None or last["cursor_ts"] is None else (last["cursor_ts"], last["cursor_key"])
    candidates = after_cursor(source, cursor, ts, key)
    if cursor is not None and lookback:
        since = F.lit(cursor[0]).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
        behind = source.filter((F.col(ts) >= since) & ~(
            (F.col(ts) > F.lit(cursor[0]).cast("timestamp")) |
            ((F.col(ts) == F.lit(cursor[0]).cast("timestamp")) & (F.col(key) > F.lit(cursor[1])))))
        written = written_versions(spark, root, store, table).filter(F.col(SOURCE_VERSION) >= since)
        late = normalize.unwritten(behind.withColumn(SOURCE_VERSION, F.col(ts)), written, table)
        late = late.drop(SOURCE_VERSION)
        candidates = candidates.unionByName(late)
    if page_size is not None:
        keys = next_page_keys(candidates, ts, key, page_size)
        candidates = (candidates.join(keys, [ts, key], "left_semi")
                                .select(*source.columns))
    # The batch carries each row's full-precision version time, and the new
    # cursor is observed on exactly the rows the write consumes (metrics of
    # successful tasks only, so a retried task is not counted twice).
    seen = Observation(f"{table}-batch-{batch_id}")
    rows = normalize.versioned_rows(candidates, table)
    rows = rows.observe(seen, F.max(F.struct(SOURCE_VERSION, key)).alias("m"),
                        F.count(F.lit(1)).alias("n"))
    append_batch(rows, root, table, batch_id, spec.analytics_columns + [SOURCE_VERSION])
    top = seen.get
    if top["n"] == 0:
        return 0, None if cursor is None else cursor[0]
    new_cursor = (top["m"][0], top["m"][1])
    if cursor is not None and (cursor[0], cursor[1]) > new_cursor:
        new_cursor = cursor
    commit(spark, store, table, batch_id, new_cursor[0], new_cursor[1], int(top["n"]))
    return int(top["n"]), new_cursor[0]


DEFAULT_LOOKBACK = "1 hour"


def sync_cycle(spark: SparkSession, sources: dict[str, DataFrame], root: str, store: str,
               page_size: int | None = None, lookback: str | None = DEFAULT_LOOKBACK) -> DataFrame:
    """One sync cycle over the five synced tables; returns rows written and cursors.

    A failing table raises and ends the cycle; tables synced before it stay
    written and committed. ``lookback`` re-reads versions up to that far
    behind each cursor and writes those not yet written (late commits);
    ``None`` reads strictly after the cursor only.
    """
    out = []
    for table in SYNCED:
        n, cursor_ts = sync_table(spark, sources[table], root, store, table, page_size, lookback)
        out.append((table, int(n), cursor_ts if table in VERSIONED else None))
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


def sync_until_current(spark: SparkSession, sources: dict[str, DataFrame], root: str,
                       store: str, page_size: int | None = None) -> int:
    """Repeat cycles until no versioned table has anything new; returns the cycle count."""
    for i in count(1):
        summary = sync_cycle(spark, sources, root, store, page_size)
        new = [r for r in summary.collect() if r.table_name in VERSIONED and r.rows_written > 0]
        if not new:
            return i


def sync_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new analytics folder and cursor store under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    base = f"{shared_dir(spark)}/txlens-{name}-{stamp}"
    return f"{base}/analytics", f"{base}/cursors"


def sync_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """A first sync cycle from an empty cursor store into a new analytics folder."""
    from txlens.sources.tables import read_sources
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    analytics, store = sync_folders(spark, "sync")
    return sync_cycle(spark, read_sources(spark, root, SYNCED), analytics, store)


def paged_extract_job(spark: SparkSession, root: str, cursor_ts="2026-03-01 00:00:00",
                      cursor_key=0, page_size=1000) -> DataFrame:
    """One page of transaction versions after a (time, key) cursor, oldest first."""
    from txlens.sources.extract import paged_extract
    from txlens.sources.tables import read_source
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cursor = None if cursor_ts is None else (cursor_ts, cursor_key)
    return paged_extract(read_source(spark, root, "transactions"), cursor, page_size)


PAGED_EXTRACT_SQL = """
SELECT *, row_number() OVER (ORDER BY updated_at, transaction_id)::INTEGER AS page_rank
FROM (SELECT DISTINCT * FROM transactions
      WHERE updated_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
         OR (updated_at = TIMESTAMPTZ '2026-03-01 00:00:00+00' AND transaction_id > 0))
ORDER BY updated_at, transaction_id LIMIT 1000
"""

SYNC_CYCLE_SQL = """
SELECT table_name, rows_written, cursor_ts FROM (
  SELECT 'users' AS table_name, count(DISTINCT (user_id, updated_at))::BIGINT AS rows_written,
         max(updated_at) AS cursor_ts, 1 AS o FROM users
  UNION ALL SELECT 'wallets', count(DISTINCT (wallet_id, updated_at)), max(updated_at), 2 FROM wallets
  UNION ALL SELECT 'merchants', count(*), NULL, 3 FROM merchants
  UNION ALL SELECT 'transactions', count(DISTINCT (transaction_id, date_trunc('millisecond', updated_at))), max(updated_at), 4 FROM transactions
  UNION ALL SELECT 'alerts', count(*), NULL, 5 FROM alerts
) ORDER BY o
"""


def full_refresh(spark: SparkSession, source: DataFrame, root: str, store: str, table: str) -> int:
    """Replace a snapshot table (merchants, alerts) in full: write every row as a
    new committed batch, which readers then take instead of the previous one."""
    if table in VERSIONED:
        raise ValueError(f"{table} is versioned; it is read by cursor, not refreshed in full")
    n, _ = sync_table(spark, source, root, store, table)
    return n
