"""Operational jobs around the sync: reconciliation, compaction, deletes and audits."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.columns import cut_ms
from txlens.operators import changes, normalize, reports, versions
from txlens.plans.storage import compact_tables, write_compacted
from txlens.plans.sync import (analytics_table, current_table, last_commit, settled_versions, sync_cycle, sync_folders,
                               written_versions)
from txlens.schemas import SPECS, SYNCED, VERSIONED
from txlens.session import fresh_dir, use_utc
from txlens.sources import manifest
from txlens.sources.sinks import read_table, write_table
from txlens.sources.tables import read_source, read_sources


def source_key_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows per table on the source side: distinct keys of versioned tables, all alerts."""
    return reports.table_counts({
        "alerts": sources["alerts"].select("alert_id"),
        "merchants": sources["merchants"].select("merchant_id").distinct(),
        "transactions": sources["transactions"].select("transaction_id").distinct(),
        "users": sources["users"].select("user_id").distinct(),
        "wallets": sources["wallets"].select("wallet_id").distinct(),
    })


def analytics_counts(spark: SparkSession, analytics: str, store: str) -> DataFrame:
    """Rows per analytics table as stored: every committed version."""
    return reports.table_counts({t: analytics_table(spark, analytics, store, t) for t in SYNCED})


def reconcile_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Sync once into a new analytics folder, then compare its row counts with the source."""
    use_utc(spark)
    sources = read_sources(spark, root, SYNCED)
    analytics, store = sync_folders(spark, "reconcile")
    sync_cycle(spark, sources, analytics, store).collect()
    return reports.reconcile_counts(source_key_counts(sources),
                                    analytics_counts(spark, analytics, store))


COMPACTED = ("alerts", "transactions", "users", "wallets")


def compact_analytics(spark: SparkSession, analytics: str, store: str) -> DataFrame:
    """Compact the synced tables with all batches so far, then switch readers to the result.

    Syncs may go on meanwhile: batches after those compacted are read beside the new files.
    Returns the rows read and written of each table.
    """
    commits = {t: last_commit(spark, store, t) for t in COMPACTED}
    tables = {t: (written_versions if t in ("users", "wallets") else settled_versions)(spark, analytics, store, t)
              for t in COMPACTED}
    out = f"{analytics}/compacted-{uuid4().hex[:12]}"
    summary = spark.createDataFrame((made := compact_tables(spark, tables, out)).collect(), made.schema)
    for table, last in commits.items():
        _switch_readers(spark, store, table, f"{out}/{table}", last)
    return summary


def _switch_readers(spark: SparkSession, store: str, table: str, path: str, last) -> None:
    """Let readers of ``table`` follow the files at ``path``, which hold all batches up to commit ``last``."""
    folders = manifest.month_folders(spark, path) if table == "transactions" else [(None, path)]
    manifest.publish(spark, store, table, int(last["batch_id"]) if last else 0, folders)


def repair_sync(spark: SparkSession, sources: dict[str, DataFrame], analytics: str, store: str) -> DataFrame:
    """Find records of the versioned tables that differ from the source, and mend them.

    Syncs only see rows that changed since the last one; this finds what they can't: rows the
    source deleted, and rows that were lost or damaged on the way. All versions of a record
    that differs are replaced by the source's. A mended table is written to new files, and
    readers switch to them at the end; a table without differences isn't touched.
    """
    found = []
    out = f"{analytics}/repaired-{uuid4().hex[:12]}"
    for table in VERSIONED:
        key, version = SPECS[table].key[0], SPECS[table].version
        last = last_commit(spark, store, table)
        now = normalize.normalize_rows(versions.latest_version(sources[table], key, version), table)
        differences = changes.record_differences(
            now, current_table(spark, analytics, store, table), key, version).checkpoint(eager=True)
        found.append(differences.select(F.lit(table).alias("table_name"), "*"))
        if differences.isEmpty():
            continue
        wrong = differences.select(F.col("record_id").alias(key))
        stored = (settled_versions if table == "transactions" else written_versions)(spark, analytics, store, table)
        mended = stored.join(wrong, key, "left_anti").unionByName(
            normalize.versioned_rows(sources[table].join(wrong, key, "left_semi"), table))
        _switch_readers(spark, store, table, write_compacted(mended, table, f"{out}/{table}"), last)
    return reduce(DataFrame.unionByName, found)


def compact_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Sync once, then compact the appended batches into new files and switch readers to them."""
    use_utc(spark)
    analytics, store = sync_folders(spark, "compact")
    sync_cycle(spark, read_sources(spark, root, SYNCED), analytics, store).collect()
    return compact_analytics(spark, analytics, store)


def read_compacted_tables_job(spark: SparkSession, root: str, t="2026-05-01 00:00:00") -> DataFrame:
    """Sync up to ``t`` and compact, sync the rest, and read every current user, wallet and transaction."""
    use_utc(spark)
    sources = read_sources(spark, root, SYNCED)
    analytics, store = sync_folders(spark, "compacted")
    earlier = {name: df.filter(F.col("updated_at") <= F.lit(t).cast("timestamp")) if name in VERSIONED else df
               for name, df in sources.items()}
    sync_cycle(spark, earlier, analytics, store).collect()
    compact_analytics(spark, analytics, store).collect()
    sync_cycle(spark, sources, analytics, store).collect()
    return current_versions(spark, analytics, store)


def current_versions(spark: SparkSession, analytics: str, store: str) -> DataFrame:
    """``table_name``, ``record_id`` and ``updated_at`` of every current row of the versioned tables."""
    return reduce(DataFrame.unionByName, [
        current_table(spark, analytics, store, name).select(
            F.lit(name).alias("table_name"), F.col(SPECS[name].key[0]).alias("record_id"),
            cut_ms("updated_at").alias("updated_at")) for name in VERSIONED])


def delete_requests(audit_log: DataFrame) -> DataFrame:
    """Requested user deletions: audit rows whose action is 'delete' on table users."""
    return (audit_log.filter((F.lower(F.trim("action")) == "delete")
                             & (F.col("table_name") == "users")
                             & F.col("record_id").isNotNull())
                     .select(F.col("record_id").alias("user_id")).distinct())


def delete_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the audit log's user deletions with their wallets; write the new tables."""
    use_utc(spark)
    src = read_sources(spark, root, ("audit_log", "users", "wallets", "transactions", "alerts"))
    outcome, users_after, wallets_after = changes.cascade_delete(
        src["users"], src["wallets"], src["transactions"], src["alerts"],
        delete_requests(src["audit_log"]))
    out = fresh_dir(spark, "after-delete")
    write_table(users_after, f"{out}/users")
    write_table(wallets_after, f"{out}/wallets")
    return outcome


def audit_diff_job(spark: SparkSession, root: str, t1="2026-03-01 00:00:00",
                   t2="2026-06-01 00:00:00") -> DataFrame:
    """Audit records between the users table as it stood at ``t1`` and at ``t2``."""
    use_utc(spark)
    users = read_source(spark, root, "users")
    before = versions.snapshot_at(users, "user_id", "updated_at", t1)
    after = versions.snapshot_at(users, "user_id", "updated_at", t2)
    return changes.audit_diff(before, after, "user_id")


def audit_field_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per changed field of each update recorded in the audit log."""
    use_utc(spark)
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return changes.audit_field_changes(read_source(spark, root, "audit_log"))


# --- the same jobs in DuckDB SQL over the raw tables, for tests -------------------------

RECONCILE_COUNTS_SQL = """
WITH s AS (
  SELECT 'alerts' AS table_name, count(*) AS source_rows,
         count(*) AS target_rows FROM alerts
  UNION ALL SELECT 'merchants', count(DISTINCT merchant_id), count(*) FROM merchants
  UNION ALL SELECT 'transactions', count(DISTINCT transaction_id),
         count(DISTINCT (transaction_id, date_trunc('millisecond', updated_at))) FROM transactions
  UNION ALL SELECT 'users', count(DISTINCT user_id),
         count(DISTINCT (user_id, updated_at)) FROM users
  UNION ALL SELECT 'wallets', count(DISTINCT wallet_id),
         count(DISTINCT (wallet_id, updated_at)) FROM wallets
)
SELECT table_name, source_rows::BIGINT AS source_rows, target_rows::BIGINT AS target_rows,
       (target_rows - source_rows)::BIGINT AS difference
FROM s ORDER BY table_name
"""

COMPACT_TABLES_SQL = """
SELECT * FROM (
  SELECT 'alerts' AS table_name, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after FROM alerts
  UNION ALL SELECT 'transactions',
         count(DISTINCT (transaction_id, date_trunc('millisecond', updated_at))),
         count(DISTINCT (transaction_id, date_trunc('millisecond', updated_at))) FROM transactions
  UNION ALL SELECT 'users', count(DISTINCT (user_id, updated_at)),
         count(DISTINCT user_id) FROM users
  UNION ALL SELECT 'wallets', count(DISTINCT (wallet_id, updated_at)),
         count(DISTINCT wallet_id) FROM wallets
)
"""

READ_COMPACTED_TABLES_SQL = """
SELECT 'users' AS table_name, user_id AS record_id, date_trunc('millisecond', max(updated_at)) AS updated_at
FROM users GROUP BY user_id
UNION ALL SELECT 'wallets', wallet_id, date_trunc('millisecond', max(updated_at)) FROM wallets GROUP BY wallet_id
UNION ALL SELECT 'transactions', transaction_id, date_trunc('millisecond', max(updated_at))
FROM transactions GROUP BY transaction_id
"""

DELETE_USERS_SQL = """
WITH req AS (SELECT DISTINCT record_id AS user_id FROM audit_log
             WHERE lower(trim(action)) = 'delete' AND table_name = 'users' AND record_id IS NOT NULL),
lw AS (SELECT wallet_id, user_id FROM wallets
       QUALIFY row_number() OVER (PARTITION BY wallet_id ORDER BY updated_at DESC) = 1),
j AS (
  SELECT r.user_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id) THEN 'missing'
              WHEN EXISTS (SELECT 1 FROM transactions t WHERE t.user_id = r.user_id)
                OR EXISTS (SELECT 1 FROM alerts a WHERE a.user_id = r.user_id) THEN 'blocked'
              ELSE 'deleted' END AS outcome,
         (SELECT count(*) FROM lw WHERE lw.user_id = r.user_id) AS owned
  FROM req r)
SELECT user_id, outcome, (CASE WHEN outcome = 'deleted' THEN owned ELSE 0 END)::BIGINT AS wallets_removed
FROM j
"""

AUDIT_DIFF_SQL = """
WITH a AS (SELECT * FROM users WHERE updated_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1),
b AS (SELECT * FROM users WHERE updated_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1),
j AS (
  SELECT coalesce(a.user_id, b.user_id) AS user_id, a.user_id IS NOT NULL AS in_a,
         b.user_id IS NOT NULL AS in_b, a.updated_at AS old_updated_at, b.updated_at AS new_updated_at,
         list_filter([
           CASE WHEN a.country_code IS DISTINCT FROM b.country_code THEN 'country_code' END,
           CASE WHEN a.created_at IS DISTINCT FROM b.created_at THEN 'created_at' END,
           CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
           CASE WHEN a.full_name IS DISTINCT FROM b.full_name THEN 'full_name' END,
           CASE WHEN a.is_verified IS DISTINCT FROM b.is_verified THEN 'is_verified' END,
           CASE WHEN a.kyc_level IS DISTINCT FROM b.kyc_level THEN 'kyc_level' END,
           CASE WHEN a.last_login IS DISTINCT FROM b.last_login THEN 'last_login' END,
           CASE WHEN a.registration_date IS DISTINCT FROM b.registration_date THEN 'registration_date' END,
           CASE WHEN a.risk_score IS DISTINCT FROM b.risk_score THEN 'risk_score' END,
           CASE WHEN a.username IS DISTINCT FROM b.username THEN 'username' END
         ], lambda x: x IS NOT NULL) AS changed
  FROM a FULL OUTER JOIN b ON a.user_id = b.user_id)
SELECT user_id,
       CASE WHEN NOT in_a THEN 'INSERT' WHEN NOT in_b THEN 'DELETE' ELSE 'UPDATE' END AS action,
       CASE WHEN in_a AND in_b THEN changed ELSE []::VARCHAR[] END AS changed_columns,
       old_updated_at, new_updated_at
FROM j WHERE NOT (in_a AND in_b) OR len(changed) > 0
"""


def upsert_table(spark: SparkSession, base: DataFrame, changes_df: DataFrame, key: str,
                 as_of, out_path: str) -> DataFrame:
    """Merge ``changes_df`` into ``base`` on ``key``, write the merged table to
    ``out_path``, and return it read back with its ``action`` column."""
    merged = changes.apply_updates(base, changes_df, key, as_of)
    write_table(merged, out_path)
    return read_table(spark, out_path)
