"""Normalization of source rows on their way into the analytics tables.

The sync fills a value when it is NULL *or* an exactly empty string, keeps
blanks, case and Unicode as they are, turns booleans into 0/1 integers, cuts
timestamps to whole milliseconds and drops the review and agent columns of
transactions. Each function is one ``select`` of built-in expressions and is
idempotent: normalizing a normalized row changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.columns import cut_ms, fill, flag01
from txlens.schemas import (ALERTS, MERCHANTS, NOW, SPECS, TRANSACTIONS, USERS, WALLETS,
                            TableSpec)

# Written beside each row: its version time before the cut to milliseconds.
SOURCE_VERSION = "_source_version"


def normalized_columns(spec: TableSpec, df: DataFrame) -> list[Column]:
    """The analytics-side projection of ``df`` for ``spec``."""
    types = {f.name: f.dataType for f in spec.schema.fields}
    out = []
    for c in spec.analytics_columns:
        if c in spec.flags:
            e = flag01(c)
        elif c in spec.fills:
            e = fill(c, spec.fills[c], types[c]).cast(types[c])
        elif isinstance(types[c], T.TimestampType):
            e = cut_ms(c)
        else:
            e = F.col(c)
        out.append(e.alias(c))
    return out


def normalize_rows(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalize every row as given, without removing copies.

    ``keep`` names extra columns of ``df`` to carry along unchanged.
    """
    spec = SPECS[table]
    return df.select(*normalized_columns(spec, df), *keep)


def distinct_versions(df: DataFrame, table: str) -> DataFrame:
    """Distinct versions of a versioned table (see :func:`_versions`)."""
    return _versions(df, SPECS[table])


def _versions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct versions: replayed copies once. Of two transaction versions in one
    millisecond only the later one stays (by full-precision version time)."""
    moment = cut_ms(spec.version) if spec is TRANSACTIONS else F.col(spec.version)
    w = Window.partitionBy(*spec.key, moment).orderBy(F.col(spec.version).desc())
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter("_rank = 1").drop("_rank"))


def versioned_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct versions, normalized, each with its uncut version time in ``SOURCE_VERSION``."""
    spec = SPECS[table]
    return normalize_rows(_versions(df, spec).withColumn(SOURCE_VERSION, F.col(spec.version)),
                          table, keep=(SOURCE_VERSION,))


def unwritten(rows: DataFrame, written: DataFrame, table: str) -> DataFrame:
    """``rows`` whose version ``written`` lacks; both carry ``SOURCE_VERSION``.

    A transaction version also counts as written if a later one of its millisecond is.
    """
    own, other = F.col(SOURCE_VERSION), F.col("_w")
    same = (cut_ms(SOURCE_VERSION) == F.col("_w_ms")) & (
        other >= own if table == "transactions" else other == own)
    for k in SPECS[table].key:
        same = same & (F.col(k) == F.col(f"_w_{k}"))
    return rows.join(written.select(
        F.col(SOURCE_VERSION).alias("_w"), cut_ms(SOURCE_VERSION).alias("_w_ms"),
        *[F.col(k).alias(f"_w_{k}") for k in SPECS[table].key]), same, "left_anti")


def later_in_millisecond(written: DataFrame) -> DataFrame:
    """Of written transaction versions in one millisecond, the later one."""
    w = Window.partitionBy("transaction_id", "updated_at").orderBy(F.col(SOURCE_VERSION).desc())
    return written.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def normalize_users(users: DataFrame) -> DataFrame:
    """Every distinct users version, normalized."""
    return normalize_rows(_versions(users, USERS), "users")


def normalize_wallets(wallets: DataFrame) -> DataFrame:
    """Every distinct wallets version, normalized."""
    return normalize_rows(_versions(wallets, WALLETS), "wallets")


def normalize_merchants(merchants: DataFrame) -> DataFrame:
    """The merchants snapshot, normalized row for row."""
    return normalize_rows(merchants, "merchants")


def normalize_transactions(transactions: DataFrame) -> DataFrame:
    """The analytics history: one normalized row per distinct transaction version."""
    return normalize_rows(_versions(transactions, TRANSACTIONS), "transactions")


def normalize_alerts(alerts: DataFrame) -> DataFrame:
    """The alerts snapshot, normalized row for row."""
    return normalize_rows(alerts, "alerts")


def apply_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Complete inserted rows that omit columns with the source's declared defaults.

    Only a column that is absent from ``df`` gets its default; a given NULL or
    empty value stays as given. Columns without a declared default that are
    omitted become NULL. ``as_of`` is the insert time used for time defaults.
    """
    spec = SPECS[table]
    types = {f.name: f.dataType for f in spec.schema.fields}
    present = set(df.columns)
    out = []
    for c in spec.columns:
        if c in present:
            out.append(F.col(c).cast(types[c]).alias(c))
            continue
        default = spec.insert_defaults.get(c)
        if default is None:
            e = F.lit(None)
        elif default == NOW:
            e = F.lit(as_of)
        else:
            e = F.lit(default)
        out.append(e.cast(types[c]).alias(c))
    return df.select(*out)
