"""Versioned tables: latest version per key and point-in-time snapshots.

The source hands over every committed version of a row. Reports never read
all versions; they read the latest one per key. Rows equal in key and version
are replayed copies, so ties carry no information. ``row_number() == 1`` over
a key window lets Spark insert a partial ``WindowGroupLimit`` before the
shuffle on the key, which is high-cardinality and so not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.operators.normalize import normalize_rows


def latest_version(df: DataFrame, keys, version: str, tiebreak: list[str] | None = None) -> DataFrame:
    """Keep the row with the greatest ``version`` per key.

    ``tiebreak`` orders rows that share the version, greatest first (for
    example a batch id, so that the later batch wins).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(version).desc_nulls_last()] + [F.col(c).desc() for c in (tiebreak or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def snapshot_at(df: DataFrame, keys, version: str, as_of) -> DataFrame:
    """Per key, the latest version with ``version <= as_of``: the table as it stood then."""
    return latest_version(df.filter(F.col(version) <= F.lit(as_of).cast("timestamp")),
                          keys, version)


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Latest version of each transaction, normalized: the view reports read."""
    return normalize_rows(latest_version(transactions, "transaction_id", "updated_at"),
                          "transactions")


def current_users(users: DataFrame) -> DataFrame:
    """Latest version of each user, normalized."""
    return normalize_rows(latest_version(users, "user_id", "updated_at"), "users")


def current_wallets(wallets: DataFrame) -> DataFrame:
    """Latest version of each wallet, keyed on wallet_id alone: an owner change gives one row."""
    return normalize_rows(latest_version(wallets, "wallet_id", "updated_at"), "wallets")
