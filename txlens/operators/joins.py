"""Joins along the source's foreign keys.

Dimensions are always read at their latest version first, or old versions
would multiply the fact rows. Facts join dimensions with left joins so that
the missing user 0 and dangling ids survive. No side is broadcast by a hint:
the planner does so when a side's measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.columns import rounded_mean
from txlens.functions.skew import dealt
from txlens.operators import versions
from txlens.operators.normalize import distinct_versions, normalize_rows

DEC28 = T.DecimalType(28, 2)


def _with_owner(tx: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    u = users.select("user_id", F.col("country_code").alias("user_country_code"), "kyc_level")
    w = wallets.select(F.col("wallet_id").alias("from_wallet_id"), "wallet_type")
    return tx.join(dealt(u), "user_id", "left").join(dealt(w), "from_wallet_id", "left")


def enrich_transactions(tx: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    """Each transaction with its user's country and KYC level and its sending
    wallet's type; NULL where the user or wallet does not exist."""
    facts = tx.select("transaction_id", "user_id", "from_wallet_id", "usd_amount")
    return _with_owner(facts, users, wallets).select(
        "transaction_id", "user_id", "from_wallet_id", "usd_amount",
        "user_country_code", "kyc_level", "wallet_type")


def kyc_exposure(tx: DataFrame, users: DataFrame, wallets: DataFrame) -> DataFrame:
    """Count, volume, flags and mean risk per (KYC level, wallet type); NULL is a group."""
    facts = tx.select("user_id", "from_wallet_id", "usd_amount", "is_flagged", "risk_score")
    return (_with_owner(facts, users, wallets)
            .groupBy("kyc_level", "wallet_type")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.sum("usd_amount").cast(DEC28).alias("total_volume"),
                 F.sum("is_flagged").cast("bigint").alias("flagged_count"),
                 rounded_mean("risk_score", 10).alias("avg_risk")))


def groups_per_transaction(pairs: DataFrame, *groups: str) -> DataFrame:
    """Distinct (transaction, group) rows, hash-partitioned on ``transaction_id``.

    Each transaction's groups are gathered as a set: the partial aggregate
    drops repeated links before the shuffle, even when one transaction holds
    most of them, and a set never exceeds the catalogue's distinct groups.
    The result stays partitioned on ``transaction_id``, so its join with the
    current view, which is partitioned on the same key, adds no shuffle.
    """
    gathered = pairs.groupBy("transaction_id").agg(F.collect_set(F.struct(*groups)).alias("_g"))
    return (gathered.select("transaction_id", F.explode("_g").alias("_g"))
                    .select("transaction_id", *[F.col(f"_g.{g}").alias(g) for g in groups]))


def merchant_exposure(tx: DataFrame, links: DataFrame, merchants: DataFrame) -> DataFrame:
    """Payment count, volume and flags per merchant category and risk level.

    A transaction linked twice within a group counts once; linked to
    merchants in two groups, it counts in both. Links are reduced to distinct
    (transaction, group) pairs before they meet the transactions.
    """
    m = merchants.select("merchant_id", "merchant_category", "risk_level")
    pairs = (links.filter(F.col("transaction_id").isNotNull() & F.col("merchant_id").isNotNull())
                  .select("transaction_id", "merchant_id")
                  .join(m, "merchant_id", "inner")
                  .select("transaction_id", "merchant_category", "risk_level"))
    pairs = groups_per_transaction(pairs, "merchant_category", "risk_level")
    facts = tx.select("transaction_id", "usd_amount", "is_flagged")
    return (pairs.join(facts, "transaction_id", "inner")
                 .groupBy("merchant_category", "risk_level")
                 .agg(F.count(F.lit(1)).alias("tx_count"),
                      F.sum("usd_amount").cast(DEC28).alias("total_volume"),
                      F.sum("is_flagged").cast("bigint").alias("flagged_count")))


def merchant_risk_trend(tx: DataFrame, links: DataFrame, merchants: DataFrame) -> DataFrame:
    """Weekly payment count, volume and flagged share per merchant risk level.

    A week starts on Monday (UTC) of the transaction's creation time; a
    transaction without one falls in the NULL week. A transaction paid to two
    merchants of the same risk level counts once for that level.
    """
    m = merchants.select("merchant_id", "risk_level")
    pairs = (links.filter(F.col("transaction_id").isNotNull() & F.col("merchant_id").isNotNull())
                  .select("transaction_id", "merchant_id")
                  .join(m, "merchant_id", "inner")
                  .select("transaction_id", "risk_level"))
    pairs = groups_per_transaction(pairs, "risk_level")
    facts = tx.select("transaction_id",
                      F.date_trunc("week", "created_at").cast("date").alias("week_start"),
                      "usd_amount", "is_flagged")
    return (pairs.join(facts, "transaction_id", "inner")
                 .groupBy("week_start", "risk_level")
                 .agg(F.count(F.lit(1)).alias("tx_count"),
                      F.sum("usd_amount").cast(DEC28).alias("total_volume"),
                      F.sum("is_flagged").cast("bigint").alias("flagged_count"))
                 .withColumn("flagged_share",
                             F.col("flagged_count").cast("double") / F.col("tx_count")))


def alert_details(alerts: DataFrame, tx: DataFrame, users: DataFrame) -> DataFrame:
    """Each alert with its transaction's amount and risk and its user's KYC level.

    Transactions are the large side and come dealt by their id, so only alerts move to them.
    """
    t = tx.select("transaction_id", "usd_amount", "risk_score")
    u = users.select("user_id", "kyc_level")
    return (alerts.select("alert_id", "alert_type", "severity", "status", "transaction_id",
                          "user_id")
                  .join(t, "transaction_id", "left")
                  .join(dealt(u), "user_id", "left")
                  .select("alert_id", "alert_type", "severity", "status", "transaction_id",
                          "usd_amount", "risk_score", "kyc_level"))


def shared_devices(tx: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices behind transactions of at least two known users, as a fraud-ring signal.

    ``devices`` has a row for each time that a ``device_key`` was recognised behind a
    transaction; repeats count once. Per device: users but for the missing user 0,
    transactions and flagged transactions.
    """
    links = (devices.select("device_key", "transaction_id")
                    .filter("device_key IS NOT NULL AND transaction_id IS NOT NULL").distinct())
    known = F.when(F.col("user_id") != 0, F.col("user_id"))
    # one row per device and user first, so that a device with most rows is combined before the shuffle
    return (links.join(tx.select("transaction_id", "user_id", "is_flagged"), "transaction_id")
                 .groupBy("device_key", known.alias("user_id"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("is_flagged").alias("flagged"))
                 .groupBy("device_key")
                 .agg(F.count("user_id").alias("user_count"), F.sum("n").alias("tx_count"),
                      F.sum("flagged").cast("bigint").alias("flagged_count"))
                 .filter("user_count >= 2"))


def kyc_at_transaction(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """The KYC level and verification each user had when a transaction was made.

    Takes all source versions of both tables. Each user version is in force until the
    next one, so a transaction meets one version at most; without any, the user's columns
    are NULL. Times are compared in microseconds, so later versions never change a row.
    """
    latest = versions.latest_version(transactions, "transaction_id", "updated_at")
    tx = normalize_rows(latest.withColumn("_made", F.col("created_at")), "transactions", keep=("_made",))
    until = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    history = (distinct_versions(users, "users")
               .withColumn("_from", F.col("updated_at")).withColumn("_until", until))
    history = normalize_rows(history, "users", keep=("_from", "_until")).select(
        F.col("user_id").alias("_user"), "kyc_level", "is_verified", F.col("updated_at").alias("kyc_since"),
        "_from", "_until")
    in_force = ((F.col("user_id") == F.col("_user")) & (F.col("_made") >= F.col("_from"))
                & (F.col("_until").isNull() | (F.col("_made") < F.col("_until"))))
    return tx.join(dealt(history), in_force, "left").select(
        "transaction_id", "user_id", "usd_amount", "kyc_level", "is_verified", "kyc_since")
