"""Machine-learning features over current transactions.

Per-user and per-country statistics are grouped aggregates joined back on
their key rather than window functions over the key: an aggregate combines
on the map side, so a user or country holding a third of all rows never
lands in a single task. Adaptive execution broadcasts the aggregate when its
measured size is small and falls back to a sort-merge join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.columns import country, epoch_ms
from txlens.functions.skew import dealt
from txlens.operators.detect import user_amount_stats

DEC28 = T.DecimalType(28, 2)


def export_features(tx: DataFrame) -> DataFrame:
    """The model's input table, values as normalized, the flag as ``label``."""
    return tx.select("transaction_id", "user_id", "usd_amount", "risk_score",
                     F.col("is_flagged").alias("label"), "country_code", "transaction_type")


def split_hash_bucket(key, seed: int = 0) -> F.Column:
    """A repeatable uniform number in [0, 1) from ``seed`` and a row key.

    The first 8 hex digits of ``md5('<seed>:<key>')``, over 16**8. It depends on
    nothing but seed and key, so a row keeps its side in any subset or
    superset of the rows, and DuckDB can compute the same value.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))


def train_test_split(df: DataFrame, key: str = "transaction_id", test_size: float = 0.3,
                     seed: int = 0) -> DataFrame:
    """``df`` with ``split`` 'test' for about ``test_size`` of the rows, else 'train'."""
    return df.withColumn("split", F.when(split_hash_bucket(key, seed) < F.lit(test_size),
                                         F.lit("test")).otherwise(F.lit("train")))


def amount_vs_baseline(tx: DataFrame) -> DataFrame:
    """Each transaction's USD amount as a ratio to, and z-score against, its user's mean."""
    stats = user_amount_stats(tx)
    amount = F.col("usd_amount").cast("double")
    return (tx.select("transaction_id", "user_id", "usd_amount")
              .join(dealt(stats), "user_id", "left")
              .select("transaction_id", "user_id", "usd_amount", "avg_amount", "std_amount",
                      F.when(F.col("avg_amount") != 0, amount / F.col("avg_amount"))
                       .alias("amount_ratio"),
                      F.when(F.col("std_amount") != 0,
                             (amount - F.col("avg_amount")) / F.col("std_amount"))
                       .alias("amount_zscore")))


def daily_frequency(tx: DataFrame) -> DataFrame:
    """Per user: transactions, distinct active UTC days, and transactions per active day.

    Distinct days come from a (user, day) pre-aggregation, which is at most
    one row per user and day however busy the user is.
    """
    per_day = (tx.filter(F.col("created_at").isNotNull())
                 .groupBy("user_id", F.to_date("created_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("user_id")
                   .agg(F.sum("n").cast("bigint").alias("tx_count"),
                        F.count(F.lit(1)).cast("bigint").alias("active_days"))
                   .withColumn("tx_per_active_day",
                               F.col("tx_count") / F.col("active_days")))


def time_since_last(tx: DataFrame) -> DataFrame:
    """Seconds since the same user's previous transaction (by time, then id).

    A user's rows are windowed per (user, UTC hour) so that a hot user spreads
    over its active hours. The first row of an hour takes its predecessor
    from a per-(user, hour) summary: the last time of the user's latest
    earlier active hour, found with a window over those summaries, which hold
    one row per active hour.
    """
    timed = (tx.filter(F.col("created_at").isNotNull())
               .select("transaction_id", "user_id", "created_at",
                       F.date_trunc("hour", "created_at").alias("_bucket")))
    w = Window.partitionBy("user_id", "_bucket").orderBy("created_at", "transaction_id")
    within = timed.withColumn("_prev", F.lag("created_at").over(w))
    last_of_bucket = (timed.groupBy("user_id", "_bucket")
                           .agg(F.max("created_at").alias("_last")))
    wb = Window.partitionBy("user_id").orderBy("_bucket")
    prev_bucket_last = last_of_bucket.select("user_id", "_bucket",
                                             F.lag("_last").over(wb).alias("_prev_bucket_last"))
    joined = within.join(prev_bucket_last, ["user_id", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    seconds = (epoch_ms("created_at") - epoch_ms(prev)) / F.lit(1000.0)
    return joined.select("transaction_id", "user_id", "created_at",
                         seconds.cast("double").alias("seconds_since_prev"))


def country_risk_stats(tx: DataFrame) -> DataFrame:
    """Per cleaned country code: mean risk score and flagged share."""
    return (tx.groupBy(country("country_code").alias("country"))
              .agg(F.avg(F.col("risk_score").cast("double")).alias("country_avg_risk"),
                   F.avg(F.col("is_flagged").cast("double")).alias("country_flag_rate")))


def country_risk(tx: DataFrame) -> DataFrame:
    """Each transaction with its country's mean risk score and flagged rate."""
    stats = country_risk_stats(tx)
    return (tx.select("transaction_id", country("country_code").alias("country"))
              .join(stats, "country", "left")
              .select("transaction_id", "country", "country_avg_risk", "country_flag_rate"))


def wallet_connections(tx: DataFrame) -> DataFrame:
    """Per wallet: distinct counterparties and USD volume, sent and received.

    A sent edge goes to ``to_wallet_id`` when it is not 0, else to a non-empty
    ``to_address``; a wallet id and an address are different counterparties.
    Both sides are grouped separately and joined on wallet_id.
    """
    counterparty = (F.when(F.col("to_wallet_id") != 0,
                           F.concat(F.lit("w:"), F.col("to_wallet_id").cast("string")))
                     .when(F.col("to_address") != "", F.concat(F.lit("a:"), F.col("to_address"))))
    sent = (tx.filter(F.col("from_wallet_id") != 0)
              .select(F.col("from_wallet_id").alias("wallet_id"),
                      counterparty.alias("_cp"), "usd_amount")
              .filter(F.col("_cp").isNotNull()))
    out_side = sent.groupBy("wallet_id").agg(
        F.count_distinct("_cp").alias("out_counterparties"),
        F.sum("usd_amount").cast(DEC28).alias("out_volume"))
    received = (tx.filter((F.col("to_wallet_id") != 0) & (F.col("from_wallet_id") != 0))
                  .select(F.col("to_wallet_id").alias("wallet_id"), "from_wallet_id", "usd_amount"))
    in_side = received.groupBy("wallet_id").agg(
        F.count_distinct("from_wallet_id").alias("in_counterparties"),
        F.sum("usd_amount").cast(DEC28).alias("in_volume"))
    zero = F.lit(0).cast(DEC28)
    return (out_side.join(in_side, "wallet_id", "full_outer")
                    .select("wallet_id",
                            F.coalesce("out_counterparties", F.lit(0)).cast("bigint")
                             .alias("out_counterparties"),
                            F.coalesce("out_volume", zero).alias("out_volume"),
                            F.coalesce("in_counterparties", F.lit(0)).cast("bigint")
                             .alias("in_counterparties"),
                            F.coalesce("in_volume", zero).alias("in_volume")))


def transaction_features(tx: DataFrame) -> DataFrame:
    """One feature row per transaction: amount versus baseline, time since last,
    the user's daily frequency, the country's risk, and the label."""
    base = amount_vs_baseline(tx).select("transaction_id", "user_id", "usd_amount",
                                         "amount_ratio", "amount_zscore")
    since = time_since_last(tx).select("transaction_id", "seconds_since_prev")
    freq = daily_frequency(tx).select("user_id",
                                      F.col("tx_per_active_day").alias("user_tx_per_active_day"))
    crisk = country_risk(tx).select("transaction_id", "country_avg_risk", "country_flag_rate")
    label = tx.select("transaction_id", F.col("is_flagged").alias("label"))
    return (base.join(since, "transaction_id", "left")
                .join(dealt(freq), "user_id", "left")
                .join(crisk, "transaction_id", "left")
                .join(label, "transaction_id", "left")
                .select("transaction_id", "user_id", "usd_amount", "amount_ratio",
                        "amount_zscore", "seconds_since_prev", "user_tx_per_active_day",
                        "country_avg_risk", "country_flag_rate", "label"))
