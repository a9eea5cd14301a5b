"""Time rollups and distribution summaries over current transactions.

Rollups group on a clock bucket (hour, or user and day), so the aggregate is
partial on the map side and the shuffle carries one row per bucket and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.columns import rounded_mean

DEC28 = T.DecimalType(28, 2)


def hourly_metrics(tx: DataFrame) -> DataFrame:
    """Per UTC clock hour: count, USD volume, flagged count and mean risk (half up)."""
    return (tx.filter(F.col("created_at").isNotNull())
              .groupBy(F.date_trunc("hour", "created_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("total_transactions"),
                   F.sum("usd_amount").cast(DEC28).alias("total_volume_usd"),
                   F.sum("is_flagged").cast("bigint").alias("flagged_transactions"),
                   rounded_mean("risk_score", 10).alias("avg_risk_score")))


def user_daily_stats(tx: DataFrame) -> DataFrame:
    """Per user and UTC day: count, sum, mean and max of USD amount, flags, mean risk."""
    return (tx.filter(F.col("created_at").isNotNull())
              .groupBy("user_id", F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("tx_count"),
                   F.sum("usd_amount").cast(DEC28).alias("total_usd"),
                   F.avg(F.col("usd_amount").cast("double")).alias("avg_usd"),
                   F.max("usd_amount").alias("max_usd"),
                   F.sum("is_flagged").cast("bigint").alias("flagged_count"),
                   F.avg(F.col("risk_score").cast("double")).alias("avg_risk")))


BANDS = ("normal", "medium", "high")


def risk_band(score) -> F.Column:
    """normal up to 30, medium above 30 up to 70, high above 70; NULL reads 0."""
    s = F.coalesce(score, F.lit(0))
    return (F.when(s <= 30, F.lit("normal"))
             .when(s <= 70, F.lit("medium"))
             .otherwise(F.lit("high")))


def risk_bands(tx: DataFrame) -> DataFrame:
    """Exactly three rows, one per band, with count and share of all transactions.

    One pass computes the three counts as conditional sums; the three output
    rows are then unpivoted from that single row, so empty bands show 0.
    """
    counts = tx.agg(*[F.coalesce(F.sum(F.when(risk_band(F.col("risk_score")) == b, 1)
                                        .otherwise(0)), F.lit(0)).cast("bigint").alias(b)
                      for b in BANDS])
    total = F.col(BANDS[0]) + F.col(BANDS[1]) + F.col(BANDS[2])
    rows = [F.struct(F.lit(b).alias("band"), F.col(b).alias("tx_count"),
                     F.when(total > 0, F.col(b) / total).cast("double").alias("share"))
            for b in BANDS]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_daily_users(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact count and a HyperLogLog++ estimate of distinct users.

    The sketch keeps a fixed-size state per day, so the shuffle stays small
    however many users a day has.
    """
    return (tx.filter(F.col("created_at").isNotNull())
              .groupBy(F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("tx_count"),
                   F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per currency: exact count and approximate p50, p90, p99 of USD amount.

    ``percentile_approx`` keeps a bounded quantile summary per group, with a
    rank error of at most 1/accuracy of the group size, and returns values
    that occur in the data.
    """
    q = F.percentile_approx("usd_amount", [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("currency")
              .agg(F.count(F.lit(1)).alias("tx_count"), q.alias("_q"))
              .select("currency", "tx_count",
                      F.col("_q")[0].cast(T.DecimalType(18, 2)).alias("p50"),
                      F.col("_q")[1].cast(T.DecimalType(18, 2)).alias("p90"),
                      F.col("_q")[2].cast(T.DecimalType(18, 2)).alias("p99")))
