"""Each user's transactions in order, cut into sequences for sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.columns import epoch_ms
from txlens.functions.skew import dealt


def in_user_order(tx: DataFrame) -> DataFrame:
    """Add ``position`` (from 0, by time and then id, without gaps) and ``seconds_since_prev``.

    Transactions are ordered within a user's hours; where an hour starts follows from a row
    per active hour. A user with very many transactions so spreads over many tasks.
    """
    timed = tx.filter("created_at is not null").withColumn("_hour", F.date_trunc("hour", "created_at"))
    hours = Window.partitionBy("user_id").orderBy("_hour")
    starts = (timed.groupBy("user_id", "_hour").agg(F.count("*").alias("_n"), F.max("created_at").alias("_last"))
                   .select("user_id", "_hour", (F.sum("_n").over(hours) - F.col("_n")).alias("_start"),
                           F.lag("_last").over(hours).alias("_before")))
    own = Window.partitionBy("user_id", "_hour").orderBy("created_at", "transaction_id")
    rows = (timed.withColumn("_rank", F.row_number().over(own)).withColumn("_prev", F.lag("created_at").over(own))
                 .join(dealt(starts), ["user_id", "_hour"]))
    seconds = (epoch_ms("created_at") - epoch_ms(F.coalesce("_prev", "_before"))) / F.lit(1000.0)
    return rows.withColumn("position", F.col("_start") + F.col("_rank") - 1).withColumn(
        "seconds_since_prev", seconds).drop("_hour", "_rank", "_prev", "_start", "_before")


def user_sequences(tx: DataFrame, length: int = 50) -> DataFrame:
    """One row per ``length`` consecutive transactions of a user; the last may have fewer."""
    item = F.struct("position", "transaction_id", "usd_amount", "seconds_since_prev", "is_flagged")
    rows = in_user_order(tx).groupBy("user_id", F.floor(F.col("position") / length).alias("sequence_no")).agg(
        F.array_sort(F.collect_list(item)).alias("items"))
    return rows.select(
        "user_id", "sequence_no", F.col("items.transaction_id").alias("transaction_ids"),
        F.col("items.usd_amount").alias("usd_amounts"), F.col("items.seconds_since_prev").alias("seconds_since_prev"),
        F.col("items.is_flagged").alias("labels"))
