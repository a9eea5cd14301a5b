"""Distinct active users over any period, from one small summary per day.

A summary is a HyperLogLog sketch of the day's users. It has at most about 16 KB, however
many users there are, and sketches of several days merge into that of the whole period.
The standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Logarithm of a sketch's number of registers.
PRECISION = 14


def daily_summaries(tx: DataFrame) -> DataFrame:
    """``day`` and the sketch ``users`` of its active users, for each day with a transaction."""
    return (tx.filter("created_at is not null").groupBy(F.to_date("created_at").alias("day"))
              .agg(F.hll_sketch_agg("user_id", PRECISION).alias("users")))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write each day's summary under ``path``; days that ``summaries`` lacks stay as they are."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("day").parquet(path))


def users_between(summaries: DataFrame, first, last) -> int:
    """About how many distinct users were active from day ``first`` to day ``last``, both included."""
    days = summaries.filter(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0


def trailing_users(summaries: DataFrame, lengths=(7, 30)) -> DataFrame:
    """For each date from the first to the last summary, the distinct users of the periods that end with it.

    There is one column ``users_<n>d`` for each number of days in ``lengths``.
    """
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("ago")
    merged = (summaries.select("day", "users", ago).withColumn("day", F.date_add("day", F.col("ago")))
                       .groupBy("day").agg(*[
                           F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("users"))))
                            .alias(f"users_{n}d") for n in lengths]))
    dates = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    return dates.join(merged, "day", "left").fillna(0)
