"""Anomaly detectors over current transactions, and the combined report.

The row rules (large amount, high-risk country, round amount) are filters.
The z-score rule needs the user's mean and deviation, computed as a grouped
aggregate and joined back on user_id. The velocity rule counts a user's
transactions in a trailing window without putting a whole user into one
task: rows are split into (user, time bucket) groups as wide as the window,
and each group also receives its predecessor bucket's rows as context, so a
hot user spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.columns import country, epoch_ms, is_multiple_of
from txlens.functions.skew import dealt

HIT_COLUMNS = ["transaction_id", "user_id", "created_at", "usd_amount", "alert_type"]
HIGH_RISK_COUNTRIES = ("RU", "CN", "KP")


def _hits(df: DataFrame, alert_type: str) -> DataFrame:
    return df.select("transaction_id", "user_id", "created_at", "usd_amount",
                     F.lit(alert_type).alias("alert_type"))


def user_amount_stats(tx: DataFrame) -> DataFrame:
    """Per user: mean and population deviation of USD amount, as doubles."""
    return tx.groupBy("user_id").agg(
        F.avg(F.col("usd_amount").cast("double")).alias("avg_amount"),
        F.stddev_pop(F.col("usd_amount").cast("double")).alias("std_amount"))


def large_amount_flags(tx: DataFrame, threshold=10_000_000, z=None) -> DataFrame:
    """``tx`` with a boolean ``_large`` column for the large-amount rule."""
    rule = F.col("usd_amount") > F.lit(threshold)
    if z is None:
        return tx.withColumn("_large", F.coalesce(rule, F.lit(False)))
    stats = user_amount_stats(tx)
    zscore = (F.col("usd_amount").cast("double") - F.col("avg_amount")) / F.col("std_amount")
    joined = tx.join(dealt(stats), "user_id", "left")
    return (joined.withColumn("_large", F.coalesce(
                rule | ((F.col("std_amount") > 0) & (zscore > F.lit(float(z)))), F.lit(False)))
                  .drop("avg_amount", "std_amount"))


def large_amount_anomalies(tx: DataFrame, threshold=10_000_000, z=None) -> DataFrame:
    """Amount above ``threshold``, or with ``z`` set more than ``z`` deviations above
    the user's own mean."""
    return _hits(large_amount_flags(tx, threshold, z).filter("_large"), "large_transaction")


def geographic_anomalies(tx: DataFrame, countries=HIGH_RISK_COUNTRIES) -> DataFrame:
    """The transaction's country, trimmed and upper-cased, is on ``countries``."""
    return _hits(tx.filter(F.upper(F.trim("country_code")).isin(list(countries))),
                 "high_risk_country")


def round_amount_anomalies(tx: DataFrame, unit=10_000) -> DataFrame:
    """USD amount is a positive exact multiple of ``unit``."""
    return _hits(tx.filter(is_multiple_of("usd_amount", unit)), "round_amount")


def _interval_ms(within: str) -> int:
    from datetime import timedelta
    n, unit = within.split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(timedelta(seconds=float(n) * seconds).total_seconds() * 1000)


def trailing_counts(tx: DataFrame, within: str = "1 hour") -> DataFrame:
    """For each row with a time, the count of the same user's rows in
    ``[created_at - within, created_at]``, the row and its peers included.

    Exact: a row's window reaches back at most one bucket, and each bucket's
    group holds its own rows plus the previous bucket's rows as context.
    """
    width = _interval_ms(within)
    timed = (tx.filter(F.col("created_at").isNotNull())
               .withColumn("_t", epoch_ms("created_at"))
               .withColumn("_b", F.floor(F.col("_t") / F.lit(width))))
    own = timed.withColumn("_own", F.lit(True))
    context = (timed.select("user_id", "_t", (F.col("_b") + 1).alias("_b"))
                    .withColumn("_own", F.lit(False)))
    both = own.unionByName(context, allowMissingColumns=True)
    w = (Window.partitionBy("user_id", "_b").orderBy("_t")
               .rangeBetween(-width, 0))
    counted = both.withColumn("window_count", F.count(F.lit(1)).over(w))
    return counted.filter("_own").drop("_own", "_t", "_b")


def rapid_succession(tx: DataFrame, within: str = "1 hour", min_count: int = 5) -> DataFrame:
    """Transactions with at least ``min_count`` of the user's transactions in the
    trailing ``within``, themselves included."""
    counted = trailing_counts(tx, within)
    return _hits(counted.filter(F.col("window_count") >= min_count), "rapid_succession")


def split_payments(tx: DataFrame, limit=10_000, gap: str = "24 hours") -> DataFrame:
    """Runs of a user's transactions below ``limit`` that reach it together.

    In a run each transaction follows the one before by at most ``gap``. Those within one
    stretch of the clock as long as the gap always belong together, so they are summed up
    first; runs are then joined from one row per user and stretch, and a user with very many
    transactions costs no task more than others do.
    """
    width = _interval_ms(gap)
    stretch = F.floor(epoch_ms("created_at") / F.lit(width)).alias("_stretch")
    parts = (tx.filter(F.col("created_at").isNotNull() & (F.col("usd_amount") > 0) & (F.col("usd_amount") < limit))
               .groupBy("user_id", stretch)
               .agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
                    F.count("*").alias("tx_count"), F.sum("usd_amount").alias("total_amount")))
    in_order = Window.partitionBy("user_id").orderBy("_stretch")
    pause = epoch_ms("started_at") - epoch_ms(F.lag("ended_at").over(in_order))
    return (parts.withColumn("_starts", F.when(pause > width, 1).otherwise(0))
                 .withColumn("_run", F.sum("_starts").over(in_order))
                 .groupBy("user_id", "_run")
                 .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                      F.sum("tx_count").alias("tx_count"),
                      F.sum("total_amount").cast(T.DecimalType(28, 2)).alias("total_amount"))
                 .filter(F.col("total_amount") >= limit).drop("_run"))


def _tried(tx: DataFrame, rules: list[tuple[str, int, Column]]) -> DataFrame:
    """Hits and flagged hits of each (alert type, threshold, condition), counted in one pass."""
    flagged = F.col("is_flagged") == 1
    counts = [F.struct(F.lit(name).alias("alert_type"), F.lit(threshold).cast("bigint").alias("threshold"),
                       F.count_if(hit).alias("hits"), F.count_if(hit & flagged).alias("flagged_hits"))
              for name, threshold, hit in rules]
    return tx.agg(F.array(*counts).alias("_counts")).select(F.inline("_counts"))


def backtest_rules(tx: DataFrame, amounts=(100_000, 1_000_000, 10_000_000), units=(1_000, 10_000, 100_000),
                   min_counts=(3, 5, 10), within: str = "1 hour", countries=HIGH_RISK_COUNTRIES) -> DataFrame:
    """How well each alert rule finds flagged transactions, for several thresholds each.

    ``precision`` is the flagged share of a rule's hits, and ``recall`` its share of all
    flagged transactions; each is null where there is nothing to take a share of. The
    country rule has no threshold and shows 0.
    """
    row_rules = [("large_transaction", a, F.col("usd_amount") > a) for a in amounts]
    row_rules += [("round_amount", u, is_multiple_of("usd_amount", u)) for u in units]
    row_rules.append(("high_risk_country", 0, F.upper(F.trim("country_code")).isin(list(countries))))
    counted = trailing_counts(tx.select("user_id", "created_at", "is_flagged"), within)
    tried = _tried(tx, row_rules).unionByName(
        _tried(counted, [("rapid_succession", n, F.col("window_count") >= n) for n in min_counts]))
    flagged = tx.filter("is_flagged = 1").count()
    return (tried.withColumn("precision", F.col("flagged_hits") / F.nullif("hits", F.lit(0)))
                 .withColumn("recall", F.col("flagged_hits") / F.nullif(F.lit(flagged), F.lit(0))))


SEVERITY_BY_HITS = {1: "medium", 2: "high"}


def anomaly_report(tx: DataFrame, threshold=10_000_000, z=3, countries=HIGH_RISK_COUNTRIES,
                   unit=10_000, within="1 hour", min_count=5) -> DataFrame:
    """One row per transaction hit by any rule, with sorted reasons, combined type
    and severity (one reason medium, two high, more critical).

    The row rules are columns of one projection; the velocity rule comes from
    the bucketed trailing counts, joined back on transaction_id.
    """
    flagged = large_amount_flags(tx, threshold, z)
    velocity = (trailing_counts(tx.select("transaction_id", "user_id", "created_at"), within)
                .select("transaction_id",
                        (F.col("window_count") >= min_count).alias("_rapid")))
    joined = flagged.join(velocity, "transaction_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.upper(F.trim("country_code")).isin(list(countries)), F.lit("high_risk_country")),
        F.when(F.col("_large"), F.lit("large_transaction")),
        F.when(F.coalesce(F.col("_rapid"), F.lit(False)), F.lit("rapid_succession")),
        F.when(is_multiple_of("usd_amount", unit), F.lit("round_amount")),
    ))
    out = joined.select("transaction_id", "user_id", "created_at", "usd_amount",
                        F.array_sort(reasons).alias("reasons"))
    n = F.size("reasons")
    return (out.filter(n > 0)
               .select("transaction_id", "user_id", "created_at", "usd_amount",
                       F.when(n == 1, F.col("reasons")[0]).otherwise(F.lit("multiple_flags"))
                        .alias("alert_type"),
                       "reasons",
                       F.when(n == 1, F.lit("medium")).when(n == 2, F.lit("high"))
                        .otherwise(F.lit("critical")).alias("severity")))


def raise_alerts(report: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """New open alerts for report hits whose transaction has no alert of that type yet.

    Existing alert types are compared trimmed and lower-cased. The report has
    one row per transaction, so a new id is the greatest existing alert id
    plus the transaction id: unique, held by no existing alert, computed on
    the executors without any global ranking. A rerun after appending the
    new alerts finds them and adds nothing.
    """
    existing = (alerts.select("transaction_id",
                              F.lower(F.trim("alert_type")).alias("alert_type"))
                      .filter(F.col("transaction_id").isNotNull()).distinct())
    new = report.join(existing, ["transaction_id", "alert_type"], "left_anti")
    base = alerts.agg(F.coalesce(F.max("alert_id"), F.lit(0))).first()[0]
    return new.select((F.lit(base).cast("bigint") + F.col("transaction_id")).alias("alert_id"),
                      "transaction_id", "user_id", "alert_type", "severity",
                      F.lit("").alias("description"), F.lit("open").alias("status"),
                      F.lit(None).cast("bigint").alias("assigned_to"),
                      F.lit(as_of).cast("timestamp").alias("created_at"),
                      F.lit(None).cast("timestamp").alias("resolved_at"))
