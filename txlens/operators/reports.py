"""Risk reports over the current transactions view.

Each report is a lazy DataFrame: filter, one grouping at most, and a top-k.
``orderBy(...).limit(k)`` directly after the projection plans as a
``TakeOrderedAndProject``, so only k rows per task reach the final merge.
Ties are broken by the row or group key, ascending, so every run returns the
same rows. Every status counts; the missing user 0 is a user like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.columns import rounded_mean

DEC28 = T.DecimalType(28, 2)


def _top(df: DataFrame, order, limit: int | None) -> DataFrame:
    df = df.orderBy(*order)
    return df if limit is None else df.limit(limit)


def high_risk_transactions(tx: DataFrame, threshold=70, limit: int | None = 10) -> DataFrame:
    """Transactions with risk score strictly above ``threshold``, riskiest first."""
    rows = (tx.filter(F.col("risk_score") > F.lit(threshold))
              .select("transaction_id", "user_id", "currency", "usd_amount", "risk_score",
                      "flag_reason", "created_at"))
    return _top(rows, [F.col("risk_score").desc(), F.col("transaction_id")], limit)


def large_transactions(tx: DataFrame, threshold=1_000_000, limit: int | None = 10) -> DataFrame:
    """Transactions with USD amount strictly above ``threshold``, largest first."""
    rows = (tx.filter(F.col("usd_amount") > F.lit(threshold))
              .select("transaction_id", "user_id", "currency", "usd_amount",
                      "transaction_type", "created_at"))
    return _top(rows, [F.col("usd_amount").desc(), F.col("transaction_id")], limit)


def user_stats(tx: DataFrame, limit: int | None = 10) -> DataFrame:
    """Per-user statistics for the most active users.

    Means are exact decimals rounded half up; the population deviation is a
    double rounded to 2 places.
    """
    agg = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_tx"),
        rounded_mean("usd_amount", 22).alias("avg_amount"),
        F.round(F.stddev_pop("usd_amount"), 2).alias("std_amount"),
        F.max("usd_amount").alias("max_amount"),
        F.sum("is_flagged").cast("bigint").alias("flagged_count"),
        rounded_mean("risk_score", 10).alias("avg_risk_score"),
    )
    return _top(agg, [F.col("total_tx").desc(), F.col("user_id")], limit)


def country_stats(tx: DataFrame, limit: int | None = 10) -> DataFrame:
    """Count, volume, mean risk and flags per the transaction's own country code."""
    agg = tx.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("usd_amount").cast(DEC28).alias("total_volume"),
        rounded_mean("risk_score", 10).alias("avg_risk"),
        F.sum("is_flagged").cast("bigint").alias("flagged_count"),
    )
    return _top(agg, [F.col("total_volume").desc(), F.col("country_code")], limit)


def overall_summary(tx: DataFrame) -> DataFrame:
    """One row: transactions, exact distinct users, volume, mean amount, flags, mean risk.

    With no rows the counts and the volume are 0 and the means NULL.
    """
    return tx.agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.count_distinct("user_id").alias("unique_users"),
        F.coalesce(F.sum("usd_amount"), F.lit(0)).cast(DEC28).alias("total_volume"),
        rounded_mean("usd_amount", 22).alias("avg_amount"),
        F.coalesce(F.sum("is_flagged"), F.lit(0)).cast("bigint").alias("flagged_tx"),
        rounded_mean("risk_score", 10).alias("avg_risk"),
    )


def velocity_anomalies(tx: DataFrame, as_of, lookback: str = "1 hour", min_count: int = 5) -> DataFrame:
    """Users with at least ``min_count`` transactions since ``as_of - lookback``.

    ``time_span`` counts epoch-second boundaries crossed between the first
    and the last transaction, so 00:00:00.9 to 00:00:01.1 spans 1 second.
    """
    since = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
    agg = (tx.filter(F.col("created_at") >= since)
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("tx_count"),
                  (F.unix_seconds(F.max("created_at")) - F.unix_seconds(F.min("created_at")))
                  .alias("time_span")))
    return agg.filter(F.col("tx_count") >= min_count).orderBy(F.col("tx_count").desc(), "user_id")


def user_baseline(tx: DataFrame) -> DataFrame:
    """Per-user behaviour baseline, unrounded and unlimited."""
    return tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(F.col("usd_amount").cast("double")).alias("avg_amount"),
        F.stddev_pop(F.col("usd_amount").cast("double")).alias("std_amount"),
        F.max("usd_amount").alias("max_amount"),
        F.avg(F.col("risk_score").cast("double")).alias("avg_risk"),
    )


def user_risk_drift(tx: DataFrame, start, split, end) -> DataFrame:
    """Change of each user's risk baseline from ``[start, split)`` to ``[split, end)``.

    One row per user with a transaction created in either period: count and
    mean risk score before and after, and ``risk_change`` (after minus
    before), NULL when the user was inactive in one period. Both periods come
    from one grouping on ``user_id`` with conditional aggregates, so a heavy
    user is combined map-side instead of being joined with itself.
    """
    t0, t1, t2 = (F.lit(v).cast("timestamp") for v in (start, split, end))
    created = F.col("created_at")
    before = (created >= t0) & (created < t1)
    after = (created >= t1) & (created < t2)
    risk = F.col("risk_score").cast("double")
    agg = (tx.filter((created >= t0) & (created < t2))
             .groupBy("user_id")
             .agg(F.count(F.when(before, F.lit(1))).alias("before_count"),
                  F.avg(F.when(before, risk)).alias("before_avg_risk"),
                  F.count(F.when(after, F.lit(1))).alias("after_count"),
                  F.avg(F.when(after, risk)).alias("after_avg_risk")))
    return agg.withColumn("risk_change", F.col("after_avg_risk") - F.col("before_avg_risk"))


def table_counts(counts: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, ordered by name.

    ``counts`` maps a table name to the DataFrame whose rows are counted; each
    count is a global aggregate, and the union stays one small result.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in sorted(counts.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two ``(table_name, row_count)`` tables; a side missing a table shows 0."""
    s = source.select("table_name", F.col("row_count").alias("source_rows"))
    t = target.select("table_name", F.col("row_count").alias("target_rows"))
    j = s.join(t, "table_name", "full_outer")
    return (j.select("table_name",
                     F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                     F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"))
             .withColumn("difference", F.col("target_rows") - F.col("source_rows"))
             .orderBy("table_name"))


def hourly_report(hourly: DataFrame, day) -> DataFrame:
    """One UTC day of the hourly rollup, newest hour first.

    The day is a range on ``hour`` so that it reaches the Parquet reader as a
    pushed filter.
    """
    start = F.lit(day).cast("date").cast("timestamp")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")
    return (hourly.filter((F.col("hour") >= start) & (F.col("hour") < end))
                  .orderBy(F.col("hour").desc()))


# Age buckets of open alerts: (label, upper bound in days, exclusive); the last is open-ended.
BACKLOG_AGES = (("under_1d", 1), ("1d_to_7d", 7), ("7d_to_30d", 30), ("over_30d", None))


def alert_backlog(alerts: DataFrame, as_of) -> DataFrame:
    """Open and investigating alerts at ``as_of`` by severity and age bucket.

    An alert resolved only after ``as_of`` was still pending then. Status and
    severity are compared trimmed and lower-cased; alerts created
    after ``as_of`` or without a creation time are left out. Per (severity,
    age bucket): the count and the oldest creation time.
    """
    now = F.lit(as_of).cast("timestamp")
    age_days = (F.unix_micros(now) - F.unix_micros(F.col("created_at"))) / F.lit(86_400_000_000)
    bucket = None
    for label, bound in BACKLOG_AGES:
        if bound is None:
            bucket = bucket.otherwise(F.lit(label))
        elif bucket is None:
            bucket = F.when(age_days < bound, F.lit(label))
        else:
            bucket = bucket.when(age_days < bound, F.lit(label))
    unresolved = F.lower(F.trim("status")).isin("open", "investigating")
    pending = alerts.filter((unresolved | F.coalesce(F.col("resolved_at") > now, F.lit(False)))
                            & F.col("created_at").isNotNull() & (F.col("created_at") <= now))
    return (pending.groupBy(F.lower(F.trim("severity")).alias("severity"), bucket.alias("age_bucket"))
                   .agg(F.count(F.lit(1)).alias("alert_count"),
                        F.min("created_at").alias("oldest_created_at")))


def alert_resolution(alerts: DataFrame, sla_hours: float = 24.0) -> DataFrame:
    """How alerts get closed, per alert type and severity.

    Severity is compared trimmed and lower-cased. An alert counts as closed
    when it has a resolution time no earlier than its creation; per group:
    all alerts, closed ones, false positives, mean and longest hours to
    close, and closed alerts that met ``sla_hours``.
    """
    hours = ((F.unix_micros(F.col("resolved_at")) - F.unix_micros(F.col("created_at")))
             / F.lit(3_600_000_000.0))
    closed = (F.col("created_at").isNotNull() & F.col("resolved_at").isNotNull()
              & (F.col("resolved_at") >= F.col("created_at")))
    close_hours = F.when(closed, hours)
    return (alerts.groupBy("alert_type", F.lower(F.trim("severity")).alias("severity"))
                  .agg(F.count(F.lit(1)).alias("alert_count"),
                       F.count(close_hours).alias("closed_count"),
                       F.count(F.when(F.lower(F.trim("status")) == "false_positive", F.lit(1)))
                        .alias("false_positive_count"),
                       F.avg(close_hours).alias("avg_hours_to_close"),
                       F.max(close_hours).alias("max_hours_to_close"),
                       F.count(F.when(close_hours <= sla_hours, F.lit(1)))
                        .alias("closed_within_sla")))


def wallet_holdings(wallets: DataFrame) -> DataFrame:
    """Custody exposure per wallet type and currency over the current wallets.

    Per group: wallets, active wallets, the balance held in active wallets,
    the whole balance and the largest single balance. Sums stay exact
    decimals; the few groups are combined map-side before one small shuffle.
    """
    dec = T.DecimalType(38, 8)
    active = F.col("is_active") == 1
    return (wallets.groupBy("wallet_type", "currency")
                   .agg(F.count(F.lit(1)).alias("wallet_count"),
                        F.count(F.when(active, F.lit(1))).alias("active_wallets"),
                        F.coalesce(F.sum(F.when(active, F.col("balance"))).cast(dec),
                                   F.lit(0).cast(dec)).alias("active_balance"),
                        F.sum("balance").cast(dec).alias("total_balance"),
                        F.max("balance").alias("max_balance")))


def flag_reason_trend(tx: DataFrame) -> DataFrame:
    """Flagged transactions per week and flag reason, to see which rules drive review load.

    A week starts on Monday (UTC) of the creation time; a missing reason is
    the empty reason. Per group: flagged count, their USD volume and their
    mean risk score.
    """
    flagged = tx.filter(F.col("is_flagged") == 1)
    return (flagged.groupBy(F.date_trunc("week", "created_at").cast("date").alias("week_start"),
                            "flag_reason")
                   .agg(F.count(F.lit(1)).alias("flagged_count"),
                        F.sum("usd_amount").cast(DEC28).alias("flagged_volume"),
                        F.avg(F.col("risk_score").cast("double")).alias("avg_risk")))


def review_workload(latest: DataFrame) -> DataFrame:
    """Reviewed transactions per reviewer, to balance the analysts' work.

    ``latest`` holds each transaction's latest source version, since the analytics
    view leaves out who reviewed it and when. Per reviewer: reviewed transactions, the
    share flagged (an unknown flag counts as no) and the mean hours from creation to
    review over those with both times; a review dated before creation counts negative.
    """
    hours = (F.unix_micros("reviewed_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return (latest.filter(F.col("reviewed_by").isNotNull())
                  .groupBy("reviewed_by")
                  .agg(F.count(F.lit(1)).alias("reviewed_count"),
                       F.avg(F.coalesce(F.col("is_flagged"), F.lit(False)).cast("double")).alias("flagged_share"),
                       F.avg(hours).alias("avg_hours_to_review")))
