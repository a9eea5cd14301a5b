"""Incremental extraction of versioned source rows.

A cursor is the pair (version time, key) of the last row taken. Rows strictly
after it in that lexicographic order are candidates, so versions that share
one timestamp across a page boundary are neither lost nor repeated. The
cursor's time bound is also given as a plain ``>=`` conjunct, which Parquet
and JDBC sources can push into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def after_cursor(df: DataFrame, cursor, ts: str, key: str) -> DataFrame:
    """Rows whose (ts, key) is strictly after ``cursor``; ``None`` admits all."""
    if cursor is None:
        return df
    t, k = cursor
    t = F.lit(t).cast("timestamp")
    return df.filter((F.col(ts) >= t) & ((F.col(ts) > t) | (F.col(key) > F.lit(k))))


def next_page_keys(df: DataFrame, ts: str, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct (ts, key) pairs: a top-n over two columns."""
    return df.select(ts, key).distinct().orderBy(ts, key).limit(n)


def paged_extract(df: DataFrame, cursor, n: int, ts: str = "updated_at",
                  key: str = "transaction_id") -> DataFrame:
    """One page of distinct versions after ``cursor``, oldest first, with ``page_rank``.

    The page's keys, at most ``n``, pick the full rows; the planner broadcasts them
    if they are few. The ranking runs over the page alone.
    """
    candidates = after_cursor(df, cursor, ts, key)
    keys = next_page_keys(candidates, ts, key, n)
    rows = (candidates.join(keys, [ts, key], "left_semi")
                      .dropDuplicates([key, ts]).select(*df.columns))
    w = Window.orderBy(ts, key)
    return rows.withColumn("page_rank", F.row_number().over(w).cast("int"))


def page_cursor(page: DataFrame, ts: str = "updated_at", key: str = "transaction_id"):
    """The (ts, key) of the page's last row, or ``None`` for an empty page."""
    last = page.agg(F.max(F.struct(ts, key)).alias("m")).first()["m"]
    return None if last is None else (last[0], last[1])


def next_cursor(batch: DataFrame, ts: str = "updated_at", key: str = "transaction_id"):
    """High-water mark (ts, key) of a batch, taken at full precision."""
    return page_cursor(batch, ts, key)


def initial_load(df: DataFrame, limit: int | None = None, ts: str = "updated_at",
                 key: str = "transaction_id") -> DataFrame:
    """The first read of a table: everything, or with ``limit`` the first page
    in cursor order, so that later pages continue exactly where it ends."""
    if limit is None:
        return df
    return paged_extract(df, None, limit, ts, key).drop("page_rank")


def incremental_extract(df: DataFrame, cursor, limit: int | None = None, ts: str = "updated_at",
                        key: str = "transaction_id") -> DataFrame:
    """Rows strictly after ``cursor`` in (ts, key) order; with ``limit``, only the
    first page of them (distinct versions, oldest first)."""
    if limit is None:
        return after_cursor(df, cursor, ts, key)
    return paged_extract(df, cursor, limit, ts, key).drop("page_rank")
