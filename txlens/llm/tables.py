"""Reading the corpus tables, and small building blocks the corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.session import fresh_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread instead of a rerun, and
    values that depend on partitioning stay as they are. The files stay in the
    shared scratch folder, since results may still be read from them.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def even(df: DataFrame) -> DataFrame:
    """Deal the small side of a join anew, row by row.

    With a shuffle of its own on each side, adaptive execution can split a
    partition that holds one very frequent key.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def numbered(df: DataFrame, order: list, column: str = "position") -> DataFrame:
    """Add a gapless position from 0 in ``order``, without sorting in one task.

    Rows are sorted in ranges; only the ranges' row counts reach the driver.
    """
    part = F.shiftright("_row", 33)
    rows = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    counts = sorted((r[0], r[1]) for r in rows.groupBy(part.alias("part")).count().collect())
    starts, total = {}, 0
    for number, count in counts:
        starts[number] = total
        total += count
    if not starts:
        return rows.withColumn(column, F.lit(0).cast("long")).drop("_row")
    start = df.sparkSession.createDataFrame(list(starts.items()), "_part int, _start long")
    return (rows.withColumn("_part", part.cast("int")).join(F.broadcast(start), "_part")
                .withColumn(column, F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
                .drop("_row", "_part", "_start"))


def by_size(frames: Iterator[pd.DataFrame], column: str, limit: int) -> Iterator[pd.DataFrame]:
    """Cut frames so that ``column`` holds about ``limit`` characters at a time, or one row."""
    for frame in frames:
        sizes = [len(text) if isinstance(text, str) else 0 for text in frame[column]]
        for _, part in frame.groupby(np.cumsum(sizes) // limit, sort=False):
            yield part
