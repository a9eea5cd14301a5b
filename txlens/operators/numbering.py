"""Gapless numbers for rows that are spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.session import fresh_dir


def numbered(df: DataFrame, order: list, column: str = "position") -> DataFrame:
    """Add a gapless position from 0 in ``order``, without sorting in one task.

    Rows are sorted in ranges and written, so that numbers stay as they are; only the
    ranges' row counts reach the driver.
    """
    spark, part = df.sparkSession, F.shiftright("_row", 33)
    path = fresh_dir(spark, "numbered")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
       .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.schema(df.schema.add("_row", "long")).parquet(path)
    starts, total = [], 0
    for number, count in sorted(map(tuple, rows.groupBy(part.cast("int").alias("part")).count().collect())):
        starts.append((number, total))
        total += count
    # as many rows as there were sorting tasks
    start = F.broadcast(spark.createDataFrame(starts, "_part int, _start long"))
    return (rows.withColumn("_part", part.cast("int")).join(start, "_part")
                .withColumn(column, F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
                .drop("_row", "_part", "_start"))
