"""Writing analytics tables.

Tables are Parquet with ZSTD and UTC-microsecond timestamps. The transaction
history is laid out by month of creation (``yyyymm``) and sorted within each
file by user, time and id, so a time-range read prunes whole months and the
row-group statistics skip most of the rest. Batches are appended into their
own sub-folder named by batch id, so a retried batch overwrites only its own
output and a reader never sees half a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.columns import yyyymm

PARQUET_OPTIONS = {"compression": "zstd"}


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ZSTD Parquet at ``path`` and return the path."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    w = df.write.mode(mode).options(**PARQUET_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def write_partitioned(df: DataFrame, path: str, month_of: str = "created_at",
                      sort_by: tuple[str, ...] = ("user_id", "created_at", "transaction_id"),
                      mode: str = "overwrite") -> str:
    """Lay a table out by month of ``month_of`` and sort rows within each file.

    Rows are range-partitioned on (month, sort key) so that each task writes
    one contiguous, sorted slice of one month; a hot user is split over many
    tasks by the sort key's later columns.
    """
    laid = (df.withColumn("yyyymm", yyyymm(month_of))
              .repartitionByRange("yyyymm", *sort_by)
              .sortWithinPartitions("yyyymm", *sort_by))
    return write_table(laid, path, mode=mode, partition_by=["yyyymm"])


def append_batch(df: DataFrame, root: str, table: str, batch_id: int, columns: list[str]) -> str:
    """Write one batch of ``table`` into its own folder ``batch=<id>``.

    Rewriting the same batch id replaces that folder only.
    """
    path = f"{root.rstrip('/')}/{table}/batch={int(batch_id):012d}"
    write_table(df.select(*columns), path, mode="overwrite")
    return path
