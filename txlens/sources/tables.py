"""Opening source and analytics tables.

Tables are Parquet folders or files named after the table under a root path.
They are always read with their declared schema, so a new or renamed source
column can never silently change a report, and Catalyst can prune columns and
push filters straight into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txlens.schemas import SPECS


def table_path(root: str, table: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table (every stored row, as handed over) with its schema."""
    spec = SPECS[table]
    return spark.read.schema(spec.schema).parquet(table_path(root, table))


def read_sources(spark: SparkSession, root: str, tables=None) -> dict[str, DataFrame]:
    return {t: read_source(spark, root, t) for t in (tables or SPECS)}


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to ad-hoc SQL under their own table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def scan_table(spark: SparkSession, root: str, table: str, view: str | None = None) -> DataFrame:
    """Open a table for reports and ad-hoc SQL: read it with its schema and
    register it as a temporary view under its own name (or ``view``)."""
    df = read_source(spark, root, table)
    df.createOrReplaceTempView(view or table)
    return df


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of ``table``, by column name."""
    spec = SPECS[table]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_jdbc_source(spark: SparkSession, url: str, table: str, properties: dict,
                     partitions: int = 1, lower: int | None = None,
                     upper: int | None = None) -> DataFrame:
    """Read one source table over JDBC in ``partitions`` parallel key ranges.

    The key ranges split on the table's primary key between ``lower`` and
    ``upper``; the result is conformed to the declared schema, so a new
    source column is ignored and types never drift.
    """
    spec = SPECS[table]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partitions > 1 and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", spec.key[0])
                        .option("lowerBound", lower).option("upperBound", upper)
                        .option("numPartitions", partitions))
    return conform(reader.load(), table)
