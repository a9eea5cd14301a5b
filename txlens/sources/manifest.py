"""Which files make up a compacted table.

A manifest is one small record: the folders that hold the table's rows and the last
batch that went into them. Records are numbered and never changed; readers take the
latest. A job that rewrites a table first writes new folders, beside those in use, and
then one record. Until that record is there readers stay with the earlier files, so a job
that stops halfway changes nothing, and running queries keep the files they began with.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.sources.sinks import write_table

SCHEMA = "number long, through long, folders array<struct<month:int,path:string>>"


class Manifest(NamedTuple):
    number: int
    #: The last batch whose rows the folders hold; later ones are read beside them.
    through: int
    #: (month of creation as yyyymm or None, path), one for each part of the table.
    folders: list[tuple[int | None, str]]


def _children(spark: SparkSession, path: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in files.listStatus(folder)) if files.exists(folder) else []


def month_folders(spark: SparkSession, path: str) -> list[tuple[int | None, str]]:
    """The parts of a table that is laid out by month."""
    parts = [(child.rpartition("yyyymm=")[2], child) for child in _children(spark, path) if "/yyyymm=" in child]
    return [(int(month) if month.isdigit() else None, child) for month, child in parts]


def latest(spark: SparkSession, store: str, table: str) -> Manifest | None:
    """The manifest that readers of ``table`` follow, if it was ever compacted."""
    path = f"{store}/manifests/{table}"
    if not _children(spark, path):
        return None
    found = spark.read.schema(SCHEMA).parquet(path).orderBy(F.col("number").desc()).first()
    return found and Manifest(found.number, found.through, [tuple(f) for f in found.folders])


def publish(spark: SparkSession, store: str, table: str, through: int,
            folders: list[tuple[int | None, str]]) -> Manifest:
    """Switch readers of ``table`` to ``folders``, which must be written in full by now."""
    before = latest(spark, store, table)
    new = Manifest(before.number + 1 if before else 1, through, folders)
    write_table(spark.createDataFrame([tuple(new)], SCHEMA).coalesce(1),
                f"{store}/manifests/{table}/record={new.number:012d}")
    return new


def read_folders(spark: SparkSession, manifest: Manifest, schema, since: int | None = None) -> DataFrame:
    """The rows of a manifest's folders; with ``since``, without months before it."""
    paths = [path for month, path in manifest.folders if since is None or month is None or month >= since]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
