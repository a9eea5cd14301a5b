"""Help for joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(df: DataFrame) -> DataFrame:
    """Deal the small side of a join anew, row by row.

    Adaptive execution splits a very frequent key only if each side of the join has a
    shuffle of its own; a side that comes out of a grouping on the same key has none.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
