"""Reading the transactions change feed as a stream.

The feed is a folder that receives Parquet files of source rows in arrival
order. It is read with the declared source schema, a bounded number of new
files per micro-batch, and no watermark: a row that arrives late is still
processed, whatever its timestamps say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.schemas import SPECS


def transactions_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The transactions feed under ``folder`` as a streaming DataFrame.

    Every micro-batch takes all new files unless ``files_per_trigger`` limits them.
    """
    reader = spark.readStream.schema(SPECS["transactions"].schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add ``arrival``, which orders rows as they arrived: by file, and by place in the file."""
    return stream.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path",
                                       "_metadata.row_index").alias("arrival"))


def run_stream(stream: DataFrame, process_batch, checkpoint: str, interval: str | None = "60 seconds",
               available_now: bool = False, name: str | None = None):
    """Start a ``foreachBatch`` query with a durable checkpoint.

    ``available_now`` processes everything present in the feed, in
    micro-batches, and stops; otherwise a batch starts every ``interval``.
    """
    w = stream.writeStream.foreachBatch(process_batch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    return w.start()


def run_with_retries(start, attempts: int = 3):
    """Run a stream to completion, restarting it from its checkpoint after a failure.

    ``start`` is a function returning a started ``StreamingQuery``. A failed
    micro-batch is not committed, so the restarted query retries it on its
    next trigger.
    """
    from pyspark.errors import StreamingQueryException
    last = None
    for _ in range(attempts):
        query = start()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException as e:
            last = e
    raise last
