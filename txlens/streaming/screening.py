"""Hold suspicious transactions for review as they arrive.

A model of which transactions get flagged is trained on past ones and stored with the
probability from which on a transaction is held. The stream scores each transaction once, on
the first version to arrive, from that version alone: later versions, which may tell how a
review ended, and replays change nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.operators import flagging, normalize
from txlens.sources.sinks import PARQUET_OPTIONS, read_table, write_table
from txlens.streaming.feed import run_stream
from txlens.streaming.jobs import EPOCH, _epoch_folder, _written_before

RESULT = "transaction_id long, probability double, held boolean"


def probabilities(model: PipelineModel, tx: DataFrame) -> DataFrame:
    """``transaction_id`` and ``probability`` of being flagged, in whole millionths."""
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(tx.select("transaction_id", *flagging.as_made())).select(
        "transaction_id", chance.alias("probability"))


def holding_threshold(scored: DataFrame, share: float) -> float:
    """The lowest probability from which on at most ``share`` of the rows are held.

    Rows are first counted per probability, of which there are a million at most. If too many
    rows share the highest one, none are held: the threshold is then above 1.
    """
    from_top = Window.orderBy(F.col("probability").desc())
    most = scored.count() * share
    held = scored.groupBy("probability").count().withColumn("held", F.sum("count").over(from_top))
    found = held.filter(F.col("held") <= most).agg(F.min("probability")).first()[0]
    return 2.0 if found is None else found


def train_screen(spark: SparkSession, tx: DataFrame, model_dir: str, share: float = 0.06, seed: int = 0) -> None:
    """Learn from the normalized transactions ``tx``, and store the model and its threshold in ``model_dir``."""
    known = tx.select("transaction_id", "usd_amount", "country_code", "transaction_type", "currency",
                      "is_flagged").checkpoint(eager=True)
    features = known.select("transaction_id", F.col("is_flagged").alias("label"), *flagging.as_made())
    flagging.fit_flag_model(features, seed, numbers=["amount"]).write().overwrite().save(f"{model_dir}/model")
    # a model just fitted holds on to its session, and can't be sent to executors once that has observed a query
    model = PipelineModel.load(f"{model_dir}/model")
    threshold = holding_threshold(probabilities(model, known), share)
    write_table(spark.createDataFrame([(threshold,)], "threshold double"), f"{model_dir}/threshold")


def screen_arrivals(spark: SparkSession, stream: DataFrame, model_dir: str, screened: str, checkpoint: str, cutoff,
                    interval: str | None = "60 seconds", available_now: bool = False):
    """Score each transaction created since ``cutoff`` once, and write it to ``screened``.

    ``stream`` has the source's columns and ``arrival``. Each micro-batch writes a folder of
    its own, which a retry replaces. Earlier results are sorted by id, and only those within
    the batch's range of ids are read to leave out transactions that have been scored.
    """
    model = PipelineModel.load(f"{model_dir}/model")
    threshold = read_table(spark, f"{model_dir}/threshold").first()[0]
    earliest = Window.partitionBy("transaction_id").orderBy("arrival")

    def process(batch: DataFrame, epoch_id: int) -> None:
        first = (batch.filter(F.col("created_at") >= F.lit(cutoff).cast("timestamp"))
                      .withColumn("_rank", F.row_number().over(earliest)).filter("_rank = 1"))
        rows = normalize.normalize_rows(first, "transactions").checkpoint(eager=True)
        low, high = rows.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        if low is None:
            return
        before = _written_before(spark, screened, epoch_id)
        if before is not None:
            rows = rows.join(before.filter(F.col("transaction_id").between(low, high)), "transaction_id", "left_anti")
        (probabilities(model, rows).withColumn("held", F.col("probability") >= threshold)
            .repartitionByRange("transaction_id").sortWithinPartitions("transaction_id")
            .write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(_epoch_folder(screened, epoch_id)))

    return run_stream(stream, process, checkpoint, interval, available_now)


def read_screened(spark: SparkSession, screened: str) -> DataFrame:
    """All transactions screened so far: ``transaction_id``, ``probability`` and ``held``."""
    return spark.read.schema(f"{RESULT}, {EPOCH} long").parquet(screened).drop(EPOCH)
