"""Transactions are scored once, on arrival, by a stored model."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.compare import rows_of
from txlens.operators import normalize, versions
from txlens.session import fresh_dir
from txlens.sources.tables import read_source
from txlens.streaming import replay, screening
from txlens.streaming.feed import run_with_retries, transactions_stream, with_arrival

CUTOFF = "2026-05-01 00:00:00"


def test_first_arrivals_are_scored_once_across_restarts(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/transactions.parquet")
    size = -(-len(table) // 3)
    tx = read_source(spark, odd, "transactions")
    since = F.col("created_at") >= F.lit(CUTOFF).cast("timestamp")
    model, out, progress = (fresh_dir(spark, f"t-{n}") for n in ("model", "screened", "progress"))
    screening.train_screen(spark, versions.current_transactions(tx).filter(~since), model)

    for i in range(4):  # the last file repeats the first
        path = tmp_path / f"transactions-{i}.parquet"
        pq.write_table(table.slice(i % 3 * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i != 1:
            run_with_retries(lambda: screening.screen_arrivals(
                spark, with_arrival(transactions_stream(spark, str(tmp_path), 1)), model, out, progress, CUTOFF,
                available_now=True))
    first = {}
    for row in _in_order(tx, since):
        first.setdefault(row.transaction_id, row)
    rows = normalize.normalize_rows(spark.createDataFrame(list(first.values()), tx.schema), "transactions")
    threshold = spark.read.parquet(f"{model}/threshold").first()[0]
    want = screening.probabilities(PipelineModel.load(f"{model}/model"), rows).withColumn(
        "held", F.col("probability") >= threshold)
    assert first and sorted(rows_of(screening.read_screened(spark, out))) == sorted(rows_of(want))


def _in_order(rows, condition):
    placed = rows.select("*", F.col("_metadata.row_index").alias("place")).filter(condition)
    return placed.orderBy("place").drop("place").collect()


@pytest.mark.parametrize("chances,share,want", [
    ([0.9, 0.8, 0.8, 0.1], 0.5, 0.9),   # the two at 0.8 would make three of four
    ([0.9, 0.8, 0.8, 0.1], 0.75, 0.8),
    ([0.9, 0.9, 0.9, 0.1], 0.5, 2.0),
    ([], 0.5, 2.0),
])
def test_threshold_holds_at_most_the_share(spark, chances, share, want):
    scored = spark.createDataFrame([(i, c) for i, c in enumerate(chances)], "transaction_id long, probability double")
    assert screening.holding_threshold(scored, share) == want


def test_screening_ranks_flagged_transactions_first(spark, sf001):
    spark.range(1).observe(Observation(), F.count("*")).collect()  # sessions that sync have observed queries
    got = replay.screened_transactions(spark, sf001)
    tx = versions.current_transactions(read_source(spark, sf001, "transactions"))
    judged = got.join(tx.select("transaction_id", F.col("is_flagged").alias("label")), "transaction_id")
    assert judged.count() == got.count() == got.select("transaction_id").distinct().count()
    assert BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(judged) >= 0.7
    lowest, highest = got.agg(F.min(F.expr("if(held, probability, null)")),
                              F.max(F.expr("if(held, null, probability)"))).first()
    assert lowest > highest
