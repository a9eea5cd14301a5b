"""A model of which transactions get flagged, from what is known when they are made."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.columns import country
from txlens.functions.skew import dealt
from txlens.operators.features import split_hash_bucket
from txlens.operators.sequences import in_user_order

KINDS = ["country", "transaction_type", "currency", "magnitude"]
NUMBERS = ["amount", "above_usual", "pause", "is_first"]


def as_made() -> list[Column]:
    """Features of a transaction on its own, as it was made."""
    size = F.log1p(F.greatest(F.col("usd_amount").cast("double"), F.lit(0.0)))
    return [country("country_code").alias("country"), F.col("transaction_type"), F.col("currency"),
            F.floor(size / F.log(F.lit(10.0))).cast("string").alias("magnitude"), size.alias("amount")]


def known_features(tx: DataFrame) -> DataFrame:
    """``transaction_id``, ``created_at``, ``label`` and features of each transaction with a time.

    Features come from the transaction as made (amount, currency, type, country) and from the
    same user's earlier ones: the time since the last, and the mean amount over earlier days.
    Nothing that happens later, such as settlement, review or risk scores, has a part in them.
    """
    rows = in_user_order(tx).withColumn("day", F.to_date("created_at"))
    amount = F.col("usd_amount").cast("double")
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    usual = (rows.groupBy("user_id", "day").agg(F.sum(amount).alias("sum"), F.count("*").alias("n"))
                 .select("user_id", "day", (F.sum("sum").over(earlier) / F.sum("n").over(earlier)).alias("usual")))
    size = F.log1p(F.greatest(amount, F.lit(0.0)))
    return rows.join(dealt(usual), ["user_id", "day"]).select(
        "transaction_id", "created_at", "day", F.col("is_flagged").alias("label"),
        *as_made(),
        F.coalesce(size - F.log1p(F.greatest("usual", F.lit(0.0))), F.lit(0.0)).alias("above_usual"),
        F.coalesce(F.log1p("seconds_since_prev"), F.lit(0.0)).alias("pause"),
        F.col("seconds_since_prev").isNull().cast("double").alias("is_first"))


def fit_flag_model(features: DataFrame, seed: int = 0, sample: int = 1_000_000, numbers=tuple(NUMBERS)) -> PipelineModel:
    """Fit a logistic model on about ``sample`` of the given transactions, drawn by hash of ``seed`` and id.

    ``numbers`` names the numeric features to use, beside the kinds of transaction.
    """
    count = features.count()
    if not count:
        raise ValueError("there are no transactions to learn from")
    drawn = features.filter(split_hash_bucket("transaction_id", seed) < sample / count).checkpoint(eager=True)
    stages = [StringIndexer(inputCols=KINDS, outputCols=[f"{k}_index" for k in KINDS], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{k}_index" for k in KINDS], outputCols=[f"{k}_vector" for k in KINDS]),
              VectorAssembler(inputCols=[f"{k}_vector" for k in KINDS] + list(numbers), outputCol="features"),
              LogisticRegression(regParam=0.001, maxIter=50)]
    return Pipeline(stages=stages).fit(drawn)


def flag_probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``transaction_id``, ``day``, ``label`` and the ``probability`` of being flagged."""
    # sums in another order differ in the last digits only
    chance = F.round(vector_to_array("probability")[1], 9)
    return model.transform(features).select("transaction_id", "day", "label", chance.alias("probability"))


def prediction_quality(predictions: DataFrame, least: float = 0.5) -> DataFrame:
    """AUC, and precision and recall of probabilities of ``least`` or more, in one row.

    Figures that the rows don't define, such as an AUC without flagged ones, are null.
    """
    hit = F.col("probability") >= least
    right = F.sum((hit & (F.col("label") == 1)).cast("long"))
    row = predictions.agg(F.count("*").alias("rows"), F.sum("label").alias("flagged"), right.alias("right"),
                          F.sum(hit.cast("long")).alias("hits")).first()
    auc = None
    if row.rows and 0 < row.flagged < row.rows:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(
            predictions.select("label", "probability"))
    return predictions.sparkSession.createDataFrame(
        [(row.rows, auc, row.right / row.hits if row.hits else None, row.right / row.flagged if row.flagged else None)],
        "rows long, auc double, precision double, recall double")
