"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, writes what it
keeps as Parquet in the shared folder, and the next one reads that. All columns
pass through unchanged, whatever their names; documents without an id, or with one
that another text has too, are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm import languages, mixing, near_duplicates, packing, quality
from txlens.llm.tables import read_table, saved

#: Below this chance of being good a document goes.
LEAST_QUALITY = 0.5


def _told_apart(docs: DataFrame) -> DataFrame:
    """(doc_id, row): each document with all its columns in ``row``, under an id that no other has.

    Documents keep their ids if these are unique; otherwise all get new ones, which are written
    down, so that texts without an id or with another's are decided on their own.
    """
    row = F.struct("*").alias("row")
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.select("doc_id", row)
    return saved(docs.select(F.monotonically_increasing_id().alias("doc_id"), row), "told-apart")


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: without text or letters, or mostly of words that fit none."""
    return languages.in_known_languages(docs, languages.learn_languages(docs))


def of_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from the labels score as bad.

    A null text counts as empty. Without labels of both kinds all documents stay.
    """
    rules = quality.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return quality.score_quality(rows, rules).filter(F.col("score") >= LEAST_QUALITY).select("row.*")


def without_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all texts without words."""
    rows = _told_apart(docs)
    groups = near_duplicates.near_duplicates(rows.select("doc_id", "row.text"))
    gone = saved(groups.filter("not kept").select("doc_id"), "gone")
    return rows.join(gone, "doc_id", "left_anti").select("row.*")


def in_proportion(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, once or twice."""
    rows = _told_apart(docs)
    copies = (mixing.mix_sources(rows.select("doc_id", "row.text", "row.source"))
                    .filter("copies > 0").select("doc_id", "copies"))
    return (rows.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
                .select("row.*"))


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences; a row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", with_language),
    ("quality", of_quality),
    ("near duplicates", without_duplicates),
    ("source mix", in_proportion),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
