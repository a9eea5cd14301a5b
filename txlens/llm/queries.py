"""The corpus jobs over the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm import archives, decontamination, languages, licenses, mixing, packing, quality, sharding, vectors
from txlens.llm import near_duplicates as near_duplicate_texts
from txlens.llm.tables import read_table


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with equal texts and shared passages together."""
    documents = read_table(spark, root, "documents")
    out = sharding.shard_documents(documents, shards=8, links=sharding.passage_links(documents))
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all sources, half as large again as the documents, at most two copies each."""
    out = mixing.mix_sources(read_table(spark, root, "documents"))
    return out.select("doc_id", "size", "source_size", "target", "taken")


def capture_index(spark: SparkSession, root: str) -> DataFrame:
    """The index of a web archive of all pages, read back from the archive."""
    return archives.capture_histories(read_table(spark, root, "pages"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All vectors with their near duplicates of the same label counted and grouped."""
    return vectors.duplicate_vectors(read_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all vectors for every vector whose id 20 divides."""
    return vectors.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All documents grouped by a similarity of 0.8 or more between sets of four-word shingles."""
    return near_duplicate_texts.near_duplicates(read_table(spark, root, "documents"), words=4)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in all documents, with its coverage and place."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for all documents, learnt without a quarter of the labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = _remainder(4) == 2
    rules = quality.fit_rules(documents, read_table(spark, root, "labels").filter(~held_out))
    return quality.score_quality(documents, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learnt without a third of them."""
    documents = read_table(spark, root, "documents")
    held_out = _remainder(3) == 1
    model = languages.learn_languages(documents.filter(~held_out))
    return languages.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats ten or more words in a row of benchmark items, and of which."""
    found = decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
