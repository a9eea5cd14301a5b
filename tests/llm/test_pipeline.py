"""Stages from documents to training sequences, on made-up texts."""

import random

import corpus_pipeline
from tests.llm.test_text_models import sentences

SCHEMA = "doc_id long, text string, lang string, source string"


def test_mix_takes_documents_without_an_id(spark):
    rows = [(i if i % 2 else None, f"word{i} " * 10, "en", "web") for i in range(40)]
    rows += [(None, "same text", "en", "web")] * 2
    out = corpus_pipeline.in_proportion(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    words = sum(len(r.text.split()) for r in out)
    assert abs(words - 1.5 * 404) <= 10
    assert {r.text for r in out} == {r[1] for r in rows}
    assert max(sum(r.text == t for r in out) for _, t, _, _ in rows[:40]) <= 2


def test_only_texts_in_known_languages_stay(spark):
    draw = random.Random(3)
    good = [(i, text, lang, "web") for i, text, lang in sentences(["en", "de", "fr"], 30, 1)]
    mixed = (None, good[0][1] + " " + good[1][1], None, "web")
    # letters drawn at random, made up for the test
    junk = [" ".join("".join(draw.choices("qxzjkvwpy", k=6)) for _ in range(40)) for _ in range(5)]
    bad = [(None, text, None, "web") for text in [*junk, None, "", "12 34 !"]]
    docs = spark.createDataFrame([*good, mixed, *bad], SCHEMA)
    out = corpus_pipeline.with_language(spark, docs, "").collect()
    assert sorted(r.text for r in out) == sorted(r[1] for r in [*good, mixed])
    # without any known language, only texts with letters stay
    unknown = docs.selectExpr("doc_id", "text", "cast(null as string) as lang", "source")
    assert corpus_pipeline.with_language(spark, unknown, "").count() == len(good) + 1 + len(junk)


def test_every_stage_keeps_unknown_columns_and_shared_ids(spark, tmp_path):
    good = [(i, text, lang, "web") for i, text, lang in sentences(["en", "de"], 30, 1)]
    extra = "score string, key int, copy array<int>, copies string, row string, count int"
    rows = [(*r, "s", i, [i], "c", "r", -i) for i, r in enumerate(good)]
    rows += [(good[0][0], "An unlike text that shares its id: " + good[7][1][::-1], "en", "web", None, 90, None, "c", "r", 1)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {extra}")
    nulls = spark.createDataFrame([(None,) * 10, (5, None, None, None, *[None] * 6)], docs.schema)
    labels = [(r[0], i % 2, 0) for i, r in enumerate(good)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.unionByName(nulls), docs.limit(0)):
            out = stage(spark, given, str(tmp_path))
            assert out.schema.names == docs.schema.names, name
            assert {str(r) for r in out.collect()} <= {str(r) for r in given.collect()}, name
    kept = corpus_pipeline.without_duplicates(spark, docs.unionByName(nulls), "")
    assert kept.count() == len(rows) + 2
