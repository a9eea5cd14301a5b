"""Vector links and nearest vectors against all pairs in numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txlens.llm.vectors import duplicate_vectors, nearest_vectors

SCHEMA = "vec_id long, label int, embedding array<float>"


def made_up(spark, extra=()):
    draw = np.random.default_rng(4)
    base = np.repeat(draw.normal(size=(40, 16)), 5, axis=0)
    points = (base + draw.normal(size=base.shape) * draw.choice([0.0, 0.1, 0.3], size=(200, 1))).astype("float32")
    rows = [(i, i // 50, p.tolist()) for i, p in enumerate(points)]
    return spark.createDataFrame(rows + list(extra), SCHEMA), points


@pytest.mark.parametrize("sizes", [{}, {"bucket": 8, "block": 6}], ids=["one block", "many blocks"])
def test_links_equal_those_of_all_pairs(spark, sizes):
    zero, bad = [0.0] * 16, [float("nan")] + [1.0] * 15
    odd = [(900, 1, None), (901, 1, zero), (902, 1, zero), (903, 1, bad), (904, 1, [None] * 16)]
    df, points = made_up(spark, odd)
    odd_label = spark.createDataFrame([(905, None, points[0].tolist()), (906, None, points[0].tolist())], SCHEMA)
    out = {r.vec_id: r for r in duplicate_vectors(df.unionByName(odd_label), **sizes).collect()}
    x = points.astype("float64")
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.93) & (np.arange(200)[:, None] // 50 == np.arange(200) // 50)
    root = np.arange(200)
    for _ in range(200):
        root = np.where(linked, root, 999).min(axis=1)
    for i in range(200):
        assert (out[i].n_links, out[i].component_id) == (linked[i].sum() - 1, root[i])
    for i in range(900, 907):
        assert (out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 30, "block_rows": 3}], ids=["one shard", "many shards"])
def test_nearest_equal_a_full_sort(spark, sizes):
    df, points = made_up(spark, [(900, 1, None), (920, 1, [float("inf")] * 16)])
    whole = np.floor(points.astype("float64") * 64).astype("int64")
    scores = whole @ whole.T
    out = nearest_vectors(df, F.col("vec_id") % 20 == 0, k=20, **sizes).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in out}
    expected = {}
    for q in range(0, 200, 20):
        order = sorted((i for i in range(200) if i != q), key=lambda i: (-scores[q, i], i))[:20]
        expected |= {(q, at + 1): (i, scores[q, i]) for at, i in enumerate(order)}
    assert found == expected


def test_tables_without_rows_and_with_columns_of_the_same_names(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert duplicate_vectors(empty).count() == 0
    assert nearest_vectors(empty, F.col("vec_id") % 20 == 0).count() == 0
    names = ("code", "component", "copies", "links", "point", "score", "shard", "width")
    df = spark.createDataFrame([(1, 5, [1.0, 0.0]), (2, 5, [1.0, 0.0]), (3, 5, [0.0, 1.0])], SCHEMA).select(
        "*", *[F.lit("mine").alias(n) for n in names])
    assert sorted(tuple(r) for r in duplicate_vectors(df).collect()) == [
        (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") == 1).collect()) == [
        (1, 1, 2, 64 * 64), (1, 2, 3, 0)]


def test_repeated_row_counts_as_another_vector(spark):
    df = spark.createDataFrame([(1, 5, [1.0, 0.0]), (1, 5, [1.0, 0.0]), (2, 5, [0.0, 1.0])], SCHEMA)
    assert sorted(tuple(r) for r in duplicate_vectors(df).collect()) == [
        (1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]


def test_rows_that_share_an_id_are_searched_once(spark):
    df = spark.createDataFrame([(1, 5, [1.0, 0.0]), (1, 5, [1.0, 0.0]), (2, 5, [1.0, 1.0]), (2, 5, [0.5, 1.0]),
                                (3, 5, [0.0, 1.0]), (None, 5, [9.0, 9.0])], SCHEMA)
    assert sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") == 1, k=2).collect()) == [
        (1, 1, 2, 32 * 64), (1, 2, 3, 0)]
