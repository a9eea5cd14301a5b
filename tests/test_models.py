import numpy as np
import pandas as pd
import pytest
from txlens.operators import forest


def _auc(labels, scores):
    df = pd.DataFrame({"y": labels, "s": scores})
    r = df["s"].rank(method="average")
    pos = df["y"] == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def _quality(scored, tx):
    pdf = scored.join(tx.select("transaction_id", "usd_amount", "risk_score", "is_flagged"),
                      "transaction_id").toPandas()
    share = pdf["is_outlier"].mean()
    assert 0.055 <= share <= 0.065
    out, inl = pdf[pdf.is_outlier], pdf[~pdf.is_outlier]
    assert out["score"].min() >= inl["score"].max()
    big = pdf[(pdf.usd_amount.astype(float) > 2_000_000) & (pdf.risk_score.astype(float) > 70)]
    assert len(big) > 0 and big["is_outlier"].mean() >= 0.95
    assert _auc(pdf["is_flagged"], pdf["score"]) >= 0.85
    assert ((pdf.score > 0) & (pdf.score <= 1)).all()
    same = pdf.groupby(["usd_amount", "risk_score"])["score"].nunique()
    assert (same == 1).all()


def test_tree_growth_isolates_a_planted_outlier():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(0, 1, size=(255, 2)), [[50.0, 50.0]]])
    nodes = []
    for t in range(50):
        rows = forest._grow(x, np.random.default_rng([0, t]), 8)
        nodes += [(t, *r) for r in rows]
    f = forest.Forest(pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold",
                                                   "left", "right", "size", "depth"]), 256)
    s = f.scores(x)
    assert s.argmax() == 255 and s[255] > 0.6


def _union_find(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    comp = {n: find(n) for n in parent}
    sizes = pd.Series(comp).value_counts()
    return {(n, c, int(sizes[c])) for n, c in comp.items()}


def test_long_chain_components(spark):
    # A path 1-2-...-300 plus a separate pair, shuffled.
    edges = [(i, i + 1) for i in range(1, 300)] + [(1000, 1001)]
    rng = np.random.default_rng(0)
    rng.shuffle(edges)
    from txlens.operators import graph
    df = spark.createDataFrame([(int(a), int(b)) for a, b in edges], "u long, v long")
    got = {(r.node, r.component) for r in graph.connected_components(df).collect()}
    assert got == {(i, 1) for i in range(1, 301)} | {(1000, 1000), (1001, 1000)}
