"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

* Sampling: each row joins tree ``t`` with probability ``q`` decided by a
  hash of (seed, t, key), and each tree keeps its ``sample`` rows with the
  smallest hash. A first hash thins the table to a pool about
  ``2 * sample * trees`` rows big, so the per-tree hashes are evaluated on
  that pool only; no tree ever sees more than a few hundred rows.
* Fitting: ``groupBy("tree").applyInPandas`` grows one tree per group with a
  NumPy generator seeded by (seed, tree): random feature, random threshold
  between the node's minimum and maximum, down to ``max_depth``.
* Scoring: the forest is a few thousand numbers, so it is shipped to the
  executors and ``mapInPandas`` walks all trees for a whole Arrow batch at
  once. The anomaly score is ``2 ** (-E[h] / c(sample))``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER = 0.5772156649015329

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _uniform(seed: int, tree, key: str) -> F.Column:
    """A repeatable uniform number in [0, 1) from seed, tree and row key."""
    h = F.xxhash64(F.lit(seed), tree, F.col(key))
    return (F.pmod(h, F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40)))


def tree_samples(df: DataFrame, key: str, features: list[str], trees: int = 100,
                 sample: int = 256, seed: int = 0) -> DataFrame:
    """``sample`` rows per tree (all rows when fewer), as (tree, features...).

    Each row joins each tree independently with probability ``q``, twice the
    share needed on average, and each tree keeps its ``sample`` rows with the
    smallest second hash; the expected ``2 * sample`` candidates per tree
    leave fewer than ``sample`` with negligible probability.
    """
    n = df.count()
    q = min(1.0, 2.0 * sample / max(n, 1))
    pool_p = min(1.0, q * trees)
    pool = df.select(key, *features).filter(_uniform(seed, F.lit(-1), key) < F.lit(pool_p))
    within = q / pool_p
    candidates = (pool.select(key, *features,
                              F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
                      .filter(_uniform(seed, F.col("tree"), key) < F.lit(within)))
    ranked = candidates.withColumn("_u", _uniform(seed + 1, F.col("tree"), key))
    w = Window.partitionBy("tree").orderBy("_u", key)
    return (ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample)
                  .select(F.col("tree").cast("int").alias("tree"), *features))


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """One isolation tree as (node, feature, threshold, left, right, size, depth) rows."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = me
        if depth >= max_depth or len(idx) <= 1:
            continue
        part = x[idx]
        lo, hi = part.min(axis=0), part.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        if not lo[f] < thr:
            thr = float(np.nextafter(lo[f], hi[f]))
        go_left = part[:, f] < thr
        nodes[me][1], nodes[me][2] = f, thr
        stack.append((idx[~go_left], depth + 1, me, True))
        stack.append((idx[go_left], depth + 1, me, False))
    return [tuple(n) for n in nodes]


def fit_isolation_forest(df: DataFrame, key: str, features: list[str], trees: int = 100,
                         sample: int = 256, max_depth: int = 8, seed: int = 0) -> DataFrame:
    """The fitted forest as a node table (one row per tree node)."""
    samples = tree_samples(df, key, features, trees, sample, seed)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype="float64")
        # Rows arrive in no fixed order; sort so that the tree depends only on its sample.
        x = x[np.lexsort(x.T[::-1])]
        rng = np.random.default_rng([seed, tree])
        rows = _grow(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right",
                                          "size", "depth"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32",
                           "left": "int32", "right": "int32", "size": "int32", "depth": "int32"})

    return samples.groupBy("tree").applyInPandas(fit, NODE_SCHEMA)


class Forest:
    """A fitted forest held as flat NumPy arrays, small enough to ship to every task.

    All trees are walked at once: a (rows x trees) matrix of current nodes
    moves one level per step, so a batch takes at most ``max_depth`` steps.
    """

    def __init__(self, nodes: pd.DataFrame, sample: int):
        self.sample = sample
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        sizes = nodes.groupby("tree").size()
        offsets = np.concatenate([[0], np.cumsum(sizes.to_numpy())[:-1]])
        base = np.repeat(offsets, sizes.to_numpy())
        self.roots = offsets.astype(np.int64)
        self.feature = nodes["feature"].to_numpy(dtype=np.int64)
        self.threshold = nodes["threshold"].to_numpy(dtype="float64")
        inner = self.feature >= 0
        self.left = np.where(inner, nodes["left"].to_numpy() + base, -1).astype(np.int64)
        self.right = np.where(inner, nodes["right"].to_numpy() + base, -1).astype(np.int64)
        self.leaf_path = (nodes["depth"].to_numpy(dtype="float64")
                          + average_path(nodes["size"].to_numpy()))

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        if len(self.roots) == 0:
            return np.zeros(len(x))
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            value = x[rows, np.where(inner, f, 0)]
            step = np.where(value < self.threshold[node], self.left[node], self.right[node])
            node = np.where(inner, step, node)
        return self.leaf_path[node].mean(axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.power(2.0, -self.path_lengths(x) / float(average_path([self.sample])[0]))


def score_rows(df: DataFrame, nodes: DataFrame, key: str, features: list[str],
               sample: int = 256, keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, the columns in ``keep``, score) for every row of ``df``."""
    forest = Forest(nodes.toPandas(), sample)
    carried = [key, *keep]
    types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in carried)

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            yield pdf[carried].assign(score=forest.scores(x))

    return df.select(*carried, *features).mapInPandas(score, f"{types}, score double")


def flag_top_share(scored: DataFrame, share: float = 0.06, accuracy: int = 100_000) -> DataFrame:
    """Mark the highest-scoring ``share`` of rows as outliers, by a score cut.

    The cut is an approximate quantile; rows tied at it are all in or all
    out, whichever leaves the share closer to the target.
    """
    cut = scored.agg(F.percentile_approx("score", 1.0 - share, accuracy)).first()[0]
    counts = scored.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.when(F.col("score") >= cut, 1).otherwise(0)).alias("ge"),
                        F.sum(F.when(F.col("score") > cut, 1).otherwise(0)).alias("gt")).first()
    n = max(counts["n"], 1)
    use_ge = abs(counts["ge"] / n - share) <= abs(counts["gt"] / n - share)
    rule = (F.col("score") >= F.lit(cut)) if use_ge else (F.col("score") > F.lit(cut))
    return scored.withColumn("is_outlier", F.coalesce(rule, F.lit(False)))


def model_features(tx: DataFrame, features: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The numeric model inputs as doubles, NULL read as 0, and the columns in ``keep`` as they are."""
    return tx.select("transaction_id", *keep, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                                                for f in features])


def isolation_forest(df: DataFrame, features: list[str], key: str = "transaction_id",
                     contamination: float = 0.06, trees: int = 100, sample: int = 256,
                     max_depth: int = 8, seed: int = 0):
    """Fit on ``df``, score every row and flag the top ``contamination`` share.

    Returns (node table, scored rows with ``score`` and ``is_outlier``).
    """
    rows = model_features(df.withColumnRenamed(key, "transaction_id"), features)
    nodes = fit_isolation_forest(rows, "transaction_id", features, trees, sample, max_depth, seed)
    scored = score_rows(rows, nodes, "transaction_id", features, sample)
    out = flag_top_share(scored, contamination)
    return nodes, out.withColumnRenamed("transaction_id", key)
