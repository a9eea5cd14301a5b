"""Near-duplicate vectors and exact nearest vectors.

Duplicates: vectors are hashed by the signs of random projections into several
tables, compared by exact cosine within their buckets, and joined into
components. Nearest vectors: rows are dealt into shards, each task builds a
k-d tree over one shard and searches it for a block of queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.components import connected_components
from txlens.llm.tables import even, saved


def finite(vector: str) -> Column:
    """True for vectors without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) != float("inf"))), F.lit(False))


# ---- near duplicates -------------------------------------------------------------------------

def tables_for(cosine: float, bits: int, miss: float) -> int:
    """Tables that find a pair at ``cosine`` but for a chance of ``miss``."""
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(miss) / math.log1p(-same))


def _codes(matrix: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """A code per row and table: the signs of ``bits`` projections."""
    planes = np.random.default_rng([matrix.shape[1], bits]).standard_normal((matrix.shape[1], tables * bits))
    signs = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
    return signs @ (1 << np.arange(bits, dtype="int64"))


def _compare(frame: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one bucket, or between two blocks of a large one.

    A pair counts in the first table that brings it together. Rows carry the weight
    of the vectors linked there and the smallest row they reach.
    """
    table, ids = int(frame["table"].iloc[0]), frame["vec_id"].to_numpy()
    block, weight = frame["block"].to_numpy(), frame["copies"].to_numpy()
    first, second = frame["first"].iloc[0], frame["second"].iloc[0]
    matrix = np.array(frame["embedding"].tolist(), "float64")
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    a, b = np.nonzero(matrix[left] @ matrix[right].T >= cosine)
    a, b = left[a], right[b]
    if first == second:
        a, b = a[a < b], b[a < b]
    if table and len(a):
        codes = np.array(frame["codes"].tolist())[:, :table]
        new = np.concatenate([~(codes[a[at:at + 100_000]] == codes[b[at:at + 100_000]]).any(axis=1)
                              for at in range(0, len(a), 100_000)])
        a, b = a[new], b[new]
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    root, before = np.arange(len(ids)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
    return pd.DataFrame({"vec_id": ids, "links": links.astype("int64"), "root": ids[root]})[links > 0]


def duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, miss: float = 1e-4,
                      bucket: int = 256, block: int = 1024) -> DataFrame:
    """Link vectors of equal label with a cosine of ``cosine`` or more.

    One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Each table
    misses a linked pair with some chance; the number of tables keeps the chance that all
    do below ``miss`` at the threshold itself, and pairs closer than that are safer still.
    Equal vectors are compared once and counted with their copies. Buckets larger than
    ``block`` are compared block by block. Null labels, null, zero or non-finite vectors
    link with nothing, nor do vectors of different lengths. ``vec_id`` should be unique: a
    repeated row counts as another vector.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    usable = (F.col("label").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    classes = saved(vectors.filter(usable).groupBy("label", "embedding")
                    .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = max(1, math.ceil(math.log2(most / bucket))) if most > bucket else 1
    tables = tables_for(cosine, bits, miss)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["embedding"].str.len()):
                codes = _codes(np.array(part["embedding"].tolist(), "float64"), tables, bits)
                yield part.assign(codes=list(codes))

    schema = "label int, embedding array<float>, vec_id long, copies long, codes array<long>"
    rows = classes.select(F.col("label").cast("int"), F.col("embedding").cast("array<float>"),
                          "vec_id", "copies").mapInPandas(hashed, schema)
    key = ["label", "width", "table", "code"]
    rows = saved(rows.withColumn("width", F.size("embedding"))
                     .select("*", F.posexplode("codes").alias("table", "code")), "codes")
    large = (rows.groupBy(*key).count().filter(F.col("count") > block)
                 .select(*key, F.ceil(F.col("count") / block).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    rows = (rows.join(even(large), key, "left")
                .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
                .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    found = saved(rows.groupBy(*key, "first", "second").applyInPandas(
        lambda frame: _compare(frame, cosine), "vec_id long, links long, root long"), "found")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(links, "vec_id", "left").join(parts, F.col("id") == F.col("vec_id"), "left")
                      .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                              F.coalesce("component", "vec_id").alias("component")))
    joined = vectors.filter(usable).join(even(classes), ["label", "embedding"])
    n, component = F.col("n").cast("long").alias("n_links"), F.col("component").alias("component_id")
    out = joined.select("vec_id", n, component).unionByName(vectors.filter(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


# ---- nearest vectors -------------------------------------------------------------------------

class BoxTree:
    """A k-d tree of median splits, with a tight bounding box at every node."""

    def __init__(self, points: np.ndarray, leaf: int = 128):
        self.points, self.order = points, np.arange(len(points))
        self.spans, self.low, self.high, self.children = [], [], [], []
        self._split(0, len(points), leaf)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, start: int, end: int, leaf: int) -> int:
        node, rows = len(self.spans), self.order[start:end]
        part = self.points[rows]
        self.spans.append((start, end))
        self.low.append(part.min(axis=0))
        self.high.append(part.max(axis=0))
        self.children.append(None)
        if end - start > leaf and (self.low[node] < self.high[node]).any():
            axis, middle = np.argmax(self.high[node] - self.low[node]), (end - start) // 2
            self.order[start:end] = rows[np.argpartition(part[:, axis], middle)]
            self.children[node] = (self._split(start, start + middle, leaf),
                                   self._split(start + middle, end, leaf))
        return node

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, bounds: np.ndarray,
               k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query the row numbers and scores of its best ``k`` rows in this tree.

        The greatest inner product a box allows orders the nodes; a node below the query's
        kth best score, found here or handed in with ``bounds``, is never opened.
        """
        most = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        points, tied = self.points[self.order], ids[self.order]
        for q, query in enumerate(queries):
            limit, box = bounds[q], most[q].tolist()
            best, rows = np.empty(0, query.dtype), np.empty(0, "int64")
            heap = [(-box[0], 0)]
            while heap and -heap[0][0] >= limit:
                node = heapq.heappop(heap)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        if box[child] >= limit:
                            heapq.heappush(heap, (-box[child], child))
                    continue
                start, end = self.spans[node]
                scores = points[start:end] @ query
                keep = np.flatnonzero((scores >= limit) & (tied[start:end] != own[q]))
                if len(keep):
                    best, rows = np.append(best, scores[keep]), np.append(rows, keep + start)
                    if len(best) > k:
                        top = np.lexsort((tied[rows], -best))[:k]
                        best, rows = best[top], rows[top]
                    if len(best) == k:
                        limit = max(limit, best.min())
            yield q, self.order[rows], best


def _searched(queries: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each shard for the queries that are sent there."""
    schema = "query_id long, vec_id long, score long"

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        rows, block = np.array(points["point"].tolist(), "int64"), np.array(asked["point"].tolist(), "int64")
        # doubles are exact, and much faster, as long as no sum reaches 2^53
        if float(np.abs(rows).max(initial=0)) * float(np.abs(block).max(initial=0)) * max(1, rows.shape[1]) < 2 ** 53:
            rows, block = rows.astype("float64"), block.astype("float64")
        ids, own = points["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        limits = asked["bound"].to_numpy().astype(block.dtype)
        found = [(np.full(len(r), own[q]), ids[r], s.astype("int64"))
                 for q, r, s in BoxTree(rows).search(block, ids, own, limits, k)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["width", "shard", "block"]
    queries = queries.toDF(*queries.columns)  # both sides stem from one table
    return shards.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, schema)


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, scale: int = 64,
                    shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` greatest integer inner products of each asked vector with all others.

    Components become ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, and a query has fewer rows if there are fewer
    others. Every query first searches one shard; its kth score there bounds the search of
    all others. Null or non-finite vectors and rows without an id take no part, and only vectors
    of equal length are compared. Of rows that share an id, the one with the least vector counts.
    """
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = saved(vectors.filter(finite("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", point.alias("point"), F.size("embedding").alias("width"), asked.alias("asked")), "points")
    if not rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        least = F.min(F.struct("point", "width", "asked")).alias("least")
        rows = saved(rows.groupBy("vec_id").agg(least).select("vec_id", "least.*"), "points")
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-rows.filter("asked").count() // block_rows))
    number = lambda name, n: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n))
    points = (rows.select("vec_id", "point", "width", number("shard", shards).alias("shard"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))
    queries = rows.filter("asked").select("vec_id", "point", "width", number("block", blocks).alias("block"))
    first = F.pmod("block", F.lit(shards))
    seeds = queries.withColumn("shard", first).withColumn("bound", F.lit(-(1 << 62)))
    near = saved(_searched(seeds, points.filter(F.col("shard") == first), k), "near")
    bounds = (near.groupBy(F.col("query_id").alias("vec_id"))
                  .agg(F.when(F.count("*") >= k, F.min("score")).alias("found")))
    rest = (queries.join(bounds, "vec_id", "left")
                   .withColumn("bound", F.coalesce("found", F.lit(-(1 << 62)))).drop("found")
                   .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
                   .filter(F.col("shard") != first))
    found = near.unionByName(_searched(rest, points, k))
    best = F.sort_array(F.collect_list(F.struct(F.col("score"), (-F.col("vec_id")).alias("id"))), asc=False)
    out = found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
    return out.select("query_id", F.posexplode("best").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), (-F.col("x.id")).alias("vec_id"), "x.score")
