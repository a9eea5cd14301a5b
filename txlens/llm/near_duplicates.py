"""Near-duplicate documents by word shingles, found through a multi-index over signatures.

Each text becomes the set of its hashed word shingles, and the set a signature
of ``CHUNKS * WIDTH`` symbols of 16 bits, the low bits of minimum hashes. Two
signatures differ in about as many symbols as their sets differ in shingles.
If fewer than two symbols per chunk differ on average, some chunk has one
error at most; so every chunk is indexed once for each symbol that may be
wrong, and all pairs within that distance meet under some key.

Sets are compared in full before documents are linked. Copies are compared
once, and groups that share a key meet at two members first; only documents
which that leaves apart are then compared with all others under their keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.components import connected_components
from txlens.llm.tables import by_size, even, saved

CHUNKS, WIDTH = 12, 5
SYMBOLS = CHUNKS * WIDTH

_ODD = np.random.default_rng(20).integers(1 << 62, size=4096, dtype="uint64") * np.uint64(2) + np.uint64(1)
_BYTE, _STEP, _HASH, _KEY = _ODD[:256], _ODD[256], _ODD[512:512 + SYMBOLS], _ODD[1024:1024 + SYMBOLS]
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``words`` words, A-Z as a-z.

    A text with fewer words is one shingle; without any, the set is empty.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(parts), "uint8")
    if not len(data):
        return []
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    start, end = edge[::2], edge[1::2]
    if len(end) == 0:
        return [np.empty(0, "uint64")] * len(texts)
    power = np.full(len(data), _STEP)
    power[0] = 1
    power = np.cumprod(power)
    total = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTE[data] * power)])
    back = np.full(len(data), _STEP_BACK)
    back[0] = 1
    word = _mixed((total[end] - total[start]) * np.cumprod(back)[start])
    word = np.concatenate([word, np.zeros(words, "uint64")])
    first = np.searchsorted(start, np.cumsum([0, *map(len, parts)]))
    runs = np.zeros(len(start), "uint64")
    for k in range(words):
        runs += word[k:k + len(start)] * _ODD[2048 + k]
    runs = _mixed(runs)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        else:
            short = (word[a:b] * _ODD[2048:2048 + b - a]).sum(dtype="uint64") + np.uint64(b - a)
            out.append(_mixed(np.array([short] if b > a else [], "uint64")))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low 16 bits of the mixed minimum under each hash function."""
    least = np.full(SYMBOLS, ~np.uint64(0))
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at:at + 4096, None] * _HASH).min(axis=0))
    return _mixed(least).astype("uint16")


def _signed(words: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "text", 1_000_000):
            sets = shingle_sets(frame["text"].tolist(), words)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                "sum": [s.sum(dtype="uint64").astype("int64") for s in sets],
                "mixed": [_mixed(s ^ _STEP).sum(dtype="uint64").astype("int64") for s in sets],
                "signature": [signature(s).tobytes() if len(s) else None for s in sets]})
    return run


def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A key for each chunk and each of its symbols that may be wrong."""
    for frame in frames:
        signs = np.frombuffer(b"".join(frame["signature"]), "uint16").reshape(-1, SYMBOLS)
        parts = _mixed(signs.astype("uint64") + np.uint64(1)) * _KEY
        chunks = parts.reshape(-1, CHUNKS, WIDTH)
        keys = chunks.sum(axis=2, dtype="uint64")[:, :, None] - chunks
        keys = _mixed(keys.reshape(-1, SYMBOLS) + _ODD[3072:3072 + SYMBOLS]).astype("int64")
        yield pd.DataFrame({"key": keys.ravel(), "doc_id": np.repeat(frame["doc_id"].to_numpy(), SYMBOLS)})


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the wanted documents."""
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "text", 1_000_000):
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "shingles": [
                s.tobytes() for s in shingle_sets(frame["text"].tolist(), words)]})

    return saved(documents.select("doc_id", "text").hint("merge").join(wanted, "doc_id", "left_semi")
                          .mapInPandas(sets, "doc_id long, shingles binary"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            good = []
            for x, y in zip(frame["set_a"], frame["set_b"]):
                x, y = np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64")
                union = len(np.union1d(x, y))
                good.append(100 * (len(x) + len(y) - union) >= percent * union)
            yield frame.loc[good, ["a", "b"]]

    for side in "ab":
        own = sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
        pairs = pairs.join(own.hint("merge"), side)
    return saved(pairs.select("a", "b", "set_a", "set_b").mapInPandas(compare, "a long, b long"), "links")


def _compare_region(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between components within one block of a region, or between two.

    Each document outside the main component is held against all rows at once; of its
    links into another component one is enough.
    """
    ids, parts, block = (frame[c].to_numpy() for c in ("doc_id", "component", "block"))
    sizes = (frame["shingles"].str.len() // 8).to_numpy()
    _, codes = np.unique(np.frombuffer(b"".join(frame["shingles"]), "uint64"), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    first, second = frame["first"].iloc[0], frame["second"].iloc[0]
    marked, a, b = np.zeros(len(codes), "int64"), [], []
    for row in np.flatnonzero(parts != frame["main"].iloc[0]):
        own = codes[starts[row]:starts[row] + sizes[row]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        linked = (100 * both >= percent * (sizes + sizes[row] - both)) & (parts != parts[row])
        if first != second:
            linked &= block != block[row]
        found = np.flatnonzero(linked)
        found = found[np.unique(parts[found], return_index=True)[1]]
        a += [ids[row]] * len(found)
        b += ids[found].tolist()
    return pd.DataFrame({"a": a, "b": b}, dtype="int64")


def _links_between(met: DataFrame, parts: DataFrame, sets: DataFrame, percent: int,
                   block: int = 2_000_000) -> DataFrame:
    """Links between documents that share a key but no component yet.

    A key's main component makes its region: with it goes all that the key holds. Two
    documents of different components under one key so meet in a region, where full sets
    are compared, in blocks of about ``block`` shingles. No pairs leave the tasks but links.
    """
    rows = met.select("key", "doc_id").join(
        parts, F.col("id") == F.col("doc_id"), "left").withColumn("component", F.coalesce("component", "doc_id"))
    main = (rows.groupBy("key", "component").count().groupBy("key")
                .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
                .filter("parts > 1").select("key", "main"))
    rows = saved(rows.join(even(main), "key").select("main", "doc_id", "component").distinct(), "regions")
    sizes = sets.select("doc_id", (F.octet_length("shingles") / 8).alias("size"))
    # a comparison takes rows times shingles steps, so many short texts are cut finer than few long ones
    total = F.sum("size")
    blocks = rows.join(sizes, "doc_id").groupBy("main").agg(
        F.ceil(F.greatest(total / block, F.sqrt(F.count("*") * total / (1000 * block)))).alias("blocks"))
    rows = (rows.join(even(blocks), "main").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    rows = rows.join(sets.hint("merge"), "doc_id")
    return saved(rows.groupBy("main", "first", "second").applyInPandas(
        lambda frame: _compare_region(frame, percent), "a long, b long"), "links")


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept``. Null texts and texts without words have no shingles and link
    with nothing; a shorter text than a shingle is one shingle. Repeated rows stay and share
    their group; rows without an id are kept. An empty table gives no rows.
    """
    signed = saved(documents.select("doc_id", "text").mapInPandas(
        _signed(words), "doc_id long, n_shingles long, sum long, mixed long, signature binary"), "signatures")
    same = ["n_shingles", "sum", "mixed"]
    classes = saved(signed.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "classes")
    keys = classes.select("doc_id", "signature").mapInPandas(_keys, "key long, doc_id long")
    met = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    met = saved(keys.join(even(met), "key"), "met")

    # the more keys two documents share, the closer they are; who shares few is compared later
    pairs = met.select(F.explode(F.array("low", "high")).alias("a"), F.col("doc_id").alias("b")).filter("a <> b")
    pairs = pairs.groupBy("a", "b").count().filter(F.col("count") >= CHUNKS // 2)
    nearest = saved(pairs.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")), "nearest")
    sets = _full_sets(documents, met.select("doc_id").distinct(), words)
    percent = round(100 * similarity)
    links = _confirmed(nearest, sets, percent)
    links = links.unionByName(_links_between(met, connected_components(links), sets, percent))
    parts = connected_components(links)
    classes = classes.join(parts, F.col("doc_id") == F.col("id"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    out = signed.join(even(classes), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

