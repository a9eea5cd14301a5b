"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Words are rows of letter counts. A word and its variant have counts at a squared
distance of two if a letter is replaced, and of one if a letter is added or missing;
so products of blocks of such rows (Gram matrices) give the few pairs whose letters
are then compared in order.

A block holds the words with the same number of letters from each of several letter
groups. One edit moves a word to the same or a neighbouring block only, so every word
is sent to those. With one group the blocks are the words of one length; a larger
vocabulary has more groups, which keeps blocks small.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import by_size, even, saved

#: Each byte of a text in Latin-1: letters (ASCII ones and U+00C0 to U+00FF) with A-Z as a-z, all else as a blank.
PLAIN = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256)).lower()

#: About as many words as a block should hold, and the most that a task multiplies at once.
BLOCK, TILE = 1000, 2048


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n) of the texts, added up as far as memory allows."""
    def flushed(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in seen], "n": list(seen.values())}).astype(
            {"word": object, "n": "int64"})

    seen: Counter = Counter()
    for frame in frames:
        for part in by_size([frame], "text", 4_000_000):
            for text in part["text"]:
                seen.update(text.encode("latin-1", "replace").translate(PLAIN).split())
            if len(seen) > 500_000:
                yield flushed(seen)
                seen.clear()
    yield flushed(seen)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts, A-Z as a-z."""
    return (documents.filter("text is not null").select("text").mapInPandas(_counted, "word string, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")))


def _groups(words: int) -> int:
    """Letter groups so that blocks of ten-letter words hold about ``BLOCK`` words."""
    return next(k for k in range(1, 27) if k == 26 or words <= BLOCK * comb(9 + k, k - 1))


def _edited(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters in ``b`` is that in ``a`` with one replaced, or with one more.

    Rows are padded with zeros; those of ``b`` are as long as those of ``a`` or one longer.
    """
    differ = a != b
    replaced = differ.sum(axis=1) == 1
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])
    behind = np.arange(a.shape[1] - 1) >= first[:, None]
    return replaced | ~((a[:, :-1] != b[:, 1:]) & behind).any(axis=1)


def _near_pairs(letters: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, one of them at home in the block, that differ by one edit; each pair once."""
    used = np.bincount(letters.ravel(), minlength=256) > 0
    cells = np.arange(len(letters))[:, None] * used.sum() + (np.cumsum(used) - 1)[letters]
    counts = np.bincount(cells.ravel(), minlength=len(letters) * used.sum()).reshape(len(letters), -1)
    counts = counts[:, 1:].astype("float32")  # the first column counts the padding
    lengths, squares = (letters > 0).sum(axis=1), (counts ** 2).sum(axis=1)
    here = np.flatnonzero(home)
    for at in range(0, len(here), TILE):
        for start in range(0, len(letters), TILE):
            own, other = here[at:at + TILE], np.arange(start, min(start + TILE, len(letters)))
            distance = squares[own][:, None] + squares[other] - 2 * counts[own] @ counts[other].T
            i, j = np.nonzero(distance <= 2)
            i, j = own[i], other[j]
            once = ~home[j] | (i < j)
            i, j = i[once], j[once]
            gap = lengths[j] - lengths[i]
            i, j = np.where(gap < 0, j, i), np.where(gap < 0, i, j)
            close = (np.abs(gap) <= 1) & (i != j)
            i, j = i[close], j[close]
            real = _edited(letters[i], letters[j])
            yield i[real], j[real]


def _compare_block(frame: pd.DataFrame) -> pd.DataFrame:
    """For every word with near words in the block: their number, and the most frequent one."""
    if not frame["home"].any():
        return pd.DataFrame(columns=["word", "n_near", "form", "form_n"])
    words, n = frame["word"].to_numpy(), frame["n"].to_numpy()
    data = [w.encode("latin-1") for w in words]
    width = max(map(len, data)) + 1
    letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in data), "uint8").reshape(-1, width)
    pairs = [np.concatenate(side) for side in zip(*_near_pairs(letters, frame["home"].to_numpy()))]
    near = pd.DataFrame({"i": np.concatenate(pairs), "j": np.concatenate(pairs[::-1])})
    # Latin-1 bytes sort as code points do
    rank = np.empty(len(data), "int64")
    rank[sorted(range(len(data)), key=data.__getitem__)] = np.arange(len(data))
    near = near.assign(n=-n[near["j"]], rank=rank[near["j"]]).sort_values(["i", "n", "rank"])
    best = near.drop_duplicates("i")
    return pd.DataFrame({"word": words[best["i"]], "n_near": near.groupby("i").size().to_numpy(),
                         "form": words[best["j"]], "form_n": n[best["j"]]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): near words of each word that has any, and the most frequent of them.

    ``words`` holds distinct words with their counts ``n``. Equal counts go to the word
    that is first in code-point order.
    """
    groups = _groups(words.count())
    cell = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.size(F.filter(
        F.split("word", ""), lambda letter: (letter != "") & (F.ascii(letter) % groups == g))))
    words = words.select("word", "n", cell.alias("cell"))

    def moved(steps: dict[int, int]):
        return F.array(*[F.col("cell")[g] + steps.get(g, 0) for g in range(groups)])

    # a pair of blocks meets in the one with the shorter words, or in that which comes first
    shorter = [moved({g: -1}) for g in range(groups)]
    earlier = [moved({g: -1, h: 1}) for g in range(groups) for h in range(g + 1, groups)]
    blocks = (words.groupBy("cell").count()
                   .select("cell", F.ceil(F.col("count") / (4 * BLOCK)).cast("int").alias("parts")))
    guests = words.select("word", "n", F.explode(F.array(*shorter, *earlier)).alias("cell"))
    part = F.pmod(F.xxhash64("word"), "parts").cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    # members of a large block are at home in one part of it, and guests in the parts before
    members = words.join(even(blocks), "cell").select(
        "word", "n", "cell", part.alias("own"), F.explode(F.filter(every, lambda p: p <= part)).alias("part"))
    guests = guests.join(even(blocks), "cell").select(
        "word", "n", "cell", F.lit(-1).alias("own"), F.explode(every).alias("part"))
    near = (members.unionByName(guests).withColumn("home", F.col("own") == F.col("part"))
                   .groupBy("cell", "part").applyInPandas(
                       _compare_block, "word string, n_near long, form string, form_n long"))
    first = F.struct(-F.col("form_n"), "form")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min_by("form", first).alias("form"),
                                    F.max("form_n").alias("form_n"))


def spelling_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """The words of all documents with the more frequent word that each may be a variant of.

    One row per word of at least ``least_length`` letters that occurs ``least_count`` times:
    ``word``, ``n``, ``n_near`` (words one letter away), ``form`` (the most frequent of
    them, if at least ``ratio`` times as frequent as the word, which has to exceed one),
    ``form_n`` and ``root`` (where following forms ends; the word itself without a form).
    Null and empty texts have no words; repeated rows count again; no documents give no rows.
    """
    words = saved(word_counts(documents).filter((F.length("word") >= least_length) & (F.col("n") >= least_count)),
                  "words")
    frequent = F.col("form_n") >= ratio * F.col("n")
    found = saved(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")), "forms")
    # every turn doubles the steps that a root is away
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(roots.join(even(further), "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = joined.drop("next")
        if joined.filter("next is not null").isEmpty():
            return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
