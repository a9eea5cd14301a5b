"""Language identification by a linear-chain conditional random field over words.

Every word has scores per language from hashed features: its letter pairs and
triples, edges included, which are its affixes, and the word itself. Learned
transitions tie neighbouring words together, so that a text may switch between
languages. Forward-backward gives each word's chances, and their sum over the
whole text decides the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import by_size

BUCKETS = 1 << 16
BLOCK = 64
#: Certainty from which a text counts as written in known languages. 1,600 clean texts that the field
#: had not seen, and 153 that mix languages, all had more; random letters had 0.46 in the median.
LEAST_CERTAINTY = 0.7
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "uint64")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets, the first feature of each word, and each text's number of words."""
    parts = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "uint32")
    alpha = _letters()[codes]
    codes = np.where(alpha, codes, 0).astype("uint64") * _MIX[0]
    start = np.flatnonzero(alpha[1:] & ~alpha[:-1]) + 1
    text_ends = np.cumsum([len(p) for p in parts])
    words = np.diff(np.searchsorted(start, text_ends), prepend=0)
    # a pair and a triple end at every letter and at the blank after each word
    at = np.flatnonzero(alpha | np.concatenate([[False], alpha[:-1]]))
    pair = codes[at] + (codes[at - 1] >> np.uint64(7)) * _MIX[1]
    triple = pair + (np.where(alpha[at - 1], codes[at - 2], 0) >> np.uint64(11)) * _MIX[2] + np.uint64(1)
    first = np.searchsorted(at, start)
    triple ^= triple >> np.uint64(29)
    triple *= _MIX[1]
    whole = np.add.reduceat(triple, first) * _MIX[2] if len(first) else np.empty(0, "uint64")
    # layout of each word: its pairs and triples in turn, then the word itself
    size = np.diff(np.append(first, len(at)))
    begin = 2 * first + np.arange(len(first))
    out = np.empty(2 * len(at) + len(first), "int64")
    place = 2 * np.arange(len(at)) + np.repeat(np.arange(len(first)), size)
    out[place] = (pair * _MIX[2]) >> np.uint64(48)
    out[place + 1] = triple >> np.uint64(48)
    out[begin + 2 * size] = whole >> np.uint64(48)
    return out, begin, words


class WordChain:
    """Weights of the field: scores of features per language, and of changes between languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, changes: np.ndarray):
        self.languages, self.weights, self.changes = languages, weights, changes

    def emissions(self, buckets: np.ndarray, begin: np.ndarray) -> np.ndarray:
        if not len(begin):
            return np.empty((0, len(self.languages)))
        return np.stack([np.add.reduceat(w[buckets], begin) for w in self.weights], axis=1).astype("float64")

    def chances(self, scores: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each word's chance of each language, and expected changes.

        Texts are cut into blocks. The products of each block's steps come first, for all
        blocks at once; they carry the state from block to block, and then all blocks run again
        from their true states. So a very long text takes no more steps than many short ones.
        """
        n, move = len(self.languages), np.exp(self.changes - self.changes.max())
        blocks = -(-words // BLOCK)
        row = np.repeat(np.cumsum(blocks) - blocks, words) * BLOCK + (
            np.arange(len(scores)) - np.repeat(np.cumsum(words) - words, words))
        total = int(blocks.sum())
        if not total:
            return np.empty((0, n)), np.zeros((n, n))
        likely = np.ones((total * BLOCK, n))
        likely[row] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
        real = np.zeros(total * BLOCK, bool)
        real[row] = True
        likely, real = likely.reshape(total, BLOCK, n), real.reshape(total, BLOCK)
        product = np.broadcast_to(np.eye(n), (total, n, n)).copy()
        for t in range(BLOCK):
            step = (product @ move) * likely[:, t, None, :]
            product = np.where(real[:, t, None, None], step / step.sum(axis=(1, 2), keepdims=True), product)
        enter, leave = np.full((total, n), 1.0 / n), np.ones((total, n))
        first = np.cumsum(blocks) - blocks
        for k in range(1, int(blocks.max())):
            at = first[blocks > k] + k
            state = np.einsum("bi,bij->bj", enter[at - 1], product[at - 1])
            enter[at] = state / state.sum(axis=1, keepdims=True)
            back = first[blocks > k] + blocks[blocks > k] - 1 - k
            state = np.einsum("bij,bj->bi", product[back + 1], leave[back + 1])
            leave[back] = state / state.sum(axis=1, keepdims=True)
        ahead, changed = np.empty((total, BLOCK, n)), np.zeros((n, n))
        state = enter
        for t in range(BLOCK):
            step = (state @ move) * likely[:, t]
            state = np.where(real[:, t, None], step / step.sum(axis=1, keepdims=True), state)
            ahead[:, t] = state
        state, out = leave, np.empty((total, BLOCK, n))
        for t in range(BLOCK - 1, -1, -1):
            both = ahead[:, t] * state
            out[:, t] = both / both.sum(axis=1, keepdims=True)
            after = likely[:, t] * state
            before = ahead[:, t - 1] if t else enter
            pairs = before[:, :, None] * move * after[:, None, :]
            changed += (pairs / pairs.sum(axis=(1, 2), keepdims=True))[real[:, t]].sum(axis=0)
            step = after @ move.T
            state = np.where(real[:, t, None], step / step.sum(axis=1, keepdims=True), state)
        return out.reshape(-1, n)[row], changed

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its share of each text; ``und`` for a text without letters."""
        buckets, begin, words = word_features(texts)
        chances, _ = self.chances(self.emissions(buckets, begin), words)
        ends = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(chances, axis=0)])
        last = np.cumsum(words)
        sums = ends[last] - ends[last - words]
        return [(self.languages[int(s.argmax())], float(min(1.0, max(0.0, s.max() / w)))) if w else ("und", 0.0)
                for s, w in zip(sums, words)]

    def certainty(self, texts: list[str]) -> np.ndarray:
        """How surely each text's words are of some known language, from 0 (as by chance) to 1.

        A text that switches between known languages is as certain as one in a single language.
        Without letters it is 0. A field of one language can't tell and gives 1 to all others.
        """
        buckets, begin, words = word_features(texts)
        chances, _ = self.chances(self.emissions(buckets, begin), words)
        sums = np.bincount(np.repeat(np.arange(len(words)), words), chances.max(axis=1), len(words))
        n = len(self.languages)
        if n == 1:
            return (words > 0).astype("float64")
        return np.where(words > 0, (sums / np.maximum(words, 1) * n - 1) / (n - 1), 0.0)


def fit_chain(passages: list[tuple[str, str]], turns: int = 40, rate: float = 0.5) -> WordChain:
    """Fit to (language, passage) by gradient steps on the field's likelihood.

    Passages are strung together, ten at a time in random order, so that the field sees
    texts that switch and learns how rarely neighbouring words do.
    """
    languages = sorted({lang for lang, _ in passages})
    order = np.random.default_rng(11).permutation(len(passages))
    passages = [passages[i] for i in order]
    buckets, begin, words = word_features([text for _, text in passages])
    truth = np.repeat([languages.index(lang) for lang, _ in passages], words)
    chains = np.add.reduceat(words, np.arange(0, len(words), 10))
    n, size = len(languages), np.diff(np.append(begin, len(buckets)))
    model = WordChain(languages, np.zeros((n, BUCKETS), "float32"), np.zeros((n, n)))
    seen = np.zeros((n, n))
    inside = np.ones(len(truth), bool)
    inside[(np.cumsum(chains) - chains)[chains > 0]] = False
    np.add.at(seen, (truth[:-1][inside[1:]], truth[1:][inside[1:]]), 1)
    squares, change_squares = np.full((n, BUCKETS), 1e-6), np.full((n, n), 1e-6)
    for _ in range(turns if n > 1 else 0):
        chances, changed = model.chances(model.emissions(buckets, begin), chains)
        for k in range(n):
            wrong = np.repeat((truth == k) - chances[:, k], size) / len(truth)
            slope = np.bincount(buckets, wrong, BUCKETS) - 1e-7 * model.weights[k]
            squares[k] += slope * slope
            model.weights[k] += (rate * slope / np.sqrt(squares[k])).astype("float32")
        slope = (seen - changed * seen.sum() / max(changed.sum(), 1e-9)) / len(truth)
        change_squares += slope * slope
        model.changes += rate * slope / np.sqrt(change_squares)
    return model


def learn_languages(documents: DataFrame, per_language: int = 300, chars: int = 1000) -> WordChain | None:
    """Fit on a passage of ``chars`` characters from about ``per_language`` documents a language.

    Documents are drawn by hash of their id and passages start at any place of the text. Rows
    without text or ``lang`` teach nothing; None if no row is left.
    """
    rows = documents.filter("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    part = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.lit(1), F.length("text") - chars)) + 1
    sample = rows.filter(draw < part[F.col("lang")]).select(
        "doc_id", "lang", F.col("text").substr(start.cast("int"), F.lit(chars)).alias("text"))
    return fit_chain([(r["lang"], r["text"]) for r in sample.orderBy("doc_id", "text").collect()])


def identify_languages(documents: DataFrame, model: WordChain | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text.

    Null texts and texts without letters are ``und`` with a score of 0, as are all documents
    if there is no model. Repeated rows each get their prediction.
    """
    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(frames, "text", 1_000_000):
            texts = [t or "" for t in frame["text"]]
            found = model.predict(texts) if model else [("und", 0.0)] * len(texts)
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "lang_pred": [x for x, _ in found],
                                "score": [s for _, s in found]})

    return documents.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def in_known_languages(documents: DataFrame, model: WordChain | None) -> DataFrame:
    """The documents whose text is in languages that the model knows, all columns as they are.

    Null texts and texts without letters go in any case; without a model all others stay.
    """
    if model is None:
        return documents.filter("text rlike '\\\\p{L}'")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.DataFrame({"text": batch.column("text").to_pylist()}, dtype="object")
            keep = [model.certainty([t or "" for t in part["text"]]) >= LEAST_CERTAINTY
                    for part in by_size([texts], "text", 1_000_000)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *keep])))

    return documents.mapInArrow(known, documents.schema)
