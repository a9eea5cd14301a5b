"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized and cut only where they are longer than a sequence.
The pieces are dealt at random into groups of bounded size, and each group is
packed best-fit decreasing: longest piece first, each into the fullest
sequence that still has room for it. A group leaves less than one sequence of
room it could have shared, so many groups pack about as tightly as one.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import by_size, saved

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE = PIECE + ", sequence_id long, offset long"


class WordTokenizer:
    """Token ids of texts, for tokenizers that never join text across white space.

    Words repeat, so each worker keeps the ids of words and word parts it has
    seen, as little-endian unsigned 32-bit bytes, and drops them after ``keep``.
    New words of Latin-1 letters, with marks behind them or not, skip the
    tokenizer's general text handling if it treats such letters one by one.
    """

    MARKS = ".,;:!?"

    def __init__(self, path: str, keep: int = 800_000):
        from tokenizers import Tokenizer
        self._full = Tokenizer.from_file(path)
        self._special = tuple(t.content for t in self._full.get_added_tokens_decoder().values())
        self._keep = keep
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        letters = [chr(c) for c in range(256) if chr(c).isalpha()]
        self._letters = {ord(c): "".join(p for p, _ in self._split(c)) for c in letters}
        self._plain = [p for p, _ in self._split("".join(letters) + self.MARKS)] == [
            "".join(self._letters.values()), self.MARKS]

    def _split(self, word: str) -> list[tuple[str, tuple[int, int]]]:
        return self._full.pre_tokenizer.pre_tokenize_str(self._full.normalizer.normalize_str(word))

    def _part(self, part: str) -> bytes:
        if (ids := self._parts.get(part)) is None:
            ids = np.array([t.id for t in self._full.model.tokenize(part)], "<u4").tobytes()
            self._parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(self.MARKS)
        if self._plain and letters.isalpha() and (letters.isascii() or max(letters) < "\u0100"):
            ids = self._part(letters.translate(self._letters))
            return ids + self._part(word[len(letters):]) if len(letters) < len(word) else ids
        if any(s in word for s in self._special):
            return np.array(self._full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([self._part(part) for part, _ in self._split(word)])

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self._words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        ids = b"".join([known[w] for w in words])
        for seen in (known, self._parts):
            if len(seen) > self._keep:
                seen.clear()
        return ids


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer; later tasks of the same worker go on with its words."""
    return WordTokenizer(path)


class OpenSequences:
    """Open sequences by remaining room: a segment tree finds the tightest fit."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._size)
        self._at: list[list[int]] = [[] for _ in range(self._size)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._size
        while node:
            self._open[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self._at[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room of at least ``length``, or None."""
        node = length + self._size
        if not self._open[node]:
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._size
        self._count(room, -1)
        return room, self._at[room].pop()


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length; ``lengths`` must not increase."""
    bins, used = OpenSequences(capacity), 0
    sequences, offsets = [], []
    for length in lengths:
        room, sequence = bins.take(length) or (capacity, used)
        used += sequence == used
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            bins.add(room - length, sequence)
    return sequences, offsets


def tokenized_pieces(documents: DataFrame, tokenizer: str | None = None,
                     capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: a document's ids and ``end_id``, cut only above ``capacity``.

    A null text counts as empty and gives a piece that holds ``end_id`` alone.
    ``tokenizer`` is a file of the ``tokenizers`` library, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names on each executor.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        encoder = word_tokenizer(path)
        end = np.array([end_id], "<u4").tobytes()
        for frame in by_size(frames, "text", 4_000_000):
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder.encode(text or "") + end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc, start // (4 * capacity), start // 4, len(part) // 4,
                                 zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 65_536) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity``.

    Every row gets its own place, repeated rows too. Results depend only on the
    rows, not on their order or partitions.
    """
    groups = max(1, math.ceil(pieces.count() / group_rows))

    def place(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequences, offsets = best_fit(frame["length"].tolist(), capacity)
        return frame.drop(columns="group").assign(
            sequence_id=np.array(sequences, "int64") + (key[0] << 32), offset=offsets)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(place, PLACE)


def pack_documents(documents: DataFrame, tokenizer: str | None = None,
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    Returns a row per piece: its document, number, start, length and id checksum,
    with the sequence that holds it and its offset there. An empty table gives
    no rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    pieces = saved(tokenized_pieces(documents, tokenizer, capacity, end_id), "pieces")
    return pack_pieces(pieces, capacity)
