"""Passages of benchmark items in documents, found by one Aho-Corasick automaton.

Both sides are cut into words of letters and digits, A-Z as a-z, so that case, spacing
and punctuation don't hide a passage. Every run of ``window`` words of an item is a
pattern. A word that occurs in the benchmark is written as a short code, and any other
as a code that no pattern holds; the automaton then reads each document once, and its
matches are mapped back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import by_size, saved

#: A word: ASCII letters and digits, and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Each byte of a text in UTF-8 as words are compared: A-Z as a-z, and what separates words as a blank.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Characters of a word's code. The first is from a range of its own, so codes align.
WIDTH, BASE = 3, 64
NO_WORD = "\x00" * WIDTH

RESULT = "doc_id {}, n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


class Passages:
    """The automaton over all windows of some items, given as (item id, text)."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.codes: dict[bytes, str] = {}
        windows: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for at in range(max(len(words) - window, 0) + 1 if words else 0):
                windows.setdefault(tuple(words[at:at + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for words, owners in windows.items():
            self.automaton.add_word("".join(map(self._code, words)), (len(words), owners))
        if windows:
            self.automaton.make_automaton()

    def _code(self, word: bytes) -> str:
        number = len(self.codes)
        if word not in self.codes:
            self.codes[word] = (chr(1000 + number // BASE ** 2) + chr(1 + number // BASE % BASE)
                                + chr(1 + number % BASE))
        return self.codes[word]

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Ranges of words inside any passage, in order and apart, and the items found."""
        ranges: list[list[int]] = []
        items: set[str] = set()
        if len(self.automaton):
            text = "".join(map(self.codes.get, words, repeat(NO_WORD)))
            for last, (length, owners) in self.automaton.iter(text):
                end = (last + 1) // WIDTH
                ranges.append([end - length, end])
                items |= owners
        return joined(ranges), items


def joined(ranges: list[list[int]]) -> list[list[int]]:
    """Ranges that touch or overlap made one."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def _parts(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str, str]]]:
    """All items, in parts of at most ``most`` bytes of text (or a single longer item)."""
    items = saved(benchmark.filter("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct(), "items")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // most)
    while parts:
        part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
        largest = items.groupBy(part.alias("part")).agg(
            F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("n")).filter("n > 1")
        if (largest.agg(F.max("size")).first()[0] or 0) <= most:
            break
        parts *= 2
    for number in range(parts):
        yield [tuple(row) for row in items.filter(part == number).collect()]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                  part_bytes: int = 1_000_000) -> DataFrame:
    """Where documents repeat ``window`` or more words in a row of a benchmark item.

    An item of fewer words counts if all of it occurs. One row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside a passage), ``spans`` (start and end of each
    stretch of such words in the text, in characters) and ``items`` (ids of the items
    found, sorted as strings; an item without an id is found but not listed).
    Null texts have no words, repeated rows stay, an empty benchmark is found nowhere.

    Executors get the benchmark in parts of at most ``part_bytes``; documents are read
    once per part, which is once for all common benchmarks.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = RESULT.format(id_type)

    def scan(items: list[tuple[str, str]], last: bool):
        sent = spark.sparkContext.broadcast(items)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages = Passages(sent.value, window)
            for frame in by_size(frames, "text", 4_000_000):
                rows = []
                for text, ranges, known in zip(frame["text"], frame["ranges"], frame["items"]):
                    words = words_of(text)
                    found, items = passages.find(words)
                    found = joined(found + [list(map(int, r)) for r in ranges])
                    items = sorted({*items, *known} - {""})
                    if last:
                        places = [m.span() for m in WORD.finditer(text)] if found else []
                        spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in found]
                        rows.append((len(words), sum(b - a for a, b in found), spans, items))
                    else:
                        rows.append((text, found, items))
                columns = ["n_words", "n_hit", "spans", "items"] if last else ["text", "ranges", "items"]
                out = pd.DataFrame(rows, columns=columns)
                out.insert(0, "doc_id", frame["doc_id"].array)
                yield out
        return run

    spark = documents.sparkSession
    carried = f"doc_id {id_type}, text string, ranges array<array<long>>, items array<string>"
    rows = documents.select("doc_id", "text", F.array().cast("array<array<long>>").alias("ranges"),
                            F.array().cast("array<string>").alias("items"))
    ahead: list[tuple[str, str]] = []
    for number, items in enumerate(_parts(benchmark, part_bytes)):
        if number:
            rows = saved(rows.mapInPandas(scan(ahead, False), carried), "passages")
        ahead = items
    return rows.mapInPandas(scan(ahead, True), schema)
