"""Benchmark passages in documents, against a plain comparison of word lists."""

import random
import re

import pytest

from txlens.llm.decontamination import find_passages

DOCUMENTS, BENCHMARK = "doc_id long, text string, items string", "item_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    """(words, words hit, items) by looking for every window at every place."""
    words, hit, found = words_of(text), set(), set()
    for item, other in items:
        other = words_of(other)
        size = min(window, len(other))
        for at in range(len(other) - size + 1 if size else 0):
            for place in range(len(words) - size + 1):
                if words[place:place + size] == other[at:at + size]:
                    hit |= set(range(place, place + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found - {"None"})


@pytest.mark.parametrize("part_bytes", [1_000_000, 400])
def test_equals_a_plain_search(spark, part_bytes):
    draw = random.Random(11)
    letters = ["Aa", "b", "é", "D1", "ß", "İ"]
    text = lambda n: "".join(draw.choice(letters) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(draw.randrange(1, 12))) for i in range(12)]
    items += [(3, items[3][1]), (20, None), (21, "?!"), (None, text(6)), (22, items[5][1])]
    docs = [(i, text(draw.randrange(40)), "x") for i in range(60)] + [(7, None, "x"), (8, "", None)]
    docs += [(None, items[4][1].upper(), "x")] * 2
    got = find_passages(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(items, BENCHMARK),
                        window=5, part_bytes=part_bytes).collect()
    want = [(i, *plain(t, items, 5)) for i, t, _ in docs]
    key = lambda row: str(row)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=key) == sorted(want, key=key)
    texts = {i: t for i, t, _ in docs}
    for row in got:
        if row.doc_id not in (None, 7, 8):
            assert row.n_hit == sum(len(words_of(texts[row.doc_id][a:b])) for a, b in row.spans)


def test_spans_are_places_in_the_original_text(spark):
    docs = [(1, "Well: THE Quick,\tbrown  fox; jumps!")]
    row = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame([(5, "the quick brown fox")], BENCHMARK), window=3).first()
    assert [docs[0][1][a:b] for a, b in row.spans] == ["THE Quick,\tbrown  fox"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], BENCHMARK)
    assert [tuple(r) for r in find_passages(docs, none).collect()] == [(1, 2, 0, [], [])]
    assert find_passages(docs.limit(0), none).count() == 0
