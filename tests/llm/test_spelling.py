"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

import pytest

from txlens.llm import spelling
from txlens.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, least_length=5, least_count=3):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("block", [1000, 5])
def test_equals_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TILE", 64)
    draw = random.Random(12)
    stems = ["".join(draw.choices("abÉéns", k=draw.randrange(5, 9))) for _ in range(25)]
    texts = [None, "", "12 ab! x"]
    for stem in stems:
        for _ in range(6):
            word = list(stem)
            for _ in range(draw.randrange(3)):  # letters are changed, dropped or doubled, made up for the test
                at = draw.randrange(len(word))
                word[at] = draw.choice(["", word[at] * 2, draw.choice("abÉénsT")]) or ""
                word = list("".join(word))
            texts.append(("".join(word) + draw.choice([" ", ", ", "1"])) * draw.choice([2, 3, 4, 9, 30]))
    texts += [texts[5]] * 2
    got = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()
    want = plain(texts)
    assert len(want) > 60 and sum(w[3] is not None for w in want) > 20
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string, word string, n int")
    assert spelling_variants(empty).count() == 0
