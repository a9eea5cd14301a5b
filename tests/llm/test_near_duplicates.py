"""Near-duplicate documents against a comparison of all pairs of sets."""

import random
import re

from txlens.llm.components import connected_components
from txlens.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_components(texts, words, percent):
    """Smallest reachable id per document, from full sets of all pairs."""
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root, {i: len(s) for i, s in sets.items()}


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts, number = {}, 0
    for _ in range(12):  # made-up texts, each with copies that drift away word by word
        words = draw.choices(vocabulary, k=draw.choice([3, 20, 60, 200]))
        for _ in range(8):
            texts[number] = " ".join(words)
            number += 1
            words = list(words)
            for _ in range(draw.choice([0, 1, max(1, len(words) // 40)])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    texts |= {900: None, 901: "", 902: " \t\n", 903: "W1 w2", 904: "w1  W2", 905: "É w2", 906: "é w2"}
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    root, size = brute_components(texts, 4, 80)
    out = near_duplicates(docs, words=4).collect()
    assert {r.doc_id: r.component_id for r in out} == root
    assert {r.doc_id: r.n_shingles for r in out} == size
    assert all(r.kept == (r.doc_id == r.component_id) for r in out) and len(out) == len(texts)


def test_repeated_rows_share_a_group_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)],
                                 "doc_id long, text string")
    out = near_duplicates(docs).collect()
    assert [r.component_id for r in out if r.doc_id == 1] == [1, 1] and len(out) == 4
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7)]
    found = {r["id"]: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 200)}
