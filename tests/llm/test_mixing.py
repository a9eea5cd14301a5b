"""Mixing: targets by a plain loop, word sums near target, bounded copies, same result again."""

import random
import re

import pytest

from txlens.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes, share, most, weights):
    """Hand out by weight, cap, and hand out the excess again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    order += [None] if None in sizes else []
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and free:
        unit = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def test_targets_and_taken_words(spark):
    draw = random.Random(3)
    names = ["hot", "a", "b", "é", "Z", None]
    rows = [(i, "w " * min(3000, int(draw.paretovariate(1.1) * 20)), names[0 if i % 3 else i // 3 % 6])
            for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "b"), (3002, " \t\n", None), (5, rows[5][1], rows[5][2])]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mix_sources(docs).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id, r.size) for r in out) == sorted((d, words(t)) for d, t, _ in rows)
    sizes, taken = dict.fromkeys(names, 0), dict.fromkeys(names, 0)
    for r in out:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    targets = plain_targets(sizes, 1.5, 2, (3, 1, 2))
    for r in out:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    for name in names:
        assert abs(taken[name] - targets[name]) <= max(0.02 * targets[name], 200)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, out), key=str)


def test_empty_table_and_no_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    out = mix_sources(spark.createDataFrame([(1, None, None), (2, "", "a")], SCHEMA)).collect()
    assert sorted((r.doc_id, r.target, r.taken) for r in out) == [(1, 0.0, 0), (2, 0.0, 0)]
