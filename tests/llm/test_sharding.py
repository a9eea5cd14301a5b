"""Sharding: exact quotas, gapless slots, equal texts together."""

import random
import zlib
from collections import defaultdict

from txlens.llm.sharding import passage_links, shard_documents

SCHEMA = "doc_id long, text string"


def check(rows, out, shards=8):
    assert sorted(r.doc_id for r in out) == sorted(d for d, _ in rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_groups_stay_whole_and_giants_spread(spark):
    rows = [(i, "made-up hot text") for i in range(300)]
    rows += [(300 + i, f"pair {i // 2}") for i in range(200)]
    rows += [(500 + i, f"single {i}") for i in range(290)]
    rows += [(790 + i, None) for i in range(9)] + [(799, "")]
    out = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    check(rows, out)
    text, where = dict(rows), defaultdict(set)
    for r in out:
        where[text[r.doc_id]].add(r.shard)
        body = (text[r.doc_id] or "").encode()
        assert r.size == len(body) + 1
        assert r.text_crc32 == (None if text[r.doc_id] is None else zlib.crc32(body))
    split = sum(len(where[f"pair {i}"]) > 1 for i in range(100))
    assert split <= 3, "pairs are split only to reach exact quotas"
    assert len(where["made-up hot text"]) <= 5


def test_everything_linked(spark):
    rows = [(i, f"trio {i // 3}") for i in range(600)]
    out = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    check(rows, out)
    where = defaultdict(set)
    for r in out:
        where[r.doc_id // 3].add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) <= 8


def test_empty_repeated_and_few_rows(spark):
    assert shard_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(7, "same"), (7, "same"), (7, "same")]
    wide = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 SCHEMA + ", shard int, position string")
    check(rows, shard_documents(wide).collect())


def test_propagation_keeps_planted_groups_together(spark):
    draw = random.Random(4)
    rows = [(i, f"text {i}") for i in range(960)] + [(i, "text 5") for i in range(960, 970)] + [(970, None)]
    group = {i: i % 40 for i in range(960)}
    links = [(i, draw.choice([j for j in range(group[i], 960, 40) if j != i])) for i in range(960) for _ in range(4)]
    links += [(draw.randrange(960), draw.randrange(960)) for _ in range(60)] + [(970, 3), (None, 4), (5000, 6)]
    table = spark.createDataFrame(rows, SCHEMA)
    cuts = {}
    for turns in (0, 10):
        out = shard_documents(table, links=spark.createDataFrame(links, "a long, b long"), turns=turns).collect()
        check(rows, out)
        shard = {r.doc_id: r.shard for r in out}
        cuts[turns] = sum(shard[a] != shard[b] for a, b in links[:-3])
        assert len({shard[i] for i in (5, *range(960, 970))}) == 1
    assert cuts[0] > 0.8 * len(links) and cuts[10] < 0.35 * len(links), cuts


def test_documents_with_the_same_longest_line_are_linked(spark):
    line = "A passage of well over fifty characters that two documents share."
    rows = [(1, f"one\n{line}"), (2, f"{line}\ntwo"), (3, "short\nlines"), (4, "short\nlines"), (5, None), (6, line[:-1])]
    assert [tuple(r) for r in passage_links(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 2)]
