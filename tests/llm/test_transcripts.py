"""Conversation repair against a search over all states, on made-up chat turns."""

import random

import pytest

from txlens.llm import transcripts
from txlens.llm.transcripts import Costs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int"
CHEAP_INSERTS = Costs(rerole=3, delete=4, insert=1, unfinished=2)


def plain(rows, costs):
    """(blank, duplicate, truncated, illegal, cost, audit, turns): cheapest by (cost, audit), row by row."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("b" if not body else "d" if (role, text) in seen else "" if body[-1] in ".!?" else "t")
        seen.add((role, text))
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    full = {"u": "user", "a": "assistant"}

    def inserted(states):
        for _ in range(2):
            for state, (cost, audit, turns) in list(states.items()):
                new = following[state]
                best = (cost + costs.insert, audit + "I", turns + ((full[new], ""),))
                states[new] = min(states.get(new, best), best)
        return states

    states = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        after = {}

        def reach(state, *way):
            after[state] = min(after.get(state, way), way)

        for state, (cost, audit, turns) in states.items():
            reach(state, cost + costs.delete, audit + "D", turns)
        for state, (cost, audit, turns) in inserted(dict(states)).items():
            if fault in ("b", "d"):
                continue
            more = cost + costs.unfinished * (fault == "t")
            due = following[state]
            if role[:1] == due or (state == "" and role[:1] == "s"):
                reach(role[:1], more, audit + "K", turns + ((role, text),))
            reach(due, more + costs.rerole, audit + "R", turns + ((full[due], text),))
        states = after
    ends = inserted(states)
    cost, audit, turns = min(ends[s] for s in ("", "a") if s in ends)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (*(faults.count(f) for f in "bdt"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, turns)


@pytest.mark.parametrize("piece,costs", [(256, Costs()), (4, Costs()), (4, CHEAP_INSERTS), (256, CHEAP_INSERTS)])
def test_equals_a_plain_search(spark, monkeypatch, piece, costs):
    monkeypatch.setattr(transcripts, "PIECE", piece)
    draw = random.Random(13)
    rows = []
    for conv in [None, *range(60)]:
        for _ in range(draw.choice([1, 2, 5, 9, 40])):
            rows.append((conv, draw.choice([None, *range(12)]), draw.choice(["user", "assistant", "system", None, "tool"]),
                         draw.choice(["Hi.", "Yes!", "What? ", "and then", "ok.", "so", " ", None, "é.\n", "No?"]), 1))
    rows += [(70, t, ["user", "assistant"][t % 2], f"Turn {t}.", 1) for t in range(50) if t != 17]
    turns, reports = repair_conversations(spark.createDataFrame(rows, SCHEMA), costs)
    said = {}
    for row in turns.orderBy("place").collect():
        said.setdefault(row.conv_id, []).append((row.role, row.text))
    got = {r.conv_id: (*r[2:], tuple(said.get(r.conv_id, ()))) for r in reports.collect()}
    want = {conv: plain([r[1:4] for r in rows if r[0] == conv], costs) for conv in {r[0] for r in rows}}
    assert got == want
    assert {r.conv_id: r.gaps for r in reports.collect()}[70] == 1


def test_no_conversations(spark):
    turns, reports = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert turns.count() == reports.count() == 0
