"""Repair of conversations: the cheapest edits that make turns alternate.

A repaired conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Its turns and the four states between them (nothing yet, after a
system, a user or an assistant turn) form a lattice, and edits are its arcs. The cheapest
way through is found by auction: a path grows along the arc whose cost and next price are
least, and where that sum exceeds its last node's price, the price rises and the path
falls back. Prices so become the exact costs of finishing; of the arcs that are tight
under them, the trace takes the one whose edit comes first in the alphabet.

Long conversations are cut into pieces that are solved apart from each other, for each
state at their ends; only these results, not the turns, are then put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import even, saved


class Costs(NamedTuple):
    """What each edit costs, and what an unfinished turn adds unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    unfinished: int = 5


#: States between turns; the last is the end of the conversation.
START, SYSTEM, USER, ASSISTANT, END = "-suae"
#: Turns in a piece (a power of two), and rows that a path may grow before all prices behind them are exact.
PIECE, STRIDE = 256, 8

BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"


def _arcs(state: str, role: str, fault: str, costs: Costs) -> list[tuple[str, int, str]]:
    """(edits, cost, next state) of one turn, by the edits' initials.

    Edits are D, K, Ru or Ra, the last three maybe after an inserted Iu or Ia.
    """
    arcs = [("D", costs.delete, state)]
    if fault in "bd":
        return arcs
    extra = costs.unfinished if fault == "t" else 0
    due, other = (ASSISTANT, USER) if state == USER else (USER, ASSISTANT)
    for inserted, cost, role_due in ((f"I{due}", costs.insert + extra, other), ("", extra, due)):
        if role == role_due or (role == SYSTEM and state == START and not inserted):
            arcs.append((inserted + "K", cost, role))
        if role != role_due:
            arcs.append((f"{inserted}R{role_due}", cost + costs.rerole, role_due))
    return arcs


class _Lattice:
    """Prices of all nodes before the given turns, for the costs of leaving behind them."""

    def __init__(self, turns: str, leave: dict[str, int], costs: Costs):
        self.arcs = [{q: _arcs(q, turns[i], turns[i + 1], costs) for q in (START, SYSTEM, USER, ASSISTANT)}
                     for i in range(0, len(turns), 2)]
        size = len(self.arcs)
        self.price = [{} for _ in range(size)] + [{q: leave.get(q, inf) for q in (START, SYSTEM, USER, ASSISTANT)}]
        self.exact = [set() for _ in range(size)] + [set(self.price[-1])]
        for end in range(size, 0, -STRIDE):
            first = max(end - STRIDE, 0)
            least = min(self.price[end].values())
            for at in range(first, end):
                self.price[at] = dict.fromkeys(self.price[end], least)
            for state in self.price[end]:
                self.settle(first, state)

    def settle(self, at: int, state: str) -> None:
        """Auction from one node until its path meets a node whose price is exact."""
        if state in self.exact[at]:
            return
        path = [(at, state)]
        while True:
            at, state = path[-1]
            price = self.price[at + 1]
            value, after = min((cost + price[q], q) for _, cost, q in self.arcs[at][state])
            if self.price[at][state] < value:
                self.price[at][state] = value
                if len(path) > 1:
                    path.pop()
            elif value == inf or after in self.exact[at + 1]:
                for row, node in path:
                    self.exact[row].add(node)
                return
            else:
                path.append((at + 1, after))

    def trace(self, state: str) -> tuple[list[str], str]:
        """Edits along the tight arcs that come first, and the state they end in."""
        edits = []
        for at, arcs in enumerate(self.arcs):
            for edit, cost, after in arcs[state]:
                self.settle(at + 1, after)
                if self.price[at][state] == cost + self.price[at + 1][after]:
                    break
            edits.append(edit)
            state = after
        return edits, state


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str, first: bool, last: bool, costs: Costs) -> list[tuple[str, str, int, str]]:
    """(state before, state behind, cost, edits) of a piece, the edits of each turn separated by blanks.

    Behind the last turn's edits are those that close the conversation, if any.
    ``turns`` has two letters a turn: its role (s, u, a or x) and its fault (b, d, t or -).
    """
    closing = {START: "", ASSISTANT: "", USER: "Ia", SYSTEM: "IuIa"}
    ways = []
    for goal in ([END] if last else closing):
        leave = {q: costs.insert * (len(e) // 2) for q, e in closing.items()} if last else {goal: 0}
        lattice = _Lattice(turns, leave, costs)
        for state in ([START] if first else closing):
            if lattice.price[0][state] < inf:
                edits, end = lattice.trace(state)
                edits.append(closing[end] if last else "")
                ways.append((state, goal, lattice.price[0][state], " ".join(edits)))
    return ways


def _initials(edits: str) -> str:
    return edits.translate({ord(c): None for c in " ua"})


def _solved(costs: Costs):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ways = [cheapest_edits(*piece, costs) for piece in zip(frame["turns"], frame["first"], frame["last"])]
            yield frame[["conv", "block", "start", "turns"]].assign(ways=ways)
    return run


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose each piece's way, and sum up the conversation in the row of its last piece."""
    def framed(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=JOINED).astype(dict.fromkeys(JOINED[4:9], "Int64"))

    out: list[dict] = []
    pieces = (row for frame in frames for row in frame.itertuples(index=False))
    for conv, group in groupby(pieces, key=itemgetter(0)):
        group = list(group)
        behind, chosen = {END: 0, **dict.fromkeys((START, SYSTEM, USER, ASSISTANT), 0)}, []
        for piece in reversed(group):
            best: dict[str, tuple] = {}
            for way in piece.ways:
                entry = (way["cost"] + behind.get(way["after"], inf), _initials(way["edits"]), way)
                if entry[0] < inf and (way["before"] not in best or entry[:2] < best[way["before"]][:2]):
                    best[way["before"]] = entry
            behind = {state: entry[0] for state, entry in best.items()}
            chosen.append(best)
        state, rows, last = START, [], "x"
        faults, illegal = dict.fromkeys("bdt", 0), -1
        for piece, best in zip(group, reversed(chosen)):
            way = best[state][2]
            state = way["after"]
            rows.append({"conv": conv, "block": piece.block, "start": piece.start, "edits": way["edits"]})
            for fault in faults:
                faults[fault] += piece.turns[1::2].count(fault)
            roles = last + piece.turns[::2]
            illegal += sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
            last = roles[-1]
        rows[-1] |= {"blank": faults["b"], "duplicate": faults["d"], "truncated": faults["t"], "illegal": illegal,
                     "cost": int(behind[START]), "audit": "".join(_initials(row["edits"]) for row in rows)}
        out += rows
        if len(out) >= 10_000:
            yield framed(out)
            out = []
    yield framed(out)


JOINED = ["conv", "block", "start", "edits", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def repair_conversations(rows: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """Mend conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns go by ``turn`` (nulls first), then role and text. A turn is blank without any
    text, a duplicate if an earlier one has its role and text, and else truncated if it
    doesn't end in ``.``, ``!`` or ``?``; blank turns and duplicates are always deleted. Roles
    count by their first letter. Nulls in role and text read as empty; a null id is a
    conversation like any other. No rows give no conversations.

    Returns the turns of the repaired conversations (``conv_id``, ``place`` in two parts to
    sort by, ``role``, ``text``), and a row per conversation: ``gaps`` in the numbers of its
    turns, ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours out of order),
    ``cost``, and ``audit``: the initials of all edits (Delete, Insert, Keep, Rerole).
    """
    id_type = rows.schema["conv_id"].dataType
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    initial = F.substring("role", 1, 1)
    turns = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
        "turn", role.alias("role"), text.alias("text")).select(
        "*", F.unhex(F.md5(F.concat("role", F.lit("\n"), "text").cast("binary"))).alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(F.col("text").rlike(BLANK), "b").when(F.col("text").rlike(FINISHED), "-").otherwise("t").alias("fault"))
    by_turn = F.col("turn").asc_nulls_first()
    turns = saved(turns.repartitionByRange("conv", by_turn, "role", F.substring("text", 1, 32))
                       .sortWithinPartitions("conv", by_turn, "role", "text")
                       .withColumn("row", F.monotonically_increasing_id()), "turns")

    marks = turns.select("conv", "digest", "row", "initial", "fault")
    earliest = marks.groupBy("conv", "digest").agg(F.min("row").alias("earliest"), F.count("*").alias("n"))
    repeated = earliest.filter("n > 1").drop("n")
    fault = F.when((F.col("fault") != "b") & (F.col("row") > F.col("earliest")), "d").otherwise(F.col("fault"))
    block = F.shiftright("row", PIECE.bit_length() - 1)
    pieces = saved(marks.join(even(repeated), ["conv", "digest"], "left")
                        .groupBy("conv", block.alias("block"))
                        .agg(F.min("row").alias("start"), F.array_sort(F.collect_list(
                            F.struct("row", F.concat("initial", fault).alias("turn")))).alias("turns"))
                        .withColumn("turns", F.array_join("turns.turn", "")), "pieces")
    ends = pieces.groupBy("conv").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    ways = pieces.join(even(ends), "conv").select(
        "conv", "block", "start", "turns", (F.col("block") == F.col("low")).alias("first"),
        (F.col("block") == F.col("high")).alias("last")).mapInPandas(
        _solved(costs), "conv string, block long, start long, turns string, "
                        "ways array<struct<before:string,after:string,cost:long,edits:string>>")
    edits = saved(ways.repartition("conv").sortWithinPartitions("conv", "block").mapInPandas(
        _joined, "conv string, block long, start long, edits string, blank long, duplicate long, "
                 "truncated long, illegal long, cost long, audit string"), "edits")

    conv_id = F.when(F.col("conv") != "", F.expr("substring(conv, 2)")).cast(id_type).alias("conv_id")
    numbers = turns.select("conv", "turn").distinct().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    reports = edits.filter("audit is not null").join(numbers, "conv").select(
        conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    full = {"u": "user", "a": "assistant"}
    named = F.create_map(*[F.lit(x) for pair in full.items() for x in pair])
    steps = edits.select("conv", "block", "start", F.split("edits", " ").alias("edits"))
    edited = turns.select("conv", "row", "role", "text", block.alias("block")).join(steps, ["conv", "block"])
    at = (F.col("row") - F.col("start")).cast("int")
    # a piece's last turn also takes what is added behind it
    closes = at == F.size("edits") - 2
    step = F.concat(F.col("edits")[at], F.when(closes, F.col("edits")[at + 1]).otherwise(""))
    parts = edited.select("conv", "row", "role", "text", F.posexplode(
        F.regexp_extract_all(F.when(F.col("edits")[at] == "D", F.regexp_replace(step, "^D", "")).otherwise(step),
                             F.lit("[IKR][ua]?"), F.lit(0))).alias("part", "step"))
    new = named[F.substring("step", 2, 1)]
    turns = parts.select(
        conv_id, F.struct("row", "part").alias("place"),
        F.when(F.col("step") == "K", F.col("role")).otherwise(new).alias("role"),
        F.when(F.substring("step", 1, 1) == "I", "").otherwise(F.col("text")).alias("text"))
    return turns, reports
