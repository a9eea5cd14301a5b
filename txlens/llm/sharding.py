"""Sharding a corpus evenly while linked documents stay together, by label propagation.

Documents with equal texts are one unit, since they have the same neighbours. Units start
in the shard where most of their members were dealt to. In each turn, a join tells every
unit in which shards its neighbours are now, and units move to where they have most links,
as far as the quotas leave room or others leave. Documents without links, and units that
fit nowhere whole, fill the shards up to exact quotas at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import even, numbered, saved


def _giants(groups: DataFrame, quota: int) -> list:
    """Groups above a whole quota; fewer than there are shards, plus one."""
    return groups.filter(F.col("members") > quota).collect()


def _propagate(votes: DataFrame, quota: int, shards: int) -> DataFrame:
    """Give groups a ``home`` where they fit: (unit, home).

    Large groups, of over a 64th of a quota, are few by that bound and are
    placed one by one. Of smaller ones, a shard takes as many as it has room
    for, chosen by hash, until no group that is left finds room.
    """
    room = [quota] * shards
    homes = []
    large = votes.filter(F.col("members") > quota // 64 + 1).collect()
    for r in sorted(large, key=lambda r: (-r["members"], r["unit"])):
        fits = [s for s in range(shards) if room[s] >= r["members"]]
        if fits:
            home = max(fits, key=lambda s: (r["votes"][s] * room[s], room[s], -s))
            room[home] -= r["members"]
            homes.append((r["unit"], home))
    spark = votes.sparkSession
    placed = [spark.createDataFrame(homes, "unit long, home int")]
    left = votes.filter(F.col("members") <= quota // 64 + 1)
    turn = 0
    while True:
        open_ = [s for s in range(shards) if room[s] > 0]
        if not open_:
            break
        # the most votes win; ties fall differently for each group
        best = F.array_max(F.array(*[
            F.struct(F.col("votes")[s].alias("votes"),
                     F.pmod(F.xxhash64("unit", F.lit(s)), F.lit(1 << 20)).alias("tie"),
                     F.lit(s).alias("home")) for s in open_]))
        asked = left.withColumn("home", best["home"])
        wanted = {r["home"]: r["n"] for r in
                  asked.groupBy("home").agg(F.sum("members").alias("n")).collect()}
        if not wanted:
            break
        share = F.create_map(*[F.lit(x) for s, n in wanted.items()
                               for x in (s, min(1.0, room[s] / n))])
        draw = F.pmod(F.xxhash64("unit", F.lit(f"turn {turn}")), F.lit(1 << 30)) / (1 << 30)
        asked = saved(asked.withColumn("moves", draw < share[F.col("home")]), "votes")
        moved = {r["home"]: r["n"] for r in asked.filter("moves").groupBy("home")
                 .agg(F.sum("members").alias("n")).collect()}
        placed.append(asked.filter("moves").select("unit", "home"))
        if not moved:
            break
        for s, n in moved.items():
            room[s] -= n
        left = asked.filter(~F.col("moves")).drop("home", "moves")
        turn += 1
    out = placed[0]
    for part in placed[1:]:
        out = out.unionByName(part)
    return out


def _shares(load: list[int], moves: dict[tuple[int, int], int], quota: int) -> list[float]:
    """Which share of those who want into each shard may move, so that none exceeds its quota.

    Every shard starts open and closes as far as its room and those who leave it demand.
    """
    shares = [1.0] * len(load)
    for _ in range(100):
        for s in range(len(load)):
            wanted = sum(n for (_, to), n in moves.items() if to == s)
            leaving = sum(n * shares[to] for (at, to), n in moves.items() if at == s)
            if wanted:
                shares[s] = max(0.0, min(shares[s], (quota - load[s] + leaving) / wanted))
    return shares


def _attract(homes: DataFrame, links: DataFrame, quota: int, shards: int, turns: int) -> DataFrame:
    """Move units to the shards of their neighbours, turn by turn: (unit, members, home).

    ``links`` holds (unit, other, weight) in both directions. Half of the units, another half
    each turn, may move, or neighbours would change places for ever. Very large units only
    attract others.
    """
    for turn in range(2 * turns):
        near = homes.select(F.col("unit").alias("other"), "home")
        pull = links.join(even(near), "other").groupBy("unit", "home").agg(F.sum("weight").alias("weight"))
        draw = F.pmod(F.xxhash64("unit", F.lit(f"draw {turn // 2}")), F.lit(1 << 30)) / (1 << 30)
        may = (F.pmod(F.xxhash64("unit", F.lit(f"half {turn // 2}")), F.lit(2)) == turn % 2) & (
            F.col("members") <= quota // 64 + 1)
        own = homes.select("unit", "members", F.col("home").alias("now"))
        wishes = (own.filter(may).join(pull, "unit").groupBy("unit", "members", "now").agg(
            F.max(F.struct("weight", "home")).alias("best"),
            F.coalesce(F.max(F.when(F.col("home") == F.col("now"), F.col("weight"))), F.lit(0)).alias("held"))
            .filter("best.weight > held").select("unit", "members", "now", F.col("best.home").alias("home")))
        wishes = saved(wishes, "wishes")
        moves = {(r.now, r.home): r.n for r in wishes.groupBy("now", "home").agg(F.sum("members").alias("n")).collect()}
        if not moves and turn % 2:
            break
        loads = {r.home: r.n for r in homes.groupBy("home").agg(F.sum("members").alias("n")).collect()}
        # a twentieth more than fits keeps full shards open to exchange; single documents make room in the end
        shares = _shares([loads.get(s, 0) for s in range(shards)], moves, quota + quota // 20)
        share = F.get(F.array(*map(F.lit, shares)), F.col("home"))
        moved = wishes.filter(draw < share).select("unit", F.col("home").alias("new"))
        homes = saved(homes.join(moved, "unit", "left").select(
            "unit", "members", F.coalesce("new", "home").alias("home")), "homes")
    return homes


def passage_links(documents: DataFrame, least: int = 50) -> DataFrame:
    """(a, b): documents whose longest line is the same, each linked to the first of them.

    Lines of fewer than ``least`` characters link nothing.
    """
    line = F.array_max(F.transform(F.split("text", "\n"), lambda x: F.struct(F.length(x).alias("n"), F.xxhash64(x))))
    keys = saved(documents.select("doc_id", line.alias("line")).filter(F.col("line.n") >= least), "lines")
    first = keys.groupBy("line").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return keys.join(even(first), "line").filter("a <> doc_id").select("a", F.col("doc_id").alias("b"))


def _unit_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    """(unit, other, weight) in both directions, from links between document ids."""
    units = rows.filter("unit is not null").select("doc_id", "unit").distinct()
    for side in "ab":
        own = units.select(F.col("doc_id").alias(side), F.col("unit").alias(f"unit_{side}"))
        links = links.join(even(own), side)
    pairs = links.filter("unit_a <> unit_b").select(F.explode(F.array(
        F.struct(F.col("unit_a").alias("unit"), F.col("unit_b").alias("other")),
        F.struct(F.col("unit_b").alias("unit"), F.col("unit_a").alias("other")))).alias("link"))
    return saved(pairs.groupBy("link.unit", "link.other").agg(F.count("*").alias("weight")), "links")


def shard_documents(documents: DataFrame, shards: int = 8, links: DataFrame | None = None,
                    turns: int = 10) -> DataFrame:
    """Put every document into one of ``shards``; row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, gapless from 0 in each shard. A group of equal texts
    is split only if it is larger than a shard or the quotas leave no room for
    it whole. ``links`` may name more documents (``a``, ``b``) that belong together; in
    up to ``turns`` turns, few of these links are left between shards.
    Null texts have size 1, no checksum and no links; repeated rows
    are linked rows. An empty table gives no rows.
    """
    text = F.col("text")
    rows = saved(documents.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash")), "sizes")
    rows = rows.withColumn("hash", F.when(F.col("text_crc32").isNotNull(),
                                          F.xxhash64("hash", "text_crc32", "size")))
    total = rows.count()
    quota = total // shards
    groups = rows.filter("hash is not null").groupBy("hash").agg(F.count("*").alias("members"))
    parts = F.lit(1)
    for r in _giants(groups, max(1, quota)) if quota else []:
        parts = F.when(F.col("hash") == r["hash"], r["members"] // quota + 1).otherwise(parts)
    rows = rows.withColumn("unit", F.xxhash64("hash", F.pmod(F.xxhash64("doc_id"), parts)))
    rows = rows.withColumn("unit", F.when(F.col("hash").isNotNull(), F.col("unit"))).drop("hash")
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(shards))
    votes = (rows.filter("unit is not null").withColumn("start", start).groupBy("unit")
                 .agg(F.count("*").alias("members"),
                      F.array(*[F.count_if(F.col("start") == s) for s in range(shards)])
                       .alias("votes")))
    if links is None:
        homes = _propagate(saved(votes.filter("members > 1"), "votes"), quota, shards).withColumn("members", F.lit(1))
    else:
        between = _unit_links(rows, links)
        linked = between.select("unit").distinct().withColumn("linked", F.lit(True))
        votes = saved(votes.join(linked, "unit", "left").filter("members > 1 or linked").drop("linked"), "votes")
        homes = saved(_propagate(votes, quota, shards).join(votes.select("unit", "members"), "unit"), "homes")
        homes = _attract(homes, between, quota, shards, turns)
    wishes = numbered(rows.join(even(homes), "unit", "left"),
                      [F.col("home").asc_nulls_last(), F.col("members").desc(), "unit", "doc_id"]).drop("members")
    return _fill(wishes, total, shards)


def _fill(wishes: DataFrame, total: int, shards: int) -> DataFrame:
    """Keep wishes within exact quotas; deal all other rows to the free slots in order."""
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    asked = {r["home"]: r["count"] for r in wishes.groupBy("home").count().collect()}
    begin, first = {}, 0
    for s in range(shards):
        begin[s] = first
        first += asked.get(s, 0)

    def of_home(values: list[int]) -> Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("home"))

    slot = F.col("position") - of_home([begin[s] for s in range(shards)])
    wishes = wishes.withColumn("slot", slot).withColumn(
        "stays", F.coalesce(F.col("slot") < of_home(quotas), F.lit(False)))
    kept = wishes.filter("stays").withColumn("shard", F.col("home"))
    free = numbered(wishes.filter(~F.col("stays")).drop("position"), ["unit", "doc_id"])
    shard, slot, first = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        taken = min(asked.get(s, 0), quotas[s])
        inside = (F.col("position") >= first) & (F.col("position") < first + quotas[s] - taken)
        shard = F.when(inside, s).otherwise(shard)
        slot = F.when(inside, F.col("position") - first + taken).otherwise(slot)
        first += quotas[s] - taken
    out = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return kept.select(out).unionByName(
        free.withColumn("shard", shard).withColumn("slot", slot).select(out))
