"""Mixing sources of documents to target weights by pivotal rounding.

Each source gets a target number of words, and each of its documents the same
expected number of copies. The fractional part is rounded pairwise: of two open
documents, one passes words to the other until one of them is taken whole or
not at all. That keeps the source's words constant, so only the last open
document of a source can move the sum. Pairs are made in small random groups,
longest documents first so that a short one stays open, and what stays open
meets in fewer groups at the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.tables import WORD, even, saved

#: Open documents that one group brings together, on average at most.
GROUP = 32


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple) -> DataFrame:
    """(source, source_size, target): shares by weight, none above ``most`` times its source.

    Weights repeat over the sources in code point order, null last. The excess of
    a source at its limit goes to the others by weight: every source below its
    limit gets the same words per unit of weight, the greatest ``level`` that any
    number of sources at their limit leaves.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1)
    sources = (sources.withColumn("weight", weight)
                      .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, -1))
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    others = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("level", left / others)
                   .withColumn("level", F.max("level").over(every))
                   .select("source", "source_size",
                           F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _meet(held: Column, item: Column, level: int) -> tuple[Column, Column]:
    """Pass words between two open documents; the first returned has become integral."""
    ratio = item["size"] / held["size"]
    up = F.least(1 - held["part"], item["part"] * ratio)
    down = F.least(held["part"], (1 - item["part"]) * ratio)
    draw = F.pmod(F.xxhash64(held["doc_id"], item["doc_id"], F.lit(level)), F.lit(1 << 53)) / float(1 << 53)
    rises = draw * (up + down) < down
    fills = 1 - held["part"] <= item["part"] * ratio
    drains = held["part"] <= (1 - item["part"]) * ratio

    def to(doc: Column, part: Column | float) -> Column:
        return doc.withField("part", F.lit(part) if isinstance(part, float) else part)

    def within(part: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))

    done = (F.when(rises & fills, to(held, 1.0)).when(rises, to(item, 0.0))
             .when(drains, to(held, 0.0)).otherwise(to(item, 1.0)))
    still = (F.when(rises & fills, to(item, within(item["part"] - up / ratio)))
              .when(rises, to(held, within(held["part"] + up)))
              .when(drains, to(item, within(item["part"] + down / ratio)))
              .otherwise(to(held, within(held["part"] - down))))
    return done, still


def _round(opened: DataFrame, keys: list, level: int, last: bool) -> DataFrame:
    """Round each group of open documents; one at most stays open, or none if ``last``."""
    fields = ["size", "doc_id", "part", "whole", "source_size", "target"]
    item = F.struct(*fields)
    kind = opened.select(item.alias("x")).schema["x"].dataType.simpleString()
    start = F.struct(F.expr(f"cast(array() as array<{kind}>)").alias("done"),
                     F.expr(f"cast(null as {kind})").alias("held"))

    def add(state: Column, x: Column) -> Column:
        done, still = _meet(state["held"], x, level)
        return F.when(state["held"].isNull(), F.struct(state["done"].alias("done"), x.alias("held"))
                      ).otherwise(F.struct(F.concat(state["done"], F.array(done)).alias("done"),
                                           still.alias("held")))

    def finish(state: Column) -> Column:
        held = state["held"]
        if last:
            draw = F.pmod(F.xxhash64(held["doc_id"], F.lit("last")), F.lit(1 << 53)) / float(1 << 53)
            held = held.withField("part", F.when(draw < held["part"], 1.0).otherwise(0.0))
        return F.concat(state["done"], F.array(held))

    groups = opened.groupBy("source", *keys).agg(
        F.sort_array(F.collect_list(item), asc=False).alias("items"))
    return (groups.select("source", F.explode(F.aggregate("items", start, add, finish)).alias("x"))
                  .select("source", "x.*"))


def mix_sources(documents: DataFrame, share: float = 1.5, most: float = 2.0,
                weights: tuple = (3, 1, 2)) -> DataFrame:
    """Decide how often a mix takes each document: ``doc_id``, ``size``, ``source``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (words with repeats).

    ``share`` is the mix's size against all documents; ``most`` bounds the copies of
    any document and must be a whole number. A null text has no words, a null source
    is a source of its own, and repeated rows are decided one by one. The same rows
    give the same mix. An empty table gives no rows.
    """
    if most != int(most) or most < share:
        raise ValueError("most must be a whole number of copies and at least share")
    sizes = saved(documents.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col("source").cast("string").alias("source")), "sizes")
    targets = source_targets(sizes, share, most, weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = sizes["source"].eqNullSafe(targets["source"])
    docs = (sizes.join(even(targets), same).drop(targets["source"]).withColumn("rate", rate)
                 .withColumn("whole", F.floor("rate"))
                 .withColumn("part", F.when(F.col("size") > 0, F.col("rate") - F.col("whole"))
                                      .otherwise(0.0))
                 .select("source", "size", "doc_id", "part", "whole", "source_size", "target"))
    current = saved(docs, "mix")
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    decided = [current.filter(~is_open)]
    opened = current.filter(is_open)
    groups, level = opened.count(), 0
    while groups > 1:
        groups = -(-groups // GROUP)
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(groups))
        current = saved(_round(opened, [bucket], level, last=False), "mix")
        decided.append(current.filter(~is_open))
        opened = current.filter(is_open)
        level += 1
    decided.append(_round(opened, [], level, last=True))
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    copies = (F.col("whole") + F.col("part")).cast("int")
    return out.select("doc_id", "size", "source", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))
