"""A text quality score from a sparse ensemble of rules.

Shallow decision trees over text statistics are fitted to labelled documents.
Every path from a root is a rule, a conjunction of thresholds; a logistic
regression with lasso penalty gives weights to a few of them. The result is one
Spark expression, so scoring runs without Python.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.tables import saved

#: (statistic, threshold, above): one condition of a rule.
Condition = tuple[int, float, bool]
_NODE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def statistics(text: Column) -> dict[str, Column]:
    """Shares and means over the whole text; 0 where there is nothing to divide by."""
    size = F.length(text)
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.when(whole > 0, part / whole), F.lit(0.0)).cast("double")

    def without(letters: str) -> Column:
        return size - F.length(F.translate(text, letters, ""))

    return {
        "log_chars": F.log1p(F.coalesce(size, F.lit(0)).cast("double")),
        "word_length": share(size, F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "capitals": share(without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), size),
        "digits": share(without("0123456789"), size),
        "stops": share(without(".,;:?"), size),
        "symbols": share(without("#$%&*+/<=>@[\\]^_{|}~"), size),
        "shouts": share(without("!"), size),
        "line_length": share(size, F.size(lines)),
    }


def rules_of(description: str) -> list[tuple[Condition, ...]]:
    """Every path from a root to an inner branch or leaf, from the printed form of a forest."""
    path: list[Condition] = []
    found = set()
    for line in description.splitlines():
        if node := _NODE.match(line):
            depth = len(node[1])
            path = [c for c in path if c[0] < depth]
            path.append((depth, int(node[2]), float(node[4]), node[3] == ">"))
            found.add(tuple(sorted(c[1:] for c in path)))
        elif "Tree" in line:
            path = []
    return sorted(found)


def _holds(rule: tuple[Condition, ...], columns: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [columns[i] > limit if above else columns[i] <= limit
                                       for i, limit, above in rule])


class QualityRules:
    """Weighted rules and the names of the statistics they test."""

    def __init__(self, names: list[str], rules: list[tuple[tuple[Condition, ...], float]], bias: float):
        self.names, self.rules, self.bias = names, rules, bias

    def score(self, columns: list[Column]) -> Column:
        """Chance that a text with these statistics is good, from 0 to 1."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule, columns), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        return "\n".join(f"{weight:+.3f} " + " and ".join(
            f"{self.names[i]} {'>' if above else '<='} {limit:g}" for i, limit, above in rule)
            for rule, weight in sorted(self.rules, key=lambda r: -abs(r[1])))


def fit_rules(documents: DataFrame, labels: DataFrame, sample: int = 20_000, trees: int = 20,
              depth: int = 3, penalty: float = 0.001) -> QualityRules | None:
    """Fit rules to the texts of about ``sample`` documents that ``labels`` marks 0 or 1.

    The sample is drawn by hash of the document id, so a rerun draws it again. Without rows
    of both labels there is nothing to learn, and None is returned.
    """
    drawn = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    part = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    drawn = drawn.filter(part < min(1.0, sample / max(1, drawn.count())))
    # the sample's size bounds the broadcast, and texts need no shuffle
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    stats = statistics(F.coalesce("text", F.lit("")))
    names = list(stats)
    rows = saved(rows.select(F.col("quality").cast("double").alias("label"),
                             *[c.alias(n) for n, c in stats.items()]), "quality")
    if rows.select("label").distinct().count() < 2:
        return None
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7).fit(data)
    rules = rules_of(forest.toDebugString)
    columns = [F.col(n) for n in names]
    tests = rows.select("label", *[_holds(r, columns).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    tests = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(tests)
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(tests.select("label", "features"))
    weights = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w]
    return QualityRules(names, weights, float(model.intercept))


def score_quality(documents: DataFrame, rules: QualityRules | None) -> DataFrame:
    """Add ``score`` to documents: null texts count as empty, and without rules all score 0.5."""
    if rules is None:
        return documents.withColumn("score", F.lit(0.5))
    stats = statistics(F.coalesce("text", F.lit("")))
    names = {n: f"_stat_{n}" for n in stats}
    scored = documents.withColumns({names[n]: c for n, c in stats.items()})
    return scored.withColumn("score", rules.score([F.col(names[n]) for n in rules.names])).drop(*names.values())
