"""Quality scores from an ensemble of readable rules.

A random forest over text statistics proposes rules: every path from a root to a node is a
conjunction of thresholds. A lasso logistic regression gives most rules no weight; the rest, with
their weights, become one Spark column expression.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobina.llm.corpus import read_documents, read_labels, staged
from bobina.llm.samples import labelled, remainder

Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", threshold) of every condition


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; all 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    return {
        "length": F.log1p(F.length(text).cast("double")),
        "word_length": F.length(text) / F.greatest(F.size(words), F.lit(1)),
        "capitals": (F.length(text) - without(r"\p{Lu}+")) / chars,
        "digits": (F.length(text) - without(r"\p{N}+")) / chars,
        "signs": without(r"[\p{L}\p{N}\s]+") / chars,
        "stops": (F.length(text) - F.length(F.translate(text, ".,", ""))) / chars,
        "repeated_words": 1 - share(F.size(F.array_distinct(words)), F.size(words)),
        "repeated_lines": 1 - share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rules of all trees in a forest's printed form, whose indents give the depth."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted({c for _, c in path})))
        elif re.match(r" *Tree ", line):
            path = []
    return rules


def condition(rule: Rule) -> Column:
    """The rule as a Spark condition."""
    out = F.lit(True)
    for name, sign, threshold in rule:
        out &= F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold
    return out


def learn_rules(sample: DataFrame, names: list[str], trees: int = 12, depth: int = 3,
                penalty: float = 0.002) -> tuple[dict[Rule, float], float]:
    """Rules with their weights, and the intercept, from a table of statistics and ``label``."""
    n = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(n) < 2:  # nothing to tell apart
        return {}, 5.0 if 1 in n else -5.0 if n else 0.0
    table = VectorAssembler(inputCols=names, outputCol="statistics").transform(sample).select(*names, "statistics", "label")
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="0.6", seed=1).fit(table)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return {}, 0.0
    hits = table.select("label", F.array(*[condition(rule).cast("double") for rule in rules]).alias("hits"))

    hits = hits.select("label", array_to_vector("hits").alias("hits"))
    lasso = LogisticRegression(featuresCol="hits", labelCol="label", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=60).fit(hits)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return weights, float(lasso.intercept)


def score_quality(docs: DataFrame, labels: DataFrame, learns: Column) -> DataFrame:
    """Score every whole text: doc_id, learns, score (0 to 1) and predicted (1 from 0.5 on).

    ``learns`` is a condition on ``docs`` for the rows whose labels are used. NULL and empty texts
    are scored by the same rules. With labels of one kind only, all texts get that kind; without
    any, 0.5.
    """
    stats = statistics(F.col("text"))
    rows = staged(docs.select(F.col("doc_id").cast("long"), F.coalesce(learns, F.lit(False)).alias("learns"),
                              *[c.cast("double").alias(name) for name, c in stats.items()]), "text-statistics")
    sample = staged(labelled(rows, labels, "quality").select("label", *stats).coalesce(16), "quality-sample")
    weights, intercept = learn_rules(sample, list(stats))
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total += F.when(condition(rule), weight).otherwise(0.0)
    score = 1 / (1 + F.exp(-total))
    return rows.select("doc_id", "learns", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a third of them is held out of learning."""
    fold = remainder(F.col("doc_id"), 3)
    scored = score_quality(read_documents(spark, folder), read_labels(spark, folder), fold != 1)
    return scored.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score", "predicted")
