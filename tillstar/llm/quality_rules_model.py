"""A quality score made of few readable rules.

Shallow trees are grown on statistics of labelled texts. Every path in a tree, such as "few capitals and many
distinct words", becomes a rule. A logistic regression with a lasso penalty gives most rules the weight 0; the
rest are one Spark column expression, so scoring needs no model in the tasks.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.staging import stage

SPACE = r"[\x20\x09-\x0D]+"
# Characters that count for each statistic, as what is taken out of the text to leave them.
KINDS = {"capitals": r"[^\p{Lu}]+", "digits": r"[^\p{Nd}]+", "marks": r"[\p{L}\p{M}\p{N}\s.,;:'-]+"}
STATISTICS = ("words", "word_length", "distinct_words", "distinct_lines", "line_words", *KINDS)
# Labelled texts that a model is fitted on at most, trees, and their depth.
SAMPLE, TREES, DEPTH = 50_000, 20, 3
PENALTY = 0.002

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, whether above, threshold), all of which must hold


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every whole text; shares and means of nothing are 0. A null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words, lines = F.array_remove(F.split(text, SPACE), ""), F.array_remove(F.split(text, "\n"), "")

    def sizes(parts: Column) -> Column:
        """Number of parts, of different ones, and of their characters, with the array made once."""
        return F.transform(F.array(parts), lambda p: F.struct(
            F.size(p).alias("n"), F.size(F.array_distinct(p)).alias("distinct"), F.char_length(F.array_join(p, "")).alias("chars")))[0]

    left = [F.char_length(F.regexp_replace(text, taken, "")).alias(name) for name, taken in KINDS.items()]
    counts = docs.select(F.col("doc_id").cast("bigint"), sizes(words).alias("w"), sizes(lines).alias("l"), *left)

    def share(one, of) -> Column:
        return F.coalesce(F.try_divide(one, of), F.lit(0.0))

    return counts.select(
        "doc_id", F.col("w.n").cast("double").alias("words"), share(F.col("w.chars"), F.col("w.n")).alias("word_length"),
        share(F.col("w.distinct"), F.col("w.n")).alias("distinct_words"), share(F.col("l.distinct"), F.col("l.n")).alias("distinct_lines"),
        share(F.col("w.n"), F.col("l.n")).alias("line_words"), *[share(F.col(name), F.col("w.chars")).alias(name) for name in KINDS])


def tree_rules(description: str) -> set[Rule]:
    """Every path from the root of a tree, given Spark's text form of it, as a rule."""
    rules, path = set(), {}
    for indent, number, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.MULTILINE):
        path = {depth: test for depth, test in path.items() if depth < len(indent)}
        path[len(indent)] = STATISTICS[int(number)], sign == ">", float(threshold)
        rules.add(tuple(sorted(path.values())))
    return rules


def holds(rule: Rule) -> Column:
    return reduce(and_, [F.col(name) > threshold if above else F.col(name) <= threshold for name, above, threshold in rule])


@dataclass
class RuleEnsemble:
    """Weighted rules; the score is the chance of label 1."""

    start: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score as an expression over STATISTICS."""
        total = F.lit(self.start)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def learn_rules(labelled: DataFrame, sample: int = SAMPLE) -> RuleEnsemble:
    """Fit an ensemble on STATISTICS and label (0 or 1).

    At most `sample` rows are used, picked by a checksum of doc_id. With one kind of label only there are no rules, and every text scores
    the share of label 1, smoothed by one text of each kind.
    """
    rows = labelled.orderBy(F.xxhash64("doc_id")).limit(sample).select(F.col("label").cast("double"), *STATISTICS)
    rows = stage(rows, "labelled-texts")
    counts = {int(r["label"]): r["count"] for r in rows.groupBy("label").count().collect()}
    good, poor = counts.get(1, 0), counts.get(0, 0)
    if not good or not poor:
        return RuleEnsemble(math.log((good + 1) / (poor + 1)), {})
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1)
    trees = forest.fit(rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))).trees
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in trees)))
    if not rules:
        return RuleEnsemble(math.log((good + 1) / (poor + 1)), {})
    tests = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False).fit(stage(tests, "rule-tests"))
    return RuleEnsemble(lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w})


def held_out_scores(docs: DataFrame, labels: DataFrame, good_from: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Labels come only from documents that a checksum of the id doesn't hold out, a quarter of all. A document whose repeated
    labels differ counts as poor. `predicted` is 1 from a score of `good_from`. Null and empty texts are
    scored like others, repeated rows each; without labels every score is 0.5. Other columns are not read.
    """
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    texts = stage(text_statistics(docs), "text-statistics")
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("label")).where("label IN (0, 1)")
    model = learn_rules(texts.where(~held).join(known, "doc_id"))
    scored = texts.select("doc_id", held.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= good_from).cast("int"))
