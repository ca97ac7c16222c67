"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Each rule rejects texts with too large a share of something: marks, repeated lines or repeated
phrases. Its cutoff is chosen on labelled documents, separately for short, middling and long texts.
Cutoffs are tried from the loosest to the strictest. One is accepted if so few good labelled
documents lie beyond it that, by the exact binomial distribution, a true rate of false rejections
above the limit would show so few with a chance of at most `risk`. The search stops at the first
cutoff that fails, so one test counts for each rule and length band, and `risk` is divided by their number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.staging import stage

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED = 50  # hundredths of the words
# First word count of each length band.
BANDS = (0, 200, 1000)
# Share -> its value from the measures of a text.
SHARES = {
    "marks": "n_marks / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
CUTOFFS = [k / 50 for k in range(50)]


def _bound(value: Column, body) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice, the first occurrence included."""
    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.sort_array(F.transform(starts, lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("code"), i.alias("at"))))

    def repeats(found: Column) -> Column:
        """Starts of the windows that have an equal neighbour in the sorted order."""
        equal = F.filter(found, lambda x, i: (x["code"] == F.get(found, i - 1)["code"]) | (x["code"] == F.get(found, i + 1)["code"]))
        return F.sort_array(F.transform(equal, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        """Words in the union of the windows: 3 for each, less where the next begins earlier."""
        return F.aggregate(F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))),
                           F.lit(0).cast("bigint"), lambda total, n: total + n)

    return F.when(F.size(words) < 3, F.lit(0).cast("bigint")).otherwise(_bound(_bound(_bound(words, windows), repeats), covered))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every whole text; a null text has no words and no lines."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")

    def count(column: Column) -> Column:
        return column.cast("bigint")

    def of_words(w: Column) -> Column:
        return F.struct(count(F.size(w)).alias("n_words"), count(F.char_length(F.array_join(w, ""))).alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(count(F.size(x)).alias("n_lines"), count(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))

    return docs.select(
        F.col("doc_id").cast("bigint"), _bound(words, of_words).alias("w"), _bound(lines, of_lines).alias("l"),
        count(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        count(F.char_length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\s.,;:'-]+", ""))).alias("n_marks"),
    ).select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_marks")


def length_band(n_words: Column) -> Column:
    return sum(((n_words >= start).cast("int") for start in BANDS[1:]), F.lit(0))


def share(name: str) -> Column:
    above, below = SHARES[name].split(" / ")
    return F.coalesce(F.try_divide(F.col(above), F.col(below)), F.lit(0.0))


def binomial_tail(found: Column, n: Column, rate: float) -> Column:
    """Chance of at most `found` hits in `n` trials of the given rate, exact; 1 where `found` is no less than expected."""
    first = n * math.log1p(-rate)
    odds = math.log(rate / (1 - rate))

    def add(so_far: Column, k: Column) -> Column:
        term = so_far["term"] + F.log((n - k + 1) / k) + odds
        return F.struct(term.alias("term"), (so_far["total"] + F.exp(term)).alias("total"))

    steps = F.when(found > 0, F.sequence(F.lit(1).cast("bigint"), found)).otherwise(F.expr("cast(array() as array<bigint>)"))
    start = F.struct(first.cast("double").alias("term"), F.exp(first).cast("double").alias("total"))
    return F.when(found >= n * rate, 1.0).otherwise(F.aggregate(steps, start, add, lambda x: x["total"]))


def certified_cutoffs(good: DataFrame, limit: float, risk: float) -> DataFrame:
    """band, rule and cutoff: for each length band and rule the strictest cutoff that keeps to the limit.

    `good` has the measures of documents labelled as good. Rules share the limit and the risk, so all
    rules together reject at most `limit` of a band's good documents, with confidence 1 - `risk`.
    """
    tests = len(SHARES) * len(BANDS)
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), share(name).alias("share")) for name in SHARES])
    values = good.select(length_band(F.col("n_words")).alias("band"), F.inline(shares))
    # Count each share once by the cutoffs below it, then sum over the few cutoffs.
    steps = values.groupBy("band", "rule", F.least(F.ceil(F.col("share") * len(CUTOFFS)), F.lit(len(CUTOFFS))).alias("step")).agg(F.count("*").alias("rows"))
    grid = steps.select("band", "rule", "step", "rows", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1))).alias("k"))
    counts = grid.groupBy("band", "rule", "k").agg(F.sum("rows").alias("n"), F.sum(F.when(F.col("step") > F.col("k"), F.col("rows")).otherwise(0)).alias("beyond"))
    passed = binomial_tail(F.col("beyond"), F.col("n"), limit / len(SHARES)) <= risk / tests
    loosest_first = Window.partitionBy("band", "rule").orderBy(F.desc("k"))
    return (counts.withColumn("passed", F.min(passed).over(loosest_first)).where("passed")
            .groupBy("band", "rule").agg((F.min("k") / len(CUTOFFS)).alias("cutoff")))


def judge_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05) -> DataFrame:
    """doc_id, the measures of its whole text, base_failed and kept.

    Texts of fewer than LEAST_WORDS words, or with more than MOST_REPEATED hundredths of their words in repeated
    phrases, fail outright. The others are kept unless a certified cutoff rejects them. `labels`
    names good documents by quality = 1; too few of them certify no cutoff, and then no rule rejects.
    Null and empty texts fail. Repeated rows are judged each; other columns are not read.
    """
    measures = stage(text_measures(docs), "text-measures")
    good = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("quality")).where("quality = 1")
    cutoffs = certified_cutoffs(measures.join(good, "doc_id", "left_semi"), limit, risk).collect()  # one row for each band and rule
    rejected = F.lit(False)
    for row in cutoffs:
        rejected |= (length_band(F.col("n_words")) == row["band"]) & (F.ceil(share(row["rule"]) * len(CUTOFFS)) > round(row["cutoff"] * len(CUTOFFS)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The verdict on every document with the measures behind it."""
    return judge_documents(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that the quality rules keep."""
    poor = judge_documents(docs, labels).where("NOT kept").select(F.col("doc_id").alias("poor")).distinct()
    return docs.join(poor, docs["doc_id"].eqNullSafe(poor["poor"]), "left_anti")
