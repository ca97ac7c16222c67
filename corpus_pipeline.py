"""Turn raw documents into token ids for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is stored before the next
stage reads it. All stages but the last keep the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import decontamination, line_dedup, near_duplicates, quality, subwords
from tillstar.llm.queries import subword_model, table
from tillstar.llm.staging import stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.drop_poor(docs, table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    # A document with more than four fifths of its text elsewhere is a near copy; its last lines are of no use alone.
    return line_dedup.drop_repeated_lines(docs, most_repeated=80)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return subwords.encode_documents(docs, subword_model())


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("subword_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"corpus-{name}")
    return docs
