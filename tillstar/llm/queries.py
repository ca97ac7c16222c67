"""The text operators as functions of (spark, folder), applied to whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import (articles, decontamination, language, line_dedup, near_duplicates, phrases, quality, quality_rules_model, ranked_search, secrets, sharding, subwords, warc)

SHARDS = 24
SUBWORD_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def subword_model() -> str:
    """The subword model's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], SUBWORD_MODEL)


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    return secrets.secret_digests(table(spark, root, "documents"))


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    return decontamination.contamination_digests(table(spark, root, "documents"), table(spark, root, "benchmark"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(table(spark, root, "documents"), table(spark, root, "labels"))


def dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    return language.held_out_languages(table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    return sharding.shard_report(table(spark, root, "documents"), SHARDS)


def join_similar(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates.similar_documents(table(spark, root, "documents"), size=3, percent=90)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    return warc.archive_round_trip(table(spark, root, "pages"))


def encode_subwords(spark: SparkSession, root: str) -> DataFrame:
    return subwords.encoding_digests(table(spark, root, "documents"), subword_model())


def extract_article_text(spark: SparkSession, root: str) -> DataFrame:
    return articles.extract_articles(table(spark, root, "pages"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    return ranked_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    return phrases.mine_phrases(table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules_model.held_out_scores(table(spark, root, "documents"), table(spark, root, "labels"))
