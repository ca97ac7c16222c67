"""Find the documents that match each query text best, with exact integer scores.

Documents are grouped into strata of equal length normaliser, so within a stratum an occurrence count
decides what a term adds to a score. Each task holds neighbouring strata. It computes the impact of a
count once, and from the largest impacts a bound on what a query can score in the stratum. Strata with the
highest bounds come first; those whose bound is below a query's worst result so far are left out for it.
The best results of all tasks together are then ranked by Spark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.decontamination import words_of
from tillstar.llm.staging import lists, map_batches, stage

# Query text searched for at a time; its terms and their numbers are held by every task.
BLOCK_BYTES = 4 << 20
# Scores of one table of terms and documents that a task holds at a time.
CELLS = 4 << 20


def _query_blocks(items: DataFrame, block_bytes: int) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each query, for blocks of about `block_bytes` of text; rows with one id are one query."""
    texts = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for k in range(blocks):
        queries = defaultdict(set)
        for item, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect():
            queries[item].update(words_of(bytes(text)))
        yield queries


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the numbers and counts of the wanted terms, for every document with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def make():
        number = shared.value.get

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [words_of(text) for text in batch.column(1).to_pylist()]
            sizes = np.array([len(words) for words in found], dtype=np.int64)
            ids = np.concatenate([np.fromiter(map(number, words, repeat(-1)), np.int64, len(words)) for words in found])
            row = np.repeat(np.arange(len(found)), sizes)[ids >= 0]
            keys, counts = np.unique(row << 32 | ids[ids >= 0], return_counts=True)
            cuts = np.searchsorted(keys >> 32, np.arange(1, len(found)))
            columns = [batch.column(0), pa.array(sizes), lists(np.split(keys & 0xFFFFFFFF, cuts), pa.int32()), lists(np.split(counts, cuts), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(sizes > 0))

        return each

    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    return map_batches(texts, make, "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>")


class Best:
    """The best results of each query so far in one task."""

    def __init__(self, queries: list[np.ndarray], most: int):
        self.most = most
        self.terms = np.concatenate(queries)
        self.starts = np.cumsum([0, *map(len, queries)])
        self.least = np.ones(len(queries), dtype=np.int64)  # a result needs this score
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

    def bounds(self, peaks: np.ndarray) -> np.ndarray:
        """The most that each query can score, given the most that each term adds."""
        return np.add.reduceat(peaks[self.terms], self.starts[:-1])

    def visit(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, adds: np.ndarray, bounds: np.ndarray) -> None:
        """Score documents `ids`; term `terms[k]` adds `adds[k]` to document `rows[k]`."""
        wanted = np.flatnonzero(bounds >= self.least)
        if not len(wanted):
            return
        used, at = np.unique(terms, return_inverse=True)
        table = np.zeros((len(used) + 1, len(ids)), dtype=np.int64)  # the last row stays 0, for terms that don't occur
        table[at, rows] = adds
        place = np.full(self.terms.max() + 1, len(used))
        place[used] = np.arange(len(used))
        for q in wanted:
            lines = place[self.terms[self.starts[q]:self.starts[q + 1]]]
            scores = table[lines[lines < len(used)]].sum(axis=0)
            new = scores >= self.least[q]
            if new.any():
                score, doc = (np.concatenate(pair) for pair in zip(self.found[q], (scores[new], ids[new])))
                order = np.lexsort((doc, -score))[:self.most]
                self.found[q] = score[order], doc[order]
                if len(order) == self.most:
                    self.least[q] = score[order[-1]]


def _strata(batch: pa.RecordBatch, weights: np.ndarray) -> Iterator[tuple]:
    """ids, rows, terms and adds of each run of documents with one normaliser, or of a part of a large run."""
    ids, norms = (batch.column(k).to_numpy() for k in (0, 1))
    starts = batch.column(2).offsets.to_numpy()
    terms, counts = (batch.column(k).values.to_numpy()[starts[0]:starts[-1]] for k in (2, 3))
    starts = starts - starts[0]
    cuts = [0, *(np.flatnonzero(np.diff(norms)) + 1).tolist(), len(ids)]
    for low, high in zip(cuts, cuts[1:]):
        step = max(1, CELLS // len(weights))
        for first in range(low, high, step):
            last = min(high, first + step)
            own = slice(starts[first], starts[last])
            values, which = np.unique(counts[own], return_inverse=True)
            impacts = 1_000_000_000 * values // (1000 * values + 20 * norms[low])
            rows = np.repeat(np.arange(last - first), np.diff(starts[first:last + 1]))
            yield ids[first:last], rows, terms[own], weights[terms[own]] * impacts[which]


def search(docs: DataFrame, items: DataFrame, most: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """item_id, rank, doc_id and score of the `most` best documents of each query text.

    Terms are runs of ASCII letters, ASCII digits and all other characters beyond ASCII; only A-Z lose
    their case. Rare terms weigh more, and repeats count less in long documents. Equal scores rank by
    doc_id. Null and empty texts match nothing and don't count. Repeated documents rank each;
    repeated item_ids are one query. Queries are handled in blocks; other columns are not read.
    """
    spark, parts = docs.sparkSession, []
    for queries in _query_blocks(items, block_bytes):
        names = sorted(set().union(*queries.values()))
        numbers = {term: k for k, term in enumerate(names)}
        counts = stage(term_counts(docs, numbers), "term-counts")
        total, length = counts.agg(F.count("*"), F.sum("n_terms")).first()
        # One row for each term of the block.
        holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        known = {item: np.array(sorted(numbers[t] for t in terms if numbers[t] in holders)) for item, terms in queries.items()}
        known = {item: terms for item, terms in known.items() if len(terms)}
        if known:
            df = np.array([holders.get(k, 0) for k in range(len(names))])
            weights = np.floor(1000 * np.log((2 * total + 2) / (2 * df + 1))).astype(np.int64)
            norm = F.expr(f"50 + (50 * n_terms * {total}L) div {length}L")
            placed = counts.select("doc_id", norm.alias("norm"), "terms", "counts").repartitionByRange("norm", "doc_id").sortWithinPartitions("norm", "doc_id")
            parts.append(_best_of_tasks(placed, known, weights, most))
    found = parts[0] if parts else spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for part in parts[1:]:
        found = found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def _best_of_tasks(placed: DataFrame, queries: dict[int, np.ndarray], weights: np.ndarray, most: int) -> DataFrame:
    shared = placed.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = Best(list(queries.values()), most)
        for batch in batches:
            strata = []
            for stratum in _strata(batch, weights):
                peaks = np.zeros(len(weights), dtype=np.int64)
                np.maximum.at(peaks, stratum[2], stratum[3])
                strata.append((best.bounds(peaks), stratum))
            for bounds, stratum in sorted(strata, key=lambda s: -s[0].max()):
                best.visit(*stratum, bounds)
        for item, (score, doc) in zip(queries, best.found):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(doc), pa.int64()), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return placed.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")
