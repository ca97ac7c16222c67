"""Find benchmark text in documents with a multi-pattern search over words.

Every window of consecutive benchmark words is a pattern. The search looks at the last words of
the text's current window only: a shift table says how far the window can move when those words
end no pattern there, so most positions are never looked at; where they do end a pattern, a table
keyed by them holds the patterns to compare word by word. Patterns of one length are searched together.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.staging import map_batches, stage

# Benchmark text searched for at a time; its tables take about a hundred times as much memory.
BLOCK_BYTES = 4 << 20

# ASCII letters become lower case, other ASCII characters but digits become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class PatternSet:
    """Word patterns of one length: shift table, suffix buckets, and the items each pattern comes from."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict = {}
        self.buckets: dict = defaultdict(dict)

    def _key(self, words: list[bytes], end: int):
        """The block of words that ends before `end`."""
        return (words[end - 2], words[end - 1]) if self.block == 2 else words[end - 1]

    def add(self, pattern: tuple[bytes, ...], item: int) -> None:
        for end in range(self.block, self.length + 1):
            key = self._key(pattern, end)
            self.shift[key] = min(self.shift.get(key, self.length), self.length - end)
        self.buckets[self._key(pattern, self.length)].setdefault(pattern, set()).add(item)

    def search(self, words: list[bytes]):
        """Yield (first word, items) for every occurrence of a pattern, overlapping ones included."""
        length, shift, n = self.length, self.shift, len(words)
        unseen = length - self.block + 1
        end = length
        if self.block == 2:
            while end <= n:
                step = shift.get((words[end - 2], words[end - 1]), unseen)
                if step == 0:
                    items = self.buckets[words[end - 2], words[end - 1]].get(tuple(words[end - length:end]))
                    if items:
                        yield end - length, items
                    step = 1
                end += step
        else:
            for i, word in enumerate(words):
                if word in shift:
                    yield i, self.buckets[word][word,]


class Searcher:
    """All windows of the given benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        self.sets: dict[int, PatternSet] = {}
        for item, text in items:
            words = words_of(text)
            length = min(window, len(words))
            for i in range(len(words) - length + 1) if length else ():
                self.sets.setdefault(length, PatternSet(length)).add(tuple(words[i:i + length]), item)

    def occurs(self, words: list[bytes]) -> bool:
        return any(True for patterns in self.sets.values() for _ in patterns.search(words))

    def search(self, words: list[bytes], hit: np.ndarray) -> set:
        """Mark the words inside any occurrence in `hit`; return the items that occur."""
        found: set = set()
        for length, patterns in self.sets.items():
            for start, items in patterns.search(words):
                hit[start:start + length] = True
                found |= items
        return found


def _item_blocks(items: DataFrame, block_bytes: int):
    """The items in blocks of about `block_bytes` of text, one block at a time on the caller's side."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for k in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        yield [(r["item_id"], bytes(r["text"])) for r in part.distinct().collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, n_hit (words inside an occurrence) and items (ids of the items that occur).

    The benchmark is a stated set of patterns. It is cut into blocks of bounded size; every
    document is searched for one block after another, and its marks are carried from one to the
    next as runs of hit words. An item of fewer than `window` words is one pattern; one without words
    matches nothing. Null texts have no words. Items without an id mark words, but can't be named.
    Repeated rows count each; other columns are not read.
    """
    state = "doc_id bigint, text binary, n_words bigint, runs array<struct<start:bigint,end:bigint>>, items array<bigint>"
    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"), F.lit(0).cast("bigint").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("runs"),
                        F.expr("cast(array() as array<bigint>)").alias("items"))
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    for k, block in enumerate(_item_blocks(items, block_bytes)):
        found = stage(found, "contamination-marks") if k else found  # one block's tables in memory at a time
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = map_batches(found, lambda shared=shared: _block_search(shared.value, window), state)
    hits = F.aggregate("runs", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), "items")


def _block_search(block: list[tuple[int, bytes]], window: int):
    searcher = Searcher(block, window)
    run = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, runs, items = [], [], []
        for text, old_runs, old_items in zip(*(batch.column(k).to_pylist() for k in (1, 3, 4))):
            words = words_of(text)
            hit = np.zeros(len(words) + 1, dtype=np.int8)
            for r in old_runs:
                hit[r["start"]:r["end"]] = True
            found = searcher.search(words, hit)
            edges = np.flatnonzero(np.diff(hit, prepend=0)).tolist() if found or old_runs else []
            counts.append(len(words))
            runs.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            items.append(sorted({*old_items, *found} - {None}))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": batch.column(1), "n_words": pa.array(counts, pa.int64()),
                                           "runs": pa.array(runs, run), "items": pa.array(items, pa.list_(pa.int64()))})

    return each


def contamination_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, hit words and occurring items, with a digest of the items' ids."""
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of `docs`, all columns, whose text holds no benchmark window. Null texts stay."""
    at = docs.columns.index("text")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    for k, block in enumerate(_item_blocks(items, block_bytes)):
        docs = stage(docs, "clean-documents") if k else docs
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared):
            searcher = Searcher(shared.value, window)

            def each(batch: pa.RecordBatch) -> pa.RecordBatch:
                texts = batch.column(at).cast(pa.binary()).to_pylist()
                return batch.filter(pa.array([not searcher.occurs(words_of(t)) for t in texts]))

            return each

        docs = map_batches(docs, make, docs.schema)
    return docs
