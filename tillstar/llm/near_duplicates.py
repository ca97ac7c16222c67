"""Join documents whose sets of word n-grams (shingles) are nearly equal, by their Jaccard similarity.

Equal sets count as one. The rest of the work is split into families, then joined exactly:

1. A sketch keeps one shingle for each of several hundred bins. Documents that agree in all bins
   of any band share a family. The number of bands is such that a pair at the threshold misses all of them
   with a chance of at most MISS; more similar pairs even less.
2. Inside a family, the sets are put in one order, the most shared shingles first, and stored in
   a prefix tree. One walk down the tree counts the overlap of every stored prefix with all sets of the
   family at once, so common prefixes are counted once. A branch is left when the shingles that
   remain in it can't lift any overlap to the threshold, or could only link sets that are linked already.
3. Large families are cut into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.components import connected_components
from tillstar.llm.staging import lists, map_batches, stage

MISS = 1e-9
MOST_BINS = 512
BLOCK_SHINGLES = 1_000_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class WordCodes(dict):
    """64-bit codes of words, kept while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


CODES = WordCodes()


@lru_cache(maxsize=4)
def _draws(count: int, width: int = 0) -> np.ndarray:
    """Fixed random numbers: odd 64-bit factors, or a table of `count` rows."""
    random = np.random.RandomState(count)
    if width:
        return random.randint(0, 1 << 32, (count, width), dtype=np.uint32)
    return random.randint(0, 1 << 64, count, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread codes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct codes of the text's word n-grams; of fewer words, all together make one."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(CODES.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k, factor in enumerate(_draws(size)):
        total += codes[k:len(codes) - size + 1 + k] * factor
    return np.unique(mixed(total))


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and bins in a band: the most selective shape that keeps to MISS within MOST_BINS bins."""
    shapes = []
    for rows in range(1, 64):
        bands = math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** rows))) if percent < 100 else 1
        if bands * rows <= MOST_BINS:
            shapes.append((bands, rows))
    return shapes[-1] if shapes else (MOST_BINS, 1)


def band_codes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One code for each band of the sketch.

    The codes' upper bits deal the shingles into bins, which keep their smallest. An empty bin
    takes the shingle of the full bin that a fixed random table puts first for it, so similar sets
    fill their empty bins alike.
    """
    bins = bands * rows
    place = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    full = place[first]
    values = np.zeros(bins, dtype=np.uint64)
    values[full] = shingles[first]
    empty = np.setdiff1d(np.arange(bins), full, assume_unique=True)
    if len(empty):
        order = _draws(bins, bins)
        values[empty] = shingles[first][order[empty][:, full].argmin(axis=1)]
    codes = (values.reshape(bands, rows) * _draws(rows)).sum(axis=1, dtype=np.uint64)
    return mixed(codes + np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A number for each set, equal for sets that links join, from one walk through their prefix tree."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    groups = np.arange(count)
    owner = np.repeat(groups, sizes)
    _, token, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(found), dtype=np.int64)
    rank[np.argsort(-found, kind="stable")] = np.arange(len(found))
    shared = found[token] > 1  # the others can't overlap
    rank, owner = rank[token[shared]], owner[shared]
    by_rank = np.argsort(rank, kind="stable")
    holders = owner[by_rank]
    starts = np.searchsorted(rank[by_rank], np.arange(rank.max(initial=-1) + 2))
    by_set = np.lexsort((rank, owner))
    sequences = np.split(rank[by_set], np.cumsum(np.bincount(owner, minlength=count))[:-1])
    order = sorted(range(count), key=lambda i: sequences[i].astype(">u4").tobytes())
    ordered = [sequences[i] for i in order]
    common = np.zeros(count, dtype=np.int64)  # length of the prefix shared with the sequence before
    for i in range(1, count):
        a, b = ordered[i - 1], ordered[i]
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        common[i] = differ.argmax() if differ.any() else n
    order, lengths = np.array(order), np.array([len(s) for s in ordered])

    def overlap_of(part: np.ndarray) -> np.ndarray:
        """How many of these shingles each set holds."""
        begin, width = starts[part], starts[part + 1] - starts[part]
        at = np.arange(width.sum()) + np.repeat(begin - np.cumsum(width) + width, width)
        return np.bincount(holders[at], minlength=count)

    todo = [(0, count, 0, np.zeros(count, dtype=np.int64))]
    while todo:
        low, high, depth, overlap = todo.pop()
        below = order[low:high]
        end = int(common[low + 1:high].min()) if high - low > 1 else int(lengths[low])
        if end > depth:
            overlap = overlap + overlap_of(ordered[low][depth:end])
        remains = int(lengths[low:high].max()) - end
        # 100 * both >= percent * (one + other - both), with the most that both may still become
        alive = (100 + percent) * (overlap + remains) >= percent * (sizes + sizes[below].min())
        inside = groups[below]
        if inside.min() == inside.max():
            alive &= groups != inside[0]
        if not alive.any():
            continue
        if high - low == 1:
            joined = np.unique(groups[alive])
            groups[np.isin(groups, np.append(joined, inside[0]))] = min(joined[0], inside[0])
            continue
        cuts = [low, *(np.flatnonzero(common[low + 1:high] == end) + low + 1).tolist(), high]
        todo += [(a, b, end, overlap) for a, b in zip(cuts, cuts[1:])]
    return groups


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    bands, rows = band_shape(percent)

    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
            codes = [band_codes(s, bands, rows).view(np.int64) if len(s) else np.zeros(0, dtype=np.int64) for s in sets]
            whole = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)
            return pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                                               "set_code": pa.array(whole), "bands": lists(codes, pa.int64())})

        return each

    return stage(map_batches(docs, make, "doc_id bigint, n_shingles bigint, set_code bigint, bands array<bigint>"), "shingle-sketches")


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links inside each task of `members` (task, doc_id, text): every document with its group's smallest."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined():
            groups = linked_groups([s for _, s in own], percent)
            ids = np.array([i for i, _ in own])
            return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids), "other": pa.array(ids[groups])})

        task, own = None, []
        for batch in batches:
            for key, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != task and own:
                    yield joined()
                    own = []
                task = key
                own.append((doc_id, shingle_set(text, size)))
        if own:
            yield joined()

    return members.repartition("task").sortWithinPartitions("task").mapInArrow(run, "doc_id bigint, other bigint").where("doc_id <> other")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents are linked when their shingle sets' intersection is at least `percent` hundredths
    of their union. A text of fewer than `size` words is one shingle. A text that is null or has
    no words has no shingles and is linked with nothing. Repeated rows each get a result; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    sketches = _sketches(docs, size, percent)
    # Equal sets are one node: the smallest doc_id that has the set.
    nodes = sketches.where("n_shingles > 0").groupBy("set_code").agg(F.min("doc_id").alias("first"))
    own = sketches.join(nodes, (sketches["doc_id"] == nodes["first"]) & (sketches["set_code"] == nodes["set_code"]), "left_semi")
    buckets = own.select("doc_id", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    near = buckets.join(hubs, "band").where("doc_id <> hub").select("doc_id", "hub")
    families = connected_components(near)
    families = stage(families.union(families.select("component", "component").distinct()), "families")

    sized = families.join(own.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = families.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    task = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    members = docs.join(dealt.select("doc_id", task.alias("task")), "doc_id").select("task", "doc_id", "text")
    groups = connected_components(_links(members, size, percent))

    return (sketches.select("doc_id", "n_shingles", "set_code").join(nodes, "set_code", "left")
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs`, all columns, that have the smallest doc_id of their group of similar documents."""
    dropped = similar_documents(docs, size, percent).where("component_id < doc_id").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
