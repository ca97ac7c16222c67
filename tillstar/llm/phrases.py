"""Mine phrases of two and three words that occur together more often than their parts suggest.

Each prefix has a stripe: a counter of the words that follow it. Tasks count stripes over their texts, and equal
prefixes are merged element by element. The empty prefix counts single words, prefixes of one word
pairs, and those of two words triples. From the merged stripes come each phrase's occurrences, those of
its parts, and the most frequent longer phrase around it.

Longer phrases are counted only where their parts were frequent. Tasks learn that from a bitmap of fixed
size; parts that share a bit cost some extra counting, never a result.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.staging import lists, map_batches, stage

# ASCII letters become lower case, tabs spaces, and all ends of pieces a full stop.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))
LONGEST = 3
# Cells of the bitmap of frequent parts (8 MB), and the cells that Spark's bitmap functions put in one row.
BITS, ROW_BITS = 1 << 26, 1 << 15
MIX = 1_000_003


def _cell(first, last):
    """The bitmap's cell for a phrase of at most two words, from their checksums; for columns and for numpy arrays."""
    return (first * MIX + last) % BITS


def _is_set(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1


def frequent_parts(stripes: DataFrame) -> np.ndarray:
    """Bitmap of the phrases in merged stripes of the empty prefix or of single words."""
    cell = _cell(F.crc32(F.col("prefix").cast("binary")), F.crc32(F.col("next").cast("binary"))) + 1
    rows = stripes.groupBy(F.bitmap_bucket_number(cell).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bitmap = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), dtype=np.uint8)
    for row, bits in rows.collect():
        bitmap[row - 1] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap.reshape(-1)


def _stripes(texts: list[bytes], length: int, bitmap: np.ndarray | None) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Prefixes of `length` - 1 words, the words that follow each in these texts, and how often."""
    numbers = defaultdict(count().__next__)
    numbers[b"."]  # the end of a piece is number 0
    tokens = b".".join(texts).translate(PIECE_BYTES).replace(b".", b" . ").split()
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    names = pa.array(list(numbers), pa.binary())
    sums = np.fromiter(map(crc32, numbers), np.int64, len(numbers))
    starts = ids > 0
    if length == 2:
        known = _is_set(bitmap, _cell(0, sums)) & (np.arange(len(sums)) > 0)
        starts = known[ids[:-1]] & known[ids[1:]]
    elif length == 3:
        pairs = (ids[:-1] > 0) & (ids[1:] > 0) & _is_set(bitmap, _cell(sums[ids[:-1]], sums[ids[1:]]))
        starts = pairs[:-1] & pairs[1:]
    at = np.flatnonzero(starts)
    prefixes, which = np.unique(ids[at] << 32 | ids[at + 1] if length == 3 else ids[at] * (length == 2), return_inverse=True)
    keys, counts = np.unique(which << 32 | ids[at + length - 1], return_counts=True)
    cuts = np.searchsorted(keys >> 32, np.arange(len(prefixes) + 1))
    following = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), names.take(pa.array(keys & 0xFFFFFFFF)))
    if length == 3:
        words = pc.binary_join_element_wise(names.take(pa.array(prefixes >> 32)), names.take(pa.array(prefixes & 0xFFFFFFFF)), b" ")
    else:
        words = names.take(pa.array(prefixes)) if length == 2 else pa.array([b""] * len(prefixes), pa.binary())
    return words, following, lists(np.split(counts, cuts[1:-1]), pa.int64()) if len(prefixes) else pa.array([], pa.list_(pa.int64()))


def merged_stripes(texts: DataFrame, length: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """lang, prefix, next and n: how often each word follows each prefix of `length` - 1 words within a piece.

    `texts` has lang and text. Stripes are merged by prefix and next word together, so many tasks share the stripe of a frequent prefix.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            by_lang = defaultdict(list)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                by_lang[lang].append(text)
            found = [(lang, *_stripes(own, length, shared.value)) for lang, own in by_lang.items()]
            langs = pa.array([lang for lang, words, _, _ in found for _ in range(len(words))], pa.string())
            columns = [pa.concat_arrays(c) for c in list(zip(*found))[1:]] if found else [pa.array([], t) for t in (pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([langs, *columns], ["lang", "prefix", "next", "n"])

        return each

    stripes = map_batches(texts, make, "lang string, prefix binary, next array<binary>, n array<bigint>")
    rows = stripes.select("lang", F.col("prefix").cast("string"), F.inline(F.arrays_zip("next", "n")))
    return rows.groupBy("lang", "prefix", F.col("next").cast("string").alias("next")).agg(F.sum("n").alias("n"))


def _wide(name: str) -> Column:
    return F.col(name).cast("decimal(15,0)")


def mine_phrases(docs: DataFrame, least: int = 10, percent: int = 50, most: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's best phrases of 2 or 3 words.

    `a` counts the phrase, `l` and `r` its two parts at the cut that scores lowest, `n` all words of the language;
    the score is 1000000 * a * a / (l * r), rounded down. Phrases need `least` occurrences. One that lies in a longer
    phrase with `percent` hundredths of its occurrences or more is left out. Pieces end at . , ; : ! ? and line breaks.
    Null and empty texts have no words; texts without a language are one of their own, `und`. Repeated rows count each;
    other columns are not read. Phrases with equal score and count rank in byte order.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text"))
    words = stage(merged_stripes(texts, 1), "phrase-words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [words.where(F.col("n") >= least)]
    for length in range(2, LONGEST + 1):
        found = merged_stripes(texts, length, frequent_parts(levels[-1]))
        levels.append(stage(found.where(F.col("n") >= least), "phrase-stripes"))

    whole = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    first, rest = F.substring_index("prefix", " ", 1), F.concat_ws(" ", F.substring_index("prefix", " ", -1), "next")
    counts = levels[0].union(levels[1]).union(levels[2]).select("lang", whole.alias("part"), F.col("n").alias("times"))
    pairs = levels[1].select("lang", whole.alias("phrase"), F.col("n").alias("a"), F.lit(1).alias("k"), F.col("prefix").alias("left"), F.col("next").alias("right"))
    around = (levels[2].select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    pairs = pairs.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))).drop("longer")
    cuts = F.inline(F.array(F.struct(F.lit(1).alias("k"), first.alias("left"), rest.alias("right")),
                            F.struct(F.lit(2).alias("k"), F.col("prefix").alias("left"), F.col("next").alias("right"))))
    triples = levels[2].select("lang", whole.alias("phrase"), F.col("n").alias("a"), cuts)

    halves = pairs.union(triples)
    for side, name in (("left", "l"), ("right", "r")):
        halves = halves.join(counts.select("lang", F.col("part").alias(side), F.col("times").alias(name)), ["lang", side])
    # The numerator can pass 64 bits, so it is a decimal; the quotient is at most a million.
    score = F.call_function("div", _wide("a") * _wide("a") * 1_000_000, _wide("l") * _wide("r"))
    lowest = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
