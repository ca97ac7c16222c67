"""Language identification with rank-order profiles.

A profile is the list of a language's most frequent letter n-grams, most frequent first. A text
gets the language whose profile differs least from the text's own list: each n-gram adds the
number of places it is out of order, and one that the profile lacks adds the profile's length.
N-grams are counted in a fixed number of cells, so counting takes the same memory for any text.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.staging import map_batches

CELLS = 1 << 15
LONGEST = 3
PROFILE = 400
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower case, or 0 if it is neither a letter nor a mark."""
    out = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if unicodedata.category(c)[0] in "LM":
            low = c.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


def ngram_cells(text: str) -> np.ndarray:
    """Counts of the text's n-grams of 1 to LONGEST letters by cell; word ends count as a letter."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    if not codes.any():
        return np.zeros(CELLS, dtype=np.int64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]  # one gap between words
    key, counts = np.zeros(len(codes), dtype=np.uint32), np.zeros(CELLS, dtype=np.int64)
    for n in range(1, LONGEST + 1):
        key = key[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(1)
        counts += np.bincount((key * np.uint32(0x9E3779B1)) >> np.uint32(17), minlength=CELLS)
    gap = (np.uint32(1) * np.uint32(0x9E3779B1)) >> np.uint32(17)
    counts[gap] = 0  # the lone gap between words says nothing
    return counts


def ranking(counts: np.ndarray) -> np.ndarray:
    """The cells of the most frequent n-grams, most frequent first, ties by cell."""
    cells = np.flatnonzero(counts)
    return cells[np.lexsort((cells, -counts[cells]))][:PROFILE]


def learn_profiles(docs: DataFrame) -> DataFrame:
    """lang, cell and place (from 0) of each language's most frequent n-grams, over all whole texts of `docs`.

    Rows without a text or a language are left out. The result has at most PROFILE rows a language.
    """
    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = ngram_cells(text)
                sums[lang] = sums[lang] + counts if lang in sums else counts
            used = {lang: np.flatnonzero(c) for lang, c in sums.items()}
            return pa.RecordBatch.from_pydict({
                "lang": pa.array([lang for lang, cells in used.items() for _ in cells], pa.string()),
                "cell": pa.array(np.concatenate(list(used.values())), pa.int32()),
                "n": pa.array(np.concatenate([sums[lang][cells] for lang, cells in used.items()]), pa.int64())})

        return each

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = map_batches(rows, make, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "cell")
    return counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < PROFILE).drop("n")


def identify(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    The score is 1 for a text in exactly the profile's order and 0 for one that shares nothing
    with it. A text that is null or has no letters gets UNKNOWN and 0, as does every text when
    there are no profiles. Equal distances go to the language that sorts first.
    """
    table: dict[str, np.ndarray] = {}
    for lang, cell, place in profiles.select("lang", "cell", "place").collect():  # PROFILE rows a language
        table.setdefault(lang, np.full(CELLS, -1, dtype=np.int16))[cell] = place
    names = sorted(table)

    def make():
        places = np.array([table[n] for n in names])

        def guess(text: str | None) -> tuple[str, float]:
            if not names or not any(map(str.isalpha, text or "")):  # marks alone are in no language
                return UNKNOWN, 0.0
            own = ranking(ngram_cells(text))
            theirs = places[:, own].astype(np.int64)
            away = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
            best = int(away.argmin())
            return names[best], 1 - float(away[best]) / (PROFILE * len(own))

        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            langs, scores = zip(*map(guess, batch.column(1).to_pylist()))
            return pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "lang_pred": pa.array(langs, pa.string()),
                                               "score": pa.array(scores, pa.float64())})

        return each

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(rows, make, "doc_id bigint, lang_pred string, score double")


def held_out_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from profiles that never saw a quarter of the documents.

    `held_out` marks that quarter, picked by a checksum of the id.
    """
    def held(doc_id):
        return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2

    profiles = learn_profiles(docs.where(~held(F.col("doc_id"))))
    return identify(docs, profiles).select("doc_id", held(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
