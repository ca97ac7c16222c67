"""Remove repeated lines across a corpus, nearly equal ones included.

Lines are normalised (only letters count, not their case) and equal ones fall together. Lines of fewer than
LEAST_LENGTH letters must be equal as written, but for case and outer spaces. Each longer line gets a MinHash
fingerprint in six blocks: short lines and those of scripts without spaces one of their four-letter pieces,
long lines one of their distinct words. The hashes of these parts lie on a circle, and a block holds the five that follow
a fixed point. So it is equal in two lines with a chance of about the fifth power of the share of parts they have in common.

Lines that share a block form a bucket. Each is compared, by edit distance, with the bucket's smallest line first, which joins most
of them into groups. Then the lines outside a bucket's largest group are compared with all lines of its other groups, so no link within a
bucket is lost. Of each group of linked lines, the occurrence in the smallest doc_id, and there the first, stays; the others go from their texts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.components import connected_components
from tillstar.llm.staging import stage

# Shorter normal forms, such as "step" of "Step 2", say too little about a line.
LEAST_LENGTH = 9
# Edits allowed in a hundred characters or words of the longer line.
EDITS_PERCENT = 10
# Lines from LONG characters on have a fingerprint of words, those up to SHORT one of pieces. The two overlap by
# the allowed edits, so that similar lines always have one kind in common.
LONG = 120
SHORT = LONG * 100 // (100 - EDITS_PERCENT)
# WORDS_TOO: the second fingerprint of a line that has one of pieces; AS_WRITTEN: no fingerprint.
PIECES, WORDS, WORDS_TOO, AS_WRITTEN = range(4)
# Up to this length edits count characters, beyond it words.
SPELLED_OUT = 400
BLOCKS, BLOCK_HASHES = 6, 5
# Lines of a bucket that one task compares with all others.
PART_LINES = 500
PRINT = [f"block{k}" for k in range(BLOCKS)]
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def normal_line(line: Column) -> Column:
    """Lower-case words of letters only, with single spaces."""
    return F.btrim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}]+", " "))


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, at (line number from 0), a hash that equal lines share, and the normal form, of every line that isn't blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select("doc_id", "at", F.lower(F.btrim("line", F.lit(" \t\r"))).alias("written")).where("written <> ''")
    lines = lines.select("doc_id", "at", "written", normal_line(F.col("written")).alias("normal"))
    same = F.when(F.char_length("normal") < LEAST_LENGTH, F.col("written")).otherwise(F.col("normal"))
    return lines.select("doc_id", "at", F.xxhash64(same).alias("line"), "normal")


def fingerprints(lines: DataFrame) -> DataFrame:
    """line, doc_id, at, kind and a number for each block of the fingerprint (null AS_WRITTEN), of every line."""
    length = F.char_length("normal")
    unspaced = F.octet_length("normal") > 2 * length  # letters of three bytes, as in Chinese, Japanese and Thai
    kinds = (F.when(length < LEAST_LENGTH, F.array(F.lit(AS_WRITTEN))).when(length < LONG, F.array(F.lit(PIECES)))
             .when((length <= SHORT) | unspaced, F.array(F.lit(PIECES), F.lit(WORDS_TOO))).otherwise(F.array(F.lit(WORDS))))
    lines = lines.select("doc_id", "at", "line", "normal", F.explode(kinds).alias("kind"))
    parts = F.when(F.col("kind") == PIECES, F.regexp_extract_all("normal", F.lit("(?=(....))"), F.lit(1))).otherwise(F.split("normal", " "))
    # The fixed points lie on the circle too, so each block starts behind its own.
    points = [(k << 32) // BLOCKS - (1 << 31) for k in range(BLOCKS)]
    hashes = F.transform(parts, lambda part: F.hash(part))
    circle = F.sort_array(F.array_distinct(F.concat(hashes, F.array(*map(F.lit, points)))))

    def blocks(circle: Column) -> Column:
        twice = F.concat(circle, F.slice(circle, 1, BLOCK_HASHES + 1))
        return F.struct(*[F.hash(F.slice(twice, F.array_position(circle, p).cast("int") + 1, BLOCK_HASHES)).alias(name) for p, name in zip(points, PRINT)])

    prints = F.when(F.col("kind") != AS_WRITTEN, F.transform(F.array(circle), blocks)[0])
    return lines.select("line", "doc_id", "at", "kind", prints.alias("print")).select("line", "doc_id", "at", "kind", "print.*")


def spelled(normal: Column) -> Column:
    """`letters`, the line itself unless it is long, and `words`, the line with each word as one of 224 characters.

    Edits of long lines count in words, so that they stay cheap; letters of scripts without spaces are words there.
    """
    words = F.split(F.btrim(F.regexp_replace(normal, UNSPACED, " $1 ")), " +")
    codes = F.array_join(F.transform(words, lambda w: F.char(F.pmod(F.xxhash64(w), F.lit(224)) + 32)), "")
    return F.struct(F.when(F.char_length(normal) <= SPELLED_OUT, normal).alias("letters"), codes.alias("words"))


def _similar(one: Column, other: Column) -> Column:
    """Whether the edit distance is at most EDITS_PERCENT of the longer line, in characters if both are spelled out."""
    def close(a: Column, b: Column) -> Column:
        most = F.floor(F.greatest(F.char_length(a), F.char_length(b)) * EDITS_PERCENT / 100).cast("int")
        return (F.abs(F.char_length(a) - F.char_length(b)) <= most) & (F.call_function("levenshtein", a, b, most) >= 0)

    both = one["letters"].isNotNull() & other["letters"].isNotNull()
    return F.when(both, close(one["letters"], other["letters"])).otherwise(close(one["words"], other["words"]))


def _buckets(prints: DataFrame, blocks: int) -> DataFrame:
    """line and bucket: the lines that share `blocks` blocks of their fingerprints."""
    keys = F.array(*[F.xxhash64("pieces", F.lit(str(k)), *k) for k in combinations(PRINT, blocks)])
    return prints.select("line", F.explode(keys).alias("bucket"))


def _texts(docs: DataFrame, prints: DataFrame, shared: DataFrame) -> DataFrame:
    """line and its `spelled` text for every line of `shared`, read from one document that has it."""
    wanted = shared.select("line").distinct().join(prints, "line").groupBy("line").agg(F.first("doc_id").alias("doc_id"), F.first("at").alias("at"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line", "at")).alias("wanted"))
    found = docs.join(wanted, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("at"))
    texts = found.select("at.line", spelled(normal_line(F.get("lines", "at.at"))).alias("text")).groupBy("line").agg(F.first("text").alias("text"))
    return stage(texts, "line-texts")


def _shared_buckets(prints: DataFrame, blocks: int) -> DataFrame:
    """bucket, line, the bucket's smallest line `hub` and its number of lines `n`, for buckets of two lines or more."""
    buckets = _buckets(prints, blocks)
    shared = buckets.groupBy("bucket").agg(F.min("line").alias("hub"), F.max("line").alias("last"), F.count("*").alias("n")).where("hub < last").drop("last")
    return stage(buckets.join(shared, "bucket"), "line-buckets")


def _linked(docs: DataFrame, prints: DataFrame, blocks: int, shared: DataFrame | None = None, texts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Links of similar lines (line and hub), and the rows of `prints` whose line was compared but is like no other.

    Each line is compared with the smallest one of its buckets, which hold the lines that share `blocks` blocks.
    """
    shared = _shared_buckets(prints, blocks) if shared is None else shared
    pairs = shared.where("line <> hub").select("line", "hub").distinct()
    texts = _texts(docs, prints, shared) if texts is None else texts
    hubs = texts.select(F.col("line").alias("hub"), F.col("text").alias("hub_text"))
    judged = stage(pairs.join(texts, "line").join(hubs, "hub").select("line", "hub", _similar(F.col("text"), F.col("hub_text")).alias("similar")), "line-links")
    alone = judged.groupBy("line").agg(F.max("similar").alias("similar")).where("NOT similar")
    return judged.where("similar").select("line", "hub"), prints.join(alone, "line", "left_semi")


def _missed_links(shared: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (line and hub) between lines that share a bucket but are in different `groups` after `_linked`.

    Two lines of one group need no link of their own. In each bucket, the lines outside its largest group are compared with
    all that are in other groups, but for the smallest line, which all were compared with. The joins compare as they go, so
    only links leave them, and a line needs just one with the largest group. Comparisons still grow with the lines outside the
    largest group times all lines of the bucket; those of a large bucket are dealt out in parts of PART_LINES lines.
    """
    grouped = shared.where("n > 2").select("bucket", "line", "hub").distinct().join(groups.withColumnRenamed("node", "line"), "line", "left").select(
        "bucket", "line", "hub", F.coalesce("component", "line").alias("group"))
    sizes = grouped.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n")).where("n > main.n").select(
        "bucket", F.col("main.group").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / PART_LINES).cast("int").alias("parts"))
    rest = stage(grouped.join(mixed, "bucket").where("line <> hub").drop("hub"), "line-rest")
    rest = rest.join(texts, "line")

    few = rest.where("group <> main").withColumn("part", F.pmod(F.xxhash64("line"), F.col("parts")).cast("int"))
    others = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "bucket", "part", F.col("line").alias("hub"), F.col("group").alias("hub_group"), F.col("text").alias("hub_text"), "main")
    same_part = (few["bucket"] == others["bucket"]) & (few["part"] == others["part"])
    similar = _similar(few["text"], others["hub_text"])
    with_main = few.join(others.where("hub_group = main"), same_part & similar, "left_semi").select("line", F.col("main").alias("hub"))
    apart = (few["line"] > others["hub"]) & (few["group"] != others["hub_group"])
    return with_main.union(few.join(others.where("hub_group <> main"), same_part & apart & similar).select("line", "hub"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and at of every line that repeats an earlier one: all occurrences but the one that stays."""
    places = stage(fingerprints(_lines(docs)), "line-places")
    prints = (places.where(F.col("kind") != AS_WRITTEN).groupBy("line", (F.col("kind") == PIECES).alias("pieces"))
              .agg(*[F.first(c).alias(c) for c in ("doc_id", "at", *PRINT)]))
    shared = _shared_buckets(prints, 1)
    texts = _texts(docs, prints, shared)
    links, _ = _linked(docs, prints, 1, shared, texts)
    groups = connected_components(links)
    groups = connected_components(links.union(_missed_links(shared, texts, groups)))

    # One occurrence stays: the smallest doc_id of the group, and its first line there.
    placed = places.where(F.col("kind") != WORDS_TOO).join(groups.withColumnRenamed("node", "line"), "line", "left").select(
        "doc_id", "at", F.coalesce("component", "line").alias("group"))
    placed = stage(placed, "line-groups")
    first = placed.groupBy("group").agg(F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "at"))["at"].alias("first_at"), F.count("*").alias("n")).where("n > 1")
    return placed.join(first, "group").where("doc_id <> first_doc OR at <> first_at").select("doc_id", "at")


def drop_repeated_lines(docs: DataFrame, most_repeated: int = 100) -> DataFrame:
    """The rows of `docs`, all columns, with repeated lines taken out of `text`, and `n_chars` brought up to date if present.

    Blank lines, null and empty texts always stay; a text may become empty. Rows that lose more than `most_repeated`
    hundredths of their text are copies, and go as well. Rows that share a doc_id should be the same document: they lose the same lines.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    gone = repeated_lines(texts).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("at").alias("_gone"))
    joined = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("_doc"), "left")
    lines = F.split("row.text", "\n")
    left = F.array_join(F.filter(lines, lambda line, at: ~F.array_contains("_gone", at)), "\n")
    joined = joined.select("row", F.when(F.col("_gone").isNull(), F.col("row.text")).otherwise(left).alias("_left"))
    if most_repeated < 100:
        lost = F.char_length("row.text") - F.char_length("_left")
        joined = joined.where(F.coalesce(100 * lost <= most_repeated * F.char_length("row.text"), F.lit(True)))
    columns = {"text": F.col("_left")} | ({"n_chars": F.char_length("_left").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return joined.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
