"""The operators on small rows: empty tables, columns with clashing names, nulls, and texts that nearly agree."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import decontamination, language, line_dedup, near_duplicates, phrases, quality, quality_rules_model, ranked_search, secrets, sharding, subwords, warc
from tillstar.llm.articles import article_text, extract_articles
from tillstar.llm.queries import subword_model

# Names that the operators use inside, and some that tables often have.
CLASHING = ["row", "line", "at", "words", "group", "bucket", "task", "poor", "dropped", "_doc", "_gone", "component_id", "n_words", "kept", "size"]
WORDS = [f"{a}{b}" for a in "ba de ki lo mu na pe ri so tu".split() for b in "ban den kir lom mus nar pel rin sot tur".split()]


def documents(spark, rows):
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id bigint, text string, lang string, source string")
    return docs.select("*", *[F.lit("x").alias(c) for c in CLASHING])


@pytest.fixture
def tables(spark):
    labels = spark.createDataFrame([(1, 1), (None, None)], "doc_id bigint, quality int")
    benchmark = spark.createDataFrame([(7, " ".join(WORDS[50:62])), (None, None)], "item_id bigint, text string")
    return labels, benchmark


def reports(docs, labels, benchmark):
    """The rows that each operator returns for `docs`."""
    return {
        "secrets": secrets.secret_digests(docs), "benchmark": decontamination.contamination_digests(docs, benchmark),
        "quality": quality.quality_report(docs, labels), "lines": line_dedup.drop_repeated_lines(docs),
        "languages": language.held_out_languages(docs), "shards": sharding.shard_report(docs, 3),
        "similar": near_duplicates.similar_documents(docs), "subwords": subwords.encoding_digests(docs, subword_model()),
        "archives": warc.archive_round_trip(docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"), "row", "digest")),
        "scores": quality_rules_model.held_out_scores(docs, labels),
        "articles": extract_articles(docs.select(F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html"), "row")),
    }


@pytest.mark.parametrize("rows", [[], [(None, None), (1, None), (2, ""), (3, " \n "), (4, "one two"), (4, "one two"), (5, "word " * 100_000)]])
def test_every_row_gets_a_result(spark, tables, rows):
    docs = documents(spark, rows).withColumn("digest", F.lit("x"))
    for name, result in reports(docs, *tables).items():
        assert result.count() == len(rows), name


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (2, " \n ")]])
def test_empty_texts_match_no_query_and_hold_no_phrase(spark, tables, rows):
    docs = documents(spark, rows)
    assert ranked_search.search(docs, tables[1]).count() == 0
    assert phrases.mine_phrases(docs).count() == 0


def test_queries_in_blocks_find_the_same(spark):
    rng = random.Random(6)
    docs = documents(spark, [(i // 2, " ".join(rng.choices(WORDS, k=rng.randrange(1, 60)))) for i in range(300)])
    items = spark.createDataFrame([(i // 2, " ".join(rng.choices(WORDS, k=8))) for i in range(20)] + [(3, None), (None, "ban")], "item_id bigint, text string")
    whole = ranked_search.search(docs, items, most=7).collect()
    assert len(whole) >= 70 and sorted(whole, key=str) == sorted(ranked_search.search(docs, items, most=7, block_bytes=100).collect(), key=str)


def test_rules_of_a_tree():
    tree = """Tree
  If (feature 0 <= 5.5)
   If (feature 1 > 2.0)
    Predict: 0.0
   Else (feature 1 <= 2.0)
    Predict: 1.0
  Else (feature 0 > 5.5)
   Predict: 1.0
"""
    few, long = ("words", False, 5.5), ("word_length", True, 2.0)
    assert quality_rules_model.tree_rules(tree) == {(few,), tuple(sorted([few, long])), tuple(sorted([few, ("word_length", False, 2.0)])), (("words", True, 5.5),)}


def test_filters_keep_all_columns(spark, tables):
    labels, benchmark = tables
    clean, leaked = " ".join(WORDS[:50]), " ".join(WORDS[40:95])
    docs = documents(spark, [(1, clean), (2, clean + " end"), (3, leaked), (4, "too short"), (5, None)])
    for left, ids in [(quality.drop_poor(docs, labels), {1, 2, 3}), (near_duplicates.drop_similar(docs), {1, 3, 4, 5}),
                      (decontamination.drop_contaminated(docs, benchmark), {1, 2, 4, 5})]:
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == ids


def test_nearly_equal_lines_go(spark):
    line = WORDS * 2
    altered = [*line[:70], "other", *line[71:]]
    docs = documents(spark, [(1, "first\n" + " ".join(line)), (2, " ".join(line).upper() + "!\nsecond"), (3, " ".join(altered)), (4, " ".join(reversed(line)))])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: "first\n" + " ".join(line), 2: "second", 3: "", 4: " ".join(reversed(line))}


def lines_left(spark, lines):
    """The numbers of the lines that stay if each is a document."""
    return {r.doc_id for r in line_dedup.drop_repeated_lines(documents(spark, list(enumerate(lines)))).collect() if r.text}


def test_short_lines_with_a_typo_go(spark):
    # Made-up lines of nine words; the second half repeats the first with one letter changed.
    rng = random.Random(3)
    lines = [" ".join(rng.sample(WORDS, 9)) for _ in range(200)]
    left = lines_left(spark, lines + [line[:20] + "x" + line[21:] for line in lines])
    assert left >= set(range(200)) and len(left) < 240


def test_edits_are_allowed_up_to_the_exact_share(spark):
    pairs = [("a" * 10, "a" * 9 + "b", True), ("a" * 10, "a" * 8 + "bb", False), ("a" * 100, "a" * 90 + "b" * 10, True), ("a" * 100, "a" * 89 + "b" * 11, False)]
    rows = spark.createDataFrame(pairs, "one string, other string, similar boolean")
    rows = rows.select(line_dedup.spelled(F.col("one")).alias("one"), line_dedup.spelled(F.col("other")).alias("other"), "similar")
    assert all(r.got == r.similar for r in rows.select("similar", line_dedup._similar(F.col("one"), F.col("other")).alias("got")).collect())


def test_copies_of_few_words_go(spark):
    lines = ["Accept all cookies", "我们使用这些信息来改进我们的服务", "このサイトではクッキーを使用しています", "เราใช้คุกกี้เพื่อปรับปรุงบริการ"]
    assert lines_left(spark, [*lines, *lines, "Yes", " yes", "Step 1", "Step 2", "17", "18", "17"]) == {0, 1, 2, 3, 8, 10, 11, 12, 13}


def test_links_grow_with_a_group(spark):
    rng = random.Random(7)
    line = " ".join(rng.sample(WORDS, 12))
    copies = [line[:k] + "x" + line[k + 1:] for k in range(len(line))] + [line[:k] + "yz" + line[k + 2:] for k in range(len(line))]
    docs = documents(spark, list(enumerate([line, *copies]))).select("doc_id", "text")
    prints = line_dedup.fingerprints(line_dedup._lines(docs)).withColumn("pieces", F.col("kind") == line_dedup.PIECES)
    links, alone = line_dedup._linked(docs, prints, 1)
    assert links.count() <= line_dedup.BLOCKS * len(copies) and alone.count() < 0.05 * len(copies)
    assert len(lines_left(spark, [line, *copies])) <= 0.05 * len(copies)


def test_lines_linked_through_another_one_go(spark):
    # Made-up groups of a line and five that each differ from it in other letters: all like the first, none like each other.
    rng = random.Random(5)
    lines = [" ".join(rng.choices(WORDS, k=30))[:110] for _ in range(40)]
    altered = [line[:at] + "qqqqqq" + line[at + 6:] for line in lines for at in (2, 24, 46, 68, 90)]
    left = lines_left(spark, lines + altered)
    assert left >= set(range(40)) and len(left) <= 50


def test_one_link_joins_a_line_with_a_large_group(spark):
    # Made-up copies of one line with a letter changed; all but the last are taken as a group already.
    line = " ".join(random.Random(8).sample(WORDS, 12))
    docs = documents(spark, [(k, line[:k] + "x" + line[k + 1:]) for k in range(0, 60, 2)]).select("doc_id", "text")
    prints = line_dedup.fingerprints(line_dedup._lines(docs)).withColumn("pieces", F.col("kind") == line_dedup.PIECES)
    first, *others, last = sorted(r.line for r in prints.select("line").distinct().collect())
    groups = spark.createDataFrame([(other, first) for other in others], "node bigint, component bigint")
    shared = line_dedup._shared_buckets(prints, 1)
    links = line_dedup._missed_links(shared, line_dedup._texts(docs, prints, shared), groups).collect()
    assert {tuple(link) for link in links} == {(last, first)} and len(links) <= line_dedup.BLOCKS


def test_most_lines_with_a_replaced_word_go(spark):
    rng = random.Random(4)
    lines = [" ".join(rng.choices(WORDS, k=60)) for _ in range(200)]
    left = lines_left(spark, lines + [" ".join(["other" if i == 30 else w for i, w in enumerate(line.split())]) for line in lines])
    assert left >= set(range(200)) and len(left) < 220


@pytest.mark.parametrize("part", ["related", "promo", "widget", "plain"])
def test_teasers_do_not_replace_the_body(part):
    body = [" ".join(WORDS[i:i + 40]) for i in (0, 20, 50)]
    teasers = "".join(f"<article><p>{' '.join(WORDS[i:i + 6])}</p></article>" for i in (5, 15, 25))
    text = article_text(f"<body><div>{''.join(f'<p>{p}</p>' for p in body)}</div><div class='{part}'>{teasers}</div></body>")
    assert all(p in text for p in body)


@pytest.mark.parametrize("start", [
    '<article class="post tag-search">', '<article class="post category-social-science">', '<article class="post comments-open">',
    '<article class="post category-comment">', '<article><section class="social-impact">'])
def test_articles_keep_their_text_whatever_they_are_about(start):
    body = [" ".join(WORDS[i:i + 40]) for i in (0, 20, 50)]
    page = (f"<body><nav>Home News</nav><p>A site about words</p>{start}{''.join(f'<p>{p}</p>' for p in body)}<p>So <math><mi>x</mi></math> ends</p>"
            "<div class='share-buttons'>Share this</div><form>Your name</form><div class='comments-section'>I agree</div></article></body>")
    assert article_text(page) == "\n\n".join([*body, "So x ends"])


def test_small_sources_spread_over_all_shards(spark):
    rows = [(i, "a", "big" if i < 1200 else f"small-{i}") for i in range(2400)]
    got = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), 24).collect()
    small = Counter(r.shard for r in got if r.source != "big")
    assert len(small) == 24 and all(25 <= n <= 75 for n in small.values())


def test_marks_alone_have_no_language(spark):
    got = language.held_out_languages(documents(spark, [(1, "plain words here"), (4, "more plain words"), (5, "\u0301\u0301 12")])).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "en", 4: "en", 5: "und"}


def test_cutoffs_are_certified_by_exact_binomial_sums(spark):
    def tail(found, n, rate):
        return sum(math.comb(n, k) * rate**k * (1 - rate)**(n - k) for k in range(found + 1))

    # Texts of 100 words; `beyond` of them have one character in ten that is a mark, the others none.
    for n, beyond in ((2000, 0), (2000, 12), (2000, 40), (100, 0)):
        rows = [(i, 100, 500, 0, 0, 0, 10, 50 if i < beyond else 0) for i in range(n)]
        good = spark.createDataFrame(rows, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_marks bigint")
        got = {r.rule: r.cutoff for r in quality.certified_cutoffs(good, 0.05, 0.05).collect()}
        allowed = [tail(k, n, 0.05 / len(quality.SHARES)) <= 0.05 / (len(quality.SHARES) * len(quality.BANDS)) for k in (0, beyond)]
        want = {} if not allowed[0] else {"repeated_lines": 0.0, "repeated_words": 0.0, "marks": 0.0 if allowed[1] else 0.1}
        assert got == pytest.approx(want)


def test_random_keys_stand_out(spark):
    # Made-up keys, drawn for this test, among ordinary long words and paths.
    keys = ["q7RzX2mVb9KdT4wLpN8sYc3H", "Zk4vW9tB2xQm7LrF5nJd8GsP", "h3Yc8TqN5wRb2ZkV7mXf4LpD"]
    plain = "internationalisation/documentation/introduction"
    docs = documents(spark, [(i, f"see {plain} and {key} there") for i, key in enumerate(keys)])
    for r in secrets.find_secrets(docs).collect():
        start = len(f"see {plain} and ")
        assert [(s.start, s.end, s.kind) for s in r.spans] == [(start, start + 24, "random")]


def test_randomness_tests_follow_their_formulas():
    rng = random.Random(8)
    chars = secrets.ALPHABETS["base32"]
    links = np.array([[rng.random() for _ in chars] for _ in chars])
    kinds = np.array([2 if c.isdigit() else 1 for c in chars])
    for length in (20, 47):
        run = rng.choices(range(32), k=length)
        pairs = list(zip(run, run[1:]))
        chi_squared = sum((run.count(c) - length / 32) ** 2 / (length / 32) for c in range(32))
        plain = [(chi_squared / 31) ** 0.5, sum(kinds[a] != kinds[b] for a, b in pairs) / len(pairs), sum(links[a][b] for a, b in pairs) / len(pairs)]
        assert secrets.RandomnessTests.results(np.array([run]), links, kinds)[0].tolist() == pytest.approx(plain)


def test_counting_and_repetition_are_no_keys():
    tests = secrets.RandomnessTests(secrets.Writing(np.zeros((secrets.NO_LETTER + 1) ** 2)))
    for run in [*secrets.ALPHABETS.values(), "A" * 40, "0" * 5_000, "01" * 20, "-" * 30, "ABC123" * 6, "a" * 100_000]:
        assert tests.judge(run)[1] > 0.01, run[:40]
    made_up = "".join(random.Random(9).choices(secrets.ALPHABETS["base64"], k=3_000))
    assert tests.judge(made_up)[1] < 1e-9


@pytest.mark.parametrize("share", [0.01, 0.1])
def test_drawn_keys_are_found_among_ordinary_runs(spark, share):
    # All keys are made up: drawn at random for this test.
    rng = random.Random(5)
    words = """account address archive balance between calendar category change column content country customer default
        delivery document element example feature folder forward general gateway history important invoice keyboard language
        library manager message network number observer package password picture printer process product project quarter
        question reader register response schedule section service setting shipping storage summary support system template
        thousand together transfer update verify version warehouse window""".split()
    joined = ["/".join, "-".join, "_".join, lambda w: "".join(x.title() for x in w), lambda w: "_".join(w).upper()]
    runs = [(rng.choice(joined)([rng.choice(words) for _ in range(k)]), None) for k in (3, 5) for _ in range(10_000)]
    for name, chars in secrets.ALPHABETS.items():
        for length in (24, 40):
            runs += [("".join(rng.choices(chars, k=length)), (name, length)) for _ in range(int(share * 2_000))]
    rng.shuffle(runs)
    got = secrets.find_secrets(documents(spark, list(enumerate(run for run, _ in runs)))).collect()
    found = Counter(runs[r.doc_id][1] for r in got if r.spans)
    drawn = Counter(kind for _, kind in runs if kind)
    assert all(found[kind] >= 0.9 * n for kind, n in drawn.items()), found
    assert found[None] <= 0.02 * sum(drawn.values())
