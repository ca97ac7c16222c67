"""The operators on whole tables, the odd ones included, against plain Python over the same rows."""

import hashlib
import html
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
import sentencepiece

from tillstar.llm import queries as q


def rows(root, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{root}/{table}.parquet'").fetchall()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_known_secrets(spark, root):
    kinds = {
        "assign": (re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
        "hex": (re.compile("[0-9a-f]+"), 0, 32),
    }
    got = {r.doc_id: r for r in q.scan_secrets(spark, root).collect()}
    texts = rows(root, "documents", "doc_id, text")
    assert len(got) == len(texts)
    for doc_id, text in texts:
        spans = [(m.start(), k, m.end(), name) for k, (name, (p, g, least)) in enumerate(kinds.items())
                 for m in p.finditer(text or "") if len(m[g]) >= least]
        r, own = got[doc_id], Counter(s[3] for s in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (own["assign"], own["access"], own["hex"])
        named = [f"{name}:{a}:{b}" for a, _, b, name in sorted(spans)]
        assert r.base_sha256 == sha(",".join(named))
        assert set(named) <= set(r.spans.split(",")) | {""}


def test_benchmark_text(spark, root):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in rows(root, "benchmark", "item_id, text"):
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows[tuple(w[i:i + n])].add(item)
    sizes = {len(w) for w in windows}
    got = {r.doc_id: r for r in q.find_benchmark_text(spark, root).collect()}
    assert any(r.contaminated for r in got.values())
    for doc_id, text in rows(root, "documents", "doc_id, text"):
        w, hit, items = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        names = ",".join(sorted(str(i) for i in items if i is not None))
        assert got[doc_id][1:] == (len(w), len(hit), len(items - {None}), sha(names), bool(hit))


def test_quality_measures(spark, root):
    got = {r.doc_id: r for r in q.judge_quality(spark, root).collect()}
    for doc_id, text in rows(root, "documents", "doc_id, text"):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert r[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_languages_of_held_out_documents(spark, root):
    langs = {i: (text, lang) for i, text, lang in rows(root, "documents", "doc_id, text, lang")}
    got = q.identify_languages(spark, root).collect()
    assert len(got) == len(langs)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in langs[r.doc_id][0] or ""))
    judged = [r.lang_pred == langs[r.doc_id][1] for r in got if r.held_out and None not in langs[r.doc_id]]
    assert sum(judged) / len(judged) > 0.98


def test_shards_match_the_mixture(spark, root):
    docs = {i: (text or "", source) for i, text, source in rows(root, "documents", "doc_id, text, source")}
    got = q.shard_documents(spark, root).collect()
    assert {r.doc_id for r in got} == set(docs) and len(got) == len(docs)
    shards, sources = defaultdict(list), Counter(source for _, source in docs.values())
    for r in got:
        text, source = docs[r.doc_id]
        assert (r.size, r.text_crc32, r.source) == (len(text.encode()) + 8, zlib.crc32(text.encode()), source)
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(24)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        mixture = Counter(r.source for r in own)
        assert all(abs(mixture[s] - n / 24) < 2 for s, n in sources.items())


def test_similar_documents(spark, root):
    sets = {}
    for doc_id, text in rows(root, "documents", "doc_id, text"):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    for a, b in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        both = len(sets[a] & sets[b])
        if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((top(a), top(b)))
            group[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in q.join_similar(spark, root).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()}


def test_archives(spark, root):
    pages = {i: (page or "").encode() for i, page in rows(root, "pages", "page_id, html")}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = q.archive_pages(spark, root).collect()
    assert len(got) == len(pages)
    for r in got:
        body = pages[r.page_id]
        refers_to = first[body] if len(body) >= 100 and first[body] != r.page_id else None
        assert r[1:5] == (len(body), hashlib.sha256(body).hexdigest(), "response" if refers_to is None else "revisit", refers_to)


def test_subwords(spark, root):
    model = sentencepiece.SentencePieceProcessor(model_file=q.subword_model())
    got = {r.doc_id: r for r in q.encode_subwords(spark, root).collect()}
    for doc_id, text in rows(root, "documents", "doc_id, text"):
        ids = model.encode(text or "")
        assert got[doc_id][1:4] == (len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids) if ids else ""))
        assert got[doc_id].covered_bytes == len((text or "").encode())


def test_article_text(spark, root):
    got = {r.page_id: r for r in q.extract_article_text(spark, root).collect()}
    for page_id, page in rows(root, "pages", "page_id, html"):
        inside = re.search("<article>(.*)</article>", page or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", inside[1]).replace("<br>", " ")) if inside else []
        blocks = [" ".join(html.unescape(b).split()) for b in blocks]
        assert got[page_id].text == "\n\n".join(b for b in blocks if b)
        assert got[page_id].n_chars == len(got[page_id].text)


def test_ranked_documents(spark, root):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    docs = {i: found for i, text in rows(root, "documents", "doc_id, text") if (found := terms(text))}
    count, length = len(docs), sum(map(Counter.total, docs.values()))
    holders = Counter(t for found in docs.values() for t in found)
    norms = {i: 50 + 50 * found.total() * count // length for i, found in docs.items()}
    weights = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for t, n in holders.items()}
    want = {}
    for item, text in rows(root, "benchmark", "item_id, text"):
        wanted = [t for t in terms(text) if t in holders]
        scores = {i: sum(weights[t] * (10**9 * found[t] // (1000 * found[t] + 20 * norms[i])) for t in wanted if t in found) for i, found in docs.items()}
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:50]
        want |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = q.rank_documents(spark, root).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in got} == want and len(got) == len(want)


def test_phrases(spark, root):
    grams, sizes = defaultdict(Counter), Counter()
    for lang, text in rows(root, "documents", "coalesce(lang, 'und'), text"):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(w)
            grams[lang].update(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    want = []
    for lang, f in grams.items():
        around = Counter()
        for g, n in f.items():
            if len(g) == 3 and n >= 10:
                around[g[:2]], around[g[1:]] = max(around[g[:2]], n), max(around[g[1:]], n)
        scored = []
        for g, a in f.items():
            if len(g) > 1 and a >= 10 and 100 * around[g] < 50 * a:
                score, k = min((10**6 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:2000], 1)]
    assert want and sorted(map(tuple, q.mine_phrases(spark, root).collect())) == sorted(want)


def test_quality_of_held_out_documents(spark, root):
    labels = dict(rows(root, "labels", "doc_id, quality"))
    got = q.score_quality(spark, root).collect()
    assert len(got) == len(rows(root, "documents", "doc_id"))
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    judged = [(labels[r.doc_id], r.score) for r in got if r.held_out and labels.get(r.doc_id) is not None]
    good, poor = ([score for label, score in judged if label == k] for k in (1, 0))
    right = sum(score >= 0.7 for score in good) + sum(score < 0.7 for score in poor)
    assert right >= 0.95 * len(judged)
    assert sum(g > p for g in good for p in poor) >= 0.97 * len(good) * len(poor)


def test_repeated_lines_go(spark, root):
    before = {i: (text, n) for i, text, n in rows(root, "documents", "doc_id, text, n_chars")}
    got = {r.doc_id: r for r in q.dedup_lines(spark, root).collect()}
    assert set(got) == set(before)

    def normal(line):
        return " ".join("".join(c if c.isalpha() else " " for c in line.lower()).split())

    seen = set()
    for doc_id in sorted(got):
        text, old = got[doc_id].text, before[doc_id][0]
        assert (text is None) == (old is None)
        kept = iter((old or "").split("\n"))
        assert not text or all(line in kept for line in text.split("\n"))
        for line in (text or "").split("\n"):
            if len(normal(line).split()) >= 5:
                assert normal(line) not in seen
                seen.add(normal(line))
    lines = {normal(line) for old, _ in before.values() for line in (old or "").split("\n") if len(normal(line).split()) >= 5}
    assert len(seen) > 0.95 * len(lines)
