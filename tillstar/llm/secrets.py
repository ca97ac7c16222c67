"""Find secrets in texts: known forms by pattern, unknown keys by how random they are.

A long run of key characters may be a key or an ordinary word, name or path. For each run the
encoding is inferred from its characters, and three tests are taken: chi-squared for equal use of the
encoding's alphabet, the number of runs of lower case, upper case and digits, and the serial correlation,
that is how well each character follows from the one before. The letter pairs of ordinary writing, counted
in the corpus itself outside such runs, set what the tests yield for writing; drawn keys set what they yield for
keys. The p-value is the ratio of the two likelihoods of the three results together: writing yields a ratio
of at most p with a chance of at most p. Over all runs of the corpus, separately for each encoding and
length band, the Benjamini-Hochberg rule then picks the p-value up to which at most a share `rate` of the
reported runs is expected to be ordinary.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.staging import map_batches, stage

# Known forms in reporting order: pattern, group whose length counts, and its least length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
RANDOM_KIND = "random"
KINDS = [*KNOWN, RANDOM_KIND]

# Encodings from the narrowest alphabet to the widest.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LEVELS_PER_DECADE, LAST_LEVEL = 4, 80

# How names, paths and words go on after each kind of character: with lower case, upper case, a digit or
# another character. "capital" is an upper-case letter after anything else, "caps" one after another.
NEXT = {
    "start": {"lower": 0.5, "upper": 0.25, "digit": 0.15, "other": 0.1},
    "lower": {"lower": 0.85, "upper": 0.06, "digit": 0.03, "other": 0.06},
    "capital": {"lower": 0.6, "upper": 0.32, "digit": 0.04, "other": 0.04},
    "caps": {"lower": 0.05, "upper": 0.85, "digit": 0.04, "other": 0.06},
    "digit": {"lower": 0.08, "upper": 0.06, "digit": 0.7, "other": 0.16},
    "other": {"lower": 0.5, "upper": 0.2, "digit": 0.2, "other": 0.1},
}
# Share of characters that repeat the one before or count up or down from it, as in rulers and alphabets.
COUNTING = 0.1
# Letters are numbered from 0; all else is NO_LETTER, which also stands before a word.
NO_LETTER = 26
LETTERS = np.array([c - 97 if 97 <= c < 123 else c - 65 if 65 <= c < 91 else NO_LETTER for c in range(256)])
# Lower case, upper case, digit, other.
KIND_OF = np.array([0 if 97 <= c < 123 else 1 if 65 <= c < 91 else 2 if 48 <= c < 58 else 3 for c in range(256)])
# Lengths for which the tests are set; a run goes by the greatest that isn't above its own.
LENGTHS = np.unique((20 * 1.1 ** np.arange(26)).astype(int))
# Squared distance from the tests' usual results that one random key in 1,000 exceeds.
UNLIKE_KEYS = 16.3
# Writing that counts besides the corpus, so that a small one is judged sensibly too.
SAMPLE = """the introduction and documentation of international standards with other information about this question
    there are several settings for each user name that can change when the service starts again after an update
    request response content image index default version message number value create delete search result people world
    die verschiedenen einstellungen werden nach der anmeldung nicht mehr angezeigt und zwischen den benutzern geteilt
    les informations sont disponibles pour toutes les personnes qui souhaitent une nouvelle version dans leur langue
    los usuarios pueden cambiar la contribucion de cada trabajo cuando todas las condiciones son conocidas"""
# Weight of the single letters' frequencies against pairs, and the share of letters taken as wholly arbitrary.
PAIR_PRIOR, ARBITRARY = 20, 0.1


def letter_pairs(text: str) -> np.ndarray:
    """How often each letter follows each other one or a word's start, outside long runs."""
    codes = LETTERS[np.frombuffer(CANDIDATE.sub(" ", f" {text}").encode("ascii", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * (NO_LETTER + 1) + codes[1:], minlength=(NO_LETTER + 1) ** 2)


class Writing:
    """Ordinary writing as a chain of characters, with the given counts of letter pairs."""

    def __init__(self, pairs: np.ndarray):
        counts = (pairs + letter_pairs(SAMPLE)).reshape(NO_LETTER + 1, -1)[:, :NO_LETTER]
        single = counts.sum(axis=0) / counts.sum()
        follows = (counts + PAIR_PRIOR * single) / (counts.sum(axis=1, keepdims=True) + PAIR_PRIOR)
        self.follows = (1 - ARBITRARY) * follows + ARBITRARY / NO_LETTER

    def chain(self, chars: np.ndarray) -> np.ndarray:
        """Chance of each of `chars` after each state, in writing that has no others.

        The first states are the last characters; then come the same after an upper-case letter, and the start.
        """
        size, letter, kinds = len(chars), LETTERS[chars], KIND_OF[chars]
        chances = np.empty((2 * size + 1, size))
        for state in range(2 * size + 1):
            last = state % size
            name = "start" if state == 2 * size else ["lower", "caps" if state >= size else "capital", "digit", "other"][kinds[last]]
            inside = self.follows[letter[last] if name in ("lower", "capital", "caps") else NO_LETTER]
            capital = inside if name in ("capital", "caps") else self.follows[NO_LETTER]
            for at, (kind, code) in enumerate(zip(kinds, letter)):
                chance = [inside, capital][kind][code] if kind < 2 else 0.1 if kind == 2 else 0.25
                chances[state, at] = NEXT[name][["lower", "upper", "digit", "other"][kind]] * chance
        return chances / chances.sum(axis=1, keepdims=True)


def draw_writing(chain: np.ndarray, kinds: np.ndarray, shape: tuple[int, int], rng: np.random.Generator) -> np.ndarray:
    """Runs of writing, one a row, as places in the alphabet of `chain`."""
    size, up_to = len(kinds), np.cumsum(chain, axis=1)
    runs, state = np.empty(shape, np.int64), np.full(shape[0], 2 * size)
    for at in range(shape[1]):
        now = np.minimum((rng.random((shape[0], 1)) > up_to[state]).sum(axis=1), size - 1)
        runs[:, at], state = now, now + size * ((state < 2 * size) & (kinds[state % size] == 1) & (kinds[now] == 1))
    return runs


class RandomnessTests:
    """Chi-squared, runs and serial-correlation tests for each encoding, set against ordinary writing.

    All three are taken for runs of writing and for random keys, both drawn here for each encoding and
    many lengths. Their means and covariances tell how likely any three results are together, so tests that
    depend on each other don't count twice.
    """

    def __init__(self, writing: Writing, drawn: int = 3000):
        rng = np.random.default_rng(0)
        self.encodings = []
        for text in ALPHABETS.values():
            chars = np.frombuffer(text.encode(), np.uint8)
            place = np.full(256, -1)
            place[chars] = np.arange(len(chars))
            chain, kinds, size = writing.chain(chars), KIND_OF[chars], len(chars)
            near = abs(chars[:, None].astype(int) - chars) <= 1
            links = np.log(size * ((1 - COUNTING) * (chain[:size] + chain[size:-1]) / 2 + COUNTING / 3 * near))
            plain, keys = draw_writing(chain, kinds, (drawn, LENGTHS[-1]), rng), rng.integers(0, size, (drawn, LENGTHS[-1]))
            fits = [[self._fit(self.results(runs[:, :n], links, kinds)) for runs in (plain, keys)] for n in LENGTHS]
            self.encodings.append((place, links, kinds, fits))

    @staticmethod
    def results(runs: np.ndarray, links: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The three test results of each run, a row of places in the alphabet, in proportion to its length."""
        (rows, length), size = runs.shape, len(kinds)
        counts = np.bincount((runs + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
        uniformity = np.sqrt(((counts - length / size) ** 2).sum(axis=1) * size / length / (size - 1))
        changes = (kinds[runs[:, 1:]] != kinds[runs[:, :-1]]).mean(axis=1)
        return np.stack([uniformity, changes, links[runs[:, :-1], runs[:, 1:]].mean(axis=1)], axis=1)

    @staticmethod
    def _fit(results: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Mean, inverse covariance and half the logarithm of the covariance's determinant."""
        spread = np.cov(results.T) + 1e-6 * np.eye(3)
        return results.mean(axis=0), np.linalg.inv(spread), np.linalg.slogdet(spread)[1] / 2

    def judge(self, token: str) -> tuple[int, float]:
        """The token's encoding, as a place in ALPHABETS, and its p-value.

        That is a bound on the chance that writing looks as much like a random key. It is 1 for lower-case words,
        for characters of no single encoding, and for what random keys hardly ever yield.
        """
        body = token.rstrip("=")
        codes = np.frombuffer(body.encode(), np.uint8)
        for at, (place, links, kinds, fits) in enumerate(self.encodings):
            run = place[codes]
            if run.min() >= 0:
                break
        else:
            return at, 1.0
        if body.isalpha() and body[1:].islower():
            return at, 1.0
        found = self.results(run[None], links, kinds)[0]
        (plain, plain_inverse, plain_size), (key, key_inverse, key_size) = fits[np.searchsorted(LENGTHS, len(run), "right") - 1]
        found = np.where((found - key) * (key - plain) > 0, key, found)  # less like writing than keys are: as good as a key
        from_plain, from_key = ((found - plain) @ plain_inverse @ (found - plain), (found - key) @ key_inverse @ (found - key))
        if from_key > UNLIKE_KEYS:
            return at, 1.0
        return at, math.exp(max(-700.0, min(0.0, (from_key - from_plain) / 2 + key_size - plain_size)))


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known forms, in code points."""
    return [(m.start(), m.end(), kind) for kind, (pattern, group, least) in KNOWN.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def random_candidates(text: str, taken: list[tuple[int, int, str]], tests: RandomnessTests) -> list[tuple[int, int, int, int]]:
    """(start, end, band of encoding and length, significance level) of runs outside the known forms."""
    out, taken, k = [], sorted(taken), 0
    reach = 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= m.start():
            encoding, p = tests.judge(m[0])
            level = min(LAST_LEVEL, int(-math.log10(p) * LEVELS_PER_DECADE))
            out.append((m.start(), m.end(), 64 * encoding + (m.end() - m.start()).bit_length(), level))
    return out


def discovery_limits(candidates: DataFrame, rate: float) -> DataFrame:
    """For each band the lowest significance level at which the false-discovery rate holds.

    `candidates` has band and level, one row per run. Level L stands for p-values of at most
    10^(-L / LEVELS_PER_DECADE). The result has at most one row for each encoding and doubling of the length.
    """
    counts = candidates.groupBy("band", "level").count()
    total = Window.partitionBy("band")
    above = total.orderBy(F.desc("level"))
    return (counts
            .withColumn("found", F.sum("count").over(above)).withColumn("runs", F.sum("count").over(total))
            .where(F.pow(F.lit(10.0), -F.col("level") / LEVELS_PER_DECADE) * F.col("runs") <= rate * F.col("found"))
            .groupBy("band").agg(F.min("level").alias("least")))


def corpus_writing(docs: DataFrame) -> Writing:
    """The ordinary writing of the corpus, from the letter pairs of all its texts."""
    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = letter_pairs("\n".join(text or "" for text in batch.column(0).to_pylist()))
            return pa.RecordBatch.from_pydict({"pair": pa.array(range(len(counts)), pa.int32()), "n": pa.array(counts, pa.int64())})

        return each

    pairs = np.zeros((NO_LETTER + 1) ** 2, np.int64)
    counted = map_batches(docs.select(F.col("text").cast("string")), make, "pair int, n bigint")
    for r in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # one row a pair of letters
        pairs[r["pair"]] = r["n"]
    return Writing(pairs)


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """doc_id and spans, an array of (start, end, kind) by start, then kind as in KINDS.

    Offsets are code points, ends exclusive. A null text counts as empty and has no spans.
    Repeated rows are searched each; other columns are not read.
    """
    tests = RandomnessTests(corpus_writing(docs))

    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            known, runs = [], []
            for text in batch.column(1).to_pylist():
                spans = known_spans(text or "")
                known.append([{"start": s, "end": e, "kind": KINDS.index(k)} for s, e, k in spans])
                runs.append([{"start": s, "end": e, "band": b, "level": v} for s, e, b, v in random_candidates(text or "", spans, tests)])
            span = [("start", pa.int64()), ("end", pa.int64())]
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "known": pa.array(known, pa.list_(pa.struct([*span, ("kind", pa.int32())]))),
                "runs": pa.array(runs, pa.list_(pa.struct([*span, ("band", pa.int32()), ("level", pa.int32())])))})

        return each

    found = stage(map_batches(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), make,
        "doc_id bigint, known array<struct<start:bigint,end:bigint,kind:int>>, "
        "runs array<struct<start:bigint,end:bigint,band:int,level:int>>"), "secret-spans")
    limits = discovery_limits(found.select(F.inline("runs")), rate).collect()  # one row a band

    def significant(run):
        return reduce(or_, [(run["band"] == x["band"]) & (run["level"] >= x["least"]) for x in limits], F.lit(False))

    kept = F.filter("runs", significant)
    added = F.transform(kept, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), F.lit(KINDS.index(RANDOM_KIND)).alias("kind")))
    spans = F.transform(F.array_sort(F.transform(F.concat("known", added), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array(*map(F.lit, KINDS))[s["kind"]].alias("kind")))
    return found.select("doc_id", spans.alias("spans"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of known secrets of each kind, a digest of their spans, and all spans as text."""
    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != RANDOM_KIND)
    return find_secrets(docs).select(
        "doc_id",
        *map(count, KNOWN),
        F.sha2(text(known), 256).alias("base_sha256"), text("spans").alias("spans"))
