"""Extract the main text of web pages.

A streaming parser turns a page into lines, one for each block of text, and counts the tags and
the linked characters of each. The ratio of text to tags is high in running text and low in menus.
The ratios are smoothed with a Gaussian kernel, and lines above a threshold cluster into content
regions; each region grows to the nearest element that holds it, so that its short lines stay.
Parts of a page that its own markup names as menus, adverts, forms or comments are never content.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.staging import map_batches

# Elements whose start or end ends a block of text.
BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary
    table tbody td tfoot th thead title tr ul""".split())
# Elements without content, which are never closed.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SKIPPED = set("""annotation aside audio button canvas dialog head iframe menu nav noscript object option script select style svg template
    textarea title video""".split())
# Elements that hold no article text either, unless the article itself stands in them.
OUTER = set("footer form header search".split())
# Words in class, id or role that name a part of the page around the article, and those for what readers write.
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo cookie
    cookies consent footer form gdpr masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted
    promotion related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
    widgets""".split())
READER_WORDS = set("comment comments commentlist disqus replies reply".split())
# Inside an article a name such as social-impact may be about its subject, so there every word of a name must be one of the
# above or one of these.
PART_WORDS = set("area articles bar block box button buttons container icons inner links list media post posts section site wrapper".split())
# A class such as has-sidebar tells what an element contains, not what it is.
HOLDS = set("has no show hide with without".split())
MAIN = set("article main".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
# A start tag of these closes an open element of the same group, if that is the innermost block.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
# Why text is left out: not at all, unless the article stands inside, or always.
KEPT, UNLESS_MAIN, ALWAYS = 0, 1, 2
# Width of the Gaussian in lines, and the share of the mean smoothed ratio that content reaches.
WIDTH, THRESHOLD = 2.0, 0.5


class Line:
    __slots__ = ("text", "tags", "linked", "path", "title")

    def __init__(self, text: str, tags: int, linked: int, path: tuple[int, ...], title: bool):
        self.text, self.tags, self.linked, self.path, self.title = text, tags, linked, path, title


class PageLines(HTMLParser):
    """Collects the lines of a page and the elements that each stands in."""

    def __init__(self, trust_names: bool = True):
        super().__init__(convert_charrefs=True)
        self.trust_names = trust_names
        self.open: list[tuple[str, int, int]] = []  # name, number, why its text is left out
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.links = self.count = 0
        self.main: set[int] = set()
        self.lifted: set[int] = set()  # marked articles inside parts that are left out otherwise

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(number for _, number, _ in self.open)
            self.lines.append(Line(text, self.tags, self.linked, path, any(name == "h1" for name, _, _ in self.open)))
            self.tags = self.linked = 0
        self.parts = []

    def _left_out(self, tag: str, attrs: list) -> int:
        """Why this element's text is left out, going by its own name and attributes."""
        values = {k: v or "" for k, v in attrs}
        if tag in SKIPPED or "hidden" in values or re.search(r"display\s*:\s*none", values.get("style", "")):
            return ALWAYS
        if tag in ("html", "body"):
            return KEPT
        names = [{w.lower() for w in found} for k in ("class", "id", "role") for n in values.get(k, "").split()
                 if (found := WORD.findall(n)) and found[0].lower() not in HOLDS]
        inside = any(name in MAIN for name, _, _ in self.open)

        def named(known: set[str]) -> bool:
            if tag in MAIN:  # blogs write an article's tags and settings into its class
                return any(len(name) == 1 and name <= known for name in names)
            return any(name & known and (not inside or name <= known | PART_WORDS) for name in names)

        if named(READER_WORDS):
            return ALWAYS
        aside = tag not in MAIN and named(ASIDE_WORDS)
        return UNLESS_MAIN if self.trust_names and (aside or tag in OUTER and not (tag == "header" and inside)) else KEPT

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
            if tag == "body":
                self.open = [x for x in self.open if x[0] == "html"]
            closed = CLOSED_BY_NEXT.get(tag, {"p"})
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] in closed:
                    del self.open[k:]
                    break
                if self.open[k][0] in BLOCKS:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.count += 1
        around = self.open[-1][2] if self.open else KEPT
        if tag in MAIN and around == UNLESS_MAIN:
            around = KEPT
            self.lifted.add(self.count)
        why = max(around, self._left_out(tag, attrs))
        self.open.append((tag, self.count, why))
        self.links += tag == "a"
        if tag in MAIN and why == KEPT:
            self.main.add(self.count)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if self.open[k][0] in BLOCKS and tag not in BLOCKS:
                break
        self.links = sum(name == "a" for name, _, _ in self.open)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            self.linked += len(data) * bool(self.links)

    def read(self, page: str) -> list[Line]:
        self.feed(page)
        self.close()
        self._end_line()
        return self.lines


def content_mask(lines: list[Line]) -> np.ndarray:
    """Which lines stand above the threshold after smoothing their text-to-tag ratios."""
    ratio = np.array([(len(x.text) - min(len(x.text), x.linked)) / max(1, x.tags) for x in lines], dtype=float)
    reach = int(3 * WIDTH)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / WIDTH) ** 2)
    near = np.convolve(np.ones(len(lines)), kernel)[reach:reach + len(lines)]
    smooth = np.convolve(ratio, kernel)[reach:reach + len(lines)] / near
    return smooth >= THRESHOLD * smooth.mean()


def _own_text(line: Line) -> int:
    return len(line.text) - min(len(line.text), line.linked)


def without_teasers(lines: list[Line], lifted: set[int]) -> list[Line]:
    """The lines outside `lifted` elements if these are smaller than the rest of the page, as teasers are; else all."""
    sizes: Counter[int] = Counter()
    around = [next((n for n in x.path if n in lifted), 0) for x in lines]
    for x, n in zip(lines, around):
        sizes[n] += _own_text(x)
    outside = sizes.pop(0, 0)
    return [x for x, n in zip(lines, around) if not n] if outside > max(sizes.values(), default=outside) else lines


def article_text(page: str | None) -> str:
    """The page's article: its blocks in order, with an empty line between two."""
    parser = PageLines()
    lines = parser.read(page or "")
    if not lines:  # all of it stands in a form or an element named like a menu
        parser = PageLines(trust_names=False)
        lines = parser.read(page or "")
    lines = without_teasers(lines, parser.lifted)
    marked = [x for x in lines if not parser.main.isdisjoint(x.path)]
    if marked:
        content = [x for x, above in zip(lines, content_mask(lines)) if above]
        if 2 * sum(_own_text(x) for x in content if not parser.main.isdisjoint(x.path)) >= sum(map(_own_text, content)):
            lines = marked
    elif parser.main and not parser.lifted:
        lines = []
    if not lines:
        return ""
    paths = [x.path for x, content in zip(lines, content_mask(lines)) if content]
    holder = 0  # the innermost element around all content regions, or the marked article around it
    for depth in range(min(map(len, paths))):
        if len({p[depth] for p in paths}) > 1:
            break
        if holder not in parser.main or paths[0][depth] in parser.main:
            holder = paths[0][depth]
    return "\n\n".join(x.text for x in lines if x.title or not holder or holder in x.path)


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Null, empty or malformed pages never fail: what can be read is used, and a page without
    article text gives an empty text. Repeated rows are read each; other columns are not read.
    """
    def make():
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [article_text(page) for page in batch.column(2).to_pylist()]
            return pa.RecordBatch.from_pydict({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                                               "n_chars": pa.array(map(len, texts), pa.int64())})

        return each

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_batches(rows, make, "page_id bigint, url string, text string, n_chars bigint")
