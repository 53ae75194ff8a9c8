"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element gives one line.  What never is
part of an article (menus, forms, adverts, comments of readers) gives an empty
line, and where an ``article`` or ``main`` element begins or ends there is a
whole window of them.  The text lengths summed over a sliding window of lines
then show the stretches of the page: text surges where a sum leaves zero and
dives where the sums are back at zero, so a single advert parts nothing.
Outside of main elements, where menus without a mark may touch the text, a
stretch is narrowed to the lines between its first and its last full window.
The article is the main element that holds a top heading, or else the stretch
that has the most text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# Characters in a window where text surges, and what share of the fullest window is enough on a page of short lines.
SURGE, SURGE_SHARE = 60, 0.25
# Elements whose content is never read as text, and those that hold page furniture.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio",
          "video", "select", "textarea", "button"}
FURNITURE = {"nav", "footer", "aside", "menu", "dialog"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Classes, ids and roles of page furniture are made of these words ...
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments",
         "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar",
         "navigation", "newsletter", "pagination", "popup", "replies", "sidebar", "sponsor", "sponsored", "toolbar"}
# ... or these, which may also name what wraps an article ...
LOOSE = {"banner", "masthead", "notice", "notices", "promo", "promotion", "related", "search", "share", "sharing",
         "social", "subscribe", "teaser", "teasers", "widget"}
# ... and of these, which say nothing by themselves.  "share-price" or "has-sidebar" so marks no furniture.
PLAIN = {"area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "inner", "item", "left",
         "links", "list", "main", "outer", "page", "panel", "primary", "right", "secondary", "section", "site", "slot",
         "top", "unit", "wrap", "wrapper"}
SPACE = re.compile(r"\s+")


def _marked(attrs: list[tuple[str, str | None]]) -> str | None:
    """Whether a class, id or role names page furniture: ``"always"``, ``"loosely"`` or None."""
    found = None
    for k, v in attrs:
        if k in ("class", "id", "role") and v:
            for name in v.split():
                words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())) - PLAIN
                if words and words <= MARKS | LOOSE:
                    if words & MARKS:
                        return "always"
                    found = "loosely"
    return found


class _Lines(HTMLParser):
    """Collects one line per block: the main element it is in, and its pieces with the furniture they are in.

    Main elements and furniture are numbered from 1; 0 is the page itself.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, list[tuple[int, str]]]] = []
        self.parts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int, int, bool]] = []
        self.open_tags: Counter[str] = Counter()
        self.main = self.mains = self.inside = 0
        self.silent = False
        # Of every piece of furniture: the one around it, and whether it may wrap the article.
        self.around, self.loose = [0], [True]
        # Furniture and main elements with a top heading in them.
        self.headed: set[int] = set()
        self.headed_mains: set[int] = set()

    def end_line(self) -> None:
        if self.parts:
            self.lines.append((self.main, self.parts))
            self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
        elif tag == "br":
            self.parts.append((self.inside, " "))
        if tag in VOID:
            return
        self.open.append((tag, self.inside, self.main, self.silent))
        self.open_tags[tag] += 1
        if tag in SILENT:
            self.silent = True
        if self.silent:
            return
        mark = None if tag in ("html", "body") else _marked(attrs)
        always = tag in FURNITURE or tag == "header" and not self.main or mark == "always"
        if always or mark or tag == "form":
            self.around.append(self.inside)
            self.loose.append(not always)
            self.inside = len(self.around) - 1
        if tag in MAIN and not self.main:
            self.mains += 1
            self.main = self.mains
        if tag == "h1":
            self.headed.add(self.inside)
            self.headed_mains.add(self.main)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        # An end tag closes what was left open inside; without a start tag it means nothing.
        while self.open_tags[tag]:
            t, self.inside, main, self.silent = self.open.pop()
            self.open_tags[t] -= 1
            if main != self.main:
                self.end_line()
                self.main = main
            if t == tag:
                return

    def handle_data(self, data):
        if not self.silent:
            self.parts.append((self.inside, data))

    def shown(self) -> set[int]:
        """The page, and furniture that is none because the article lies inside.

        That is only looked for while what is shown has no text to speak of:
        in the piece with a top heading, or else in the one with the most text.
        """
        own = [0] * len(self.around)
        for _, parts in self.lines:
            for inside, text in parts:
                own[inside] += len(text.strip())
        whole = list(own)
        for i in range(len(own) - 1, 0, -1):
            whole[self.around[i]] += whole[i] if self.loose[i] else 0
        headed = set(self.headed)
        for i in range(len(own) - 1, 0, -1):
            if i in headed and self.loose[i]:
                headed.add(self.around[i])
        inner: dict[int, list[int]] = {}
        for i in range(1, len(own)):
            if self.loose[i] and whole[i]:
                inner.setdefault(self.around[i], []).append(i)
        shown, at = {0}, 0
        while own[at] < SURGE and at not in self.headed and at in inner:
            at = max(inner[at], key=lambda i: (i in headed, whole[i]))
            shown.add(at)
        return shown


def _stretches(lines: list[tuple[int, str]]) -> Iterator[tuple[int, list[str]]]:
    """Lines between a surge and the next dive of the window sums, with the main element they are in."""
    spaced, before = [], 0
    for main, text in lines:
        if main != before:
            spaced += [(main, "")] * WINDOW
            before = main
        spaced.append((main, text))
    full, held = 0, []
    for i, (main, text) in enumerate(spaced):
        full += len(text) - (len(spaced[i - WINDOW][1]) if i >= WINDOW else 0)
        if full:
            if text:
                held.append((main, text))
        elif held:
            yield held[0][0], [text for _, text in held]
            held = []
    if held:
        yield held[0][0], [text for _, text in held]


def _full_windows(lines: list[str]) -> list[str]:
    """``lines`` from the first window that is full of text to the last one."""
    sums = [sum(map(len, lines[max(0, i):i + WINDOW])) for i in range(1 - WINDOW, len(lines))]
    least = min(SURGE, SURGE_SHARE * max(sums))
    ahead, behind = sums[WINDOW - 1:], sums[:len(lines)]
    first = next(i for i, n in enumerate(ahead) if n >= least)
    last = next(i for i in range(len(lines) - 1, -1, -1) if behind[i] >= least)
    return lines[first:last + 1]


def main_text(html: str) -> str:
    """Blocks of the article, joined by line feeds; empty if the page has no text."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    shown = parser.shown()
    lines = [(main, SPACE.sub(" ", "".join(text for inside, text in parts if inside in shown)).strip())
             for main, parts in parser.lines]
    found: dict[int, list[str]] = {}
    for main, texts in _stretches(lines):
        if main:  # all of a main element belongs together, whatever stands in between
            found.setdefault(main, []).extend(texts)
        else:
            texts = _full_windows(texts)
            found[0] = max(found.get(0, []), texts, key=lambda x: sum(map(len, x)))
    headed = {main: texts for main, texts in found.items() if main and main in parser.headed_mains}
    return "\n".join(max((headed or found).values(), key=lambda x: sum(map(len, x)), default=[]))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of ``html``.

    Null and empty pages give an empty text.  Other columns pass through; an
    earlier column ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) if h else "" for h in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    rows = pages.select(*kept, F.col(html).cast("string").alias("text"))
    return rows.mapInArrow(run, rows.schema)
