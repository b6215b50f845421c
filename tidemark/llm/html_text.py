"""The main text of web pages.

Boosted trees judge every block element of a page by what it holds and how it
is marked up; decoding then picks the elements that are best together, where
an element counts only inside others that count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosting import Split, fit_trees, scores
from tidemark.llm.page_layouts import MARK, pages

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN = frozenset("annotation button canvas datalist head iframe noscript object script select style svg template textarea title".split())
#: A start tag ends an open element of these, if it is the innermost one.
CLOSES = {"li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"td", "th", "p"}, "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}}
TAGS = {"article": 1, "main": 1, "nav": 2, "menu": 2, "header": 3, "footer": 4, "aside": 5, "form": 6, "fieldset": 6, "p": 7, "blockquote": 7, "pre": 7}
TAGS |= {f"h{i}": 8 for i in range(1, 7)} | dict.fromkeys(("ul", "ol", "li", "dl", "dd", "dt"), 9) | dict.fromkeys(("table", "tr", "td", "th", "tbody"), 10)
MAIN_WORDS = re.compile(r"(?i)\b(?:article|body|content|entry|main|post|story|text)\b")
OTHER_WORDS = re.compile(
    r"(?i)\b(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|copyright|discussion|footer|gdpr|header|legal|login|logo|masthead|"
    r"menu|modal|more|nav\w*|newsletter|notice|popular|popup|promo\w*|recommended|related|repl(?:y|ies)|responses?|search|share|side\w*|signup|social|"
    r"sponsor\w*|subscribe|tags|topnav|widget)\b"
)
#: Made-up pages that the trees learn from.
TRAINING_PAGES = 300


class Page(HTMLParser):
    """Block elements in page order, and the text between their borders."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marked = [-1], ["html"], [""], [True]
        self.texts: list[tuple[int, list[str]]] = [(0, [])]
        self.link_chars: dict[int, int] = {}
        self.open, self.hidden, self.in_link = [0], "", False
        self.unseen: list[str] = []  # block elements open inside the hidden one
        self.feed(html)
        self.close()

    def _border(self) -> None:
        self.texts.append((self.open[-1], []))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden == "head" and tag in BLOCKS:
            self.hidden = ""
        if self.hidden:
            if tag in BLOCKS and tag not in CLOSES and tag not in ("p", "hr"):
                self.unseen.append(tag)
            return
        if tag in HIDDEN:
            self.hidden, self.unseen = tag, []
        elif tag in BLOCKS:
            while len(self.open) > 1 and self.tags[self.open[-1]] in CLOSES.get(tag, {"p"}):
                self.open.pop()
            given = dict(attrs)
            self.parents.append(self.open[-1])
            self.tags.append(tag)
            self.names.append(re.sub(r"[-_]", " ", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}"))
            self.marked.append(MARK in given)
            if tag != "hr":
                self.open.append(len(self.tags) - 1)
            self._border()
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.texts[-1][1].append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self.hidden:
            self.texts[-1][1].append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.unseen:
                while self.unseen.pop() != tag:
                    pass
                return
            # The end of an element around it ends a hidden one whose own end tag is missing.
            around = tag in BLOCKS and tag in (self.tags[i] for i in self.open[1:])
            if tag != self.hidden and not around:
                return
            self.hidden = ""
            if not around:
                return
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[depth]] == tag:
                    del self.open[depth:]
                    break
            self._border()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.texts[-1][1].append(data)
            if self.in_link:
                self.link_chars[self.open[-1]] = self.link_chars.get(self.open[-1], 0) + len(data)

    def blocks(self) -> Iterator[tuple[int, str]]:
        """(element, text) of each stretch of text, with white space as single spaces."""
        for node, parts in self.texts:
            if text := " ".join("".join(parts).split()):
                yield node, text

    def features(self) -> list[list[float]]:
        n = len(self.tags)
        chars, stops, links, inside, children, depth = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n, [0] * n
        place, main, other = [0] * n, [0] * n, [0] * n
        for node, text in self.blocks():
            chars[node] += len(text)
            stops[node] += text.count(".") + text.count(",")
        for node, count in self.link_chars.items():
            links[node] = count
        for i in range(1, n):
            up = self.parents[i]
            place[i], depth[i] = children[up], depth[up] + 1
            children[up] += 1
            name = self.names[i]
            main[i] = main[up] or (1 if name.strip() and MAIN_WORDS.search(name) else 0) or (self.tags[i] in ("article", "main"))
            other[i] = (name.strip() != "" and OTHER_WORDS.search(name) is not None) or TAGS.get(self.tags[i], 0) in (2, 3, 4, 5, 6) or other[up]
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            for amounts in (chars, stops, links, inside):
                amounts[up] += amounts[i]
        whole = max(1, chars[0])
        return [
            [
                TAGS.get(self.tags[i], 0), float(main[i]), float(other[i]), depth[i], place[i], children[self.parents[i]] if i else 1,
                math.log1p(chars[i]), chars[i] / whole, links[i] / max(1, chars[i]), math.log1p(chars[i] / inside[i]),
                stops[i] / max(1, chars[i]), TAGS.get(self.tags[self.parents[i]], 0) if i else 0,
                chars[i] / max(1, chars[self.parents[i]]) if i else 1, chars[self.parents[i]] / whole if i else 1,
                links[self.parents[i]] / max(1, chars[self.parents[i]]) if i else 0, inside[self.parents[i]] if i else 0,
            ]
            for i in range(n)
        ]

    def text(self, log_odds: list[float]) -> str:
        """The blocks of the elements that are best together; the outermost one always counts.

        An element's gain is its own log-odds and its children's gains where
        those are positive; it counts if its gain is positive and its parent counts.
        """
        gain = list(log_odds)
        for i in range(len(gain) - 1, 0, -1):
            gain[self.parents[i]] += max(0.0, gain[i])
        counts = [True] * len(gain)
        for i in range(1, len(gain)):
            counts[i] = counts[self.parents[i]] and (gain[i] > 0 or self.tags[i] in ("html", "body"))
        return "\n".join(text for node, text in self.blocks() if counts[node])


def fit_extractor(spark: SparkSession, n: int = TRAINING_PAGES) -> list[Split | float]:
    """Trees that score the elements of a page."""
    known = [Page(html) for html in pages(n)]
    return fit_trees(
        spark, [row for page in known for row in page.features()], [label for page in known for label in page.marked], rounds=12, depth=4
    )


def main_texts(htmls: list[str], trees: list[Split | float]) -> list[str]:
    parsed = [Page(html) for html in htmls]
    rows = [page.features() for page in parsed]
    log_odds = scores(trees, np.array([row for page in rows for row in page])).tolist()
    texts, at = [], 0
    for page, own in zip(parsed, rows, strict=True):
        texts.append(page.text(log_odds[at : at + len(own)]))
        at += len(own)
    return texts


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The pages with ``text`` in place of the HTML: the main text, one line a block.

    Character references are decoded, white space inside a block becomes one
    space, and nothing of the main text is cut.  NULL and empty pages, and pages
    without text, give the empty text.  Other columns stay; one named ``text``
    is replaced.
    """
    trees = fit_extractor(pages.sparkSession)
    others = [F.col(c) for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(*others, F.col(html_column).cast("string").alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = main_texts([html or "" for html in part.column(part.num_columns - 1).to_pylist()], trees)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], part.schema.names)

    return rows.mapInArrow(extract, rows.schema)
