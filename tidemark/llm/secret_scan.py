"""Secrets in documents: rules as regular expressions behind a trigram index.

Each slice of documents gets an inverted index from trigrams to rows.  A rule
becomes a Boolean query over the trigrams that its matches must contain; only
the rows that the postings leave are searched with the rule itself.  Rules
without such trigrams search every row.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices


class Rule(NamedTuple):
    """``accept`` decides on a match; the span is ``group`` of it."""

    kind: str
    pattern: str
    accept: Callable[[re.Match], bool] = lambda found: True
    group: int = 0


def _varied(found: re.Match) -> bool:
    """Whether the value looks random: over three bits a character."""
    value = found[found.re.groups]
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) > 3


#: From the BEGIN line to the END line; without one, header lines and then key characters. Line breaks may be escaped.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?>[^-]|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\+[nr])++[A-Za-z-]+:[^\r\n\\]*)*+(?:[A-Za-z0-9+/=\s]|\\+[nr])++)"
)
#: The first three are plain forms, kept at any content; the others are the formats of well-known issuers.
RULES = (
    Rule(
        "assign",
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda found: len(found[2]) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", lambda found: len(found[0]) >= 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,}|glpat-[A-Za-z0-9_-]{20,})", _varied),
    Rule("chat", r"\bxox[abeoprs]-[A-Za-z0-9-]{20,}", _varied),
    Rule("payment", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{20,}", _varied),
    Rule("cloud", r"\bAIza[A-Za-z0-9_-]{35}", _varied),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("url_login", r"://[^\s/:@]+:([^\s/:@]{6,})@", group=1),
)

#: A query is a list of alternatives; each is a set of trigrams that a match must have. No alternative has none.
Query = list[frozenset[str]]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that any match of the pattern must contain; [] if it has none."""
    return _query(parser.parse(pattern))


def _query(items) -> Query:
    run, found = "", [frozenset()]

    def both(left: Query, right: Query) -> Query:
        return [a | b for a in left for b in right]

    def close() -> None:
        nonlocal run, found
        found = both(found, [frozenset(run[i : i + 3] for i in range(len(run) - 2))])
        run = ""

    for kind, value in items:
        if kind is kinds.LITERAL:
            run += chr(value).lower()
            continue
        close()
        if kind is kinds.SUBPATTERN:
            inner = _query(value[-1])
        elif kind is kinds.BRANCH:
            inner = [_query(option) for option in value[1]]
            inner = sum(inner, []) if all(inner) else []
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0]:
            inner = _query(value[-1])
        else:
            inner = []
        found = both(found, inner or [frozenset()])
    close()
    return found if all(found) else []


class Search(NamedTuple):
    """The compiled rules, and the index's trigrams: ``code_of[packed bytes]`` is 1 + place in ``trigrams``."""

    patterns: list[re.Pattern]
    queries: list[Query]
    trigrams: list[str]
    code_of: np.ndarray


@lru_cache(maxsize=2)
def _search(rules: tuple[Rule, ...]) -> Search:
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for option in query for t in option if t.isascii()})
    code_of = np.zeros(1 << 21, np.uint8 if len(trigrams) < 255 else np.uint16)
    for place, t in enumerate(trigrams):
        code_of[ord(t[0]) << 14 | ord(t[1]) << 7 | ord(t[2])] = place + 1
    queries = [[frozenset(t for t in option if t.isascii()) for option in query] for query in queries]
    return Search([re.compile(rule.pattern) for rule in rules], [q if all(q) else [] for q in queries], trigrams, code_of)


LOWER = np.arange(256, dtype=np.int32)
LOWER[ord("A") : ord("Z") + 1] += 32
LOWER[128:] = 0


def _postings(data: np.ndarray, offsets: np.ndarray, search: Search) -> dict[str, np.ndarray]:
    """The texts that have each trigram."""
    low = LOWER[data]
    codes = search.code_of[low[:-2] << 14 | low[1:-1] << 7 | low[2:]] if len(low) > 2 else search.code_of[:0]
    at = np.flatnonzero(codes)
    text = np.searchsorted(offsets, at, "right") - 1
    whole = at + 3 <= offsets[text + 1]
    seen = np.zeros((len(search.trigrams), len(offsets) - 1), bool)
    seen[codes[at[whole]] - 1, text[whole]] = True
    return dict(zip(search.trigrams, seen, strict=True))


def _scan(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    search = _search(rules)
    for batch in batches:
        for texts in slices(batch.column(1)):
            column = batch.column(1).slice(texts.row, len(texts))
            postings = _postings(texts.data, texts.offsets, search)
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            strings: dict[int, str] = {}
            for rule, pattern, query in zip(rules, search.patterns, search.queries, strict=True):
                rows = np.arange(len(texts))
                if query:
                    rows = np.flatnonzero(sum(reduce(np.logical_and, [postings[t] for t in option]) for option in query))
                for row in rows.tolist():
                    if row not in strings:
                        strings[row] = column[row].as_py() or ""
                    for match in pattern.finditer(strings[row]):
                        if rule.accept(match):
                            start, end = match.span(rule.group)
                            found[row].append({"kind": rule.kind, "start": start, "end": end, "value": match[rule.group]})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.row, len(texts)), pa.array(found, SPANS)], ["_id", "secrets"]
            )


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def find_secrets(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each row: its id and ``secrets``, an array of (kind, start, end, value).

    Offsets count code points, ends excluded.  Matches of one rule don't
    overlap; those of several may.  They stand in the order of the rules, then
    of the text.  NULL and empty texts have none.  Rows are scanned one by one,
    in whole, without a shuffle.
    """
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("_text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan(batches, rules)

    kind = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(
        scan, f"_id {kind}, secrets array<struct<kind: string, start: int, end: int, value: string>>"
    ).withColumnRenamed("_id", id_column)
