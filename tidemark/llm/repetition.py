"""Quality rules on repetition: how much of a text stands in repeated passages and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import rows_with_ids
from tidemark.llm.words import Texts, slices

#: Largest share of a text's word characters inside repeated n-grams, by length in words:
#: one sentence that a short text has twice is fine.
REPEATED_SHARE = {5: 0.32, 6: 0.31, 7: 0.30, 8: 0.30, 9: 0.30, 10: 0.30}
#: Largest share of word characters in lines that equal an earlier one.
DUPLICATE_LINE_SHARE = 0.20
#: Largest share of word characters that are symbols inside repeated n-grams of two
#: characters without letters or digits; markup remains and symbol runs exceed it.
REPEATED_SYMBOL_SHARE = 0.05
SYMBOLS = np.zeros(256, np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
PAUSES = np.frombuffer(b" \t\n\r.,;:!?", np.uint8)


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(whether each item occurs twice or more in its text, whether it equals an earlier one)."""
    keys = owner.astype(np.uint64) << np.uint64(52) | hashes >> np.uint64(12)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice, first = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    # Equal items follow each other in any order; the earliest of each run is the first one.
    runs = np.flatnonzero(np.append(True, ~same)) if len(keys) else order
    first[twice] = False
    if len(keys):
        first[np.minimum.reduceat(order, runs)] = True
    return twice, ~first


def _coverage(texts: Texts, words: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each window length, upwards, whether each word stands in a window that its text has twice or more.

    A repeated window starts with a repeated shorter one, so each length looks
    only at the starts that are left from the one before.
    """
    last = np.repeat(texts.word_offsets[1:], np.diff(texts.word_offsets))
    owner, starts = texts.word_text, np.arange(len(words))
    for length in lengths:
        starts = starts[starts + length <= last[starts]]
        starts = starts[_repeats(owner[starts], texts.windows(words, length)[starts])[0]]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        yield length, np.cumsum(edges[:-1]) > 0


def _repeated_symbols(texts: Texts) -> np.ndarray:
    """For each text, its symbols inside pairs of characters, none a letter or digit, that it has twice or more."""
    data, symbol = texts.data, SYMBOLS[texts.data] > 0
    plain = symbol | np.isin(data, PAUSES)
    at = np.flatnonzero((symbol[:-1] | symbol[1:]) & plain[:-1] & plain[1:])
    owner = np.searchsorted(texts.offsets, at, "right") - 1
    inside = at + 1 < texts.offsets[owner + 1]
    at, owner = at[inside], owner[inside]
    pairs = data[at].astype(np.uint64) << np.uint64(48) | data[at + 1].astype(np.uint64) << np.uint64(40)
    at = at[_repeats(owner, pairs)[0]]
    covered = np.zeros(len(data), bool)
    covered[at] = covered[at + 1] = True
    places = np.flatnonzero(covered & symbol)
    return np.bincount(np.searchsorted(texts.offsets, places, "right") - 1, minlength=len(texts)).astype(np.int64)


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    n, owner = len(texts), texts.word_text

    def per_text(amounts: np.ndarray) -> np.ndarray:
        return np.bincount(owner, amounts, n).astype(np.int64)

    points = np.append(0, np.cumsum(texts.data & 0xC0 != 0x80))
    chars = points[texts.ends] - points[texts.starts]
    symbols = np.append(0, np.cumsum(SYMBOLS[texts.data]))
    out = {
        "n_words": np.diff(texts.word_offsets).astype(np.int64),
        "word_chars": per_text(chars),
        "n_symbols": np.diff(symbols[texts.offsets]),
        "repeat_symbols": _repeated_symbols(texts),
    }

    first = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(texts.data == ord("\n")) + 1]))
    first = first[first < len(texts.data)]
    inner = np.append(first[1:], len(texts.data)) if len(first) else first
    ends = inner - ((inner > first) & (texts.data[inner - 1] == ord("\n")))
    low, high = np.searchsorted(texts.starts, [first, ends])
    lines = high > low
    first, ends, low, high = first[lines], ends[lines], low[lines], high[lines]
    _, later = _repeats(owner[low], texts.hashes(first, ends))
    out["n_dup_lines"] = np.bincount(owner[low[later]], minlength=n).astype(np.int64)
    before = np.append(0, np.cumsum(chars))
    out["dup_line_chars"] = np.bincount(owner[low[later]], (before[high] - before[low])[later], n).astype(np.int64)

    words = texts.hashes(texts.starts, texts.ends)
    for length, covered in _coverage(texts, words, sorted({8, *REPEATED_SHARE})):
        out[f"repeat_chars_{length}"] = per_text(chars * covered)
        if length == 8:
            out["n_repeat_words"] = per_text(covered)
    return out


MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", "repeat_symbols",
    *[f"repeat_chars_{n}" for n in REPEATED_SHARE],
]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            found = _measure(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.row, len(texts)), *[pa.array(found[m]) for m in MEASURES]], ["_id", *MEASURES]
            )


def repetition_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row: its id, the counts of MEASURES, ``base_failed`` and ``kept``.

    ``word_chars`` counts code points in words; ``n_dup_lines`` lines with a
    word that equal an earlier line; ``n_repeat_words`` words inside 8-word
    windows that occur twice or more, the first included; ``repeat_chars_N``
    the same in characters for N-word windows; ``repeat_symbols`` symbols inside
    repeated pairs of characters.  A text fails the base rule with
    fewer than 20 words or with over 30% repeated words, and is not kept if it
    fails that or exceeds a share above.  NULL and empty texts have zero counts
    and fail.  Rows are judged one by one, so repeated rows get equal results.
    """
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    counts = texts.mapInArrow(_rows, f"_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    good = F.col("dup_line_chars") <= DUPLICATE_LINE_SHARE * F.col("word_chars")
    good &= F.col("repeat_symbols") <= REPEATED_SYMBOL_SHARE * F.col("word_chars")
    for length, share in REPEATED_SHARE.items():
        good &= F.col(f"repeat_chars_{length}") <= share * F.col("word_chars")
    return counts.select(F.col("_id").alias(id_column), *MEASURES, failed.alias("base_failed"), (~failed & good).alias("kept"))


def drop_repetitive(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return rows_with_ids(documents, repetition_quality(documents, id_column, text_column).where("kept"), id_column)
