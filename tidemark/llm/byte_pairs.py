"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern, and each piece is merged from
its bytes: the adjacent pair whose joined bytes have the lowest rank first, the
leftmost of equals.  A word has so few pairs that looking through all of them is
fastest.  Those of longer pieces wait in a bucket for each rank, and a bitmap over
the ranks finds the lowest one in use, so a piece of a million bytes takes about a
million steps.  Pieces repeat, so each task keeps the ids of short ones.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
#: Pieces of up to this many characters are remembered, this many of them at a time.
SHORT, REMEMBERED = 40, 500_000
#: Pieces of up to this many bytes look through all their pairs for the next one to merge.
WORD = 128
#: Pieces from this many bytes on keep their numbers in arrays.
LONG = 65_536


class BytePairs(dict):
    """Token ids of pieces, as little-endian unsigned 32-bit integers; missing ones are worked out."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._used = [0] * ((max(self.tokens) >> 8) + 1)
        self._split, self._newer = split_patterns()

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        rank = self.ranks.get(raw)
        if rank is None:
            ids = np.array(self.merge_word(raw) if len(raw) <= WORD else self.merge(raw), "<u4").tobytes()
        else:
            ids = rank.to_bytes(4, "little")
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def merge_word(self, raw: bytes) -> list[int]:
        """The ids of a short piece; the time grows with the square of its length."""
        get, none = self.ranks.get, len(self._used) << 8  # above every rank
        bounds = list(range(len(raw) + 1))  # where each part starts, and where the last one ends
        pairs = [get(raw[at : at + 2], none) for at in range(len(raw) - 1)]
        while pairs and (rank := min(pairs)) < none:
            at = pairs.index(rank)
            del pairs[at], bounds[at + 1]
            if at < len(pairs):
                pairs[at] = get(raw[bounds[at] : bounds[at + 2]], none)
            if at:
                pairs[at - 1] = get(raw[bounds[at - 1] : bounds[at + 1]], none)
        return [get(raw[start:end]) for start, end in pairwise(bounds)]

    def merge(self, raw: bytes) -> list[int]:
        """The ids of a piece of any length.

        ``buckets`` holds the places of the pairs of each rank, leftmost first.  A
        rank with any has a bit in its group's ``used``, and a group with any has
        one in ``groups``, so that two lowest set bits lead to the next pair.
        """
        get, size = self.ranks.get, len(raw)
        numbers = list if size < LONG else partial(array, "i")  # a long piece's take 4 bytes each
        after, before = numbers(range(1, size + 3)), numbers(range(-1, size + 1))  # neighbours of the part at each place
        waiting = numbers([-1]) * (size + 1)  # the rank of the pair that starts at a place, if it is queued
        buckets: dict[int, list[int]] = {}
        used, groups = self._used, 0
        look, at = range(size - 1), 0
        while True:
            for start in look:
                middle = after[start]
                rank = get(raw[start : after[middle]], -1) if middle < size else -1
                waiting[start] = rank
                if rank < 0:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], start)
                else:
                    buckets[rank] = [start]
                    used[rank >> 8] |= 1 << (rank & 255)
                    groups |= 1 << (rank >> 8)
            while groups:
                group = (groups & -groups).bit_length() - 1
                bits = used[group]
                rank = (group << 8) + (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                at = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    used[group] = bits = bits & bits - 1
                    if not bits:
                        groups &= groups - 1
                if waiting[at] == rank:
                    break  # otherwise one of the two parts has merged with another since
            else:
                break
            gone = after[at]
            waiting[gone] = -1
            end = after[at] = after[gone]
            before[end] = at
            look = (before[at], at) if at else (0,)
        ids, at = [], 0
        while at < size:
            ids.append(get(raw[at : after[at]]))
            at = after[at]
        return ids

    def encode(self, text: str) -> bytes:
        split = self._split[not text.isascii() and self._newer.search(text) is not None]
        return b"".join(map(self.__getitem__, split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def split_patterns() -> tuple[tuple[regex.Pattern, regex.Pattern], regex.Pattern]:
    """The split pattern, one that also treats newer letters and digits right, and what finds such characters.

    ``regex`` may know a later Unicode version than the tokenizer's library, which
    takes letters and digits added since for other signs.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    plain, exact, newer = SPLIT, SPLIT, ""
    for kind in "LN":
        known = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}+", mergeable_ranks=single, special_tokens={})
        theirs = set(known.decode(known.encode_ordinary(every)))
        signs = _ranges([c for c in regex.findall(rf"\p{{{kind}}}", every) if c not in theirs])
        newer += signs
        plain = plain.replace(f"{{{kind}}}", rf"\p{{{kind}}}")
        exact = exact.replace(f"[{{{kind}}}]", rf"[\p{{{kind}}}--[{signs}]]" if signs else rf"\p{{{kind}}}")
    others = r"[^\s\p{L}\p{N}]"
    exact = exact.replace(r"[^\s{L}{N}]", f"[{others}||[{newer}]]" if newer else others)
    find = regex.compile(f"[{newer}]" if newer else r"(?!)")
    return (regex.compile(plain), regex.compile(exact, regex.V1)), find


def _ranges(signs: list[str]) -> str:
    """Characters in order as the ranges of a character class."""
    out: list[list[str]] = []
    for c in signs:
        if out and ord(out[-1][1]) == ord(c) - 1:
            out[-1][1] = c
        else:
            out.append([c, c])
    return "".join(f"{low}-{high}" for low, high in out)


@lru_cache(maxsize=1)
def vocabulary(ranks_file: str | None) -> BytePairs:
    """The vocabulary of a rank file, by default the multilingual one of the folder TOKENIZER_DIR."""
    path = Path(ranks_file) if ranks_file else Path(os.environ["TOKENIZER_DIR"]) / MULTILINGUAL
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, path.read_bytes().splitlines())})


def _mapped(batches: Iterator[pa.RecordBatch], ranks_file: str | None, decode: bool) -> Iterator[pa.RecordBatch]:
    pairs = vocabulary(ranks_file)
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            values = part.column(part.num_columns - 1)
            if decode:
                out = [None if v is None else pairs.decode(v) for v in values.to_pylist()]
            else:
                out = [pairs.encode(v.as_py() or "") for v in values]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(out, pa.binary())], [*part.schema.names[:-1], "_out"])


def _with_column(rows: DataFrame, source: str, name: str, kind: str, ranks_file: str | None, decode: bool) -> DataFrame:
    others = [c for c in rows.columns if c.lower() != name.lower()]
    given = rows.select(*[F.col(f"`{c}`") for c in others], F.col(source).cast(kind))
    numbered = given.toDF(*[f"_{i}" for i in range(len(given.columns))])  # their own names may clash
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields[:-1]]
    out = numbered.mapInArrow(partial(_mapped, ranks_file=ranks_file, decode=decode), ", ".join([*fields, "_out binary"]))
    return out.toDF(*others, name)


def encode_texts(documents: DataFrame, ranks_file: str | None = None, text_column: str = "text", name: str = "token_ids") -> DataFrame:
    """The documents with their whole texts' token ids in the binary column ``name``, replacing one of that name.

    Each id takes 4 bytes, lowest first (``np.frombuffer(ids, "<u4")``).  NULL
    and empty texts have no ids.  No text counts as a special token.  Repeated
    rows stay.  The rank file must be readable where tasks run.
    """
    return _with_column(documents, text_column, name, "string", ranks_file, decode=False)


def decode_ids(rows: DataFrame, ranks_file: str | None = None, ids_column: str = "token_ids", name: str = "decoded") -> DataFrame:
    """The rows with the bytes that their token ids stand for in the binary column ``name``; NULL stays NULL.

    Cast them to a string for a text; ids cut in the middle of a character aren't one.
    """
    return _with_column(rows, ids_column, name, "binary", ranks_file, decode=True)
