"""Packing documents into training sequences of fixed length.

Only lengths decide what fits, and there are few of them: the plan is made on
the number of pieces of each length, however many there are, and says which
ranks of each length go where.  Pieces then look up their place by rank.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.ranking import buckets_for, running_total, shuffled

#: How the vocabulary's byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


@lru_cache(maxsize=1)
def encoder(folder: str | None) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks and added tokens are in ``folder``, TOKENIZER_DIR if None."""
    path = Path(folder or os.environ["TOKENIZER_DIR"])
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, (path / RANKS).read_bytes().splitlines())}
    added = {token["content"]: token["id"] for token in json.loads((path / TOKENIZER).read_bytes())["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


#: The encoder above gives up on white space of nearly a million characters in a row.
LONG_SPACE = re.compile(r"\s{250000}")


@lru_cache(maxsize=1)
def patient_encoder(folder: str | None) -> Tokenizer:
    """The same vocabulary in a library that is slower and takes any text."""
    return Tokenizer.from_file(str(Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER))


def token_ids(text: str, folder: str | None) -> list[int]:
    if len(text) >= 250_000 and LONG_SPACE.search(text):
        return patient_encoder(folder).encode(text, add_special_tokens=False).ids
    return encoder(folder).encode(text, allowed_special="all")


def _pieces(
    batches: Iterator[pa.RecordBatch], folder: str | None, most: int, end: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for row, text in enumerate(batch.column(1)):
            ids = np.array([*token_ids(text.as_py() or "", folder), end], "<u4")
            first = len(ids) % most or most
            starts = [0, *range(first, len(ids), most)]
            for piece, (low, high) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                part = ids[low:high]
                rows.append((row, piece, low, high - low, zlib.crc32(part.tobytes()), part if with_ids else None))
            if with_ids and len(rows) > 2000 or row == batch.num_rows - 1:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(columns[0])),
                        pa.array(columns[1], pa.int32()),
                        *[pa.array(c, pa.int64()) for c in columns[2:5]],
                        pa.array(columns[5], pa.list_(pa.int32())),
                    ],
                    ["_id", "piece", "start", "length", "ids_crc32", "ids"],
                )
                rows = []


class Slot(NamedTuple):
    """Ranks ``first`` to ``first + count - 1`` of a length, ``each`` to a sequence from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def _exactly(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three free lengths whose sum is the gap."""
    if free[gap]:
        return (gap,)
    if pair := _pair(free, gap):
        return pair
    for third in np.flatnonzero(free[:gap])[::-1].tolist():
        if 3 * third < gap:
            break
        free[third] -= 1
        pair = _pair(free, gap - third)
        free[third] += 1
        if pair:
            return (third, *pair)
    return None


def _pair(free: np.ndarray, total: int) -> tuple[int, int] | None:
    low = free[1 : total // 2 + 1]
    fits = (low > 0) & (free[total - 1 : (total - 1) // 2 : -1][: len(low)] > 0)
    if total % 2 == 0 and total and free[total // 2] < 2:
        fits[-1] = False
    at = np.flatnonzero(fits)
    return (total - int(at[0]) - 1, int(at[0]) + 1) if len(at) else None


def plan_sequences(counts: dict[int, int], most: int) -> list[Slot]:
    """Places for ``counts`` pieces of each length in few sequences of at most ``most`` tokens.

    From the longest piece down, each gap is filled exactly by up to three
    pieces where their lengths allow, otherwise by the best-fitting piece before
    the next try.  A combination is used as often as its lengths last, so the
    plan's size depends on ``most`` and not on the number of pieces.
    """
    free = np.zeros(most + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    given, slots, sequence = np.zeros(most + 1, np.int64), [], 0
    while free.any():
        used: Counter[int] = Counter()
        gap, left = most, free.copy()
        while gap:
            fitting = np.flatnonzero(left[: gap + 1])
            if not len(fitting):
                break
            best = int(fitting[-1])
            # Three pieces can't fill more than 3 * best.
            found = _exactly(left, gap) if used and gap <= 3 * best else None
            found = found or (best,) * max(1, min(int(left[best]), -(-gap // best) - 3) if used else 1)
            for length in found:
                used[length] += 1
                left[length] -= 1
                gap -= length
        times = min(int(free[length]) // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            slots.append(Slot(length, int(given[length]), n * times, n, sequence, offset))
            given[length] += n * times
            free[length] -= n * times
            offset += n * length
        sequence += times
    return slots


def pack_documents(
    documents: DataFrame,
    most: int = 1024,
    end: int = 2,
    tokenizer_folder: str | None = None,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For each piece of a document: its id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its token ids and then ``end``; the vocabulary's added tokens
    count as such where a text has them.  NULL and empty texts are ``end`` alone.  Documents over ``most`` tokens are cut into pieces of that
    length, the first of which may be shorter.  Sequences have no gaps, and
    hold at most ``most`` tokens.  ``with_ids`` adds each piece's ``ids``.  The
    lookup table of places is broadcast; its size is bounded by ``most``.  A
    repeated row is packed as often as it occurs.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    pieces = texts.mapInArrow(
        partial(_pieces, folder=tokenizer_folder, most=most, end=end, with_ids=with_ids),
        f"_id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>",
    )
    pieces = (pieces if with_ids else pieces.drop("ids")).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        plan_sequences(counts, most), "_length long, _first long, _count long, _each long, _sequence long, _offset long"
    )
    order = pieces.withColumns(shuffled(buckets_for(sum(counts.values())), 3, "_id", "piece"))
    ranked = running_total(order, "_rank", F.lit(1), ["length"], ["_bucket"], ["_draw", "_id", "piece"])
    here = F.col("_rank") - F.col("_first")
    return (
        ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (here >= 0) & (here < F.col("_count")))
        .withColumn("sequence_id", F.expr("_sequence + (_rank - _first) div _each"))
        .withColumn("offset", F.expr("_offset + (_rank - _first) % _each * length"))
        .select(
            F.col("_id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
            *(["ids"] if with_ids else []),
        )
    )
