"""Laying documents out in equal shards that file statistics can prune.

Documents are ordered along a Hilbert curve through their quantised metadata,
so that a run of the order spans a small range in every dimension at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ranking import buckets_for, running_total

#: Bits for each dimension; the curve has 2 ** (BITS * dimensions) cells.
BITS = 4


def hilbert_indexes(dimensions: int, bits: int) -> list[int]:
    """Position on the Hilbert curve of each cell; cells count up with the last dimension fastest."""
    side = 1 << bits
    found = []
    for cell in range(side**dimensions):
        at = [cell >> bits * (dimensions - 1 - d) & side - 1 for d in range(dimensions)]
        index, size = 0, side >> 1
        # From the largest sub-cube down: undo the reflections that the curve made above this level.
        while size:
            for d in range(dimensions):
                if at[d] & size:
                    at[0] ^= size - 1
                else:
                    swap = (at[0] ^ at[d]) & size - 1
                    at[0] ^= swap
                    at[d] ^= swap
            size >>= 1
        for d in range(1, dimensions):
            at[d] ^= at[d - 1]
        flip, size = 0, side >> 1
        while size > 1:
            if at[-1] & size:
                flip ^= size - 1
            size >>= 1
        for bit in reversed(range(bits)):
            for d in range(dimensions):
                index = index << 1 | (at[d] ^ flip) >> bit & 1
        found.append(index)
    return found


def _as_number(column: str, kind: str) -> Column:
    """An order-preserving number: a string's first seven bytes, or the value itself."""
    if kind != "string":
        return F.col(column).cast("double")
    first = F.rpad(F.hex(F.substring(F.encode(F.col(column), "UTF-8"), 1, 7)), 14, "0")
    return F.conv(first, 16, 10).cast("double")


def hilbert_shards(
    documents: DataFrame,
    shards: int = 16,
    dimensions: tuple[str, ...] = ("source", "lang", "n_chars"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For each row: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1 (NULL: 1).  Each dimension is cut
    at its quantiles into 2 ** BITS levels, with NULL in the lowest; rows sort
    by curve position, then by a hash of id and text, and equal runs of the
    order are the shards: their row counts differ by one at most.  ``slot``
    numbers a shard's rows from 0.  A crowded cell is spread over many tasks.
    Fewer rows than shards leave some shards empty.
    """
    kinds = dict(documents.dtypes)
    text = F.col(text_column).cast("string")
    rows = documents.select(
        F.col(id_column).alias("_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        *[_as_number(c, kinds[c]).alias(f"_d{i}") for i, c in enumerate(dimensions)],
    ).checkpoint()
    levels = 1 << BITS
    steps = [i / levels for i in range(1, levels)]
    cuts = rows.agg(
        F.count("*"), *[F.percentile_approx(f"_d{i}", steps, 1000) for i in range(len(dimensions))]
    ).first()
    total = cuts[0]
    cell = F.lit(0)
    for i in range(len(dimensions)):
        above = F.lit(0)
        for cut in sorted(set(cuts[i + 1] or [])):
            above += F.when(F.col(f"_d{i}") > cut, 1).otherwise(0)
        cell = cell * levels + above
    curve = F.lit(hilbert_indexes(len(dimensions), BITS))
    placed = rows.withColumn("_cell", cell).select(
        "_id",
        "size",
        "text_crc32",
        F.element_at(curve, F.col("_cell") + 1).alias("_curve"),
        F.xxhash64("_id", "text_crc32").alias("_draw"),
    ).withColumn("_bucket", F.pmod("_draw", F.lit(buckets_for(total))))
    ranked = running_total(placed, "_rank", F.lit(1), [], ["_curve", "_bucket"], ["_draw", "_id"])
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    return ranked.withColumn("shard", shard.cast("int")).select(
        F.col("_id").alias(id_column),
        "size",
        "text_crc32",
        "shard",
        # the first rank of a shard is shard * total / shards, rounded up
        F.expr(f"_rank - (shard * bigint({total}) + {shards - 1}) div {shards}").alias("slot"),
    )
