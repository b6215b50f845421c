"""Near-duplicate documents: SuperMinHash signatures, banding, exact confirmation, components.

Texts are compared as sets of word shingles.  Signatures propose families of
similar texts; inside a family the full sets decide which texts are linked;
linked texts, directly or over others, form a component.  Texts with the same
set are one node throughout, and large groups are compared block by block, so
that no task holds a whole group and no pairs of rows leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components, lowest_linked
from tidemark.llm.rows import any_row
from tidemark.llm.words import LOWERED, Texts, mix, slices

#: Signature registers, in bands of ROWS: a pair at similarity 0.75 shares no band with probability 5e-6.
REGISTERS, ROWS = 128, 4
#: Share of equal registers from which two texts may be similar; over four standard deviations under 0.75.
MAYBE = 0.58
#: Most nodes, and most shingles, of a group that are compared at once.
BLOCK_NODES, BLOCK_SHINGLES = 1024, 400_000
#: Elements whose permutations are held at once.
CHUNK = 100_000
_ID_BITS = np.uint64(12)


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) of each distinct shingle, ordered by text; short texts have one."""
    counts = np.diff(texts.word_offsets)
    hashes = texts.windows(texts.hashes(texts.starts, texts.ends, LOWERED), length)
    place = np.arange(len(hashes)) - np.repeat(texts.word_offsets[:-1], counts)
    owner = texts.word_text
    real = (place == 0) | (place <= np.repeat(counts, counts) - length)
    # One sort orders by text, then by 52 bits of hash.
    keys = np.sort(owner[real].astype(np.uint64) << np.uint64(64) - _ID_BITS | hashes[real] >> _ID_BITS)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> np.uint64(64) - _ID_BITS).astype(np.int64), keys << _ID_BITS


def signatures(owner: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash registers of n sets.

    Each element draws a random permutation of the registers, and offers the
    register at rank j the value j plus a fraction; a register keeps its least
    offer.  Ranks at or above a set's largest register can't lower any, so its
    elements stop there: large sets after a few ranks.
    """
    registers = np.full((n, REGISTERS), np.iinfo(np.uint64).max, np.uint64)
    flat = registers.reshape(-1)
    for at in range(0, len(owner), CHUNK):
        sets, state = owner[at : at + CHUNK], shingles[at : at + CHUNK]
        order = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(sets), 1))
        rows = np.arange(len(sets))
        low, high = sets[0], sets[-1] + 1
        for rank in range(REGISTERS):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            pick = rank + (state % np.uint64(REGISTERS - rank)).astype(np.int64)
            chosen = order[rows, pick]
            order[rows, pick] = order[rows, rank]
            np.minimum.at(flat, sets * REGISTERS + chosen, np.uint64(rank << 56) | state >> np.uint64(8))
            open_sets = registers[low:high].max(1) >> np.uint64(56) > rank
            going = open_sets[sets - low]
            if not going.any():
                break
            if not going.all():
                rows, sets, state = rows[going], sets[going], state[going]
    return registers


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            n = len(texts)
            owner, shingles = shingle_sets(texts, length)
            sizes = np.bincount(owner, minlength=n)
            sums = np.zeros(len(owner) + 1, np.uint64)
            np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
            ends = np.cumsum(sizes)
            node = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))
            registers = signatures(owner, shingles, n)
            bands = np.full((n, REGISTERS // ROWS), 0, np.uint64) + np.arange(REGISTERS // ROWS, dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(31) + registers[:, k::ROWS])
            short = (registers & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.row, n),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(node.view(np.int64)),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(REGISTERS), n, [None, pa.py_buffer(short)]).cast(pa.binary()),
                    pa.ListArray.from_arrays(
                        np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.reshape(-1).view(np.int64)
                    ),
                ],
                ["_id", "n_shingles", "node", "signature", "bands"],
            )


def _similar_signatures(table: pa.Table) -> pa.Table:
    """Links between the nodes of each bucket whose signatures agree enough, as one star a component."""
    bucket = table["group"].to_numpy()
    order = np.argsort(bucket, kind="stable")
    bucket, node = bucket[order], table["node"].to_numpy()[order]
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, REGISTERS)[order]
    least = REGISTERS * (MAYBE + (1 - MAYBE) / 256)
    links = [np.zeros((2, 0), np.int64)]
    at = np.arange(len(bucket))
    for step in range(1, len(bucket)):
        at = at[: np.searchsorted(at, len(bucket) - step)]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            break
        alike = at[(signature[at] == signature[at + step]).sum(1) >= least]
        links.append(np.stack([alike, alike + step]))
    return _stars(node, np.concatenate(links, 1))


def _stars(node: np.ndarray, links: np.ndarray) -> pa.Table:
    low = lowest_linked(len(node), *links)
    far = low != np.arange(len(node))
    return pa.table({"a": node[far], "b": node[low[far]]})


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], float)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes.astype(int))
    shared = counts[column] > 1
    column, row = (np.cumsum(counts > 1) - 1)[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((n, n))
    width = max(64, 2_000_000 // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        has = np.zeros((n, width), np.float32)
        has[row[part], column[part] - first] = 1
        common += has @ has.T
    return np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))


def _similar_texts(table: pa.Table, length: int, percent: int) -> pa.Table:
    """Links between the texts of each family whose full shingle sets are similar."""
    table = table.sort_by("group").combine_chunks()
    sets: list[np.ndarray] = []
    for texts in slices(table["text"]):
        owner, shingles = shingle_sets(texts, length)
        sets += np.split(shingles, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])
    group, node = table["group"].to_numpy(), table["node"].to_numpy()
    cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
    links = [np.zeros((2, 0), np.int64)]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        if high - low > 1:
            links.append(np.stack(linked_sets(sets[low:high], percent)) + low)
    return _stars(node, np.concatenate(links, 1))


def _in_blocks(rows: DataFrame, sizes: DataFrame, packs: int) -> DataFrame:
    """Deal the rows (group, node, ...) to ``pack``s, so that any two rows of a group meet in one.

    ``sizes`` has the number of ``blocks`` of each group.  Groups of one block
    share packs; of a larger one, each pair of blocks has a pack of its own.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meets = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("group"), F.lit(packs)))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("_block")),
            lambda other: F.xxhash64("group", F.least(other, "_block"), F.greatest(other, "_block")),
        )
    )
    return (
        rows.join(sizes, "group").withColumn("_block", block).withColumn("pack", F.explode(meets)).drop("_block", "blocks")
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 5, percent: int = 75
) -> DataFrame:
    """For each row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs without white space, with A-Z in lower case; a text's set
    holds its distinct shingles of ``length`` words, or its only shingle if it
    is shorter.  Texts are linked if their sets' intersection is at least
    ``percent`` of the union.  ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the row that has it.  Texts without words, NULL
    included, have 0 shingles and no links.  Rows that repeat an id with
    another text take part with either text.
    """
    long_link = "a long, b long"
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["_id"].dataType.simpleString()
    sketches = texts.mapInArrow(
        partial(_sketch, length=length),
        f"_id {id_type}, n_shingles long, node long, signature binary, bands array<long>",
    ).checkpoint()
    nodes = sketches.where("n_shingles > 0").dropDuplicates(["node"])
    packs = 1 + sketches.count() // 2000

    buckets = nodes.select("node", F.explode("bands").alias("group"))
    crowded = buckets.groupBy("group").count().where("count > 1")
    crowded = crowded.select("group", F.ceil(F.col("count") / BLOCK_NODES).alias("blocks"))
    members = _in_blocks(buckets, crowded, packs).join(nodes.select("node", "signature"), "node")
    maybe = members.groupBy("pack").applyInArrow(_similar_signatures, long_link)
    families = components(maybe).withColumnRenamed("component", "group")

    families = families.join(nodes.select("node", "_id", "n_shingles"), "node")
    sizes = families.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = _in_blocks(families, sizes, packs).select("pack", "group", "node", "_id").join(texts, "_id")

    def similar_texts(table: pa.Table) -> pa.Table:
        return _similar_texts(table, length, percent)

    confirmed = members.groupBy("pack").applyInArrow(similar_texts, long_link)
    reached = sketches.select("_id", "n_shingles", "node").join(components(confirmed), "node", "left")
    reached = reached.withColumn("component", F.coalesce("component", "node"))
    first = reached.groupBy("component").agg(F.min("_id").alias("_first"))
    own = F.col("n_shingles") == 0
    return reached.join(first, "component").select(
        F.col("_id").alias(id_column),
        "n_shingles",
        F.when(own, F.col("_id")).otherwise(F.col("_first")).alias("component_id"),
        (own | F.col("_id").eqNullSafe(F.col("_first"))).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each component, with all its columns.

    Rows are told apart by id and text: of a repeated row one stays, and texts
    that share an id without being similar all stay.
    """
    row, order = any_row(documents)
    text = F.col(text_column).cast("string")
    # NULL ids come last, so that they stay only in components without other ids.
    named = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text"))
    keyed = documents.select(named.alias("_key"), text.alias("_text"))
    keys = near_duplicates(keyed, "_key", "_text").where("kept").select("_key").distinct()
    rows = documents.select(named.alias("_key"), row.alias("_row"), order.alias("_order"))
    kept = rows.join(keys, "_key", "left_semi").groupBy("_key").agg(F.max_by("_row", "_order").alias("_row"))
    return kept.select("_row.*")
