"""Mixing sources to target weights.

Each source gets a whole number of equal-token blocks by Sainte-Laguë
apportionment, and gives them from the start of a seeded shuffle of its
documents; a source asked for more than it has repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.ranking import buckets_for, running_total, shuffled
from tidemark.llm.rows import any_row
from tidemark.llm.text import whole_text, word_count

SEED = 20


def target_sizes(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: the source's part of ``share`` times all sizes, by weight.

    No target exceeds ``most`` times its source's size; the excess goes to the
    others by weight.  Sources run full in order of size over weight, so with
    them sorted that way the common level is the largest one that any suffix of
    the order would get after the sources before it are full.
    """
    full = F.lit(most) * F.col("source_size")
    fill = full / F.col("weight")
    every = Window.partitionBy(F.lit(0))
    ordered = every.orderBy(fill, "source")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    onward = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    return (
        sources.withColumn("_level", left / F.sum("weight").over(onward))
        .withColumn("_level", F.max("_level").over(every))
        .withColumn("target", F.least(full, F.col("weight") * F.col("_level")))
        .drop("_level")
    )


def apportion(sources: DataFrame, block: int, shards: int) -> DataFrame:
    """Add ``quotas``: blocks of a source in the first 1, 2, ... ``shards`` output shards.

    Blocks go one by one to the highest quotient target / (2 * got + 1).  A
    quota differs from the exact share by a bound that follows from the number
    of sources, so only the seats inside that bound are ranked.
    """
    every = Window.partitionBy(F.lit(0))
    total = F.sum("target").over(every)
    houses = (
        sources.withColumnRenamed("source", "_source").withColumn("_all", total)
        .withColumn("_n", F.count("*").over(every))
        .where("_all > 0")
        .withColumn("_house", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("_seats", F.round(F.col("_all") / block * F.col("_house") / shards).cast("long"))
        .withColumn("_exact", F.col("target") / F.col("_all") * F.col("_seats"))
        .withColumn("_margin", F.ceil(F.col("_exact") * F.col("_n") / (2 * F.greatest("_seats", F.lit(1))) + 1))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor("_exact") - F.col("_margin")).cast("long"))
    )
    house = Window.partitionBy("_house")
    seats = (
        houses.withColumn("_open", F.col("_seats") - F.sum("_sure").over(house))
        .withColumn("_got", F.explode(F.expr("sequence(_sure, bigint(floor(_exact) + _margin))")))
        .withColumn("_quotient", F.col("target") / (2 * F.col("_got") + 1))
        .withColumn("_place", F.row_number().over(house.orderBy(F.desc("_quotient"), "_source", "_got")))
        .groupBy("_source", "_house")
        .agg((F.first("_sure") + F.count_if(F.col("_place") <= F.col("_open"))).alias("_quota"))
        .groupBy("_source")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("_house", "_quota"))), lambda x: x["_quota"]).alias("quotas"))
    )
    return sources.join(seats, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    block: int = 16,
    shards: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """For each row: its id, source, ``size``, ``source_size``, ``target``, ``taken`` and ``shard``.

    ``weights`` has a row (source, weight) for each source, NULL included;
    sources without one get nothing.  ``size`` counts words (NULL text: 0).
    ``taken`` counts the words that the mix takes from the document, repeats
    included; at most one document of a source is taken in part.  ``shard`` is
    the output shard that the document is first used in, NULL if in none.  The
    shuffle depends only on the seed, the ids and the sizes, so reruns agree.
    """
    sized = documents.select(
        F.col(id_column).alias("_id"), F.col(source_column).alias("source"), word_count(whole_text(text_column)).alias("size")
    ).checkpoint()
    given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(given, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .where("weight > 0")
    )
    plan = apportion(target_sizes(sources, share, most), block, shards).select(
        F.col("source").alias("_source"), "source_size", "target", "quotas"
    )
    order = sized.withColumns(shuffled(buckets_for(sized.count()), SEED, "_id", "size"))
    placed = running_total(order, "_before", F.col("size"), ["source"], ["_bucket"], ["_draw", "_id"])
    words = F.least(F.element_at("quotas", -1) * block, F.floor(F.lit(most) * F.col("source_size")))
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_words", F.coalesce(words, F.lit(0)))
        .withColumn("_rounds", F.when(F.col("source_size") > 0, F.expr("_words div source_size")).otherwise(0))
        .withColumn("_rest", F.expr("_words - _rounds * source_size - _before"))
        .withColumn("taken", F.expr("_rounds * size + greatest(0, least(size, _rest))"))
        .withColumn("_first", F.size(F.filter("quotas", lambda q: q * block <= F.col("_before"))))
        .select(
            F.col("_id").alias(id_column),
            F.col("source").alias(source_column),
            "size",
            F.coalesce("source_size", F.lit(0)).alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            F.when(F.col("taken") > 0, F.least("_first", F.lit(shards - 1))).alias("shard"),
        )
    )


def mixed_documents(
    documents: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns.

    A document taken in part is used whole, so each source exceeds its share by
    less than one document.  Documents with the same id, source and size share
    the uses that the mix has for them.
    """
    row, order = any_row(documents)
    size = word_count(whole_text(text_column)).cast("long")
    rows = documents.select(F.struct(id_column, source_column, size.alias("size")).alias("_key"), row.alias("_row"), order.alias("_order"))
    uses = (
        mix.where("size > 0")
        .groupBy(F.struct(id_column, source_column, F.col("size").cast("long").alias("size")).alias("_key"))
        .agg(F.sum(F.ceil(F.col("taken") / F.col("size"))).alias("_uses"), F.count("*").alias("_rows"))
        .where("_uses > 0")
    )
    place = F.row_number().over(Window.partitionBy("_key").orderBy("_order"))
    return (
        rows.join(uses, "_key")
        .withColumn("_place", place)
        .withColumn("_times", F.expr("int(_uses div _rows + if(_place <= _uses % _rows, 1, 0))"))
        .select("_row", F.explode(F.expr("array_repeat(0, _times)")))
        .select("_row.*")
    )
