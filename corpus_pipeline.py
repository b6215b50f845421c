"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, documents, folder) and returns a DataFrame, which
``run`` writes before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, mixing, near_dedup, packing, repetition
from tidemark.llm.queries import source_weights
from tidemark.session import new_run_dir, table_path


def good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return repetition.drop_repetitive(documents)


def without_exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(documents)


def without_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near copies."""
    return near_dedup.drop_near_duplicates(documents)


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(documents, mixing.mix_sources(documents, source_weights(documents)))


def packed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of each document, and where it stands in the training sequences."""
    return packing.pack_documents(documents, with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result stays in the run's folder."""
    out = new_run_dir(spark, "corpus")
    documents = spark.read.parquet(table_path(folder, "documents"))
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{out}/{place}")
        documents = spark.read.parquet(f"{out}/{place}")
    return documents
