"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame, a row for each input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, exact_dedup, html_text, mixing, near_dedup, packing, personal_data, repetition, secret_scan, sharding
from tidemark.session import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of near copies, and the one document of it that stays."""
    return near_dedup.near_duplicates(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and passages, and whether the document is good enough."""
    return repetition.repetition_quality(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    return packing.pack_documents(_documents(spark, folder))


def source_weights(documents: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 in turn over the sources by name, NULL last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1)
    return documents.select("source").distinct().withColumn("weight", weight)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a weighted mix of 1.5 times the corpus takes."""
    documents = _documents(spark, folder)
    return mixing.mix_sources(documents, source_weights(documents))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, and the one document of it that stays."""
    return exact_dedup.exact_copies(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 16 shards of equal row counts, close in source, language and length."""
    return sharding.hilbert_shards(_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in each document; the digest covers the plain forms."""
    plain = ("assign", "access", "hex")
    spans = F.array_sort(
        F.transform(
            "secrets",
            lambda s: F.struct(s["start"], F.array_position(F.array(*[F.lit(r.kind) for r in secret_scan.RULES]), s["kind"]), s["end"], s["kind"].alias("kind")),
        )
    )
    found = secret_scan.find_secrets(_documents(spark, folder)).withColumn("_spans", spans)
    return found.select(
        "doc_id",
        *[F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == F.lit(k)), False)).cast("long").alias(f"n_{k}") for k in plain],
        F.sha2(_listed(F.filter("_spans", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        _listed(F.col("_spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document; the digest covers the plain formats."""
    found = personal_data.find_personal_data(_documents(spark, folder))
    plain = F.concat(
        *[F.transform(k, lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))) for k in personal_data.BASE]
    )
    further = F.array_sort(F.transform("further", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.BASE],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.concat(plain, further)).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, without menus, adverts and the like."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the documents' ids, and of the bytes that these decode to."""
    encoded = byte_pairs.encode_texts(_documents(spark, folder).select("doc_id", "text")).drop("text")
    return byte_pairs.decode_ids(encoded).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
