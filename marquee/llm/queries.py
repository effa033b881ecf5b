"""The operators applied to the whole tables under a root folder.

Every function takes (spark, root) and reads ``documents``, ``labels``,
``benchmark``, ``conversations`` or ``pages`` as ``{root}/{name}.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontaminate,
    exact_dedup,
    filter_audit,
    identifiers,
    language,
    near_dedup,
    packing,
    quality,
    token_files,
    vector_search,
)
from marquee.operators.join import shared_folder
from marquee.llm.tokens import tokenizer_spec


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_pieces_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens, with a checksum of its ids."""
    packed = packing.packed_pieces(table(spark, root, "documents"), tokenizer_spec("byte_bpe_50k.json"), end_id=2)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def exact_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts; the largest doc_id of each stays."""
    return exact_dedup.exact_groups(table(spark, root, "documents"), keep="max")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents written as token files and summed up from those files."""
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_spec("word_bpe_49k.json"), end_id=1)
    return token_files.with_ids_crc32(token_files.read_token_files(spark, path))


def near_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents; the smallest doc_id of each stays."""
    return near_dedup.near_groups(table(spark, root, "documents"))


def benchmark_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the size of the overlap."""
    return decontaminate.benchmark_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document."""
    return language.identify_languages(table(spark, root, "documents"), language.vocabulary_model())


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from ``labels``."""
    return quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def identifiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal identifiers of each document: counts, digest and spans."""
    return identifiers.identifier_counts(identifiers.find_identifiers(table(spark, root, "documents")))


def filter_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, by language."""
    return filter_audit.filter_interactions(table(spark, root, "documents"), table(spark, root, "labels"))


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vector_search.exact_top_k(table(spark, root, "embeddings"))
