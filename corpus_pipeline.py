"""Training-data pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame. ``run`` writes a
stage's result as Parquet and reads it again for the next one, so a failure
costs one stage. ``root`` holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, exact_dedup, near_dedup, packing, quality
from marquee.llm.queries import table
from marquee.llm.storage import made, release, store
from marquee.llm.tokens import tokenizer_spec


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, table(spark, root, "labels"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def keep_distinct_contents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dedup.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 1024 tokens, as pieces of documents with their token ids and places."""
    return packing.packed_pieces(docs, tokenizer_spec("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_distinct_contents),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``.

    Once a stage's result is written, the tables behind it are deleted.
    """
    docs, before = table(spark, root, "documents"), made()
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name)
        release(spark, slice(before, -1))
    return docs
