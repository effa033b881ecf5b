"""Jobs on the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.neighbours import nearest_neighbours
from marquee.sources.catalog import read_table


def nearest_vectors(embeddings: DataFrame) -> DataFrame:
    """The ten nearest neighbours of every embedding: vec_id, neighbour_id and cosine similarity."""
    return nearest_neighbours(embeddings, "vec_id", "embedding").withColumnRenamed("neighbour", "neighbour_id")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """``nearest_vectors`` of the embeddings under ``root``."""
    return nearest_vectors(read_table(spark, root, "embeddings"))
