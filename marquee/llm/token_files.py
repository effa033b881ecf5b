"""Token ids as Parquet files that can be read in part.

``ids`` is a list column in dictionary encoding (two bytes an id or fewer, as
a vocabulary is small), and document ids ascend through the files. Row groups
and pages are kept small enough that Parquet's page index lets a reader fetch
the tokens of a few documents, or only the metadata columns.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.join import bounded_broadcast
from marquee.llm.tokens import blocks, text_encoder, text_rows

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens int, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    spec: str,
    end_id: int,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
    max_known: int = 1_500_000,
) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs`` and write them to the new folder ``path``.

    A document's ids are those of its text (null or empty: none) and
    ``end_id``. The texts are range-partitioned by ``doc_id`` before encoding,
    so each file holds a range and is encoded by one task; repeated or null
    ids (these come first) are kept. A worker remembers at most
    ``max_known`` parts of texts, at about 200 bytes each; fewer take more time.
    """

    def encode(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, encoder, start = TaskContext.get().partitionId(), text_encoder(spec, max_known), 0
        end = end_id.to_bytes(4, "little")
        for block in blocks(text_rows(batches), 1):
            encoded = [ids + end for ids in encoder.encode([t for _, t in block])]
            n = np.array([len(ids) // 4 for ids in encoded], np.int32)
            stops = np.cumsum(n)
            flat = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc_id for doc_id, _ in block], pa.int64()),
                    pa.array(np.full(len(block), part, np.int32)),
                    pa.array(start + stops - n),
                    pa.array(n),
                    pa.ListArray.from_arrays(np.append(0, stops).astype(np.int32), flat),
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
            )
            start += int(stops[-1])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids, from the files.

    Starts add a file's total to the running sum that each file holds, so only
    one row per file is summed up, and joined without moving the ids.
    Unselected columns are not read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return files.join(bounded_broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), F.col("n_tokens").cast("long"), "ids"
    )


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: crc32 of the ids as little-endian unsigned 32-bit integers."""
    others = [c for c in tokens.columns if c != "ids"]

    def digest(batches: Iterator) -> Iterator:
        import zlib

        import numpy as np
        import pyarrow as pa

        for batch in batches:
            lists = batch.column("ids")
            flat, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            crcs = np.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])], np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(crcs)], names=[*others, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.mapInArrow(digest, f"{schema}, ids_crc32 long")
