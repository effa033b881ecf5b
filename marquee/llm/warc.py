"""WARC archives of web pages, and a fixity audit of their replicas.

Every record of an archive is hashed, records are grouped by the range of
offsets they start in, and ranges are hashed in order into a tree per archive.
Replicas compare their roots and descend only where hashes differ, so a damaged
record is located by looking at a few nodes and the records of one range.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import store

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
_LENGTH = re.compile(r"^Content-Length: ([0-9]{1,10})\r?$", re.MULTILINE)


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``page_id``, ``url`` and ``html`` as one resource record each (column ``value``); nulls count as empty.

    ``date`` is the records' ``WARC-Date``, for pages whose time of capture is not known.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    return pages.select(
        F.concat(
            F.lit(VERSION + "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
            F.coalesce(F.col("page_id").cast("string"), F.lit("")),
            F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
            url,
            F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
            F.octet_length(html).cast("string"),
            F.lit(END),
            html,
        ).alias("value")
    )


def write_archives(records: DataFrame, path: str, level: str = "BEST_SPEED") -> None:
    """Write records to the new folder ``path``, one compressed archive per task.

    ``level`` is the name of a compression level; "DEFAULT_COMPRESSION" makes
    archives smaller, in more time.

    With a column ``archive`` beside ``value``, archives take their names from
    it, as a folder each; rows must then be sorted by ``archive`` within tasks.
    """
    writer = records.write.option("compression", "gzip").option("zlib.compress.level", level).option("lineSep", END)
    (writer.partitionBy("archive") if "archive" in records.columns else writer).text(path)


def _missing_bytes(record: str) -> int:
    """How much a record's content falls short of its ``Content-Length``; 0 without a valid header."""
    header, _, content = record.partition(END)
    length = _LENGTH.search(header)
    return max(0, int(length[1]) - len(content.encode())) if length else 0


def whole_records(parts: Iterable[str]) -> Iterator[str]:
    """Records of one archive from its parts between record borders.

    A page can hold such a border itself. A part that is shorter than its
    ``Content-Length`` is joined with those after it if together they have
    exactly this length; otherwise it is a damaged record and stays alone.
    """
    waiting: deque[str] = deque()
    parts = iter(parts)
    while waiting or (part := next(parts, None)) is not None:
        record = waiting.popleft() if waiting else part
        missing, taken = _missing_bytes(record), 0
        while missing > 0:
            if taken == len(waiting):
                following = next(parts, None)
                if following is None:
                    break
                waiting.append(following)
            missing -= len((END + VERSION + waiting[taken]).encode())
            taken += 1
        if taken and missing == 0:
            record = (END + VERSION).join([record, *(waiting.popleft() for _ in range(taken))])
        yield record


def _bare(values: Iterable[str]) -> Iterator[str]:
    """Parts of one archive without the version line of its first and the end of its last record."""
    last = None
    for value in values:
        if last is not None:
            yield last
        last = value if last is not None else value.removeprefix(VERSION)
    if last is not None:
        yield last.removesuffix(END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(archive, block, at, value): records without version line and end, in the order of block and at."""
    raw = spark.read.option("lineSep", END + VERSION).text(path)
    named = F.col("archive").cast("string") if "archive" in raw.columns else F.element_at(F.split("_metadata.file_path", "/"), -1)
    file, block = (F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_block_start"))
    parts = raw.select(named.alias("archive"), block, file, "value")

    def join(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def batch_of(records: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*records)], names=["archive", "block", "value"])

        rows = (tuple(c[i].as_py() for c in batch.columns) for batch in batches for i in range(batch.num_rows))
        records, size = [], 0
        for (archive, block, _), group in groupby(rows, key=lambda row: row[:3]):
            for record in whole_records(_bare(row[3] for row in group)):
                records.append((archive, block, record))
                size += len(record)
                if size > 4_000_000:
                    yield batch_of(records)
                    records, size = [], 0
        if records:
            yield batch_of(records)

    records = parts.mapInArrow(join, "archive string, block long, value string")
    return records.select("archive", "block", F.monotonically_increasing_id().alias("at"), "value")


def record_hashes(archives: DataFrame) -> DataFrame:
    """(archive, record_id, start, length, hash) of each record; offsets count uncompressed bytes."""
    slim = archives.select(
        "archive",
        "block",
        "at",
        F.regexp_extract("value", r"WARC-Record-ID: (\S*)", 1).alias("record_id"),
        (F.octet_length("value") + len(VERSION + END)).cast("long").alias("length"),
        F.sha2(F.col("value").cast("binary"), 256).alias("hash"),
    )
    before = Window.partitionBy("archive").orderBy("block", "at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start")
    return store(slim.select("archive", "record_id", start, "length", "hash"), "record-hashes")


def fixity_tree(records: DataFrame, range_bytes: int, fanout: int, levels: int) -> list[DataFrame]:
    """(archive, node, hash) per level, from ranges of ``range_bytes`` up to one root per archive."""

    def joined(order: Column) -> Column:
        hashes = F.transform(F.sort_array(F.collect_list(order)), lambda child: child.hash)
        return F.sha2(F.array_join(hashes, "").cast("binary"), 256).alias("hash")

    node = F.floor(F.col("start") / range_bytes).alias("node")
    tree = [store(records.groupBy("archive", node).agg(joined(F.struct("start", "hash"))), "fixity-ranges")]
    for _ in range(1, levels):
        parent = F.floor(F.col("node") / fanout).alias("parent")
        above = tree[-1].groupBy("archive", parent).agg(joined(F.struct("node", "hash")))
        tree.append(store(above.withColumnRenamed("parent", "node"), "fixity-nodes"))
    return tree


def audit_replicas(first: DataFrame, second: DataFrame, range_bytes: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """Records that differ between two replicas' ``record_hashes``.

    Returns archive, record_id, status ("changed", or "missing" from the first
    or "second" replica as "missing_first", "missing_second"), and start and
    length in each replica. Records that only moved, because something before
    them changed its length, are not reported. Equal replicas, and empty ones,
    give no rows.
    """
    sizes = [r.agg(F.max("start")).first()[0] or 0 for r in (first, second)]
    levels = 1
    while range_bytes * fanout ** (levels - 1) <= max(sizes):
        levels += 1
    trees = [fixity_tree(r, range_bytes, fanout, levels) for r in (first, second)]
    damaged = None
    for left, right in zip(*map(reversed, trees)):
        if damaged is not None:  # look only below nodes that differ
            above = damaged.select("archive", F.col("node").alias("parent"))
            left, right = (
                t.withColumn("parent", F.floor(F.col("node") / fanout)).join(above, ["archive", "parent"], "left_semi").drop("parent")
                for t in (left, right)
            )
        both = left.join(right.withColumnRenamed("hash", "other"), ["archive", "node"], "full")
        damaged = store(both.where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node"), "damaged-nodes")

    def within(records: DataFrame, side: str) -> DataFrame:
        same = Window.partitionBy("archive", "record_id").orderBy("start")
        found = records.withColumn("node", F.floor(F.col("start") / range_bytes)).join(damaged, ["archive", "node"], "left_semi")
        values = [F.col(c).alias(f"{c}_{side}") for c in ("start", "length", "hash")]
        return found.select("archive", "record_id", F.row_number().over(same).alias("copy"), *values)

    pairs = within(first, "first").join(within(second, "second"), ["archive", "record_id", "copy"], "full")
    status = (
        F.when(F.col("hash_first").isNull(), "missing_first").when(F.col("hash_second").isNull(), "missing_second").otherwise("changed")
    )
    return pairs.where(~F.col("hash_first").eqNullSafe(F.col("hash_second"))).select(
        "archive", "record_id", status.alias("status"), "start_first", "length_first", "start_second", "length_second"
    )
