"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

Each document becomes a set of word shingles. 128 minima of that set give 32
band keys of four minima each, which find candidates (a pair at similarity 0.75
is missed with probability 5e-6), and two low bits of each minimum, packed into
four integers, from which bit counts estimate the similarity of a candidate
pair before the exact test.

Groups of near copies can be large, so candidates within a band's bucket are
not paired with each other. First every member is compared with one centre of
its bucket; members of one connected component then need no further look. The
few buckets that still hold several components are finished exactly by a join
that keeps only confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.storage import store, without
from marquee.llm.tokens import blocks, text_rows

BANDS, ROWS, BITS = 32, 4, 2
MINIMA = BANDS * ROWS
#: Lanes of a packed signature: the low bit of each two-bit lane of a 64-bit integer.
LANES = 0x5555_5555_5555_5555
SKETCH_SCHEMA = "doc_id long, n_shingles long, content binary, signature array<long>, bands array<long>"


def shingle_hashes(text: str, width: int, known: dict[bytes, int]):
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are separated by space and the characters 9 to 13, and A-Z count as
    a-z. With fewer words the whole sequence is one shingle; without any, the
    set is empty. ``known`` remembers word hashes.
    """
    import numpy as np
    import xxhash

    words = text.encode().lower().split()
    if len(known) > 500_000:
        known.clear()
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh64_intdigest(w)
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not len(h):
        return h
    width = min(width, len(h))
    mixed = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - width + 1 + k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def sketches(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, packed signature and band keys (null without words)."""

    def sketch(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import xxhash

        known: dict[bytes, int] = {}
        factors = np.random.default_rng(20).integers(1, 2**63, (1, MINIMA), dtype=np.uint64) | np.uint64(1)
        shifts = np.arange(0, 64, BITS, dtype=np.uint64)
        for block in blocks(text_rows(batches), 1):
            out = []
            for doc_id, text in block:
                hashes = shingle_hashes(text, width, known)
                if not len(hashes):
                    out.append((doc_id, 0, None, None, None))
                    continue
                minima = np.full(MINIMA, 2**32 - 1, np.uint32)
                for at in range(0, len(hashes), 512):  # a block fits the processor's cache
                    values = ((hashes[at : at + 512, None] * factors) >> np.uint64(32)).astype(np.uint32)
                    np.minimum(minima, values.min(axis=0), out=minima)
                low = (minima & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(-1, len(shifts))
                packed = np.bitwise_or.reduce(low << shifts, axis=1)
                keys = [xxhash.xxh64_intdigest(row.tobytes()) for row in minima.reshape(BANDS, ROWS)]
                out.append(
                    (
                        doc_id,
                        len(hashes),
                        xxhash.xxh3_128_digest(hashes.tobytes()),
                        packed.view(np.int64).tolist(),
                        np.array(keys, np.uint64).view(np.int64).tolist(),
                    )
                )
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            names = ("doc_id", "n_shingles", "content", "signature", "bands")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, SKETCH_SCHEMA)


def shingle_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, shingles): the full set of each document as 64-bit hashes."""

    def collect(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        known: dict[bytes, int] = {}
        for block in blocks(text_rows(batches), 1):
            ids, texts = zip(*block)
            sets = [shingle_hashes(t, width, known).view(np.int64) for t in texts]
            columns = [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shingles"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(collect, "doc_id long, shingles array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from two packed signatures: equal lanes, less those equal by chance."""
    different = []
    for i in range(MINIMA * BITS // 64):
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        different.append(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(LANES))))
    equal = 1 - reduce(Column.__add__, different) / F.lit(float(MINIMA))
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def near_groups(docs: DataFrame, width: int = 5, percent: int = 75, slack: float = 0.2) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets share at least ``percent`` per
    cent of their union; ``component_id`` is the smallest doc_id that links
    lead to. Documents without words are linked with nothing. ``slack`` is how
    far below the threshold an estimate still leads to the exact test (0.2 is
    more than four standard deviations).
    """
    sketched = store(sketches(docs, width), "sketches")
    # equal sets are one node of the graph, named by its smallest document
    nodes = store(
        sketched.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("id"), F.min("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("bands").alias("bands")),
        "shingle-nodes",
    )
    members = nodes.select("id", F.posexplode("bands").alias("band", "key"))
    centres = members.groupBy("band", "key").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = store(members.join(store(centres, "centres"), ["band", "key"]), "buckets")

    sides = nodes.select("id", "n", "signature")
    pairs = buckets.where("id != centre").select("id", "centre").distinct()
    likely = (
        pairs.join(sides, "id")
        .join(sides.select(F.col("id").alias("centre"), F.col("n").alias("m"), F.col("signature").alias("other")), "centre")
        .where(_sizes_allow("n", "m", percent) & (estimated_similarity("signature", "other") >= percent / 100 - slack))
    )
    candidates = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = store(
        shingle_sets(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi"), width).withColumnRenamed("doc_id", "id"),
        "shingle-sets",
    )
    links = (
        likely.select("id", "centre")
        .join(sets, "id")
        .join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("others")), "centre")
        .where(_similar("shingles", "others", percent))
        .select(F.col("id").alias("a"), F.col("centre").alias("b"))
    )
    links = store(links, "near-links")
    groups = store(connected_components(links), "near-groups")
    rest = store(_links_between_groups(buckets, groups, sets, sides, percent, slack), "late-links")
    if not rest.isEmpty():
        groups = store(connected_components(links.union(rest)), "near-groups")

    named = nodes.select("content", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("content", F.coalesce("component", "id").alias("component_id"))
    found = sketched.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    return found.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return without(docs, near_groups(docs).where("not kept"))


def _sizes_allow(n: str, m: str, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _similar(a: str, b: str, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _links_between_groups(
    buckets: DataFrame, groups: DataFrame, sets: DataFrame, sides: DataFrame, percent: int, slack: float
) -> DataFrame:
    """Links between members of one bucket that are in different components so far.

    A document that shares too few of its shingles with any other candidate
    cannot have a link and is left out; this ends most buckets, as a heavily
    edited copy differs from every other document by its own edits.
    """
    own = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    able = sides.join(own, "id", "left").withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0)))
    able = able.where(100 * F.col("shared") >= percent * F.col("n"))
    placed = (
        buckets.join(able, "id")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("band", "key", "id", "n", "shared", "signature", F.coalesce("component", "id").alias("component"))
    )
    placed = store(placed, "open-members")
    open_buckets = placed.groupBy("band", "key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    open_buckets = store(open_buckets.where("least != most").select("band", "key", "least"), "open-buckets")
    held = store(placed.join(open_buckets, ["band", "key"]).join(sets, "id"), "open-sets")
    left = held.where("component != least")
    right = held.select("band", "key", *(F.col(c).alias(f"{c}_2") for c in ("id", "n", "shared", "signature", "component", "shingles")))
    overlap = F.least("shared", "shared_2")
    return (
        left.join(right, ["band", "key"])
        .where(F.col("component") != F.col("component_2"))
        .where(100 * overlap >= percent * (F.col("n") + F.col("n_2") - overlap))
        .where(estimated_similarity("signature", "signature_2") >= percent / 100 - slack)
        .where(_similar("shingles", "shingles_2", percent))
        .select(F.col("id").alias("a"), F.col("id_2").alias("b"))
    )
