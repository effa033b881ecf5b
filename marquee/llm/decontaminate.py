"""Find benchmark items inside documents, also with some words exchanged.

Spaced seeds: fixed masks pick six words out of up to eleven in a row and hash
them, so a changed word at an ignored place does not hide a match. Documents
and items that share a hash are aligned there and compared word by word. Items
too short for every mask are hashed whole. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import store, without

#: Word offsets that each mask reads.
MASKS = ((0, 1, 4, 5, 6, 8), (0, 1, 2, 3, 6, 7), (0, 1, 3, 6, 8, 10))
#: Items of fewer words fit no mask.
LEAST = min(m[-1] for m in MASKS) + 1


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, case ignored (null: no words)."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(words: DataFrame, masks: Sequence[Sequence[int]], *carry: str) -> DataFrame:
    """(carry..., at, seed): a hash for each mask at each word that it fits."""
    placed = words.select(*carry, "words", F.posexplode("words").alias("at", "first"))
    hashed = F.array(
        *(
            F.when(
                F.col("at") + m[-1] < F.size("words"),
                F.xxhash64(F.lit(sum(1 << o for o in m)), "first", *(F.get("words", F.col("at") + o) for o in m[1:])),
            )
            for m in masks
        )
    )
    return placed.select(*carry, "at", F.explode(hashed).alias("seed")).where("seed is not null")


def benchmark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    min_share: float = 0.6,
    enough_words: int = 13,
    within: int = 64,
    max_broadcast_seeds: int = 2_000_000,
) -> DataFrame:
    """(doc_id, item_id, overlap, item_words, doc_word) for each item found in a document.

    An item is found when, in one alignment, at least ``min_share`` of its
    words agree, or ``enough_words`` of some ``within`` words in a row: over a
    long item, common words agree by chance. ``overlap`` is how many agree in all
    and ``doc_word`` where the item begins (negative if its beginning is cut off).
    Items of fewer than eight words are found word for word only; null texts
    have no words. Repeated documents and items are each reported. The items'
    seeds are broadcast up to ``max_broadcast_seeds`` (24 bytes each); above,
    the join shuffles.
    """
    item_words = items.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    n_words = F.size("words")
    short = sorted(r.n for r in item_words.where(n_words < LEAST).select(n_words.alias("n")).distinct().collect())
    item_seeds = seeds(item_words.where(n_words >= LEAST), MASKS, "item_id").withColumn("whole", F.lit(False))
    for n in short:  # documents are hashed at these lengths only
        whole = seeds(item_words.where(n_words == n), [range(n)], "item_id")
        item_seeds = item_seeds.unionByName(whole.withColumn("whole", F.lit(True)))
    wanted = store(item_seeds.select("seed", "item_id", F.col("at").alias("item_at"), "whole").distinct(), "item-seeds")
    if wanted.count() <= max_broadcast_seeds:
        wanted = F.broadcast(wanted)
    doc_words = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    # a whole item agrees equally wherever it occurs, so its last place stands for all
    hits = (
        seeds(doc_words, [*MASKS, *map(range, short)], "doc_id")
        .join(wanted, "seed")
        .select("doc_id", "item_id", "whole", (F.col("at") - F.col("item_at")).alias("doc_word"))
        .groupBy("doc_id", "item_id", F.when(~F.col("whole"), F.col("doc_word")).alias("place"))
        .agg(F.max("doc_word").alias("doc_word"))
        .drop("place")
    )
    hits = store(hits, "seed-hits")
    hit_docs = docs.select("doc_id", "text").join(hits.select("doc_id").distinct(), "doc_id", "left_semi")
    both = (
        hits.join(hit_docs.select("doc_id", word_hashes(F.col("text")).alias("words")).distinct(), "doc_id")
        .join(item_words.withColumnRenamed("words", "item"), "item_id")
    )
    cut = F.greatest(F.lit(0), -F.col("doc_word"))
    agreeing = F.zip_with(
        F.slice("words", F.col("doc_word") + cut + 1, F.size("item") - cut),
        F.slice("item", cut + 1, F.size("item")),
        lambda a, b: F.coalesce(a == b, F.lit(False)),
    )
    places = F.filter(F.transform(agreeing, lambda same, i: F.when(same, i)), lambda i: i.isNotNull())
    found = both.select("doc_id", "item_id", "doc_word", F.size("item").alias("item_words"), places.alias("places"))
    found = found.withColumn("overlap", F.size("places"))
    widths = F.zip_with("places", F.slice("places", enough_words, F.size("places")), lambda first, last: last - first)
    dense = F.exists(widths, lambda width: F.coalesce(width < within, F.lit(False)))
    enough = (F.col("overlap") >= F.ceil(min_share * F.col("item_words"))) | dense
    best = F.max(F.struct("overlap", "item_words", "doc_word")).alias("best")
    return found.where(enough).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return without(docs, benchmark_overlaps(docs, items))
