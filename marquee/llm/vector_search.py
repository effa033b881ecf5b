"""Exact nearest rows by inner product, found with a uniform threshold.

A score is a sum over lists: each list holds the share of every vector that
comes from one slice of the components. The search has three phases.

1. For each query, every block of vectors gives the best entries of its lists
   with their whole scores. The k-th best of all of them is a safe cutoff: the
   answer holds nothing below it.
2. The cutoff goes back to all blocks. An entry whose score reaches it has, in
   one list at least, a share of the cutoff divided by the number of lists.
   Only such entries are collected.
3. Their scores are resolved exactly, and those from the cutoff on are ranked.

Queries meet vectors in blocks, so the work spreads over all tasks whatever
the data look like, and little more than the answers leaves them. Equal
vectors are searched once, as queries and as entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import store

LISTS = 4
BLOCK_SCHEMA = "width long, size long, keys binary, vectors binary, kind string, cutoffs binary"
ENTRY_SCHEMA = "query long, entry long, score long"
LEAST, GREATEST = -(2**63), 2**63 - 1


def whole_vectors(rows: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of each component times ``scale``, stored.

    Rows with a null id, a null vector or a component that is null, NaN or
    infinite are left out. Of several vectors with one id the greatest stays.
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    slim = rows.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long"), whole.alias("vector"))
    return store(slim.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors")


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of key, vector and perhaps score and entry (a cutoff) as matrices of at most ``size`` vectors.

    The vectors of a block have one length and ascend by key.
    """

    def fill(batches: Iterator) -> Iterator:
        import pyarrow as pa

        waiting: dict[int, list] = {}
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            for row in zip(*columns):
                block = waiting.setdefault(len(row[1]), [])
                block.append(row)
                if len(block) == size:
                    yield pa.RecordBatch.from_pylist([matrix(waiting.pop(len(row[1])))])
        for block in waiting.values():
            yield pa.RecordBatch.from_pylist([matrix(block)])

    def matrix(block: list) -> dict:
        block.sort()
        keys, vectors, *cutoff = zip(*block)
        vectors = np.array(vectors, np.int64)
        kind = np.result_type(*map(np.min_scalar_type, (vectors.min(initial=-1), vectors.max(initial=0)))).str
        return {
            "width": vectors.shape[1],
            "size": len(keys),
            "keys": np.array(keys, np.int64).tobytes(),
            "vectors": vectors.astype(kind).tobytes(),
            "kind": kind,
            "cutoffs": np.array(cutoff, np.int64).tobytes(),
        }

    return rows.mapInArrow(fill, BLOCK_SCHEMA)


def meet(queries: DataFrame, entries: DataFrame, select: Callable) -> DataFrame:
    """Rows of ``ENTRY_SCHEMA`` that ``select`` picks from each block of queries with each block of entries.

    ``select`` gets the shares of each list (query by entry), the entries'
    keys and the queries' cutoffs, and returns positions and whole scores.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                asked, held = (unpack(row, side) for side in "qe")
                keys, cutoffs = (np.frombuffer(row[f"q_{c}"], np.int64) for c in ("keys", "cutoffs"))
                entry_keys, cutoffs = np.frombuffer(row["e_keys"], np.int64), cutoffs.reshape(-1, len(keys))
                bound = int(np.abs(asked).max(initial=0)) * int(np.abs(held).max(initial=0)) * max(1, row["q_width"])
                # doubles hold such whole numbers exactly, ranks among ties included; greater ones are Python's
                number = float if bound * len(entry_keys) < 2**52 else object
                held = held.astype(number)
                for at in range(0, len(keys), 256):
                    part = asked[at : at + 256].astype(number)
                    shares = [part[:, i::LISTS] @ held[:, i::LISTS].T for i in range(min(LISTS, max(1, row["q_width"])))]
                    who, what, scores = select(shares, entry_keys, cutoffs[:, at : at + 256])
                    found = (keys[at + who], entry_keys[what], np.clip(scores, LEAST, GREATEST) if number is object else scores)
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], names=["query", "entry", "score"])

    def unpack(row: dict, side: str) -> np.ndarray:
        flat = np.frombuffer(row[f"{side}_vectors"], row[f"{side}_kind"]).astype(np.int64)
        return flat.reshape(row[f"{side}_size"], row[f"{side}_width"])

    slots = max(1, entries.count())
    asking = queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    holding = entries.select(*(F.col(c).alias(f"e_{c}") for c in entries.columns), F.pmod(F.xxhash64("keys"), F.lit(slots)).cast("int").alias("slot"))
    # the queries are repeated for every slot, which file sizes don't tell: a broadcast would take them all through the driver
    pairs = asking.hint("merge").join(holding, (asking.slot == holding.slot) & (F.col("q_width") == F.col("e_width"))).drop("slot")
    # a pair is little data and much work: it gets a task of its own up to the session's number of partitions
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks).mapInArrow(run, ENTRY_SCHEMA)


def best_of_lists(k: int) -> Callable:
    """First phase: the ``k`` best entries of each list, and of these the ``k`` with the best whole scores."""

    def select(shares: list, entry_keys: np.ndarray, _) -> tuple:
        n = len(entry_keys)
        take, place = min(k, n), np.arange(n)
        listed = [np.argpartition(place - share * n, take - 1, axis=1)[:, :take] for share in shares]  # ties: lesser keys
        listed = np.sort(np.concatenate(listed, axis=1), axis=1)
        scores = sum(np.take_along_axis(share, listed, axis=1) for share in shares)
        order = listed - scores * n
        again = np.zeros(listed.shape, bool)
        again[:, 1:] = listed[:, 1:] == listed[:, :-1]
        order[again] = order.max(initial=0) + 1  # an entry on several lists counts once
        best = np.argsort(order, axis=1)[:, :take]
        who = np.repeat(np.arange(len(listed)), take)
        return who, np.take_along_axis(listed, best, axis=1).ravel(), np.take_along_axis(scores, best, axis=1).ravel()

    return select


def from_cutoff(shares: list, entry_keys: np.ndarray, cutoffs: np.ndarray) -> tuple:
    """Second and third phase: entries with a share of the cutoff in some list, if their whole score reaches it."""
    least, last_key = cutoffs[0].astype(shares[0].dtype), cutoffs[1]
    reach = np.logical_or.reduce([share * len(shares) >= least[:, None] for share in shares]).astype(bool)
    who, what = np.nonzero(reach)
    scores = sum(share[who, what] for share in shares)
    enough = (scores > least[who]) | ((scores == least[who]) & (entry_keys[what] <= last_key[who]))
    enough = enough.astype(bool)
    return who[enough], what[enough], scores[enough]


def exact_top_k(rows: DataFrame, k: int = 20, every: int = 20, block: int = 8192) -> DataFrame:
    """The ``k`` rows with the highest inner product for each vec_id divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. A query is compared with all other rows whose vector is as long as
    its own, in whole numbers (see ``whole_vectors``). Scores are exact; those
    that a long can't hold count as the last number that it can.
    """
    vectors = whole_vectors(rows)
    same = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)  # more can't be in an answer
    classes = few.groupBy("vector").agg(F.min("vec_id").alias("entry"), F.collect_list("vec_id").alias("ids"))
    classes = store(classes, "distinct-vectors")
    asked = vectors.where(F.col("vec_id") % every == 0)
    queries = store(asked.groupBy("vector").agg(F.min("vec_id").alias("query")), "query-vectors")

    entries = store(blocks(classes.select("entry", "vector"), block), "vector-blocks")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    listed = meet(blocks(queries.select("query", "vector"), block // 4), entries, best_of_lists(k + 1))
    cutoff = listed.withColumn("nth", F.row_number().over(best)).where(F.col("nth") == k + 1).drop("nth")
    known = queries.join(cutoff, "query", "left").select(
        "query", "vector", F.coalesce("score", F.lit(LEAST)).alias("score"), F.coalesce("entry", F.lit(GREATEST)).alias("entry")
    )
    found = meet(blocks(known, block // 4), entries, from_cutoff)

    # a query's own row may be among its k + 1 best, so one more is ranked than returned
    ranked = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    members = ranked.join(classes.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("entry"))
    top = members.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    answers = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "entry", "score"))).alias("top"))
    others = F.slice(F.filter("top", lambda t: t.entry != F.col("vec_id")), 1, k)
    return (
        asked.join(queries.hint("merge"), "vector")
        .join(answers.hint("merge"), "query")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.entry").alias("vec_id"), "found.score")
    )
