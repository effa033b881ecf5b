"""What each text filter removes in every order in which the filters can run.

Filters applied one after another hide each other's work: a document counts
for the first filter that it fails. The audit sorts documents by the set of
filters that they fail (their mask), which is all that the order acts on. In
lexicographic order, the permutations that begin alike lie side by side, at
ranks given by their Lehmer code, so the documents of one mask are removed at
one step throughout whole intervals of ranks. Their count is added where such
an interval begins and taken off where it ends; a running sum over the ranks
then gives the removals of all orders at once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import store

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter; true where the text fails.

    A: under 200 words; B: fewer than half of the words are distinct; C: over
    3% of the characters are capitals A to Z; D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)) < F.size(words),
        "C": 100 * (F.length(text) - F.length(F.translate(text, _CAPITALS, ""))) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part, mask, and whether they are labelled good and toxic.

    ``part`` is the language (null: an empty string); bit i of ``mask`` is set
    for documents that fail filter i of ABCDE. E fails texts that a smaller
    doc_id has as well: all documents of a text but the first, so the firsts
    of all texts are counted apart and moved to the mask without E. A null
    text counts as empty and a null doc_id as the largest; of rows repeated
    with one doc_id, one can be a first. Labels of one doc_id are merged.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures(text).values())]
    marked = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        sum(bits[1:], bits[0]).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    kinds = ["part", "mask", "good", "toxic"]
    rows = store(marked, "failures").join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *kinds)
    firsts = rows.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    every, first = (df.groupBy(*kinds).agg(F.count("*").alias("n")) for df in (rows, firsts))
    copy = F.col("mask") + 16
    moved = first.withColumn("mask", copy).withColumn("n", -F.col("n"))
    return every.withColumn("mask", copy).unionByName(first).unionByName(moved).groupBy(*kinds).agg(F.sum("n").alias("n"))


def removal_intervals(mask: int, filters: int = 5) -> Iterator[tuple[int, int, int]]:
    """(step, first rank, rank after the last) of the orders that remove documents of ``mask`` at that step.

    An order removes them with its first filter in the mask, so each interval
    is a beginning of filters outside the mask followed by one inside.
    """
    passed = [i for i in range(filters) if not mask >> i & 1]
    for before in range(len(passed) + 1):
        for start in itertools.permutations(passed, before):
            for last in (i for i in range(filters) if mask >> i & 1):
                rank, left = 0, list(range(filters))
                for place, i in enumerate((*start, last), 1):
                    rank += left.index(i) * math.factorial(filters - place)
                    left.remove(i)
                yield before, rank, rank + math.factorial(len(left))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step; see ``AUDIT_SCHEMA``.

    ``kept`` documents are left after the step and ``removed`` ones go at it,
    ``good_lost`` and ``toxic_lost`` of them with that label. ``redundant``
    ones fail the step's filter but went earlier, ``unique_fails`` fail no
    other filter, and ``shapley`` sums what the filter removes over all
    orders. Languages without documents, and empty tables, give no rows.
    """

    def audit(counts):
        """All orders of one part, from its at most 128 counts."""
        import pandas as pd

        orders = np.array(list(itertools.permutations(range(5))))
        measures = np.array([counts.n, counts.n * counts.good, counts.n * counts.toxic], np.int64)
        ends = np.zeros((3, 5, 121), np.int64)
        fails, alone = np.zeros(5, np.int64), np.zeros(5, np.int64)
        for mask, added in zip(counts["mask"], measures.T):
            for step, low, high in removal_intervals(mask):
                ends[:, step, low] += added
                ends[:, step, high] -= added
            fails += [added[0] * (mask >> i & 1) for i in range(5)]
            alone += [added[0] * (mask == 1 << i) for i in range(5)]
        removed, good, toxic = ends.cumsum(axis=2)[:, :, :120].transpose(0, 2, 1)
        shapley = np.bincount(orders.ravel(), removed.ravel()).astype(np.int64)
        columns = {
            "part": counts.part.iloc[0],
            "filter_order": np.repeat(["".join("ABCDE"[i] for i in order) for order in orders], 5),
            "step": np.tile(np.arange(1, 6), 120),
            "kept": (measures[0].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": shapley[orders].ravel(),
        }
        return pd.DataFrame(columns)

    return failure_masks(docs, labels).groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)
