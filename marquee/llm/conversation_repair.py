"""Cheapest repair of conversations whose turns are faulty or out of order.

A repaired conversation is empty, or user and assistant turns in alternation,
with or without a system turn before them. The edits of a conversation are
arcs of a lattice: a node is a row and the role that stands last in the
repaired text so far, and each edit leads to another node at a whole-number
cost. An auction finds the shortest paths: the head of a path raises its price
to that of its best continuation and gives way, or extends the path when the
price is met. The rows are taken from the last to the first, and a path ends
where it meets a node whose price has settled, so the work grows with the
number of rows. An arc is tight when it accounts for the whole difference of
its nodes' prices; tight arcs make up all cheapest repairs, and the one whose
edits come first in the alphabet is traced along them.
"""

from __future__ import annotations

import functools
import itertools
from array import array
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import store

#: Costs of the edits; a truncated row that isn't deleted adds to them.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: What stands last in the repaired text so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Where a repaired conversation may end, at no further cost.
ENDS = (NOTHING, ASSISTANT)

EDIT_SCHEMA = "conv_id long, place long, nth long, edit string, role string, cost int, fault string"
LETTER = "[^\\x20\\x09-\\x0D]"
FULL_END = "[.!?][\\x20\\x09-\\x0D]*\\z"

#: An arc: edit, cost, rows that it passes, what stands last after it.
Arc = tuple[str, int, int, int]


@functools.cache
def arcs(initial: str, fault: str | None, last: int) -> tuple[Arc, ...]:
    """Edits open to a row, in alphabetical order; ``initial`` is its role's, or ``end`` after the last row."""
    following = ASSISTANT if last == USER else USER
    found = [("I", INSERT, 0, following)]
    if initial != "end":
        found.insert(0, ("D", DELETE, 1, last))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            fits = {"u": following == USER, "a": following == ASSISTANT, "s": last == NOTHING}
            if fits.get(initial):
                found.append(("K", KEEP + extra, 1, SYSTEM if initial == "s" else following))
            found.append(("R", REROLE + extra, 1, following))
    return tuple(found)


def converged_prices(rows: list[tuple[str, str | None]]) -> array:
    """For (role initial, fault) of each row: the least cost from each node to the end, node 4 * row + last."""
    prices = array("q", bytes(8 * 4 * (len(rows) + 1)))
    settled = bytearray(len(prices))
    for last in ENDS:
        settled[4 * len(rows) + last] = 1
    for at in range(len(rows), -1, -1):
        initial, fault = ("end", None)
        if at < len(rows):
            initial, fault = rows[at]
            # no path gets past this row for less than the least price after it: bidding starts there
            prices[4 * at : 4 * at + 4] = array("q", [min(prices[4 * at + 4 : 4 * at + 8])] * 4)
        for last in range(4):
            path = [] if settled[4 * at + last] else [last]  # until it settles, a path stays within its row
            while path:
                node = 4 * at + path[-1]
                best, ahead, to = min((cost + prices[4 * (at + ahead) + to], -ahead, to) for _, cost, ahead, to in arcs(initial, fault, path[-1]))
                if prices[node] < best:
                    prices[node] = best
                    if len(path) > 1:
                        path.pop()
                elif settled[4 * (at - ahead) + to]:
                    for last_settled in path:
                        settled[4 * at + last_settled] = 1
                    path = []
                else:
                    path.append(to)
    return prices


def cheapest_edits(rows: list[tuple[str, str | None]]) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, row, what stands last after it) of the first of all cheapest repairs in the alphabet."""
    prices, at, last = converged_prices(rows), 0, NOTHING
    while at < len(rows) or last not in ENDS:
        for edit, cost, ahead, to in arcs(*(rows[at] if at < len(rows) else ("end", None)), last):
            if prices[4 * at + last] == cost + prices[4 * (at + ahead) + to]:
                break
        yield edit, cost, at, to
        at, last = at + ahead, to


def in_order(rows: DataFrame) -> DataFrame:
    """Rows numbered within their conversation, stored: conv_id, nth, turn, role, text and marks.

    The order is by turn, nulls first, then role and text. Null roles and
    texts count as empty, and rows without a conv_id are left out.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(by_turn), initial)
    plain = rows.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    ).where("conv_id IS NOT NULL")
    numbered = plain.select(
        "*",
        F.row_number().over(by_turn).cast("long").alias("nth"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_turn))).alias("new_turn"),
        # a role without a first letter makes a pair of one letter at most
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )
    return store(numbered, "turns")


def find_edits(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``in_order``, one row each, stored.

    ``place`` orders them, ``nth`` is the row that they treat (null for an
    insertion) and ``role`` the one that they give. ``fault`` is the row's
    first of: blank (white space only), duplicate (role and text stood
    earlier) and truncated (no full stop, exclamation or question mark at the
    end). A conversation's rows pass through one task one by one; it holds 16
    bytes of digest and some numbers for each, never their texts.
    """

    def repair(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ("conv_id", "place", "nth", "edit", "role", "cost", "fault")
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string())
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        edits = (e for conv_id, group in itertools.groupby(rows, lambda r: r[0]) for e in conversation_edits(conv_id, group))
        while block := list(itertools.islice(edits, 20_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], names=names)

    fault = F.when(~F.col("text").rlike(LETTER), "blank").when(~F.col("text").rlike(FULL_END), "truncated").alias("fault")
    digest = F.unhex(F.md5(F.concat_ws("\n", F.length("role"), "role", "text")))
    slim = turns.select("conv_id", "nth", F.substring("role", 1, 1).alias("initial"), fault, digest.alias("digest"))
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", "nth")
    return store(ordered.mapInArrow(repair, EDIT_SCHEMA), "edits")


def conversation_edits(conv_id: int, group: Iterable[tuple]) -> Iterator[tuple]:
    """Rows of ``EDIT_SCHEMA`` for one conversation's (conv_id, nth, initial, fault, digest) in order."""
    seen, rows = set(), []
    for *_, initial, fault, digest in group:
        rows.append((initial, "duplicate" if fault != "blank" and digest in seen else fault))
        seen.add(digest)
    for place, (edit, cost, at, last) in enumerate(cheapest_edits(rows)):
        role = ROLES[last] if edit in "IR" else None
        yield (conv_id, place, None, edit, role, cost, None) if edit == "I" else (conv_id, place, at + 1, edit, role, cost, rows[at][1])


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, role and text, in the order of ``place``."""
    kept = edits.where("edit != 'D'").withColumnRenamed("role", "new_role")
    return kept.join(turns.select("conv_id", "nth", "role", "text"), ["conv_id", "nth"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; the texts stream through, none is held."""

    def digest(batches: Iterator) -> Iterator:
        import hashlib

        import pyarrow as pa

        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        for conv_id, group in itertools.groupby(rows, lambda r: r[0]):
            whole, between = hashlib.sha256(), b""
            for _, line in group:
                whole.update(between + line.as_py().encode())
                between = b"\n"
            yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "repaired_sha256": [whole.hexdigest()]})

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", F.concat_ws(":", "role", "text")).mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest for each distinct conv_id of ``conversations``.

    ``gaps`` counts missing turn numbers between the first and the last,
    ``illegal`` neighbouring roles that may not follow each other, and
    ``audit`` holds the edits' initials. A conversation without rows has
    zeros, an empty audit and the digest of an empty text.
    """
    turns = in_order(rows)
    edits = find_edits(turns)
    order = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        F.count_if("illegal").alias("illegal"),
    )
    repairs = edits.groupBy("conv_id").agg(
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.sum("cost").alias("cost"),
        F.expr("listagg(edit, '') WITHIN GROUP (ORDER BY place)").alias("audit"),
    )
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    joined = ids.join(order, "conv_id", "left").join(repairs, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.join(turn_digests(repaired_turns(turns, edits)), "conv_id", "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
