"""Format conversations with a template, and mark the text a model learns from.

A template is data: the text around each role's turn, which roles are learned,
and which role may follow which. Turn order is checked by a state machine over
the roles. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` + role + ``close`` + text + ``end`` per turn.

    ``follows`` maps a state to the roles it accepts; the state is the last
    role, or "" at the start. ``reserved`` are further control strings that
    must not appear in texts. Control strings are at least two characters long
    and have no backslash in second place.
    """

    open: str = "<|"
    close: str = "|>\n"
    end: str = "<|end|>\n"
    learned: Sequence[str] = ("assistant",)
    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    reserved: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]", "|>")

    def first_characters(self) -> str:
        """Regular-expression class of the characters that control strings begin with, and the backslash."""
        firsts = sorted({s[0] for s in (self.open, self.close, self.end, *self.reserved)})
        return "[" + "".join("\\" + c for c in firsts) + "\\\\]"


def escape(text: Column, template: ChatTemplate) -> Column:
    """A backslash after every character that could begin a control string, so none survives."""
    return F.regexp_replace(text, f"({template.first_characters()})", r"$1\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, f"({template.first_characters()})\\\\", "$1")


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id: formatted text, its segments with loss flags, and the turn-order check.

    ``rows`` has conv_id, turn, role and text; other columns are not read. Turns
    sort by ``turn`` (nulls first), ties by role and text, and repeated rows are
    kept. Null roles and texts count as empty. ``segments`` are (start, length,
    loss) in characters of ``formatted``, side by side; ``first_bad_turn`` is
    the position of the first turn that the state machine refuses, null if the
    order is valid. A refused order is reported, not dropped. A conversation is
    one training example and has to fit in a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    size = reduce(Column.__add__, [F.length(part) for part, _ in _parts(rows, template)])
    placed = rows.withColumn("size", size).withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)).cast("int"))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "start")))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(*[part for part, _ in _parts(t, template)])), "").alias("formatted"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _first_refused(F.transform("turns", lambda t: t.role), template).alias("first_bad_turn"),
    )


def _parts(turn: DataFrame | Column, template: ChatTemplate) -> list[tuple[Column, Column]]:
    """The three texts that make up a turn, each with its loss flag."""
    before = F.concat(F.lit(template.open), escape(turn["role"], template), F.lit(template.close))
    learned = turn["role"].isin(*template.learned)
    return [(before, F.lit(False)), (escape(turn["text"], template), learned), (F.lit(template.end), F.lit(False))]


def _segments(turn: Column, template: ChatTemplate) -> Column:
    start, segments = turn["start"], []
    for part, loss in _parts(turn, template):
        segments.append(F.struct(start.alias("start"), F.length(part).alias("length"), loss.alias("loss")))
        start = start + F.length(part)
    return F.array(*segments)


def _first_refused(roles: Column, template: ChatTemplate) -> Column:
    """Fold the roles through the state machine; the position of the first one refused."""
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("bad"))

    def step(s: Column, role: Column) -> Column:
        accepts = reduce(
            Column.__or__, [(s.state == state) & role.isin(*after) for state, after in template.follows.items()]
        )
        bad = F.when(s.bad.isNull() & ~accepts, s.n).otherwise(s.bad)
        return F.struct(role.alias("state"), (s.n + 1).alias("n"), bad.alias("bad"))

    return F.aggregate(roles, start, step, lambda s: s.bad)


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation holds, unescaped."""
    quote = lambda s: "\\Q" + s + "\\E"  # control strings are literal text
    turns = F.split(formatted, quote(template.end))

    def turn(t: Column) -> Column:
        body = F.substr(t, F.lit(len(template.open) + 1))
        stop = F.instr(body, template.close)
        role, text = F.substr(body, F.lit(1), stop - 1), F.substr(body, stop + len(template.close))
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def learned_text(formatted: Column, segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss flags, unescaped, nothing between its segments.

    A turn has three segments, the text in the middle. It is cut out of its own
    turn, as finding a position in the whole conversation means reading up to it.
    """

    def learned(turn: Column, i: Column) -> Column:
        before, text = F.get(segments, i * 3), F.get(segments, i * 3 + 1)
        return F.when(text.loss, F.substr(turn, before.length + 1, text.length)).otherwise("")

    return unescape(F.array_join(F.transform(F.split(formatted, "\\Q" + template.end + "\\E"), learned), ""), template)


def conversation_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each formatted conversation holds, read back from it, as counts and SHA-256 digests."""
    read = format_conversations(rows, template).select(
        "conv_id",
        "formatted",
        "first_bad_turn",
        read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("formatted"), F.col("segments"), template).alias("learned"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn",
    )
