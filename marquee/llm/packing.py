"""Pack tokenized documents into as few fixed-size training sequences as possible.

Linear grouping: the large pieces, sorted by length, fall into groups of equal
cardinality, each rounded up to its largest length. Configurations of these few
sizes are chosen as full as possible, the actual pieces take the rounded places,
and small pieces go where they fit best. All of this works on the number of
pieces of each length, a table of at most ``capacity`` rows at any input size,
so the plan is made on the driver and carried out by a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import store
from marquee.llm.tokens import blocks, text_encoder, text_rows

PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids binary, task int, nth long"
RUN_SCHEMA = "length int, low long, high long, first_sequence long, offsets array<int>"

#: A configuration: lengths of its pieces in order, and how many sequences use it.
Config = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids, stored in the shared folder.

    A document is its text's ids (null text: none) and ``end_id``. Longer ones
    are cut so that only the first piece is shorter than ``capacity``. ``ids``
    are little-endian unsigned 32-bit integers and ``start`` counts the
    document's ids before the piece. ``task`` and ``nth`` number the pieces of
    equal length. Other columns of ``docs`` are not read.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        task, encoder = TaskContext.get().partitionId(), text_encoder(spec)
        seen: dict[int, int] = defaultdict(int)
        for block in blocks(text_rows(batches), 1):
            out = []
            for (doc_id, _), ids in zip(block, encoder.encode([t for _, t in block])):
                ids += end
                n = len(ids) // 4
                first = n % capacity or min(n, capacity)
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = stop - capacity if piece else 0
                    length = stop - start
                    out.append((doc_id, piece, start, length, ids[4 * start : 4 * stop], task, seen[length]))
                    seen[length] += 1
            columns = zip(*out)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids", "task", "nth")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return store(slim.mapInArrow(cut, PIECE_SCHEMA), "token-pieces")


def assign_sequences(pieces: DataFrame, capacity: int = 1024, groups: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``length``, ``task`` and ``nth``.

    Within a sequence the pieces lie side by side from offset 0. Pieces of one
    length are interchangeable, so each takes the place of its rank among them;
    ranks come from counts per task, and no task sees a whole length.
    """
    counts = store(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(sequence_runs(plan(by_length, capacity, groups)), RUN_SCHEMA)
    at = F.col("rank") - F.col("low")
    # at most a few thousand runs: their number depends on the capacity, not on the documents
    return (
        pieces.join(bases, ["length", "task"])
        .withColumn("rank", F.col("base") + F.col("nth"))
        .join(F.broadcast(runs), "length")
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(at / F.size("offsets")))
        .withColumn("offset", F.get("offsets", (at % F.size("offsets")).cast("int")).cast("long"))
        .select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
    )


def packed_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """The pieces of all training sequences: doc_id, piece, start, length, ids, sequence_id, offset.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers;
    those of one ``sequence_id``, in the order of ``offset``, are the sequence.
    """
    placed = assign_sequences(token_pieces(docs, spec, end_id, capacity), capacity)
    return placed.withColumn("length", F.col("length").cast("long"))


def plan(by_length: dict[int, int], capacity: int, groups: int = 1024, small: float = 1 / 4) -> list[Config]:
    """Configurations that place every piece, from the number of pieces of each length.

    With fewer groups the sizes are rounded more coarsely: planning is faster,
    and small pieces have to fill more of the room that rounding leaves.
    """
    runs = sorted(((n, c) for n, c in by_length.items() if c), reverse=True)
    members = group_lengths([run for run in runs if run[0] > capacity * small], groups)
    sizes = [(group[0][0], sum(c for _, c in group)) for group in members]
    placed = substitute(configurations(sizes, capacity), members)
    return best_fit(placed, [run for run in runs if run[0] <= capacity * small], capacity)


def group_lengths(lengths: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
    """Cut (length, count) runs, in descending order, into ``k`` groups of equal cardinality."""
    total = sum(count for _, count in lengths)
    k = min(k, total)
    ends = [total * (i + 1) // k for i in range(k)]
    members: list[list[tuple[int, int]]] = [[] for _ in ends]
    group = done = 0
    for length, count in lengths:
        while count:
            take = min(count, ends[group] - done)
            members[group].append((length, take))
            done, count = done + take, count - take
            group += done == ends[group]
    return members


def configurations(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[list[int], int]]:
    """Fill sequences with a few sizes: the largest left, then what fills the room best.

    Returns (group numbers, times). The best filling comes from a subset-sum
    table over the sizes still available, held as bits of one integer each.
    """
    left = [count for _, count in sizes]
    found = []
    for i, (size, _) in enumerate(sizes):
        while left[i]:
            room = capacity - size
            left[i] -= 1
            reach, steps = 1, []  # bit s: sum s can be made
            for j in range(i, len(sizes)):
                for _ in range(min(left[j], room // sizes[j][0])):
                    steps.append((j, reach))
                    reach |= reach << sizes[j][0]
                if reach >> room & 1:
                    break
            total = (reach & ((1 << room + 1) - 1)).bit_length() - 1
            config = [i]
            for j, before in reversed(steps):
                if not before >> total & 1:
                    config.append(j)
                    total -= sizes[j][0]
            left[i] += 1
            times = min(left[j] // config.count(j) for j in set(config))
            for j in config:
                left[j] -= times
            found.append((config, times))
    return found


def substitute(configs: list[tuple[list[int], int]], members: list[list[tuple[int, int]]]) -> list[Config]:
    """Give the rounded places of each group to its actual lengths."""
    queues = [[list(run) for run in reversed(group)] for group in members]
    placed = []
    for config, times in configs:
        while times:
            need = {j: config.count(j) for j in config}
            some = min([times, *(queues[j][-1][1] // n for j, n in need.items())])
            if some:
                lengths = [queues[j][-1][0] for j in config]
                for j in config:
                    queues[j][-1][1] -= some
            else:  # a group's run ends within one sequence
                some, lengths = 1, []
                for j in config:
                    while not queues[j][-1][1]:
                        queues[j].pop()
                    lengths.append(queues[j][-1][0])
                    queues[j][-1][1] -= 1
            for j in need:
                while queues[j] and not queues[j][-1][1]:
                    queues[j].pop()
            placed.append((tuple(lengths), some))
            times -= some
    return placed


def best_fit(placed: list[Config], small: list[tuple[int, int]], capacity: int) -> list[Config]:
    """Put small lengths, longest first, where the least room is left; open sequences when none fits."""
    by_room: dict[int, list[Config]] = defaultdict(list)
    for lengths, times in placed:
        by_room[capacity - sum(lengths)].append((lengths, times))
    for length, count in small:
        while count:
            room = min((r for r in by_room if r >= length and by_room[r]), default=None)
            lengths, times = by_room[room].pop() if room is not None else ((), count)
            room = capacity if room is None else room
            copies = min(room // length, count)
            some = min(times, count // copies)
            if lengths and times > some:
                by_room[room].append((lengths, times - some))
            by_room[room - copies * length].append((lengths + (length,) * copies, some))
            count -= copies * some
    return [config for configs in by_room.values() for config in configs]


def sequence_runs(configs: list[Config]) -> list[tuple[int, int, int, int, list[int]]]:
    """For each length, which ranks go to which sequences and offsets."""
    runs, used, sequence = [], defaultdict(int), 0
    for lengths, times in configs:
        offsets, at = defaultdict(list), 0
        for length in lengths:
            offsets[length].append(at)
            at += length
        for length, places in offsets.items():
            low = used[length]
            used[length] += times * len(places)
            runs.append((length, low, used[length], sequence, places))
        sequence += times
    return runs
