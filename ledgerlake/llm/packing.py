"""Packing token sequences of many lengths into few training sequences.

How full the sequences get depends only on how many pieces there are of each
length, so the packing is planned on those counts, which are as many as a
sequence has places, however large the corpus.  Pieces are then seated by
their number among the pieces of their length.

The plan has two steps.  First a reduction by dominance: a small set of pieces
that provably does at least as well as any other set around its largest piece
is fixed for good (a pair that fills a sequence exactly, for one).  Then best
fit packs what is left, longest pieces first, each into the fullest sequence
with room for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import settled

# Pieces of one length are numbered below this.
_RANKS = 1 << 48


@dataclass(frozen=True)
class Filling:
    """``sequences`` training sequences that all hold the same lengths:
    ``(length, copies)`` in the order in which they lie there."""

    sequences: int
    pieces: tuple[tuple[int, int], ...]


class _Lengths:
    """How many pieces of each length are left to pack."""

    def __init__(self, counts: Mapping[int, int]):
        self.count = dict(counts)
        self.present = sum(1 << length for length, n in self.count.items() if n)

    def take(self, length: int, n: int) -> None:
        self.count[length] -= n
        if not self.count[length]:
            self.present &= ~(1 << length)

    def without(self, *lengths: int) -> int:
        """The lengths present, as a bit set, once these pieces are gone."""
        left = self.present
        for length in set(lengths):
            if self.count.get(length, 0) <= lengths.count(length):
                left &= ~(1 << length)
        return left

    def smallest_sum(self, others: int, taken: int) -> int | None:
        """Total of the ``others`` shortest pieces beside one of ``taken``."""
        total, left = 0, self.present
        while others and left:
            length = (left & -left).bit_length() - 1
            n = min(others, self.count[length] - (length == taken))
            total, others = total + n * length, others - n
            left &= left - 1
        return None if others else total


def _largest(lengths: int, room: int) -> int:
    """The greatest length within ``room``; 0 if there is none."""
    within = lengths & ((1 << (room + 1)) - 1)
    return max(within.bit_length() - 1, 0)


def _dominating(lengths: _Lengths, longest: int, room: int) -> tuple[int, ...] | None:
    """The pieces to put beside one of length ``longest`` so that no other
    choice can lead to fewer sequences, or None if no small set is proven.

    A set dominates another if the other's pieces can be shared out among its
    own without any getting too long: swapping them never costs a sequence."""
    others = lengths.without(longest)
    one = _largest(others, room)
    if not one:
        return ()
    two_least = lengths.smallest_sum(2, longest)
    if one == room or two_least is None or two_least > room:
        return (one,)
    three_least = lengths.smallest_sum(3, longest)
    if three_least is not None and three_least <= room:
        return None
    # At most two more fit.  Pairs whose total is within `one` are dominated by it.
    partner = _largest(lengths.without(longest, one), room - one)
    for small in range(room // 2, partner, -1):
        if others >> small & 1:
            large = _largest(lengths.without(longest, small), room - small)
            if large >= small and large + small > one:
                return None
    return (one, partner) if partner else (one,)


def reduced(lengths: _Lengths, capacity: int) -> Iterator[Filling]:
    """Fix dominating sets until none is left, taking them out of ``lengths``."""
    again = True
    while again:
        again = False
        for longest in range(capacity, 0, -1):
            while lengths.count.get(longest, 0):
                beside = _dominating(lengths, longest, capacity - longest)
                if beside is None:
                    break
                chosen = (longest, *beside)
                copies = {length: chosen.count(length) for length in chosen}
                # Fewer pieces leave fewer choices, so the proof holds for every repeat.
                times = min(lengths.count[length] // n for length, n in copies.items())
                for length, n in copies.items():
                    lengths.take(length, n * times)
                again = True
                yield Filling(times, tuple(copies.items()))


def best_fit(lengths: _Lengths, capacity: int) -> Iterator[Filling]:
    """Pack the rest, longest first, each into the fullest sequence with room."""
    open_sequences: dict[int, list[Filling]] = {}
    for length in range(capacity, 0, -1):
        left = lengths.count.get(length, 0)
        while left:
            room = min((r for r in open_sequences if r >= length), default=None)
            if room is None:
                room, filling = capacity, Filling(left, ())
            else:
                filling = open_sequences[room].pop()
                if not open_sequences[room]:
                    del open_sequences[room]
            # A sequence just used is the fullest one, so it takes all that fit.
            fit = room // length
            full = min(filling.sequences, left // fit)
            over = left - full * fit if full < filling.sequences else 0
            left -= full * fit + over
            parts = [(full, fit), (1 if over else 0, over), (filling.sequences - full - (over > 0), 0)]
            for sequences, copies in parts:
                # Sequences that were only opened for this length may stay unused.
                if sequences and (copies or filling.pieces):
                    pieces = (*filling.pieces, (length, copies)) if copies else filling.pieces
                    open_sequences.setdefault(room - copies * length, []).append(Filling(sequences, pieces))
    for fillings in open_sequences.values():
        yield from fillings


def packing_plan(counts: Mapping[int, int], capacity: int) -> list[Filling]:
    """Sequences of ``capacity`` places for ``counts[length]`` pieces of each
    length from 1 to ``capacity``.  The plan's size depends on ``capacity``
    only, not on how many pieces there are."""
    lengths = _Lengths(counts)
    return [*reduced(lengths, capacity), *best_fit(lengths, capacity)]


def _seats(plan: list[Filling]) -> tuple[np.ndarray, np.ndarray]:
    """For each length and range of piece numbers: where the range starts
    (sorted), and its sequences, their first number and the first offset."""
    given: dict[int, int] = {}
    rows, first = [], 0
    for filling in plan:
        offset = 0
        for length, copies in filling.pieces:
            rank = given.get(length, 0)
            rows.append((length * _RANKS + rank, filling.sequences, first, offset))
            given[length] = rank + copies * filling.sequences
            offset += length * copies
        first += filling.sequences
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1:]


def cut_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Each row's ``token_ids`` with ``end_id`` behind them, cut into pieces of
    ``capacity`` ids from the end, so that only the first one can be shorter."""
    end = F.lit(end_id.to_bytes(4, "little"))
    tokens = F.concat(F.coalesce("token_ids", F.lit(b"")), end)
    length = (F.octet_length("tokens") / 4).cast("long")
    first = (length - 1) % capacity + 1

    def piece(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.col("first") + (i - 1) * capacity)
        size = F.when(i == 0, F.col("first")).otherwise(capacity)
        ids = F.substring("tokens", (4 * start + 1).cast("int"), (4 * size).cast("int"))
        return F.struct(
            i.cast("int").alias("piece"),
            start.cast("long").alias("start"),
            size.cast("long").alias("length"),
            F.crc32(ids).alias("ids_crc32"),
        )

    rows = encoded.select("doc_id", tokens.alias("tokens"))
    rows = rows.select("doc_id", "tokens", first.alias("first"), ((length - 1) / capacity).cast("long").alias("more"))
    pieces = rows.select("doc_id", F.transform(F.sequence(F.lit(0).cast("long"), "more"), piece).alias("pieces"))
    return pieces.select("doc_id", F.inline("pieces"))


def packed_sequences(encoded: DataFrame, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack documents into few sequences of at most ``capacity`` tokens.

    ``encoded`` has ``doc_id`` and ``token_ids`` (little-endian unsigned 32-bit
    integers; NULL counts as none); other columns are ignored.  ``end_id`` ends
    every document.  Only documents longer than a sequence are cut.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there, without gaps).  Repeated rows are packed each
    time, and an empty table gives no rows.
    """
    pieces = settled(cut_pieces(encoded, capacity, end_id).withColumn("task", F.spark_partition_id()))
    # Numbers within a length: first those of earlier tasks, then one's own.
    # No step orders more rows than one task wrote, or than there were tasks.
    of_task = settled(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    before = of_task.select("length", "task", earlier.alias("before"))
    counts = {row.length: row.n for row in of_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    held = encoded.sparkSession.sparkContext.broadcast(_seats(packing_plan(counts, capacity)))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, ranges = held.value
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            key = length * _RANKS + rank
            at = np.searchsorted(starts, key, side="right") - 1
            sequences, first, offset = ranges[at].T
            turn, place = np.divmod(key - starts[at], np.maximum(sequences, 1))
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first + place), pa.array(offset + turn * length)],
                names=[*kept.schema.names, "sequence_id", "offset"],
            )

    own = F.row_number().over(Window.partitionBy("length", "task").orderBy("doc_id", "piece", "ids_crc32"))
    numbered = pieces.withColumn("own", own).join(before, ["length", "task"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = numbered.select(*columns, (F.col("before") + F.col("own") - 1).alias("rank"))
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(
        seat,
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
