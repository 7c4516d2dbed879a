"""Near-duplicate documents by fast similarity sketches.

A sketch has a fixed number of coordinates.  In each round every shingle of a
text is hashed to one coordinate and a value there; a coordinate keeps the
smallest value of the first round that reaches it.  After as many rounds as
there are coordinates, round ``t + i`` sends all shingles to coordinate ``i``,
so none stays empty.  Two texts agree in a coordinate with a chance equal to
their Jaccard similarity, and long texts fill their sketch in a few rounds.

Sketches are cut into bands; texts that share a band may be alike.  Such
texts are gathered into small families, and links inside a family are
confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import distinct, mix, shingle_hashes, shingle_sets, text_slices
from ledgerlake.llm.storage import settled

BAND_ROWS = 6
# Chance that two texts exactly at the threshold share no band.
MISS = 1e-6
# A family larger than this many shingles is compared block against block, so
# the memory of a comparing task has a bound.
BLOCK_SHINGLES = 1 << 18

_UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at ``percent`` similarity with chance MISS."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def sketch(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Sketches, one row of ``size`` coordinates per text, of the shingle
    hashes ``hashes[bounds[i]:bounds[i + 1]]``; texts must not be empty."""
    n = len(bounds) - 1
    out = np.full(n * size, _UNFILLED)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    for turn in range(2 * size):
        drawn = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < size:
            at = ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            at = turn - size
        slot = owner * size + at
        free = out[slot] == _UNFILLED
        slot, value = slot[free], drawn[free] >> np.uint64(1)
        order = np.argsort(value, kind="stable")[::-1]
        out[slot[order]] = value[order]  # the smallest value is written last
        open_rows = (out.reshape(n, size) == _UNFILLED).any(axis=1)
        if not open_rows.any():
            break
        still = open_rows[owner]
        hashes, owner = hashes[still], owner[still]
    return out.reshape(n, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of each sketch, different between bands."""
    parts = sketches.reshape(len(sketches), bands, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return keys


def _sketcher(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_hashes(raw, offsets)
                sets = [distinct(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                keys = np.zeros((0, bands), np.uint64)
                prints = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    ends = np.concatenate([[0], np.cumsum(sizes[full])])
                    keys = band_keys(sketch(flat, ends, bands * BAND_ROWS), bands)
                    for k, seed in enumerate((0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)):
                        prints[k, full] = np.add.reduceat(mix(flat ^ np.uint64(seed)), ends[:-1])
                starts = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array(sizes),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.ListArray.from_arrays(starts, keys.ravel().view(np.int64)),
                    ],
                    names=["id", "n_shingles", "print1", "print2", "bands"],
                )

    return run


def confirmed_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of a block pair into the same groups as all
    links with ``100 * intersection >= percent * union`` would.

    ``sides`` holds 0 or 1 for each set: with two blocks present, only sets of
    different blocks are compared."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    member = np.repeat(np.arange(m), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    ordered = flat[order]
    holder = member[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate([first, [len(flat)]]))
    code = np.empty(len(flat), np.int64)
    code[order] = np.cumsum(new) - 1
    ends = np.concatenate([[0], np.cumsum(sizes)])
    two = len(np.unique(sides)) > 1
    root = list(range(m))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    out = []
    for a in range(m):
        if two and sides[a]:
            continue
        own = code[ends[a] : ends[a + 1]]
        own = own[count[own] > 1]
        if not len(own):
            continue
        n = count[own]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[own], n)
        common = np.bincount(holder[at], minlength=m)
        linked = 100 * common >= percent * (sizes[a] + sizes - common)
        linked[a] = False
        if two:
            linked &= sides == 1
        else:
            linked[:a] = False
        for b in np.flatnonzero(linked):
            x, y = find(a), find(int(b))
            if x != y:
                root[max(x, y)] = min(x, y)
                out.append((a, int(b)))
    return out


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set of shingles in place of the text.  A text that repeats
    itself has a small set, and tasks are limited by the size of their sets."""
    for batch in batches:
        for row, _, offsets in text_slices(batch.column(0)):
            rows = batch.slice(row, len(offsets) - 1)
            sets = [found.tobytes() for found in shingle_sets(rows.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets, pa.binary()), *rows.columns[1:]], names=["shingles", *rows.schema.names[1:]]
            )


def _confirmer(percent: int):
    def run(group: pa.Table) -> pa.Table:
        nodes = group.column("node")
        sides = (group.column("block").to_numpy() != group.column("low").to_numpy()).astype(np.int64)
        sets = [np.frombuffer(held, np.uint64) for held in group.column("shingles").to_pylist()]
        links = confirmed_links(sets, sides, percent)
        a, b = (pa.array([link[k] for link in links], pa.int64()) for k in (0, 1))
        return pa.table({"a": nodes.take(a), "b": nodes.take(b)})

    return run


def near_duplicates(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    the document's shingle set), ``component_id`` (smallest id reachable over
    links, itself included) and ``kept`` (true for the row that stays).

    Ids should be unique integers.  A text that is NULL, empty or without
    words is linked with nothing.  A row without an id takes part as a copy:
    it is dropped when a row with an id has the same set, and otherwise stays,
    with a NULL component.  An empty table gives no rows, and other columns of
    ``docs`` are ignored.
    """
    bands = band_count(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = settled(
        texts.mapInArrow(
            _sketcher(bands),
            "id long, n_shingles long, print1 long, print2 long, bands array<long>",
        )
    )
    # Equal sets are one node, named by the smallest id among them.
    filled = sketches.where("n_shingles > 0")
    nodes = filled.groupBy("print1", "print2").agg(F.min("id").alias("node"), F.max("n_shingles").alias("size"))
    nodes = settled(nodes)
    heads = filled.join(nodes.select(F.col("node").alias("id"), "size"), "id", "left_semi")
    entries = heads.select(F.explode("bands").alias("band"), F.col("id").alias("node"))
    hubs = entries.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    hubs = hubs.where("hub < last").select("band", "hub")
    spokes = entries.join(hubs, "band").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    families = connected_components(spokes.distinct())

    sized = families.join(nodes.where("node IS NOT NULL").select("node", "size"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("n_blocks")
    )
    placed = sized.join(blocks, "component").withColumn("block", F.pmod(F.hash("node"), F.col("n_blocks")))
    sets = texts.join(placed.withColumnRenamed("node", "id"), "id").select(
        "text", F.col("id").alias("node"), "component", "block", "n_blocks"
    )
    sets = sets.mapInArrow(_with_shingles, "shingles binary, node long, component long, block int, n_blocks int")
    links = (
        sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("component", "low", "high", "node", "block", "shingles")
        .groupBy("component", "low", "high")
        .applyInArrow(_confirmer(percent), "a long, b long")
    )
    groups = connected_components(links)
    found = nodes.join(groups, "node", "left").select(
        "print1", "print2", F.coalesce("component", "node").alias("component_id")
    )
    alone = sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    grouped = filled.join(found, ["print1", "print2"]).select("id", "n_shingles", "component_id")
    return grouped.union(alone).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
