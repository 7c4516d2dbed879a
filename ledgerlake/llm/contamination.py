"""Test items inside documents: containment search over MinHash values.

Items are partitioned by size.  For each partition, documents are read through
overlapping windows half as long again as its largest item, so an item fills a
good part of some window however long the document is.  A window and an item
that agree in any of ``HASHES`` minimum hash values make a candidate, which is
then confirmed by the exact share of the item's shingles found in the whole
document.

Items of a few shingles fill too little of a window for that, so they are looked
up by each of their shingles, and items shorter than a shingle by runs of their
own number of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import (
    SHINGLE_WORDS,
    distinct,
    mix,
    run_hashes,
    shingle_hashes,
    text_slices,
    word_hashes,
)

# An item with 80 % of its shingles in a window shares a minimum with it in
# each hash function with a chance of at least 1 in 4; 0.75**40 is 1e-5.  (Smaller items are looked up.)
HASHES = 40
SMALLEST_PARTITION = 8
# Items of up to this many shingles are looked up by each of them.
FEW_SHINGLES = 4
# Items are searched in blocks of about this many characters; a task holds one
# block, and documents are read once per block.
BLOCK_CHARS = 8_000_000

_SLOT_BITS = 22
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _partition(size: int) -> int:
    """Upper size bound, a power of two, of the partition of a set."""
    return max(SMALLEST_PARTITION, 1 << (size - 1).bit_length())


def _key(minima: np.ndarray, k: int, bound: int) -> np.ndarray:
    return (minima + np.uint64(k * 1_000_003 + bound)) * np.uint64(0x9E3779B97F4A7C15)


class _Lookup:
    """Item numbers by 64-bit key, a key may have several."""

    def __init__(self, keys: list[np.ndarray], items: list[int]):
        flat = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(flat, kind="stable")
        self.keys = flat[order]
        self.items = np.repeat(np.array(items, np.int64), [len(k) for k in keys])[order]
        self.slots = np.zeros(1 << _SLOT_BITS if len(flat) else 1, dtype=bool)
        if len(flat):
            self.slots[flat >> np.uint64(64 - _SLOT_BITS)] = True

    def found(self, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        """(place among ``keys``, item) of every match."""
        if not len(self.keys):
            return
        hits = np.flatnonzero(self.slots[keys >> np.uint64(64 - _SLOT_BITS)])
        first = np.searchsorted(self.keys, keys[hits], side="left")
        last = np.searchsorted(self.keys, keys[hits], side="right")
        for at in np.flatnonzero(first < last):
            for item in self.items[first[at] : last[at]]:
                yield int(hits[at]), int(item)


class ItemIndex:
    """Shingle sets and minimum hash values of one block of items."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids, self.sets, n_words = [], [], []
        for row, raw, offsets in text_slices(texts):
            hashes, bounds = shingle_hashes(raw, offsets)
            counts = np.diff(word_hashes(raw, offsets)[1])
            for i in np.flatnonzero(counts):
                self.ids.append(ids[row + i])
                self.sets.append(distinct(hashes[bounds[i] : bounds[i + 1]]))
                n_words.append(int(counts[i]))
        large = [i for i, s in enumerate(self.sets) if len(s) > FEW_SHINGLES]
        bounds = {i: _partition(len(self.sets[i])) for i in large}
        self.bounds = sorted(set(bounds.values()))
        minima = [
            np.concatenate(
                [_key((self.sets[i] * factor).min(keepdims=True), k, bounds[i]) for k, factor in enumerate(_FACTORS)]
            )
            for i in large
        ]
        self.minima = _Lookup(minima, large)
        few = [i for i, s in enumerate(self.sets) if len(s) <= FEW_SHINGLES]
        self.few = _Lookup([self.sets[i] for i in few], few)
        short = {n: [i for i in few if n_words[i] == n] for n in range(1, SHINGLE_WORDS)}
        self.runs = {n: _Lookup([self.sets[i] for i in own], own) for n, own in short.items() if own}

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) pairs that agree in a minimum hash value, or in a shingle
        of an item with few."""
        lengths = np.diff(bounds)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(hashes)) - bounds[owner]
        cuts = [(bound, np.flatnonzero(at % (bound // 2) == 0)) for bound in self.bounds]
        out = {(int(owner[at]), item) for at, item in self.few.found(hashes)}
        for k, factor in enumerate(_FACTORS if self.bounds else ()):
            drawn = hashes * factor
            for bound, starts in cuts:
                rows = owner[starts]
                low = np.minimum.reduceat(drawn, starts)
                window = low.copy()
                for step in (1, 2):
                    near = rows[step:] == rows[:-step]
                    np.minimum(window[:-step], low[step:], out=window[:-step], where=near)
                out.update((int(rows[hit]), item) for hit, item in self.minima.found(_key(window, k, bound)))
        return out

    def short_matches(self, raw: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) for items shorter than a shingle inside longer texts."""
        words, bounds, _ = word_hashes(raw, offsets)
        longer = np.diff(bounds) >= SHINGLE_WORDS
        out = set()
        for length, lookup in self.runs.items():
            runs, rows = run_hashes(words, bounds, length)
            out.update((int(rows[at]), item) for at, item in lookup.found(runs) if longer[rows[at]])
        return out

    def matches(self, texts: pa.Array, percent: int, short: bool = False) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) for items contained in the texts.  With
        ``short``, items shorter than a shingle are found inside longer texts."""
        for row, raw, offsets in text_slices(texts):
            hashes, bounds = shingle_hashes(raw, offsets)
            if not len(hashes):
                continue
            if short and self.runs:
                for own, item in sorted(self.short_matches(raw, offsets)):
                    yield row + own, item, 1
            whole, last = None, None
            for own, item in sorted(self.candidates(hashes, bounds)):
                if own != last:
                    whole, last = distinct(hashes[bounds[own] : bounds[own + 1]]), own
                wanted = self.sets[item]
                at = np.minimum(np.searchsorted(whole, wanted), len(whole) - 1)
                shared = int((whole[at] == wanted).sum())
                if 100 * shared >= percent * len(wanted):
                    yield row + own, item, shared


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size, each read on its own."""
    texts = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS)
    for block in range(n):
        part = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).toArrow()
        yield ItemIndex(part.column("id").to_pylist(), part.column("text"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every (document, item) pair with ``percent`` or more of the item's
    shingles in the document: ``doc_id``, ``item_id``, ``n_shared``,
    ``n_item_shingles``, ``containment``.

    Items without words match nothing; an item of one to four words is found
    wherever a document has these words in a row.  Repeated documents or items
    give a row each, NULL ids are passed on, and an empty table on either side
    gives no rows.
    """
    schema = "doc_id long, item_id long, n_shared long, n_item_shingles long, containment double"
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    out = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item_id_col, item_text_col):
        shared_block = context.broadcast(block)

        def search(batches, held=shared_block):
            index = held.value
            for batch in batches:
                found = list(index.matches(batch.column(1), percent, short=True))
                sizes = [len(index.sets[i]) for _, i, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([r for r, _, _ in found], pa.int64())),
                        pa.array([index.ids[i] for _, i, _ in found], pa.int64()),
                        pa.array([n for _, _, n in found], pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array([n / size for (_, _, n), size in zip(found, sizes)], pa.float64()),
                    ],
                    names=["doc_id", "item_id", "n_shared", "n_item_shingles", "containment"],
                )

        out = out.union(texts.mapInArrow(search, schema))
    return out


def without_items(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 80,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``, all columns kept.

    An item of one to four words is too common to give a document away: it only
    removes documents that consist of it."""
    at = docs.columns.index(text_col)
    context = docs.sparkSession.sparkContext
    for block in item_blocks(items, item_id_col, item_text_col):
        shared_block = context.broadcast(block)

        def clean(batches, held=shared_block):
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _, _ in held.value.matches(batch.column(at), percent)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
