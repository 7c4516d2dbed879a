"""Document quality learned from preference pairs (Bradley-Terry).

Each document has a worth, and the better of two wins a comparison with the
chance ``1 / (1 + exp(worth of the worse - worth of the better))``.  The worth
is linear in features of the text; its weights minimise the logistic loss on
the feature differences of pairs whose order the labels tell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ledgerlake.llm.shingles import distinct, shingle_hashes, text_slices, word_hashes
from ledgerlake.llm.storage import settled
from ledgerlake.operators.ranking import with_running_total

# Labelled documents are compared within blocks of about this many.
BLOCK_ROWS = 5_000
# Documents of the rarer label that a block gets at least, if there are as many.
RARER_IN_BLOCK = 100
# Better documents whose comparisons are held in memory at a time.
COMPARED_AT_ONCE = 256
# Documents that score lower than this are rejected.
ACCEPT = 0.3

FEATURES = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "bar_share",
    "punctuation_share",
    "distinct_word_share",
    "same_word_again_share",
    "distinct_shingle_share",
    "line_length",
)

_CLASSES = np.zeros((256, 7))
for _k, _chars in enumerate(
    (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b"#*$%&<>@^~",
        b"!?",
        b"|",
        b".,;:'\"()-",
        b"\n",
    )
):
    _CLASSES[list(_chars), _k] = 1


def text_features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text of a slice; zeros for a text without words."""
    words, bounds, _ = word_hashes(raw, offsets)
    shingles, ends = shingle_hashes(raw, offsets)
    out = np.zeros((len(offsets) - 1, len(FEATURES)))
    for i in range(len(out)):
        own = words[bounds[i] : bounds[i + 1]]
        if not len(own):
            continue
        counts = np.bincount(raw[offsets[i] : offsets[i + 1]], minlength=256)
        upper, digit, symbol, loud, bar, stop, lines = counts @ _CLASSES
        n, size = len(own), offsets[i + 1] - offsets[i]
        out[i] = (
            math.log1p(n),
            min(size / n, 50),
            upper / size,
            digit / size,
            math.sqrt(symbol / size),
            math.sqrt(loud / size),
            math.sqrt(bar / size),
            stop / size,
            math.log(len(distinct(own)) / n),
            (own[1:] == own[:-1]).mean() if n > 1 else 0,
            len(distinct(shingles[ends[i] : ends[i + 1]])) / (ends[i + 1] - ends[i]),
            math.log1p(n / (lines + 1)),
        )
    return out


def with_features(docs: DataFrame, text_col: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with a column ``_features`` (an array in the order of FEATURES),
    computed from whole texts."""
    at = docs.columns.index(text_col)
    fields = [f for i, f in enumerate(docs.schema.fields) if not (drop_text and i == at)]
    schema = StructType([*fields, StructField("_features", ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_features(raw, offsets) for _, raw, offsets in text_slices(batch.column(at))]
            values = np.concatenate([np.zeros((0, len(FEATURES))), *parts])
            starts = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
            columns = [c for i, c in enumerate(batch.columns) if not (drop_text and i == at)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(starts, values.ravel())], names=schema.names
            )

    return docs.mapInArrow(run, schema)


def worth(features: Column | str, weights: Sequence[float]) -> Column:
    column = F.col(features) if isinstance(features, str) else features
    return sum((column[i] * w for i, w in enumerate(weights)), F.lit(0.0))


@dataclass(frozen=True)
class QualityRanking:
    """Weights of the features and the worth at which documents are accepted."""

    weights: tuple[float, ...]
    cut: float

    def score(self, features: Column | str = "_features") -> Column:
        """A column from 0 to 1 that orders documents by worth, with ACCEPT at
        the cut."""
        gap = F.lit(self.cut + math.log(1 / ACCEPT - 1)) - worth(features, self.weights)
        return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), gap))))


def preference_pairs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the good and of the poor documents.  Every one of the first
    wins a comparison with every one of the second; without both there is none."""
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    return (good, bad) if len(good) and len(bad) else (good[:0], bad[:0])


def preference_loss(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of comparisons among the documents ``x``, and the slope and bend of
    their summed loss at ``weights``.

    The sums over pairs are put together from sums over documents, so no pair's
    feature difference is ever formed."""
    width = x.shape[1]
    good, bad = preference_pairs(labels)
    worse = x[bad]
    slope, bend = np.zeros(width), np.zeros((width, width))
    for start in range(0, len(good), COMPARED_AT_ONCE):
        better = x[good[start : start + COMPARED_AT_ONCE]]
        gaps = (better @ weights)[:, None] - worse @ weights
        lost = 1 / (1 + np.exp(np.clip(gaps, -700, 700)))
        slope += lost.sum(axis=1) @ better - lost.sum(axis=0) @ worse
        lost *= 1 - lost
        across = better.T @ lost @ worse
        bend += (better.T * lost.sum(axis=1)) @ better + (worse.T * lost.sum(axis=0)) @ worse - across - across.T
    return np.concatenate([[len(good) * len(bad)], slope, bend.ravel()])


def comparison_blocks(labelled: DataFrame, good: int, bad: int) -> DataFrame:
    """All labelled documents in blocks, one row each: ``features`` and ``labels``
    as the bytes of their arrays.

    A hash deals the documents out.  Where one label is so rare that blocks would
    lack it, its documents go into several blocks, so that every document of the
    other label is compared too."""
    blocks = -(-(good + bad) // BLOCK_ROWS)
    copies = min(blocks, -(-RARER_IN_BLOCK * blocks // min(good, bad)))
    turns = F.when(F.col("label") == int(good < bad), copies).otherwise(1)
    dealt = labelled.withColumn("turn", F.explode(F.sequence(F.lit(1), turns)))
    block = F.pmod(F.xxhash64("at", "_features") % blocks + F.col("turn"), F.lit(blocks)).alias("block")

    def gather(rows: pa.Table) -> pa.Table:
        labels, at = rows.column("label").to_numpy(), rows.column("at").to_numpy()
        values = rows.column("_features").combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
        order = np.lexsort([*values.T[::-1], labels, at])
        return pa.table({"features": [values[order].tobytes()], "labels": [labels[order].tobytes()]})

    grouped = dealt.select(block, "at", "label", "_features").groupBy("block")
    return grouped.applyInArrow(gather, "features binary, labels binary").coalesce(blocks)


def block_totals(blocks: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``measure`` finds in a block's features
    and labels: an array of a fixed length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for features, labels in zip(*(column.to_pylist() for column in batch.columns)):
                labels = np.frombuffer(labels, dtype=np.int32)
                total = total + measure(np.frombuffer(features).reshape(len(labels), -1), labels)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"total": [total.tolist()]})

    parts = blocks.mapInArrow(run, "total array<double>").collect()
    return np.array([math.fsum(column) for column in zip(*(row.total for row in parts))])


def quantile(values: DataFrame, share: float, rows: int) -> float:
    """The value below which ``share`` of the ``rows`` lie, between two of them in
    proportion.  ``values`` has ``worth`` and a hash ``at`` that parts equal ones."""
    place = share * (rows - 1)
    below = int(place)
    ranked = with_running_total(values, [F.col("worth"), F.col("at")], "worth", "rank", "running")
    near = ranked.where(F.col("rank").isin(below + 1, below + 2)).select("rank", "worth").collect()
    found = {row["rank"]: row["worth"] for row in near}
    return found[below + 1] + (place - below) * (found.get(below + 2, found[below + 1]) - found[below + 1])


def fit_ranking(rows: DataFrame, id_col: str = "doc_id", label_col: str = "label") -> QualityRanking:
    """Fit on all ``rows`` with ``_features`` and a label of 1 (good) or 0 (poor).

    Within a block every good document is compared with every poor one.  Each
    step of the fit is a sum over blocks, so only the sums reach the driver.  The
    cut is the quantile of worth that leaves as large a share below it as the
    labels call poor.  Without both labels every document gets the score 0.5."""
    labelled = rows.where(F.col(label_col).isin(0, 1)).select(
        "_features", F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("at")
    )
    labelled = settled(labelled)
    counts = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityRanking((0.0,) * len(FEATURES), math.log(ACCEPT / (1 - ACCEPT)))
    n, width = sum(counts.values()), len(FEATURES)
    blocks = settled(comparison_blocks(labelled, counts[1], counts[0]))
    sums = block_totals(blocks, lambda x, _: np.array([len(x), *x.sum(axis=0)]))
    mean = sums[1:] / sums[0]
    spread = np.sqrt(block_totals(blocks, lambda x, _: ((x - mean) ** 2).sum(axis=0)) / sums[0])
    spread = np.maximum(spread, 1e-6)
    weights = np.zeros(width)

    for _ in range(50):  # Newton's method on the loss with a small penalty
        pairs, *sums = block_totals(blocks, lambda x, labels: preference_loss((x - mean) / spread, labels, weights))
        slope = np.array(sums[:width]) / pairs - 1e-4 * weights
        bend = np.reshape(sums[width:], (width, width)) / pairs + 1e-4 * np.eye(width)
        step = np.linalg.solve(bend, slope)
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    weights = tuple(map(float, weights / spread))
    values = labelled.select(worth("_features", weights).alias("worth"), "at")
    return QualityRanking(weights, quantile(values, counts[0] / n, n))
