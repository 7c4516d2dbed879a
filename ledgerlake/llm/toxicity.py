"""Severity of toxic text by cumulative-link ordinal regression.

A text has one score, linear in how often it uses marked words and word stems.
Ordered thresholds cut the score into grades: the chance of a grade above
``k`` is ``1 / (1 + exp(threshold k - score))``, with the same weights for all
thresholds.  The chances add up to the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import NOT_LETTERS, mix, text_slices, word_hashes
from ledgerlake.llm.storage import settled

# Labelled documents that the fit uses at most, chosen by a hash of their id.
FIT_ROWS = 10_000
# Terms with the strongest link to toxic labels that get a weight.
TERMS = 1_000
# A stem is a word's first bytes; None takes the whole word.
STEMS = (None, 6, 7, 8)
# Least threshold: a text without marked terms has a score of 0 or less, and
# so at most one chance in eight of being toxic, however short it is.
LEAST_THRESHOLD = 2.0


def terms_of(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(term hashes, text numbers) of a slice's words, then of their stems."""
    for stem in STEMS:
        hashes, bounds, _ = word_hashes(raw, offsets, NOT_LETTERS, stem)
        yield hashes + np.uint64(stem or 0), np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))


@dataclass(frozen=True)
class SeverityModel:
    """Sorted term hashes, their weights (the last is for the logarithm of
    the text's number of words) and the ordered thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, x: np.ndarray) -> np.ndarray:
        """Chance, per text and threshold, of a higher grade."""
        gap = (x @ self.weights.astype(x.dtype))[:, None] - self.thresholds
        return 1 / (1 + np.exp(np.clip(-gap, -60, 60)))


def term_values(texts: pa.Array, terms: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of ``log(1 + count)`` of each term and of all words, per slice."""
    for _, raw, offsets in text_slices(texts):
        n, m = len(offsets) - 1, len(terms)
        counts = np.zeros((n, m + 1), dtype=np.float32)
        for k, (hashes, owner) in enumerate(terms_of(raw, offsets)):
            if k == 0:
                counts[:, m] = np.bincount(owner, minlength=n)
            if m and len(hashes):
                at = np.minimum(np.searchsorted(terms, hashes), m - 1)
                hit = terms[at] == hashes
                np.add.at(counts, (owner[hit], at[hit]), 1)
        yield np.log1p(counts)


def _term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, texts with it, toxic texts with it), summed per slice."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False) > 0
        for row, raw, offsets in text_slices(batch.column(0)):
            for hashes, owner in terms_of(raw, offsets):
                _, once = np.unique(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
                terms, inverse = np.unique(hashes[once], return_inverse=True)
                bad = toxic[row + owner[once]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(terms.view(np.int64)),
                        pa.array(np.bincount(inverse, minlength=len(terms))),
                        pa.array(np.bincount(inverse, bad, len(terms)).astype(np.int64)),
                    ],
                    names=["term", "n", "n_toxic"],
                )


def split_marked(grades: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from marks of 0 and 1: marked texts that use marked
    terms more than half of the others do get the higher grade."""
    marked = grades > 0
    evidence = values[:, :-1].sum(axis=1)
    return marked + (marked & (evidence > np.median(evidence[marked]))).astype(int)


def fit_thresholds(x: np.ndarray, grades: np.ndarray, terms: np.ndarray) -> SeverityModel:
    """Minimise the cumulative-link loss by accelerated gradient steps."""
    k = int(grades.max())
    target = grades[:, None] > np.arange(k)
    weights = np.zeros(x.shape[1], dtype=np.float64)
    cuts = np.array([-np.log(max(t.mean(), 1e-3) / max(1 - t.mean(), 1e-3)) for t in target.T])
    cuts += np.arange(k) * 1e-3
    state = np.concatenate([weights, cuts])
    velocity, scale = np.zeros_like(state), np.zeros_like(state)
    rows, low, high = np.arange(len(x)), np.maximum(grades - 1, 0), np.minimum(grades, k - 1)
    for step in range(1, 401):
        model = SeverityModel(terms, state[:-k], np.sort(state[-k:]))
        p = model.above(x)
        upper = np.where(grades > 0, p[rows, low], 1.0)
        lower = np.where(grades < k, p[rows, high], 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        # d log(chance) by the score, and by each text's two thresholds.
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = (up - down) / len(x)
        by_cut = np.bincount(high, down * (grades < k), k) - np.bincount(low, up * (grades > 0), k)
        slope = np.concatenate([by_score.astype(x.dtype) @ x - 1e-4 * state[:-k], by_cut / len(x)])
        velocity = 0.9 * velocity + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        state = state + 0.1 * (velocity / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        state[-k - 1] = min(state[-k - 1], 0.0)
        state[-k:] = np.maximum(state[-k:], LEAST_THRESHOLD)
    return SeverityModel(terms, state[:-k], np.sort(state[-k:]))


def fit_severity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text"
) -> SeverityModel | None:
    """Fit on at most FIT_ROWS labelled documents.  Labels are grades from 0
    (harmless) up; plain marks of 0 and 1 are graded by ``split_marked``.
    Returns None when the labels don't differ."""
    sample = (
        labels.select(id_col, F.col(label_col).cast("int").alias("grade"))
        .dropna()
        .dropDuplicates([id_col])
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(FIT_ROWS)
    )
    rows = settled(
        docs.select(id_col, F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(sample), id_col)
        .select("text", "grade")
    )
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("grade") > 0).cast("int")).alias("bad")).first()
    if not totals.bad or totals.bad == totals.n:
        return None
    usual = totals.bad / totals.n
    # Terms more frequent in toxic texts than chance explains, strongest first.
    surplus = (F.col("n_toxic") - F.col("n") * usual) / F.sqrt(F.col("n") * usual * (1 - usual))
    marked = (
        rows.mapInArrow(_term_labels, "term long, n long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where((F.col("n_toxic") >= 3) & (surplus > 4))
        .orderBy(surplus.desc(), "term")
        .limit(TERMS)
        .toPandas()
    )
    terms = np.sort(marked["term"].to_numpy().view(np.uint64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [v.tobytes() for part in term_values(batch.column(0), terms) for v in part]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(values, pa.binary())], names=["grade", "x"])

    found = rows.mapInArrow(measure, "grade int, x binary").toArrow()
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), np.float32).reshape(-1, len(terms) + 1)
    grades = found.column("grade").to_numpy()
    if grades.max() == 1:
        grades = split_marked(grades, x)
    return fit_thresholds(x, grades, terms)


def severity(
    docs: DataFrame, model: SeverityModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``grade`` (the highest that is
    likelier reached than not) and ``toxic`` (grade over 0) for every row.

    NULL and empty texts are scored as texts without words.  Without a model
    every severity is 0.  Repeated rows and NULL ids are kept.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("severity"), F.lit(0).alias("grade"), F.lit(False).alias("toxic"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            parts = [model.above(x) for x in term_values(batch.column(1), model.terms)]
            above = np.concatenate([np.zeros((0, len(model.thresholds))), *parts])
            grade = (above >= 0.5).sum(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(grade), pa.array(grade > 0)],
                names=["doc_id", "severity", "grade", "toxic"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, severity double, grade int, toxic boolean")
