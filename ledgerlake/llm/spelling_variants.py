"""Spelling variants: words of a corpus that differ by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  They are found with asymmetric chunks: the shorter word (or either
of two equally long ones) is cut into two disjoint chunks, and the other word
contributes its grams of the chunks' lengths.  One edit leaves one chunk whole,
in the same place or shifted by one, so near words meet in a join on chunk and
place.  A gram further from its chunk's place can't belong to a near word and
is left out before the join.

A chunk that very many words share is cut no finer by sampling: the rest of
those words, beside the shared chunk, is cut into two chunks again, until few
words meet or a single letter is left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import text_slices
from ledgerlake.llm.storage import settled

LETTERS = "A-Za-zÀ-ÿ"
# Words that may meet in one chunk before it is cut again.
CROWD = 50
# Distinct words that a counting task holds before it hands them on.
TASK_WORDS = 200_000


def word_counts(docs: DataFrame, min_length: int = 5, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of at least ``min_length`` Latin
    letters, with A-Z lower-cased, occurs in the texts.  NULL texts have none."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            columns = [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for row, _, offsets in text_slices(batch.column(0)):
                texts = batch.column(0).slice(row, len(offsets) - 1)
                for text in pc.ascii_lower(texts).to_pylist():
                    held.update(runs(text or ""))
                if len(held) > TASK_WORDS:
                    yield out()
                    held.clear()
        yield out()

    texts = docs.select(F.col(text_col).cast("string"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cut(rows: DataFrame) -> DataFrame:
    """Cut the open part of every row into two chunks: one row per chunk, keyed
    by it, with the rest still open.

    The open part is the ``open_length`` letters from ``begin`` on.  ``size`` is
    its length in the shorter word of a pair; both words of a pair are cut at
    the same distance from the end that the chunk touches."""
    half = (F.col("size") / 2).cast("int")
    rest = F.col("size") - half

    def chunk(side: int, start: Column, length: Column, begin: Column, size: Column) -> Column:
        text = F.substring("word", start + 1, length)
        return F.struct(
            F.xxhash64("key", "size", F.lit(side), text).alias("key"),
            begin.alias("begin"),
            (F.col("open_length") - length).alias("open_length"),
            size.alias("size"),
        )

    first = chunk(0, F.col("begin"), half, F.col("begin") + half, rest)
    last = chunk(1, F.col("begin") + F.col("open_length") - rest, rest, F.col("begin"), half)
    return rows.withColumn("chunk", F.explode(F.array(first, last))).select("word", "n", "longer", "chunk.*")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among ``words`` (``word``, ``n``; each word
    once), as ``(word, n, other, other_n)``, each pair once."""
    length = F.char_length("word")
    as_partner = F.array(F.lit(0), F.lit(1))
    rows = words.select("word", "n", F.explode(as_partner).alias("longer")).select(
        "word",
        "n",
        "longer",
        F.lit(0).cast("long").alias("key"),
        F.lit(0).alias("begin"),
        length.alias("open_length"),
        (length - F.col("longer")).alias("size"),
    )
    found = None
    while True:
        rows = settled(_cut(rows))
        meeting = rows.groupBy("key").agg(F.count(F.lit(1)).alias("met"), F.max("size").alias("size"))
        crowded = settled(meeting.where((F.col("met") > CROWD) & (F.col("size") > 1)).select("key"))
        more = not crowded.isEmpty()
        few = rows.join(crowded, "key", "left_anti") if more else rows
        shorter = few.where("longer = 0").select("key", "word", "n")
        other = few.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), "longer")
        pairs = (
            shorter.join(other, "key")
            .where((F.col("longer") == 1) | (F.col("word") < F.col("other")))
            .where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "n", "other", "other_n")
        )
        found = pairs if found is None else found.union(pairs)
        if not more:
            # An inserted letter between two chunks leaves both whole.
            return found.distinct()
        rows = rows.join(crowded, "key", "left_semi")


def _followed(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms from each word ends."""
    ends = settled(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(ends.join(further, "root", "left"))
        ends = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return ends


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """Words of the texts with the more frequent word that each is likely a
    variant of.

    Returns one row per word of at least ``min_length`` letters that occurs
    ``min_count`` times or more: ``word``, ``form`` (its most frequent near
    word, the smallest among equals, if that is at least twice as frequent;
    else NULL), ``root`` (the word where following forms ends; the word itself
    without a form), ``n`` (occurrences), ``n_near`` (number of near words)
    and ``form_n`` (occurrences of the form).

    Repeated rows count each time; NULL and empty texts add nothing; an empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    words = settled(word_counts(docs, min_length, text_col).where(F.col("n") >= min_count))
    pairs = near_words(words)
    mirrored = pairs.select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word")))
    near = pairs.union(mirrored).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= 2 * F.col("n")
    forms = settled(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        )
    )
    return forms.join(_followed(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
