"""Phrases whose words occur together more often than chance would have it.

Only the longest windows are counted: each word with the words that follow it
in its piece of text, one column per place, padded with NULL where the piece
ends.  A ROLLUP over these columns sums the windows that start alike, which
gives the counts of all shorter phrases from the same rows.

Most windows are unique.  So a window is also cut where it would take in a run
of one, two or three words that is too rare for any phrase of interest to hold
it.  Such runs are told by a first count of their hashes, kept as one bit per
hash value in a table of fixed size: two runs that share a bit can only make a
window longer than it need be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import mix
from ledgerlake.llm.storage import settled

# Runs of up to this many words are counted first.
RUN = 3
# The table of frequent runs has 2**TABLE_BITS bits (8 MB).
TABLE_BITS = 26
# Runs are counted by hashes of this many bits.
HASH_BITS = 40
# A task counts its texts in portions of about this many bytes.
PORTION = 1 << 21
# Bytes of text that a task gathers, over all languages, before it counts them.
HELD = 1 << 23
# Copies of each language's total, so that no task joins a whole language.
SALTS = 64

_ENDS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case, and every mark that ends a piece as a full stop.
_PLAIN = bytes(ord(".") if b in _ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Numbering(dict):
    """Numbers words from 1 as they come; the end of a piece is 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict[bytes, int], np.ndarray]]:
    """The words of a task's texts by language, cut at ends of pieces: the
    distinct words, and the text as their numbers with 0 where a piece ends."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if text.is_valid:
                held.setdefault(lang, []).append(text.as_buffer().to_pybytes())
                size += len(held[lang][-1])
            if size > HELD:
                yield from _numbered(held)
                size = 0
    yield from _numbered(held)


def _numbered(texts: dict[str, list[bytes]]) -> Iterator[tuple[str, dict[bytes, int], np.ndarray]]:
    """Take the texts of each language out of ``texts`` and number their words."""
    while texts:
        lang, own = texts.popitem()
        whole = b".".join([*own, b""]).translate(_PLAIN)
        del own
        begin = 0
        while begin < len(whole):
            end = whole.find(b".", begin + PORTION) + 1 or len(whole)
            tokens = whole[begin:end].replace(b".", b" . ").split()
            numbers = _Numbering()
            yield lang, numbers, np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
            begin = end


def _runs(lang: str, words: dict[bytes, int], text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words and so on: the hash of the run from each
    place of ``text`` on, and whether it lies within a piece."""
    seed = xxhash.xxh64_intdigest(lang)
    single = np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)[text]
    hashes, inside = single, text > 0
    for length in range(1, RUN + 1):
        yield hashes >> np.uint64(64 - HASH_BITS), inside
        hashes = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[length:])
        inside = inside[:-1] & (text[length:] > 0)


def _frequent(texts: DataFrame, min_count: int) -> np.ndarray:
    """The table of runs that may occur ``min_count`` times: one bit per hash
    value, in 64-bit words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            for found, inside in _runs(*portion):
                hashes, n = np.unique(found[inside], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(n.astype(np.int32))], names=["hash", "n"]
                )

    counts = texts.mapInArrow(run, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n"))
    bit = F.pmod("hash", F.lit(1 << TABLE_BITS))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    slots = counts.where(F.col("n") >= min_count).groupBy((bit / 64).cast("int").alias("slot"))
    found = slots.agg(F.bit_or(flag).alias("bits")).toArrow()
    table = np.zeros((1 << TABLE_BITS) // 64, np.int64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy()
    return table


def _windows(held: Broadcast, longest: int):
    """Counts of the longest windows in a task's portions of text."""
    names = [f"w{k}" for k in range(longest)]

    def frequent(hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64((1 << TABLE_BITS) - 1)
        bits = held.value[(bit >> np.uint64(6)).astype(np.int64)].view(np.uint64)
        return ((bits >> (bit & np.uint64(63))) & np.uint64(1)).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in _portions(batches):
            text = np.concatenate([text, np.zeros(longest, np.int32)])
            known = [frequent(hashes) & inside for hashes, inside in _runs(lang, words, text)]
            starts = np.flatnonzero(text > 0)
            columns, whole = [], np.ones(len(starts), bool)
            for k in range(longest):
                # The longest counted run that ends with this word.
                length = min(k + 1, RUN)
                whole = whole & known[length - 1][starts + k + 1 - length]
                columns.append(np.where(whole, text[starts + k], 0))
            table = pa.table(columns, names=names).group_by(names).aggregate([([], "count_all")])
            spelled = pa.array([None, *list(words)[1:]], pa.binary()).cast(pa.string())
            out = [spelled.take(table[name].combine_chunks()) for name in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(table), pa.string()), *out, table["count_all"].combine_chunks()],
                names=["lang", *names, "n"],
            )

    return run


def phrase_counts(docs: DataFrame, longest: int = 5, min_count: int = 100) -> DataFrame:
    """``(lang, words, n)``: how often each phrase of up to ``longest`` words
    occurs in the texts of a language, for those that occur ``min_count`` times
    or more; with no words, ``n`` is the number of all words."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))
    held = docs.sparkSession.sparkContext.broadcast(_frequent(texts, min_count))
    names = [f"w{k}" for k in range(longest)]
    schema = ", ".join(["lang string", *[f"{name} string" for name in names], "n long"])
    rolled = texts.mapInArrow(_windows(held, longest), schema).rollup("lang", *names).agg(
        F.sum("n").alias("n"), F.grouping_id().alias("summed")
    )
    # `summed` has one low bit per column that a sum runs over.  Padding makes
    # a shorter window appear again at its longer levels.
    words = F.filter(F.array(*names), lambda word: word.isNotNull())
    depth = F.lit(longest) - F.round(F.log2(F.col("summed") + 1)).cast("int")
    counted = rolled.select("lang", words.alias("words"), "n", depth.alias("depth"))
    of_interest = (F.col("n") >= min_count) | (F.col("depth") == 0)
    return counted.where((F.size("words") == F.col("depth")) & of_interest).select("lang", "words", "n")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def ranked_phrases(counts: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language, from the counts that
    ``phrase_counts`` gives."""
    phrases = counts.where(F.size("words") > 0).select("lang", "words", _phrase(F.col("words")).alias("phrase"), "n")
    candidates = phrases.where(F.size("words") > 1)

    # The greatest count of a longer phrase around each phrase.
    def inner(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - length + 1)
        return F.transform(starts, lambda start: _phrase(F.slice("words", start, length)))

    lengths = F.sequence(F.lit(2), F.size("words") - 1)
    inside = candidates.where(F.size("words") > 2).select(
        "lang",
        F.explode(F.array_distinct(F.flatten(F.transform(lengths, inner)))).alias("phrase"),
        F.lit(None).cast("array<string>").alias("words"),
        F.lit(None).cast("long").alias("a"),
        F.col("n").alias("longer"),
    )
    own = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), F.lit(0).cast("long").alias("longer"))
    kept = (
        own.union(inside)
        .groupBy("lang", "phrase")
        .agg(F.max("words").alias("words"), F.max("a").alias("a"), F.max("longer").alias("longer"))
        .where("longer < a")
    )

    cuts = kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "cut",
        _phrase(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
        _phrase(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))).alias("rest"),
        F.pmod(F.hash("phrase"), F.lit(SALTS)).alias("salt"),
    )
    totals = counts.where(F.size("words") == 0).select(
        "lang", F.col("n").alias("total"), F.explode(F.array(*map(F.lit, range(SALTS)))).alias("salt")
    )
    parts = phrases.select("lang", "phrase", "n")
    measured = (
        cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(totals, ["lang", "salt"])
    )
    # Whole decimals of up to 38 digits: the products pass 64 bits.
    score = F.expr(
        "(1000 * cast(a AS decimal(19, 0)) * cast(total AS decimal(19, 0)))"
        " div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))"
    )
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = measured.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.max("total").alias("n"), lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations(docs: DataFrame, top: int = 2000, longest: int = 5, min_count: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how far their words attract.

    ``docs`` has ``lang`` and ``text``.  A piece of text ends at ``.,;:!?`` or a
    line break; words are parted by spaces and tabs and A-Z is lower-cased.  A
    phrase has 2 to ``longest`` words of one piece and occurs ``min_count``
    times or more.  Cut in two parts that occur ``l`` and ``r`` times, a phrase
    that occurs ``a`` times among ``n`` words scores ``1000 a n / (l r)``,
    rounded down; its lowest-scoring cut counts, the first among equals.  A
    phrase inside a longer one that is as frequent is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``.  A NULL language is called ``und``; NULL and empty texts add
    nothing; repeated rows count each time; an empty table gives no rows.
    """
    return ranked_phrases(settled(phrase_counts(docs, longest, min_count)), top)
