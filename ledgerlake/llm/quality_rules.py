"""Quality rules learned from labels as an ordered decision list.

Sequential covering looks for poor documents: a rule grows by the threshold
that best parts poor from good among the documents it still covers, loses
conditions that don't help on documents kept apart for pruning, and joins the
list if it is precise there.  The next rule only sees what the list leaves.
Statistics, counts and the resulting rules are Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import settled

WINDOW = 8
CUTS = 32
MAX_RULES = 10
MAX_CONDITIONS = 4
# Share of poor documents among those a rule rejects, on documents kept apart.
MIN_PRECISION = 0.8
MIN_COVERED = 3

FEATURES = (
    "n_words",
    "word_length",
    "symbols_per_word",
    "loud_per_word",
    "bars_per_word",
    "duplicate_line_share",
    "repeated_word_share",
    "distinct_word_share",
)
_GAP = r"[\x20\x09-\x0D]+"


def _neighbours(items: Column, first: str, second: str) -> Column:
    """Structs of each array element and the next one."""
    n = F.greatest(F.size(items) - 1, F.lit(0))
    return F.arrays_zip(F.slice(items, 1, n).alias(first), F.slice(items, 2, n).alias(second))


def _joined_hashes(hashes: str, distance: int) -> Column:
    """Hash of each array element with the one ``distance`` places on."""
    n = F.greatest(F.size(hashes) - distance, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 1 + distance, n), lambda a, b: F.xxhash64(a, b))


def _count(symbol: str) -> Column:
    return F.length("_text") - F.length(F.replace("_text", F.lit(symbol), F.lit("")))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with counts over the whole text: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words
    in a window of eight that appears more than once) and the FEATURES.
    A NULL text counts as empty, and all counts of an empty text are 0."""
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(*others, text.alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        *others,
        F.array_remove(F.split("_text", _GAP), "").alias("_words"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length("_text") - F.regexp_count("_text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        _count("!").alias("_loud"),
        _count("|").alias("_bars"),
        lines.alias("_lines"),
    )
    rows = rows.select(
        *others,
        "n_symbols",
        "_loud",
        "_bars",
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        F.size(F.array_distinct("_words")).alias("_distinct"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_windows"),
    )
    # Hashes of one word become hashes of two, four and eight words in a row.
    for distance in (1, 2, 4):
        rows = rows.withColumn("_windows", _joined_hashes("_windows", distance))
    # Sorting brings equal windows together, each with its place in the text.
    # Every step is a column of its own, so that none is computed twice.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    seen = F.when(repeats, F.col("_windows")).otherwise(F.array().cast("array<bigint>"))
    placed = F.sort_array(F.transform("_seen", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    equal = F.filter(_neighbours(F.col("_placed"), "a", "b"), lambda p: p["a"]["h"] == p["b"]["h"])
    both = F.array_union(F.transform("_equal", lambda p: p["a"]["i"]), F.transform("_equal", lambda p: p["b"]["i"]))
    for name, step in (("_seen", seen), ("_placed", placed), ("_equal", equal), ("_places", F.sort_array(both))):
        rows = rows.withColumn(name, step)
    shared = F.aggregate(
        _neighbours(F.col("_places"), "a", "b"),
        F.lit(0),
        lambda total, p: total + F.greatest(F.lit(0), WINDOW - (p["b"] - p["a"])),
    )
    repeated = (F.size("_places") * WINDOW - shared).cast("long").alias("n_repeat_words")
    rows = rows.withColumn("n_repeat_words", repeated)
    words = F.greatest(F.col("n_words"), F.lit(1))
    return rows.select(
        *others,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("word_chars") / words).alias("word_length"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("_loud") / words).alias("loud_per_word"),
        (F.col("_bars") / words).alias("bars_per_word"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("duplicate_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"),
        (F.col("_distinct") / words).alias("distinct_word_share"),
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > self.cut if self.above else value <= self.cut


def all_hold(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.holds()
    return out


def verdict(rules: list[list[Condition]]) -> Column:
    """The list as a conditional expression: the number of the first rule that
    rejects a document, from 1, or NULL."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(all_hold(rule), number).otherwise(out)
    return out


def _counts(rows: DataFrame) -> tuple[int, int]:
    found = rows.agg(F.count_if("poor"), F.count_if(~F.col("poor"))).first()
    return found[0], found[1]


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold whose covered side has the best share of poor documents,
    weighed by how many poor ones it keeps (FOIL's information gain)."""
    bins = F.array(*[sum(((F.col(f) > c).cast("int") for c in cuts[f]), F.lit(0)) for f in FEATURES])
    table = (
        rows.select("poor", F.posexplode(bins).alias("feature", "bin"))
        .groupBy("feature", "bin")
        .agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good"))
        .collect()
    )
    best, found = 1e-9, None
    for k, feature in enumerate(FEATURES):
        own = [r for r in table if r.feature == k]
        poor, good = sum(r.poor for r in own), sum(r.good for r in own)
        if not poor:
            return None
        before = math.log2(poor / (poor + good))
        for n, cut in enumerate(cuts[feature]):
            p, g = (sum(r[side] for r in own if r.bin > n) for side in ("poor", "good"))
            for above, hit, miss in ((True, p, g), (False, poor - p, good - g)):
                gain = hit * (math.log2(hit / (hit + miss)) - before) if hit else 0
                if gain > best:
                    best, found = gain, Condition(feature, above, cut)
    return found


def learn_rules(labelled: DataFrame, id_col: str = "doc_id") -> list[list[Condition]]:
    """Learn from statistics with a boolean column ``poor``.  A third of the
    rows, by a hash of the id, is kept apart for pruning.  No poor or no good
    rows give an empty list."""
    apart = F.pmod(F.xxhash64(id_col), F.lit(3)) == 0
    rows = settled(labelled.where("poor IS NOT NULL").select("poor", apart.alias("apart"), *FEATURES))
    shares = [i / CUTS for i in range(CUTS)]
    found = rows.where("poor").agg(*[F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES]).first()
    others = rows.where("NOT poor").agg(*[F.percentile_approx(f, shares, 1000).alias(f) for f in FEATURES]).first()
    if found[0] is None or others[0] is None:
        return []
    values = {f: sorted({*found[f], *others[f]}) for f in FEATURES}
    # Thresholds lie between values that occur, not on them.
    cuts = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left = rows.where(verdict(rules).isNull())
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(left.where(~F.col("apart") & all_hold(rule)), cuts)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        # The shortest beginning of the rule that is as precise as any.
        tried = [_counts(left.where(F.col("apart") & all_hold(rule[:n]))) for n in range(1, len(rule) + 1)]
        precise = [p / (p + g) if p + g >= MIN_COVERED else 0.0 for p, g in tried]
        n = precise.index(max(precise))
        if precise[n] < MIN_PRECISION:
            break
        rules.append(rule[: n + 1])
    return rules
