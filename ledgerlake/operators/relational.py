"""Relational building blocks: repeated keys, one row per key, dimension
joins with a checked broadcast, splits and labelled unions.

Skew is assumed everywhere: any key may hold a large share of the rows.  So
"one row per key" is an aggregation (``min`` over a struct), which Spark
pre-aggregates on the map side before the shuffle, instead of a window that
would sort a hot key's rows inside one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerlake.operators.columns import quoted

# Largest dimension, in rows, that a join ships to every executor.  A
# (key, two attributes) projection of this many rows stays far below Spark's
# broadcast limits; above it the join shuffles on the key, with hot keys and
# NULL keys salted across many reducers.
BROADCAST_ROW_LIMIT = 1_000_000

# A key holding this share of a fact's rows or more is hot: joined apart.
SKEW_SHARE = 0.01


def duplicate_keys(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Keys (NULL excluded) that occur on two or more rows, with their count."""
    return (
        df.where(quoted(key).isNotNull())
        .groupBy(quoted(key))
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """One whole row per key tuple (NULL is a key value like any other).

    The survivor is the row with the smallest ``order`` values (NULLs
    smallest), ties broken by the remaining columns in schema order, so the
    result is deterministic.  Implemented as ``min(struct(...))`` so Spark
    combines partial winners before the shuffle: a hot key costs one row per
    map task, not a sort of all its rows in one reducer.
    """
    columns = df.columns
    others = [c for c in columns if c not in keys]
    rank = [o.alias(f"__rank{i}") for i, o in enumerate(order)]
    packed = F.struct(*rank, *[quoted(c) for c in others])
    best = df.groupBy(*[quoted(k) for k in keys]).agg(F.min(packed).alias("__best"))
    picked = {c: F.col("__best").getField(c) for c in others}
    return best.select(*[quoted(c) if c in keys else picked[c].alias(c) for c in columns])


def keys_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a semi-join)."""
    return df.join(keys.select(quoted(key)), key, "left_semi")


def keys_not_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys`` (an anti-join)."""
    return df.join(keys.select(quoted(key)), key, "left_anti")


def has_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.  Meant for a stored
    table: a Parquet row count reads only file footers.  (``limit(n).count()``
    would not be cheaper: it funnels up to ``n`` rows per partition into one
    task.)"""
    return df.count() <= limit


# Rows a hot-key probe looks at: enough to see a key holding 1% of the
# rows about ten thousand times.
HOT_KEY_SAMPLE_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, min_share: float, sample_rows: int = HOT_KEY_SAMPLE_ROWS) -> dict:
    """Non-NULL values of ``key`` carrying about ``min_share`` of the rows or
    more (at most ``1 / min_share`` of them), with their estimated share.

    Estimated on a seeded sample of about ``sample_rows`` rows, so the probe
    costs one scan of the key column and a tiny shuffle however large the
    input; the same input always gives the same keys.  A key missed or
    added by sampling changes only how its rows are spread, never a result."""
    total = df.count()
    if total == 0:
        return {}
    fraction = min(1.0, sample_rows / total)
    sample = df.select(quoted(key)).sample(fraction=fraction, seed=17) if fraction < 1.0 else df.select(quoted(key))
    counts = sample.where(quoted(key).isNotNull()).groupBy(quoted(key)).agg(F.count(F.lit(1)).alias("__n"))
    seen = total * fraction
    hot = counts.where(F.col("__n") >= F.lit(seen * min_share)).collect()
    return {r[0]: r[1] / seen for r in hot}


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    *,
    row_bound: DataFrame | None = None,
    hot: Mapping | None = None,
    lines: DataFrame | None = None,
    broadcast_row_limit: int | None = None,
    skew_share: float | None = None,
) -> DataFrame:
    """Equi-join a fact to a dimension that is unique on ``key`` (NULL keys
    never match); ``how`` is ``left`` or ``inner``.

    The dimension is broadcast only when a proven bound says it is small:
    ``row_bound`` is a DataFrame with at least as many rows as ``dim`` (its
    source table, whose row count is cheap to read), else ``dim`` itself.
    Otherwise both sides shuffle once on ``(key, salt)``.  The salt is 0 for
    ordinary keys; lines of a hot key (one holding ``skew_share`` of the
    lines or more) and lines with a NULL key get a salt from a hash of the
    line, spreading them over ``buckets`` reducers, and the few hot dimension
    rows are copied once per bucket.

    ``hot`` names the hot keys with their shares.  Without it they are looked
    for in ``lines`` (``fact`` if not given: pass the rows it was made from when
    it is already a join).  A stream can't be counted up front, so without
    ``hot`` only its NULL keys are spread.  The limits default to
    ``BROADCAST_ROW_LIMIT`` and ``SKEW_SHARE``."""
    if how not in ("left", "inner"):
        raise ValueError("dimension joins are left or inner")
    limit = BROADCAST_ROW_LIMIT if broadcast_row_limit is None else broadcast_row_limit
    share = SKEW_SHARE if skew_share is None else skew_share
    probe = row_bound if row_bound is not None else dim
    if has_at_most(probe, limit):
        return fact.join(F.broadcast(dim), key, how)
    k = quoted(key)
    if hot is None:
        countable = share > 0 and not fact.isStreaming
        hot = hot_keys(fact if lines is None else lines, key, share) if countable else {}
    buckets = salt_buckets(max(hot.values(), default=0.0), share)
    spread = k.isNull() | k.isin(list(hot)) if hot else k.isNull()
    line_hash = F.xxhash64(*[quoted(c) for c in fact.columns])
    zero = F.lit(0).cast("bigint")
    salted_fact = fact.withColumn("__salt", F.when(spread, F.pmod(line_hash, F.lit(buckets).cast("bigint"))).otherwise(zero))
    # A generated salt (never a constant) keeps it a join key: folded to a
    # constant, NULL-key lines would all hash to one reducer again.
    copies = F.sequence(zero, F.lit(buckets - 1).cast("bigint"))
    one = F.array(zero)
    salted_dim = dim.withColumn("__salt", F.explode(F.when(k.isin(list(hot)), copies).otherwise(one) if hot else one))
    joined = salted_fact.join(salted_dim.hint("shuffle_merge"), [key, "__salt"], how)
    return joined.drop("__salt")


# Most pieces one hot key is cut into.
MAX_SALT_BUCKETS = 1024


def salt_buckets(top_share: float, share: float) -> int:
    """Enough buckets to cut the hottest key into pieces of about ``share``
    of the lines each (at least 8, so NULL keys spread too)."""
    if share <= 0:
        return 8
    return int(min(MAX_SALT_BUCKETS, max(8, -(-top_share // share))))


def split_rows(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Disjoint halves ``(matching, rest)``; ``predicate`` must never be NULL."""
    return df.where(predicate), df.where(~predicate)


def distinct_with_counts(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """One row per distinct full row (NULL equal to NULL) with its multiplicity.

    Grouping makes ``-0.0`` and ``0.0`` one key and Spark hands the key back
    as ``0.0``; floating columns therefore return the group's smallest
    original value, so a ``-0.0`` that was landed stays ``-0.0``."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))}
    keys = [quoted(c).alias(f"__key{i}") if c in floats else quoted(c) for i, c in enumerate(df.columns)]
    kept = [F.min(quoted(c)).alias(c) for c in df.columns if c in floats]
    grouped = df.groupBy(*keys).agg(*kept, F.count(F.lit(1)).alias(count_name))
    return grouped.select(*[quoted(c) for c in df.columns], count_name)


def labelled_union(parts: Sequence[tuple[dict[str, object], DataFrame]]) -> DataFrame:
    """``UNION ALL`` of frames, each prefixed with literal label columns."""
    framed = [
        df.select(*[F.lit(v).alias(k) for k, v in labels.items()], "*") for labels, df in parts
    ]
    out = framed[0]
    for part in framed[1:]:
        out = out.unionByName(part)
    return out


def surplus_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``(surplus)``: row count minus distinct key tuples, NULL a value.

    Computed as ``sum(count - 1)`` over a group-by, which pre-aggregates on the
    map side and so is safe when one key tuple holds most rows."""
    counts = df.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus"))
