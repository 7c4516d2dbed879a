"""Not-modified captures in web archives, resolved to the page they repeat.

A server that answers "304 Not Modified" sends headers but no page.  Such a
revisit stands for the latest full response that the archive took earlier from
the same address, if the validators (ETag, Last-Modified) agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or a single connection; a 304 answer
# doesn't change them in the stored response.
KEPT_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Captures of one address are searched in slices of this many seconds, so an
# address with very many captures is spread over tasks.
SLICE_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port, fragment and final
    slash, its host in lower case; NULL without a host."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\d*\.", ""), r"\.?(:80|:443)?$", "")
    rest = F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1)
    rest = F.regexp_replace(F.regexp_replace(rest, r"\s+$", ""), r"/+(?=\?|$)", "")
    return F.when(host != "", F.concat(host, rest))


def _sorted_headers(headers: Column) -> Column:
    """Header names in lower case with their values, in order of names; the
    last of equal names counts."""
    lower = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.array_sort(F.coalesce(lower, F.array().cast("array<struct<key:string,value:string>>")))


def _header(entries: Column, name: str) -> Column:
    return F.try_element_at(F.filter(entries, lambda e: (e["key"] == name) & e["value"].isNotNull()), F.lit(-1))["value"]


def resolved_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit in ``records`` (``record_id``, ``url``, ``fetched_at``,
    ``is_revisit``, ``headers`` as a map): its own id, ``canonical_url`` and
    time, ``response_id`` of the response it stands for, ``status`` and the
    merged ``headers``.

    ``status`` is ``resolved`` when a validator agrees and none differs,
    ``unchecked`` when both sides share no validator, ``changed`` when one
    differs (no response is given then) and ``missing`` without an earlier
    response.  Of responses with the same time the largest id counts, and a
    response as old as the revisit isn't earlier.  A NULL address or time
    gives ``missing``; repeated revisits give a row each.
    """
    time = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    rows = records.select(
        "record_id",
        F.coalesce(F.col("is_revisit"), F.lit(False)).alias("is_revisit"),
        canonical_url(F.col("url")).alias("canonical_url"),
        "fetched_at",
        time.alias("time"),
        _sorted_headers(F.col("headers")).alias("entries"),
    )
    placed = F.col("canonical_url").isNotNull() & F.col("time").isNotNull()
    rows = rows.withColumn("slice", F.floor(F.col("time") / (SLICE_SECONDS * 1_000_000)))
    full = F.when(~F.col("is_revisit"), F.struct("time", "record_id", "entries"))
    known = rows.where(placed)
    # The latest response of every slice, and of all slices before it.
    ends = known.groupBy("canonical_url", "slice").agg(F.max(full).alias("end"))
    past = Window.partitionBy("canonical_url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("canonical_url", "slice", F.max("end").over(past).alias("carried"))
    earlier = Window.partitionBy("canonical_url", "slice").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        known.withColumn("own", F.max(full).over(earlier))
        .where("is_revisit")
        .join(carried, ["canonical_url", "slice"])
        .withColumn("response", F.coalesce("own", "carried"))
        .select("record_id", "canonical_url", "fetched_at", "entries", "response")
    )
    lost = rows.where(F.col("is_revisit") & ~placed).select(
        "record_id",
        "canonical_url",
        "fetched_at",
        "entries",
        F.lit(None).cast(found.schema["response"].dataType).alias("response"),
    )
    agree, differ = F.lit(False), F.lit(False)
    for name in ("etag", "last-modified"):
        ours, theirs = (
            F.regexp_replace(_header(F.col(side), name), r"^\s*W/|^\s+|\s+$", "") for side in ("entries", "response.entries")
        )
        agree = agree | F.coalesce(ours == theirs, F.lit(False))
        differ = differ | F.coalesce(ours != theirs, F.lit(False))
    status = (
        F.when(F.col("response").isNull(), "missing")
        .when(differ, "changed")
        .when(agree, "resolved")
        .otherwise("unchecked")
    )
    usable = F.col("status").isin("resolved", "unchecked")
    new = F.filter("entries", lambda e: ~e["key"].isin(*KEPT_HEADERS))
    names = F.transform(new, lambda e: e["key"])
    stored = F.filter("response.entries", lambda e: ~F.array_contains(F.col("names"), e["key"]))
    merged = F.when(usable, F.concat("stored", "new")).otherwise(F.col("entries"))
    # A header that came twice keeps its last value.
    keys = F.array_distinct(F.transform("merged", lambda e: e["key"]))
    last = F.transform("keys", lambda k: F.try_element_at(F.filter("merged", lambda e: e["key"] == k), F.lit(-1))["value"])
    return (
        found.unionByName(lost)
        .withColumn("status", status)
        .withColumns({"new": new, "names": names})
        .withColumn("stored", stored)
        .withColumn("merged", merged)
        .withColumn("keys", keys)
        .select(
            "record_id",
            "canonical_url",
            "fetched_at",
            F.when(usable, F.col("response.record_id")).alias("response_id"),
            "status",
            F.map_from_arrays("keys", last).alias("headers"),
        )
    )
