"""Corpus jobs: each takes a Spark session and the folder holding the tables
``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet, and returns
the job's whole result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    bpe,
    collocations,
    contamination,
    disclosure,
    near_duplicates,
    packing,
    quality_ranking,
    quality_rules,
    site_style,
    toxicity,
    url_rules,
)
from ledgerlake.llm.storage import settled
from ledgerlake.sources.tables import read_source

URL_RULES = [
    url_rules.UrlRule("com", "/", "allow"),
    url_rules.UrlRule("example.com", "/en/", "block"),
    url_rules.UrlRule("www.example.com", "/en/", "allow"),
    url_rules.UrlRule("net", "/es/", "block"),
    url_rules.UrlRule("net", "/fr/", "block"),
]


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_test_fold() -> Column:
    """The fifth of the documents that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = read_source(spark, source_dir, "documents")
    model = toxicity.fit_severity(docs, read_source(spark, source_dir, "labels"))
    return toxicity.severity(docs, model)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    docs = read_source(spark, source_dir, "documents")
    return contamination.contained_items(docs, read_source(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document under a shingle similarity of 85 %."""
    return near_duplicates.near_duplicates(read_source(spark, source_dir, "documents"), percent=85)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL.  The number in a URL's path names the
    document that the page shows; its labels tell good URLs from bad."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_source(spark, source_dir, "labels").select("doc_id", F.coalesce(bad, F.lit(False)).alias("bad"))
    shown = F.regexp_extract(url_rules.path_of(F.col("url")), r"^/[^/]*/([0-9]{1,18})(?![0-9])", 1)
    labelled = pages.withColumn("doc_id", shown.try_cast("long"))
    mined = settled(url_rules.mine_rules(labelled.join(labels, "doc_id").select("url", "bad")))
    return url_rules.judged_urls(pages, URL_RULES, mined)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of the text
    decoded from them."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return bpe.with_round_trip(docs, tokenizer_file()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the fixed limits
    and the learned rules."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    found = settled(quality_rules.with_statistics(docs))
    labels = read_source(spark, source_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("poor"))
    rules = quality_rules.learn_rules(found.join(labels, "doc_id"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality_rules.verdict(rules).isNull()).alias("kept"),
        quality_rules.verdict(rules).alias("rule"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url", "html")
    return site_style.with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned outside the test fold."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    rows = settled(quality_ranking.with_features(docs, drop_text=True))
    labels = read_source(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_ranking.fit_ranking(rows.join(labels.where(~in_test_fold()), "doc_id"))
    scored = rows.select("doc_id", in_test_fold().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.ACCEPT).cast("int"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a hash of the places
    found by pattern, and all places with the words that disclose them."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    marked = disclosure.with_private_spans(docs).select("doc_id", "spans")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*disclosure.KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return marked.select(
        "doc_id",
        *map(count, disclosure.KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens, seated in few sequences of 1,024."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return packing.packed_sequences(bpe.with_token_ids(docs, tokenizer_file()), capacity=1024, end_id=2)


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract the most."""
    return collocations.collocations(read_source(spark, source_dir, "documents"), top=2000)
