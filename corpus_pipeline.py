"""Corpus pipeline: poor documents out, one of each group of near duplicates
kept, benchmark leaks out, personal data masked, and the rest tokenised.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, contamination, disclosure, near_duplicates, quality_ranking
from ledgerlake.llm.jobs import tokenizer_file
from ledgerlake.llm.storage import settled
from ledgerlake.sources.tables import new_work_dir, read_source


def accept_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    labels = read_source(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = settled(quality_ranking.with_features(docs.select("doc_id", "text"), drop_text=True))
    model = quality_ranking.fit_ranking(rows.join(labels, "doc_id"))
    accepted = quality_ranking.with_features(docs).where(model.score() >= quality_ranking.ACCEPT)
    return accepted.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_items(docs, read_source(spark, source_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask personal data and the words that disclose it."""
    masked = disclosure.sanitised(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text, their number, and the text decoded from them."""
    decoded = bpe.with_round_trip(docs.drop("n_chars"), tokenizer_file()).withColumnRenamed("decoded", "text")
    return decoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each reads what the one before it
    stored in the shared checkpoint folder."""
    docs = read_source(spark, source_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
