"""Spark settings the jobs are designed around, for building a session.

The library never changes settings of a session it is given; these are the
values to start a production session with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(total_cores: int) -> dict[str, str]:
    """Adaptive execution with skew splitting and partition coalescing,
    shuffle partitions at a few per core, and 256 MB input and shuffle
    targets so tasks stay well inside executor memory."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }


def configured(builder: SparkSession.Builder, total_cores: int) -> SparkSession.Builder:
    """``builder`` with :func:`recommended_settings` applied."""
    for key, value in recommended_settings(total_cores).items():
        builder = builder.config(key, value)
    return builder
