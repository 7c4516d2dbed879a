"""Intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.sources.tables import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under ``spark.checkpoint.dir``.

    Later steps read the stored rows, so a lost executor costs only its own
    tasks, and an iterative job's plan doesn't grow."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint(eager=True)
