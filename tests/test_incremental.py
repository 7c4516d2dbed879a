"""Upserts, replays, resumes and partition-scoped rewrites on small rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import incremental
from ledgerlake.plans.incremental import (
    apply_batches,
    dedup_redelivered_lines,
    latest_line_versions,
    merge_order_lines,
)
from ledgerlake.sources.tables import overwrite_partitions, write_table
from ledgerlake.streaming.source import ORDER_LINE_SCHEMA

UTC = dt.timezone.utc


def line(row_id, order_id, day, loaded, profit, source="f.json", order_date=None):
    return (
        row_id,
        order_id,
        order_date or f"{day}/1/2016",
        f"{day}/1/2016",
        "Same Day",
        "CU-1",
        "P-1",
        1,
        10.0,
        0.0,
        profit,
        source,
        dt.datetime(2016, 1, loaded, 12, tzinfo=UTC),
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_counts_copies(spark):
    a = line(1, "O-1", 2, 3, 1.0)
    fixed = line(1, "O-1", 2, 9, 2.0, "corrections-1.json")
    got = {(r.profit, r.copies) for r in dedup_redelivered_lines(frame(spark, [a, a, fixed])).collect()}
    assert got == {(1.0, 2), (2.0, 1)}


def test_latest_versions_skip_null_row_ids(spark):
    from pyspark.sql import Observation

    rows = [line(1, "O-1", 2, 3, 1.0), line(1, "O-1", 2, 9, 2.0), line(None, "O-2", 2, 3, 5.0)]
    obs = Observation("left_out")
    got = latest_line_versions(frame(spark, rows), obs).collect()
    assert [(r.row_id, r.profit, r.versions) for r in got] == [(1, 2.0, 2)]
    assert obs.get["null_row_id"] == 1


def test_merge_is_idempotent_and_latest_wins(spark, scratch):
    target = os.path.join(scratch, "orders")
    first = frame(spark, [line(1, "O-1", 2, 3, 1.0), line(2, "O-1", 2, 3, 1.5), line(3, None, 2, 3, 9.0)])
    second = frame(spark, [line(1, "O-1", 2, 9, 2.0), line(4, "O-3", 20, 9, 4.0), line(3, None, 2, 3, 9.0)])
    merge_order_lines(spark, target, first)
    merge_order_lines(spark, target, second)
    state = rows_of(spark.read.parquet(target).drop("order_month"))
    merge_order_lines(spark, target, second)
    merge_order_lines(spark, target, first)  # an older batch replayed late
    assert rows_of(spark.read.parquet(target).drop("order_month")) == state
    profits = {(r.row_id, r.profit) for r in spark.read.parquet(target).collect()}
    assert profits == {(1, 2.0), (2, 1.5), (3, 9.0), (4, 4.0)}


def test_merge_rewrites_only_touched_months(spark, scratch):
    target = os.path.join(scratch, "orders")
    jan = line(1, "O-1", 2, 3, 1.0)
    march = line(2, "O-2", 2, 3, 1.0, order_date="2/3/2016")
    merge_order_lines(spark, target, frame(spark, [jan, march]))
    march_files = sorted(glob.glob(os.path.join(target, "order_month=2016-03", "*.parquet")))
    stamps = [os.path.getmtime(f) for f in march_files]
    merge_order_lines(spark, target, frame(spark, [line(1, "O-1", 2, 9, 3.0)]))
    assert sorted(glob.glob(os.path.join(target, "order_month=2016-03", "*.parquet"))) == march_files
    assert [os.path.getmtime(f) for f in march_files] == stamps
    assert {r.profit for r in spark.read.parquet(target).where(F.col("row_id") == 1).collect()} == {3.0}


def test_apply_batches_resumes_after_a_stop(spark, scratch):
    rows = [line(1, "O-1", 2, 3, 1.0), line(1, "O-1", 2, 5, 2.0), line(2, "O-2", 4, 5, 1.0), line(1, "O-1", 2, 7, 3.0)]
    lines = frame(spark, rows)
    clean = rows_of(apply_batches(spark, lines, os.path.join(scratch, "clean")))
    # A stopped run: only the first load day was applied.
    stopped = os.path.join(scratch, "stopped")
    apply_batches(spark, lines.where(F.col("loaded_at") < dt.datetime(2016, 1, 4, tzinfo=UTC)), stopped)
    assert rows_of(apply_batches(spark, lines, stopped)) == clean
    assert rows_of(apply_batches(spark, lines, stopped)) == clean
    assert {r.profit for r in spark.read.parquet(os.path.join(stopped, "orders_current")).where("row_id = 1").collect()} == {3.0}


def test_year_refresh_leaves_untouched_partitions_alone(spark, scratch):
    from conftest import scale_dir
    from ledgerlake.plans.incremental import _fact_for, refresh_fact_years
    from ledgerlake.sources.tables import load_sources

    sources = load_sources(spark, scale_dir("sf0.01"))
    cutoff = dt.datetime(2018, 1, 1, tzinfo=UTC)
    target = os.path.join(scratch, "fact_order")
    early = sources.order_lines.where(F.col("loaded_at") < F.lit(cutoff))
    _fact_for(sources, early).write.mode("overwrite").partitionBy("year").parquet(target)

    def files():
        out = {}
        for folder in sorted(glob.glob(os.path.join(target, "year=*"))):
            out[os.path.basename(folder)] = sorted(
                (os.path.basename(f), os.path.getmtime(f)) for f in glob.glob(os.path.join(folder, "*.parquet"))
            )
        return out

    before = files()
    touched = refresh_fact_years(spark, sources, target, cutoff)
    after = files()
    assert touched
    untouched = [y for y in before if y.removeprefix("year=") not in {str(t) for t in touched} and y != "year=__HIVE_DEFAULT_PARTITION__"]
    assert untouched
    for y in untouched:
        assert after[y] == before[y]
    full = _fact_for(sources, sources.order_lines)
    stored = spark.read.parquet(target).select(*full.columns)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_lines_without_load_time_are_kept(spark, scratch):
    undated = list(line(5, "O-5", 2, 3, 7.0))
    undated[-1] = None
    lines = frame(spark, [tuple(undated), line(1, "O-1", 2, 3, 1.0)])
    got = {r.row_id for r in apply_batches(spark, lines, scratch).collect()}
    assert got == {1, 5}


def test_correction_that_empties_a_month_leaves_no_old_version(spark, scratch):
    target = os.path.join(scratch, "orders")
    first = frame(spark, [line(1, "O-1", 2, 3, 1.0), line(2, "O-2", 2, 3, 1.0, order_date="5/3/2016")])
    moved = frame(spark, [line(1, "O-1", 2, 9, 2.0, order_date="7/3/2016")])
    merge_order_lines(spark, target, first)
    for batch in (moved, moved, first):
        merge_order_lines(spark, target, batch)
        stored = spark.read.parquet(target)
        assert sorted((r.row_id, r.profit, r.order_month) for r in stored.collect()) == [(1, 2.0, "2016-03"), (2, 1.0, "2016-03")]


def test_lines_landing_after_their_day_was_applied_are_loaded(spark, scratch):
    early = [line(1, "O-1", 2, 3, 1.0)]
    late = [*early, line(2, "O-2", 2, 3, 4.0), line(3, "O-3", 2, 20, 5.0)]
    for days in (1, 366):
        folder = os.path.join(scratch, str(days))
        apply_batches(spark, frame(spark, early), folder, days_per_merge=days)
        for _ in range(2):
            got = apply_batches(spark, frame(spark, late), folder, days_per_merge=days)
            assert sorted(r.row_id for r in got.collect()) == [1, 2, 3]


def test_redelivered_lines_are_dealt_out_before_they_are_gathered(spark):
    lines = frame(spark, [line(1, "A", 1, 2, 1.0)] * 3 + [line(1, None, 1, 2, 1.0)])
    found = dedup_redelivered_lines(lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange ")
    assert sorted(row.copies for row in found.collect()) == [1, 3]


def test_a_partition_is_written_by_few_tasks(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).withColumn("year", (F.col("id") % 2 + 2016).cast("int"))
    assert write_table(rows, str(tmp_path), "lines", "year") == 800
    for year in (2016, 2017):
        assert len(glob.glob(f"{tmp_path}/lines/year={year}/*.parquet")) == 1


@pytest.mark.parametrize("replace", [False, True])
def test_one_input_split_of_a_partition_is_shared_by_several_tasks(spark, tmp_path, replace):
    rows = spark.range(0, 20000, 1, 1).withColumn("year", F.lit(2016))
    limits = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    for limit in limits:
        spark.conf.set(limit, "8k")
    try:
        if replace:
            overwrite_partitions(rows, f"{tmp_path}/lines", "year", [2016])
        else:
            write_table(rows, str(tmp_path), "lines", "year")
    finally:
        for limit in limits:
            spark.conf.unset(limit)
    assert len(glob.glob(f"{tmp_path}/lines/year=2016/*.parquet")) > 1
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 20000


def test_new_lines_leave_the_files_of_their_month_alone(spark, scratch):
    target = os.path.join(scratch, "orders")
    merge_order_lines(spark, target, frame(spark, [line(1, "O-1", 2, 3, 1.0), line(None, "O-2", 2, 3, 1.0)]))
    month = os.path.join(target, "order_month=2016-01", "*.parquet")
    before = set(glob.glob(month))
    new = frame(spark, [line(2, "O-1", 2, 9, 2.0), line(None, "O-3", 2, 9, 1.0)])
    assert merge_order_lines(spark, target, new) == {"2016-01"}
    assert before < set(glob.glob(month))
    # Lines that lack a part of their key are added once, too.
    merge_order_lines(spark, target, frame(spark, [line(None, "O-2", 2, 3, 1.0), line(None, "O-3", 2, 9, 5.0)]))
    merge_order_lines(spark, target, new)
    stored = spark.read.parquet(target).collect()
    assert sorted((r.order_id, r.profit) for r in stored) == [("O-1", 1.0), ("O-1", 2.0), ("O-2", 1.0), ("O-3", 1.0), ("O-3", 5.0)]


def test_a_merge_stopped_after_its_keys_were_noted_is_repeated(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "orders")
    merge_order_lines(spark, target, frame(spark, [line(1, "O-1", 2, 3, 1.0)]))
    batch = frame(spark, [line(1, "O-1", 2, 9, 2.0), line(2, "O-2", 2, 9, 3.0)])

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_add_lines", stop)
        with pytest.raises(InterruptedError):
            merge_order_lines(spark, target, batch)
    for _ in range(2):
        merge_order_lines(spark, target, batch)
        assert sorted((r.row_id, r.profit) for r in spark.read.parquet(target).collect()) == [(1, 2.0), (2, 3.0)]
