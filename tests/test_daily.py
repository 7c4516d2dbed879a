"""The model kept current day by day equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from ledgerlake.plans import daily, history, incremental, model
from ledgerlake.plans.daily import DailyModel
from ledgerlake.sources.tables import load_sources, read_source, read_table

UTC = dt.timezone.utc


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def full_rebuild(sources, workbooks):
    versions = history.customer_history(history.customer_snapshots(workbooks))
    customers = versions.where("is_current")
    orders = model.raw_orders(incremental.resolve_versions(sources.order_lines))
    return model.fact_order(orders, customers, model.dim_product(sources.product_catalog))


@pytest.fixture(scope="module")
def feed(spark):
    source = scale_dir("sf0.001")
    return load_sources(spark, source), read_source(spark, source, "customer_workbooks")


def until(feed, moment):
    """What had arrived by a moment."""
    sources, books = feed
    lines = sources.order_lines.where(F.col("loaded_at") < F.lit(moment))
    early = type(sources)(lines, sources.customer_sheet, sources.product_catalog)
    return early, books.where(F.col("modified_at") < F.lit(moment))


def test_days_in_several_runs_equal_a_full_rebuild(spark, feed, scratch):
    store = DailyModel(spark, scratch)
    for moment in (dt.datetime(2015, 3, 1, tzinfo=UTC), dt.datetime(2017, 1, 1, tzinfo=UTC)):
        store.apply(*until(feed, moment), days_per_run=400)
    found = store.apply(*feed, days_per_run=5000)
    fact = full_rebuild(*feed)
    assert same_rows(found, model.aggregate_profit(fact))
    assert same_rows(store.by_year("fact_order"), fact)
    assert same_rows(store.by_year("fact_order_quarantine"), model.fact_order_quarantine(fact))
    assert fact.where("customer_name IS NOT NULL").count() > 0
    files = sorted(glob.glob(os.path.join(scratch, "fact_order", "*", "*.parquet")))
    store.apply(*feed)
    assert sorted(glob.glob(os.path.join(scratch, "fact_order", "*", "*.parquet"))) == files


@pytest.mark.parametrize("step", ["overwrite_partitions", "write_table", "log_days"])
def test_a_stopped_run_is_finished_by_the_next(spark, feed, scratch, monkeypatch, step):
    store = DailyModel(spark, scratch)
    store.apply(*until(feed, dt.datetime(2016, 6, 1, tzinfo=UTC)), days_per_run=5000)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(daily, step, stop)
        with pytest.raises(InterruptedError):
            store.apply(*feed, days_per_run=5000)
    assert same_rows(store.apply(*feed, days_per_run=5000), model.aggregate_profit(full_rebuild(*feed)))
    current = incremental.resolve_versions(feed[0].order_lines).count()
    assert read_table(spark, scratch, "orders").count() == current
