"""Streaming jobs over order-line files written here, with restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from ledgerlake import streaming
from ledgerlake.plans import model
from ledgerlake.plans.incremental import resolve_versions
from ledgerlake.sources.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from ledgerlake.streaming.source import ORDER_LINE_SCHEMA

UTC = dt.timezone.utc


def line(row_id, order_date, load_day, profit, customer="CU-1", month=1):
    return (
        row_id,
        f"O-{row_id}",
        order_date,
        order_date,
        "Same Day",
        customer,
        "P-1",
        1,
        10.0,
        0.0,
        profit,
        "f.json",
        dt.datetime(2016, month, load_day, 12, tzinfo=UTC),
    )


def land(spark, folder, rows):
    spark.createDataFrame(rows, ORDER_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_running_year_totals_survive_a_restart(spark, scratch):
    incoming = os.path.join(scratch, "in")
    target = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    first = [line(1, "1/1/2016", 2, 1.005), line(2, "bad", 2, 2.0)]
    second = [line(3, "5/1/2015", 3, -1.0), line(4, "1/1/2016", 3, None)]
    land(spark, incoming, first)
    streaming.run_profit_by_year(streaming.order_line_stream(spark, incoming), target, ck)
    land(spark, incoming, second)
    streaming.run_profit_by_year(streaming.order_line_stream(spark, incoming), target, ck)
    streaming.run_profit_by_year(streaming.order_line_stream(spark, incoming), target, ck)
    got = {r.year: (r.line_count, r.total_profit) for r in streaming.read_profit_by_year(spark, target).collect()}
    assert got == {2016: (2, 1.01), None: (1, 2.0), 2015: (1, -1.0)}


@pytest.mark.parametrize("broadcast", [True, False])
def test_fact_stream_equals_batch_fact(spark, scratch, monkeypatch, broadcast):
    if not broadcast:
        from ledgerlake.operators import relational

        monkeypatch.setattr(relational, "BROADCAST_ROW_LIMIT", 0)
    incoming = os.path.join(scratch, "in")
    target = os.path.join(scratch, "fact")
    ck = os.path.join(scratch, "ck")
    # Customer rows made up for the test.
    sheet = spark.createDataFrame([("CU-1", "Ann") + (None,) * 9], ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    cat = spark.createDataFrame(
        [("P-1", "Furniture", "Chairs", "Chair", "A", "1")], ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)
    )
    dim_c, dim_p = model.dim_customer(sheet), model.dim_product(cat)
    rows = [line(1, "1/1/2016", 2, 1.0), line(2, "1/1/2015", 2, 2.0, "cu-1"), line(3, "x", 3, 3.0)]
    land(spark, incoming, rows[:2])
    streaming.run_fact_enrichment(streaming.order_line_stream(spark, incoming), dim_c, dim_p, target, ck)
    land(spark, incoming, rows[2:])
    streaming.run_fact_enrichment(streaming.order_line_stream(spark, incoming), dim_c, dim_p, target, ck)
    streamed = sorted(tuple(r) for r in streaming.read_fact(spark, target).collect())
    batch = model.fact_order(model.raw_orders(spark.createDataFrame(rows, ORDER_LINE_SCHEMA)), dim_c, dim_p)
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_daily_watermark_drops_late_rows_whatever_the_batching(spark, scratch):
    rows = [
        line(1, "1/3/2016", 1, 1.0, month=3),   # load day 1: max order date 1 March
        line(2, "20/1/2016", 2, 5.0, month=3),  # day 2: watermark 31 Jan -> late
        line(3, "31/1/2016", 2, 7.0, month=3),  # exactly the watermark -> kept
        line(4, "10/3/2016", 2, 2.0, month=3),
        line(5, "5/2/2016", 3, 3.0, month=3),   # day 3: watermark 9 Feb -> late
    ]
    results = []
    for cut in ([rows], [rows[:1], rows[1:3], rows[3:]]):
        folder = os.path.join(scratch, f"run{len(results)}")
        incoming = os.path.join(folder, "in")
        for part in cut:
            land(spark, incoming, part)
        _, writer = streaming.run_daily_profit_watermark(
            streaming.order_line_stream(spark, incoming, max_files_per_trigger=1),
            os.path.join(folder, "state"),
            os.path.join(folder, "ck"),
        )
        results.append(sorted(tuple(r) for r in writer.result(spark).collect()))
    assert results[0] == results[1]
    emitted = sorted(r.order_day for r in writer.emitted(spark).collect())
    # After the last load day the watermark is 10 March - 30 days = 9 February.
    assert emitted == [dt.date(2016, 1, 20), dt.date(2016, 1, 31), dt.date(2016, 2, 5)]
    got = {r[0]: r[1:] for r in results[0]}
    assert got[dt.date(2016, 1, 20)] == (0, None, 1)
    assert got[dt.date(2016, 1, 31)] == (1, 7.0, 0)
    assert got[dt.date(2016, 2, 5)] == (0, None, 1)
    assert got[dt.date(2016, 3, 10)] == (1, 2.0, 0)


def test_streaming_merge_matches_batch_resolution(spark, scratch):
    incoming = os.path.join(scratch, "in")
    target = os.path.join(scratch, "orders")
    ck = os.path.join(scratch, "ck")
    a = line(1, "1/1/2016", 2, 1.0)
    b = line(1, "1/1/2016", 5, 2.0)
    land(spark, incoming, [a])
    streaming.run_merge(streaming.order_line_stream(spark, incoming), target, ck)
    land(spark, incoming, [b, line(2, "2/1/2016", 5, 3.0)])
    streaming.run_merge(streaming.order_line_stream(spark, incoming), target, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(target).drop("order_month").collect())
    want = sorted(tuple(r) for r in resolve_versions(spark.createDataFrame([a, b, line(2, "2/1/2016", 5, 3.0)], ORDER_LINE_SCHEMA)).collect())
    assert got == want


def test_streams_spread_the_keys_known_to_be_hot(spark, scratch, monkeypatch):
    from ledgerlake.operators import relational

    monkeypatch.setattr(relational, "BROADCAST_ROW_LIMIT", 0)
    # Customer rows made up for the test.
    sheet = spark.createDataFrame([("CU-1", "Ann") + (None,) * 9], ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    cat = spark.createDataFrame([("P-1",) + (None,) * 5], ", ".join(f"{c} string" for c in PRODUCT_COLUMNS))
    lines = spark.createDataFrame([line(i, "1/1/2016", 2, 1.0, None if i % 2 else "CU-1") for i in range(400)], ORDER_LINE_SCHEMA)
    folder = os.path.join(scratch, "dimensions")
    fixed = streaming.store_dimensions(spark, folder, model.dim_customer(sheet), model.dim_product(cat), lines)
    assert fixed.hot == {"customer_id": {"CU-1": 0.5}, "product_id": {"P-1": 1.0}}

    incoming, seen = os.path.join(scratch, "in"), []
    lines.write.parquet(incoming)
    customers = fixed.customers.select("customer_id", "customer_name")
    stream = relational.join_dimension(
        streaming.order_line_stream(spark, incoming), customers, "customer_id", hot=fixed.hot["customer_id"]
    )

    def keep(batch, batch_id):
        seen.extend(batch.withColumn("task", F.spark_partition_id()).select("task", "customer_name").collect())

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", os.path.join(scratch, "ck"))
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for name in ("Ann", None):
        tasks = [r.task for r in seen if r.customer_name == name]
        assert len(tasks) == 200 and len(set(tasks)) > 2
