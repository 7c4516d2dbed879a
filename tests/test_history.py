"""Customer history, order lines with customer versions, baskets and running
totals against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from conftest import scale_dir
from ledgerlake import jobs
from ledgerlake.operators.ranking import with_running_total
from ledgerlake.plans import ingest
from ledgerlake.plans.baskets import products_bought_together
from ledgerlake.plans.history import customer_history, lines_with_customer_versions
from ledgerlake.sources.schemas import CUSTOMER_COLUMNS, ORDER_LINE_COLUMNS
from ledgerlake.sources.tables import find_table
from ledgerlake.streaming.source import ORDER_LINE_SCHEMA

START = dt.datetime(2015, 1, 1, 23, 30)


def plain_history(rows: list[tuple]) -> set[tuple]:
    """``rows``: customer id, ten values, modified_at, path, sheet row."""
    last: dict[tuple, tuple] = {}
    for row in rows:
        key = (row[0], row[11])
        if row[0] is not None and (key not in last or row[12:] > last[key][12:]):
            last[key] = row
    versions = defaultdict(list)
    for customer, when in sorted(last):
        values = last[customer, when][1:11]
        if not versions[customer] or versions[customer][-1][0] != values:
            versions[customer].append((values, when))
    out = set()
    for customer, found in versions.items():
        for i, (values, when) in enumerate(found):
            end = found[i + 1][1] if i + 1 < len(found) else None
            out.add((customer, *values, i + 1, when, end, end is None))
    return out


def test_history_equals_a_plain_loop(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(600):
        values = [rng.choice(["a", "b", None])] + [None] * 8 + [rng.choice(["x", None])]
        when = START + dt.timedelta(days=30 * rng.randrange(12))
        rows.append((rng.choice(["CU-1", "CU-1", "CU-2", "CU-3", None]), *values, when, rng.choice("pq"), len(rows)))
    schema = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS) + ", modified_at timestamp, path string, sheet_row int"
    found = customer_history(spark.createDataFrame(rows, schema))
    assert set(map(tuple, found.collect())) == plain_history(rows)
    assert found.count() == len(plain_history(rows)) > 20


def test_lines_take_the_version_of_their_order_date(spark):
    values = lambda name: (name, None, None, None, name.lower(), "US", None, "TX", None, "West")
    day = lambda n: START + dt.timedelta(days=n)
    history = [("CU-1", *values(n), i + 1, day(10 * i), None, i == 2) for i, n in enumerate(["Ann", "Bea", "Cat"])]
    schema = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
    versions = spark.createDataFrame(history, schema + ", version int, valid_from timestamp, valid_to timestamp, is_current boolean")
    dates = {
        "31/12/2014": ("Ann", False),
        "1/1/2015": ("Ann", True),
        "10/1/2015": ("Ann", True),
        "11/1/2015": ("Bea", True),
        "1/1/2020": ("Cat", True),
        "soon": (None, None),
    }
    lines = [(i, "O", d, None, None, "CU-1", "P", 1, 1.0, 0.0, 1.0, "f", START) for i, d in enumerate(dates)]
    lines += [(9, "O", "1/1/2020", None, None, c, "P", 1, 1.0, 0.0, 1.0, "f", START) for c in (None, "cu-1")]
    order_lines = spark.createDataFrame(lines, ORDER_LINE_SCHEMA).select(*ORDER_LINE_COLUMNS)
    found = lines_with_customer_versions(order_lines, versions).orderBy("row_id").collect()
    assert [(r.customer_name, r.known_then) for r in found] == [*dates.values(), (None, None), (None, None)]
    assert found[3].version == 2 and found[3].segment == "bea"


def test_pairs_of_large_baskets_are_whole(spark):
    rng = random.Random(9)
    rows = [(str(o), f"P-{rng.randrange(30)}") for o in range(200) for _ in range(rng.randrange(1, 6))]
    rows += [("all", f"P-{p}") for p in range(30)] * 2 + [(None, "P-1"), ("1", None)]
    found = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), block=7).collect()
    baskets = defaultdict(set)
    for order, product in rows:
        if order and product:
            baskets[order].add(product)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    single = Counter(product for basket in baskets.values() for product in basket)
    assert {(r.product_a, r.product_b): r.orders_together for r in found} == pairs
    for r in found:
        assert (r.orders_a, r.orders_b) == (single[r.product_a], single[r.product_b])
        assert abs(r.lift - r.orders_together * len(baskets) / (r.orders_a * r.orders_b)) < 1e-9


def test_running_total_over_many_ranges(spark):
    values = [random.Random(1).randrange(-50, 50) for _ in range(1000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(6)
    found = with_running_total(df, [F.desc("v"), F.asc("id")], "v", "rank", "so_far").collect()
    ordered = sorted(enumerate(values), key=lambda r: (-r[1], r[0]))
    total, want = 0, []
    for rank, (i, v) in enumerate(ordered, 1):
        total += v
        want.append((i, v, rank, total))
    assert sorted(map(tuple, found), key=lambda r: r[2]) == want


def test_refresh_starts_from_feed_files(spark, scratch):
    source = scale_dir("sf0.001")
    result = {r.table_name: r for r in jobs.refresh_from_landing(spark, source, scratch).collect()}
    assert len(result) == 10 and result["customers"].status == "passed"
    orders = find_table(spark, scratch, "orders")
    assert orders.columns[:2] == ["Row ID", "Order ID"] and orders.count() == result["orders"].row_count
    assert find_table(spark, scratch, "customers").columns[0] == "Customer ID"
    rejected = jobs.landing_file_validation(spark, source).where("status = 'rejected'").count()
    assert find_table(spark, scratch, "landing_quarantine").count() == rejected
    names = ingest.normalize_column_names(spark, scratch).collect()
    assert len(names) == 28 and not any(r.collides for r in names)
    assert {r.normalized_name for r in names if r.source_name == "Sub-Category"} == {"sub_category"}
