"""Landing-file validation and column discovery agree with a brute-force
reading of every landed file by Python's json and csv modules."""

from __future__ import annotations

import csv
import io
import json
import re

import pyarrow.parquet as pq
import pytest

from conftest import scale_dir
from ledgerlake.sources.landing import PRODUCT_HEADER, infer_landing_columns, validate_landing_files
from ledgerlake.sources.schemas import ORDERS_SOURCE_SCHEMA
from ledgerlake.sources.tables import read_source

LONG = {"Row ID", "Quantity"}
DOUBLE = {"Price", "Discount", "Profit"}


def _bad_value(name, value):
    if value is None:
        return False
    if name in LONG:
        return not (isinstance(value, int) and not isinstance(value, bool))
    if name in DOUBLE:
        return not (isinstance(value, (int, float)) and not isinstance(value, bool))
    return not isinstance(value, str)


def expected_verdict(fmt, content):
    if fmt == "json":
        try:
            doc = json.loads(content)
        except ValueError:
            doc = None
        if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
            return False, 0, 0, None, "rejected"
        names = [f.name for f in ORDERS_SOURCE_SCHEMA.fields]
        bad = 0
        for obj in doc:
            bad += sum(_bad_value(k, obj[k]) for k in names if k in obj)
            bad += any(k not in obj for k in names)
        return True, len(doc), bad, None, "warn" if bad else "ok"
    lines = re.split(r"\r?\n", content)
    header = next(csv.reader(io.StringIO(lines[0])))
    data = [line for line in lines[1:] if line != ""]
    bad = sum(len(next(csv.reader(io.StringIO(line)))) != 6 for line in data)
    ok = header == PRODUCT_HEADER
    return True, len(data), bad, ok, "warn" if bad or not ok else "ok"


def expected_columns(fmt, content):
    if fmt == "csv":
        header = next(csv.reader(io.StringIO(re.split(r"\r?\n", content)[0])))
        return {(name, i + 1) for i, name in enumerate(header)}
    try:
        doc = json.loads(content)
    except ValueError:
        return {(None, None)}
    if not isinstance(doc, list) or not all(isinstance(o, dict) for o in doc):
        return {(None, None)}
    return {(k, None) for o in doc for k in o}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_validation_matches_python(spark, scale):
    folder = scale_dir(scale)
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    landing = read_source(spark, folder, "landing_files")
    got = {r.path: (r.parses, r.records, r.bad_values, r.header_ok, r.status) for r in validate_landing_files(landing).collect()}
    want = {f["path"]: expected_verdict(f["format"], f["content"]) for f in files}
    assert got == want
    cols = {}
    for r in infer_landing_columns(landing).collect():
        cols.setdefault(r.path, set()).add((r.column_name, r.position))
    assert cols == {f["path"]: expected_columns(f["format"], f["content"]) for f in files}
