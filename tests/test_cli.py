"""The command line runs a job and writes its result to a new path."""

from __future__ import annotations

import os

import pytest

from conftest import scale_dir
from ledgerlake.cli import job_names, main


def test_cli_writes_result(spark, scratch):
    out = os.path.join(scratch, "profit_by_year")
    assert main(["profit_by_year", scale_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["profit_by_year", scale_dir("sf0.001"), "--output", out])


def test_cli_lists_jobs():
    names = job_names()
    assert "full_refresh" in names and "profit_by_year" in names and "sales_model" not in names
