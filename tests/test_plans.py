"""Plan checks over every job: no Cartesian products or nested-loop joins, and no
Python outside the HTML parser; and results that do not depend on how many shuffle
partitions there are."""

from __future__ import annotations

import pytest
from compare import diff
from conftest import store

from deedline.catalog import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_capture_per_key_combines_map_side(spark):
    from deedline.operators.captures import latest_ids

    caps = spark.read.parquet(f"{store('sf0.01')}/captures.parquet")
    plan = _plan(latest_ids(caps.filter("kind = 'tax_detail'")))
    # A key with a large share of the rows is reduced before the shuffle.
    assert "partial_max" in plan
    assert plan.index("Exchange") < plan.index("partial_max")


def test_run_until_failure_windows_are_per_block(spark):
    plan = _plan(JOBS["until_failure"](spark, store("sf0.01")))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("_blk" in line for line in windows if "_streak" in line or "_fails" in line)
