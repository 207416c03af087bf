"""HTML, XML and text jobs compared with plain-Python statements of the same result
(``brute.py``) on a regular store copy and on the copy with odd rows."""

from __future__ import annotations

import pandas as pd
import pytest
from compare import diff
from conftest import store

import brute as B
from deedline.catalog import JOBS

# Jobs that also read the geocoded points.
WITH_POINTS = {
    "sales_within_radius": B.sales_within_radius,
    "sales_in_neighborhood": B.sales_in_neighborhood,
}

_captures: dict[str, pd.DataFrame] = {}


def captures(folder: str) -> pd.DataFrame:
    if folder not in _captures:
        _captures[folder] = pd.read_parquet(f"{store(folder)}/captures.parquet")
    return _captures[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_POINTS))
def test_neighbour_job_equals_brute_force(spark, name, folder):
    points = pd.read_parquet(f"{store(folder)}/parcel_points.parquet")
    got = JOBS[name](spark, store(folder)).toPandas()
    want = WITH_POINTS[name](points, captures(folder))
    report = diff(got, want)
    assert report == "", f"{name} on {folder}:\n{report}"
