"""Every job that has a DuckDB statement of its result is compared with it, row for
row, on a regular store copy and on the copy with nulls, repeats and odd values."""

from __future__ import annotations

import pytest
from compare import diff
from conftest import duck, store

from deedline.catalog import JOBS
from deedline.plans import result_sql, result_sql_names

NAMES = result_sql_names()


def test_every_statement_names_a_job():
    assert NAMES and set(NAMES) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_equals_its_statement(spark, name, folder):
    root = store(folder)
    got = JOBS[name](spark, root).toPandas()
    want = duck(root).execute(result_sql(name)).fetchdf()
    report = diff(got, want)
    assert report == "", f"{name} on {folder}:\n{report}"
