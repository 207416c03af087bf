"""Backfill planning jobs: id ranges, (year, sequence) grids, date windows, search
grids, pending clerk ids and finished-id ledgers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.operators import manifests as M
from deedline.operators.captures import of_kind
from deedline.operators.classify import body_contains
from deedline.operators.relational import merge_ledger as merge_sets
from deedline.operators.relational import pending_work, trimmed_entries
from deedline.sinks.files import write_ledger
from deedline.sources.tables import Tables


def id_range_manifest(spark: SparkSession, root: str, county: str = "Maplewood", lo: int = 0, hi: int = 1000) -> DataFrame:
    """Candidate document ids ``lo <= id < hi`` of a county as work items."""
    name = M.match_county(Tables(spark, root).counties, county)
    return M.id_range(spark, name, lo, hi)


def year_sequence_manifest(
    spark: SparkSession,
    root: str,
    county: str = "Pineford",
    first_year: int = 1951,
    last_year: int = 1978,
    max_seq: int = 1_000_000,
) -> DataFrame:
    """Every (year, sequence) work item of a file-number backfill."""
    name = M.match_county(Tables(spark, root).counties, county)
    return M.year_sequence_grid(spark, name, first_year, last_year, max_seq)


def date_window_manifest(
    spark: SparkSession,
    root: str,
    county: str = "Duneridge",
    origin: str = "1921-01-01",
    until: str = "2024-06-30",
    step: int = 8,
    span: int = 7,
) -> DataFrame:
    """Date windows of a date-window search backfill."""
    name = M.match_county(Tables(spark, root).counties, county)
    return M.date_windows(spark, name, origin, until, step, span)


def search_grid_manifest(
    spark: SparkSession,
    root: str,
    county: str = "Duneridge",
    origin: str = "1921-01-01",
    until: str = "2024-06-30",
    step: int = 8,
    span: int = 7,
    doc_types: Iterable[str] = ("LP", "AFF"),
) -> DataFrame:
    """One search per date window and document type."""
    windows = date_window_manifest(spark, root, county, origin, until, step, span)
    return M.search_grid(windows, doc_types)


def _finished_clerk_keys(captures: DataFrame, county: str) -> DataFrame:
    """Keys of clerk detail pages that are final: a record page or the no-record page."""
    pages = of_kind(captures, "clerk_detail").filter(
        (F.col("county") == F.lit(county)) & (F.col("status") == 200)
    )
    final = pages.filter(body_contains("docDetailRow") | body_contains("2002-302"))
    return final.select(F.col("key").alias("entry"))


def _ledger_entries(ledger_lines: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("ledger").startswith(p)
    return trimmed_entries(ledger_lines.filter(cond)).select("entry")


def official_backfill_plan(
    spark: SparkSession,
    root: str,
    county: str = "maplewood",
    lo: int = 0,
    hi: int = 1000,
    template: str = "https://clerk.{county}.example/Details/{id}",
) -> DataFrame:
    """Ids of a county's range not yet finished or failed, with their request URLs."""
    t = Tables(spark, root)
    done = _ledger_entries(t.ledger_lines, [f"{county}_finished", f"{county}_failed"]).unionByName(
        _finished_clerk_keys(t.captures, county)
    )
    ids = spark.range(lo, hi).select(F.col("id").alias("doc_id"))
    todo = pending_work(ids, done, "doc_id", "entry")
    head, _, tail = template.replace("{county}", county).partition("{id}")
    return todo.select("doc_id", F.concat(F.lit(head), F.col("doc_id").cast("string"), F.lit(tail)).alias("url"))


def merge_ledger(spark: SparkSession, root: str, county: str = "maplewood") -> DataFrame:
    """Old finished ids of a county's ledgers plus the ids the captures finished."""
    t = Tables(spark, root)
    old = _ledger_entries(t.ledger_lines, [f"{county}_finished"])
    new = _finished_clerk_keys(t.captures, county)
    return merge_sets(old, new, column="entry")


def write_merged_ledger(spark: SparkSession, root: str, path: str, county: str = "maplewood") -> DataFrame:
    """Write the merged ledger, one id per line (after the records it stands for are stored)."""
    merged = merge_ledger(spark, root, county)
    write_ledger(merged, path)
    return merged
