"""Planning of bulk asset downloads from image manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.functions.names import hashed_jpg, image_name
from deedline.functions.text import strip_ws
from deedline.operators.relational import balanced_batches, pending_work
from deedline.sources.tables import Tables


def distinct_assets(manifest: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty image URLs."""
    u = strip_ws("image_url")
    return manifest.select(u.alias("image_url")).filter(F.length("image_url") > 0).distinct()


def unique_names(assets: DataFrame) -> DataFrame:
    """File names: from ``img=…`` or the last path segment; a name that is not ``.jpg``
    becomes the URL's SHA-256 + ``.jpg``; among URLs sharing a name the smallest
    URL keeps it and the others get the hash name."""
    raw = image_name("image_url")
    named = assets.withColumn("_name", F.when(F.lower(raw).endswith(".jpg"), raw).otherwise(hashed_jpg("image_url")))
    # The smallest URL per name comes from a partial aggregate (a name shared by very many
    # URLs is combined map-side), joined back on the name; adaptive execution splits a
    # hot name's partition of the join.
    firsts = named.groupBy("_name").agg(F.min("image_url").alias("_first"))
    joined = named.join(firsts, "_name")
    keep = F.col("image_url") == F.col("_first")
    return joined.select("image_url", F.when(keep, F.col("_name")).otherwise(hashed_jpg("image_url")).alias("file_name"))


def plan_downloads(manifest: DataFrame, ledger: DataFrame, n_batches: int = 20) -> DataFrame:
    """Distinct manifest URLs not in the ledger, each with a unique name and a batch."""
    done = ledger.select(strip_ws("entry").alias("entry")).filter(F.length("entry") > 0)
    todo = pending_work(distinct_assets(manifest), done, "image_url", "entry")
    return balanced_batches(unique_names(todo), n_batches, ["image_url"]).select("image_url", "file_name", "batch")


def asset_download_plan(spark: SparkSession, root: str, n_batches: int = 20) -> DataFrame:
    """The image download plan from the manifests and the asset ledger."""
    t = Tables(spark, root)
    ledger = t.ledger_lines.filter(F.col("ledger").startswith("assets_"))
    return plan_downloads(t.asset_rows, ledger, n_batches)
