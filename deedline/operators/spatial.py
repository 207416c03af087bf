"""Neighbour joins: parcels within a distance of each other, and sales by neighbourhood.

Distance is great-circle on a sphere. Pairs are found with an equi-join on grid cells,
then filtered exactly: points are placed on the sphere as 3-D coordinates and bucketed
into cubes whose edge is the chord of the distance, so every pair within the distance
lies in the same or an adjacent cube (27 neighbours). Nothing depends on latitude or on
where the data lies, and no pair is dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedline.functions.text import strip_ws

EARTH_RADIUS_FT = 20_902_231.0


def parcel_points(points: DataFrame) -> DataFrame:
    """One point per parcel: the mean of its non-null latitudes and longitudes."""
    ok = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return ok.groupBy("parcel_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_FT) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cells(df: DataFrame, edge: float, radius: float) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    x = F.lit(radius) * F.cos(lat) * F.cos(lon)
    y = F.lit(radius) * F.cos(lat) * F.sin(lon)
    z = F.lit(radius) * F.sin(lat)
    return df.select(
        "*",
        F.floor(x / edge).alias("cx"),
        F.floor(y / edge).alias("cy"),
        F.floor(z / edge).alias("cz"),
    )


def pairs_within(points: DataFrame, distance: float, radius: float = EARTH_RADIUS_FT, others: DataFrame | None = None) -> DataFrame:
    """All ordered pairs ``(parcel_id, other_id)`` of points within ``distance`` (itself included).

    ``points`` has ``parcel_id, lat, lon``. Each point probes the 27 cubes around its
    own; the equi-join on the cube is followed by the exact distance test. ``others``, by
    default the points themselves, are what they are paired with; columns it has beyond
    those three are returned too.
    """
    chord = 2 * radius * math.sin(min(distance / (2 * radius), math.pi / 2))
    edge = max(chord, 1e-9)
    cells = _cells(points, edge, radius)
    steps = (-1, 0, 1)
    offsets = F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a in steps for b in steps for c in steps]
    )
    probe = cells.select("parcel_id", "lat", "lon", "cx", "cy", "cz", F.explode(offsets).alias("o")).select(
        "parcel_id",
        "lat",
        "lon",
        (F.col("cx") + F.col("o.dx")).alias("px"),
        (F.col("cy") + F.col("o.dy")).alias("py"),
        (F.col("cz") + F.col("o.dz")).alias("pz"),
    )
    more = [c for c in others.columns if c not in ("parcel_id", "lat", "lon")] if others is not None else []
    build = (cells if others is None else _cells(others, edge, radius)).select(
        *more,
        F.col("parcel_id").alias("other_id"),
        F.col("lat").alias("olat"),
        F.col("lon").alias("olon"),
        F.col("cx").alias("px"),
        F.col("cy").alias("py"),
        F.col("cz").alias("pz"),
    )
    joined = probe.join(build, ["px", "py", "pz"])
    near = joined.filter(haversine(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon"), radius) <= F.lit(distance))
    return near.select("parcel_id", "other_id", *more)


def sale_window(as_of: str) -> tuple[Column, Column]:
    """The three years up to ``as_of``: ``as_of - 3 years < d <= as_of``."""
    a = F.lit(as_of).cast("date")
    return F.add_months(a, -36), a


def sales_in_window(sales: DataFrame, as_of: str) -> DataFrame:
    lo, hi = sale_window(as_of)
    return sales.filter((F.col("sale_date") > lo) & (F.col("sale_date") <= hi))


def sales_within_radius(points: DataFrame, sales: DataFrame, distance: float = 1500.0, as_of: str = "2024-01-01") -> DataFrame:
    """Per parcel with a point: count and total price of the sales of parcels within the
    distance (itself included) over the three years to ``as_of``.

    Sales are summed per folio, then per point (the units of a tower share one), before
    parcels are paired. So parcels meet only points with sales in the window, and the sums
    travel with the pairs, which are added up straight after the distance test.
    """
    pts = parcel_points(points)
    per_folio = sales_in_window(sales, as_of).groupBy(F.col("folio").alias("parcel_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total")
    )
    sold = pts.join(per_folio, "parcel_id").groupBy("lat", "lon").agg(
        F.min("parcel_id").alias("parcel_id"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    per_parcel = pairs_within(pts, distance, others=sold).groupBy("parcel_id").agg(
        F.sum("n").alias("n_sales"), F.sum("total").alias("total_price")
    )
    out = pts.select("parcel_id").join(per_parcel, "parcel_id", "left")
    return out.select(
        "parcel_id",
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("total_price", F.lit(0)).cast("decimal(18,2)").alias("total_price"),
    )


def parcel_neighborhoods(points: DataFrame) -> DataFrame:
    """Each parcel's most frequent non-null neighbourhood (ties: the smallest text)."""
    named = points.filter(F.col("neighborhood").isNotNull())
    counts = named.groupBy("parcel_id", "neighborhood").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("parcel_id").agg(
        F.min_by("neighborhood", F.struct((-F.col("n")).alias("m"), F.col("neighborhood"))).alias("neighborhood")
    )


def sales_in_neighborhood(points: DataFrame, sales: DataFrame, as_of: str = "2024-01-01") -> DataFrame:
    """Per parcel: count and total price of the sales in its neighbourhood over the
    three years to ``as_of``.

    Sales are summed per neighbourhood first (a partial aggregate, so a neighbourhood
    holding a fifth of the parcels is combined map-side); the per-neighbourhood totals
    are then joined back to the parcels.
    """
    hoods = parcel_neighborhoods(points)
    s = sales_in_window(sales, as_of).join(hoods.withColumnRenamed("parcel_id", "folio"), "folio")
    totals = s.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("total_price"))
    out = hoods.join(totals, "neighborhood", "left")
    return out.select(
        "parcel_id",
        "neighborhood",
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("total_price", F.lit(0)).cast("decimal(18,2)").alias("total_price"),
    )


def owners_within_radius(points: DataFrame, distance: float = 100.0) -> DataFrame:
    """Mailing list: every owner of every parcel within the distance of each parcel."""
    pts = parcel_points(points)
    owners = points.select(F.col("parcel_id").alias("other_id"), strip_ws("owner").alias("owner")).distinct()
    pairs = pairs_within(pts, distance)
    return pairs.join(owners, "other_id").select("parcel_id", "owner").distinct()
