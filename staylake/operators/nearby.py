"""Rates of similar properties nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0088

#: Grids over the globe: cubes around it, whose side halves from each to the next.
#: The finest has a side of about 200 m.
GRIDS = 17


def located_properties(parsed: DataFrame) -> DataFrame:
    """Active properties with a place and a rate: ``property_id, currency, bedrooms, rate, lat, lon``."""
    lat, lon = (F.col(f"_addr.{c}").cast("double") for c in ("latitude", "longitude"))
    return parsed.filter("is_active").select(
        F.col("uid").alias("property_id"), F.col("_price.currency").alias("currency"), "bedrooms",
        F.col("_price.dailyRate").cast("double").alias("rate"), lat.alias("lat"), lon.alias("lon")).filter(
        "currency is not null and bedrooms is not null and rate is not null and abs(lat) <= 90 and abs(lon) <= 180")


def cell(grid: Column, *shift: Column) -> Column:
    """The cube of a grid that holds a point (``x, y, z`` on the unit sphere)."""
    numbers = [F.floor((F.col(c) + 1) * F.pow(F.lit(2.0), grid - 1)) for c in "xyz"]
    return F.struct(grid.cast("int").alias("grid"), *[(n + s if shift else n).alias(c) for c, n, s in zip("xyz", numbers, shift or numbers)])


def nearest_comparable(properties: DataFrame, neighbours: int = 10) -> DataFrame:
    """The nearest properties with the same currency and at most one bedroom more or less.

    Returns ``property_id, own_rate, km, rate`` for each neighbour; ties go to
    the smaller id. Exact everywhere: cubes have no edge at a pole or at the
    180th meridian.

    A cube that holds enough comparable properties bounds the distance of the
    neighbours by its diagonal. So each property searches the cubes of twice
    that size around it, fine ones where properties are dense. At one spot,
    only the smallest ids can be neighbours, so a spot with very many
    properties offers few.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    points = properties.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    at_spot = Window.partitionBy("currency", "bedrooms", "lat", "lon").orderBy("property_id")
    offered = points.withColumn("place", F.row_number().over(at_spot)).filter(F.col("place") <= neighbours + 1).drop("place")
    grids = F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))).alias("grid")

    counts = offered.select("*", grids).select("currency", F.explode(F.array(*[F.col("bedrooms") + i for i in (-1, 0, 1)])).alias("bedrooms"),
                                               cell(F.col("grid")).alias("cell")).groupBy("currency", "bedrooms", "cell").count()
    enough = counts.filter(F.col("count") > neighbours).drop("count")
    finest = points.select("*", grids).withColumn("cell", cell(F.col("grid"))).join(enough, ["currency", "bedrooms", "cell"]).groupBy(
        "property_id").agg(F.max("grid").alias("finest"))
    asking = points.join(finest, "property_id", "left").withColumn("grid", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0)))

    for axis in "xyz":
        asking = asking.withColumn(f"d{axis}", F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])))
    asking = asking.select("currency", cell(F.col("grid"), *[F.col(f"d{a}") for a in "xyz"]).alias("cell"), F.struct(
        "property_id", "bedrooms", "rate", "lat", "lon").alias("own"))
    met = asking.join(offered.select("*", grids).withColumn("cell", cell(F.col("grid"))), ["currency", "cell"]).filter(
        (F.abs(F.col("own.bedrooms") - F.col("bedrooms")) <= 1) & (F.col("own.property_id") != F.col("property_id")))
    half = [F.sin(F.radians(F.col(c) - F.col(f"own.{c}")) / 2) for c in ("lat", "lon")]
    haversine = half[0] * half[0] + F.cos(F.radians("lat")) * F.cos(F.radians("own.lat")) * half[1] * half[1]
    found = met.select(F.col("own.property_id").alias("asked_by"), F.col("own.rate").alias("own_rate"), "property_id", "rate",
                       (2 * EARTH_KM * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))).alias("km"))
    nearest = Window.partitionBy("asked_by").orderBy("km", "property_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= neighbours).select(
        F.col("asked_by").alias("property_id"), "own_rate", "km", "rate")


def nearby_rates(properties: DataFrame) -> DataFrame:
    """Each property's daily rate against the mean of its nearest comparable ones."""
    mean = F.avg("rate")
    return nearest_comparable(properties).groupBy("property_id").agg(
        F.count("*").alias("neighbours"), F.max("km").alias("farthest_km"), mean.alias("neighbour_rate"),
        F.when(mean != 0, F.first("own_rate") / mean).alias("rate_index"))
