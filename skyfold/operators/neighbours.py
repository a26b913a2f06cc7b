"""The nearest other locations on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Halvings of the cube around the globe; the smallest cubes are centimetres wide.
LEVELS = 30


def _cube(level: Column) -> list[Column]:
    """Cube of a level that a point lies in; its edge is 2 / 2^level, the radius being 1."""
    return [F.floor((F.col(axis) + 1) / 2 * F.pow(F.lit(2.0), level)).cast("long").alias(f"c{axis}") for axis in "xyz"]


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # NaN is above every number
    return places.where(valid).select("location_id", lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"),
                                      (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def nearest_locations(locations: DataFrame, candidates: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest candidates of each location but itself: ``location_id, rank, fallback_id, distance_km``.

    ``candidates`` (``location_id``) says which locations can be returned.
    Places off the globe take no part.  Ties go to the lower id.

    The globe is cut into cubes, halved level by level.  If the smallest cube
    around a place that holds more than ``k`` candidates has edge e, the ``k``
    nearest lie within two edges of it, so in the neighbouring cubes of twice
    that size.  Crowded regions are searched in small cubes and empty ones in
    large cubes.  Of candidates at one point only the ``k + 1`` lowest ids can matter.
    """
    places = _on_sphere(locations)
    order = Window.partitionBy("lat", "lon").orderBy("location_id")
    able = (places.join(candidates.select("location_id").distinct(), "location_id", "left_semi")
                  .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place"))

    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cube = ["level", "cx", "cy", "cz"]
    cubed = lambda points: points.select("*", levels).select("*", *_cube(F.col("level")))
    crowded = cubed(able).groupBy(*cube).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k)
    # One level up from the smallest crowded cube; the whole globe if none is.
    level = (cubed(places.select("location_id", "x", "y", "z")).join(crowded, cube)
             .groupBy("location_id").agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("level")))
    asking = places.join(level, "location_id", "left").withColumn("level", F.coalesce("level", F.lit(0)))

    near = asking.select("*", *_cube(F.col("level")))
    for axis in "xyz":
        near = near.withColumn(f"c{axis}", F.explode(F.array(*[F.col(f"c{axis}") + step for step in (-1, 0, 1)])))
    offered = cubed(able.select(F.col("location_id").alias("fallback_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "x", "y", "z"))
    pairs = near.drop("x", "y", "z").join(offered.drop("x", "y", "z"), cube).where(F.col("location_id") != F.col("fallback_id"))
    half = (F.pow(F.sin((F.col("lat") - F.col("to_lat")) / 2), 2)
            + F.cos("lat") * F.cos("to_lat") * F.pow(F.sin((F.col("lon") - F.col("to_lon")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    rank = F.row_number().over(Window.partitionBy("location_id").orderBy("distance_km", "fallback_id"))
    return (pairs.withColumn("distance_km", distance).withColumn("rank", rank).where(F.col("rank") <= k)
                 .select("location_id", "rank", "fallback_id", "distance_km"))
