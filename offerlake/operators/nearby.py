"""Places near centres, for any number of both.

Places and centres are put into a grid of cubes over the globe, with edges as long as the distance asked for. A
place can only be near a centre if their cubes touch, so an equi-join on cubes finds every pair without comparing
all of them. A straight line is never longer than the way over the surface, so this holds at the poles and at the
date line too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.labels import EARTH_RADIUS_KM, haversine_km

_CUBE = ["_x", "_y", "_z"]


def _cube(latitude: Column, longitude: Column, km: float) -> dict[str, Column]:
    # A little longer than the distance, so that rounding never puts a near pair two cubes apart.
    edge = max(km, 0.001) * (1 + 1e-6)
    phi, lam = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return {name: F.floor(axis * (EARTH_RADIUS_KM / edge)) for name, axis in zip(_CUBE, axes, strict=True)}


def places_within(places: DataFrame, centres: DataFrame, km: float) -> DataFrame:
    """Every place at most ``km`` from a centre, with the columns of both; a place appears once for each such centre.

    ``places`` has ``latitude`` and ``longitude``, ``centres`` has ``centre_latitude`` and ``centre_longitude``. Rows
    without coordinates are near nothing.
    """
    placed = places.withColumns(_cube(F.col("latitude"), F.col("longitude"), km))
    around = centres.withColumns(_cube(F.col("centre_latitude"), F.col("centre_longitude"), km))
    for axis in _CUBE:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("centre_latitude"), F.col("centre_longitude"))
    return placed.join(around, _CUBE).where(distance <= km).drop(*_CUBE)


def offers_around_communes(offers: DataFrame, km: float) -> DataFrame:
    """commune, n_own and n_nearby: offers in every commune, and within ``km`` of its centre.

    ``offers`` has commune, latitude and longitude. The centre is the mean place of the commune's own offers. Offers
    are counted per place before they meet the centres, so a place with very many is one row.
    """
    valid = offers.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    centres = valid.where("commune is not null").groupBy("commune").agg(
        F.count(F.lit(1)).alias("n_own"),
        F.avg("latitude").alias("centre_latitude"),
        F.avg("longitude").alias("centre_longitude"),
    )
    places = valid.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    nearby = places_within(places, centres.drop("n_own"), km).groupBy("commune").agg(F.sum("n").alias("n_nearby"))
    # The mean of offers far apart may lie near none of them.
    return centres.join(nearby, "commune", "left").select("commune", "n_own", F.coalesce("n_nearby", F.lit(0)).cast("bigint").alias("n_nearby"))
