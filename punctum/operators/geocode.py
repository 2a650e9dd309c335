"""Exact nearest-place search on a latitude/longitude grid.

Each distinct point is compared only with the places of the grid cells around
it.  The search window grows, for the points still unresolved, until the best
candidate is provably nearer than anything outside the window, so the answer is
exact (great-circle distance, ties to the lowest ``place_id``) without ever
pairing every point with every place.

Places that count only at times, such as stations that report by the hour, stand at few positions.
These are ranked by distance once, and a point meets only the reports of its nearest ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctum.config import reliable_checkpoint
from punctum.functions import haversine_km
from punctum.functions.columns import EARTH_RADIUS_KM


def _cells(lat, lon, cell_deg: float, ncols: int):
    return (F.floor(lat / F.lit(cell_deg)).cast("int"),
            F.pmod(F.floor(lon / F.lit(cell_deg)).cast("int"), F.lit(ncols)))


def _guarantee_km(k: int, cell_deg: float, ncols: int) -> F.Column:
    """Distance below which no place outside the (2k+1)^2 window around a point can lie."""
    lat, lon = F.col("latitude"), F.col("longitude")
    ci = F.floor(lat / F.lit(cell_deg))
    lat_gap = F.least(lat - (ci - k) * cell_deg, (ci + k + 1) * cell_deg - lat)
    lat_rad = F.radians(F.least(lat_gap, F.lit(180.0)))
    if 2 * k + 1 >= ncols:
        lon_rad = F.lit(math.pi)
    else:
        cj = F.floor(lon / F.lit(cell_deg))
        lon_gap = F.least(lon - (cj - k) * cell_deg, (cj + k + 1) * cell_deg - lon)
        b = F.radians(F.least(lon_gap, F.lit(90.0)))
        lon_rad = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(b)))
    below_pole = (ci - k) * cell_deg <= -90
    above_pole = (ci + k + 1) * cell_deg >= 90
    lat_rad = F.when(below_pole & above_pole, F.lit(math.pi)).otherwise(lat_rad)
    return F.lit(EARTH_RADIUS_KM) * F.least(lat_rad, lon_rad)


def _nearest_present(points: DataFrame, places: DataFrame, on: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The points for which a place has equal values of ``on``, with the nearest of these places as ``_best``.

    Each round looks at the next nearest positions, four times as many as before, for the points without a place so far.
    Positions at equal distance are in the same round.
    """
    point, spot, position = ["latitude", "longitude", *on], ["latitude", "longitude"], ["lat", "lon"]
    pending = reliable_checkpoint(points.join(places.select(*on).distinct(), on, "left_semi").select(*point))
    ranked = pending.select(*spot).distinct().crossJoin(places.select(*position).distinct()).withColumn(
        "_d", haversine_km("latitude", "longitude", "lat", "lon"))
    ranked = reliable_checkpoint(ranked.withColumn("_rank", F.rank().over(Window.partitionBy(*spot).orderBy("_d"))))
    last = ranked.agg(F.max("_rank")).first()[0] or 0
    done, seen, upto = [], 0, 4
    while True:
        near = ranked.filter((F.col("_rank") > seen) & (F.col("_rank") <= upto)).drop("_rank")
        present = places.join(F.broadcast(near.select(*position).distinct()), position, "left_semi")
        best = (pending.join(near, spot).join(present, [*position, *on])
                .groupBy(*point).agg(F.min(F.struct("_d", *values)).alias("_best")))
        evaluated = reliable_checkpoint(pending.join(best, point, "left"))
        done.append(evaluated.filter(F.col("_best").isNotNull()))
        pending = evaluated.filter(F.col("_best").isNull()).select(*point)
        if upto >= last or pending.isEmpty():
            return reduce(DataFrame.unionByName, done)
        seen, upto = upto, 4 * upto


def nearest_place(points: DataFrame, places: DataFrame, cell_deg: float = 1.0, on: Sequence[str] = (),
                  order: Sequence[str] = ("place_id",)) -> DataFrame:
    """For each row of ``points``: the nearest place.

    ``points`` has distinct ``latitude``, ``longitude`` and columns ``on``; a place counts only for
    points with equal values of these (in the same hour, say).  ``places`` has ``lat``, ``lon``, ``on`` and
    others; ties in distance go to the lowest ``order``, and rows that lack one of these don't count.  Returns the points with
    all columns of their place but the position, and ``distance_km``.  Without any place these are null; points
    whose ``on`` values no place has are left out.

    Each round is written to the checkpoint folder, so that later rounds see the same points.  With ``on``, positions
    are ranked by distance and no grid is used.
    """
    ncols = int(math.ceil(360.0 / cell_deg))
    on = list(on)
    pi, pj = _cells(F.col("lat"), F.col("lon"), cell_deg, ncols)
    values = [*order, *(c for c in places.columns if c not in {"lat", "lon", *on, *order})]
    known = places.dropna(subset=["lat", "lon", *on, *order]).select(*on, *values, "lat", "lon")
    point = ["latitude", "longitude", *on]
    found = [*point, *(F.col(f"_best.{v}").alias(v) for v in values), F.col("_best._d").alias("distance_km")]
    if on:
        return _nearest_present(points.select(*point).dropna(), known, on, values).select(*found)
    pl = known.select("*", pi.alias("cell_i"), pj.alias("cell_j"))
    ci, cj = _cells(F.col("latitude"), F.col("longitude"), cell_deg, ncols)
    pending = points.select(*point).dropna().withColumns({"_ci": ci, "_cj": cj})
    done = []
    k = 1
    max_k = int(math.ceil(180.0 / cell_deg)) + 1
    while True:
        if 2 * k + 1 >= ncols:
            dj = F.explode(F.sequence(F.lit(0), F.lit(ncols - 1)))
            cell_j = F.col("_dj")
        else:
            dj = F.explode(F.sequence(F.lit(-k), F.lit(k)))
            cell_j = F.pmod(F.col("_cj") + F.col("_dj"), F.lit(ncols))
        window = (pending.withColumn("_di", F.explode(F.sequence(F.lit(-k), F.lit(k))))
                  .withColumn("_dj", dj)
                  .select(*point, (F.col("_ci") + F.col("_di")).alias("cell_i"), cell_j.alias("cell_j")))
        pairs = window.join(pl, ["cell_i", "cell_j"])
        best = (pairs.withColumn("_d", haversine_km("latitude", "longitude", "lat", "lon"))
                .groupBy(*point).agg(F.min(F.struct("_d", *values)).alias("_best")))
        final = k >= max_k or 2 * k + 1 >= ncols and k * cell_deg >= 180
        sure = F.lit(final) | F.coalesce(F.col("_best._d") < _guarantee_km(k, cell_deg, ncols), F.lit(False))
        evaluated = reliable_checkpoint(pending.join(best, point, "left").withColumn("_ok", sure))
        done.append(evaluated.filter("_ok"))
        pending = evaluated.filter(~F.col("_ok")).select(*point, "_ci", "_cj")
        if final or pending.isEmpty():
            break
        k = 2 * k + 1
    return reduce(DataFrame.unionByName, done).select(*found)


def geocode_points(points: DataFrame, places: DataFrame, region_aliases: DataFrame,
                   cell_deg: float = 1.0) -> DataFrame:
    """Nearest place of each distinct point and the current region of its historical name."""
    near = nearest_place(points, places.select("place_id", "lat", "lon", "admin_name"), cell_deg)
    aliases = region_aliases.select(
        F.col("admin_name").alias("_alias"), "region_name").dropDuplicates(["_alias"])
    out = near.join(aliases, near["admin_name"] == aliases["_alias"], "left")
    return out.select("latitude", "longitude", "place_id", "admin_name", "region_name")
