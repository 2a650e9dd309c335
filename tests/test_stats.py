"""Statistics and search operators against brute-force versions on made-up data."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from punctum.functions.columns import EARTH_RADIUS_KM
from punctum.operators import geocode
from punctum.operators.geocode import nearest_place
from punctum.operators.quantiles import exact_quantiles
from punctum.schemas import PLACES


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("cell", [0.5, 5.0])
def test_nearest_place_equals_brute_force(spark, cell):
    rng = random.Random(7)
    places = [(i, rng.uniform(42, 50), rng.uniform(-4, 8), f"p{i}") for i in range(300)]
    # Odd places: near the antimeridian and a pole.
    places += [(1000, 10.0, 179.9, "east"), (1001, 89.5, 0.0, "pole")]
    points = [(rng.uniform(41, 51), rng.uniform(-5, 9)) for _ in range(60)]
    points += [(10.0, -179.95), (89.9, 120.0), (-60.0, -100.0)]
    pl = spark.createDataFrame(places, PLACES)
    pts = spark.createDataFrame(points, "latitude double, longitude double")
    got = {(r["latitude"], r["longitude"]): r["place_id"] for r in nearest_place(pts, pl, cell).collect()}
    for lat, lon in points:
        best = min(places, key=lambda p: (haversine(lat, lon, p[1], p[2]), p[0]))
        assert got[(lat, lon)] == best[0], (lat, lon)


def test_distances_to_hourly_places_are_measured_once_for_all_hours(spark, monkeypatch):
    rng = random.Random(11)
    stations = [(i, rng.uniform(42, 50), rng.uniform(-4, 8)) for i in range(40)]
    # most stations are silent in most hours, so that the nearest one to report is often far down the list
    places = [(i, lat, lon, h) for i, lat, lon in stations for h in range(60) if rng.random() < 0.08]
    places += [(i + 100, lat, lon, h) for i, lat, lon, h in places[:50]]  # ties in distance
    points = [(45.0, 1.0, h) for h in range(61)] + [(47.5, 6.0, h) for h in range(61)]
    measured = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(*position):
        measured.add(1)
        return haversine(*position)

    monkeypatch.setattr(geocode, "haversine_km", counted)
    found = nearest_place(spark.createDataFrame(points, "latitude double, longitude double, hour int"),
                          spark.createDataFrame(places, "place_id int, lat double, lon double, hour int"), 4.0, ["hour"]).collect()
    assert measured.value <= 2 * 2 * len(stations)  # 2 positions; a plan may compute a column twice
    want = {}
    for lat, lon, h in points:
        heard = [(haversine(lat, lon, p[1], p[2]), p[0]) for p in places if p[3] == h]
        if heard:
            want[lat, lon, h] = min(heard)[1]
    assert {(r["latitude"], r["longitude"], r["hour"]): r["place_id"] for r in found} == want and len(found) == len(want)


def _pairwise_corr(a, b):
    mask = ~(np.isnan(a) | np.isnan(b))
    x, y = a[mask], b[mask]
    if len(x) < 2 or x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_median_of_many_values_with_and_without_exchange_reuse(spark, reuse):
    rows = spark.range(1_000_000).select((F.col("id") % 3).alias("k"), (F.xxhash64("id") % 10**9).cast("double").alias("v"))
    setting = "spark.sql.exchange.reuse"
    spark.conf.set(setting, reuse)
    try:
        found = {r["k"]: r["m"] for r in exact_quantiles(rows, ["k"], "v", {"m": 0.5}).collect()}
    finally:
        spark.conf.unset(setting)
    assert found == {r["k"]: r["m"] for r in rows.groupBy("k").agg(F.median("v").alias("m")).collect()}
