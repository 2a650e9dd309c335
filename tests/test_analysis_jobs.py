"""Sketches, sampling, the cube and the delay model against exact versions on the sf0.01 tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from punctum.plans import analysis, inputs, model
from punctum.plans import reference_sql as R


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return inputs.enriched_trips(spark, sf001).toPandas()


def test_approx_quantiles_within_rank_bound(spark, sf001, enriched):
    got = analysis.approx_delay_quantiles(spark, sf001).toPandas().set_index("dest_region")
    for region, grp in enriched.dropna(subset=["dest_region"]).groupby("dest_region"):
        values = np.sort(grp["arr_delay"].to_numpy())
        n = len(values)
        assert got.loc[region, "trips"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[region, col]
            target = math.ceil(p * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (region, col)


def test_approx_distinct_within_five_percent(spark, sf001):
    trips = inputs.clean_trips(spark, sf001)
    exact = {(r[0], r[1]): r[2] for r in trips.dropna(subset=["operator_name"]).groupBy(
        "operator_name", "year").agg(F.count_distinct("train_number")).collect()}
    got = {(r[0], r[1]): r[2] for r in analysis.approx_distinct_trains(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1e-9, k


def test_balanced_sample_is_seeded_and_keeps_rainy_days(spark, sf001):
    a = analysis.balanced_weather_sample(spark, sf001, seed=11).toPandas()
    b = analysis.balanced_weather_sample(spark, sf001, seed=11).toPandas()
    pd.testing.assert_frame_equal(a.sort_values(list(a.columns)).reset_index(drop=True),
                                  b.sort_values(list(b.columns)).reset_index(drop=True))
    full = inputs.weathered_trips(spark, sf001).withColumn(
        "p", F.coalesce("prcp_mean", F.lit(0.0))).toPandas()
    rainy = (full["p"] >= 10).sum()
    assert (a["rain_bin"] >= 2).sum() == rainy
    others = ((full["p"] >= 0) & (full["p"] < 10)).sum()
    kept = (a["rain_bin"] < 2).sum()
    sd = math.sqrt(others * 0.1 * 0.9)
    assert abs(kept - 0.1 * others) <= 4 * sd


def test_cube_matches_grouping_sets_in_duckdb(spark, sf001):
    con = duckdb.connect()
    for t in ("stop_events", "stations_raw", "departments", "holidays"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    cube = analysis.delay_cube(inputs.enriched_trips(spark, sf001)).toPandas()
    e = con.sql(f"WITH e AS ({R.ENRICHED_TRIPS_SQL}) SELECT dest_region, count(*) n, "
                "sum(arr_delay) s, count_if(arr_delay >= 15) l FROM e GROUP BY dest_region").df()
    part = cube[cube.grouping_set == "dest_region"]
    assert len(part) == len(e)
    got = {(None if pd.isna(r.dest_region) else r.dest_region): r for r in part.itertuples()}
    for r in e.itertuples():
        row = got[None if pd.isna(r.dest_region) else r.dest_region]
        assert row.trips == r.n and row.late_15_count == r.l
        assert math.isclose(row.delay_sum, r.s, rel_tol=1e-9)
    total = cube[cube.grouping_set == "total"]
    assert len(total) == 1 and total["trips"].iloc[0] == part["trips"].sum()


def test_delay_model_scores_only_the_held_out_year(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    scored = model.delay_model(spark, sf001, model_path=path).toPandas()
    weathered = inputs.weathered_trips(spark, sf001).filter("year = 2024").count()
    assert len(scored) == weathered
    assert scored["p_late"].between(0, 1).all()
    assert os.path.isdir(path)


def test_encoded_columns_carry_their_codes(spark, sf0001):
    trips = inputs.enriched_trips(spark, sf0001).drop("delay_class")
    codes, coded = analysis.encode_features(trips)
    lookup = {(r["column_name"], r["value"]): r["code"] for r in codes.collect()}
    src = trips.select("trip_id", "origin_region", "dep_scheduled").collect()
    out = coded.select("trip_id", "origin_region", "dep_scheduled").collect()
    assert sorted(r["trip_id"] for r in out) == sorted(lookup[("trip_id", r["trip_id"])] for r in src)
    want = sorted(-1 if r["origin_region"] is None else lookup[("origin_region", r["origin_region"])]
                  for r in src)
    assert sorted(r["origin_region"] for r in out) == want
    assert min(r["dep_scheduled"] for r in out) == 0


def test_frequent_values_are_coded_where_they_are(spark):
    # made-up values: two that fill a column, and one that is on every row of its own
    rows = [(None if i % 9 == 0 else "ab"[i % 2], f"t{i:04d}", i) for i in range(1500)]
    codes, coded = analysis.encode_features(spark.createDataFrame(rows, "kind string, id string, n int"))
    assert codes.where("value IS NOT NULL").count() == 1502
    assert {tuple(r) for r in coded.collect()} == {(-1 if k is None else "ab".index(k), i, i) for i, (k, _, _) in enumerate(rows)}
    plan = coded._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan and "RepartitionByExpression [_row" in plan


def test_delay_densities_job_matches_direct_sums(spark, sf0001):
    trips = inputs.clean_trips(spark, sf0001).select("arr_delay", "dep_delay", "duration_class").toPandas()
    got = analysis.delay_densities(spark, sf0001).toPandas()

    def expected(values):
        n, s = len(values), values.std(ddof=1)
        h = s * n ** -0.2
        grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(1) / (
            n * h * math.sqrt(2 * math.pi))
        return grid, dens

    arr = trips["arr_delay"].to_numpy()
    grid, dens = expected(arr[(arr >= -5) & (arr <= 20)])
    series = got[got.series == "arr"].sort_values("idx")
    assert np.allclose(series["x"], grid) and np.allclose(series["density"], dens, rtol=1e-9)
    sub = trips[(trips.arr_delay >= -10) & (trips.arr_delay <= 50) & trips.duration_class.notna()]
    classes = set(got[got.series == "arr_by_duration"]["group_value"])
    assert classes == set(sub["duration_class"])
    for cls, grp in sub.groupby("duration_class"):
        grid, dens = expected(grp["arr_delay"].to_numpy())
        part = got[(got.series == "arr_by_duration") & (got.group_value == cls)].sort_values("idx")
        assert np.allclose(part["density"], dens, rtol=1e-9)


def test_official_comparison_accounts_for_every_rated_trip(spark, sf001):
    from punctum.plans import official
    cmp = official.official_vs_published(spark, sf001).toPandas()
    trips = inputs.clean_trips(spark, sf001).filter(
        F.col("duration_class").isNotNull() & F.col("arr_delay").isNotNull()).count()
    assert cmp["computed_trips"].fillna(0).sum() == trips
    pub = cmp.dropna(subset=["published_versions"])
    reg = spark.read.parquet(f"{sf001}/regularity.parquet")
    assert pub["published_versions"].sum() == reg.count()
    both = cmp.dropna(subset=["computed_punctuality", "published_punctuality"])
    assert ((both["punctuality_gap"] - (both["computed_punctuality"] - both["published_punctuality"])).abs()
            < 1e-12).all()


def expected_correlations(table):
    return table.astype(float).corr()


def test_correlation_jobs_match_pandas(spark, sf0001):
    weathered = inputs.weathered_trips(spark, sf0001).toPandas()
    found = analysis.weather_correlations(spark, sf0001).toPandas()
    columns = ["dep_delay", "arr_delay", *analysis.LATE_FLAGS, *analysis.WEATHER_NUMERIC, *analysis.WEATHER_FLAGS]
    matrix = expected_correlations(weathered[columns])
    assert len(found) == len(columns) ** 2
    assert np.allclose(found["corr"].astype(float), [matrix.loc[a, b] for a, b in zip(found.a, found.b)], equal_nan=True)
    ranked = found.dropna(subset=["rank"]).sort_values("rank")
    assert (ranked.b == "late_15").all() and len(ranked) == 10 and ranked["corr"].dropna().is_monotonic_decreasing

    binned = analysis.binned_weather_correlations(spark, sf0001).toPandas()
    snow = weathered["sndp_mean"].astype(float).fillna(0)
    value = binned[(binned.feature == "sndp_mean") & (binned.target == "arr_delay")]["corr"].iloc[0]
    assert len(binned) == 14 and np.isclose(value, snow.corr(weathered["arr_delay"].astype(float)))


def test_feature_correlations_match_pandas(spark, sf0001):
    trips = inputs.enriched_trips(spark, sf0001).drop("delay_class").toPandas()
    found = analysis.feature_correlations(spark, sf0001).toPandas()
    assert len(found) == trips.shape[1] ** 2
    value = {(r.a, r.b): r.corr for r in found.itertuples()}
    late = trips["late_15"].astype(float)
    for name in ("origin_region", "service_date", "train_number"):
        texts = trips[name].astype(str).where(trips[name].notna())
        codes = texts.map({v: i for i, v in enumerate(sorted(texts.dropna().unique(), key=lambda x: x.encode()))}).fillna(-1)
        assert np.isclose(value[name, "late_15"], codes.corr(late)), name
    assert not found[(found.a == "arr_observed")]["known_before_departure"].any()
