"""Indicator, binning, support and cause-share operators on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from punctum import presets
from punctum.operators.kpis import (
    bucket_kpis, delay_kpis, equal_width_bins, mask_low_support, min_support,
)
from punctum.plans.official import cause_shares_of
from punctum.schemas import REGULARITY


def delays(spark, values, key="k"):
    return spark.createDataFrame([(key, float(v)) for v in values], "g string, arr_delay double")


def test_mean_median_and_rates(spark):
    r = delay_kpis(delays(spark, [1, 2, 4, 10]), ["g"]).first()
    assert r["mean_delay"] == 4.25 and r["median_delay"] == 3.0 and r["rate_5"] == 0.25
    assert r["rate_10"] == 0.25 and r["rate_15"] == 0.0 and r["trips"] == 4


def test_null_keys_dropped_and_rates_fall_with_threshold(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 50.0), ("a", 12.0), ("a", 70.0)],
                               "g string, arr_delay double")
    rows = delay_kpis(df, ["g"]).collect()
    assert [r["g"] for r in rows] == ["a"]
    rates = [rows[0][f"rate_{n}"] for n in presets.LATE_THRESHOLDS]
    assert rates == sorted(rates, reverse=True)


def test_support_filter_and_mask_at_the_threshold(spark):
    stats = delay_kpis(delays(spark, [1, 2, 3]), ["g"])
    assert min_support(stats, 3).count() == 0
    masked = mask_low_support(stats, 3, ["rate_5"]).first()
    assert masked["rate_5"] == 0.0 and masked["trips"] == 3
    assert mask_low_support(stats, 4, ["rate_5"]).first()["rate_5"] is None


def test_buckets_keep_empty_bins_in_order(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.5, 2.0), (12.0, 30.0), (-1.0, 5.0), (None, 5.0)],
                               "prcp double, arr_delay double")
    rows = bucket_kpis(spark, df, F.coalesce("prcp", F.lit(0.0)), presets.RAINFALL_EDGES).collect()
    assert [r["bin"] for r in rows] == [0, 1, 2, 3]
    assert [r["label"] for r in rows] == ["[0, 5[", "[5, 10[", "[10, 15[", "[15, +inf["]
    assert [r["trips"] for r in rows] == [3, 0, 1, 0]
    assert rows[1]["mean_delay"] is None


def test_equal_width_bins_are_closed_right(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (100.0,), (None,)], "d double")
    got = {r["d"]: r["bin"] for r in equal_width_bins(df, "d", 10).collect()}
    assert got == {0.0: 0, 10.0: 0, 100.0: 9}


def test_cause_share_weighted_by_trains_run(spark):
    base = dict.fromkeys([f.name for f in REGULARITY.fields])

    def row(planned, late, external):
        r = dict(base, month_start=dt.date(2023, 4, 1), service_kind="National", departure_station="A",
                 arrival_station="B", planned_trains=planned, cancelled_trains=0, late_arrivals=late,
                 share_external=external, share_infrastructure=None)
        return tuple(r[f.name] for f in REGULARITY.fields)

    reg = spark.createDataFrame([row(100, 10, 20.0), row(300, 30, 40.0)], REGULARITY)
    shares = {r["cause"]: r for r in cause_shares_of(reg, 2023).collect()}
    ext = shares["external"]
    assert math.isclose(ext["share"], 35.0) and ext["trains_run"] == 400 and ext["late_arrivals"] == 40
    assert math.isclose(ext["share"] * ext["late_arrivals"] / ext["trains_run"], 3.5)
    assert shares["infrastructure"]["share"] == 0.0
    assert math.isclose(ext["share_total"], 35.0)
