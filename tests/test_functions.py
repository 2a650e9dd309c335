"""Column helpers on made-up values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from punctum import presets
from punctum.functions import (
    bin_index, bin_label, bin_labels, decode_flags, department_of, first_segment, haversine_km,
    minutes_between, null_sentinels, period_label, route_label, short_code, split_coordinates,
)


def test_delay_class_edges(spark):
    values = [-10.01, -10.0, -5.0, -0.01, 0.0, 4.99, 5.0, 59.99, 60.0, None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(bin_label("d", presets.DELAY_CLASS_EDGES,
                                             presets.DELAY_CLASS_LABELS)).collect()]
    assert got == ["-10-", "[-10,-5[", "[-5,0[", "[-5,0[", "[0,5[", "[0,5[", "[5,10[", "[30,60[",
                   "[60+]", None]


def test_bins_drop_values_outside_and_label_open_edges(spark):
    df = spark.createDataFrame([(-16.0,), (-15.0,), (14.9,), (99.0,)], "t double")
    got = [r[0] for r in df.select(bin_index("t", presets.MIN_TEMPERATURE_EDGES)).collect()]
    assert got == [None, 0, 4, 5]
    assert bin_labels(presets.MIN_TEMPERATURE_EDGES)[0] == "[-15, -5["
    assert bin_labels(presets.MIN_TEMPERATURE_EDGES)[-1] == "[15, +inf["


def test_minutes_between_is_signed_and_fractional(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 0, 30), dt.datetime(2024, 1, 1, 9, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minutes_between("a", "b")).first()[0] == -1.5


def test_text_helpers(spark):
    df = spark.createDataFrame([("48.85, 2.35", "C;B;A", "87000011", "2A004", "Aurel", None, "010010")],
                               "pos string, seg string, uic string, commune string, o string, d string, f string")
    row = df.select(*split_coordinates("pos"), first_segment("seg"), short_code("uic"),
                    department_of("commune"), route_label("o", "o").alias("r1"),
                    route_label("o", "d").alias("r2"), *decode_flags("f", presets.WEATHER_FLAGS)).first()
    assert tuple(row)[:5] == (48.85, 2.35, "A", "000011", "2A")
    assert row["r1"] == "Aurel → Aurel" and row["r2"] is None
    assert (row["rain"], row["thunder"], row["frost"]) == (True, True, False)
    bad = spark.createDataFrame([("n/a",)], "pos string").select(*split_coordinates("pos")).first()
    assert tuple(bad) == (None, None)


def test_sentinels_period_labels_and_distance(spark):
    df = spark.createDataFrame([(999.9, 3), (12.0, 12)], "g double, m int")
    rows = df.select(null_sentinels("g", presets.WEATHER_SENTINELS),
                     period_label("m", ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug",
                                        "Sep", "Oct", "Nov", "Dec"])).collect()
    assert [tuple(r) for r in rows] == [(None, "Mar"), (12.0, "Dec")]
    one_degree = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))).first()[0]
    assert abs(one_degree - 111.19) < 0.01


def test_minutes_ignore_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:  # 02:00 to 03:00 doesn't exist on this day in Paris
        gap = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 01:50:00' AS a, TIMESTAMP_NTZ'2024-03-31 02:20:00' AS b") \
            .select(minutes_between("a", "b"), minutes_between("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(gap) == (30.0, -30.0)
