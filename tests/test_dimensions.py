"""Stations, holidays, weather and calendar operators on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import shutil

import pytest

from punctum.operators.calendar import week_calendar
from punctum.operators.enrich import classify_axis, enrich_trips
from punctum.operators.stations import build_stations
from punctum.operators.weather import build_weather, clean_observations
from punctum.schemas import AXIS_RULES, DEPARTMENTS, HOLIDAYS, PLACES, REGION_ALIASES, STATIONS_RAW, WEATHER_OBS


def departments(spark):
    return spark.createDataFrame([("06", "Dept Six", "Region A"), ("13", "Dept Thirteen", "Region B")],
                                 DEPARTMENTS)


def test_station_codes_explode_and_segment_is_smallest(spark):
    raw = spark.createDataFrame([
        ("Port Nice ", "PNI", "B;A", "43.70, 7.26", "06088", "87000011;87000029"),
        ("No Codes", "NOC", None, None, "13001", None),
    ], STATIONS_RAW)
    rows = build_stations(raw, departments(spark)).collect()
    nice = sorted((r for r in rows if r["name"] == "Port Nice "), key=lambda r: r["station_code"])
    assert [r["station_code"] for r in nice] == ["000011", "000029"]
    assert {r["segment"] for r in nice} == {"A"}
    assert nice[0]["department_code"] == "06" and nice[0]["region"] == "Region A"
    assert nice[0]["lat"] == 43.70 and nice[0]["lon"] == 7.26
    none = [r for r in rows if r["name"] == "No Codes"]
    assert len(none) == 1 and none[0]["uic"] is None and none[0]["station_code"] is None
    assert none[0]["department"] == "Dept Thirteen"


def _trip(spark, service_date, origin="000011", dest="999999", arr_delay=3.0):
    return spark.createDataFrame([("T1", service_date, origin, dest, arr_delay, "Aurel X", "HST - North")],
                                 "trip_id string, service_date date, origin_code string, "
                                 "dest_code string, arr_delay double, origin_name string, arr_service string")


def test_holiday_listed_twice_flags_without_duplicating(spark):
    hol = spark.createDataFrame([(dt.date(2008, 5, 1), 2008, "Mainland", "Workers' Day"),
                                 (dt.date(2008, 5, 1), 2008, "Mainland", "Ascension")], HOLIDAYS)
    raw = spark.createDataFrame([("Port Nice", "PNI", "A", "43.7, 7.2", "06088", "87000011")],
                                STATIONS_RAW)
    out = enrich_trips(_trip(spark, dt.date(2008, 5, 1)), build_stations(raw, departments(spark)),
                       hol).collect()
    assert len(out) == 1 and out[0]["is_holiday"] is True
    assert out[0]["origin_region"] == "Region A" and out[0]["dest_region"] is None
    assert out[0]["delay_class"] == "[0,5["


def test_code_listed_twice_multiplies_trip(spark):
    raw = spark.createDataFrame([("A", "AAA", "A", "1, 1", "06088", "87000011"),
                                 ("A bis", "AAB", "B", "1, 1", "06088", "87000011")], STATIONS_RAW)
    hol = spark.createDataFrame([], HOLIDAYS)
    out = enrich_trips(_trip(spark, dt.date(2024, 1, 2)), build_stations(raw, departments(spark)), hol)
    assert out.count() == 2


def test_axis_prefers_region_rule(spark):
    rules = spark.createDataFrame([("HST - North", None, "North"),
                                   ("HST - North", "Region B", "North-B")], AXIS_RULES)
    trips = spark.createDataFrame(
        [("T1", "Aurel X", "HST - North", "Region B"), ("T2", "Aurel Y", "HST - North", "Region A"),
         ("T3", "Aurel Z", "HST - South", "Region A"), ("T4", "Brisac", "HST - North", "Region B")],
        "trip_id string, origin_name string, arr_service string, dest_region string")
    got = {r["trip_id"]: r["axis"] for r in classify_axis(trips, rules).collect()}
    assert got == {"T1": "North-B", "T2": "North", "T3": None}


def test_week_calendar_counts_and_school_flags(spark):
    hol = spark.createDataFrame([(dt.date(2024, 5, 1), 2024, "M", "a"), (dt.date(2024, 5, 8), 2024, "M", "b"),
                                 (dt.date(2024, 5, 9), 2024, "M", "c"), (dt.date(2023, 5, 8), 2023, "M", "d")],
                                HOLIDAYS)
    cal = {r["iso_week"]: r for r in week_calendar(spark, hol, 2024, [1, 19]).collect()}
    assert len(cal) == 52
    assert cal[18]["holiday_count"] == 1 and cal[19]["holiday_count"] == 2 and cal[20]["holiday_count"] == 0
    assert cal[19]["is_school_holiday"] and not cal[18]["is_school_holiday"]


def _obs(station, lat, lon, elev, gust=10.0, tmax=95.0, tmin=32.0, prcp=1.0, sndp=1.0, visib=1.0,
         frshtt="010010", day=dt.date(2024, 1, 5)):
    return (station, "S", day, lat, lon, elev, gust, tmax, tmin, prcp, sndp, visib, frshtt)


def test_sentinels_elevation_and_flags(spark):
    obs = spark.createDataFrame([
        _obs("1", 45.0, 5.0, 499.9, gust=999.9, prcp=99.99, tmax=9999.9),
        _obs("2", 45.0, 5.0, 500.0), _obs("3", 45.0, 5.0, None)], WEATHER_OBS)
    rows = clean_observations(obs).collect()
    assert [r["station_id"] for r in rows] == ["1"]
    r = rows[0]
    assert r["gust_kn"] is None and r["prcp_in"] is None and r["temp_max_f"] is None
    assert (r["frost"], r["rain"], r["snow"], r["hail"], r["thunder"], r["tornado"]) == (
        False, True, False, False, True, False)


def test_regional_daily_weather_units_and_regions(spark):
    obs = spark.createDataFrame([
        _obs("1", 45.0, 5.0, 100.0), _obs("1", 45.0, 5.0, 100.0),
        _obs("2", 45.2, 5.1, 100.0, gust=20.0, tmax=50.0, tmin=14.0, prcp=3.0, frshtt="100000"),
        _obs("3", 10.0, 60.0, 100.0)], WEATHER_OBS)
    places = spark.createDataFrame([(1, 45.1, 5.0, "Old North"), (2, 10.0, 61.0, "Abroad")], PLACES)
    aliases = spark.createDataFrame([("Old North", "North"), ("Abroad", None)], REGION_ALIASES)
    rows = build_weather(obs, places, aliases).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["region"] == "North"
    assert math.isclose(r["gust_max"], 20.0 * 1.852)
    assert math.isclose(r["temp_max"], 35.0)
    assert math.isclose(r["temp_min"], -10.0)
    assert math.isclose(r["prcp_mean"], (1.0 + 1.0 + 3.0) / 3 * 25.4)
    assert math.isclose(r["sndp_mean"], 2.54) and math.isclose(r["visib_mean"], 1.60934)
    assert r["frost"] and r["rain"] and r["thunder"] and not r["hail"]


@pytest.mark.parametrize("unit,value,expected", [("gust", 10.0, 18.52)])
def test_knots_to_kmh(spark, unit, value, expected):
    obs = spark.createDataFrame([_obs("1", 45.0, 5.0, 10.0, gust=value)], WEATHER_OBS)
    places = spark.createDataFrame([(1, 45.0, 5.0, "N")], PLACES)
    aliases = spark.createDataFrame([("N", "North")], REGION_ALIASES)
    assert math.isclose(build_weather(obs, places, aliases).first()["gust_max"], expected)
