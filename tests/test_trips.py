"""Trip assembly edge cases on made-up stop rows."""

from __future__ import annotations

import datetime as dt

import pytest

from punctum.operators.trips import build_trips_detailed, trips_from_stops
from punctum.schemas import STOP_EVENTS, TRIP_COLUMNS
from tests.rows import stop, trip_rows

D = dt.datetime


def trips_of(spark, rows):
    return {r["trip_id"]: r for r in trips_from_stops(spark.createDataFrame(rows, STOP_EVENTS)).collect()}


def test_schema_and_late_flag_boundary(spark):
    rows = (trip_rows("LATE0299", arr_delay_s=299, line=1)
            + trip_rows("LATE0300", arr_delay_s=300, line=10))
    df = trips_from_stops(spark.createDataFrame(rows, STOP_EVENTS))
    assert df.columns == TRIP_COLUMNS
    t = {r["trip_id"]: r for r in df.collect()}
    assert t["LATE0299"]["late_5"] is False and t["LATE0300"]["late_5"] is True
    assert t["LATE0300"]["arr_delay"] == 5.0


def test_early_arrival_is_negative_fractional(spark):
    t = trips_of(spark, trip_rows(arr_delay_s=-90))
    assert t["T0000001"]["arr_delay"] == -1.5
    assert t["T0000001"]["dep_delay"] == 1.0


@pytest.mark.parametrize("minutes,label", [(89, "<1h30"), (90, "1h30-3h"), (180, ">3h"), (-1, None)])
def test_duration_class(spark, minutes, label):
    dep = D(2024, 5, 14, 8, 0)
    t = trips_of(spark, trip_rows(dep_sched=dep, arr_sched=dep + dt.timedelta(minutes=minutes)))
    assert t["T0000001"]["scheduled_duration"] == float(minutes)
    assert t["T0000001"]["duration_class"] == label


def test_missing_observed_time_at_endpoint_drops_trip(spark):
    rows = trip_rows()
    rows[2] = stop(**{**dict(zip([f.name for f in STOP_EVENTS.fields], rows[2])), "observed_at": None})
    assert trips_of(spark, rows) == {}


def test_missing_traction_at_endpoint_drops_trip(spark):
    rows = trip_rows()
    rows[0] = stop(**{**dict(zip([f.name for f in STOP_EVENTS.fields], rows[0])), "traction": None})
    assert trips_of(spark, rows) == {}


def test_null_on_intermediate_stop_keeps_trip(spark):
    rows = trip_rows()
    rows[1] = stop(**{**dict(zip([f.name for f in STOP_EVENTS.fields], rows[1])),
                      "scheduled_at": None, "engine_id": None})
    assert set(trips_of(spark, rows)) == {"T0000001"}


def test_first_delivered_departure_wins(spark):
    rows = trip_rows(line=5)
    second = dict(zip([f.name for f in STOP_EVENTS.fields], rows[0]))
    second.update(line_no=50, engine_id="E9", observed_at=second["observed_at"] + dt.timedelta(minutes=10))
    t = trips_of(spark, rows + [stop(**second)])["T0000001"]
    assert t["dep_engine"] == "E1" and t["dep_delay"] == 1.0


def test_repeated_delivery_gives_one_trip(spark):
    rows = trip_rows()
    df = trips_from_stops(spark.createDataFrame(rows + rows, STOP_EVENTS))
    assert df.count() == 1


def test_loop_with_departure_and_arrival_rows_is_kept(spark):
    rows = [stop(point_code="100001", dest_code="100001", event_type="D", line_no=1),
            stop(point_code="100001", dest_code="100001", event_type="A", line_no=2,
                 scheduled_at=D(2024, 5, 14, 9), observed_at=D(2024, 5, 14, 9),
                 estimated_at=D(2024, 5, 14, 9))]
    assert set(trips_of(spark, rows)) == {"T0000001"}


def test_loop_with_passing_rows_only_is_dropped(spark):
    rows = [stop(point_code="100001", dest_code="100001", event_type="P", line_no=1),
            stop(point_code="100001", dest_code="100001", event_type="P", line_no=2)]
    assert trips_of(spark, rows) == {}


def test_operator_differing_between_endpoints_drops_both_halves(spark):
    rows = trip_rows()
    arr = dict(zip([f.name for f in STOP_EVENTS.fields], rows[2]))
    rows[2] = stop(**{**arr, "operator_name": "Other Rail"})
    assert trips_of(spark, rows) == {}


def test_lower_case_event_type_is_not_an_endpoint(spark):
    rows = trip_rows()
    arr = dict(zip([f.name for f in STOP_EVENTS.fields], rows[2]))
    rows[2] = stop(**{**arr, "event_type": "a"})
    assert trips_of(spark, rows) == {}


def test_distance_is_truncated_detailed_keeps_fraction(spark):
    rows = trip_rows(distance=1234.9)
    assert trips_of(spark, rows)["T0000001"]["distance_m"] == 1234
    detailed = build_trips_detailed(spark.createDataFrame(rows, STOP_EVENTS)).collect()
    assert detailed[0]["distance_m"] == 1234.9 and detailed[0]["arr_point_type"] == "ST"


def test_calendar_parts_after_midnight(spark):
    rows = trip_rows(service_date=dt.date(2024, 12, 30), dep_sched=D(2024, 12, 30, 23, 58),
                     dep_delay_s=300, arr_sched=D(2024, 12, 31, 1, 0))
    t = trips_of(spark, rows)["T0000001"]
    assert (t["dep_hour"], t["weekday"], t["month"], t["iso_week"]) == (0, 0, 12, 1)


def test_wall_clock_minutes_do_not_depend_on_session_zone(spark):
    rows = trip_rows(service_date=dt.date(2024, 3, 31), dep_sched=D(2024, 3, 31, 1, 30),
                     arr_sched=D(2024, 3, 31, 3, 30))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        paris = trips_of(spark, rows)["T0000001"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = trips_of(spark, rows)["T0000001"]
    assert paris["scheduled_duration"] == utc["scheduled_duration"] == 120.0


def test_trip_key_separates_file_years(spark):
    rows = trip_rows() + trip_rows(line=20, file_year=2025)
    df = trips_from_stops(spark.createDataFrame(rows, STOP_EVENTS))
    assert sorted(r["year"] for r in df.collect()) == [2024, 2025]
