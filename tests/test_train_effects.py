"""Lost trips, late followers, missed changes, disruptions, weather effects and delay forecasts."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from punctum.plans import connections, disruptions, forecast, inputs, lost_trips
from punctum.schemas import STOP_EVENTS
from tests.compare import assert_same_rows
from tests.rows import stop, trip_rows

JOBS = {
    "rejected": (lost_trips.rejected_trips, lost_trips.REJECTED_TRIPS_SQL),
    "recovered": (lost_trips.recover_trips, lost_trips.RECOVER_TRIPS_SQL),
    "followers": (connections.knock_on_delays, connections.KNOCK_ON_DELAYS_SQL),
    "changes": (connections.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    "disruptions": (disruptions.find_disruptions, disruptions.FIND_DISRUPTIONS_SQL),
    "weather": (disruptions.weather_effect, disruptions.WEATHER_EFFECT_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_their_statements(name, spark, sf001):
    job, sql = JOBS[name]
    con = duckdb.connect()
    for table in ("stop_events", "stations_raw", "departments", "holidays", "weather_obs", "places", "region_aliases"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(sf001, table)}.parquet'")
    expected = con.sql(sql).df()
    assert len(expected)
    assert_same_rows(job(spark, sf001), expected, rel=1e-7)


def write_stops(spark, folder, rows) -> str:
    spark.createDataFrame(rows, STOP_EVENTS).write.parquet(f"{folder}/stop_events.parquet")
    return str(folder)


def test_every_trip_is_clean_or_rejected_and_its_rows_are_kept(spark, sf0001, tmp_path):
    run = ["service_family", "year", "trip_id", "service_date"]
    stops = inputs.stops(spark, sf0001).withColumnRenamed("file_year", "year")
    rejected = lost_trips.rejected_trips(spark, sf0001, str(tmp_path / "quarantine"))
    clean = inputs.clean_trips(spark, sf0001).select(*run).distinct()
    assert rejected.join(clean, run).isEmpty()
    assert rejected.count() + clean.count() == stops.select(*run).distinct().count()
    kept = spark.read.parquet(str(tmp_path / "quarantine"))
    assert kept.count() == stops.join(rejected, run).count()
    assert kept.where("reason IS NULL").isEmpty()


def test_followers_are_found_across_midnight(spark, tmp_path):
    """Three made-up trains pass a point at 23:55, 0:05 and 0:30; only the first two are close."""
    at = lambda day, hour, minute: dt.datetime(2024, 5, day, hour, minute)
    rows = [stop(trip_id=f"T{i}", line_no=i, scheduled_at=planned, observed_at=planned + dt.timedelta(minutes=late))
            for i, (planned, late) in enumerate([(at(14, 23, 55), 6), (at(15, 0, 5), 5), (at(15, 0, 30), 0)])]
    found = connections.knock_on_delays(spark, write_stops(spark, tmp_path, rows + rows[:1])).collect()
    assert [tuple(r) for r in found] == [("100001", 1, 1, 1.0, None)]


def test_changes_include_both_limits(spark, tmp_path):
    """Made-up trains leave 4, 5, 60 and 61 minutes after one that comes 1 minute late."""
    came = dt.datetime(2024, 5, 14, 23, 30)
    rows = [stop(trip_id="IN", event_type="A", scheduled_at=came, observed_at=came + dt.timedelta(minutes=1))]
    for i, gap in enumerate((4, 5, 60, 61), 2):
        leaves = came + dt.timedelta(minutes=gap)
        rows += [stop(trip_id=f"OUT{gap}", line_no=i, scheduled_at=leaves, observed_at=leaves),
                 stop(trip_id=f"OUT{gap}", line_no=i + 10, stop_rank=2, event_type="A", point_code="200002")]
    found = {r["point_code"]: r for r in connections.missed_connections(spark, write_stops(spark, tmp_path, rows)).collect()}
    assert tuple(found["100001"]) == ("100001", 2, 1, 0.5)


def test_forecasts_keep_their_accuracy(spark, data_root):
    """On a held-out year: errors well below a constant forecast's, and ranges that are narrow and mostly right."""
    folder = os.path.join(data_root, "sf0.01")
    rows = forecast.forecast_arrival_delay(spark, folder).toPandas()
    known = forecast.running_trains(inputs.stops(spark, folder)).where("year < 2024").toPandas()["final_delay"]
    assert len(rows) >= 1000 and (rows["low"] <= rows["forecast"]).all() and (rows["forecast"] <= rows["high"]).all()
    error = (rows["forecast"] - rows["final_delay"]).abs().mean()
    assert error <= 0.6 * (known.median() - rows["final_delay"]).abs().mean()
    assert 0.7 <= rows["final_delay"].between(rows["low"], rows["high"]).mean() <= 0.9
    assert (rows["high"] - rows["low"]).mean() <= 0.6 * (known.quantile(0.9) - known.quantile(0.1))


def test_later_observations_leave_forecasts_alone(spark):
    early, late = (spark.createDataFrame(trip_rows(arr_delay_s=s), STOP_EVENTS) for s in (0, 3600))
    model = spark.createDataFrame([(None, None, -1.0, 0.5, 2.0)], "from_points int, below_points int, low double, middle double, high double")
    first, second = (forecast.forecast(model, forecast.running_trains(t)).drop("final_delay").collect() for t in (early, late))
    assert len(first) == 2 and sorted(first) == sorted(second)
