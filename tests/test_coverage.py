"""Completed stations, report coverage, clean stops, route punctuality and trip histories."""

from __future__ import annotations

import pandas as pd

from punctum.plans import coverage, inputs, reports, stops, trends
from punctum.plans.official import official_rule_by_route


def test_every_endpoint_has_a_station(spark, sf0001):
    table = coverage.complete_stations(spark, sf0001).toPandas()
    known = inputs.stations(spark, sf0001).toPandas()
    events = inputs.stops(spark, sf0001).select("origin_code", "dest_code").toPandas()
    codes = set(events["origin_code"].dropna()) | set(events["dest_code"].dropna())
    assert codes <= set(table["station_code"])
    assert len(table) == len(known) + len(codes - set(known["station_code"]))


def test_first_delivered_name_is_taken(spark):
    rows = spark.createDataFrame([(3, "a", "late", "b", None), (1, "a", None, "c", "C"), (2, "b", "B", "a", "early")],
                                 "line_no long, origin_code string, origin_name string, dest_code string, dest_name string")
    known = spark.createDataFrame([("c",)], "station_code string")
    assert {tuple(r) for r in coverage.missing_stations(known, rows).collect()} == {("a", "early"), ("b", "B")}


def test_coverage_counts_the_trips_that_reports_keep(spark, sf0001):
    rows = {r["report"]: r for r in coverage.report_coverage(
        spark, sf0001, {**coverage.SUPPORTS, "delays_by_departure_hour": 5, "delays_by_distance": 5}).collect()}
    assert len(rows) == 5
    for name, report in (("delays_by_departure_hour", reports.delays_by_departure_hour),
                         ("delays_by_distance", reports.delays_by_distance)):
        kept = report(spark, sf0001, support=5).toPandas()
        assert (rows[name]["kept_groups"], rows[name]["kept_trips"]) == (len(kept), kept["trips"].sum())


def test_clean_stops_follow_each_trip(spark, sf0001):
    table = stops.ingest_stops(spark, sf0001).toPandas()
    key = ["service_family", "year", "trip_id", "service_date"]
    assert not table.duplicated([*key, "stop_rank"]).any()
    table = table.sort_values([*key, "stop_rank"])
    leg = (table["passed_at"] - table.groupby(key)["passed_at"].shift()).dt.total_seconds() / 60
    pd.testing.assert_series_equal(table["leg_actual"], leg, check_names=False)
    assert table["is_last"].sum() == len(table.drop_duplicates(key))


def test_history_counts_earlier_days_only(spark, sf0001):
    history = trends.trip_late_history(spark, sf0001).toPandas()
    trips = inputs.clean_trips(spark, sf0001).toPandas()
    assert len(history) == len(trips)
    for row in history.sample(60, random_state=1).itertuples():
        past = trips[trips["service_date"] < row.service_date]
        for name, same in (("route", (past["origin_code"] == row.origin_code) & (past["dest_code"] == row.dest_code)),
                           ("operator", past["operator_name"] == row.operator_name)):
            late = past[same]["late_15"]
            assert getattr(row, f"{name}_trips") == len(late)
            rate = getattr(row, f"{name}_rate")
            assert pd.isna(rate) if late.empty else abs(rate - late.mean()) < 1e-12


def test_route_punctuality_keeps_both_sides(spark, sf0001):
    rows = official_rule_by_route(spark, sf0001).toPandas()
    assert not rows.duplicated(["month", "origin", "destination"]).any()
    both = rows["difference"].notna()
    assert (rows["status"].isin(["within", "outside"]) == both).all()
    assert (rows.loc[both, "status"].eq("within") == (rows.loc[both, "difference"].abs().round(6) <= 0.05)).all()
