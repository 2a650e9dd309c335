"""File round trips, ingestion maintenance and the stream on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from punctum.operators.trips import trips_from_stops
from punctum.schemas import STOP_EVENTS
from punctum.streaming.trips import live_indicators, read_live_indicators, read_trip_table, run_stream
from tests.rows import trip_rows


def scratch(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"punctum-{name}-")


def sample_stops(spark):
    rows = []
    for i, year in enumerate([2022, 2022, 2023, 2024, 2024, 2024]):
        rows += trip_rows(trip_id=f"T{i:07d}", line=10 * i + 1, file_year=year,
                          service_date=dt.date(year, 3, 1 + i),
                          dep_sched=dt.datetime(year, 3, 1 + i, 8), arr_sched=dt.datetime(year, 3, 1 + i, 9),
                          arr_delay_s=60 * i, service_family="open" if i % 2 else "regional")
    return spark.createDataFrame(rows, STOP_EVENTS)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_upserts_trips_across_batches_and_restarts(spark):
    stops = sample_stops(spark)
    work = scratch("stream")
    src, ckpt = os.path.join(work, "src"), os.path.join(work, "ckpt")
    state, trips, kpis = (os.path.join(work, n) for n in ("state", "trips", "kpis"))
    # Arrival rows come first, departures later, and one trip's arrival comes again, earlier in
    # line order, with other values: the lowest line number must win.
    arrivals = stops.filter(F.col("event_type") == "A")
    late_fix = arrivals.filter(F.col("trip_id") == "T0000005").withColumns(
        {"line_no": F.lit(0).cast("bigint"), "observed_at": F.col("scheduled_at")})
    arrivals.coalesce(1).write.mode("append").parquet(src)
    run_stream(spark, src, ckpt, state, trips, kpis)
    assert read_trip_table(spark, trips).count() == 0
    stops.filter(F.col("event_type") != "A").coalesce(1).write.mode("append").parquet(src)
    late_fix.coalesce(1).write.mode("append").parquet(src)
    run_stream(spark, src, ckpt, state, trips, kpis)
    expected = trips_from_stops(stops.unionByName(late_fix))
    got = read_trip_table(spark, trips)
    assert same(got, expected)
    assert got.filter("trip_id = 'T0000005'").first()["arr_delay"] == 0.0
    exp_kpis = live_indicators(expected.withColumn("service_month", F.lit(0))).drop("service_month")
    assert same(read_live_indicators(spark, kpis), exp_kpis)


def test_tables_of_a_stream_are_empty_before_the_first_trip(spark):
    assert read_trip_table(spark, os.path.join(scratch("none"), "trips")).isEmpty()
    assert read_live_indicators(spark, os.path.join(scratch("none"), "kpis")).isEmpty()
