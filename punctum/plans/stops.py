"""Delays at every timing point, intermediate stops included."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctum.config import new_work_dir, reliable_checkpoint
from punctum.functions import minutes_between
from punctum.operators.kpis import delay_kpis, with_median
from punctum.plans import inputs
from punctum.plans.reference_sql import STATIONS_SQL
from punctum.sources import read_clean, write_partitioned

log = logging.getLogger("punctum.stops")

TRIP_RUN = ["trip_id", "service_date", "file_year"]


def stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and median delay and the 5-minute late share per timing point.

    Repeated deliveries are collapsed by ``line_no`` first (a shuffle on
    ``line_no``, which spreads evenly); the per-point aggregate then combines
    map-side and the median is a distributed rank search, so a hub point does
    not overload one task.
    """
    stops = inputs.stops(spark, data_dir).filter(
        F.col("point_code").isNotNull() & F.col("scheduled_at").isNotNull()
        & F.col("observed_at").isNotNull())
    once = stops.select("line_no", "point_code", "scheduled_at", "observed_at").dropDuplicates(["line_no"])
    delays = once.select("point_code", minutes_between("scheduled_at", "observed_at").alias("delay"))
    stats = delays.groupBy("point_code").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("delay").alias("mean_delay"),
        (F.count_if(F.col("delay") >= 5.0) / F.count(F.lit(1))).alias("rate_5"))
    out = with_median(stats, delays, ["point_code"], "delay")
    return out.select("point_code", "rows", "mean_delay", "median_delay", "rate_5")


def delay_growth_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """How delay changes from one timed point to the next, by position in the trip.

    Repeated rows of one position collapse map-side in the first aggregate,
    so each trip reaches the step-to-step window with at most one row per
    position, however many deliveries repeated it.
    """
    stops = inputs.stops(spark, data_dir).filter(
        F.col("scheduled_at").isNotNull() & F.col("observed_at").isNotNull())
    rows = stops.select(*TRIP_RUN, "stop_rank", "line_no",
                        minutes_between("scheduled_at", "observed_at").alias("delay"))
    first = rows.groupBy(*TRIP_RUN, "stop_rank").agg(
        F.min(F.struct("line_no", "delay")).alias("r")).select(*TRIP_RUN, "stop_rank", "r.delay")
    w = Window.partitionBy(*TRIP_RUN).orderBy(F.asc_nulls_last("stop_rank"))
    steps = first.withColumn("increment", F.col("delay") - F.lag("delay").over(w))
    steps = steps.filter(F.col("increment").isNotNull())
    return steps.groupBy("stop_rank").agg(
        F.count(F.lit(1)).alias("increments"), F.avg("increment").alias("mean_increment"),
        (F.count_if(F.col("increment") > 0) / F.count(F.lit(1))).alias("share_worse")).orderBy("stop_rank")


def stop_delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and delay gained at each intermediate point by scheduled hour.

    The gain is the change since the trip's timed point before; endpoints count as such, but have
    no row of their own.
    """
    values = ["point_code", "scheduled_at", "observed_at", "origin_code", "dest_code"]
    timed = inputs.stops(spark, data_dir).dropna(subset=["point_code", "stop_rank", "scheduled_at", "observed_at"])
    once = timed.groupBy(*TRIP_RUN, "stop_rank").agg(F.min(F.struct("line_no", *values)).alias("s")) \
        .select(*TRIP_RUN, "stop_rank", *[f"s.{v}" for v in values]) \
        .withColumn("delay", minutes_between("scheduled_at", "observed_at"))
    along = Window.partitionBy(*TRIP_RUN).orderBy("stop_rank")
    end = [F.coalesce(F.col("point_code") == F.col(c), F.lit(False)) for c in ("origin_code", "dest_code")]
    stops = once.withColumn("gain", F.col("delay") - F.lag("delay").over(along)).where(~end[0] & ~end[1]) \
        .select("point_code", F.hour("scheduled_at").alias("hour"), "delay", "gain")
    total = F.count(F.lit(1))
    stats = stops.groupBy("point_code", "hour").agg(
        total.alias("stops"), F.avg("delay").alias("mean_delay"),
        (F.count_if(F.col("delay") >= 5.0) / total).alias("rate_5"),
        F.count("gain").alias("gains"), F.avg("gain").alias("mean_gain"))
    return with_median(stats, stops, ["point_code", "hour"], "delay").select(
        "point_code", "hour", "stops", "mean_delay", "median_delay", "rate_5", "gains", "mean_gain")


def delays_by_served_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays at all points of a region, passed ones too, and how many trips serve or pass it and end there.

    Trips are counted by grouping each region's stops by trip first, so a busy region is spread over tasks.
    """
    regions = inputs.stations(spark, data_dir).dropna(subset=["region"]) \
        .groupBy(F.col("station_code").alias("point_code")).agg(F.min("region").alias("region"))
    timed = inputs.stops(spark, data_dir).dropna(subset=["point_code", "scheduled_at", "observed_at"]).dropDuplicates(["line_no"])
    stops = reliable_checkpoint(timed.join(regions, "point_code").select(
        "region", *TRIP_RUN, F.coalesce(F.col("point_code") == F.col("dest_code"), F.lit(False)).alias("ends"),
        minutes_between("scheduled_at", "observed_at").alias("delay")))
    trips = stops.groupBy("region", *TRIP_RUN).agg(F.bool_or("ends").alias("ends")) \
        .groupBy("region").agg(F.count(F.lit(1)).alias("trips"), F.count_if("ends").alias("ending_trips"))
    delays = delay_kpis(stops, ["region"], (5, 15), value="delay").withColumnRenamed("trips", "stops")
    return delays.join(trips, "region").select("region", "stops", "trips", "ending_trips", "mean_delay", "median_delay", "rate_5", "rate_15")


DELAYS_BY_SERVED_REGION_SQL = f"""
WITH stations AS ({STATIONS_SQL}),
regions AS (SELECT station_code AS point_code, min(region) AS region FROM stations WHERE region IS NOT NULL GROUP BY ALL),
once AS (
  SELECT DISTINCT ON (line_no) region, trip_id, service_date, file_year, point_code = dest_code AS ends,
    date_diff('microsecond', scheduled_at, observed_at) / 6e7 AS delay
  FROM stop_events JOIN regions USING (point_code) WHERE scheduled_at IS NOT NULL AND observed_at IS NOT NULL)
SELECT region, count(*) AS stops, count(DISTINCT (trip_id, service_date, file_year)) AS trips,
  count(DISTINCT CASE WHEN ends THEN (trip_id, service_date, file_year) END) AS ending_trips,
  avg(delay) AS mean_delay, median(delay) AS median_delay, avg((delay >= 5)::INT) AS rate_5, avg((delay >= 15)::INT) AS rate_15
FROM once GROUP BY ALL
"""


STOP_DELAYS_BY_HOUR_SQL = """
WITH once AS (
  SELECT * FROM stop_events
  WHERE point_code IS NOT NULL AND stop_rank IS NOT NULL AND scheduled_at IS NOT NULL AND observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id, service_date, file_year, stop_rank ORDER BY line_no) = 1),
delays AS (SELECT *, date_diff('microsecond', scheduled_at, observed_at) / 6e7 AS delay FROM once),
gains AS (
  SELECT *, delay - lag(delay) OVER (PARTITION BY trip_id, service_date, file_year ORDER BY stop_rank) AS gain FROM delays)
SELECT point_code, hour(scheduled_at)::INT AS hour, count(*) AS stops, avg(delay) AS mean_delay,
  median(delay) AS median_delay, avg((delay >= 5)::INT) AS rate_5, count(gain) AS gains, avg(gain) AS mean_gain
FROM gains
WHERE point_code IS DISTINCT FROM origin_code AND point_code IS DISTINCT FROM dest_code
GROUP BY ALL
"""


def clean_stops(stops: DataFrame) -> DataFrame:
    """Every timing point of every trip once, with its delay and the leg that led to it.

    A point without an observed time takes the estimated one.  Of repeated deliveries of a point
    the first one counts.  The leg starts at the trip's point before, however many ranks lie between.
    """
    trip = ["service_family", "year", "trip_id", "service_date"]
    timed = stops.withColumnRenamed("file_year", "year") \
        .withColumn("passed_at", F.coalesce("observed_at", "estimated_at")) \
        .dropna(subset=["stop_rank", "point_code", "scheduled_at", "passed_at"])
    copied = ["train_number", "operator_name", "point_code", "point_name", "event_type",
              F.col("distance_m").cast("double").alias("distance_m"), "scheduled_at", "passed_at",
              F.col("observed_at").isNull().alias("is_estimated")]
    once = timed.groupBy(*trip, "stop_rank").agg(F.min(F.struct("line_no", *copied)).alias("row")) \
        .select(*trip, "stop_rank", "row.*").drop("line_no")
    run = Window.partitionBy(*trip).orderBy("stop_rank")
    return once.withColumns({
        "delay": minutes_between("scheduled_at", "passed_at"),
        "leg_scheduled": minutes_between(F.lag("scheduled_at").over(run), "scheduled_at"),
        "leg_actual": minutes_between(F.lag("passed_at").over(run), "passed_at"),
        "is_last": F.lead("stop_rank").over(run).isNull(),
    })


CLEAN_STOPS_SQL = """
WITH once AS (
  SELECT *, file_year AS year, coalesce(observed_at, estimated_at) AS passed_at FROM stop_events
  WHERE stop_rank IS NOT NULL AND point_code IS NOT NULL AND scheduled_at IS NOT NULL
    AND coalesce(observed_at, estimated_at) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service_family, file_year, trip_id, service_date, stop_rank ORDER BY line_no) = 1)
SELECT service_family, year, trip_id, service_date, stop_rank, point_code, event_type, scheduled_at, passed_at,
  observed_at IS NULL AS is_estimated, date_diff('microsecond', scheduled_at, passed_at) / 6e7 AS delay,
  lead(stop_rank) OVER (PARTITION BY service_family, year, trip_id, service_date ORDER BY stop_rank) IS NULL AS is_last
FROM once
"""


def ingest_stops(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the clean stops, replacing only the years and service families that have rows; return the table."""
    path = table_path or new_work_dir(spark, "stops")
    stops = inputs.stops(spark, data_dir)
    clean = clean_stops(stops)
    log.info("stop rows before cleaning: %d", stops.count())
    write_partitioned(clean, path, ["year", "service_family"])
    table = read_clean(spark, path).select(*clean.columns)
    log.info("stop rows after cleaning: %d", table.count())
    return table
