"""How one train's delay reaches others at the same point: late followers and missed changes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctum.config import reliable_checkpoint
from punctum.functions import minutes_between
from punctum.plans import inputs
from punctum.plans.stops import CLEAN_STOPS_SQL, clean_stops

TRIP = ["service_family", "year", "trip_id", "service_date"]


def _minute(time: str) -> Column:
    """Whole minutes from 1970 to a wall-clock time."""
    return F.unix_date(F.to_date(time)) * 1440 + F.hour(time) * 60 + F.minute(time)


def late_followers(stops: DataFrame, max_gap: float = 15, late: float = 5) -> DataFrame:
    """Per point, how often a stop is late after a late one, and after one on time.

    A busy point is split into days.  Each day also gets the end of the day before, as long as the
    largest gap, so the stop before midnight is still found.
    """
    block = max(1440, math.ceil(max_gap) + 1)
    own = F.floor(_minute("scheduled_at") / block)
    next_one = F.floor((_minute("scheduled_at") + math.ceil(max_gap) + 1) / block)
    placed = stops.withColumn("own_block", own).withColumn("block", F.explode(F.array_distinct(F.array(own, next_one))))
    in_order = Window.partitionBy("point_code", "block").orderBy(
        "scheduled_at", "service_date", "trip_id", "service_family", "year", "stop_rank")
    before = F.lag(F.struct("scheduled_at", "delay", F.struct(*TRIP).alias("trip"))).over(in_order)
    pairs = placed.withColumn("before", before).where(
        (F.col("block") == F.col("own_block")) & F.col("before").isNotNull()
        & (minutes_between("before.scheduled_at", "scheduled_at") <= max_gap)
        & ~F.struct(*TRIP).eqNullSafe(F.col("before.trip")))
    after_late, is_late = F.col("before.delay") >= late, F.col("delay") >= late
    return pairs.groupBy("point_code").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(after_late).alias("after_late"),
        F.avg(F.when(after_late, is_late.cast("int"))).alias("rate_after_late"),
        F.avg(F.when(~after_late, is_late.cast("int"))).alias("rate_after_on_time"))


def knock_on_delays(spark: SparkSession, data_dir: str, max_gap: float = 15) -> DataFrame:
    """Points where a late train makes the next one, at most ``max_gap`` minutes later, late too."""
    stops = clean_stops(inputs.stops(spark, data_dir)).where(~F.col("is_estimated"))
    return late_followers(stops.select(*TRIP, "stop_rank", "point_code", "scheduled_at", "delay"), max_gap)


def changes_missed(stops: DataFrame, min_change: float = 5, max_change: float = 60) -> DataFrame:
    """Per point, the planned changes between trains and how many of them delays broke.

    Arrivals meet departures of the same point and period only.  A period is as long as the longest
    change, so an arrival is looked up in two or three of them, and a busy point is spread by time.
    """
    period = max(1, math.ceil(max_change))
    trip = F.struct(*TRIP)
    first, last = ((_minute("scheduled_at") + F.lit(minutes)) / period
                   for minutes in (math.floor(min_change), math.ceil(max_change) + 1))
    arrivals = stops.where("event_type = 'A'").select(
        "point_code", F.explode(F.sequence(F.floor(first), F.floor(last))).alias("period"),
        trip.alias("from_trip"), F.col("scheduled_at").alias("planned_in"), F.col("passed_at").alias("came_in"))
    onward = stops.where("event_type IN ('A', 'D') AND NOT is_last").select(
        "point_code", F.floor(_minute("scheduled_at") / period).alias("period"), trip.alias("to_trip"), "scheduled_at", "passed_at")
    changes = arrivals.join(onward, ["point_code", "period"]).where(
        minutes_between("planned_in", "scheduled_at").between(min_change, max_change)
        & ~F.col("from_trip").eqNullSafe(F.col("to_trip")))
    missed = F.count_if(minutes_between("came_in", "passed_at") < min_change)
    return changes.groupBy("point_code").agg(F.count(F.lit(1)).alias("connections"), missed.alias("missed")) \
        .withColumn("missed_rate", F.col("missed") / F.col("connections"))


def missed_connections(spark: SparkSession, data_dir: str, min_change: float = 5, max_change: float = 60) -> DataFrame:
    """How often a late train makes passengers miss a change of ``min_change`` to ``max_change`` minutes, per point."""
    stops = clean_stops(inputs.stops(spark, data_dir)).where("event_type IN ('A', 'D')")
    return changes_missed(reliable_checkpoint(
        stops.select(*TRIP, "point_code", "event_type", "scheduled_at", "passed_at", "is_last")), min_change, max_change)


KNOCK_ON_DELAYS_SQL = f"""
WITH stops AS (SELECT *, (service_family, year, trip_id, service_date) AS trip FROM ({CLEAN_STOPS_SQL}) WHERE NOT is_estimated),
ordered AS (
  SELECT point_code, scheduled_at, delay, trip, lag(scheduled_at) OVER w AS scheduled_before,
    lag(delay) OVER w AS delay_before, lag(trip) OVER w AS trip_before
  FROM stops WINDOW w AS (PARTITION BY point_code ORDER BY scheduled_at, service_date, trip_id, service_family, year, stop_rank))
SELECT point_code, count(*) AS pairs, count_if(delay_before >= 5)::BIGINT AS after_late,
  avg((delay >= 5)::INT) FILTER (delay_before >= 5) AS rate_after_late,
  avg((delay >= 5)::INT) FILTER (delay_before < 5) AS rate_after_on_time
FROM ordered WHERE scheduled_at <= scheduled_before + INTERVAL 15 MINUTE AND trip <> trip_before
GROUP BY ALL
"""

MISSED_CONNECTIONS_SQL = f"""
WITH stops AS (SELECT *, (service_family, year, trip_id, service_date) AS trip FROM ({CLEAN_STOPS_SQL}))
SELECT a.point_code, count(*) AS connections,
  count_if(b.passed_at < a.passed_at + INTERVAL 5 MINUTE)::BIGINT AS missed, missed / connections AS missed_rate
FROM stops a JOIN stops b ON a.point_code = b.point_code AND a.trip <> b.trip
  AND b.scheduled_at BETWEEN a.scheduled_at + INTERVAL 5 MINUTE AND a.scheduled_at + INTERVAL 60 MINUTE
WHERE a.event_type = 'A' AND b.event_type IN ('A', 'D') AND NOT b.is_last
GROUP BY ALL
"""
