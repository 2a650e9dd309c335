"""Trips that cleaning loses: why each one was lost, and those that can be recovered."""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum.config import new_work_dir, reliable_checkpoint
from punctum.functions import minutes_between
from punctum.operators.trips import ARRIVAL, DEPARTURE, STOP_KEY, assemble_trips, drop_incomplete, endpoint_role, tag_endpoints
from punctum.plans import inputs
from punctum.plans.reference_sql import CLEAN_TRIPS_SQL
from punctum.schemas import REQUIRED_STOP_COLUMNS, TRIP_KEY
from punctum.sources import write_partitioned

log = logging.getLogger("punctum.lost_trips")

RUN = ["service_family", "file_year", "trip_id", "service_date"]


def trips_without_clean_row(stops: DataFrame) -> DataFrame:
    """Trips of ``stops`` that give no clean trip, with the first reason that applies and the columns that lack values.

    The missing columns of a row are bits of one number, so rows of a trip combine before they are
    shuffled.  A trip is clean if one of its full keys has a complete row at both ends.
    """
    flags = {name: 1 << i for i, name in enumerate(sorted(REQUIRED_STOP_COLUMNS))}
    gaps = sum((F.when(F.col(c).isNull(), bit).otherwise(0) for c, bit in flags.items()), F.lit(0))
    tagged = stops.withColumn("role", endpoint_role())
    is_end = F.col("role").isNotNull()
    once = tagged.select(*STOP_KEY, "role", F.when(is_end, F.col("line_no")).alias("line_no"),
                         F.when(is_end, gaps).alias("gaps")).distinct()
    counts = {f"{prefix}{role}s": (F.col("role") == role) & complete
              for prefix, complete in (("", F.lit(True)), ("complete_", F.col("gaps") == 0)) for role in (DEPARTURE, ARRIVAL)}
    keys = once.groupBy(*STOP_KEY).agg(*[F.count_if(c).alias(n) for n, c in counts.items()], F.bit_or("gaps").alias("gaps"))
    clean = (F.col("complete_departures") > 0) & (F.col("complete_arrivals") > 0)
    trips = keys.groupBy(*RUN).agg(F.bool_or(clean).alias("clean"), F.bit_or("gaps").alias("gaps"),
                                   *[F.sum(n).alias(n) for n in counts])
    reason = F.when(F.col("departures") == 0, "no departure").when(F.col("arrivals") == 0, "no arrival") \
        .when(F.col("complete_departures") == 0, "incomplete departure") \
        .when(F.col("complete_arrivals") == 0, "incomplete arrival").otherwise("keys differ")
    names = F.array_join(F.array(*[F.when(F.col("gaps").bitwiseAND(bit) != 0, c) for c, bit in flags.items()]), ",")
    return trips.where(~F.col("clean")).select(
        *RUN, *counts, reason.alias("reason"), F.when(F.col("gaps") != 0, names).alias("missing"))


def rejected_trips(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every trip that never reaches the clean trip table, with the reason it was lost.

    All its stop rows, repeated deliveries too, are written with the reason to a quarantine table by file year.
    """
    path = quarantine_path or new_work_dir(spark, "quarantine")
    stops = inputs.stops(spark, data_dir)
    rejected = reliable_checkpoint(trips_without_clean_row(stops))
    reasons = rejected.select(*[F.col(c).alias(f"_{c}") for c in RUN], "reason")
    same_trip = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RUN])
    write_partitioned(stops.join(reasons, same_trip).select(*stops.columns, "reason"), path, ["file_year"])
    log.info("stop rows of rejected trips are in %s", path)
    return rejected.withColumnRenamed("file_year", "year")


def recover_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips lost only because an endpoint row lacks its observed or its estimated time.

    The estimated time stands in for an observed one.  Whether cleaning keeps the trip is found in the
    same grouping that assembles it, so the clean trips need not be built and compared.
    """
    others = [c for c in REQUIRED_STOP_COLUMNS if c not in ("observed_at", "estimated_at")]
    timed = drop_incomplete(inputs.stops(spark, data_dir), others).withColumns({
        "time": F.coalesce("observed_at", "estimated_at"), "estimated": F.col("observed_at").isNull(),
        "complete": F.col("observed_at").isNotNull() & F.col("estimated_at").isNotNull()}).dropna(subset=["time"])
    values = ["scheduled_at", "time", "estimated"]
    clean = [F.bool_or((F.col("role") == role) & F.col("complete")).alias(f"clean_{role}") for role in (DEPARTURE, ARRIVAL)]
    trips = assemble_trips(tag_endpoints(timed), values, [*values, "distance_m"], more=clean)
    ends = [column for end in ("dep", "arr") for column in (
        F.col(f"{end}.scheduled_at").alias(f"{end}_scheduled"), F.col(f"{end}.time").alias(f"{end}_time"),
        F.col(f"{end}.estimated").alias(f"{end}_estimated"))]
    return trips.where(~(F.col("clean_departure") & F.col("clean_arrival"))).select(
        *TRIP_KEY, *ends, F.col("arr.distance_m").cast("bigint").alias("distance_m"),
        *[minutes_between(f"{end}.scheduled_at", f"{end}.time").alias(f"{end}_delay") for end in ("dep", "arr")])


_ROLE = """CASE WHEN (point_code = origin_code AND event_type IN ('D', 'P', 'I')) IS TRUE
    AND (point_code = dest_code AND event_type IN ('A', 'P', 'I')) IS NOT TRUE THEN 'departure'
  WHEN (point_code = dest_code AND event_type IN ('A', 'P', 'I')) IS TRUE
    AND (point_code = origin_code AND event_type IN ('D', 'P', 'I')) IS NOT TRUE THEN 'arrival' END"""

REJECTED_TRIPS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
ends AS (
  SELECT DISTINCT service_family, file_year AS year, trip_id, service_date, line_no, {_ROLE} AS role,
    list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in sorted(REQUIRED_STOP_COLUMNS))}],
                lambda c: c IS NOT NULL) AS gaps
  FROM stop_events),
trips AS (
  SELECT service_family, year, trip_id, service_date,
    count(*) FILTER (role = 'departure') AS departures, count(*) FILTER (role = 'arrival') AS arrivals,
    count(*) FILTER (role = 'departure' AND len(gaps) = 0) AS complete_departures,
    count(*) FILTER (role = 'arrival' AND len(gaps) = 0) AS complete_arrivals,
    flatten(list(gaps) FILTER (role IS NOT NULL)) AS gaps
  FROM ends GROUP BY ALL)
SELECT service_family, year, trip_id, service_date, departures, arrivals, complete_departures, complete_arrivals,
  CASE WHEN departures = 0 THEN 'no departure' WHEN arrivals = 0 THEN 'no arrival'
    WHEN complete_departures = 0 THEN 'incomplete departure' WHEN complete_arrivals = 0 THEN 'incomplete arrival'
    ELSE 'keys differ' END AS reason,
  nullif(array_to_string(list_sort(list_distinct(gaps)), ','), '') AS missing
FROM trips ANTI JOIN clean USING (service_family, year, trip_id, service_date)
"""

_KEY = ", ".join(TRIP_KEY)
RECOVER_TRIPS_SQL = f"""
WITH clean AS ({CLEAN_TRIPS_SQL}),
ends AS (
  SELECT *, file_year AS year, coalesce(observed_at, estimated_at) AS time, {_ROLE} AS role FROM stop_events
  WHERE coalesce(observed_at, estimated_at) IS NOT NULL
    AND {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED_STOP_COLUMNS if c not in ('observed_at', 'estimated_at'))}),
firsts AS (SELECT * FROM ends WHERE role IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY}, role ORDER BY line_no) = 1)
SELECT {_KEY}, d.scheduled_at AS dep_scheduled, d.time AS dep_time, d.observed_at IS NULL AS dep_estimated,
  a.scheduled_at AS arr_scheduled, a.time AS arr_time, a.observed_at IS NULL AS arr_estimated,
  trunc(a.distance_m)::BIGINT AS distance_m,
  date_diff('microsecond', d.scheduled_at, d.time) / 6e7 AS dep_delay,
  date_diff('microsecond', a.scheduled_at, a.time) / 6e7 AS arr_delay
FROM (FROM firsts WHERE role = 'departure') d JOIN (FROM firsts WHERE role = 'arrival') a USING ({_KEY})
ANTI JOIN clean USING ({_KEY})
"""
