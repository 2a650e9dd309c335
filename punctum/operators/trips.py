"""From stop-level timing records to one row per trip.

The stop table has one row per trip, timing point and delivery.  A trip is
assembled from its two endpoint rows: the departure at its origin and the
arrival at its destination.  Cleaning, endpoint tagging, de-duplication and the
pivot of the two endpoints into one row are fused into a single aggregation on
the trip key, so the whole assembly costs one shuffle.

Among several rows for the same trip and endpoint (repeated deliveries, a
second departure with another engine) the earliest row of the delivery, the
lowest ``line_no``, supplies the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctum import presets
from punctum.functions import bin_label, count_non_null, minutes_between
from punctum.schemas import REQUIRED_STOP_COLUMNS, TRIP_COLUMNS, TRIP_KEY

DEPARTURE, ARRIVAL = "departure", "arrival"
DEPARTURE_TYPES = ("D", "P", "I")
ARRIVAL_TYPES = ("A", "P", "I")

# Trip key as found in the stop table (the file year becomes the trip's year).
STOP_KEY = ["service_family", "file_year", "trip_id", "service_date", "train_number", "origin_code",
            "origin_name", "dest_code", "dest_name", "operator_name"]


def drop_incomplete(stops: DataFrame, columns: Sequence[str] = REQUIRED_STOP_COLUMNS) -> DataFrame:
    """Keep stop rows with a value in every one of ``columns``.

    Written as one ``IS NOT NULL`` per column so that each reaches the Parquet
    scan as a pushed filter.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return stops.filter(cond)


def endpoint_role(point_code="point_code", origin_code="origin_code", dest_code="dest_code",
                  event_type="event_type") -> Column:
    """'departure', 'arrival', or null when a row is neither or both.

    A departure is a row at the origin point with an event type D, P or I; an
    arrival is a row at the destination with A, P or I.  Comparisons are exact
    and case-sensitive; a null anywhere means "not that role".
    """
    et = F.col(event_type)
    is_dep = F.coalesce((F.col(point_code) == F.col(origin_code)) & et.isin(*DEPARTURE_TYPES),
                        F.lit(False))
    is_arr = F.coalesce((F.col(point_code) == F.col(dest_code)) & et.isin(*ARRIVAL_TYPES),
                        F.lit(False))
    return (F.when(is_dep & ~is_arr, F.lit(DEPARTURE))
            .when(is_arr & ~is_dep, F.lit(ARRIVAL)))


def tag_endpoints(stops: DataFrame) -> DataFrame:
    """Endpoint rows only, with a ``role`` column; rows that are both or neither drop out."""
    return stops.withColumn("role", endpoint_role()).filter(F.col("role").isNotNull())


def _pick(role: str, order: Sequence[Column], values: Sequence[str]) -> Column:
    """The values of the role's row that is smallest in ``order`` (a struct, for ``min``)."""
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(v) for v in values]
    return F.min(F.when(F.col("role") == role, F.struct(*fields)))


def assemble_trips(tagged: DataFrame, dep_values: Sequence[str], arr_values: Sequence[str],
                   order: Sequence[Column] | None = None, more: Sequence[Column] = ()) -> DataFrame:
    """One row per trip key having both endpoints, values taken from the first row of each role.

    ``order`` ranks rows within a trip and role (default: ``line_no``).  The
    result has the trip key (with ``year``), structs ``dep`` and ``arr``, and the
    aggregates ``more`` over the trip's endpoint rows.
    """
    order = list(order) if order is not None else [F.col("line_no")]
    trips = (tagged.groupBy(*STOP_KEY)
             .agg(_pick(DEPARTURE, order, dep_values).alias("dep"),
                  _pick(ARRIVAL, order, arr_values).alias("arr"), *more)
             .filter(F.col("dep").isNotNull() & F.col("arr").isNotNull()))
    return trips.withColumnRenamed("file_year", "year")


TRIP_VALUES = ["service_label", "engine_id", "scheduled_at", "observed_at", "distance_m"]


def build_trips(stops: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Clean trips: the key, both endpoints' service, engine and times, and the distance."""
    return trips_from_tagged(tag_endpoints(drop_incomplete(stops)), order)


def trips_from_tagged(tagged: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Pivot tagged endpoint rows (with ``role`` and ``line_no``) into one row per trip.

    ``order`` ranks the rows of a trip and role (default: ``line_no``); raw CSV
    deliveries pass their file, block and position columns.
    """
    t = assemble_trips(
        tagged,
        dep_values=["service_label", "engine_id", "scheduled_at", "observed_at"],
        arr_values=["service_label", "engine_id", "scheduled_at", "observed_at", "distance_m"],
        order=order,
    )
    return t.select(
        *TRIP_KEY,
        F.col("dep.service_label").alias("dep_service"),
        F.col("arr.service_label").alias("arr_service"),
        F.col("dep.engine_id").alias("dep_engine"),
        F.col("arr.engine_id").alias("arr_engine"),
        F.col("dep.scheduled_at").alias("dep_scheduled"),
        F.col("dep.observed_at").alias("dep_observed"),
        F.col("arr.scheduled_at").alias("arr_scheduled"),
        F.col("arr.observed_at").alias("arr_observed"),
        F.col("arr.distance_m").cast("bigint").alias("distance_m"),
    )


def add_delay_features(trips: DataFrame, thresholds: Sequence[int] = presets.LATE_THRESHOLDS,
                       duration_edges=presets.DURATION_EDGES,
                       duration_labels=presets.DURATION_LABELS) -> DataFrame:
    """Delays, late flags, durations, duration class and calendar parts, in one projection."""
    dep_delay = minutes_between("dep_scheduled", "dep_observed")
    arr_delay = minutes_between("arr_scheduled", "arr_observed")
    sched = minutes_between("dep_scheduled", "arr_scheduled")
    observed = minutes_between("dep_observed", "arr_observed")
    base = trips.withColumns({
        "dep_delay": dep_delay, "arr_delay": arr_delay,
        "scheduled_duration": sched, "observed_duration": observed,
    })
    return base.withColumns({
        **{f"late_{n}": F.col("arr_delay") >= F.lit(float(n)) for n in thresholds},
        "duration_class": bin_label("scheduled_duration", duration_edges, duration_labels),
        "month": F.month("service_date"),
        "iso_week": F.weekofyear("service_date"),
        "weekday": F.weekday("service_date"),
        "dep_hour": F.hour("dep_observed"),
        "arr_hour": F.hour("arr_observed"),
    })


def trips_from_stops(stops: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """The clean trip table: assembly plus derived delay and calendar columns."""
    return add_delay_features(build_trips(stops, order)).select(*TRIP_COLUMNS)


def delivery_order() -> list[Column]:
    """Row order of raw CSV deliveries: file, block within the file, position in the block."""
    return [F.col("source_file"), F.col("source_block"), F.col("line_no")]


DETAILED_COLUMNS = TRIP_KEY + [
    "dep_service", "arr_service", "dep_engine", "arr_engine",
    "dep_scheduled", "dep_observed", "dep_estimated",
    "arr_scheduled", "arr_observed", "arr_estimated",
    "dep_point_type", "arr_point_type", "distance_m",
]


def build_trips_detailed(stops: DataFrame) -> DataFrame:
    """Trips that also carry estimated times, point types and the fractional distance.

    Within a trip and role, the row with the most recorded times wins before
    ``line_no``; after cleaning every row has all three, so this only matters
    for callers who skip the cleaning.
    """
    tagged = tag_endpoints(drop_incomplete(stops))
    completeness = -count_non_null("scheduled_at", "observed_at", "estimated_at")
    values = ["service_label", "engine_id", "scheduled_at", "observed_at", "estimated_at",
              "point_type"]
    t = assemble_trips(tagged, values, values + ["distance_m"],
                       order=[completeness, F.col("line_no")])
    return t.select(
        *TRIP_KEY,
        F.col("dep.service_label").alias("dep_service"),
        F.col("arr.service_label").alias("arr_service"),
        F.col("dep.engine_id").alias("dep_engine"),
        F.col("arr.engine_id").alias("arr_engine"),
        F.col("dep.scheduled_at").alias("dep_scheduled"),
        F.col("dep.observed_at").alias("dep_observed"),
        F.col("dep.estimated_at").alias("dep_estimated"),
        F.col("arr.scheduled_at").alias("arr_scheduled"),
        F.col("arr.observed_at").alias("arr_observed"),
        F.col("arr.estimated_at").alias("arr_estimated"),
        F.col("dep.point_type").alias("dep_point_type"),
        F.col("arr.point_type").alias("arr_point_type"),
        F.col("arr.distance_m").alias("distance_m"),
    )
