"""Delay reports over trips: the indicator bundle sliced by place, time, route and operator.

Every report is one grouping of the enriched trips (one shuffle after the trip
assembly) followed, where the report asks for it, by a support filter or a
top-k; top-k reports sort only the aggregated groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctum import presets
from punctum.config import reliable_checkpoint
from punctum.functions import minutes_between, route_label
from punctum.operators.calendar import week_calendar
from punctum.operators.kpis import (
    delay_kpis, equal_width_bins, indicator_columns, mask_low_support, min_support, top_k,
    with_median,
)
from punctum.operators.trips import assemble_trips, drop_incomplete, tag_endpoints
from punctum.plans import inputs
from punctum.schemas import TRIP_KEY
from punctum.sources import read_table

SHORT = (5, 10, 15)
FULL = presets.LATE_THRESHOLDS


def _by(spark, data_dir, key, rates=FULL, mean=True, median=True):
    return delay_kpis(inputs.enriched_trips(spark, data_dir), [key], rates, mean, median)


def delays_by_destination_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators per destination region."""
    return _by(spark, data_dir, "dest_region").orderBy(F.desc("rate_15"), "dest_region")


def delays_by_origin_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and the 5, 10 and 15-minute late rates per origin region."""
    return _by(spark, data_dir, "origin_region", SHORT).orderBy(F.desc("rate_15"), "origin_region")


def delays_by_month_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips 5 or more minutes late per month and destination region."""
    return delay_kpis(inputs.enriched_trips(spark, data_dir), ["month", "dest_region"], (5,),
                      mean=False, median=False).orderBy("month", "dest_region")


def delays_by_department(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` destination departments with the smallest codes, with name, mean and median delay."""
    stats = delay_kpis(inputs.enriched_trips(spark, data_dir), ["dest_department_code"], (),
                       mean=True, median=True)
    first = top_k(stats, k, [F.col("dest_department_code")])
    names = read_table(spark, data_dir, "departments").select(
        F.col("department_code").alias("_code"), F.col("department_name").alias("dest_department"))
    out = first.join(names, first["dest_department_code"] == names["_code"], "left")
    return out.select("dest_department_code", "dest_department", "mean_delay", "median_delay",
                      "trips").orderBy("dest_department_code")


def delays_by_station_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators per origin station segment."""
    return _by(spark, data_dir, "origin_segment").orderBy("origin_segment")


def worst_busy_stations(spark: SparkSession, data_dir: str, busiest: int = 50,
                        k: int = 10) -> DataFrame:
    """Among the busiest destinations, those with the highest 5-minute late rate."""
    stats = _by(spark, data_dir, "dest_name", SHORT)
    busy = top_k(stats, busiest, [F.desc("trips"), F.asc("dest_name")])
    return top_k(busy, k, [F.desc("rate_5"), F.desc("trips"), F.asc("dest_name")])


def delays_by_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators per service label at arrival."""
    return _by(spark, data_dir, "arr_service").orderBy(F.desc("rate_5"), "arr_service")


def delays_by_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators per high-speed axis, for trips leaving the capital."""
    return delay_kpis(inputs.axis_trips(spark, data_dir), ["axis"]).orderBy(F.desc("rate_15"), "axis")


def delays_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators per operator."""
    return _by(spark, data_dir, "operator_name").orderBy(F.desc("rate_5"), "operator_name")


def delays_by_distance(spark: SparkSession, data_dir: str, bins: int = 10,
                       support: int = 5000) -> DataFrame:
    """Indicators over equal-width distance bins, closed right, keeping well-supported bins."""
    trips = reliable_checkpoint(inputs.enriched_trips(spark, data_dir).select("distance_m", "arr_delay"))
    binned = equal_width_bins(trips, "distance_m", bins)
    stats = delay_kpis(binned, ["bin", "lower", "upper"])
    out = stats.withColumn("label", F.format_string(
        "%d - %d", (F.col("lower") / 1000).cast("bigint"), (F.col("upper") / 1000).cast("bigint")))
    out = min_support(out, support)
    return out.select("bin", "lower", "upper", "label", "mean_delay", "median_delay",
                      *[f"rate_{n}" for n in FULL], "trips").orderBy("bin")


def busiest_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest origin names and destination names, ranked by trip count."""
    trips = inputs.clean_trips(spark, data_dir)
    ends = trips.select(F.explode(F.array(
        F.struct(F.lit("origin").alias("role"), F.col("origin_name").alias("name")),
        F.struct(F.lit("destination").alias("role"), F.col("dest_name").alias("name")))).alias("e"))
    counts = ends.select("e.role", "e.name").groupBy("role", "name").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("role").orderBy(F.desc("trips"), F.asc_nulls_last("name"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("role", "name", "rank", "trips").orderBy("role", "rank")


def destinations_from(spark: SparkSession, data_dir: str,
                      prefix: str = presets.CAPITAL_PREFIX, k: int = 10) -> DataFrame:
    """The ``k`` most frequent destinations of trips whose origin name starts with ``prefix``."""
    trips = inputs.clean_trips(spark, data_dir).filter(F.col("origin_name").startswith(prefix))
    counts = trips.groupBy("dest_name").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, k, [F.desc("trips"), F.asc_nulls_last("dest_name")])


def _first_non_null(col: str):
    return F.min(F.when(F.col(col).isNotNull(),
                        F.struct("service_date", "trip_id", F.col(col).alias("v"))))["v"]


def worst_train_numbers(spark: SparkSession, data_dir: str, support: int = 10,
                        k: int = 10) -> DataFrame:
    """Train numbers run more than ``support`` times with the highest 15-minute late rate."""
    trips = inputs.enriched_trips(spark, data_dir).dropna(subset=["train_number"])
    stats = trips.groupBy("train_number").agg(
        _first_non_null("origin_name").alias("origin_name"),
        _first_non_null("dest_name").alias("dest_name"),
        *indicator_columns())
    best = top_k(min_support(stats, support), k,
                 [F.desc("rate_15"), F.desc("trips"), F.asc("train_number")])
    # Rank delays only for the few train numbers kept.
    kept = trips.join(F.broadcast(best.select("train_number")), "train_number", "left_semi")
    out = with_median(best, kept, ["train_number"])
    return out.select("train_number", "origin_name", "dest_name", "mean_delay", "median_delay",
                      *[f"rate_{n}" for n in FULL], "trips")


def _top_routes(spark, data_dir, origin_prefix, support, k, order):
    trips = inputs.enriched_trips(spark, data_dir)
    if origin_prefix is not None:
        trips = trips.filter(F.col("origin_name").startswith(origin_prefix))
    trips = trips.withColumn("route", route_label("origin_name", "dest_name"))
    best = delay_kpis(trips, ["route"], narrow=lambda stats: top_k(min_support(stats, support), k, order))
    return best.orderBy(*order)


def worst_routes(spark: SparkSession, data_dir: str, support: int = 100,
                 origin_prefix: str | None = None, k: int = 10) -> DataFrame:
    """Routes run more than ``support`` times with the highest one-hour late rate."""
    return _top_routes(spark, data_dir, origin_prefix, support, k, [F.desc("rate_60"), F.desc("trips"), F.asc("route")])


def busiest_routes(spark: SparkSession, data_dir: str, origin_prefix: str | None = None,
                   k: int = 10) -> DataFrame:
    """The ``k`` routes with the most trips, with their indicators."""
    return _top_routes(spark, data_dir, origin_prefix, 0, k, [F.desc("trips"), F.asc("route")])


def runs_distribution(spark: SparkSession, data_dir: str, width: int = 10,
                      per: str = "train_number") -> DataFrame:
    """Histogram of trips per train number (or per ``route``) in bins of ``width``, empty bins kept."""
    trips = inputs.clean_trips(spark, data_dir)
    if per == "route":
        trips = trips.withColumn("route", route_label("origin_name", "dest_name"))
    runs = trips.dropna(subset=[per]).groupBy(per).agg(F.count(F.lit(1)).alias("n"))
    hist = runs.groupBy((F.col("n") / width).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("train_numbers"))
    top = hist.agg(F.max("bin")).scalar()
    grid = hist.sparkSession.range(1).select(F.explode(F.sequence(F.lit(0), top)).alias("bin"))
    out = grid.join(hist, "bin", "left")
    return out.select("bin", (F.col("bin") * width).cast("bigint").alias("lower"),
                      (F.col("bin") * width + width).cast("bigint").alias("upper"),
                      F.coalesce("train_numbers", F.lit(0)).alias("train_numbers")).orderBy("bin")


def extreme_trips(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` latest arrivals and the ``k`` earliest departures, ties by trip key."""
    trips = inputs.clean_trips(spark, data_dir).select(*TRIP_KEY, "dep_delay", "arr_delay")
    key_order = [F.asc(c) for c in TRIP_KEY]
    parts = []
    for kind, col, first in (("latest_arrival", "arr_delay", F.desc("arr_delay")),
                             ("earliest_departure", "dep_delay", F.asc("dep_delay"))):
        best = top_k(trips.filter(F.col(col).isNotNull()), k, [first, *key_order])
        w = Window.orderBy(first, *key_order)
        parts.append(best.select(F.lit(kind).alias("kind"), F.row_number().over(w).alias("rank"),
                                 *TRIP_KEY, "dep_delay", "arr_delay"))
    return parts[0].unionByName(parts[1])


def delay_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per delay class against duration class, arrival hour and month."""
    trips = inputs.enriched_trips(spark, data_dir)
    dims = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("value"))
        for name in ("duration_class", "arr_hour", "month")])).alias("d")
    long = trips.select(dims, "delay_class").select("d.dimension", "d.value", "delay_class")
    long = long.dropna(subset=["value", "delay_class"])
    return (long.groupBy("dimension", "value", "delay_class").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("dimension", "value", "delay_class"))


def delay_propagation(spark: SparkSession, data_dir: str, width: float = 1.0) -> DataFrame:
    """Counts per cell of departure against arrival delay, by recovered, kept or worsened."""
    trips = inputs.clean_trips(spark, data_dir).filter(
        (F.col("dep_delay") > -100) & (F.col("arr_delay") < 600))
    outcome = (F.when(F.col("arr_delay") < F.col("dep_delay"), "recovered")
               .when(F.col("arr_delay") == F.col("dep_delay"), "kept").otherwise("worsened"))
    return (trips.groupBy(F.floor(F.col("dep_delay") / width).cast("bigint").alias("dep_cell"),
                          F.floor(F.col("arr_delay") / width).cast("bigint").alias("arr_cell"),
                          outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("trips")))


def delays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators per calendar month of the service date."""
    return _by(spark, data_dir, "month").orderBy("month")


def delays_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators on public holidays against other days."""
    return _by(spark, data_dir, "is_holiday").orderBy("is_holiday")


def delays_by_traction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators by traction type (T, E, B) of the departing engine.

    The traction is taken from the trip's first delivered departure row, the
    same row that supplies its departure times; trips are those of the clean
    trip table.
    """
    tagged = tag_endpoints(drop_incomplete(inputs.stops(spark, data_dir)))
    trips = assemble_trips(tagged, ["traction"], ["scheduled_at", "observed_at"]).select(
        F.col("dep.traction").alias("traction"),
        minutes_between("arr.scheduled_at", "arr.observed_at").alias("arr_delay"))
    return delay_kpis(trips, ["traction"]).orderBy("traction")


def delays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay indicators per weekday, Monday 0."""
    return _by(spark, data_dir, "weekday").orderBy("weekday")


def delays_by_departure_hour(spark: SparkSession, data_dir: str, support: int = 2000) -> DataFrame:
    """Indicators per observed departure hour with more than ``support`` trips."""
    return min_support(_by(spark, data_dir, "dep_hour"), support).orderBy("dep_hour")


def delays_by_weekday_and_hour(spark: SparkSession, data_dir: str, support: int = 400) -> DataFrame:
    """Late rates per weekday and departure hour, nulled below ``support`` trips."""
    stats = delay_kpis(inputs.enriched_trips(spark, data_dir), ["weekday", "dep_hour"],
                       mean=False, median=False)
    return mask_low_support(stats, support, [f"rate_{n}" for n in FULL]).orderBy("weekday",
                                                                                 "dep_hour")


def corridor_by_hour(spark: SparkSession, data_dir: str,
                     origin_prefix: str = presets.CAPITAL_PREFIX, dest_prefix: str = "Brisac",
                     support: int = 100) -> DataFrame:
    """Indicators per departure hour between two station-name prefixes."""
    trips = inputs.enriched_trips(spark, data_dir).filter(
        F.col("origin_name").startswith(origin_prefix) & F.col("dest_name").startswith(dest_prefix))
    return min_support(delay_kpis(trips, ["dep_hour"]), support).orderBy("dep_hour")


def _labels(spark: SparkSession, labels: Mapping, key_names: Sequence[str], key_types: str):
    rows = [(*(k if isinstance(k, tuple) else (k,)), v) for k, v in labels.items()]
    return F.broadcast(spark.createDataFrame(rows, f"{key_types}, label string"))


def delays_by_week(spark: SparkSession, data_dir: str, year: int = 2024,
                   labels: Mapping[int, str] | None = None) -> DataFrame:
    """Indicators per ISO week number of one year, with optional disruption labels."""
    trips = inputs.enriched_trips(spark, data_dir).filter(F.col("year") == year)
    stats = delay_kpis(trips, ["iso_week"])
    lab = _labels(spark, labels or {}, ["iso_week"], "iso_week int")
    out = stats.join(lab, "iso_week", "left")
    return out.select("iso_week", "label", "mean_delay", "median_delay",
                      *[f"rate_{n}" for n in FULL], "trips").orderBy("iso_week")


def week_with_holidays(spark: SparkSession, data_dir: str, year: int = 2024,
                       origin_prefix: str = presets.CAPITAL_PREFIX,
                       school_weeks: Sequence[int] = presets.SCHOOL_HOLIDAY_WEEKS_2024) -> DataFrame:
    """Weekly indicators of trips leaving the capital beside public and school holidays."""
    trips = inputs.enriched_trips(spark, data_dir).filter(
        (F.col("year") == year) & F.col("origin_name").startswith(origin_prefix))
    stats = delay_kpis(trips, ["iso_week"])
    cal = week_calendar(spark, read_table(spark, data_dir, "holidays"), year, school_weeks)
    out = cal.join(stats, "iso_week", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    return out.select("iso_week", "holiday_count", "is_school_holiday", "mean_delay",
                      "median_delay", *[f"rate_{n}" for n in FULL], "trips").orderBy("iso_week")


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shares of trips late by 5 and by 15 minutes, per file year."""
    return delay_kpis(inputs.clean_trips(spark, data_dir), ["year", "month"], (5, 15),
                      mean=False, median=False).orderBy("year", "month")


def monthly_timeline(spark: SparkSession, data_dir: str,
                     labels: Mapping[tuple[int, int], str] | None = None) -> DataFrame:
    """Late rates per file year and month, labelled with known disruptions."""
    labels = presets.DISRUPTION_MONTHS if labels is None else labels
    stats = delay_kpis(inputs.clean_trips(spark, data_dir), ["year", "month"],
                       mean=False, median=False)
    lab = _labels(spark, labels, ["year", "month"], "year int, month int")
    out = stats.join(lab, ["year", "month"], "left")
    return out.select("year", "month", "label", *[f"rate_{n}" for n in FULL],
                      "trips").orderBy("year", "month")
