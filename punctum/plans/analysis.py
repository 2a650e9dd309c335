"""Statistical analyses of trips: summaries, correlations, codes, densities, sketches, cube."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctum import presets
from punctum.config import new_work_dir, reliable_checkpoint
from punctum.functions import bin_index
from punctum.operators.stats import (
    correlation_matrix, describe, gaussian_density, numeric, ordinal_codes,
    rank_against,
)
from punctum.plans import inputs
from punctum.plans.reports import delays_by_destination_region
from punctum.schemas import TRIP_KEY
from punctum.sources import write_table

DELAY_MEASURES = ["dep_delay", "arr_delay", "scheduled_duration", "observed_duration", "distance_m"]
MATRIX_COLUMNS = ["dep_delay", "arr_delay", "scheduled_duration", "observed_duration", "distance_m",
                  "month", "iso_week", "weekday", "dep_hour", "arr_hour"]
LATE_FLAGS = [f"late_{n}" for n in presets.LATE_THRESHOLDS]
UNKNOWN_BEFORE_DEPARTURE = ["dep_observed", "arr_observed", "observed_duration", "dep_hour",
                            "arr_hour"]


def describe_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of delays, durations and distance."""
    return describe(inputs.clean_trips(spark, data_dir), DELAY_MEASURES)


def delay_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between the numeric trip measures, every ordered pair."""
    return correlation_matrix(inputs.clean_trips(spark, data_dir), MATRIX_COLUMNS)


def _as_text(df: DataFrame, c: str):
    t = df.schema[c].dataType
    if isinstance(t, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.col(c)


def text_columns(df: DataFrame) -> list[str]:
    """Columns of type string, date or timestamp."""
    kinds = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def encode_features(df: DataFrame, few: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The codes table of every text, date and time column, and ``df`` with those columns coded.

    All columns are looked up together, a row for each value, and the codes come back by row.  Columns of up to ``few``
    distinct values, each of which fills many rows, are looked up in place, so that no task gathers a frequent value.
    """
    cols = text_columns(df)
    rows = reliable_checkpoint(df.select([_as_text(df, c).alias(c) if c in cols else F.col(c) for c in df.columns])
                               .withColumn("_row", F.monotonically_increasing_id()))
    codes = reliable_checkpoint(ordinal_codes(rows, cols))
    known = codes.where("value IS NOT NULL")
    many = [r["column_name"] for r in known.groupBy("column_name").count().where(F.col("count") > few).collect()]
    values = rows.select("_row", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("v")).select("_row", "v.*")
    key, is_long = ["column_name", "value"], F.col("column_name").isin(many)
    coded = values.where(is_long).join(known.where(is_long), key).union(values.where(~is_long).join(F.broadcast(known.where(~is_long)), key))
    # codes move to their row before they are put side by side: a single one takes far less memory than a row of them
    found = coded.select("_row", "column_name", "code").repartition("_row").groupBy("_row").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("code"))).alias(f"_{c}") for c in cols])
    out = rows.join(found, "_row", "left")
    return codes, out.select(*[F.coalesce(f"_{c}", F.lit(-1)).alias(c) if c in cols else F.col(c) for c in df.columns])


def encode_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of every text, date and time column of the enriched trips."""
    trips = inputs.enriched_trips(spark, data_dir)
    cols = text_columns(trips)
    as_text = trips.select(*[_as_text(trips, c).alias(c) for c in cols])
    return ordinal_codes(as_text, cols)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among all encoded trip columns, with features ranked against late_15."""
    trips = reliable_checkpoint(inputs.enriched_trips(spark, data_dir).drop("delay_class"))
    _, coded = encode_features(trips)
    cols = trips.columns
    coded = reliable_checkpoint(numeric(coded, cols))
    corr = correlation_matrix(coded, cols)
    excluded = {"dep_delay", "arr_delay", *LATE_FLAGS}
    ranked = rank_against(corr, "late_15", [c for c in cols if c not in excluded])
    return ranked.withColumn("known_before_departure",
                             ~F.col("a").isin(*UNKNOWN_BEFORE_DEPARTURE))


WEATHER_NUMERIC = ["gust_max", "temp_max", "temp_min", "prcp_mean", "sndp_mean", "visib_mean"]
WEATHER_FLAGS = ["frost", "rain", "snow", "thunder"]


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among delay and weather columns, weather ranked against late_15."""
    trips = inputs.weathered_trips(spark, data_dir)
    cols = ["dep_delay", "arr_delay", *LATE_FLAGS, *WEATHER_NUMERIC, *WEATHER_FLAGS]
    corr = correlation_matrix(reliable_checkpoint(numeric(trips, cols)), cols)
    return rank_against(corr, "late_15", WEATHER_NUMERIC + WEATHER_FLAGS)


WEATHER_BINS = {
    "snow_bin": ("sndp_mean", presets.SNOW_DEPTH_EDGES),
    "gust_bin": ("gust_max", presets.WIND_GUST_EDGES),
    "rain_bin": ("prcp_mean", presets.RAINFALL_EDGES),
    "tmax_bin": ("temp_max", presets.MAX_TEMPERATURE_EDGES),
    "tmin_bin": ("temp_min", presets.MIN_TEMPERATURE_EDGES),
    "visib_bin": ("visib_mean", presets.VISIBILITY_EDGES),
}


def binned_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of arrival delay and the 15-minute flag with zero-filled weather bin ordinals."""
    trips = inputs.weathered_trips(spark, data_dir)
    feats = {name: F.coalesce(bin_index(col, edges), F.lit(0)).cast("double")
             for name, (col, edges) in WEATHER_BINS.items()}
    feats["sndp_mean"] = F.coalesce("sndp_mean", F.lit(0.0))
    table = trips.select(*[v.alias(k) for k, v in feats.items()], "arr_delay",
                         F.col("late_15").cast("int").cast("double").alias("late_15"))
    corr = correlation_matrix(reliable_checkpoint(table), table.columns)
    out = corr.where(F.col("a").isin(*feats) & F.col("b").isin("arr_delay", "late_15"))
    return out.select(F.col("a").alias("feature"), F.col("b").alias("target"), "corr")


def delay_densities(spark: SparkSession, data_dir: str, grid: int = 200) -> DataFrame:
    """Kernel densities of arrival delay per duration class, and of arrival and departure delay."""
    trips = inputs.clean_trips(spark, data_dir)
    by_class = trips.filter(F.col("arr_delay").between(-10, 50)
                            & F.col("duration_class").isNotNull()).select(
        F.lit("arr_by_duration").alias("series"), F.col("duration_class").alias("group_value"),
        F.col("arr_delay").alias("value"))
    arr = trips.filter(F.col("arr_delay").between(-5, 20)).select(
        F.lit("arr").alias("series"), F.lit(None).cast("string").alias("group_value"),
        F.col("arr_delay").alias("value"))
    dep = trips.filter(F.col("dep_delay").between(-5, 20)).select(
        F.lit("dep").alias("series"), F.lit(None).cast("string").alias("group_value"),
        F.col("dep_delay").alias("value"))
    values = by_class.unionByName(arr).unionByName(dep)
    # Null group values must still join, so key on a non-null stand-in.
    values = values.withColumn("_g", F.coalesce("group_value", F.lit("\u0000")))
    dens = gaussian_density(values.select("series", "_g", "value"), ["series", "_g"], grid)
    return dens.select("series", F.when(F.col("_g") == "\u0000", None).otherwise(F.col("_g"))
                       .alias("group_value"), "idx", "x", "density")


def rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rates per destination region, one row per threshold."""
    wide = delays_by_destination_region(spark, data_dir)
    return wide.select("dest_region", F.explode(F.array(*[
        F.struct(F.lit(n).alias("threshold"), F.col(f"rate_{n}").alias("rate"))
        for n in presets.LATE_THRESHOLDS])).alias("r")).select("dest_region", "r.threshold", "r.rate")


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th arrival delay percentiles per destination region.

    A mergeable quantile sketch per group: memory is fixed by ``accuracy``,
    whatever the group size; rank error is at most n / ``accuracy``.
    """
    trips = inputs.enriched_trips(spark, data_dir).dropna(subset=["dest_region"])
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    return trips.groupBy("dest_region").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "dest_region", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_distinct_trains(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct train numbers per operator and year (HyperLogLog++ sketch)."""
    trips = inputs.clean_trips(spark, data_dir).dropna(subset=["operator_name"])
    return trips.groupBy("operator_name", "year").agg(
        F.approx_count_distinct("train_number", rsd).alias("train_numbers"))


CUBE_DIMENSIONS = ["year", "operator_name", "origin_name", "dest_name", "dest_region", "month",
                   "weekday", "dep_hour"]
CUBE_SETS = [[d] for d in CUBE_DIMENSIONS] + [["year", "month"], ["year", "operator_name"],
                                              ["year", "dest_region"], []]


def delay_cube(trips: DataFrame, sets: Sequence[Sequence[str]] = CUBE_SETS,
               dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Additive delay measures over grouping sets, one row per set and key combination.

    Only counts and sums are stored, so a dashboard can roll them up further.
    A null key stays a value of its own; ``grouping_set`` names the set.
    """
    gid = F.grouping_id(*dimensions)
    names = {}
    n = len(dimensions)
    for s in sets:
        bits = sum(1 << (n - 1 - i) for i, d in enumerate(dimensions) if d not in s)
        names[bits] = "+".join(s) if s else "total"
    name = None
    for bits, label in names.items():
        cond = F.col("_gid") == bits
        name = F.when(cond, label) if name is None else name.when(cond, label)
    v = F.col("arr_delay")
    grouped = trips.groupingSets([[F.col(d) for d in s] for s in sets], *dimensions)
    out = grouped.agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).alias("trips"), F.count(v).alias("delay_count"), F.sum(v).alias("delay_sum"),
        *[F.count_if(v >= F.lit(float(t))).alias(f"late_{t}_count") for t in presets.LATE_THRESHOLDS])
    return out.select(name.alias("grouping_set"), *dimensions, "trips", "delay_count", "delay_sum",
                      *[f"late_{t}_count" for t in presets.LATE_THRESHOLDS])


def kpi_cube(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The dashboard cube, written as Parquet and read back."""
    path = out_path or new_work_dir(spark, "kpi_cube")
    write_table(delay_cube(inputs.enriched_trips(spark, data_dir)), path)
    return spark.read.parquet(path)


def balanced_weather_sample(spark: SparkSession, data_dir: str, seed: int = 42,
                            rainy_from_bin: int = 2, other_fraction: float = 0.1) -> DataFrame:
    """Stratified sample of weather-attached trips that keeps every rainy-day trip.

    Trips whose rain bin is ``rainy_from_bin`` or more are all kept; others
    with probability ``other_fraction``.  The draw is a hash of the seed and
    the trip key, so it does not depend on partitioning or task retries.
    """
    trips = inputs.weathered_trips(spark, data_dir)
    trips = trips.withColumn("rain_bin", bin_index(F.coalesce("prcp_mean", F.lit(0.0)),
                                                   presets.RAINFALL_EDGES))
    u = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in TRIP_KEY]), F.lit(1 << 53))
         .cast("double") / float(1 << 53))
    keep = F.when(F.col("rain_bin") >= rainy_from_bin, F.lit(True)).otherwise(u < other_fraction)
    return trips.filter(keep).select("trip_id", "service_date", "year", "operator_name",
                                     "arr_delay", "late_15", "prcp_mean", "rain_bin")
