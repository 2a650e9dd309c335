"""The shared stages every job starts from, read from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctum.operators.enrich import attach_weather, classify_axis, enrich_trips
from punctum.operators.stations import build_stations
from punctum.operators.trips import trips_from_stops
from punctum.operators.weather import build_weather
from punctum.sources import read_table


def stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_events")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip with delays and calendar features."""
    return trips_from_stops(stops(spark, data_dir))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stations(read_table(spark, data_dir, "stations_raw"),
                          read_table(spark, data_dir, "departments"))


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with station attributes, holiday flag and delay class."""
    return enrich_trips(clean_trips(spark, data_dir), stations(spark, data_dir),
                        read_table(spark, data_dir, "holidays"))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric daily weather per region."""
    return build_weather(read_table(spark, data_dir, "weather_obs"),
                         read_table(spark, data_dir, "places"),
                         read_table(spark, data_dir, "region_aliases"))


def weathered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips with the daily weather of their destination region."""
    return attach_weather(enriched_trips(spark, data_dir), weather_daily(spark, data_dir))


def axis_trips(spark: SparkSession, data_dir: str, origin_prefix: str | None = None,
               label_prefix: str | None = None) -> DataFrame:
    kwargs = {}
    if origin_prefix is not None:
        kwargs["origin_prefix"] = origin_prefix
    if label_prefix is not None:
        kwargs["label_prefix"] = label_prefix
    return classify_axis(enriched_trips(spark, data_dir), read_table(spark, data_dir, "axis_rules"),
                         **kwargs)
