"""Regional daily weather from station-day observations, and climate roll-ups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctum import presets
from punctum.functions import decode_flags, null_sentinels
from punctum.operators.geocode import geocode_points

MEASURES = ("gust_kn", "temp_max_f", "temp_min_f", "prcp_in", "sndp_in", "visib_mi")
DAILY_COLUMNS = ["region", "obs_date", "gust_max", "temp_max", "temp_min", "prcp_mean",
                 "sndp_mean", "visib_mean", *presets.WEATHER_FLAGS]
CLIMATE_MEASURES = ("gust_max", "temp_max", "temp_min", "prcp_mean", "sndp_mean")


def clean_observations(obs: DataFrame, max_elevation: float = 500.0,
                       sentinels: Sequence[float] = presets.WEATHER_SENTINELS,
                       flag_names: Sequence[str] = presets.WEATHER_FLAGS) -> DataFrame:
    """Sentinels become null, high or unknown-elevation stations drop out, flags are decoded."""
    out = obs.withColumns({m: null_sentinels(m, sentinels) for m in MEASURES})
    out = out.filter(F.col("elevation_m") < F.lit(max_elevation))
    return out.select("*", *decode_flags("frshtt", flag_names))


def build_weather(obs: DataFrame, places: DataFrame, region_aliases: DataFrame,
                  cell_deg: float = 1.0) -> DataFrame:
    """One metric row per region and day.

    Stations take the region of their nearest place; the geocoding runs once per
    distinct position, not per observation.  The roll-up takes the highest gust
    and high, the lowest low, and means of rain, snow depth and visibility, then
    converts units; a flag is true if any station had it.
    """
    clean = clean_observations(obs)
    points = geocode_points(clean.select("latitude", "longitude").distinct(), places,
                            region_aliases, cell_deg)
    regions = points.filter(F.col("region_name").isNotNull()).select("latitude", "longitude", "region_name")
    located = clean.join(regions, ["latitude", "longitude"])
    daily = located.groupBy(F.col("region_name").alias("region"), "obs_date").agg(
        F.max("gust_kn").alias("_gust"), F.max("temp_max_f").alias("_tmax"),
        F.min("temp_min_f").alias("_tmin"), F.avg("prcp_in").alias("_prcp"),
        F.avg("sndp_in").alias("_sndp"), F.avg("visib_mi").alias("_visib"),
        *[F.bool_or(f).alias(f) for f in presets.WEATHER_FLAGS])
    return daily.select(
        "region", "obs_date",
        (F.col("_gust") * presets.KNOTS_TO_KMH).alias("gust_max"),
        ((F.col("_tmax") - 32.0) * 5.0 / 9.0).alias("temp_max"),
        ((F.col("_tmin") - 32.0) * 5.0 / 9.0).alias("temp_min"),
        (F.col("_prcp") * presets.INCH_TO_MM).alias("prcp_mean"),
        (F.col("_sndp") * presets.INCH_TO_CM).alias("sndp_mean"),
        (F.col("_visib") * presets.MILE_TO_KM).alias("visib_mean"),
        *presets.WEATHER_FLAGS)


def monthly_climate(daily: DataFrame, measures: Sequence[str] = CLIMATE_MEASURES) -> DataFrame:
    """Means of the daily measures per year, month and region."""
    return (daily.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"),
                          "region")
            .agg(*[F.avg(m).alias(m) for m in measures]))


def national_climate(monthly: DataFrame, measures: Sequence[str] = CLIMATE_MEASURES) -> DataFrame:
    """Unweighted mean over regions of the regional monthly means."""
    return monthly.groupBy("year", "month").agg(*[F.avg(m).alias(m) for m in measures])
