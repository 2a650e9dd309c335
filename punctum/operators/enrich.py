"""Trip enrichment: station attributes at both ends, holidays, delay class, axis, weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctum import presets
from punctum.functions import bin_label, null_sentinels
from punctum.operators.geocode import nearest_place
from punctum.schemas import STATION_ATTRIBUTES


def attach_stations(trips: DataFrame, stations: DataFrame,
                    attributes: Sequence[str] = STATION_ATTRIBUTES) -> DataFrame:
    """Left-join the station dimension twice, as origin and as destination.

    A code listed k times in the dimension multiplies the trip k times, as a
    plain equi-join does; unmatched codes give null attributes.
    """
    dim = stations.select("station_code", *attributes)
    out = trips
    for side, code in (("origin", "origin_code"), ("dest", "dest_code")):
        d = dim.select(F.col("station_code").alias(f"_{side}_station"),
                       *[F.col(a).alias(f"{side}_{a}") for a in attributes])
        out = out.join(d, out[code] == d[f"_{side}_station"], "left").drop(f"_{side}_station")
    return out


def flag_dates(df: DataFrame, dates: DataFrame, date_col: str, dates_col: str,
               flag: str) -> DataFrame:
    """A boolean column telling whether ``date_col`` is among ``dates``; never adds rows."""
    distinct = dates.select(F.col(dates_col).alias("_flag_date")).dropna().distinct()
    return (df.join(distinct, df[date_col] == distinct["_flag_date"], "left")
            .withColumn(flag, F.col("_flag_date").isNotNull())
            .drop("_flag_date"))


def enrich_trips(trips: DataFrame, stations: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trips with origin and destination station attributes, holiday flag and delay class."""
    out = attach_stations(trips, stations)
    out = flag_dates(out, holidays, "service_date", "holiday_date", "is_holiday")
    return out.withColumn("delay_class", bin_label("arr_delay", presets.DELAY_CLASS_EDGES,
                                                   presets.DELAY_CLASS_LABELS))


def classify_axis(enriched: DataFrame, axis_rules: DataFrame,
                  origin_prefix: str = presets.CAPITAL_PREFIX,
                  label_prefix: str = presets.HIGH_SPEED_PREFIX) -> DataFrame:
    """High-speed trips leaving the capital, each labelled with its corridor axis.

    A rule naming the trip's destination region wins over the general rule of
    its service label; trips matching no rule keep a null axis.
    """
    trips = enriched.filter(F.col("origin_name").startswith(origin_prefix)
                            & F.col("arr_service").startswith(label_prefix))
    rules = axis_rules.select("service_label", "dest_region", "axis").distinct()
    specific = rules.filter(F.col("dest_region").isNotNull()).select(
        F.col("service_label").alias("_s_label"), F.col("dest_region").alias("_s_region"),
        F.col("axis").alias("_s_axis"))
    general = rules.filter(F.col("dest_region").isNull()).select(
        F.col("service_label").alias("_g_label"), F.col("axis").alias("_g_axis"))
    out = trips.join(specific, (trips["arr_service"] == specific["_s_label"])
                     & (trips["dest_region"] == specific["_s_region"]), "left")
    out = out.join(general, out["arr_service"] == general["_g_label"], "left")
    return (out.withColumn("axis", F.coalesce("_s_axis", "_g_axis"))
            .drop("_s_label", "_s_region", "_s_axis", "_g_label", "_g_axis"))


def attach_weather(enriched: DataFrame, weather_daily: DataFrame,
                   columns: Sequence[str] = ("gust_max", "temp_max", "temp_min", "prcp_mean",
                                             "sndp_mean", "visib_mean", "frost", "rain", "snow",
                                             "thunder")) -> DataFrame:
    """Daily weather of each trip's destination region on its service date (left join).

    The regional daily table is keyed by (region, date), so the join never adds
    rows.  It is rolled up before the join, which keeps it to regions x days.
    """
    w = weather_daily.select(
        F.col("region").alias("_w_region"), F.col("obs_date").alias("_w_date"), *columns)
    out = enriched.join(w, (enriched["dest_region"] == w["_w_region"])
                        & (enriched["service_date"] == w["_w_date"]), "left")
    return out.drop("_w_region", "_w_date")


def attach_hourly_weather(trips: DataFrame, stations: DataFrame, reports: DataFrame, cell_deg: float = 4.0) -> DataFrame:
    """The report nearest to each trip's origin in the hour it left (left join, never adds rows).

    Positions come from ``stations``, the southernmost and then westernmost of several under one code.
    The search runs once for each position and hour, however many trips left there.  Ties in distance go to the earliest report,
    then the lowest station id.  Missing measures stay null; no other report stands in.
    """
    places = stations.dropna(subset=["lat", "lon"]).groupBy(F.col("station_code").alias("_code")) \
        .agg(F.min(F.struct("lat", "lon")).alias("_at"))
    left = trips.join(places, trips["origin_code"] == places["_code"], "left").withColumns({
        "latitude": F.col("_at.lat"), "longitude": F.col("_at.lon"),
        "_day": F.to_date("dep_observed"), "_hour": F.hour("dep_observed")}).drop("_code", "_at")
    key = ["latitude", "longitude", "_day", "_hour"]
    heard = reports.select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.to_date("observed_at").alias("_day"),
        F.hour("observed_at").alias("_hour"), F.col("observed_at").alias("weather_at"), F.col("station_id").alias("weather_station"),
        ((null_sentinels("temp_f", presets.WEATHER_SENTINELS) - 32.0) * 5.0 / 9.0).alias("temp_c"),
        (null_sentinels("gust_kn", presets.WEATHER_SENTINELS) * presets.KNOTS_TO_KMH).alias("gust_kmh"),
        (null_sentinels("prcp_in", presets.WEATHER_SENTINELS) * presets.INCH_TO_MM).alias("prcp_mm"),
        (null_sentinels("visib_mi", presets.WEATHER_SENTINELS) * presets.MILE_TO_KM).alias("visib_km"))
    near = nearest_place(left.select(*key).distinct(), heard, cell_deg, ["_day", "_hour"], ["weather_at", "weather_station"])
    return left.join(near, key, "left").select(
        *trips.columns, "weather_station", "weather_at", "distance_km", "temp_c", "gust_kmh", "prcp_mm", "visib_km")
