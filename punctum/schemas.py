"""Declared schemas of the raw input tables and column lists of derived tables."""

from pyspark.sql import types as T

S, D, DT, I, L, B = (T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(),
                     T.LongType(), T.BooleanType())
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STOP_EVENTS = _struct(
    ("trip_id", S), ("service_date", DT), ("train_number", S),
    ("origin_code", S), ("origin_point_type", S), ("origin_name", S),
    ("dest_code", S), ("dest_point_type", S), ("dest_name", S),
    ("operator_code", S), ("operator_name", S), ("service_code", S), ("service_label", S),
    ("stop_rank", I), ("point_code", S), ("point_type", S), ("point_name", S),
    ("line_code", S), ("kilometre_point", S), ("distance_m", D), ("event_type", S),
    ("scheduled_at", TS), ("observed_at", TS), ("estimated_at", TS),
    ("engine_id", S), ("composition", S), ("traction", S),
    ("service_family", S), ("file_year", I), ("line_no", L),
)

STATIONS_RAW = _struct(
    ("station_name", S), ("trigram", S), ("segments", S), ("geo_position", S),
    ("commune_code", S), ("uic_codes", S),
)

DEPARTMENTS = _struct(("department_code", S), ("department_name", S), ("region_name", S))

PLACES = _struct(("place_id", L), ("lat", D), ("lon", D), ("admin_name", S))

REGION_ALIASES = _struct(("admin_name", S), ("region_name", S))

WEATHER_OBS = _struct(
    ("station_id", S), ("station_name", S), ("obs_date", DT), ("latitude", D), ("longitude", D),
    ("elevation_m", D), ("gust_kn", D), ("temp_max_f", D), ("temp_min_f", D), ("prcp_in", D),
    ("sndp_in", D), ("visib_mi", D), ("frshtt", S),
)

WEATHER_HOURLY = _struct(
    ("station_id", S), ("observed_at", TS), ("latitude", D), ("longitude", D), ("temp_f", D),
    ("gust_kn", D), ("prcp_in", D), ("visib_mi", D),
)

HOLIDAYS = _struct(("holiday_date", DT), ("holiday_year", I), ("area", S), ("holiday_name", S))

REGULARITY = _struct(
    ("month_start", DT), ("service_kind", S), ("departure_station", S), ("arrival_station", S),
    ("mean_journey_min", D), ("planned_trains", L), ("cancelled_trains", L), ("cancel_comment", S),
    ("late_departures", L), ("mean_dep_delay_late", D), ("mean_dep_delay_all", D),
    ("dep_delay_comment", S), ("late_arrivals", L), ("mean_arr_delay_late", D),
    ("mean_arr_delay_all", D), ("arr_delay_comment", S), ("late_over_15", L), ("late_over_30", L),
    ("late_over_60", L), ("mean_delay_over_15_air", D),
    ("share_external", D), ("share_infrastructure", D), ("share_traffic", D),
    ("share_rolling_stock", D), ("share_station", D), ("share_passengers", D),
)

AXIS_RULES = _struct(("service_label", S), ("dest_region", S), ("axis", S))

TABLES = {
    "stop_events": STOP_EVENTS,
    "stations_raw": STATIONS_RAW,
    "departments": DEPARTMENTS,
    "places": PLACES,
    "region_aliases": REGION_ALIASES,
    "weather_obs": WEATHER_OBS,
    "weather_hourly": WEATHER_HOURLY,
    "holidays": HOLIDAYS,
    "regularity": REGULARITY,
    "axis_rules": AXIS_RULES,
}

# A trip is one value of these columns; ``year`` is the year of the delivery file.
TRIP_KEY = ["service_family", "year", "trip_id", "service_date", "train_number", "origin_code",
            "origin_name", "dest_code", "dest_name", "operator_name"]

# The stop columns that must all be present for a row to be used in trip assembly.
REQUIRED_STOP_COLUMNS = [
    "trip_id", "service_date", "train_number", "origin_code", "origin_name", "dest_code",
    "dest_name", "operator_code", "operator_name", "service_code", "service_label",
    "point_code", "distance_m", "event_type", "engine_id", "traction",
    "scheduled_at", "observed_at", "estimated_at",
]

TRIP_COLUMNS = TRIP_KEY + [
    "dep_service", "arr_service", "dep_engine", "arr_engine",
    "dep_scheduled", "dep_observed", "arr_scheduled", "arr_observed", "distance_m",
    "dep_delay", "arr_delay", "late_5", "late_10", "late_15", "late_30", "late_60",
    "scheduled_duration", "observed_duration", "duration_class",
    "month", "iso_week", "weekday", "dep_hour", "arr_hour",
]

STATION_ATTRIBUTES = ["segment", "department_code", "department", "region"]

ENRICHED_COLUMNS = TRIP_COLUMNS + [f"origin_{a}" for a in STATION_ATTRIBUTES] + [
    f"dest_{a}" for a in STATION_ATTRIBUTES] + ["is_holiday", "delay_class"]

WEATHER_COLUMNS = ["gust_max", "temp_max", "temp_min", "prcp_mean", "sndp_mean", "visib_mean",
                   "frost", "rain", "snow", "thunder"]

WEATHERED_COLUMNS = ENRICHED_COLUMNS + WEATHER_COLUMNS

TRIPS = _struct(
    ("service_family", S), ("year", I), ("trip_id", S), ("service_date", DT), ("train_number", S),
    ("origin_code", S), ("origin_name", S), ("dest_code", S), ("dest_name", S), ("operator_name", S),
    ("dep_service", S), ("arr_service", S), ("dep_engine", S), ("arr_engine", S),
    ("dep_scheduled", TS), ("dep_observed", TS), ("arr_scheduled", TS), ("arr_observed", TS),
    ("distance_m", L), ("dep_delay", D), ("arr_delay", D),
    ("late_5", B), ("late_10", B), ("late_15", B), ("late_30", B), ("late_60", B),
    ("scheduled_duration", D), ("observed_duration", D), ("duration_class", S),
    ("month", I), ("iso_week", I), ("weekday", I), ("dep_hour", I), ("arr_hour", I),
)

LIVE_INDICATORS = _struct(
    ("service_date", DT), ("operator_name", S), ("trips", L), ("mean_delay", D), ("rate_5", D),
    ("rate_15", D),
)
