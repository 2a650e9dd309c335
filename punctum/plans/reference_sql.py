"""DuckDB SQL that states what several jobs return, used by the test-suite as an independent check.

Each constant is a complete query over the input tables registered as views
under their own names (``stop_events``, ``stations_raw``, ...).  The SQL is
written for clarity, not speed: it is the specification the Spark jobs are
compared with, row for row.
"""

_REQUIRED = ["trip_id", "service_date", "train_number", "origin_code", "origin_name", "dest_code",
             "dest_name", "operator_code", "operator_name", "service_code", "service_label",
             "point_code", "distance_m", "event_type", "engine_id", "traction",
             "scheduled_at", "observed_at", "estimated_at"]

_KEY = ["service_family", "file_year", "trip_id", "service_date", "train_number", "origin_code",
        "origin_name", "dest_code", "dest_name", "operator_name"]

# Endpoint rows after null removal, with their role.
TAGGED_STOPS_SQL = f"""
SELECT *, CASE WHEN is_dep AND NOT is_arr THEN 'departure'
               WHEN is_arr AND NOT is_dep THEN 'arrival' END AS role
FROM (
  SELECT *,
    coalesce(point_code = origin_code AND event_type IN ('D', 'P', 'I'), false) AS is_dep,
    coalesce(point_code = dest_code AND event_type IN ('A', 'P', 'I'), false) AS is_arr
  FROM stop_events
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _REQUIRED)}
) s
"""

# One row per trip with delays and calendar features.
CLEAN_TRIPS_SQL = f"""
WITH tagged AS ({TAGGED_STOPS_SQL}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(_KEY)}, role ORDER BY line_no) AS rn
    FROM tagged WHERE role IS NOT NULL) WHERE rn = 1
),
pairs AS (
  SELECT d.service_family, d.file_year AS year, d.trip_id, d.service_date, d.train_number,
    d.origin_code, d.origin_name, d.dest_code, d.dest_name, d.operator_name,
    d.service_label AS dep_service, a.service_label AS arr_service,
    d.engine_id AS dep_engine, a.engine_id AS arr_engine,
    d.scheduled_at AS dep_scheduled, d.observed_at AS dep_observed,
    a.scheduled_at AS arr_scheduled, a.observed_at AS arr_observed,
    CAST(trunc(a.distance_m) AS BIGINT) AS distance_m
  FROM firsts d JOIN firsts a ON {' AND '.join(f'd.{k} = a.{k}' for k in _KEY)}
  WHERE d.role = 'departure' AND a.role = 'arrival'
),
delays AS (
  SELECT *,
    date_diff('microsecond', dep_scheduled, dep_observed) / 60000000.0::DOUBLE AS dep_delay,
    date_diff('microsecond', arr_scheduled, arr_observed) / 60000000.0::DOUBLE AS arr_delay,
    date_diff('microsecond', dep_scheduled, arr_scheduled) / 60000000.0::DOUBLE AS scheduled_duration,
    date_diff('microsecond', dep_observed, arr_observed) / 60000000.0::DOUBLE AS observed_duration
  FROM pairs
)
SELECT service_family, year, trip_id, service_date, train_number, origin_code, origin_name,
  dest_code, dest_name, operator_name, dep_service, arr_service, dep_engine, arr_engine,
  dep_scheduled, dep_observed, arr_scheduled, arr_observed, distance_m, dep_delay, arr_delay,
  arr_delay >= 5 AS late_5, arr_delay >= 10 AS late_10, arr_delay >= 15 AS late_15,
  arr_delay >= 30 AS late_30, arr_delay >= 60 AS late_60,
  scheduled_duration, observed_duration,
  CASE WHEN scheduled_duration >= 0 AND scheduled_duration < 90 THEN '<1h30'
       WHEN scheduled_duration >= 90 AND scheduled_duration < 180 THEN '1h30-3h'
       WHEN scheduled_duration >= 180 THEN '>3h' END AS duration_class,
  CAST(month(service_date) AS INTEGER) AS month,
  CAST(weekofyear(service_date) AS INTEGER) AS iso_week,
  CAST(isodow(service_date) - 1 AS INTEGER) AS weekday,
  CAST(hour(dep_observed) AS INTEGER) AS dep_hour,
  CAST(hour(arr_observed) AS INTEGER) AS arr_hour
FROM delays
"""

# One row per station code.
STATIONS_SQL = """
SELECT s.station_name AS name, s.trigram, list_min(string_split(s.segments, ';')) AS segment,
  s.commune_code, s.uic, right(s.uic, 6) AS station_code, left(s.commune_code, 2) AS department_code,
  dep.department_name AS department, dep.region_name AS region,
  TRY_CAST(trim(split_part(s.geo_position, ',', 1)) AS DOUBLE) AS lat,
  TRY_CAST(trim(split_part(s.geo_position, ',', 2)) AS DOUBLE) AS lon
FROM (SELECT *, unnest(CASE WHEN uic_codes IS NULL THEN [NULL::VARCHAR]
                            ELSE string_split(uic_codes, ';') END) AS uic
      FROM stations_raw) s
LEFT JOIN departments dep ON left(s.commune_code, 2) = dep.department_code
"""

_DELAY_CLASS = """CASE WHEN arr_delay < -10 THEN '-10-' WHEN arr_delay < -5 THEN '[-10,-5['
  WHEN arr_delay < 0 THEN '[-5,0[' WHEN arr_delay < 5 THEN '[0,5[' WHEN arr_delay < 10 THEN '[5,10['
  WHEN arr_delay < 15 THEN '[10,15[' WHEN arr_delay < 30 THEN '[15,30[' WHEN arr_delay < 60 THEN '[30,60['
  WHEN arr_delay >= 60 THEN '[60+]' END"""

# Clean trips with station attributes at both ends, holiday flag and delay class.
ENRICHED_TRIPS_SQL = f"""
WITH trips AS ({CLEAN_TRIPS_SQL}), stations AS ({STATIONS_SQL})
SELECT t.*,
  o.segment AS origin_segment, o.department_code AS origin_department_code,
  o.department AS origin_department, o.region AS origin_region,
  d.segment AS dest_segment, d.department_code AS dest_department_code,
  d.department AS dest_department, d.region AS dest_region,
  EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = t.service_date) AS is_holiday,
  {_DELAY_CLASS} AS delay_class
FROM trips t
LEFT JOIN stations o ON t.origin_code = o.station_code
LEFT JOIN stations d ON t.dest_code = d.station_code
"""


def _indicators(rates=(5, 10, 15, 30, 60), mean=True, median=True):
    cols = []
    if mean:
        cols.append("avg(arr_delay) AS mean_delay")
    if median:
        cols.append("median(arr_delay) AS median_delay")
    cols += [f"CAST(count_if(arr_delay >= {n}) AS DOUBLE) / count(*) AS rate_{n}" for n in rates]
    cols.append("count(*) AS trips")
    return ", ".join(cols)


FULL_INDICATORS = _indicators()
SHORT_INDICATORS = _indicators((5, 10, 15))

_ENRICHED = f"WITH enriched AS ({ENRICHED_TRIPS_SQL})"
_TRIPS = f"WITH trips AS ({CLEAN_TRIPS_SQL})"

DELAYS_BY_DESTINATION_REGION_SQL = f"""{_ENRICHED}
SELECT dest_region, {FULL_INDICATORS} FROM enriched WHERE dest_region IS NOT NULL GROUP BY dest_region"""

DELAYS_BY_ORIGIN_REGION_SQL = f"""{_ENRICHED}
SELECT origin_region, {SHORT_INDICATORS} FROM enriched WHERE origin_region IS NOT NULL
GROUP BY origin_region"""

DELAYS_BY_MONTH_AND_REGION_SQL = f"""{_ENRICHED}
SELECT month, dest_region, {_indicators((5,), False, False)} FROM enriched
WHERE month IS NOT NULL AND dest_region IS NOT NULL GROUP BY month, dest_region"""

DELAYS_BY_DEPARTMENT_SQL = f"""{_ENRICHED}
SELECT e.dest_department_code, d.department_name AS dest_department, e.mean_delay, e.median_delay,
  e.trips
FROM (SELECT dest_department_code, avg(arr_delay) AS mean_delay, median(arr_delay) AS median_delay,
        count(*) AS trips
      FROM enriched WHERE dest_department_code IS NOT NULL GROUP BY dest_department_code
      ORDER BY dest_department_code LIMIT 10) e
LEFT JOIN departments d ON d.department_code = e.dest_department_code"""

DELAYS_BY_STATION_SEGMENT_SQL = f"""{_ENRICHED}
SELECT origin_segment, {FULL_INDICATORS} FROM enriched WHERE origin_segment IS NOT NULL
GROUP BY origin_segment"""

WORST_BUSY_STATIONS_SQL = f"""{_ENRICHED},
stats AS (SELECT dest_name, {SHORT_INDICATORS} FROM enriched WHERE dest_name IS NOT NULL
          GROUP BY dest_name),
busy AS (SELECT * FROM stats ORDER BY trips DESC, dest_name LIMIT 50)
SELECT * FROM busy ORDER BY rate_5 DESC, trips DESC, dest_name LIMIT 10"""

DELAYS_BY_SERVICE_TYPE_SQL = f"""{_ENRICHED}
SELECT arr_service, {FULL_INDICATORS} FROM enriched WHERE arr_service IS NOT NULL
GROUP BY arr_service"""

DELAYS_BY_OPERATOR_SQL = f"""{_ENRICHED}
SELECT operator_name, {FULL_INDICATORS} FROM enriched WHERE operator_name IS NOT NULL
GROUP BY operator_name"""

DELAYS_BY_MONTH_SQL = f"""{_ENRICHED}
SELECT month, {FULL_INDICATORS} FROM enriched WHERE month IS NOT NULL GROUP BY month"""

DELAYS_BY_WEEKDAY_SQL = f"""{_ENRICHED}
SELECT weekday, {FULL_INDICATORS} FROM enriched WHERE weekday IS NOT NULL GROUP BY weekday"""

DELAYS_BY_DEPARTURE_HOUR_SQL = f"""{_ENRICHED}
SELECT dep_hour, {FULL_INDICATORS} FROM enriched WHERE dep_hour IS NOT NULL GROUP BY dep_hour
HAVING count(*) > 2000"""

DELAYS_BY_WEEKDAY_AND_HOUR_SQL = f"""{_ENRICHED},
stats AS (SELECT weekday, dep_hour, {_indicators(mean=False, median=False)} FROM enriched
          WHERE weekday IS NOT NULL AND dep_hour IS NOT NULL GROUP BY weekday, dep_hour)
SELECT weekday, dep_hour,
  {', '.join(f'CASE WHEN trips >= 400 THEN rate_{n} END AS rate_{n}' for n in (5, 10, 15, 30, 60))},
  trips FROM stats"""

CORRIDOR_BY_HOUR_SQL = f"""{_ENRICHED}
SELECT dep_hour, {FULL_INDICATORS} FROM enriched
WHERE starts_with(origin_name, 'Aurel') AND starts_with(dest_name, 'Brisac') AND dep_hour IS NOT NULL
GROUP BY dep_hour HAVING count(*) > 100"""

BUSIEST_STATIONS_SQL = f"""{_TRIPS},
counts AS (
  SELECT 'origin' AS role, origin_name AS name, count(*) AS trips FROM trips GROUP BY origin_name
  UNION ALL
  SELECT 'destination', dest_name, count(*) FROM trips GROUP BY dest_name)
SELECT role, name, CAST(rank AS INTEGER) AS rank, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY role ORDER BY trips DESC, name) AS rank FROM counts)
WHERE rank <= 10"""

DESTINATIONS_FROM_SQL = f"""{_TRIPS}
SELECT dest_name, count(*) AS trips FROM trips WHERE starts_with(origin_name, 'Aurel')
GROUP BY dest_name ORDER BY trips DESC, dest_name LIMIT 10"""

WORST_TRAIN_NUMBERS_SQL = f"""{_ENRICHED}
SELECT train_number,
  arg_min(origin_name, (service_date, trip_id)) FILTER (WHERE origin_name IS NOT NULL) AS origin_name,
  arg_min(dest_name, (service_date, trip_id)) FILTER (WHERE dest_name IS NOT NULL) AS dest_name,
  {FULL_INDICATORS}
FROM enriched WHERE train_number IS NOT NULL GROUP BY train_number HAVING count(*) > 10
ORDER BY rate_15 DESC, trips DESC, train_number LIMIT 10"""

_ROUTES = f"""{_ENRICHED},
routes AS (SELECT origin_name || ' → ' || dest_name AS route, arr_delay FROM enriched)"""

WORST_ROUTES_SQL = f"""{_ROUTES}
SELECT route, {FULL_INDICATORS} FROM routes WHERE route IS NOT NULL GROUP BY route
HAVING count(*) > 100 ORDER BY rate_60 DESC, trips DESC, route LIMIT 10"""

BUSIEST_ROUTES_SQL = f"""{_ROUTES}
SELECT route, {FULL_INDICATORS} FROM routes WHERE route IS NOT NULL GROUP BY route
ORDER BY trips DESC, route LIMIT 10"""

RUNS_DISTRIBUTION_SQL = f"""{_TRIPS},
runs AS (SELECT train_number, count(*) AS n FROM trips WHERE train_number IS NOT NULL
         GROUP BY train_number),
hist AS (SELECT n // 10 AS bin, count(*) AS train_numbers FROM runs GROUP BY 1),
grid AS (SELECT unnest(range(0, (SELECT max(bin) FROM hist) + 1)) AS bin)
SELECT CAST(g.bin AS INTEGER) AS bin, CAST(g.bin * 10 AS BIGINT) AS lower,
  CAST(g.bin * 10 + 10 AS BIGINT) AS upper, coalesce(h.train_numbers, 0) AS train_numbers
FROM grid g LEFT JOIN hist h ON g.bin = h.bin"""

_TRIP_KEY_ORDER = ("service_family, year, trip_id, service_date, train_number, origin_code, "
                   "origin_name, dest_code, dest_name, operator_name")

EXTREME_TRIPS_SQL = f"""{_TRIPS}
SELECT * FROM (
  SELECT 'latest_arrival' AS kind,
    CAST(row_number() OVER (ORDER BY arr_delay DESC, {_TRIP_KEY_ORDER}) AS INTEGER) AS rank,
    {_TRIP_KEY_ORDER}, dep_delay, arr_delay FROM trips WHERE arr_delay IS NOT NULL)
WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'earliest_departure' AS kind,
    CAST(row_number() OVER (ORDER BY dep_delay, {_TRIP_KEY_ORDER}) AS INTEGER) AS rank,
    {_TRIP_KEY_ORDER}, dep_delay, arr_delay FROM trips WHERE dep_delay IS NOT NULL)
WHERE rank <= 5"""

DELAY_CLASS_COUNTS_SQL = f"""{_ENRICHED},
long AS (
  SELECT 'duration_class' AS dimension, duration_class AS value, delay_class FROM enriched
  UNION ALL SELECT 'arr_hour', CAST(arr_hour AS VARCHAR), delay_class FROM enriched
  UNION ALL SELECT 'month', CAST(month AS VARCHAR), delay_class FROM enriched)
SELECT dimension, value, delay_class, count(*) AS trips FROM long
WHERE value IS NOT NULL AND delay_class IS NOT NULL GROUP BY ALL"""

DELAY_PROPAGATION_SQL = f"""{_TRIPS}
SELECT CAST(floor(dep_delay) AS BIGINT) AS dep_cell, CAST(floor(arr_delay) AS BIGINT) AS arr_cell,
  CASE WHEN arr_delay < dep_delay THEN 'recovered' WHEN arr_delay = dep_delay THEN 'kept'
       ELSE 'worsened' END AS outcome, count(*) AS trips
FROM trips WHERE dep_delay > -100 AND arr_delay < 600 GROUP BY ALL"""

WEEK_CALENDAR_SQL = """
WITH counts AS (SELECT weekofyear(holiday_date) AS iso_week, count(*) AS n FROM holidays
                WHERE holiday_year = 2024 GROUP BY 1)
SELECT CAST(w AS INTEGER) AS iso_week, CAST(coalesce(n, 0) AS BIGINT) AS holiday_count,
  w IN (1, 7, 8, 15, 16, 28, 29, 30, 31, 32, 33, 34, 35, 43, 44, 52) AS is_school_holiday
FROM range(1, 53) t(w) LEFT JOIN counts c ON c.iso_week = t.w"""

DELAYS_BY_WEEK_SQL = f"""{_ENRICHED}
SELECT iso_week, CAST(NULL AS VARCHAR) AS label, {FULL_INDICATORS} FROM enriched
WHERE year = 2024 GROUP BY iso_week"""

WEEK_WITH_HOLIDAYS_SQL = f"""{_ENRICHED},
cal AS ({WEEK_CALENDAR_SQL}),
stats AS (SELECT iso_week, {FULL_INDICATORS} FROM enriched
          WHERE year = 2024 AND starts_with(origin_name, 'Aurel') GROUP BY iso_week)
SELECT c.iso_week, c.holiday_count, c.is_school_holiday, s.mean_delay, s.median_delay,
  s.rate_5, s.rate_10, s.rate_15, s.rate_30, s.rate_60, coalesce(s.trips, 0) AS trips
FROM cal c LEFT JOIN stats s ON s.iso_week = c.iso_week"""

YEAR_OVER_YEAR_SQL = f"""{_TRIPS}
SELECT year, month, {_indicators((5, 15), False, False)} FROM trips GROUP BY year, month"""

MONTHLY_TIMELINE_SQL = f"""{_TRIPS},
labels AS (SELECT * FROM (VALUES (2019, 6, 'heat'), (2022, 7, 'heat'), (2019, 12, 'strike'),
  (2023, 3, 'strike'), (2020, 4, 'lockdown'), (2020, 11, 'lockdown'), (2021, 4, 'lockdown'),
  (2024, 7, 'sabotage'), (2024, 11, 'storm')) v(y, m, label))
SELECT t.year, t.month, l.label, {', '.join(f't.rate_{n}' for n in (5, 10, 15, 30, 60))}, t.trips
FROM (SELECT year, month, {_indicators(mean=False, median=False)} FROM trips GROUP BY year, month) t
LEFT JOIN labels l ON l.y = t.year AND l.m = t.month"""

RATES_LONG_SQL = f"""WITH wide AS ({DELAYS_BY_DESTINATION_REGION_SQL})
SELECT dest_region, 5 AS threshold, rate_5 AS rate FROM wide
UNION ALL SELECT dest_region, 10, rate_10 FROM wide
UNION ALL SELECT dest_region, 15, rate_15 FROM wide
UNION ALL SELECT dest_region, 30, rate_30 FROM wide
UNION ALL SELECT dest_region, 60, rate_60 FROM wide"""

OFFICIAL_PUNCTUALITY_SQL = f"""{_TRIPS},
rated AS (SELECT *, CASE duration_class WHEN '<1h30' THEN 5 WHEN '1h30-3h' THEN 10
                       WHEN '>3h' THEN 15 END AS thr FROM trips)
SELECT year, month, operator_name, count(*) AS trips, count_if(arr_delay < thr) AS punctual,
  CAST(count_if(arr_delay < thr) AS DOUBLE) / count(*) AS punctuality
FROM rated WHERE thr IS NOT NULL AND arr_delay IS NOT NULL AND operator_name IS NOT NULL
GROUP BY year, month, operator_name"""

_MEASURES = ["dep_delay", "arr_delay", "scheduled_duration", "observed_duration", "distance_m"]

DESCRIBE_DELAYS_SQL = f"""{_TRIPS}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std,
  CAST(min({m}) AS DOUBLE) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50,
  quantile_cont({m}, 0.75) AS q75, CAST(max({m}) AS DOUBLE) AS max FROM trips""" for m in _MEASURES)

_MATRIX = ["dep_delay", "arr_delay", "scheduled_duration", "observed_duration", "distance_m",
           "month", "iso_week", "weekday", "dep_hour", "arr_hour"]


def _corr(a, b):
    return (f"CASE WHEN count({a} * {b}) < 2 OR var_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0 "
            f"OR var_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
            f"ELSE corr({a}, {b}) END")


DELAY_CORRELATION_MATRIX_SQL = f"""{_TRIPS}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_corr(a, b)} AS corr FROM trips" for a in _MATRIX for b in _MATRIX)

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS rows FROM stop_events WHERE event_type IS NOT NULL GROUP BY event_type"""

DISTINCT_TRIP_COUNTS_SQL = """
SELECT service_family, file_year, count(*) AS stop_rows, count(DISTINCT trip_id) AS trips,
  count(DISTINCT train_number) AS train_numbers,
  count(DISTINCT CASE WHEN origin_code IS NOT NULL AND dest_code IS NOT NULL
                      THEN (origin_code, dest_code) END) AS routes
FROM stop_events GROUP BY service_family, file_year"""

INCOMPLETE_STOP_ROWS_SQL = """
SELECT * FROM stop_events
WHERE scheduled_at IS NULL OR observed_at IS NULL OR estimated_at IS NULL"""

CLEANING_LOSS_SQL = f"""{_TRIPS},
before AS (SELECT file_year AS year, count(*) AS rows_before, count(DISTINCT trip_id) AS trips_before
           FROM stop_events GROUP BY file_year),
after AS (SELECT year, count(DISTINCT trip_id) AS trips_after FROM trips GROUP BY year)
SELECT b.year, b.rows_before, b.trips_before, coalesce(a.trips_after, 0) AS trips_after,
  CAST(b.trips_before - coalesce(a.trips_after, 0) AS DOUBLE) / b.trips_before AS loss
FROM before b LEFT JOIN after a ON a.year = b.year"""

ENDPOINT_COVERAGE_SQL = f"""WITH tagged AS ({TAGGED_STOPS_SQL})
SELECT CAST(roles AS INTEGER) AS roles, count(*) AS trips FROM (
  SELECT count(DISTINCT role) AS roles FROM tagged WHERE role IS NOT NULL
  GROUP BY {', '.join(_KEY)}) GROUP BY roles"""

DUPLICATE_TRIP_KEYS_SQL = f"""WITH tagged AS ({TAGGED_STOPS_SQL})
SELECT line_no, trip_id, engine_id, role, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY {', '.join(_KEY)}, engine_id, role) AS copies
  FROM tagged WHERE role IS NOT NULL) WHERE copies >= 2"""

STOP_DELAYS_SQL = """
WITH once AS (SELECT DISTINCT line_no, point_code, scheduled_at, observed_at FROM stop_events
              WHERE point_code IS NOT NULL AND scheduled_at IS NOT NULL AND observed_at IS NOT NULL),
d AS (SELECT point_code, date_diff('microsecond', scheduled_at, observed_at) / 60000000.0::DOUBLE AS delay
      FROM once)
SELECT point_code, count(*) AS rows, avg(delay) AS mean_delay, median(delay) AS median_delay,
  CAST(count_if(delay >= 5) AS DOUBLE) / count(*) AS rate_5
FROM d GROUP BY point_code"""

DELAY_GROWTH_BY_STOP_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT trip_id, service_date, file_year, stop_rank,
      date_diff('microsecond', scheduled_at, observed_at) / 60000000.0::DOUBLE AS delay,
      row_number() OVER (PARTITION BY trip_id, service_date, file_year, stop_rank ORDER BY line_no) AS rn
    FROM stop_events WHERE scheduled_at IS NOT NULL AND observed_at IS NOT NULL) WHERE rn = 1),
steps AS (
  SELECT stop_rank, delay - lag(delay) OVER (PARTITION BY trip_id, service_date, file_year
                                             ORDER BY stop_rank NULLS LAST) AS increment
  FROM firsts)
SELECT stop_rank, count(*) AS increments, avg(increment) AS mean_increment,
  CAST(count_if(increment > 0) AS DOUBLE) / count(*) AS share_worse
FROM steps WHERE increment IS NOT NULL GROUP BY stop_rank"""

_CAUSES = ["external", "infrastructure", "traffic", "rolling_stock", "station", "passengers"]

CAUSE_SHARES_SQL = """
WITH rows AS (SELECT month(month_start) AS month, planned_trains - cancelled_trains AS run, *
              FROM regularity WHERE year(month_start) = 2023),
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT month, '{c}' AS cause, share_{c} AS s, run FROM rows" for c in _CAUSES) + """),
per_cause AS (SELECT month, cause,
  CASE WHEN sum(run) = 0 OR sum(run) IS NULL THEN NULL
       ELSE coalesce(sum(s * run), 0) / sum(run) END AS share FROM long GROUP BY month, cause),
per_month AS (SELECT month, sum(late_arrivals) AS late_arrivals, sum(run) AS trains_run
              FROM rows GROUP BY month),
totals AS (SELECT month, coalesce(sum(share), 0) AS share_total FROM per_cause GROUP BY month)
SELECT CAST(c.month AS INTEGER) AS month, c.cause, c.share, CAST(m.late_arrivals AS BIGINT) AS late_arrivals,
  CAST(m.trains_run AS BIGINT) AS trains_run, t.share_total
FROM per_cause c JOIN per_month m ON m.month = c.month JOIN totals t ON t.month = c.month"""

CAUSE_CONTRIBUTIONS_SQL = f"""WITH s AS ({CAUSE_SHARES_SQL})
SELECT month, cause, CASE WHEN trains_run = 0 THEN NULL
                          ELSE share * late_arrivals / trains_run END AS contribution FROM s"""

_HAVERSINE = """2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin((radians(pl.lat) - radians(p.latitude)) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(pl.lat))
      * pow(sin((radians(pl.lon) - radians(p.longitude)) / 2), 2))))"""

# Nearest place of every distinct weather position, by brute force over all places.
GEOCODE_WEATHER_POINTS_SQL = f"""
WITH pts AS (SELECT DISTINCT latitude, longitude FROM weather_obs
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT p.latitude, p.longitude, arg_min(pl.place_id, ({_HAVERSINE}, pl.place_id)) AS place_id
  FROM pts p, places pl GROUP BY p.latitude, p.longitude)
SELECT n.latitude, n.longitude, n.place_id, pl.admin_name, a.region_name
FROM near n JOIN places pl ON pl.place_id = n.place_id
LEFT JOIN region_aliases a ON a.admin_name = pl.admin_name"""

# Metric daily weather per region.
WEATHER_DAILY_SQL = f"""
WITH obs AS (
  SELECT obs_date, latitude, longitude,
    {', '.join(f"CASE WHEN {c} IN (99.99, 999.9, 9999.9) THEN NULL ELSE {c} END AS {c}"
               for c in ("gust_kn", "temp_max_f", "temp_min_f", "prcp_in", "sndp_in", "visib_mi"))},
    {', '.join(f"substr(frshtt, {i + 1}, 1) = '1' AS {f}"
               for i, f in enumerate(("frost", "rain", "snow", "hail", "thunder", "tornado")))}
  FROM weather_obs WHERE elevation_m < 500),
geo AS ({GEOCODE_WEATHER_POINTS_SQL})
SELECT g.region_name AS region, o.obs_date,
  max(gust_kn) * 1.852 AS gust_max, (max(temp_max_f) - 32) * 5.0 / 9.0 AS temp_max,
  (min(temp_min_f) - 32) * 5.0 / 9.0 AS temp_min, avg(prcp_in) * 25.4 AS prcp_mean,
  avg(sndp_in) * 2.54 AS sndp_mean, avg(visib_mi) * 1.60934 AS visib_mean,
  bool_or(frost) AS frost, bool_or(rain) AS rain, bool_or(snow) AS snow, bool_or(hail) AS hail,
  bool_or(thunder) AS thunder, bool_or(tornado) AS tornado
FROM obs o JOIN geo g ON g.latitude = o.latitude AND g.longitude = o.longitude
WHERE g.region_name IS NOT NULL GROUP BY g.region_name, o.obs_date"""

MONTHLY_CLIMATE_SQL = f"""WITH w AS ({WEATHER_DAILY_SQL})
SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, region,
  avg(gust_max) AS gust_max, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
  avg(prcp_mean) AS prcp_mean, avg(sndp_mean) AS sndp_mean
FROM w GROUP BY ALL"""

NATIONAL_CLIMATE_SQL = f"""WITH m AS ({MONTHLY_CLIMATE_SQL})
SELECT year, month, avg(gust_max) AS gust_max, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min,
  avg(prcp_mean) AS prcp_mean, avg(sndp_mean) AS sndp_mean FROM m GROUP BY year, month"""

# Enriched trips with the weather of their destination region on their service date.
WEATHERED_TRIPS_SQL = f"""WITH e AS ({ENRICHED_TRIPS_SQL}), w AS ({WEATHER_DAILY_SQL})
SELECT e.*, w.gust_max, w.temp_max, w.temp_min, w.prcp_mean, w.sndp_mean, w.visib_mean,
  w.frost, w.rain, w.snow, w.thunder
FROM e LEFT JOIN w ON w.region = e.dest_region AND w.obs_date = e.service_date"""


def _bin_report(value, edges, labels):
    cases = " ".join(
        f"WHEN v >= {lo}" + (f" AND v < {hi}" if hi is not None else "") + f" THEN {i}"
        for i, (lo, hi) in enumerate(zip(edges, list(edges[1:]) + [None])) if lo is not None)
    values = ", ".join(f"({i}, '{lab}')" for i, lab in enumerate(labels))
    return f"""WITH t AS ({WEATHERED_TRIPS_SQL}),
b AS (SELECT CASE {cases} END AS bin, arr_delay FROM (SELECT {value} AS v, arr_delay FROM t)),
s AS (SELECT bin, {FULL_INDICATORS} FROM b WHERE bin IS NOT NULL GROUP BY bin),
bins AS (SELECT * FROM (VALUES {values}) v(bin, label))
SELECT CAST(bins.bin AS INTEGER) AS bin, bins.label, s.mean_delay, s.median_delay, s.rate_5,
  s.rate_10, s.rate_15, s.rate_30, s.rate_60, coalesce(s.trips, 0) AS trips
FROM bins LEFT JOIN s ON s.bin = bins.bin"""


DELAYS_BY_SNOW_DEPTH_SQL = _bin_report(
    "coalesce(sndp_mean, 0)", [0, 1, 20, 100], ["[0, 1[", "[1, 20[", "[20, 100[", "[100, +inf["])
DELAYS_BY_WIND_GUST_SQL = _bin_report(
    "gust_max", [0, 30, 40, 50, 60, 70, 80],
    ["[0, 30[", "[30, 40[", "[40, 50[", "[50, 60[", "[60, 70[", "[70, 80[", "[80, +inf["])
DELAYS_BY_RAINFALL_SQL = _bin_report(
    "coalesce(prcp_mean, 0)", [0, 5, 10, 15], ["[0, 5[", "[5, 10[", "[10, 15[", "[15, +inf["])
DELAYS_BY_MAX_TEMPERATURE_SQL = _bin_report(
    "temp_max", [0, 5, 10, 15, 20, 25, 30, 35],
    ["[0, 5[", "[5, 10[", "[10, 15[", "[15, 20[", "[20, 25[", "[25, 30[", "[30, 35[", "[35, +inf["])
DELAYS_BY_MIN_TEMPERATURE_SQL = _bin_report(
    "temp_min", [-15, -5, 0, 5, 10, 15],
    ["[-15, -5[", "[-5, 0[", "[0, 5[", "[5, 10[", "[10, 15[", "[15, +inf["])
DELAYS_BY_VISIBILITY_SQL = _bin_report(
    "coalesce(visib_mean, 0)", [0, 10, 11, 12, 13, 14, 15],
    ["[0, 10[", "[10, 11[", "[11, 12[", "[12, 13[", "[13, 14[", "[14, 15[", "[15, +inf["])

DELAYS_BY_WEATHER_EVENT_SQL = f"""WITH t AS ({WEATHERED_TRIPS_SQL}),
long AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{e}' AS event, {e} AS present, arr_delay FROM t"
    for e in ("thunder", "snow", "rain", "frost")) + f""")
SELECT event, present, {FULL_INDICATORS} FROM long WHERE present IS NOT NULL GROUP BY event, present"""

CLASSIFY_AXIS_SQL = f"""WITH e AS ({ENRICHED_TRIPS_SQL})
SELECT e.*, coalesce(s.axis, g.axis) AS axis
FROM e
LEFT JOIN (SELECT DISTINCT service_label, dest_region, axis FROM axis_rules
           WHERE dest_region IS NOT NULL) s
  ON s.service_label = e.arr_service AND s.dest_region = e.dest_region
LEFT JOIN (SELECT DISTINCT service_label, axis FROM axis_rules WHERE dest_region IS NULL) g
  ON g.service_label = e.arr_service
WHERE starts_with(e.origin_name, 'Aurel') AND starts_with(e.arr_service, 'HST')"""

DELAYS_BY_AXIS_SQL = f"""WITH a AS ({CLASSIFY_AXIS_SQL})
SELECT axis, {FULL_INDICATORS} FROM a WHERE axis IS NOT NULL GROUP BY axis"""

STOP_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls, count(*) AS rows FROM stop_events"
    for c in ("trip_id", "service_date", "train_number", "origin_code", "origin_point_type",
              "origin_name", "dest_code", "dest_point_type", "dest_name", "operator_code",
              "operator_name", "service_code", "service_label", "stop_rank", "point_code",
              "point_type", "point_name", "line_code", "kilometre_point", "distance_m",
              "event_type", "scheduled_at", "observed_at", "estimated_at", "engine_id",
              "composition", "traction", "service_family", "file_year", "line_no"))

MOST_COMPLETE_STOPS_SQL = f"""
SELECT * EXCLUDE (rn, is_dep, is_arr) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {', '.join(_KEY)}, role
    ORDER BY (scheduled_at IS NOT NULL)::INT + (observed_at IS NOT NULL)::INT
             + (estimated_at IS NOT NULL)::INT DESC, line_no) AS rn
  FROM (SELECT *, CASE WHEN is_dep AND NOT is_arr THEN 'departure'
                       WHEN is_arr AND NOT is_dep THEN 'arrival' END AS role
        FROM (SELECT *,
          coalesce(point_code = origin_code AND event_type IN ('D', 'P', 'I'), false) AS is_dep,
          coalesce(point_code = dest_code AND event_type IN ('A', 'P', 'I'), false) AS is_arr
          FROM stop_events))
  WHERE role IS NOT NULL)
WHERE rn = 1"""

STACK_YEARS_SQL = f"""SELECT * FROM ({CLEAN_TRIPS_SQL}) WHERE year BETWEEN 2019 AND 2024"""

LIVE_DELAY_KPIS_SQL = f"""{_TRIPS}
SELECT service_date, operator_name, count(*) AS trips, avg(arr_delay) AS mean_delay,
  CAST(count_if(arr_delay >= 5) AS DOUBLE) / count(*) AS rate_5,
  CAST(count_if(arr_delay >= 15) AS DOUBLE) / count(*) AS rate_15
FROM trips WHERE operator_name IS NOT NULL GROUP BY service_date, operator_name"""

DELAYS_BY_HOLIDAY_SQL = f"""{_ENRICHED}
SELECT is_holiday, {FULL_INDICATORS} FROM enriched WHERE is_holiday IS NOT NULL GROUP BY is_holiday"""


def delays_by_distance_sql(bins: int = 10, support: int = 5000) -> str:
    """Indicators over equal-width distance bins closed right, for a given support."""
    return f"""{_ENRICHED},
b AS (SELECT min(distance_m)::DOUBLE AS lo, max(distance_m)::DOUBLE AS hi FROM enriched),
x AS (SELECT e.arr_delay, CASE WHEN b.hi = b.lo THEN 0
        ELSE least(greatest(CAST(ceil((e.distance_m - b.lo) / ((b.hi - b.lo) / {bins})) AS INTEGER) - 1, 0),
                   {bins - 1}) END AS bin, b.lo, b.hi
      FROM enriched e, b WHERE e.distance_m IS NOT NULL),
s AS (SELECT bin, any_value(lo) AS lo, any_value(hi) AS hi, {FULL_INDICATORS} FROM x GROUP BY bin)
SELECT CAST(bin AS INTEGER) AS bin, lo + bin * (hi - lo) / {bins} AS lower,
  CASE WHEN bin + 1 >= {bins} THEN hi ELSE lo + (bin + 1) * (hi - lo) / {bins} END AS upper,
  CAST(trunc((lo + bin * (hi - lo) / {bins}) / 1000) AS BIGINT) || ' - ' ||
  CAST(trunc((CASE WHEN bin + 1 >= {bins} THEN hi ELSE lo + (bin + 1) * (hi - lo) / {bins} END) / 1000) AS BIGINT)
    AS label,
  mean_delay, median_delay, rate_5, rate_10, rate_15, rate_30, rate_60, trips
FROM s WHERE trips > {support}"""


DELAYS_BY_DISTANCE_SQL = delays_by_distance_sql()

QUALITY_CHECKS_SQL = f"""WITH tagged AS ({TAGGED_STOPS_SQL}), trips AS ({CLEAN_TRIPS_SQL}),
stations AS ({STATIONS_SQL}), weather AS ({WEATHER_DAILY_SQL})
SELECT 'missing_any_time' AS "check", count_if(scheduled_at IS NULL OR observed_at IS NULL
  OR estimated_at IS NULL) AS violations FROM stop_events
UNION ALL SELECT 'missing_scheduled', count_if(scheduled_at IS NULL) FROM stop_events
UNION ALL SELECT 'observed_and_estimated_missing', count_if(observed_at IS NULL AND estimated_at IS NULL)
  FROM stop_events
UNION ALL SELECT 'both_endpoints', count_if(is_dep AND is_arr) FROM tagged
UNION ALL SELECT 'trips_missing_endpoint', count(*) FROM (
  SELECT count(DISTINCT role) AS r FROM tagged WHERE role IS NOT NULL GROUP BY {', '.join(_KEY)})
  WHERE r = 1
UNION ALL SELECT 'duplicate_trip_keys', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM trips GROUP BY service_family, year, trip_id, service_date, train_number,
    origin_code, origin_name, dest_code, dest_name, operator_name) WHERE n > 1
UNION ALL SELECT 'arrival_before_departure', count_if(arr_observed < dep_observed) FROM trips
UNION ALL SELECT 'duplicate_station_codes', count(*) FROM (
  SELECT station_code FROM stations WHERE station_code IS NOT NULL GROUP BY station_code
  HAVING count(*) > 1)
UNION ALL SELECT 'unmatched_regions', count(*) FROM (
  SELECT DISTINCT region_name FROM departments WHERE region_name IS NOT NULL
  EXCEPT SELECT DISTINCT region FROM weather)"""

DELAYS_BY_TRACTION_SQL = f"""WITH tagged AS ({TAGGED_STOPS_SQL}),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(_KEY)}, role ORDER BY line_no) AS rn
    FROM tagged WHERE role IS NOT NULL) WHERE rn = 1),
trips AS (
  SELECT d.traction, date_diff('microsecond', a.scheduled_at, a.observed_at) / 60000000.0::DOUBLE AS arr_delay
  FROM firsts d JOIN firsts a ON {' AND '.join(f'd.{k} = a.{k}' for k in _KEY)}
  WHERE d.role = 'departure' AND a.role = 'arrival')
SELECT traction, {FULL_INDICATORS} FROM trips WHERE traction IS NOT NULL GROUP BY traction"""
