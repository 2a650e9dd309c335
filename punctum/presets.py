"""Default parameters of the reports: thresholds, bin edges, calendars and labels.

These are configuration, passed into operators as arguments; none of the
operators hard-codes them.
"""

import math

INF = math.inf

# Lateness thresholds in minutes; a trip is late by n when arr_delay >= n.
LATE_THRESHOLDS = (5, 10, 15, 30, 60)

# Scheduled duration classes in minutes, bins closed left.
DURATION_EDGES = (0, 90, 180, INF)
DURATION_LABELS = ("<1h30", "1h30-3h", ">3h")

# Arrival delay classes in minutes, bins closed left.
DELAY_CLASS_EDGES = (-INF, -10, -5, 0, 5, 10, 15, 30, 60, INF)
DELAY_CLASS_LABELS = ("-10-", "[-10,-5[", "[-5,0[", "[0,5[", "[5,10[", "[10,15[", "[15,30[",
                      "[30,60[", "[60+]")

# Weather bins, closed left, in metric units.
SNOW_DEPTH_EDGES = (0, 1, 20, 100, INF)          # cm
WIND_GUST_EDGES = (0, 30, 40, 50, 60, 70, 80, INF)  # km/h
RAINFALL_EDGES = (0, 5, 10, 15, INF)             # mm
MAX_TEMPERATURE_EDGES = (0, 5, 10, 15, 20, 25, 30, 35, INF)  # degrees C
MIN_TEMPERATURE_EDGES = (-15, -5, 0, 5, 10, 15, INF)         # degrees C
VISIBILITY_EDGES = (0, 10, 11, 12, 13, 14, 15, INF)          # km

# Weather flag names, one per character of the six-character flag field.
WEATHER_FLAGS = ("frost", "rain", "snow", "hail", "thunder", "tornado")

# Missing-value sentinels used by the weather observations.
WEATHER_SENTINELS = (99.99, 999.9, 9999.9)

# Unit conversions applied after the regional daily roll-up.
KNOTS_TO_KMH = 1.852
INCH_TO_MM = 25.4
INCH_TO_CM = 2.54
MILE_TO_KM = 1.60934

# Official punctuality rule: lateness threshold in minutes by duration class.
OFFICIAL_THRESHOLDS = {"<1h30": 5, "1h30-3h": 10, ">3h": 15}

# School-holiday weeks of the capital's zone in 2024.
SCHOOL_HOLIDAY_WEEKS_2024 = (1, 7, 8, 15, 16, 28, 29, 30, 31, 32, 33, 34, 35, 43, 44, 52)

# Named disruptions by (year, month).
DISRUPTION_MONTHS = {
    (2019, 6): "heat", (2022, 7): "heat",
    (2019, 12): "strike", (2023, 3): "strike",
    (2020, 4): "lockdown", (2020, 11): "lockdown", (2021, 4): "lockdown",
    (2024, 7): "sabotage", (2024, 11): "storm",
}

# Delay causes of the official monthly figures, as column suffixes.
DELAY_CAUSES = ("external", "infrastructure", "traffic", "rolling_stock", "station", "passengers")

# Name prefix of the capital's stations, and of high-speed service labels.
CAPITAL_PREFIX = "Aurel"
HIGH_SPEED_PREFIX = "HST"
