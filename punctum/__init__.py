"""Punctuality analytics on Spark.

Stop-level timetable records become one row per trip; trips are enriched with
station, holiday and regional weather data; delay indicators are then reported
by time, place, route, operator and weather.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
