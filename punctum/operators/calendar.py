"""Week calendars with public-holiday counts and school-holiday flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def week_calendar(spark: SparkSession, holidays: DataFrame, year: int,
                  school_weeks: Sequence[int], weeks: int = 52) -> DataFrame:
    """Weeks 1..``weeks`` with the number of public holidays in each and a school-holiday flag.

    Holidays are placed by ISO week number of their date, weekends included;
    a date listed twice counts twice.
    """
    counts = (holidays.filter(F.col("holiday_year") == year)
              .groupBy(F.weekofyear("holiday_date").alias("iso_week"))
              .agg(F.count(F.lit(1)).alias("holiday_count")))
    grid = spark.range(1, weeks + 1).select(F.col("id").cast("int").alias("iso_week"))
    out = grid.join(counts, "iso_week", "left")
    return out.select(
        "iso_week", F.coalesce("holiday_count", F.lit(0)).cast("bigint").alias("holiday_count"),
        F.col("iso_week").isin(*[int(w) for w in school_weeks]).alias("is_school_holiday"))
