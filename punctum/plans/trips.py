"""Trip-level tables: enriched trips, corridor axes and the week calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from punctum import presets
from punctum.operators.calendar import week_calendar as _week_calendar
from punctum.plans import inputs
from punctum.schemas import ENRICHED_COLUMNS
from punctum.sources import read_table


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with origin and destination station attributes, holiday flag and delay class."""
    return inputs.enriched_trips(spark, data_dir).select(*ENRICHED_COLUMNS)


def classify_axis(spark: SparkSession, data_dir: str,
                  origin_prefix: str = presets.CAPITAL_PREFIX,
                  label_prefix: str = presets.HIGH_SPEED_PREFIX) -> DataFrame:
    """High-speed trips leaving the capital, each labelled with its corridor axis."""
    return inputs.axis_trips(spark, data_dir, origin_prefix, label_prefix).select(
        *ENRICHED_COLUMNS, "axis")


def week_calendar(spark: SparkSession, data_dir: str, year: int = 2024,
                  school_weeks: Sequence[int] = presets.SCHOOL_HOLIDAY_WEEKS_2024) -> DataFrame:
    """Weeks 1-52 of a year with public-holiday counts and school-holiday flags."""
    return _week_calendar(spark, read_table(spark, data_dir, "holidays"), year,
                          school_weeks).orderBy("iso_week")
