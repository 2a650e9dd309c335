"""Forecasts, at every stop of a running train, of how late it will reach its last stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctum.config import new_work_dir, reliable_checkpoint
from punctum.plans import inputs
from punctum.plans.stops import clean_stops
from punctum.sources import write_table

TRIP = ["service_family", "year", "trip_id", "service_date"]


def running_trains(stops: DataFrame) -> DataFrame:
    """Observed stops before the last one, with the delay there, the final delay and the planned points still ahead.

    The points ahead come from the timetable alone, so later observations don't change them.
    """
    run = Window.partitionBy(*TRIP)
    last = F.max(F.when(F.col("is_last") & ~F.col("is_estimated"), F.col("delay"))).over(run)
    seen = clean_stops(stops).select(*TRIP, "stop_rank", "delay", "is_estimated", "is_last") \
        .withColumn("final_delay", last).where("NOT is_estimated AND NOT is_last AND final_delay IS NOT NULL")
    planned = stops.where("scheduled_at IS NOT NULL").withColumnRenamed("file_year", "year") \
        .groupBy(*TRIP).agg(F.max("stop_rank").alias("planned_last"))
    return seen.join(planned, TRIP).select(
        *TRIP, "stop_rank", "delay", "final_delay", (F.col("planned_last") - F.col("stop_rank")).alias("points_ahead"))


def fit_changes(rows: DataFrame, low: float = 0.1, high: float = 0.9, min_rows: int = 30) -> DataFrame:
    """How delays change until the last stop: the ``low``, middle and ``high`` quantile by points ahead.

    Quantiles are sketched map-side, so a number of points that most rows share is no burden.  Numbers seen
    in fewer than ``min_rows`` rows are left to the next lower number that has enough, or else the lowest.
    """
    changes = F.percentile_approx(F.col("final_delay") - F.col("delay"), [low, 0.5, high], 10_000)
    seen = rows.groupBy("points_ahead").agg(changes.alias("change"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    by_points = Window.orderBy("points_ahead")  # one row for each number of points that a trip can have
    return seen.select(
        F.when(F.row_number().over(by_points) > 1, F.col("points_ahead")).alias("from_points"),
        F.lead("points_ahead").over(by_points).alias("below_points"),
        *[F.col("change")[i].alias(name) for i, name in enumerate(("low", "middle", "high"))])


def forecast(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``forecast``, ``low`` and ``high``; without any model row, the delay is forecast to stay as it is."""
    ahead = F.col("points_ahead")
    cells = rows.select("points_ahead").distinct().join(
        F.broadcast(model), (F.col("from_points").isNull() | (ahead >= F.col("from_points")))
        & (F.col("below_points").isNull() | (ahead < F.col("below_points"))))
    changed = lambda name: F.col("delay") + F.coalesce(F.col(name), F.lit(0.0))
    return rows.join(cells, "points_ahead", "left").select(
        *rows.columns, changed("middle").alias("forecast"), changed("low").alias("low"), changed("high").alias("high"))


def forecast_arrival_delay(spark: SparkSession, data_dir: str, holdout_year: int = 2024, model_path: str | None = None) -> DataFrame:
    """Learn from earlier years, save the model, and forecast the final delay at every stop of the held-out year."""
    path = model_path or new_work_dir(spark, "arrival_forecast")
    rows = reliable_checkpoint(running_trains(inputs.stops(spark, data_dir)))
    write_table(fit_changes(rows.where(F.col("year") < holdout_year)), path)
    return forecast(spark.read.parquet(path), rows.where(F.col("year") == holdout_year)).select(
        *TRIP, "stop_rank", "delay", "final_delay", "forecast", "low", "high")
