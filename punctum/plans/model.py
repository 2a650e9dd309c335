"""A model of late arrival (15 minutes or more) from what is known before departure."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum.config import new_work_dir, reliable_checkpoint
from punctum.plans import inputs

# Text features known before departure: service, route ends and the timetable class.
CATEGORICAL = ["timing_points", "service_family", "operator_name", "dep_service", "arr_service", "duration_class",
               "origin_region", "dest_region", "origin_segment", "dest_segment"]
# Numeric features known before departure, including the day's weather forecast.
NUMERIC = ["scheduled_duration", "distance_m", "month", "weekday", "iso_week", "sched_hour",
           "is_holiday", "gust_max", "temp_max", "temp_min", "prcp_mean", "sndp_mean",
           "visib_mean", "frost", "rain", "snow", "thunder"]
OUTPUT_KEY = ["trip_id", "service_date", "train_number", "origin_code", "dest_code", "operator_name"]


def model_frame(trips: DataFrame) -> DataFrame:
    """Features as model columns: missing numbers become 0 with a missing-value flag."""
    out = trips.withColumn("sched_hour", F.hour("dep_scheduled"))
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    cols.update({f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC})
    cols.update({c: F.coalesce(F.col(c), F.lit("(none)")) for c in CATEGORICAL})
    cols["label"] = F.col("late_15").cast("double")
    return out.withColumns(cols)


def with_timetable(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``timing_points``, the number of points at which the trip's timetable has a time."""
    run = ["service_family", "year", "trip_id", "service_date"]
    points = stops.where("scheduled_at IS NOT NULL").withColumnRenamed("file_year", "year") \
        .groupBy(*run).agg(F.count_distinct("stop_rank").cast("string").alias("timing_points"))
    return trips.join(points, run, "left")


def delay_pipeline() -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    hot = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep"),
        VectorAssembler(inputCols=hot + NUMERIC + [f"{c}_missing" for c in NUMERIC],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001,
                           standardization=True),
    ])


def fit_delay_model(trips: DataFrame, holdout_year: int = 2024) -> PipelineModel:
    """Fit on trips of years before ``holdout_year`` only."""
    train = model_frame(trips.filter(F.col("year") < holdout_year).dropna(subset=["late_15"]))
    return delay_pipeline().fit(train)


def score(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Probability of arriving 15 or more minutes late, per trip."""
    scored = model.transform(model_frame(trips))
    return scored.select(*OUTPUT_KEY, vector_to_array("probability")[1].alias("p_late"))


def delay_model(spark: SparkSession, data_dir: str, holdout_year: int = 2024,
                model_path: str | None = None) -> DataFrame:
    """Fit on earlier years, save the model, and score every trip of the held-out year."""
    trips = reliable_checkpoint(with_timetable(inputs.weathered_trips(spark, data_dir), inputs.stops(spark, data_dir)))
    model = fit_delay_model(trips, holdout_year)
    model.write().overwrite().save(model_path or new_work_dir(spark, "delay_model"))
    return score(model, trips.filter(F.col("year") == holdout_year))
