"""Reports that follow a route from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctum.config import reliable_checkpoint
from punctum.plans import inputs
from punctum.schemas import TRIP_KEY


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's monthly share of trips 15 or more minutes late, and for how long it has risen.

    A month without trips ends a run of rising months, as the change after it is unknown.
    """
    trips = inputs.clean_trips(spark, data_dir).select(
        F.concat("origin_name", F.lit(" → "), "dest_name").alias("route"),
        F.trunc("service_date", "month").alias("month"), "arr_delay")
    total = F.count(F.lit(1))
    monthly = trips.groupBy("route", "month").agg(
        total.alias("trips"), (F.count_if(F.col("arr_delay") >= 15.0) / total).alias("rate_15"))
    by_month = Window.partitionBy("route").orderBy("month")
    before = F.lag("month").over(by_month) == F.add_months("month", -1)
    changes = monthly.withColumn("previous_rate", F.when(before, F.lag("rate_15").over(by_month))) \
        .withColumn("change", F.col("rate_15") - F.col("previous_rate")) \
        .withColumn("rises", F.coalesce(F.col("change") > 0, F.lit(False)).cast("int")) \
        .withColumn("run", F.sum(1 - F.col("rises")).over(by_month))
    rising = F.sum("rises").over(Window.partitionBy("route", "run").orderBy("month"))
    return changes.select("route", "month", "trips", "rate_15", "previous_rate", "change",
                          rising.cast("int").alias("rising_months"))


#: What a trip has in common with the earlier trips that its history counts.
HISTORY_GROUPS = {
    "train": ["train_number"], "route": ["origin_code", "dest_code"], "dest": ["dest_code"],
    "operator": ["operator_name"],
}


def trip_late_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips of each trip's train, route, destination and operator ran before its day, and how many late.

    Late is 15 minutes or more.  Trips are summed per day first, so the running totals go over
    days, not trips, and no trip sees its own day.  A trip without a value shares it with no other.
    """
    trips = reliable_checkpoint(inputs.clean_trips(spark, data_dir).select(*TRIP_KEY, "late_15"))
    out = trips.drop("late_15")
    for name, group in HISTORY_GROUPS.items():
        before = Window.partitionBy(*group).orderBy("service_date").rowsBetween(Window.unboundedPreceding, -1)
        daily = trips.dropna(subset=group).groupBy(*group, "service_date").agg(
            F.count("*").alias("n"), F.count_if("late_15").alias("late"))
        past = daily.select(*group, "service_date", F.sum("n").over(before).alias(f"{name}_trips"),
                            (F.sum("late").over(before) / F.sum("n").over(before)).alias(f"{name}_rate"))
        out = out.join(past, [*group, "service_date"], "left")
    history = [c for name in HISTORY_GROUPS for c in (f"{name}_trips", f"{name}_rate")]
    return out.fillna(0, [f"{name}_trips" for name in HISTORY_GROUPS]).select(*TRIP_KEY, *history)
