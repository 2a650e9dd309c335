"""Days on which a region's trains ran late far more than usual, and what extreme weather adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctum.plans import inputs
from punctum.plans.reference_sql import ENRICHED_TRIPS_SQL, WEATHERED_TRIPS_SQL


def disrupted_periods(trips: DataFrame, history_days: int = 365, min_history: int = 30, min_late: int = 2,
                      deviations: float = 3) -> DataFrame:
    """Runs of days with more late trips than the days before them explain, per region.

    ``trips`` has ``region``, ``service_date`` and ``late``.  They are summed by region and day first, so
    the windows hold days, not trips.  A day looks back only: later trips never change an earlier one.
    """
    days = trips.groupBy("region", "service_date").agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("l")) \
        .withColumn("day", F.unix_date("service_date"))
    before = Window.partitionBy("region").orderBy("day").rangeBetween(-history_days, -1)
    past = F.sum("n").over(before)
    usual = days.withColumn("u", F.when(past >= min_history, F.sum("l").over(before) / past))
    expected = F.col("n") * F.col("u")
    disrupted = usual.withColumn("expected", expected).where(
        (F.col("l") >= min_late) & (F.col("l") > expected + deviations * F.sqrt(expected * (1 - F.col("u"))) + 1e-9))
    run = F.col("day") - F.row_number().over(Window.partitionBy("region").orderBy("day"))
    return disrupted.withColumn("run", run).groupBy("region", "run").agg(
        F.min("service_date").alias("first_day"), F.max("service_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("n").alias("trips"), F.sum("l").alias("late_trips"),
        F.min_by("u", "day").alias("usual_rate"), F.sum(F.col("l") - F.col("expected")).alias("excess_late")).drop("run")


def find_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disruptions of each destination region, found from trips 15 or more minutes late."""
    return disrupted_periods(inputs.enriched_trips(spark, data_dir).dropna(subset=["dest_region"]).select(
        F.col("dest_region").alias("region"), "service_date", F.col("late_15").alias("late")))


#: Extreme weather: the daily measure that shows it, and the expression that holds then.
EXTREMES = {
    "heat": ("temp_max", "temp_max >= 35"), "cold": ("temp_max", "temp_max < 5"),
    "rain": ("prcp_mean", "prcp_mean >= 15"), "wind": ("gust_max", "gust_max >= 80"),
}


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often trips are late in extreme weather, beside other trips of the same region and month.

    A trip without any such other trip is counted, but not compared.  One grouping by region and month
    counts both sides of every condition; all else works on those counts.
    """
    trips = inputs.weathered_trips(spark, data_dir).dropna(subset=["dest_region"])
    late = F.col("late_5")
    counts = [F.struct(F.lit(name).alias("condition"), *[
        F.count_if(side & more).alias(column)
        for prefix, side in (("exposed", F.expr(holds)), ("other", ~F.expr(holds)))
        for column, more in ((prefix, F.lit(True)), (f"{prefix}_late", late))]) for name, (_, holds) in EXTREMES.items()]
    cells = trips.groupBy("dest_region", F.trunc("service_date", "month").alias("month")).agg(F.array(*counts).alias("c")) \
        .select(F.inline("c"))
    matched = F.col("other") > 0
    total = F.sum(F.when(matched, F.col("exposed")))
    effect = cells.groupBy("condition").agg(
        F.sum("exposed").alias("exposed_trips"), total.alias("matched_trips"),
        F.try_divide(F.sum(F.when(matched, F.col("exposed_late"))), total).alias("rate_5"),
        F.try_divide(F.sum(F.when(matched, F.col("exposed") * F.col("other_late") / F.col("other"))), total).alias("expected_rate_5"))
    names = spark.createDataFrame([(name,) for name in EXTREMES], "condition string")
    return names.join(effect, "condition", "left").fillna(0, ["exposed_trips", "matched_trips"])


FIND_DISRUPTIONS_SQL = f"""
WITH days AS (
  SELECT dest_region AS region, service_date AS day, count(*) AS n, count_if(late_15) AS l
  FROM ({ENRICHED_TRIPS_SQL}) WHERE dest_region IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT a.region, a.day, a.n, a.l, CASE WHEN sum(b.n) >= 30 THEN sum(b.l) / sum(b.n) END AS u
  FROM days a LEFT JOIN days b ON a.region = b.region AND b.day BETWEEN a.day - 365 AND a.day - 1 GROUP BY ALL),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY region ORDER BY day)::INT AS run
  FROM usual WHERE l >= 2 AND l > n * u + 3 * sqrt(n * u * (1 - u)) + 1e-9)
SELECT region, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, sum(n)::BIGINT AS trips,
  sum(l)::BIGINT AS late_trips, arg_min(u, day) AS usual_rate, sum(l - n * u) AS excess_late
FROM runs GROUP BY region, run
"""

WEATHER_EFFECT_SQL = f"""
WITH trips AS (
  SELECT dest_region, date_trunc('month', service_date) AS month, late_5::INT AS late, temp_max, prcp_mean, gust_max
  FROM ({WEATHERED_TRIPS_SQL}) WHERE dest_region IS NOT NULL),
sides AS ({' UNION ALL '.join(
    f"SELECT '{name}' AS condition, dest_region, month, late, {holds} AS exposed FROM trips WHERE {measure} IS NOT NULL"
    for name, (measure, holds) in EXTREMES.items())}),
others AS (SELECT condition, dest_region, month, avg(late) AS expected FROM sides WHERE NOT exposed GROUP BY ALL),
names AS (SELECT unnest({list(EXTREMES)}) AS condition)
SELECT condition, count(exposed) AS exposed_trips, count(expected) AS matched_trips,
  avg(late) FILTER (expected IS NOT NULL) AS rate_5, avg(expected) AS expected_rate_5
FROM names LEFT JOIN (FROM sides LEFT JOIN others USING (condition, dest_region, month) WHERE exposed) USING (condition)
GROUP BY ALL
"""
