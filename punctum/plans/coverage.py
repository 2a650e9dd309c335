"""What the reports and the station list leave out."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum import presets
from punctum.config import new_work_dir, reliable_checkpoint
from punctum.functions import route_label
from punctum.operators.kpis import equal_width_bins
from punctum.plans import inputs
from punctum.sources import write_table

log = logging.getLogger("punctum.coverage")

#: Reports that drop thin groups, with the number of trips that a group must exceed.
SUPPORTS = {"delays_by_distance": 5000, "delays_by_departure_hour": 2000, "corridor_by_hour": 100,
            "worst_routes": 100, "worst_train_numbers": 10}


def report_coverage(spark: SparkSession, data_dir: str, supports: Mapping[str, int] = SUPPORTS,
                    origin_prefix: str = presets.CAPITAL_PREFIX, dest_prefix: str = "Brisac",
                    distance_bins: int = 10) -> DataFrame:
    """The share of trips that each support-filtered report still covers."""
    trips = reliable_checkpoint(inputs.enriched_trips(spark, data_dir).select(
        "distance_m", "dep_hour", "origin_name", "dest_name", "train_number"))
    corridor = F.col("origin_name").startswith(origin_prefix) & F.col("dest_name").startswith(dest_prefix)
    groups = {"delays_by_departure_hour": F.col("dep_hour"), "corridor_by_hour": F.when(corridor, F.col("dep_hour")),
              "worst_routes": route_label("origin_name", "dest_name"), "worst_train_numbers": F.col("train_number")}
    grouped = trips.select(F.explode(F.array(*[
        F.struct(F.lit(report).alias("report"), group.cast("string").alias("group"))
        for report, group in groups.items()])).alias("g")).select("g.*")
    by_distance = equal_width_bins(trips, "distance_m", distance_bins).select(
        F.lit("delays_by_distance").alias("report"), F.col("bin").cast("string").alias("group"))
    counts = grouped.union(by_distance).dropna().groupBy("report", "group").agg(F.count("*").alias("n"))
    asked = spark.createDataFrame(list(supports.items()), "report string, support bigint")
    kept = F.col("n") > F.col("support")
    covered = asked.join(counts, "report", "left").groupBy("report", "support").agg(
        F.count("n").alias("groups"), F.count_if(kept).alias("kept_groups"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("trips"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("kept_trips"))
    return covered.withColumn("coverage", F.try_divide("kept_trips", "trips"))


def missing_stations(stations: DataFrame, stops: DataFrame) -> DataFrame:
    """Codes of trip endpoints that ``stations`` lacks, each with the first name delivered for it."""
    ends = stops.select("line_no", F.explode(F.array(*[
        F.struct(F.col(f"{side}_code").alias("station_code"), F.lit(i).alias("side"), F.col(f"{side}_name").alias("name"))
        for i, side in enumerate(("origin", "dest"))])).alias("end")).select("line_no", "end.*")
    named = F.when(F.col("name").isNotNull(), F.struct("line_no", "side", "name"))
    return ends.dropna(subset=["station_code"]).groupBy("station_code").agg(F.min(named)["name"].alias("name")) \
        .join(stations.select("station_code"), "station_code", "left_anti")


def stations_with_several_codes(stations: DataFrame) -> DataFrame:
    """Names and trigrams of the stations that are listed with more than one code; nameless rows are no station."""
    return stations.dropna(subset=["name"]).groupBy("name", "trigram").agg(F.collect_set("station_code").alias("station_codes")) \
        .where(F.size("station_codes") > 1)


def complete_stations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The station dimension with a row for every endpoint of a trip, written as Parquet and read back.

    Logs the stations that have several codes, and fails if a segment still holds several values.
    """
    path = out_path or new_work_dir(spark, "complete_stations")
    stations = inputs.stations(spark, data_dir)
    write_table(stations.unionByName(missing_stations(stations, inputs.stops(spark, data_dir)), allowMissingColumns=True), path)
    table = spark.read.parquet(path)
    for station in stations_with_several_codes(table).orderBy("name", "trigram").toLocalIterator():
        log.info("station with several codes: %s: %s", station["name"], ", ".join(sorted(station["station_codes"])))
    if not table.where(F.col("segment").contains(";")).isEmpty():
        raise ValueError("a station segment holds several values")
    return table
