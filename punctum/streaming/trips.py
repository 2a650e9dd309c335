"""Incremental trip assembly and live delay indicators with Structured Streaming.

Stop events arrive as files.  Each micro-batch is cleaned and tagged, and its
endpoint rows are merged into an endpoint state table that keeps, per trip key
and role, the row with the lowest ``line_no``.  The merge is a union followed
by a minimum, so replaying a batch after a failure changes nothing.  Trips and
indicators are then recomputed only for the service months the batch touched,
and those month partitions are replaced (dynamic partition overwrite), which
makes the trip table an upsert by key: exactly one row per trip, late rows
included, never dropped by a watermark.

The stream's own checkpoint records which files were processed, so a stopped
job restarted with the same checkpoint folder resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctum.config import reliable_checkpoint
from punctum.operators.trips import (
    STOP_KEY, TRIP_VALUES, add_delay_features, drop_incomplete, tag_endpoints, trips_from_tagged,
)
from punctum.schemas import LIVE_INDICATORS, STOP_EVENTS, TRIP_COLUMNS, TRIPS
from punctum.sources import read_if_present, write_partitioned

MONTH = "service_month"
STATE_COLUMNS = [*STOP_KEY, "role", "line_no", *TRIP_VALUES]


def _month(col="service_date"):
    return (F.year(col) * 100 + F.month(col)).cast("int")


def endpoint_rows(stops: DataFrame) -> DataFrame:
    """Endpoint rows of a batch, ready to merge into the state."""
    return tag_endpoints(drop_incomplete(stops)).select(*STATE_COLUMNS).withColumn(MONTH, _month())


def _read_months(spark: SparkSession, path: str, months: list[int]) -> DataFrame | None:
    df = read_if_present(spark, path)
    return None if df is None else df.filter(F.col(MONTH).isin(*months))


def _replace_months(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, [MONTH])


def merge_endpoints(ends: DataFrame, state_path: str, months: list[int]) -> DataFrame:
    """Fold new endpoint rows into the state of their months; returns the merged rows."""
    spark = ends.sparkSession
    old = _read_months(spark, state_path, months)
    rows = ends if old is None else old.select(*STATE_COLUMNS, MONTH).unionByName(ends)
    best = rows.groupBy(*STOP_KEY, "role", MONTH).agg(
        F.min(F.struct("line_no", *TRIP_VALUES)).alias("b"))
    merged = best.select(*STOP_KEY, "role", "b.line_no", *[f"b.{v}" for v in TRIP_VALUES], MONTH)
    # Materialise before replacing the partitions it was read from.
    merged = reliable_checkpoint(merged)
    _replace_months(merged, state_path)
    return merged


def trips_of_state(state: DataFrame) -> DataFrame:
    """Clean trips (with their service month) from endpoint state rows."""
    trips = add_delay_features(trips_from_tagged(state)).select(*TRIP_COLUMNS)
    return trips.withColumn(MONTH, _month())


def live_indicators(trips: DataFrame) -> DataFrame:
    """Daily trips, mean arrival delay and 5- and 15-minute late rates per operator."""
    total = F.count(F.lit(1))
    return (trips.dropna(subset=["operator_name"])
            .groupBy("service_date", "operator_name", MONTH)
            .agg(total.alias("trips"), F.avg("arr_delay").alias("mean_delay"),
                 (F.count_if(F.col("arr_delay") >= 5.0) / total).alias("rate_5"),
                 (F.count_if(F.col("arr_delay") >= 15.0) / total).alias("rate_15")))


def batch_handler(state_path: str, trips_path: str, kpi_path: str | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: merge endpoints, upsert trips, refresh indicators."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ends = endpoint_rows(batch).persist()
        try:
            months = sorted(int(r[0]) for r in ends.select(MONTH).distinct().collect())
            if not months:
                return
            merged = merge_endpoints(ends, state_path, months)
            trips = trips_of_state(merged).persist()
            try:
                _replace_months(trips, trips_path)
                if kpi_path is not None:
                    _replace_months(live_indicators(trips), kpi_path)
            finally:
                trips.unpersist()
        finally:
            ends.unpersist()

    return handle


def run_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, state_path: str,
               trips_path: str, kpi_path: str | None = None, files_per_batch: int = 1,
               timeout_s: float | None = None) -> None:
    """Process every stop-event file available in ``source_dir``, in batches, then stop.

    Uses the ``availableNow`` trigger: all files present at start are
    processed, ``files_per_batch`` at a time, and the query ends.  Run it again
    with the same ``checkpoint_dir`` to pick up files added since.
    """
    stream = (spark.readStream.schema(STOP_EVENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(batch_handler(state_path, trips_path, kpi_path))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _with_month(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(MONTH, T.IntegerType(), True)])


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if read_if_present(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(_with_month(schema)).parquet(path).select(*schema.fieldNames())


def read_trip_table(spark: SparkSession, trips_path: str) -> DataFrame:
    """The upserted trip table, in the clean trip columns (empty before the first trip)."""
    return _table(spark, trips_path, TRIPS)


def read_live_indicators(spark: SparkSession, kpi_path: str) -> DataFrame:
    """The live indicator table (empty before the first trip)."""
    return _table(spark, kpi_path, LIVE_INDICATORS)
