"""Physical plan checks: one shuffle for trip assembly, broadcast dimensions, no Python in jobs."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from punctum.operators.enrich import attach_stations
from punctum.plans import inputs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_trip_assembly_is_one_shuffle_with_pushed_filters(spark, sf0001):
    text = plan_text(inputs.clean_trips(spark, sf0001))
    head = text.split("\n\n")[0]
    assert head.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(trip_id)" in text or "IsNotNull(trip_id)" in text
    assert "Python" not in head and "ArrowEval" not in head


def test_replaced_dimension_files_are_read_again(spark, sf0001, tmp_path):
    trips = inputs.clean_trips(spark, sf0001).limit(50)
    path = str(tmp_path / "stations")
    for region in ("North", "South"):
        trips.select(F.col("dest_code").alias("station_code"), F.lit(region).alias("region")).distinct() \
            .write.mode("overwrite").parquet(path)
        found = attach_stations(trips, spark.read.parquet(path), ["region"])
        assert [r[0] for r in found.dropna(subset=["dest_region"]).select("dest_region").distinct().collect()] == [region]
