"""General table operators on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from punctum.operators.tables import (
    completeness, duplicate_rows, filter_prefix, incomplete_rows, keep_top_keys, null_profile,
    override_where, recode, threshold_flags, union_years, unpivot, value_counts,
)


def df(spark):
    return spark.createDataFrame(
        [("a", 1.0, None), ("a", 7.0, "x"), ("b", None, None), ("c", 12.0, "y"), ("a", 5.0, "z")],
        "k string, v double, t string")


def test_profiles_and_incomplete_rows(spark):
    d = df(spark)
    assert incomplete_rows(d, ["v", "t"]).count() == 2
    assert incomplete_rows(d, ["v", "t"], how="all").count() == 1
    prof = {r["column_name"]: r["nulls"] for r in null_profile(d).collect()}
    assert prof == {"k": 0, "v": 1, "t": 2}
    assert [r[0] for r in d.select(completeness("v", "t")).collect()] == [1, 2, 0, 2, 2]


def test_duplicates_counts_and_top_keys(spark):
    d = df(spark)
    assert duplicate_rows(d, ["k"]).count() == 3
    assert [tuple(r) for r in value_counts(d, "k").collect()] == [("a", 3), ("b", 1), ("c", 1)]
    assert keep_top_keys(d, "k", 1).count() == 3


def test_recode_override_flags_prefix(spark):
    d = df(spark)
    rec = [r[0] for r in d.select(recode("k", {"a": "A", "b": "B"})).collect()]
    assert rec == ["A", "A", "B", None, "A"]
    over = [r[0] for r in d.select(override_where("k", [(F.col("v") > 6, "big")])).collect()]
    assert over == ["a", "big", "b", "big", "a"]
    flags = d.withColumns(threshold_flags("v", [5, 10])).select("late_5", "late_10").collect()
    assert [tuple(r) for r in flags][:2] == [(False, False), (True, False)]
    assert filter_prefix(d, k="a").count() == 3


def test_unpivot_and_union_years(spark):
    d = spark.createDataFrame([("r", 0.5, 0.25)], "id string, rate_5 double, rate_10 double")
    long = unpivot(d, ["id"], ["rate_5", "rate_10"], "threshold", "rate").collect()
    assert {(r["threshold"], r["rate"]) for r in long} == {("rate_5", 0.5), ("rate_10", 0.25)}
    stacked = union_years({2023: d, 2024: d})
    assert sorted(r["year"] for r in stacked.collect()) == [2023, 2024]
