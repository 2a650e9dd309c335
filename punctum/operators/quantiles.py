"""Exact quantiles per group from counts of distinct values, without a job of their own.

Values are first counted per group, combined map-side, which shrinks a hot group to its distinct
values.  A histogram of at most a few thousand steps per group then tells which step each wanted
rank lies in, and only the values of these steps are put in order.  So no task holds or sorts
a whole group, and everything after the first count is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """How often each value occurs in each group of ``keys``: ``_v`` (double, may be null) and ``_w``."""
    return df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_w"))


def _step(v: Column) -> Column:
    """Steps that grow with the value, about 1.6 % wide, so that all doubles share a few thousand near a size."""
    return (F.signum(v) * F.floor(64 * F.log1p(F.abs(v)))).cast("int")


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"_{k}"])
    return cond


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], probabilities: dict[str, float]) -> DataFrame:
    """One row per group with one column per named probability, from :func:`value_counts`.

    Each quantile is the value at position p(n-1) of the group's sorted non-null values,
    interpolated linearly between neighbours (so p = 0.5 is the middle value or the mean of
    the two middle values).  Groups without values have no row.
    """
    keys = list(keys)
    stepped = counts.where(F.col("_v").isNotNull()).withColumn("_step", _step(F.col("_v")))
    group = Window.partitionBy(*keys)
    steps = stepped.groupBy(*keys, "_step").agg(F.sum("_w").alias("_w")) \
        .withColumn("_hi", F.sum("_w").over(group.orderBy("_step"))).withColumn("_n", F.sum("_w").over(group))
    wanted = {}
    for name, p in probabilities.items():
        at = F.lit(float(p)) * (F.col("_n") - 1)
        wanted[name] = (F.floor(at) + 1, F.ceil(at) + 1, at - F.floor(at))

    def holds(rank: Column, w: str = "_w") -> Column:
        return (F.col("_hi") - F.col(w) < rank) & (rank <= F.col("_hi"))

    chosen = F.lit(False)
    for first, second, _ in wanted.values():
        chosen = chosen | holds(first) | holds(second)
    steps = steps.where(chosen).select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_step").alias("__step"),
                                       (F.col("_hi") - F.col("_w")).alias("_before"), "_n")
    inside = stepped.join(steps, _same(stepped, steps, [*keys, "_step"]))
    inside = inside.withColumn("_hi", F.col("_before") + F.sum("_w").over(Window.partitionBy(*keys, "_step").orderBy("_v")))
    picks = [c for name, (first, second, part) in wanted.items() for c in (
        F.min(F.when(holds(first), F.col("_v"))).alias(f"_a_{name}"), F.min(F.when(holds(second), F.col("_v"))).alias(f"_b_{name}"),
        F.first(part).alias(f"_f_{name}"))]
    return inside.groupBy(*keys).agg(*picks).select(*keys, *(
        (F.col(f"_a_{n}") + F.col(f"_f_{n}") * (F.col(f"_b_{n}") - F.col(f"_a_{n}"))).alias(n) for n in probabilities))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float]) -> DataFrame:
    """The named quantiles of ``value`` per group of ``keys``; see :func:`quantiles_of_counts`."""
    return quantiles_of_counts(value_counts(df.where(F.col(value).isNotNull()), keys, value), keys, probabilities)
