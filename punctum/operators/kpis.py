"""Delay indicators: the one aggregate every report slices differently.

For a group of trips: mean and exact median of the arrival delay, the share of
trips late by at least n minutes for each threshold, and the trip count.  Trips
are read once: delays are counted per group and value, combined map-side, and all
indicators follow from these counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum import presets
from punctum.functions import bin_index, bin_labels
from punctum.operators.quantiles import exact_quantiles, quantiles_of_counts, value_counts


def indicator_columns(value: str = "arr_delay", rates: Sequence[int] = presets.LATE_THRESHOLDS,
                      mean: bool = True) -> list[Column]:
    """Additive aggregate expressions: mean_delay, rate_n..., trips."""
    v = F.col(value)
    cols = []
    if mean:
        cols.append(F.avg(v).alias("mean_delay"))
    total = F.count(F.lit(1))
    cols += [(F.count_if(v >= F.lit(float(n))) / total).alias(f"rate_{n}") for n in rates]
    cols.append(total.alias("trips"))
    return cols


def with_median(stats: DataFrame, trips: DataFrame, by: Sequence[str], value: str = "arr_delay",
                name: str = "median_delay") -> DataFrame:
    """Add the exact median of ``value`` per group to per-group ``stats``; groups are matched null-safely."""
    return _joined(stats, exact_quantiles(trips, by, value, {name: 0.5}), by, name)


def _joined(stats: DataFrame, median: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    cond = F.lit(True)
    for k in by:
        cond = cond & stats[k].eqNullSafe(median[k])
    return stats.join(median, cond, "left").select(*[stats[c] for c in stats.columns], median[name])


def delay_kpis(trips: DataFrame, by: Sequence[str], rates: Sequence[int] = presets.LATE_THRESHOLDS,
               mean: bool = True, median: bool = True, value: str = "arr_delay",
               drop_null_keys: bool = True, narrow: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Indicators per group of ``by``; groups with a null key are dropped by default.

    Columns: the keys, mean_delay, median_delay, rate_n..., trips (as asked).  ``narrow`` picks groups by their
    other indicators, so that medians are looked up for these alone.
    """
    df = trips.dropna(subset=list(by)) if drop_null_keys and by else trips
    if not median:
        return df.groupBy(*by).agg(*indicator_columns(value, rates, mean))
    counts = value_counts(df, by, value)
    v, w = F.col("_v"), F.col("_w")
    total = F.sum(w)
    late = [(F.coalesce(F.sum(F.when(v >= F.lit(float(n)), w)), F.lit(0)) / total).alias(f"rate_{n}") for n in rates]
    average = [F.try_divide(F.sum(v * w), F.sum(F.when(v.isNotNull(), w))).alias("mean_delay")] if mean else []
    stats = counts.groupBy(*by).agg(*average, *late, total.alias("trips"))
    if narrow:
        stats = narrow(stats)
        counts = counts.join(stats.select(*by), list(by), "left_semi")
    out = _joined(stats, quantiles_of_counts(counts, by, {"median_delay": 0.5}), by, "median_delay")
    return out.select(*by, *(["mean_delay"] if mean else []), "median_delay", *[f"rate_{n}" for n in rates], "trips")


def min_support(stats: DataFrame, n: int, count_col: str = "trips") -> DataFrame:
    """Keep groups whose count is strictly greater than ``n``."""
    return stats.filter(F.col(count_col) > F.lit(n))


def kpi_total(stats: DataFrame, count_col: str = "trips") -> DataFrame:
    """Trips covered by the groups of ``stats`` (for instance, those left after a support filter)."""
    return stats.agg(F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col))


def mask_low_support(stats: DataFrame, n: int, columns: Sequence[str],
                     count_col: str = "trips") -> DataFrame:
    """Null the given indicators of groups whose count is below ``n``; keep the rows."""
    return stats.withColumns({c: F.when(F.col(count_col) >= F.lit(n), F.col(c)) for c in columns})


def bucket_kpis(spark: SparkSession, trips: DataFrame, value: Sequence[float] | str,
                edges: Sequence[float], rates: Sequence[int] = presets.LATE_THRESHOLDS) -> DataFrame:
    """Indicators per left-closed bin of ``value``, in bin order, empty bins kept with 0 trips.

    Rows whose value is null or outside every bin drop out.
    """
    labels = bin_labels(edges)
    binned = trips.withColumn("bin", bin_index(value, edges)).filter(F.col("bin").isNotNull())
    stats = delay_kpis(binned, ["bin"], rates)
    bins = F.broadcast(spark.createDataFrame(list(enumerate(labels)), "bin int, label string"))
    out = bins.join(stats, "bin", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    return out.orderBy("bin")


def equal_width_bins(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Rows with a non-null ``value`` and its bin among ``bins`` equal-width bins, closed right.

    Edges run from the minimum to the maximum of ``value``: bin i holds
    (e_i, e_i+1], and the first bin also holds the minimum.  Adds ``bin``,
    ``lower`` and ``upper``.  The two bounds are computed by one aggregate
    and brought back as constants; callers persist ``df`` when it is costly
    to compute twice.
    """
    v = F.col(value).cast("double")
    present = df.filter(F.col(value).isNotNull())
    row = present.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if row["lo"] is None:
        return present.withColumns({"bin": F.lit(None).cast("int"), "lower": F.lit(None).cast("double"),
                                    "upper": F.lit(None).cast("double")})
    lo, hi = F.lit(float(row["lo"])), F.lit(float(row["hi"]))
    width = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), hi).otherwise(lo + width * i)

    raw = F.least(F.greatest(F.ceil((v - lo) / width).cast("int") - 1, F.lit(0)), F.lit(bins - 1))
    # Settle values that rounding puts on the wrong side of an edge.
    fixed = (F.when((raw > 0) & (v <= edge(raw)), raw - 1)
             .when((raw < bins - 1) & (v > edge(raw + 1)), raw + 1)
             .otherwise(raw))
    out = present.withColumn("bin", F.lit(0) if row["lo"] == row["hi"] else fixed)
    return out.withColumns({"lower": edge(F.col("bin")), "upper": edge(F.col("bin") + 1)})


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows in ``order``; callers include a unique key so ties are decided."""
    return df.orderBy(*order).limit(k)
