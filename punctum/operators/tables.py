"""General table operators used by the jobs: profiles, duplicates, recodes, filters, reshapes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def incomplete_rows(df: DataFrame, columns: Sequence[str], how: str = "any") -> DataFrame:
    """Rows where any (or, with ``how="all"``, every) one of ``columns`` is null."""
    conds = [F.col(c).isNull() for c in columns]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond | c) if how == "any" else (cond & c)
    return df.filter(cond)


def completeness(*columns: str) -> Column:
    """Number of non-null values among ``columns``, per row."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Every member of a repeated key, with the key's row count."""
    w = Window.partitionBy(*keys)
    return df.withColumn(count_col, F.count(F.lit(1)).over(w)).filter(F.col(count_col) > 1)


def value_counts(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Frequency of each value, most frequent first (ties by value)."""
    src = df if keep_null else df.filter(F.col(column).isNotNull())
    return src.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc_nulls_last(column))


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, nulls, rows) for every column, from a single pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                 F.col("_rows").alias("rows")) for i, c in enumerate(cols)])).alias("p")).select("p.*")


def recode(column: str, mapping: Mapping[str, str]) -> Column:
    """The mapped value; an unmapped value becomes null."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), F.col(column))


def override_where(column: str, rules: Sequence[tuple[Column, object]]) -> Column:
    """``column``, replaced by the value of the first rule whose condition holds."""
    out = None
    for cond, value in rules:
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return F.col(column) if out is None else out.otherwise(F.col(column))


def threshold_flags(column: str, thresholds: Sequence[float], prefix: str = "late_") -> dict[str, Column]:
    """One boolean per threshold: ``column >= threshold``."""
    return {f"{prefix}{t}": F.col(column) >= F.lit(float(t)) for t in thresholds}


def filter_prefix(df: DataFrame, **prefixes: str) -> DataFrame:
    """Rows whose columns start with the given literal, case-sensitive prefixes."""
    for column, prefix in prefixes.items():
        df = df.filter(F.col(column).startswith(prefix))
    return df


def keep_top_keys(df: DataFrame, column: str, n: int) -> DataFrame:
    """Rows whose ``column`` value is among its ``n`` most frequent values (ties by value)."""
    top = value_counts(df, column).limit(n).select(column)
    return df.join(F.broadcast(top), column, "left_semi")


def unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str,
            value: str) -> DataFrame:
    """Long form: one row per id and column."""
    return df.unpivot(list(ids), list(columns), name, value)


def union_years(frames_by_year: Mapping[int, DataFrame], column: str = "year") -> DataFrame:
    """Stack yearly tables, tagging each row with the year of the table it came from."""
    out = None
    for year, frame in frames_by_year.items():
        tagged = frame.withColumn(column, F.lit(int(year)))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
