"""Scans of the raw input tables with a declared schema.

Each table lives at ``<data_dir>/<name>.parquet``.  Columns are bound by name
and cast to the declared type; a missing column or an incompatible type is an
error raised before any job runs, because it would otherwise surface as wrong
numbers much later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctum.schemas import TABLES


class SchemaMismatch(ValueError):
    """A table does not carry the declared columns with compatible types."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    if isinstance(declared, _NUMERIC) and isinstance(actual, _NUMERIC):
        return True
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    return False


def validate_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Raises SchemaMismatch listing every missing or incompatible column.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _compatible(actual[field.name], field.dataType):
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([
        F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    declared = TABLES.get(name)
    if declared is None:
        return df
    return validate_schema(df, declared, name)
