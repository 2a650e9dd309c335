"""Intermediate tables, written to the shared folder so that lost executors cost no rework."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctum.config import new_work_dir


#: Whether Spark deletes the shuffle files of a query when it ends, instead of when the driver collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries of the ``with`` block delete their shuffle files when they end; for results that are read once."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def _written(df: DataFrame, path: str, compression: str) -> DataFrame:
    with freed_shuffles(df.sparkSession):  # what was shuffled is in the files now
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder, and read again.

    The result has no lineage beyond its files, and reading it twice gives the same rows
    in the same order, which a repeated computation does not promise.
    """
    return _written(df, f"{new_work_dir(df.sparkSession, purpose)}/rows", compression)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str, compression: str = "snappy") -> Iterator[DataFrame]:
    """As :func:`stored`, for a ``with`` block; the files are deleted at its end."""
    spark = df.sparkSession
    folder = new_work_dir(spark, purpose)
    try:
        yield _written(df, f"{folder}/rows", compression)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of undirected links.

    Returns ``node`` and ``component`` (the smallest node reachable) for every node that has
    a link to another one.  Each pass joins every node to its smallest neighbour and
    contracts the graph, so the passes grow with the logarithm of the longest path.
    """
    edges = stored(links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
                   .where("a < b").distinct(), "links")
    found = None
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        parent = stored(both.groupBy("node").agg(F.min("near").alias("near"))
                        .select("node", F.least("node", "near").alias("parent")), "parents")
        if found is None:
            found = parent.select("node", F.col("parent").alias("component"))
        else:
            step = parent.select(F.col("node").alias("component"), "parent")
            found = stored(found.join(step, "component", "left")
                           .select("node", F.coalesce("parent", "component").alias("component")), "components")
        ends = edges.join(parent.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a") \
            .join(parent.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
        edges = stored(ends.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                       .where("a < b").distinct(), "links")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found
