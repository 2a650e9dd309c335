"""Removal of lines that many sites share, in DataFrame operations only.

The spread of a line is the number of distinct sites that it occurs on.  HyperLogLog sketches,
one per line hash, are merged by aggregation, so a line on every page costs no more than a rare
one.  Where the estimate is near the threshold, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctum.llm.tables import stored


def _lines(rows: DataFrame) -> DataFrame:
    """A row for each line that holds more than white space, with a hash of the line."""
    return rows.select("row", "id", "site", F.posexplode(F.split("text", "\n")).alias("pos", "line")) \
        .where(F.col("line").rlike(r"[^\x09-\x0D\x20]")) \
        .select("row", "id", "site", "pos", F.xxhash64("line").alias("hash"))


def shared_lines(lines: DataFrame, min_sites: int, margin: float = 0.25) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` distinct sites.

    Estimates within ``margin`` of the threshold are replaced by exact counts.
    """
    spread = stored(lines.groupBy("hash").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"))
                    .where(F.col("sites") >= (1 - margin) * min_sites), "spread")
    sure = F.col("sites") > (1 + margin) * min_sites
    exact = lines.join(spread.where(~sure), "hash", "left_semi").where("site IS NOT NULL") \
        .select("hash", "site").distinct().groupBy("hash").count().where(F.col("count") >= min_sites)
    return spread.where(sure).select("hash").union(exact.select("hash"))


def remove_shared_lines(docs: DataFrame, site: str = "source", doc_id: str = "doc_id", text: str = "text",
                        min_sites: int = 8) -> DataFrame:
    """Take lines that at least ``min_sites`` sites share out of all documents but one.

    The occurrence in the document with the smallest id stays, so that no text is lost; so do
    blank lines.  Every document stays, if need be with an empty text.  Null texts stay null,
    and lines of a null site count for no site but are removed like others.  Rows and columns
    are those of ``docs``.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    at = {c: names[docs.columns.index(c)] for c in (site, doc_id, text)}
    rows = stored(docs.toDF(*names).withColumn("row", F.monotonically_increasing_id()), "documents")
    lines = _lines(rows.select("row", F.col(at[doc_id]).alias("id"), F.col(at[site]).cast("string").alias("site"),
                               F.col(at[text]).alias("text")))
    hits = stored(lines.join(shared_lines(lines, min_sites), "hash").drop("site"), "shared-lines")
    place = F.struct(F.col("id").isNull().alias("unknown"), "id", "row", "pos")
    stays = hits.groupBy("hash").agg(F.min(place).alias("first")).select("first.row", "first.pos")
    # joined by place, not by line: a line on every page would else meet itself in one task
    gone = hits.join(stays, ["row", "pos"], "left_anti").groupBy("row").agg(F.collect_list("pos").alias("gone"))
    # the array around the lines has them split once, not again for every line that is kept
    clean = F.transform(F.array(F.split(at[text], "\n")), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("gone")), lambda i: F.get(parts, i)), "\n"))[0]
    # texts take the same way whatever the number of lines removed
    return rows.join(gone.hint("merge"), "row", "left") \
        .withColumn(at[text], F.when(F.col("gone").isNull(), F.col(at[text])).otherwise(clean)) \
        .select(*names).toDF(*docs.columns)
