"""Shards of nearly equal size, by range partitioning at sampled splitters.

Rows are ordered by a key.  A sample whose chances follow the rows' sizes gives the splitters:
quantiles of the sample are quantiles of the bytes.  Ranges that come out too full are split
again at splitters sampled inside them.  Sizes are then summed along each range, and the running
total decides the shard, so a shard's size is off by no more than one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from punctum.llm.tables import stored

#: Sampled keys for each range; more make the ranges more even.
SAMPLES = 32


def _ranges(batches: Iterable[pa.RecordBatch], splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.searchsorted(splitters, np.asarray(batch.column("point")), side="right")
        yield batch.append_column("range", pa.array(found, pa.int32()))


def _quantiles(sample: list, n: int) -> list[int]:
    """``n - 1`` keys that cut the sampled weight into equal parts."""
    sample = sorted((r["point"], r["weight"]) for r in sample)
    run = np.cumsum([w for _, w in sample])
    at = np.searchsorted(run, run[-1] * np.arange(1, n) / n) if len(sample) else []
    return [sample[i][0] for i in at]


def _sample(rows: DataFrame, number: int, total: int, turn: int) -> list:
    """About ``number`` keys, each row's chance being its share of ``total`` bytes."""
    chance = F.col("size") * F.lit(number / max(total, 1))
    draw = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.where(draw < chance).select("point", F.greatest(chance, F.lit(1.0)).alias("weight")).collect()


def shard_by_size(docs: DataFrame, shards: int, size: str, group: str, rows_per_range: int = 500_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``size`` is a column of sizes above 0.  Rows with an equal ``group`` value are neighbours and
    share a shard, unless a border falls inside the group: a group larger than a shard is spread
    over several.  Null groups are a group.  An empty table stays empty.

    The driver sees about 32 sampled keys and one total per range; a range has about
    ``rows_per_range`` rows.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())
    # equal groups share the upper 40 bits; the lower ones tell their rows apart
    point = F.shiftrightunsigned(F.xxhash64(names[docs.columns.index(group)]), 24) * F.lit(1 << 23) \
        + F.pmod(F.xxhash64("row"), F.lit(1 << 23))
    rows = stored(plain.withColumn("size", F.col(names[docs.columns.index(size)]).cast("long")), "sizes") \
        .withColumn("point", point)
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    wanted = max(4 * shards, -(-count // rows_per_range))
    keys = rows.select("row", "size", "point")
    splitters = np.array(_quantiles(_sample(keys, SAMPLES * wanted, total, 0), wanted), np.int64)
    for turn in range(1, 6):
        dealt = _with_ranges(keys, splitters)
        full = [r["range"] for r in dealt.groupBy("range").agg(F.sum("size").alias("bytes"))
                .where(F.col("bytes") > 2 * total / wanted).collect()]
        more = []
        if full:
            inside = _sample(dealt.where(F.col("range").isin(full)), 4 * SAMPLES * wanted, total, turn)
            where = np.searchsorted(splitters, [r["point"] for r in inside], side="right")
            for r in full:
                own = [x for x, w in zip(inside, where) if w == r]
                more += _quantiles(own, 4)
        refined = np.unique(np.concatenate([splitters, np.array(more, np.int64)]))
        if len(refined) == len(splitters):
            break
        splitters = refined
    order = W.partitionBy("range").orderBy("point", "row")
    placed = stored(_with_ranges(keys, splitters).select(
        "row", "range", F.row_number().over(order).alias("place"), (F.sum("size").over(
            order.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size") / 2).alias("middle"),
        "size"), "ranges")
    # one row per range, and at most shards - 1 more where a border falls inside one
    before = placed.groupBy("range").agg(F.sum("size").alias("bytes")).select(
        "range", (F.sum("bytes").over(W.orderBy("range")) - F.col("bytes")).alias("before"))
    shard = F.least(F.floor((F.col("before") + F.col("middle")) * shards / F.lit(max(total, 1))),
                    F.lit(shards - 1)).cast("int")
    placed = stored(placed.join(F.broadcast(before), "range").select("row", "range", "place", shard.alias("shard")), "shards")
    parts = placed.groupBy("shard", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    parts = parts.select("shard", "range", "first", (F.sum("n").over(
        W.partitionBy("shard").orderBy("range")) - F.col("n")).alias("earlier"))
    slots = placed.join(F.broadcast(parts), ["shard", "range"]) \
        .select("row", "shard", (F.col("place") - F.col("first") + F.col("earlier")).alias("slot"))
    return rows.join(slots, "row").select(*(F.col(n).alias(c) for n, c in zip(names, docs.columns)), "shard", "slot")


def _with_ranges(keys: DataFrame, splitters: np.ndarray) -> DataFrame:
    return keys.mapInArrow(lambda b: _ranges(b, splitters), "row long, size long, point long, range int")
