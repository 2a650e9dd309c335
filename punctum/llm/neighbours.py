"""Near-duplicate vectors: Euclidean locality-sensitive hashing, then exact cosines.

For vectors of length 1 the cosine follows from the Euclidean distance.  Random projections with
Gaussian (2-stable) factors are cut into cells of one width; the cells of several projections
together name a bucket, and close vectors share one in at least one of several tables.
Inside a bucket, cosines in double precision decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctum.llm.tables import components, stored

#: Rows of a block when all vectors of a group are compared.
BLOCK = 2048


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors scaled to length 1, and which rows they are, for each dimension.

    Null and zero vectors and those with null or non-finite components are left out.
    """
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    for width in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == width)
        values = pc.list_flatten(column.take(pa.array(rows))).cast(pa.float64())
        found = np.asarray(pc.fill_null(values, np.nan)).reshape(-1, width)
        usable = np.isfinite(found).all(1)
        largest = np.abs(np.where(np.isfinite(found), found, 0)).max(1)
        usable &= largest > 0
        found, rows = found[usable] / largest[usable, None], rows[usable]
        yield found / np.linalg.norm(found, axis=1, keepdims=True), rows


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found, rows in _units(batch.column("vector")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows)), pa.array([v.tobytes() for v in found], pa.binary())], ["row", "unit"])


def _by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch, those of each dimension by themselves."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column("unit")))
        for size in np.unique(sizes):
            yield batch if (sizes == size).all() else batch.filter(pa.array(sizes == size))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _buckets(batches: Iterable[pa.RecordBatch], tables: int, projections: int, width: float,
             seed: int) -> Iterator[pa.RecordBatch]:
    drawn: dict[int, tuple] = {}
    for batch in _by_dimension(batches):
        found = _matrix(batch.column("unit"))
        if found.shape[1] not in drawn:
            rng = np.random.default_rng([seed, found.shape[1]])
            drawn[found.shape[1]] = (rng.standard_normal((found.shape[1], tables * projections)),
                                     rng.uniform(0, width, tables * projections),
                                     rng.integers(1, 1 << 63, tables * projections, dtype=np.uint64) | np.uint64(1))
        factors, shift, mix = drawn[found.shape[1]]
        cells = np.floor((found @ factors + shift) / width).astype(np.int64).view(np.uint64)
        cells = (cells * mix).reshape(len(found), tables, projections).sum(2)
        cells = (cells ^ (cells >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(tables, dtype=np.uint64)
        for t in range(tables):
            yield pa.RecordBatch.from_arrays([pa.array(cells[:, t].copy().view(np.int64)), batch.column("row"),
                                              batch.column("unit")], ["bucket", "row", "unit"])


def _linked(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For rows sorted by bucket and dimension: the smallest row of each linked group of a bucket, beside the others."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        bucket = np.asarray(table["bucket"])
        if not len(bucket):
            continue
        whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
        rest = table.slice(whole)
        yield _groups(table.slice(0, whole), least)
    if rest is not None:
        yield _groups(rest, least)


def _groups(table: pa.Table, least: float) -> pa.RecordBatch:
    bucket, row = np.asarray(table["bucket"]), np.asarray(table["row"])
    size = np.asarray(pc.binary_length(table["unit"]))
    change = (bucket[1:] != bucket[:-1]) | (size[1:] != size[:-1])
    border = np.flatnonzero(np.concatenate([[True], change, [True]])) if len(bucket) else np.zeros(0, int)
    left, right = [], []
    for a, b in zip(border[:-1], border[1:]):
        if b - a < 2:
            continue
        unseen, units = row[a:b], _matrix(table["unit"].slice(a, b - a).combine_chunks())
        while len(unseen) > 1:
            group, queue, unseen, units = [unseen[:1]], [units[0]], unseen[1:], units[1:]
            while queue and len(unseen):
                near = units @ queue.pop() >= least
                if near.any():
                    group.append(unseen[near])
                    queue.extend(units[near])
                    unseen, units = unseen[~near], units[~near]
            if len(group) > 1:
                members = np.concatenate(group)
                left.append(np.full(len(members), members.min()))
                right.append(members)
    none = [np.zeros(0, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left or none)), pa.array(np.concatenate(right or none))], ["a", "b"])


def _counts(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links of the rows of one block with those of another, for rows sorted by pair of blocks.

    The rows of the first block come first; of its links with the second, each row gets a count.
    """
    def count(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        asking = np.asarray(table["asking"])
        row, units, weight = np.asarray(table["row"]), _matrix(table["unit"].combine_chunks()), np.asarray(table["copies"])
        links = np.zeros(int(asking.sum()), np.int64)
        for start in range(0, int((~asking).sum()), BLOCK):
            others = units[~asking][start:start + BLOCK]
            links += (units[asking] @ others.T >= least) @ weight[~asking][start:start + BLOCK]
        return pa.RecordBatch.from_arrays([pa.array(row[asking]), pa.array(links)], ["row", "links"])

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.asarray(batch.column("task"))
        borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else []
        for a, b in zip(borders[:-1], borders[1:]):
            part = batch.slice(a, b - a)
            if kept and kept[0].column("task")[0] != part.column("task")[0]:
                yield count(kept)
                kept = []
            kept.append(part)
    if kept:
        yield count(kept)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = 0.95, tables: int = 24, projections: int = 14,
                           width: float = 2.0, seed: int = 11) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``,
    ``component_id`` is the smallest id reachable over such links, itself included, and ``kept``
    marks that vector.  A pair at exactly 0.95 shares a bucket in one of the default tables with a
    chance of 0.98, and closer pairs with a higher one; all vectors of a group found this way are
    then compared, in blocks.  Equal vectors are compared once and counted as often as they occur.

    Null and zero vectors and those with null or non-finite components link with nothing.
    Vectors link only with others of their dimension.
    Repeated rows each give a row and link with each other; a null id is never the smallest.
    """
    rows = stored(vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    units = stored(rows.select("row", "vector").mapInArrow(_vectors, "row long, unit binary"), "units")
    distinct = stored(units.groupBy("unit").agg(F.min("row").alias("row"), F.count("*").alias("copies")), "distinct")
    spread = distinct.select("row", "unit").mapInArrow(
        lambda b: _buckets(b, tables, projections, width, seed), "bucket long, row long, unit binary")
    links = spread.repartition("bucket").sortWithinPartitions("bucket", F.octet_length("unit")).mapInArrow(
        lambda b: _linked(b, min_cosine), "a long, b long")
    group = components(links, "a", "b").withColumnRenamed("node", "row")
    member = stored(distinct.join(group, "row"), "members")
    size = member.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = member.join(size, "component").withColumn("block", block)
    # each block meets each block of its group, itself included
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = dealt.select("*", other.alias("other")).select(
        F.xxhash64("component", "block", "other").alias("task"), F.lit(True).alias("asking"), "row", "unit", "copies")
    asked = dealt.select("*", other.alias("other")).select(
        F.xxhash64("component", "other", "block").alias("task"), F.lit(False).alias("asking"), "row", "unit", "copies")
    counted = asking.union(asked).repartition("task").sortWithinPartitions("task") \
        .mapInArrow(lambda b: _counts(b, min_cosine), "row long, links long") \
        .groupBy("row").agg(F.sum("links").alias("links"))
    of_unit = distinct.join(group, "row", "left").join(counted, "row", "left").select(
        "unit", F.coalesce("component", "row").alias("component"),
        # without a linked neighbour, only its own copies; a vector doesn't link with itself
        (F.coalesce("links", "copies") - 1).alias("n_links"))
    found = stored(rows.select("id", "row").join(units.join(of_unit, "unit").drop("unit"), "row", "left")
                   .select("id", F.coalesce("component", -F.col("row") - 1).alias("component"),
                           F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")), "links-found")
    first = found.groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(first, "component").select(
        F.col("id").alias(vec_id), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
