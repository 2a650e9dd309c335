"""Hard negatives: for an anchor and each of its positives, close vectors of another label.

A negative is hard if its score lies in a window below the positive's.  Candidates are written in
the order of a Hilbert curve, so that neighbours on the curve, which are close in space, share a
block of a Parquet file.  A zone map keeps the smallest and largest value of every dimension of each
block.  Interval arithmetic turns these into bounds of an anchor's scores with the whole block, and
only blocks that could still change an anchor's result are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctum.config import new_work_dir
from punctum.llm.tables import stored

#: Vectors of a block, blocks whose bounds are computed at once, and anchors searched for together.
BLOCK, ZONES, ANCHORS = 512, 4096, 256
#: Whole components are cut off here, so that scores fit into 64 bits.
LARGEST = 1 << 28
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


# ---- vectors and blocks ---------------------------------------------------------------------

def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """The place of each point on a Hilbert curve through all dimensions, as sortable bytes.

    Coordinates are integers of ``bits`` bits.  From the highest bit down, the half of each
    dimension that a point lies in turns and mirrors the curve inside that half.
    """
    x = points.T.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    planes = np.stack([(x >> bit) & 1 for bit in reversed(range(bits))])
    return [k.tobytes() for k in np.packbits(planes.reshape(bits * len(x), -1).T.astype(np.uint8), axis=1)]


def _whole(batches: Iterable[pa.RecordBatch], scale: float, width: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Usable vectors as whole numbers, filled up with zeros, and their places on the curve."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.asarray(pc.fill_null(pc.list_value_length(vectors), 0)).astype(np.int64)
        flat = np.asarray(pc.fill_null(pc.list_flatten(vectors).cast(pa.float64()), np.nan))
        row = np.repeat(np.arange(len(sizes)), sizes)
        found = np.zeros((len(sizes), width))
        found[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
        good = np.isfinite(found).all(1) & np.asarray(vectors.is_valid())
        # components of vectors of length 1 are spread over the cells, larger ones share the outer ones
        cell = np.minimum((np.tanh(found[good] * np.sqrt(width)) + 1) * (1 << bits - 1), (1 << bits) - 1)
        with np.errstate(over="ignore"):
            whole = np.clip(np.floor(found[good] * scale), -LARGEST, LARGEST).astype("<i8")
        kept = batch.filter(pa.array(good)).select(["id", "row", "label", "anchor"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([v.tobytes() for v in whole], pa.binary()),
                                          pa.array(hilbert_keys(cell, bits), pa.binary())], [*kept.schema.names, "vector", "place"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _tables(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches' rows in tables of ``rows`` each; the last one may be shorter."""
    waiting, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - n)
            batch, n = batch.slice(part.num_rows), n + part.num_rows
            waiting.append(part)
            if n == rows:
                yield pa.Table.from_batches(waiting)
                waiting, n = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _write_blocks(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a task's vectors as blocks, each a row group of one file, and return their zones."""
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    name, writer = f"{uuid.uuid4().hex}.parquet", None
    for number, block in enumerate(_tables(batches, BLOCK)):
        block = block.select(["id", "row", "label", "vector"])
        writer = writer or pq.ParquetWriter(f"{root}/{name}", block.schema, filesystem=files)
        writer.write_table(block)
        found = _matrix(block["vector"])
        yield pa.RecordBatch.from_pydict({
            "file": [name], "number": pa.array([number], pa.int32()), "low": [found.min(0).tobytes()], "high": [found.max(0).tobytes()],
            "first_id": [pc.min(block["id"]).as_py()]})
    if writer:
        writer.close()


class _Blocks:
    """The written blocks and their zone maps."""

    def __init__(self, folder: str, zones: str):
        self.files, self.root = pyarrow.fs.FileSystem.from_uri(folder)
        self.zone_files, self.zone_root = pyarrow.fs.FileSystem.from_uri(zones)
        self.read = lru_cache(maxsize=64)(self._read)
        self._open = lru_cache(maxsize=16)(lambda name: pq.ParquetFile(self.files.open_input_file(f"{self.root}/{name}")))

    def zones(self) -> Iterator[pa.RecordBatch]:
        return (b for b in ds.dataset(self.zone_root, self.zone_schema(), "parquet", filesystem=self.zone_files)
                .to_batches(batch_size=ZONES) if b.num_rows)

    @staticmethod
    def zone_schema() -> pa.Schema:
        return pa.schema({"file": pa.string(), "number": pa.int32(), "low": pa.binary(), "high": pa.binary(), "first_id": pa.int64()})

    def _read(self, name: str, number: int) -> tuple[np.ndarray, ...]:
        block = self._open(name).read_row_group(number)
        return *(np.asarray(block[c]) for c in ("id", "row", "label")), _matrix(block["vector"])


# ---- search ---------------------------------------------------------------------------------

def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` exactly; in floating point, which is faster, where that is exact too."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 1 << 53 else a @ b.T


class _Best:
    """The best rows found so far for each query: highest score first, then lowest id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score, self.id = np.full((queries, k), _LOW), np.full((queries, k), _HIGH)
        self.row = self.id.copy()

    def add(self, query: np.ndarray, score: np.ndarray, id_: np.ndarray, row: np.ndarray) -> None:
        touched, query = np.unique(query, return_inverse=True)
        query = np.concatenate([np.repeat(np.arange(len(touched)), self.k), query])
        score, id_, row = (np.concatenate([own[touched].ravel(), new]) for own, new in
                           ((self.score, score), (self.id, id_), (self.row, row)))
        order = np.lexsort((row, id_, ~score, query))
        first = np.searchsorted(query[order], np.arange(len(touched)))
        best = order[first[:, None] + np.arange(self.k)]
        self.score[touched], self.id[touched], self.row[touched] = score[best], id_[best], row[best]


def _search(blocks: _Blocks, vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray, anchor: np.ndarray,
            low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> _Best:
    """For each query the ``k`` best other rows with a score from ``low`` to ``high``.

    ``anchor`` is the anchor that a query belongs to; ``same_label`` asks for rows of its label, else for those of others.
    """
    best = _Best(len(anchor), k)
    upper, lower = np.maximum(vectors, 0), np.minimum(vectors, 0)
    for zones in blocks.zones():
        smallest, largest = _matrix(zones.column("low")), _matrix(zones.column("high"))
        most = _products(upper, largest) + _products(lower, smallest)
        least = _products(upper, smallest) + _products(lower, largest)
        names, numbers, first_ids = (zones.column(c).to_pylist() for c in ("file", "number", "first_id"))
        for z in np.argsort(-most.max(0), kind="stable").tolist():
            worst, worst_id = best.score[:, -1], best.id[:, -1]
            bound = most[anchor, z]
            open_ = np.flatnonzero((bound >= low) & (least[anchor, z] <= high)
                                   & ((bound > worst) | (bound == worst) & (first_ids[z] <= worst_id)))
            if not len(open_):
                continue
            ids, own, label, found = blocks.read(names[z], numbers[z])
            asking, which = np.unique(anchor[open_], return_inverse=True)
            score = _products(vectors[asking], found)
            fits = (labels[asking][:, None] == label) == same_label
            fits &= rows[asking][:, None] != own
            score, fits = score[which], fits[which]
            fits &= (score >= np.maximum(low, worst)[open_][:, None]) & (score <= high[open_][:, None])
            fits &= (score > worst[open_][:, None]) | (ids <= worst_id[open_][:, None])
            query, at = np.nonzero(fits)
            if len(query):
                best.add(open_[query], score[query, at], ids[at], own[at])
    return best


def _mine(batches: Iterable[pa.RecordBatch], folder: str, zones: str, positives: int, negatives: int,
          window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    blocks = _Blocks(folder, zones)
    for table in _tables(batches, ANCHORS):
        ids, rows, labels = (np.asarray(table[c]) for c in ("id", "row", "label"))
        vectors = _matrix(table["vector"])
        every = np.arange(len(ids))
        near = _search(blocks, vectors, rows, labels, every, np.full(len(ids), _LOW), np.full(len(ids), _HIGH), True, positives)
        anchor, place = np.nonzero(near.row < _HIGH)
        score = near.score[anchor, place]
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        hard = _search(blocks, vectors, rows, labels, anchor, low, high, False, negatives)
        pair, rank = np.nonzero(hard.row < _HIGH)
        yield pa.RecordBatch.from_arrays([
            pa.array(a) for a in (ids[anchor[pair]], near.id[anchor, place][pair], (rank + 1).astype(np.int32), hard.id[pair, rank],
                                  score[pair], hard.score[pair, rank])],
            ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(vectors: DataFrame, anchor: str, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: float = 256,
                   bits: int = 3) -> DataFrame:
    """For each anchor and positive, the best-scored rows of other labels in a window below the positive.

    The boolean column ``anchor`` marks the anchors.  A score is the inner product of two vectors whose components
    were multiplied by ``scale`` and rounded down.  An anchor's positives are its ``positives`` best
    other rows of the same label; a negative's score lies between ``window`` percent of the positive's.
    Ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  The result is exact, whatever blocks the bounds rule out.

    Rows with a null id or label, a null vector, or a null or non-finite component take no part.
    Shorter vectors are filled up with zeros.  Repeated rows are rows of their own.  Scaled components
    beyond 2^28 count as that.
    """
    spark = vectors.sparkSession
    plain = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                           F.coalesce(F.col(anchor), F.lit(False)).alias("anchor"), F.col(vector).alias("vector"))
    plain = plain.withColumn("row", F.monotonically_increasing_id()).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    width = plain.agg(F.max(F.size("vector"))).first()[0] or 1
    points = stored(plain.withColumn("label", F.xxhash64("label")).mapInArrow(
        lambda b: _whole(b, scale, width, bits), "id long, row long, label long, anchor boolean, vector binary, place binary"), "points")
    folder = new_work_dir(spark, "candidates")
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    zones = new_work_dir(spark, "zones") + "/rows"
    points.repartitionByRange("place", "id").sortWithinPartitions("place", "id") \
        .mapInArrow(lambda b: _write_blocks(b, folder), "file string, number int, low binary, high binary, first_id long") \
        .write.parquet(zones)
    anchors = points.where("anchor")
    return anchors.repartitionByRange(1 + anchors.count() // ANCHORS, "place", "id").sortWithinPartitions("place", "id").mapInArrow(
        lambda b: _mine(b, folder, zones, positives, negatives, window),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
