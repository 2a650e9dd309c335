"""Token ids of a corpus as plain binary files, with constant-time access by document key.

Documents are tokenised in the order of their keys.  Each task writes the ids of its range of keys
one after the other, as little-endian integers and nothing else, into a file of its own.  The index
leads from a key to its file, place and number of ids: keys are dealt by hash to buckets of bounded
size, and each bucket has a minimal perfect hash, so that its entries fill an array without gaps.
Keys themselves are not stored; a 32-bit fingerprint in each entry turns unknown keys away.

A folder holds ``payload`` (the ids), ``shards`` (a row for each payload file) and ``index`` (a row
for each bucket), the latter two as Parquet.  Only files named in ``shards`` count: what a lost or
repeated task has left behind is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from punctum.llm.tables import stored
from punctum.llm.text import RememberedIds, chunks, distinct, flat_bytes, gather, hash_spans

#: Keys of an index bucket, on average.
BUCKET_KEYS = 500_000
#: Text that is tokenised at once; a longer text comes alone.
TEXT_AT_ONCE = 4 << 20
#: The longest words whose ids are remembered.
REMEMBERED_BYTES = 64
#: Bytes of ids that are read at once; a longer document comes alone.
IDS_AT_ONCE = 8 << 20


#: First bytes of characters that are no white space; some of the others are.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


# ---- tokens ---------------------------------------------------------------------------------

def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def _tokenizer(source: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and how many bytes of text each of its tokens stands for."""
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    sizes = np.zeros(1 + max(tokenizer.get_vocab().values()), np.int64)
    for token, i in tokenizer.get_vocab().items():  # a letter for each byte
        sizes[i] = len(token)
    for i, token in tokenizer.get_added_tokens_decoder().items():
        sizes[i] = len(token.content.encode())
    return tokenizer, sizes


@lru_cache(maxsize=2)
def _remembered(source: str) -> RememberedIds:
    """The ids of the words that this process has met."""
    return RememberedIds(1 << 20)


def _spans(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: at their starts and before a blank that leads a word.

    A byte-level tokenizer joins a blank to the printable character after it, whatever comes before.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[offsets] = True
    starts[:-2] |= (data[:-1] == 32) & _VISIBLE[data[1:]] & ~starts[1:-1]
    return np.flatnonzero(starts[:-1])


def encode(source: str, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and how many each has; for byte-level tokenizers.

    Each distinct word is encoded once.  Short ones are remembered for later texts, as most words
    come again; long ones are not, so that memory stays small.
    """
    starts = _spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    ends, known = np.append(starts[1:], len(data)), _remembered(source)
    hashes = hash_spans(data, starts, ends)
    where, which = distinct(hashes)
    size = (ends - starts)[where]
    short, long = np.flatnonzero(size <= REMEMBERED_BYTES), np.flatnonzero(size > REMEMBERED_BYTES)
    begin, count = np.empty((2, len(where)), np.int64)
    begin[short], count[short] = known.look_up(
        hashes[where[short]], lambda new: _encode_words(source, data, starts[where[short[new]]], size[short[new]]))
    ids, begin[long], count[long] = _encode_words(source, data, starts[where[long]], size[long])
    begin[long] += len(known.ids)
    per = count[which]
    run = np.append(0, np.cumsum(per))[np.searchsorted(starts, offsets)]
    return gather(np.append(known.ids, ids), begin[which], per), np.diff(run)


def _encode_words(source: str, data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of distinct words, and where those of each word begin and how many they are.

    Words that start where a text can be cut are joined for the tokenizer, and told apart afterwards
    by the bytes that the tokens stand for.
    """
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    tokenizer, sizes = _tokenizer(source)
    joins = (data[starts] == 32) & (size > 1) & _VISIBLE[data[np.minimum(starts + 1, len(data) - 1)]]
    order = np.argsort(joins, kind="stable")  # the first words of texts, which stay alone, come first
    words = gather(data, starts[order], size[order]).tobytes()
    borders = np.append(0, np.cumsum(size[order]))
    alone = int((~joins).sum())
    cuts = borders[[*range(alone), *range(alone, len(size), 50), len(size)]].tolist()
    texts = [words[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]
    ids = np.concatenate([np.array(tokenizer.encode(t, add_special_tokens=False).ids, np.int32) for t in texts])
    edges = np.searchsorted(np.append(0, np.cumsum(sizes[ids])), borders)
    begin, count = np.empty((2, len(order)), np.int64)
    begin[order], count[order] = edges[:-1], np.diff(edges)
    return ids, begin, count


# ---- the perfect hash -----------------------------------------------------------------------

def _cells(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (first ^ (second >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(2 * level + 1)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gapless numbers for a fixed set of keys, each given as two 64-bit hashes.

    On each level the keys still open are thrown into twice as many cells.  A key alone in its cell
    keeps it, marked by a bit; the others go on to the next level.  A key's number is the number of
    bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        sizes, bits = [], []
        while len(first):
            if len(sizes) == 200:
                raise ValueError("two keys have the same hash or occur twice")
            size = 64 * -(-2 * len(first) // 64)
            cell = _cells(first, second, len(sizes), size)
            alone = np.bincount(cell, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            left = ~alone[cell]
            first, second = first[left], second[left]
        packed = np.packbits(np.concatenate(bits or [np.zeros(0, bool)]), bitorder="little").view("<u8")
        return cls(np.array(sizes, np.int64), packed)

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key; a key outside the set gets -1 or the number of some other key."""
        found, open_, base = np.full(len(first), -1, np.int64), np.arange(len(first)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + _cells(first[open_], second[open_], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[at >> 6] + below)[hit]
            open_, base = open_[~hit], base + size
        return found


def _prints(second: np.ndarray) -> np.ndarray:
    return (second >> np.uint64(32)).astype(np.uint32)


def _with_hashes(rows: DataFrame, buckets: int) -> DataFrame:
    """Two hashes of ``key`` and ``copy``, and the bucket they lead to."""
    key = F.col("key").cast("string")
    return rows.withColumn("first", F.xxhash64(key, "copy")).withColumn("second", F.xxhash64(key, "copy", key)) \
        .withColumn("bucket", F.pmod("first", F.lit(buckets)).cast("int"))


# ---- writing --------------------------------------------------------------------------------

def _write(batches: Iterable[pa.RecordBatch], folder: str, source: str, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Write the ids of a task's documents into one file; an entry for each document."""
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    kind = np.dtype("<u2") if max(len(_tokenizer(source)[1]), end_id + 1) <= 1 << 16 else np.dtype("<u4")
    shard, name, out, written, place = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.bin", None, 0, 0
    for batch in chunks(batches, "text", TEXT_AT_ONCE):
        if not batch.num_rows:
            continue
        out = out or files.open_output_stream(f"{root}/{name}")
        ids, count = encode(source, *flat_bytes(batch.column("text")))
        out.write(np.insert(ids, np.cumsum(count), end_id).astype(kind).tobytes())
        count += 1
        n = len(count)
        columns = [batch.column("key"), np.full(n, shard), pa.array([name] * n), np.full(n, kind.itemsize),
                   np.arange(place, place + n), written + np.cumsum(count) - count, count]
        written, place = written + int(count.sum()), place + n
        yield pa.RecordBatch.from_arrays([pa.array(a).cast(f.type) for a, f in zip(columns, schema)], schema=schema)
    if out:
        out.close()


def _index(rows: pa.Table) -> pa.Table:
    first, second = (np.asarray(rows[c]).view(np.uint64) for c in ("first", "second"))
    numbers = PerfectHash.build(first, second)
    order = np.argsort(numbers.numbers(first, second))
    values = [numbers.sizes, numbers.words, _prints(second)[order],
              *(np.asarray(rows[c])[order] for c in ("shard", "start", "n_tokens"))]
    return pa.table({"bucket": rows["bucket"][:1]} | {f.name: pa.array([v.tobytes()], pa.binary()) for f, v in zip(_ENTRY, values)})


#: Arrays of an index bucket and their types.
_ENTRY = to_arrow_schema(T.StructType([T.StructField(n, T.BinaryType()) for n in (
    "sizes", "words", "prints", "shard", "start", "n_tokens")]))
_TYPES = ("<i8", "<u8", "<u4", "<i4", "<i8", "<i8")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = 0, shard_bytes: int = 128 << 20) -> None:
    """Write the ids of every whole text, each with ``end_id`` after it, and the index of the keys.

    ``tokenizer`` is the text of a byte-level ``tokenizers`` file, ``folder`` a new folder that all
    executors share.  Documents follow one another in ascending order of ``doc_id``, nulls first; a
    file holds about ``shard_bytes`` of text.  Null and empty texts have the end alone.  Documents
    that share a key are all written, and numbered in the order of the input.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text")).withColumn("row", F.monotonically_increasing_id())
    total = plain.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    schema = T.StructType([plain.schema["key"], *(T.StructField(n, t) for n, t in (
        ("shard", T.IntegerType()), ("file", T.StringType()), ("id_bytes", T.IntegerType()), ("place", T.LongType()),
        ("start", T.LongType()), ("n_tokens", T.LongType())))])
    arrow, sent = to_arrow_schema(schema), spark.sparkContext.broadcast(tokenizer)
    payload = f"{folder}/payload"
    files, root = pyarrow.fs.FileSystem.from_uri(payload)
    files.create_dir(root, recursive=True)
    entries = stored(plain.repartitionByRange(1 + total // shard_bytes, "key", "row").sortWithinPartitions("key", "row")
                     .mapInArrow(lambda b: _write(b, payload, sent.value, end_id, arrow), schema), "entries")
    shards = entries.groupBy("shard", "file", "id_bytes").agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("documents"))
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)  # a row for each file
    shards = shards.select("*", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("ids", "documents")))
    shards.write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    placed = entries.join(shards.select("shard", "documents_before"), "shard") \
        .withColumn("number", F.col("documents_before") + F.col("place"))
    repeated = placed.groupBy("key").agg(F.min("number").alias("lowest"), F.count("*").alias("n")).where("n > 1") \
        .select(F.col("key").alias("repeated_key"), "lowest")
    numbered = placed.join(repeated, F.col("key").eqNullSafe(F.col("repeated_key")), "left") \
        .withColumn("copy", F.coalesce(F.col("number") - F.col("lowest"), F.lit(0)))
    buckets = 1 + entries.count() // BUCKET_KEYS
    _with_hashes(numbered, buckets).select("bucket", "first", "second", "shard", "start", "n_tokens") \
        .groupBy("bucket").applyInArrow(_index, "bucket int, " + ", ".join(f"{f.name} binary" for f in _ENTRY)) \
        .withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/index")


# ---- reading --------------------------------------------------------------------------------

def _entries(bucket: dict, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which of the keys the bucket knows, and the shard, start and number of ids of those."""
    sizes, words, prints, *values = (np.frombuffer(bucket[f.name], t) for f, t in zip(_ENTRY, _TYPES))
    number = PerfectHash(sizes, words).numbers(first, second)
    known = np.flatnonzero(number >= 0)
    known = known[prints[number[known]] == _prints(second)[known]]
    return known, [v[number[known]] for v in values]


def _found(asked: pa.Table, index: pa.Table, schema: pa.Schema) -> pa.Table:
    if not len(asked) or not len(index):
        return schema.empty_table()
    known, values = _entries(index.slice(0, 1).to_pylist()[0], *(np.asarray(asked[c]).view(np.uint64) for c in ("first", "second")))
    return pa.table([asked["key"].take(pa.array(known)), *values], schema=schema)


def _read(batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The ids, or their checksum, of documents that come sorted by file and place."""
    files, root = pyarrow.fs.FileSystem.from_uri(folder)
    name, source = None, None
    for batch in batches:
        file, width, begin, count = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "id_bytes", "from", "n_tokens"))
        at = 0
        while at < len(begin):
            if file[at] != name:
                if source:
                    source.close()
                name, source = file[at], files.open_input_file(f"{root}/{file[at]}")
            near = (file[at:] == name) & ((begin + count)[at:] <= begin[at] + IDS_AT_ONCE // width[at])
            end = at + max(1, int(np.argmin(near)) if not near.all() else len(near))
            size = int(begin[end - 1] + count[end - 1] - begin[at])
            ids = np.frombuffer(source.read_at(size * int(width[at]), int(begin[at] * width[at])), f"<u{width[at]}").astype("<u4")
            own = [ids[b:b + n] for b, n in zip((begin[at:end] - begin[at]).tolist(), count[at:end].tolist())]
            last = pa.array([zlib.crc32(x) for x in own] if schema.names[-1] == "ids_crc32" else own, schema.field(-1).type)
            part = batch.slice(at, end - at)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in schema.names[:-1]), last], schema=schema)
            at = end
    if source:
        source.close()


def read_token_files(keys: DataFrame, folder: str, doc_id: str = "doc_id", checksums: bool = False) -> DataFrame:
    """The documents of the given keys: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, over all files.  With ``checksums`` the
    unsigned CRC-32 of the ids, as little-endian 32-bit integers, comes in place of them, as
    ``ids_crc32``.  A key that ``keys`` holds n times gives the first n documents written under it;
    unknown keys give none, but for one in 2^32, which gives another document.
    """
    spark = keys.sparkSession
    index, shards = spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{folder}/shards")
    number = index.select("buckets").first()
    asked = keys.groupBy(F.col(doc_id).alias("key")).count() \
        .select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("copy"))
    entry = T.StructType([asked.schema["key"], T.StructField("shard", T.IntegerType()), T.StructField("from", T.LongType()),
                          T.StructField("n_tokens", T.LongType())])
    arrow = to_arrow_schema(entry)
    found = _with_hashes(asked, number[0] if number else 1).select("bucket", "key", "first", "second").groupBy("bucket") \
        .cogroup(index.groupBy("bucket")).applyInArrow(lambda a, i: _found(a, i, arrow), entry)
    last = T.StructField("ids_crc32", T.LongType()) if checksums else T.StructField("ids", T.ArrayType(T.IntegerType()))
    result = T.StructType([asked.schema["key"], T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), last])
    out, payload = to_arrow_schema(result), f"{folder}/payload"
    return found.join(shards, "shard").withColumn("start", F.col("ids_before") + F.col("from")) \
        .repartition("file").sortWithinPartitions("file", "from") \
        .mapInArrow(lambda b: _read(b, payload, out), result).withColumnRenamed("key", doc_id)


class TokenFiles:
    """Single documents of a folder of token files, without Spark, as a training loader reads them."""

    def __init__(self, folder: str):
        self.files, self.root = pyarrow.fs.FileSystem.from_uri(folder)
        shards = ds.dataset(f"{self.root}/shards", filesystem=self.files).to_table().to_pylist()
        self.shards = {r["shard"]: r for r in shards}
        self.index = ds.dataset(f"{self.root}/index", filesystem=self.files)
        head = self.index.head(1, columns=["buckets"]).to_pylist()
        self.buckets = head[0]["buckets"] if head else 1
        self._bucket = lru_cache(maxsize=16)(self._load)

    def _load(self, number: int) -> dict | None:
        found = self.index.to_table(filter=ds.field("bucket") == number).to_pylist()
        return found[0] if found else None

    def get(self, key: str | int | None, copy: int = 0) -> np.ndarray | None:
        """The ids of the document, its end included, or None if the key is unknown."""
        text, number = str(key).encode(), copy.to_bytes(8, "little")
        first = xxhash.xxh64_intdigest(number, 42 if key is None else xxhash.xxh64_intdigest(text, 42))
        second = first if key is None else xxhash.xxh64_intdigest(text, first)
        signed = first - (1 << 64 if first >> 63 else 0)
        bucket = self._bucket(signed % self.buckets)
        known, values = _entries(bucket, np.array([first], np.uint64), np.array([second], np.uint64)) if bucket else ((), None)
        if not len(known):
            return None
        shard, start, count = (int(v[0]) for v in values)
        width = self.shards[shard]["id_bytes"]
        with self.files.open_input_file(f"{self.root}/payload/{self.shards[shard]['file']}") as source:
            return np.frombuffer(source.read_at(count * width, start * width), f"<u{width}")
