"""Packing tokenised documents into training sequences of a fixed length.

Documents are dealt to partitions of a bounded number of pieces, and each partition is packed by
best-fit decreasing.  Dual feasible functions give a lower bound of the sequences that its pieces
need.  A partition that meets its bound is certified: its own pieces fit into no fewer.
Partitions with a gap, and the poorly filled last sequences of all of them, exchange their
documents and are packed again, as long as that saves sequences.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from punctum.llm.tables import stored
from punctum.llm.text import RememberedIds, chunks, distinct, flat_bytes, gather, hash_spans, word_spans


# ---- tokens ---------------------------------------------------------------------------------

#: Bytes of text that are encoded together; arrays beside them take about 15 times as much memory.
TEXT_AT_ONCE = 1 << 20
#: How a tokenizer splits lower-case text into letters, single digits and other characters.
_BY_CLASS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _DIGIT, _OTHER, _BEYOND_ASCII = range(4)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[128:] = _BEYOND_ASCII


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and encodes words alone.

    Each distinct word is cut where the tokenizer would cut it anyway, and only pieces not met before
    are encoded.  Their ids are remembered for later texts; with more than ``limit`` of them, memory starts anew.
    """

    def __init__(self, source: str, limit: int = 1 << 21):
        self.tokenizer, self.known = Tokenizer.from_str(source), RememberedIds(limit)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = sorted((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items())
        self.mark, self.border = special[-1]
        self.special = re.compile(b"|".join(re.escape(t.encode()) for _, t in special))
        file = json.loads(source)
        normalizer, splitter = file.get("normalizer") or {}, file.get("pre_tokenizer") or {}
        self.cuts = [x["type"] for x in normalizer.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"] \
            and splitter.get("pretokenizers", [{}])[0].get("pattern") == {"Regex": _BY_CLASS} \
            and not any(t["normalized"] for t in file["added_tokens"])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        where, which = distinct(hash_spans(data, starts, ends))
        ids, count = self._encode_words(data, starts[where], ends[where])
        begin, per = (np.cumsum(count) - count)[which], count[which]
        run = np.concatenate([[0], np.cumsum(per)])
        return gather(ids, begin, per), run[first[1:]] - run[first[:-1]]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, one after the other, and how many each has."""
        sizes = ends - starts + 1
        flat = gather(np.append(data, np.uint8(32)), starts, sizes)  # each word and one more byte
        stops = np.cumsum(sizes) - 1
        flat[stops] = 32
        words = stops - sizes + 1
        whole = np.zeros(len(words), bool)  # words with a special token's string stay as they are
        whole[[np.searchsorted(stops, m.start()) for m in self.special.finditer(flat.tobytes())]] = True
        begins = np.zeros(len(flat), bool)
        if self.cuts:
            # characters beyond ASCII may join with their neighbours, which therefore stay with them
            kind = _CLASS[flat]
            left, right = kind[:-1], kind[1:]
            begins[1:] = ((left != right) | (left == _DIGIT)) & (left != _BEYOND_ASCII) & (right != _BEYOND_ASCII)
            begins[1:] &= (flat[:-1] != 39) | (right != _LETTER)  # an apostrophe may take an ending with it
            begins[gather(np.arange(len(flat)), words[whole], sizes[whole])] = False
            begins[stops] = False
        begins[words] = True
        at = np.flatnonzero(begins)
        last = np.searchsorted(at, stops)
        until = np.append(at[1:], len(flat))
        until[last - 1] = stops
        if self.cuts:
            plain = np.maximum.reduceat(flat, at) < 128
            plain[np.repeat(whole, np.diff(last, prepend=0))] = False
            upper = np.repeat(plain, np.diff(at, append=len(flat))) & (flat >= 65) & (flat <= 90)
            flat[upper] += 32
        begin, count = self.known.look_up(hash_spans(flat, at, until),
                                          lambda new: self._encode_pieces(flat, at[new], until[new]))
        run = np.concatenate([[0], np.cumsum(count)])
        return gather(self.known.ids, begin, count).astype(np.uint32), np.diff(run[last], prepend=0)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, and where those of each piece begin and how many they are.

        Many are encoded in one call, kept apart by a special token.
        """
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        odd = [k for k, x in enumerate(pieces) if self.special.search(x)]
        apart = {k: np.array(self.tokenizer.encode(pieces[k].decode(), add_special_tokens=False).ids, np.uint32) for k in odd}
        for k in odd:
            pieces[k] = b""
        parts, border = [], self.border.encode()
        for k in range(0, len(pieces), 2000):
            found = self.tokenizer.encode_batch_fast([border.join(pieces[k:k + 2000]).decode()], add_special_tokens=False)[0]
            parts += [np.array(found.ids, np.uint32), np.array([self.mark], np.uint32)]
        ids = np.concatenate(parts[:-1])
        marks = np.concatenate([[-1], np.flatnonzero(ids == self.mark), [len(ids)]])
        begin, count = marks[:-1] + 1, np.diff(marks) - 1
        for k, own in apart.items():
            begin[k], count[k] = len(ids), len(own)
            ids = np.concatenate([ids, own])
        return ids, begin, count


@lru_cache(maxsize=2)
def _encoder(source: str) -> WordEncoder:
    return WordEncoder(source)


def _pieces(batches: Iterable[pa.RecordBatch], source: str, capacity: int, end_id: int, keep_ids: bool,
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(source)
    for batch in chunks(batches, "text", TEXT_AT_ONCE):
        ids, count = encoder.encode(*flat_bytes(batch.column("text")))
        ids = np.insert(ids, np.cumsum(count), end_id).astype("<u4")
        count += 1
        n = -(-count // capacity)
        row = np.repeat(np.arange(len(count)), n)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = piece * capacity
        length = np.minimum(count[row] - start, capacity)
        begin = (np.cumsum(count) - count)[row] + start
        crc = [zlib.crc32(ids[a:a + size]) for a, size in zip(begin.tolist(), length.tolist())]
        columns = [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                   pa.array(length), pa.array(crc, pa.int64())]
        if keep_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                                    pa.array(ids.astype(np.int32))).cast(schema.field("ids").type))
        yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(columns, schema)], schema=schema)


def cut_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                  capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    ``tokenizer`` is the text of a ``tokenizers`` file whose tokens never span white space.
    Returns for each piece its id column, ``piece``, ``start`` (tokens before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if asked for, ``ids``.
    Null and empty texts are one piece that holds the end alone; null ids stay null.
    """
    plain = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    fields = [T.StructField("id", plain.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids_crc32", T.LongType())]
    if keep_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    schema = T.StructType(fields)
    arrow, sent = to_arrow_schema(schema), docs.sparkSession.sparkContext.broadcast(tokenizer)
    return plain.mapInArrow(lambda b: _pieces(b, sent.value, capacity, end_id, keep_ids, arrow), schema) \
        .withColumnRenamed("id", doc_id)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


# ---- packing --------------------------------------------------------------------------------

def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, longest first, each into the fullest that fits."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some sequence has r tokens left
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, opened
            opened += 1
        sequence[i], offset[i] = at, capacity - room
        left = room - length
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(at)
    return sequence, offset


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that the pieces need at least, by two families of dual feasible functions.

    The first rounds pieces above ``capacity - a`` up to a whole sequence and drops those below
    ``a``.  The second rounds lengths down to multiples of a ``k``-th of a sequence, as ``k + 1``
    such pieces can't share one.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    number, tokens = np.cumsum(count), np.cumsum(count * size)
    a = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - a]
    between = tokens[capacity - a] - np.where(a > 0, tokens[a - 1], 0)
    best = int(np.max(whole + -(-between // capacity)))
    for k in range(1, 101):
        scaled = (k + 1) * size
        exact = scaled % capacity == 0
        # in units of 1 / (k * capacity) of a sequence
        value = np.where(exact, size * k, scaled // capacity * capacity)
        best = max(best, int(-(-int((value * count).sum()) // (k * capacity))))
    return best


def _packer(capacity: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition, and marks the pieces whose sequences may be packed again."""
    return lambda group: _pack(group, capacity, turn)


def _pack(group: pd.DataFrame, capacity: int, turn: int) -> pd.DataFrame:
    group = group.sort_values("row", ignore_index=True)
    lengths = group["length"].to_numpy()
    sequence, offset = best_fit_decreasing(lengths, capacity)
    used = np.bincount(sequence, weights=lengths)
    gap = len(used) > lower_bound(lengths, capacity)
    loose = (used < capacity) & gap | (used < capacity // 2)
    part = int(group["part"].iloc[0])
    return group.assign(sequence_id=(np.int64(turn) << 56) + (np.int64(part) << 32) + sequence, offset=offset,
                        loose=loose[sequence])


def pack(pieces: DataFrame, length: str = "length", capacity: int = 2048, per_partition: int = 100_000,
         rounds: int = 4) -> DataFrame:
    """Put pieces into as few sequences of at most ``capacity`` tokens as can be found.

    Adds ``sequence_id`` and ``offset`` (the piece's place, without gaps from 0) to the columns
    of ``pieces``, whose lengths are between 1 and ``capacity``.  A piece as long as a sequence
    has one of its own.  Each task packs about ``per_partition`` pieces, dealt out at random, so
    equal ids or lengths can't fill one task.  After at most ``rounds`` exchanges, or one that saves
    nothing, the last packing stands.  An empty table stays empty.
    """
    names = pieces.columns
    rows = stored(pieces.toDF(*(f"_c{i}" for i in range(len(names))))
                  .withColumn("length", F.col(f"_c{names.index(length)}").cast("long"))
                  .withColumn("row", F.monotonically_increasing_id()), "pieces")
    full = rows.where(F.col("length") >= capacity) \
        .select("*", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed = [full]
    loose = rows.where(F.col("length") < capacity).select("row", "length")
    fields = T.StructType([*loose.schema.fields, T.StructField("part", T.IntegerType()),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
                           T.StructField("loose", T.BooleanType())])
    count, before, places = loose.count(), None, []
    for turn in range(1, rounds + 2):
        if not count:
            break
        parts = -(-count // per_partition)
        dealt = loose.select("row", "length", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)).cast("int").alias("part"))
        tried = stored(dealt.groupBy("part").applyInPandas(_packer(capacity, turn), fields), "packed")
        found = tried.agg(F.count_distinct("sequence_id"), F.count_distinct(F.when(F.col("loose"), F.col("sequence_id"))),
                          F.count_if("loose")).first()
        if before is not None and found[0] >= before[1]:  # nothing saved: the packing before stands
            break
        if places:
            places[-1] = places[-1].where(~F.col("loose"))
        places.append(tried)
        before, count = found, found[2]
        loose = tried.where("loose")
        if found[1] < 2:
            break
    if places:
        place = reduce(DataFrame.union, [p.select("row", "sequence_id", "offset") for p in places])
        packed.append(rows.where(F.col("length") < capacity).join(place, "row").select(*full.columns))
    return reduce(DataFrame.union, packed).select(
        *(F.col(f"_c{i}").alias(c) for i, c in enumerate(names)), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Cut and pack whole documents: :func:`cut_documents` followed by :func:`pack`."""
    return pack(cut_documents(docs, tokenizer, doc_id, text, capacity, end_id, keep_ids), capacity=capacity)
