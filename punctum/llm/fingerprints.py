"""Near-duplicate texts by SimHash fingerprints, compared around the codewords of a covering code.

Two fingerprints that differ in at most 3 of 64 bits differ in at most 1 bit in one of their
halves.  The codewords of a covering code of radius 1 (the perfect Hamming code of 31 bits,
with one free bit) are anchors for each half: every half lies within 1 bit of its home anchor.
A fingerprint is sent to every anchor within the covering radius plus that 1 bit, so of two
linked fingerprints one always meets the other at its own home anchor.  Fingerprints are
compared only there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from punctum.llm.tables import components, free_name, stored
from punctum.llm.text import SPACE, chunks, flat_bytes, word_spans

#: Buckets up to this size are compared pair by pair, larger ones by searching outwards.
SMALL = 16


def simhash(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text, from the XXH64 (seed 42) of its word shingles."""
    starts, ends, first = word_spans(data, offsets)
    # the texts again with one blank after every word: a shingle is then one slice
    kept = ~SPACE[data]
    kept[ends[ends < len(data)]] = True
    kept_before = np.concatenate([[0], np.cumsum(kept)])
    clean = data[kept]
    clean[SPACE[clean]] = 32
    starts, ends = kept_before[starts], kept_before[ends]
    words = np.diff(first)
    n = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(n)])
    out = np.zeros(len(words), np.uint64)
    if not begin[-1]:
        return out
    full = np.flatnonzero(n)
    left = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n)
    right = np.minimum(left + shingle, np.repeat(first[1:], n)) - 1
    whole, digest = clean.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[a:b], 42) for a, b in zip(starts[left].tolist(), ends[right].tolist())],
                      dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    ones = np.array([bits[a:b].sum(0, dtype=np.int32) for a, b in zip(begin[full].tolist(), begin[full + 1].tolist())])
    out[full] = np.packbits(2 * ones > n[full][:, None], axis=1).view(">u8").ravel()
    return out


def _fingerprints(batches: Iterable[pa.RecordBatch], column: str, shingle: int,
                  schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, column):
        found = simhash(*flat_bytes(batch.column(column), lower=True), shingle)
        own = [batch.column(name).cast(schema.field(name).type) for name in schema.names[:-1]]
        yield pa.RecordBatch.from_arrays([*own, pa.array(found.view(np.int64))], schema=schema)


def _flips(reach: int) -> list[np.ndarray]:
    """For each syndrome of a half, the masks of at most ``reach`` bits that lead to a codeword."""
    number = [*range(1, 32), 0]
    found: list[list[int]] = [[] for _ in range(32)]
    for size in range(reach + 1):
        for bits in combinations(range(32), size):
            found[reduce(xor, (number[b] for b in bits), 0)].append(sum(1 << b for b in bits))
    return [np.array(x, np.uint64) for x in found]


def _anchors(batches: Iterable[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint beside every anchor that one of its halves lies within ``reach`` bits of."""
    flips = _flips(reach)
    checks = [np.uint64(sum(1 << i for i in range(31) if (i + 1) >> k & 1)) for k in range(5)]
    for batch in batches:
        value = np.asarray(batch.column(0)).view(np.uint64)
        for half in (0, 1):
            part = (value >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
            syndrome = sum((np.bitwise_count(part & mask) & 1).astype(np.int64) << k
                           for k, mask in enumerate(checks))
            for s in np.unique(syndrome):
                own = np.flatnonzero(syndrome == s)
                anchor = (part[own][:, None] ^ flips[s]) | np.uint64(half << 32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.ravel().view(np.int64)),
                     pa.array(np.repeat(value[own].view(np.int64), anchor.shape[1]))],
                    ["anchor", "fingerprint"])


def _compare(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each anchor's bucket, from rows sorted by anchor.

    Small buckets give every link.  A larger one gives, for each of its components, a row from
    the smallest member to every other: the search goes outwards from a fingerprint and leaves
    out what it has found, so a dense bucket costs a few array passes and no more rows than members.
    """
    rest_anchor, rest_value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        anchor = np.concatenate([rest_anchor, np.asarray(batch.column("anchor"))])
        value = np.concatenate([rest_value, np.asarray(batch.column("fingerprint")).view(np.uint64)])
        if not len(anchor):
            continue
        whole = int(np.searchsorted(anchor, anchor[-1]))  # the last bucket may go on
        rest_anchor, rest_value = anchor[whole:], value[whole:]
        if whole:
            yield _links(anchor[:whole], value[:whole], max_bits)
    if len(rest_anchor):
        yield _links(rest_anchor, rest_value, max_bits)


def _links(anchor: np.ndarray, value: np.ndarray, max_bits: int) -> pa.RecordBatch:
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.concatenate([start, [len(anchor)]]))
    left, right = [], []
    few = np.repeat(size <= SMALL, size)
    for step in range(1, SMALL):
        i = np.flatnonzero(few[:-step] & (anchor[:-step] == anchor[step:])) if step < len(anchor) else []
        if not len(i):
            break
        i = i[np.bitwise_count(value[i] ^ value[i + step]) <= max_bits]
        left.append(value[i])
        right.append(value[i + step])
    for b in np.flatnonzero(size > SMALL):
        unseen = value[start[b]:start[b] + size[b]]
        while len(unseen):
            group, queue, unseen = [unseen[:1]], [unseen[0]], unseen[1:]
            while queue and len(unseen):
                near = np.bitwise_count(unseen ^ queue.pop()) <= max_bits
                if near.any():
                    group.append(unseen[near])
                    queue.extend(group[-1])
                    unseen = unseen[~near]
            if len(group) > 1:
                members = np.concatenate(group)
                left.append(np.full(len(members), members.min()))
                right.append(members)
    a = np.concatenate(left).view(np.int64) if left else np.zeros(0, np.int64)
    b = np.concatenate(right).view(np.int64) if right else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a long): the SimHash of the lower-cased words of each whole text.

    A bit is 1 if it is set in over half of the hashes of the text's word shingles, repeats
    included.  A text with fewer words than a shingle is one shingle; null and empty texts
    have fingerprint 0.  A column of that name stays, and the new one gets an underscore.
    """
    names = [f"_doc_{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)
    kept = [i for i in range(len(names)) if keep_text or i != at]
    plain = docs.toDF(*names)
    schema = T.StructType([*(plain.schema.fields[i] for i in kept), T.StructField("found", T.LongType())])
    arrow, column = to_arrow_schema(schema), names[at]
    return plain.mapInArrow(lambda b: _fingerprints(b, column, shingle, arrow), schema) \
        .toDF(*(docs.columns[i] for i in kept), free_name(docs, "fingerprint"))


def link_fingerprints(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Groups of distinct fingerprints linked, directly or over others, by at most ``max_bits`` bits.

    ``values`` has one long column without repeats.  Returns ``fingerprint`` and ``component``
    for those that have a link.
    """
    reach = 1 + max_bits // 2
    spread = values.mapInArrow(lambda b: _anchors(b, reach), "anchor long, fingerprint long")
    links = spread.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(lambda b: _compare(b, max_bits), "a long, b long")
    return components(links, "a", "b").withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id of all documents reachable over fingerprints that
    differ in at most ``max_bits`` bits, itself included.  Null and empty texts share
    fingerprint 0 and are linked like any other.  Repeated rows each give a row; a null id is
    never the smallest, unless all ids of the group are null.
    """
    prints = stored(add_fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                                     "text", shingle, keep_text=False), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = link_fingerprints(prints.select("fingerprint").distinct(), max_bits)
    grouped = first.join(linked, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Null and empty texts form one group, or join that of texts with a fingerprint near 0.
    Of repeated rows with the same id one stays.  The columns are those of ``docs``.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())
    marked = stored(add_fingerprints(plain, names[docs.columns.index(text)], shingle), "fingerprints")
    id_column = names[docs.columns.index(doc_id)]
    order = F.struct(F.col(id_column).isNull().alias("unknown"), F.col(id_column).alias("id"), "row")
    first = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    linked = link_fingerprints(marked.select("fingerprint").distinct(), max_bits)
    kept = first.join(linked, "fingerprint", "left") \
        .groupBy(F.coalesce("component", "fingerprint").alias("component")) \
        .agg(F.min("first").alias("first")).select("first.row")
    return marked.join(kept, "row", "left_semi").select(*names).toDF(*docs.columns)
