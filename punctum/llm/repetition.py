"""Quality rules on repetition inside a text, found with a suffix array over its words.

The suffixes of all texts of a batch are sorted together by doubling: from ranks by the
first ``n`` words follow ranks by the first ``2n``.  Only suffixes that still tie are sorted
again, so a text without repeats costs one or two sorts.  The ranks of every step are kept;
with them the longest common prefix (LCP) of neighbours in the suffix array takes a few
array lookups.  For each suffix the deeper of its two LCP values is the longest substring that
starts there and occurs twice: the deepest LCP interval that holds the suffix.  The union of
these spans is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from punctum.llm.tables import free_name
from punctum.llm.text import chunks, flat_bytes, hash_spans, line_spans, totals, word_spans

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: Spreads the numbers of texts over all 64 bits.
_APART = np.uint64(0xD6E8FEB86659FD93)

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("longest_repeat", T.LongType()),
    T.StructField("repeats", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])


def repeat_lengths(words: np.ndarray, first: np.ndarray, min_words: int = 1) -> np.ndarray:
    """For each word, the length of the longest run starting there that its text holds twice.

    ``words`` are 64-bit hashes of the words of several texts, ``first`` the index of each text's
    first word and one more.  Occurrences may overlap.  Runs below ``min_words`` count as 0.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stop = first[text + 1]
    levels = [_ranks(words ^ (text.astype(np.uint64) * _APART))]  # equal words of two texts differ
    tied = _tied(levels[0])
    length = 1
    while len(tied):
        old = levels[-1]
        ahead = tied + length
        after = np.where(ahead < stop[tied], old[np.minimum(ahead, n - 1)] + 1, 0)
        order = np.argsort(old[tied] * np.int64(n + 1) + after)
        at, after, group = tied[order], after[order], old[tied][order]
        fresh = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        start = np.concatenate([[True], group[1:] != group[:-1]])
        place = np.arange(len(at))
        begun = np.maximum.accumulate(np.where(start, place, 0))
        new = old.copy()
        new[at] = group + np.maximum.accumulate(np.where(fresh, place, 0)) - begun
        levels.append(new)
        length *= 2
        tied = np.sort(at[~(fresh & np.concatenate([fresh[1:], [True]]))])
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    near = np.arange(n - 1)
    for k, ranks in enumerate(levels):
        near = near[ranks[left[near]] == ranks[right[near]]]
        common[near] = 1 << k
    near = np.flatnonzero(common >= 1 << (min_words.bit_length() - 1))
    for k in range(len(levels) - 2, -1, -1):
        pair = near[common[near] >= 2 << k]
        a, b = left[pair] + common[pair], right[pair] + common[pair]
        inside = (a < stop[left[pair]]) & (b < stop[right[pair]])
        same = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common[pair[same]] += 1 << k
    common[common < min_words] = 0
    best = np.zeros(n, np.int64)
    best[left] = common
    best[right] = np.maximum(best[right], common)
    return best


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The number of smaller keys, for each key."""
    order = np.argsort(keys)
    ordered = keys[order]
    fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
    return ranks


def _tied(ranks: np.ndarray) -> np.ndarray:
    """Indexes whose rank occurs more than once."""
    return np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)


def _measure(batches: Iterable[pa.RecordBatch], column: str, min_words: int,
             schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, column):
        data, offsets = flat_bytes(batch.column(column))
        starts, ends, first = word_spans(data, offsets)
        best = repeat_lengths(hash_spans(data, starts, ends), first, min_words)
        # a word is repeated if a span that starts at or before it reaches beyond it
        place = np.arange(len(best))
        covered = np.maximum.accumulate(place + best) > place if len(best) else np.zeros(0, bool)
        begins, stops = _runs(covered, first)
        texts = np.searchsorted(begins, first)
        longest = np.zeros(batch.num_rows, np.int64)
        full = np.flatnonzero(np.diff(first))
        if len(full):
            longest[full] = np.maximum.reduceat(best, first[full])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
        symbols = np.flatnonzero(_SYMBOL[data])
        of_text = np.repeat(first[:-1], np.diff(texts))
        spans = pa.ListArray.from_arrays(
            pa.array(texts, pa.int32()),
            pa.StructArray.from_arrays([pa.array(begins - of_text, pa.int64()),
                                        pa.array(stops - of_text, pa.int64())], ["start", "end"]))
        added = [np.diff(first), totals(points[ends] - points[starts], first),
                 np.diff(np.searchsorted(symbols, offsets)), _repeated_lines(data, offsets, starts),
                 totals(covered, first), longest]
        arrays = batch.columns + [pa.array(a, pa.int64()) for a in added] + [spans]
        yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)


def _runs(covered: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the covered runs of words, broken between texts."""
    if not len(covered):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    borders = np.zeros(len(covered) + 1, bool)
    borders[first] = True
    before = np.concatenate([[False], covered[:-1]])
    after = np.concatenate([covered[1:], [False]])
    return (np.flatnonzero(covered & (~before | borders[:-1])),
            np.flatnonzero(covered & (~after | borders[1:])) + 1)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How many lines of each text hold a word and equal an earlier line of the text."""
    starts, ends, _ = line_spans(data, offsets)
    filled = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(offsets, starts, side="right") - 1
    if not len(text):
        return np.zeros(len(offsets) - 1, np.int64)
    value = hash_spans(data, starts, ends)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    again = (text[1:] == text[:-1]) & (value[1:] == value[:-1])
    return np.bincount(text[1:][again], minlength=len(offsets) - 1)


def measure_repetition(docs: DataFrame, text: str = "text", min_words: int = 5) -> DataFrame:
    """Add the column ``repetition`` with counts and repeated spans of each whole text.

    Fields: ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words inside substrings of ``min_words`` words or more that the text
    holds twice, first occurrence included); ``longest_repeat`` (words of the longest such
    substring); ``repeats`` (the union of these substrings, as word positions).

    Null and empty texts have zero counts and no spans.  Every row is kept, in one pass
    without a shuffle; a text of any length is handled whole, by one task.
    A column named ``repetition`` stays, and the new one gets an underscore.
    """
    names = [f"_measure_{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    column = names[docs.columns.index(text)]
    schema = T.StructType([*plain.schema.fields, *MEASURES.fields])
    arrow = to_arrow_schema(schema)
    out = plain.mapInArrow(lambda batches: _measure(batches, column, min_words, arrow), schema)
    name = free_name(docs, "repetition")
    packed = out.selectExpr(*names, f"struct({', '.join(MEASURES.fieldNames())}) AS measured")
    return packed.toDF(*docs.columns, name)


def keep_unrepetitive(docs: DataFrame, text: str = "text", min_words: int = 5,
                      max_fraction: float = 0.2, max_longest: int = 50, min_length: int = 0) -> DataFrame:
    """Drop texts that repeat themselves.

    A text goes if more than ``max_fraction`` of its words lie in repeated substrings, or one
    repeated substring has more than ``max_longest`` words, or it has fewer than ``min_length``
    words.  Null and empty texts have none and repeat nothing.  The columns are those of ``docs``.
    """
    measured = measure_repetition(docs, text, min_words)
    m = measured.columns[-1]
    kept = measured.where(f"`{m}`.n_repeat_words <= {max_fraction} * `{m}`.n_words "
                          f"AND `{m}`.longest_repeat <= {max_longest} AND `{m}`.n_words >= {min_length}")
    return kept.drop(m)
