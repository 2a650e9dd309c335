"""How far apart the sources of a language lie in their use of words.

Counts of terms by source are a wide matrix that is mostly zero.  Blocks of it are kept as K²-trees:
a square is cut into K×K squares, and only those with a count in them are cut further.  Two sources
are compared over all terms at once by walking down their trees together.  Where neither has a
count, each gives all terms the same smoothed share, so the square is priced by its width alone;
only squares with counts are looked at term by term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from punctum.llm.tables import stored
from punctum.llm.text import chunks, flat_bytes, word_spans

#: Rows and columns into which a square is cut, and those of the smallest squares.
K, LEAF = 4, 16

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


# ---- counts ---------------------------------------------------------------------------------

def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often, and in how many texts, each term occurs in the texts of a language and source."""
    for batch in chunks(batches, "text", 16 << 20):
        data, offsets = flat_bytes(batch.column("text"), lower=True)
        inside = _LETTER[data]
        starts, ends, first = word_spans(np.where(inside, data, np.uint8(32)), offsets)
        if not len(starts):
            continue
        # terms hold all letters, so these lie one after the other in the right order already
        borders = np.append(0, np.cumsum(ends - starts))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(data[inside])]) \
            .dictionary_encode()
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
        n = len(words.dictionary)
        pair, count = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(first)) * n + np.asarray(words.indices), return_counts=True)
        found, which = np.unique(group[pair // n] * n + pair % n, return_inverse=True)
        of_group = found // n
        yield pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(of_group // len(source.dictionary))),
            source.dictionary.take(pa.array(of_group % len(source.dictionary))),
            words.dictionary.take(pa.array(found % n)).cast(pa.string()),
            pa.array(np.bincount(which, count).astype(np.int64)), pa.array(np.bincount(which))], ["lang", "source", "term", "n", "texts"])


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term, in billionths and rounded down, plus one; exact for all counts."""
    wide = "decimal(20, 0)"
    return F.expr(f"1 + (cast({count} + 5 as {wide}) * 1000000000) div nullif(cast({total} + 5 * terms as {wide}), 0)").cast("long")


# ---- trees ----------------------------------------------------------------------------------

class _Tree:
    """A K²-tree over the shares of some sources; without a count, a share is the source's ``zero``."""

    def __init__(self, row: np.ndarray, column: np.ndarray, share: np.ndarray, zero: np.ndarray, depth: int):
        self.rows = -(-len(zero) // LEAF)  # of the smallest squares
        self.zero = np.zeros(self.rows * LEAF, np.int64)
        self.zero[:len(zero)] = zero
        self.depth = depth
        square, which = np.unique(row // LEAF * K**depth + column // LEAF, return_inverse=True)
        self.leaves = np.repeat(self.zero.reshape(-1, LEAF)[square // K**depth][:, :, None], LEAF, 2)
        self.leaves[which, row % LEAF, column % LEAF] = share
        self.levels = [square]
        for level in range(depth):
            width = K**(depth - level)
            square = np.unique(square // width // K * (width // K) + square % width // K)
            self.levels.append(square)

    def find(self, level: int, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The place of each square among those with counts, or -1."""
        square, known = row * K**(self.depth - level) + column, self.levels[level]
        if not len(known):
            return np.full(len(square), -1)
        at = np.minimum(np.searchsorted(known, square), len(known) - 1)
        return np.where(known[at] == square, at, -1)

    def shares(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        at = self.find(0, row, column)
        found = np.repeat(self.zero.reshape(-1, LEAF)[row][:, :, None], LEAF, 2)
        found[at >= 0] = self.leaves[at[at >= 0]]
        return found


def _distances(a: _Tree, b: _Tree) -> np.ndarray:
    """The sum of the differences between each row of ``a`` and each of ``b``, over all columns."""
    total = np.zeros((a.rows, b.rows, LEAF, LEAF), np.int64)
    uncounted = np.zeros((a.rows, b.rows), np.int64)  # columns in which neither has a count
    x = y = c = np.zeros(1, np.int64)
    step = np.indices((K, K, K)).reshape(3, -1)
    for level in reversed(range(a.depth)):
        x, y, c = ((v[:, None] * K + s).ravel() for v, s in zip((x, y, c), step))
        side = K**level
        real = (x * side < a.rows) & (y * side < b.rows)
        x, y, c = x[real], y[real], c[real]
        filled = (a.find(level, x, c) >= 0) | (b.find(level, y, c) >= 0)
        empty = np.zeros((-(-a.rows // side), -(-b.rows // side)), np.int64)
        np.add.at(empty, (x[~filled], y[~filled]), side * LEAF)
        uncounted += empty.repeat(side, 0).repeat(side, 1)[:a.rows, :b.rows]
        x, y, c = x[filled], y[filled], c[filled]
    for k in range(0, len(x), 1024):
        x_, y_, c_ = x[k:k + 1024], y[k:k + 1024], c[k:k + 1024]
        apart = np.abs(a.shares(x_, c_)[:, :, None, :] - b.shares(y_, c_)[:, None, :, :]).sum(3)
        np.add.at(total, (x_, y_), apart)
    flat = total.transpose(0, 2, 1, 3).reshape(a.rows * LEAF, b.rows * LEAF)
    return flat + uncounted.repeat(LEAF, 0).repeat(LEAF, 1) * np.abs(a.zero[:, None] - b.zero)


def _block(table: pa.Table, block_sources: int) -> pa.Table:
    """The differences between the sources of two blocks over the terms of one, each pair once.

    Terms without a count in either block of sources are not there, and the matrix is filled up to
    a power of K; so that the caller can price all terms without a count, only what the counts
    add to that price is returned.
    """
    lang, left, right = (table[c][0] for c in ("lang", "left", "right"))
    number, term, share = (table[c].to_numpy() for c in ("number", "term", "share"))
    head = term < 0  # a row for each source with its share of a term that it lacks
    terms, column, spread = np.unique(term[~head], return_inverse=True, return_counts=True)
    order = np.empty(len(terms), np.int64)  # terms that many sources use come first, the empty squares last
    order[np.argsort(-spread, kind="stable")] = np.arange(len(terms))
    depth = 1
    while LEAF * K**depth < max(len(terms), block_sources):
        depth += 1
    trees, names = [], []
    for block in (left.as_py(), right.as_py()):
        own = number // block_sources == block
        place = np.argsort(number[own & head])
        names.append(number[own & head][place])
        cell = own & ~head
        trees.append(_Tree(number[cell] % block_sources, order[column[cell[~head]]], share[cell], share[own & head][place], depth))
    a, b = trees
    priced = LEAF * K**depth * np.abs(a.zero[:, None] - b.zero)
    found = (_distances(a, b) - priced)[:len(names[0]), :len(names[1])]
    one, other = np.nonzero(names[0][:, None] < names[1])
    return pa.table({"lang": pa.repeat(lang, len(one)), "one": names[0][one], "other": names[1][other], "added": found[one, other]})


# ---- the audit ------------------------------------------------------------------------------

def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_documents: int = 30, top_terms: int = 50, block_sources: int = 256,
                      block_counts: int = 250_000) -> DataFrame:
    """Which sources of a language differ most in their words, and by which words each stands out.

    Terms are runs of letters, A-Z in lower case and every character beyond ASCII counted as one.
    Each language keeps the terms of at least ``min_documents`` of its documents.  A source's share of
    a term is ``1 + floor(10^9 (n + 5) / (N + 5 V))``, with n its occurrences there, N those of all
    kept terms and V the number of these.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * ``pair``: each other source of the language, with the difference of the shares summed over all kept terms;
    * ``term``: the ``top_terms`` terms whose share is furthest above that of the whole language.

    Null texts, languages and sources count as empty; an empty name is a group like others.  Ties
    are ranked by item.  A language without kept terms has differences of 0.

    A task compares ``block_sources`` sources with as many others, over terms with about
    ``block_counts`` counts.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for n, c in (("lang", lang), ("source", source), ("text", text))))
    counts = stored(rows.mapInArrow(_terms, "lang string, source string, term string, n long, texts long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("texts").alias("texts"), F.sum("n").alias("n_lang"), F.count("*").alias("sources"))
                  .where(F.col("texts") >= min_documents).withColumn("term_id", F.monotonically_increasing_id()).drop("texts"), "kept-terms")
    cells = stored(counts.drop("texts").join(kept.drop("sources"), ["lang", "term"]), "kept-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"), F.sum("sources").alias("cells"))
    groups = rows.select("lang", "source").distinct() \
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left") \
        .fillna(0, ["total", "terms", "cells", "total_lang"])
    groups = stored(groups.select(
        "*", (F.row_number().over(W.partitionBy("lang").orderBy("source")) - 1).alias("number"),
        F.coalesce(_share("0", "total"), F.lit(0)).alias("zero"),
        (1 + F.floor(F.col("cells") / block_counts)).cast("int").alias("blocks")), "sources")
    shares = cells.join(groups.drop("cells"), ["lang", "source"]).withColumn("share", _share("n", "total"))

    above = F.col("share") - _share("n_lang", "total_lang")
    terms = _ranked(shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
                    .where("value > 0")).where(F.col("rank") <= top_terms)

    # every block of sources meets every other one, over each block of terms
    last = groups.groupBy("lang").agg(F.max(F.floor(F.col("number") / block_sources)).alias("last"))
    entries = shares.select("lang", "number", F.pmod(F.xxhash64("term_id"), "blocks").cast("int").alias("block"), F.col("term_id").alias("term"), "share") \
        .union(groups.select("lang", "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), F.lit(-1).cast("long"), "zero"))
    own = F.floor(F.col("number") / block_sources)
    met = entries.join(last, "lang").withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), "last"))) \
        .select("lang", "block", F.least(own, "met").alias("left"), F.greatest(own, "met").alias("right"), "number", "term", "share")
    added = met.groupBy("lang", "block", "left", "right").applyInArrow(lambda t: _block(t, block_sources), "lang string, one int, other int, added long") \
        .groupBy("lang", "one", "other").agg(F.sum("added").alias("added"))
    one, other = (groups.select("lang", F.col("number").alias(c), F.col("source").alias(f"{c}_source"), F.col("zero").alias(f"{c}_zero"), *more)
                  for c, more in (("one", ["terms"]), ("other", [])))
    pairs = stored(added.join(one, ["lang", "one"]).join(other, ["lang", "other"]).select(
        "lang", "one_source", "other_source", (F.col("added") + F.col("terms") * F.abs(F.col("one_zero") - F.col("other_zero"))).alias("value")), "pairs")
    both = pairs.select("lang", F.col("one_source").alias("source"), F.lit("pair").alias("part"), F.col("other_source").alias("item"), "value") \
        .union(pairs.select("lang", "other_source", F.lit("pair"), "one_source", "value"))
    return _ranked(both).union(terms)


def _ranked(rows: DataFrame) -> DataFrame:
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


#: The same audit of ``documents`` as one DuckDB statement that compares all terms of all pairs.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0)::HUGEINT AS n, k.n AS n_lang FROM groups g JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) c USING (lang, source, term)),
shares AS (
  SELECT c.lang, source, term, n, 1 + (1000000000 * (n + 5)) // (sum(n) OVER (PARTITION BY c.lang, source) + 5 * v) AS p,
         1 + (1000000000 * (n_lang + 5)) // (l.total + 5 * v) AS q FROM counts c JOIN langs l USING (lang)),
apart AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN apart x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
