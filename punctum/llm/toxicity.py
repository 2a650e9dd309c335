"""Toxic texts found by non-negative positive-unlabelled learning.

Only toxic examples are confirmed; every other text is unlabelled and may be toxic too.  The
classifier minimises a risk in which the unlabelled texts count as clean, less the share that
the class prior says is toxic.  That difference is kept from falling below zero, which is what
stops a flexible model from learning the unlabelled toxic texts as clean.

Features are the distinct words of a text and their beginnings, so that inflected forms and
compounds share weight.  Texts are hashed and scored on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from punctum.llm.tables import free_name, stored
from punctum.llm.text import chunks, flat_bytes, hash_spans, word_spans

#: Bytes of a word's beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6, 8)
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True


@dataclass(frozen=True)
class Model:
    """Weights by feature hash (ascending), and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every feature of every text, repeats included."""
    starts, ends, first = word_spans(np.where(_PUNCTUATION[data], np.uint8(32), data), offsets)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    texts, hashes = [text], [hash_spans(data, starts, ends)]
    for n in BEGINNINGS:
        longer = ends - starts >= n
        texts.append(text[longer])
        # other bytes than those of a whole word of that length
        hashes.append(hash_spans(data, starts[longer], starts[longer] + n) ^ np.uint64(n))
    return np.concatenate(texts), np.concatenate(hashes)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
    return text[fresh], feature[fresh]


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three values of each text that near copies of it are likely to share: least hashes of five words."""
    for batch in chunks(batches, "text"):
        data, offsets = flat_bytes(batch.column("text"), lower=True)
        starts, ends, first = word_spans(data, offsets)
        words = hash_spans(data, starts, ends)
        runs = words.copy()
        for _ in range(4):
            runs = np.roll(runs, -1) * np.uint64(0xD6E8FEB86659FD93) + words
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        last = np.arange(len(words)) + 4 >= first[text + 1]
        runs[last] = words[last] | np.uint64(1 << 63)  # texts of fewer words are alike in their words
        out = []
        for n in (1, 3, 5):
            least = np.zeros(batch.num_rows, np.uint64)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                least[full] = np.minimum.reduceat(runs * np.uint64(0x9E3779B97F4A7C15 * n % 2**64), first[full])
            out.append(pa.array(least.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("confirmed"), *out],
                                         ["text", "confirmed", "a", "b", "c"])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many confirmed and unlabelled texts of a batch hold each feature."""
    for batch in chunks(batches, "text"):
        text, feature = _distinct(*text_features(*flat_bytes(batch.column("text"), lower=True)))
        confirmed = np.asarray(batch.column("confirmed"))[text]
        feature, which = np.unique(feature, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(feature.view(np.int64)), pa.array(np.bincount(which, confirmed).astype(np.int64)),
             pa.array(np.bincount(which, ~confirmed).astype(np.int64))], ["feature", "confirmed", "unlabelled"])


def _found(data: np.ndarray, offsets: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and position in ``features`` of the known features that each text holds."""
    text, feature = text_features(data, offsets)
    if not len(features):
        return text[:0], text[:0]
    near = np.zeros(1 << 20, bool)  # most words are sorted out by 20 bits of their hash
    near[features >> np.uint64(44)] = True
    maybe = near[feature >> np.uint64(44)]
    text, feature = text[maybe], feature[maybe]
    at = np.minimum(np.searchsorted(features, feature), len(features) - 1)
    known = features[at] == feature
    return _distinct(text[known], at[known])


def _rows(batches: Iterable[pa.RecordBatch], features: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        text, at = _found(*flat_bytes(batch.column("text"), lower=True), features)
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("confirmed"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(at, pa.int32()))],
            ["confirmed", "features"])


def train(texts: DataFrame, prior: float, text: str = "text", confirmed: str = "confirmed",
          max_features: int = 2048, min_lift: float = 4.0, steps: int = 400, rate: float = 0.05,
          decay: float = 1e-4) -> Model:
    """Fit a linear model on texts with a boolean that is true for confirmed toxic ones.

    ``prior`` is the expected share of toxic texts among the unlabelled.  Features are what
    confirmed texts hold over ``min_lift`` times as often as clean ones should.  Near copies
    count once.  ``texts`` should be a
    sample of bounded size: the driver holds up to ``max_features`` numbers for each of them.
    Without a confirmed text the model gives every text the prior.
    """
    plain = texts.select(F.col(text).alias("text"), F.coalesce(confirmed, F.lit(False)).alias("confirmed")) \
        .mapInArrow(_sketched, "text string, confirmed boolean, a long, b long, c long")
    for value in ("a", "b", "c"):  # the words of a text that was copied are no sign of anything
        plain = plain.dropDuplicates(["confirmed", value])
    plain = stored(plain.select("text", "confirmed"), "examples")
    n_confirmed, n = plain.agg(F.count_if("confirmed"), F.count("*")).first()
    bias = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    if not n_confirmed or n == n_confirmed:
        return Model(np.zeros(0, np.uint64), np.zeros(0), bias)
    share = F.col("confirmed") / F.lit(n_confirmed)
    other = F.greatest(F.col("unlabelled") / F.lit(n - n_confirmed) - F.lit(prior) * share, F.lit(0.0))
    counts = plain.mapInArrow(_counted, "feature long, confirmed long, unlabelled long").groupBy("feature") \
        .agg(F.sum("confirmed").alias("confirmed"), F.sum("unlabelled").alias("unlabelled")).where("confirmed > 4")
    # features that confirmed texts hold far more often, and not by chance, by how many do
    certain = (F.col("confirmed") - 2 * F.sqrt("confirmed")) / F.lit(n_confirmed)
    best = counts.where(certain > min_lift * (other + F.lit(1.0 / n))) \
        .withColumn("gain", share * F.log(share / (other + F.lit(1.0 / n)))) \
        .orderBy(F.desc("gain"), "feature").limit(max_features)
    features = np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64).view(np.uint64))
    rows = plain.mapInArrow(lambda b: _rows(b, features), "confirmed boolean, features array<int>").toArrow()
    positive = np.asarray(rows["confirmed"])
    lists = rows["features"].combine_chunks()
    row = np.repeat(np.arange(len(positive)), np.diff(np.asarray(lists.offsets)))
    at = np.asarray(lists.flatten())
    weights = _fit(row, at, positive, len(features), prior, bias, steps, rate, decay)
    return Model(features, weights[:-1], float(weights[-1]))


def _fit(row: np.ndarray, at: np.ndarray, positive: np.ndarray, n_features: int, prior: float, bias: float,
         steps: int, rate: float, decay: float) -> np.ndarray:
    """Adam on the non-negative risk with logistic loss; the bias is the last weight."""
    w = np.zeros(n_features + 1)
    w[-1] = bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    p, u = positive / positive.sum(), ~positive / (~positive).sum()
    for step in range(1, steps + 1):
        score = w[-1] + np.bincount(row, w[at], len(positive))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = np.logaddexp(0, score)  # the loss of calling a text clean
        excess = (u * as_clean).sum() - prior * (p * as_clean).sum()
        slope = (u - prior * p) * chance
        # below zero the clean part has been learnt by heart: go back on it alone
        slope = -slope if excess < 0 else slope + prior * p * (chance - 1)
        grad = np.append(np.bincount(at, slope[row], n_features), slope.sum()) + decay * w
        mean += 0.1 * (grad - mean)
        square += 0.001 * (grad ** 2 - square)
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w


def _scored(batches: Iterable[pa.RecordBatch], column: str, model: Model, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, column):
        text, at = _found(*flat_bytes(batch.column(column), lower=True), model.features)
        score = model.bias + np.bincount(text, model.weights[at], batch.num_rows)
        own = [batch.column(name).cast(schema.field(name).type) for name in schema.names[:-1]]
        yield pa.RecordBatch.from_arrays([*own, pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))))], schema=schema)


def score(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row, from its whole text.

    Null and empty texts get the score of a text without features.  A column of that name
    stays, and the new one gets an underscore.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text)
    kept = [i for i in range(len(names)) if keep_text or i != at]
    plain = docs.toDF(*names)
    schema = T.StructType([*(plain.schema.fields[i] for i in kept), T.StructField("found", T.DoubleType())])
    arrow, column = to_arrow_schema(schema), names[at]
    return plain.mapInArrow(lambda b: _scored(b, column, model, arrow), schema) \
        .toDF(*(docs.columns[i] for i in kept), free_name(docs, "toxicity"))


def train_from_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      label: str = "toxic", max_confirmed: int = 5000, max_unlabelled: int = 20000) -> Model:
    """Fit a model on documents of which some are labelled toxic (1) or clean (0).

    At most ``max_confirmed`` toxic documents and ``max_unlabelled`` others are used, picked by
    a hash of their ids; labels of clean documents serve only to estimate the class prior.
    Null ids, and labels of missing documents, are left out.
    """
    ids = docs.select(F.col(doc_id).alias("id")).where("id IS NOT NULL")
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")).join(ids, "id", "left_semi")
    toxic = known.where("label = 1").select("id").distinct()
    n, n_known, n_toxic = ids.count(), known.count(), toxic.count()
    # as many of the documents without a label are toxic as of those with one
    hidden = (n - n_known) * n_toxic / max(n_known, 1)
    draw = F.xxhash64("id", F.lit(7))
    picked = toxic.orderBy(draw).limit(max_confirmed).withColumn("confirmed", F.lit(True)).union(
        ids.join(toxic, "id", "left_anti").distinct().orderBy(draw).limit(max_unlabelled).withColumn("confirmed", F.lit(False)))
    # at most 25,000 ids by default
    examples = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(picked), "id")
    return train(examples, min(max(hidden / max(n - n_toxic, 1), 0.001), 0.5))
