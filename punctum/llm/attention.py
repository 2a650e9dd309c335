"""A causal self-attention language model, trained and applied in numpy on subword ids.

One attention layer reads up to ``WINDOW`` subwords.  Its output mixes a few subword distributions,
which the training learns from how the corpus uses each subword; so the cost of a subword
doesn't depend on the vocabulary.  Attention says how a word begins.  The rest of the word comes
from attention too, joined with the share that the word has of all training words with this
beginning: attention knows the context and unseen words, counts know the words.

Long texts are read in overlapping windows.  The part that two windows share is context for the
second one, so every subword is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from punctum.llm.bpe import BytePairVocabulary, _vocabulary
from punctum.llm.tables import freed_shuffles, stored, stored_meanwhile
from punctum.llm.text import chunks, flat_bytes, hash_spans, word_spans

WINDOW, OVERLAP = 32, 8
WIDTH, MIXTURE = 16, 32
_PAST = np.tri(WINDOW, dtype=np.float32)
#: Logits stay within these bounds, so that no exponential is infinite or zero.
_LEAST, _MOST = np.float32(-60), np.float32(60)


@dataclass
class Weights:
    """Everything that gradients change; the embedding has a row for each subword."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    context: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, size: int, seed: int = 3) -> Weights:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        embedding = rng.normal(0, 0.3, (size, WIDTH)).astype(np.float32)
        return cls(embedding, 0.1 * draw(WINDOW, WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH),
                   draw(WIDTH, WIDTH), draw(WIDTH, MIXTURE), draw(WIDTH, MIXTURE), np.zeros(MIXTURE, np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


@dataclass
class Model:
    """Weights; the mixed distributions, a row per subword; and their mass of word starts."""

    weights: Weights
    shares: np.ndarray
    starting: np.ndarray


def _exponential(logits: np.ndarray) -> np.ndarray:
    """Exponentials of the bounded logits, in their place."""
    return np.exp(np.clip(logits, _LEAST, _MOST, out=logits), out=logits)


def _turned(m: np.ndarray) -> np.ndarray:
    """Each matrix transposed; in a row in memory, which multiplies faster."""
    return np.ascontiguousarray(m.transpose(0, 2, 1))


def _attend(w: Weights, inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Weights of the mixed distributions, up to a factor for each position; and what gradients need.

    Whatever treats each position by itself has a row per position, so that one multiplication does all windows.
    """
    x = w.embedding.take(inputs, 0)
    x += w.position
    x = x.reshape(-1, WIDTH)
    q, k, v = ((x @ m).reshape(-1, WINDOW, WIDTH) for m in (w.query * np.float32(WIDTH ** -0.5), w.key, w.value))
    a = _exponential(q @ _turned(k))
    a *= _PAST
    part = 1 / (a.reshape(-1, WINDOW) @ np.ones((WINDOW, 1), np.float32))
    c = (a @ v).reshape(-1, WIDTH)
    c *= part
    z = np.concatenate([x, c], 1) @ np.concatenate([w.own, w.context])
    z += w.bias
    return _exponential(z).reshape(*inputs.shape, MIXTURE), (x, q, k, v, a, part, c)


def _mixture(w: Weights, inputs: np.ndarray) -> np.ndarray:
    """As :func:`_forward`, but up to a factor for each position."""
    return _attend(w, inputs)[0]


def _forward(w: Weights, inputs: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Weights of the mixed distributions after each of the ``inputs`` (windows by positions)."""
    z, kept = _attend(w, inputs)
    z /= z @ np.ones((MIXTURE, 1), np.float32)
    return z, kept


def _summed(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places ``at``, and the sum of the ``rows`` of each."""
    order = np.argsort(at.astype(np.uint16) if at.max() < 1 << 16 else at, kind="stable")  # short numbers sort faster
    at = at[order]
    begin = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(begin, append=len(at))
    sums, several = rows.take(order[begin], 0), count > 1
    if several.any():  # most places have one row, and need no sum
        size = count[several]
        sums[several] = np.add.reduceat(rows.take(order[np.repeat(several, count)], 0), np.cumsum(size) - size, axis=0)
    return at[begin], sums


def _gradient(w: Weights, inputs: np.ndarray, kept: tuple, error: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct inputs, and gradients by ``error``, that of the mixture's logits.

    The gradient of the embedding has only the rows of these inputs.
    """
    x, q, k, v, a, part, c = kept
    flat, windows = lambda m: m.reshape(-1, m.shape[-1]), lambda m: m.reshape(-1, WINDOW, m.shape[-1])
    inner = lambda m, n: (windows(m).transpose(0, 2, 1) @ windows(n)).sum(0)  # faster than all rows at once
    error = flat(error)
    back = error @ np.concatenate([w.own, w.context]).T
    dc = back[:, WIDTH:] * part
    ds = windows(dc) @ _turned(v)
    ds -= windows(np.einsum("ij,ij->i", dc, c)[:, None])
    ds *= a
    scale = np.float32(WIDTH ** -0.5)
    d = np.concatenate([flat(ds @ k), flat(ds.transpose(0, 2, 1) @ q), flat(a.transpose(0, 2, 1) @ windows(dc))], 1)
    dx = d @ np.concatenate([w.query * scale, w.key, w.value], 1).T
    dx += back[:, :WIDTH]
    query, key, value = np.split(inner(x, d), 3, 1)
    where, embedding = _summed(inputs.ravel(), dx)
    return where, [embedding, windows(dx).sum(0), query * scale, key, value, inner(x, error), inner(c, error),
                   np.ones(len(error), np.float32) @ error]


def _learn(model: Model, windows: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02,
           seed: int = 0) -> tuple[Weights, np.ndarray]:
    """Whole passes of Adam, of at least ``steps`` steps; and expected uses of each distribution in the last pass.

    ``windows`` has one more column than the model reads; -1 fills short ones.
    """
    w = Weights(*(a.copy() for a in model.weights.arrays()))
    mean, square = [np.zeros_like(a) for a in w.arrays()], [np.zeros_like(a) for a in w.arrays()]
    uses = np.zeros_like(model.shares)
    rng, per_pass = np.random.default_rng(seed), max(1, -(-len(windows) // batch))
    total, ones = -(-steps // per_pass) * per_pass, np.ones((MIXTURE, 1), np.float32)
    for step in range(total):
        if step % per_pass == 0:
            order = rng.permutation(len(windows))
        at = order[step % per_pass * batch:][:batch]
        inputs, targets = np.maximum(windows[at, :-1], 0), windows[at, 1:]
        error, kept = _forward(w, inputs)
        known = targets >= 0
        found = model.shares.take(np.maximum(targets, 0), 0)
        found *= error
        found *= known[..., None] / (found @ ones + np.float32(1e-30))
        if step >= total - per_pass:
            where, sums = _summed(targets[known], found[known])
            uses[where] += sums
        error *= known[..., None] / np.float32(max(int(known.sum()), 1))
        found /= np.float32(max(int(known.sum()), 1))
        error -= found
        where, gradients = _gradient(w, inputs, kept, error)
        for a, m, s, g in zip(w.arrays(), mean, square, gradients):
            own = where if a is w.embedding else slice(None)  # other subwords keep their embedding
            now, spread = m[own], s[own]
            now += 0.1 * (g - now)
            spread += 0.01 * (g * g - spread)
            m[own], s[own] = now, spread
            a[own] -= rate * (1 - 0.9 * step / total) / (1 - 0.9 ** (step + 1)) * now / (np.sqrt(spread / (1 - 0.99 ** (step + 1))) + 1e-8)
    return w, uses


def _shares(uses: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword distributions from expected uses; unused subwords keep a little of each."""
    overall = uses.sum(1, keepdims=True) + 0.01
    uses = uses + overall / overall.sum() * 10
    shares = (uses / uses.sum(0)).astype(np.float32)
    return shares, shares[starts].sum(0)


def _first_model(windows: np.ndarray, size: int, starts: np.ndarray) -> Model:
    """Distributions from a mixture of word sources fitted to whole windows, and fresh weights."""
    rng = np.random.default_rng(5)
    row, column = np.nonzero(windows >= 0)
    token = windows[row, column]
    belongs = rng.dirichlet(np.full(MIXTURE, 0.3), len(windows))
    for _ in range(25):
        uses = np.zeros((size, MIXTURE))
        where, sums = _summed(token, belongs[row])
        uses[where] = sums
        shares, starting = _shares(uses, starts)
        likely = _summed(row, np.log(shares)[token])[1] + np.log(belongs.mean(0) + 1e-9)
        belongs = np.exp(likely - likely.max(1, keepdims=True))
        belongs /= belongs.sum(1, keepdims=True)
    return Model(Weights.fresh(size), shares, starting)


# ---- subwords of words ----------------------------------------------------------------------

def _subwords(vocabulary: BytePairVocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, each after a blank, and how many each has."""
    return vocabulary.encode_words(data, starts, ends, hashes)


def _stored_type(size: int) -> np.dtype:
    """The type that the ids of ``size`` subwords are stored in; its last value fills short rows."""
    return np.dtype("<u2") if size < 1 << 16 else np.dtype("<u4")


def unpacked(rows: Iterable[bytes], size: int) -> np.ndarray:
    """Stored rows of subword ids as a matrix in which -1 fills short ones."""
    kind = _stored_type(size)
    found = np.frombuffer(b"".join(rows), kind)
    return np.where(found == np.iinfo(kind).max, -1, found.astype(np.int32)).astype(np.int32).reshape(-1, WINDOW + 1)


def _training_windows(batches: Iterable[pa.RecordBatch], source: str) -> Iterator[pa.RecordBatch]:
    """Each whole text as rows of subword ids, between one end before it and one after it.

    A row begins with the last subword of the row before, so that every subword and the end is
    predicted once.
    """
    vocabulary = _vocabulary(source)
    for batch in chunks(batches, "text", 2 << 20):
        data, offsets = flat_bytes(batch.column("text"), lower=True)
        starts, ends, first = word_spans(data, offsets)
        ids, count = _subwords(vocabulary, data, starts, ends, hash_spans(data, starts, ends))
        edge = np.concatenate([[0], np.cumsum(count)])[first]
        size, text = np.diff(edge), np.arange(batch.num_rows)
        line = np.full(len(ids) + 2 * len(text), vocabulary.size, np.int32)
        line[np.arange(len(ids)) + 2 * np.repeat(text, size) + 1] = ids
        number = size // WINDOW + 1
        place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        at = (np.repeat(edge[:-1] + 2 * text, number) + place * WINDOW)[:, None] + np.arange(WINDOW + 1)
        inside = at < np.repeat(edge[1:] + 2 * text + 2, number)[:, None]
        kind = _stored_type(vocabulary.size + 1)
        rows = np.where(inside, line[np.minimum(at, len(line) - 1)].astype(np.int64), np.iinfo(kind).max).astype(kind)
        borders = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.itemsize * (WINDOW + 1))
        yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(
            pa.binary(), len(rows), [None, pa.py_buffer(borders), pa.py_buffer(rows)])], ["ids"])


_LEARNT = "n long, weights binary, used binary, uses binary"


def _learnt(n: int, weights: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    """A row for what ``n`` windows taught: all weights, and the expected uses of the subwords that occur."""
    used = np.flatnonzero(uses.any(1)).astype(np.int32)
    found = [weights.astype(np.float32), used, uses[used].astype(np.float32)]
    return pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in found)],
                                      ["n", "weights", "used", "uses"])


def _combined(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for many: the mean of their weights by number of windows, and the sum of their uses."""
    total, weights, uses = 0, 0.0, np.zeros((size, MIXTURE))
    for batch in batches:
        for n, own, used, found in zip(*(c.to_pylist() for c in batch.columns)):
            total, weights = total + n, weights + n * np.frombuffer(own, np.float32).astype(np.float64)
            uses[np.frombuffer(used, np.int32)] += np.frombuffer(found, np.float32).reshape(-1, MIXTURE)
    if total:
        yield _learnt(total, weights / total, uses)


def _trainer(model: Model, steps: int):
    """Learns from the windows of each trainer by itself, and combines what they taught."""
    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (x for b in batches for x in zip(b.column("trainer").to_pylist(), b.column("ids").to_pylist()))
        for _, own in groupby(rows, lambda x: x[0]):
            windows = unpacked((x for _, x in own), len(model.shares))
            weights, uses = _learn(model, windows, steps)
            yield _learnt(len(windows), np.concatenate([a.ravel() for a in weights.arrays()]), uses)
    return lambda batches: _combined(learn(batches), len(model.shares))


def _in_levels(results: DataFrame, parts: int, size: int, fan_in: int = 8) -> DataFrame:
    """The rows of about ``parts`` tasks combined into one, about ``fan_in`` at a time."""
    while True:
        parts = -(-parts // fan_in)
        results = results.repartition(parts).mapInArrow(lambda b: _combined(b, size), _LEARNT)
        if parts == 1:
            return results


def train(texts: DataFrame, vocabulary: str, rounds: int = 3, share: int = 32 << 20, steps: int = 150) -> Model:
    """Train on every subword of every text of the column ``text``.

    There is a trainer for about every ``share`` bytes of text.  In each round all trainers start from the same
    model and pass over their own windows; their weights are averaged, and their expected uses added up,
    in several levels, so that neither a task nor the driver holds more for a larger corpus.  A first guess
    comes from up to 4096 windows.  Without texts, the model knows nothing and calls all subwords alike.
    """
    bytes_of = _vocabulary(vocabulary)
    size = bytes_of.size + 1
    starts = np.array([p.startswith(b" ") for p in bytes_of.pieces] + [True])
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary)
    with freed_shuffles(texts.sparkSession):
        trainers = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // share)
        dealt = texts.select("text").mapInArrow(lambda b: _training_windows(b, sent.value), "ids binary") \
            .repartition(trainers).withColumn("trainer", F.spark_partition_id())
        with stored_meanwhile(dealt, "windows", "zstd") as windows:
            return _trained(windows, size, starts, trainers, rounds, steps)


def _trained(windows: DataFrame, size: int, starts: np.ndarray, trainers: int, rounds: int, steps: int) -> Model:
    """The model after all rounds over the stored windows."""
    some = windows.select("ids").orderBy(F.xxhash64("ids")).limit(4096).collect()
    if not some:
        return Model(Weights.fresh(size), *_shares(np.zeros((size, MIXTURE)), starts))
    model = _first_model(unpacked((r["ids"] for r in some), size), size, starts)
    for _ in range(rounds):
        found = _in_levels(windows.mapInArrow(_trainer(model, steps), _LEARNT), trainers, size).first()
        flat = np.frombuffer(found["weights"], np.float32)
        uses = np.zeros((size, MIXTURE))
        uses[np.frombuffer(found["used"], np.int32)] = np.frombuffer(found["uses"], np.float32).reshape(-1, MIXTURE)
        parts, at = [], 0
        for a in model.weights.arrays():
            parts.append(flat[at:at + a.size].reshape(a.shape))
            at += a.size
        model = Model(Weights(*parts), *_shares(uses, starts))
    return model


# ---- scoring --------------------------------------------------------------------------------

def subword_scores(model: Model, ids: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each subword, and of a word start in its place, given those before it.

    ``ids`` are the subwords of several texts, each with the end at its end, and ``first`` says
    where each text begins.
    """
    inputs = np.concatenate([[end], ids[:-1]])
    inputs[first[:-1]] = end
    size = np.diff(first)
    count = np.maximum(1, -(-(size - OVERLAP) // (WINDOW - OVERLAP)))
    text = np.repeat(np.arange(len(size)), count)
    step = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * (WINDOW - OVERLAP)
    begin, stop = first[text] + step, first[text + 1]
    fresh = np.where(step > 0, OVERLAP, 0)
    full, start = np.empty(len(ids)), np.empty(len(ids))
    sums = np.stack([np.ones(MIXTURE), model.starting], 1).astype(np.float32)
    for a in range(0, len(begin), 256):
        at = begin[a:a + 256, None] + np.arange(WINDOW)
        new = (at < stop[a:a + 256, None]) & (np.arange(WINDOW) >= fresh[a:a + 256, None])
        at = np.minimum(at, len(ids) - 1)
        mix, at = _mixture(model.weights, inputs[at])[new], at[new]
        whole, starting = (mix @ sums).T
        full[at] = np.log(np.einsum("ij,ij->i", mix, model.shares[ids[at]]) / whole + 1e-30)
        start[at] = np.log(starting / whole + 1e-30)
    return full, start


def score_texts(model: Model, vocabulary: BytePairVocabulary, data: np.ndarray, offsets: np.ndarray,
                known: tuple[np.ndarray, np.ndarray], openings: np.ndarray, total: int,
                distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, known tokens, count-based score and model score of each text.

    ``known`` holds sorted word hashes and their counts; ``openings`` has for each
    subword the training tokens that start with it, and the distinct ones among them.  The more of
    them are distinct, the likelier is a new word, and the more weight attention gets.
    """
    starts, stops, first = word_spans(data, offsets)
    hashes = hash_spans(data, starts, stops)
    count = np.zeros(len(hashes), np.int64)
    if len(known[0]):
        at = np.minimum(np.searchsorted(known[0], hashes), len(known[0]) - 1)
        count = np.where(known[0][at] == hashes, known[1][at], 0)
    ids, per = _subwords(vocabulary, data, starts, stops, hashes)
    # each text's end is one more word
    ids = np.insert(ids, np.concatenate([[0], np.cumsum(per)])[first[1:]], vocabulary.size)
    count, per = np.insert(count, first[1:], int(openings[-1, 0])), np.insert(per, first[1:], 1)
    first = first + np.arange(len(first))
    edge = np.concatenate([[0], np.cumsum(per)])
    full, start = subword_scores(model, ids, edge[first], vocabulary.size)
    begin = edge[:-1]
    # a word ends where the next subword starts a word; the first word of a text has to start there
    follows = np.append(start, 0.0)[edge[1:]]
    follows[first[1:] - 1] = 0
    opening = full[begin] - start[begin]
    rest = np.add.reduceat(full, begin) - full[begin] + follows
    tokens, types = openings[ids[begin]].T.astype(np.float64)
    share = np.log(np.maximum(count, 1e-300) / (tokens + types + 1))
    joined = (opening + np.logaddexp(np.log((types + 1) / (tokens + types + 1)) + rest, share)) / np.log(10)
    base = np.log10((count + 0.1) / (total + 0.1 * (distinct + 1)))
    return (np.diff(first), np.add.reduceat((count > 0).astype(np.int64), first[:-1]),
            np.add.reduceat(base, first[:-1]), np.add.reduceat(joined, first[:-1]))


def _word_counts(batches: Iterable[pa.RecordBatch], source: str) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block of texts, with their first subword and number in training texts."""
    vocabulary = _vocabulary(source)
    for batch in chunks(batches, "text", 4 << 20):
        data, offsets = flat_bytes(batch.column("text"), lower=True)
        starts, ends, first = word_spans(data, offsets)
        learnt = np.repeat(np.asarray(batch.column("training")), np.diff(first))
        for block in np.unique(np.asarray(batch.column("block"))):
            own = np.repeat(np.asarray(batch.column("block")) == block, np.diff(first))
            begin, stop = starts[own], ends[own]
            words, where, which = np.unique(hash_spans(data, begin, stop), return_index=True, return_inverse=True)
            ids, count = _subwords(vocabulary, data, begin[where], stop[where], words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), block, np.int32)), pa.array(words.view(np.int64)),
                 pa.array(np.bincount(which, learnt[own], len(words)).astype(np.int64)),
                 pa.array(ids[np.cumsum(count) - count], pa.int32())], ["block", "word", "n", "opening"])


def _scorer(model: Broadcast, source: Broadcast, openings: Broadcast, total: int, distinct: int):
    """Scores texts that follow the words of their block, for rows sorted by block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, sent = _vocabulary(source.value), model.value
        block, parts, known = None, [], None
        for batch in batches:
            blocks = np.asarray(batch.column("block"))
            is_word = np.asarray(batch.column("word").is_valid())
            change = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_word[1:] != is_word[:-1])) + 1
            for a, b in zip([0, *change], [*change, len(blocks)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if blocks[a] != block:
                    block, parts, known = blocks[a], [], None
                if is_word[a]:
                    parts.append((np.asarray(part.column("word")).view(np.uint64), np.asarray(part.column("n"))))
                    continue
                if known is None:
                    words = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint64)])
                    order = np.argsort(words)
                    known = words[order], np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)])[order]
                    parts = []
                for texts in chunks([part], "text"):
                    found = score_texts(sent, vocabulary, *flat_bytes(texts.column("text"), lower=True), known,
                                        openings.value, total, distinct)
                    yield pa.RecordBatch.from_arrays([texts.column("row"), *map(pa.array, found)],
                                                     ["row", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_documents(docs: DataFrame, vocabulary: str, training: str, text: str = "text") -> DataFrame:
    """Train on the rows where ``training`` is true, and score the whole text of every row.

    Tokens are lower-cased (A-Z) words and one end per text.  Added columns: ``n_tokens``;
    ``n_known`` (tokens that training texts hold); ``train_tokens``; ``base_score`` (log10
    probability by smoothed counts); ``score`` (log10 probability by the model).  The text is left out; other columns stay, and
    should not have these names.  Null and empty texts consist of the end.

    Words are counted over all training texts.  Each block of texts gets the counts of its own
    words only, so no task holds the vocabulary of the corpus.
    """
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(vocabulary)
    rest = [c for c in docs.columns if c != text]
    rows = stored(docs.select(
        F.struct(*rest).alias("own"), F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(F.col(training), F.lit(False)).alias("training"), F.spark_partition_id().alias("block"),
        F.monotonically_increasing_id().alias("row")), "texts", "zstd")
    everywhere = W.partitionBy("word")  # a row per block
    words = stored(rows.select("text", "training", "block").mapInArrow(
        lambda b: _word_counts(b, sent.value), "block int, word long, n long, opening int")
                   .groupBy("block", "word").agg(F.sum("n").alias("n"), F.first("opening").alias("opening"))
                   .select("block", "word", "opening", F.sum("n").over(everywhere).alias("n"),
                           (F.col("block") == F.min("block").over(everywhere)).alias("once")).where("n > 0"), "words")
    ends = rows.where("training").count()
    size = _vocabulary(vocabulary).size
    openings = np.zeros((size + 1, 2), np.int64)  # a row per subword of the vocabulary
    for found in words.where("once").groupBy("opening").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        openings[found["opening"]] = found["n"], found["types"]
    total, distinct = int(openings[:, 0].sum()) + ends, int(openings[:, 1].sum()) + (ends > 0)
    openings[size] = ends, 1
    model = context.broadcast(train(rows.where("training"), vocabulary))
    of_block = words.select("block", "word", "n", F.lit(None).cast("long").alias("row"), F.lit(None).cast("string").alias("text"))
    read = rows.select("block", F.lit(None).cast("long").alias("word"), F.lit(None).cast("long").alias("n"), "row", "text")
    scored = of_block.union(read).repartition("block").sortWithinPartitions("block", F.col("word").isNull()) \
        .mapInArrow(_scorer(model, sent, context.broadcast(openings), total, distinct),
                    "row long, n_tokens long, n_known long, base_score double, score double")
    return rows.select("row", "own").join(scored, "row").select(
        "own.*", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
