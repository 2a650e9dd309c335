"""Operators on single texts, against plain versions on made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from punctum.llm import attention, bpe, packing, repetition, toxicity
from punctum.llm.text import flat_bytes, hash_spans, word_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up texts: null, empty, blank, one word, long, repeated lines, other scripts, special tokens.
ODD = [None, "", " \n\t", "one", "a b c d e f g " * 400, "x" * 5000, "same line here\nsame line here\n\n", "é中 😀 ß",
       "<|endoftext|> it's 12's  x<|endoftext|>", "A b\x0bC\x0cd\re", "##$$ |<>| * & %", "''s 'll  we'll"]
SCHEMA = "doc_id long, text string, repetition string, fingerprint string, toxicity string, ids string"


def odd_documents(spark):
    return spark.createDataFrame([(i, x, "r", "f", "t", "i") for i, x in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def plain_repetition(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_repetition_matches_plain_counts(spark):
    random.seed(4)
    texts = ODD + [" ".join(random.choices("abcd", k=random.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repetition.measure_repetition(docs).collect():
        m = row["repetition"]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_repetition(row["text"])
        assert sum(s.end - s.start for s in m.repeats) == m.n_repeat_words


def test_longest_repeat_is_a_repeat():
    words = "a b c d e f x a b c d e f y".split()
    data, offsets = flat_bytes(pa.array([" ".join(words)]))
    starts, ends, first = word_spans(data, offsets)
    found = repetition.repeat_lengths(hash_spans(data, starts, ends), first)
    assert found.tolist() == [6, 5, 4, 3, 2, 1, 0, 6, 5, 4, 3, 2, 1, 0]


def test_repetitive_texts_go_and_columns_stay(spark):
    docs = odd_documents(spark)
    kept = repetition.keep_unrepetitive(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(ODD))) - {4}
    assert repetition.keep_unrepetitive(docs.limit(0)).count() == 0


def test_bpe_matches_the_library_and_decodes_to_the_text(spark, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    encoded = bpe.encode(odd_documents(spark), vocabulary)
    assert encoded.columns[-1] == "ids_"
    for row in bpe.decode(encoded, vocabulary, "ids_").collect():
        assert row["ids_"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_bpe_merges_runs_from_the_left(vocabulary):
    library, own = Tokenizer.from_str(vocabulary), bpe.BytePairVocabulary(vocabulary)
    random.seed(5)
    texts = ["".join(random.choices(["a", "aa", " ", "'s", "th", "e", "\n", "7", "é", "!"], k=25)) for _ in range(500)]
    ids, count = own.encode(*flat_bytes(pa.array(texts)))
    ends = np.cumsum(count)
    for text, a, b in zip(texts, ends - count, ends):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_toxic_words_are_learnt_from_confirmed_and_unlabelled_texts(spark):
    random.seed(6)
    clean = [f"{a}{b}" for a in ("tree", "river", "stone", "cloud", "light") for b in ("s", "like", "", "ness", "ward")]
    # made-up insults
    text = lambda toxic: " ".join(random.choices(clean, k=40) + [random.choice(["zorgs", "zorgling", "blifs"])] * toxic)
    rows = [(i, text(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (None, "no id"), (9001, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 1500, 3)], "doc_id long, toxic int")
    model = toxicity.train_from_labels(docs, labels)
    scored = toxicity.score(docs, model).where("doc_id % 3 != 0").collect()
    right = [(r["toxicity"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in scored if r["doc_id"] < 1500]
    assert np.mean(right) > 0.98
    none = toxicity.train_from_labels(docs, labels.limit(0))
    assert toxicity.score(odd_documents(spark), none).where("toxicity_ < 0.3").count() == len(ODD)


def test_language_model_beats_counts_on_held_out_texts(spark, vocabulary):
    random.seed(7)
    sources = [["sun", "moon", "star", "sky"], ["fish", "boat", "wave", "salt"]]
    rows = [(i, " ".join(random.choices(sources[i % 2], k=40))) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string") \
        .selectExpr("*", "doc_id % 10 != 0 AS training")
    scores = {r["doc_id"]: r for r in attention.score_documents(docs, vocabulary, "training").collect()}
    assert len(scores) == 1202 and scores[5000]["n_tokens"] == 1
    held_out = [r for r in scores.values() if not r["training"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in held_out) > 0.8 * sum(r["base_score"] for r in held_out)
    total = scores[1]["train_tokens"]
    assert total == sum(len(x.split()) for i, x in rows if i % 10) + sum(1 for i, _ in rows if i % 10) + 1


def test_training_windows_cover_every_text_whole(vocabulary):
    texts = pa.array(ODD + ["word " * n for n in range(29, 36)])
    data, offsets = flat_bytes(texts, lower=True)
    starts, ends, first = word_spans(data, offsets)
    ids, count = attention._subwords(bpe._vocabulary(vocabulary), data, starts, ends, hash_spans(data, starts, ends))
    edge, end = np.concatenate([[0], np.cumsum(count)])[first], bpe._vocabulary(vocabulary).size
    lines: list[list[int]] = []
    for found in attention._training_windows([pa.RecordBatch.from_arrays([texts], ["text"])], vocabulary):
        for row in found.column("ids").to_pylist():
            window = [x for x in attention.unpacked([row], end + 1)[0].tolist() if x >= 0]
            if window[0] == end:
                lines.append([])
            else:
                assert window[0] == lines[-1][-1]
            lines[-1] += window[1:]
    assert lines == [[*ids[a:b], end] for a, b in zip(edge[:-1], edge[1:])]


def test_trainers_are_combined_in_levels(spark):
    rng = np.random.default_rng(13)
    n, weights = rng.integers(1, 9, 70), rng.random((70, 5))
    uses = rng.random((70, 40, attention.MIXTURE)) * (rng.random((70, 40, 1)) < 0.3)
    rows = [tuple(c[0].as_py() for c in attention._learnt(int(a), b, c).columns) for a, b, c in zip(n, weights, uses)]
    found = attention._in_levels(spark.createDataFrame(rows, attention._LEARNT).repartition(70), 70, 40).collect()
    assert len(found) == 1 and found[0]["n"] == n.sum()
    assert np.allclose(np.frombuffer(found[0]["weights"], np.float32), n @ weights / n.sum(), atol=1e-5)
    total = np.zeros((40, attention.MIXTURE))
    total[np.frombuffer(found[0]["used"], np.int32)] = np.frombuffer(found[0]["uses"], np.float32).reshape(-1, attention.MIXTURE)
    assert np.allclose(total, uses.sum(0), atol=1e-4)


def test_small_shares_train_as_well(spark, vocabulary):
    texts = spark.createDataFrame([(f"red green blue {i % 7} " * 20,) for i in range(200)], "text string")
    model = attention.train(texts, vocabulary, rounds=1, share=4000, steps=10)
    assert np.isfinite(model.shares).all() and all(np.isfinite(a).all() for a in model.weights.arrays())


def test_every_subword_is_scored_once_whatever_the_windows():
    rng = np.random.default_rng(8)
    shares, starting = attention._shares(rng.random((50, attention.MIXTURE)), np.arange(50) % 2 == 0)
    model = attention.Model(attention.Weights.fresh(50), shares, starting)
    first = np.array([0, 1, 31, 64, 97, 400])
    full, start = attention.subword_scores(model, rng.integers(0, 49, 400), first, 49)
    assert np.isfinite(full).all() and (full < 0).all() and (start < 0).all()
    inputs = rng.integers(0, 49, (3, attention.WINDOW))
    exact, quick = attention._forward(model.weights, inputs)[0], attention._mixture(model.weights, inputs)
    assert np.allclose(exact, quick / quick.sum(2, keepdims=True), atol=1e-5)


def test_every_subword_is_scored_knowing_the_nine_before_it():
    rng = np.random.default_rng(12)
    shares, starting = attention._shares(rng.random((50, attention.MIXTURE)), np.arange(50) % 2 == 0)
    model = attention.Model(attention.Weights.fresh(50), shares, starting)
    ids, first = rng.integers(0, 49, 120), np.array([0, 120])
    full, _ = attention.subword_scores(model, ids, first, 49)
    for at in range(9, 120):
        other = ids.copy()
        other[at - 9] = (ids[at - 9] + 1) % 49
        assert attention.subword_scores(model, other, first, 49)[0][at] != full[at]


def test_each_subword_has_its_own_embedding():
    weights = attention.Weights.fresh(9000)
    inputs = np.full((1, attention.WINDOW), 5)
    found = [attention._mixture(weights, inputs + more) for more in (0, 1024, 2048, 4096, 8192)]
    assert all(not np.allclose(a, b) for i, a in enumerate(found) for b in found[:i])


def test_packing_is_gapless_and_close_to_the_bound(spark):
    rng = np.random.default_rng(9)
    lengths = [int(x) for x in rng.integers(1, 101, 3000)]
    pieces = spark.createDataFrame([(1, x, "s") for x in lengths], "doc_id long, length long, sequence_id string")
    pieces = pieces.withColumnRenamed("sequence_id", "own")
    rows = packing.pack(pieces, capacity=100, per_partition=700).collect()
    assert Counter(r["length"] for r in rows) == Counter(lengths)
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(by_sequence) <= 1.02 * packing.lower_bound(np.array(lengths), 100)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_lower_bound_never_exceeds_the_best_packing():
    assert packing.lower_bound(np.array([60, 60, 60]), 100) == 3
    assert packing.lower_bound(np.array([34, 34, 34]), 100) == 2
    rng = np.random.default_rng(10)
    for _ in range(200):
        lengths = rng.integers(1, 101, 30)
        assert packing.lower_bound(lengths, 100) <= packing.best_fit_decreasing(lengths, 100)[0].max() + 1


def test_cut_documents_match_the_library(spark):
    source = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library = Tokenizer.from_str(source)
    rows = packing.cut_documents(odd_documents(spark), source, capacity=64, keep_ids=True).collect()
    for i, text in enumerate(ODD):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in pieces for x in r["ids"]] == library.encode(text or "", add_special_tokens=False).ids + [0]


def test_encoding_needs_little_memory_whatever_the_batch():
    source = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array(["the river has 2 boats " * 200] * 4000)], ["id", "text"])
    fields = [("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    packing._encoder(source)
    tracemalloc.start()
    assert sum(found.num_rows for found in packing._pieces([batch], source, 2048, 0, False, pa.schema(fields))) == 4000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20


def test_words_are_encoded_as_by_the_library_and_only_once():
    source = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library, encoder = Tokenizer.from_str(source), packing.WordEncoder(source, limit=1500)
    random.seed(14)
    # made-up mixtures: endings, digits, characters that join with their neighbours, special tokens
    parts = ["a", "B", "ll", "S", "'", "'s", "'T", "'RE", "1", "23", "½", "É", "e\u0301", "J\u030c", "I\u0307", "=\u0338", "中",
             "\u1112\u1161\u11ab", "\u00a0", "\u3000", " ", " ", "\x1c", "\x00", "!", "_", "<|", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", "😀"]
    for _ in range(8):
        texts = ["".join(random.choices(parts, k=random.randint(0, 14))) for _ in range(700)]
        ids, count = encoder.encode(*flat_bytes(pa.array(texts)))
        ends = np.cumsum(count)
        for text, a, b in zip(texts, ends - count, ends):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids
    encoder = packing.WordEncoder(source)
    encoder.encode(*flat_bytes(pa.array(["the river, the 2 boats."])))
    encoder.tokenizer = None  # all that follows is remembered
    ids, _ = encoder.encode(*flat_bytes(pa.array(["Boats, the River.", "THE 22,"])))
    assert ids.tolist() == [x for t in ("Boats, the River.", "THE 22,") for x in library.encode(t, add_special_tokens=False).ids]


def test_subwords_of_words_met_before_are_remembered(vocabulary):
    own = bpe.BytePairVocabulary(vocabulary)
    library = Tokenizer.from_str(vocabulary)

    def encode(text):
        data, offsets = flat_bytes(pa.array([text]))
        starts, ends, _ = word_spans(data, offsets)
        ids, count = own.encode_words(data, starts, ends, hash_spans(data, starts, ends))
        assert len(count) == len(text.split()) and count.sum() == len(ids)
        return ids.tolist()

    whole = lambda text: library.encode(" " + text, add_special_tokens=False).ids
    assert encode("a riverbank and a rowing boat") == whole("a riverbank and a rowing boat")
    assert encode("and another boat") == whole("and another boat")
    own.encode_pieces = None  # all that follows is remembered
    assert encode("another riverbank and boat") == whole("another riverbank and boat")
