"""Token files against the tokenizer library, by Spark and by single access."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from punctum.llm import token_files
from punctum.llm.text import flat_bytes

#: Made-up texts: null, empty, blanks at either end, white space of all kinds, long words, special tokens.
ODD = [None, "", " ", "one", " one", "one ", "one  ", "  two  blanks ", "x\n\n y\t\n z\n", "é中  word 　 ß 😀", "it's 'll we'll",
       "a<|endoftext|> b <|endoftext|>", "w" * 70000, "long text " * 20000, "1 22  333", "tab\t word", "- -- ---"]


@pytest.fixture(scope="module")
def source():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoding_equals_the_library(source):
    random.seed(3)
    texts = ODD + ["".join(random.choices(["a", "B", "'s", " ", " ", "\n", "é", "7", ".", " ", "\t", "<|endoftext|>"], k=30)) for _ in range(500)]
    tokenizer = Tokenizer.from_str(source)
    ids, count = token_files.encode(source, *flat_bytes(pa.array(texts)))
    found = np.split(ids, np.cumsum(count)[:-1])
    for text, own in zip(texts, found):
        assert own.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_words_met_before_are_not_encoded_again(source, monkeypatch):
    tokenizer, sizes = token_files._tokenizer(source)
    seen = []

    class Counting:
        def encode(self, text, **options):
            seen.append(text)
            return tokenizer.encode(text, **options)

    monkeypatch.setattr(token_files, "_tokenizer", lambda _: (Counting(), sizes))
    long = " " + "quince" * 20
    for text in ("a medlar beside a quince", "a quince beside a medlar", f"a quince{long}", f"a medlar{long}"):
        before = len(seen)
        ids, _ = token_files.encode(source, *flat_bytes(pa.array([text])))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        if text.startswith("a quince beside"):
            assert len(seen) == before
    assert seen[-2:] == [long, long]  # long words are not kept


def test_perfect_hash_is_gapless():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 1 << 64, (2, 50_000), dtype=np.uint64)
    found = token_files.PerfectHash.build(first, second)
    assert sorted(found.numbers(first, second)) == list(range(50_000))
    assert len(found.words) * 64 < 5 * 50_000
    assert len(token_files.PerfectHash.build(first[:0], second[:0]).numbers(first, second)) == 50_000
    with pytest.raises(ValueError):
        token_files.PerfectHash.build(first[[0, 0]], second[[0, 0]])


def test_files_return_every_document(spark, source):
    rows = [(i * 7 % 101 - 3, x, "s") for i, x in enumerate(ODD * 3)] + [(None, "no key", "s"), (None, "nor here", "s"), (5000, "again", "s"), (5000, "again", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    folder = f"{tempfile.mkdtemp()}/ids"
    token_files.write_token_files(docs, source, folder, end_id=2, shard_bytes=200_000)
    tokenizer = Tokenizer.from_str(source)
    expected = sorted(((k is not None, k or 0), [*tokenizer.encode(x or "", add_special_tokens=False).ids, 2]) for k, x, _ in rows)
    found = token_files.read_token_files(docs, folder).collect()
    assert sorted(((r["doc_id"] is not None, r["doc_id"] or 0), r["ids"]) for r in found) == expected
    found.sort(key=lambda r: r["start"])
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    assert [(r["doc_id"] is not None, r["doc_id"] or 0) for r in found] == [k for k, _ in expected]
    sums = {r["start"]: r["ids_crc32"] for r in token_files.read_token_files(docs, folder, checksums=True).collect()}
    assert sums == {r["start"]: zlib.crc32(np.array(r["ids"], "<u4")) for r in found}
    single = token_files.TokenFiles(folder)
    assert single.get(rows[3][0]).tolist() == dict((r["doc_id"], r["ids"]) for r in found)[rows[3][0]]
    assert single.get(5000, 1).tolist() == single.get(5000).tolist() and single.get(None) is not None
    assert single.get(5000, 2) is None and single.get(777) is None


def test_no_documents(spark, source):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = f"{tempfile.mkdtemp()}/ids"
    token_files.write_token_files(docs, source, folder)
    assert token_files.read_token_files(docs, folder).collect() == []
    assert token_files.TokenFiles(folder).get(1) is None
