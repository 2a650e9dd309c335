"""Source divergence against a plain SQL statement that compares all terms of all pairs."""

from __future__ import annotations

import random

import duckdb

from punctum.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence


def expected(documents):
    with duckdb.connect() as db:
        db.register("documents", documents)
        return sorted(db.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def test_divergence_equals_sql(spark):
    random.seed(6)
    words = [f"{a}{b}" for a in "abcdeé中" for b in "ABCDefghij"]
    rows = []
    for i in range(1500):  # a source uses some words only; a third of all texts are from one
        source = random.choice(["hot", f"s{i % 37}", f"s{i % 5}"])
        own = words[sum(map(ord, source)) % 20:][:40] if source != "hot" else words
        rows.append((i, " ".join(random.choices(own, k=random.randint(0, 30))) + random.choice(["", "9x,Y", "\n"]), random.choice("xxxxy"), source))
    rows += [(2000, None, None, None), (2001, "one\x00two", "z", ""), (2002, "", "z", "a"), (2003, "", "x", "silent"), (2003, "", "x", "silent")]
    docs = spark.createDataFrame(rows, "term long, text string, lang string, source string")
    plain = expected(docs.toPandas())
    assert len(plain) > 1500
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain
    assert sorted(map(tuple, source_divergence(docs, block_sources=16, block_counts=400).collect())) == plain


def test_counts_beyond_64_bits_and_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
    few = spark.createDataFrame([("a b", "x", "s"), ("b c", "x", "t")], "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence(few).collect())) == [("x", "s", "pair", "t", 0, 1), ("x", "t", "pair", "s", 0, 1)]
