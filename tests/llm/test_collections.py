"""Operators that compare or place all rows of a table, against brute force on made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import xxhash

from punctum.config import new_work_dir
from punctum.llm import attention, boilerplate, bpe, fingerprints, neighbours, shards
from punctum.llm.preferences import format_preferences
from punctum.llm.tables import components, stored, stored_meanwhile


def grouped(links, nodes):
    """The smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def shuffle_files(spark):
    return set(re.findall(r"shuffle_\d+_\d+", spark._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString(" ")))


def shuffle_files_left(spark, before):
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:  # Spark deletes them in the background
        time.sleep(0.1)
    return shuffle_files(spark) - before


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).repartition(3), "test")
    assert not shuffle_files_left(spark, before)
    assert rows.count() == 1000


def test_training_leaves_no_shuffle_files(spark):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = spark.createDataFrame([(f"ash elm oak {i % 7} " * 20,) for i in range(100)], "text string")
    before = shuffle_files(spark)
    attention.train(texts, vocabulary, share=4000, steps=2)
    assert not shuffle_files_left(spark, before)


def test_rows_stored_meanwhile_are_deleted(spark):
    folder = os.path.dirname(new_work_dir(spark, "test-meanwhile")).removeprefix("file:")
    before = os.listdir(folder)
    with stored_meanwhile(spark.range(1000), "test-meanwhile") as rows:
        assert rows.count() == 1000 and len(os.listdir(folder)) == len(before) + 1
    assert os.listdir(folder) == before


def test_components_match_union_find(spark):
    random.seed(1)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)]
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = grouped(links, {n for x in links if x[0] != x[1] for n in x})
    assert {r["node"]: r["component"] for r in found} == expected
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_brute_force(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "one", "One", "two words"]
    for _ in range(25):
        base = random.choices(words, k=300)
        texts += [" ".join(w if random.random() > 0.004 else "new" for w in base) for _ in range(random.choice([1, 2, 30]))]
    docs = spark.createDataFrame([(i, x, "f") for i, x in enumerate(texts)], "doc_id long, text string, fingerprint string")
    value = [plain_fingerprint(x) for x in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (value[i] ^ value[j]).bit_count() <= 3]
    expected = grouped(links, range(len(texts)))
    found = {r["doc_id"]: r for r in fingerprints.near_duplicate_groups(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(r["fingerprint"] == f"{value[i]:016x}" for i, r in found.items())
    kept = fingerprints.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_anchors_bring_all_close_fingerprints_together():
    flips = fingerprints._flips(2)
    assert [len(f) for f in flips] == [2] + [17] * 31  # codewords within two bits, with and without the home one's own bit
    assert all(len(set(f.tolist())) == len(f) for f in flips)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 24))
    rows = np.concatenate([base, *(base[:20] + rng.normal(scale=0.1, size=(20, 24)) for _ in range(4)), base[:5] * 3])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    data = [(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>, bucket string")
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    found = {r["vec_id"]: r for r in neighbours.near_duplicate_vectors(vectors).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert links.sum() >= 0.95 * (near.sum() - len(rows)) and (links <= near.sum(1) - 1).all()
    expected = grouped(zip(*np.nonzero(near)), range(len(rows)))
    assert np.mean([found[i]["component_id"] == expected[i] for i in expected]) > 0.95
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


def test_vectors_of_every_dimension_link(spark):
    rows = [(i, [1.0, float(i % 2), 0.5][:2 + i % 3 // 2]) for i in range(60)] + [(60, [3.0]), (61, [2.0]), (62, [-1.0])]
    found = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1))
    expected = {i: min(j for j, other in rows if other == own) for i, own in rows} | {61: 60}
    assert {r["vec_id"]: r["component_id"] for r in found.collect()} == expected


def test_shards_are_even_gapless_and_keep_groups_together(spark):
    random.seed(5)
    rows = [(i, random.randint(1, 500), "hot" if i % 3 == 0 else f"g{i // 4}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, size int, grp string")
    placed = shards.shard_by_size(docs, 8, "size", "grp").collect()
    assert len(placed) == 6000
    for s in range(8):
        own = [r for r in placed if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(x[1] for x in rows) / 8) <= 1000
    split = [g for g in {r["grp"] for r in placed} if len({r["shard"] for r in placed if r["grp"] == g}) > 1]
    assert len(split) <= 8
    assert shards.shard_by_size(docs.limit(0), 8, "size", "grp").count() == 0


def test_shared_lines_stay_in_one_document(spark):
    rows = [(i, f"own {i}\nshared by all\n\nsite {i % 3}", f"s{i % 10}") for i in range(60)]
    rows += [(100, None, "s1"), (101, "", "s1"), (102, "shared by all", None), (None, "shared by all", "s2")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, hash string")
    clean = boilerplate.remove_shared_lines(docs, min_sites=8)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    found = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert found[0].split("\n")[:2] == ["own 0", "shared by all"]
    assert found[7].split("\n")[:2] == ["own 7", ""] and found[100] is None and found[101] == found[102] == found[None] == ""
    assert boilerplate.remove_shared_lines(docs.limit(0)).count() == 0


def plain_removal(rows, min_sites):
    """Texts of (id, text, site) without the lines of ``min_sites`` sites, but for the first place of each."""
    sites, first = {}, {}
    for i, text, site in sorted(rows, key=lambda r: r[0]):
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r\v\f"):
                sites.setdefault(line, set()).update({site} - {None})
                first.setdefault(line, (i, pos))
    gone = {line for line, s in sites.items() if len(s) >= min_sites}
    return {i: None if text is None else "\n".join(x for pos, x in enumerate(text.split("\n")) if x not in gone or first[x] == (i, pos))
            for i, text, _ in rows}


def test_shared_lines_match_brute_force(spark):
    random.seed(11)
    lines = [f"line {i}" for i in range(60)] + ["", " ", "\t"]
    rows = [(i, "\n".join(random.choices(lines[i % 9:i % 9 + 40] + lines[-3:], k=random.randint(0, 12))), f"s{random.randrange(12)}") for i in range(150)]
    rows += [(500, None, "s1"), (501, "line 3\nline 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in boilerplate.remove_shared_lines(docs, min_sites=8).collect()}
    assert found == plain_removal(rows, 8) and found != {i: x for i, x, _ in rows}


def test_shared_lines_of_a_very_long_text(spark):
    long = [f"own {i}" if i % 2 else f"shared {i % 5000}" for i in range(100_000)]
    rows = [(100 + i, "\n".join(f"shared {k}" for k in range(0, 5000, 2)), f"s{i}") for i in range(8)] + [(200, "\n".join(long), "s9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in boilerplate.remove_shared_lines(docs, min_sites=8).collect()}
    assert found[200].split("\n") == long[1::2] and found[100] == rows[0][1] and found[101] == ""


def test_preferences_share_their_prompt(spark):
    # made-up conversations
    good = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"), (2, 0, None, None), (3, 0, "user", "alone")]
    bad = [(1, 0, "user", "hi"), (1, 1, "assistant", "go away"), (2, 0, None, None), (None, 0, "user", "x")]
    schema = "pair_id long, turn int, role string, text string"
    found = {r["pair_id"]: r for r in format_preferences(
        spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema)).collect()}
    assert set(found) == {1, 2}
    assert found[1]["prompt"] == "<|user|>\nhi<|end|>\n" and found[1]["prompt_turns"] == 1
    assert [(s.text, s.trained) for s in found[1]["chosen"]] == [
        ("<|assistant|>\nhello<|end|>\n", True), ("<|user|>\nbye<|end|>\n", False)]
    assert found[1]["rejected"][0].text == "<|assistant|>\ngo away<|end|>\n"
    assert found[2]["chosen"] == found[2]["rejected"] == []
