"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np

from punctum.llm import negatives


def brute_force(rows):
    usable = [(i, label, [math.floor(256 * x) for x in v], anchor) for i, v, label, anchor in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for me, (i, label, v, anchor) in enumerate(usable):
        if not anchor:
            continue
        score = [(-sum(a * b for a, b in zip(v, w)), j, other) for at, (j, other, w, _) in enumerate(usable) if at != me]
        for s, j, _ in sorted((x for x in score if x[2] == label), key=lambda x: x[:2])[:5]:
            window = sorted((n, k) for n, k, other in score if other != label and 50 * -s <= 100 * -n <= 95 * -s)
            found += [(i, j, rank, k, -s, -n) for rank, (n, k) in enumerate(window[:3], 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=(12, 10))
    rows = [(i, (centre[i % 12] + rng.normal(scale=0.4, size=10)).tolist(), int(rng.integers(4)), i % 9 == 0) for i in range(1400)]
    rows += [(2000 + i, rows[0][1], i % 2, i % 50 == 0) for i in range(700)]  # many equal vectors, so many ties
    rows += [rows[18], rows[18], (3000, None, 1, True), (3001, [], 1, True), (3002, [1.0, 2.0], 1, True), (3003, [float("nan")] * 10, 1, True),
             (3004, [None] * 10, 1, True), (3005, [1.0] * 10, None, True), (None, [1.0] * 10, 1, True), (3006, [0.0] * 10, 1, None),
             (3007, [-1e200] + [0.0] * 9, None, True)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row boolean").repartition(5)
    found = negatives.hard_negatives(vectors, "row")
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    assert negatives.hard_negatives(vectors.limit(0), "row").collect() == []
    assert negatives.hard_negatives(vectors.where("vec_id = 0"), "row").collect() == []


def test_large_components_stay_exact(spark):
    rows = [(i, [1000.0 * i, 7.0 + i], i % 2, True) for i in range(1, 40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, anchor boolean")
    assert sorted(map(tuple, negatives.hard_negatives(vectors, "anchor").collect())) == brute_force(rows)


def test_neighbours_on_the_curve_touch():
    for bits, axes in ((3, 2), (2, 3), (1, 5)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        order = np.argsort(np.array(negatives.hilbert_keys(points, bits), dtype=object))
        assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()
