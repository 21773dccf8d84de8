"""Hard negatives against a brute-force search over small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforce_analytics.llm import hard_negatives as hn
from workforce_analytics.llm.top_scores import TopScores

SCHEMA = "vec_id long, embedding array<float>, label int, score string, near string"


def usable(row):
    vec_id, vector, label = row[:3]
    return None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector)


def brute_force(rows, is_anchor, positives=5, negatives=3):
    known = {r[0]: ([math.floor(256 * float(np.float32(x))) for x in r[1]], r[2]) for r in rows if usable(r)}
    found = set()
    for anchor, (vector, label) in known.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(map(int.__mul__, v, vector)), i) for i, (v, _) in known.items() if i != anchor)
        for positive_score, positive in [s for s in scores if known[s[1]][1] == label][:positives]:
            window = [s for s in scores if known[s[1]][1] != label and 50 * -positive_score <= 100 * -s[0] <= 95 * -positive_score]
            found |= {(anchor, positive, rank, i, -positive_score, -s) for rank, (s, i) in enumerate(window[:negatives], 1)}
    return found


def made_up_rows(seed, n=700, width=6):
    """Clusters, loose rows, copies, and rows that take no part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        spread = rng.choice([0.01, 0.1, 1.0])
        rows.append((i, [c + rng.gauss(0, spread) for c in rng.choice(centres)], rng.randrange(3), "x", "y"))
    rows += [(n + i, rows[7][1], i % 3, "x", "y") for i in range(90)]
    odd = [None, [0.0] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] * width, [-3.0] * width]
    return rows + [(2000 + i, vector, 1, "x", "y") for i, vector in enumerate(odd)] + [(3000, rows[0][1], None, "x", "y"), (None, rows[0][1], 1, "x", "y")]


@pytest.mark.parametrize("small", [False, True])
def test_negatives_match_brute_force(spark, monkeypatch, small):
    if small:  # many trees, parts and blocks
        for name, value in {"TREE_ROWS": 90, "LEAF_ROWS": 8, "GROUP_TREES": 2, "BLOCK_QUERIES": 40, "CELLS": 500}.items():
            monkeypatch.setattr(hn, name, value)
    rows = made_up_rows(5)
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0)


def test_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_tree_covers_and_parts_clusters():
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(20, 8))[rng.integers(0, 20, 3000)] * 300 + rng.normal(size=(3000, 8)))
    order, nodes = hn.grow_tree(points)
    sphere, _ = hn.on_sphere(points[order])
    assert sorted(order) == list(range(3000))
    assert len(nodes) > 20
    for node in nodes:
        away = hn.angles(sphere[node["start"] : node["stop"]] @ sphere[node["centre"]])
        assert away.max() <= node["radius"] + 1e-6
        assert node["start"] <= node["centre"] < node["stop"]


def test_top_scores_keep_the_smallest_ids_of_equal_scores():
    best = TopScores(2, 2, 1)
    best.add(np.array([0, 1]), np.array([[5, 5, 5], [0, 1, 0]]), np.array([9, 8, 7]))
    best.add(np.array([0]), np.array([[5, 4]]), np.array([3, 1]))
    assert list(zip(best.query, best.score, best.id, strict=True)) == [(0, 5, 3), (0, 5, 7), (1, 1, 8)]
