"""Substring deduplication against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus import overlapping_texts, with_odd_columns

from workforce_analytics.llm.byte_dedup import drop_repeated_bytes
from workforce_analytics.llm.repeats import covered_runs, slice_bounds
from workforce_analytics.llm.word_dedup import drop_repeated_words, nodes_at_depth


def brute_words(rows, window):
    words = {d: (t or "").encode().split() for d, t in rows}
    first = {}
    for d in sorted(words):
        for s in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][s : s + window]), d)
    out = {}
    for d, own in words.items():
        gone = {s + k for s in range(len(own) - window + 1) if first[tuple(own[s : s + window])] < d for k in range(window)}
        out[d] = (b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), len(own), len(gone))
    return out


def brute_bytes(rows, window):
    raw = {d: (t or "").encode() for d, t in rows}
    seen = {}
    for own in raw.values():
        for s in range(len(own) - window + 1):
            seen[own[s : s + window]] = seen.get(own[s : s + window], 0) + 1
    out = {}
    for d, own in raw.items():
        gone = {s + k for s in range(len(own) - window + 1) if seen[own[s : s + window]] > 1 for k in range(window)}
        out[d] = (bytes(b for k, b in enumerate(own) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    return out


@pytest.mark.parametrize("group_slices", [50_000, 0])  # compared in memory, or by the hash of whole windows
@pytest.mark.parametrize("seed", [1, 2])
def test_words_match_brute_force(spark, seed, group_slices):
    rows = overlapping_texts(seed)
    got = drop_repeated_words(with_odd_columns(spark, rows), window=14, group_slices=group_slices).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == brute_words(rows, 14)
    assert len(got) == len(rows)
    assert any(r["n_removed"] for r in got)


@pytest.mark.parametrize("group_slices", [50_000, 0])
@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_match_brute_force(spark, seed, group_slices):
    rows = overlapping_texts(seed)
    got = drop_repeated_bytes(with_odd_columns(spark, rows), window=70, group_slices=group_slices).collect()
    found = {r["doc_id"]: (bytes(r["content"]), r["n_bytes"] - len(r["content"]), len(r["removed"])) for r in got}
    assert found == brute_bytes(rows, 70)
    assert any(r["removed"] for r in got)


@pytest.mark.parametrize("group_slices", [50_000, 0])
def test_rows_that_share_a_doc_id_or_have_none(spark, group_slices):
    texts = [t for _, t in overlapping_texts(5, 30)]
    ids = [None if k % 7 == 0 else k // 3 for k in range(len(texts))]
    rows = list(zip(ids, texts, strict=True)) + [(2, texts[7]), (2, texts[7]), (None, texts[8]), (None, texts[8])]
    docs = with_odd_columns(spark, rows)
    first = {}
    split = [(d, (t or "").encode().split()) for d, t in rows]
    for d, words in split:
        for s in range(len(words) - 13 if d is not None else 0):
            first[tuple(words[s : s + 14])] = min(d, first.get(tuple(words[s : s + 14]), d))
    expected = []
    for d, words in split:
        starts = [s for s in range(len(words) - 13) if d is not None and first[tuple(words[s : s + 14])] < d]
        gone = {s + k for s in starts for k in range(14)}
        expected.append((str(d), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    got = drop_repeated_words(docs, window=14, group_slices=group_slices).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted(expected)
    left = brute_bytes(list(enumerate(t for _, t in rows)), 70)
    got = drop_repeated_bytes(docs, window=70, group_slices=group_slices).collect()
    assert sorted((str(r["doc_id"]), bytes(r["content"])) for r in got) == sorted((str(d), left[k][0]) for k, (d, _) in enumerate(rows))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_words(none).count() == 0
    assert drop_repeated_bytes(none).count() == 0


def test_every_window_has_the_leftmost_smallest_anchor():
    hashes = np.random.default_rng(5).integers(0, 50, 500).astype(np.uint64) << np.uint64(40)
    at, first = slice_bounds(hashes, 11)
    owner = np.repeat(at, np.diff(first, append=len(hashes) - 10))
    assert owner.tolist() == [s + int(np.argmin(hashes[s : s + 11])) for s in range(len(hashes) - 10)]


@pytest.mark.parametrize("depth", [1, 2, 3, 7, 8, 13])
def test_suffixes_share_a_node_exactly_if_they_begin_alike(depth):
    rng = random.Random(depth)
    codes = np.array([rng.randrange(2) for _ in range(300)])
    nodes = nodes_at_depth(codes, depth)
    begins = [tuple(codes[s : s + depth]) for s in range(len(codes) - depth + 1)]
    assert len(nodes) == len(begins)
    assert len(set(zip(nodes.tolist(), begins, strict=True))) == len(set(begins)) == len(set(nodes.tolist()))


def test_ranges_that_touch_are_one_run():
    assert covered_runs(np.array([5, 0, 9, 2]), np.array([7, 3, 12, 5])) == [(0, 7), (9, 12)]
