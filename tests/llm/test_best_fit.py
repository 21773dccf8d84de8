"""Best-fit packing: the ids come back whole, and bounds hold against the best packing of small cases."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
from corpus import overlapping_texts, with_odd_columns
from tokenizers import Tokenizer

from workforce_analytics.llm import best_fit, queries


@pytest.mark.parametrize("share", [best_fit.SHARE, 7])
def test_documents_come_back_from_their_sequences(spark, monkeypatch, share):
    monkeypatch.setattr(best_fit, "SHARE", share)
    rows = overlapping_texts(11) + [(80, "long " * 700), (80, "long " * 700), (None, "no id")]
    pieces = best_fit.pack_best_fit(with_odd_columns(spark, rows), queries.tokenizer_file(), 64).collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    expected = [(d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [0])) for d, t in rows]
    ends, documents = {}, {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
        assert p["length"] == len(p["tokens"]) // 4 and p["start"] == 64 * p["piece"]
        documents.setdefault(p["doc_id"], []).append((p["piece"], tuple(np.frombuffer(p["tokens"], "<u4").tolist())))
    assert max(ends.values()) <= 64
    for doc_id, whole in expected:
        own = documents[doc_id]
        copies = sum(d == doc_id for d, _ in expected)
        assert sorted(own) == sorted((i // 64, whole[i : i + 64]) for i in range(0, len(whole), 64) for _ in range(copies))
    bound = best_fit.sequences_needed(np.bincount([p["length"] for p in pieces], minlength=65))
    assert bound <= len(ends) <= bound + (5 if share == 7 else 1)


def test_no_documents(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), queries.tokenizer_file()).count() == 0


def fewest(lengths, room):
    """Sequences of the best packing, by trying all."""

    @cache
    def rest(left, free):
        if not left:
            return 0
        first, others = left[0], left[1:]
        into = {f for f in free if f >= first}
        least = 1 + rest(others, tuple(sorted((*free, room - first))))
        for f in into:
            remaining = list(free)
            remaining.remove(f)
            least = min(least, rest(others, tuple(sorted((*remaining, f - first)))))
        return least

    return rest(tuple(sorted(lengths, reverse=True)), ())


def test_bounds_never_exceed_the_best_packing():
    rng = random.Random(4)
    met = 0
    for _ in range(300):
        room = rng.randint(5, 24)
        lengths = [rng.randint(1, room) for _ in range(rng.randint(1, 8))]
        best, bound = fewest(lengths, room), best_fit.sequences_needed(np.bincount(lengths, minlength=room + 1))
        sequence, offset = best_fit.best_fit_decreasing(np.array(lengths), room)
        assert bound <= best <= sequence.max() + 1
        assert np.bincount(sequence, lengths).max() <= room
        met += bound == best
    assert met > 250


def test_only_shares_with_a_gap_give_up_all_sequences_with_room():
    assert best_fit.given_up(np.array([6, 6, 6]), np.array([0, 1, 2]), 10).tolist() == [True, False, False]
    assert best_fit.given_up(np.array([5, 5]), np.array([0, 1]), 10).tolist() == [True, True]
    assert best_fit.given_up(np.array([5, 5]), np.array([0, 0]), 10).tolist() == [False]
