"""Suffix order against Python's sort, also where hashes deceive."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from workforce_analytics.llm import byte_dedup, suffix_sort


def random_bytes(seed: int, letters: str, n: int = 1500) -> bytes:
    rng = random.Random(seed)
    raw = "".join(rng.choices(letters, k=n)).encode()
    return raw + raw[100:500] + raw[:300]


@pytest.mark.parametrize("merged", [50, 100_000])
@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_suffixes_are_in_alphabetical_order(monkeypatch, letters, merged):
    monkeypatch.setattr(suffix_sort, "MERGED", merged)
    raw = random_bytes(1, letters)
    places = np.arange(len(raw) - 60 + 1)
    suffixes = suffix_sort.Suffixes(raw, 60)
    order = suffixes.sort(places)
    begins = [raw[at : at + 60] for at in order.tolist()]
    assert begins == sorted(begins)
    assert sorted(order.tolist()) == places.tolist()
    shared = suffixes.common(order[:-1], order[1:])
    assert suffixes.verified(order, shared)
    if letters != "a":
        assert not suffixes.verified(order[::-1], shared[::-1])
        assert not suffixes.verified(order, np.minimum(shared + 1, 60))


def test_common_extension():
    raw = b"abcdefgh" + b"abcdxfgh" + b"abcdefgh"
    suffixes = suffix_sort.Suffixes(raw, 8)
    assert suffixes.common(np.array([0, 0, 0]), np.array([8, 16, 1])).tolist() == [4, 8, 0]


@pytest.mark.parametrize("deceived", [False, True])
def test_repeats_are_found_where_hashes_deceive(monkeypatch, deceived):
    if deceived:  # with powers of one, bytes in any order have the same hash
        monkeypatch.setattr(suffix_sort, "powers", lambda n: np.ones((2, n), np.uint64))
    texts = [random_bytes(seed, "ab", 200) for seed in (3, 3, 4)] + [b"ab" * 40, b"ba" * 40]
    window = 50
    columns = {"doc_id": range(len(texts)), "anchor": [7] * len(texts), "start": [0, 10, 0, 0, 5], "content": texts}
    table = pa.table({name: list(values) for name, values in columns.items()})
    found = {
        (doc, at)
        for doc, start, end in byte_dedup.repeated_ranges(table, window)
        for at in range(start - columns["start"][doc], end - columns["start"][doc] - window + 1)
    }
    begins = [(doc, at, text[at : at + window]) for doc, text in enumerate(texts) for at in range(len(text) - window + 1)]
    windows = [b for _, _, b in begins]
    assert found == {(doc, at) for doc, at, b in begins if windows.count(b) > 1}
