"""SimHash fingerprints, links and components against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash
from corpus import overlapping_texts, with_odd_columns

from workforce_analytics.llm.components import connected_components
from workforce_analytics.llm.simhash import block_masks, fingerprint, fingerprint_links, local_components, near_duplicates


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(prints, radius):
    roots = {k: k for k in prints}

    def root(k):
        while roots[k] != k:
            k = roots[k]
        return k

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((root(a), root(b)))
                roots[high] = low
    return {k: root(k) for k in keys}


def scattered_prints(seed, n):
    """Fingerprints with many others one to three bits away."""
    rng = random.Random(seed)
    out = [rng.getrandbits(64) for _ in range(n // 10)] + [0, (1 << 64) - 1]
    while len(out) < n:
        changed = rng.choice(out)
        for _ in range(rng.randrange(1, 4)):
            changed ^= 1 << rng.randrange(64)
        out.append(changed)
    return sorted(set(out))


def test_fingerprints_and_groups(spark):
    rows = overlapping_texts(4)
    got = {r["doc_id"]: r for r in near_duplicates(with_odd_columns(spark, rows), 3, 2).collect()}
    prints = {d: brute_fingerprint(t) for d, t in rows}
    assert {d: r["fingerprint"] % (1 << 64) for d, r in got.items()} == prints
    assert {d: r["component_id"] for d, r in got.items()} == brute_components(prints, 2)


def test_long_text_keeps_exact_votes():
    text = " ".join(f"w{i * i % 701}" for i in range(3000))
    assert fingerprint(text, 3) == brute_fingerprint(text)


def test_links_connect_what_brute_force_connects(spark):
    for radius in (1, 2, 3):
        prints = dict(enumerate(scattered_prints(radius, 600)))
        rows = [(k, int(np.uint64(p).view(np.int64))) for k, p in prints.items()]
        links = fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"), radius)
        found = {r["node"]: r["component"] for r in connected_components(links).collect()}
        assert {k: found.get(k, k) for k in prints} == brute_components(prints, radius)


def test_local_components_with_all_bits_free():
    prints = scattered_prints(9, 300)
    roots = local_components(np.array(prints, np.uint64), (1 << 64) - 1, 2)
    assert dict(enumerate(roots.tolist())) == brute_components(dict(enumerate(prints)), 2)


def test_masks_cover_all_close_pairs():
    rng = random.Random(3)
    for _ in range(300):
        difference = sum(1 << b for b in rng.sample(range(64), 2))
        assert any(difference & mask == 0 for mask in block_masks(2))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(5, 60)] + [(100, 90), (100, 95)]
    random.Random(1).shuffle(chain)
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert Counter(r["component"] for r in got) == {5: 55, 90: 2}  # without 5 and 90 themselves


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
