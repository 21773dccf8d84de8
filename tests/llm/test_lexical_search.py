"""Ranked search against plain scoring of every document for every item, on made-up texts."""

from __future__ import annotations

import math
import random
import re

import pytest
from corpus import overlapping_texts, sentence

from workforce_analytics.llm import lexical_search
from workforce_analytics.llm.lexical_search import search_items, share_sets

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k=10):
    texts = [(i, plain_terms(t)) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    holding = {}
    for _, found in texts:
        for term in set(found):
            holding[term] = holding.get(term, 0) + 1
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(plain_terms(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, found in texts:
            m = 10 + 90 * len(found) * n_docs // n_terms
            score = 0
            for term in terms & set(found):
                tf = found.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1) if s]
    return rows


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 300])
def test_ranking_matches_plain_scoring(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 3000)
    rng = random.Random(1)
    docs = overlapping_texts(3) + [(500 + i, "Hot PAGE w1") for i in range(30)] + [(700, "É é_É3 w1-w2\x7fw3"), (None, "w1 w2"), (701, "w5 " * 5000)]
    shared = sentence(rng, 8)
    items = [(i, " ".join(rng.sample(shared, 5) + sentence(rng, rng.randrange(9)))) for i in range(25)]
    items += [(90, "hot"), (91, None), (92, ""), (93, "nowhere"), (94, "É é"), (94, "w3"), (None, "w7, W8")]
    got = search_items(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string"), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_search(docs, items), key=str)


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b")]))
    assert search_items(none, one.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert search_items(one, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_items_share_sets():
    items = [{b"a", b"b", b"c", b"x"}, {b"a", b"b", b"c", b"y"}, {b"a", b"b", b"c"}, {b"z"}]
    sets = share_sets(items)
    holds = [{word} for word in sets.vocabulary]
    for left, right in sets.levels:
        holds += [holds[a] | holds[b] for a, b in zip(left, right, strict=True)]
    ends = [*sets.starts[1:], len(sets.parts)]
    assert [set().union(*(holds[p] for p in sets.parts[a:b])) for a, b in zip(sets.starts, ends, strict=True)] == items
    assert len(sets.parts) == 6  # the three common terms are added up once
