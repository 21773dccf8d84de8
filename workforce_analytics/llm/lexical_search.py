"""Ranked search of many items' words in all documents, with the work that items share done once.

Items list their terms in one order, the most shared first.  Neighbouring terms that several items have become
a set, neighbouring sets become larger ones, and so on: a graph in which items share whatever they
have in common.  For a batch of documents every term's scores are worked out once, every set's are the sum
of its two parts, and an item adds up the few sets that it consists of.

All documents are scored; each task keeps only the best of every item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.llm.arrow import slices
from workforce_analytics.llm.top_scores import TopScores
from workforce_analytics.sources.workspace import ensure_checkpoint_dir

# Text of the items searched for in one pass over the documents.
BLOCK_BYTES = 16_000_000

# Numbers a task holds at once to score a batch of documents.
CELLS = 4_000_000

# ASCII letters and digits and everything beyond ASCII belong to terms, A-Z in lower case; the rest parts them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass
class SharedSets:
    """Items as sums of nodes.  The first nodes are the terms; each later one adds up two earlier ones."""

    vocabulary: dict[bytes, int]
    levels: list[tuple[np.ndarray, np.ndarray]]  # the two parts of the nodes of each level
    parts: np.ndarray  # nodes of all items in a row
    starts: np.ndarray  # where each item begins in them

    @property
    def n_nodes(self) -> int:
        return len(self.vocabulary) + sum(len(left) for left, _ in self.levels)


def share_sets(items: list[set[bytes]]) -> SharedSets:
    """Find sets of terms that items have in common; no item may be empty."""
    holders: dict[bytes, list[int]] = {}
    for i, item in enumerate(items):
        for term in item:
            holders.setdefault(term, []).append(i)
    # Terms of the same items come next to each other.
    ordered = sorted(holders, key=lambda t: (-len(holders[t]), holders[t], t))
    vocabulary = {term: i for i, term in enumerate(ordered)}
    rows = [sorted(map(vocabulary.__getitem__, item)) for item in items]
    levels, n_nodes = [], len(vocabulary)
    while True:
        counts = Counter(chain.from_iterable(map(pairwise, rows)))
        nodes: dict[tuple[int, int], int] = {}
        for i, row in enumerate(rows):
            joined, at = [], 0
            while at < len(row):
                pair = (row[at], row[at + 1]) if at + 1 < len(row) else None
                rival = counts[row[at + 1], row[at + 2]] if at + 2 < len(row) else 0
                if pair and counts[pair] > 1 and counts[pair] >= rival:
                    joined.append(nodes.setdefault(pair, n_nodes + len(nodes)))
                    at += 2
                else:
                    joined.append(row[at])
                    at += 1
            rows[i] = joined
        if not nodes:
            break
        left, right = np.array(list(nodes)).T
        levels.append((left, right))
        n_nodes += len(nodes)
    starts = np.cumsum([0, *map(len, rows)])[:-1]
    return SharedSets(vocabulary, levels, np.fromiter(chain.from_iterable(rows), np.int64), starts)


def occurrences(texts: list[str | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """How often each term occurs in each text (terms by texts), and the number of all terms per text."""
    words = list(map(terms, texts))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    missing = len(vocabulary)
    found = np.fromiter(map(vocabulary.get, chain.from_iterable(words), repeat(missing)), np.int64, lengths.sum())
    cells = np.bincount(found * len(texts) + np.repeat(np.arange(len(texts)), lengths), minlength=(missing + 1) * len(texts))
    return cells.reshape(missing + 1, len(texts))[:missing], lengths


def corpus_statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        totals = np.zeros(len(words) + 2, np.int64)
        for batch in slices(batches, max(1, CELLS // (len(words) + 1))):
            if batch.num_rows:
                times, lengths = occurrences(batch["text"].to_pylist(), words)
                totals += np.concatenate(((times > 0).sum(axis=1), [(lengths > 0).sum(), lengths.sum()]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["place", "total"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for place, total in docs.select("text").mapInArrow(count, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def item_scores(sets: SharedSets, weights: np.ndarray, times: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Scores of a batch of documents for every item (items by documents)."""
    scores = np.empty((sets.n_nodes, len(lengths)), np.int64)
    filled = len(times)
    scores[:filled] = weights[:, None] * (1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * lengths * n_docs // n_terms)))
    for left, right in sets.levels:
        np.add(scores[left], scores[right], out=scores[filled : filled + len(left)])
        filled += len(left)
    return np.add.reduceat(scores[sets.parts], sets.starts, axis=0)


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    """The best documents for items that fit into memory, or None if none of them has a term."""
    texts: dict[int | None, set[bytes]] = {}
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        texts.setdefault(item_id, set()).update(terms(text))
    item_ids = [i for i, found in texts.items() if found]
    if not item_ids:
        return None
    sets = share_sets([texts[i] for i in item_ids])
    n_docs, n_terms, holding = corpus_statistics(docs, sets.vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((sets, term_weights(n_docs, holding), pa.array(item_ids, pa.int64())))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, weights, names = shared.value
        best = TopScores(len(names), k, 1)
        for batch in slices(batches, max(1, CELLS // (sets.n_nodes + len(sets.parts)))):
            if batch.num_rows:
                times, lengths = occurrences(batch["text"].to_pylist(), sets.vocabulary)
                scores = item_scores(sets, weights, times, lengths, n_docs, max(n_terms, 1))
                best.add(np.arange(len(names)), scores, batch["doc_id"].to_numpy())
        columns = [names.take(pa.array(best.query)), pa.array(best.id), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score").checkpoint()


def search_items(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    A document's score adds up, over an item's different terms, the term's weight (the rarer, the higher) times
    its frequency in the document, damped, the more so in long documents.  All scores are integers.  Returns
    ``item_id``, ``rank`` (from 1; equal scores by smaller doc_id), ``doc_id`` and ``score`` (above 0).

    Items are searched for in blocks of about ``block_bytes`` of text, one pass over the documents each.

    Null and empty texts have no terms; rows without a doc_id take no part; repeated rows of a document
    each take a rank; rows that repeat an item_id are one item with the terms of all, also without
    an id; other columns are ignored; without items or documents there are no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = [_search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, filter(None, found), none)
