"""Benchmark passages in training documents: rare n-gram seeds, then Smith-Waterman alignment.

An item's seeds are its word n-grams without common phrases, by their counts over the whole corpus.
Where a document holds a seed, the item is aligned with the words around it, which also
finds copies with words changed, dropped or added.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.llm.arrow import slices

HITS = "doc_id long, item_id long, score double, first_word long"

# Everything but letters and digits separates words; A-Z become a-z. Bytes of non-ASCII letters stay.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))

# The benchmark is held by every task, so its size is checked.
MAX_BENCHMARK_CHARS = 100_000_000

# Words of documents that are aligned at once.
ALIGNED_WORDS = 1_000_000


def words_of(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in pc.utf8_lower(texts).to_pylist():
        yield (text or "").encode().translate(WORD_BYTES).split()


class Benchmark:
    """Benchmark items as word numbers, with an index of their n-grams."""

    def __init__(self, items: list[tuple[int, str]], n: int):
        self.n = n
        self.ids = np.array([i for i, _ in items], np.int64)
        words = list(words_of(pa.array([t for _, t in items], pa.string())))
        self.numbers = {w: k for k, w in enumerate(sorted({w for item in words for w in item}), 1)}
        self.items = [np.array([self.numbers[w] for w in item], np.int32) for item in words]
        grams, item, place = [], [], []
        for k, codes in enumerate(self.items):
            own = self.grams(codes)
            grams.append(own)
            item.append(np.full(len(own), k))
            place.append(np.arange(len(own)))
        grams, item, place = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (grams, item, place))
        order = np.argsort(grams, kind="stable")
        self.gram, self.item, self.place = grams[order], item[order].astype(np.int64), place[order].astype(np.int64)

    def grams(self, codes: np.ndarray) -> np.ndarray:
        """A hash of the n words from each position; 0 where one is not a benchmark word."""
        if len(codes) < self.n:
            return np.empty(0, np.uint64)
        out = np.zeros(len(codes) - self.n + 1, np.uint64)
        known = np.ones(len(out), bool)
        for k in range(self.n):
            part = codes[k : k + len(out)]
            known &= part > 0
            out = (out ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return np.where(known, out, np.uint64(0))

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in a document that hold a benchmark n-gram, and where the n-gram's entries begin."""
        grams = self.grams(codes)
        places = np.flatnonzero(grams)
        at = np.searchsorted(self.gram, grams[places])
        hit = np.append(self.gram, np.uint64(0))[at] == grams[places]
        return places[hit], at[hit]

    def keep_rare(self, counts: dict[int, int], common: float) -> None:
        """Drop n-grams that the corpus holds more than ``common`` times and far more often than the item's others.

        The comparison within the item keeps the seeds of a passage that was itself copied very often.
        """
        often = np.array([counts.get(int(g), 0) for g in self.gram.view(np.int64)], np.int64)
        keep = often > 0
        for k in np.unique(self.item[often > common]):
            own = (self.item == k) & (often > 0)
            keep &= ~own | (often <= max(common, 10 * np.median(often[own])))
        self.gram, self.item, self.place = self.gram[keep], self.item[keep], self.place[keep]


def alignment_scores(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item with its window: 1 for a match, -1 for a change or gap."""
    best = np.zeros(len(items), np.int64)
    group: list[int] = []
    for k in sorted(range(len(items)), key=lambda k: len(windows[k])):
        if group and (len(group) + 1) * len(windows[k]) > ALIGNED_WORDS:
            best[group] = _align([items[g] for g in group], [windows[g] for g in group])
            group = []
        group.append(k)
    if group:
        best[group] = _align([items[g] for g in group], [windows[g] for g in group])
    return best


def _align(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    tall, wide = max(map(len, items)), max(map(len, windows))
    number = np.int16 if tall + wide < np.iinfo(np.int16).max else np.int32
    a, b = np.full((len(items), tall), -1, np.int32), np.full((len(items), wide), -2, np.int32)
    for k, (item, window) in enumerate(zip(items, windows, strict=True)):
        a[k, : len(item)], b[k, : len(window)] = item, window
    steps = np.arange(wide + 1, dtype=number)
    row = np.zeros((len(items), wide + 1), number)
    best = np.zeros(len(items), number)
    for i in range(tall):
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(b == a[:, i : i + 1], 1, -1).astype(number))
        row = np.maximum.accumulate(new + steps, axis=1) - steps  # gaps along the window cost 1 a word
        best = np.maximum(best, row.max(axis=1))
    return best


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, n: int = 4, min_score: float = 0.5, common_share: float = 0.001, min_words: int = 50
) -> DataFrame:
    """Find passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns one row per document and item that align: ``doc_id``, ``item_id``, ``score`` (the best
    alignment's score over the item's number of words, 1 for an exact copy, at least ``min_score`` unless ``min_words`` match)
    and ``first_word`` (where in the document the passage begins, in words).  ``n`` is the number of words per seed;
    n-grams in more than the share ``common_share`` of documents may count as common phrases.

    Words are compared without case and punctuation.  Items with fewer than ``n`` words, null ones
    included, cannot be told from chance and are never found; documents without text have no hits;
    repeated rows are searched each; other columns are ignored; empty tables give no rows.
    The benchmark is sent to every task, and refused beyond ``MAX_BENCHMARK_CHARS`` characters.
    """
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if chars > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {chars} characters; {MAX_BENCHMARK_CHARS} are allowed")
    rows = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    index = Benchmark(sorted((r[0], r[1] or "") for r in rows.collect()), n)
    context = docs.sparkSession.sparkContext
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shipped = context.broadcast(index)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        totals = np.zeros(len(known.gram), np.int64)
        documents = 0
        for batch in slices(batches, 1000):
            documents += batch.num_rows
            for words in words_of(batch["text"]):
                np.add.at(totals, known.find(known.encode(words))[1], 1)
        found = np.flatnonzero(totals)
        arrays = [pa.array(np.append(known.gram[found].view(np.int64), 0)), pa.array(np.append(totals[found], documents))]
        yield pa.RecordBatch.from_arrays(arrays, ["gram", "n"])

    # At most one row per n-gram of the benchmark, and under 0 the number of documents.
    counts = columns.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect()
    found = {r[0]: r[1] for r in counts}
    index.keep_rare(found, common_share * found.get(0, 0))
    seeded = context.broadcast(index)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = seeded.value
        for batch in slices(batches, 500):
            owner, item, first, windows = [], [], [], []
            for row, words in enumerate(words_of(batch["text"])):
                codes = known.encode(words)
                tried: set[tuple[int, int]] = set()
                for place, entry in zip(*known.find(codes), strict=True):
                    for entry in range(entry, np.searchsorted(known.gram, known.gram[entry], "right")):
                        k, start = int(known.item[entry]), int(place - known.place[entry])
                        size = len(known.items[k])
                        spare = size // 4 + 4
                        near = start // (spare // 2)
                        if any((k, near + d) in tried for d in (-1, 0, 1)):
                            continue
                        tried.add((k, near))
                        owner.append(row)
                        item.append(k)
                        first.append(max(start, 0))
                        windows.append(codes[max(start - spare, 0) : start + size + spare])
            if not item:
                continue
            matching = alignment_scores([known.items[k] for k in item], windows)
            scores = matching / [len(known.items[k]) for k in item]
            hits = pa.table(
                {
                    "doc_id": batch["doc_id"].take(pa.array(owner)),
                    "row": owner,
                    "item_id": known.ids[item],
                    "score": scores,
                    "first_word": np.array(first, np.int64),
                }
            )
            hits = hits.filter(pa.array((scores >= min_score) | (matching >= min_words))).sort_by([("score", "descending"), ("first_word", "ascending")])
            best = hits.group_by(["row", "item_id"], use_threads=False).aggregate([(c, "first") for c in ("doc_id", "score", "first_word")])
            best = best.select(["doc_id_first", "item_id", "score_first", "first_word_first"])
            yield from best.rename_columns([c.split()[0] for c in HITS.split(", ")]).to_batches()

    return columns.mapInArrow(align, HITS)
