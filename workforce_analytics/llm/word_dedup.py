"""Removal of word sequences that an earlier document already holds.

The suffixes of all texts are split into groups by a prefix of variable length: first the few
words of an anchor, and for a group too large for memory the whole window.  A task builds the suffix
tree of its groups level by level, from prefixes of one word to prefixes of a whole window.  An
inner node at that depth whose leaves lie in several documents is a repeat, and neighbouring
repeats join into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from workforce_analytics.llm.arrow import slices, whole_groups
from workforce_analytics.llm.repeats import (
    GROUP_SLICES,
    RANGES,
    ROW,
    Measure,
    covered_runs,
    find_slices,
    found_ranges,
    keyed,
    mix,
    ranges_by_row,
    send_open,
    shared_slices,
    written,
)

ANCHOR_WORDS = 8
KEPT = "doc_id long, text string, removed array<struct<start:long,end:long>>, n_words long, n_removed long"

# Words a task remembers the hashes of; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


class Words:
    """A text as words: runs of anything but ASCII white space."""

    hashes = WordHashes()

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.joined: bytes | None = None

    def anchors(self) -> np.ndarray:
        words = np.fromiter(map(self.hashes.__getitem__, self.words), np.uint64, len(self.words))
        n = max(len(words) - ANCHOR_WORDS + 1, 0)
        out = np.zeros(n, np.uint64)
        for k in range(ANCHOR_WORDS):
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
        return mix(out)

    def content(self, start: int, end: int) -> bytes:
        if self.joined is None:
            self.joined = b" ".join(self.words)
            self.ends = np.cumsum(np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1) - 1
        return self.joined[int(self.ends[start - 1]) + 1 if start else 0 : int(self.ends[end - 1])]


def nodes_at_depth(codes: np.ndarray, depth: int) -> np.ndarray:
    """Number of the suffix-tree node that each suffix of ``codes`` reaches after ``depth`` symbols.

    Nodes at depth 2n are pairs of nodes at depth n; two suffixes get one number exactly if their
    first ``depth`` symbols are equal.
    """
    def pair(nodes: np.ndarray, step: int) -> np.ndarray:
        pairs = nodes[: len(nodes) - step] * np.int64(len(codes) + 1) + nodes[step:]
        return np.unique(pairs, return_inverse=True)[1]

    nodes, reached = np.unique(codes, return_inverse=True)[1], 1
    while reached * 2 <= depth:
        nodes, reached = pair(nodes, reached), reached * 2
    return pair(nodes, depth - reached) if reached < depth else nodes


def repeated_ranges(table: pa.Table, window: int) -> Iterator[tuple[int, int, int]]:
    """Row and word range of the windows in ``table`` that a document with a smaller id also has."""
    numbers: dict[bytes, int] = {}
    texts = [c.split(b" ") for c in table["content"].to_pylist()]
    codes = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = lengths - window + 1
    owner = np.repeat(np.arange(len(texts)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    node = nodes_at_depth(codes, window)[(np.cumsum(lengths) - lengths)[owner] + nth]
    doc = table["doc_id"].to_numpy()[owner]
    first = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, node, doc)
    hit = np.flatnonzero(first[node] < doc)
    if len(hit):
        begins = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)))
        last = np.append(begins[1:], len(hit)) - 1
        start = table["start"].to_numpy()[owner[hit]] + nth[hit]
        yield from zip(owner[hit[begins]].tolist(), start[begins].tolist(), (start[last] + window).tolist(), strict=True)


def drop_repeated_words(docs: DataFrame, window: int = 50, group_slices: int = GROUP_SLICES) -> DataFrame:
    """Remove from each ``text`` the words inside any ``window`` words that begin in an earlier document too.

    Earlier means a smaller ``doc_id``; windows are judged on the input.  Words are runs of anything
    but ASCII white space.  Returns ``doc_id``, ``text`` (the kept words, joined by spaces),
    ``removed`` (word ranges, the end excluded), ``n_words`` and ``n_removed``.

    A null or empty text has no words; texts shorter than a window stay whole; rows that share a doc_id
    do not remove words from each other, whether their texts are equal or not; rows without a doc_id stay whole and
    remove nothing elsewhere; other columns are ignored; an empty table gives no rows.
    """
    measure = Measure(window, ANCHOR_WORDS, Words)
    docs = keyed(docs)
    shared = shared_slices(written(find_slices(docs.where("doc_id IS NOT NULL"), measure)))
    contents, windows = send_open(docs, shared.where("doc_id = first_id AND variants > 1"), measure, group_slices)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            yield from found_ranges(table, repeated_ranges(table, window))

    end = F.col("start") + window
    whole = shared.where("doc_id > first_id").select(*ROW, "start", (end + F.col("windows") - 1).alias("end"))
    grouped = contents.repartition("anchor").sortWithinPartitions("anchor")
    trees = grouped.mapInArrow(compare, RANGES)
    nodes = windows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    single = windows.join(nodes, "digest").where("doc_id > first_id").select(*ROW, "start", end.alias("end"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            rows = []
            for doc_id, text, ranges in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "ranges")), strict=True):
                words = (text or "").encode().split()
                runs = covered_runs(*np.array([(r["start"], r["end"]) for r in ranges]).T) if ranges else []
                kept, at = [], 0
                for start, stop in [*runs, (len(words), 0)]:
                    kept += words[at:start]
                    at = stop
                spans = [{"start": a, "end": b} for a, b in runs]
                rows.append((doc_id, b" ".join(kept).decode(), spans, len(words), len(words) - len(kept)))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = (pa.int64(), pa.string(), spans_type, pa.int64(), pa.int64())
            arrays = [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text", "removed", "n_words", "n_removed"])

    return docs.join(ranges_by_row(whole, trees, single), ROW, "left").mapInArrow(cut, KEPT)
