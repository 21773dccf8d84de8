"""Repeated windows across documents: what substring deduplication of words and of bytes shares.

A window is a fixed number of consecutive symbols (words or bytes).  Sending every window of a
corpus anywhere would multiply it, so each window is assigned to an anchor: the short run
of symbols inside it with the smallest hash.  Equal windows have equal anchors.  Neighbouring
windows with the same anchor form a slice, the unit that is counted and compared:

- a slice that occurs once and shares its anchor with no other needs no further look;
- a slice that occurs again is settled by its hash;
- slices that share an anchor but differ are *open*: one copy of each is sent on and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from workforce_analytics.llm.arrow import slices
from workforce_analytics.sources.workspace import work_path

SLICES = "doc_id long, text_hash long, anchor long, content_hash long, start long, windows long"

# What a row is found by again: several rows may share a doc_id, and those with the same text are treated alike.
ROW = ["doc_id", "text_hash"]

RANGES = "doc_id long, text_hash long, start long, end long"

# Open slices of one anchor that a task compares in memory; beyond that their windows are counted by hash.
GROUP_SLICES = 50_000


class Symbols(Protocol):
    """A text as symbols."""

    def anchors(self) -> np.ndarray:
        """Hash of the run of symbols that begins at each position."""

    def content(self, start: int, end: int) -> bytes:
        """The symbols from ``start`` to ``end`` as bytes, the same for equal symbols only."""


class Measure(NamedTuple):
    """How texts are read: symbols per window and per anchor, and the reader."""

    window: int
    anchor: int
    read: Callable[[str | None], Symbols]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def slice_bounds(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of each slice's anchor, and its first window; windows span ``width`` anchor positions.

    The smallest of each ``width`` neighbours is found from running minima to both ends of blocks
    that are ``width`` long; the leftmost one wins a tie.
    """
    n = len(hashes) - width + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = np.uint64(width.bit_length())
    blocks = -(-len(hashes) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(hashes)] = hashes >> bits << bits
    padded = padded.reshape(blocks, width) | np.arange(width, dtype=np.uint64)
    to_right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    from_left = np.minimum.accumulate(padded, axis=1).ravel()[width - 1 : width - 1 + n]
    window = np.arange(n)
    left = to_right >> bits <= from_left >> bits
    low = (np.uint64(1) << bits) - np.uint64(1)
    at = np.where(left, window // width, (window + width - 1) // width) * width
    at += (np.where(left, to_right, from_left) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first], first


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the hash that tells rows with one doc_id apart."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def find_slices(docs: DataFrame, measure: Measure) -> DataFrame:
    """All slices of ``docs`` (see :func:`keyed`, no doc_id missing): anchor hash, content hash, first window, number of windows."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            parts = []
            for doc_id, text_hash, text in zip(*(batch[c].to_pylist() for c in (*ROW, "text")), strict=True):
                symbols = measure.read(text)
                hashes = symbols.anchors()
                at, first = slice_bounds(hashes, measure.window - measure.anchor + 1)
                if not len(at):
                    continue
                windows = np.diff(first, append=len(hashes) - measure.window + measure.anchor)
                ends = first + windows - 1 + measure.window
                contents = [xxh3_64_intdigest(symbols.content(a, b)) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
                columns = hashes[at].view(np.int64), np.array(contents, np.uint64).view(np.int64), first, windows
                parts.append((np.full(len(at), doc_id), np.full(len(at), text_hash), *columns))
            if parts:
                arrays = [pa.array(np.concatenate(column)) for column in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in SLICES.split(", ")])

    return docs.mapInArrow(find, SLICES)


def written(frame: DataFrame) -> DataFrame:
    """``frame`` as a compressed table in the shared work folder, which survives lost executors."""
    path = work_path(frame.sparkSession, "slices")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shared_slices(found: DataFrame) -> DataFrame:
    """Slices whose anchor occurs more than once.

    Adds ``copies`` and ``first_id`` (smallest doc_id) of equal slices, and ``variants``: the number of
    different slices with the anchor.  Most anchors occur once and are left out before anything else
    moves.  The counts are written before they are joined, so that Spark can split an anchor with very many slices.
    """
    recurring = written(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = written(found.join(recurring, "anchor"))
    distinct = shared.groupBy("anchor", "content_hash").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    distinct = written(distinct)
    variants = written(distinct.groupBy("anchor").agg(F.count("*").alias("variants")))
    return written(shared.join(distinct, ["anchor", "content_hash"]).join(variants, "anchor"))


def send_open(docs: DataFrame, open_slices: DataFrame, measure: Measure, group_slices: int) -> tuple[DataFrame, DataFrame]:
    """What is compared: contents of the open slices, and windows by hash for anchors with too many of them.

    The first frame has ``doc_id``, ``text_hash``, ``anchor``, ``start`` and ``content``; the second ``doc_id``,
    ``text_hash``, ``start`` and ``digest``, one row per window.
    """
    whole = F.col("variants") > group_slices
    wanted = open_slices.groupBy(*ROW).agg(F.collect_set(F.struct("anchor", "start", "windows", whole.alias("whole"))).alias("wanted"))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            rows = []
            for doc_id, text_hash, text, places in zip(*(batch[c].to_pylist() for c in (*ROW, "text", "wanted")), strict=True):
                symbols = measure.read(text)
                for place in places:
                    start, end = place["start"], place["start"] + place["windows"] - 1 + measure.window
                    if place["whole"]:
                        for at in range(start, start + place["windows"]):
                            rows.append((doc_id, text_hash, None, at, xxh3_128_digest(symbols.content(at, at + measure.window))))
                    else:
                        rows.append((doc_id, text_hash, place["anchor"], start, symbols.content(start, end)))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [*ROW, "anchor", "start", "content"])

    sent = docs.join(wanted, ROW).mapInArrow(send, "doc_id long, text_hash long, anchor long, start long, content binary")
    sent = written(sent)
    return sent.where("anchor IS NOT NULL"), sent.where("anchor IS NULL").select(*ROW, "start", F.col("content").alias("digest"))


def found_ranges(table: pa.Table, ranges: Iterable[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Ranges, each with its row in ``table``, as batches of :data:`RANGES`."""
    found = np.array(list(ranges), np.int64).reshape(-1, 3)
    if len(found):
        rows = table.select(ROW).take(pa.array(found[:, 0]))
        yield from rows.append_column("start", pa.array(found[:, 1])).append_column("end", pa.array(found[:, 2])).to_batches()


def ranges_by_row(*removed: DataFrame) -> DataFrame:
    """All ranges of a row as one list, ``ranges``."""
    return reduce(DataFrame.union, removed).groupBy(*ROW).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def covered_runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of ranges, as ranges that neither touch nor overlap."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), strict=True))
