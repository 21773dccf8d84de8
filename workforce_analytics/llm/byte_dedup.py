"""Removal of byte sequences that occur more than once in a corpus.

Suffixes are sorted alphabetically with hashed comparisons (see ``suffix_sort``), so those that begin
alike end up side by side.  Since a hash can deceive, the order is verified on the bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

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
from workforce_analytics.llm.suffix_sort import Suffixes, hashes_of_runs

ANCHOR_BYTES = 48
KEPT = "doc_id long, content binary, removed array<struct<start:long,end:long>>, n_bytes long"

class Bytes:
    """A text as UTF-8 bytes."""

    def __init__(self, text: str | None):
        self.raw = (text or "").encode()

    def anchors(self) -> np.ndarray:
        if len(self.raw) < ANCHOR_BYTES:
            return np.empty(0, np.uint64)
        return mix(hashes_of_runs(np.frombuffer(self.raw, np.uint8), ANCHOR_BYTES))

    def content(self, start: int, end: int) -> bytes:
        return self.raw[start:end]


def repeated_ranges(table: pa.Table, window: int) -> Iterator[tuple[int, int, int]]:
    """Row and byte range of the windows that occur more than once in ``table``."""
    contents = table["content"].to_pylist()
    raw = b"".join(contents)
    lengths = np.fromiter(map(len, contents), np.int64, len(contents))
    windows = lengths - window + 1
    owner = np.repeat(np.arange(len(contents)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = (np.cumsum(lengths) - lengths)[owner] + nth
    suffixes = Suffixes(raw, window)
    ordered = suffixes.sort(place)
    shared = suffixes.common(ordered[:-1], ordered[1:])
    if suffixes.verified(ordered, shared):
        repeated = np.zeros(len(raw), bool)
        repeated[ordered[:-1][shared == window]] = True
        repeated[ordered[1:][shared == window]] = True
        hit = np.flatnonzero(repeated[place])
    else:  # a hash deceived, so every suffix is looked up by a longer one
        digests = [xxh3_128_digest(raw[at : at + window]) for at in place.tolist()]
        often = Counter(digests)
        hit = np.array([k for k, digest in enumerate(digests) if often[digest] > 1], np.int64)
    if len(hit):
        begins = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)))
        last = hit[np.append(begins[1:], len(hit)) - 1]
        start = table["start"].to_numpy()[owner] + nth
        yield from zip(owner[last].tolist(), start[hit[begins]].tolist(), (start[last] + window).tolist(), strict=True)


def drop_repeated_bytes(docs: DataFrame, window: int = 400, group_slices: int = GROUP_SLICES) -> DataFrame:
    """Remove from each ``text`` the bytes inside any ``window`` bytes that also begin anywhere else.

    Anywhere includes the same document, overlaps too; strings never cross documents and are judged
    on the input.  Returns ``doc_id``, ``content`` (the remaining bytes, which need not be valid
    UTF-8), ``removed`` (maximal byte ranges, the end excluded) and ``n_bytes``.

    A null text is empty; texts shorter than a window stay whole; repeated rows are copies of each
    other and lose what they share, also if they share their doc_id or have none; other columns are ignored; an
    empty table gives no rows.
    """
    measure = Measure(window, ANCHOR_BYTES, Bytes)
    # A missing doc_id counts as 0 here: rows are also told apart by their texts, and equal texts lose the same.
    docs = keyed(docs).withColumn("given_id", F.col("doc_id")).fillna(0, "doc_id")
    shared = shared_slices(written(find_slices(docs, measure)))
    contents, windows = send_open(docs, shared.where("doc_id = first_id AND variants > 1"), measure, group_slices)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(slices(batches, 250), "anchor"):
            yield from found_ranges(table, repeated_ranges(table, window))

    end = F.col("start") + window
    whole = shared.where("copies > 1").select(*ROW, "start", (end + F.col("windows") - 1).alias("end"))
    grouped = contents.repartition("anchor").sortWithinPartitions("anchor")
    sorted_out = grouped.mapInArrow(compare, RANGES)
    often = windows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    single = windows.join(often, "digest").select(*ROW, "start", end.alias("end"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            rows = []
            for doc_id, text, ranges in zip(*(batch[c].to_pylist() for c in ("given_id", "text", "ranges")), strict=True):
                raw = (text or "").encode()
                runs = covered_runs(*np.array([(r["start"], r["end"]) for r in ranges]).T) if ranges else []
                edges = [0, *(edge for run in runs for edge in run), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, kept, [{"start": a, "end": b} for a, b in runs], len(raw)))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = (pa.int64(), pa.binary(), spans_type, pa.int64())
            arrays = [pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "content", "removed", "n_bytes"])

    return docs.join(ranges_by_row(whole, sorted_out, single), ROW, "left").mapInArrow(cut, KEPT)
