"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``radius`` bits of each other are linked.  The 64 bits are cut into
``radius + 3`` blocks; two linked fingerprints agree on at least three of them, so each triple of
blocks is a key that brings candidates together.  Inside such a bucket the remaining bits are stored as
vertical planes (one long integer per bit position, one lane per fingerprint).  The distances from
one fingerprint to all others are then counted at once with carry-save adders, and a search stops
as soon as every lane is beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from workforce_analytics.llm.arrow import run_starts, slices, whole_groups
from workforce_analytics.llm.components import connected_components
from workforce_analytics.sources.workspace import ensure_checkpoint_dir

LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """64-bit integer with a bit set where over half of the hashes have it."""
    votes = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 255):  # eight one-byte counters share a word
        part = hashes[start : start + 255]
        for shift in range(8):
            votes[shift] += np.frombuffer(((part >> np.uint64(shift)) & LANES).sum(dtype=np.uint64).tobytes(), np.uint8)
    bits = votes.T.ravel() * 2 > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False))
    return majority_bits(np.fromiter(map(xxh64_intdigest, parts, repeat(42)), np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document's whole text."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(sign, "doc_id long, fingerprint long")


def block_masks(radius: int) -> list[int]:
    """Masks of three blocks each; fingerprints within the radius agree under at least one."""
    edges = np.linspace(0, 64, radius + 4).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def local_components(prints: np.ndarray, free: int, radius: int) -> np.ndarray:
    """For each fingerprint of a bucket, the position of the first one it is connected to.

    ``free`` masks the bits that can differ within the bucket.
    """
    n = len(prints)
    places = [k for k in range(64) if free >> k & 1]
    bits = (prints[None, :] >> np.array(places, np.uint64)[:, None]) & np.uint64(1)
    planes = [int.from_bytes(row.tobytes(), "little") for row in np.packbits(bits.astype(bool), axis=1, bitorder="little")]
    everyone = (1 << n) - 1
    width = radius.bit_length()
    spare = (1 << width) - 1 - radius  # counters start here, so they overflow just beyond the radius
    roots = np.zeros(n, np.int64)
    unseen = everyone
    while unseen:
        root = (unseen & -unseen).bit_length() - 1
        queue = [root]
        unseen &= unseen - 1
        roots[root] = root
        while queue and unseen:
            at = queue.pop()
            counters = [everyone if spare >> k & 1 else 0 for k in range(width)]
            beyond = everyone ^ unseen
            for plane in planes:
                carry = plane ^ everyone if plane >> at & 1 else plane
                for k in range(width):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                beyond |= carry
                if beyond == everyone:
                    break
            near = beyond ^ everyone
            unseen &= ~near
            if near:
                lanes = np.frombuffer(near.to_bytes(n // 8 + 1, "little"), np.uint8)
                found = np.flatnonzero(np.unpackbits(lanes, bitorder="little")[:n])
                roots[found] = root
                queue.extend(found.tolist())
    return roots


def fingerprint_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``radius`` bits.

    ``nodes`` has one row per distinct ``fingerprint`` with its ``node`` id.  A bucket of n
    fingerprints gives at most n - 1 links, whatever number of its pairs is close.
    """
    masks = block_masks(radius)
    signed = [int(np.uint64(m).view(np.int64)) for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            starts = np.append(run_starts(table["key"]), table.num_rows)
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            node, which = table["node"].to_numpy(), table["mask"].to_numpy()
            a, b = [], []
            for i in np.flatnonzero(np.diff(starts) > 1):
                rows = slice(starts[i], starts[i + 1])
                for mask in np.unique(which[rows]):  # two masks share a key only if their hashes collide
                    own = np.flatnonzero(which[rows] == mask) + starts[i]
                    roots = local_components(prints[own], ~masks[mask] & (1 << 64) - 1, radius)
                    linked = roots != np.arange(len(own))
                    a.append(node[own[linked]])
                    b.append(node[own[roots[linked]]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return (
        nodes.select("node", "fingerprint", F.posexplode(keys).alias("mask", "key"))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints differ in at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``: the smallest doc_id
    reachable over links, its own included.  ``shingle`` is the number of words per shingle.

    Texts without words (null, empty, only white space) have fingerprint 0 and are linked to each
    other; repeated doc_ids keep one row each; other columns are ignored; an empty table gives no
    rows.  Copies share a fingerprint and are compared once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(fingerprint_links(nodes, radius))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
