"""Exact deduplication of documents through an extendible-hash index kept in shared files.

A text's key is a 64-bit hash.  The top bits of a key choose a slot of the directory, and the
directory points each slot to a bucket.  A bucket with too many entries is split by one more bit,
and the directory doubles when a bucket needs more bits than it has, so every bucket is a key range
small enough for the task that owns it.  Different texts with one key are entries of one chain;
they are told apart by comparing their bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.sources.workspace import work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The directory never has more than 2 ** MAX_DEPTH slots; it is the only part the Spark driver holds.
MAX_DEPTH = 16


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def text_key(text: Column) -> Column:
    """Hash key of a text: equal for texts that differ in case only."""
    return F.xxhash64(F.lower(text))


def slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def directory(entries_by_slot: dict[int, int], bucket_entries: int) -> list[tuple[int, int, int]]:
    """Slots with their bucket (its first slot) and the bucket's depth in bits.

    Buckets are halved until each has at most ``bucket_entries`` entries or covers a single slot.
    """
    counts = np.zeros(1 << MAX_DEPTH, np.int64)
    counts[list(entries_by_slot)] = list(entries_by_slot.values())
    bucket = np.zeros_like(counts)
    depth = np.zeros_like(counts)
    overfull = np.ones(len(counts), bool)
    for bits in range(MAX_DEPTH + 1):
        width = len(counts) >> bits
        bucket[overfull] = np.flatnonzero(overfull) // width * width
        depth[overfull] = bits
        overfull &= np.repeat(counts.reshape(-1, width).sum(axis=1) > bucket_entries, width)
        if not overfull.any():
            break
    return [(s, int(bucket[s]), int(depth[s])) for s in sorted(entries_by_slot)]


def build_index(docs: DataFrame, folder: str, bucket_entries: int = 1_000_000) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) below ``folder`` and return it.

    One entry per distinct text: ``key``, ``digest`` (SHA-256, hex), ``keep_id`` (largest doc_id),
    ``group_size``, ``bucket``, ``depth``.  Copies are counted before anything is shuffled, so a
    text that fills a third of the table costs one row per task.
    """
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    entries = (
        docs.select("doc_id", text.alias("text"))
        .groupBy(text_key(F.col("text")).alias("key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    )
    spark = docs.sparkSession
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.schema(entries.schema).parquet(f"{folder}/entries").withColumn("slot", slot(F.col("key")))
    sizes = {r["slot"]: r["count"] for r in entries.groupBy("slot").count().collect()}  # at most 2 ** MAX_DEPTH rows
    slots = spark.createDataFrame(directory(sizes, bucket_entries), "slot long, bucket long, depth int")
    buckets = entries.join(F.broadcast(slots), "slot").drop("slot")
    owned = buckets.repartition("bucket").sortWithinPartitions("bucket", "key")
    owned.write.partitionBy("bucket").parquet(f"{folder}/buckets")
    return spark.read.schema(owned.schema).parquet(f"{folder}/buckets")


def exact_duplicates(docs: DataFrame, bucket_entries: int = 1_000_000) -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (largest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (hex, of the lower-cased text).  The index is
    written to the session's shared work folder.

    A null text counts as empty; rows that repeat a doc_id each get a row; other columns are
    ignored; an empty table gives no rows.
    """
    index = build_index(docs, work_path(docs.sparkSession, "exact-index"), bucket_entries)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", text_key(text).alias("key"), F.sha2(ascii_lower(text), 256).alias("digest"))
    return keyed.join(index, ["key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
