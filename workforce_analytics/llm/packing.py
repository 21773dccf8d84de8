"""Packing of tokenised documents into training sequences of power-of-two length.

Every document is cut into pieces whose lengths are powers of two: as many pieces of the longest
length as fit, then one for each set bit of what is left.  A piece is a sequence of its own, so no
sequence crosses documents and none needs padding.  Pieces of one length form a bucket; a training
job reads buckets with batch sizes in inverse proportion to their lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.llm.arrow import slices
from workforce_analytics.llm.word_ids import WordIds

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, bucket int, tokens binary"
)


def piece_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Powers of two that sum to ``n_tokens``, longest first, none above ``max_length``."""
    whole, rest = divmod(n_tokens, max_length)
    return [max_length] * whole + [1 << b for b in range(max_length.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut each document (``doc_id``, ``text``) into pieces of power-of-two length, one sequence each.

    ``tokenizer_file`` is a ``tokenizers`` definition whose ids do not depend on white space.  A
    document's ids end with ``end_id``.  Returns one row per piece: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (always 0),
    ``bucket`` (base-2 logarithm of the length) and ``tokens`` (little-endian unsigned 32-bit ids).
    Sequence ids of one bucket lie next to each other.

    A null or empty text is one piece that holds only ``end_id``; repeated rows are packed each
    for themselves; other columns are ignored; an empty table gives no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition.value)
        first = TaskContext.get().partitionId() << 33
        for batch in slices(batches, 500):
            rows: dict[str, list] = {name.split()[0]: [] for name in PIECES.split(", ")}
            ids_of_all, starts = words.encode([text or "" for text in batch["text"].to_pylist()])
            for doc_id, begin, end in zip(batch["doc_id"].to_pylist(), starts, starts[1:], strict=False):
                ids = np.append(ids_of_all[begin:end], np.uint32(end_id)).astype("<u4", copy=False)
                start = 0
                for length in piece_lengths(len(ids), max_length):
                    bucket = length.bit_length() - 1
                    values = (doc_id, start, length, len(ids), bucket << 58 | first, 0, bucket, ids[start : start + length].tobytes())
                    for column, value in zip(rows.values(), values, strict=True):
                        column.append(value)
                    start += length
                    first += 1
            types = [pa.int64()] * 6 + [pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], list(rows))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Write packed pieces as Parquet, one folder per length, for loaders that batch equal lengths."""
    pieces.write.partitionBy("bucket").parquet(folder)
