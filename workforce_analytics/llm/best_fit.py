"""Packing of tokenised documents into as few sequences of a fixed length as can be found.

Documents are packed in shares: longest first, each into the fullest sequence that still has room.
Dual-feasible functions then give the number of sequences that no packing of the share can go below.
A share that reaches its bound is certified and gives up only its emptiest sequence; one with a gap gives
up the documents of every sequence with room.  What was given up is dealt to new shares and packed
again, for as long as that saves sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.llm.arrow import slices
from workforce_analytics.llm.word_ids import WordIds
from workforce_analytics.sources.workspace import ensure_checkpoint_dir, work_path

PIECES = "key long, doc_id long, piece int, start long, length long, tokens binary"
PLACES = "key long, length long, sequence_id long, offset long, given_up boolean"

# Pieces packed at once; a task holds their lengths, not their tokens.
SHARE = 200_000


def cut_documents(docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents and cut those of more than ``max_length`` ids; written to the shared work folder.

    One row per piece: ``key`` (unique), ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids).
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition.value)
        key = TaskContext.get().partitionId() << 33
        for batch in slices(batches, 500):
            ids, starts = words.encode([text or "" for text in batch["text"].to_pylist()])
            rows = []
            for doc_id, begin, end in zip(batch["doc_id"].to_pylist(), starts, starts[1:], strict=False):
                own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4", copy=False)
                for piece, start in enumerate(range(0, len(own), max_length)):
                    part = own[start : start + max_length]
                    rows.append((key, doc_id, piece, start, len(part), part.tobytes()))
                    key += 1
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [name.split()[0] for name in PIECES.split(", ")]
            )

    path = work_path(docs.sparkSession, "pieces")
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    pieces.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def sequences_needed(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below; ``counts[n]`` pieces have length n, the last index is the capacity.

    The greatest bound of three families of dual-feasible functions: whatever fits into one sequence, its
    values under such a function add up to at most 1.
    """
    room = len(counts) - 1
    size = np.arange(room + 1)
    bounds = [-(-int(size @ counts) // room)]
    for k in range(1, 21):  # lengths rounded down to multiples of 1/k, but for exact multiples of 1/(k+1)
        parts = (k + 1) * size
        value = np.where(parts % room == 0, k * size, parts // room * room)
        bounds.append(-(-int(value @ counts) // (k * room)))
    for least in range(1, room // 2 + 1):  # pieces shorter than ``least`` count nothing
        fits = room // least
        alone = int(counts[room - least + 1 :].sum())  # these leave no room for the pieces that count
        between = slice(least, room - least + 1)
        bounds.append(alone - (-int(size[between] @ counts[between]) // room))
        value = np.where(2 * size > room, fits - (room - size) // least, (size >= least).astype(int))
        bounds.append(-(-int(value @ counts) // fits))
    return max(bounds)


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (numbered from 0) and offset of each piece."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(room + 1)]  # sequences by the room they have left
    rooms = 0  # bit n is set if a sequence has room n left
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            into = waiting[left].pop()
            if not waiting[left]:
                rooms ^= 1 << left
        else:
            left, into = room, opened
            opened += 1
        sequence[i], offset[i] = into, room - left
        left -= length
        if left:
            waiting[left].append(into)
            rooms |= 1 << left
    return sequence, offset


def given_up(lengths: np.ndarray, sequence: np.ndarray, room: int) -> np.ndarray:
    """Sequences whose documents another share may place better."""
    filled = np.bincount(sequence, lengths).astype(np.int64)
    if len(filled) > sequences_needed(np.bincount(lengths, minlength=room + 1)):
        return filled < room
    return (np.arange(len(filled)) == filled.argmin()) & (filled < room)


def _pack_shares(pieces: DataFrame, max_length: int, turn: int) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = turn << 56 | TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            nonlocal first
            share = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            lengths = share["length"].to_numpy()
            sequence, offset = best_fit_decreasing(lengths, max_length)
            again = given_up(lengths, sequence, max_length)[sequence]
            columns = [share["key"].combine_chunks(), pa.array(lengths), pa.array(sequence + first), pa.array(offset), pa.array(again)]
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in PLACES.split(", ")])

        for batch in slices(batches, SHARE):
            if held and sum(b.num_rows for b in held) + batch.num_rows > SHARE:
                yield packed()
            if batch.num_rows:
                held.append(batch)
        if held:
            yield packed()

    return pieces.select("key", "length").mapInArrow(pack, PLACES).checkpoint()


def place_pieces(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """``sequence_id`` and ``offset`` for each ``key`` of ``pieces`` with their ``length``; sequences have no gaps."""
    ensure_checkpoint_dir(pieces.sparkSession)
    turn, done = 0, []
    current = _pack_shares(pieces, max_length, turn)
    while True:
        open_pieces = current.where("given_up")
        count, sequences = open_pieces.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if sequences < 2:
            break
        turn += 1
        shares = -(-count // SHARE)
        dealt = open_pieces.repartition(shares, F.xxhash64("key", F.lit(turn)))
        packed_again = _pack_shares(dealt, max_length, turn)
        if packed_again.where("offset = 0").count() >= sequences:
            break
        done.append(current.where("NOT given_up"))
        current = packed_again
        if shares == 1:
            break
    return reduce(DataFrame.union, [*done, current]).select("key", "sequence_id", "offset")


def pack_best_fit(docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into few sequences of at most ``max_length`` ids.

    ``tokenizer_file`` is a ``tokenizers`` definition whose ids do not depend on white space.  A document's ids
    end with ``end_id``; only documents longer than a sequence are cut.  Returns the pieces as
    :func:`cut_documents` describes them, with ``sequence_id`` and ``offset``.

    A null or empty text is one piece that holds only ``end_id``; repeated rows are packed each for
    themselves, also without a doc_id; other columns are ignored; an empty table gives no rows.
    """
    pieces = cut_documents(docs, tokenizer_file, max_length, end_id)
    return pieces.join(place_pieces(pieces, max_length), "key").drop("key")
