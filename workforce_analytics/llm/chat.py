"""Chat transcripts as training text.

A turn reads ``<turn ROLE>``, a line break, the text, ``</turn>`` and a line break.  Control
strings inside a role or text get a backslash after their first character, and backslashes are
doubled, so every transcript can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.llm.arrow import run_starts, whole_groups

OPEN, MIDDLE, CLOSE = "<turn ", ">\n", "</turn>\n"
FORMATTED = "conv_id long, n_turns long, formatted string, loss_spans array<struct<start:long,length:long>>"


def escape(texts: pa.Array, *more: str) -> pa.Array:
    """Break every control string; ``more`` names further ones."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in (OPEN, CLOSE.strip(), *more):
        texts = pc.replace_substring(texts, control, control[0] + "\\" + control[1:])
    return texts


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def read_turns(formatted: str) -> list[list[str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = formatted.split(CLOSE)[:-1]
    return [[unescape(part) for part in turn[len(OPEN) :].split(MIDDLE, 1)] for turn in turns]


def characters(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points before each byte position of UTF-8 data."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[ends]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all turns in a row, and the byte position of each of their five segments.

    Segment lengths give offsets; every output byte then knows the source byte it comes from.
    """
    pieces = [np.frombuffer(s.encode(), np.uint8) for s in (OPEN, MIDDLE, CLOSE)]
    n = len(texts)
    sources, starts, lengths = [], np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    before = 0
    for column, part in enumerate((pieces[0], roles, pieces[1], texts, pieces[2])):
        if isinstance(part, pa.Array):
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + n + 1]
            data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
            starts[:, column], lengths[:, column] = offsets[:-1] + before, np.diff(offsets)
        else:
            data = part
            starts[:, column], lengths[:, column] = before, len(part)
        sources.append(data)
        before += len(data)
    ends = np.cumsum(lengths.ravel())
    from_source = np.repeat(starts.ravel() - (ends - lengths.ravel()), lengths.ravel()) + np.arange(ends[-1])
    return np.concatenate(sources)[from_source], np.concatenate(([0], ends))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``: start and length, in
    characters of ``formatted``, of every text whose role is ``loss_role``.

    Turns are ordered by ``turn`` (null first), then by role and text.  A null role or text counts
    as empty; rows without a conv_id form one conversation; repeated rows are repeated turns; other
    columns are ignored; an empty table gives no rows.  A conversation is one string, so it has to
    fit into one task.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conversation"):
            raw_roles = table["role"].combine_chunks()
            data, segments = assemble(
                escape(raw_roles, MIDDLE).cast(pa.large_string()), escape(table["text"].combine_chunks()).cast(pa.large_string())
            )
            first = run_starts(table["conversation"])
            turns_before = np.append(first, table.num_rows)
            bounds = segments[turns_before * 5]
            formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())
            chars = characters(data, segments)
            graded = np.flatnonzero(pc.equal(raw_roles, loss_role).to_numpy(zero_copy_only=False))
            own = np.searchsorted(first, graded, "right") - 1
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(chars[graded * 5 + 3] - chars[turns_before[own] * 5]),
                    pa.array(chars[graded * 5 + 4] - chars[graded * 5 + 3]),
                ],
                ["start", "length"],
            )
            offsets = np.searchsorted(graded, turns_before).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    table["conv_id"].combine_chunks().take(pa.array(first)),
                    pa.array(np.diff(turns_before)),
                    formatted,
                    pa.ListArray.from_arrays(pa.array(offsets), spans),
                ],
                ["conv_id", "n_turns", "formatted", "loss_spans"],
            )

    empty = F.lit("")
    return (
        turns.select(
            F.col("conv_id").cast("long"),
            F.coalesce(F.col("conv_id").cast("string"), empty).alias("conversation"),
            "turn",
            F.coalesce("role", empty).alias("role"),
            F.coalesce("text", empty).alias("text"),
        )
        .repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(build, FORMATTED)
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and graded texts of formatted conversations, taken from the output alone.

    Returns ``conv_id``, ``n_turns``, ``turns`` (role, line break, text and line break of every turn
    in a row), ``graded`` (the texts under the loss mask in a row) and ``formatted_chars``.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_turns, turns, graded, chars = [], [], [], []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist(), strict=True):
                found = read_turns(text)
                n_turns.append(len(found))
                turns.append("".join(f"{role}\n{said}\n" for role, said in found))
                graded.append("".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in spans))
                chars.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    pa.array(n_turns, pa.int64()),
                    pa.array(turns, pa.string()),
                    pa.array(graded, pa.string()),
                    pa.array(chars, pa.int64()),
                ],
                ["conv_id", "n_turns", "turns", "graded", "formatted_chars"],
            )

    columns = formatted.select("conv_id", "formatted", "loss_spans")
    return columns.mapInArrow(read, "conv_id long, n_turns long, turns string, graded string, formatted_chars long")
