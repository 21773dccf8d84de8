"""URL rules looked up in a sorted array of digests.

A rule is a host and a path prefix with a verdict.  Rules are stored as two files: their 64-bit
xxHash keys in ascending order, and their full strings.  Spark ships both files to every executor,
where tasks map them into memory.  A URL's candidate rules are its host suffixes joined with its path
prefixes; they are looked up with a vectorised binary search, and a hit counts only if the
stored string equals the candidate.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from workforce_analytics.llm.arrow import slices
from workforce_analytics.llm.exact_dedup import ascii_lower

Rule = tuple[str, str, str]  # host, path prefix, verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (between ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased) and path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def ship_rules(spark: SparkSession, rules: Sequence[Rule]) -> str:
    """Write the sorted digest array of ``rules`` and send it to the executors; returns its name."""
    keyed = sorted((xxh64_intdigest(host + path), host, path, verdict) for host, path, verdict in set(rules))
    folder = Path(tempfile.mkdtemp(prefix="url-rules-"))  # the Spark driver serves the files from here
    name = folder.name
    np.save(folder / f"{name}-keys.npy", np.array([k[0] for k in keyed], np.uint64))
    table = pa.table({c: pa.array([k[i] for k in keyed], pa.string()) for i, c in ((1, "host"), (2, "path"), (3, "verdict"))})
    with pa.OSFile(str(folder / f"{name}-rules.arrow"), "wb") as sink, pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    spark.sparkContext.addFile(str(folder / f"{name}-keys.npy"))
    spark.sparkContext.addFile(str(folder / f"{name}-rules.arrow"))
    return name


class DigestArray:
    """The shipped rules, mapped into memory."""

    def __init__(self, name: str):
        self.keys = np.load(SparkFiles.get(f"{name}-keys.npy"), mmap_mode="r")
        self.rules = pa.ipc.open_file(pa.memory_map(SparkFiles.get(f"{name}-rules.arrow"))).read_all()

    def find(self, hosts: list[str], paths: list[str], path_lengths: list[int]) -> list[tuple[str | None, str | None]]:
        """Rule and verdict for each URL, the rule with the longest host, then path; None without one."""
        owner, candidates = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            labels = host.split(".")
            for k in range(len(labels)):
                suffix = ".".join(labels[k:])
                for length in path_lengths:
                    if length <= len(path):
                        owner.append(i)
                        candidates.append((suffix, path[:length]))
        keys = np.fromiter((xxh64_intdigest(h + p) for h, p in candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.keys, keys)
        out: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        for c in np.flatnonzero(np.append(self.keys, 0)[at] == keys):
            row = int(at[c])
            while row < len(self.keys) and self.keys[row] == keys[c]:  # equal digests lie side by side
                if (self.rules["host"][row].as_py(), self.rules["path"][row].as_py()) == candidates[c]:
                    if out[owner[c]][0] is None:  # candidates run from the longest to the shortest
                        out[owner[c]] = ("".join(candidates[c]), self.rules["verdict"][row].as_py())
                    break
                row += 1
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Verdict of every ``url`` of ``pages`` (``page_id``, ``url``) under host-and-path rules.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path; the
    rule with the longest host wins, then the one with the longest path.  A URL that no rule fits
    gets ``default``.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null without one) and
    ``verdict``.  One verdict per host and path is required of ``rules``.

    A null URL, or one without ``://``, has an empty host and path; repeated rows are judged each;
    other columns are ignored; an empty table gives no rows; without rules everything is ``default``.
    """
    name = ship_rules(pages.sparkSession, rules)
    path_lengths = sorted({len(path) for _, path, _ in rules}, reverse=True)
    host, path = host_and_path(F.col("url"))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestArray(name)
        for batch in slices(batches, 5000):
            found = index.find(batch["host"].to_pylist(), batch["path"].to_pylist(), path_lengths)
            rule = pa.array([f[0] for f in found], pa.string())
            verdict = pa.array([f[1] or default for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], [*batch.schema.names, "rule", "verdict"])

    split = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    return split.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
