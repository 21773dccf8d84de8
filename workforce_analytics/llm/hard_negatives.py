"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

Candidates are sorted into cover trees.  Every vector gets one more component that brings it to the length
of the longest, so a larger inner product means a smaller angle.  A tree node has a centre and a covering radius, halved
from level to level, which bound the inner products of all that lies below it.  A search descends into the most
promising node first, leaves out nodes that lie outside what it looks for, and verifies leaves with
exact integer products.

Trees are grown from neighbouring vectors: rows are sorted by the nearest of a few sampled rows.  A group of trees and
a block of queries are one task's work, whatever the number of either.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.llm.top_scores import TopScores
from workforce_analytics.sources.workspace import ensure_checkpoint_dir

TREE_ROWS = 4096
LEAF_ROWS = 64
GROUP_TREES = 32  # trees that one task searches
BLOCK_QUERIES = 10_000
SAMPLED_ROWS = 256  # by which the others are sorted; affects speed only
CELLS = 4_000_000  # products held at once

TREES = "part int, ids binary, labels binary, points binary, nodes binary"
ANYTHING = 1 << 62

# start, stop and centre are rows of the tree; next is the node that follows this one's subtree.
NODE = np.dtype([("start", "i8"), ("stop", "i8"), ("next", "i8"), ("centre", "i8"), ("radius", "f8")])


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; missing components are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows[np.repeat(np.arange(len(vectors)), lengths), place] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    if np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0) < 2**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def on_sphere(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Points with one more component, which makes them equally long, scaled to length 1; and that length."""
    squares = (points**2).sum(axis=1)
    longest = max(squares.max(initial=0), 1.0)
    return np.column_stack((points, np.sqrt(np.maximum(longest - squares, 0)))) / np.sqrt(longest), float(np.sqrt(longest))


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def grow_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows and the nodes (:data:`NODE`) of a cover tree, parents before children."""
    sphere, _ = on_sphere(points)
    order = np.arange(len(points))
    nodes: list[list[float]] = []

    def grow(start: int, stop: int, centre: int) -> None:
        members = order[start:stop].copy()
        distance = angles(sphere[members] @ sphere[centre])
        radius = distance.max()
        node = [start, stop, 0, centre, radius]
        nodes.append(node)
        if len(members) > LEAF_ROWS and radius > 1e-6:
            children, rest = [], members
            while len(rest) and len(children) <= len(members) // 16:
                own = centre if not children else rest[0]
                near = angles(sphere[rest] @ sphere[own]) <= radius / 2
                near |= rest == own
                children.append((own, rest[near]))
                rest = rest[~near]
            if not len(rest):  # otherwise the members have too little in common to be told apart by groups
                for own, covered in children:
                    order[start : start + len(covered)] = covered
                    grow(start, start + len(covered), own)
                    start += len(covered)
        node[2] = len(nodes)

    if len(points):
        grow(0, len(points), 0)
    places = np.empty(len(points), np.int64)
    places[order] = np.arange(len(points))
    table = np.array([tuple(node) for node in nodes], NODE)
    table["centre"] = places[table["centre"]]
    return order, table


def search_tree(
    ids: np.ndarray, labels: np.ndarray, points: np.ndarray, nodes: np.ndarray, queries: dict[str, np.ndarray], best: TopScores
) -> None:
    """Add to ``best`` what a tree holds for the queries: rows of their label, or of others, with products in their range."""
    sphere, longest = on_sphere(points)
    vectors = queries["vectors"]
    reach = np.linalg.norm(vectors, axis=1) * longest
    heap: list[tuple[float, int, np.ndarray, np.ndarray]] = []

    def consider(node: int, asking: np.ndarray) -> None:
        """Queue a node for those queries that it may hold something for."""
        with np.errstate(invalid="ignore", divide="ignore"):
            away = angles(np.nan_to_num(vectors[asking] @ sphere[nodes[node]["centre"], :-1] * longest / reach[asking]))
        radius = nodes[node]["radius"] + 1e-6
        highest = reach[asking] * np.cos(np.maximum(away - radius, 0)) + 1
        lowest = reach[asking] * np.cos(np.minimum(away + radius, np.pi)) - 1
        inside = (highest >= best.least[asking]) & (lowest <= queries["high"][asking])
        if inside.any():
            heapq.heappush(heap, (-highest[inside].max(), node, asking[inside], highest[inside]))

    consider(0, np.arange(len(vectors)))
    while heap:
        _, node, asking, highest = heapq.heappop(heap)
        asking = asking[highest >= best.least[asking]]
        if not len(asking):
            continue
        if nodes[node]["next"] > node + 1:
            child = node + 1
            while child < nodes[node]["next"]:
                consider(child, asking)
                child = nodes[child]["next"]
            continue
        rows = slice(nodes[node]["start"], nodes[node]["stop"])
        at_once = max(1, CELLS // (rows.stop - rows.start))
        for part in (asking[i : i + at_once] for i in range(0, len(asking), at_once)):
            scores = products(vectors[part], points[rows])
            wanted = (labels[rows] == queries["label"][part, None]) == queries["same"][part, None]
            wanted &= (ids[rows] != queries["anchor_id"][part, None]) & (scores <= queries["high"][part, None])
            best.add(part, np.where(wanted, scores, -ANYTHING - 1), ids[rows])


def _forest(rows: DataFrame, width: int, n_rows: int) -> tuple[DataFrame, int]:
    """Cover trees over all rows, dealt to numbered parts, and the number of parts."""
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLED_ROWS).select("vector").toArrow()
    shared = spark.sparkContext.broadcast(matrix(sample["vector"], width))

    def sort_in(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = shared.value / np.maximum(np.linalg.norm(shared.value, axis=1, keepdims=True), 1)
        for batch in batches:
            near = (matrix(batch["vector"], width) @ sampled.T).argmax(axis=1) if batch.num_rows else np.empty(0, np.int64)
            yield batch.append_column("near", pa.array(near.astype(np.int32)))

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = pa.table({"vec_id": pa.array([], pa.int64()), "label": pa.array([], pa.int64()), "vector": pa.array([], pa.list_(pa.int64()))})

        def tree(table: pa.Table) -> pa.RecordBatch:
            points = matrix(table["vector"], width)
            order, nodes = grow_tree(points)
            columns = [table["vec_id"].to_numpy()[order], table["label"].to_numpy()[order], points[order].astype(np.int32), nodes]
            values = [pa.array([part], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)]
            return pa.RecordBatch.from_arrays(values, [name.split()[0] for name in TREES.split(", ")])

        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)])
            while held.num_rows >= TREE_ROWS:
                yield tree(held.slice(0, TREE_ROWS))
                held = held.slice(TREE_ROWS)
        if held.num_rows:
            yield tree(held)

    n_trees = -(-n_rows // TREE_ROWS)
    parts = max(-(-n_trees // GROUP_TREES), min(n_trees, spark.sparkContext.defaultParallelism), 1)
    placed = rows.mapInArrow(sort_in, "vec_id long, label long, vector array<long>, near int").checkpoint()
    dealt = placed.repartitionByRange(parts, "near", F.xxhash64("vec_id")).sortWithinPartitions("near")
    return dealt.select("vec_id", "label", "vector").mapInArrow(grow, TREES).checkpoint(), parts


def _search(forest: DataFrame, parts: int, queries: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best rows of all trees for each query (``anchor_id``, ``positive_id``, ``vector``, ``label``, ``same``, ``low``, ``high``)."""
    blocks = 1 + queries.count() // BLOCK_QUERIES

    def bundle(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        return pa.table({"block": table["block"].slice(0, 1), "queries": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def search(trees: pa.Table, bundles: pa.Table) -> pa.Table:
        found = []
        for packed in bundles["queries"].to_pylist() if trees.num_rows else []:
            table = pa.ipc.open_stream(packed).read_all()
            asked = {name: table[name].to_numpy() for name in ("anchor_id", "positive_id", "label", "same", "low", "high")}
            asked["vectors"] = matrix(table["vector"], width)
            best = TopScores(table.num_rows, k, -ANYTHING)
            best.least = asked["low"].copy()
            for tree in trees.select(["ids", "labels", "points", "nodes"]).to_pylist():
                ids, labels = np.frombuffer(tree["ids"], np.int64), np.frombuffer(tree["labels"], np.int64)
                points = np.frombuffer(tree["points"], np.int32).reshape(len(ids), width).astype(float)
                search_tree(ids, labels, points, np.frombuffer(tree["nodes"], NODE), asked, best)
            found.append((asked["anchor_id"][best.query], asked["positive_id"][best.query], best.id, best.score))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns, strict=True)))

    block = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)).cast("int").alias("block")
    bundles = queries.select("*", block).groupBy("block").applyInArrow(bundle, "block int, queries binary")
    everywhere = bundles.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("part", "block")
    trees = forest.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("part", "block")
    found = trees.cogroup(everywhere).applyInArrow(search, "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as its positives do.

    ``embeddings`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``; ``anchors`` is a condition on its
    columns.  Components are rounded down to multiples of 1/``scale`` and scores are inner products of the whole
    numbers.  An anchor's positives are the ``positives`` best other rows of its label; for each, the
    ``negatives`` best rows of other labels count whose score lies between the two percentages of the
    positive's.  Equal scores come by smaller vec_id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without vec_id, label or vector, or with a component that is null, not finite or too large for 64-bit
    scores, take no part; of rows that repeat a vec_id the one with the smallest label and vector counts;
    shorter vectors are filled up with zeros; other columns are ignored; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) * scale * F.sqrt(F.size("vector")) < 2.0**31, F.lit(False)) & ~F.isnan(x))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = (
        embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("is_anchor"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .where(usable)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
        .checkpoint()
    )
    n_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    forest, parts = _forest(rows.drop("is_anchor"), width, n_rows)
    asking = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    anything = [F.lit(-ANYTHING).alias("low"), F.lit(ANYTHING).alias("high")]
    same = asking.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(True).alias("same"), *anything)
    best = _search(forest, parts, same, width, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = best.checkpoint()
    low = F.ceil(F.col("positive_score") * low_percent / 100).alias("low")
    high = F.floor(F.col("positive_score") * high_percent / 100).alias("high")
    others = asking.join(best, "anchor_id").select("anchor_id", "positive_id", "label", "vector", F.lit(False).alias("same"), low, high)
    found = _search(forest, parts, others.where("low <= high"), width, negatives)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
