"""Nearest neighbours by cosine with a hierarchical k-means tree, searched best bin first.

The tree splits a sample of the vectors again and again by k-means. Every
vector of the table lies in one leaf. A query walks down to the nearest leaf,
keeps the branches it passed in a queue by distance, and goes on with the
nearest of them. How many leaves it visits is measured: some sample queries
are first compared with all vectors, and visits are widened until these find
the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.runtime import pin

#: Vectors that the tree is fitted on at most, and queries that the recall is measured with.
SAMPLE, CALIBRATION = 20_000, 200
BRANCHES = 8
LEAF_ROWS = 1000
#: Vectors of a leaf that one task compares at once; larger leaves are dealt over several.
PART_ROWS = 20_000
RECALL = 0.97

Batches = Iterator[pa.RecordBatch]


def _matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Lists of equal length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1) if len(column) else np.zeros((0, 0), dtype)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def cosine(query: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Cosine of a vector with each row, in double precision."""
    return (x * query).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((query * query).sum()))


@dataclass
class Tree:
    """Inner nodes hold the centres of their branches; a branch is a node (from 0) or a leaf (-1, -2, ...)."""

    centres: list[np.ndarray] = field(default_factory=list)
    branches: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, x: np.ndarray, leaf_rows: int, seed: int = 7) -> Tree:
        tree, random = cls(), np.random.default_rng(seed)

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf_rows:
                centres = x[random.choice(rows, BRANCHES, replace=False)] if len(rows) >= BRANCHES else x[rows]
                for _ in range(8):
                    near = (x[rows] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
                    centres = np.stack([x[rows[near == k]].mean(0) if (near == k).any() else centres[k] for k in range(len(centres))])
                near = (x[rows] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
                used = np.unique(near)
                if len(used) > 1:
                    node = len(tree.centres)
                    tree.centres.append(centres[used])
                    tree.branches.append([])
                    for k in used:
                        tree.branches[node].append(grow(rows[near == k]))
                    return node
            tree.leaves += 1
            return -tree.leaves

        if grow(np.arange(len(x))) < 0:
            tree.centres, tree.branches = [x[:1]], [[-1]]
        return tree

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """Leaf number (from 0) of each row."""
        node = np.zeros(len(x), np.int64)
        for k, (centres, branches) in enumerate(zip(self.centres, self.branches)):  # parents come before their branches
            if len(here := np.flatnonzero(node == k)):
                node[here] = np.array(branches)[(x[here] @ centres.T - (centres**2).sum(1) / 2).argmax(1)]
        return -node - 1

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first leaves that a best-bin-first search comes to."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distance = ((self.centres[node] - query) ** 2).sum(1)
                nearest = int(distance.argmin())
                for k, branch in enumerate(self.branches[node]):
                    if k != nearest:
                        heapq.heappush(queue, (float(distance[k]), branch))
                node = self.branches[node][nearest]
            found.append(-node - 1)
        return found


def _nearest(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest rows of each query but itself, ties to smaller ids."""
    rows = []
    rough = _unit(queries) @ _unit(x).T if len(x) and len(queries) else np.zeros((len(queries), 0))
    for query, own, score in zip(queries, query_ids, rough):
        score[ids == own] = -np.inf
        least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
        near = np.flatnonzero((score >= least - 1e-9) & np.isfinite(score))
        exact = cosine(query, x[near])
        rows += [(own, ids[near[j]], exact[j]) for j in np.lexsort((ids[near], -exact))[:k]]
    columns = list(zip(*rows)) or [()] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A
    query never finds its own id. Vectors that are null or zero, or hold null or
    non-finite components, take no part, nor do those of another length than
    most. Scores are exact; of equal scores the smaller id comes first. With
    fewer vectors than ``k`` all are found. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    sound = lambda df: df.select("vec_id", "embedding").where(
        "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    lengths = sound(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return nothing
    # Of equal vectors only the smallest ids can be among the nearest.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    usable = F.size("embedding") == lengths["n"]
    rows = pin(sound(vectors).where(usable).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = sound(queries).where(usable)
    n = rows.count()

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    points = _unit(_matrix(sample["embedding"]))
    tree = Tree.fit(points, max(4, LEAF_ROWS * len(points) // max(n, 1)))
    shared = spark.sparkContext.broadcast(tree)

    tests, test_ids = _matrix(sample["embedding"][:CALIBRATION]), sample["vec_id"][:CALIBRATION].to_numpy()

    def compare(batches: Batches) -> Batches:
        for batch in batches:
            x = _matrix(batch["embedding"])
            found = _nearest(batch["vec_id"].to_numpy(), x, test_ids, tests, k)
            place = np.argsort(batch["vec_id"].to_numpy())
            at = place[np.searchsorted(batch["vec_id"].to_numpy()[place], found["vec_id"].to_numpy())]
            yield from found.append_column("leaf", pa.array(shared.value.leaf_of(_unit(x))[at])).combine_chunks().to_batches()

    true = rows.mapInArrow(compare, "query_id long, vec_id long, score double, leaf long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = true.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").collect()
    visited = {own: {leaf: j for j, leaf in enumerate(tree.visit(q, tree.leaves), 1)} for own, q in zip(test_ids.tolist(), _unit(tests))}
    needed = np.sort([visited[own][leaf] for own, leaf in true])
    visits = int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))))]) if len(needed) else tree.leaves

    def place_rows(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.leaf_of(_unit(_matrix(batch["embedding"]))).astype(np.int32)), *batch.columns], ["leaf", *batch.schema.names])

    def place_queries(batches: Batches) -> Batches:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                leaves = [shared.value.visit(q, visits) for q in _unit(_matrix(part["embedding"]))]
                yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.list_(pa.int32())), *part.columns], ["leaves", *part.schema.names])

    kind = rows.schema["embedding"].dataType.simpleString()
    leaves = pin(rows.mapInArrow(place_rows, f"leaf int, vec_id long, embedding {kind}"))
    parts = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    dealt = leaves.join(parts, "leaf").select("leaf", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "embedding")
    asked = asked.mapInArrow(place_queries, f"leaves array<int>, vec_id long, embedding {kind}").select(F.explode("leaves").alias("leaf"), "vec_id", "embedding")
    asked = asked.join(parts, "leaf").select("leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "embedding")

    def search(own, queries):
        return _nearest(own["vec_id"].to_numpy(), _matrix(own["embedding"]), queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), k)

    found = dealt.groupBy("leaf", "part").cogroup(asked.groupBy("leaf", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
    return _best(found, k)
