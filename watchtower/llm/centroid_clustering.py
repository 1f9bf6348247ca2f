"""Grouping vectors around centroids, exactly and alike on every run.

Vectors and centroids are whole numbers, so distances and averages have no rounding.  In
each round the centroids are arranged in a vantage-point tree, which is sent to all tasks: a
node holds one centroid, and the others lie on its near or its far side.  Every vector
searches the tree best first: it goes on to the side that may hold the nearest centroid, and
leaves out a side only if no centroid there can be as near as the best one found.  Centroids
at the same distance are told apart by their numbers.  All vectors of a batch take their
next step together.

Only sums per centroid reach the driver.  Once no centroid moves, further rounds would
change nothing and are left out.

Defined cases: vectors that are null, hold null or non-finite entries or have another number
of entries are left out; entries beyond +-131072 (for 64 entries) count as that; repeated
vectors count each time; with fewer vectors than centroids each starts one; an empty table
gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise
from watchtower.llm.vectors import matrix, total, whole_numbers

DIMENSIONS, STEPS = 64, 1024
CENTROIDS, ROUNDS, SEED = 8, 10, 3
#: Entries of the table of open branches, vectors times centroids, that a task holds.
HELD = 2_000_000
#: Part of a distance that rounding of its square root can amount to, with room to spare.
_ROUNDING = 1e-12


class Tree:
    """A vantage-point tree over centroids.  Node 0 is the root; a node without a child on a side has -1 there."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.number = np.zeros(len(centroids), dtype=np.int64)
        self.child = np.full((2, len(centroids)), -1)
        self.nearest, self.farthest = np.zeros((2, len(centroids))), np.zeros((2, len(centroids)))
        waiting = [(np.arange(len(centroids)), None)]
        for node in range(len(centroids)):
            members, parent = waiting.pop()
            if parent is not None:
                self.child[parent] = node
            self.number[node] = members[0]
            rest = members[1:]
            away = np.sqrt(squared(centroids[rest], centroids[members[0]]))
            order = np.argsort(away, kind="stable")
            for side, part in enumerate(np.array_split(order, 2)):
                if len(part):
                    self.nearest[side, node], self.farthest[side, node] = away[part[0]], away[part[-1]]
                    waiting.append((rest[part], (side, node)))
        self.point = centroids[self.number]

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of every vector, and its squared distance."""
        found = np.zeros(len(vectors), dtype=np.int64)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        # How near a centroid behind each node can be, for nodes that are still to be visited.
        least = np.full((len(vectors), len(self.number)), np.inf)
        least[:, 0] = 0
        going = np.arange(len(vectors))
        while True:
            node = least[going].argmin(axis=1)
            reach = least[going, node]
            near_enough = reach <= np.sqrt(best[going]) * (1 + _ROUNDING)
            going, node, reach = going[near_enough], node[near_enough], reach[near_enough]
            if not len(going):
                return found, best
            distance = squared(vectors[going], self.point[node])
            better = (distance < best[going]) | (distance == best[going]) & (self.number[node] < found[going])
            found[going[better]], best[going[better]] = self.number[node[better]], distance[better]
            least[going, node] = np.inf
            away = np.sqrt(distance)
            for side in (0, 1):
                near, far = self.nearest[side, node], self.farthest[side, node]
                bound = np.maximum(np.maximum(near - away, away - far) - _ROUNDING * (away + far), reach)
                there = self.child[side, node] >= 0
                least[going[there], self.child[side, node[there]]] = bound[there]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows."""
    return ((a - b) ** 2).sum(axis=-1)


def _search(tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = max(1, HELD // len(tree.number))
    parts = [tree.search(vectors[i : i + size]) for i in range(0, len(vectors), size)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def starting_centroids(vectors: DataFrame, k: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """``k`` of the vectors, drawn by a hash of the seed and their identifiers."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(draw.asc_nulls_last(), "x").limit(k).select("x").collect()
    return np.array([r.x for r in rows], dtype=np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the average, rounded down, of the vectors nearest to it; one without vectors stays."""
    sent = vectors.sparkSession.sparkContext.broadcast(Tree(centroids))

    def sums(rows: np.ndarray) -> np.ndarray:
        """The sum of each centroid's vectors, and in the last column their number."""
        cluster, _ = _search(sent.value, rows)
        out = np.zeros((len(centroids), rows.shape[1] + 1), dtype=np.int64)
        for c in np.unique(cluster):
            own = rows[cluster == c]
            out[c] = [*own.sum(axis=0), len(own)]
        return out

    added = total(vectors, sums, (len(centroids), centroids.shape[1] + 1), "long")
    count = added[:, -1:]
    return np.where(count > 0, added[:, :-1] // np.maximum(count, 1), centroids)


def fit(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The centroids after the given number of rounds over the vectors in column x."""
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(vectors, centroids)
        if np.array_equal(before, centroids):
            break
    return centroids


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance (squared) of every vector."""
    sent = vectors.sparkSession.sparkContext.broadcast(Tree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = _search(sent.value, matrix(batch["x"]))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    vectors = vectors.select("vec_id", "x")
    return vectors.mapInArrow(assign, f"vec_id {dict(vectors.dtypes)['vec_id']}, cluster int, distance long")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, how tight its cluster is, and a digest of the cluster's centroid."""
    largest = math.isqrt(2**62 // DIMENSIONS) // 2
    vectors = whole_numbers(spark.read.parquet(f"{tables}/embeddings.parquet").where(F.size("embedding") == DIMENSIONS), STEPS, largest)
    vectors = materialise(vectors, "whole-vectors")
    centroids = fit(vectors, starting_centroids(vectors))
    rows = materialise(assigned(vectors, centroids), "vector-clusters")

    # One row for each centroid.
    inertia = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("cluster_inertia"))
    inertia = {r.cluster: int(r.cluster_inertia) for r in inertia.collect()}
    known = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
             for i, c in enumerate(centroids)]
    known = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
