"""Exact k-means that looks again only at vectors whose nearest centroid may have changed.

Each cluster keeps a heap of its vectors, ordered by the gap between the distance
to the second nearest centroid and to their own.  When centroids move, gaps
shrink by at most the cluster's drift: its own centroid's move and the longest
one of the others.  The drift is added up per cluster, and each gap is stored
with the drift of its time, so no heap is touched until its smallest gap has been
used up.  Only such vectors are popped, compared with all centroids and pushed
again.

The vectors lie in blocks of a few thousand, each with its own part of every heap,
and stay in the place they were shuffled to once.  A round moves heaps and the sums
of the vectors that changed cluster, never the vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlab.session import ensure_checkpoint_dir
from commentlab.sources.tables import table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: Steps into which one unit of a component is divided.
STEPS = 64
BLOCK = 4096
#: Rounding errors of distances stay far below this share of them.
_ROUNDING = 1e-9
_HEAPS = "block long, cluster int, keys binary, places binary, moved array<long>"


def grid_points(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int = DIMENSIONS) -> DataFrame:
    """``id, point`` of the vectors with ``dimensions`` finite components, each rounded
    down to a whole number of steps."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter((F.size(x) == dimensions) & finite).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * STEPS)).alias("point")
    )


def first_centroids(points: DataFrame, k: int) -> np.ndarray:
    """The points with the smallest SHA-256 of ``1:<id>``; null ids come last."""
    draw = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    return np.array([r["point"] for r in points.orderBy(draw.asc_nulls_last(), "point").limit(k).collect()], np.int64)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)


def _points(part: pa.Table) -> np.ndarray:
    flat = part["point"].combine_chunks().flatten().to_numpy()
    return flat.reshape(part.num_rows, -1)


def _expired(heap: list, drift: float) -> list[int]:
    """Take the places whose gap is used up off the heap."""
    places = []
    while heap and heap[0][0] <= drift:
        places.append(heapq.heappop(heap)[1])
    return places


def _update(centroids: np.ndarray, drift: np.ndarray):
    """A task's work in one round: pop, scan again, push, and add up what moved."""

    def run(part: pa.Table, known: pa.Table) -> pa.Table:
        points = _points(part)
        k = len(centroids)
        stored = {row["cluster"]: row for row in known.to_pylist()}
        heaps: dict[int, list] = {}
        again, before = [], []
        for c, row in stored.items():
            keys = np.frombuffer(row["keys"])
            if len(keys) and keys[0] <= drift[c]:
                heaps[c] = list(zip(keys.tolist(), np.frombuffer(row["places"], np.int32).tolist()))
                places = _expired(heaps[c], drift[c])
                again += places
                before += [c] * len(places)
        if not stored:
            again, before = list(range(len(points))), [k] * len(points)
        squares = _squares(points[again], centroids)
        after = squares.argmin(1)
        two = np.partition(np.sqrt(np.c_[squares, np.full(len(again), np.inf)]), 1, axis=1)
        keys = two[:, 1] * (1 - _ROUNDING) - two[:, 0] * (1 + _ROUNDING) - _ROUNDING + drift[after]
        for key, place, c in zip(keys.tolist(), again, after.tolist()):
            if c not in heaps:
                old = stored.get(c)
                heaps[c] = list(zip(np.frombuffer(old["keys"]).tolist(), np.frombuffer(old["places"], np.int32).tolist())) if old else []
            heapq.heappush(heaps[c], (key, place))
        moved = np.zeros((k + 1, points.shape[1] + 1), np.int64)
        counted = np.c_[points[again], np.ones(len(again), np.int64)]
        np.add.at(moved, after, counted)
        np.subtract.at(moved, np.array(before, int), counted)
        rows = []
        for c in range(k):
            if c in heaps:
                keys, places = zip(*heaps[c]) if heaps[c] else ((), ())
                packed = np.array(keys, float).tobytes(), np.array(places, np.int32).tobytes()
            else:
                packed = (stored[c]["keys"], stored[c]["places"]) if c in stored else (b"", b"")
            change = moved[c].tolist() if moved[c].any() else None
            rows.append((part["block"][0].as_py(), c, *packed, change))
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        names = ("block", "cluster", "keys", "places", "moved")
        return pa.table({name: pa.array(v, t) for name, v, t in zip(names, zip(*rows), kinds)})

    return run


def _assigned(centroids: np.ndarray):
    """Each vector's cluster, read off the heaps, and its squared distance."""

    def run(part: pa.Table, known: pa.Table) -> pa.Table:
        points = _points(part)
        cluster = np.zeros(len(points), np.int32)
        for row in known.select(["cluster", "places"]).to_pylist():
            cluster[np.frombuffer(row["places"], np.int32)] = row["cluster"]
        distance = ((points - centroids[cluster]) ** 2).sum(1)
        return pa.table({"id": part["id"], "cluster": cluster, "distance": distance})

    return run


def cluster_vectors(points: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every row ``id, point``, and the final centroids.

    Each round assigns all points to their nearest centroid, the first one of
    several, and moves every centroid with points to their mean, rounded down.
    Points are assigned once more after the last round.  ``distance`` is squared.
    Components and their squared distances must fit 64-bit integers.  Null and
    repeated ids are rows like any other.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Row numbers follow the place in the input, so a repeated task gives the same blocks.
    number = F.monotonically_increasing_id()
    blocks = (
        points.select(F.floor(number / BLOCK).alias("block"), "id", "point")
        .repartition(tasks, "block")
        .sortWithinPartitions("block")
        .checkpoint()
    )
    heaps = spark.createDataFrame([], _HEAPS)
    drift = np.zeros(len(centroids))
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    both = lambda: blocks.groupBy("block").cogroup(heaps.groupBy("block"))
    for at in range(rounds + 1):
        heaps = both().applyInArrow(_update(centroids, drift), _HEAPS).checkpoint()
        if at == rounds:
            break
        changes = heaps.select("cluster", F.posexplode("moved")).groupBy("cluster", "pos").agg(F.sum("col").alias("change"))
        for row in changes.collect():
            totals[row["cluster"], row["pos"]] += row["change"]
        filled = totals[:, -1] > 0
        now = centroids.copy()
        now[filled] = totals[filled, :-1] // totals[filled, -1:]
        move = np.sqrt(((now - centroids) ** 2).sum(1)) * (1 + _ROUNDING)
        others = [np.delete(move, c).max(initial=0.0) for c in range(len(move))]
        centroids, drift = now, drift + move + others
    kind = points.schema["id"].dataType.simpleString()
    return both().applyInArrow(_assigned(centroids), f"id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding with its squared distance, the distance summed over
    the cluster and over all, and a digest of the cluster's centroid:
    ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    points = grid_points(table(spark, root, "embeddings"), "vec_id", "embedding")
    start = first_centroids(points, CLUSTERS)
    columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(start):
        return spark.createDataFrame([], columns)
    found, centroids = cluster_vectors(points, start)
    found = found.checkpoint()
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, sums.get(c, 0), sum(sums.values()), ",".join(map(str, x.tolist()))) for c, x in enumerate(centroids)]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
