"""Cluster vectors around centroids, comparing most of them with one centroid only.

Every vector keeps a lower bound on its distance to all centroids but its own. When
centroids move, the bound is loosened by what the move can have brought them closer to
any point of the vector's cluster. That is less than the length of the move unless the
centroid heads for the cluster. A vector nearer to its own centroid than its bound
stays; the others are compared with every centroid. Results equal plain Lloyd rounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import is_finite, saved, ship_package

#: Bounds are held in doubles; this share of a distance covers their rounding errors.
SLACK = 1e-9


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """By how much moving from ``old`` to ``new`` can come closer to a point within ``radius`` of ``centre``.

    Seen from the middle of the move, a point at an angle to its direction comes closer
    by the length of the move times the cosine of that angle at most. The sphere's
    smallest angle is the centre's less the half-angle that the sphere fills.
    """
    length = float(np.linalg.norm(new - old))
    to_centre = centre - (old + new) / 2
    far = float(np.linalg.norm(to_centre))
    if length == 0 or far <= radius:
        return length
    angle = np.arccos(np.clip(to_centre @ (new - old) / (far * length), -1, 1)) - np.arcsin(radius / far)
    return length * float(np.cos(np.clip(angle, 0, np.pi / 2)))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid can have come to one of its vectors."""
    out = np.zeros(len(old))
    for i in range(len(old)):
        moved = [j for j in range(len(old)) if j != i and not np.array_equal(old[j], new[j])]
        out[i] = max((approach(old[i], radius[i], old[j], new[j]) for j in moved), default=0.0)
    return out


def assign(x: np.ndarray, cluster: np.ndarray, low: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid, squared distance and lower bound of each row of ``x``, given its last cluster and its loosened bound."""
    squared = ((x - centroids[cluster]) ** 2).sum(1)
    cluster, low = cluster.copy(), low.copy()
    open_rows = np.flatnonzero(np.sqrt(squared) * (1 + SLACK) >= low)
    if len(open_rows):
        every = np.stack([((x[open_rows] - c) ** 2).sum(1) for c in centroids], 1)
        # The first smallest one, so ties go to the smaller number.
        best = every.argmin(1)
        cluster[open_rows] = best
        squared[open_rows] = every[np.arange(len(best)), best]
        every[np.arange(len(best)), best] = np.iinfo(np.int64).max
        low[open_rows] = np.sqrt(every.min(1)) if len(centroids) > 1 else np.inf
    return cluster, squared, low


def whole_steps(vectors: DataFrame, width: int, scale: int, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, x)``: the vectors of exactly ``width`` finite components, rounded down to whole steps of ``1 / scale``."""
    kept = vectors.where((F.size(vector) == width) & is_finite(F.col(vector)))
    return kept.select(F.col(row_id).alias("id"), F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("x"))


def hashed_starts(points: DataFrame, clusters: int, seed: int = 1) -> list[list[int]]:
    """The ``x`` of ``clusters`` rows of ``points(id, x)``, drawn by the hash of ``seed`` and id; of fewer rows, all."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [list(r.x) for r in points.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()]


def cluster_points(points: DataFrame, starts: Sequence[Sequence[int]], rounds: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``(id, cluster, distance)`` of every row of ``points(id, x)``, and the final centroids.

    A round assigns each point to its nearest centroid (ties: the smaller number) and
    moves centroids to the mean of their points, rounded down; centroids without points
    stay. A last assignment follows. ``distance`` is squared. Arithmetic is exact as long
    as squared distances fit a long. Repeated rows and ids are kept; without points the
    result is empty. The driver holds centroids and their sums, never points.
    """
    ship_package(points.sparkSession)
    width = len(starts[0]) if starts else 0
    centroids = np.array(starts, np.int64).reshape(len(starts), width)
    state = points.select("id", "x", F.lit(0).alias("cluster"), F.lit(0.0).alias("low"))
    loose = np.zeros(len(starts))
    for turn in range(rounds + 1):

        def step(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids, loose: np.ndarray = loose) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                was = batch.column(2).to_numpy(zero_copy_only=False)
                cluster, distance, low = assign(x, was, batch.column(3).to_numpy(zero_copy_only=False) - loose[was], centroids)
                columns = [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(low), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "x", "cluster", "low", "distance"])

        kind = dict(points.dtypes)["id"]
        state = saved(state.select("id", "x", "cluster", "low").mapInArrow(step, f"id {kind}, x array<long>, cluster int, low double, distance long"), "clusters")
        if turn == rounds:
            break
        sums = state.groupBy("cluster").agg(F.count("*"), F.max("distance"), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).collect()
        moved, radius = centroids.copy(), np.zeros(len(starts))
        for number, count, farthest, *total in sums:
            moved[number] = [t // count for t in total]
            radius[number] = np.sqrt(farthest) * (1 + SLACK)
        loose = loosening(centroids.astype(float), moved.astype(float), radius) * (1 + SLACK)
        centroids = moved
    return state.select("id", "cluster", "distance"), centroids.tolist()
