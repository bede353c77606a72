"""Whiten vectors: uncorrelated components of variance one, in the directions that vary most.

Equal vectors are grouped first. The covariance then weighs each distinct vector by how
often it occurs, so a vector that a third of all rows share costs as much as any other.
Partial matrices are added up in Spark; the driver gets one matrix of the vectors' width.
Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import is_finite, saved, ship_package

#: Directions with less than this share of the total variance have none but rounding errors.
LEAST_SHARE = 1e-12


def _matrix(lists: pa.ListArray, kind: type = np.float64) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(lists), -1) if len(lists) else np.zeros((0, 0), kind)


def covariance(table: DataFrame, vector: str, weight: str, centre: np.ndarray, total: int) -> np.ndarray:
    """Covariance matrix, divisor ``total``, of the equally long vectors around ``centre``, each counted ``weight`` times."""
    width = len(centre)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                apart = _matrix(batch.column(0)) - centre
                out += (apart * batch.column(1).to_numpy(zero_copy_only=False)[:, None]).T @ apart
        line, column = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(column), pa.array(out[line, column])], ["i", "j", "c"])

    ship_package(table.sparkSession)
    parts = table.select(vector, weight).mapInArrow(partial, "i long, j long, c double")
    out = np.zeros((width, width))
    for i, j, c in parts.groupBy("i", "j").agg(F.sum("c")).collect():
        out[i, j] = out[j, i] = c / total
    return out


def whiten(
    vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = 8, scale: int = 1024, repeats: bool = True
) -> DataFrame:
    """``(row_id, n, deviation, whitened, explained, identity_error)`` for every usable row of ``vectors``.

    Vectors are rounded down to steps of ``1 / scale`` first. ``whitened`` holds up to
    ``components`` values, the direction with most variance first; ``explained`` is each
    one's share of the total variance. Directions without variance have a null instead
    of a value. ``deviation`` is the squared distance from the mean in steps, times ``n``
    squared, exact. ``identity_error`` is how far the covariance of all whitened vectors
    is from the identity at most.

    The fit counts a vector as often as it occurs, or once if ``repeats`` is false; ``n``
    is the number counted. Null vectors and those with null or non-finite components
    have no row; shorter ones count as padded with zeros. Repeated rows and ids are kept.
    """
    usable = vectors.where(is_finite(F.col(vector)))
    width = usable.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    x = F.concat(steps, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))
    rows = usable.select(F.col(row_id).alias("id"), x.alias("x")).withColumn("key", F.unhex(F.sha2(F.array_join("x", ","), 256)))
    count = F.count("*") if repeats else F.lit(1).cast("long")
    distinct = saved(rows.groupBy("key").agg(F.any_value("x").alias("x"), count.alias("n")), "distinct-vectors")

    n, *sums = distinct.agg(F.coalesce(F.sum("n"), F.lit(0)), *[F.sum(F.get("x", F.lit(i)) * F.col("n")) for i in range(width)]).first()
    mean = np.array([s / n for s in sums]) if n else np.zeros(width)
    spread = covariance(distinct, "x", "n", mean, n) if n else np.zeros((width, width))
    variance, axes = np.linalg.eigh(spread) if width else (np.zeros(0), np.zeros((0, 0)))
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    whole = float(np.trace(spread))
    real = variance > LEAST_SHARE * whole
    # Either sign of an axis is right; its largest entry is positive, so that reruns agree.
    axes = axes * np.where(np.take_along_axis(axes, np.abs(axes).argmax(0)[None], 0)[0] < 0, -1, 1) if width else axes
    project = axes[:, real] / np.sqrt(variance[real])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch.column(2)) - mean) @ project if len(batch) else np.zeros((0, project.shape[1]))
            starts = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * project.shape[1])
            whitened = pa.ListArray.from_arrays(starts, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), whitened, batch.column(3)], ["key", "n", "whitened", "deviation"])

    centred = F.zip_with("x", F.array(*[F.lit(s) for s in sums]).cast("array<long>"), lambda v, s: (v * F.lit(n) - s) * (v * F.lit(n) - s))
    deviation = F.aggregate(centred, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation")
    ready = distinct.select("key", "n", "x", deviation).mapInArrow(projected, "key binary, n long, whitened array<double>, deviation long")
    ready = saved(ready, "whitened-vectors")
    found = int(real.sum())
    error = np.abs(covariance(ready, "whitened", "n", np.zeros(found), n) - np.eye(found)).max() if found else 0.0
    missing = F.array_repeat(F.lit(None).cast("double"), len(variance) - found)
    return rows.select("id", "key").join(ready.drop("n"), "key").select(
        F.col("id").alias(row_id), F.lit(n).cast("long").alias("n"), "deviation", F.concat("whitened", missing).alias("whitened"),
        F.array(*[F.lit(float(v / whole) if whole else 0.0) for v in variance]).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
