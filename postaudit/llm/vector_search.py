"""Exact nearest vectors by inner product, found by columnar branch and bound.

Queries and candidates are cut into blocks, and every pair of blocks is one group.
Blocks are large, so few copies of a vector are shuffled. Inside a group, the
candidates stream past the queries in batches, and scores build up dimension block
by dimension block. What the dimensions still to come can add is bounded by the
product of the remaining norms, so pairs that can no longer reach a query's best k,
earlier batches included, leave early; no pair is dropped on an estimate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.llm.frames import ship_package

QUERY_BLOCK = 32768
ROW_BLOCK = 32768
#: Queries and rows whose scores are held in one matrix.
BATCH = (512, 1024)
DIMENSIONS = 16


def _padded(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def best_of_batch(
    queries: np.ndarray, rows: np.ndarray, own: np.ndarray, row_ids: np.ndarray, k: int, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of all pairs that may be among a query's best ``k`` rows, ties included.

    A row never meets its own id. ``known`` is the score each query's best ``k`` rows of other batches reach.
    """
    width = queries.shape[1]
    # Whole numbers add up exactly in doubles below 2**53, else in 64-bit integers.
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width < 2**53
    kind = np.float64 if exact else np.int64
    order = np.argsort(-(np.abs(queries).sum(0) * np.abs(rows).sum(0)), kind="stable")
    q, r = queries[:, order].astype(kind), rows[:, order].astype(kind)
    rest = lambda m: np.sqrt(np.cumsum((m.astype(float) ** 2)[:, ::-1], 1)[:, ::-1])
    left_q, left_r = np.pad(rest(q), ((0, 0), (0, 1))), np.pad(rest(r), ((0, 0), (0, 1)))
    at = min(width, 2 * DIMENSIONS)
    score = q[:, :at] @ r[:, :at].T
    slack = 1e-6 * (1 + left_q[:, :1] * left_r[:, 0].max(initial=0))
    least = known
    if rows.shape[0] > k and np.isneginf(known).any():
        floor = score - (left_q[:, at][:, None] * left_r[:, at][None, :] + slack)
        floor[own[:, None] == row_ids[None, :]] = -np.inf
        least = np.maximum(known, np.partition(floor, -k, 1)[:, -k])
    while True:
        may = score + left_q[:, at][:, None] * left_r[:, at][None, :] >= least[:, None] - slack
        # Whole blocks multiply faster than single pairs as long as many are left.
        if at == width or np.count_nonzero(may) * 50 < may.size:
            break
        end = min(width, at + DIMENSIONS)
        score += q[:, at:end] @ r[:, at:end].T
        at = end
    i, j = np.nonzero(may)
    other = own[i] != row_ids[j]
    i, j = i[other], j[other]
    total = score[i, j]
    while at < width and len(i):
        end = min(width, at + DIMENSIONS)
        # In slices, so the gathered columns stay small.
        for a in range(0, len(i), 1 << 16):
            part = slice(a, a + (1 << 16))
            total[part] += np.einsum("ij,ij->i", q[i[part], at:end], r[j[part], at:end])
        at = end
        reach = left_q[i, at] * left_r[j, at] + slack[i, 0]
        low = total - reach
        by = np.lexsort((-low, i))
        first = np.searchsorted(i[by], np.arange(len(q)))
        kth = np.minimum(first + k - 1, len(by) - 1)
        full = (first + k - 1 < len(by)) & (i[by][kth] == np.arange(len(q)))
        least = np.maximum(known, np.where(full, low[by][kth], -np.inf))
        keep = total + reach >= least[i]
        i, j, total = i[keep], j[keep], total[keep]
    return i, j, total.astype(np.int64)


def best_of_block(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """``query_id, vec_id, score`` of every query's best ``k`` rows, ties to the smaller id."""
    out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    for a in range(0, len(queries), BATCH[0]):
        q, ids = queries[a : a + BATCH[0]], own[a : a + BATCH[0]]
        known = np.full(len(q), -np.inf)
        i, found, score = (np.empty(0, np.int64) for _ in range(3))
        for b in range(0, len(rows), BATCH[1]):
            near, j, more = best_of_batch(q, rows[b : b + BATCH[1]], ids, row_ids[b : b + BATCH[1]], k, known)
            i, found, score = np.concatenate([i, near]), np.concatenate([found, row_ids[b + j]]), np.concatenate([score, more])
            by = np.lexsort((found, -score, i))
            i, found, score = i[by], found[by], score[by]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            known[i[place == k - 1]] = score[place == k - 1]
            i, found, score = i[place < k], found[place < k], score[place < k]
        out.append(pd.DataFrame({"query_id": ids[i], "vec_id": found, "score": score}))
    return pd.concat(out)


def search(vectors: DataFrame, is_query: Column, k: int = 5, row_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of ``floor(scale * x)`` components.

    Every usable row is a candidate for every query but itself; ties go to the
    smaller id, and fewer rows than ``k`` give fewer results. Null vectors and
    vectors with null, NaN or infinite components take no part. Shorter vectors
    count as padded with zeros. Scores must fit a long.
    """
    ship_package(vectors.sparkSession)
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(v.isNotNull() & F.col(row_id).isNotNull()).where(~bad).select(
        F.col(row_id).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"), is_query.alias("asks")
    )
    n, asked, width = usable.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    # Small tables are cut finer, so that several tasks share them.
    row_block = min(ROW_BLOCK, max(1024, n // 16))
    q_blocks, r_blocks = max(1, -(-asked // QUERY_BLOCK)), max(1, -(-n // row_block))
    spot = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = usable.where("asks").select("id", "v", spot(q_blocks).alias("qb"), every(r_blocks).alias("rb"))
    rows = usable.select("id", "v", spot(r_blocks).alias("rb"), every(q_blocks).alias("qb"))

    def best(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        ids = [x["id"].to_numpy(np.int64) for x in (a, b)]
        return best_of_block(_padded(a["v"], width), _padded(b["v"], width), *ids, k)

    found = asking.groupBy("qb", "rb").cogroup(rows.groupBy("qb", "rb")).applyInPandas(best, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
