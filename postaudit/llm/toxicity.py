"""Score texts for toxicity with a linear model over character n-grams.

Features are scaled by naive Bayes log-count ratios: how much commoner an n-gram
is in toxic than in other training texts. A logistic regression on the scaled
features sets the weights. Training uses at most ``MAX_ROWS`` labelled texts and
``MAX_FEATURES`` n-grams, so the model is small at any corpus size; scoring reads
every whole text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import ship_package, without

MAX_ROWS = 20_000
MAX_FEATURES = 4096
SIZES = (4, 5, 6)
BITS = 20
#: Characters worked on at once; bounds a task's memory however long the texts are.
CHUNK = 2_000_000


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (text number, hashed n-gram) arrays, for all n-grams of all texts. Texts start and end with a space."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) < CHUNK):
            size += len(texts[stop]) + 2
            stop += 1
        part = [f" {t} " for t in texts[start:stop]]
        code = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(t) for t in part])
        owner = np.repeat(np.arange(start, stop, dtype=np.int32), lengths)
        for n in SIZES:
            if len(code) < n:
                continue
            h = code[: len(code) - n + 1] + np.uint32(n)
            for i in range(1, n):
                h = h * np.uint32(0x01000193) ^ code[i : len(code) - n + 1 + i]
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            h >>= np.uint32(32 - BITS)
            whole = owner[: len(h)] == owner[n - 1 :]
            yield owner[: len(h)][whole], h[whole]
        start = stop


def _distinct(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(owner.astype(np.int64) << BITS | feature)
    return both >> BITS, both & ((1 << BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights
        total = np.full(len(texts), self.bias)
        held: dict[int, list[np.ndarray]] = {}
        for owner, h in ngrams(texts):
            known = np.flatnonzero(table[h])
            doc, feature = _distinct(owner[known], h[known])
            total += np.bincount(doc, table[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(docs: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, steps: int = 400, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by accelerated gradient steps on the sparse rows."""
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    col = np.concatenate(docs).astype(np.int64) if len(docs) else np.zeros(0, np.int64)
    value = ratios[col]
    norm = np.bincount(row, value**2, len(docs)) + 1
    rate = 4 / np.percentile(norm, 95)
    w = v = np.zeros(len(ratios))
    b = c = float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * v[col], len(docs)) + c, -30, 30)))
        error = (p - labels) / len(docs)
        slope = np.bincount(col, value * error[row], len(ratios)) + decay * v / len(ratios)
        w2, b2 = v - rate * slope, c - error.sum()
        v, c = w2 + k / (k + 3) * (w2 - w), b2 + k / (k + 3) * (b2 - b)
        w, b = w2, b2
    return w, b


def train_toxicity(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", seed: int = 0) -> ToxicityModel:
    """Train on ``labels(row_id, toxic)`` and the texts of ``docs`` with those ids.

    Of more than ``MAX_ROWS`` labels, the ones with the smallest hashes are taken.
    Null labels are left out; null texts count as empty. Without labels of both
    kinds or texts to go with them, every text scores the share of toxic labels (one half if there are none).
    """
    ship_package(docs.sparkSession)
    marks = labels.where("toxic is not null").groupBy(row_id).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64(row_id, F.lit(seed)), row_id).limit(MAX_ROWS)
    # At most MAX_ROWS short rows, so it may go to every task.
    body = F.lower(F.coalesce(F.col(text), F.lit(""))).alias("body")
    rows = docs.select(row_id, body).join(F.broadcast(chosen), row_id).select("body", "toxic")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, toxic = batch["body"].tolist(), batch["toxic"].to_numpy(np.int64)
            count = np.zeros((2, 1 << BITS), np.int64)
            for owner, h in ngrams(texts):
                doc, feature = _distinct(owner, h)
                for k in (0, 1):
                    count[k] += np.bincount(feature[toxic[doc] == k], minlength=1 << BITS)
            used = np.flatnonzero(count.sum(0))
            yield pd.DataFrame({"feature": used, "clean": count[0, used], "toxic": count[1, used]})

    sums = rows.mapInPandas(tally, "feature int, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    kinds = {r[0]: r[1] for r in chosen.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        share = 0.5 if not kinds else min(0.999, max(0.001, float(next(iter(kinds)))))
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    ratio = F.log((F.col("toxic") + 1) / (kinds[1] + 2)) - F.log((F.col("clean") + 1) / (kinds[0] + 2))
    signal = F.abs(F.col("ratio")) * F.sqrt(F.least(F.col("toxic"), F.lit(kinds[1])) + F.col("clean") * kinds[1] / kinds[0])
    best = sums.where("clean + toxic >= 3").withColumn("ratio", ratio).orderBy(signal.desc(), "feature").limit(MAX_FEATURES).select("feature", "ratio").toPandas()
    features, ratios = best["feature"].to_numpy(np.int64), best["ratio"].to_numpy(float)

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = np.full(1 << BITS, -1, np.int32)
        place[features] = np.arange(len(features))
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in range(len(batch))]
            for owner, h in ngrams(batch["body"].tolist()):
                known = np.flatnonzero(place[h] >= 0)
                doc, feature = _distinct(owner[known], h[known])
                for d, part in zip(*_grouped(doc, place[feature]), strict=True):
                    found[d].append(part)
            held = [np.unique(np.concatenate(f)).astype(np.int16).tobytes() if f else b"" for f in found]
            yield pd.DataFrame({"toxic": batch["toxic"], "held": held})

    sample = rows.mapInPandas(present, "toxic int, held binary").toPandas()
    if sample.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(kinds[1] / kinds[0])))
    order = sample.sort_values(["toxic", "held"], kind="stable")
    weights, bias = _fit([np.frombuffer(x, np.int16) for x in order["held"]], order["toxic"].to_numpy(float), ratios)
    return ToxicityModel(features, weights * ratios, bias)


def _grouped(key: np.ndarray, value: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    keys, starts = np.unique(key, return_index=True)
    return keys.tolist(), np.split(value, starts[1:]) if len(keys) else []


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic; empty and null texts get one too. An old score column is replaced."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(body: pd.Series) -> pd.Series:
        return pd.Series(model.score(body.tolist()))

    return without(docs, "score").withColumn("score", score(F.lower(F.coalesce(F.col(text), F.lit("")))))
