"""Exact order statistics per group, computed from value counts.

Rows are first reduced to ``(group, value, count)`` with a partial (map-side)
aggregate, so a heavily repeated value or a hot group costs one row per
distinct value, not one per input row. Every value's cumulative count inside
its group is then a distributed prefix sum:

1. each group's distinct values are cut into ``buckets`` contiguous value
   ranges at approximate quantiles of those values (a bounded sketch per group);
2. bucket totals give each bucket's offset within its group (a running sum over
   at most ``buckets`` rows per group);
3. a running sum inside each (group, bucket) plus the offset gives the exact
   cumulative count.

So no task ever holds all distinct values of a hot group: each holds about
1/buckets of them. Each requested statistic is then the smallest value whose
cumulative count reaches its rank. Nothing is collected to the driver and no
per-row Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.functions.columns import col_of

DEFAULT_BUCKETS = 64


def ranked_counts(
    counts: DataFrame, group_cols: Sequence[str], value: str, count: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``_cum`` (count of values <= this one in its group) and ``_n`` (group total)
    to pre-aggregated ``(group_cols, value, count)`` rows with distinct values per group."""
    g = list(group_cols)
    whole_table = not g
    if whole_table:
        # One group. Its key is taken from the data (values are never null here, so it is
        # always 0) rather than a literal, so the joins below stay hash equi-joins.
        counts, g = counts.withColumn("_all", F.isnull(F.col(value)).cast("int")), ["_all"]
    probs = [i / buckets for i in range(1, buckets)]
    # The total keeps the count column here, so all steps below share one shuffle of the counts.
    bounds = counts.groupBy(*g).agg(F.percentile_approx(F.col(value), probs, 1000).alias("_bounds"), F.sum(count).alias("_n"))
    # Binary search for the number of bounds below the value.
    cut = counts.join(bounds, on=g).withColumn("_b", F.lit(0))
    for step in [1 << i for i in reversed(range((buckets - 1).bit_length()))]:
        below = F.get("_bounds", F.col("_b") + (step - 1)) < F.col(value)
        cut = cut.withColumn("_b", F.col("_b") + F.when(below, step).otherwise(0))
    cut = cut.drop("_bounds")
    totals = cut.groupBy(*g, "_b").agg(F.sum(count).alias("_bc"))
    # At most `buckets` rows per group reach these windows.
    by_bucket = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(
        *g,
        "_b",
        (F.sum("_bc").over(by_bucket) - F.col("_bc")).alias("_off"),
    )
    inside = Window.partitionBy(*g, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        cut.join(offsets, on=[*g, "_b"])
        .withColumn("_cum", F.col("_off") + F.sum(count).over(inside))
        .drop("_b", "_off")
    )
    return out.drop("_all") if whole_table else out


def value_counts_with_rank(
    df: DataFrame, group_cols: Sequence[str], value: str | Column, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """``group_cols, _v, _c, _cum, _n``: each distinct non-null value with its count,
    cumulative count in ascending order and the group's total count."""
    v = col_of(value)
    vc = df.where(v.isNotNull()).groupBy(*group_cols, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return ranked_counts(vc, group_cols, "_v", "_c", buckets)


def _kth(k: Column) -> Column:
    """Smallest value whose cumulative count is at least k (1-based rank)."""
    return F.min(F.when(F.col("_cum") >= k, F.col("_v")))


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str | Column,
    lower: dict[str, float] | None = None,
    linear: dict[str, float] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per group: ``n`` plus the requested statistics of the non-null values.

    ``lower[name] = p``: the smallest value v with at least p*n values <= v
    (k-th smallest, k = ceil(p*n)); p = 0.5 is the lower median.
    ``linear[name] = p``: linear interpolation between order statistics at the
    0-based position p*(n-1), as pandas and numpy do; p = 0.5 averages the two
    middle values when n is even.
    Groups without values are absent from the result.
    """
    lower = lower or {}
    linear = linear or {}
    ranked = value_counts_with_rank(df, group_cols, value, buckets)
    n = F.col("_n")
    aggs = [F.max("_n").alias("n")]
    for name, p in lower.items():
        k = F.greatest(F.ceil(n * F.lit(p)), F.lit(1))
        aggs.append(_kth(k).alias(name))
    for name, p in linear.items():
        h = (n - F.lit(1)) * F.lit(p)
        aggs.append(_kth(F.floor(h) + F.lit(1)).alias(f"_{name}_lo"))
        aggs.append(_kth(F.ceil(h) + F.lit(1)).alias(f"_{name}_hi"))
        aggs.append(F.max(h - F.floor(h)).alias(f"_{name}_frac"))
    out = ranked.groupBy(*group_cols).agg(*aggs)
    for name in linear:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out = out.withColumn(name, F.when(frac == 0, lo).otherwise(lo + frac * (hi - lo))).drop(
            f"_{name}_lo", f"_{name}_hi", f"_{name}_frac"
        )
    return out.withColumn("n", F.col("n").cast("long"))
