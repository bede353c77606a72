"""Distributions and correlations: the numbers behind histograms, box plots and heat maps.

Correlations are pairwise-complete: each pair of columns uses only the rows
where both are non-null. Rows are unpivoted to one row per (pair, x, y).
Pearson aggregates them per pair with ``covar_samp`` / ``stddev_samp``;
Spearman and Kendall first reduce them to ``(pair, x, y, count)`` cells with a
map-side aggregate, so their cost grows with the number of distinct value
combinations, not rows.
Undefined coefficients (constant columns, fewer than two rows) are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.functions.columns import round_half_up
from postaudit.operators.quantiles import order_statistics, ranked_counts

KPI_COLUMNS = ["satisfaction", "engagement", "workload", "wellbeing", "growth", "pay_fairness", "manager_support"]
SCORE_COLUMNS = KPI_COLUMNS + ["enps"]


def _rows() -> Column:
    return F.count(F.lit(1))


def _check_columns(df: DataFrame, cols: Sequence[str]) -> None:
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")


def _stack_columns(df: DataFrame, cols: Sequence[str], name: str = "kpi", value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    parts = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(cols)}, {parts}) AS ({name}, {value})")


# ---------------------------------------------------------------- distributions


def histogram(df: DataFrame, col: str = "salary_min", bins: int = 40) -> DataFrame:
    """Equal-width counts over [min, max]; the last bin is closed; empty bins kept."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), _rows().alias("n"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    lower_of = lambda i: lo + (i - F.lit(1)) * width
    raw_bin = F.least(F.floor((F.col("v") - lo) / width).cast("int") + F.lit(1), F.lit(bins))
    # Align with the stated bounds where floating division lands one bin off.
    b = F.when(F.col("v") < lower_of(raw_bin), raw_bin - 1).otherwise(raw_bin)
    b = F.when((b < bins) & (F.col("v") >= lower_of(b + F.lit(1))), b + 1).otherwise(b)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.greatest(F.least(b, F.lit(bins)), F.lit(1)))
    counts = vals.groupBy(b.alias("bin")).agg(_rows().alias("postings"))
    grid = bounds.where(F.col("n") > 0).select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    i = F.col("bin")
    return grid.join(counts, on="bin", how="left").select(
        i.cast("int").alias("bin"),
        F.when(hi == lo, lo).otherwise(lower_of(i)).alias("lower"),
        F.when(hi == lo, lo).otherwise(lo + i * width).alias("upper"),
        F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
    ).orderBy("bin")


def score_distribution(df: DataFrame, cols: Sequence[str] = SCORE_COLUMNS, top: int = 10) -> DataFrame:
    """Per 0..top score column: integer bins [k-0.5, k+0.5) (top+0.5 falls in bin top), mean and median."""
    _check_columns(df, cols)
    long = _stack_columns(df, cols).where(F.col("value").isNotNull())
    v = F.col("value")
    score = F.when(v == F.lit(top + 0.5), F.lit(top)).when((v >= F.lit(-0.5)) & (v < F.lit(top + 0.5)), F.floor(v + F.lit(0.5)).cast("int"))
    counts = long.where(score.isNotNull()).groupBy("kpi", score.alias("score")).agg(_rows().alias("responses"))
    means = _stack_columns(df.agg(*[F.avg(F.col(f"`{c}`")).alias(c) for c in cols]), cols, value="kpi_mean")
    medians = order_statistics(long, ["kpi"], "value", linear={"kpi_median": 0.5}).drop("n")
    grid = means.select("kpi", "kpi_mean", F.explode(F.sequence(F.lit(0), F.lit(top))).alias("score"))
    return (
        grid.join(counts, on=["kpi", "score"], how="left")
        .join(medians, on="kpi", how="left")
        .select("kpi", F.col("score").cast("int").alias("score"),
                F.coalesce("responses", F.lit(0)).cast("long").alias("responses"), "kpi_mean", "kpi_median")
    )


def box_stats(df: DataFrame, col: str = "salary_min", by: str = "search_category") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, outliers; groups ranked by median."""
    base = df.where(F.col(by).isNotNull() & F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("v"))
    q = order_statistics(base, [by], "v", linear={"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select("*", (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_hi"))
    cells = base.groupBy(by, "v").agg(_rows().alias("c"))
    inner = cells.join(fences.select(by, "_lo", "_hi"), on=by).groupBy(by).agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi")), F.col("c")).otherwise(F.lit(0))).cast("long").alias("outliers"),
    )
    # One row per group reaches this ranking window.
    rank = F.row_number().over(Window.orderBy(F.asc("median"), F.asc(by)))
    return fences.join(inner, on=by).select(
        by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers", rank.cast("int").alias("order_rank")
    )


def column_box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The figures of ``box_stats`` for several columns over the whole table, one row per column."""
    _check_columns(df, cols)
    return box_stats(_stack_columns(df, cols, "column", "value"), "value", "column")


def segment_means(df: DataFrame, segment: str = "segment", kpis: Sequence[str] = KPI_COLUMNS) -> DataFrame:
    """Mean (2 dp) of each KPI per non-null segment."""
    _check_columns(df, [segment, *kpis])
    wide = df.where(F.col(segment).isNotNull()).groupBy(segment).agg(*[F.avg(F.col(f"`{k}`")).alias(k) for k in kpis])
    long = _stack_columns(wide, kpis, value="mean", keep=[segment])
    return long.select(segment, "kpi", round_half_up("mean", 2).alias("mean"))


# ---------------------------------------------------------------- correlations


def _mirror(pairs: DataFrame, diagonal: DataFrame, lower_only: bool) -> DataFrame:
    """Unordered pairs (a < b in column order) plus their mirror images and the diagonal, or the mirror images alone."""
    flipped = pairs.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r", "n")
    if lower_only:
        return flipped
    return pairs.unionByName(flipped).unionByName(diagonal)


def _diagonal(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """r = 1 for columns with two or more values that are not all equal, else null."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(f"`{c}`")).alias(f"n{i}"), F.min(F.col(f"`{c}`")).alias(f"lo{i}"), F.max(F.col(f"`{c}`")).alias(f"hi{i}")]
    parts = ", ".join(f"'{c}', n{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    long = df.agg(*aggs).selectExpr(f"stack({len(cols)}, {parts}) AS (col_a, n, lo, hi)")
    return long.select(
        "col_a", F.col("col_a").alias("col_b"),
        F.when((F.col("n") >= 2) & (F.col("hi") > F.col("lo")), F.lit(1.0)).alias("r"),
        F.col("n").cast("long").alias("n"),
    )


def pair_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_a, col_b, x, y``: every complete row of every unordered pair (column order)."""
    pairs = list(combinations(cols, 2))
    parts = ", ".join(f"'{a}', '{b}', CAST(`{a}` AS DOUBLE), CAST(`{b}` AS DOUBLE)" for a, b in pairs)
    long = df.selectExpr(f"stack({len(pairs)}, {parts}) AS (col_a, col_b, x, y)")
    return long.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def pearson_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame | None:
    """``col_a, col_b, r, n`` for each unordered pair with complete rows.

    Rows are unpivoted to one row per (pair, x, y) and aggregated per pair with
    the numerically stable ``covar_samp`` / ``stddev_samp`` (partial aggregates
    combine map-side; a few aggregate functions instead of four per pair).
    """
    if len(cols) < 2:
        return None
    sums = pair_rows(df, cols).groupBy("col_a", "col_b").agg(
        _rows().alias("n"), F.covar_samp("x", "y").alias("c"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")
    )
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("c"), F.col("sx") * F.col("sy")))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return sums.select("col_a", "col_b", r.alias("r"), F.col("n").cast("long").alias("n"))


def pearson_matrix(df: DataFrame, cols: Sequence[str] = SCORE_COLUMNS, lower_only: bool = False) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of columns, diagonal included."""
    _check_columns(df, cols)
    pairs = pearson_pairs(df, cols)
    return _diagonal(df, cols) if pairs is None else _with_empty_pairs(df, cols, pairs, lower_only)


def pair_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_a, col_b, x, y, c``: complete-row counts per value combination of each unordered pair."""
    return pair_rows(df, cols).groupBy("col_a", "col_b", "x", "y").agg(_rows().alias("c"))


def _with_ranks(cells: DataFrame) -> DataFrame:
    """Cells with the ranks ``rx`` and ``ry`` of their values within the pair, both sides ranked in one call.

    Ties share the mean of their positions; ranks are centred on their mean, (n + 1) / 2.
    """
    pair = ["col_a", "col_b"]
    side = lambda s: F.struct(F.lit(s).alias("side"), F.col(s).alias("v"))
    long = cells.select(*pair, "x", "y", "c", F.explode(F.array(side("x"), side("y"))).alias("s")).select(*pair, "x", "y", "c", "s.*")
    ranked = ranked_counts(long.groupBy(*pair, "side", "v").agg(F.sum("c").alias("_k")), [*pair, "side"], "v", "_k")
    rank = F.col("_cum") - F.col("_k") + (F.col("_k") - F.col("_n")) / F.lit(2.0)
    both = long.join(ranked.select(*pair, "side", "v", rank.alias("rank")), [*pair, "side", "v"])
    of = lambda s: F.max(F.when(F.col("side") == s, F.col("rank"))).alias(f"r{s}")
    return both.groupBy(*pair, "x", "y").agg(F.max("c").alias("c"), of("x"), of("y"))


def spearman_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_a, col_b, r, n`` for each unordered pair with complete rows."""
    c, rx, ry = F.col("c"), F.col("rx"), F.col("ry")
    sums = _with_ranks(pair_cells(df, cols)).groupBy("col_a", "col_b").agg(
        F.sum(c).alias("n"), F.sum(c * rx * ry).alias("sxy"), F.sum(c * rx * rx).alias("sxx"), F.sum(c * ry * ry).alias("syy")
    )
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return sums.select("col_a", "col_b", r.alias("r"), F.col("n").cast("long").alias("n"))


def spearman_matrix(df: DataFrame, cols: Sequence[str] = SCORE_COLUMNS, lower_only: bool = False) -> DataFrame:
    """Pairwise-complete Spearman rho: Pearson r of average ranks taken within each pair's complete rows."""
    _check_columns(df, cols)
    return _with_empty_pairs(df, cols, spearman_pairs(df, cols), lower_only)


def _with_empty_pairs(df: DataFrame, cols: Sequence[str], pairs: DataFrame, lower_only: bool = False) -> DataFrame:
    """Add pairs without complete rows (n = 0, r null), mirror, and add the diagonal."""
    names = list(combinations(cols, 2))
    parts = ", ".join(f"'{a}', '{b}'" for a, b in names)
    all_pairs = df.sparkSession.range(1).selectExpr(f"stack({len(names)}, {parts}) AS (col_a, col_b)") if names else None
    if all_pairs is not None:
        pairs = all_pairs.join(pairs, on=["col_a", "col_b"], how="left").select(
            "col_a", "col_b", "r", F.coalesce("n", F.lit(0)).cast("long").alias("n")
        )
    return _mirror(pairs, _diagonal(df, cols), lower_only)


def _tied_pairs(cells: DataFrame, side: str) -> DataFrame:
    per_value = cells.groupBy("col_a", "col_b", side).agg(F.sum("c").alias("_k"))
    return per_value.groupBy("col_a", "col_b").agg(F.sum(F.col("_k").cast("double") * (F.col("_k") - 1) / 2).alias(f"t{side}"))


def _concordance(cells: DataFrame) -> DataFrame:
    """``col_a, col_b, s``: concordant minus discordant row pairs of each column pair.

    Two different x ranks first differ at one binary digit. For each digit, ranks
    with equal higher digits form a block, and its rows with a 1 there are compared
    with those with a 0 through running counts over y. Every pair of rows is so
    counted once, with as many passes over the cells as the ranks have digits.
    """
    pair = ["col_a", "col_b"]
    values = cells.groupBy(*pair, "x").agg(F.max(F.lit(1)).alias("_k"))
    ranks = ranked_counts(values, pair, "x", "_k").select(
        *pair, "x", (F.col("_cum") - 1).alias("rank"), F.sequence(F.lit(0), F.length(F.bin(F.col("_n") - 1)) - 1).alias("digits")
    )
    split = cells.join(ranks, [*pair, "x"]).select(*pair, "rank", "y", "c", F.explode("digits").alias("digit"))
    block = F.call_function("shiftright", F.col("rank"), F.col("digit") + 1).alias("block")
    high = F.call_function("shiftright", F.col("rank"), F.col("digit")) % 2 == 1
    sides = split.groupBy(*pair, "digit", block, "y").agg(
        F.sum(F.when(high, 0).otherwise(F.col("c"))).alias("low"), F.sum(F.when(high, F.col("c")).otherwise(0)).alias("high")
    )
    counted = ranked_counts(sides, [*pair, "digit", "block"], "y", "low")
    # Decimals: the products outgrow a long above some billions of rows.
    balance = (F.col("_cum") - F.col("low") - (F.col("_n") - F.col("_cum"))).cast("decimal(19,0)")
    return counted.groupBy(*pair).agg(F.sum(F.col("high").cast("decimal(19,0)") * balance).cast("double").alias("s"))


def kendall_matrix(df: DataFrame, cols: Sequence[str] = SCORE_COLUMNS, lower_only: bool = False) -> DataFrame:
    """Pairwise-complete Kendall tau-b, exact, counted over the distinct (x, y) cells of each pair of columns."""
    _check_columns(df, cols)
    pair = ["col_a", "col_b"]
    cells = pair_cells(df, cols)
    totals = cells.groupBy(*pair).agg(F.sum("c").alias("n"))
    parts = totals.join(_tied_pairs(cells, "x"), on=pair).join(_tied_pairs(cells, "y"), on=pair).join(_concordance(cells), on=pair)
    n0 = F.col("n").cast("double") * (F.col("n") - 1) / 2
    denom = (n0 - F.col("tx")) * (n0 - F.col("ty"))
    r = F.when(denom > 0, F.col("s") / F.sqrt(denom))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    taus = parts.select(*pair, r.cast("double").alias("r"), F.col("n").cast("long").alias("n"))
    return _with_empty_pairs(df, cols, taus, lower_only)


# ---------------------------------------------------------------- comparison and drivers


def _strength(r: Column) -> Column:
    a = F.abs(r)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(a < 0.2, F.lit("very weak"))
        .when(a < 0.4, F.lit("weak"))
        .when(a < 0.6, F.lit("moderate"))
        .when(a < 0.8, F.lit("strong"))
        .otherwise(F.lit("very strong"))
    )


def compare_correlations(df: DataFrame, a: str = "satisfaction", b: str = "enps", threshold: float = 0.1) -> DataFrame:
    """Pearson and Spearman of two columns, the gap, the recommended one and its labels."""
    _check_columns(df, [a, b])
    pair = ["col_a", "col_b"]
    p = pearson_pairs(df, [a, b]).select(*pair, F.col("r").alias("pearson"), F.col("n").alias("valid_rows"))
    s = spearman_pairs(df, [a, b]).select(*pair, F.col("r").alias("spearman"))
    # The pair's name row keeps one output row even when the pair has no complete rows.
    name = df.sparkSession.range(1).selectExpr(f"stack(1, '{a}', '{b}') AS (col_a, col_b)")
    row = name.join(p, on=pair, how="left").join(s, on=pair, how="left").withColumn(
        "total_rows", df.agg(_rows()).scalar()
    )
    pearson, spearman = F.col("pearson"), F.col("spearman")
    gap = F.abs(pearson - spearman)
    rec = F.when(gap.isNull(), F.lit(None).cast("string")).when(gap < F.lit(threshold), F.lit("pearson")).otherwise(F.lit("spearman"))
    coef = F.when(rec == "pearson", pearson).when(rec == "spearman", spearman)
    return row.select(
        F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), "pearson", "spearman",
        gap.alias("gap"), rec.alias("recommended"), coef.alias("coefficient"), _strength(coef).alias("strength"),
        F.when(coef.isNull(), F.lit(None).cast("string")).when(coef > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"), F.col("total_rows").cast("long").alias("total_rows"),
    )


def driver_importance(df: DataFrame, target: str = "enps", features: Sequence[str] = KPI_COLUMNS) -> DataFrame:
    """Standardised OLS coefficients of the features on the target, ranked by absolute value.

    With every column standardised by its sample deviation over the complete
    rows, the OLS slopes (with intercept) solve R_xx beta = r_xy, where R is the
    correlation matrix. Spark computes R in one aggregate over the rows; only
    the (features + 1)^2 coefficients reach the driver for the solve.
    """
    cols = [*features, target]
    _check_columns(df, cols)
    complete = df.where(F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    aggs = [F.covar_samp(F.col(f"`{a}`"), F.col(f"`{b}`")).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = complete.agg(*aggs).first()
    k = len(cols)
    cov = np.full((k, k), np.nan)
    for i in range(k):
        for j in range(i, k):
            v = row[f"{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    spark = df.sparkSession
    schema = "feature string, coefficient double, abs_coefficient double, rank int, direction string"
    sd = np.sqrt(np.diag(cov))
    if not np.all(np.isfinite(cov)) or np.any(sd == 0):
        return spark.createDataFrame([(f, None, None, None, None) for f in features], schema)
    corr = cov / np.outer(sd, sd)
    beta = np.linalg.lstsq(corr[:-1, :-1], corr[:-1, -1], rcond=None)[0]
    order = sorted(range(len(features)), key=lambda i: (-abs(beta[i]), features[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(f, float(beta[i]), float(abs(beta[i])), rank[i], "positive" if beta[i] >= 0 else "negative") for i, f in enumerate(features)]
    return spark.createDataFrame(rows, schema)
