"""Distribution and correlation jobs, each of ``(spark, data_dir)``.

Salary distributions read ``postings``; score distributions, correlations and
the driver ranking read ``survey_responses``. ``*_SQL`` constants state the
same results in SQL where SQL can say them.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from postaudit.operators import stats as T
from postaudit.sources.tables import postings, survey_responses


def histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Forty equal-width bins of salary_min over its observed range, empty bins kept."""
    return T.histogram(postings(spark, data_dir), "salary_min", bins)


HISTOGRAM_SQL = """
WITH v AS (SELECT salary_min AS v FROM postings WHERE salary_min IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 40 AS w FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 41) t(i) WHERE (SELECT count(*) FROM v) > 0),
x AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(40, CAST(floor((v - lo) / w) AS INTEGER) + 1) END AS bin FROM v, b)
SELECT bins.bin, CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * w END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * w END AS upper,
       (SELECT count(*) FROM x WHERE x.bin = bins.bin) AS postings
FROM bins, b
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of salary_min per search category, ranked by median."""
    return T.box_stats(postings(spark, data_dir), "salary_min", "search_category")


BOX_STATS_SQL = """
WITH v AS (SELECT search_category AS g, salary_min AS v FROM postings WHERE search_category IS NOT NULL AND salary_min IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.g AS search_category, n, q1, median, q3,
       min(v.v) FILTER (WHERE v.v >= lo) AS lower_whisker, max(v.v) FILTER (WHERE v.v <= hi) AS upper_whisker,
       count(*) FILTER (WHERE v.v < lo OR v.v > hi) AS outliers,
       CAST(row_number() OVER (ORDER BY median, f.g) AS INTEGER) AS order_rank
FROM f JOIN v ON v.g = f.g GROUP BY f.g, n, q1, median, q3, lo, hi
"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each 0-10 survey score in integer bins, with its mean and median."""
    return T.score_distribution(survey_responses(spark, data_dir))


SCORE_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS kpi, CAST(s AS INTEGER) AS score,
       (SELECT count(*) FROM survey_responses WHERE {c} IS NOT NULL AND
          CASE WHEN {c} = 10.5 THEN 10 WHEN {c} >= -0.5 AND {c} < 10.5 THEN floor({c} + 0.5) END = s) AS responses,
       (SELECT avg({c}) FROM survey_responses) AS kpi_mean, (SELECT quantile_cont({c}, 0.5) FROM survey_responses) AS kpi_median
FROM range(0, 11) t(s)"""
    for c in T.SCORE_COLUMNS
)


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each survey score per segment."""
    return T.segment_means(survey_responses(spark, data_dir))


SEGMENT_MEANS_SQL = " UNION ALL ".join(
    f"SELECT segment, '{c}' AS kpi, round(avg({c}), 2) AS mean FROM survey_responses WHERE segment IS NOT NULL GROUP BY segment"
    for c in T.KPI_COLUMNS
)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation between every pair of survey scores."""
    return T.pearson_matrix(survey_responses(spark, data_dir))


PEARSON_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n FROM survey_responses"""
    for a, b in product(T.SCORE_COLUMNS, T.SCORE_COLUMNS)
)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Spearman rank correlation between every pair of survey scores."""
    return T.spearman_matrix(survey_responses(spark, data_dir))


def _pair_ranks_sql(a: str, b: str) -> str:
    """Complete rows of (a, b) with average ranks (ties share the mean of their positions)."""
    return f"""(SELECT x, y,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
      FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM survey_responses
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL))"""


SPEARMAN_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0 THEN {'1.0' if a == b else 'corr(rx, ry)'} END AS r,
       count(*) AS n FROM {_pair_ranks_sql(a, b)}"""
    for a, b in product(T.SCORE_COLUMNS, T.SCORE_COLUMNS)
)


def _kendall_sql(a: str, b: str) -> str:
    rows = f"(SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM survey_responses WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN (n * (n - 1) / 2 - tx) * (n * (n - 1) / 2 - ty) > 0
            THEN s / sqrt((n * (n - 1) / 2 - tx) * (n * (n - 1) / 2 - ty)) END AS r, n
FROM (SELECT (SELECT count(*) FROM {rows}) AS n,
             (SELECT coalesce(sum(k * (k - 1) / 2), 0) FROM (SELECT count(*) AS k FROM {rows} GROUP BY x)) AS tx,
             (SELECT coalesce(sum(k * (k - 1) / 2), 0) FROM (SELECT count(*) AS k FROM {rows} GROUP BY y)) AS ty,
             (SELECT coalesce(sum(sign(q.x - p.x) * sign(q.y - p.y)), 0) FROM
                (SELECT row_number() OVER () AS i, x, y FROM {rows}) p JOIN
                (SELECT row_number() OVER () AS i, x, y FROM {rows}) q ON p.i < q.i) AS s)"""


KENDALL_MATRIX_SQL = " UNION ALL ".join(_kendall_sql(a, b) for a, b in product(T.SCORE_COLUMNS, T.SCORE_COLUMNS))


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Kendall tau-b between every pair of survey scores."""
    return T.kendall_matrix(survey_responses(spark, data_dir))


def compare_correlations(spark: SparkSession, data_dir: str, a: str = "satisfaction", b: str = "enps", threshold: float = 0.1) -> DataFrame:
    """Pearson against Spearman for two survey scores, with a recommendation and labels."""
    return T.compare_correlations(survey_responses(spark, data_dir), a, b, threshold)


def driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey scores ranked by their standardised linear effect on the likelihood to recommend."""
    return T.driver_importance(survey_responses(spark, data_dir))


COMPARE_CORRELATIONS_SQL = f"""
WITH p AS (SELECT count(*) AS valid_rows,
                  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS pearson,
                  CASE WHEN count(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0 THEN corr(rx, ry) END AS spearman
           FROM {_pair_ranks_sql("satisfaction", "enps")}),
c AS (SELECT *, abs(pearson - spearman) AS gap,
             CASE WHEN abs(pearson - spearman) IS NULL THEN NULL WHEN abs(pearson - spearman) < 0.1 THEN 'pearson' ELSE 'spearman' END
               AS recommended FROM p),
k AS (SELECT *, CASE recommended WHEN 'pearson' THEN pearson WHEN 'spearman' THEN spearman END AS coefficient FROM c)
SELECT 'satisfaction' AS var_a, 'enps' AS var_b, pearson, spearman, gap, recommended, coefficient,
       CASE WHEN coefficient IS NULL THEN NULL WHEN abs(coefficient) < 0.2 THEN 'very weak' WHEN abs(coefficient) < 0.4 THEN 'weak'
            WHEN abs(coefficient) < 0.6 THEN 'moderate' WHEN abs(coefficient) < 0.8 THEN 'strong' ELSE 'very strong' END AS strength,
       CASE WHEN coefficient IS NULL THEN NULL WHEN coefficient > 0 THEN 'positive' ELSE 'negative' END AS direction,
       valid_rows, (SELECT count(*) FROM survey_responses) AS total_rows
FROM k
"""
