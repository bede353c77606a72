import itertools
import math

import numpy as np
import pandas as pd
import pytest

from postaudit.operators import stats as T
from postaudit.plans import statistics as P
from tests.oracle import assert_same, duck

SQL_CASES = [
    (P.histogram, P.HISTOGRAM_SQL),
    (P.box_stats, P.BOX_STATS_SQL),
    (P.score_distribution, P.SCORE_DISTRIBUTION_SQL),
    (P.segment_means, P.SEGMENT_MEANS_SQL),
    (P.pearson_matrix, P.PEARSON_MATRIX_SQL),
    (P.spearman_matrix, P.SPEARMAN_MATRIX_SQL),
    (P.kendall_matrix, P.KENDALL_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql), tol=1e-9)


def _survey(folder):
    return pd.read_parquet(f"{folder}/survey_responses.parquet")


def _kendall_brute(x, y):
    n = len(x)
    conc = disc = tx = ty = 0
    for i in range(n):
        dx = np.sign(x[i + 1:] - x[i])
        dy = np.sign(y[i + 1:] - y[i])
        prod = dx * dy
        conc += int((prod > 0).sum())
        disc += int((prod < 0).sum())
        tx += int((dx == 0).sum())
        ty += int((dy == 0).sum())
    n0 = n * (n - 1) // 2
    den = (n0 - tx) * (n0 - ty)
    return (conc - disc) / math.sqrt(den) if den > 0 else None


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_spearman_and_kendall_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = _survey(data_dir)
    sp = {(r.col_a, r.col_b): r for r in P.spearman_matrix(spark, data_dir).collect()}
    kd = {(r.col_a, r.col_b): r for r in P.kendall_matrix(spark, data_dir).collect()}
    assert len(sp) == len(kd) == 64
    for a, b in itertools.product(T.SCORE_COLUMNS, T.SCORE_COLUMNS):
        pair = df[[a, b]].dropna() if a != b else df[[a]].dropna()
        x = pair[a].to_numpy(float)
        y = pair[b].to_numpy(float) if a != b else x
        assert sp[(a, b)].n == kd[(a, b)].n == len(x)
        want_s = pd.Series(x).rank().corr(pd.Series(y).rank()) if len(x) > 1 else None
        if want_s is None or math.isnan(want_s):
            assert sp[(a, b)].r is None
        else:
            assert abs(sp[(a, b)].r - want_s) < 1e-9
        want_k = _kendall_brute(x, y)
        if want_k is None:
            assert kd[(a, b)].r is None
        else:
            assert abs(kd[(a, b)].r - want_k) < 1e-9


def test_made_up_pair_gives_known_coefficients(spark):
    # Made-up pair with ties and one null on each side.
    x = [1, 2, 2, 3, 4, 5, 5, None, 7, 9]
    y = [2, 1, 1, 5, 4, None, 4, 8, 30, 6]
    as_float = lambda v: None if v is None else float(v)
    df = spark.createDataFrame([(as_float(a), as_float(b)) for a, b in zip(x, y)], "x double, y double")
    get = lambda frame: frame.where("col_a = 'x' AND col_b = 'y'").first().r
    assert abs(get(T.pearson_matrix(df, ["x", "y"])) - 0.553125) < 1e-6
    assert abs(get(T.spearman_matrix(df, ["x", "y"])) - 0.824258) < 1e-6
    assert abs(get(T.kendall_matrix(df, ["x", "y"])) - 0.603881) < 1e-6
    cmp = T.compare_correlations(df, "x", "y").first()
    assert cmp.recommended == "spearman" and cmp.strength == "very strong" and cmp.direction == "positive"
    assert (cmp.valid_rows, cmp.total_rows) == (8, 10)


def test_constant_and_empty_columns_give_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None)], "a double, b double, c double")
    for fn in (T.pearson_matrix, T.spearman_matrix, T.kendall_matrix):
        rows = {(r.col_a, r.col_b): r for r in fn(df, ["a", "b", "c"]).collect()}
        assert rows[("a", "b")].r is None and rows[("b", "b")].r is None and rows[("a", "a")].r == 1.0
        assert rows[("a", "c")].n == 0 and rows[("a", "c")].r is None
    with pytest.raises(ValueError):
        T.compare_correlations(df, "a", "missing")


def test_driver_importance_matches_numpy(spark, sf001):
    df = _survey(sf001)
    cols = T.KPI_COLUMNS + ["enps"]
    z = df[cols].dropna()
    z = (z - z.mean()) / z.std(ddof=1)
    X = np.column_stack([np.ones(len(z)), z[T.KPI_COLUMNS].to_numpy()])
    beta = np.linalg.lstsq(X, z["enps"].to_numpy(), rcond=None)[0][1:]
    got = {r.feature: r for r in P.driver_importance(spark, sf001).collect()}
    for f, b in zip(T.KPI_COLUMNS, beta):
        assert abs(got[f].coefficient - b) < 1e-9
        assert got[f].direction == ("positive" if b >= 0 else "negative")
    assert sorted(r.rank for r in got.values()) == list(range(1, 8))
    ranked = sorted(got.values(), key=lambda r: r.rank)
    assert all(ranked[i].abs_coefficient >= ranked[i + 1].abs_coefficient for i in range(6))


def test_compare_correlations_on_survey(spark, sf001):
    r = P.compare_correlations(spark, sf001).first()
    df = _survey(sf001)[["satisfaction", "enps"]]
    pair = df.dropna()
    assert abs(r.pearson - pair.satisfaction.corr(pair.enps)) < 1e-9
    assert abs(r.spearman - pair.satisfaction.rank().corr(pair.enps.rank())) < 1e-9
    assert r.valid_rows == len(pair) and r.total_rows == len(df)
    assert r.recommended == ("pearson" if abs(r.pearson - r.spearman) < 0.1 else "spearman")
