"""Laws that hold whatever the data: partitioning does not change results, age counts fall with days."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postaudit.operators import analysis as A
from postaudit.operators import staging as C
from postaudit.operators import stats as T
from postaudit.sources.tables import postings, survey_responses


def test_rank_correlations_do_not_depend_on_partitioning(spark, odd_dir):
    df = survey_responses(spark, odd_dir)
    for fn in (T.spearman_matrix, T.kendall_matrix):
        one = sorted(map(tuple, fn(df.repartition(1)).collect()), key=repr)
        many = sorted(map(tuple, fn(df.repartition(5)).collect()), key=repr)
        assert [(a, b, n) for a, b, _, n in one] == [(a, b, n) for a, b, _, n in many]
        assert all((x is None and y is None) or abs(x - y) < 1e-12 for (_, _, x, _), (_, _, y, _) in zip(one, many))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.integers(0, 800), min_size=2, max_size=5, unique=True))
def test_staleness_falls_as_days_rise(spark, sf0001, days):
    days = sorted(days)
    row = A.posting_staleness(postings(spark, sf0001), days=days).first()
    counts = [row[i] for i in range(len(days))]
    assert counts == sorted(counts, reverse=True)


def test_first_occurrence_is_idempotent(spark, odd_dir):
    once = C.dedupe_first(postings(spark, odd_dir))
    twice = C.dedupe_first(once)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
