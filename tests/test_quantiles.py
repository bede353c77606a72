import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postaudit.operators.quantiles import order_statistics


def _lower(values, p):
    s = sorted(values)
    return s[max(math.ceil(p * len(s)), 1) - 1]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    hot=st.lists(st.integers(-50, 50), min_size=1, max_size=300),
    cold=st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5)), max_size=40),
    buckets=st.sampled_from([2, 3, 8]),
)
def test_order_statistics_match_numpy(spark, hot, cold, buckets):
    rows = [("hot", float(v)) for v in hot] + [(g, float(v)) for g, v in cold] + [("hot", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = order_statistics(df, ["g"], "v", lower={"med": 0.5, "q9": 0.9}, linear={"q1": 0.25, "mid": 0.5}, buckets=buckets)
    got = {r.g: r for r in out.collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        r = got[g]
        assert r.n == len(vals)
        assert r.med == _lower(vals, 0.5) and r.q9 == _lower(vals, 0.9)
        assert abs(r.q1 - np.quantile(vals, 0.25)) < 1e-9 and abs(r.mid - np.median(vals)) < 1e-9


def test_whole_table_statistics(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]] + [(None,)], "v double")
    r = order_statistics(df, [], "v", lower={"med": 0.5}, linear={"mid": 0.5}, buckets=2).first()
    assert (r.n, r.med, r.mid) == (4, 2.0, 2.5)
