import math
import re

import pandas as pd
import pytest
from postaudit.plans import runs as R
from postaudit.sources.tables import postings
from tests.oracle import assert_same, duck

SQL_CASES = [
    (R.run_quality_scorecard, R.RUN_QUALITY_SCORECARD_SQL),
    (R.posting_first_seen, R.POSTING_FIRST_SEEN_SQL),
    (R.staleness_by_run, R.STALENESS_BY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def _raw_pandas(folder):
    df = duck(folder, "SELECT * FROM postings")
    df["page"] = df.source_page.str.extract(r"^p(\d+)$")[0].astype(float)
    return df


def _test_title(t):
    return t is not None and ("contract dummy job" in t.lower() or "job for testing" in t.lower())


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
