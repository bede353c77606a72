import pytest

from postaudit.plans import analyses, runs, statistics
from postaudit.streaming import jobs as J
from tests.oracle import assert_same, duck

CASES = [
    (statistics.compare_correlations, statistics.COMPARE_CORRELATIONS_SQL),
    (J.stream_run_monitor, runs.STREAM_RUN_MONITOR_SQL),
    (J.stream_weekly_volume, analyses.WEEKLY_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))
