import pytest

from postaudit.plans import analyses as P
from tests.oracle import assert_same, duck

CASES = [
    (P.salary_by_contract_time, P.SALARY_BY_CONTRACT_TIME_SQL),
    (P.company_category_spread, P.COMPANY_CATEGORY_SPREAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))
