import pytest

from postaudit.operators import market as M
from postaudit.plans import market as P
from tests.oracle import assert_same, duck

JOBS = [
    "description_language_mix", "employer_master", "equal_role_pay", "geocode_audit", "listing_survival", "pay_fairness_by_market",
    "posting_history", "quarterly_market_report", "salary_range_width", "vacancy_reposts",
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(P, job)(spark, data_dir), duck(data_dir, getattr(P, f"{job.upper()}_SQL")))


def test_spellings_of_one_employer_share_a_key(spark):
    # Names made up for this test.
    names = ["Ejemplo Ibérica S.A.U.", "EJEMPLO IBERICA", " ejemplo  ibérica, sau", "S.L.", "¡!", "O'Neil’s & Co SL SA"]
    keys = [r.k for r in spark.createDataFrame([(n,) for n in names], "company string").select(M.employer_key().alias("k")).collect()]
    assert keys == ["ejemplo iberica"] * 3 + ["sl", "", "oneils co"]
