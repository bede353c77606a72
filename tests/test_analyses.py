import pytest

from postaudit.plans import analyses as P
from tests.oracle import assert_same, duck

CASES = [
    (P.load_verification, P.LOAD_VERIFICATION_SQL),
    (P.category_frequency, P.CATEGORY_FREQUENCY_SQL),
    (P.page_counts, P.PAGE_COUNTS_SQL),
    (P.location_granularity, P.LOCATION_GRANULARITY_SQL),
    (P.city_ranking, P.CITY_RANKING_SQL),
    (P.location_employers, P.LOCATION_EMPLOYERS_SQL),
    (P.salary_presence, P.SALARY_PRESENCE_SQL),
    (P.description_lengths, P.DESCRIPTION_LENGTHS_SQL),
    (P.truncation_rate, P.TRUNCATION_RATE_SQL),
    (P.top_companies, P.TOP_COMPANIES_SQL),
    (P.company_concentration, P.COMPANY_CONCENTRATION_SQL),
    (P.title_pattern_count, P.TITLE_PATTERN_COUNT_SQL),
    (P.title_pattern_breakdown, P.TITLE_PATTERN_BREAKDOWN_SQL),
    (P.posting_staleness, P.POSTING_STALENESS_SQL),
    (P.presence_by_group, P.PRESENCE_BY_GROUP_SQL),
    (P.coarse_locations, P.COARSE_LOCATIONS_SQL),
    (P.named_city_share, P.NAMED_CITY_SHARE_SQL),
    (P.weekly_volume, P.WEEKLY_VOLUME_SQL),
    (P.staleness_from_latest, P.STALENESS_FROM_LATEST_SQL),
    (P.page_matrix, P.PAGE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql))
