import pytest

from postaudit.plans import structure as S
from tests.oracle import assert_same, duck

CASES = [
    (S.field_states, S.FIELD_STATES_SQL),
    (S.key_consistency, S.KEY_CONSISTENCY_SQL),
    (S.value_type_census, S.VALUE_TYPE_CENSUS_SQL),
    (S.predicted_flag_split, S.PREDICTED_FLAG_SPLIT_SQL),
    (S.timestamp_audit, S.TIMESTAMP_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder, sql))
