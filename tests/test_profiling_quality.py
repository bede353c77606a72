import pytest
from postaudit.plans import quality as Q
from tests.oracle import duck


def test_spelling_variants_match_python(spark, odd_dir):
    import re

    companies = duck(odd_dir, "SELECT company FROM postings WHERE company IS NOT NULL")["company"]
    groups = {}
    for c in companies:
        key = re.sub(r"[^a-z0-9]", "", c.lower().strip())
        groups.setdefault(key, set()).add(c)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r.company_key: list(r.spellings) for r in Q.spelling_variants(spark, odd_dir).collect()}
    assert got == want


def test_approx_quantiles_rank_error(spark, sf001):
    df = duck(sf001, "SELECT search_category, salary_min FROM postings WHERE salary_min >= 17094")
    for r in Q.approx_salary_quantiles(spark, sf001).collect():
        vals = sorted(df[df.search_category == r.search_category].salary_min)
        assert r.n == len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            import math

            target = math.ceil(p * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == q]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * len(vals) + 1e-9
