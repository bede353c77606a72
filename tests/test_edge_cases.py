"""Hand-written rows for the semantic traps: each test builds its own small, made-up input."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from postaudit.operators import analysis as A
from postaudit.operators import quality as Q
from postaudit.operators import staging as C
from postaudit.sources.schema import RAW_COLUMNS, RAW_SCHEMA, ContractError, enforce_contract

RUN = datetime(2026, 7, 6, 15, 20, 32, tzinfo=timezone.utc)


def rows(spark, *records):
    """Made-up postings rows: every column defaults to a plain value unless given."""
    base = {c: None for c in RAW_COLUMNS}
    base.update(id="1", search_category="it-jobs", source_page="p1", extracted_at=RUN, created=RUN)
    data = []
    for i, rec in enumerate(records):
        row = dict(base, id=str(i + 1))
        row.update(rec)
        data.append(tuple(row[c] for c in RAW_COLUMNS))
    plain = type(RAW_SCHEMA)([type(f)(f.name, f.dataType, True) for f in RAW_SCHEMA.fields])
    return spark.createDataFrame(data, plain)


def test_location_classes_and_city_share(spark):
    df = rows(spark, {"location_name": None}, {"location_name": "España"}, {"location_name": "Madrid"},
              {"location_name": "Madrid, X"})
    got = {r.granularity: r.postings for r in A.location_granularity(df).collect()}
    assert got == {"missing": 1, "country_level": 1, "region_or_city_only": 1, "city_and_region": 1}
    share = A.named_city_share(df).first()
    assert (share.named_rows, share.base_rows, share.share_pct) == (2, 2, 100.0)
    top = A.city_ranking(df).collect()
    assert [(r.city, r.postings, r.pct_of_locatable) for r in top] == [("Madrid", 2, 100.0)]


def test_company_keys(spark):
    df = rows(spark, {"company": "ACME"}, {"company": "Acme"}, {"company": "Acme "}, {"company": "Ac.me"},
              {"company": "\tAcme"})
    conc = A.company_concentration(df).first()
    assert conc.distinct_companies == 2 and conc.named_postings == 5
    variants = Q.spelling_variants(df).collect()
    assert len(variants) == 1 and variants[0].n_spellings == 5
    keys = {r.company: r.company_key for r in C.normalise_company(df).collect()}
    assert keys["\tAcme"] == keys["Acme "] == keys["ACME"] == "acme" and keys["Ac.me"] == "ac.me"


def test_french_title_pattern(spark):
    df = rows(spark, {"title": "Dev F/H"}, {"title": "Chargé de mission"}, {"title": "chef/hotel"}, {"title": None},
              {"title": "Charge de mission"}, {"title": "Stagiaire en stage"}, {"title": "cf/hx"})
    assert A.title_pattern_count(df).first().french_pattern_titles == 3


def test_staleness_is_strict(spark):
    df = rows(spark, {"created": RUN - timedelta(days=30)}, {"created": RUN - timedelta(days=30, seconds=1)},
              {"created": None})
    r = A.posting_staleness(df, as_of=RUN).first()
    assert (r.older_than_30d, r.older_than_90d, r.total) == (1, 0, 3)


def test_weeks_split_on_monday(spark):
    sunday = datetime(2026, 7, 5, 23, 59, 59, tzinfo=timezone.utc)
    monday = datetime(2026, 7, 6, 0, 0, 0, tzinfo=timezone.utc)
    weeks = {str(r.week_start): r.postings for r in A.weekly_volume(rows(spark, {"created": sunday}, {"created": monday})).collect()}
    assert weeks == {"2026-06-29": 1, "2026-07-06": 1}


def test_salary_floor_boundary(spark):
    df = rows(spark, {"salary_min": 17093.0}, {"salary_min": 17094.0}, {"salary_min": None})
    r = A.salary_presence(df).first()
    assert (r.with_salary_value, r.excluded_non_annual, r.mean_salary_min, r.median_salary_min) == (2, 1, 17094.0, 17094.0)
    flags = {r.salary_min: (r.is_non_annual, r.salary_min_annual) for r in C.flag_non_annual(df).collect()}
    assert flags == {17093.0: (True, None), 17094.0: (False, 17094.0), None: (None, None)}


def test_description_lengths_at_ceiling(spark):
    df = rows(spark, *[{"description": None if n is None else "é" * n} for n in (499, 500, 501, None)])
    r = A.truncation_rate(df).first()
    assert (r.at_ceiling, r.below_ceiling, r.pct_truncated) == (1, 1, 25.0)


def test_half_present_salary(spark):
    df = rows(spark, {"salary_min": 28.5, "salary_max": None}, {"salary_min": 30000.0, "salary_max": 20000.0})
    assert Q.inverted_ranges(df).first().inverted == 1
    pairs = {r.pair_name: r for r in Q.paired_presence(df).collect()}
    assert (pairs["salary"].both, pairs["salary"].only_first) == (1, 1)
    s = Q.scale_misparse_check(df).first()
    assert (s.non_integer_values, s.low_rows, s.low_min_x1000) == (1, 1, 28500.0)


def test_duplicate_rules(spark):
    same = {"id": "7", "title": "A", "source_page": "p1"}
    df = rows(spark, same, dict(same, source_page="p2"), {"id": "8", "search_category": "hr-jobs"},
              {"id": "8", "search_category": "it-jobs", "title": "changed"})
    classes = {r.duplicate_class: (r.ids, r.rows) for r in Q.duplicate_classes(df).collect()}
    assert classes == {"within_category": (1, 2), "cross_category": (1, 2)}
    ident = {r.id: r.identical for r in Q.duplicate_identity(df).collect()}
    assert ident == {"7": True, "8": False}
    combos = {r.combination: r.ids for r in Q.overlap_combinations(df).collect()}
    assert combos == {"hr-jobs + it-jobs": 1}


def test_first_occurrence_uses_page_number(spark):
    df = rows(spark, {"id": "9", "source_page": "p10", "title": "ten"}, {"id": "9", "source_page": "p2", "title": "two"})
    assert C.dedupe_first(df).first().title == "two"


def test_test_records_dropped_but_null_titles_kept(spark):
    df = rows(spark, {"title": "Contract Dummy Job"}, {"title": "JOB FOR TESTING now"}, {"title": None}, {"title": "Analyst"})
    assert sorted((r.title or "") for r in C.drop_test_records(df).collect()) == ["", "Analyst"]


def test_contract_rejects_drift(spark):
    df = rows(spark, {"title": "a"})
    with pytest.raises(ContractError, match="unexpected=\\['extra'\\]"):
        enforce_contract(df.withColumn("extra", F.lit(1)))
    with pytest.raises(ContractError, match="missing=\\['title'\\]"):
        enforce_contract(df.drop("title"))


def page(spark, *ids):
    """A made-up page file holding one posting per id."""
    body = '{"results": [' + ", ".join(f'{{"id": "{i}"}}' for i in ids) + "]}"
    return spark.createDataFrame(
        [("landing/jobs_it-jobs_p1_20260706_061422.json", body, None)], "file_path string, body string, landed_at timestamp"
    )
