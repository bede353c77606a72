import collections
import json
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postaudit.operators.structure import value_type_census
from postaudit.plans import structure as S
from postaudit.sources import landing
from postaudit.sources.landing import PROFILED_PATHS
from tests import landing_model as M


@pytest.fixture(scope="module")
def pf(sf001):
    return pd.read_parquet(f"{sf001}/page_files.parquet")


@pytest.fixture(scope="module")
def pf_big(data_root):
    return pd.read_parquet(f"{data_root}/sf0.1/page_files.parquet")


@pytest.mark.parametrize("which", ["pf", "pf_big"])
def test_field_states_match_model(spark, request, sf001, data_root, which):
    frame = request.getfixturevalue(which)
    folder = sf001 if which == "pf" else f"{data_root}/sf0.1"
    want = collections.Counter()
    for _, cat, _, _, _, rec in M.records(frame):
        for p in PROFILED_PATHS:
            s = M.state(M.get_path(rec, p))
            want[(cat, p, s)] += 1
            want[("ALL", p, s)] += 1
    rows = S.field_states(spark, folder).collect()
    assert {(r.scope, r.path) for r in rows} == {(k[0], k[1]) for k in want}
    for r in rows:
        assert r.present == want[(r.scope, r.path, "present")]
        assert r.null_values == want[(r.scope, r.path, "null")]
        assert r.empty == want[(r.scope, r.path, "empty")]
        assert r.absent == want[(r.scope, r.path, "absent")]
        assert r.present + r.null_values + r.empty + r.absent == r.records


def test_field_states_of_made_up_records(spark):
    # Made-up records covering each state of a.b.
    texts = ['{}', '{"a": null}', '{"a": "s"}', '{"a": {"b": null}}', '{"a": {"b": ""}}', '{"a": {"b": []}}',
             '{"a": {"b": 0}}', '{"a": {"b": false}}', '{"a": {"b": {}}}', '{"a": {"b": " "}}']
    recs = spark.createDataFrame([("c", t) for t in texts], "search_category string, t string").select(
        "search_category", F.parse_json("t").alias("rec"))
    from postaudit.operators.structure import field_states

    r = field_states(recs, ["a.b"]).where("scope = 'ALL'").first()
    assert (r.absent, r.null_values, r.empty, r.present) == (3, 1, 2, 4)


def test_key_consistency_matches_model(spark, sf001, pf):
    recs = M.records(pf)
    counts = collections.Counter(k for *_, rec in recs if isinstance(rec, dict) for k in rec.keys())
    got = {r.key_name: r for r in S.key_consistency(spark, sf001).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k].records_with_key == n and got[k].total_records == len(recs)
        assert got[k].presence == ("always" if n == len(recs) else "sometimes")


def test_value_census_and_flag_split(spark, data_root, pf_big):
    folder = f"{data_root}/sf0.1"
    want = collections.Counter()
    flagged = held = 0
    for *_, rec in M.records(pf_big):
        if not (isinstance(rec, dict) and "salary_min" in rec):
            continue
        held += 1
        v = rec.get("salary_is_predicted", M.MISSING)
        if v is M.MISSING:
            key = (None, "absent")
        else:
            kind = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}.get(type(v), "number")
            key = (json.dumps(v, separators=(",", ":"), ensure_ascii=False), kind)
        want[key] += 1
        flagged += (v == "1") or (not isinstance(v, bool) and isinstance(v, (int, float)) and v == 1)
    got = {(r.value_json, r.json_type): r.records for r in S.value_type_census(spark, folder).collect()}
    assert got == dict(want)
    split = S.predicted_flag_split(spark, folder).first()
    assert (split.records_with_salary_key, split.flagged, split.not_flagged) == (held, flagged, held - flagged)


def test_value_census_tells_written_forms_apart(spark):
    values = ["1", "1.0", '"1"', "1", "2.50", "null", "12345678901234567890"]
    df = spark.createDataFrame([(f'{{"salary_min": 1, "flag": {v}}}',) for v in values], "text string")
    got = value_type_census(df.select(F.parse_json("text").alias("rec")), "flag").collect()
    assert {(r.value_json, r.json_type, r.records) for r in got} == {
        ("1", "number", 2), ("1.0", "number", 1), ('"1"', "string", 1), ("2.5", "number", 1), ("null", "null", 1), ("12345678901234567890", "number", 1),
    }


def test_timestamp_audit_matches_model(spark, data_root, pf_big):
    parsed = [M.iso(rec.get("created")) if isinstance(rec, dict) else None for *_, rec in M.records(pf_big)]
    ok = [p for p in parsed if p is not None]
    r = S.timestamp_audit(spark, f"{data_root}/sf0.1").first()
    assert (r.records, r.failures, r.earliest, r.latest) == (len(parsed), len(parsed) - len(ok), min(ok), max(ok))


def _pages(frame):
    out = collections.defaultdict(list)
    for path, parts, doc in M.files(frame):
        if parts is None:
            continue
        results = doc.get("results") if isinstance(doc, dict) else None
        c = doc.get("count") if isinstance(doc, dict) else None
        out[(parts[0], parts[2])].append((parts[1], doc is not M.MISSING,
                                          len(results) if isinstance(results, list) else 0,
                                          c if isinstance(c, int) and not isinstance(c, bool) else None))
    return out


def _model_rows(frame):
    rows = []
    for path, cat, page, run, pos, rec in M.records(frame):
        g = lambda p: M.get_path(rec, p)
        rows.append((
            M.text_of(g("id")), M.text_of(g("title")), M.text_of(g("description")), M.text_of(g("company.display_name")),
            M.text_of(g("redirect_url")), cat, M.text_of(g("category.tag")), M.text_of(g("category.label")),
            M.text_of(g("location.display_name")), M.number_of(g("latitude")), M.number_of(g("longitude")),
            M.number_of(g("salary_min")), M.number_of(g("salary_max")), M.text_of(g("salary_is_predicted")),
            M.text_of(g("contract_type")), M.text_of(g("contract_time")), M.iso(g("created")), f"p{page}", run,
        ))
    return rows


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_only_whole_bodies_are_readable(spark):
    bodies = {
        '{"results":[]}': True, ' {"results": []}\n': True, '{"results":[]}]': False, '{"results":[]}] junk [': False, '{"results":[]} junk': False,
        '{"results":[]}, {}': False, '{"count":1,"count":2,"results":[]}': True, "": False, '{"results":[': False,
    }
    files = spark.createDataFrame(list(bodies.items()), "body string, expected boolean")
    got = {r.body: r.readable for r in landing.parse_documents(files).collect()}
    assert got == bodies


def test_page_labels_keep_their_digits(spark):
    # A made-up page file whose name writes its page with a leading zero.
    body = '{"results": [{"id": "1"}]}'
    files = spark.createDataFrame([("landing/jobs_it-jobs_p03_20260706_061422.json", body)], "file_path string, body string")
    row = landing.flatten(landing.records(landing.accepted_documents(files))).first()
    assert row.source_page == "p03"
