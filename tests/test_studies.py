"""Studies against SQL over the given tables, and against brute force on rows made up here."""

from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postaudit.operators import evidence, names, pay, places
from postaudit.plans import studies as P
from tests.oracle import assert_same, duck
from tests.test_edge_cases import RUN, rows

JOBS = ["salary_regimes", "title_gender_forms", "place_from_coordinates", "employer_typos", "term_prevalence_bounds", "share_intervals"]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(P, job)(spark, data_dir), duck(data_dir, getattr(P, f"{job.upper()}_SQL")))


def test_pay_periods_do_not_depend_on_the_currency(spark):
    wages = [12.5, 95.0, 1_900.0, 24_000.0, 27_000.0, 31_000.0, 40_000.0]
    for unit in (1, 0.01, 160):
        df = rows(spark, *[{"salary_min": w and w * unit, "salary_max": None} for w in [*wages, 0.0, -1.0, None]])
        got = {r.id: (r.pay_period, round(r.annual_min / unit), r.annual_max) for r in pay.salary_regimes(df.union(df)).collect()}
        assert [got[str(i + 1)][0] for i in range(7)] == ["hour", "day", "month", "year", "year", "year", "year"]
        assert len(got) == 7 and got["1"][1:] == (26_000, None)
    assert pay.salary_regimes(df.limit(0)).isEmpty()


def test_title_forms(spark):
    titles = {
        "Técnico/a de datos": "both", "Abogado (a)": "masculine", "Abogado(a)": "both", "Ingeniera o ingeniero": "both", "TÉCNICA": "feminine",
        "Chargé d'affaires": "masculine", "Dev F/H": "both", "tecnicos": "unmarked", "a/b testing": "unmarked", "camarero/as": "both", "": "unmarked",
    }
    for title, form in titles.items():
        assert pay.title_gender_forms(rows(spark, {"title": title})).first().form == form, title
    assert pay.title_gender_forms(rows(spark, {"title": None})).isEmpty()


def test_omission_weights_are_the_penalised_optimum(spark, sf001):
    df = spark.read.parquet(f"{sf001}/postings.parquet")
    got = pay.salary_omission_drivers(df).toPandas()
    assert np.allclose(np.log(got.odds_ratio).groupby(got.trait).sum(), 0, atol=1e-9)
    assert set(got.groupby("trait").postings.sum()) == {df.count()}
    # At the optimum, every level's expected missing salaries differ from the real ones by its weight.
    small = df.limit(400).toPandas()
    traits = [small.search_category, small.company.isna(), small.contract_time.fillna("missing")]
    number = {x: i for i, x in enumerate(sorted({(t, str(v)) for t, s in enumerate(traits) for v in s}), 1)}
    levels = np.array([[number[t, str(s.iloc[r])] for t, s in enumerate(traits)] for r in range(len(small))])
    missing = small.salary_min.isna().to_numpy(float)
    w = pay.fit_log_odds(levels, missing, 1 - missing, len(number))
    p = 1 / (1 + np.exp(-(w[0] + w[levels].sum(1))))
    assert (p - missing).sum() == pytest.approx(0, abs=1e-7)
    for i in number.values():
        assert ((missing - p)[(levels == i).any(1)]).sum() == pytest.approx(w[i], abs=1e-7)
    assert pay.salary_omission_drivers(df.limit(0)).isEmpty()


def test_nearest_place_across_the_date_line_and_poles(spark):
    rng = np.random.default_rng(3)
    spot = lambda n: np.column_stack([np.degrees(np.arcsin(rng.uniform(-1, 1, n))), rng.uniform(-180, 180, n)])
    known, asked = np.vstack([spot(60), [[0, 180], [90, 0]]]), np.vstack([spot(300), [[0.0, -179.99], [89.9, 140], [-90, 7]]])
    towns = spark.createDataFrame([(f"{i:02}", *map(float, k)) for i, k in enumerate(known)], "place string, latitude double, longitude double")
    points = spark.createDataFrame([tuple(map(float, a)) for a in asked], "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r for r in places.nearest_place(points, towns.union(towns)).collect()}
    space = lambda a: np.column_stack([np.cos(np.radians(a[:, 0])) * np.cos(np.radians(a[:, 1])), np.cos(np.radians(a[:, 0])) * np.sin(np.radians(a[:, 1])), np.sin(np.radians(a[:, 0]))])
    chord = np.linalg.norm(space(asked)[:, None] - space(known)[None], axis=2)
    for a, line in zip(asked, chord, strict=True):
        r = got[tuple(a)]
        assert r.place == f"{line.argmin():02}" and r.km == pytest.approx(2 * 6371 * np.arcsin(line.min() / 2), abs=0.01)
    assert places.nearest_place(points, towns.limit(0)).isEmpty()


def test_cities_with_few_or_no_rows(spark):
    df = rows(spark, {"location_name": "Toledo, X", "latitude": 40.0, "longitude": -4.0}, {"location_name": None, "latitude": 40.1, "longitude": -4.0},
              {"location_name": "España", "latitude": 0.0, "longitude": -4.0}, {"location_name": None, "latitude": 40.1, "longitude": None})
    got = {r.id: (r.city, r.distance_km) for r in places.place_from_coordinates(df).collect()}
    assert got == {"2": ("toledo", 11.1), "3": (None, 4447.8)}
    assert [tuple(r)[3:] for r in places.place_from_coordinates(df.where("id = '2'")).collect()] == [(None, None)]


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def test_close_names_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    found = set()
    # Made-up names of all lengths around the limits, each with copies that carry up to three random edits.
    for size in [3, 4, 5, 6, 9, 10, 11, 20, 38, 39, 40, 41, 42, 43, 60, 61, 90, 400]:
        base = "".join(rng.choice(list("abcñ "), size))
        found.add(base)
        for _ in range(12):
            name = list(base)
            for _ in range(int(rng.integers(1, 4))):
                at, kind = int(rng.integers(0, len(name))), int(rng.integers(0, 3))
                name[at : at + (kind > 0)] = ["x"] if kind < 2 else []
            found.add("".join(name))
    table = spark.createDataFrame([(n,) for n in found], "name string")
    got = {(r.a, r.b): r.distance for r in names.close_names(table).collect()}
    want = {}
    for a, b in combinations(found, 2):
        if abs(len(a) - len(b)) < 3 and (d := edits(a, b)) <= min(2, min(len(a), len(b)) // 5):
            want[a, b] = want[b, a] = d
    assert got == want and len(want) > 500


def test_the_list_of_remainders_is_never_broadcast(spark):
    table = spark.range(50).selectExpr("concat('made-up company ', id) AS name")
    plan = names.close_names(table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_terms_at_the_cut(spark):
    long = lambda end: "x" * (499 - len(end)) + " " + end
    df = rows(spark, {"description": long("gdpr")}, {"description": long("gdpr ")}, {"description": "El  GDPR"}, {"title": "AI\n Act", "description": ""}, {"description": "gdprs"})
    got = {r.term: (r.ads, r.using, r.unknown, r.pct_low, r.pct_high) for r in evidence.term_prevalence_bounds(df, ["gdpr", "ai act"]).collect()}
    assert got == {"gdpr": (5, 2, 2, 40.0, 80.0), "ai act": (5, 1, 2, 20.0, 60.0)}


def test_one_agency_widens_the_interval(spark):
    paid = [{"company": f"firm {i}", "salary_min": 1.0 if i % 2 else None} for i in range(40)]
    apart = evidence.share_intervals(rows(spark, *paid)).where("finding = 'with_salary' and search_category = 'ALL'").first()
    one = [r | {"company": "Agency S.L." if i % 2 else r["company"]} for i, r in enumerate(paid)]
    joint = evidence.share_intervals(rows(spark, *one)).where("finding = 'with_salary' and search_category = 'ALL'").first()
    assert (apart.share, apart.employers, joint.share, joint.employers) == (50, 40, 50, 21)
    assert joint.high - joint.low > 2 * (apart.high - apart.low)


def cheapest(values, penalty):
    def cost(cuts):
        parts = np.split(np.asarray(values, float), cuts)
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(cuts)

    every = [c for k in range(len(values)) for c in combinations(range(1, len(values)), k)]
    best = min(map(cost, every))
    return next(list(c) for c in every if cost(c) <= best + 1e-9)


def test_segments_equal_trying_all_cuts():
    rng = np.random.default_rng(7)
    for n in (1, 2, 3, 6, 10):
        for penalty in (0.0, 0.5, 3.0, 40.0):
            values = rng.integers(0, 4, n) + 5 * (np.arange(n) > n // 2)
            found = evidence.best_segments(values, penalty)
            assert [a for a, _ in found[1:]] == cheapest(values, penalty) and found[-1][1] == n
    assert evidence.best_segments(np.array([1, 2, 1]), 0.5 - 1e-12) == [(0, 3)]


def test_weeks_between_the_first_and_last_run(spark):
    week = lambda n: RUN + timedelta(weeks=n)
    counts = [4, 2, 2, 0, 2, 9, 9, 8, 9, 3]
    data = [{"id": f"{w}-{i}", "extracted_at": week(w)} for w, n in enumerate(counts) for i in range(n)]
    data += [{"id": "1-0", "extracted_at": week(5)}, {"search_category": "short", "extracted_at": week(0)}]
    got = [tuple(r)[1:] for r in evidence.volume_changepoints(rows(spark, *data)).orderBy("first_week").collect()]
    monday = datetime(2026, 7, 13, tzinfo=timezone.utc).date()
    assert got == [(monday, monday + timedelta(weeks=3), 4, 6, 1.5), (monday + timedelta(weeks=4), monday + timedelta(weeks=7), 4, 35, 8.75)]


def hotspots(ads):
    """Areas by their definition: longest lists first, ads in lower hotspots left out."""
    out = {}
    for category in {c for c, _, _ in ads}:
        own = {(i, a) for c, i, a in ads if c == category}
        areas = sorted({a[:k] for _, a in own for k in range(1, len(a) + 1)}, key=lambda a: -len(a))
        hot = []
        for area in areas:
            inside = [x for x in own if x[1][: len(area)] == area]
            free = [x for x in inside if not any(len(h) > len(area) and x[1][: len(h)] == h for h in hot)]
            if len(free) * 20 >= len(own):
                hot.append(area)
                out[category, " > ".join(area)] = (len(area), len(inside), len(free))
    return out


def test_hotspots_by_definition(spark, sf001):
    given = places.area_ads(spark.read.parquet(f"{sf001}/page_files.parquet")).collect()
    rng = np.random.default_rng(8)
    made = [("c", str(i), tuple("ES" if k == 0 else str(int(rng.zipf(1.5)) % 7) for k in range(int(rng.integers(1, 5))))) for i in range(400)]
    ads = {(r.search_category, r.id, tuple(r.area)) for r in given} | set(made)
    df = spark.createDataFrame([(c, i, list(a)) for c, i, a in ads], "search_category string, id string, area array<string>")
    got = places.area_hotspots(df).collect()
    assert {(r.search_category, r.area): (r.level, r.ads, r.own_ads) for r in got} == hotspots(ads) and len(got) > 20
    assert places.area_hotspots(df.where(F.lit(False))).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_mix_adjusted_pay_is_the_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    offers = duck(data_dir, r"""
        WITH r AS (SELECT search_category AS category, id, regexp_replace(lower(title), '^\s+|\s+$', '', 'g') AS title, salary_min,
                          CASE WHEN location_name <> 'España' THEN lower(regexp_replace(split_part(location_name, ',', 1), '^\s+|\s+$', '', 'g')) ELSE '' END AS city
                   FROM postings WHERE salary_min >= 17094)
        SELECT category, title, city, max(salary_min) AS salary FROM r
        WHERE title <> '' AND NOT contains(title, 'contract dummy job') AND NOT contains(title, 'job for testing') GROUP BY category, id, title, city""")
    log_pay = np.log(offers.salary.to_numpy())
    flags = [(offers[f].to_numpy()[:, None] == offers[f].unique()).astype(float) for f in ("category", "title", "city")]
    effects = np.linalg.lstsq(np.hstack(flags), log_pay, rcond=None)[0]
    own = dict(zip(offers.category.unique(), effects))
    others = (log_pay - offers.category.map(own)).mean()
    got = {r.search_category: r for r in P.mix_adjusted_pay(spark, data_dir).collect()}
    assert set(got) == set(own) and sum(r.offers for r in got.values()) == len(offers)
    for category, part in offers.groupby("category"):
        assert got[category].plain_pay == pytest.approx(np.exp(np.log(part.salary).mean()))
        if folder == "sf001":
            assert got[category].adjusted_pay == pytest.approx(np.exp(own[category] + others), rel=1e-6)


def test_mix_adjusted_pay_without_offers(spark):
    assert pay.mix_adjusted_pay(rows(spark, {"salary_min": 10.0})).isEmpty()
