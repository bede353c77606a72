"""Studies of pay, places, employer names and volume, each of ``(spark, data_dir)``, with SQL of the same results where SQL can state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postaudit.operators import evidence, names, pay, places
from postaudit.plans.market import CITY_SQL, EMPLOYER_KEY_SQL
from postaudit.sources.tables import page_files, postings


def salary_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly, daily, monthly and yearly pay told apart, with every salary as a yearly figure."""
    return pay.salary_regimes(postings(spark, data_dir))


def title_gender_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job titles that address men, women or both per search category, and the pay offered with each form."""
    return pay.title_gender_forms(postings(spark, data_dir))


def salary_omission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits of a posting that go with a missing salary, each with the others held equal."""
    return pay.salary_omission_drivers(postings(spark, data_dir))


def mix_adjusted_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay per search category as if all of them offered the same mix of job titles and places."""
    return pay.mix_adjusted_pay(postings(spark, data_dir))


def place_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest known city of postings that have coordinates but no place of their own."""
    return places.place_from_coordinates(postings(spark, data_dir))


def area_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas in which a search category's ads gather, from country to town, each ad counted once."""
    return places.area_hotspots(places.area_ads(page_files(spark, data_dir)))


def employer_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer names that look like misspellings of a more frequent employer."""
    return names.employer_typos(postings(spark, data_dir))


def term_prevalence_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest share of ads that use each governance term, given that descriptions are cut."""
    return evidence.term_prevalence_bounds(postings(spark, data_dir))


def share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published shares with intervals that allow for employers who post many similar ads."""
    return evidence.share_intervals(postings(spark, data_dir))


def volume_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a search category's number of new postings shifts to another level."""
    return evidence.volume_changepoints(postings(spark, data_dir))


# ---------------------------------------------------------------- the same results in DuckDB's SQL

SALARY_REGIMES_SQL = """
WITH o AS (SELECT DISTINCT id, salary_min, salary_max FROM postings WHERE salary_min > 0),
t AS (SELECT quantile_disc(salary_min, 0.5) AS typical FROM o),
p AS (SELECT id, salary_min, salary_max, arg_min({'name': name, 'factor': factor}, abs(ln(salary_min * factor / typical))) AS period
      FROM o, t, (VALUES ('hour', 2080), ('day', 260), ('month', 12), ('year', 1)) periods(name, factor) GROUP BY 1, 2, 3)
SELECT id, salary_min, salary_max, period.name AS pay_period, salary_min * period.factor AS annual_min, salary_max * period.factor AS annual_max FROM p
"""


def _any_word(words: list[str]) -> str:
    return rf"regexp_matches(t, '(^|[^\p{{L}}])({'|'.join(words)})([^\p{{L}}]|$)')"


TITLE_GENDER_FORMS_SQL = rf"""
WITH r AS (SELECT search_category, strip_accents(lower(title)) AS t, CASE WHEN salary_min >= 17094 THEN salary_min END AS salary
           FROM postings WHERE title IS NOT NULL),
w AS (SELECT *, {_any_word(pay.MASCULINE)} AS he, {_any_word(pay.FEMININE)} AS she,
             regexp_matches(t, '(^|[^\p{{L}}\p{{Nd}}])(f/h|h/f|m/f|f/m)([^\p{{L}}\p{{Nd}}]|$)|\p{{L}}(/as?|\(a\))([^\p{{L}}\p{{Nd}}]|$)') AS marked FROM r)
SELECT search_category, CASE WHEN marked OR (he AND she) THEN 'both' WHEN he THEN 'masculine' WHEN she THEN 'feminine' ELSE 'unmarked' END AS form,
       count(*) AS postings, count(salary) AS usable, quantile_disc(salary, 0.5) AS median_salary
FROM w GROUP BY 1, 2
"""

PLACE_FROM_COORDINATES_SQL = rf"""
WITH r AS (SELECT * FROM postings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
c AS (SELECT lower(regexp_replace(split_part(location_name, ',', 1), '^\s+|\s+$', '', 'g')) AS place, median(latitude) AS a0, median(longitude) AS b0
      FROM r WHERE contains(location_name, ',') GROUP BY 1 HAVING place <> ''),
q AS (SELECT DISTINCT id, latitude, longitude FROM r WHERE location_name IS NULL OR location_name = 'España'),
s AS (SELECT DISTINCT latitude AS a, longitude AS b FROM q),
d AS (SELECT a, b, place, 2 * 6371 * asin(sqrt(least(1, sin(radians(a - a0) / 2) ** 2 + cos(radians(a)) * cos(radians(a0)) * sin(radians(b - b0) / 2) ** 2))) AS km
      FROM s, c),
n AS (SELECT a, b, min({{'km': km, 'place': place}}) AS best FROM d GROUP BY 1, 2)
SELECT id, latitude, longitude, CASE WHEN best.km <= 50 THEN best.place END AS city, round(best.km, 1) AS distance_km
FROM q LEFT JOIN n ON latitude = a AND longitude = b
"""

EMPLOYER_TYPOS_SQL = f"""
WITH k AS (SELECT {EMPLOYER_KEY_SQL} AS employer_key, count(*) AS postings FROM postings WHERE company IS NOT NULL GROUP BY 1),
p AS (SELECT a.employer_key, a.postings, b.employer_key AS likely_key, b.postings AS likely_postings, levenshtein(a.employer_key, b.employer_key) AS distance,
             least(length(a.employer_key), length(b.employer_key)) AS shorter
      FROM k a JOIN k b ON b.postings > a.postings AND abs(length(a.employer_key) - length(b.employer_key)) <= 2)
SELECT employer_key, postings, likely_key, likely_postings, distance FROM p WHERE distance <= 2 AND distance * 5 <= shorter
QUALIFY row_number() OVER (PARTITION BY employer_key ORDER BY distance, likely_postings DESC, likely_key) = 1
"""

_INNER = r"[^\p{L}\p{Nd}]"


def _uses(term: str) -> str:
    words = term.replace(" ", r"\s+")
    inside = lambda text, end: f"coalesce(regexp_matches(lower({text}), '(^|{_INNER}){words}{end}'), false)"
    whole = f"({_INNER}|$)"
    cut = f"CASE WHEN length(description) = 500 THEN {inside('description', _INNER)} ELSE {inside('description', whole)} END"
    return f"{{'term': '{term}', 'uses': {inside('title', whole)} OR {cut}}}"


TERM_PREVALENCE_BOUNDS_SQL = f"""
WITH r AS (SELECT search_category, id, unnest([{", ".join(map(_uses, evidence.GOVERNANCE_TERMS))}]) AS t, coalesce(length(description) NOT IN (0, 500), false) AS whole
           FROM postings),
a AS (SELECT search_category, id, t.term AS term, bool_or(t.uses) AS uses, bool_or(whole) AS whole FROM r GROUP BY 1, 2, 3),
c AS (SELECT search_category, term, count(*) AS ads, count(*) FILTER (WHERE uses) AS using_, count(*) FILTER (WHERE NOT uses AND NOT whole) AS unknown FROM a GROUP BY 1, 2)
SELECT search_category, term, ads, using_ AS "using", unknown, ((2000 * using_ + ads) // (2 * ads)) / 10.0 AS pct_low,
       ((2000 * (using_ + unknown) + ads) // (2 * ads)) / 10.0 AS pct_high
FROM c
"""

SHARE_INTERVALS_SQL = f"""
WITH r AS (SELECT search_category, coalesce(nullif({EMPLOYER_KEY_SQL}, ''), '#' || id) AS employer, salary_min IS NOT NULL AS paid, {CITY_SQL} AS city,
                  coalesce(epoch_us(created) < epoch_us(extracted_at) - 30 * 86400000000, false) AS old FROM postings),
f AS (SELECT search_category, employer, 'with_salary' AS finding, true AS base, paid AS hit FROM r
      UNION ALL SELECT search_category, employer, 'two_cities', city IS NOT NULL, coalesce(city IN ('Madrid', 'Barcelona'), false) FROM r
      UNION ALL SELECT search_category, employer, 'older_30d', true, old FROM r),
e AS (SELECT * FROM f UNION ALL SELECT 'ALL', * EXCLUDE search_category FROM f),
g AS (SELECT search_category, finding, employer, count(*) FILTER (WHERE base) AS n, count(*) FILTER (WHERE base AND hit) AS h FROM e GROUP BY 1, 2, 3),
t AS (SELECT search_category, finding, CAST(sum(n) AS BIGINT) AS base, count(*) FILTER (WHERE n > 0) AS m, sum(h) / nullif(sum(n), 0) AS p FROM g GROUP BY 1, 2),
s AS (SELECT search_category, finding, any_value(base) AS base, any_value(m) AS m, any_value(p) AS p, sum((h - p * n) ** 2) AS apart FROM g JOIN t USING (search_category, finding) GROUP BY 1, 2),
v AS (SELECT *, CASE WHEN m > 1 THEN 1.96 * sqrt(m / (m - 1) * apart) / base END AS error FROM s)
SELECT search_category, finding, base, m AS employers, 100 * p AS share, 100 * (p - error) AS low, 100 * (p + error) AS high FROM v
"""
