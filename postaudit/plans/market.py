"""Labour-market report jobs, each of ``(spark, data_dir)``, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postaudit.operators import market as M
from postaudit.session import new_output_dir
from postaudit.sources.tables import postings, read_table, survey_responses


def _written(df: DataFrame, target: str | None, job: str) -> DataFrame:
    target = target or new_output_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def description_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Spanish, English and French descriptions per search category."""
    return M.description_language_mix(postings(spark, data_dir))


def employer_master(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the table that maps every company spelling to its employer, and return it."""
    return _written(M.employer_master(postings(spark, data_dir)), target, "employer_master")


def equal_role_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay offered for the same job title in different search categories."""
    return M.equal_role_pay(postings(spark, data_dir))


def geocode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose coordinates lie far from the other postings of their place."""
    return M.geocode_audit(postings(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long postings stay listed, as a survival curve per search category."""
    return M.listing_survival(postings(spark, data_dir))


def pay_fairness_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's fair-pay score beside the salaries posted where it hires."""
    markets = read_table(spark, data_dir, "segment_categories")
    return M.pay_fairness_by_market(survey_responses(spark, data_dir), markets, postings(spark, data_dir))


def posting_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the change history of every posting and return it: earlier runs first, then extended by the latest."""
    rows = postings(spark, data_dir)
    latest = rows.agg(F.max("extracted_at")).scalar()
    earlier = _written(M.build_history(rows.where(F.col("extracted_at") < latest)), None, "posting_history_before")
    return _written(M.extend_history(earlier, rows.where(F.col("extracted_at") == latest)), target, "posting_history")


def quarterly_market_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the quarterly report of headline findings per category and return it."""
    return _written(M.quarterly_market_report(postings(spark, data_dir)), target, "quarterly_market_report")


def salary_range_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wide posted salary ranges are; a width shared by many minimums points to an invented band."""
    return M.salary_range_width(postings(spark, data_dir))


def vacancy_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies behind the ads that an employer posts again for the same job and place."""
    return M.vacancy_reposts(postings(spark, data_dir))


# ---------------------------------------------------------------- the same results in DuckDB's SQL

_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
_NOT_TEST = "NOT coalesce(contains(lower(title), 'contract dummy job') OR contains(lower(title), 'job for testing'), false)"
EMPLOYER_KEY_SQL = (
    r"regexp_replace(trim(regexp_replace(regexp_replace(strip_accents(lower(company)), '[.''’]', '', 'g'),"
    r" '[^\p{L}\p{Nd}]+', ' ', 'g')), '( (sl|slu|sa|sau))+$', '')"
)
CITY_SQL = f"CASE WHEN location_name <> 'España' THEN {_TRIM.format("split_part(location_name, ',', 1)")} END"


def _cues(words: list[str]) -> str:
    return f"len(list_filter(w, lambda x: x IN ({', '.join(repr(x) for x in words)})))"


DESCRIPTION_LANGUAGE_MIX_SQL = rf"""
WITH t AS (SELECT search_category, coalesce(description <> '', false) AS filled, regexp_extract_all(lower(description), '\p{{L}}+') AS w FROM postings),
c AS (SELECT search_category, filled, {_cues(M.LANGUAGE_CUES["spanish"])} AS s, {_cues(M.LANGUAGE_CUES["english"])} AS e,
             {_cues(M.LANGUAGE_CUES["french"])} AS f FROM t),
g AS (SELECT search_category, count(*) FILTER (WHERE filled) AS descriptions, count(*) FILTER (WHERE filled AND s > e AND s > f) AS spanish,
             count(*) FILTER (WHERE filled AND e > s AND e > f) AS english, count(*) FILTER (WHERE filled AND f > s AND f > e) AS french
      FROM c GROUP BY 1)
SELECT search_category, descriptions, spanish, english, french, descriptions - spanish - english - french AS undetermined,
       ((2000 * spanish + descriptions) // nullif(2 * descriptions, 0)) / 10.0 AS pct_spanish,
       ((2000 * english + descriptions) // nullif(2 * descriptions, 0)) / 10.0 AS pct_english,
       ((2000 * french + descriptions) // nullif(2 * descriptions, 0)) / 10.0 AS pct_french
FROM g
"""

EMPLOYER_MASTER_SQL = f"""
WITH s AS (SELECT company, {EMPLOYER_KEY_SQL} AS employer_key, count(*) AS postings FROM postings WHERE company IS NOT NULL GROUP BY 1, 2)
SELECT company, employer_key, first_value(company) OVER (PARTITION BY employer_key ORDER BY postings DESC, company) AS employer, postings,
       count(*) OVER (PARTITION BY employer_key) AS spellings, CAST(sum(postings) OVER (PARTITION BY employer_key) AS BIGINT) AS employer_postings
FROM s
"""

EQUAL_ROLE_PAY_SQL = f"""
WITH o AS (SELECT {_TRIM.format("lower(title)")} AS title_key, search_category, id, max(salary_min) AS salary
           FROM postings WHERE salary_min >= 17094 AND {_NOT_TEST} GROUP BY 1, 2, 3),
t AS (SELECT title_key, quantile_disc(salary, 0.5) AS title_median FROM o WHERE title_key <> '' GROUP BY 1 HAVING count(DISTINCT search_category) > 1)
SELECT title_key, search_category, count(*) AS offers, quantile_disc(salary, 0.5) AS median_salary, any_value(title_median) AS title_median,
       (quantile_disc(salary, 0.5) / any_value(title_median) - 1) * 100 AS gap_pct
FROM o JOIN t USING (title_key) GROUP BY 1, 2
"""

GEOCODE_AUDIT_SQL = f"""
WITH r AS (SELECT {_TRIM.format("lower(location_name)")} AS place, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS held,
                  latitude AS a, longitude AS b FROM postings),
c AS (SELECT place, median(a) FILTER (WHERE held) AS a0, median(b) FILTER (WHERE held) AS b0 FROM r GROUP BY 1),
d AS (SELECT r.*, a0, b0, CASE WHEN held THEN 2 * 6371 * asin(sqrt(least(1.0, sin(radians(a - a0) / 2) ** 2
             + cos(radians(a)) * cos(radians(a0)) * sin(radians(b - b0) / 2) ** 2))) END AS km FROM r JOIN c USING (place))
SELECT place, count(*) AS postings, count(*) FILTER (WHERE held) AS with_position, any_value(a0) AS centre_latitude, any_value(b0) AS centre_longitude,
       count(*) FILTER (WHERE km > 50) AS far_postings, round(max(km), 1) AS max_km
FROM d WHERE place <> 'españa' GROUP BY 1
"""

LISTING_SURVIVAL_SQL = """
WITH l AS (SELECT search_category, id, min(extracted_at) AS a, max(extracted_at) AS b FROM postings GROUP BY 1, 2),
e AS (SELECT *, max(b) OVER (PARTITION BY search_category) AS z FROM l),
d AS (SELECT search_category, CAST((epoch_us(b) - epoch_us(a)) // 86400000000 AS INTEGER) AS days, count(*) AS n,
             count(*) FILTER (WHERE b < z) AS closed, count(*) FILTER (WHERE b = z) AS still_open FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY search_category ORDER BY days DESC) AS BIGINT) AS at_risk FROM d)
SELECT search_category, days, at_risk, closed, still_open,
       coalesce(product(1 - closed / at_risk) OVER (PARTITION BY search_category ORDER BY days), 0) AS survival
FROM r
"""

PAY_FAIRNESS_BY_MARKET_SQL = """
WITH s AS (SELECT segment, count(*) AS responses, count(pay_fairness) AS scored, avg(pay_fairness) AS mean_pay_fairness
           FROM (SELECT DISTINCT ON (respondent_id) * FROM survey_responses) WHERE segment IS NOT NULL GROUP BY 1),
o AS (SELECT segment, id, max(salary_min) AS salary FROM (SELECT DISTINCT segment, search_category FROM segment_categories)
      JOIN postings USING (search_category) WHERE salary_min >= 17094 GROUP BY 1, 2),
m AS (SELECT segment, count(*) AS offers, quantile_disc(salary, 0.5) AS median_salary FROM o GROUP BY 1)
SELECT segment, responses, scored, mean_pay_fairness, coalesce(offers, 0) AS offers, median_salary FROM s LEFT JOIN m USING (segment)
"""

POSTING_HISTORY_SQL = """
WITH s AS (SELECT * FROM (SELECT id, extracted_at AS run, title, company, location_name, salary_min, salary_max, row_number() OVER (
             PARTITION BY id, extracted_at ORDER BY title NULLS FIRST, company NULLS FIRST, location_name NULLS FIRST, salary_min NULLS FIRST,
             salary_max NULLS FIRST) AS k FROM postings) WHERE k = 1),
c AS (SELECT *, row_number() OVER w = 1 AS first, list_filter([
        CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END, CASE WHEN company IS DISTINCT FROM lag(company) OVER w THEN 'company' END,
        CASE WHEN location_name IS DISTINCT FROM lag(location_name) OVER w THEN 'location_name' END,
        CASE WHEN salary_min IS DISTINCT FROM lag(salary_min) OVER w THEN 'salary_min' END,
        CASE WHEN salary_max IS DISTINCT FROM lag(salary_max) OVER w THEN 'salary_max' END], lambda x: x IS NOT NULL) AS changed
      FROM s WINDOW w AS (PARTITION BY id ORDER BY run)),
v AS (SELECT *, CAST(sum(CASE WHEN first OR len(changed) > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY run) AS INTEGER) AS version FROM c)
SELECT id, version, any_value(title) AS title, any_value(company) AS company, any_value(location_name) AS location_name, any_value(salary_min) AS salary_min,
       any_value(salary_max) AS salary_max, min(run) AS valid_from, max(run) AS last_seen,
       lead(min(run)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS runs,
       CASE WHEN version = 1 THEN [] ELSE arg_min(changed, run) END AS changed
FROM v GROUP BY id, version
"""

QUARTERLY_MARKET_REPORT_SQL = f"""
WITH k AS (SELECT * FROM (SELECT *, CAST(date_trunc('quarter', extracted_at AT TIME ZONE 'UTC') AS DATE) AS q, row_number() OVER (
             PARTITION BY date_trunc('quarter', extracted_at AT TIME ZONE 'UTC'), search_category, id
             ORDER BY extracted_at DESC, salary_min NULLS LAST, location_name NULLS LAST, company NULLS LAST, created NULLS LAST) AS k
           FROM postings WHERE {_NOT_TEST}) WHERE k = 1),
r AS (SELECT * FROM k UNION ALL SELECT * REPLACE ('ALL' AS search_category) FROM k),
e AS (SELECT q, search_category, {_TRIM.format("lower(company)")} AS c, count(*) AS n FROM r WHERE company IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT q, search_category, sum(n) AS two FROM (SELECT *, row_number() OVER (PARTITION BY q, search_category ORDER BY n DESC) AS k FROM e)
      WHERE k <= 2 GROUP BY 1, 2),
g AS (SELECT q, search_category, count(*) AS n, count(salary_min) AS paid, count(*) FILTER (WHERE salary_min >= 17094) AS salaries,
             quantile_disc(salary_min, 0.5) FILTER (WHERE salary_min >= 17094) AS median, count({CITY_SQL}) AS placed,
             count(*) FILTER (WHERE {CITY_SQL} IN ('Madrid', 'Barcelona')) AS named, count(company) AS hiring,
             count(*) FILTER (WHERE created < extracted_at - INTERVAL 720 HOUR) AS old FROM r GROUP BY 1, 2),
f AS (SELECT q, search_category, unnest([
        {{'finding': 'pct_with_salary', 'base': n, 'value': ((2000 * paid + n) // (2 * n)) / 10.0}},
        {{'finding': 'median_salary', 'base': salaries, 'value': median}},
        {{'finding': 'pct_two_cities', 'base': placed, 'value': ((2000 * named + placed) // nullif(2 * placed, 0)) / 10.0}},
        {{'finding': 'pct_two_companies', 'base': hiring, 'value': ((2000 * CAST(two AS BIGINT) + hiring) // nullif(2 * hiring, 0)) / 10.0}},
        {{'finding': 'pct_older_30d', 'base': n, 'value': ((2000 * old + n) // (2 * n)) / 10.0}}], recursive := true)
      FROM g LEFT JOIN t USING (q, search_category))
SELECT f.q AS quarter_start, f.search_category, f.finding, f.base, f.value, p.value AS previous, f.value - p.value AS change
FROM f LEFT JOIN f AS p ON p.search_category = f.search_category AND p.finding = f.finding AND p.q = f.q - INTERVAL 3 MONTH
"""

SALARY_RANGE_WIDTH_SQL = """
WITH u AS (SELECT search_category, salary_min, CAST(round(salary_min * 1000000) AS HUGEINT) AS a, CAST(round(salary_max * 1000000) AS HUGEINT) AS b
           FROM postings WHERE salary_min >= 17094 AND salary_max >= salary_min),
r AS (SELECT search_category, CAST((200 * b + a) // (2 * a) AS DOUBLE) / 100 AS ratio, count(*) AS ranges, count(DISTINCT salary_min) AS distinct_minimums
      FROM u GROUP BY 1, 2),
w AS (SELECT *, CAST(sum(ranges) OVER (PARTITION BY search_category) AS BIGINT) AS n FROM r)
SELECT search_category, ratio, ranges, ((2000 * ranges + n) // (2 * n)) / 10.0 AS pct_of_ranges, distinct_minimums FROM w
"""

VACANCY_REPOSTS_SQL = f"""
WITH a AS (SELECT {EMPLOYER_KEY_SQL} AS employer_key, {_TRIM.format("lower(title)")} AS title_key, coalesce(lower({CITY_SQL}), '') AS city, id, min(created) AS made
           FROM postings WHERE created IS NOT NULL AND {_NOT_TEST} GROUP BY 1, 2, 3, 4),
g AS (SELECT *, CASE WHEN epoch_us(made) - epoch_us(lag(made) OVER w) <= 2592000000000 THEN 0 ELSE 1 END AS starts
      FROM a WHERE employer_key <> '' AND title_key <> '' WINDOW w AS (PARTITION BY employer_key, title_key, city ORDER BY made, id)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY employer_key, title_key, city ORDER BY made, id) AS v FROM g)
SELECT employer_key, title_key, city, min(made) AS first_posted, max(made) AS last_posted, count(*) AS ads FROM v GROUP BY employer_key, title_key, city, v
"""
