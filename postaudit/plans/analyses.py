"""Named analyses of the raw postings table, each a job of ``(spark, data_dir)``.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``postings`` (DuckDB dialect); the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postaudit.functions.columns import ANNUAL_FLOOR
from postaudit.operators import analysis as A
from postaudit.sources.tables import postings


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the raw table, to confirm a load against source counts."""
    return A.load_verification(postings(spark, data_dir))


LOAD_VERIFICATION_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_ids, count(salary_min) AS with_salary,
       count(*) FILTER (WHERE company IS NULL) AS without_company, count(latitude) AS with_coordinates,
       count(contract_type) AS with_contract_type, count(contract_time) AS with_contract_time,
       min(created) AS earliest_posting, max(created) AS latest_posting, min(extracted_at) AS extraction_run
FROM postings
"""


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, distinct postings, pages and share of the dataset per search category."""
    return A.category_frequency(postings(spark, data_dir))


CATEGORY_FREQUENCY_SQL = """
WITH g AS (SELECT search_category, count(*) AS total_postings, count(DISTINCT id) AS distinct_postings,
                  count(DISTINCT source_page) AS pages_retrieved FROM postings GROUP BY 1)
SELECT *, ((2000 * total_postings + (SELECT sum(total_postings) FROM g)) // (2 * (SELECT sum(total_postings) FROM g))) / 10.0
       AS pct_of_dataset
FROM g
"""


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per search category and result page; a short page signals the search ran out."""
    return A.page_counts(postings(spark, data_dir))


PAGE_COUNTS_SQL = """
SELECT search_category, source_page, count(*) AS postings_on_page FROM postings GROUP BY 1, 2
"""


def location_granularity(spark: SparkSession, data_dir: str, country: str = "España") -> DataFrame:
    """Postings per location granularity class, with its share of all rows."""
    return A.location_granularity(postings(spark, data_dir), country)


LOCATION_GRANULARITY_SQL = """
WITH g AS (
  SELECT CASE WHEN location_name IS NULL THEN 'missing' WHEN location_name = 'España' THEN 'country_level'
              WHEN strpos(location_name, ',') = 0 THEN 'region_or_city_only' ELSE 'city_and_region' END AS granularity,
         count(*) AS postings
  FROM postings GROUP BY 1)
SELECT granularity, postings, ((2000 * postings + (SELECT sum(postings) FROM g)) // (2 * (SELECT sum(postings) FROM g))) / 10.0 AS pct
FROM g
"""


def city_ranking(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top 15 cities by postings, with each city's share of all locatable postings."""
    return A.city_ranking(postings(spark, data_dir), k)


CITY_RANKING_SQL = """
WITH g AS (
  SELECT regexp_replace(split_part(location_name, ',', 1), '^\\s+|\\s+$', '', 'g') AS city, count(*) AS postings
  FROM postings WHERE location_name IS NOT NULL AND location_name <> 'España' GROUP BY 1)
SELECT city, postings, ((2000 * postings + (SELECT sum(postings) FROM g)) // (2 * (SELECT sum(postings) FROM g))) / 10.0 AS pct_of_locatable
FROM g ORDER BY postings DESC, city ASC LIMIT 15
"""


def location_employers(spark: SparkSession, data_dir: str, prefix: str = "Santa Cruz de Tenerife") -> DataFrame:
    """Postings per raw company name among postings located in Santa Cruz de Tenerife."""
    return A.location_employers(postings(spark, data_dir), prefix)


LOCATION_EMPLOYERS_SQL = """
SELECT company, count(*) AS postings FROM postings WHERE starts_with(location_name, 'Santa Cruz de Tenerife') GROUP BY 1
"""


def salary_presence(spark: SparkSession, data_dir: str, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Per search category: salary value presence, rows below the annual floor, usable salary level."""
    return A.salary_presence(postings(spark, data_dir), floor)


SALARY_PRESENCE_SQL = """
SELECT search_category, count(*) AS total_postings, count(salary_min) AS with_salary_value,
       ((2000 * count(salary_min) + count(*)) // (2 * count(*))) / 10.0 AS pct_with_salary_value,
       count(*) FILTER (WHERE salary_min < 17094) AS excluded_non_annual,
       round(avg(salary_min) FILTER (WHERE salary_min >= 17094), 0) AS mean_salary_min,
       round(quantile_disc(salary_min, 0.5) FILTER (WHERE salary_min >= 17094), 0) AS median_salary_min
FROM postings GROUP BY 1
"""


def description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing descriptions and the distribution of description length in characters."""
    return A.description_lengths(postings(spark, data_dir))


DESCRIPTION_LENGTHS_SQL = """
SELECT count(*) FILTER (WHERE description IS NULL) AS missing_descriptions,
       round(avg(length(description)), 0) AS mean_length,
       CAST(quantile_disc(length(description), 0.5) AS BIGINT) AS median_length,
       CAST(min(length(description)) AS BIGINT) AS min_length, CAST(max(length(description)) AS BIGINT) AS max_length
FROM postings
"""


def truncation_rate(spark: SparkSession, data_dir: str, ceiling: int = 500) -> DataFrame:
    """Share of descriptions cut at the 500-character ceiling."""
    return A.truncation_rate(postings(spark, data_dir), ceiling)


TRUNCATION_RATE_SQL = """
SELECT count(*) FILTER (WHERE length(description) = 500) AS at_ceiling,
       count(*) FILTER (WHERE length(description) < 500) AS below_ceiling,
       CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE length(description) = 500) + count(*)) // (2 * count(*))) / 10.0 END
       AS pct_truncated
FROM postings
"""


def top_companies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Twenty companies with most postings after folding spelling."""
    return A.top_companies(postings(spark, data_dir), k)


TOP_COMPANIES_SQL = """
WITH named AS (
  SELECT regexp_replace(lower(company), '^\\s+|\\s+$', '', 'g') AS company_key, search_category, id, company
  FROM postings WHERE company IS NOT NULL),
reduced AS (SELECT company_key, search_category, id, min(company) AS spelling FROM named GROUP BY 1, 2, 3),
per_key AS (SELECT company_key, min(spelling) AS company, count(*) AS postings,
                   count(DISTINCT search_category) AS categories_present FROM reduced GROUP BY 1)
SELECT company_key, company, postings, categories_present,
       ((2000 * postings + (SELECT sum(postings) FROM per_key)) // (2 * (SELECT sum(postings) FROM per_key))) / 10.0 AS pct_of_named
FROM per_key ORDER BY postings DESC, company_key ASC LIMIT 20
"""


def company_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated named postings are among employers."""
    return A.company_concentration(postings(spark, data_dir))


COMPANY_CONCENTRATION_SQL = """
WITH per_key AS (
  SELECT regexp_replace(lower(company), '^\\s+|\\s+$', '', 'g') AS company_key, count(*) AS postings
  FROM postings WHERE company IS NOT NULL GROUP BY 1),
ranked AS (SELECT postings, row_number() OVER (ORDER BY postings DESC, company_key) AS rn FROM per_key),
t AS (SELECT count(*) AS distinct_companies, CAST(coalesce(sum(postings), 0) AS BIGINT) AS named_postings,
             CAST(coalesce(sum(postings) FILTER (WHERE rn <= 2), 0) AS BIGINT) AS top2,
             CAST(coalesce(sum(postings) FILTER (WHERE rn <= 10), 0) AS BIGINT) AS top10,
             count(*) FILTER (WHERE postings = 1) AS companies_with_one_posting FROM ranked)
SELECT distinct_companies, named_postings,
       CASE WHEN named_postings > 0 THEN ((2000 * top2 + named_postings) // (2 * named_postings)) / 10.0 END AS pct_top_2,
       CASE WHEN named_postings > 0 THEN ((2000 * top10 + named_postings) // (2 * named_postings)) / 10.0 END AS pct_top_10,
       companies_with_one_posting
FROM t
"""

_FRENCH_SQL = (
    "regexp_matches(lower(title), '(^|[^A-Za-z0-9_])(f/h|h/f)([^A-Za-z0-9_]|$)') "
    "OR contains(lower(title), 'en stage') OR contains(lower(title), 'chargé') "
    "OR contains(lower(title), 'responsable de secteur')"
)


def title_pattern_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose title shows French-language ad conventions."""
    return A.title_pattern_count(postings(spark, data_dir))


TITLE_PATTERN_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE coalesce({_FRENCH_SQL}, false)) AS french_pattern_titles FROM postings
"""


def title_pattern_breakdown(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Top 15 (location, company) pairs among French-pattern titles."""
    return A.title_pattern_breakdown(postings(spark, data_dir), k)


TITLE_PATTERN_BREAKDOWN_SQL = f"""
SELECT location_name, company, count(*) AS postings FROM postings WHERE coalesce({_FRENCH_SQL}, false)
GROUP BY 1, 2 ORDER BY postings DESC, location_name ASC NULLS FIRST, company ASC NULLS FIRST LIMIT 15
"""


def posting_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings older than 30, 90 and 365 days at the extraction time 2026-07-06 15:20:32 UTC."""
    return A.posting_staleness(postings(spark, data_dir))


POSTING_STALENESS_SQL = """
SELECT count(*) FILTER (WHERE created < TIMESTAMPTZ '2026-07-06 15:20:32+00' - INTERVAL 720 HOUR) AS older_than_30d,
       count(*) FILTER (WHERE created < TIMESTAMPTZ '2026-07-06 15:20:32+00' - INTERVAL 2160 HOUR) AS older_than_90d,
       count(*) FILTER (WHERE created < TIMESTAMPTZ '2026-07-06 15:20:32+00' - INTERVAL 8760 HOUR) AS older_than_1y,
       count(*) AS total, min(created) AS earliest
FROM postings
"""


def presence_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary presence per search category, with no floor applied."""
    return A.presence_by_group(postings(spark, data_dir))


PRESENCE_BY_GROUP_SQL = """
SELECT search_category, count(*) AS total, count(salary_min) AS with_salary,
       ((2000 * count(salary_min) + count(*)) // (2 * count(*))) / 10.0 AS pct_with_salary
FROM postings WHERE search_category IS NOT NULL GROUP BY 1
"""


def coarse_locations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Locations without a comma: how many, and the five commonest."""
    return A.coarse_locations(postings(spark, data_dir), k)


COARSE_LOCATIONS_SQL = """
WITH c AS (SELECT location_name FROM postings WHERE location_name IS NOT NULL AND strpos(location_name, ',') = 0),
g AS (SELECT location_name, count(*) AS postings FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, location_name) AS INTEGER) AS rank, location_name, postings,
       (SELECT count(*) FROM c) AS coarse_total
FROM g ORDER BY postings DESC, location_name LIMIT 5
"""


def named_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint share of Madrid and Barcelona among locatable postings."""
    return A.named_city_share(postings(spark, data_dir))


NAMED_CITY_SHARE_SQL = """
WITH b AS (SELECT regexp_replace(split_part(location_name, ',', 1), '^\\s+|\\s+$', '', 'g') AS city
           FROM postings WHERE location_name IS NOT NULL AND location_name <> 'España')
SELECT count(*) FILTER (WHERE city IN ('Madrid', 'Barcelona')) AS named_rows, count(*) AS base_rows,
       CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE city IN ('Madrid', 'Barcelona')) + count(*)) // (2 * count(*))) / 10.0 END
       AS share_pct
FROM b
"""


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per Monday-to-Sunday UTC week of creation."""
    return A.weekly_volume(postings(spark, data_dir))


WEEKLY_VOLUME_SQL = """
SELECT CAST(date_trunc('week', created AT TIME ZONE 'UTC') AS DATE) AS week_start, count(*) AS postings
FROM postings WHERE created IS NOT NULL GROUP BY 1
"""


def staleness_from_latest(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Share of postings older than 90 days before the newest posting's creation time."""
    return A.staleness_from_latest(postings(spark, data_dir), days)


STALENESS_FROM_LATEST_SQL = """
WITH a AS (SELECT max(created) AS anchor FROM postings)
SELECT anchor, anchor - INTERVAL 2160 HOUR AS cutoff,
       count(*) FILTER (WHERE created < anchor - INTERVAL 2160 HOUR) AS older, count(*) AS total,
       CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE created < anchor - INTERVAL 2160 HOUR) + count(*)) // (2 * count(*))) / 10.0 END
       AS pct_older
FROM postings, a GROUP BY anchor
"""


def page_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per search category and page label over the full grid, zero-filled."""
    return A.page_matrix(postings(spark, data_dir))


PAGE_MATRIX_SQL = """
WITH cats AS (SELECT DISTINCT search_category FROM postings WHERE search_category IS NOT NULL),
pages AS (SELECT DISTINCT source_page FROM postings WHERE source_page IS NOT NULL),
counts AS (SELECT search_category, source_page, count(*) AS n FROM postings GROUP BY 1, 2)
SELECT c.search_category, p.source_page, coalesce(n, 0) AS postings
FROM cats c CROSS JOIN pages p LEFT JOIN counts k ON k.search_category = c.search_category AND k.source_page = p.source_page
"""


def salary_by_contract_time(spark: SparkSession, data_dir: str, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Salary presence and usable annual salary level per working time (full_time, part_time, missing)."""
    return A.salary_by_contract_time(postings(spark, data_dir), floor)


SALARY_BY_CONTRACT_TIME_SQL = """
SELECT coalesce(contract_time, 'missing') AS contract_time, count(*) AS postings, count(salary_min) AS with_salary,
       ((2000 * count(salary_min) + count(*)) // (2 * count(*))) / 10.0 AS pct_with_salary,
       count(*) FILTER (WHERE salary_min >= 17094) AS usable,
       quantile_disc(salary_min, 0.5) FILTER (WHERE salary_min >= 17094) AS median_salary,
       round(avg(salary_min) FILTER (WHERE salary_min >= 17094), 0) AS mean_salary
FROM postings GROUP BY 1
"""


def company_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers posting in two or more search categories, with their main category and its share."""
    return A.company_category_spread(postings(spark, data_dir))


COMPANY_CATEGORY_SPREAD_SQL = """
WITH named AS (SELECT regexp_replace(lower(company), '^\\s+|\\s+$', '', 'g') AS company_key, search_category, company
               FROM postings WHERE company IS NOT NULL),
per_cat AS (SELECT company_key, search_category, count(*) AS n, min(company) AS spelling FROM named GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY company_key ORDER BY n DESC, search_category) AS rn FROM per_cat)
SELECT company_key, min(spelling) AS company, CAST(sum(n) AS BIGINT) AS postings, count(*) AS categories_present,
       min(search_category) FILTER (WHERE rn = 1) AS top_category,
       ((2000 * min(n) FILTER (WHERE rn = 1) + sum(n)) // (2 * sum(n))) / 10.0 AS top_category_pct
FROM ranked GROUP BY company_key HAVING count(*) >= 2
"""
