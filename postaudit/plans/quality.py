"""Quality-audit jobs over the raw postings table, each of ``(spark, data_dir)``.

``*_SQL`` constants state the same results in SQL over a ``postings`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postaudit.functions.columns import ANNUAL_FLOOR
from postaudit.operators import quality as Q
from postaudit.sources.tables import postings

_KEY_SQL = "regexp_replace(lower(company), '^\\s+|\\s+$', '', 'g')"
_CITY_SQL = "regexp_replace(split_part(location_name, ',', 1), '^\\s+|\\s+$', '', 'g')"
_ROW_SQL = ("id, title, description, company, redirect_url, search_category, category_tag, category_label, location_name, "
            "latitude, longitude, salary_min, salary_max, salary_is_predicted, contract_type, contract_time, created, "
            "source_page, extracted_at")


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids and surplus rows, by id and by whole row."""
    return Q.duplicate_summary(postings(spark, data_dir))


DUPLICATE_SUMMARY_SQL = f"""
WITH t AS (SELECT count(*) AS total_rows, count(DISTINCT id) AS distinct_ids FROM postings),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT {_ROW_SQL} FROM postings))
SELECT total_rows, distinct_ids, total_rows - distinct_ids AS surplus_by_id, distinct_rows, total_rows - distinct_rows AS surplus_rows
FROM t, d
"""


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids split into cross-category and within-category repeats."""
    return Q.duplicate_classes(postings(spark, data_dir))


DUPLICATE_CLASSES_SQL = """
SELECT CASE WHEN cats > 1 THEN 'cross_category' ELSE 'within_category' END AS duplicate_class, count(*) AS ids,
       CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT id, count(*) AS n, count(DISTINCT search_category) AS cats FROM postings GROUP BY id HAVING count(*) > 1)
GROUP BY 1
"""


def overlap_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids per combination of search categories, for ids seen in several categories."""
    return Q.overlap_combinations(postings(spark, data_dir))


OVERLAP_COMBINATIONS_SQL = """
WITH per_id AS (
  SELECT id, array_to_string(list_sort(list_distinct(list(search_category))), ' + ') AS combination
  FROM postings WHERE search_category IS NOT NULL GROUP BY id HAVING count(DISTINCT search_category) >= 2)
SELECT combination, count(*) AS ids FROM per_id GROUP BY 1
"""


def pagination_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of within-category repeated ids, counted per search category and page."""
    return Q.pagination_overlap(postings(spark, data_dir))


PAGINATION_OVERLAP_SQL = """
WITH w AS (SELECT id FROM postings GROUP BY id HAVING count(*) > 1 AND count(DISTINCT search_category) = 1)
SELECT search_category, source_page, count(*) AS rows FROM postings WHERE id IN (SELECT id FROM w) GROUP BY 1, 2
"""


def duplicate_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repeated id, whether its rows are identical apart from the page."""
    return Q.duplicate_identity(postings(spark, data_dir))


DUPLICATE_IDENTITY_SQL = f"""
WITH r AS (SELECT id, count(*) AS rows FROM postings GROUP BY id HAVING count(*) > 1),
v AS (SELECT id, count(*) AS variants FROM (SELECT DISTINCT {_ROW_SQL.replace(', source_page', '')} FROM postings) GROUP BY id)
SELECT r.id, r.rows, v.variants = 1 AS identical FROM r JOIN v USING (id)
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that collapse to the same key but are spelled more than one way."""
    return Q.spelling_variants(postings(spark, data_dir))


def category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose own category tag differs from the searched category."""
    return Q.column_mismatch(postings(spark, data_dir), "category_tag", "search_category")


CATEGORY_MISMATCH_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE coalesce(category_tag <> search_category, true)) AS mismatched,
       CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE coalesce(category_tag <> search_category, true)) + count(*))
            // (2 * count(*))) / 10.0 END AS pct_mismatched
FROM postings
"""


def inverted_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary ranges whose minimum exceeds the maximum."""
    return Q.inverted_ranges(postings(spark, data_dir))


INVERTED_RANGES_SQL = """
SELECT count(*) FILTER (WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL) AS comparable,
       count(*) FILTER (WHERE salary_min > salary_max) AS inverted
FROM postings
"""


def paired_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often salary bounds and coordinates are both, one or neither present."""
    return Q.paired_presence(postings(spark, data_dir))


PAIRED_PRESENCE_SQL = """
SELECT 'salary' AS pair_name,
  count(*) FILTER (WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL) AS both,
  count(*) FILTER (WHERE salary_min IS NOT NULL AND salary_max IS NULL) AS only_first,
  count(*) FILTER (WHERE salary_min IS NULL AND salary_max IS NOT NULL) AS only_second,
  count(*) FILTER (WHERE salary_min IS NULL AND salary_max IS NULL) AS neither FROM postings
UNION ALL
SELECT 'coordinates',
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NULL),
  count(*) FILTER (WHERE latitude IS NULL AND longitude IS NOT NULL),
  count(*) FILTER (WHERE latitude IS NULL AND longitude IS NULL) FROM postings
"""


def low_value_outliers(spark: SparkSession, data_dir: str, below: float = 12000.0) -> DataFrame:
    """Rows with a salary below a plausible annual level, with the max/min ratio."""
    return Q.low_value_outliers(postings(spark, data_dir), below)


LOW_VALUE_OUTLIERS_SQL = """
SELECT id, title, search_category, salary_min, salary_max,
       CASE WHEN salary_min <> 0 THEN round(salary_max / salary_min, 2) END AS min_max_ratio
FROM postings WHERE salary_min < 12000
"""


def high_value_outliers(spark: SparkSession, data_dir: str, above: float = 150000.0) -> DataFrame:
    """Rows whose minimum salary lies strictly above 150,000."""
    return Q.high_value_outliers(postings(spark, data_dir), above)


HIGH_VALUE_OUTLIERS_SQL = """
SELECT id, title, company, salary_min, salary_max FROM postings WHERE salary_min > 150000
"""


def scale_misparse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence that low salaries lost their thousands."""
    return Q.scale_misparse_check(postings(spark, data_dir))


SCALE_MISPARSE_CHECK_SQL = """
SELECT count(*) FILTER (WHERE salary_min % 1 <> 0) AS non_integer_values,
       count(DISTINCT salary_min) FILTER (WHERE salary_min % 1 <> 0) AS distinct_non_integer,
       count(*) FILTER (WHERE salary_min < 12000) AS low_rows,
       min(salary_min) FILTER (WHERE salary_min < 12000) * 1000 AS low_min_x1000,
       max(salary_min) FILTER (WHERE salary_min < 12000) * 1000 AS low_max_x1000
FROM postings WHERE salary_min IS NOT NULL
"""


def floor_impact(spark: SparkSession, data_dir: str, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Effect of the minimum-wage floor on salary figures, overall and per category."""
    return Q.floor_impact(postings(spark, data_dir), "salary_min", floor)


FLOOR_IMPACT_SQL = """
WITH s AS (
  SELECT search_category AS scope, count(salary_min) AS with_salary, count(*) FILTER (WHERE salary_min < 17094) AS below_floor,
         avg(salary_min) AS a, avg(salary_min) FILTER (WHERE salary_min >= 17094) AS k FROM postings GROUP BY 1
  UNION ALL
  SELECT 'ALL', count(salary_min), count(*) FILTER (WHERE salary_min < 17094), avg(salary_min),
         avg(salary_min) FILTER (WHERE salary_min >= 17094) FROM postings)
SELECT scope, with_salary, below_floor,
       CASE WHEN with_salary > 0 THEN ((2000 * below_floor + with_salary) // (2 * with_salary)) / 10.0 END AS pct_below,
       round(a, 0) AS mean_all, round(k, 0) AS mean_kept
FROM s
"""


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate salary floor (16,576 and 17,094): rows excluded and nearest values."""
    return Q.threshold_sensitivity(postings(spark, data_dir))


THRESHOLD_SENSITIVITY_SQL = " UNION ALL ".join(
    f"""SELECT CAST({f} AS DOUBLE) AS floor, count(*) FILTER (WHERE salary_min < {f}) AS excluded,
       max(salary_min) FILTER (WHERE salary_min < {f}) AS nearest_below,
       min(salary_min) FILTER (WHERE salary_min >= {f}) AS nearest_at_or_above FROM postings"""
    for f in (16576, 17094)
)


def value_heaping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest salary values and whether they sit on a 10,000 grid."""
    return Q.value_heaping(postings(spark, data_dir))


VALUE_HEAPING_SQL = """
WITH v AS (SELECT salary_min AS value FROM postings WHERE salary_min IS NOT NULL),
c AS (SELECT value, count(*) AS postings FROM v GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, value) AS INTEGER) AS rank, value, postings,
       ((2000 * postings + (SELECT count(*) FROM v)) // (2 * (SELECT count(*) FROM v))) / 10.0 AS share_pct,
       value % 10000 = 0 AS on_grid, (SELECT count(*) FROM v) AS non_null, (SELECT count(*) FROM c) AS distinct_values
FROM c ORDER BY postings DESC, value LIMIT 15
"""


def misplaced_company_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company values that are really place names found among the posting locations."""
    return Q.misplaced_values(postings(spark, data_dir))


MISPLACED_COMPANY_VALUES_SQL = f"""
WITH cities AS (SELECT DISTINCT lower({_CITY_SQL}) AS k FROM postings WHERE location_name IS NOT NULL AND location_name <> 'España')
SELECT company, count(*) AS postings FROM postings WHERE company IS NOT NULL AND {_KEY_SQL} IN (SELECT k FROM cities) GROUP BY 1
"""


def approx_salary_quantiles(spark: SparkSession, data_dir: str, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Approximate quartiles of usable annual salaries per search category, for very large tables."""
    return Q.approx_quantiles(postings(spark, data_dir), "search_category", "salary_min", floor=floor)


SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT DISTINCT regexp_replace(lower(company), '[^a-z0-9]', '', 'g') AS company_key, company
           FROM postings WHERE company IS NOT NULL)
SELECT company_key, count(*) AS n_spellings, list_sort(list(company)) AS spellings FROM s GROUP BY 1 HAVING count(*) > 1
"""
