"""Per-run report jobs over the raw postings table, each of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postaudit.operators import runs as R
from postaudit.sources.tables import postings


def run_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction run and search category, the main quality rates with their row count."""
    return R.run_quality_scorecard(postings(spark, data_dir))


RUN_QUALITY_SCORECARD_SQL = """
WITH r AS (
  SELECT extracted_at, search_category, count(*) AS rows,
         count(*) FILTER (WHERE salary_min IS NOT NULL) AS s, count(*) FILTER (WHERE company IS NOT NULL) AS c,
         count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS g,
         count(*) FILTER (WHERE length(description) = 500) AS t,
         count(*) FILTER (WHERE location_name IS NOT NULL AND location_name <> 'España') AS l,
         count(*) FILTER (WHERE salary_min < 17094) AS below_floor
  FROM postings GROUP BY 1, 2),
d AS (SELECT extracted_at, search_category, CAST(sum(n) AS BIGINT) AS repeated_id_rows FROM (
        SELECT extracted_at, search_category, id, count(*) AS n FROM postings GROUP BY 1, 2, 3 HAVING count(*) > 1) GROUP BY 1, 2)
SELECT r.extracted_at, r.search_category, rows,
       ((2000 * s + rows) // (2 * rows)) / 10.0 AS pct_with_salary, ((2000 * c + rows) // (2 * rows)) / 10.0 AS pct_with_company,
       ((2000 * g + rows) // (2 * rows)) / 10.0 AS pct_with_coordinates, ((2000 * t + rows) // (2 * rows)) / 10.0 AS pct_truncated,
       ((2000 * l + rows) // (2 * rows)) / 10.0 AS pct_located, coalesce(d.repeated_id_rows, 0) AS repeated_id_rows, below_floor
FROM r LEFT JOIN d ON d.extracted_at = r.extracted_at AND d.search_category = r.search_category
"""


def posting_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction run, how many posting ids are new and how many were seen in an earlier run."""
    return R.posting_first_seen(postings(spark, data_dir))


POSTING_FIRST_SEEN_SQL = """
WITH pairs AS (SELECT DISTINCT id, extracted_at FROM postings),
f AS (SELECT id, min(extracted_at) AS first_run FROM pairs GROUP BY id),
n AS (SELECT first_run, count(*) AS new_ids FROM f GROUP BY 1),
r AS (SELECT extracted_at, count(*) AS ids FROM pairs GROUP BY 1)
SELECT r.extracted_at, ids, coalesce(new_ids, 0) AS new_ids, ids - coalesce(new_ids, 0) AS seen_before
FROM r LEFT JOIN n ON n.first_run = r.extracted_at
"""


def staleness_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting age at extraction, per run: rows older than 30, 90 and 365 days when fetched."""
    return R.staleness_by_run(postings(spark, data_dir))


STALENESS_BY_RUN_SQL = """
SELECT extracted_at,
       count(*) FILTER (WHERE created < extracted_at - INTERVAL 720 HOUR) AS older_than_30d,
       count(*) FILTER (WHERE created < extracted_at - INTERVAL 2160 HOUR) AS older_than_90d,
       count(*) FILTER (WHERE created < extracted_at - INTERVAL 8760 HOUR) AS older_than_1y,
       count(*) FILTER (WHERE created > extracted_at) AS future_created, count(*) AS total
FROM postings GROUP BY 1
"""


# Final per-run totals of the run-monitor stream, once all rows have arrived.
STREAM_RUN_MONITOR_SQL = """
SELECT extracted_at, count(*) AS total_rows, count(DISTINCT id) AS distinct_ids, count(salary_min) AS with_salary,
       count(*) FILTER (WHERE company IS NULL) AS without_company, count(latitude) AS with_coordinates,
       min(created) AS earliest_posting, max(created) AS latest_posting
FROM postings GROUP BY 1
"""
