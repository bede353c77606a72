"""Structural profiling jobs over the raw JSON of landed page files, each of ``(spark, data_dir)``.

Records are the elements of ``results`` in accepted, readable page files; the
search category comes from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postaudit.operators import structure as S
from postaudit.plans import ingest
from postaudit.sources import landing
from postaudit.sources.landing import PROFILED_PATHS
from postaudit.sources.tables import page_files


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_path, search_category, page_number, run_at, pos, rec`` for every landed record."""
    return landing.records(landing.accepted_documents(page_files(spark, data_dir)))


def field_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, null, empty and absent values of each posting field, overall and per search category."""
    return S.field_states(page_records(spark, data_dir))


def key_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level posting keys every record carries and which only some do."""
    return S.key_consistency(page_records(spark, data_dir))


def value_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values and JSON types of salary_is_predicted among records carrying a salary_min key."""
    return S.value_type_census(page_records(spark, data_dir))


def predicted_flag_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among records carrying a salary_min key, those flagged as predicted against all others."""
    return S.predicted_flag_split(page_records(spark, data_dir))


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient parse of the raw created texts: failures, earliest and latest instants."""
    return S.timestamp_audit(page_records(spark, data_dir))


# SQL statements of the same results (DuckDB JSON functions over a page_files view).
_RECORDS_CTE = (
    ingest.INVENTORY_CTE
    + """,
records AS (
  SELECT search_category, unnest(json_extract(doc, '$.results[*]')) AS rec
  FROM inv WHERE accepted AND readable AND json_type(doc, '$.results') = 'ARRAY')
"""
)


def _state_sql(path: str) -> str:
    p = f"'$.{path}'"
    return (
        f"CASE WHEN json_type(rec, {p}) IS NULL THEN 'absent' WHEN json_type(rec, {p}) = 'NULL' THEN 'null' "
        f"WHEN (json_type(rec, {p}) = 'VARCHAR' AND json_extract_string(rec, {p}) = '') "
        f"OR (json_type(rec, {p}) = 'ARRAY' AND json_array_length(rec, {p}) = 0) THEN 'empty' ELSE 'present' END"
    )


FIELD_STATES_SQL = f"""
WITH {_RECORDS_CTE},
states AS ({" UNION ALL ".join(f"SELECT search_category, '{p}' AS path, {_state_sql(p)} AS state FROM records" for p in PROFILED_PATHS)}),
scoped AS (SELECT search_category AS scope, path, state FROM states UNION ALL SELECT 'ALL', path, state FROM states)
SELECT scope, path, count(*) AS records, count(*) FILTER (WHERE state = 'present') AS present,
       count(*) FILTER (WHERE state = 'null') AS null_values, count(*) FILTER (WHERE state = 'empty') AS empty,
       count(*) FILTER (WHERE state = 'absent') AS absent,
       ((20000 * count(*) FILTER (WHERE state = 'present') + count(*)) // (2 * count(*))) / 100.0 AS pct_present
FROM scoped GROUP BY 1, 2
"""

KEY_CONSISTENCY_SQL = f"""
WITH {_RECORDS_CTE},
keys AS (SELECT DISTINCT r, unnest(json_keys(rec)) AS key_name FROM (SELECT row_number() OVER () AS r, rec FROM records))
SELECT key_name, count(*) AS records_with_key, (SELECT count(*) FROM records) AS total_records,
       CASE WHEN count(*) = (SELECT count(*) FROM records) THEN 'always' ELSE 'sometimes' END AS presence
FROM keys GROUP BY 1
"""

_HOLDING_SALARY_MIN = "json_type(rec, '$.salary_min') IS NOT NULL"
_FLAG_TYPE = (
    "CASE json_type(rec, '$.salary_is_predicted') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
    "WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' "
    "WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE 'absent' END"
)

VALUE_TYPE_CENSUS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT CAST(json_extract(rec, '$.salary_is_predicted') AS VARCHAR) AS value_json, {_FLAG_TYPE} AS json_type, count(*) AS records
FROM records WHERE {_HOLDING_SALARY_MIN} GROUP BY 1, 2
"""

PREDICTED_FLAG_SPLIT_SQL = f"""
WITH {_RECORDS_CTE},
held AS (SELECT ({_FLAG_TYPE} = 'string' AND json_extract_string(rec, '$.salary_is_predicted') = '1')
                OR ({_FLAG_TYPE} = 'number' AND CAST(json_extract(rec, '$.salary_is_predicted') AS DOUBLE) = 1) AS flagged
         FROM records WHERE {_HOLDING_SALARY_MIN})
SELECT count(*) AS records_with_salary_key, count(*) FILTER (WHERE flagged) AS flagged,
       count(*) FILTER (WHERE NOT coalesce(flagged, false)) AS not_flagged
FROM held
"""

TIMESTAMP_AUDIT_SQL = rf"""
WITH {_RECORDS_CTE},
t AS (SELECT CASE WHEN regexp_matches(json_extract_string(rec, '$.created'),
                                      '^\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')
                  THEN TRY_CAST(json_extract_string(rec, '$.created') AS TIMESTAMPTZ) END AS ts FROM records)
SELECT count(*) AS records, count(*) FILTER (WHERE ts IS NULL) AS failures, min(ts) AS earliest, max(ts) AS latest FROM t
"""
