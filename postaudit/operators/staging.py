"""Staging transforms: first occurrence per id, test-record removal, company key, salary flags.

The first occurrence of an id is chosen with a grouped ``min`` over a struct of
the ordering keys and the row, not with a window: the aggregate combines
map-side, so an id repeated on a third of all rows still costs one candidate
per partition before the shuffle instead of one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.functions.columns import (
    ANNUAL_FLOOR,
    COUNTRY_NAME,
    TEST_TITLE_MARKERS,
    company_key,
    granularity,
    is_test_record,
    page_number,
    staging_city,
)
from postaudit.sources.schema import RAW_COLUMNS, STAGING_COLUMNS

# A posting's rows in order: run, searched category (binary order), page number;
# the other columns only break exact ties so the choice is deterministic.
ORDER_KEYS = ["extracted_at", "search_category"]


def dedupe_first(df: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """One row per key (one column or several): its first row by run, category and page number, columns unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    tie_break = [c for c in rest if c not in ORDER_KEYS]
    ordered = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(ORDER_KEYS)],
        page_number("source_page").alias("_page"),
        *[F.col(c) for c in tie_break],
    )
    first = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    picked = {c: F.col(f"_first.{c}") for c in tie_break}
    picked.update({c: F.col(f"_first._o{i}") for i, c in enumerate(ORDER_KEYS)})
    picked.update({c: F.col(c) for c in keys})
    return first.select(*[picked[c].alias(c) for c in df.columns])


def normalise_company(df: DataFrame, col: str = "company") -> DataFrame:
    """Add company_key: lower-cased, outer Unicode blanks removed; the raw value stays."""
    return df.withColumn("company_key", company_key(col))


def drop_test_records(df: DataFrame, title: str = "title", markers: Sequence[str] = TEST_TITLE_MARKERS) -> DataFrame:
    """Remove provider test postings by title; null titles are kept, repeats stay."""
    return df.where(~is_test_record(title, markers))


def flag_non_annual(df: DataFrame, col: str = "salary_min", floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Flag values under the annual floor and mask them for level statistics; every row stays."""
    v = F.col(col)
    return df.withColumn("is_non_annual", v < F.lit(floor)).withColumn(
        "salary_min_annual", F.when(v >= F.lit(floor), v)
    )


def add_location_fields(df: DataFrame, country: str = COUNTRY_NAME) -> DataFrame:
    return df.withColumn("granularity", granularity("location_name", country)).withColumn(
        "city", staging_city("location_name", country)
    )


def to_staging(first_rows: DataFrame) -> DataFrame:
    """Staging rows from first occurrences: test records dropped, derived columns added."""
    out = add_location_fields(flag_non_annual(normalise_company(drop_test_records(first_rows))))
    return out.select(*STAGING_COLUMNS)


def build_staging(raw: DataFrame) -> DataFrame:
    """The clean staging table: one row per posting, test records removed, derived columns added."""
    return to_staging(dedupe_first(raw.select(*RAW_COLUMNS)))
