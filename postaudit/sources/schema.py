"""The raw postings table contract: 19 typed, described columns in a fixed order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

# (name, type, description), in contract order.
_RAW_COLUMNS = [
    ("id", StringType(), "Posting id given by the job-search API. Not unique across pages, categories or runs."),
    ("title", StringType(), "Job title as published, free text."),
    ("description", StringType(), "Description snippet; the API normally cuts it at 500 characters."),
    ("company", StringType(), "Employer or agency display name, raw spelling."),
    ("redirect_url", StringType(), "Link to the advertisement."),
    ("search_category", StringType(), "Category that was searched, taken from the page file name."),
    ("category_tag", StringType(), "Category tag of the posting itself."),
    ("category_label", StringType(), "Category label of the posting itself."),
    ("location_name", StringType(), "Place text of mixed granularity: country, region, city or 'city, region'."),
    ("latitude", DoubleType(), "Latitude in degrees."),
    ("longitude", DoubleType(), "Longitude in degrees."),
    ("salary_min", DoubleType(), "Lower salary bound; pay periods are mixed, not all annual."),
    ("salary_max", DoubleType(), "Upper salary bound; pay periods are mixed, not all annual."),
    ("salary_is_predicted", StringType(), "Predicted-salary flag as text, '0' or '1'."),
    ("contract_type", StringType(), "Contract type, e.g. permanent; mostly missing."),
    ("contract_time", StringType(), "Working time, e.g. full_time; mostly missing."),
    ("created", TimestampType(), "When the advertisement was posted (UTC)."),
    ("source_page", StringType(), "Result page label 'p1', 'p2', ... from the page file name."),
    ("extracted_at", TimestampType(), "Time of the extraction run (UTC), from the page file name."),
]

RAW_COLUMNS: list[str] = [name for name, _, _ in _RAW_COLUMNS]

RAW_SCHEMA = StructType(
    [StructField(name, dtype, nullable=(name != "id"), metadata={"comment": text}) for name, dtype, text in _RAW_COLUMNS]
)

RAW_COMMENTS: dict[str, str] = {name: text for name, _, text in _RAW_COLUMNS}

NUMERIC_COLUMNS = ["latitude", "longitude", "salary_min", "salary_max"]

# Low-cardinality text columns profiled by their commonest values.
CODE_COLUMNS = [
    "search_category",
    "category_tag",
    "category_label",
    "salary_is_predicted",
    "contract_type",
    "contract_time",
    "source_page",
]

# Extra columns of the clean staging table, after the 19 raw ones.
STAGING_EXTRA_COLUMNS = ["company_key", "is_non_annual", "salary_min_annual", "granularity", "city"]
STAGING_COLUMNS = RAW_COLUMNS + STAGING_EXTRA_COLUMNS


class ContractError(ValueError):
    """Raised when a frame does not match the raw table contract."""


def enforce_contract(df: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Check the column set equals the contract exactly, then order and type the columns.

    Missing and unexpected columns are both reported, sorted. Types are cast to
    the contract and the descriptions attached as column comments.
    """
    expected = [f.name for f in schema.fields]
    missing = sorted(set(expected) - set(df.columns))
    unexpected = sorted(set(df.columns) - set(expected))
    if missing or unexpected:
        raise ContractError(f"column set differs from the contract: missing={missing} unexpected={unexpected}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields]
    )
