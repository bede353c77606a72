"""Analyses of the raw postings table: volumes, geography, salary, text, employers, age.

Each function takes the postings DataFrame (plus parameters) and returns a small
result DataFrame. Shares of a total use a scalar subquery for the total, so no
global window pulls rows into one partition and no cross join is planned.
Top-k results use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by a single small merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.functions.columns import (
    FRENCH_TITLE_PATTERN,
    ANNUAL_FLOOR,
    COUNTRY_NAME,
    city_of,
    company_key,
    count_if,
    french_title,
    granularity,
    is_locatable,
    minus_days,
    pct,
    round_half_up,
    week_start,
)
from postaudit.operators.quantiles import order_statistics

# Default anchor for posting age: the extraction run the age figures describe (UTC).
DEFAULT_AS_OF = datetime(2026, 7, 6, 15, 20, 32, tzinfo=timezone.utc)


def _rows() -> Column:
    return F.count(F.lit(1))


def with_share(grouped: DataFrame, count_col: str, out_col: str, digits: int = 1) -> DataFrame:
    """Add out_col = round(count / sum of counts * 100, digits) over all groups."""
    total = grouped.agg(F.sum(count_col)).scalar()
    return grouped.withColumn(out_col, pct(F.col(count_col), total, digits))


def load_verification(df: DataFrame) -> DataFrame:
    """Headline totals used to confirm a load; repeated rows all count."""
    return df.agg(
        _rows().alias("total_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count("salary_min").alias("with_salary"),
        count_if(F.col("company").isNull()).alias("without_company"),
        F.count("latitude").alias("with_coordinates"),
        F.count("contract_type").alias("with_contract_type"),
        F.count("contract_time").alias("with_contract_time"),
        F.min("created").alias("earliest_posting"),
        F.max("created").alias("latest_posting"),
        F.min("extracted_at").alias("extraction_run"),
    )


def category_frequency(df: DataFrame) -> DataFrame:
    """Rows, distinct ids, distinct pages and share of the dataset per search category."""
    grouped = df.groupBy("search_category").agg(
        _rows().alias("total_postings"),
        F.count_distinct("id").alias("distinct_postings"),
        F.count_distinct("source_page").alias("pages_retrieved"),
    )
    return with_share(grouped, "total_postings", "pct_of_dataset").orderBy(
        F.desc("total_postings"), F.asc("search_category")
    )


def page_counts(df: DataFrame) -> DataFrame:
    """Rows per search category and stored page label."""
    return (
        df.groupBy("search_category", "source_page")
        .agg(_rows().alias("postings_on_page"))
        .orderBy("search_category", "source_page")
    )


def location_granularity(df: DataFrame, country: str = COUNTRY_NAME) -> DataFrame:
    """Postings per location granularity class, with the share of all rows."""
    grouped = df.groupBy(granularity("location_name", country).alias("granularity")).agg(_rows().alias("postings"))
    return with_share(grouped, "postings", "pct").orderBy(F.desc("postings"), "granularity")


def city_ranking(df: DataFrame, k: int = 15, country: str = COUNTRY_NAME) -> DataFrame:
    """Top-k cities by postings; the share is over all locatable rows, taken before the cut."""
    grouped = (
        df.where(is_locatable("location_name", country))
        .groupBy(city_of("location_name").alias("city"))
        .agg(_rows().alias("postings"))
    )
    return with_share(grouped, "postings", "pct_of_locatable").orderBy(F.desc("postings"), F.asc("city")).limit(k)


def location_employers(df: DataFrame, prefix: str = "Santa Cruz de Tenerife") -> DataFrame:
    """Rows per raw company value (null is a group) where the location starts with prefix."""
    return (
        df.where(F.col("location_name").startswith(prefix))
        .groupBy("company")
        .agg(_rows().alias("postings"))
        .orderBy(F.desc("postings"), F.asc_nulls_first("company"))
    )


def salary_presence(df: DataFrame, floor: float = ANNUAL_FLOOR, by: str = "search_category") -> DataFrame:
    """Per group: salary value presence, rows below the annual floor, and level of usable values.

    This measures presence of a value in the field, never employer disclosure.
    The median is the lower median of usable values (salary_min >= floor).
    """
    s = F.col("salary_min")
    usable = s >= F.lit(floor)
    counts = df.groupBy(by).agg(
        _rows().alias("total_postings"),
        F.count(s).alias("with_salary_value"),
        count_if(s < F.lit(floor)).alias("excluded_non_annual"),
        F.avg(F.when(usable, s)).alias("_mean"),
    )
    medians = order_statistics(df.where(usable), [by], "salary_min", lower={"_median": 0.5}).drop("n")
    return (
        counts.join(medians, on=by, how="left")
        .select(
            by,
            "total_postings",
            "with_salary_value",
            pct("with_salary_value", "total_postings").alias("pct_with_salary_value"),
            "excluded_non_annual",
            round_half_up("_mean", 0).alias("mean_salary_min"),
            round_half_up("_median", 0).alias("median_salary_min"),
        )
        .orderBy(F.desc("pct_with_salary_value"), F.asc(by))
    )


def description_lengths(df: DataFrame, col: str = "description") -> DataFrame:
    """Missing texts and the length distribution (in characters) of the others."""
    length = F.length(col)
    head = df.agg(
        count_if(F.col(col).isNull()).alias("missing_descriptions"),
        F.avg(length).alias("_mean"),
        F.min(length).cast("long").alias("min_length"),
        F.max(length).cast("long").alias("max_length"),
    )
    median = order_statistics(df, [], length, lower={"m": 0.5}).select(F.col("m").cast("long")).scalar()
    return head.select(
        "missing_descriptions",
        round_half_up("_mean", 0).alias("mean_length"),
        median.alias("median_length"),
        "min_length",
        "max_length",
    )


def truncation_rate(df: DataFrame, ceiling: int = 500, col: str = "description") -> DataFrame:
    """Texts at the ceiling, below it, and the share at it over all rows."""
    length = F.length(col)
    out = df.agg(
        count_if(length == F.lit(ceiling)).alias("at_ceiling"),
        count_if(length < F.lit(ceiling)).alias("below_ceiling"),
        _rows().alias("_rows"),
    )
    return out.select("at_ceiling", "below_ceiling", pct("at_ceiling", "_rows").alias("pct_truncated"))


def top_companies(df: DataFrame, k: int = 20) -> DataFrame:
    """Top-k employers after folding spelling, counted once per (key, category, id)."""
    named = df.where(F.col("company").isNotNull()).select(
        company_key("company").alias("company_key"), "search_category", "id", "company"
    )
    reduced = named.groupBy("company_key", "search_category", "id").agg(F.min("company").alias("_spelling"))
    per_key = reduced.groupBy("company_key").agg(
        _rows().alias("postings"),
        F.count_distinct("search_category").alias("categories_present"),
        F.min("_spelling").alias("company"),
    )
    return (
        with_share(per_key, "postings", "pct_of_named")
        .select("company_key", "company", "postings", "categories_present", "pct_of_named")
        .orderBy(F.desc("postings"), F.asc("company_key"))
        .limit(k)
    )


def company_concentration(df: DataFrame, tops: Sequence[int] = (2, 10)) -> DataFrame:
    """Distinct employers, named rows, top-n shares and single-posting employers (no dedupe)."""
    per_key = (
        df.where(F.col("company").isNotNull())
        .groupBy(company_key("company").alias("company_key"))
        .agg(_rows().alias("postings"))
    )
    summary = per_key.agg(
        _rows().alias("distinct_companies"),
        F.coalesce(F.sum("postings"), F.lit(0)).cast("long").alias("named_postings"),
        count_if(F.col("postings") == 1).alias("companies_with_one_posting"),
    )
    # The largest counts only: a bounded top-k, never a sort of all keys in one task.
    top = per_key.orderBy(F.desc("postings"), F.asc("company_key")).limit(max(tops))
    largest = F.sort_array(F.collect_list("postings"), asc=False)
    out = summary
    cols = ["distinct_companies", "named_postings"]
    for n in tops:
        top_sum = top.agg(
            F.aggregate(F.slice(largest, 1, n), F.lit(0).cast("long"), lambda acc, x: acc + x)
        ).scalar()
        cols.append(pct(top_sum, F.col("named_postings")).alias(f"pct_top_{n}"))
    cols.append("companies_with_one_posting")
    return out.select(*cols)


def title_pattern_count(df: DataFrame, pattern: str = FRENCH_TITLE_PATTERN) -> DataFrame:
    """Rows whose lower-cased title holds the pattern, by default French-language ad conventions."""
    return df.agg(count_if(french_title("title", pattern)).alias("french_pattern_titles"))


def title_pattern_breakdown(df: DataFrame, k: int = 15, pattern: str = FRENCH_TITLE_PATTERN) -> DataFrame:
    """Top-k raw (location, company) pairs among titles with the pattern."""
    return (
        df.where(french_title("title", pattern))
        .groupBy("location_name", "company")
        .agg(_rows().alias("postings"))
        .orderBy(F.desc("postings"), F.asc_nulls_first("location_name"), F.asc_nulls_first("company"))
        .limit(k)
    )


def _days_before(ts: Column, days: int) -> Column:
    return minus_days(ts, days)


def posting_staleness(df: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Cumulative counts of rows created strictly before as_of minus each day count."""
    anchor = F.lit(as_of).cast("timestamp")
    names = {30: "older_than_30d", 90: "older_than_90d", 365: "older_than_1y"}
    aggs = [count_if(F.col("created") < _days_before(anchor, d)).alias(names.get(d, f"older_than_{d}d")) for d in days]
    return df.agg(*aggs, _rows().alias("total"), F.min("created").alias("earliest"))


def presence_by_group(df: DataFrame, col: str = "salary_min", by: str = "search_category") -> DataFrame:
    """Rows and non-null values of col per non-null group, with the share; no floor."""
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(_rows().alias("total"), F.count(col).alias("with_salary"))
        .withColumn("pct_with_salary", pct("with_salary", "total"))
        .orderBy(F.desc("pct_with_salary"), F.asc(by))
    )


def coarse_locations(df: DataFrame, k: int = 5) -> DataFrame:
    """Locations without a comma: their number and the k commonest values."""
    coarse = df.where(F.col("location_name").isNotNull() & ~F.col("location_name").contains(","))
    per_value = coarse.groupBy("location_name").agg(_rows().alias("postings"))
    total = coarse.agg(_rows()).scalar()
    top = per_value.orderBy(F.desc("postings"), F.asc("location_name")).limit(k)
    # Ranking k rows in one partition is bounded by k.
    rank = F.row_number().over(Window.orderBy(F.desc("postings"), F.asc("location_name")))
    return top.select(rank.alias("rank"), "location_name", "postings", total.alias("coarse_total"))


def named_city_share(
    df: DataFrame, cities: Sequence[str] = ("Madrid", "Barcelona"), country: str | None = COUNTRY_NAME
) -> DataFrame:
    """Joint share of the named cities among locatable rows, or among all with a location if ``country`` is None."""
    base = df.where(F.col("location_name").isNotNull() if country is None else is_locatable("location_name", country))
    out = base.agg(
        count_if(city_of("location_name").isin(list(cities))).alias("named_rows"),
        _rows().alias("base_rows"),
    )
    return out.withColumn("share_pct", pct("named_rows", "base_rows"))


def weekly_volume(df: DataFrame, ts: str = "created") -> DataFrame:
    """Rows per Monday-to-Sunday UTC week of ts; empty weeks and null ts are left out."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(week_start(ts).alias("week_start"))
        .agg(_rows().alias("postings"))
        .orderBy("week_start")
    )


def staleness_from_latest(df: DataFrame, days: int = 90, ts: str = "created") -> DataFrame:
    """Share of rows created strictly before the newest creation time minus days."""
    anchor = df.agg(F.max(ts)).scalar()
    cutoff = _days_before(anchor, days)
    out = df.agg(
        F.max(ts).alias("anchor"),
        count_if(F.col(ts) < cutoff).alias("older"),
        _rows().alias("total"),
    )
    return out.select(
        "anchor",
        _days_before(F.col("anchor"), days).alias("cutoff"),
        "older",
        "total",
        pct("older", "total").alias("pct_older"),
    )


def page_matrix(df: DataFrame, row: str = "search_category", col: str = "source_page") -> DataFrame:
    """Rows per (row, col) pair over the full grid of values present, zero-filled.

    The grid is every distinct row value with the array of all column labels
    exploded next to it; the label array is one scalar (the label domain, not
    the rows), so no cross join of the two domains is planned.
    """
    cells = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = cells.groupBy(row, col).agg(_rows().alias("postings"))
    labels = cells.agg(F.sort_array(F.collect_set(col))).scalar()
    grid = cells.select(row).distinct().select(row, F.explode(labels).alias(col))
    return (
        grid.join(counts, on=[row, col], how="left")
        .select(row, col, F.coalesce("postings", F.lit(0)).cast("long").alias("postings"))
        .orderBy(row, col)
    )


def salary_by_contract_time(df: DataFrame, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Salary presence and usable annual level per working time (null shown as 'missing')."""
    keyed = df.withColumn("contract_time", F.coalesce(F.col("contract_time"), F.lit("missing")))
    s = F.col("salary_min")
    head = keyed.groupBy("contract_time").agg(
        _rows().alias("postings"),
        F.count(s).alias("with_salary"),
        count_if(s >= F.lit(floor)).alias("usable"),
        F.avg(F.when(s >= F.lit(floor), s)).alias("_mean"),
    )
    med = order_statistics(keyed.where(s >= F.lit(floor)), ["contract_time"], "salary_min", lower={"median_salary": 0.5}).drop("n")
    return head.join(med, on="contract_time", how="left").select(
        "contract_time", "postings", "with_salary", pct("with_salary", "postings").alias("pct_with_salary"), "usable",
        "median_salary", round_half_up("_mean", 0).alias("mean_salary"),
    ).orderBy(F.desc("postings"), "contract_time")


def company_category_spread(df: DataFrame, min_categories: int = 2) -> DataFrame:
    """Employers (folded name) posting in several search categories, with their main category.

    Staffing agencies spread over many searches; direct employers mostly sit in
    one. top_category is the category with most rows (ties: smallest name).
    """
    named = df.where(F.col("company").isNotNull()).select(company_key("company").alias("company_key"), "search_category", "company")
    per_cat = named.groupBy("company_key", "search_category").agg(_rows().alias("n"), F.min("company").alias("_spelling"))
    per_key = per_cat.groupBy("company_key").agg(
        F.min("_spelling").alias("company"),
        F.sum("n").cast("long").alias("postings"),
        _rows().alias("categories_present"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("search_category").alias("cat"))).alias("_top"),
    )
    return per_key.where(F.col("categories_present") >= min_categories).select(
        "company_key", "company", "postings", "categories_present",
        F.col("_top.cat").alias("top_category"),
        pct(-F.col("_top.neg"), F.col("postings")).alias("top_category_pct"),
    ).orderBy(F.desc("categories_present"), F.desc("postings"), "company_key")
