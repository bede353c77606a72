"""Per-extraction-run reports over a multi-run raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.functions.columns import ANNUAL_FLOOR, count_if, is_locatable, minus_days, pct


def _rows() -> Column:
    return F.count(F.lit(1))


def run_quality_scorecard(df: DataFrame, floor: float = ANNUAL_FLOOR, ceiling: int = 500) -> DataFrame:
    """Per (run, category): main quality rates side by side, each with its row count.

    Flags are summed per (run, category, id) first and then per (run, category),
    so repeated ids are found without a join back to the rows.
    """
    keys = ["extracted_at", "search_category"]
    flags = {
        "salary": F.col("salary_min").isNotNull(),
        "company": F.col("company").isNotNull(),
        "coords": F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        "truncated": F.length("description") == F.lit(ceiling),
        "located": is_locatable("location_name"),
        "below": F.col("salary_min") < F.lit(floor),
    }
    per_id = df.groupBy(*keys, "id").agg(_rows().alias("n"), *[count_if(c).alias(k) for k, c in flags.items()])
    per_run = per_id.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("rows"),
        *[F.sum(k).cast("long").alias(k) for k in flags],
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).cast("long").alias("repeated_id_rows"),
    )
    return per_run.select(
        *keys,
        "rows",
        pct("salary", "rows").alias("pct_with_salary"),
        pct("company", "rows").alias("pct_with_company"),
        pct("coords", "rows").alias("pct_with_coordinates"),
        pct("truncated", "rows").alias("pct_truncated"),
        pct("located", "rows").alias("pct_located"),
        "repeated_id_rows",
        F.col("below").alias("below_floor"),
    )


def posting_first_seen(df: DataFrame) -> DataFrame:
    """Per run: distinct ids, ids never seen in an earlier run, and ids seen before."""
    pairs = df.select("id", "extracted_at").distinct()
    per_run = pairs.groupBy("extracted_at").agg(_rows().alias("ids"))
    first = pairs.groupBy("id").agg(F.min("extracted_at").alias("extracted_at"))
    new = first.groupBy("extracted_at").agg(_rows().alias("new_ids"))
    return per_run.join(new, on="extracted_at", how="left").select(
        "extracted_at",
        "ids",
        F.coalesce("new_ids", F.lit(0)).cast("long").alias("new_ids"),
        (F.col("ids") - F.coalesce("new_ids", F.lit(0))).cast("long").alias("seen_before"),
    )


def staleness_by_run(df: DataFrame, days: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Per run R: rows created strictly before R minus each day count, rows created after R, all rows."""
    run, created = F.col("extracted_at"), F.col("created")
    names = {30: "older_than_30d", 90: "older_than_90d", 365: "older_than_1y"}
    aggs = [count_if(created < minus_days(run, d)).alias(names.get(d, f"older_than_{d}d")) for d in days]
    return df.groupBy("extracted_at").agg(*aggs, count_if(created > run).alias("future_created"), _rows().alias("total"))
