"""Structural profiling of raw JSON posting records (VARIANT values).

Input is a frame of records with ``search_category`` and ``rec`` (one posting
object each), as produced by ``sources.landing.records``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.functions.columns import count_if, iso_instant, pct
from postaudit.sources.landing import PROFILED_PATHS, created_text, field_state, json_type, top_level_keys


def _rows() -> Column:
    return F.count(F.lit(1))


def field_states(recs: DataFrame, paths: Sequence[str] = PROFILED_PATHS, by: str = "search_category") -> DataFrame:
    """Present / null / empty / absent counts per path, per group and overall ('ALL').

    States are computed per record and path, then counted with grouping sets,
    so the overall rows come from the same partial aggregates, not a second scan.
    """
    parts = ", ".join(f"'{p}', s{i}" for i, p in enumerate(paths))
    states = recs.select(by, *[field_state(F.col("rec"), p).alias(f"s{i}") for i, p in enumerate(paths)]).selectExpr(
        by, f"stack({len(paths)}, {parts}) AS (path, state)"
    )
    counted = states.groupingSets([[by, "path"], ["path"]], by, "path").agg(
        F.grouping(by).alias("_g"),
        _rows().alias("records"),
        count_if(F.col("state") == "present").alias("present"),
        count_if(F.col("state") == "null").alias("null_values"),
        count_if(F.col("state") == "empty").alias("empty"),
        count_if(F.col("state") == "absent").alias("absent"),
    )
    return counted.where(F.col("path").isNotNull()).select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col(by)).alias("scope"),
        "path",
        "records",
        "present",
        "null_values",
        "empty",
        "absent",
        pct("present", "records", 2).alias("pct_present"),
    )


def key_consistency(recs: DataFrame) -> DataFrame:
    """Top-level keys: records holding each (a null value counts as held) against all records."""
    total = recs.agg(_rows()).scalar()
    keys = recs.select(F.explode(F.array_distinct(top_level_keys())).alias("key_name"))
    return keys.groupBy("key_name").agg(_rows().alias("records_with_key")).select(
        "key_name",
        "records_with_key",
        total.alias("total_records"),
        F.when(F.col("records_with_key") == total, F.lit("always")).otherwise(F.lit("sometimes")).alias("presence"),
    )


def _holding(recs: DataFrame, key: str) -> DataFrame:
    return recs.where(F.coalesce(F.array_contains(top_level_keys(), key), F.lit(False)))


def value_type_census(recs: DataFrame, path: str = "salary_is_predicted", given_key: str = "salary_min") -> DataFrame:
    """Counts per (compact JSON text, JSON type) of a field among records holding given_key.

    ``1.0`` and ``1`` differ, as texts of numbers do; further zeros at the end of a fraction are dropped.
    """
    v = F.try_variant_get(F.col("rec"), "$." + path, "variant")
    # Whole numbers of up to 18 digits are integers unless they were written with a fraction.
    fraction = F.schema_of_variant(v).rlike(r"^DECIMAL\((?:[0-9]|1[0-8]),0\)$")
    value = F.concat(F.to_json(v), F.when(fraction, ".0").otherwise(""))
    return (
        _holding(recs, given_key)
        .select(value.alias("value_json"), json_type(v).alias("json_type"))
        .groupBy("value_json", "json_type")
        .agg(_rows().alias("records"))
    )


def predicted_flag_split(recs: DataFrame, flag: str = "salary_is_predicted", given_key: str = "salary_min") -> DataFrame:
    """Among records holding given_key: flag is the string "1" or the number 1, against all others."""
    v = F.try_variant_get(F.col("rec"), "$." + flag, "variant")
    t = json_type(v)
    is_one = ((t == "string") & (F.try_variant_get(v, "$", "string") == "1")) | (
        (t == "number") & (F.try_variant_get(v, "$", "double") == 1.0)
    )
    out = _holding(recs, given_key).agg(
        _rows().alias("records_with_salary_key"),
        count_if(F.coalesce(is_one, F.lit(False))).alias("flagged"),
    )
    return out.select("records_with_salary_key", "flagged", (F.col("records_with_salary_key") - F.col("flagged")).alias("not_flagged"))


def timestamp_audit(recs: DataFrame) -> DataFrame:
    """Lenient ISO 8601 parse of created: failures (absent, null, empty, invalid), earliest, latest."""
    ts = iso_instant(created_text())
    return recs.agg(
        _rows().alias("records"),
        count_if(ts.isNull()).alias("failures"),
        F.min(ts).alias("earliest"),
        F.max(ts).alias("latest"),
    )
