"""Quality audits: duplicates, spelling variants, inconsistent and implausible values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.functions.columns import (
    ANNUAL_FLOOR,
    COUNTRY_NAME,
    city_of,
    company_key,
    count_if,
    is_locatable,
    pct,
    round_half_up,
    spelling_key,
)
from postaudit.operators.quantiles import order_statistics


def _rows() -> Column:
    return F.count(F.lit(1))


def _whole_row(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """The row as one struct: distinct structs treat nulls in equal positions as equal."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in exclude])


def duplicate_summary(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows, distinct keys and distinct whole rows, with the surplus of each."""
    # Equal rows are counted first, so each different row is shuffled once.
    by_row = df.groupBy(F.col(f"`{key}`").alias("key"), _whole_row(df, [key]).alias("row")).agg(_rows().alias("n"))
    by_key = by_row.groupBy("key").agg(F.sum("n").alias("n"), _rows().alias("different"))
    out = by_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.count("key").alias("distinct_ids"),
        F.coalesce(F.sum("different"), F.lit(0)).alias("distinct_rows"),
    )
    return out.select(
        "total_rows",
        "distinct_ids",
        (F.col("total_rows") - F.col("distinct_ids")).alias("surplus_by_id"),
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def _per_key(df: DataFrame, key: str, group: str) -> DataFrame:
    return df.groupBy(key).agg(_rows().alias("rows"), F.count_distinct(group).alias("groups"))


def duplicate_classes(df: DataFrame, key: str = "id", group: str = "search_category") -> DataFrame:
    """Repeated keys split by whether their rows span several groups."""
    repeated = _per_key(df, key, group).where(F.col("rows") > 1)
    cls = F.when(F.col("groups") > 1, F.lit("cross_category")).otherwise(F.lit("within_category"))
    return repeated.groupBy(cls.alias("duplicate_class")).agg(
        _rows().alias("ids"), F.sum("rows").cast("long").alias("rows")
    )


def overlap_combinations(df: DataFrame, key: str = "id", group: str = "search_category") -> DataFrame:
    """Keys per sorted combination of the groups they appear in, for keys in two or more groups."""
    per_key = df.where(F.col(group).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set(group)).alias("_g"))
    return (
        per_key.where(F.size("_g") >= 2)
        .groupBy(F.array_join("_g", " + ").alias("combination"))
        .agg(_rows().alias("ids"))
        .orderBy(F.desc("ids"), "combination")
    )


def pagination_overlap(df: DataFrame, key: str = "id", group: str = "search_category", page: str = "source_page") -> DataFrame:
    """All rows of keys repeated within a single group, counted per group and page.

    Rows are first counted per (key, group, page), so a key repeated on a
    third of all rows reaches the join as a handful of rows, not all of them.
    """
    per_page = df.groupBy(key, group, page).agg(_rows().alias("_n"))
    per_key = per_page.groupBy(key).agg(F.sum("_n").alias("rows"), F.count_distinct(group).alias("groups"))
    within = per_key.where((F.col("rows") > 1) & (F.col("groups") == 1)).select(key)
    return (
        per_page.join(within, on=key, how="left_semi")
        .groupBy(group, page)
        .agg(F.sum("_n").cast("long").alias("rows"))
        .orderBy(group, page)
    )


def duplicate_identity(df: DataFrame, key: str = "id", ignore: Sequence[str] = ("source_page",)) -> DataFrame:
    """Per repeated key: are its rows identical outside the ignored columns (nulls equal)?"""
    return (
        df.groupBy(key)
        .agg(_rows().alias("rows"), F.count_distinct(_whole_row(df, exclude=[key, *ignore])).alias("_variants"))
        .where(F.col("rows") > 1)
        .select(key, "rows", (F.col("_variants") == 1).alias("identical"))
    )


def spelling_variants(df: DataFrame, col: str = "company") -> DataFrame:
    """Keys (letters and digits of the folded name) spelled more than one raw way."""
    spellings = (
        df.where(F.col(col).isNotNull())
        .select(spelling_key(col).alias("company_key"), F.col(col).alias("spelling"))
        .distinct()
    )
    return (
        spellings.groupBy("company_key")
        .agg(_rows().alias("n_spellings"), F.array_sort(F.collect_list("spelling")).alias("spellings"))
        .where(F.col("n_spellings") > 1)
        .orderBy(F.desc("n_spellings"), "company_key")
    )


def column_mismatch(df: DataFrame, a: str = "category_tag", b: str = "search_category") -> DataFrame:
    """Rows where a differs from b, a null on either side counting as a difference."""
    out = df.agg(
        _rows().alias("total_rows"),
        count_if(F.coalesce(F.col(a) != F.col(b), F.lit(True))).alias("mismatched"),
    )
    return out.withColumn("pct_mismatched", pct("mismatched", "total_rows"))


def inverted_ranges(df: DataFrame, lo: str = "salary_min", hi: str = "salary_max") -> DataFrame:
    """Rows with both bounds, and rows whose lower bound exceeds the upper one."""
    return df.agg(
        count_if(F.col(lo).isNotNull() & F.col(hi).isNotNull()).alias("comparable"),
        count_if(F.col(lo) > F.col(hi)).alias("inverted"),
    )


def paired_presence(
    df: DataFrame, pairs: Sequence[tuple[str, str, str]] = (("salary", "salary_min", "salary_max"), ("coordinates", "latitude", "longitude"))
) -> DataFrame:
    """Per pair of fields: rows with both, only the first, only the second, or neither present."""
    aggs = []
    for i, (_, a, b) in enumerate(pairs):
        x, y = F.col(a).isNotNull(), F.col(b).isNotNull()
        aggs += [count_if(x & y).alias(f"b{i}"), count_if(x & ~y).alias(f"f{i}"),
                 count_if(~x & y).alias(f"s{i}"), count_if(~x & ~y).alias(f"n{i}")]
    wide = df.agg(*aggs)
    parts = []
    for i, (name, _, _) in enumerate(pairs):
        parts += [f"'{name}'", f"b{i}", f"f{i}", f"s{i}", f"n{i}"]
    return wide.selectExpr(f"stack({len(pairs)}, {', '.join(parts)}) as (pair_name, both, only_first, only_second, neither)")


def low_value_outliers(df: DataFrame, below: float = 12000.0) -> DataFrame:
    """Rows under a plausible annual level, with max/min ratio (2 dp)."""
    return df.where(F.col("salary_min") < F.lit(below)).select(
        "id",
        "title",
        "search_category",
        "salary_min",
        "salary_max",
        round_half_up(F.try_divide(F.col("salary_max"), F.col("salary_min")), 2).alias("min_max_ratio"),
    )


def high_value_outliers(df: DataFrame, above: float = 150000.0) -> DataFrame:
    """Rows whose minimum salary lies strictly above the limit."""
    return df.where(F.col("salary_min") > F.lit(above)).select("id", "title", "company", "salary_min", "salary_max")


def scale_misparse_check(df: DataFrame, col: str = "salary_min", below: float = 12000.0, factor: float = 1000.0) -> DataFrame:
    """Non-integer values and the range of the low cluster scaled back by factor."""
    v = F.col(col)
    frac = (v % F.lit(1.0)) != F.lit(0.0)
    low = v < F.lit(below)
    return df.where(v.isNotNull()).agg(
        count_if(frac).alias("non_integer_values"),
        F.count_distinct(F.when(frac, v)).alias("distinct_non_integer"),
        count_if(low).alias("low_rows"),
        (F.min(F.when(low, v)) * F.lit(factor)).alias("low_min_x1000"),
        (F.max(F.when(low, v)) * F.lit(factor)).alias("low_max_x1000"),
    )


def floor_impact(df: DataFrame, col: str = "salary_min", floor: float = ANNUAL_FLOOR, by: str = "search_category") -> DataFrame:
    """Per group and overall ('ALL'): rows under the floor and the mean before and after it."""
    v = F.col(col)
    figures = [
        F.count(v).alias("with_salary"),
        count_if(v < F.lit(floor)).alias("below_floor"),
        F.avg(v).alias("_all"),
        F.avg(F.when(v >= F.lit(floor), v)).alias("_kept"),
    ]
    # The overall row is an aggregate of its own: it is there for an empty table too.
    out = df.groupBy(F.col(by).alias("scope")).agg(*figures).unionByName(df.agg(*figures).withColumn("scope", F.lit("ALL")))
    return out.select(
        "scope",
        "with_salary",
        "below_floor",
        pct("below_floor", "with_salary").alias("pct_below"),
        round_half_up("_all", 0).alias("mean_all"),
        round_half_up("_kept", 0).alias("mean_kept"),
    )


def threshold_sensitivity(df: DataFrame, col: str = "salary_min", floors: Sequence[float] = (16576.0, 17094.0)) -> DataFrame:
    """Per candidate floor: rows excluded and the nearest values on either side."""
    v = F.col(col)
    aggs = []
    for i, f in enumerate(floors):
        aggs += [count_if(v < F.lit(f)).alias(f"e{i}"), F.max(F.when(v < F.lit(f), v)).alias(f"b{i}"),
                 F.min(F.when(v >= F.lit(f), v)).alias(f"a{i}")]
    wide = df.agg(*aggs)
    parts = []
    for i, f in enumerate(floors):
        parts += [f"CAST({float(f)!r} AS DOUBLE)", f"e{i}", f"b{i}", f"a{i}"]
    return wide.selectExpr(
        f"stack({len(floors)}, {', '.join(parts)}) as (floor, excluded, nearest_below, nearest_at_or_above)"
    )


def value_heaping(df: DataFrame, col: str = "salary_min", k: int = 15, grid: float = 10000.0) -> DataFrame:
    """The k commonest values, their share of non-null rows, and whether they sit on the grid."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("value"))
    counts = vals.groupBy("value").agg(_rows().alias("postings"))
    non_null = vals.agg(_rows()).scalar()
    distinct = counts.agg(_rows()).scalar()
    top = counts.orderBy(F.desc("postings"), F.asc("value")).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc("postings"), F.asc("value")))
    return top.select(
        rank.cast("int").alias("rank"),
        "value",
        "postings",
        pct(F.col("postings"), non_null).alias("share_pct"),
        ((F.col("value") % F.lit(grid)) == F.lit(0.0)).alias("on_grid"),
        non_null.alias("non_null"),
        distinct.alias("distinct_values"),
    )


def misplaced_values(df: DataFrame, col: str = "company", country: str = COUNTRY_NAME) -> DataFrame:
    """Raw company values that, folded, equal a folded city found among the locations."""
    cities = (
        df.where(is_locatable("location_name", country))
        .select(F.lower(city_of("location_name")).alias("_key"))
        .distinct()
    )
    # One row per raw value reaches the join, however many rows carry it.
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(_rows().alias("postings"))
    return (
        per_value.withColumn("_key", company_key(col))
        .join(cities, on="_key", how="left_semi")
        .select(col, "postings")
        .orderBy(F.desc("postings"), col)
    )


def approx_quantiles(
    df: DataFrame, by: str, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), floor: float | None = ANNUAL_FLOOR, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about 1/accuracy) per group.

    Every group appears; groups without values have n = 0 and null quantiles.
    """
    v = F.col(col)
    usable = v.isNotNull() if floor is None else v >= F.lit(floor)
    cond_v = F.when(usable, v)
    out = df.groupBy(by).agg(
        count_if(usable).alias("n"),
        F.percentile_approx(cond_v, list(probs), accuracy).alias("_q"),
    )
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select(by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def exact_quantiles(df: DataFrame, by: str, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Lower quantiles (k-th smallest, k = ceil(p*n)) per group, exact."""
    return order_statistics(df, [by], col, lower={f"q{int(round(p * 100))}": p for p in probs})
