"""Physical-plan checks: built-in expressions only, and pruning reaching the Parquet scan."""

import contextlib
import io
import re

import pytest

from postaudit.plans import analyses, quality, statistics


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_rank_statistics_use_built_in_functions_only(spark, sf0001):
    for job in (statistics.kendall_matrix, statistics.spearman_matrix, statistics.box_stats):
        assert "Python" not in plan_text(job(spark, sf0001)) and "Pandas" not in plan_text(job(spark, sf0001))


def test_order_statistics_scan_the_table_once(spark, sf0001):
    out = statistics.box_stats(spark, sf0001).select("median")
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") > 0


@pytest.mark.parametrize(
    "job,columns",
    [
        (analyses.salary_presence, {"search_category", "salary_min"}),
        (analyses.city_ranking, {"location_name"}),
        (analyses.title_pattern_count, {"title"}),
        (quality.inverted_ranges, {"salary_min", "salary_max"}),
    ],
    ids=["salary_presence", "city_ranking", "title_pattern_count", "inverted_ranges"],
)
def test_scan_reads_only_needed_columns(spark, sf0001, job, columns):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(job(spark, sf0001)))
    assert schemas
    for schema in schemas:
        assert {field.split(":")[0] for field in schema.split(",")} <= columns


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(quality.high_value_outliers(spark, sf0001))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(salary_min,150000", text)
