"""Optional arguments of operators, on small rows made up here."""

from postaudit.operators import analysis, staging, stats


def test_patterns_and_locations_are_arguments(spark):
    rows = [("Chef de rang", "Madrid, Madrid"), ("Demo ad", "España"), (None, None), ("Cook", "Barcelona")]
    df = spark.createDataFrame(rows, "title string, location_name string")
    assert analysis.title_pattern_count(df, pattern="chef|cook").first()[0] == 2
    assert staging.drop_test_records(df, markers=["demo"]).count() == 3
    assert analysis.named_city_share(df).first().base_rows == 2
    assert analysis.named_city_share(df, country=None).first().base_rows == 3


def test_box_plots_of_several_columns_and_lower_triangles(spark):
    df = spark.createDataFrame([(float(i), float(i * i), None) for i in range(1, 6)], "a double, b double, c double")
    boxes = {r.column: (r.n, r.median, r.order_rank) for r in stats.column_box_stats(df, ["a", "b", "c"]).collect()}
    assert boxes == {"a": (5, 3.0, 1), "b": (5, 9.0, 2)}
    for matrix in (stats.pearson_matrix, stats.spearman_matrix, stats.kendall_matrix):
        pairs = {(r.col_a, r.col_b): r.n for r in matrix(df, ["a", "b", "c"], lower_only=True).collect()}
        assert pairs == {("b", "a"): 5, ("c", "a"): 0, ("c", "b"): 0}
