from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postaudit.functions.columns import company_key, page_number, pct, spelling_key, week_start


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=50))
def test_pct_rounds_half_up_exactly(spark, pairs):
    rows = [(min(p, w), w) for p, w in pairs] + [(1, 8), (1, 16), (5, 0), (3, 40)]
    df = spark.createDataFrame(rows, "part long, whole long")
    got = df.select(pct("part", "whole", 1).alias("p1"), pct("part", "whole", 2).alias("p2")).collect()
    for (part, whole), r in zip(rows, got):
        if whole == 0:
            assert r.p1 is None and r.p2 is None
            continue
        exact = Decimal(part) * 100 / Decimal(whole)
        assert r.p1 == float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r.p2 == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_keys_pages_and_weeks(spark):
    # Made-up company spellings and page labels.
    df = spark.createDataFrame(
        [(" Acme S.L.\t", "p10", "2026-07-05T23:59:59Z"), ("ÁCME", "px", "2026-07-06T00:00:00Z"), (None, None, None)],
        "company string, source_page string, ts string",
    ).withColumn("ts", F.to_timestamp("ts"))
    rows = df.select(company_key().alias("k"), spelling_key().alias("s"), page_number().alias("p"),
                     week_start("ts").cast("string").alias("w")).collect()
    assert (rows[0].k, rows[0].s, rows[0].p, rows[0].w) == ("acme s.l.", "acmesl", 10, "2026-06-29")
    assert (rows[1].k, rows[1].s, rows[1].p, rows[1].w) == ("ácme", "cme", None, "2026-07-06")
    assert (rows[2].k, rows[2].s, rows[2].p, rows[2].w) == (None, None, None, None)
