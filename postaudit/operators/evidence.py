"""How far published figures can be trusted: bounds for cut texts, intervals for shares, and weeks in which levels shift."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.functions.columns import count_if, minus_days, pct, staging_city, week_start
from postaudit.operators.market import employer_key

#: Terms about data and artificial-intelligence governance.
GOVERNANCE_TERMS = ("ai act", "gdpr", "gobernanza", "data governance", "dpo", "data steward", "ia", "data", "datos")
#: Length at which the job-search API cuts descriptions.
CUT_AT = 500
ALL = "ALL"


def uses_term(text: Column, term: str, cut: Column | None = None) -> Column:
    """True if ``text`` holds ``term`` as whole words, in any case; a blank in the term stands for any white space.

    Where ``cut`` is true, the text may go on, so a term that touches its end does not count.
    """
    words = r"\p{IsWhite_Space}+".join(map(re.escape, term.lower().split()))
    whole = rf"(?<![\p{{L}}\p{{Nd}}]){words}"
    inside = F.lower(text).rlike(rf"{whole}(?![\p{{L}}\p{{Nd}}])")
    if cut is not None:
        inside = F.when(cut, F.lower(text).rlike(rf"{whole}[^\p{{L}}\p{{Nd}}]")).otherwise(inside)
    return F.coalesce(inside, F.lit(False))


def term_prevalence_bounds(df: DataFrame, terms: Sequence[str] = GOVERNANCE_TERMS, cut_at: int = CUT_AT) -> DataFrame:
    """Per category and term: ads that use it for certain, and ads that may use it in the part that was cut off.

    An ad is one id within a category, with the texts of all its rows. An ad that shows
    no use is certain not to have one only if some description of it is whole.
    """
    length = F.length("description")
    uses = [(uses_term(F.col("title"), t) | uses_term(F.col("description"), t, length == cut_at)).alias(f"uses{i}") for i, t in enumerate(terms)]
    whole = F.coalesce((length > 0) & (length != cut_at), F.lit(False)).alias("whole")
    rows = df.select("search_category", "id", whole, *uses)
    ads = rows.groupBy("search_category", "id").agg(*[F.max(c).alias(c) for c in rows.columns[2:]])
    found = lambda i: F.struct(
        F.lit(terms[i]).alias("term"), count_if(F.col(f"uses{i}")).alias("using"), count_if(~F.col(f"uses{i}") & ~F.col("whole")).alias("unknown")
    )
    counts = ads.groupBy("search_category").agg(F.count("*").alias("ads"), F.array(*map(found, range(len(terms)))).alias("t"))
    return counts.select("search_category", "ads", F.explode("t").alias("t")).select(
        "search_category", "t.term", "ads", "t.using", "t.unknown", pct("t.using", "ads").alias("pct_low"),
        pct(F.col("t.using") + F.col("t.unknown"), "ads").alias("pct_high"),
    )


def share_intervals(df: DataFrame, cities: Sequence[str] = ("Madrid", "Barcelona"), days: int = 30, z: float = 1.96) -> DataFrame:
    """Published shares per category and over all, with intervals that treat an employer's ads as one draw.

    The spread is taken between employers, so one agency with many like ads widens the
    interval instead of narrowing it. Rows without a usable employer name are grouped by
    posting id. Every employer is reduced to a few counts before anything is compared.
    """
    city = staging_city()
    old = F.coalesce(F.col("created") < minus_days("extracted_at", days), F.lit(False))
    findings = {
        "with_salary": (F.lit(True), F.col("salary_min").isNotNull()), "two_cities": (city.isNotNull(), city.isin(*cities)), f"older_{days}d": (F.lit(True), old),
    }
    name = employer_key()
    nameless = F.coalesce(name == "", F.lit(True))
    group = F.struct(nameless.alias("nameless"), F.when(nameless, F.col("id")).otherwise(name).alias("key"))
    counts = [c for i, (base, hit) in enumerate(findings.values()) for c in (count_if(base).alias(f"n{i}"), count_if(base & hit).alias(f"h{i}"))]
    own = df.groupBy("search_category", group.alias("employer")).agg(*counts)
    sums = [F.sum(c).alias(c) for c in own.columns[2:]]
    every = own.groupBy("employer").agg(*sums).select(F.lit(ALL).alias("search_category"), "employer", *own.columns[2:])
    long = F.explode(F.array(*[F.struct(F.lit(f).alias("finding"), F.col(f"n{i}").alias("n"), F.col(f"h{i}").alias("h")) for i, f in enumerate(findings)]))
    groups = own.unionByName(every).select("search_category", long.alias("f")).select("search_category", "f.*")
    keys = ["search_category", "finding"]
    total = groups.groupBy(*keys).agg(F.sum("n").alias("base"), count_if(F.col("n") > 0).alias("employers"), F.sum("h").alias("hits"))
    total = total.withColumn("p", F.when(F.col("base") > 0, F.col("hits") / F.col("base")))
    apart = F.sum((F.col("h") - F.col("p") * F.col("n")) ** 2).alias("apart")
    spread = groups.join(total.select(*keys, "p"), keys).groupBy(*keys).agg(apart)
    m = F.col("employers")
    error = F.when(m > 1, F.sqrt(m / (m - 1) * F.col("apart")) / F.col("base"))
    return total.join(spread, keys).select(
        *keys, "base", "employers", (F.col("p") * 100).alias("share"),
        ((F.col("p") - z * error) * 100).alias("low"), ((F.col("p") + z * error) * 100).alias("high"),
    )


# ---------------------------------------------------------------- shifts in weekly volume


def best_segments(values: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """(start, end) of the consecutive segments with the least squared deviations plus ``penalty`` per cut.

    Of equally good cuts, the fewest and then the earliest win. Solved from the last
    value back: the best cuts behind a segment do not depend on what lies before it.
    """
    n = len(values)
    sums, squares = np.append(0.0, np.cumsum(values)), np.append(0.0, np.cumsum(np.asarray(values, float) ** 2))
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n], cuts[n] = -penalty, -1
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        whole = inside + penalty + cost[ends]
        # Rounding errors must not decide between equal sums.
        equal = np.flatnonzero(whole <= whole.min() + 1e-9 * (1 + squares[n]))
        end = ends[equal[np.argmin(cuts[ends[equal]])]]
        following[start], cost[start], cuts[start] = end, whole[end - start - 1], cuts[end] + 1
    out, at = [], 0
    while at < n:
        out.append((at, int(following[at])))
        at = out[-1][1]
    return out


def volume_changepoints(df: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Periods of level volume per category: runs of weeks between which the number of new postings shifts.

    A posting is new in the week of its first extraction. The first and last week of a
    category are incomplete and left out; weeks without new postings count as zero. A
    shift must pay for itself: ``strictness`` times the noise between neighbouring weeks
    times the logarithm of the number of weeks. A task handles one category's weekly
    counts, never its postings.
    """
    first = df.groupBy("search_category", "id").agg(F.min("extracted_at").alias("at"))
    weekly = first.groupBy("search_category", week_start("at").alias("week")).agg(F.count("*").alias("n"))
    ends = df.groupBy("search_category").agg(week_start(F.min("extracted_at")).alias("opens"), week_start(F.max("extracted_at")).alias("closes"))
    inner = F.when(F.date_diff("closes", "opens") > 7, F.sequence(F.date_add("opens", 7), F.date_sub("closes", 7), F.expr("interval 7 days")))
    weeks = ends.select("search_category", F.explode(inner).alias("week"))
    series = weeks.join(weekly, ["search_category", "week"], "left").fillna(0, ["n"])

    def segments(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        counts, week = rows["n"].to_numpy(), rows["week"].tolist()
        noise = float((np.diff(counts) ** 2).sum()) / (2 * (len(counts) - 1)) if len(counts) > 1 else 0.0
        found = best_segments(counts, strictness * noise * float(np.log(len(counts))))
        out = [(rows["search_category"].iloc[0], week[a], week[b - 1], b - a, int(counts[a:b].sum())) for a, b in found]
        return pd.DataFrame(out, columns=["search_category", "first_week", "last_week", "weeks", "new_postings"])

    kinds = "search_category string, first_week date, last_week date, weeks int, new_postings long"
    out = series.groupBy("search_category").applyInPandas(segments, kinds)
    return out.withColumn("weekly_mean", F.col("new_postings") / F.col("weeks"))
