"""Pay studies: pay periods behind unlabelled salaries, pay by the gender that titles address, and who leaves pay out.

Postings are reduced to offers or to counts per combination of traits before anything
is fitted, so repeated rows cost little and no model sees single rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.functions.columns import ANNUAL_FLOOR, count_if, granularity, is_test_record, staging_city
from postaudit.operators.market import plain_letters, title_key
from postaudit.operators.quantiles import order_statistics

#: Salaries of each pay period in a year of full-time work.
PERIODS = {"hour": 2080, "day": 260, "month": 12, "year": 1}

#: Job title words by the gender they address, without accents.
MASCULINE = "abogado administrativo auditor charge consultor desarrollador enfermero gestor ingeniero mozo profesor tecnico".split()
FEMININE = "abogada administrativa auditora chargee consultora desarrolladora enfermera gestora ingeniera moza profesora tecnica".split()
#: Marks that address both: f/h and the like standing alone, or an ending such as /a or (a).
BOTH = r"(?<![\p{L}\p{Nd}])(?:f/h|h/f|m/f|f/m)(?![\p{L}\p{Nd}])|(?<=\p{L})(?:/as?|\(a\))(?![\p{L}\p{Nd}])"


def pay_period(salary: Column, typical: Column) -> Column:
    """The period whose yearly figure for ``salary`` is nearest to ``typical`` by ratio."""
    ordered = sorted(PERIODS.items(), key=lambda p: p[1])
    out = F.lit(ordered[-1][0])
    for (name, factor), (_, above) in reversed(list(zip(ordered, ordered[1:], strict=False))):
        # Half-way between two periods by ratio lies their factors' geometric mean.
        out = F.when(salary * math.sqrt(factor * above) >= typical, name).otherwise(out)
    return out


def salary_regimes(df: DataFrame) -> DataFrame:
    """Every offer (distinct id and salary bounds) with its pay period and its bounds as yearly figures.

    Most offers are yearly, so the lower median of all minimums is a typical yearly
    figure. It moves with the data, so no fixed floor is needed and the result does not
    depend on the currency. Offers without a positive minimum are left out.
    """
    offers = df.where("salary_min > 0").select("id", "salary_min", "salary_max").distinct()
    typical = order_statistics(offers, [], "salary_min", lower={"typical": 0.5}).select("typical").scalar()
    factor = F.element_at(F.create_map(*[F.lit(x) for p in PERIODS.items() for x in p]), F.col("pay_period"))
    return offers.withColumn("pay_period", pay_period(F.col("salary_min"), typical)).select(
        "*", (F.col("salary_min") * factor).alias("annual_min"), (F.col("salary_max") * factor).alias("annual_max")
    )


def title_gender_forms(df: DataFrame, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Per category: titles that address men, women, both or neither, with the median of their usable salaries."""
    title = plain_letters(F.col("title"))
    word = lambda words: title.rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")
    he, she = word(MASCULINE), word(FEMININE)
    form = F.when(title.rlike(BOTH) | (he & she), "both").when(he, "masculine").when(she, "feminine").otherwise("unmarked")
    rows = df.where("title is not null").select("search_category", form.alias("form"), F.when(F.col("salary_min") >= floor, F.col("salary_min")).alias("salary"))
    keys = ["search_category", "form"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("postings"), F.count("salary").alias("usable"))
    return counts.join(order_statistics(rows, keys, "salary", lower={"median_salary": 0.5}).drop("n"), keys, "left")


# ---------------------------------------------------------------- who leaves pay out


def fit_log_odds(levels: np.ndarray, missing: np.ndarray, present: np.ndarray, count: int) -> np.ndarray:
    """Intercept and one weight per level of the penalised logistic model, by Newton steps with halving.

    ``levels`` names the levels of each combination of traits, from 1 on; the other two
    count its rows with and without a missing value.
    """
    x = np.zeros((len(levels), count + 1))
    x[:, 0] = 1
    x[np.arange(len(levels))[:, None], levels] = 1
    penalty = np.append(0.0, np.ones(count))
    total = missing + present

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((total * np.logaddexp(0, z) - missing * z).sum() + (penalty * w * w).sum() / 2)

    w = np.zeros(count + 1)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (total * p - missing) + penalty * w
        step = np.linalg.lstsq((x * (total * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope, rcond=None)[0]
        size = 1.0
        while size > 1e-8 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-12:
            break
    return w


def salary_omission_drivers(df: DataFrame) -> DataFrame:
    """Odds of a missing salary for every level of four traits, the other traits held equal.

    Rows are counted per combination of traits in Spark. Only those counts reach the
    driver, which fits the weights; there are at most 24 for each search category.
    """
    traits = {
        "category": F.col("search_category"), "place": granularity(),
        "employer": F.when(F.col("company").isNull(), "unnamed").otherwise("named"), "hours": F.coalesce("contract_time", F.lit("missing")),
    }
    cells = df.groupBy(*[c.alias(t) for t, c in traits.items()]).agg(
        count_if(F.col("salary_min").isNull()).alias("missing"), F.count("salary_min").alias("present")
    ).orderBy(*traits).collect()
    number = {level: i for i, level in enumerate(sorted({(t, r[t]) for r in cells for t in traits}), 1)}
    levels = np.array([[number[t, r[t]] for t in traits] for r in cells], int).reshape(len(cells), len(traits))
    missing, present = (np.array([r[c] for r in cells], float) for c in ("missing", "present"))
    weights = fit_log_odds(levels, missing, present, len(number)) if cells else [0.0]
    rows = []
    for (trait, level), i in number.items():
        own = (levels == i).any(1)
        rows.append((trait, level, int((missing + present)[own].sum()), int(missing[own].sum()), float(np.exp(weights[i]))))
    return df.sparkSession.createDataFrame(rows, "trait string, level string, postings long, without_salary long, odds_ratio double")


# ---------------------------------------------------------------- pay for an equal mix


def mix_adjusted_pay(df: DataFrame, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Typical pay per search category, plain and as if every category offered the same titles in the same places.

    An offer is a distinct category, id, title and city with a usable salary, its greatest.
    The logarithm of pay is fitted as the sum of a category, a title and a city effect by
    least squares, over offers pooled per combination of the three. The driver holds one
    figure per title and city, as Spark's linear models do.
    """
    usable = df.where((F.col("salary_min") >= floor) & ~is_test_record())
    named = usable.select("search_category", "id", title_key().alias("title"), F.coalesce(F.lower(staging_city()), F.lit("")).alias("city"), "salary_min")
    factors = ["search_category", "title", "city"]
    offers = named.where("title <> ''").groupBy(*factors, "id").agg(F.log(F.max("salary_min")).alias("pay"))
    cells = offers.groupBy(*factors).agg(F.count("*").cast("double").alias("offers"), F.avg("pay").alias("pay"))
    plain = cells.groupBy("search_category").agg(F.sum("offers").alias("offers"), F.sum(F.col("offers") * F.col("pay")).alias("pay")).collect()
    schema = "search_category string, offers long, plain_pay double, adjusted_pay double"
    if not plain:
        return df.sparkSession.createDataFrame([], schema)
    # The encoder takes no empty names.
    labelled = cells.select(*[F.concat(F.lit("="), f).alias(f) for f in factors], "offers", "pay")
    index, flags = [f"{f}_index" for f in factors], [f"{f}_flags" for f in factors]
    indexer = StringIndexer(inputCols=factors, outputCols=index).fit(labelled)
    indexed = indexer.transform(labelled)
    encoded = OneHotEncoder(inputCols=index, outputCols=flags, dropLast=False).fit(indexed).transform(indexed)
    rows = VectorAssembler(inputCols=flags, outputCol="features").transform(encoded)
    fit = LinearRegression(labelCol="pay", weightCol="offers", solver="l-bfgs", maxIter=1000, tol=1e-14).fit(rows)
    effect = {label[1:]: float(fit.coefficients[i]) for i, label in enumerate(indexer.labelsArray[0])}
    total = sum(r.offers for r in plain)
    # Residuals add up to zero, so the mean of the other effects is the mean pay less the mean category effect.
    others = sum(r.pay - r.offers * effect[r.search_category] for r in plain) / total
    out = [(r.search_category, int(r.offers), math.exp(r.pay / r.offers), math.exp(effect[r.search_category] + others)) for r in plain]
    return df.sparkSession.createDataFrame(out, schema)
