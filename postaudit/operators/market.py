"""Labour-market reports: employers, pay comparisons, listing lifetimes, posting history and reposted vacancies.

Rows are reduced to offers, listings or days before any window or median, so a
category, place or agency with a third of all rows never fills one task.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.functions.columns import (
    ANNUAL_FLOOR, COUNTRY_NAME, company_key, count_if, is_test_record, long_div, minus_days, pct, round_half_up, staging_city, trim_unicode,
)
from postaudit.operators.quantiles import order_statistics

#: Words that tell the language of a description.
LANGUAGE_CUES = {
    "spanish": "buscamos busca empresa incorporamos selecciona el los las para con una que".split(),
    "english": "we are hiring the and for with you our".split(),
    "french": "nous recrutons le les et pour avec vous une".split(),
}
DAY = 86_400_000_000
EARTH_KM = 6371.0
STATE = ["title", "company", "location_name", "salary_min", "salary_max"]


def _rows() -> Column:
    return F.count(F.lit(1))


def description_language_mix(df: DataFrame) -> DataFrame:
    """Per category: descriptions by the language with most cue words; none or a tie is undetermined."""
    text = F.lower("description")
    hits = [F.regexp_count(text, F.lit(rf"(?<!\p{{L}})(?:{'|'.join(w)})(?!\p{{L}})")).alias(k) for k, w in LANGUAGE_CUES.items()]
    counted = df.select("search_category", (F.length("description") > 0).alias("filled"), *hits)
    filled = F.coalesce("filled", F.lit(False))

    def leads(language: str) -> Column:
        others = [F.col(language) > F.col(o) for o in LANGUAGE_CUES if o != language]
        return reduce(Column.__and__, others, filled)

    out = counted.groupBy("search_category").agg(count_if(filled).alias("descriptions"), *[count_if(leads(k)).alias(k) for k in LANGUAGE_CUES])
    known = reduce(Column.__add__, [F.col(k) for k in LANGUAGE_CUES])
    return out.select(
        "search_category", "descriptions", *LANGUAGE_CUES, (F.col("descriptions") - known).alias("undetermined"),
        *[pct(k, "descriptions").alias(f"pct_{k}") for k in LANGUAGE_CUES],
    )


def _accents() -> tuple[str, str]:
    """Lower-case Latin letters with accents, and the plain letter of each."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)]}
    marked = {c: d[0] for c, d in parts.items() if len(d) > 1 and c.islower()}
    return "".join(marked), "".join(marked.values())


def plain_letters(text: Column) -> Column:
    """``text`` in lower case with plain letters for those with accents."""
    return F.regexp_replace(F.translate(F.lower(text), *_accents()), r"\p{M}", "")


def employer_key(company: str | Column = "company") -> Column:
    """Company name without case, accents, punctuation and closing legal forms."""
    plain = F.translate(F.lower(company), *_accents())
    plain = F.regexp_replace(plain, r"[\p{M}.'’]", "")
    words = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))
    return F.regexp_replace(words, r"(?: (?:slu?|sau?))+$", "")


def employer_master(df: DataFrame) -> DataFrame:
    """One row per company spelling: its employer key, and the spelling that most postings of the employer use."""
    spelt = df.where(F.col("company").isNotNull()).groupBy("company").agg(_rows().alias("postings"))
    spelt = spelt.withColumn("employer_key", employer_key())
    whole = spelt.groupBy("employer_key").agg(
        F.min_by("company", F.struct(-F.col("postings"), F.col("company"))).alias("employer"),
        _rows().alias("spellings"), F.sum("postings").alias("employer_postings"),
    )
    return spelt.join(whole, "employer_key").select("company", "employer_key", "employer", "postings", "spellings", "employer_postings")


def title_key(title: str = "title") -> Column:
    return trim_unicode(F.lower(title))


def equal_role_pay(df: DataFrame, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Median pay of a title per category against the title's median, for titles offered in two or more categories."""
    usable = df.where((F.col("salary_min") >= floor) & ~is_test_record()).withColumn("title_key", title_key())
    keys = ["title_key", "search_category"]
    offers = usable.where("title_key <> ''").groupBy(*keys, "id").agg(F.max("salary_min").alias("salary"))
    own = order_statistics(offers, keys, "salary", lower={"median_salary": 0.5})
    title = order_statistics(offers, ["title_key"], "salary", lower={"title_median": 0.5}).drop("n")
    several = own.groupBy("title_key").agg(_rows().alias("categories")).where("categories > 1").select("title_key")
    gap = (F.col("median_salary") / F.col("title_median") - 1) * 100
    return own.join(several, "title_key").join(title, "title_key").select(
        *keys, F.col("n").alias("offers"), "median_salary", "title_median", gap.alias("gap_pct")
    )


def geocode_audit(df: DataFrame, far_km: float = 50.0, country: str = COUNTRY_NAME) -> DataFrame:
    """Per place: its centre (median coordinates) and the postings placed more than ``far_km`` away."""
    held = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    spots = (
        df.select(trim_unicode(F.lower("location_name")).alias("place"), *[F.when(held, F.col(c)).alias(c) for c in ("latitude", "longitude")])
        .where(F.col("place") != country.lower()).groupBy("place", "latitude", "longitude").agg(_rows().alias("c"))
    )
    rows = df.where(held).select(trim_unicode(F.lower("location_name")).alias("place"), "latitude", "longitude").where(F.col("place") != country.lower())
    centre = [order_statistics(rows, ["place"], c, linear={f"centre_{c}": 0.5}).drop("n") for c in ("latitude", "longitude")]
    placed = spots.join(centre[0].join(centre[1], "place"), "place", "left")
    lat, lon, lat0, lon0 = (F.radians(c) for c in ("latitude", "longitude", "centre_latitude", "centre_longitude"))
    half = F.sin((lat - lat0) / 2) ** 2 + F.cos(lat) * F.cos(lat0) * F.sin((lon - lon0) / 2) ** 2
    km = F.when(half.isNotNull(), 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).alias
    return placed.withColumn("km", km).groupBy("place").agg(
        F.sum("c").alias("postings"), total(F.col("latitude").isNotNull())("with_position"),
        F.first("centre_latitude").alias("centre_latitude"), F.first("centre_longitude").alias("centre_longitude"),
        total(F.col("km") > far_km)("far_postings"), round_half_up(F.max("km"), 1).alias("max_km"),
    )


def listing_survival(df: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of days listed per category; listings seen in the category's last run are still open."""
    seen = df.groupBy("search_category", "id").agg(F.min("extracted_at").alias("first"), F.max("extracted_at").alias("last"))
    end = df.groupBy("search_category").agg(F.max("extracted_at").alias("end"))
    days = long_div(F.unix_micros("last") - F.unix_micros("first"), F.lit(DAY)).cast("int")
    per_day = seen.join(end, "search_category").groupBy("search_category", days.alias("days")).agg(
        count_if(F.col("last") < F.col("end")).alias("closed"), count_if(F.col("last") == F.col("end")).alias("still_open")
    )
    later = Window.partitionBy("search_category").orderBy(F.desc("days"))
    so_far = Window.partitionBy("search_category").orderBy("days")
    out = per_day.withColumn("at_risk", F.sum(F.col("closed") + F.col("still_open")).over(later))
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(so_far)
    return out.select("search_category", "days", "at_risk", "closed", "still_open", survival.alias("survival"))


def pay_fairness_by_market(survey: DataFrame, markets: DataFrame, df: DataFrame, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Per survey segment: the fair-pay score beside the median salary of the categories in which it hires."""
    people = survey.dropDuplicates(["respondent_id"]).where(F.col("segment").isNotNull())
    scores = people.groupBy("segment").agg(
        _rows().alias("responses"), F.count("pay_fairness").alias("scored"), F.avg("pay_fairness").alias("mean_pay_fairness")
    )
    best = df.where(F.col("salary_min") >= floor).groupBy("search_category", "id").agg(F.max("salary_min").alias("salary"))
    offers = best.join(markets.select("segment", "search_category").distinct(), "search_category")
    offers = offers.groupBy("segment", "id").agg(F.max("salary").alias("salary"))
    pay = order_statistics(offers, ["segment"], "salary", lower={"median_salary": 0.5})
    return scores.join(pay, "segment", "left").select(
        "segment", "responses", "scored", "mean_pay_fairness", F.coalesce("n", F.lit(0)).cast("long").alias("offers"), "median_salary"
    )


def salary_range_width(df: DataFrame, floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Per category and ratio of the bounds (2 decimals, worked out in decimals): ranges, share, distinct minimums."""
    usable = df.where((F.col("salary_min") >= floor) & (F.col("salary_max") >= F.col("salary_min")))
    low, high = (F.col(c).cast("decimal(24,6)") for c in ("salary_min", "salary_max"))
    ratio = F.call_function("div", high * 200 + low, low * 2) / F.lit(100.0)
    cells = usable.groupBy("search_category", ratio.alias("ratio"), "salary_min").agg(_rows().alias("c"))
    per_ratio = cells.groupBy("search_category", "ratio").agg(F.sum("c").alias("ranges"), _rows().alias("distinct_minimums"))
    whole = F.sum("ranges").over(Window.partitionBy("search_category"))
    return per_ratio.withColumn("whole", whole).select("search_category", "ratio", "ranges", pct("ranges", "whole").alias("pct_of_ranges"), "distinct_minimums")


def vacancy_reposts(df: DataFrame, days: int = 30) -> DataFrame:
    """Vacancies: ads of one employer, title and city, each at most ``days`` after the one before it."""
    keys = ["employer_key", "title_key", "city"]
    city = F.coalesce(F.lower(staging_city()), F.lit(""))
    named = df.where(F.col("created").isNotNull() & ~is_test_record()).select(
        employer_key().alias("employer_key"), title_key().alias("title_key"), city.alias("city"), "id", "created"
    )
    ads = named.where("employer_key <> '' and title_key <> ''").groupBy(*keys, "id").agg(F.min("created").alias("at"))
    # Ads of one day always belong together, so a key brings one row per day to the window.
    day = F.floor(F.unix_micros("at") / DAY)
    daily = ads.groupBy(*keys, day.alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last"), _rows().alias("ads"))
    order = Window.partitionBy(*keys).orderBy("day")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = daily.withColumn("starts", F.when(gap <= days * DAY, 0).otherwise(1))
    return starts.withColumn("vacancy", F.sum("starts").over(order)).groupBy(*keys, "vacancy").agg(
        F.min("first").alias("first_posted"), F.max("last").alias("last_posted"), F.sum("ads").alias("ads")
    ).drop("vacancy")


# ---------------------------------------------------------------- history


def _changed(old: str, new: str) -> Column:
    return F.array_compact(F.array(*[F.when(~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")), F.lit(c)) for c in STATE]))


def run_states(df: DataFrame) -> DataFrame:
    """``(id, run, state)``: one state per id and run, the smallest if rows differ."""
    return df.groupBy("id", F.col("extracted_at").alias("run")).agg(F.min(F.struct(*STATE)).alias("state"))


def build_history(df: DataFrame) -> DataFrame:
    """One row per version of every posting, from all runs. A task's window holds one id's runs at most."""
    runs = Window.partitionBy("id").orderBy("run")
    states = run_states(df).withColumn("old", F.lag("state").over(runs))
    starts = F.col("old").isNull() | (F.size(_changed("old", "state")) > 0)
    spans = states.withColumn("version", F.sum(F.when(starts, 1).otherwise(0)).over(runs).cast("int")).groupBy("id", "version").agg(
        F.min("state").alias("state"), F.min("run").alias("valid_from"), F.max("run").alias("last_seen"), _rows().alias("runs")
    )
    order = Window.partitionBy("id").orderBy("version")
    out = spans.withColumns({"old": F.lag("state").over(order), "valid_to": F.lead("valid_from").over(order)})
    changed = F.when(F.col("version") > 1, _changed("old", "state")).otherwise(F.array().cast("array<string>"))
    return out.select("id", "version", "state.*", "valid_from", "last_seen", "valid_to", "runs", changed.alias("changed"))


def extend_history(history: DataFrame, later: DataFrame) -> DataFrame:
    """``history`` after one more run, which must be later than all in it; equals building it anew."""
    new = run_states(later)
    known = history.withColumn("old", F.struct(*STATE)).join(new, "id", "left")
    touched = F.col("valid_to").isNull() & F.col("run").isNotNull()
    same = F.size(_changed("old", "state")) == 0
    kept = known.withColumns({
        "last_seen": F.when(touched & same, F.col("run")).otherwise(F.col("last_seen")),
        "runs": F.col("runs") + F.when(touched & same, 1).otherwise(0),
        "valid_to": F.when(touched & ~same, F.col("run")).otherwise(F.col("valid_to")),
    }).select(*history.columns)
    newest = history.where(F.col("valid_to").isNull()).select("id", "version", F.struct(*STATE).alias("old"))
    fresh = new.join(newest, "id", "left").where(F.col("version").isNull() | ~same)
    changed = F.when(F.col("version").isNull(), F.array().cast("array<string>")).otherwise(_changed("old", "state"))
    added = fresh.select(
        "id", (F.coalesce("version", F.lit(0)) + 1).alias("version"), "state.*", F.col("run").alias("valid_from"), F.col("run").alias("last_seen"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(1).cast("long").alias("runs"), changed.alias("changed"),
    )
    return kept.unionByName(added)


# ---------------------------------------------------------------- quarterly report


def quarterly_market_report(df: DataFrame, cities: tuple[str, ...] = ("Madrid", "Barcelona"), floor: float = ANNUAL_FLOOR) -> DataFrame:
    """Five findings per quarter and category, and over all categories, with the change since the quarter before."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("extracted_at") / DAY).cast("int"))
    quarter = F.trunc(day, "quarter").alias("quarter_start")
    ties = ["salary_min", "location_name", "company", "created"]
    order = F.struct((-F.unix_micros("extracted_at")).alias("newest"), *[x for c in ties for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    kept = df.where(~is_test_record()).groupBy(quarter, "search_category", "id").agg(F.min(order).alias("row"))
    rows = kept.select("quarter_start", F.explode(F.array("search_category", F.lit("ALL"))).alias("search_category"), "row.*")
    keys = ["quarter_start", "search_category"]
    city = staging_city()
    sums = rows.groupBy(*keys).agg(
        _rows().alias("n"), F.count("salary_min").alias("paid"), F.count(city).alias("placed"), count_if(city.isin(*cities)).alias("named"),
        count_if(F.col("created") < minus_days(F.timestamp_micros(-F.col("newest")), 30)).alias("old"), F.count("company").alias("hiring"),
    )
    pay = order_statistics(rows.where(F.col("salary_min") >= floor), keys, "salary_min", lower={"median": 0.5}).withColumnRenamed("n", "salaries")
    employers = rows.where(F.col("company").isNotNull()).groupBy(*keys, company_key().alias("employer")).agg(_rows().alias("c"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("c"), "employer"))
    largest = employers.withColumn("place", place).where("place <= 2").groupBy(*keys).agg(F.sum("c").alias("two"))
    whole = sums.join(pay, keys, "left").join(largest, keys, "left")
    finding = lambda name, base, value: F.struct(F.lit(name).alias("finding"), F.coalesce(base, F.lit(0)).cast("long").alias("base"), value.alias("value"))
    long = whole.select(*keys, F.explode(F.array(
        finding("pct_with_salary", "n", pct("paid", "n")),
        finding("median_salary", "salaries", F.col("median")),
        finding("pct_two_cities", "placed", pct("named", "placed")),
        finding("pct_two_companies", "hiring", pct("two", "hiring")),
        finding("pct_older_30d", "n", pct("old", "n")),
    )).alias("f")).select(*keys, "f.*")
    past = Window.partitionBy("search_category", "finding").orderBy("quarter_start")
    follows = F.lag("quarter_start").over(past) == F.add_months("quarter_start", -3)
    out = long.withColumn("previous", F.when(follows, F.lag("value").over(past)))
    return out.withColumn("change", F.col("value") - F.col("previous"))
