"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation and never falls back
to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces, ...).
_OUTER_BLANKS = r"(?U)^\s+|\s+$"

# French-language ad conventions in a lower-cased title: the whole words f/h or
# h/f (no ASCII letter, digit or underscore on either side), or one of three
# substrings. Accents matter: 'charge' does not match 'chargé'.
FRENCH_TITLE_PATTERN = (
    r"(?<![A-Za-z0-9_])(f/h|h/f)(?![A-Za-z0-9_])|en stage|chargé|responsable de secteur"
)

# Provider test postings, matched as substrings of the lower-cased title.
TEST_TITLE_MARKERS = ("contract dummy job", "job for testing")

# Statutory annual minimum wage used as the floor between annual and other pay.
ANNUAL_FLOOR = 17094.0

# Location text that names the whole country rather than a place in it.
COUNTRY_NAME = "España"

# Landed page file: directly under landing/, jobs_{category}_p{N}_{YYYYMMDD}_{HHMMSS}.json.
PAGE_FILE_PATTERN = r"^landing/jobs_([^/]+)_p([0-9]+)_([0-9]{8})_([0-9]{6})\.json$"

# ISO 8601 instant with a zone designator ('Z' or an offset), optional fraction.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][.SSSSSS][.SSS]XXX"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner blanks stay."""
    return F.regexp_replace(col_of(c), _OUTER_BLANKS, "")


def company_key(c: str | Column = "company") -> Column:
    """Case-folded company name without outer blanks; null stays null."""
    return trim_unicode(F.lower(col_of(c)))


def spelling_key(c: str | Column = "company") -> Column:
    """Company key reduced to ASCII letters and digits (accented letters are dropped)."""
    return F.regexp_replace(company_key(c), r"[^a-z0-9]", "")


def city_of(location: str | Column = "location_name") -> Column:
    """Text before the first comma (or the whole text), outer blanks removed."""
    return trim_unicode(F.substring_index(col_of(location), ",", 1))


def is_locatable(location: str | Column = "location_name", country: str = COUNTRY_NAME) -> Column:
    loc = col_of(location)
    return loc.isNotNull() & (loc != F.lit(country))


def granularity(location: str | Column = "location_name", country: str = COUNTRY_NAME) -> Column:
    """Granularity class of a location text, first match wins."""
    loc = col_of(location)
    return (
        F.when(loc.isNull(), F.lit("missing"))
        .when(loc == F.lit(country), F.lit("country_level"))
        .when(~loc.contains(","), F.lit("region_or_city_only"))
        .otherwise(F.lit("city_and_region"))
    )


def staging_city(location: str | Column = "location_name", country: str = COUNTRY_NAME) -> Column:
    """City of a locatable row, null for missing and country-level locations."""
    return F.when(is_locatable(location, country), city_of(location))


def french_title(title: str | Column = "title", pattern: str = FRENCH_TITLE_PATTERN) -> Column:
    """True when the lower-cased title shows French ad conventions; false for null."""
    return F.coalesce(F.lower(col_of(title)).rlike(pattern), F.lit(False))


def is_test_record(title: str | Column = "title", markers=TEST_TITLE_MARKERS) -> Column:
    """True for provider test titles; null titles are never test records."""
    low = F.lower(col_of(title))
    cond = F.lit(False)
    for m in markers:
        cond = cond | low.contains(m)
    return F.coalesce(cond, F.lit(False))


def page_number(source_page: str | Column = "source_page") -> Column:
    """Integer after the 'p' of a page label, so that p2 sorts before p10."""
    return F.regexp_extract(col_of(source_page), r"^p([0-9]+)$", 1).try_cast("int")


def long_div(a: Column, b: Column) -> Column:
    """Integer division of two integral columns (exact, unlike a double quotient)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def pct(part: str | Column, whole: str | Column, digits: int = 1) -> Column:
    """round(part / whole * 100, digits), half away from zero, computed exactly.

    For non-negative counts the rounded value in units of 10^-digits is
    floor((2 * part * 100 * 10^digits + whole) / (2 * whole)), which is pure
    integer arithmetic; dividing by 10^digits at the end gives the nearest double.
    Null when whole is 0 or null.
    """
    p, w = col_of(part).cast("long"), col_of(whole).cast("long")
    scale = 10**digits
    units = long_div(p * F.lit(200 * scale) + w, w * F.lit(2))
    return F.when(w > 0, units / F.lit(float(scale)))


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``), keeping double type."""
    return F.round(col_of(c), digits).cast("double")


def count_if(cond: Column) -> Column:
    """Rows where cond is true, as bigint, 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))


def week_start(ts: str | Column) -> Column:
    """Monday (UTC) of the week holding the instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int")
    monday = days - F.pmod(days + F.lit(3), F.lit(7))
    return F.date_from_unix_date(monday)


def minus_days(ts: str | Column, days: int) -> Column:
    """The instant exactly days * 24 hours earlier.

    Subtracting a day interval from a timestamp keeps the wall-clock time in
    the session time zone (so a day across a daylight-saving change is 23 or 25
    hours); age cut-offs are in exact days, so this works on microseconds.
    """
    return F.timestamp_micros(F.unix_micros(col_of(ts)) - F.lit(days * 86_400_000_000))


def utc_text(ts: str | Column) -> Column:
    """yyyy-MM-dd HH:mm:ss of the instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    days = F.floor(secs / F.lit(86400)).cast("int")
    sod = secs - days.cast("long") * F.lit(86400)
    hh = F.lpad(long_div(sod, F.lit(3600)).cast("string"), 2, "0")
    mm = F.lpad(long_div(F.pmod(sod, F.lit(3600)), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sod, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_from_unix_date(days).cast("string"), F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)


def utc_timestamp_from_parts(date8: str | Column, time6: str | Column) -> Column:
    """Instant of a 'YYYYMMDD' and 'HHMMSS' pair read as UTC; null if not a real time."""
    d, t = col_of(date8), col_of(time6)
    return F.try_to_timestamp(F.concat(d, t, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))


def iso_instant(text: str | Column) -> Column:
    """Lenient parse of an ISO 8601 instant; null when empty, null or invalid."""
    return F.try_to_timestamp(col_of(text), F.lit(ISO_INSTANT_FORMAT))


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)
