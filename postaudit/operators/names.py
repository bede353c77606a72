"""Employer names that look like misspellings of a more frequent employer.

Two names at an edit distance of at most two have a common remainder after up to two
deletions in each. Every name is listed under all its remainders, and only names that
share one are compared, so the work follows the number of names and not of pairs.
Long names have too many remainders; they are listed under thirds of themselves, of
which two edits leave one whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.operators.market import employer_key

#: Edits that may separate two names, and how many characters of the shorter one each needs.
MOST_EDITS = 2
CHARACTERS_PER_EDIT = 5
#: Names of this many characters or more are listed by thirds.
LONG = 40


def _without_one(name: Column, first: Column) -> Column:
    """Array of what is left of ``name`` without the character at each place from ``first`` on."""
    places = F.sequence(first, F.length(name))
    return F.transform(places, lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))


def _remainders(name: Column) -> Column:
    """Hashes of ``name`` and of what is left of it after as many deletions as its length allows edits."""
    one = _without_one(name, F.lit(1))
    # The second deletion lies behind the first, so that each pair of places comes up once.
    two = F.flatten(F.transform(F.slice(one, 1, F.length(name) - 1), lambda rest, i: F.transform(_without_one(rest, i + 1), lambda part: F.xxhash64(part))))
    more = F.when(F.length(name) >= 2 * CHARACTERS_PER_EDIT, two).otherwise(F.array().cast("array<bigint>"))
    return F.concat(F.array(F.xxhash64(name)), F.transform(one, lambda rest: F.xxhash64(rest)), more)


def _thirds(name: Column) -> Column:
    """Hashes of the first, middle and last third of ``name``, tagged, for its own length and those that two edits can give.

    One edit before the middle moves it by one place, so its neighbours count as well.
    """
    size = F.length(name)
    lengths = F.array_distinct(F.transform(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS)), lambda d: F.floor((size + d) / 3).cast("int")))

    def of_length(t: Column) -> Column:
        part = lambda tag, start: F.xxhash64(F.concat(F.lit(tag), t.cast("string"), F.lit(":"), F.substr(name, start, t)))
        return F.array(part("first ", F.lit(1)), part("last ", size - t + 1), *[part("middle ", t + i) for i in (0, 1, 2)])

    return F.flatten(F.transform(lengths, of_length))


def close_names(names: DataFrame, name: str = "name") -> DataFrame:
    """``(a, b, distance)``: all pairs, both ways round, of distinct ``names`` that few enough edits separate.

    Spark takes the list of remainders to be as small as the names it comes from. It would
    list them in a few tasks and broadcast the list, so the names are spread first and the
    join is told to shuffle.
    """
    key = F.col(name)
    none = F.array().cast("array<bigint>")
    short = F.when(F.length(key) < LONG + MOST_EDITS, _remainders(key)).otherwise(none)
    long = F.when(F.length(key) >= LONG, _thirds(key)).otherwise(none)
    parts = F.explode(F.array_distinct(F.concat(short, long))).alias("part")
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = names.where(F.length(key) >= CHARACTERS_PER_EDIT).repartition(tasks).select(key, parts)
    pairs = listed.select(key.alias("a"), "part").hint("merge").join(listed.select(key.alias("b"), "part"), "part").where("a <> b").select("a", "b").distinct()
    distance = F.levenshtein("a", "b", MOST_EDITS)
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.least(F.length("a"), F.length("b")) / CHARACTERS_PER_EDIT))
    return pairs.withColumn("distance", distance).where((F.col("distance") >= 0) & (F.col("distance") <= allowed))


def employer_typos(df: DataFrame) -> DataFrame:
    """Employers with a name close to that of a more frequent one, which is likely meant; for review before merging.

    Of several, the closest counts, then the most frequent, then the first by name.
    Chains are not followed: the likely employer may have a row of its own.
    """
    known = df.where("company is not null").groupBy("company").agg(F.count("*").alias("n"))
    known = known.groupBy(employer_key().alias("employer_key")).agg(F.sum("n").alias("postings"))
    own, other = known, known.select(F.col("employer_key").alias("likely_key"), F.col("postings").alias("likely_postings"))
    pairs = close_names(known, "employer_key").toDF("employer_key", "likely_key", "distance")
    both = pairs.join(own, "employer_key").join(other, "likely_key").where("likely_postings > postings")
    best = F.min(F.struct("distance", (-F.col("likely_postings")).alias("fewer"), "likely_key")).alias("best")
    return both.groupBy("employer_key", "postings").agg(best).select(
        "employer_key", "postings", "best.likely_key", (-F.col("best.fewer")).alias("likely_postings"), F.col("best.distance").cast("int").alias("distance")
    )
