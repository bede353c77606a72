"""Find and mask personal data and credentials.

Four kinds have an exact definition (email, ip, card, phone). Further private
strings have none, so weak supervision finds them: a pattern, a gazetteer of key
names, the context and the plain-number look of a candidate vote; expectation
maximisation estimates how reliable each voter is without any labelled text; a
logistic classifier trained on the outcome decides about every candidate. Tasks
run built-in functions only, and the driver sees counts per vote pattern, of
which there are at most ``2 ** (voters + traits)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import without

#: Possessive forms of the kinds' patterns: same leftmost matches, in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "secret"]
KEY_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key private_key auth credential "
    "bearer session pin iban ssn passport"
).split()
#: A key name as the last words of a name in any common spelling, up to the sign that assigns a value.
KEY = rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{'|'.join(KEY_NAMES).replace('_', '[_-]?')})[\"']? ?[=:]"
#: Names that prose uses as well, as in "the secret: practice".
PROSE_NAMES = "secret token auth credential bearer session".split()
_STRING = r"(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{8,}+"
_VALUE = r"[^\s\"'<>]*[^\s\"'<>.,;:!?)\]}]"
#: After a colon without quotes, only a value that is no plain word counts; after a name that prose uses, only a long one with a digit.
_UNUSUAL = (
    rf"(?:(?<!(?i:{'|'.join(PROSE_NAMES)}) ?: ?)(?=[^\s\"'<>]*(?:[0-9#$%&*+=@^_~|\\/]|[a-z][A-Z]))|(?=[^\s\"'<>0-9]*[0-9])(?=[^\s\"'<>]{{8}}))"
)
#: A value after a key name, and any string of eight characters or more with a digit, with the name it is assigned to if there is one.
CANDIDATE = (
    rf"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{{2,}}+(?:"
    # name=value, "name": "value" and the like hold any value.
    rf"[\"']? ?=(?<={KEY}) ?(?:\"[^\"\n]++(?=\")|'[^'\n]++(?=')|[\"']?{_VALUE})|[\"'] ?:(?<={KEY}) ?(?:\"[^\"\n]++(?=\")|'[^'\n]++(?=')|{_VALUE})"
    rf"| ?:(?<={KEY}) ?(?:\"[^\"\s]++(?=\")|'[^'\s]++(?=')|{_UNUSUAL}{_VALUE}))"
    rf"|(?<![A-Za-z0-9_])[A-Za-z_]{{2,24}}+ ?[=:] ?[\"']?{_STRING}|(?<![A-Za-z0-9_/+-]){_STRING}"
)

SPANS = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, value) of all leftmost matches; positions count code points from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The pieces between matches tell the positions.
    both = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        hit = F.array(F.struct(start.alias("start"), x["value"].alias("value")))
        return F.struct((start + F.length(x["value"])).alias("at"), F.concat(acc["out"], hit).alias("out"))

    placed = F.aggregate(both, empty, step)["out"]
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast("array<struct<start:int,value:string>>"))


def _luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, n - i, F.lit(1)).cast("int") * (F.lit(1) + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(found: Column, kind: str) -> Column:
    return F.transform(
        F.filter(found, lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (m["start"] + F.length(m["value"])).alias("end")
        ),
    ).cast(SPANS)


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``base`` (spans of the four defined kinds, by start, then kind) and ``candidates`` for the classifier.

    Reads whole texts; a null text has no spans. Columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    base = F.sort_array(F.concat(*[_spans(matches(t, p), k) for k, p in PATTERNS.items()]))
    out = without(df, "base", "candidates").withColumns({"base": base, "candidates": matches(t, CANDIDATE)})
    return out


def votes(value: Column) -> list[Column]:
    """One yes or no per voter about a candidate."""
    return [
        value.rlike(r"[0-9a-fA-F]{16}|(?:[A-Za-z]+[0-9]+){4}"),
        value.rlike(rf"^[A-Za-z0-9_-]*{KEY}"),
        value.rlike("[=:\"']"),
        ~value.rlike("^[0-9/+-]+$"),
    ]


def traits(value: Column) -> list[Column]:
    """Yes or no features of the final classifier."""
    return [
        F.length(value) >= 16,
        F.length(value) >= 32,
        value.rlike("(?:[A-Za-z][0-9]|[0-9][A-Za-z]).*(?:[A-Za-z][0-9]|[0-9][A-Za-z])"),
        value.rlike("^[A-Za-z_]+ ?[=:]"),
        value.rlike(rf"^[A-Za-z0-9_-]*{KEY}"),
        value.rlike("[A-Za-z]"),
    ]


def reliabilities(patterns: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Probability of being private per vote pattern, by expectation maximisation over its counts."""
    total = sum(patterns.values())
    belief = {v: 0.9 if sum(v) * 2 > len(v) else 0.1 for v in patterns}
    for _ in range(rounds):
        mass = sum(belief[v] * n for v, n in patterns.items())
        prior = (mass + 1) / (total + 2)
        yes = [(sum(belief[v] * n for v, n in patterns.items() if v[i]) + 1) / (mass + 2) for i in range(len(next(iter(patterns))))]
        no = [(sum((1 - belief[v]) * n for v, n in patterns.items() if v[i]) + 1) / (total - mass + 2) for i in range(len(yes))]
        for v in patterns:
            odds = math.log(prior / (1 - prior))
            for said, p, q in zip(v, yes, no, strict=True):
                odds += math.log(p / q) if said else math.log((1 - p) / (1 - q))
            belief[v] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
    return belief


@dataclass(frozen=True)
class SpanClassifier:
    bias: float
    weights: tuple[float, ...]

    def accepts(self, value: Column) -> Column:
        score = F.lit(self.bias)
        for weight, trait in zip(self.weights, traits(value), strict=True):
            score = score + F.when(trait, weight).otherwise(0.0)
        return score > 0


def train(scanned: DataFrame, steps: int = 400) -> SpanClassifier:
    """Fit the classifier on every candidate of ``scanned``; without candidates it accepts nothing."""
    value = F.col("value")
    rows = (
        scanned.select(F.explode("candidates.value").alias("value"))
        .select(F.array(*votes(value)).alias("v"), F.array(*traits(value)).alias("x"))
        .groupBy("v", "x").count().collect()
    )
    if not rows:
        return SpanClassifier(-1.0, (0.0,) * len(traits(F.lit(""))))
    patterns: dict[tuple[bool, ...], int] = {}
    for v, _, n in rows:
        patterns[tuple(v)] = patterns.get(tuple(v), 0) + n
    belief = reliabilities(patterns)
    total = sum(patterns.values())
    w = [0.0] * (1 + len(rows[0].x))
    for _ in range(steps):
        slope = [0.01 * x for x in w]
        for v, x, n in rows:
            at = [1.0, *map(float, x)]
            p = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, at, strict=True))))
            slope = [g + n / total * (p - belief[tuple(v)]) * a for g, a in zip(slope, at, strict=True)]
        w = [a - g for a, g in zip(w, slope, strict=True)]
    return SpanClassifier(w[0], tuple(w[1:]))


def add_spans(scanned: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``scanned`` with ``spans``: the defined ones and accepted candidates that overlap none of them."""
    chosen = F.filter("candidates", lambda c: classifier.accepts(c["value"]))
    more = F.transform(
        chosen,
        lambda c: F.struct(
            c["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), (c["start"] + F.length(c["value"])).alias("end")
        ),
    ).cast(SPANS)
    free = F.filter(more, lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return without(scanned, "spans").withColumn("spans", F.sort_array(F.concat("base", free)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``df`` with every span of ``text`` replaced by its kind in brackets; overlapping spans become one."""
    t, names = F.col(text), F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = F.array(F.substr(t, acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["kind"]))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], fresh)).otherwise(acc["out"]).alias("out"),
        )

    def close(acc: Column) -> Column:
        return F.concat(F.array_join(acc["out"], ""), F.substr(t, acc["at"] + 1, F.length(t)))

    return df.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(spans, start, step, close)).otherwise(t))
