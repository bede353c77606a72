"""Document quality rules: text statistics and a learned, readable decision list.

Sequential covering learns the list from labelled documents. One rule after the
other is grown as a conjunction of thresholds, pruned on rows it has not seen, and
kept while it is precise there. The outcome is an ordered Spark conditional, so
applying it needs no Python in the tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import bucket_of, saved, without

SPACES = r"[ \x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Ratios that rules may test.
FEATURES = ["word_length", "symbol_rate", "dup_line_rate", "repeat_rate", "capital_rate", "mark_rate", "line_rate", "variety"]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _repeated_windows(h: Column) -> Column:
    """Words inside 3-word windows that occur twice or more, from the array of word hashes."""
    grams = F.transform(
        F.slice(h, 3, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), x)
    )
    return grams


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts in ``COUNTS`` (long) and the ratios in ``FEATURES`` (double).

    Words are runs of characters other than space and tab to carriage return. A null
    text counts as empty: all figures are 0. Columns of the same names are replaced.
    Whole texts are read, and each row is worked out on its own, without a shuffle.
    """
    df = without(df, *COUNTS, *FEATURES)
    out = df.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    out = out.withColumns({
        "words": F.array_remove(F.split("t", SPACES), ""),
        "lines": F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")),
        "n_symbols": F.regexp_count("t", F.lit("[#*$%&|<>]")),
        "capitals": F.regexp_count("t", F.lit(r"\p{Lu}{2,}")),
        "marks": F.regexp_count("t", F.lit(r"[!?]{2,}")),
    })
    out = out.select(
        "row", "n_symbols", "capitals", "marks",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    out = out.withColumns({"grams": _repeated_windows(F.col("h")), "distinct_words": F.size(F.array_distinct("h"))}).drop("h")
    # Equal windows stand side by side once sorted; a row without any skips the sort.
    pairs = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    out = out.withColumn("pairs", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), pairs)).drop("grams")
    twice = F.filter(
        "pairs",
        lambda p, i: (p["g"] == F.get(F.col("pairs"), i - 1)["g"]) | (p["g"] == F.get(F.col("pairs"), i + 1)["g"]),
    )
    out = out.withColumn("at", F.sort_array(F.transform(twice, lambda p: p["i"]))).drop("pairs")
    # A window covers three words, or as many as lie before the next repeated one.
    reach = F.transform("at", lambda a, i: F.least(F.lit(3), F.coalesce(F.get(F.col("at"), i + 1) - a, F.lit(3))))
    covered = F.coalesce(F.aggregate(reach, F.lit(0), lambda s, x: s + x), F.lit(0))
    out = out.withColumn("n_repeat_words", covered)
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    return out.select(
        "row.*",
        *[F.col(c).cast("long").alias(c) for c in COUNTS],
        per_word("word_chars").alias("word_length"),
        per_word("n_symbols").alias("symbol_rate"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_rate"),
        per_word("n_repeat_words").alias("repeat_rate"),
        per_word("capitals").alias("capital_rate"),
        per_word("marks").alias("mark_rate"),
        per_word("n_lines").alias("line_rate"),
        per_word("distinct_words").alias("variety"),
    )


def _covered(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _counts(df: DataFrame, rule: Rule) -> tuple[int, int]:
    bad, n = df.where(_covered(rule)).agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    return int(bad), int(n) - int(bad)


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> Rule:
    """Add the threshold with the highest information gain until the rule covers bad rows alone."""
    rule: Rule = ()
    bad, good = _counts(rows, rule)
    while good and bad and len(rule) < most:
        stacked = rows.where(_covered(rule)).select(
            "bad",
            F.explode(F.array(*[
                F.struct(F.lit(f).alias("f"), bucket_of(F.col(f), c).alias("bin"))
                for f, c in cuts.items() if c
            ])).alias("s"),
        )
        table: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in cuts}
        for f, b, p, n in stacked.groupBy("s.f", "s.bin").agg(F.sum("bad"), F.count("*")).collect():
            table[f][b] = (int(p), int(n) - int(p))
        base, best = math.log2(bad / (bad + good)), (0.0, None, 0, 0)
        for f, bins in table.items():
            for k, cut in enumerate(cuts[f], 1):
                for above in (True, False):
                    side = [v for b, v in bins.items() if (b >= k) == above]
                    p, n = sum(v[0] for v in side), sum(v[1] for v in side)
                    gain = p * (math.log2(p / (p + n)) - base) if p else 0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(f, above, cut), p, n)
        if best[1] is None:
            break
        rule, bad, good = (*rule, best[1]), best[2], best[3]
    return rule


def learn_rules(
    labelled: DataFrame, max_rules: int = 6, max_conditions: int = 3, thresholds: int = 24, min_rows: int = 10,
    min_precision: float = 0.97,
) -> list[Rule]:
    """Ordered rules for rejecting documents, from rows with ``FEATURES``, ``bad`` (0/1) and ``fold`` (0 to 2).

    Folds 0 and 1 grow rules; fold 2 prunes them and decides if they stay: a rule
    must cover ``min_rows`` bad rows there at ``min_precision``. No labels, or only
    one kind, give an empty list.
    """
    left = saved(labelled.select("bad", "fold", *FEATURES), "rule-rows")
    steps = [i / thresholds for i in range(1, thresholds)]
    # Thresholds come from both kinds of rows: the rare kind would hardly show in joint quantiles.
    kinds = left.groupBy("bad").agg(*[F.percentile_approx(f, steps, 2000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({float(x) for r in kinds for x in r[f] or ()}) for f in FEATURES}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow(left.where("fold < 2"), cuts, max_conditions)
        if not rule:
            break
        unseen = left.where("fold = 2")
        worth = lambda c: (c[0] - c[1]) / max(1, c[0] + c[1])
        counts = _counts(unseen, rule)
        while len(rule) > 1 and worth(shorter := _counts(unseen, rule[:-1])) >= worth(counts):
            rule, counts = rule[:-1], shorter
        if counts[0] < min_rows or counts[0] < min_precision * sum(counts):
            break
        rules.append(rule)
        left = left.where(~_covered(rule))
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that covers the row, null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_covered(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge_quality(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """``measured`` (see ``text_statistics``) with ``base_failed``, ``kept`` and ``reason``.

    Fixed limits reject texts under 50 words and texts more than half made of
    repeated 3-word windows; the learned rules judge the rest.
    """
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    measured = without(measured, "base_failed", "kept", "reason")
    out = measured.withColumn("base_failed", failed).withColumn("reason", rejecting_rule(rules))
    return out.withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())


def labelled_rows(measured: DataFrame, labels: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """Measured rows that have a quality label, with ``bad`` and a fold by id."""
    marks = labels.where("quality is not null").groupBy(row_id).agg((1 - F.min("quality")).alias("bad"))
    return measured.select(row_id, *FEATURES).join(marks, row_id).withColumn("fold", F.pmod(F.xxhash64(row_id), F.lit(3)))
