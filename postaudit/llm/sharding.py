"""Deal a corpus into shards of near equal size by histogram sort.

Rows get a sortable 63-bit key: a hash of the text above a hash of the row's own
id. Equal texts are therefore neighbours, and a text copied into a third of the
corpus still spreads over as many shards as it needs. Splitters between shards
are found by counting: every pass sums the exact bytes below a set of candidate
boundaries, then places new candidates at quantiles inside the gaps that still
hold an unsettled splitter. When all splitters meet the tolerance, the rows move
once.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.llm.frames import bucket_of, saved, without

#: Low bits of the key: the row's own hash inside its group of equal texts.
ROW_BITS = 25
GROUP_MASK = (1 << (63 - ROW_BITS)) - 1
ROW_MASK = (1 << ROW_BITS) - 1
TOP = 1 << 63
#: Bytes that one task should put in order, and the least and most such runs a shard is cut into.
RUN_BYTES = 256 << 20
LEAST_RUNS, MOST_RUNS = 64, 4096


def sort_key(group: Column, row_id: Column) -> Column:
    high = F.shiftleft(F.xxhash64(group).bitwiseAND(F.lit(GROUP_MASK)), ROW_BITS)
    return high.bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(ROW_MASK)))


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.005, probes: int = 12) -> list[int]:
    """Ascending keys that cut ``keys(key, size)`` into ``shards`` parts of near equal total size.

    A splitter is settled when the exact size below it is within ``tolerance`` of a
    shard from its target, or when no key lies closer. Boundaries between groups of
    equal texts are preferred. An empty table gives evenly spaced keys.
    """
    total = int(keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    even = [TOP * i // shards for i in range(1, shards)]
    if not total:
        return even
    slack = tolerance * total / shards
    below = {0: 0, TOP: total}
    settled: dict[int, int] = {}
    new = {TOP * i // (shards * probes) for i in range(1, shards * probes)}
    fractions = [i / (probes + 1) for i in range(1, probes + 1)]
    while len(settled) < shards - 1:
        bounds = sorted({k for k in below if 0 < k < TOP} | new)
        rows = (
            keys.groupBy(bucket_of(F.col("key"), bounds).alias("gap"))
            .agg(F.sum("size"), F.min("key"), F.max("key"), F.percentile_approx("key", fractions, 500))
            .collect()
        )
        gaps = {r[0]: r[1:] for r in rows}
        run = 0
        for i, bound in enumerate(bounds):
            run += int(gaps[i][0]) if i in gaps else 0
            below[bound] = run
        edges = [0, *bounds, TOP]
        sums = [below[e] for e in edges]
        new, keep = set(), set(settled.values())
        for i in set(range(1, shards)) - settled.keys():
            target = total * i / shards
            gap = bisect_left(sums, target) - 1
            _, low, high, inside = gaps[gap]
            group = low & ~ROW_MASK
            ends = {group, min(TOP, group + ROW_MASK + 1)}
            near = [e for e in edges[max(0, gap - 3) : gap + 5] if abs(below[e] - target) <= slack]
            whole = [e for e in near if not e & ROW_MASK]
            one_group = high & ~ROW_MASK == group
            if low == high and {low, low + 1} <= below.keys():
                near += [low, low + 1]
            if whole or (near and one_group and ends <= below.keys()):
                settled[i] = min(whole or near, key=lambda e: abs(below[e] - target))
                keep.add(settled[i])
                continue
            new |= {*inside, low, low + 1, *ends} if one_group else {p & ~ROW_MASK for p in (*inside, high)}
            keep |= {edges[gap], edges[gap + 1], *near} | (ends & below.keys())
        new = {p for p in new if 0 < p < TOP} - below.keys()
        below = {k: v for k, v in below.items() if k in keep or k in (0, TOP)}
    return [settled[i] for i in range(1, shards)]


def shard_by_size(df: DataFrame, row_id: str, text: str, shards: int = 24, run_bytes: int = RUN_BYTES) -> DataFrame:
    """``df`` with ``size``, ``shard`` and ``slot``: shards of near equal bytes, slots gapless from 0.

    A row's size is its text's UTF-8 bytes plus 8; a null text has none and counts
    like an empty one. Equal texts stay in one shard unless the balance needs a cut.
    Every row is kept, repeated rows and ids included; an empty table stays empty.
    Columns already called size, shard or slot are replaced. Within a shard, slots
    are numbered in independent runs of about ``run_bytes``, so no task orders a whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    whole = without(df, "size", "shard", "slot").withColumn("size", F.octet_length(body).cast("long") + 8)
    key = sort_key(body, F.col(row_id))
    keys = saved(whole.select(key.alias("key"), "size"), "shard-keys")
    splitters = find_splitters(keys, shards)
    shard = bucket_of(F.col("key"), splitters).alias("shard")
    total = int(keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    parts = min(MOST_RUNS, max(LEAST_RUNS, -(-total // (shards * run_bytes))))
    part = (F.col("key") % parts).cast("int").alias("part")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keys.groupBy(shard, part).count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    # At most shards * MOST_RUNS rows, whatever the size of the corpus.
    keyed = whole.select(F.struct("*").alias("row"), key.alias("key")).select("row", "key", shard, part)
    run = Window.partitionBy("shard", "part").orderBy("key")
    placed = keyed.join(F.broadcast(starts), ["shard", "part"]).withColumn("at", F.row_number().over(run))
    return placed.select("row.*", "shard", (F.col("start") + F.col("at") - 1).alias("slot"))
