"""Mix the sources of a corpus to target weights, dealt out over training shards.

Every source's documents fall into blocks by a hash. A source takes whole passes over
its blocks and a part of one more, as close to its target as blocks allow. A splitting
tree then halves the shards again and again; at each node a multivariate hypergeometric
draw says how many blocks of each source go left, so every shard gets a fair mix and the
quotas hold exactly. Shards draw disjoint blocks of each source's permuted deck, and a
hash orders the documents inside a shard. The driver sees sizes of blocks, never documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import saved

WORD = r"[^\x20\x09-\x0D]++"
#: Blocks of a source at most; a thousandth of a source is close enough to any target.
BLOCKS = 1024


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares of the total size by weight. None is above ``most`` times its own size; the others share the excess by weight."""
    out = [0.0] * len(sizes)
    left, free = float(sum(sizes)), set(range(len(sizes)))
    while free:
        whole = sum(weights[i] for i in free)
        shares = {i: left * weights[i] / whole for i in free}
        full = {i for i in free if shares[i] > most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else shares[i]
        left -= sum(out[i] for i in full)
        free = free - full if full else set()
    return out


def choose_blocks(blocks: dict[int, int], target: float, most: int, rng: np.random.Generator) -> list[tuple[int, int]]:
    """(pass, block) of the ``blocks`` (number: size) to take: whole passes, then passes that skip blocks too large for what is left."""
    size = sum(blocks.values())
    passes = min(most, int(target // size)) if size else 0
    out = [(turn, b) for turn in range(passes) for b in blocks]
    left = target - passes * size
    for turn in range(passes, most):
        skipped = []
        for b in rng.permutation(sorted(blocks)).tolist():
            if 0 < blocks[b] <= left:
                out.append((turn, b))
                left -= blocks[b]
            else:
                skipped.append(b)
        # The smallest block left over may come closer than none.
        last = min((b for b in skipped if blocks[b]), key=lambda b: (blocks[b], b), default=None)
        if last is not None and blocks[last] - left < left:
            out.append((turn, last))
            break
    return out


def split_quotas(quotas: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to ``quotas``, and rows are at most one per tree level apart."""
    quotas = np.asarray(quotas, np.int64)
    if shards == 1:
        return quotas[None]
    half = shards // 2
    total = int(quotas.sum())
    left = rng.multivariate_hypergeometric(quotas, total * half // shards) if total else quotas
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def mix_sources(
    docs: DataFrame, row_id: str = "doc_id", text: str = "text", source: str = "source", weights: Sequence[float] = (5, 2, 1), shards: int = 64, most: int = 3, seed: int = 0
) -> DataFrame:
    """``(row_id, source, size, source_size, target, copies)`` for every row of ``docs``.

    Sources, in the order of their code points and null last, get ``weights`` in turn; the
    mix is as large as the corpus. Size is the number of words, none for null and empty
    texts. ``copies`` has ``(pass, shard, spot)`` for each time the mix takes the row, at
    most ``most``; a shard's documents are read in the order of ``spot``. Rows of one id
    stay in one block. Sources are few: the driver holds up to ``BLOCKS`` sizes for each.
    Runs with one ``seed`` agree, however the rows are partitioned.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    block = F.pmod(F.xxhash64(F.col(row_id), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    rows = saved(docs.select(F.col(row_id).alias("id"), F.col(source).cast("string").alias("source"), words.alias("size"), block.alias("block")), "mix-sizes")
    blocks: dict[str | None, dict[int, int]] = {}
    for name, number, size in sorted(rows.groupBy("source", "block").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or "", r[1])):
        blocks.setdefault(name, {})[number] = size

    rng = np.random.default_rng(seed)
    sizes = [sum(b.values()) for b in blocks.values()]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most)
    decks = [choose_blocks(b, t, most, rng) for b, t in zip(blocks.values(), targets, strict=True)]
    quotas = split_quotas([len(d) for d in decks], shards, rng)
    plan = []
    for i, (name, deck) in enumerate(zip(blocks, decks, strict=True)):
        copies: dict[int, list[tuple[int, int]]] = {b: [] for b in blocks[name]}
        for shard, card in zip(np.repeat(np.arange(shards), quotas[:, i]).tolist(), rng.permutation(len(deck)).tolist(), strict=True):
            turn, number = deck[card]
            copies[number].append((turn, shard))
        plan += [(name, number, sizes[i], targets[i], sorted(c)) for number, c in copies.items()]
    kinds = "source string, block int, source_size long, target double, copies array<struct<pass:int,shard:int>>"
    # Read back from files, so Spark knows its size and sends it to every task if it is small.
    plan = saved(docs.sparkSession.createDataFrame(plan, kinds).coalesce(1), "mix-plan")

    same = rows["source"].eqNullSafe(plan["source"]) & (rows["block"] == plan["block"])
    spot = lambda c: F.struct(c["pass"].alias("pass"), c["shard"].alias("shard"), F.xxhash64("id", c["pass"], F.lit(seed + 1)).alias("spot"))
    return rows.join(plan, same).select(
        F.col("id").alias(row_id), rows["source"].alias("source"), "size", "source_size", "target", F.transform("copies", spot).alias("copies")
    )


def in_training_order(mixed: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """``(shard, spot, pass, row_id)``: one row for each copy that the mix takes, in the order in which shards are read."""
    rows = mixed.select(F.explode("copies").alias("c"), row_id).select("c.shard", "c.spot", "c.pass", row_id)
    return rows.repartitionByRange("shard", "spot").sortWithinPartitions("shard", "spot")
