"""Classes of near-duplicate documents by weighted Jaccard similarity of their word shingles.

Equal texts are one node from the start. BagMinHash gives every text a signature:
each shingle owns Poisson processes over a hierarchy of weight levels, points above
the shingle's weight are thinned out, and the earliest point per component stays.
Two signatures agree in a component with exactly the probability of the texts'
multiset similarity. Signatures are cut into bands; texts that share a band are
compared by their real shingle counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postaudit.llm.bpe import slices
from postaudit.llm.components import connected_components
from postaudit.llm.frames import saved, ship_package

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
#: Texts that every other text of a shared band is compared with. One more than these still means all pairs.
LEADERS = 12
#: Counters for how common shingles are; more shingles share a counter in a larger corpus.
COUNTERS = 1 << 18


def word_hashes(text: Column) -> Column:
    """Hashes of a text's white-space separated words, in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"\s+"), ""), lambda w: F.xxhash64(w))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(hashes: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, shingle, count)`` in order. Texts under five words are one shingle; empty ones have none."""
    lengths = np.diff(hashes.offsets.to_numpy()).astype(np.int64)
    flat = np.concatenate([hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.zeros(SHINGLE, np.uint64)])
    owner = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(owner))
    first = (left >= SHINGLE) | (left == lengths[owner])
    at, left, owner = np.flatnonzero(first), left[first], owner[first]
    value = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        value = value * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, flat[at + i], np.uint64(i))
    # 44 bits tell the shingles of one text apart; the top bits hold the text's number.
    both = np.sort(owner.astype(np.uint64) << np.uint64(44) | _mix(value) >> np.uint64(20))
    start = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[: len(both)])
    count = np.diff(np.append(start, len(both)))
    return (both[start] >> np.uint64(44)).astype(np.int64), both[start] & np.uint64((1 << 44) - 1), count


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row of ``size`` times per text; rows without shingles are infinite."""
    weight = np.bincount(owner, count, texts)
    out = np.full(texts * size, np.inf)
    # Points later than this would hardly ever be the first of a component.
    limit = size / np.maximum(weight, 1) * (np.log(size) + 4)
    todo = weight > 0
    while todo.any():
        mine = todo[owner]
        who, what, many = owner[mine], shingle[mine], count[mine]
        # Weight levels (0, 1], (1, 2], (2, 4], (4, 8] ... each have a process whose rate is their width.
        levels = 1 + np.ceil(np.log2(many)).astype(np.int64)
        level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        who, many = np.repeat(who, levels), np.repeat(many, levels)
        state = _mix(np.repeat(what, levels) + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        low = np.where(level > 0, 2.0 ** (level - 1), 0)
        width = np.maximum(low, 1)
        time = np.zeros(len(who))
        spots, times = [], []
        while len(who):
            state = state + np.uint64(0x9E3779B97F4A7C15)
            time = time - np.log(((_mix(state) >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width
            on = time <= limit[who]
            who, many, state, low, width, time = who[on], many[on], state[on], low[on], width[on], time[on]
            draw = _mix(state ^ np.uint64(0x5851F42D4C957F2D))
            spot = who * size + ((draw >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            held = low + (draw & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32 * width < many
            spots.append(spot[held])
            times.append(time[held])
        np.minimum.at(out, np.concatenate(spots), np.concatenate(times))
        todo &= np.isinf(out.reshape(texts, size)).any(1)
        limit[todo] *= 2
    return out.reshape(texts, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    values = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for i in range(ROWS):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
    return key.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch.column("h")):
            owner, shingle, count = shingle_counts(part)
            keys = band_keys(signatures(owner, shingle, count, len(part)))
            some = np.bincount(owner, minlength=len(part)) > 0
            rows = np.flatnonzero(some)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * BANDS), pa.array(keys[some].ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(at + rows)), listed], ["node", "bands"])
            at += len(part)


def similarity(a: pa.ListArray, b: pa.ListArray) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle counts of each pair of texts."""
    owner, shingle, count = (np.concatenate(x) for x in zip(shingle_counts(a), shingle_counts(b), strict=True))
    # Two sorted runs, which a stable sort merges in linear time.
    key = owner.astype(np.uint64) << np.uint64(44) | shingle
    order = np.argsort(key, kind="stable")
    key, owner, count = key[order], owner[order], count[order]
    twice = key[1:] == key[:-1]
    both = np.bincount(owner[1:][twice], np.minimum(count[1:], count[:-1])[twice], len(a))
    return both / np.maximum(np.bincount(owner, count, len(a)) - both, 1)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            alike = pa.array(similarity(part.column("ha"), part.column("hb")))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), alike], ["a", "b", "alike"])


def compared(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The distinct ``pairs(a, b)`` with the similarity of their texts."""
    side = lambda x: bodies.select(F.col("node").alias(x), F.col("h").alias(f"h{x}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.select("a", "b", "ha", "hb").mapInArrow(_compared, "a binary, b binary, alike double")


def _with_leaders(nodes: DataFrame) -> DataFrame:
    """``(node, leads, shared, crowded)``: which texts each of ``nodes(node, bands)`` is compared with.

    A band's leaders are its smallest nodes. A text meets those before it. It is
    ``shared`` if a band of its own has another text, and ``crowded`` if one has texts
    that are compared with leaders only.
    Bands with a single text stay in the joins, so that their size does not depend on
    how many texts are alike.
    """
    spread = nodes.select("node", F.explode(F.array_distinct("bands")).alias("band"))
    place = F.row_number().over(Window.partitionBy("band").orderBy("node"))
    first = spread.withColumn("place", place).where(F.col("place") <= LEADERS + 2).groupBy("band").agg(
        F.array_sort(F.collect_list("node")).alias("leads"), (F.count("*") == LEADERS + 2).alias("crowded")
    )
    met = spread.join(first.select("band", F.slice("leads", 1, LEADERS).alias("leads"), "crowded"), "band")
    met = met.groupBy("node").agg(
        F.flatten(F.collect_list("leads")).alias("leads"), F.max(F.size("leads") > 1).alias("shared"), F.max("crowded").alias("crowded")
    )
    return met.select("node", F.filter(F.array_distinct("leads"), lambda lead: lead < F.col("node")).alias("leads"), "shared", "crowded")


def _items(texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, item)`` in order; the second occurrence of a shingle is another item than the first."""
    owner, shingle, count = shingle_counts(texts)
    turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(owner, count), _mix(np.repeat(shingle, count) + turn.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in slices(batch.column("h")):
            counts += np.bincount((_items(part)[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _sharing_rare_items(texts: DataFrame) -> DataFrame:
    """``(a, b)``: all pairs of ``texts(node, root, h)`` with different roots that can reach ``SIMILARITY``.

    With the items of every text in one order, texts this similar share one of their
    first items, and enough items are left behind the first shared one. That holds for
    any order; with common items last, few texts meet. How common an item is comes from
    a fixed number of counters.
    """
    table = texts.select("h").mapInArrow(_counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[table["counter"].to_numpy()] = table["n"].to_numpy()

    def first_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("h")):
                owner, item = _items(part)
                often = common[(item % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.lexsort((item, often, owner))
                owner, item, often = owner[order], item[order], often[order]
                sizes = np.bincount(owner, minlength=len(part))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                # So many first items are enough for the shorter text of a pair, and for the longer one.
                enough = lambda share: (sizes - np.ceil(sizes * share - 1e-6) + 1)[owner]
                kept = np.flatnonzero((place < enough(SIMILARITY)) & (often > 1))
                row = pa.array(at + owner[kept])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node").take(row), batch.column("root").take(row), pa.array(sizes[owner[kept]]), pa.array(place[kept]),
                        pa.array((place < enough(2 * SIMILARITY / (1 + SIMILARITY)))[kept]), pa.array(item[kept].view(np.int64)),
                    ],
                    ["node", "root", "size", "at", "short", "item"],
                )
                at += len(part)

    kinds = "node binary, root binary, size long, at long, short boolean, item long"
    heads = saved(texts.select("node", "root", "h").mapInArrow(first_items, kinds), "duplicate-heads")
    # One of two roots is not the item's commonest, so a large class never meets itself.
    most = heads.groupBy("item", "root").agg(F.count("*").alias("n")).groupBy("item").agg(F.max_by("root", F.struct("n", "root")).alias("most"), F.count("*").alias("roots"))
    heads = heads.join(most.where("roots > 1"), "item").withColumn("rare", F.col("root") != F.col("most")).drop("most", "roots")
    x, y = heads.where("short").alias("x"), heads.alias("y")
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    fits = (
        (F.col("x.item") == F.col("y.item")) & (F.col("x.root") != F.col("y.root")) & (F.col("x.size") <= F.col("y.size"))
        & (left >= (F.col("x.size") + F.col("y.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
    )
    met = x.where("rare").join(y, fits).select("x.node", F.col("y.node").alias("other"))
    met = met.unionAll(x.where("not rare").join(y.where("rare"), fits).select("x.node", "y.node"))
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _node(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def duplicate_classes(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row_id, class_id, copies)`` for every row: near-duplicates share the class of their smallest id.

    ``copies`` counts the rows with the very same text. A class is a chain of texts
    whose five-word shingle counts overlap by ``SIMILARITY`` or more. Null texts
    count as empty, and all empty texts are one class; texts under five words match
    when all their words do. Repeated rows and ids are kept, each with its text's class.
    Links are found with high probability, not for certain: a pair right at
    ``SIMILARITY`` shares no band in 0.2% of cases.
    """
    keyed, by_node = _classes(docs, row_id, text)
    return keyed.join(by_node, "node").select(F.col("id").alias(row_id), "class_id", "copies")


def _classes(docs: DataFrame, row_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``(id, node)`` of every row, and ``(node, class_id, keeper, copies)`` of every text; the keeper is the text that has the class's id."""
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(row_id).alias("id"), body.alias("text"), _node(text).alias("node"))
    keyed = saved(rows.select("id", "node"), "duplicate-keys")
    nodes = saved(keyed.groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "duplicate-nodes")

    signed = rows.select("node", word_hashes(F.col("text")).alias("h")).mapInArrow(_bands, "node binary, bands array<long>")
    met = saved(_with_leaders(signed.dropDuplicates(["node"])), "duplicate-leaders")
    pairs = met.select(F.col("node").alias("b"), F.explode("leads").alias("a"))

    wanted = met.where("shared").select("node").join(nodes, "node").select(F.col("first").alias("id"), "node")
    one = rows.alias("r").join(wanted.alias("w"), (F.col("r.node") == F.col("w.node")) & F.col("r.id").eqNullSafe(F.col("w.id"))).select("r.*")
    bodies = saved(one.select("node", word_hashes(F.col("text")).alias("h")).dropDuplicates(["node"]), "duplicate-texts")

    alike = lambda pairs: saved(compared(pairs, bodies).where(F.col("alike") >= SIMILARITY).select("a", "b"), "duplicate-links")
    links = alike(pairs)
    classes = connected_components(links)
    # In crowded bands, texts of different classes have met only leaders; their other possible links follow.
    crowd = met.where("crowded").select("node").join(classes, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    rest = alike(_sharing_rare_items(saved(crowd.join(bodies, "node"), "duplicate-crowds")))
    if not rest.isEmpty():
        classes = connected_components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(rest))

    rooted = nodes.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = F.min(F.struct(F.col("first").isNull().alias("nameless"), "first", "node")).alias("least")
    named = rooted.groupBy("root").agg(least).select("root", F.col("least.first").alias("class_id"), F.col("least.node").alias("keeper"))
    return keyed, rooted.join(named, "root").select("node", "class_id", "keeper", "copies")


def keep_one(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every class: the one with its smallest id. Of rows that repeat that id, all with its text stay.

    A class whose ids are all null keeps one row.
    """
    _, by_node = _classes(docs, row_id, text)
    keepers = saved(by_node.where("node = keeper").select("node", "class_id"), "duplicate-keepers")
    rows = docs.select(F.struct("*").alias("row"), F.col(row_id).alias("id"), _node(text).alias("node"))
    named = rows.join(keepers.select("node", F.col("class_id").alias("id")), ["node", "id"], "left_semi")
    nameless = rows.where("id is null").join(keepers.where("class_id is null"), "node", "left_semi").dropDuplicates(["node"])
    return named.select("row.*").unionAll(nameless.select("row.*"))
