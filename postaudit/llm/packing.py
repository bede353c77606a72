"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become pieces of at most ``length`` tokens. Pieces are dealt into groups
of a few thousand, each group is packed by one task, and a group wastes part of one
sequence at most, so cost and memory do not depend on the corpus. A best-fit start
is improved by local search: moves and swaps between underfull sequences raise the
sum of squared fills until sequences run empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.llm.bpe import encoder_for, slices, words
from postaudit.llm.frames import saved, ship_package

GROUP = 4000


def cut_documents(docs: DataFrame, vocabulary: str, row_id: str = "doc_id", text: str = "text", length: int = 1024, end: int = 2) -> DataFrame:
    """``(row_id, piece, start, length, ids_crc32)`` of every document's token ids followed by ``end``.

    Only documents longer than ``length`` are cut; their first piece takes the
    remainder. Null and empty texts are one piece that holds ``end`` alone.
    """
    ship_package(docs.sparkSession)
    names = [row_id, "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in batches:
            at = 0
            for part in slices(batch.column("words")):
                ids, starts = encoder.encode(part)
                rows = []
                for k in range(len(part)):
                    own = np.append(ids[starts[k] : starts[k + 1]], end).astype("<u4")
                    cuts = [0, *range(len(own) % length or length, len(own) + 1, length)]
                    rows += [(at + k, i, a, b - a, zlib.crc32(own[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                table = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(row_id).take(pa.array(table[0])), pa.array(table[1], pa.int32()), *map(pa.array, table[2:])], names
                )
                at += len(part)

    kind = dict(docs.dtypes)[row_id]
    return docs.select(row_id, words(F.col(text)).alias("words")).mapInArrow(
        cut, f"`{row_id}` {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Bins of item numbers: the longest item first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = length, len(bins)
            bins.append([item])
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def offers(size: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Every total length, ascending, that one or two of the documents ``own`` have, and documents that have it."""
    lengths, one = np.unique(size[own], return_index=True)
    # The last document of each length, which is another one if there are several.
    other = len(own) - 1 - np.unique(size[own][::-1], return_index=True)[1]
    i, j = np.triu_indices(len(lengths))
    first, second = one[i], np.where(i == j, other[i], one[j])
    two = first != second
    totals = np.concatenate([lengths, (lengths[i] + lengths[j])[two]])
    gifts = [own[[k]] for k in one] + [own[[a, b]] for a, b in zip(first[two], second[two], strict=True)]
    given, at = np.unique(totals, return_index=True)
    return given, [gifts[k] for k in at]


def improve(bins: list[list[int]], sizes: list[int], length: int) -> list[list[int]]:
    """Empty underfull bins by local search.

    From the least filled bin up, each bin gives what it can: it moves a document to
    a fuller bin, or swaps one or two documents for a smaller one there. Every step
    raises the sum of squared fills. The search ends when a pass over all bins has
    emptied none, or when no packing could need fewer.
    """
    size = np.array(sizes, np.int64)
    home = np.zeros(len(size), np.int64)
    for number, members in enumerate(bins):
        home[members] = number
    fill = np.bincount(home, size, len(bins)).astype(np.int64)
    fewest = -(-int(size.sum()) // length)

    def step(giver: int, own: np.ndarray) -> bool:
        takes = (fill >= fill[giver]) & (fill < length)
        takes[giver] = False
        movers, swaps = np.flatnonzero(takes), np.flatnonzero(takes[home])
        # A taker gives nothing back, or one of its documents.
        back = np.concatenate([np.zeros(len(movers), np.int64), size[swaps]])
        most = back + length - fill[np.concatenate([movers, home[swaps]])]
        given, gifts = offers(size, own)
        # The largest gift that fits gains most, if it is more than what comes back.
        choice = np.searchsorted(given, most, "right") - 1
        gain = np.where(choice >= 0, given[choice] - back, 0)
        at = int(gain.argmax()) if len(gain) else 0
        if not len(gain) or gain[at] <= 0:
            return False
        best, gift = int(gain[at]), gifts[choice[at]]
        taker = movers[at] if at < len(movers) else home[swaps[at - len(movers)]]
        if at >= len(movers):
            home[swaps[at - len(movers)]] = giver
        home[gift] = taker
        fill[giver] -= best
        fill[taker] += best
        return True

    before = len(bins) + 1
    while fewest < (count := np.count_nonzero(fill)) < before:
        before = count
        for giver in np.argsort(fill, kind="stable"):
            while 0 < fill[giver] < length and step(giver, np.flatnonzero(home == giver)):
                pass
    order = np.argsort(home, kind="stable")
    return [part.tolist() for part in np.split(order, np.cumsum(np.bincount(home))) if len(part)]


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence each goes to, and where, without gaps.

    Every row is kept, repeated ones too. Rows need a ``length`` from 1 to ``length``.
    """
    ship_package(pieces.sparkSession)
    pieces = saved(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP))
    spot = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).cast("long")

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, members in enumerate(improve(best_fit(sizes, length), sizes, length)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += sizes[i]
        # The group's number above the sequence's own keeps ids apart.
        return rows.assign(sequence_id=rows["spot"] * 2**32 + sequence, offset=offset).drop(columns="spot")

    kinds = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return pieces.withColumn("spot", spot).groupBy("spot").applyInPandas(place, f"{kinds}, sequence_id long, offset long")
