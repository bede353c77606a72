"""Mixing of sources: exact quotas, targets within reach, and odd rows, on documents made up here."""

from collections import Counter

import numpy as np
import pytest

from postaudit.llm.mixing import choose_blocks, in_training_order, mix_sources, split_quotas, target_sizes


def corpus(spark, parts=3):
    rng = np.random.default_rng(2)
    rows = [(i, "word " * int(rng.integers(0, 60)), "abcdefgh"[int(rng.integers(0, 8)) if i % 3 else 0], "kept") for i in range(1500)]
    rows += [(1500, "a b\tc\n" * 3000, "b", "kept"), (1501, None, "c", "kept"), (1502, "", None, "kept"), (1503, "one two", None, "kept"), (1503, "one two", None, "kept"), (None, "x", "é", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(parts)


def test_targets_are_reached_and_reruns_agree(spark):
    got = mix_sources(corpus(spark)).toPandas()
    assert len(got) == 1506
    sizes = got.groupby("source", dropna=False)["size"].sum()
    order = [*sorted(s for s in sizes.index if isinstance(s, str)), None]
    wanted = target_sizes([sizes[s] if s else sizes[sizes.index.isna()].iloc[0] for s in order], ([5, 2, 1] * 4)[: len(order)])
    assert sum(wanted) == pytest.approx(got["size"].sum())
    taken = got["size"] * got.copies.map(len)
    for name, target in zip(order, wanted, strict=True):
        own = got.source == name if name else got.source.isna()
        assert set(got.target[own].round(6)) == {round(target, 6)} and set(got.source_size[own]) == {got["size"][own].sum()}
        assert taken[own].sum() == pytest.approx(target, abs=5)
    assert got.copies.map(len).max() <= 3
    assert got["size"][got.doc_id == 1500].item() == 6000
    again = mix_sources(corpus(spark, 7)).toPandas()
    as_rows = lambda df: sorted((str(i), str(c)) for i, c in zip(df.doc_id, df.copies, strict=True))
    assert as_rows(got) == as_rows(again) != as_rows(mix_sources(corpus(spark), seed=1).toPandas())


def test_shards_get_disjoint_copies_of_every_source(spark):
    mixed = mix_sources(corpus(spark), shards=8)
    order = [tuple(r) for r in in_training_order(mixed).collect()]
    assert order == sorted(order, key=lambda r: r[:2])
    taken = Counter((r[3], r[2]) for r in order)
    assert all(n == 1 or i == 1503 for (i, _), n in taken.items())
    source = {r.doc_id: r.source for r in mixed.collect()}
    for shard in range(8):
        own = Counter(source[r[3]] for r in order if r[0] == shard)
        assert set(own) >= set("abcdefgh")
    assert in_training_order(mix_sources(corpus(spark).limit(0))).isEmpty()


def test_quotas_hold_exactly():
    dealt = split_quotas([1000, 10, 0, 333], 7, np.random.default_rng(0))
    assert dealt.sum(0).tolist() == [1000, 10, 0, 333]
    assert dealt.sum(1).max() - dealt.sum(1).min() <= 3
    assert split_quotas([0, 0], 4, np.random.default_rng(0)).tolist() == [[0, 0]] * 4


def test_capped_targets_pass_their_excess_on():
    assert target_sizes([100, 1, 0], [5, 2, 1]) == [98, 3, 0]
    assert target_sizes([10, 10, 10], [5, 2, 1]) == [18.75, 7.5, 3.75]
    assert target_sizes([0, 0], [5, 2]) == [0, 0] and target_sizes([], []) == []


def test_a_block_too_large_is_left_out():
    rng = np.random.default_rng(0)
    assert sorted(choose_blocks({0: 1000, 1: 3, 2: 4}, 7, 3, rng)) == [(0, 1), (0, 2)]
    assert sorted(choose_blocks({0: 10}, 26, 3, rng)) == [(0, 0), (1, 0), (2, 0)]
    # Where the rest of a source is too small for its target, it is taken again.
    assert len(choose_blocks({0: 1000, **{i: 10 for i in range(1, 11)}}, 250, 3, rng)) == 25
