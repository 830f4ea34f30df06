"""Hard negatives, whitening and sharding against plain statements of their rules, on small rows built here."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives, sharding, whitening

ODD = [None, [float("nan")] + [0.1] * 7, [None] + [0.1] * 7, [float("inf")] * 8]


def vectors(spark, rows):
    """Embeddings with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows],
                                 "vec_id long, label int, embedding array<double>, id int, x string, weight int")


def clustered(draw, count, width=8):
    centres = draw.normal(size=(6, width))
    return [(centres[i % 6] + draw.normal(size=width) * 0.6).tolist() for i in range(count)]


def plain_negatives(rows, is_anchor):
    known = {i: (label, [math.floor(256 * c) for c in v]) for i, label, v in rows
             if label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for a in filter(is_anchor, known):
        score = {i: sum(p * q for p, q in zip(known[a][1], v)) for i, (_, v) in known.items()}
        ranked = sorted((i for i in known if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if known[i][0] == known[a][0]][:5]:
            near = [i for i in ranked if known[i][0] != known[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 90])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    draw = np.random.default_rng(4)
    made = clustered(draw, 500)
    made[40:60] = [made[40]] * 20
    rows = [(i, int(draw.integers(0, 4)) if i % 50 != 3 else None, v) for i, v in enumerate(made)]
    rows += [(1000 + 10 * i, 1, v) for i, v in enumerate(ODD + [[0.0] * 8, [0.5] * 3, []])]
    found = hard_negatives.find_hard_negatives(vectors(spark, rows + rows[:5]), F.col("vec_id") % 10 == 0).collect()
    padded = [(i, label, v if v is None else v + [0.0] * (8 - len(v))) for i, label, v in rows]
    assert sorted(map(tuple, found)) == plain_negatives(padded, lambda i: i % 10 == 0)


def test_lists_are_left_early_where_the_best_stand_out():
    draw = np.random.default_rng(5)
    rows = np.round(draw.normal(size=(5000, 4)) * 20)
    rows[:30] += 500
    anchor = np.array([3.0, 2.0, 1.0, 4.0])
    seen, scores = hard_negatives.SortedLists(rows).best(anchor, np.ones(5000, bool), [-1e9], [1e9], 10)
    assert len(seen) < 200 and sorted(scores)[-10:] == sorted(rows @ anchor)[-10:]


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_components_match_a_direct_solution(spark, monkeypatch, count_copies):
    monkeypatch.setattr(whitening, "HOT", 10)
    draw = np.random.default_rng(6)
    made = clustered(draw, 300) + [[0.25] * 8] * 200
    rows = [(i, 0, v) for i, v in enumerate(made)] + [(None, None, made[1])]
    found = whitening.whiten(vectors(spark, rows + [(900 + i, 1, v) for i, v in enumerate([*ODD, []])]), 5, count_copies, offset=9_000_000).collect()
    assert len(found) == 5 * len(rows)
    x = np.floor(np.array([v for _, _, v in rows]) * 1024).astype(int) + 9_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in found:
        if r.vec_id is not None:
            assert (r.n, int(r.deviation)) == (n, int(((n * x[r.vec_id] - total) ** 2).sum()))
            expected = (x[r.vec_id] - total / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
            assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-8)
            assert r.explained == pytest.approx(values[-r.component] / values.sum())
    assert {r.identity_error for r in found}.pop() < 1e-8


def test_whitening_keeps_only_directions_that_vary(spark):
    line = [(i, 0, [i / 8, i / 4]) for i in range(10)]
    assert {r.component for r in whitening.whiten(vectors(spark, line)).collect()} == {1}
    assert whitening.whiten(vectors(spark, line[:1] * 3)).count() == 0


def documents(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, shard int, _copies string")


def test_shards_slots_and_a_new_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 100)
    texts = [None, "", "é😀", "x" * 50_000, "same"]
    rows = [(i, texts[i % 5]) for i in range(4000)] + [(7, "other")] * 25_000 + [(None, "a"), (None, None)]
    tree = sharding.even_tree(8)
    found = sharding.shard_documents(documents(spark, rows), tree, sharding.grown(tree)).collect()
    content = lambda t: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
    assert sorted(map(str, ((r.doc_id, r.size, r.text_crc32) for r in found))) == sorted(str((i, *content(t))) for i, t in rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    single = {r.doc_id: r for r in found}
    assert len({(r.doc_id, r.shard) for r in found}) == len(single)
    moved = [r for r in single.values() if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {8} and 300 < len(moved) < 600
    assert sorted(found, key=str) == sorted(sharding.shard_documents(documents(spark, rows).repartition(7), tree, sharding.grown(tree)).collect(), key=str)


def test_changed_weights_move_documents_only_below_them(spark):
    tree = sharding.even_tree(8)
    heavier = [s._replace(weight=3.0) if s.number == 5 else s for s in tree]
    at = {s.number: s for s in tree}
    rows = spark.range(20_000).select(sharding.place(F.col("id"), tree).alias("old"), sharding.place(F.col("id"), heavier).alias("new")).collect()
    assert abs(sum(r.new == 5 for r in rows) / 20_000 - 0.3) < 0.02
    for old, new in {(r.old, r.new) for r in rows if r.old != r.new}:
        # Into the heavier region from outside; within it, only into the heavier rack; within that, only into the shard.
        assert at[new].region == at[5].region
        if at[old].region == at[5].region:
            assert at[new].rack == at[5].rack and (at[old].rack != at[5].rack or new == 5)


@pytest.mark.parametrize("operator", [
    lambda d: hard_negatives.find_hard_negatives(d, F.lit(True)), whitening.whiten,
    lambda d: sharding.shard_documents(d.selectExpr("vec_id doc_id", "x text"), sharding.even_tree(8))])
def test_empty_table(spark, operator):
    assert operator(vectors(spark, [(1, 1, [0.5] * 8)]).where("false")).count() == 0
