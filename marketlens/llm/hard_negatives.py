"""Hard negatives for contrastive training by Fagin's threshold algorithm.

For an anchor, the rows of other labels that score almost as high as a true positive teach most. They are
found exactly: candidates lie in one sorted list per dimension, and an anchor reads every list from the end
that its own component's sign favours. Rows seen on the way are scored in full. No unseen row can score
above the threshold, which is the anchor's product with the last components read, so reading stops once the
threshold falls below the last place of every wanted score window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

#: Anchors and candidates meet in groups of about so many rows of each.
BLOCK = 8192
#: How far the lists are read before the threshold is looked at for the first time; doubled from then on.
FIRST_DEPTH = 16
#: Longest scaled vector that takes part. Every score then fits a double exactly.
LONGEST = 2.0 ** 26
ANY_SCORE = 1 << 60


class SortedLists:
    """Candidate vectors with one ascending list of rows per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.rows = vectors
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
             count: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows seen and their scores, among them the ``count`` best allowed rows of each score window."""
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        total, unseen = len(self.rows), allowed.copy()
        rows, scores = np.empty(0, np.int64), np.empty(0)
        done, depth = 0, min(FIRST_DEPTH, total)
        while True:
            read = np.concatenate([self.order[up, total - depth:total - done].ravel(), self.order[down, done:depth].ravel()])
            found = np.zeros(total, bool)
            found[read] = True
            # Near the end the lists repeat more than they add, so the rest is scored at once.
            left = np.count_nonzero(unseen)
            last = depth == total or 4 * left < 2 * depth * (len(up) + len(down))
            new = np.flatnonzero(unseen if last else unseen & found)
            unseen[new] = False
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.rows[new] @ anchor])
            if last or len(new) == left:
                return rows, scores
            reach = np.concatenate([anchor[up] * self.values[up, total - depth], anchor[down] * self.values[down, depth - 1]])
            # Rounded up, so that no row is missed; whole scores lie at least 1 apart.
            threshold = reach.sum() + 1e-12 * np.abs(reach).sum()
            if all(threshold < _last_place(scores, *window, count) for window in zip(low, high)):
                return rows, scores
            done, depth = depth, min(2 * depth, total)


def _last_place(scores: np.ndarray, low: int, high: int, count: int) -> float:
    """The score of the ``count``-th best row in a window; the window's lower end while it has fewer rows."""
    inside = scores[(scores >= low) & (scores <= high)]
    return np.partition(inside, -count)[-count] if len(inside) >= count else low


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def _search(anchors: DataFrame, candidates: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best candidates of each anchor and window: ``anchor_id, window, id, score, place``.

    ``anchors`` has arrays ``windows, low, high``. Anchors meet the candidates of their own label, or all candidates
    and keep those of other labels. Both sides are dealt into blocks by hash, and each pair of blocks is one group,
    so no group grows with the input.
    """
    if same_label:
        blocks = lambda rows, name: rows.groupBy(F.col("label").alias("part")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
        grid = materialize(blocks(anchors, "_anchor_blocks").join(blocks(candidates, "_blocks"), "part"), "negative-grid")
        sized = lambda rows: rows.withColumn("part", F.col("label")).join(grid, "part")
    else:
        whole = {"part": F.lit(0), "_anchor_blocks": F.lit(anchors.count() // BLOCK + 1), "_blocks": F.lit(candidates.count() // BLOCK + 1)}
        sized = lambda rows: rows.withColumns(whole)
    place = lambda blocks: F.pmod(F.xxhash64(F.lit("block"), "id"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    left = sized(anchors).select(
        "part", place(F.col("_anchor_blocks")).alias("anchor_block"), every("_blocks").alias("block"), F.col("id").alias("anchor_id"),
        F.col("label").alias("anchor_label"), F.col("x").alias("anchor"), "windows", "low", "high")
    right = sized(candidates).select(
        "part", place(F.col("_blocks")).alias("block"), every("_anchor_blocks").alias("anchor_block"), "id", "label", "x")

    def meet(asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(offered):
            width = max(asking["anchor"].map(len).max(), offered["x"].map(len).max())
            ids, labels = offered["id"].to_numpy(), offered["label"].to_numpy()
            lists, wanted = SortedLists(_matrix(offered["x"], width)), _matrix(asking["anchor"], width)
            for row, vector in zip(asking.itertuples(), wanted):
                allowed = ids != row.anchor_id if same_label else labels != row.anchor_label
                rows, scores = lists.best(vector, allowed, row.low, row.high, count)
                for window, low, high in zip(row.windows, row.low, row.high):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    first = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:count]]
                    out.append(pd.DataFrame({"anchor_id": row.anchor_id, "window": window, "id": ids[rows[first]],
                                             "score": scores[first].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({name: pd.Series(dtype="int64") for name in ("anchor_id", "window", "id", "score")})

    keys = ["part", "anchor_block", "block"]
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "anchor_id long, window long, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return met.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count)


def find_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        between: tuple[int, int] = (30, 90), scale: int = 256, id_column: str = "vec_id",
                        label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    Components are scaled and rounded down, so scores are whole inner products. An anchor's positives are its
    ``positives`` best other rows of the same label. For each of them, up to ``negatives`` rows of other labels
    follow whose score lies ``between`` two percentages of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Equal scores are ordered by id.

    Rows with a null id, label or vector, with null or non-finite components, or longer than ``LONGEST`` after
    scaling take no part. A shorter vector counts as if padded with zeros. Of rows that share an id, the one with
    the smallest label and vector counts. Positives that score below zero have no negatives. An empty table gives
    no rows; further columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    whole = F.transform(vector, lambda c: F.floor(c * scale).cast("double"))
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) <= LONGEST))
    length = F.aggregate(whole, F.lit(0.0), lambda total, c: total + c * c)
    valid = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & sound).where(length <= LONGEST ** 2)
    rows = materialize(
        valid.groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label_column).alias("label"), F.transform(whole, lambda c: c.cast("int")).alias("x"),
                            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))).alias("row")).select("id", "row.*"), "negative-rows")
    anchors = rows.where("is_anchor")
    any_score = anchors.withColumns({"windows": F.array(F.lit(0).cast("long")), "low": F.array(F.lit(-ANY_SCORE)), "high": F.array(F.lit(ANY_SCORE))})
    alike = materialize(_search(any_score, rows, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = between
    windows = alike.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("windows"), F.expr(f"({low} * positive_score + 99) div 100").alias("low"),
        F.expr(f"{high} * positive_score div 100").alias("high"))).alias("w"))
    asking = materialize(anchors.join(windows, "id").select("id", "label", "x", "w.windows", "w.low", "w.high"), "negative-windows")
    found = _search(asking, rows, False, negatives)
    return (found.withColumnRenamed("window", "positive_id").join(alike, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
