"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of text measures. The weights are learned from preference pairs,
a good document over a bad one, by logistic loss on the difference of their measures. The threshold is
the quantile of the strengths that matches the share of bad documents.

Every labelled document takes part. Spark deals them into groups of bounded size, in which the pairs are drawn; each
step of the fit adds up the slopes and curvatures of all groups, so only sums reach Spark's driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

#: Labelled documents of a group, about.
GROUP = 20_000
#: A group has about so many documents of the rarer label, or all if there are fewer; they are repeated if need be.
FEWEST = 100
#: Every document of a group's rarer label is compared with at least this many of the other.
RIVALS = 20
#: Parts into which the range of strengths is cut in each pass that looks for the threshold.
PARTS = 10_000
THRESHOLD = 0.3
LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256))
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COMMON = LETTERS + b" \t\r\n.,;:'\"()-?0123456789"
MEASURES = 10


def text_measures(text: str | None) -> list[float]:
    """Shape and repetition of the whole text; all zero for null and for texts without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * MEASURES
    size, count = len(data), len(words)
    share = lambda removed: (size - len(data.translate(None, removed))) / size
    often = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    after = len(set(zip(words, words[1:])))
    return [1.0, np.log(count), len(often) / count ** 0.9, max(often.values()) / (count + 5), (after + 1) / count,
            share(UPPER), 1 - share(COMMON), share(b"0123456789"), min(size / count, 30) / 10, len(set(lines)) / len(lines)]


def measures(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_measures)

    return of(text)


@dataclass(frozen=True)
class QualityModel:
    """Strength of standardised measures; ``cut`` is the strength whose score is the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def curved(self, rows: np.ndarray) -> np.ndarray:
        """Standardised measures and their squares, since too much can be as bad as too little."""
        standard = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.concatenate((standard, standard ** 2), axis=1)

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        # Summed row by row: a matrix product rounds equal rows differently, depending on their place in the batch.
        return (self.curved(rows) * self.weights).sum(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        at = np.clip(self.strengths(rows) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)
        return 1 / (1 + np.exp(-at))


def _differences(rows: np.ndarray, good: np.ndarray, seed: int) -> np.ndarray:
    """Good minus bad of the pairs drawn in one group. Every row is in a pair if both labels occur."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return np.zeros((0, rows.shape[1]))
    draw = np.random.default_rng(seed)
    pairs = max(RIVALS * min(len(better), len(worse)), len(better), len(worse))
    return rows[better[draw.permutation(pairs) % len(better)]] - rows[worse[draw.permutation(pairs) % len(worse)]]


def _step_sums(difference: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, slope and curvature of their logistic loss, in one row."""
    wins = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
    curve = (difference * (wins * (1 - wins))[:, None]).T @ difference
    return np.concatenate(([len(difference)], difference.T @ (1 - wins), curve.ravel()))


def _fit_weights(groups: DataFrame, model: QualityModel, penalty: float = 1e-3) -> np.ndarray:
    """Newton's method over the pairs of all ``groups(part, id, x, good)``."""
    weights = model.weights
    size = len(weights)
    for _ in range(30):
        def sums(frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["id", "good"])
            rows = model.curved(np.array(frame["x"].tolist(), float))
            found = _step_sums(_differences(rows, frame["good"].to_numpy(bool), int(frame["part"].iloc[0])), weights)
            return pd.DataFrame({"at": np.arange(len(found)), "value": found})

        # One row per entry of the sums, however many documents there are.
        added = groups.groupBy("part").applyInPandas(sums, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        total = added.sort_values("at")["value"].to_numpy()
        pairs, slope, curve = total[0], total[1:size + 1], total[size + 1:].reshape(size, size)
        step = np.linalg.solve(curve / pairs + penalty * np.eye(size), slope / pairs - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _nth_strengths(strengths: DataFrame, ranks: list[int]) -> list[float]:
    """The values of column ``s`` at the given ranks from 0, by counting ever finer parts of their range."""
    found = []
    for rank in ranks:
        low, high = strengths.agg(F.min("s"), F.max("s")).first()
        within, before = strengths, 0
        while low < high:
            part = F.least(F.floor((F.col("s") - low) / (high - low) * PARTS), F.lit(PARTS - 1))
            counts = within.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("s").alias("low"), F.max("s").alias("high"))
            for row in counts.orderBy("part").collect():
                if before + row.n > rank:
                    break
                before += row.n
            if (row.low, row.high) == (low, high):
                break
            low, high = row.low, row.high
            within = strengths.where(F.col("s").between(low, high))
        found.append(low)
    return found


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> QualityModel:
    """Fit on all labelled documents; rows with null ids or labels are left out.

    With one label only, every document is of that kind.
    """
    ids = (labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good"))
           .where("id is not null and good is not null").groupBy("id").agg(F.max("good").alias("good")))
    texts = docs.select(F.col(id_column).alias("id"), measures(F.col(text_column)).alias("x")).where("id is not null")
    rows = materialize(texts.join(ids, "id"), "quality-measures")
    each = [F.col("x")[i] for i in range(MEASURES)]
    count, good, *moments = rows.agg(F.count(F.lit(1)), F.count_if("good"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    bad = count - good
    mean, scale = (np.array(moments[:MEASURES]), np.array(moments[MEASURES:]) + 1e-9) if count else (np.zeros(MEASURES), np.ones(MEASURES))
    model = QualityModel(mean, scale, np.zeros(2 * MEASURES), -1.0 if good or not count else 1.0)
    if not good or not bad:
        return model
    parts = -(-count // GROUP)
    copies = min(parts, -(-FEWEST * parts // min(good, bad)))
    rarer = F.col("good") == F.lit(good <= bad)
    places = F.sequence(F.lit(0), F.when(rarer, F.lit(copies - 1)).otherwise(F.lit(0)))
    groups = rows.withColumn("copy", F.explode(places)).withColumn("part", F.pmod(F.xxhash64("id") + F.col("copy"), F.lit(parts)))
    # Dealt once; every step of the fit then finds its groups in place.
    groups = groups.drop("copy").repartition("part").persist()
    try:
        weights = _fit_weights(groups, model)
    finally:
        groups.unpersist()
    fitted = QualityModel(mean, scale, weights, 0.0)

    def strengths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"s": fitted.strengths(np.array(frame["x"].tolist(), float).reshape(-1, MEASURES))})

    found = materialize(rows.select("x").mapInPandas(strengths, "s double"), "quality-strengths")
    return QualityModel(mean, scale, weights, sum(_nth_strengths(found, [bad - 1, bad])) / 2)


def score_quality(model: QualityModel, text: Column) -> Column:
    """The model's score of each text, 0 to 1; null and empty texts have the score of a text without words."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_measures(t) for t in texts], float).reshape(-1, MEASURES)))

    return of(text)
