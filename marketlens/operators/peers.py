"""Assets whose daily returns move alike.

Every asset is compared with every other, which is a matrix product. The assets are dealt into blocks, and each pair
of blocks is one task: it holds two blocks of return series, whose length the number of trading dates bounds, and
returns only the best peers of each asset. So no row is made for a pair of assets and a date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
#: Below this share of its raw sum of squares, a variance is worked out anew from centred values.
DELICATE = 1e-6
PEERS = "symbol string, peer string, days bigint, correlation double"


def _matrix(series: pd.DataFrame, dates: np.ndarray) -> np.ndarray:
    """One row of returns per asset over ``dates``, NaN where it has none."""
    values = np.full((len(series), len(dates)), np.nan)
    for row, (days, returns) in enumerate(zip(series["dates"], series["returns"])):
        values[row, np.searchsorted(dates, days)] = returns
    return values


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of each row of ``left`` with each row of ``right``.

    NaN marks a missing return. The correlation is NaN where either row is constant on the common days.
    """
    has_left, has_right = np.isfinite(left), np.isfinite(right)
    x, y = np.where(has_left, left, 0.0), np.where(has_right, right, 0.0)
    in_left, in_right = has_left.astype(float), has_right.astype(float)
    days = in_left @ in_right.T
    sum_x, sum_y, sum_xx, sum_yy = x @ in_right.T, in_left @ y.T, (x * x) @ in_right.T, in_left @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        var_x, var_y = sum_xx - sum_x * sum_x / days, sum_yy - sum_y * sum_y / days
        result = (x @ y.T - sum_x * sum_y / days) / np.sqrt(var_x * var_y)
    for i, j in zip(*np.nonzero((days > 0) & ~((var_x > DELICATE * sum_xx) & (var_y > DELICATE * sum_yy)))):
        both = has_left[i] & has_right[j]
        a, b = left[i, both], right[j, both]
        constant = a.min() == a.max() or b.min() == b.max()
        a, b = a - a.mean(), b - b.mean()
        result[i, j] = np.nan if constant else a @ b / np.sqrt((a @ a) * (b @ b))
    return days.astype(np.int64), np.clip(result, -1.0, 1.0)


def _best(symbols: np.ndarray, peers: np.ndarray, days: np.ndarray, values: np.ndarray, count: int) -> Iterator[tuple]:
    """The first ``count`` peers of each symbol by falling value; ``peers`` are in code-point order, which decides ties."""
    for row, symbol in enumerate(symbols):
        order = np.argsort(-values[row], kind="stable")[:count]
        for column in order[np.isfinite(values[row, order])]:
            yield symbol, peers[column], int(days[row, column]), float(values[row, column])


def asset_peers(measures: DataFrame, peers: int = 5, min_days: int = 30, block: int = BLOCK) -> DataFrame:
    """Per asset its ``peers`` closest others: ``symbol, position, peer, days, correlation``.

    ``measures`` has one row per symbol and trade_date. A pair counts with at least ``min_days`` common dates with a
    return, on which neither asset's returns are all equal. Equal rounded correlations are ordered by the peer's symbol.
    """
    series = (measures.where(F.col("log_return").isNotNull()).groupBy("symbol")
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), F.col("log_return").cast("double").alias("r")))).alias("s"))
              .select("symbol", F.col("s.day").alias("dates"), F.col("s.r").alias("returns")))
    blocks = max(1, -(-measures.select("symbol").distinct().count() // block))
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.select("*", own.alias("own"), other.alias("other")).select(
        "symbol", "dates", "returns", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        dates = np.unique(np.concatenate(rows["dates"].to_list()))
        left, right = rows[rows["own"] == key[0]], rows[rows["own"] == key[1]]
        days, values = correlations(_matrix(left, dates), _matrix(right, dates))
        values = np.where(days >= min_days, np.round(values, 6) + 0.0, np.nan)
        names, others = left["symbol"].to_numpy(), right["symbol"].to_numpy()
        if key[0] == key[1]:
            # Both directions of a pair take the value above the diagonal.
            values = np.triu(values, 1) + np.triu(values, 1).T
            np.fill_diagonal(values, np.nan)
            found = list(_best(names, names, days, values, peers))
        else:
            found = [*_best(names, others, days, values, peers), *_best(others, names, days.T, values.T, peers)]
        return pd.DataFrame(found, columns=["symbol", "peer", "days", "correlation"])

    candidates = dealt.groupBy("first", "second").applyInPandas(compare, PEERS)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return candidates.withColumn("position", rank).where(F.col("position") <= peers).select("symbol", "position", "peer", "days", "correlation")
