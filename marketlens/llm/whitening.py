"""Whitening of embeddings: projections on the main components, uncorrelated and of variance one.

Vectors become whole numbers first, so that equal ones can be grouped and sums are exact. Every distinct vector
enters the centred covariance product once, with its count (or one) as weight; each is whitened once and joined
back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

#: Components with less than this share of the largest variance are rounding noise and can't be whitened.
LEAST_VARIANCE = 1e-12
#: Vectors held by more than one in so many rows are joined back by broadcast: there are fewer than that.
HOT = 1000
#: Largest whole component that takes part.
LARGEST = 2 ** 31 - 1


def _sums(classes: DataFrame, column: str) -> np.ndarray:
    """The weighted sum of each dimension; as many numbers as a vector is wide."""
    spread = classes.select("weight", F.posexplode(column).alias("at", "value"))
    sums = spread.groupBy("at").agg(F.sum(F.col("weight") * F.col("value")).alias("total")).orderBy("at").collect()
    return np.array([row.total for row in sums])


def covariance(classes: DataFrame, column: str, total: int, mean: np.ndarray) -> np.ndarray:
    """The weighted covariance of ``column`` with divisor ``total``, each vector centred before multiplying.

    Every task multiplies its own rows and returns one number per pair of dimensions; these are added up.
    """
    width = len(mean)
    first, second = np.triu_indices(width)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch[column].to_numpy()) - mean
                own += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pd.DataFrame({"a": first, "b": second, "value": own[first, second]})

    parts = classes.select(column, "weight").mapInPandas(products, "a int, b int, value double")
    out = np.zeros((width, width))
    for row in parts.groupBy("a", "b").agg(F.sum("value").alias("value")).collect():
        out[row.a, row.b] = out[row.b, row.a] = row.value / total
    return out


def _projected(vector: Column, mean: np.ndarray, axes: np.ndarray) -> Column:
    @F.pandas_udf("array<double>")
    def of(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors.to_numpy()) - mean) @ axes)) if len(vectors) else pd.Series(dtype=object)

    return of(vector)


def whiten(vectors: DataFrame, components: int = 8, count_copies: bool = True, scale: int = 1024, offset: int = 100_000,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The first whitened components of every row: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Each component c of a vector becomes x = floor(scale * c) + offset. The covariance is taken over all rows, or
    over distinct vectors if ``count_copies`` is false; ``n`` is how many that are, and S the sums of their x.
    ``deviation`` is the exact sum of (n * x - S)^2 over the dimensions, ``whitened`` the centred vector on a unit
    eigenvector over the root of its eigenvalue, and ``explained`` that eigenvalue's share of the variance.
    ``identity_error`` is the largest difference between the covariance of the result and the identity.

    Rows whose vector is null or empty, or has null or non-finite components or ones beyond ``LARGEST``, give no
    rows; null ids stay. Shorter vectors count as if padded with zeros. Where the vectors vary in fewer than
    ``components`` directions, only those are returned. An empty table gives no rows; further columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) <= LARGEST - offset))
    valid = vectors.where(sound).select(F.col(id_column).alias("vec_id"), vector.alias("v"))
    width = valid.agg(F.max(F.size("v"))).first()[0]
    empty = valid.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                                   "explained double, identity_error double")
    if width is None:
        return empty
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    rows = materialize(valid.select("vec_id", F.transform(padded, lambda c: (F.floor(c * scale) + offset).cast("int")).alias("x")), "whitening-rows")
    classes = materialize(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
                          .withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "whitening-classes")

    n, copies = classes.agg(F.sum("weight"), F.sum("copies")).first()
    sums = _sums(classes, "x")
    mean = sums / n
    variances, axes = np.linalg.eigh(covariance(classes, "x", n, mean))
    kept = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_VARIANCE * variances.max()]
    if not kept:
        return empty
    explained = variances[kept] / variances.sum()

    apart = F.zip_with("x", F.array(*(F.lit(int(s)) for s in sums)), lambda x, s: (x.cast("long") * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    whitened = materialize(classes.select("x", "copies", "weight", deviation.alias("deviation"),
                                          _projected(F.col("x"), mean, axes[:, kept] / np.sqrt(variances[kept])).alias("z")), "whitened")
    error = float(np.abs(covariance(whitened, "z", n, _sums(whitened, "z") / n) - np.eye(len(kept))).max())

    # A vector that very many rows share would be one hot join key.
    hot = F.broadcast(whitened.where(F.col("copies") > copies // HOT + 1).select("x", "deviation", "z"))
    others = whitened.where(F.col("copies") <= copies // HOT + 1).select("x", "deviation", "z")
    joined = rows.join(hot, "x").unionByName(rows.join(hot.select("x"), "x", "left_anti").join(others, "x"))
    return (joined.select("vec_id", "deviation", F.posexplode("z").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*(F.lit(float(e)) for e in explained)), F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))
