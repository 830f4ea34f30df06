"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots) in order of nearness. Vectors that are
close see much the same pivots first, so a pair is a candidate if at least two of their first pivots are
shared; candidates are met in the inverted list of a pivot and verified by their cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.cells import meeting_groups
from marketlens.llm.components import connected_components
from marketlens.llm.storage import materialize

#: The index is fitted on this many distinct vectors at most; every vector is indexed.
SAMPLE = 4096
#: Pivots as near as this to an earlier pivot are left out, so that a dense group gets one pivot only.
PIVOT_COSINE = 0.7
DESCRIBED_BY = 6
SHARED = 2
BLOCK = 2000


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of length one in double precision; shorter vectors are padded with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def choose_pivots(classes: DataFrame, wanted: int) -> np.ndarray:
    """Up to ``wanted`` mutually distant vectors from a sample drawn by hash, so that reruns agree."""
    sample = classes.orderBy(F.xxhash64("vector"), "id").select("vector").limit(min(SAMPLE, 2 * wanted)).toPandas()["vector"]
    units = _unit(sample, max(map(len, sample)))
    chosen: list[int] = []
    for row in range(len(units)):
        if len(chosen) < wanted and (not chosen or (units[chosen] @ units[row]).max() < PIVOT_COSINE):
            chosen.append(row)
    return units[chosen]


def nearest_pivots(vector: Column, pivots: np.ndarray) -> Column:
    """The numbers of the first pivots of each vector, nearest first."""
    count = min(DESCRIBED_BY, len(pivots))

    @F.pandas_udf("array<int>")
    def of(vectors: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(vectors), 2048):
            part = vectors.iloc[at:at + 2048]
            width = max(pivots.shape[1], max(map(len, part)))
            near = _unit(part, width)[:, :pivots.shape[1]] @ pivots.T
            out.extend(np.argsort(-near, axis=1, kind="stable")[:, :count].astype(np.int32))
        return pd.Series(out)

    return of(vector)


def _links_in_group(group: pd.DataFrame, least_cosine: float, shared: int) -> pd.DataFrame:
    """Verified links of the pairs that this group is responsible for, as counts and a root per vector.

    A pair meets in the list of every shared pivot; only the smallest shared one counts it.
    """
    pivot, low, high = (int(group[name].iloc[0]) for name in ("pivot", "low", "high"))
    ids, copies, block = (group[name].to_numpy() for name in ("id", "copies", "block"))
    seen = np.stack(group["pivots"].to_numpy())
    units = _unit(group["vector"], max(map(len, group["vector"])))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    pairs = []
    for at in range(0, len(ids), 500):
        row, column = np.nonzero(units[at:at + 500] @ units.T >= least_cosine)
        row += at
        keep = (row < column) & ((block[row] != block[column]) if low < high else True)
        row, column = row[keep], column[keep]
        for start in range(0, len(row), 200_000):
            a, b = row[start:start + 200_000], column[start:start + 200_000]
            common = (seen[a][:, :, None] == seen[b][:, None, :]).any(axis=2)
            smallest = np.where(common, seen[a], np.iinfo(np.int32).max).min(axis=1)
            ours = (common.sum(axis=1) >= shared) & (smallest == pivot)
            pairs.append((a[ours], b[ours]))
    if pairs:
        a, b = (np.concatenate(side) for side in zip(*pairs))
        links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
        while len(a):
            lower = np.minimum(root[a], root[b])
            np.minimum.at(root, a, lower)
            np.minimum.at(root, b, lower)
            root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """Links and component of every vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other rows linked directly, equal vectors included; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the row that has it. Vectors that are null, empty
    or zero, or that have null or non-finite components, link with nothing. A shorter vector is compared
    as if padded with zeros. Rows with a null id are linked to nothing and have a null component; repeated
    rows link with each other. An empty table gives no rows; further columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists(vector, lambda x: x != 0) & F.col(id_column).isNotNull()
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.when(F.coalesce(sound, F.lit(False)), vector).alias("vector"))
    valid = rows.where(F.col("vector").isNotNull())
    classes = materialize(valid.groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "copies", "vector"), "vector-classes")
    total = classes.count()
    if total == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))

    # More vectors get more pivots, so that the lists stay short.
    pivots = choose_pivots(classes, int(min(SAMPLE, max(16, 4 * total ** 0.5))))
    described = classes.withColumn("pivots", nearest_pivots(F.col("vector"), pivots))
    listed = materialize(described.withColumn("pivot", F.explode("pivots")), "vector-lists")
    shared = min(SHARED, len(pivots))
    found = materialize(
        meeting_groups(listed, "pivot", "id", BLOCK).groupBy("pivot", "low", "high")
        .applyInPandas(lambda group: _links_in_group(group, least_cosine, shared), "id long, links long, root long"), "vector-links")
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    labels = (classes.select("id", "copies", "vector")
              .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(reached.withColumnRenamed("node", "id"), "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    linked = rows.join(labels, "vector", "left")
    component = F.coalesce("component", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
