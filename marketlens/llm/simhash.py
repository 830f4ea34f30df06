"""SimHash fingerprints and their near-duplicate classes, found through Golay-code keys.

A fingerprint's 64 bits are cut into segments of 23, 23 and 18 bits. The perfect (23, 12) Golay code
has a codeword within three bits of every 23-bit word. A segment's keys are the indices of the
codewords to which the segment and its 23 one-bit neighbours decode (one to six keys); two segments at
most two bits apart have a neighbour in common and therefore share a key. With at most four differing
bits in all, either both long segments differ in at most two bits each, or one of them differs in three
or more and the other two segments in at most one together, so that one of those is equal. Keys built
from pairs of segments for each of these cases leave no linked pair without a common key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.cells import meeting_groups
from marketlens.llm.components import connected_components
from marketlens.llm.storage import broadcast_within, materialize

SEED = 42
MAX_BITS = 4
#: Keys that more fingerprints share are searched group-wise instead of pair by pair in a join.
CROWDED = 32
BLOCK = 20_000
#: Up to so many ids of rejected copies are sent to every executor instead of shuffling the texts.
BROADCAST_IDS = 1_000_000
#: Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit numbers have each bit set, lowest bit first.

    Every eighth bit of up to 255 numbers is added up in one pass: the sums fit the bytes between.
    """
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    rows = padded.reshape(-1, 255)
    counts = np.zeros((8, 8), np.int64)
    for shift in range(8):
        sums = (rows >> np.uint64(shift) & np.uint64(0x0101010101010101)).sum(axis=1, dtype=np.uint64)
        counts[:, shift] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint_text(text: str | None, shingle: int, seed: int = SEED) -> int:
    """The text's SimHash as an unsigned 64-bit number; zero for null and for texts without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 65_280):
        to = min(n, at + 65_280)
        spans = zip(starts[at:to].tolist(), ends[at + width - 1:to + width - 1].tolist())
        ones += _bit_counts(np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """SimHash of the words of ``text`` as a signed long; letters A-Z count as lower case."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_text(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of(text)


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each single bit its remainder modulo the generator, and for each remainder the closest error."""
    rest = np.zeros(23, np.int64)
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - 11)
        rest[bit] = value
    errors = np.zeros(1 << 11, np.int64)
    for i in range(23):
        errors[rest[i]] = 1 << i
        for j in range(i):
            errors[rest[i] ^ rest[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[rest[i] ^ rest[j] ^ rest[k]] = 1 << i | 1 << j | 1 << k
    return rest, errors


def codeword_keys(segments: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit segment, 24 columns with repeats, sorted by row."""
    rest, errors = _error_patterns()
    flips = np.concatenate(([0], 1 << np.arange(23, dtype=np.int64)))
    near = segments[:, None] ^ flips[None, :]
    remainder = np.zeros_like(near)
    for bit in range(23):
        remainder ^= (near >> bit & 1) * rest[bit]
    return np.sort((near ^ errors[remainder]) >> 11, axis=1)


def _distinct(keys: np.ndarray, width: int = 6) -> np.ndarray:
    """The up to ``width`` distinct values of each sorted row, padded with -1."""
    new = np.concatenate((np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]), axis=1)
    out = np.full((len(keys), width), -1, np.int64)
    row, column = np.nonzero(new)
    out[row, (np.cumsum(new, axis=1) - 1)[row, column]] = keys[row, column]
    return out


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of all keys of the unsigned fingerprints; see the module's description."""
    value = prints.astype(np.uint64)
    a = (value & np.uint64(0x7FFFFF)).astype(np.int64)
    b = (value >> np.uint64(23) & np.uint64(0x7FFFFF)).astype(np.int64)
    c = (value >> np.uint64(46)).astype(np.int64)
    near_a, near_b, near_c = (_distinct(codeword_keys(x)) for x in (a, b, c))
    # Pairs of (left, right) keys: both long segments close, or one segment equal and another close.
    families = [(near_a[:, :, None], near_b[:, None, :]), (b[:, None, None], near_c[:, None, :]),
                (c[:, None, None], near_b[:, None, :]), (a[:, None, None], near_c[:, None, :]),
                (c[:, None, None], near_a[:, None, :])]
    rows, keys = [], []
    for number, (left, right) in enumerate(families):
        joint = np.where((left >= 0) & (right >= 0), (number << 36) | (left << 12) | right, -1).reshape(len(prints), -1)
        row, column = np.nonzero(joint >= 0)
        rows.append(row)
        keys.append(joint[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        values = frame["fp"].to_numpy(np.int64)
        for at in range(0, len(values), 4096):
            part = values[at:at + 4096]
            rows, keys = search_keys(part.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fp": part[rows]})


def _reach(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the one from which a walk over links of at most ``max_bits`` reached it.

    The walk compares each reached fingerprint only with those not reached yet, so a dense group costs
    little more than its size.
    """
    root = values.copy()
    bits = values.view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    left = np.arange(len(values))
    while len(left):
        frontier = [left[0]]
        start, left = values[left[0]], left[1:]
        while frontier and len(left):
            close = np.bitwise_count(bits[left] ^ bits[frontier.pop()]) <= max_bits
            root[left[close]] = start
            frontier.extend(left[close].tolist())
            left = left[~close]
    return root


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` at most ``max_bits`` bits apart.

    Every link is verified. Where many fingerprints share a key, only links that keep them connected are
    returned instead of all pairs. ``max_bits`` may be at most 4, the bound of the keys.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find differences of at most {MAX_BITS} bits")
    keys = materialize(prints.select("fp").distinct().mapInPandas(_with_keys, "key long, fp long"), "simhash-keys")
    many = materialize(keys.groupBy("key").count().where(f"count > {CROWDED}").select("key"), "simhash-crowded")
    sparse = keys.join(many, "key", "left_anti")
    left, right = sparse.withColumnRenamed("fp", "a"), sparse.withColumnRenamed("fp", "b")
    pairs = left.join(right, "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(group["fp"].to_numpy(np.int64))
        root = _reach(values, max_bits)
        return pd.DataFrame({"a": values, "b": root})[root != values]

    crowded = meeting_groups(keys.join(many, "key", "left_semi"), "key", "fp", BLOCK)
    walked = crowded.groupBy("key", "low", "high").applyInPandas(walk, "a long, b long")
    return pairs.unionByName(walked).distinct()


def _with_classes(docs: DataFrame, shingle: int, max_bits: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id, fp, component, component_id``: fingerprint, and the smallest fingerprint and id of the class."""
    rows = materialize(docs.select(F.col(id_column).cast("long").alias("doc_id"),
                                   fingerprints(F.col(text_column), shingle).alias("fp")), "simhash")
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    reached = connected_components(linked_fingerprints(classes, max_bits))
    members = classes.join(reached.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = members.join(smallest, "component").select("fp", "component", "component_id")
    return rows.join(labels, "fp").select("doc_id", "fp", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The near-duplicate class of every row of ``docs``, by SimHash over word shingles.

    Returns ``doc_id, fingerprint, component_id``: 16 hex digits, and the smallest id reachable over
    links of at most ``max_bits`` differing bits, the row's own included. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows are returned as often as they occur;
    rows whose id is null take part in linking, and a class of such rows only has a null component.
    An empty table gives no rows; further columns of ``docs`` are ignored.
    """
    return _with_classes(docs, shingle, max_bits, id_column, text_column).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that with the smallest id.

    Where several rows have an id, each is judged by its own text. Rows with a null id can't be told
    apart and all stay.
    """
    classes = materialize(_with_classes(docs, shingle, max_bits, id_column, text_column), "simhash-classes")
    copies = classes.where("doc_id != component_id").select(F.col("doc_id").alias(id_column)).distinct()
    repeated = materialize(classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                           .select(F.col("doc_id").alias(id_column)), "simhash-repeated-ids")
    if repeated.isEmpty():
        return docs.join(broadcast_within(copies, BROADCAST_IDS), id_column, "left_anti").select(*docs.columns)
    single = docs.join(copies.union(repeated), id_column, "left_anti").select(*docs.columns)
    kept = classes.where("doc_id = component_id").select(
        F.col("doc_id").alias("_kept"), F.col("fp").alias("_kept_fp"), F.col("component").alias("_class")).distinct()
    several = docs.join(repeated, id_column, "left_semi").withColumn("_fp", fingerprints(F.col(text_column), shingle))
    chosen = several.join(kept, (F.col(id_column) == F.col("_kept")) & (F.col("_fp") == F.col("_kept_fp")))
    return single.unionByName(chosen.dropDuplicates(["_class"]).select(*docs.columns))
