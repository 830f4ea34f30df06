"""Personal data in texts: exact patterns, and a character tagger for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers. A bidirectional LSTM with CRF transitions
adds what they miss, such as phone numbers without a country code. It learns from windows of the texts,
labelled by the patterns, and from written examples of further phone numbers and of ordinary numbers, so
that it also works where personal data is rare. Texts are tagged in overlapping windows; each character
keeps the tag of the window in which it lies furthest from an edge, and spans are read off the joined tags.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize
from marketlens.llm.tagger import Tagger, classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
#: The tagger is fitted on up to this many different windows with each kind, and as many without any.
SAMPLE = 200
#: How often each shape below is written into a window for fitting.
EXAMPLES = 40
#: Phone numbers as written within a country, which the patterns leave out; # is any digit.
PHONE_SHAPES = ("(###) ###-####", "###-###-####", "###.###.####", "0### ######", "0## ### ####", "0## #######",
                "0### / ######", "0# ## ## ## ##")
#: Numbers that are no personal data: dates, times, years, prices, versions, article and reference numbers.
OTHER_SHAPES = ("####-##-##", "##.##.####", "##/##/####", "####-##-##T##:##:##", "##:##", "####", "####-####", "##-##", "#", "###",
                "#,###", "#,###,###.##", "##.#%", "#.#.#", "##.##", "######", "########", "##########", "################",
                "###-#-##-######-#", "## ### ###", "#### #### ####", "#####-####")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Every span has one of these, so windows without them need no tagging.
SIGNAL = re.compile(r"[0-9@]")
SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` outwards, which takes one pass even over very long words."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of all kinds in order of start and kind; offsets count code points."""
    found = [(*span, 0) for span in _emails(text)]
    if SIGNAL.search(text):
        found += [(*m.span(), 1) for m in ADDRESS.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((*m.span(), 2))
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that have a digit or an ``@``."""
    starts: dict[int, None] = {}
    for m in SIGNAL.finditer(text):
        last = m.start() // STRIDE * STRIDE
        starts |= {last - STRIDE: None, last: None} if last else {0: None}
    return list(starts)


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame["text"].fillna("")
        starts = texts.map(_windows)
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k in pattern_spans(t)] for t in texts]
        yield pd.DataFrame({"row_id": frame["row_id"], "spans": spans, "starts": starts,
                            "windows": [[t[s:s + WINDOW] for s in at] for t, at in zip(texts, starts)]})


def _tags(start: int, spans: list) -> np.ndarray:
    """Tags of one window by the patterns' spans; 0 is outside."""
    tags = np.zeros(WINDOW, np.int64)
    for span in spans:
        if span["end"] > start and span["start"] < start + WINDOW:
            tags[max(0, span["start"] - start):span["end"] - start] = KINDS.index(span["kind"]) + 1
    return tags


def sample_windows(extracted: DataFrame, per_kind: int = SAMPLE) -> pd.DataFrame:
    """Up to ``per_kind`` different windows with a span of each kind and without any: ``start, window, spans``.

    Of all windows whose hashes leave the same remainder, the one with the smallest hash stands in the
    sample. Repeated windows therefore take one place only, and tasks send on no more than the sample.
    """
    windows = (extracted.where(F.size("starts") > 0)
               .select("spans", F.explode(F.arrays_zip("starts", "windows")).alias("w"))
               .select(F.xxhash64("w.windows").alias("hash"), F.col("w.windows").alias("window"), F.col("w.starts").alias("start"),
                       F.filter("spans", lambda s: (s["end"] > F.col("w.starts")) & (s["start"] < F.col("w.starts") + WINDOW)).alias("spans")))
    kinds = F.explode_outer(F.array_distinct(F.transform("spans", lambda s: s["kind"])))
    return (windows.withColumn("kind", kinds).groupBy("kind", F.pmod("hash", F.lit(per_kind)).alias("place"))
            .agg(F.min(F.struct("hash", "window", "start", "spans")).alias("w")).orderBy("kind", "place")
            .select("w.start", "w.window", "w.spans").toPandas())


def written_examples(count: int = EXAMPLES, seed: int = 11) -> Iterator[tuple[str, int, int, int]]:
    """Windows with a number of each shape between other words: ``window, start, end, tag``.

    The tagger sees letters and digits as classes, so random ones stand for any words and numbers.
    """
    draw = np.random.default_rng(seed)

    def words(room: int) -> str:
        parts = ["".join(chr(97 + c) for c in draw.integers(0, 26, n)) + draw.choice(["", "", "", "", ",", ".", ":"])
                 for n in draw.integers(1, 10, room // 2 + 1)]
        return " ".join(parts)

    for tag, shapes in ((KINDS.index("phone") + 1, PHONE_SHAPES), (0, OTHER_SHAPES)):
        for shape in shapes:
            for _ in range(count):
                number = re.sub("#", lambda _: str(draw.integers(0, 10)), shape)
                start = int(draw.integers(0, WINDOW - 8))
                before = f"{words(start)} "[-start:] if start else ""
                after = draw.choice(["", ".", ","]) + " " + words(WINDOW)
                yield (before + number + after)[:WINDOW], start, min(start + len(number), WINDOW), tag


def fit_tagger(extracted: DataFrame, per_kind: int = SAMPLE) -> Tagger:
    """Fit on windows of the texts, with the patterns' spans as labels, and on the written examples."""
    rows = sample_windows(extracted, per_kind)
    texts = rows["window"].tolist()
    tags = [_tags(start, spans) for start, spans in zip(rows["start"], rows["spans"])]
    for window, start, end, tag in written_examples():
        texts.append(window)
        tags.append(np.zeros(WINDOW, np.int64))
        tags[-1][start:end] = tag
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(np.stack([classes(text, WINDOW) for text in texts]), np.stack(tags), epochs=45, batch=128, rate=0.03)
    return tagger


def reconcile(starts: list[int], tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans ``start, end, tag`` of one text from the tags of its overlapping windows."""
    place = np.asarray(starts)[:, None] + np.arange(WINDOW)
    margin = np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW))
    order = np.lexsort((-np.broadcast_to(margin, place.shape).ravel(), place.ravel()))
    places, first = np.unique(place.ravel()[order], return_index=True)
    chosen = tags.ravel()[order][first]
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(chosen) != 0)) + 1
    for run in np.split(np.arange(len(places)), breaks):
        if chosen[run[0]]:
            yield int(places[run[0]]), int(places[run[-1]]) + 1, int(chosen[run[0]])


def _plausible(text: str, kind: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "email":
        return "@" in text.strip("@") and " " not in text
    if any(c.isalpha() for c in text):
        return False
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("[0-9]+", part) and _is_byte(part) for part in parts)
    return 12 <= len(digits) <= 19 and _passes_luhn(digits) if kind == "card" else 7 <= len(digits) <= 15


def _added(starts: list[int], windows: list[str], tags: np.ndarray, known: list) -> list[dict]:
    """Tagged spans that touch none of the patterns' spans and have the characters of their kind."""
    begins = [span["start"] for span in known]
    furthest = np.maximum.accumulate([span["end"] for span in known]) if known else []

    def piece(at: int, end: int) -> str:
        """The text from ``at`` to ``end``, blank where no window lies."""
        out = ""
        while at < end:
            place = bisect(starts, at) - 1
            part = windows[place][at - starts[place]:end - starts[place]] if place >= 0 else ""
            out += part or " "
            at += len(part) or 1
        return out

    out = []
    for start, end, tag in reconcile(starts, tags):
        text = piece(start, end)
        start, end = start + len(text) - len(text.lstrip()), start + len(text.rstrip())
        before = bisect_left(begins, end)
        free = before == 0 or furthest[before - 1] <= start
        whole = not (piece(start - 1, start).isalnum() or piece(end, end + 1).isalnum())
        if start < end and free and whole and _plausible(text.strip(), KINDS[tag - 1]):
            out.append({"start": start, "end": end, "kind": KINDS[tag - 1]})
    return out


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, spans, added`` for every row: the patterns' spans, and those the tagger adds.

    Both are arrays of ``start, end, kind``; offsets count code points from 0 and the end is exclusive.
    Null texts count as empty and have no spans; repeated rows are returned as often as they occur; null
    ids stay null; an empty table gives no rows; further columns are ignored.
    """
    kind = docs.schema[id_column].dataType
    extracted = materialize(
        docs.select(F.col(id_column).cast("string").alias("row_id"), F.col(text_column).alias("text")).mapInPandas(
            _extract, f"row_id string, spans {SPANS}, starts array<bigint>, windows array<string>"), "personal-data")
    plain = extracted.where(F.size("starts") == 0).select("row_id", "spans", F.array().cast(SPANS).alias("added"))
    restored = (F.col("row_id").cast(kind).alias("doc_id"), "spans", "added")
    if extracted.where(F.size("starts") > 0).isEmpty():
        return plain.select(*restored)
    tagger = fit_tagger(extracted)

    def tag(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            added = []
            for known, starts, windows in zip(frame["spans"], frame["starts"], frame["windows"]):
                coded = np.stack([classes(w, WINDOW) for w in windows])
                tags = np.concatenate([tagger.decode(coded[i:i + 4096]) for i in range(0, len(coded), 4096)])
                added.append(_added(starts.tolist(), list(windows), tags, list(known)))
            yield pd.DataFrame({"row_id": frame["row_id"], "spans": frame["spans"], "added": added})

    tagged = extracted.where(F.size("starts") > 0).mapInPandas(tag, f"row_id string, spans {SPANS}, added {SPANS}")
    return tagged.unionByName(plain).select(*restored)
