"""License texts inside documents, by MinHash over overlapping windows and exact containment.

Each template is compared with windows half as long again as itself that start every eighth of its
length, so that some window holds a passage with all its five-word shingles. A window that holds 80 % of
a template has a Jaccard similarity of at least a fifth with it; with 48 bands of one row the chance that
no band agrees is below 0.002 %. Windows retrieved in this way are checked by exact containment, and the
versions that a template names must stand in the passage. Of overlapping passages the one with most of
its template's shingles names the license.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 48
LEAST_CONTAINMENT = 0.8

#: Short notices and opening paragraphs by which licenses are commonly declared.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT (text)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software",
    "GPL (notice)": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU General Public License as published by the Free Software Foundation",
    "BSD (text)": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met",
    "BSD-3-Clause (text)": "Neither the name of the copyright holder nor the names of its contributors may be used to "
                           "endorse or promote products derived from this software without specific prior written permission",
    "Apache-2.0 (notice)": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                           "except in compliance with the License.",
    "Apache-2.0 (text)": "Apache License Version 2.0, January 2004",
    "MPL-2.0 (notice)": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-2.0 (text)": "Mozilla Public License Version 2.0",
    "ISC (text)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense (text)": "This is free and unencumbered software released into the public domain.",
    "BSL-1.0 (text)": "Boost Software License - Version 1.0 - August 17th, 2003",
    "Zlib (text)": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
                   "be held liable for any damages arising from the use of this software.",
    "GPL-2.0 (text)": "GNU General Public License Version 2, June 1991",
    "GPL-3.0 (text)": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1 (text)": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0 (text)": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0 (text)": "GNU Affero General Public License Version 3, 19 November 2007",
}
#: How notices begin, before the name of the license.
LEADS = ("Licensed under", "Released under", "Distributed under", "Available under", "Published under", "This work is licensed under",
         "under the terms of")
#: Names in notices; those of GNU and Creative Commons licenses are added by version.
NAMES = {
    "MIT": ["the MIT License"], "ISC": ["the ISC License"], "Unlicense": ["the Unlicense License"], "Zlib": ["the zlib License"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "the CC0 1.0 License"],
    **{f"{short}-{version}": [f"the {name}{between}{version}" for between in (", version ", " ", " v")]
       for short, name, versions in (("MPL", "Mozilla Public License", ("1.1", "2.0")),
                                     ("EPL", "Eclipse Public License", ("1.0", "2.0"))) for version in versions},
}
for _short, _name, _versions in (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                 ("LGPL", "Library General", ("2.0",)), ("AGPL", "Affero General", ("3.0",))):
    NAMES.setdefault(_short, []).append(f"the GNU {_name} Public License")
    for _version in _versions:
        _written = {_version, _version.removesuffix(".0")}
        NAMES[f"{_short}-{_version}"] = [f"the {who}{between}{v}" for who in (f"GNU {_name} Public License", f"GNU {_short}", _short)
                                         for between in (", version ", " ", " v") for v in sorted(_written)]
        TEMPLATES[f"{_short}-{_version} (notice)"] = (
            f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version "
            f"{_version.removesuffix('.0')} of the License, or (at your option) any later version")
for _short, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"CC-{_short}-{_version} license", *(
            f"{article} Creative Commons {_name} {_version}" for article in ("a", "the"))]
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
VERSION = re.compile(rb"[0-9]+(?:\.[0-9]+)*")
REST_OF_VERSION = re.compile(rb"(?:\.[0-9]+)*")
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def shingles(text: str | None) -> np.ndarray:
    """A 64-bit hash of every run of five words; case and ASCII punctuation don't count."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_PLAIN).split()
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for place in range(SHINGLE):
        mixed = (mixed ^ single[place:place + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def known_templates() -> list[tuple[str, str]]:
    """License and text of every built-in template of five words or more."""
    notices = [(license, f"{lead} {name}") for license, names in NAMES.items() for name in names for lead in LEADS]
    return [*TEMPLATES.items(), *(notice for notice in notices if len(shingles(notice[1])))]


def versions(text: bytes) -> set[bytes]:
    """The numbers in a text, with 2.0 written as 2."""
    return {found.removesuffix(b".0") for found in VERSION.findall(text)}


def _best(found: list[tuple[int, int, float, int]]) -> list[tuple[int, int, float, int]]:
    """Of passages ``first, last, matched, template`` that overlap, the one that matches most."""
    chosen: list[tuple[int, int, float, int]] = []
    for passage in sorted(found, key=lambda p: (-p[2], p[0], p[1], p[3])):
        place = bisect(chosen, passage)
        if (place == 0 or chosen[place - 1][1] < passage[0]) and (place == len(chosen) or passage[1] < chosen[place][0]):
            chosen.insert(place, passage)
    return chosen


def _permuted(hashes: np.ndarray) -> np.ndarray:
    """One row per band: the hashes in another random order."""
    odd = np.random.default_rng(1).integers(1, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = hashes[None, :] * odd[:, None]
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def signatures_by_length(known: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Numbers of the templates of each length, and their signatures: one row per band, one column per template."""
    lengths = np.array([len(hashes) for hashes in known])
    return {length: (numbers, np.stack([_permuted(known[number]).min(axis=1) for number in numbers], axis=1))
            for length in np.unique(lengths).tolist() for numbers in [np.flatnonzero(lengths == length)]}


def window_size(length: int, available: int) -> tuple[int, int]:
    """Width and distance of the windows for templates of ``length`` shingles."""
    return min(available, length + max(2, length // 2)), max(1, length // 8)


def retrieve(hashes: np.ndarray, present: np.ndarray, length: int, signatures: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start of each window, and column of each template that agrees with it in a band.

    ``present`` has the places of all shingles that occur in templates; no band of other windows can agree.
    """
    width, step = window_size(length, len(hashes))
    starts = np.unique(np.append(np.arange(0, len(hashes) - width + 1, step), len(hashes) - width))
    starts = starts[np.searchsorted(present, starts + width) > np.searchsorted(present, starts)]
    block = max(1, 10_000 // width)
    for at in range(0, len(starts), block):
        part = starts[at:at + block]
        windows = _permuted(hashes[part[:, None] + np.arange(width)].ravel()).reshape(BANDS, len(part), width).min(axis=2)
        window, column = np.nonzero((windows[:, :, None] == signatures[:, None, :]).any(axis=0))
        yield from zip(part[window].tolist(), column.tolist())


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = LEAST_CONTAINMENT,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License passages of every document: ``doc_id, license, first_word, last_word, containment``.

    Words count from 0 and the last one is included. Passages of a document don't overlap. A template needs five words or more. The templates
    travel with the job, so keep them to some thousands. Null, empty and shorter texts hold none; repeated
    rows give repeated results; rows with null ids keep them; further columns are ignored.
    """
    table = known_templates() if templates is None else list(templates.items())
    known = [shingles(text) for _, text in table]
    if any(len(hashes) == 0 for hashes in known):
        raise ValueError(f"a license template needs at least {SHINGLE} words")
    named = [versions(text.encode()) for _, text in table]
    wanted = [np.unique(hashes) for hashes in known]
    every = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
    groups = signatures_by_length(known)

    def contained(hashes: np.ndarray, present: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """First and last word, matched shingles and template of each retrieved passage that holds its template."""
        for length, (numbers, signatures) in groups.items():
            width, step = window_size(length, len(hashes))
            done: dict[int, int] = {}
            for start, column in retrieve(hashes, present, length, signatures):
                number = int(numbers[column])
                low, high = np.searchsorted(present, (max(start, done.get(number, -1) + 1), start + width + step))
                if high - low < least * len(wanted[number]):
                    continue
                places = present[low:high]
                places = places[np.isin(hashes[places], wanted[number])]
                matched = len(np.unique(hashes[places]))
                if matched and matched >= least * len(wanted[number]):
                    # Only the first copy in the window, so that the next one is found by itself.
                    places = places[places < places[0] + length + step]
                    done[number] = int(places[-1])
                    yield int(places[0]), done[number] + SHINGLE - 1, matched, number

    def passages(text: str, hashes: np.ndarray, present: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
        found = list(contained(hashes, present))
        if found:
            plain = text.encode("utf-8", "surrogatepass").lower()
            spans = [m.span() for m in WORD.finditer(plain)]
            # A version may go on behind the last word that matched: 2 is not 2.1.
            found = [p for p in found if named[p[3]] <= versions(
                plain[spans[p[0]][0]:spans[p[1]][1]] + REST_OF_VERSION.match(plain, spans[p[1]][1])[0])]
        for first, last, matched, number in _best(found):
            yield table[number][0], first, last, matched / len(wanted[number])

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                hashes = shingles(text)
                place = np.searchsorted(every, hashes)
                present = np.flatnonzero(every[np.minimum(place, len(every) - 1)] == hashes) if len(every) else hashes[:0]
                if len(present):
                    rows += [(doc_id, *passage) for passage in passages(text, hashes, present)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "first_word", "last_word", "containment"])

    return docs.select(F.col(id_column).cast("string").alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        scan, "doc_id string, license string, first_word long, last_word long, containment double").withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))
