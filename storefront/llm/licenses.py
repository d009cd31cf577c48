"""Licence scans of a tree of files.

Files are compared with the wording of known licences by the cosine of their words, weighted
by how few files hold them (TF-IDF).  Every stretch of a file with as many words as the
wording is a vector of its own, so neither the text around a notice nor its line breaks
matter.  The best match of at least ``LEAST_SIMILARITY`` is the file's own licence.  A file
without one inherits that of the nearest directory above it that has a licence file, such as
``LICENSE`` or ``COPYING``, found by joining on paths.

Word statistics cover every word of every file.  Words in fewer than one file in ``RAREST``
weigh the same, so a notice scores alike in a large and in a very large tree.  Null and empty
texts have no licence of their own, and a file whose path is null inherits none.  If a
directory has licence files with different licences, the alphabetically first holds.
Repeated rows get the same result each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.batches import map_column
from storefront.llm.components import checkpointed

# The usual wording of licence notices: SPDX identifier, words that must be there, notice.
NOTICES = [
    ("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "Licensed under the MIT License"),
    ("MIT", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                "software and associated documentation files (the \"Software\"), to deal in the Software "
                "without restriction"),
    ("ISC", "isc", "Licensed under the ISC License"),
    ("BSD-2-Clause", "bsd 2-clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3-clause", "Licensed under the BSD 3-Clause License"),
    ("MPL-2.0", "mozilla 2.0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "cc by 4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "cc by-sa 4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "cc by-nc 4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "cc0", "Released under CC0 1.0 Universal"),
    # The legal code of these licences names itself so.
    *((licence, f"{name.lower()} 4.0", f"Creative Commons {name} 4.0 International Public License")
      for licence, name in (("CC-BY-4.0", "Attribution"), ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
                            ("CC-BY-NC-4.0", "Attribution-NonCommercial"))),
    *((licence, needed, notice.format(name, needed.split()[1]))
      for licence, needed, name in (
          ("GPL-2.0", "general 2", "General"), ("GPL-3.0", "general 3", "General"),
          ("LGPL-2.1", "lesser 2.1", "Lesser General"), ("LGPL-3.0", "lesser 3", "Lesser General"),
          ("AGPL-3.0", "affero 3", "Affero General"))
      for notice in (
          "This work is licensed under the GNU {} Public License, version {}",
          "This program is free software: you can redistribute it and/or modify it under the terms of the "
          "GNU {} Public License as published by the Free Software Foundation, either version {} of the "
          "License, or (at your option) any later version",
          "This program is free software; you can redistribute it and/or modify it under the terms of the "
          "GNU {} Public License version {} as published by the Free Software Foundation")),
]

# Full texts of licences, in files named by SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

# The third clause alone tells these two apart: what must and what must not be there.
THIRD_CLAUSE = frozenset({"endorse", "promote"})

LEAST_SIMILARITY = 0.75

RAREST = 1000

# Different words that a task counts before it hands them on.
COUNTED_WORDS = 500_000

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"

WORD = re.compile(r"\w+(?:[.+-]+\w+)*")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def distinct_words(text: str) -> set[str]:
    """The set of ``words``, found by cutting at white space first, which is fast."""
    plain = set(text.lower().split())
    whole = {p for p in plain if p.isalpha()}
    return whole.union(*map(WORD.findall, plain - whole))


def word_frequencies(texts: DataFrame) -> dict[str, int]:
    """The number of texts that hold a word, for each word in more than one text of
    ``RAREST``; and under the empty word the number of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            found[""] += batch.num_rows
            for text in batch.column(0).to_pylist():
                found.update(distinct_words(text or ""))
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    counts = checkpointed(texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word = ''").agg(F.sum("n")).first()[0] or 0
    return {"": total} | {r["word"]: r["n"] for r in counts.where(F.col("n") * RAREST > total).collect()}


class Wording(NamedTuple):
    """What is looked for: words in order, those that must be there and those that must not."""

    licence: str
    words: list[str]
    needed: frozenset[str] = frozenset()
    barred: frozenset[str] = frozenset()


def templates() -> list[Wording]:
    """The wording of all notices and full texts."""
    notices = [Wording(licence, words(notice), frozenset(needed.split())) for licence, needed, notice in NOTICES]
    texts = [Wording(file.stem, words(file.read_text("utf-8")),
                     THIRD_CLAUSE if file.stem == "BSD-3-Clause" else frozenset(),
                     THIRD_CLAUSE if file.stem == "BSD-2-Clause" else frozenset())
             for file in sorted(TEXTS.glob("*.txt"))]
    return notices + texts


def matcher(frequencies: dict[str, int], wordings: list[Wording]) -> Callable[[str], tuple[str | None, float | None]]:
    """The function from text to its best licence and similarity, both None without one."""
    total = frequencies.get("", 0) + 1
    rarest = log(min(total, RAREST)) + 1
    weight = {w: min(rarest, log(total / (1 + n)) + 1) for w, n in frequencies.items()}
    # Repeated words count by the logarithm, or "the" would decide about long texts.
    times = [0.0, *(1 + log(n) for n in range(1, max(len(w.words) for w in wordings) + 2))]

    vectors = [{w: times[n] * weight.get(w, rarest) for w, n in Counter(wording.words).items()}
               for wording in wordings]
    lengths = [sum(x * x for x in v.values()) ** 0.5 for v in vectors]
    place = {w: i for i, w in enumerate(sorted(set().union(*vectors)))}
    known = set(place)
    # Each word's part in the squared length of each wording; the last row is for other words.
    parts = np.zeros((len(place) + 1, len(vectors)))
    for number, (v, length) in enumerate(zip(vectors, lengths, strict=True)):
        for w, x in v.items():
            parts[place[w], number] = (x / length) ** 2
    # No text can be more similar than the wording's own part in the words they share.
    least = LEAST_SIMILARITY ** 2 - 1e-9

    def closest(found: list[str], starts: list[int], number: int) -> float:
        """The greatest cosine of the wording and the stretches of its size from ``starts``."""
        wording, size, v = wordings[number], len(wordings[number].words), vectors[number]
        best, last = 0.0, None
        for start in starts:
            if last is None or start != last + 1:
                held, product, square = {}, 0.0, 0.0
                changes = [(w, 1) for w in found[start:start + size]]
            else:
                changes = [(found[last], -1), *((w, 1) for w in found[last + size:last + size + 1])]
            for w, by in changes:
                before = held.get(w, 0)
                held[w] = before + by
                old, new, x = times[before], times[before + by], weight.get(w, rarest)
                product += v.get(w, 0.0) * (new - old) * x
                square += (new * new - old * old) * x * x
            last = start
            cosine = product / (square ** 0.5 * lengths[number])
            if (cosine > best and all(held.get(w) for w in wording.needed)
                    and not any(held.get(w) for w in wording.barred)):
                best = cosine
        return best

    def match(text: str) -> tuple[str | None, float | None]:
        present = distinct_words(text)
        possible = np.flatnonzero(parts[[place[w] for w in known & present]].sum(axis=0) >= least).tolist()
        possible = [n for n in possible if wordings[n].needed <= present]
        if not possible:
            return None, None
        found = words(text)
        places = np.array([place.get(w, -1) for w in found])
        scores = []
        for number in possible:
            size = min(len(wordings[number].words), len(found))
            sums = np.concatenate([[0], parts[places, number].cumsum()])
            starts = np.flatnonzero(sums[size:] - sums[:-size] >= least).tolist()
            scores.append((-round(min(closest(found, starts, number), 1.0), 9), wordings[number].licence))
        score, licence = min(scores)
        return (licence, -score) if -score >= LEAST_SIMILARITY else (None, None)

    return match


def scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """Replace ``text`` by ``license`` (an SPDX identifier or null), ``similarity`` of the
    file's own notice, and ``inherited_from``, the directory whose licence file it follows."""
    frequencies, wordings = word_frequencies(files.select(text)), templates()
    own = map_column(files.drop("inherited_from"), text, "license string, similarity double",
                     lambda: matcher(frequencies, wordings))
    # Rows travel as structs, so that no column of theirs clashes with those made here.
    # They are read three times below, but texts are compared once.
    own = checkpointed(own.select(F.struct("*").alias("row"), F.regexp_replace(path, r"/?[^/]*$", "").alias("dir"),
                                  F.element_at(F.split(path, "/"), -1).alias("name")))

    granted = (own.where(F.col("row.license").isNotNull() & F.col("name").rlike(LICENCE_FILE))
               .groupBy(F.col("dir").alias("above")).agg(F.min("row.license").alias("given")))
    # Every directory once, with itself and all directories above it, the top one being "".
    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    nearest = (own.select("dir").where("dir IS NOT NULL").distinct()
               .select("dir", F.explode(above).alias("up")).select("dir", "up.depth", "up.above")
               .join(granted, "above").groupBy("dir")
               .agg(F.max(F.struct("depth", "above", "given")).alias("near")))
    kept = [F.col("row")[c].alias(c) for c in files.columns
            if c not in (text, "license", "similarity", "inherited_from")]
    return own.join(nearest, "dir", "left").select(
        *kept, F.coalesce("row.license", "near.given").alias("license"), F.col("row.similarity").alias("similarity"),
        F.when(F.col("row.license").isNull(), F.col("near.above")).alias("inherited_from"))
