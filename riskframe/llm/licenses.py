"""Finding license notices, file headers and full license texts with DataFrame functions only.

A template is found where a stretch of text has most of its runs of three words. Templates are grouped
by length. For each group, texts are read in overlapping windows, so long that every template of the
group lies whole in one of them.

A window's templates are looked up by MinHash: for each of ``BANDS`` hash functions, the smallest hash of
the window's runs and that of the template's are equal with the probability of their Jaccard similarity.
A window is up to 2.3 times as long as the longest template of its group, and that one less than twice as
long as the shortest. So a window with the share ``CONTAINED`` of a template's runs has a similarity of
0.18 to it at least, and the chance that all 64 bands miss is 0.82 ** 64, 3 in a million. What a band
finds is then compared run by run.

Most texts have no license and needn't be read in windows. As a window must have the share ``CONTAINED``
of a template's runs, it has at least one of any choice of more runs than may be missing. The choice with
the longest words, the template's anchors, is rare elsewhere; texts and windows without any are left out,
which misses none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices as they stand in texts, by SPDX name where there is one.
NOTICES = {
    "MIT": "Released under the MIT License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "dedicated to the public domain under CC0 1.0",
    "all-rights-reserved": "All rights reserved",
}
_GRANT = "free software: you can redistribute it and/or modify it under the terms of the {} "
_PUBLISHED = "as published by the Free Software Foundation"
#: What the header of a source file says, from the words on that don't name the program.
HEADERS = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    *(
        (name, _GRANT.format(title) + form.format(version))
        for name, title, version in (
            ("GPL-2.0", "GNU General Public License", "2"),
            ("GPL-3.0", "GNU General Public License", "3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "3"),
            ("AGPL-3.0", "GNU Affero General Public License", "3"),
        )
        for form in (
            _PUBLISHED + ", either version {} of the License, or (at your option) any later version",
            _PUBLISHED + ", version {} of the License",
            "version {} " + _PUBLISHED,
        )
    ),
]
RUN_WORDS = 3
#: Above what a notice of another version reaches.
CONTAINED = 0.9
#: Hash functions, each a band of its own.
BANDS = 64


def full_texts() -> list[tuple[str, str]]:
    """SPDX name and text of whole licenses, without the advice on how to apply them that some end with."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]
    return [(name, text.split("END OF TERMS AND CONDITIONS")[0]) for name, text in texts]


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def runs_of(text: Column) -> Column:
    """A hash of every run of three successive words."""

    def hashed(words: Column) -> Column:
        count = F.size(words) - (RUN_WORDS - 1)
        starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(RUN_WORDS))))

    return _with(words_of(text), hashed)


def bands_of(runs: Column) -> Column:
    """For each hash function, its smallest value over the runs, hashed with the number of the function."""
    smallest = lambda k: F.array_min(F.transform(runs, lambda run: F.xxhash64(run, k)))
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.xxhash64(k, smallest(k)))


def _anchors(runs: set[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """One run more than may be missing, those with the most letters."""
    missing = len(runs) - next(k for k in range(len(runs) + 1) if k / len(runs) >= CONTAINED)
    return sorted(runs, key=lambda run: (-sum(map(len, run)), run))[: missing + 1]


def _templates(notices: Iterable[tuple[str, str]]) -> list[tuple[int, int, str, list[str], list[str], list[list[str]]]]:
    """Per notice: group, words, license, runs, anchors, and marks, its runs that each similar one of another license lacks."""
    known = []
    for name, text in notices:
        words = _words(text)
        if len(words) < RUN_WORDS:
            raise ValueError(f"notices must have {RUN_WORDS} words or more")
        known.append((name, len(words), {tuple(words[k : k + RUN_WORDS]) for k in range(len(words) - RUN_WORDS + 1)}))
    spelled = lambda runs: [" ".join(run) for run in sorted(runs)]
    return [
        (
            size.bit_length(), size, name, spelled(runs), spelled(_anchors(runs)),
            [spelled(runs - other) for also, _, other in known if also != name and len(runs) > len(runs - other) * 2 > 0],
        )
        for name, size, runs in known
    ]


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", notices: dict[str, str] | None = None
) -> DataFrame:
    """``doc_id``, ``license``, ``containment`` and ``word``: each license found in each document.

    ``notices`` has a text for each license; by default, short notices, file headers and full texts are
    looked for. ``word`` is the number, from 0, of the first word of the first window with the license.
    Case and punctuation don't matter. Notices must have three words or more. A null or empty text has
    none; rows that repeat an id count as one document.
    """
    templates = _templates([*NOTICES.items(), *HEADERS, *full_texts()] if notices is None else notices.items())
    hashed = lambda runs: F.transform(runs, lambda run: _with(F.split(run, " "), lambda w: F.xxhash64(*(F.get(w, k) for k in range(RUN_WORDS)))))
    schema = "`group` int, size int, license string, notice_runs array<string>, anchors array<string>, marks array<array<string>>"
    known = docs.sparkSession.createDataFrame(templates, schema).select(
        "group", "license", hashed(F.col("notice_runs")).alias("notice_runs"), hashed(F.col("anchors")).alias("anchors"),
        F.transform("marks", hashed).alias("marks"),
    )
    known = known.withColumn("notice_bands", bands_of(F.col("notice_runs")))
    # As many rows as there are templates.
    anchors: dict[int, set[int]] = {}
    for row in known.select("group", "anchors").collect():
        anchors.setdefault(row["group"], set()).update(row["anchors"])

    def one_of(values: set[int]) -> Column:
        return F.split(F.lit(" ".join(map(str, sorted(values)))), " ").cast("array<bigint>")

    def group_row(group: int) -> Column:
        """Windows leave room for some words more than a template has, such as numbers of clauses."""
        longest = max(size for g, size, *_ in templates if g == group)
        return F.struct(F.lit(group).alias("group"), F.lit(longest + longest // 8).alias("longest"), one_of(anchors[group]).alias("group_anchors"))

    likely = docs.select(F.col(key).alias("doc_id"), runs_of(F.col(text)).alias("runs"))
    likely = likely.where(F.arrays_overlap("runs", one_of(set().union(*anchors.values()))))
    by_group = likely.select("doc_id", "runs", F.inline(F.array(*map(group_row, sorted(anchors))))).where(F.arrays_overlap("runs", "group_anchors"))
    starts = F.sequence(F.lit(0), F.size("runs") - 1, F.col("longest") + 1)
    length = 2 * F.col("longest") - (RUN_WORDS - 1)
    cut = F.transform(starts, lambda i: F.struct(i.alias("word"), F.slice("runs", i + 1, length).alias("runs")))
    windows = by_group.select("doc_id", "group", "group_anchors", F.inline(cut)).where(F.arrays_overlap("runs", "group_anchors"))
    banded = windows.select("doc_id", "group", "word", "runs", bands_of(F.col("runs")).alias("bands"))
    met = banded.join(F.broadcast(known), "group").where(F.arrays_overlap("bands", "notice_bands"))
    share = F.size(F.array_intersect("notice_runs", "runs")) / F.size("notice_runs")
    # Similar licenses share most runs: most of those that tell them apart must be there too.
    own = F.forall("marks", lambda mark: F.size(F.array_intersect(mark, F.col("runs"))) * 2 > F.size(mark))
    found = met.withColumn("containment", share).where((F.col("containment") >= CONTAINED) & own)
    return found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))
