"""Removing passages that repeat across documents, by winnowing over line hashes.

A repeated run is a sequence of successive lines with ``MIN_WORDS`` words or more that also stands
earlier in the corpus. To find such runs without comparing documents:

1. Every line starts a shortest piece of ``MIN_WORDS / 2`` words and a shortest run of ``MIN_WORDS``,
   and ends a shortest run. Of the pieces within a run, the one with the smallest hash is the run's
   fingerprint. Equal runs choose the same piece wherever they stand, so a repeated run always shares one.
2. Fingerprints are joined on their hash. Only runs around a fingerprint that occurs at several
   positions are looked at further.
3. Such a match reaches as far both ways as its runs, line by line, equal runs seen earlier. The runs
   that start at its lines and the one that ends at its last line cover it whole. The lines of later
   occurrences are deleted; the first occurrence stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import CHUNKS, LINES, _range_hash, map_texts, tokens
from riskframe.sources.workspace import stored

MIN_WORDS = 50


def _reach(words_before: np.ndarray, last: np.ndarray, least: int) -> np.ndarray:
    """For each line, the end of the shortest run from it with ``least`` words; 0 if its text ends before."""
    n = len(last)
    stop = np.searchsorted(words_before, words_before[:n] + least)
    return np.where(stop <= last, stop, 0)


def _smallest(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The minimum of values[start:stop] for each pair, from minima over blocks of doubled size."""
    best = np.zeros(len(start), dtype=values.dtype)
    level, width = values, 1
    size = stop - start
    while True:
        mine = (size >= width) & (size < 2 * width)
        best[mine] = np.minimum(level[start[mine]], level[stop[mine] - width])
        if not (size >= 2 * width).any():
            return best
        level = np.minimum(level[: len(level) - width], level[width:])
        width *= 2


def line_runs(data: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS) -> list[pa.Array]:
    """For each text, its runs: fingerprint, hash, and numbers of the first and last line.

    They are the shortest run from each line and the shortest up to each line, once if they are the same.
    Lines without words are passed over but count in the numbering, which starts at 0.
    """
    lines, first, end, _ = tokens(data, offsets, LINES)
    _, word, _, _ = tokens(data, offsets, CHUNKS)
    words = np.searchsorted(word, end) - np.searchsorted(word, first)
    lines, first, words = lines[words > 0], first[words > 0], words[words > 0]
    bounds = np.searchsorted(first, offsets)
    feeds = np.flatnonzero(data == 10)
    number = np.searchsorted(feeds, first) - np.repeat(np.searchsorted(feeds, offsets[:-1]), np.diff(bounds))

    before = np.concatenate([[0], np.cumsum(words)])
    last = np.repeat(bounds[1:], np.diff(bounds))
    piece_stop, run_stop = _reach(before, last, min_words // 2), _reach(before, last, min_words)
    piece = np.where(piece_stop > 0, _range_hash(lines, np.arange(len(lines)), np.maximum(piece_stop, np.arange(len(lines)))), np.uint64(2**64 - 1))
    up_to = np.arange(1, len(lines) + 1)
    run_start = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    other = run_start >= np.repeat(bounds[:-1], np.diff(bounds))
    other[other] = run_stop[run_start[other]] != up_to[other]
    start = np.concatenate([np.flatnonzero(run_stop), run_start[other]])
    stop = np.concatenate([run_stop[run_stop > 0], up_to[other]])
    order = np.argsort(start, kind="stable")
    start, stop = start[order], stop[order]
    # Pieces end later the later they start: those within a run are its first ones.
    ends = np.where(piece_stop > 0, piece_stop, last + 1)
    within = np.searchsorted(ends, stop, side="right")
    fingerprint = _smallest(piece, start, np.maximum(within, start + 1))
    fields = [
        fingerprint.view(np.int64), _range_hash(lines, start, stop).view(np.int64),
        number[start].astype(np.int32), number[stop - 1].astype(np.int32),
    ]
    rows = pa.StructArray.from_arrays([pa.array(x) for x in fields], names=["fingerprint", "run", "first", "last"])
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds).astype(np.int32)), rows)]


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with any: ``id`` and ``lines``, the numbers of its lines in later repeated runs.

    The earlier of two equal runs is the one in the document with the smaller id, or further up in the
    same document. A run that overlaps its first occurrence isn't deleted.
    """
    schema = "runs array<struct<fingerprint: bigint, run: bigint, first: int, last: int>>"
    cut = map_texts(docs.where(F.col(f"`{key}`").isNotNull()), text, schema, lambda: line_runs, [key])
    runs = stored(cut.select(F.col(key).alias("id"), F.explode("runs").alias("r")).select("id", "r.*"), "line-runs")

    positions = runs.groupBy("fingerprint").agg(F.min(F.struct("id", "first")).alias("low"), F.max(F.struct("id", "first")).alias("high"))
    matched = runs.join(positions.where("low <> high").select("fingerprint"), "fingerprint")
    earliest = matched.groupBy("run").agg(
        F.min(F.struct("id", "first", "last")).alias("origin"), F.max(F.struct("id", "first")).alias("high")
    )
    earliest = earliest.where("origin.id <> high.id or origin.first <> high.first").select("run", "origin")
    later = matched.join(earliest, "run").where("id > origin.id or (id = origin.id and first > origin.last)")
    lines = later.select("id", F.explode(F.sequence("first", "last")).alias("line"))
    return lines.groupBy("id").agg(F.collect_set("line").alias("lines"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated runs deleted from their text, and ``removed_lines``, how many lines went.

    A text all of whose lines went is empty. Null texts and documents with a null id stay as they
    are; rows that repeat an id count as one document, so neither deletes the other's lines. A column
    of the input named ``removed_lines`` is replaced.
    """
    gone = repeated_lines(docs, key, text).select(F.col("id").alias("_id_"), F.col("lines").alias("_lines_"))
    columns = [c for c in docs.columns if c.lower() != "removed_lines"]
    marked = docs.select(*(F.col(f"`{c}`") for c in columns)).join(gone, F.col(f"`{key}`") == F.col("_id_"), "left")

    def without(lines: Column) -> Column:
        """The text of the lines that aren't removed; the set difference takes a time in proportion to the lines."""
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_lines_")
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # The array of one element makes Spark split a text once and not for every line.
    left = F.transform(F.array(F.split(f"`{text}`", "\n")), without)[0]
    kept = F.when(F.col("_lines_").isNull(), F.col(f"`{text}`")).otherwise(left)
    return marked.select(
        *(kept.alias(c) if c == text else F.col(f"`{c}`") for c in columns),
        F.coalesce(F.size("_lines_"), F.lit(0)).alias("removed_lines"),
    )
