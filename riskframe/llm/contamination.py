"""Finding benchmark text in training documents, and removing it.

Benchmark items are cut into windows of successive words. Their hashes form a set that is broadcast;
each task scans the word windows of its documents against it, and compares the words of every hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import WORDS, buffer_of, map_texts, runs, tokens
from riskframe.sources.workspace import stored

WINDOW = 10
#: Most benchmark text, in characters, that is held in one broadcast set.
BROADCAST_CHARS = 16_000_000
_FILTER_BITS = 22


class WindowSet:
    """The word windows of some benchmark items, by hash."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = sorted({item for item, _ in items})
        number = {item: k for k, item in enumerate(self.ids)}
        data, offsets = buffer_of([text for _, text in items])
        hashes, start, stop, bounds = tokens(data, offsets, WORDS)
        # A window is its length and its hash: a short item is one window of all its words.
        self.owners: dict[int, dict[int, dict[bytes, set[int]]]] = {}
        run_hash, first, run_bounds = runs(hashes, bounds, window)
        size = np.minimum(window, np.repeat(np.diff(bounds), np.diff(run_bounds)))
        owner = np.repeat(np.arange(len(items)), np.diff(run_bounds))
        for h, a, n, k in zip(run_hash.tolist(), first.tolist(), size.tolist(), owner.tolist(), strict=True):
            words = spelled(data, start[a : a + n], stop[a : a + n])
            self.owners.setdefault(n, {}).setdefault(h, {}).setdefault(words, set()).add(number[items[k][0]])
        self.maybe = {}
        for n, known in self.owners.items():
            self.maybe[n] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            self.maybe[n][np.fromiter(known, np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True


def spelled(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> bytes:
    """The words at these places, A-Z lower-cased, with single spaces."""
    return b" ".join(data[a:b].tobytes() for a, b in zip(start, stop, strict=True)).lower()


def scan(known: WindowSet, data: np.ndarray, offsets: np.ndarray) -> list:
    """Number of words, positions of hit words, and items found, for each text."""
    hashes, start, stop, bounds = tokens(data, offsets, WORDS)
    n_texts = len(offsets) - 1
    hit = np.zeros(len(hashes), dtype=bool)
    items: list[set[int]] = [set() for _ in range(n_texts)]
    for size, owners in known.owners.items():
        run_hash, first, run_bounds = runs(hashes, bounds, size, whole_if_shorter=False)
        likely = np.flatnonzero(known.maybe[size][run_hash >> np.uint64(64 - _FILTER_BITS)])
        text_of = np.searchsorted(run_bounds, likely, side="right") - 1
        for h, a, k in zip(run_hash[likely].tolist(), first[likely].tolist(), text_of.tolist(), strict=True):
            if h in owners and (found := owners[h].get(spelled(data, start[a : a + size], stop[a : a + size]))):
                hit[a : a + size] = True
                items[k] |= found
    where = np.flatnonzero(hit)
    hit_bounds = np.searchsorted(where, bounds)
    position = where - np.repeat(bounds[:-1], np.diff(hit_bounds))
    return [
        np.diff(bounds),
        pa.ListArray.from_arrays(pa.array(hit_bounds.astype(np.int32)), pa.array(position.astype(np.int32))),
        pa.array([[known.ids[i] for i in sorted(x)] for x in items], pa.list_(pa.string())),
    ]


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    broadcast_chars: int = BROADCAST_CHARS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Append ``n_words``, ``hit_words`` (positions, from 0) and ``hit_items`` (ids as text, sorted).

    Words are runs of ASCII letters and digits and characters beyond ASCII, with A-Z lower-cased. A
    word is hit if it lies in any occurrence of ``window`` successive words of an item, or of all the
    words of a shorter item. A benchmark of over ``broadcast_chars`` characters is handled in parts
    of about that size, one after the other, over all documents.

    A null or empty text has no words; an item without words or with a null id is never found. Rows
    that repeat an item id add to that item. Every row of ``docs`` gives one row.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + chars // broadcast_chars
    kept = docs.columns if keep is None else keep
    found = docs.select(*(F.col(f"`{c}`") for c in kept if c != text), F.col(f"`{text}`"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(WindowSet([(r["item"], r["text"]) for r in rows], window))

        def kernel(shared=shared):
            return lambda data, offsets: scan(shared.value, data, offsets)

        added = "n_words long, hit_words array<int>, hit_items array<string>"
        last = part == parts - 1
        carried = [c for c in found.columns if c != text or not last or keep is None or text in keep]
        if part:
            before = found.withColumnsRenamed({"hit_words": "_hit_words_", "hit_items": "_hit_items_"})
            carried = [{"hit_words": "_hit_words_", "hit_items": "_hit_items_"}.get(c, c) for c in carried]
            found = map_texts(before, text, added, kernel, carried).withColumns({
                "hit_words": F.array_sort(F.array_union("hit_words", "_hit_words_")),
                "hit_items": F.array_sort(F.array_union("hit_items", "_hit_items_")),
            }).drop("_hit_words_", "_hit_items_")
        else:
            found = map_texts(found, text, added, kernel, carried)
        if not last:
            found = stored(found, "benchmark-part")
    return found


def contamination_report(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: words, hit words, items found with a digest of their ids, and whether any word is hit."""
    found = find_benchmark_text(docs, benchmark, text=text, keep=[key])
    return found.select(
        key,
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns as they were."""
    renamed = {c: f"_{k}_" for k, c in enumerate(docs.columns)}
    found = find_benchmark_text(docs.withColumnsRenamed(renamed), benchmark, text=renamed[text])
    clean = found.where(F.size("hit_words") == 0)
    return clean.select(*(F.col(new).alias(old) for old, new in renamed.items()))
