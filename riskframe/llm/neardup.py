"""Near-duplicate documents by weighted MinHash signatures made from darts.

A text is the multiset of its runs of five words. Each run is an element as wide as it is frequent;
darts, fixed by the element's hash, fall on it over time, each aimed at one coordinate of the
signature, and the earliest dart of a coordinate is its value. Two texts agree in a coordinate with
the probability of their weighted Jaccard similarity. Only darts up to a time that fills nearly all
coordinates are thrown, so a signature costs about as much as reading the text.

Texts that agree in a band of coordinates are candidates, and a candidate pair is a link if its
exact similarity reaches the threshold. Documents joined by links, directly or through others, are
one group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import WORDS, buffer_of, lists, map_texts, mix, runs, tokens
from riskframe.sources.workspace import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With these, texts of similarity 0.8 share a band with a probability of 0.9996.
BANDS, ROWS = 26, 6
#: Element frequencies are counted in 2 ** this many cells.
FREQUENCY_BITS = 18


def layered(elements: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell equal elements of a text apart: the n-th gets the key of the element's n-th unit of weight."""
    tagged = mix(elements + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(tagged, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = tagged[order][1:] != tagged[order][:-1]
    place = np.arange(len(order))
    nth = np.empty(len(order), dtype=np.uint64)
    nth[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(elements ^ nth * np.uint64(0xA0761D6478BD642F))


def signatures(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The signature of every text that has elements; a row of zeros for one that has none."""
    n_texts = len(bounds) - 1
    weight = np.diff(bounds)
    owner = np.repeat(np.arange(n_texts), weight)
    keys = layered(elements, owner)
    earliest = np.full(n_texts * size, np.inf)
    value = np.zeros(n_texts * size, dtype=np.uint64)
    todo = weight > 0
    darts = size * (math.log(size) + 2)
    while todo.any():
        mine = todo[owner]
        key, text = keys[mine], owner[mine]
        until = darts / weight[text]
        time, thrown = np.zeros(len(key)), 0
        while len(key):
            # Few elements are left with many darts each: throw several at a time.
            throws = np.arange(thrown, thrown := thrown + 1 + 8192 // len(key), dtype=np.uint64)
            dart = mix(key[:, None] + (throws + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
            # The upper 53 bits give the waiting time, the other 11 the coordinate.
            wait = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            at = time[:, None] + np.cumsum(wait, axis=1)
            alive = at < until[:, None]
            cell = text[:, None] * size + ((dart & np.uint64(2047)).astype(np.int64) * size >> 11)
            cell, when, dart = cell[alive], at[alive], dart[alive]
            np.minimum.at(earliest, cell, when)
            won = earliest[cell] == when
            value[cell[won]] = dart[won]
            more = alive[:, -1]
            key, text, until, time = key[more], text[more], until[more], at[more, -1]
        todo &= np.isinf(earliest).reshape(n_texts, size).any(axis=1)
        darts *= 2
    return value.reshape(n_texts, size)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of a signature's coordinates."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, _, _, bounds = tokens(data, offsets, WORDS)
    shingles, _, shingle_bounds = runs(words, bounds, SHINGLE_WORDS)
    return shingles, shingle_bounds


def sign(data: np.ndarray, offsets: np.ndarray) -> list:
    """Band keys of each text; none for a text without words."""
    shingles, bounds = _shingles(data, offsets)
    keys = band_keys(signatures(shingles, bounds, BANDS * ROWS), BANDS)
    some = np.diff(bounds) > 0
    return [lists(keys[some].ravel().view(np.int64), np.concatenate([[0], np.cumsum(some * BANDS)]))]


def similarity(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the word runs of each pair of texts."""
    n = len(left)
    elements, bounds = _shingles(*buffer_of([*left, *right]))
    weight = np.diff(bounds)
    text = np.repeat(np.arange(2 * n), weight)
    # A unit of weight that both texts of a pair have gives the same key twice; no other does.
    keys = mix(layered(elements, text) + mix((text % n).astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    twice = order[1:][keys[order][1:] == keys[order][:-1]]
    both = np.bincount(text[twice] % n, minlength=n)
    return both / np.maximum(weight[:n] + weight[n:] - both, 1)


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts reach the threshold. ``texts`` has id and text."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = stored(texts.join(ids, "id", "left_semi"), "candidate-texts")
    both = pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.iloc[low : low + 256]
                near = similarity(part["text_a"].tolist(), part["text_b"].tolist()) >= threshold
                yield part.loc[near, ["a", "b"]]

    return stored(both.mapInPandas(check, pairs.schema), "links")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked with directly or through others.

    Alternates two steps until nothing changes: neighbours above an id, then those below it, are tied
    to the smallest neighbour. Only ids with a link and other than their root are returned.
    """
    edges = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
    state = None
    while True:
        both = edges.union(edges.select("root", "id")).toDF("id", "near")
        least = both.groupBy("id").agg(F.min("near").alias("least")).withColumn("least", F.least("id", "least"))
        above = both.join(least, "id").where("near > id").select(F.col("near").alias("id"), F.col("least").alias("near"))
        lowest = above.groupBy("id").agg(F.min("near").alias("least"))
        below = above.distinct().join(lowest, "id").where("near > least").select("near", "least")
        edges = stored(lowest.union(below).toDF("id", "root").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def candidate_pairs(met: DataFrame) -> DataFrame:
    """Each text with the most central text of every band it shares.

    ``met`` has id, band and the number n of texts in the band. The text that meets most others over
    all its bands is the one the others were made from, or the nearest to it.
    """
    central = met.groupBy("id").agg(F.sum("n").alias("score"))
    heads = met.join(central, "id").groupBy("band").agg(F.max(F.struct("score", "id")).alias("head"))
    pairs = met.join(heads.select("band", F.col("head.id").alias("head")), "band").where("id <> head")
    return pairs.select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()


def _first(keys: np.ndarray, bounds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``counts[i]`` keys of every text, and the text of each."""
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return keys[bounds[:-1][text] + place], text


def rare_elements(
    data: np.ndarray, offsets: np.ndarray, frequency: np.ndarray, threshold: float
) -> list[pa.Array]:
    """Two lists of keys for each text: as the shorter and as the longer text of a similar pair.

    Elements are sorted by frequency. Similar texts share so many that one of them is among the first
    few of either; how many depends on both sizes, so sizes are put in classes, 5 % wide, that are part
    of the keys. A pair that reaches the threshold shares a key of the shorter's first list with the
    longer's second. Elements that most texts have are rarely among the first.
    """
    elements, bounds = _shingles(data, offsets)
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    keys = layered(elements, owner)
    keys = keys[np.lexsort((keys, frequency[keys >> np.uint64(64 - FREQUENCY_BITS)], owner))]
    step, least = math.log(1.05), threshold / (1 + threshold)
    level = np.floor(np.log(np.maximum(size, 1)) / step + 1e-9).astype(np.int64)

    def marked(counts: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, text = _first(keys, bounds, np.clip(counts, 0, size))
        return mix(first + mix(level[text].astype(np.uint64))), text

    short, short_text = marked(size - np.ceil(2 * least * size - 1e-6).astype(np.int64) + 1, level)
    found = []
    for down in range(math.ceil(-math.log(threshold) / step) + 2):
        other = np.maximum(np.exp((level - down) * step) - 1e-6, threshold * size)
        possible = np.exp((level - down + 1) * step) + 1e-6 >= threshold * size
        counts = size - np.ceil(least * (other + size) - 1e-6).astype(np.int64) + 1
        found.append(marked(np.where(possible & (level >= down), counts, 0), level - down))
    long_text = np.concatenate([text for _, text in found])
    long = np.concatenate([key for key, _ in found])[np.argsort(long_text, kind="stable")]
    ends = [np.concatenate([[0], np.cumsum(np.bincount(x, minlength=len(size)))]) for x in (short_text, long_text)]
    return [lists(short.view(np.int64), ends[0]), lists(long.view(np.int64), ends[1])]


def element_frequency(texts: DataFrame) -> np.ndarray:
    """How often elements occur, by the upper bits of their keys; a table of fixed size."""

    def kernel():
        def parts(data, offsets):
            elements, bounds = _shingles(data, offsets)
            keys = layered(elements, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
            return [lists((keys >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int32), bounds)]

        return parts

    parts = map_texts(texts, "text", "parts array<int>", kernel, []).select(F.explode("parts").alias("part"))
    counts = parts.groupBy("part").agg(F.count("*").alias("n")).toArrow()
    frequency = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    frequency[counts["part"].to_numpy()] = counts["n"].to_numpy()
    return frequency


def remaining_pairs(met: DataFrame, roots: DataFrame, seen: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs that may be similar though neither text is the most central one of a band, if not in one group yet.

    Only bands whose texts are in several groups matter. There, a text outside the main group is paired
    with those that share one of its rarest elements, which any similar text does. So copies that all
    differ from one original in their own way aren't compared with each other.
    """
    placed = met.join(roots, "id", "left").select("band", "id", F.coalesce("root", "id").alias("root"))
    sizes = placed.groupBy("band", "root").count()
    main = sizes.groupBy("band").agg(F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("groups"))
    main = main.where("groups > 1").select("band", F.col("main.root").alias("main"))
    mixed = placed.join(main, "band").groupBy("id", "root").agg(F.max(F.col("root") != F.col("main")).alias("away"))
    open_texts = stored(texts.join(mixed, "id"), "open-texts")
    frequency = texts.sparkSession.sparkContext.broadcast(element_frequency(open_texts))

    def kernel():
        return lambda data, offsets: rare_elements(data, offsets, frequency.value, threshold)

    schema = "short array<bigint>, long array<bigint>"
    keyed = stored(map_texts(open_texts, "text", schema, kernel, ["id", "root", "away"]), "rare-elements")
    short = keyed.select("id", "root", "away", F.explode("short").alias("key"))
    long = keyed.select(F.col("id").alias("x"), F.col("root").alias("x_root"), F.col("away").alias("x_away"), F.explode("long").alias("key"))
    pairs = short.join(long, "key").where("root <> x_root and (away or x_away)")
    pairs = pairs.select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
    return pairs.join(seen, ["a", "b"], "left_anti")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest id of the document's group) and ``kept``, true for that one.

    Words are runs of letters and digits with A-Z lower-cased; a text of fewer than five words is one
    run of all of them. A text without words, or null, is a group of its own, and so is a row with a
    null id, whose ``group_id`` is null. Rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = texts.withColumn("copy", F.md5("text"))
    signed = stored(map_texts(signed, "text", "bands array<bigint>", lambda: sign, ["id", "copy"]), "signatures")
    usable = signed.where("size(bands) > 0 and id is not null")
    distinct = usable.groupBy("copy").agg(F.min(F.struct("id", "bands")).alias("first"))
    distinct = stored(distinct.select("copy", "first.*"), "distinct-texts")

    entries = distinct.select("id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(entries.join(shared, "band"), "shared-bands")
    first = stored(candidate_pairs(met), "pairs")
    links = verified(first, texts, threshold)
    roots = components(links)
    rest = stored(remaining_pairs(met, roots, first, texts, threshold), "remaining-pairs")
    if not rest.isEmpty():
        more = verified(rest, texts, threshold)
        roots = components(links.union(more))

    copies = distinct.select("copy", F.col("id").alias("first"))
    grouped = signed.select("id", F.when(F.size("bands") > 0, F.col("copy")).alias("copy")).join(copies, "copy", "left")
    grouped = grouped.join(roots.toDF("first", "root"), "first", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("root", "first", "id"))
    return grouped.select(
        F.col("id").alias("doc_id"), group.alias("group_id"), F.coalesce(group == F.col("id"), F.lit(True)).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that have a near duplicate of a smaller id in their group."""
    dropped = near_duplicates(docs, key, text).where("not kept").select(F.col("doc_id").alias("_dropped_")).distinct()
    return docs.join(dropped, F.col(f"`{key}`") == F.col("_dropped_"), "left_anti")
