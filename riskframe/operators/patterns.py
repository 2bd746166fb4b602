"""Combinations of account attributes that go with default far more often than chance.

A combination that holds for a share of all accounts, and has a multiple of the usual default rate, holds
for at least the product of both among the defaulted ones. What falls short of either number can't be part
of a longer combination that reaches both. So combinations are counted by length, and each round only tries
those whose parts have all been found. No more than 2^11 / share can be found, however many accounts there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.bands import limit_category
from riskframe.schema import LABEL, LIMIT, STATUS_COLUMNS
from riskframe.sources.workspace import stored

# Records whose items are compared at once, one bit for each.
BLOCK = 1 << 16

RESULT = "pattern string, clients bigint, default_count bigint, lift double"

Pattern = tuple[int, ...]


def attribute_items() -> Column:
    """A record's attributes as ``NAME=value``, each led by its place in the order; nulls give no item."""
    values = {"LIMIT": F.when(F.col(LIMIT).isNotNull(), limit_category(LIMIT)), **{c: F.col(c) for c in ("SEX", "EDUCATION", "MARRIAGE")}}
    values |= {"AGE": F.floor(F.col("AGE") / 10) * 10, **{c: F.col(c) for c in STATUS_COLUMNS}}
    return F.array_compact(F.array(*(F.concat(F.lit(f"{k:02}{name}="), v.cast("string")) for k, (name, v) in enumerate(values.items()))))


def _numbered(rows: DataFrame, items: list[str]) -> DataFrame:
    """Each record's items as their places in ``items``, -1 for any other."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.columns
            places = pc.fill_null(pc.index_in(texts.flatten(), value_set=pa.array(items, texts.type.value_type)), -1)
            ends = np.cumsum([0, *texts.value_lengths().to_pylist()], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), places), labels], names=["items", "label"])

    return stored(rows.select("items", "label").mapInArrow(apply, "items array<int>, label int"), "numbered-items")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK:
            yield pa.concat_batches(held)
            held, size = [], 0
    if size:
        yield pa.concat_batches(held)


def _counted(rows: DataFrame, patterns: list[Pattern], n_items: int) -> DataFrame:
    """``place, clients, default_count`` of each pattern, by its place in the list."""
    by_head = defaultdict(list)
    for place, pattern in enumerate(patterns):
        by_head[pattern[:-1]].append((place, pattern[-1]))
    heads = rows.sparkSession.sparkContext.broadcast([(list(head), *map(list, zip(*rest))) for head, rest in by_head.items()])
    size = len(patterns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clients, defaulted = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for block in _blocks(batches):
            items, labels = block.columns
            having = np.zeros((n_items + 1, -(-len(items) // 64) * 64), dtype=bool)
            number, record = items.flatten().to_numpy(), np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
            having[number[number >= 0], record[number >= 0]] = True
            having[n_items, : len(items)] = labels.to_numpy() == 1
            sets = np.packbits(having, axis=1).view(np.uint64)
            for head, places, last in heads.value:
                both = sets[last] & np.bitwise_and.reduce(sets[head], axis=0)
                clients[places] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
                defaulted[places] += np.bitwise_count(both & sets[n_items]).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(size), clients, defaulted)], names=["place", "clients", "bad"])

    counts = rows.mapInArrow(apply, "place long, clients long, bad long")
    return counts.groupBy("place").agg(F.sum("clients").alias("clients"), F.sum("bad").alias("default_count"))


def _longer(found: dict[Pattern, tuple[int, int]], names: list[str]) -> list[Pattern]:
    """Patterns of one item more, of different attributes, whose parts were all found."""
    by_head = defaultdict(list)
    for pattern in sorted(found):
        by_head[pattern[:-1]].append(pattern[-1])
    return [
        (*head, a, b)
        for head, last in by_head.items()
        for a, b in combinations(last, 2)
        if names[a] != names[b] and all((*head[:k], *head[k + 1 :], a, b) in found for k in range(len(head)))
    ]


def default_patterns(df: DataFrame, least_share: str = "0.01", least_lift: str = "2", label: str = LABEL) -> DataFrame:
    """``pattern, clients, default_count, lift`` of every combination above both limits (decimal texts).

    ``lift`` is its default rate over that of all records labelled 0 or 1. Without defaults there are no rows.
    """
    rows = stored(df.where(F.col(label).isin(0, 1)).select(attribute_items().alias("items"), F.col(label).cast("int").alias("label")), "attribute-items")
    total, bad = rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if not bad:
        return df.sparkSession.createDataFrame([], RESULT)
    share, times = Fraction(least_share), Fraction(least_lift)
    least_clients, least_bad = max(1, ceil(share * total)), max(1, ceil(share * times * bad))
    enough = (F.col("clients") >= least_clients) & (F.col("default_count") >= least_bad)

    single = rows.select(F.explode("items").alias("item"), "label").groupBy("item")
    single = single.agg(F.count("*").alias("clients"), F.count_if(F.col("label") == 1).alias("default_count")).where(enough)
    singles = sorted(single.collect())
    items, names = [r["item"] for r in singles], [r["item"].partition("=")[0] for r in singles]
    level = {(k,): (r["clients"], r["default_count"]) for k, r in enumerate(singles)}
    found, numbered = dict(level), None
    while patterns := _longer(level, names):
        numbered = numbered or _numbered(rows, items)
        level = {patterns[r["place"]]: (r["clients"], r["default_count"]) for r in _counted(numbered, patterns, len(items)).where(enough).collect()}
        found |= level
    result = [
        (", ".join(items[k][2:] for k in pattern), clients, defaulted, (defaulted / clients) / (bad / total))
        for pattern, (clients, defaulted) in found.items()
        if defaulted * total * times.denominator >= clients * times.numerator * bad
    ]
    return df.sparkSession.createDataFrame(result, RESULT)
