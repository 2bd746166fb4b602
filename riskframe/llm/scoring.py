"""How likely each text is, by word counts and by a self-attention model trained on the same corpus.

Everything is learned from the documents that aren't held out:

1. All their words and subword ids are counted. The ids' counts order the model's vocabulary.
2. Their windows train the model (``attention``). In each round, tasks train copies of it on their own
   windows, and the copies' mean is the next round's model. The first rounds read some of the texts, so that
   the copies begin alike; the last round reads all of them.
3. Every text is scored. Counts of the most frequent words, whose number has a bound, are at hand in the
   tasks. A text's rarer words are joined with the counts; none of them is frequent enough to be a hot key.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import attention
from riskframe.llm.texts import _SPACE, byte_codes, lists, map_texts, slices, text_buffer, tokens
from riskframe.sources.workspace import checkpointed, stored

TOKENIZER = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before subwords are looked up, as the tokenizer's publisher states it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words counted at least 1 / FREQUENT_WORDS of all tokens are held in every task, so no more than this many.
FREQUENT_WORDS = 1 << 21
#: All rounds but the last read this share of the training tokens, or LEAST_TOKENS of them if that is more.
FIRST_SHARE, LEAST_TOKENS = 1 / 128, 2_000_000
#: Of the tokens that a round reads, so many train one copy; copies that are trained longer are fewer to average.
TOKENS_PER_LEARNER, TOKENS_PER_LAST_LEARNER = 500_000, 2_000_000
RATES = (0.01, 0.007, 0.004, 0.0015)

_WORDS = byte_codes(bytes([*(b for b in range(256) if b not in _SPACE)]), fold_case=True)
_WORD, _SUBWORD, _TEXT = 0, 1, 2
_BLOCK = 1024


@dataclass
class Subwords:
    """Words of many texts at once, with the subword ids of each."""

    ranks: dict[bytes, int]
    encoding: tiktoken.Encoding | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        self.end = max(self.ranks.values()) + 1
        self.opens = np.zeros(self.end + 1, dtype=bool)
        self.opens[[rank for token, rank in self.ranks.items() if token[:1] == b" "]] = True

    def __getstate__(self):
        return {**self.__dict__, "encoding": None}

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a space before it, and where each word's begin."""
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        encode = lambda part: self.encoding.encode_ordinary((b" " + part).decode("utf-8", "replace"))
        ids = np.array(encode(b" ".join(words)), dtype=np.int64)
        begins = np.flatnonzero(self.opens[ids])
        if len(begins) != len(words):  # a space joined other white space at the edge of a word
            each = [encode(word) for word in words]
            ids = np.array([i for x in each for i in x], dtype=np.int64)
            begins = np.cumsum([0, *map(len, each[:-1])])
        return ids, begins

    def encode(self, data: np.ndarray, offsets: np.ndarray):
        """Word hashes and where each text's begin; ids and where each text's begin."""
        hashes, start, stop, bounds = tokens(data, offsets, _WORDS)
        if not len(hashes):
            return hashes.view(np.int64), bounds, np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        lowered = data.tobytes().lower()
        ids, begins = self._ids([lowered[a:b] for a, b in zip(start[first].tolist(), stop[first].tolist())])
        sizes = np.diff(np.append(begins, len(ids)))[which]
        ends = np.cumsum(sizes)
        flat = ids[np.arange(ends[-1]) + np.repeat(begins[which] - ends + sizes, sizes)]
        return hashes.view(np.int64), bounds, flat, np.concatenate([[0], ends])[bounds]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """A byte-level vocabulary in tiktoken's format, by default that of the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    items, counts = (np.concatenate(x) for x in zip(*parts))
    items, which = np.unique(items, return_inverse=True)
    return items, np.bincount(which, weights=counts).astype(np.int64)


def count_tokens(texts: DataFrame, subwords, most: int = 4_000_000) -> DataFrame:
    """``kind, item, n``: how often each word (by its hash) and subword id occurs, and the number of texts.

    Each task adds up its counts before they are shuffled; it holds ``most`` different words at a time.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words, texts_read = subwords.value, [], 0
        ids_read = np.zeros(known.end + 1, dtype=np.int64)

        def rows(kind, items, counts):
            for k in range(0, len(items), 1 << 16):
                part = items[k : k + (1 << 16)], counts[k : k + (1 << 16)]
                kinds = np.full(len(part[0]), kind, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, *part)], names=["kind", "item", "n"])

        for batch in batches:
            column = batch.column(0)
            texts_read += len(column)
            for low, high in slices(np.diff(text_buffer(column)[1])):
                hashes, _, ids, _ = known.encode(*text_buffer(column.slice(low, high - low)))
                ids_read += np.bincount(ids, minlength=len(ids_read))
                words.append(np.unique(hashes, return_counts=True))
                if len(words) > 1 and sum(len(w[0]) for w in words[1:]) > max(len(words[0][0]), most // 8):
                    words = [_merged(words)]
                    if len(words[0][0]) > most:
                        yield from rows(_WORD, *words.pop())
        if words:
            yield from rows(_WORD, *_merged(words))
        seen = np.flatnonzero(ids_read)
        yield from rows(_SUBWORD, seen, ids_read[seen])
        yield from rows(_TEXT, np.zeros(1, np.int64), np.array([texts_read]))

    counted = texts.mapInArrow(apply, "kind int, item long, n long")
    return counted.groupBy("kind", "item").agg(F.sum("n").alias("n"))


def _flat(model: attention.Parameters) -> np.ndarray:
    return np.concatenate([model[name].ravel() for name in sorted(model)])


def _shaped(values: np.ndarray, like: attention.Parameters) -> attention.Parameters:
    ends = np.cumsum([like[name].size for name in sorted(like)])
    return {name: part.reshape(like[name].shape) for name, part in zip(sorted(like), np.split(values, ends[:-1]))}


def train_model(
    texts: DataFrame, first: Column | None, share: float, subwords, words: attention.Vocabulary, total: int
) -> attention.Parameters:
    """The self-attention model after some rounds over the windows of the given texts, of ``total`` ids.

    ``first`` tells which texts the rounds before the last read, about that ``share`` of them; None: all.
    """
    spark = texts.sparkSession
    model = attention.new_parameters(words)
    ids = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.astype(np.int32).ravel()), x.shape[1]).cast(pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            for low, high in slices(np.diff(text_buffer(column)[1])):
                _, _, flat, bounds = subwords.value.encode(*text_buffer(column.slice(low, high - low)))
                before, wanted, _ = attention.windows(flat, bounds, words.end)
                yield pa.RecordBatch.from_arrays([ids(before), ids(wanted)], names=["before", "wanted"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The windows in parts of a bounded size, so that a task may read any number of them."""
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append([batch.column(k).flatten().to_numpy().astype(np.int64) for k in range(2)])
                size += len(held[-1][1])
            if size >= 2 * TOKENS_PER_LEARNER:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held, size = [], 0
        if held:
            yield tuple(np.concatenate(x) for x in zip(*held))

    learners = max(1, -(-int(share * total) // TOKENS_PER_LEARNER))
    begun = texts if first is None else texts.where(first)
    windows = checkpointed(begun.select("text").mapInArrow(cut, "before array<int>, wanted array<int>").repartition(learners))

    for number, rate in enumerate(RATES):
        current = spark.sparkContext.broadcast((model, words))
        everything = first is not None and number == len(RATES) - 1

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            copy, read = current.value[0], 0
            for before, wanted in parts(cut(batches) if everything else batches):
                before, wanted = before.reshape(-1, attention.CONTEXT + attention.SCORED), wanted.reshape(-1, attention.SCORED)
                copy = attention.train(copy, current.value[1], before, wanted, rate, number)
                read += len(before)
            if not read:
                return
            values = _flat(copy).astype(np.float64) * read
            blocks = np.append(np.arange(0, len(values), _BLOCK), len(values))
            columns = [pa.array(np.arange(len(blocks) - 1)), pa.array(np.full(len(blocks) - 1, read)), lists(values, blocks)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "weight", "values"])

        def mean(rows: pd.DataFrame) -> pd.DataFrame:
            found = np.sum(rows["values"].to_list(), axis=0) / rows["weight"].sum()
            return pd.DataFrame({"block": rows["block"][:1], "values": [found]})

        # The texts are dealt out evenly, however few files they are read from.
        source = texts.select("text").repartition(-(-total // TOKENS_PER_LAST_LEARNER)) if everything else windows
        learned = source.mapInArrow(learn, "block long, weight long, values array<double>")
        blocks = learned.groupBy("block").applyInPandas(mean, "block long, values array<double>").collect()
        if blocks:
            values = np.concatenate([row["values"] for row in sorted(blocks)])
            model = _shaped(values.astype(np.float32), model)
    return model


def score_texts(
    docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """Each text's log10 probability by smoothed word counts and by a self-attention model.

    Words are what white space separates, with A-Z lower-cased; each text ends with a token of its own. The
    model reads the same words as subwords, one space before each. ``held_out`` tells which rows nothing is
    learned from.

    Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` and ``score``, a row for each row of ``docs``. A null or empty text has
    only its end; repeated rows count each time; a null ``held_out`` is false. If everything is held out, the
    scores are those of knowing nothing. ``tokenizer`` is the path of a vocabulary, see ``read_ranks``.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    subwords = Subwords(read_ranks(tokenizer))
    shared = share(subwords)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{text}`").alias("text"))
    training = rows.where("NOT held_out")

    counts = stored(count_tokens(training.select("text"), shared), "token-counts")
    sums = {r["kind"]: (r["n"], r["items"]) for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("items")).collect()}
    texts = sums.get(_TEXT, (0, 0))[0]
    total = sums.get(_WORD, (0, 0))[0] + texts
    different = sums.get(_WORD, (0, 0))[1] + (texts > 0)

    ids = counts.where(F.col("kind") == _SUBWORD).select("item", "n").toPandas()
    id_counts = np.zeros(subwords.end + 1, dtype=np.int64)
    id_counts[ids["item"]] = ids["n"]
    id_counts[subwords.end] = texts
    words = attention.vocabulary(id_counts, subwords.end)
    all_ids = int(id_counts.sum())
    part = min(1.0, max(FIRST_SHARE, LEAST_TOKENS / max(all_ids, 1)))
    first = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20)) < int(part * (1 << 20)) if part < 1 else None
    model = train_model(training, first, part, shared, words, all_ids)

    least = total / FREQUENT_WORDS
    frequent = counts.where((F.col("kind") == _WORD) & (F.col("n") >= least)).select("item", "n").toPandas().sort_values("item")
    known = share((model, words, frequent["item"].to_numpy(), frequent["n"].to_numpy()))
    scale = float(np.log10(total + different + 1))

    def kernel():
        parameters, vocabulary, items, numbers = known.value
        logs = np.log10(numbers + 1.0)

        def score(data: np.ndarray, offsets: np.ndarray) -> list:
            hashes, bounds, ids, id_bounds = shared.value.encode(data, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
            per_text = lambda where, weights=None: np.bincount(text[where], weights, minlength=len(offsets) - 1)
            place = np.minimum(np.searchsorted(items, hashes), max(len(items) - 1, 0))
            found = items[place] == hashes if len(items) else np.zeros(len(hashes), dtype=bool)
            rare, rare_text = hashes[~found], text[~found]
            order = np.lexsort((rare, rare_text))
            rare, rare_text = rare[order], rare_text[order]
            heads = np.flatnonzero((np.diff(rare, prepend=0) != 0) | (np.diff(rare_text, prepend=-1) != 0))
            rare_bounds = np.searchsorted(rare_text[heads], np.arange(len(offsets)))
            before, wanted, owner = attention.windows(ids, id_bounds, vocabulary.end)
            natural = np.bincount(owner, attention.log_probabilities(parameters, vocabulary, before, wanted), len(offsets) - 1)
            return [
                np.diff(bounds) + 1,
                per_text(found).astype(np.int64),
                per_text(found, logs[place[found]] if len(items) else None).astype(np.float64),
                natural / np.log(10),
                lists(rare[heads], rare_bounds),
                lists(np.diff(np.append(heads, len(rare))), rare_bounds),
            ]

        return score

    added = "n_tokens long, n_frequent long, frequent_score double, score double, rare array<long>, rare_n array<long>"
    scored = map_texts(rows, "text", added, kernel, ["key", "held_out"])
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("item"), F.col("rare_n").alias("times"))))
    rare = rare.toDF("row", "item", "times").join(counts.where(F.col("kind") == _WORD).select("item", "n"), "item")
    rare = rare.groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    ends = float(np.log10(texts + 1))
    return scored.drop("rare", "rare_n").join(rare, "row", "left").select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + zero("known") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + zero("logs") + F.lit(ends) - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        "score",
    )
