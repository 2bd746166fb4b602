"""Language identification by cross-parsing entropy.

For each language, labelled text is held in a suffix automaton. A text is parsed with it into phrases,
each the longest piece that occurs in the labelled text. The better the automaton knows the language,
the longer and fewer the phrases; their number, normalised by the lengths of both texts, estimates the
cross-entropy. The language with the fewest normalised phrases wins.

A phrase that can't go on starts anew at the automaton's root, so parsing is one table look-up per
character. Tasks parse many pieces of texts side by side; long texts are cut into pieces of
``PIECE`` characters for that, which ends a phrase early now and then, alike for all languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.texts import map_texts

UNDETERMINED = "und"
#: Labelled text that a language's automaton is built from: at most so many documents and characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 200, 40_000
PIECE = 256
#: Symbols: 0 ends a piece, 1 stands for characters that no labelled text has, 2 for all that aren't letters.
_END, _UNKNOWN, _GAP = 0, 1, 2


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every piece of a sequence; state 0 is the root."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return steps


def letters() -> np.ndarray:
    """For every code point, its lower-case letter's code point, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, dtype=np.int32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)


class LanguageModel:
    """Parsing tables of the languages of some labelled texts."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        known = sorted({c.lower()[0] for text in samples.values() for c in text if c.isalpha()})
        self.alphabet = {ord(c): k + 3 for k, c in enumerate(known)}
        self.width = len(known) + 3
        self.tables, self.lengths = [], []
        for language in self.languages:
            symbols = [self.alphabet[ord(c.lower()[0])] if c.isalpha() else _GAP for c in samples[language]]
            symbols = [s for k, s in enumerate(symbols) if s != _GAP or k == 0 or symbols[k - 1] != _GAP]
            steps = suffix_automaton(symbols)
            # An entry is twice the next state's row, plus 1 if a new phrase begins.
            root = np.ones(self.width, dtype=np.int32)
            for symbol, state in steps[0].items():
                root[symbol] = 2 * state * self.width + 1
            root[_END] = 0
            table = np.tile(root, (len(steps), 1))
            for row, step in zip(table, steps, strict=True):
                for symbol, state in step.items():
                    row[symbol] = 2 * state * self.width
            table[0] = root
            self.tables.append(table.ravel())
            self.lengths.append(max(len(symbols), 2))

    def symbol_table(self) -> np.ndarray:
        """The symbol of every code point."""
        lower = letters()
        symbols = np.full(0x110000, _UNKNOWN, dtype=np.uint8 if self.width < 256 else np.int32)
        for code, symbol in self.alphabet.items():
            symbols[code] = symbol
        return np.where(lower > 0, symbols[lower], _GAP).astype(symbols.dtype)

    def phrases(self, pieces: np.ndarray) -> np.ndarray:
        """Number of phrases of each piece in each language; pieces are columns of symbols."""
        found = np.zeros((len(self.tables), pieces.shape[1]), dtype=np.int64)
        for count, table in zip(found, self.tables, strict=True):
            state = np.zeros(pieces.shape[1], dtype=np.int64)
            for symbols in pieces:
                step = table[state + symbols]
                count += step & 1
                state = step >> 1
        return found


def identify(model: LanguageModel, symbols: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list:
    """Language and score of each text of a buffer."""
    raw = data.tobytes()
    texts = [symbols[_code_points(raw[a:b])] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    texts = [t[np.concatenate([[True], (t[1:] != _GAP) | (t[:-1] != _GAP)])] if len(t) else t for t in texts]
    sizes = np.array([len(t) for t in texts])
    count = -(-sizes // PIECE)
    grid = np.zeros((count.sum(), PIECE), dtype=symbols.dtype)
    flat, first = grid.ravel(), np.cumsum(count) - count
    for text, at in zip(texts, first.tolist(), strict=True):
        flat[at * PIECE : at * PIECE + len(text)] = text
    found = model.phrases(np.ascontiguousarray(grid.T))
    total = np.concatenate([np.zeros((len(found), 1), np.int64), np.cumsum(found, axis=1)], axis=1)
    phrases = total[:, first + count] - total[:, first]
    entropy = phrases * np.log2(np.array(model.lengths))[:, None] / np.maximum(sizes, 1)
    # The chance of each language if a phrase less were a bit of evidence, by the mean of a hundred characters.
    weight = np.exp2(-(entropy - entropy.min(axis=0)) * np.minimum(sizes, 100))
    best = entropy.argmin(axis=0)
    worded = np.array([bool((t != _GAP).any()) for t in texts], dtype=bool)
    names = [model.languages[k] if w else UNDETERMINED for k, w in zip(best.tolist(), worded.tolist(), strict=True)]
    score = np.where(worded, weight.max(axis=0) / weight.sum(axis=0), 0.0)
    return [pa.array(names, pa.string()), score]


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Build the model from a bounded sample of labelled rows.

    Per language, up to ``SAMPLE_DOCUMENTS`` different texts are drawn by their hash, and the first
    ``SAMPLE_CHARS`` characters of them, put together, are used. Rows with a null text or label or
    without text are left out.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null and text <> ''")
    digest = F.xxhash64("text")
    # The smallest digest of each of so many classes: a few rows per language, whatever its share of all.
    drawn = rows.groupBy("lang", F.pmod(digest, F.lit(SAMPLE_DOCUMENTS)).alias("k")).agg(F.min(digest).alias("digest")).drop("k")
    found = rows.withColumn("digest", digest).join(F.broadcast(drawn), ["lang", "digest"])
    found = found.groupBy("lang", "digest").agg(F.min(F.substring("text", 1, SAMPLE_CHARS)).alias("text"))
    samples: dict[str, str] = {}
    for row in sorted(found.toLocalIterator(), key=lambda r: (r["lang"], r["digest"])):
        samples[row["lang"]] = (samples.get(row["lang"], "") + "\n" + row["text"])[:SAMPLE_CHARS]
    return LanguageModel(samples)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) to every document.

    The whole text counts. A null text, or one without a letter, gives ``und`` with score 0, and so
    does any text if nothing was labelled. Equal entropies give the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel():
        symbols = shared.value.symbol_table()
        return lambda data, offsets: identify(shared.value, symbols, data, offsets)

    return map_texts(docs, text, "lang_pred string, score double", kernel, keep)


def is_held_out(key: str = "doc_id"):
    """A fifth of all rows, by their id, that languages aren't learned from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0


def language_report(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Id, ``held_out``, predicted language and score of every document; learns from rows not held out.

    A row with a null id is held out.
    """
    held_out = F.coalesce(is_held_out(key), F.lit(True))
    model = learn_languages(docs.where(~held_out), text, language)
    return identify_languages(docs, model, text, [key]).select(key, held_out.alias("held_out"), "lang_pred", "score")


def with_language(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """The documents written in a language, that is, whose prediction isn't ``und``."""
    renamed = {c: f"_{k}_" for k, c in enumerate(docs.columns)}
    model = learn_languages(docs.where(~F.coalesce(is_held_out(key), F.lit(True))), text, language)
    found = identify_languages(docs.withColumnsRenamed(renamed), model, renamed[text])
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*(F.col(n).alias(o) for o, n in renamed.items()))
