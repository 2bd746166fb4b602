"""Fill-in-the-middle training text: each document is cut into prefix, middle and suffix and reordered.

A model that reads ``<P>prefix<S>suffix<M>middle`` (or the suffix first) learns to fill gaps. The bytes
of a whole batch of texts are moved at once: a difference array at the cuts gives, summed up, how far
each byte moves, and one scatter writes the batch's output. ``restore`` finds the markers and gathers
the bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.texts import slices, text_buffer

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_FORMS = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])


def draws(key: str, seed: int) -> Column:
    """Four numbers below 2^32 from the seed and a row's key, the same on every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every marker, and the text that holds it."""
    if len(data) < MARK:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    names = np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8))
    found = np.flatnonzero((data[:-2] == PREFIX[0]) & names & (data[2:] == PREFIX[2]))
    text = np.searchsorted(offsets, found, side="right") - 1
    whole = found + MARK <= offsets[text + 1]
    return found[whole], text[whole]


def _shifts(starts: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` bytes moves, if those from ``starts[k]`` on move by ``moves[k]``."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, np.diff(moves, prepend=0))
    return np.cumsum(steps[:-1])


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _cut(data: np.ndarray, offsets: np.ndarray, drawn: np.ndarray, plain_percent: int, suffix_first_percent: int):
    """Output, form, length and lengths of prefix and middle, for each text."""
    points = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(points, offsets)
    n = np.diff(first)
    one, two = drawn[:, 0] % (n + 1), drawn[:, 1] % (n + 1)
    low, high = np.minimum(one, two), np.maximum(one, two)
    ends = np.append(points, len(data))
    cuts = np.stack([offsets[:-1], ends[first[:-1] + low], ends[first[:-1] + high], offsets[1:]], axis=1)

    marked = np.bincount(_marks(data, offsets)[1], minlength=len(n)) > 0
    plain = (n == 0) | marked | (drawn[:, 2] % 100 >= 100 - plain_percent)
    form = np.where(plain, 0, np.where(drawn[:, 3] % 100 < suffix_first_percent, 2, 1))

    prefix, middle, suffix = np.diff(cuts, axis=1).T
    out = np.concatenate([[0], np.cumsum(np.diff(offsets) + np.where(plain, 0, 3 * MARK))])
    base, last = out[:-1], out[:-1] + prefix + suffix + 3 * MARK
    to = np.stack([
        base + np.choose(form, [0, MARK, suffix + 2 * MARK]),
        np.where(plain, base + prefix, last),
        base + np.choose(form, [prefix + middle, prefix + 2 * MARK, MARK]),
    ], axis=1)
    written = np.empty(out[-1], dtype=np.uint8)
    written[np.arange(len(data)) + _shifts(cuts[:, :3].ravel(), (to - cuts[:, :3]).ravel(), len(data))] = data
    for mark, place in ((PREFIX, to[:, 0]), (MIDDLE, to[:, 1]), (SUFFIX, to[:, 2])):
        for k, byte in enumerate(mark):
            written[place[~plain] - MARK + k] = byte
    lengths = [pa.array(x, mask=plain) for x in (low, high - low)]
    return [_strings(written, out), pa.array(_FORMS[form]), pa.array(n), *lengths]


def _uncut(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts that outputs and their forms were made from."""
    cut = form != PLAIN
    marks, text = _marks(data, offsets)
    marks = marks[cut[text]]
    if not np.array_equal(np.bincount(text[cut[text]], minlength=len(form)), 3 * cut):
        raise ValueError("an output doesn't have the three markers of its form")
    one, two, three = marks.reshape(-1, 3).T
    parts = [(one + MARK, two), (two + MARK, three)]
    swap = form[cut] == SUFFIX_FIRST
    # First byte and length of prefix, middle and suffix; a plain text is all prefix.
    start = np.tile(offsets[:-1, None], 3)
    length = np.zeros_like(start)
    length[:, 0] = np.diff(offsets)
    for column, (a, b) in ((0, parts), (2, parts[::-1])):
        start[cut, column] = np.where(swap, b[0], a[0])
        length[cut, column] = np.where(swap, b[1] - b[0], a[1] - a[0])
    start[cut, 1], length[cut, 1] = three + MARK, offsets[1:][cut] - three - MARK
    ends = np.cumsum(length.ravel())
    size = int(ends[-1]) if len(ends) else 0
    to = ends - length.ravel()
    found = data[np.arange(size) + _shifts(to, start.ravel() - to, size)]
    return _strings(found, np.concatenate([[0], ends[2::3]]).astype(np.int64))


def _map_rows(df: DataFrame, text: str, other: Column, added: str, dropped: list[str], kernel) -> DataFrame:
    """Append the columns that ``kernel(bytes, offsets, other)`` returns, in bounded slices of each batch."""
    fields = T._parse_datatype_string(added).fields
    gone = {name.lower() for name in [*dropped, *(f.name for f in fields)]}
    kept = [c for c in df.columns if c.lower() not in gone]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("_text_"), other.alias("_other_"))
    schema = T.StructType([*source.schema.fields[:-2], *fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(np.diff(text_buffer(batch.column(len(kept)))[1])):
                part = batch.slice(low, high - low)
                found = kernel(*text_buffer(part.column(len(kept))), part.column(len(kept) + 1))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *found], names=schema.names)

    return source.mapInArrow(apply, schema)


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
    plain_percent: int = 10, suffix_first_percent: int = 20,
) -> DataFrame:
    """Each document as fill-in-the-middle text; ``restore`` undoes it.

    Adds ``output``, ``form`` (``plain``: the text as it is; ``psm``: prefix, suffix, middle; ``spm``:
    suffix, prefix, middle), ``n`` (code points of the text), ``prefix_chars`` and ``middle_chars`` (null
    if plain). The cuts are drawn from the seed and the key, so equal keys have equal draws; a null key is
    drawn as an empty one. A null text is an empty one. Empty texts and those that hold a marker stay
    plain. The text column is left out, other columns are kept, but for those with the names of new ones.
    """
    def kernel(data, offsets, other):
        drawn = other.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
        return _cut(data, offsets, drawn, plain_percent, suffix_first_percent)

    added = "output string, form string, n long, prefix_chars long, middle_chars long"
    return _map_rows(docs, text, draws(key, seed), added, [text], kernel)


def restore(made: DataFrame, text: str = "text") -> DataFrame:
    """The exact texts that ``fill_in_middle`` made its ``output`` from, as a column ``text``.

    Needs ``output`` and ``form`` alone; the output is left out. Fails if an output doesn't fit its form.
    """
    kernel = lambda data, offsets, form: [_uncut(data, offsets, np.asarray(form.to_pylist(), dtype=object))]
    return _map_rows(made, "output", F.col("form"), f"`{text}` string", ["output"], kernel)
