"""Word, line and shingle hashes of whole texts, computed for many texts at a time.

A text column reaches a task as Arrow batches whose texts lie one after another in a byte buffer.
The functions here work on such a buffer with numpy: ``tokens`` finds and hashes every maximal run
of member bytes, ``runs`` hashes runs of successive tokens, and ``map_texts`` applies a function of
a buffer to a DataFrame's text column and appends the columns it returns.

Memory in a task is about 40 bytes per byte of the longest single text, and no less than for
``SLICE_BYTES``; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = bytes([9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray | np.uint64) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (splitmix64)."""
    x = np.array(x, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_codes(members: bytes, fold_case: bool = False) -> np.ndarray:
    """A hash code for each byte that belongs to tokens, 0 for bytes that separate them."""
    codes = np.zeros(256, dtype=np.uint64)
    index = np.frombuffer(members, dtype=np.uint8)
    codes[index] = mix((index.astype(np.uint64) + np.uint64(1)) * _BASE) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


#: Runs of ASCII letters and digits and of any character beyond ASCII, letters A-Z folded.
WORDS = byte_codes(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]), fold_case=True)
#: Runs without ASCII white space, case kept.
CHUNKS = byte_codes(bytes(b for b in range(256) if b not in _SPACE))
#: Lines without their line feed.
LINES = byte_codes(bytes(b for b in range(256) if b != 10))

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, 0 to n - 1."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    powers = _powers[0][:n], _powers[1][:n]
    if n > 4 * SLICE_BYTES:  # one very long text; don't hold its weights for the texts after it
        _powers[:] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    return powers


def _range_hash(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of values[start:stop] for every pair, the same wherever the values stand."""
    power, inverse = _weights(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mix((total[stop] - total[start]) * inverse[start])


def tokens(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray):
    """Hash, first byte and end of every token, and where each text's tokens begin.

    ``data`` holds the texts' bytes, text i from ``offsets[i]`` to ``offsets[i + 1]``. The last value
    returned has one entry more than there are texts.
    """
    member = codes[data]
    inside = member != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _range_hash(member, start, stop), start, stop, np.searchsorted(start, offsets)


def runs(hashes: np.ndarray, bounds: np.ndarray, length: int, whole_if_shorter: bool = True):
    """Hash and first token of every run of ``length`` successive tokens of a text, and their bounds.

    With ``whole_if_shorter``, a text of fewer tokens, but not none, has one run of all its tokens.
    """
    counts = np.diff(bounds)
    per_text = np.maximum(counts - length + 1, (counts > 0) if whole_if_shorter else 0)
    run_bounds = np.concatenate([[0], np.cumsum(per_text)])
    start = np.arange(run_bounds[-1]) - np.repeat(run_bounds[:-1] - bounds[:-1], per_text)
    stop = np.minimum(start + length, np.repeat(bounds[1:], per_text))
    return _range_hash(hashes, start, stop), start, run_bounds


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of an Arrow string array and the offset of each text in them; a null text is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffer_of(values: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``text_buffer`` of Python strings."""
    return text_buffer(pa.array(values, pa.string()))


def slices(lengths: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Successive row ranges of at most ``most`` bytes, or of one row."""
    ends = np.cumsum(lengths)
    low = 0
    while low < len(ends):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield low, high
        low = high


Kernel = Callable[[np.ndarray, np.ndarray], list]


def map_texts(
    df: DataFrame, text: str, added: str, kernel: Callable[[], Kernel], keep: list[str] | None = None
) -> DataFrame:
    """Append the columns that a function of whole texts returns.

    ``added`` is the schema of the new columns, ``kernel()`` is called once in each task and gives a
    function of (bytes, offsets) that returns one array per new column. ``keep`` names the columns to
    carry along (default: all); one that has the name of a new column is replaced by it.
    """
    fields = T._parse_datatype_string(added).fields
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").alias("_text_"))
    schema = T.StructType([*source.schema.fields[:-1], *fields])
    names = schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = kernel()
        for batch in batches:
            texts = batch.column(len(kept))
            lengths = np.diff(text_buffer(texts)[1])
            for low, high in slices(lengths):
                data, offsets = text_buffer(texts.slice(low, high - low))
                arrays = [batch.column(k).slice(low, high - low) for k in range(len(kept))]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in run(data, offsets)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return source.mapInArrow(apply, schema)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list per text, of values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
