"""Vectorised text kernels on Arrow string columns, for use inside ``mapInArrow`` tasks.

A batch of texts is one byte array with text offsets.  Words and lines are
found and hashed for the whole batch with NumPy, without a Python object per
word.  Batches are cut into slices of a few megabytes, so memory follows the
slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are processed in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 2 << 20

#: Patterned texts from 1024 bytes on can share a running hash, so spans of more bytes than this are hashed one by one.
LONG_SPAN = 512

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SEPARATORS = np.zeros(256, bool)
WORD_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
#: The same as a pattern for the JVM's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_LOWER_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``size`` bytes: (first row, end row, bytes, offsets from 0).  Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true positions that stay within one text: (starts, ends, text numbers)."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes hash equally wherever they stand.

    ``lower`` reads A-Z as a-z.
    """
    out = value_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[data], starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        span = data[starts[i]:ends[i]]
        out[i] = xxhash.xxh3_64_intdigest(np.ascontiguousarray(_LOWER_BYTES[span] if lower else span))
    return out


def value_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of well-mixed 64-bit values; equal spans hash equally wherever they stand.

    Spans should be shorter than 1024 values.
    """
    global _powers, _inverses
    if len(_powers) < len(values):
        size = max(len(values), SLICE_BYTES + 1)
        _powers, _inverses = np.full((2, size), 1, np.uint64)
        _powers[1:], _inverses[1:] = _BASE, pow(_BASE, -1, 1 << 64)
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, texts: np.ndarray, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words per text: (hashes, end offsets per text from 0).

    A text with fewer words has one shingle of all of them; one without words
    has none.  Hashes ascend within a text.
    """
    counts = np.bincount(texts, minlength=n_texts)
    ends = np.concatenate([[0], np.cumsum(counts)])
    windows = np.maximum(counts - width + 1, np.minimum(counts, 1))
    out_ends = np.concatenate([[0], np.cumsum(windows)])
    first = np.arange(out_ends[-1]) + np.repeat(ends[:-1] - out_ends[:-1], windows)
    limit = np.repeat(ends[1:], windows)
    out = np.zeros(len(first), np.uint64)
    for i in range(width):
        at = first + i
        inside = at < limit
        value = words[np.minimum(at, max(0, len(words) - 1))] if len(words) else np.zeros(0, np.uint64)
        out = mix(out + np.where(inside, value, np.uint64(i)))
    for a, b in zip(out_ends[:-1], out_ends[1:]):
        out[a:b].sort()
    text = np.repeat(np.arange(n_texts), windows)
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return out[keep], np.concatenate([[0], np.cumsum(np.bincount(text[keep], minlength=n_texts))])


def word_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text's words, A-Z read as a-z."""
    starts, ends, texts = runs(~WORD_SEPARATORS[data], offsets)
    return shingles(span_hashes(data, starts, ends, lower=True), texts, len(offsets) - 1, width)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """An Arrow list column over flat 64-bit values."""
    flat = pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat)
