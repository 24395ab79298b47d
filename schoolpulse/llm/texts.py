"""Words, hashes and Arrow helpers that several text operators share.

Inside tasks, texts are handled as UTF-8 bytes: splitting bytes on ASCII white
space yields exactly the words ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd multiplier of the polynomial that combines the hashes of a window's words.
WINDOW_FACTOR = np.uint64(0x9E3779B97F4A7C17)
#: ASCII white space, which separates words.
WHITE_SPACE = b" \t\n\v\f\r"
#: Translates A-Z to lower case and leaves other bytes as they are.
LOWER = bytes(range(256)).lower()


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice's texts, or lists of 4-byte numbers, take about ``max_bytes`` or are one row."""
    for batch in batches:
        values = batch.column(column)
        sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = sizes.fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, used + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype="<u8")


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words (none if there are fewer)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= WINDOW_FACTOR
        out += hashes[k : k + n]
    return out


def contains(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    at = np.searchsorted(sorted_keys, values)
    at[at == len(sorted_keys)] = 0
    return sorted_keys[at] == values


class Runs(NamedTuple):
    """The runs of some kind of byte in joined texts, in order."""

    values: pa.DictionaryArray  #: each run's bytes
    starts: np.ndarray  #: where each run starts in the joined texts
    texts: np.ndarray  #: the number of the text that holds each run


def byte_set(members: bytes) -> bytes:
    """A translation table that marks the given bytes with 1 and all others with 0."""
    return bytes(byte in members for byte in range(256))


def joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """All texts as one, with a line break around each, and the position at which each starts."""
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])[:-1]
    return b"\n".join([b"", *texts, b""]), starts


def runs(data: bytes, starts: np.ndarray, separators: bytes) -> Runs:
    """Split joined texts at all bytes of ``separators``, which must hold the line break; no run is empty."""
    inside = np.frombuffer(data.translate(byte_set(separators)), bool) ^ True
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2) + 1
    ends = np.cumsum(np.append(0, edges[:, 1] - edges[:, 0]))
    found = pa.Array.from_buffers(pa.large_binary(), len(edges), [
        None, pa.py_buffer(ends), pa.py_buffer(np.frombuffer(data, np.uint8)[inside])])
    return Runs(found.dictionary_encode(), edges[:, 0], np.searchsorted(starts, edges[:, 0], side="right") - 1)
