"""Fingerprints of documents by context-triggered piecewise hashing.

A rolling hash of the last few bytes decides where a chunk ends, so boundaries
depend on the text nearby and not on its position: an edit changes the chunks it
touches and leaves the others. Each different chunk gives one character of the
signature, at its first place, so the lines of a log or table that repeat count once.
The block size, the mean length of a chunk, follows the length of the text, and is
smaller where a text has few different chunks and larger where it has many. A
fingerprint holds the signatures for its block size and for twice that, so that
texts whose lengths differ by a factor of up to two or so can be compared.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.texts import slices, utf8

ALPHABET = string.ascii_letters + string.digits + "+/"
#: Bytes that decide on a boundary.
CONTEXT = 7
SMALLEST_BLOCK = 3
#: Different chunks of a text at its block size: half as many to twice as many, if the text has them.
CHUNKS = 64
#: Signatures that share no run of so many characters are taken as unrelated.
COMMON_RUN = 4
#: Odd factor of the rolling hash, and the bytes that are hashed at once.
FACTOR, SEGMENT = 0x01000193, 1 << 18


def _boundaries(text: bytes, block: int) -> tuple[list[int], list[int]]:
    """Where chunks end, for ``block`` and for twice that."""
    ends, wide = [], []
    for start in range(0, len(text), SEGMENT):
        lead = min(start, CONTEXT - 1)
        data = np.frombuffer(text, np.uint8, min(SEGMENT, len(text) - start) + lead, start - lead).astype(np.uint32)
        rolled = data + np.uint32(1)
        for back in range(1, min(CONTEXT, len(data))):
            rolled[back:] += (data[:-back] + np.uint32(1)) * np.uint32(pow(FACTOR, back, 1 << 32))
        rolled ^= rolled >> np.uint32(15)
        rolled *= np.uint32(0x85EBCA6B)
        rolled ^= rolled >> np.uint32(13)
        found = np.flatnonzero(rolled[lead:] % np.uint32(block) == block - 1)
        twice = found[rolled[lead:][found] % np.uint32(2 * block) == 2 * block - 1]
        ends += (found + start + 1).tolist()
        wide += (twice + start + 1).tolist()
    return ends, wide


def _signature(text: bytes, ends: list[int]) -> str:
    if text and (not ends or ends[-1] < len(text)):
        ends = [*ends, len(text)]
    chunks = dict.fromkeys(xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip([0, *ends], ends))
    return "".join(ALPHABET[chunk % 64] for chunk in chunks)


def fingerprint(text: bytes) -> str:
    """``block size:signature:signature for twice the block size``; equal texts have equal fingerprints."""
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(text):
        block *= 2
    narrow, wide = (_signature(text, ends) for ends in _boundaries(text, block))
    while len(narrow) < CHUNKS // 2 and block > SMALLEST_BLOCK:
        block //= 2
        narrow, wide = _signature(text, _boundaries(text, block)[0]), narrow
    while len(narrow) > 2 * CHUNKS:
        block *= 2
        narrow, wide = wide, _signature(text, _boundaries(text, block)[1])
    return f"{block}:{narrow}:{wide}"


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) in proportion to both lengths."""
    runs = {a[i : i + COMMON_RUN] for i in range(len(a) - COMMON_RUN + 1)}
    if not any(b[i : i + COMMON_RUN] in runs for i in range(len(b) - COMMON_RUN + 1)):
        return 0.0
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    full = row = (1 << len(a)) - 1  # a zero bit for each character of a longest common subsequence
    for char in b:
        match = row & places.get(char, 0)
        row = (row + match | row - match) & full
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(a: str | None, b: str | None) -> float:
    """How alike two fingerprints are, from 0 to 1.

    1 for equal fingerprints. 0 if one is null, if their block sizes differ by a
    factor above two or if their signatures share no run of characters, as in
    very short texts that differ.
    """
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    by_block = []
    for x in (a, b):
        block, narrow, wide = x.split(":")
        by_block.append({int(block): narrow, 2 * int(block): wide})
    return max((_alike(by_block[0][k], by_block[1][k]) for k in by_block[0].keys() & by_block[1].keys()), default=0.0)


def fingerprint_texts(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``names`` maps text columns to the names of their fingerprints, which must
    be new. Other columns and all rows stay. Null texts count as empty.
    """
    kept = [c for c in docs.columns if c not in names]
    schema = docs.select(*kept).schema
    for name in names.values():
        schema = schema.add(name, "string")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(names))):
            signed = [pa.array([fingerprint(t) for t in utf8(batch.column(c))], pa.string()) for c in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *signed], names=schema.names)

    return docs.mapInArrow(sign, schema)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """:func:`likeness` of two fingerprint columns."""

    @F.pandas_udf("double")
    def compare(a, b):
        return a.combine(b, likeness)

    return compare(a, b)
