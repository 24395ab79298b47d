"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Each is the majority vote of that bit in the hashes
of the text's word shingles, so texts that share most shingles get fingerprints
that differ in few bits.

To find all fingerprints within a bit distance, each is embedded as a point: its
bits are cut into segments, and the point holds the number of ones in each
segment. One differing bit moves a point by one step along one axis, so the
Manhattan distance of two points is a lower bound of the fingerprints' bit
distance. Points lie on a grid, and two points that are ``2 r`` steps apart share
a grid cell within ``r`` steps of both. Each fingerprint is listed in all cells
within ``r`` steps; fingerprints that meet in a cell are compared bit by bit.

Equal fingerprints are merged before the join, so groups of copies of any size
cost one row. Documents are grouped by the connected components of the links.

All joins are sort-merge joins. Fingerprints take little space in a file, but a
fingerprint is in dozens of cells, so a broadcast that the file's size suggests
would fill the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.texts import slices, utf8
from schoolpulse.operators.components import connected_components, cut_lineage

HASH_SEED = 42
BITS = 64


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer.

    A-Z count as lower case. Shingles are runs of ``shingle_words`` words joined
    by one space, repeats included; a shorter text is one shingle, and a text
    without words has fingerprint zero. A bit is 1 if it is set in over half of
    the shingles' XXH64 hashes.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
    votes, total = np.zeros(BITS, np.int64), len(ends)
    for i in range(0, total, 1 << 16):  # bounds the memory of a very long text
        shingles = [joined[a:b] for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])]
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every whole text; null counts as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            signed = [simhash(text, shingle_words) for text in utf8(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(signed, pa.int64())],
                                  names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, fingerprint long")


def nearby_cells(fingerprint: Column, segments: int, steps: int) -> Column:
    """The grid cells within ``steps`` steps of a fingerprint's point, as an array of longs."""
    width = BITS // segments
    field = width.bit_length()  # bits that hold a count of 0 to width
    if segments * field > 63 or segments * width != BITS:
        raise ValueError(f"{segments} segments don't fit a grid cell's number")
    counts = [F.bit_count(F.shiftrightunsigned(fingerprint, width * i).bitwiseAND(F.lit((1 << width) - 1)))
              .cast("long") for i in range(segments)]
    point = sum((F.shiftleft(c, field * i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    cells = F.array(point)
    for _ in range(steps):
        moves = F.array(*[F.lit(sign * (1 << field * i)) for i in range(segments) for sign in (1, -1)])
        reached = F.flatten(F.transform(cells, lambda c: F.transform(moves, lambda m: c + m)))
        cells = F.array_distinct(F.concat(cells, reached))
    return cells


def linked_fingerprints(prints: DataFrame, max_bits: int, segments: int = 16) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``fingerprint`` values that differ in ``max_bits`` bits or fewer."""
    cells = prints.select("fingerprint", F.explode(
        nearby_cells(F.col("fingerprint"), segments, (max_bits + 1) // 2)).alias("cell"))
    a, b = cells.withColumnRenamed("fingerprint", "a"), cells.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return a.join(b.hint("merge"), "cell").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Fingerprints are linked if they differ in ``max_bits`` bits or fewer.
    Returns ``doc_id, fingerprint, component_id`` for every row of ``docs``:
    the fingerprint as 16 hexadecimal digits, and the smallest ``doc_id`` of the
    group. Null and empty texts have fingerprint zero and are linked like any
    other. A group all of whose ``doc_id`` are null has a null ``component_id``.
    """
    signed = cut_lineage(fingerprints(docs, shingle_words))
    prints = cut_lineage(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = linked_fingerprints(prints, max_bits)
    edges = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key"))
    groups = connected_components(edges).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(first.hint("merge"), "component").select("fingerprint", "component_id")
    return signed.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document and stay or go together. Rows
    without ``doc_id`` can't be told apart and stay.
    """
    others = near_duplicates(docs, shingle_words, max_bits).where(F.col("doc_id") != F.col("component_id"))
    others = others.select(F.col("doc_id").alias("other_id")).distinct()
    return docs.join(others.hint("merge"), docs["doc_id"] == others["other_id"], "left_anti")
