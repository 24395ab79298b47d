"""SentencePiece encoding that keeps the source position of every piece, and decoding.

The text is normalised here, not by the tokenizer library: at each position the
longest prefix found in the model's compiled character map is replaced, and the
source position of every output byte is recorded. The library then splits the
normalised text into pieces, and each piece is projected back to its bytes in
the original text.

In most models no piece reaches over the start of a word. A text then splits
into words that are encoded on their own, and a word that was seen before needs
no second encoding.
"""

from __future__ import annotations

import functools
import re
import struct
import sys
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from schoolpulse.llm.texts import slices

#: How pieces write a space.
SPACE = "▁"
WORD = re.compile(r" *[^ ]+| +")
#: Bytes of words and their pieces that a task remembers; then it starts anew.
REMEMBERED_BYTES = 1 << 25


class CharacterMap:
    """A compiled character map: a double-array trie of prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        (size,) = struct.unpack_from("<I", compiled) if compiled else (0,)
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[start:]``."""
        if not self.units:
            return None
        found, node = None, self._children(0, self.units[0])
        for at in range(start, len(text)):
            node ^= text[at]
            unit = self.units[node]
            if unit & 0x800000FF != text[at]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = at + 1 - start, self.replacements[value : self.replacements.index(b"\0", value)]
        return found

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


class Codec:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.by_word = self.rules.escape_whitespaces and not proto.trainer_spec.treat_whitespace_as_suffix and not any(
            p.type == kinds.USER_DEFINED or SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace(SPACE, " ").encode())
                                 for p in proto.pieces], np.int64)
        self.words: dict[str, bytes] = {}
        self.remembered_bytes = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and the source byte of each of its bytes and of its end.

        Without the latter, each byte comes from the one before it in the source.
        """
        if not text:
            return "", np.zeros(1, np.int64)
        rules = self.rules
        if not self.map.units and SPACE not in text and rules.add_dummy_prefix and not rules.remove_extra_whitespaces:
            return " " + text, None
        source, out, origin, at = text.encode(), bytearray(), [], 0
        trim, after_space = rules.remove_extra_whitespaces, True
        while at < len(source):
            length, new = self.map.longest(source, at) or (0, b"")
            if not length:
                length = 1 + sum(source[at] >= first for first in (0xC0, 0xE0, 0xF0))
                new = source[at : at + length]
            if trim and after_space:
                new = new.lstrip(b" ")
            after_space = new.endswith(b" ") if new else after_space
            new = new.replace(SPACE.encode(), b" ")
            out += new
            origin += [at] * len(new)
            at += length
        end = len(source)
        while trim and out.endswith(b" "):
            out.pop()
            end = origin.pop()
        if rules.add_dummy_prefix and out:
            out, origin = b" " + out, [origin[0], *origin]
        return out.decode(), np.array([*origin, end], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text's pieces and the end id, and the source byte at which each starts."""
        plain, origin = self.normalise(text)
        words = WORD.findall(plain) if self.by_word else [plain]
        if self.remembered_bytes > REMEMBERED_BYTES:
            self.words.clear()
            self.remembered_bytes = 0
        new = list({w for w in words if w not in self.words})
        pieces = [array("i", ids).tobytes() for ids in self.splitter.encode(new, num_threads=1)]
        self.words.update(zip(new, pieces))
        self.remembered_bytes += sum(map(sys.getsizeof, new)) + sum(map(sys.getsizeof, pieces))
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
        lengths = self.lengths[ids]
        if (ids == self.splitter.unk_id()).any():  # stands for a text of any length
            pieces = [p for word in words for p in self.splitter.encode(word, out_type=str)]
            lengths = np.array([len(p.replace(SPACE, " ").encode()) for p in pieces], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        starts = np.maximum(starts - 1, 0) if origin is None else origin[starts]
        return np.append(ids, np.int32(self.splitter.eos_id())), starts


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    """A task's codec, which later tasks of the same process use again."""
    return Codec(model)


def read_model(path: str) -> bytes:
    """A model file, read where the job is started and sent to the tasks; it is a few MB at most."""
    with open(path, "rb") as file:
        return file.read()


def token_counter(model: bytes) -> Callable[[str], int]:
    """A function that counts a text's tokens, without the end id; tasks can use it."""
    return lambda text: len(_codec(model).decoder.encode(text))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every whole text.

    Returns ``doc_id, ids, starts`` for each row. ``ids`` ends with the end id.
    ``starts[i]`` is the byte of the text's UTF-8 form at which piece ``i``
    starts; it reaches to the start of the next. A null text is encoded as an
    empty one: the end id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in slices(batches, "text", 1 << 22):
            found = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = pa.array(np.cumsum([0, *(len(ids) for ids, _ in found)]), pa.int32())
            ids, starts = (np.concatenate(x).astype(np.int32) for x in zip(*found))
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids)),
                                   pa.ListArray.from_arrays(ends, pa.array(starts))],
                                  names=["doc_id", "ids", "starts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to the columns of ``encoded``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _codec(model).decoder
        for batch in slices(batches, "ids", 1 << 22):
            texts = [decoder.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "text"])

    kept = encoded.drop("text")
    return kept.mapInArrow(decode, StructType([*kept.schema, StructField("text", StringType())]))
