"""Ids, source spans and decoded texts, against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import string
import sys

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from schoolpulse.llm.sentencepiece_codec import Codec, decode_documents, encode_documents, read_model
from schoolpulse.llm.texts import slices
from tests.llm.frames import documents, prose

TEXTS = ["", " ", "   ", "Hello world", "  two  spaces\n\tand lines \r\n ", "é ü ß ñ \U0001f600 日本語 \x00\x01", "▁a ▁▁b▁", "x" * 5000,
         "from " * 3000, prose(1, 20000), " a", "a ", "Ⅷ ﬁ ＡＢＣ ｶﾞ １２\u3000x e\u0301 ½ \u200bz", "<s> </s> <unk> <0x41>", None]


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_table_matches_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = documents(spark, TEXTS + TEXTS[3:5]).selectExpr("*", "1 AS ids")
    out = {r["doc_id"]: r for r in decode_documents(encode_documents(docs, model), model).collect()}
    for i, text in enumerate(TEXTS + TEXTS[3:5]):
        ids = library.encode(text or "", add_eos=True)
        assert out[i]["ids"] == ids and out[i]["text"] == library.decode(ids)
        source, starts = (text or "").encode(), out[i]["starts"]
        assert len(starts) == len(ids) and starts == sorted(starts) and starts[-1] == len(source)
        for piece, a, b in zip(map(library.id_to_piece, ids), starts, starts[1:]):
            if not library.is_byte(library.piece_to_id(piece)):
                assert source[a:b].decode().replace("▁", " ").strip(" ") == piece.replace("▁", " ").strip(" ")
    assert encode_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("trim", [True, False])
def test_character_map_matches_library(model, rule, trim):
    """The same pieces with the library's own compiled character maps."""
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=False, remove_extra_whitespaces=trim)
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    own = sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto())
    proto.normalizer_spec.CopyFrom(own.normalizer_spec)
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = trim
    proto.normalizer_spec.escape_whitespaces = True
    codec = Codec(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in filter(None, TEXTS):
        ids, starts = codec.encode(text[:20000])
        assert ids.tolist() == library.encode(text[:20000], add_eos=True), text[:40]
        assert len(starts) == len(ids) and (starts[1:] >= starts[:-1]).all()


def test_long_words_do_not_fill_memory(model):
    """A task that meets ever new, long words keeps few of them, and still encodes as the library does."""
    codec, library, letters = Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model), random.Random(1)
    for _ in range(150):
        text = " ".join("".join(letters.choices(string.ascii_lowercase, k=200)) for _ in range(500))
        ids, _ = codec.encode(text)
        kept = sum(sys.getsizeof(word) + sys.getsizeof(pieces) for word, pieces in codec.words.items())
        assert kept < 40_000_000
    assert ids.tolist() == library.encode(text, add_eos=True)


def test_slices_of_number_lists():
    """Lists are cut by their bytes; a null one has none, and a long one is a slice of its own."""
    batch = pa.record_batch([pa.array([[1, 2], None, [3], [4] * 9, []], pa.list_(pa.int32()))], names=["ids"])
    assert [part.column("ids").to_pylist() for part in slices(iter([batch]), "ids", 12)] == [
        [[1, 2], None, [3]], [[4] * 9], [[]]]
