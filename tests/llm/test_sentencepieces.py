"""Ids and decoded texts equal the sentencepiece library's, and pieces name the source bytes they stand for.

Besides the stored model, copies of it with other normalisation settings are used: the
library's own compiled Unicode map, trimming of spaces, and no leading space.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import sentencepiece

from tablesmith.llm.sentencepieces import PieceCodec, decode_ids, default_model, encode_texts
from tablesmith.llm.text import text_batches

from .samples import DOCUMENTS, prose

PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "ﬁ", "①", "Ｈ", "▁", "漢", "𝒳", "é", "가", "the", "ing ", "<s>", "\x00", "½", "…", "​", "　", "ｶﾞ"]


def _with_normalizer(settings: bytes) -> bytes:
    """The stored model with further normalizer settings, which override its own."""
    size, length = len(settings), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    with open(default_model(), "rb") as f:
        return f.read() + b"\x1a" + length + bytes([size]) + settings


def _models():
    unicode_map = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    return {"stored": b"", "map and trimming": unicode_map + b"\x20\x01", "map": unicode_map + b"\x20\x00", "no prefix": b"\x18\x00"}


@pytest.mark.parametrize("name", ["stored", "map and trimming", "map", "no prefix"])
def test_codec_equals_the_library(name):
    model = _with_normalizer(_models()[name])
    codec, library = PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(1)
    texts = ["", " ", "▁", *("".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 30))) for _ in range(2000)), prose(3000, 1), "x" * 50_000]
    for first, data, offsets in text_batches(pa.array(texts), 3000):
        ids, bounds, starts, ends = codec.encode(data, offsets)
        decoded = codec.decode(ids, bounds)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            want = library.encode(texts[first + i], add_eos=True)
            assert ids[a:b].tolist() == want and decoded[i] == library.decode(want)
            assert (starts[a:b] <= ends[a:b]).all() and (starts[a + 1 : b] >= starts[a : b - 1]).all()


def test_pieces_name_their_source():
    codec = PieceCodec(_with_normalizer(_models()["map and trimming"]))
    text = "  The ﬁne ①  Ｈouse "
    ((_, data, offsets),) = text_batches(pa.array([text]))
    ids, _, starts, ends = codec.encode(data, offsets)
    source = text.encode()
    named = [(codec.library.id_to_piece(int(i)), source[a:b].decode()) for i, a, b in zip(ids, starts, ends)]
    assert named == [("▁The", "The"), ("▁fine", " ﬁne"), ("▁", " "), ("1", "①"), ("▁House", "  Ｈouse"), ("</s>", "")]


def test_source_places_tile_the_text(spark):
    texts = [None, "", "plain words", "𝒳 é▁ ☃☃", prose(500, 3)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, "x", None, None, None)] * 2, DOCUMENTS)
    encoded = encode_texts(docs.selectExpr("*", "1 as ids", "2 as starts"))
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for r in encoded.where("doc_id is not null").collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_eos=True)
        whole, at = text.encode(), 0
        for a, b in zip(r.starts, r.ends):
            assert a <= at <= b or (a, b) == (at, at)
            at = max(at, b)
            whole[a:b].decode()
        assert at == len(whole)
    back = sorted((r.doc_id is None, r.doc_id, r.text) for r in decode_ids(encoded).collect())
    assert back == [(False, 0, ""), (False, 1, ""), (False, 2, "plain words"), (False, 3, "𝒳 é  ☃☃"), (False, 4, texts[4]), (True, None, "x"), (True, None, "x")]
    assert encode_texts(docs.limit(0)).count() == 0 and decode_ids(encoded.limit(0)).count() == 0
