"""SentencePiece ids against the library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from kelp.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_ids_are_those_of_the_library(model):
    encoder, library, r = pieces.PieceEncoder(model), SentencePieceProcessor(model_proto=model), random.Random(5)
    known = [text for text in encoder.merges.piece.values() if text]
    texts = ["", " ", "a", " " * 50, "</s> <s> <0x41> <unk>", "a\0b\r\n\t c", "▁a ▁", "日本 🦊🦊x ", "x" * 5000, "é " * 900]
    for _ in range(3000):
        texts.append("".join(r.choice(known) for _ in range(r.randint(1, 7))).replace(pieces.SPACE, " "))
        texts.append("".join(r.choice("the in aing🦊tion re\n  ") for _ in range(r.randint(1, 60))))
        texts.append(" " * r.randint(0, 40) + r.choice(known) + " " * r.randint(0, 20))
    for text in texts:
        assert encoder.encode(text) == library.encode(text), text


def test_forgetting_words_changes_nothing(model, monkeypatch):
    text = " ".join("".join(random.Random(k).choices("aeinst", k=6)) for k in range(200))
    whole = pieces.PieceEncoder(model).encode(text)
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 3)
    monkeypatch.setattr(pieces, "KNOWN_PAIRS", 3)
    assert pieces.PieceEncoder(model).encode(text) == whole


def test_tables(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = [(1, "some text  here ", 7), (1, "some text  here ", 7), (2, None, 7), (None, "", 7), (3, "日本🦊\n" * 2000, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    got = pieces.encode_pieces(docs, model, decoded=True).collect()
    again = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(map(tuple, again), key=repr)
    want = [(i, [*library.encode(text or ""), 2]) for i, text, _ in rows]
    assert sorted(((r.doc_id, r.ids, r.text) for r in got), key=repr) == sorted(((i, ids, library.decode(ids)) for i, ids in want), key=repr)
    assert pieces.decode_pieces(pieces.encode_pieces(docs.where("false"), model), model).collect() == []


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        pieces.PieceEncoder(b"")
