"""Encode texts with a SentencePiece model of merge type, and decode them again.

Such a model merges the two neighbours whose union has the best score until no
two make a piece. A row of pieces is what this gives if, and only if, it is so
for each two neighbours in it, and each prefix of a text has one last piece. So a
text is read once, from left to right: an automaton names the pieces that end at
each character, and the one that is compatible with the last piece of the prefix
before it is stored. The ids are then read off backwards. The time grows with
the length of a text, however long its words are.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from kelp.llm.words import slices

SPACE = "▁"  # stands for a space in pieces
KNOWN_WORDS = 200_000  # kept by each Python worker; beyond it, words are encoded anew
KNOWN_PAIRS = 500_000

_WORDS = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]+|{SPACE}*$)")
_encoders: dict[int, PieceEncoder] = {}


class Merges(dict):
    """Knows which piece can follow which: a dictionary from ``before * width + piece``
    to whether both stay as they are side by side. Piece 0 stands for the start of a text."""

    def __init__(self, score: dict[str, float], piece: dict[int, str]):
        self.score, self.piece = score, {0: "", **piece}
        self.width = max(self.piece) + 1

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, merged step by step: best score first, then leftmost."""
        parts = list(text)
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = self.score.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at: at + 2] = [parts[at] + parts[at + 1]]

    def __missing__(self, pair: int) -> bool:
        row = [text for text in map(self.piece.__getitem__, divmod(pair, self.width)) if text]
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        fits = self[pair] = self.merged("".join(row)) == row
        return fits


class PieceEncoder(dict):
    """Encodes texts; as a dictionary, it holds the ids of the words met so far.

    Takes models without text normalisation and without pieces that hold a space
    behind another character; raises ValueError for others.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        pieces = {i: p for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        spec = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or spec.precompiled_charsmap or spec.remove_extra_whitespaces
                or not (spec.add_dummy_prefix and spec.escape_whitespaces and proto.trainer_spec.byte_fallback) or 0 in pieces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
                or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in pieces.values())):
            raise ValueError("not a plain merge model with byte fallback")
        self.merges = Merges({p.piece: p.score for p in pieces.values()}, {i: p.piece for i, p in pieces.items()})
        self.letters = {p.piece for p in pieces.values() if len(p.piece) == 1}
        self.byte = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.automaton = ahocorasick.Automaton()
        for i, p in pieces.items():
            self.automaton.add_word(p.piece, (i, len(p.piece)))
        self.automaton.make_automaton()

    def _encode_known(self, text: str) -> list[int]:
        """The ids of a text whose characters are all pieces."""
        fits, width = self.merges, self.merges.width
        last = [0] + [-1] * len(text)  # piece of each prefix, -1 before it is found
        size = last.copy()
        for end, (piece, length) in self.automaton.iter(text):
            if last[end + 1] < 0 <= last[end + 1 - length] and fits[last[end + 1 - length] * width + piece]:
                last[end + 1], size[end + 1] = piece, length
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= size[end]
        return ids[::-1]

    def __missing__(self, word: str) -> tuple[int, ...]:
        text = SPACE + word
        if self.letters.issuperset(text):
            ids = self._encode_known(text)
        else:  # other characters merge with nothing
            ids = []
            for known, part in groupby(text, self.letters.__contains__):
                part = "".join(part)
                ids += self._encode_known(part) if known else [self.byte[b] for b in part.encode()]
        ids = tuple(ids)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, as the library gives them."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        plain = SPACE * 2 not in text and text[-1] != SPACE
        words = text[1:].split(SPACE) if plain else _WORDS.findall(text)
        return list(chain.from_iterable(map(self.__getitem__, words)))


def _encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder, which keeps its words from task to task."""
    key = zlib.crc32(model)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_pieces(docs: DataFrame, model: bytes, end: bool = True, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text).

    ``model`` is the content of a model file. ``end`` adds the model's end id, and
    ``decoded`` a column ``text`` with what the library decodes the ids to. A null
    text counts as empty. Repeated rows stay, other columns are left out.
    """
    last = [SentencePieceProcessor(model_proto=model).eos_id()] if end else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = _encoder(model), SentencePieceProcessor(model_proto=model)
        for batch in slices(batches):
            every, ends, texts = array("i"), [0], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "") + last
                every.extend(ids)
                ends.append(len(every))
                if decoded:
                    texts.append(library.decode(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(every, np.int32)))
            columns = {"doc_id": batch.column("doc_id"), "ids": lists} | ({"text": pa.array(texts, pa.string())} if decoded else {})
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>" + (", text string" if decoded else ""))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) for each row of ``encoded`` (doc_id, ids), by the library. Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            text = [library.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(text, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")
