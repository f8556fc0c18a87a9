"""Encode text with SentencePiece pieces by their best total score, and decode it again.

An Aho-Corasick automaton over all pieces reads a text once and reports every
piece that ends at each character, longest first; each report relaxes the best
score of that position. No piece has a space mark after another character, so
the best path never crosses the start of a word and is found once per distinct
word.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.runtime import parts_of, ship_code

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHE_WORDS = 300_000
CACHED_LENGTH = 64


class PieceEncoder:
    """``model`` is a SentencePiece model's content. Its normalisation is applied before encoding."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        p = self._processor = SentencePieceProcessor(model_proto=model)
        self._automaton = ahocorasick.Automaton()
        self._unknown = p.unk_id()
        self._bytes: dict[int, int] = {}
        self._text: list[bytes] = []
        lowest = 0.0
        inner_space = False
        for i in range(p.get_piece_size()):
            piece = p.id_to_piece(i)
            if p.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._text.append(bytes([int(piece[1:-1], 16)]))
            elif p.is_control(i) or p.is_unused(i) or p.is_unknown(i):
                self._text.append(" ⁇ ".encode() if p.is_unknown(i) else b"")
            else:
                self._automaton.add_word(piece, (len(piece), p.get_score(i), i))
                self._text.append(piece.replace(SPACE, " ").encode())
                lowest = min(lowest, p.get_score(i))
                inner_space |= SPACE in piece.lstrip(SPACE)
        self._automaton.make_automaton()
        self._unknown_score = lowest - UNKNOWN_PENALTY
        self._words = re.compile(".+" if inner_space else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL).findall
        self._cache: dict[str, bytes] = {}

    def best_path(self, text: str) -> list[int]:
        """Ids of the pieces of normalised ``text`` with the highest total score.

        A character that is no piece scores below every piece and becomes its
        bytes, or the unknown id if the model has no bytes. Of equal paths, the
        one whose last differing piece is longer wins.
        """
        best = [0.0]
        chosen: list[tuple[int, int]] = [(0, 0)]  # per position: length and id of the piece that ends there
        known = self._automaton

        def open_next() -> None:
            if text[len(best) - 1] in known:
                best.append(float("-inf"))
                chosen.append((1, self._unknown))
            else:
                chosen.append((1, -1))
                best.append(best[-1] + self._unknown_score)

        for last, (length, score, piece) in known.iter(text):
            while len(best) < last + 2:
                open_next()
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1] = score
                chosen[last + 1] = length, piece
        while len(best) <= len(text):
            open_next()
        ids: list[int] = []
        at = len(text)
        while at:
            length, piece = chosen[at]
            at -= length
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self._bytes.get(b, self._unknown) for b in reversed(text[at].encode())] if self._bytes else [
                    self._unknown]
        return ids[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian signed 32-bit integers; none for a null or empty text."""
        if len(self._cache) > CACHE_WORDS:
            self._cache.clear()
        cache = self._cache
        ids = []
        for word in self._words(self._processor.normalize(text)) if text else ():
            found = cache.get(word)
            if found is None:
                found = array("i", self.best_path(word)).tobytes()
                if len(word) <= CACHED_LENGTH:
                    cache[word] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join(map(self._text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``piece_ids`` and their text ``decoded`` for every whole text; none and '' for a null or empty one.

    Repeated rows and null ids pass through; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for part in parts_of(batches):
            encoded = [encoder.encode(text) for text in part.column(1).to_pylist()]
            ids = np.frombuffer(b"".join(encoded), np.int32)
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded])
            texts = [encoder.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                pa.array(texts, pa.string())], ["doc_id", "piece_ids", "decoded"])

    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(encode, "doc_id long, piece_ids array<int>, decoded string")
