"""Pack documents into training sequences of nearly equal attention cost, without padding.

Attention over a document of n tokens costs ``n`` (projections) plus a share
of ``n * n`` (scores). Within a window of about a million tokens, documents
are taken from the longest to the shortest, and each goes to the sequence that
has cost least so far and still has room; what doesn't fit there goes on to
the next such sequence. The window's sequences hold exactly its tokens: as
many full ones as possible, and the rest in sequences whose lengths are
powers of two, which batches take without padding.

Windows lie within the input's partitions, so nothing is shuffled and a lost
task is simply run again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.runtime import parts_of, ship_code
from civicledger.llm.tokens import CACHE_WORDS, encoder_for

WINDOW_TOKENS = 1 << 20
TOKEN_COST = 1.0
PAIR_COST = 1.0 / 1024

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "token_ids binary")


def sequence_rooms(tokens: int, sequence_length: int) -> list[int]:
    """Lengths of the sequences that hold ``tokens`` exactly: full ones, then powers of two."""
    rest = tokens % sequence_length
    return [sequence_length] * (tokens // sequence_length) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_lengths(lengths: list[int], sequence_length: int, token_cost: float = TOKEN_COST,
                 pair_cost: float = PAIR_COST) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``lengths`` tokens; returns (document, start, length, sequence, offset) per piece.

    Ties go to the earlier document and the earlier sequence. Documents
    without tokens get no piece.
    """
    rooms = sequence_rooms(sum(lengths), sequence_length)
    filled = [0] * len(rooms)
    open_sequences = [(0.0, s) for s in range(len(rooms))]
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            cost, s = open_sequences[0]
            take = min(lengths[doc] - start, rooms[s] - filled[s])
            pieces.append((doc, start, take, s, filled[s]))
            filled[s] += take
            start += take
            if filled[s] < rooms[s]:
                heapq.heapreplace(open_sequences, (cost + token_cost * take + pair_cost * take * take, s))
            else:
                heapq.heappop(open_sequences)
    return pieces


def pack_documents(docs: DataFrame, definition: str, sequence_length: int = 1024, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", cached_words: int = CACHE_WORDS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its token ids.

    A document is its text's ids followed by ``end_id``, so an empty or null
    text is one token long. Every token lies in exactly one piece, and each
    sequence is filled from offset 0 without gaps. Repeated rows, and rows
    with a null id, are documents of their own. Other columns are ignored; an
    empty table gives no rows. ``token_ids`` holds little-endian unsigned
    32-bit integers. Python workers stay, with their ``cached_words``, for as
    long as later stages run; a job with more to do needs a smaller number.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition, cached_words)
        next_sequence = TaskContext.get().partitionId() << 40
        ids: list = []
        encoded: list[bytes] = []
        tokens = 0

        def window() -> pa.RecordBatch:
            nonlocal next_sequence
            lengths = [len(e) // 4 for e in encoded]
            pieces = pack_lengths(lengths, sequence_length)
            docs_, starts, takes, sequences, offsets = zip(*pieces)
            out = pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d in docs_], pa.int64()), pa.array(starts, pa.int64()),
                pa.array(takes, pa.int64()), pa.array([lengths[d] for d in docs_], pa.int64()),
                pa.array([next_sequence + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64()),
                pa.array([encoded[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
            ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
            next_sequence += max(sequences) + 1
            return out

        for part in parts_of(batches):
            for doc_id, e in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                ids.append(doc_id)
                encoded.append(e + end)
                tokens += len(e) // 4 + 1
                if tokens >= WINDOW_TOKENS:
                    yield window()
                    ids, encoded, tokens = [], [], 0
        if ids:
            yield window()

    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(pack, SCHEMA)
