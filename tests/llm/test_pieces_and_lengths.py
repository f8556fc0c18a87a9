"""Best paths against trying every split, round trips, and running sums against plain counting."""

import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civicledger.llm.lengths import context_totals, length_histogram, length_quantile
from civicledger.llm.pieces import PieceEncoder, encode_pieces
from civicledger.llm.tokens import read_definition
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents


def model_bytes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_best_path_has_the_best_total():
    """Every way to split a text is tried, whole texts at a time."""
    model = SentencePieceProcessor(model_proto=model_bytes())
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(3 + 256, model.get_piece_size())}
    encoder = PieceEncoder(model_bytes())
    unknown = min(scores.values()) - 10

    def total(ids):
        out = 0.0
        for i in ids:
            if model.is_byte(i):
                first = int(model.id_to_piece(i)[1:-1], 16)  # only a character's first byte counts
                out += unknown if first < 0x80 or first >= 0xC0 else 0
            else:
                out += model.get_score(i)
        return out

    rng = random.Random(7)
    texts = ["The quick  brown fox, the lazy dog.", " \n漢字🙂 a", "   "]
    texts += [" ".join("".join(rng.choices("etaoinshrdluéß漢🙂", k=rng.randrange(1, 12))) for _ in range(6))
              for _ in range(100)]
    for text in texts:
        marked = "▁" + text.replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[start] + scores.get(marked[start:end], unknown if end - start == 1 else -1e18)
                            for start in range(end)))
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert total(ids) == best[-1] and encoder.decode(ids) == text


def test_pieces_round_trip(spark):
    rows = encode_pieces(odd_documents(spark), model_bytes()).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in ODD_TEXTS}
    assert all(bool(r.piece_ids) == bool(r.decoded) for r in rows)
    assert encode_pieces(no_documents(spark), model_bytes()).count() == 0


def test_totals_at_every_limit(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    lengths = [len(Tokenizer.from_file(path).encode(t or "").ids) for _, t in ODD_TEXTS]
    totals = context_totals(length_histogram(odd_documents(spark), read_definition(path)))
    rows = {r.length: r for r in totals.collect()}
    assert set(rows) == set(lengths) and max(lengths) > 4096
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit)
        assert r.documents_within == sum(n <= limit for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= limit)
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert r.tokens_longer == sum(n for n in lengths if n > limit)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
    assert length_quantile(totals, 0.5) == sorted(lengths)[len(lengths) // 2 - 1]
    assert context_totals(length_histogram(no_documents(spark), read_definition(path))).count() == 0
