"""Encoding, token files and packing against plain use of the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicledger.llm.packing import pack_documents, pack_lengths
from civicledger.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from civicledger.llm.tokens import TextEncoder, encoder_for, read_definition
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path_of(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, text):
    return Tokenizer.from_file(path_of(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from("ab'sT. \n\n  \t\r \x1ćé1ΣΑ漢ÉñßµºŸ×$#_-<|"), max_size=40))
def test_word_by_word_equals_whole_text(name, text):
    encoder = encoder_for(read_definition(path_of(name)))
    reference = _reference(name)
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == reference.encode(
        text, add_special_tokens=False).ids


def test_texts_with_zero_bytes_and_texts_of_many_batches(monkeypatch):
    monkeypatch.setattr("civicledger.llm.tokens.CHARACTERS_AT_ONCE", 50)
    texts = ["a \0b c", "\0a \0\0", None, "", *(f"word{i} Élan{i % 7},\nnext#{i}" for i in range(200)), "x" * 300, "x" * 300 + " y"]
    for name in FILES:
        encoder = TextEncoder(read_definition(path_of(name)), cached_words=100)
        expected = [_reference(name).encode(t or "", add_special_tokens=False).ids for t in texts]
        for _ in range(2):
            assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_each_new_word_is_merged_without_splitting_texts_again():
    """Splitting and aligning take longer than merging, so words of letters, digits and marks must not go through them."""
    encoder = TextEncoder(read_definition(path_of("byte_bpe_50k.json")))
    asked = []
    encoder._encode = lambda texts: asked.extend(texts) or [b""] * len(texts)
    encoder._encode_words = encoder._encode
    encoder.encode(["first second, third#\nÉté 12 a-b", "first other"])
    assert asked == ["first"]


_loaded = {}


def _reference(name):
    if name not in _loaded:
        _loaded[name] = Tokenizer.from_file(path_of(name))
    return _loaded[name]


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_block_round_trip(ranks):
    values = np.array(ranks, "<u4")
    control, data = encode_block(values)
    assert len(control) == -(-len(ranks) // 4)
    assert decode_block(control, data, len(ranks)).tolist() == ranks


def test_token_files_round_trip(spark, tmp_path):
    write_token_files(odd_documents(spark), str(tmp_path / "t"), read_definition(path_of(FILES[0])), end_id=1)
    rows = read_token_files(spark, str(tmp_path / "t")).collect()
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows}
    assert got == {i: plain_ids(FILES[0], t) + [1] for i, t in ODD_TEXTS}
    start = 0
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        assert (r.start, r.n_tokens) == (start, len(got[r.doc_id]))
        start += r.n_tokens


def test_token_files_of_nothing(spark, tmp_path):
    write_token_files(no_documents(spark), str(tmp_path / "t"), read_definition(path_of(FILES[0])), end_id=1)
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_packed_pieces_restore_documents(spark):
    rows = pack_documents(odd_documents(spark), read_definition(path_of(FILES[1])), 64, end_id=0).collect()
    docs = {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = docs.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.token_ids) // 4)
        ids += np.frombuffer(r.token_ids, "<u4").tolist()
    assert docs == {i: plain_ids(FILES[1], t) + [0] for i, t in ODD_TEXTS}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(no_documents(spark), read_definition(path_of(FILES[1]))).count() == 0


@given(st.lists(st.integers(0, 5000), max_size=60))
def test_packing_leaves_no_room(lengths):
    filled = {}
    placed = [0] * len(lengths)
    for doc, start, take, sequence, offset in pack_lengths(lengths, 1024):
        assert take > 0 and start == placed[doc] and offset == filled.get(sequence, 0)
        placed[doc] += take
        filled[sequence] = offset + take
    assert placed == lengths
    assert all(n == 1024 or n & (n - 1) == 0 for n in filled.values()) and max(filled.values(), default=0) <= 1024


def test_packing_balances_cost():
    rng = np.random.default_rng(1)
    lengths = rng.integers(20, 600, 4000).tolist()
    cost = {}
    for _, _, take, sequence, _ in pack_lengths(lengths, 1024):
        cost[sequence] = cost.get(sequence, 0) + take + take * take / 1024
    full = [c for c in cost.values() if c > 1024]
    assert np.std(full) / np.mean(full) < 0.06


def test_every_row_of_a_large_partition_counts(spark, tmp_path):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('text ', id) as text").coalesce(1)
    write_token_files(docs, str(tmp_path / "t"), read_definition(path_of(FILES[0])), end_id=1)
    assert read_token_files(spark, str(tmp_path / "t")).select("doc_id").distinct().count() == 5000
    packed = pack_documents(docs, read_definition(path_of(FILES[1])))
    assert packed.select("doc_id").distinct().count() == 5000
