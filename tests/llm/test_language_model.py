"""Likelihoods against summing over all state paths, base scores by definition, and gains on held-out text."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicledger.llm import language_model
from civicledger.llm.language_model import HiddenMarkovModel, score_texts
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents


def some_model(states=3, symbols=5):
    rng = np.random.default_rng(1)
    emit = rng.random((symbols, states))
    follow = rng.random((states, states))
    return HiddenMarkovModel(np.full(states, 1 / states), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def path_weights(model, text):
    for path in itertools.product(range(len(model.start)), repeat=len(text)):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for a, b, s in zip(path, path[1:], text[1:]):
            p *= model.follow[a, b] * model.emit[s, b]
        yield path, p


@pytest.mark.parametrize("segment", [1, 2, 64])
def test_likelihood_and_counts_sum_over_all_paths(monkeypatch, segment):
    monkeypatch.setattr(language_model, "SEGMENT", segment)
    monkeypatch.setattr(language_model, "SYMBOLS_AT_ONCE", 3)
    model = some_model()
    texts = [[0, 1, 4, 2], [3], [2, 2, 1, 0, 4, 3, 1], [1, 0]]
    got = model.log10_likelihood(np.concatenate(texts), np.array([len(t) for t in texts]))
    emissions, moves, starts = np.zeros((5, 3)), np.zeros((3, 3)), np.zeros(3)
    for text, score in zip(texts, got):
        total = sum(p for _, p in path_weights(model, text))
        assert math.isclose(score, math.log10(total), rel_tol=1e-9)
        for path, p in path_weights(model, text):
            starts[path[0]] += p / total
            for s, k in zip(text, path):
                emissions[s, k] += p / total
            for a, b in zip(path, path[1:]):
                moves[a, b] += p / total
    counted = model.expected_counts([np.array(t) for t in texts])
    for found, expected in zip(counted, (starts, moves, emissions)):
        assert np.allclose(found, expected, atol=1e-4)


def test_base_scores_by_definition(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    rows = score_texts(odd_documents(spark), F.col("doc_id") % 3 == 1).collect()
    words = {i: (t or "").encode().lower().split() + [b""] for i, t in ODD_TEXTS}
    train = Counter(w for i, ws in words.items() if i is None or i % 3 != 1 for w in ws)
    norm = math.log10(sum(train.values()) + 0.5 * (len(train) + 1))
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in train for w in ws), sum(train.values()))
        assert math.isclose(r.base_score, sum(math.log10(train[w] + 0.5) - norm for w in ws), rel_tol=1e-9)
        assert r.held_out == (r.doc_id is not None and r.doc_id % 3 == 1) and r.score < 0
    assert score_texts(no_documents(spark), F.lit(None).cast("boolean")).count() == 0


def test_states_help_on_held_out_text(spark):
    """Two made-up languages: what a text began with tells what follows."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{int(rng.expovariate(0.05))}" for _ in range(60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") % 7 == 0).where("held_out").agg(
        F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert got[0] - got[1] > 0.2 * got[2]
