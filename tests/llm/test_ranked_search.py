"""Ranked search against scores computed text by text."""

import math
import random
import re
from collections import Counter

import numpy as np

from civicledger.llm import ranked_search
from civicledger.llm.ranked_search import rank_texts
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        found = []
        for doc_id, count in counts:
            norm = 50 + 50 * sum(count.values()) * n_docs // max(total, 1)
            score = 0
            for term in set(terms(text)):
                holding = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 20 * norm)) if count[term] else 0
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, no_id, doc_id) in enumerate(sorted(found)[:k], 1):
            out.append((item, rank, None if no_id else doc_id, -score))
    return sorted(out, key=str)


def check(spark, docs, items, k):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = rank_texts(frame, spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_ranking(docs, items, k)


def test_equals_scores_text_by_text(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(40)]        # ties across the k-th place
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(12)]
    monkeypatch.setattr(ranked_search, "FIRST_READ", 3)
    check(spark, docs, items, 10)


def test_odd_rows(spark):
    items = [(1, "word"), (1, "same TEXT text"), (None, "quick é 🙂"), (3, None), (4, ""), (5, "--"), (6, "nowhere")]
    check(spark, ODD_TEXTS, items, 50)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert rank_texts(no_documents(spark), queries).count() == 0
    assert rank_texts(odd_documents(spark), queries.limit(0)).count() == 0
    assert rank_texts(odd_documents(spark), queries).columns == ["item_id", "rank", "doc_id", "score"]


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["a b a " * 50, "", "b", "x" * 100 + " a"])
    known = pa.array(["a", "b"], pa.large_string())
    whole = ranked_search._count(texts, known)
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 7)
    for one, other in zip(whole, ranked_search._count(texts.slice(0), known)):
        assert np.array_equal(one, other)
    assert whole[0].tolist() == [150, 0, 1, 2]
