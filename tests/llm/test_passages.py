"""Planted passages are found where they lie, changed or not; chains and alignments against brute force."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from civicledger.llm.passages import SHINGLE, SKIP_COST, align, chains, remove_passages, repeated_passages, seeds
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n)]


@given(st.sets(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=25))
def test_best_chain(points):
    points = sorted(points)
    best = []
    for i, (x, y) in enumerate(points):
        best.append(SHINGLE + max([0.0, *(best[j] - SKIP_COST * (x - a + y - b)
                                          for j, (a, b) in enumerate(points[:i]) if a < x and b < y)]))
    found = chains(*map(list, zip(*points)))
    assert sorted(i for c in found for i in c) == list(range(len(points)))

    def worth(chain):
        skipped = sum(points[b][k] - points[a][k] for a, b in zip(chain, chain[1:]) for k in (0, 1))
        return SHINGLE * len(chain) - SKIP_COST * skipped

    assert all(points[a][0] < points[b][0] and points[a][1] < points[b][1] for c in found for a, b in zip(c, c[1:]))
    if max(max(p) for p in points) <= 30:  # nothing is cut
        assert abs(max(map(worth, found)) - max(best)) < 1e-9


def test_seeds_do_not_depend_on_the_texts_beside():
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, 2**16, n).astype("<u2") for n in (20, 21, 33, 150, 64)] + [np.full(90, 7, "<u2")]
    ends = np.cumsum([len(t) for t in texts])
    together = sorted(zip(*(column.tolist() for column in seeds(np.concatenate(texts), ends))))
    alone = []
    for text, end in zip(texts, ends):
        hashes, places, long = seeds(text, np.array([len(text)]))
        alone += zip(hashes.tolist(), (places + end - len(text)).tolist(), long.tolist())
    assert together == sorted(alone)


def test_alignment_follows_insertions():
    a = np.arange(100)
    b = np.concatenate([a[:40], [900, 901, 902], a[40:70], a[72:]])
    same = align(a, b, np.array([5, 30, 50, 80]), np.array([5, 30, 53, 81]))
    assert same.sum() == 98 and not same[70:72].any()


def test_planted_passages(spark):
    rng = random.Random(9)
    passage, other = words(rng, 80), words(rng, 60)
    changed = [w if i % 11 else "new" for i, w in enumerate(passage)]
    del changed[40:42]
    docs = [(i, words(rng, 200)) for i in range(40)]
    for i in (3, 8, 20):
        docs[i][1][50:50] = passage
    docs[30][1][10:10] = changed
    docs[12][1][0:0] = other
    docs[13][1].extend(w.upper() for w in other)
    docs[15][1][20:20] = words(rng, 5) + passage[:30]  # too short to count
    frame = spark.createDataFrame([(i, "\n".join(" ".join(w[k:k + 9]) for k in range(0, len(w), 9)), 7)
                                   for i, w in docs], "doc_id long, text string, row int").coalesce(1)
    found = {r.doc_id: r for r in repeated_passages(frame).collect()}
    assert set(found) == {8, 20, 30, 13}
    for i, start, n, source in ((8, 50, 80, 3), (20, 50, 80, 3), (30, 10, 78, 3), (13, 200, 60, 12)):
        r = found[i]
        assert abs(r.start_word - start) <= 2 and abs(r.n_words - n) <= 4 and r.source_doc_id == source
    left = {r.doc_id: r.text for r in remove_passages(frame, repeated_passages(frame)).collect()}
    texts = {r.doc_id: r.text for r in frame.collect()}
    assert set(left) == set(texts)
    assert left[8].split() == docs[8][1][:50] + docs[8][1][130:]
    assert all(left[i] == texts[i] for i in texts if i not in found)


def test_passage_of_words_seen_before_elsewhere(spark):
    rng = random.Random(4)
    docs, copies = [], []
    for _ in range(60):
        passage = words(rng, 55)
        # Every six words in a row have occurred before, each in a text of its own.
        docs += [words(rng, 30) + passage[i:i + 6] + words(rng, 30) for i in range(50)]
        docs.append(words(rng, 40) + passage + words(rng, 40))
        copies.append(words(rng, 20) + passage + words(rng, 20))
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs + copies)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.start_word, r.n_words, r.source_doc_id) for r in repeated_passages(frame).collect()}
    assert found == {len(docs) + i: (20, 55, 51 * i + 50) for i in range(60)}


def test_blocks_of_one_repeated_line(spark):
    rng = random.Random(6)
    docs, expected = [], {}
    for n in range(1, 12):
        line = words(rng, n)
        block = (line * 80)[:80]
        docs += [block, block, words(rng, 40) + block + words(rng, 40), (line * 8000)[:8000]]
        expected |= {len(docs) - 3: (0, 80), len(docs) - 2: (40, 80), len(docs) - 1: (0, 8000)}
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: (r.start_word, r.n_words) for r in repeated_passages(frame).collect()} == expected


def test_short_passages_with_a_fifth_changed(spark):
    rng = random.Random(8)
    docs, copies = [], []
    for i in range(400):
        passage = words(rng, 60)
        changed = list(passage)
        for k in rng.sample(range(2, 58), 12):
            changed[k] = "new" + str(rng.random())
        docs.append(words(rng, 40) + passage + words(rng, 40))
        copies.append(words(rng, 40) + changed + words(rng, 40))
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs + copies)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.source_doc_id for r in repeated_passages(frame).collect()}
    assert all(i == source + 400 for i, source in found.items())
    assert len(found) >= 0.97 * 400


def test_odd_texts(spark):
    docs = odd_documents(spark)
    assert {r.doc_id for r in repeated_passages(docs).collect()} == set()
    again = docs.union(docs)
    kept = remove_passages(again, repeated_passages(again))
    assert kept.columns == docs.columns and kept.count() == 2 * len(ODD_TEXTS)
    assert repeated_passages(no_documents(spark)).count() == 0
