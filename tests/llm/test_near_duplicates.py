"""Components, SimHash groups and vector groups against comparing every pair."""

import random

import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from civicledger.llm import fingerprints, vectors
from civicledger.llm.components import Forest, connected_components
from civicledger.llm.fingerprints import near_duplicate_texts, near_fingerprints, simhash
from civicledger.llm.vectors import near_vectors
from tests.llm.brute import components
from tests.llm.rows import ODD_TEXTS, no_documents, odd_documents


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    links += [(n, n + 1) for n in range(400, 460)] + [(500, n) for n in range(501, 600)] + [(7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = sorted({x for a, b in links if b is not None and a != b for x in (a, b)})
    pairs = {p for a, b in links for p in ((a, b), (b, a))}
    expected = dict(zip(ids, components(ids, lambda i, j: (ids[i], ids[j]) in pairs)))
    assert got == {i: c for i, c in expected.items() if i != c}


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_forest(links):
    forest = Forest(31)
    for part in (links[::2], links[1::2]):
        if part:
            forest.link(*map(np.array, zip(*part)))
    pairs = set(links)
    assert forest.roots.tolist() == components(list(range(31)), lambda i, j: (i, j) in pairs or (j, i) in pairs)


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_by_definition():
    for text in [t for _, t in ODD_TEXTS] + ["A b\x0bC d\x1ce", "One TWO", "a b c d e É"]:
        assert simhash(None if text is None else text.encode()) == plain_simhash(text)


def test_near_fingerprints_link_every_close_pair(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "CHUNK", 20)
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(150)]
    prints += [p ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) for p in prints]
    prints += [prints[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)]  # one crowded neighbourhood
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3).collect()
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    expected = components(prints, lambda i, j: ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3)
    pairs = {(a, b) for a, b in links}
    got = components(prints, lambda i, j: (prints[i], prints[j]) in pairs or (prints[j], prints[i]) in pairs)
    assert [(g, e) for g, e in zip(got, expected) if g != e] == []


def test_near_duplicate_texts(spark):
    rows = near_duplicate_texts(odd_documents(spark)).collect()
    prints = [plain_simhash(t) for _, t in ODD_TEXTS]
    groups = components([i for i, _ in ODD_TEXTS], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows} == {
        (i, p, g) for (i, _), p, g in zip(ODD_TEXTS, prints, groups)}
    assert near_duplicate_texts(no_documents(spark)).count() == 0


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 48)
    monkeypatch.setattr(vectors, "LEAF_VECTORS", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    table = [(i, (centres[i % 12] + rng.normal(size=6) * 0.12).tolist(), int(i % 3)) for i in range(300)]
    table += [(i + 300, v, label) for i, v, label in table[:40]] + [(1000, [2 * x for x in table[0][1]], 0)]
    table += [(None, table[0][1], 0), (700, None, 1), (701, [], 1), (702, [0.0] * 6, 1), (703, [float("nan")] * 6, 1),
              (704, [None] * 6, 1), (705, [float("inf")] * 6, 1), (706, table[0][1], None), (707, [1.0, 0.5], 1),
              (708, [1.0, 0.5], 1), (5, table[5][1], table[5][2])]

    def usable(v, label):
        return label is not None and bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v)

    def linked(i, j):
        (_, a, la), (_, b, lb) = table[i], table[j]
        return (usable(a, la) and usable(b, lb) and la == lb and len(a) == len(b)
                and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98)

    expected = sorted(zip([t[0] or -1 for t in table],
                          [sum(linked(i, j) for j in range(len(table)) if j != i) for i in range(len(table))],
                          components([t[0] for t in table], linked)), key=str)
    frame = spark.createDataFrame([(*t, 1) for t in table], "vec_id long, embedding array<double>, label int, node int")
    got = sorted(((r.vec_id or -1, r.n_links, r.component_id) for r in near_vectors(frame).collect()), key=str)
    assert [(g, e) for g, e in zip(got, expected) if g != e] == []
    assert near_vectors(frame.limit(0)).count() == 0


def test_vectors_of_any_size(spark):
    rows = [(1, [1e-200, 0.0], 1), (2, [3e-200, 1e-202], 1), (3, [1e300, 1e290], 1), (4, [0.0, 5e-324], 1), (5, [0.0, 2.0], 1)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 4), (5, 1, 4)}
