"""Text counts against plain Python, and votes weighed without labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from civicledger.llm.quality import fit_votes, good_documents, score_features, text_features
from tests.llm.rows import ODD_TEXTS, no_documents

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_by_definition(spark):
    rng = random.Random(1)
    texts = [t for _, t in ODD_TEXTS] + ["a b c d e f g h " * 3, "|x|\n|x|\n \n \nÄ<&>\x0b#", "  x\x1cy"]
    texts += ["".join(rng.choice(["a", "b", "Ça", "#"]) + rng.choice([" ", " ", "\n", "\t "])
                      for _ in range(rng.randrange(200))) for _ in range(60)]
    rows = text_features(spark.createDataFrame(list(enumerate(texts)), "n int, text string")).collect()
    assert {r.n: tuple(r.features)[:5] for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_accuracy_is_estimated_without_labels(spark):
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        good = i % 2 == 0
        truth = 1 if good else -1
        rows.append([int(good)] + [0 if rng.random() < 0.2 else truth if rng.random() < right else -truth
                                   for right in (0.95, 0.85, 0.7, 0.9)])
    votes = spark.createDataFrame(rows, "good int, a int, b int, c int, d int")
    model = fit_votes(votes.drop("good"))
    for rule, right in zip("abcd", (0.95, 0.85, 0.7, 0.9)):
        assert abs(model.right[rule] - right) < 0.05
    kept = model.posterior({r: F.col(r) for r in "abcd"}) >= 0.5
    assert votes.where(kept == (F.col("good") == 1)).count() > 0.93 * len(rows)


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(2)

    def prose():
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) + "." * (rng.random() < 0.1)
                        for _ in range(80))

    rows = [(i, prose(), "x") for i in range(60)] + [(100 + i, prose().replace(" ", " ### "), "x") for i in range(9)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "buy now " * 100, "x"), (None, prose(), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, features string")
    assert good_documents(docs).columns == docs.columns
    assert {r.doc_id for r in good_documents(docs).collect()} == {*range(60), None}
    assert good_documents(no_documents(spark)).count() == 0


def test_no_python_runs_on_executors(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    scored = score_features(text_features(docs))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
