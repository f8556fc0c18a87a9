"""Stages of the corpus pipeline on documents without ids and with repeated ones."""

import random

from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(2)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (5, d), (None, e), (9, e), (8, e)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, row_key int")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, None), (b, None), (c, 5), (d, 5), (e, 8)])
