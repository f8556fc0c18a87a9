"""Rank whole texts for a set of queries by reading postings in order of impact, without random access.

Texts are read once and only the queries' own terms are kept, with their
counts. Once document frequencies are known, every task turns its texts into
blocks of postings, each term's sorted from the highest impact to the lowest,
and reads all lists of a query side by side. What a document has gained so far
is the lower end of its score; what the lists it has not turned up in could
still add is the distance to the upper end. Documents whose upper end falls
under the best ``k`` lower ends are left out, and reading goes on until the
others' scores are exact, so ties are settled, too.

A task reports its best ``k`` per query, never a list of postings, so what is
shuffled depends on the queries alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger.llm.runtime import ship_code, stored

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A-Z change case.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
PIECE_BYTES = 1 << 20
QUERY_TERMS = 1 << 20
BLOCK_POSTINGS = 1 << 21
FIRST_READ = 64

COUNTED = "doc_id long, n_terms long, terms array<int>, counts array<long>"
FOUND = "query int, doc_id long, score long"


def terms_of(text: str | None) -> list[str]:
    """A text's terms in order, with repeats; none for a null."""
    return [term.decode() for term in (text or "").encode().translate(FOLD).split()]


def _count(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, and (text, term, count) of the known terms.

    Text is folded and cut at spaces a megabyte at a time, so one very long text takes no more memory than many short ones.
    """
    joined = pa.chunked_array([texts.cast(pa.large_string())]).combine_chunks()
    rows = len(joined)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + rows + 1]
    data = joined.buffers()[2]
    data = b"" if data is None else data.to_pybytes()[offsets[0]:offsets[-1]].translate(FOLD)
    offsets = offsets - offsets[0]
    totals = np.zeros(rows, np.int64)
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + PIECE_BYTES)
        stop = len(data) if stop < 0 else stop
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop, "left")
        ends = np.clip(offsets[first:last + 1], start, stop) - start
        piece = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[start:stop]))
        words = pc.ascii_split_whitespace(piece)
        text = np.repeat(np.arange(first, last), np.diff(words.offsets.to_numpy()))
        flat = words.flatten()
        term = pc.fill_null(pc.index_in(flat, value_set=known), -1).to_numpy()
        np.add.at(totals, text[pc.binary_length(flat).to_numpy() > 0], 1)
        found = term >= 0
        key, count = np.unique(text[found] * len(known) + term[found], return_counts=True)
        keys.append(key)
        counts.append(count)
        start = stop
    key, where = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.zeros(len(key), np.int64)
    np.add.at(count, where, np.concatenate(counts))
    return totals, key // max(len(known), 1), key % max(len(known), 1), count


def count_terms(docs: DataFrame, terms: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text's number of terms, and which of ``terms`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.large_string())
        for batch in batches:
            totals, text, term, n = _count(pc.fill_null(batch.column(1), ""), known)
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals), pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(n))], ["doc_id", "n_terms", "terms", "counts"])

    ship_code(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(count, COUNTED)


@dataclass(frozen=True)
class Corpus:
    """What scores depend on beside the text itself: texts with a term, all their terms, and each term's weight."""

    texts: int
    terms: int
    weights: np.ndarray

    @staticmethod
    def weight(texts: int, holding: int) -> int:
        return math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))

    def impact(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """A term's share of the score before its weight, from its count in a text of ``length`` terms."""
        norm = 50 + (50 * length * self.texts) // max(self.terms, 1)
        return (1_000_000_000 * count) // (1000 * count + 20 * norm)


class ImpactLists:
    """The postings of a block of texts, each term's from the highest impact to the lowest."""

    def __init__(self, corpus: Corpus, text: np.ndarray, term: np.ndarray, count: np.ndarray, length: np.ndarray):
        gain = corpus.impact(count, length[text])
        order = np.lexsort((-gain, term))
        self.texts, self.gains, self.size = text[order], gain[order], len(length)
        self.bounds = np.searchsorted(term[order], np.arange(len(corpus.weights) + 1))
        self.weights = corpus.weights

    def best(self, terms: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Texts that may be among the best ``k`` and score ``floor`` or more, with their exact scores.

        Texts that tie with the last of the best are all returned.
        """
        terms = terms[(self.weights[terms] > 0) & (self.bounds[terms] < self.bounds[terms + 1])]
        at, ends, weight = self.bounds[terms], self.bounds[terms + 1], self.weights[terms]
        place = np.arange(self.size)       # where a text stands among those left, or -1
        left = np.arange(self.size)
        low = np.zeros(self.size, np.int64)
        seen_text, seen_term = np.empty(0, np.int64), np.empty(0, np.int64)
        step = FIRST_READ
        while True:
            stops = np.minimum(at + step, ends)
            read = stops - at
            which = np.repeat(np.arange(len(terms)), read)
            rows = np.arange(read.sum()) + np.repeat(at - (np.cumsum(read) - read), read)
            text = place[self.texts[rows]]
            there = text >= 0
            text, which = text[there], which[there]
            np.add.at(low, text, weight[which] * self.gains[rows[there]])
            seen_text, seen_term = np.append(seen_text, text), np.append(seen_term, which)
            at, step = stops, step * 4
            # The next posting of a list is the most that it can still add to a text it has not named yet.
            ahead = np.where(at < ends, weight * self.gains[np.minimum(at, len(self.gains) - 1)], 0) if len(terms) else at
            named = np.zeros(len(left), np.int64)
            np.add.at(named, seen_text, ahead[seen_term])
            high = low + ahead.sum() - named
            bar = max(floor, 1, int(np.partition(low, -k)[-k]) if len(low) > k else 1)
            stay = high >= bar
            if (high[stay] == low[stay]).all():
                return left[stay], low[stay]
            moved = np.where(stay, np.cumsum(stay) - 1, -1)
            left, low = left[stay], low[stay]
            place = np.where(place >= 0, moved[place], -1)
            seen_text = moved[seen_text]
            seen_text, seen_term = seen_text[seen_text >= 0], seen_term[seen_text >= 0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Counted texts in blocks of a bounded number of postings: ids, whether an id is null, lengths and postings."""
    held: list[pa.RecordBatch] = []
    postings = 0

    def block() -> tuple[np.ndarray, ...]:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, length, terms, counts = (table.column(i).combine_chunks() for i in range(4))
        text = np.repeat(np.arange(len(ids)), pc.list_value_length(terms).to_numpy())
        return (pc.fill_null(ids, 0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), length.to_numpy(),
                text, terms.flatten().to_numpy(), counts.flatten().to_numpy())

    for batch in batches:
        held.append(batch)
        postings += len(batch.column(2).flatten())
        if postings >= BLOCK_POSTINGS:
            yield block()
            held, postings = [], 0
    if held:
        yield block()


def _search(counted: DataFrame, corpus: Corpus, queries: list[np.ndarray], k: int) -> DataFrame:
    """The best ``k`` texts of every task for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)) for _ in queries]
        for ids, no_id, length, text, term, count in _blocks(batches):
            lists = ImpactLists(corpus, text, term, count, length)
            for q, terms in enumerate(queries):
                floor = int(best[q][2][-1]) if len(best[q][2]) == k else 1
                found, score = lists.best(terms, k, floor)
                rows = [np.append(a, b) for a, b in zip(best[q], (ids[found], no_id[found], score))]
                order = np.lexsort((rows[0], rows[1], -rows[2]))[:k]
                best[q] = tuple(column[order] for column in rows)
        for q, (ids, no_id, score) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), q, np.int32)), pa.array(ids, mask=no_id), pa.array(score)],
                    ["query", "doc_id", "score"])

    return counted.mapInArrow(search, FOUND)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """The queries with their distinct terms, in blocks of a bounded number of terms."""
    block: list[tuple[object, list[str]]] = []
    size = 0
    for item, text in queries.toLocalIterator():
        block.append((item, sorted(set(terms_of(text)))))
        size += len(block[-1][1])
        if size >= QUERY_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _ranked(spark: SparkSession, docs: DataFrame, block: list[tuple[object, list[str]]], item_type: str, k: int) -> DataFrame:
    terms = sorted({term for _, own in block for term in own})
    number = {term: i for i, term in enumerate(terms)}
    counted, _ = stored(count_terms(docs, terms), "counted-terms")
    texts, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each term of the queries at most.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    corpus = Corpus(texts, total, np.array([Corpus.weight(texts, holding.get(i, 0)) for i in range(len(terms))], np.int64))
    found = _search(counted, corpus, [np.array([number[t] for t in own], np.int64) for _, own in block], k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    items = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(block)], f"query int, item_id {item_type}")
    return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")


def rank_texts(docs: DataFrame, queries: DataFrame, k: int = 50, item_column: str = "item_id") -> DataFrame:
    """The ``k`` best texts of ``docs`` for every row of ``queries``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` an id and ``text``; other
    columns are ignored. A query's terms count once each. Only scores above 0
    are listed; equal scores go by ascending id, null ids last. Repeated rows
    are documents, or queries, of their own, and null or empty texts have no
    terms: such a document is never found and such a query finds nothing.
    Queries are taken to the driver in blocks of about a million terms; each
    block reads all documents.
    """
    spark = docs.sparkSession
    item_type = queries.schema[item_column].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for block in _query_blocks(queries.select(item_column, F.col("text").cast("string"))):
        result = result.union(_ranked(spark, texts, block, item_type, k))
    return result
