"""Passages that repeat across documents, word for word or with changes.

All texts together count as one long row of words, so a place is one number.
From every stretch of 3 five-word shingles the one with the smallest hash is
a seed, and so is one from every stretch of 7 twenty-word shingles. A seed's
occurrences are matched to its first one only, which keeps the matches of a
passage with very many copies as few as its occurrences. Short shingles find
changed passages, but may have occurred first in texts that share nothing
else; a long one leads to a text with a piece that counts by itself. A line
repeated over and over has few different shingles; its long ones cover it.
Between a document and an earlier one, matches are chained: the best chain
that ends in a match is found in a Fenwick tree over places in the earlier
text, where the words skipped in either text count as costs. Each chain is then
aligned word by word, and the stretches that agree in at least four words of
five remain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicledger.llm.runtime import parts_of, remove_stored, ship_code, stored

SHINGLE = 5
STRETCH = 3
LONG_STRETCH = 7
SLICES = 4
TEXTS_AT_ONCE = 128  # so that a processor's cache holds their hashes
SKIP_COST = 0.05
LONGEST_SKIP = 30
MARGIN = 50
LEAST_SIMILARITY = 0.8
LOW_PRICE = 1.0
LEAST_PIECE = 20

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                     0x27D4EB2F165667C5], np.uint64)


def word_codes(text: bytes | None) -> np.ndarray:
    """A 16-bit hash of each word between ASCII white space, A-Z in lower case."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh32_intdigest, words), "<u4", len(words)).astype("<u2")


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(parts[-1]), np.uint64)
    for part, factor in zip(parts, _FACTORS):
        hashes += part[:len(hashes)] * factor
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[0]
    return hashes ^ hashes >> np.uint64(29)


def _smallest(hashes: np.ndarray, stretch: int) -> np.ndarray:
    """Places of the hashes that are smallest in any ``stretch`` of them, which may reach over either end."""
    room = np.full(stretch - 1, np.iinfo(np.uint64).max)
    least = np.concatenate([room, hashes, room])
    for shift in _shifts(stretch):
        least = np.minimum(least[:-shift], least[shift:])
    for shift in _shifts(stretch):
        least = np.maximum(least[:-shift], least[shift:])
    return np.flatnonzero(least == hashes)


def _shifts(stretch: int) -> list[int]:
    """By how much to shift values again and again, so that each meets those of a whole stretch."""
    out, size = [], 1
    while size < stretch:
        out.append(min(size, stretch - size))
        size += out[-1]
    return out


def seeds(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of the seeds in texts that follow each other, and which of them are long.

    ``ends`` has the place after each text; no seed reaches over it.
    """
    if len(codes) < LEAST_PIECE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    n = len(codes) - SHINGLE + 1
    wide = codes.astype(np.uint64)
    short = _mixed([wide[i:i + n] for i in range(SHINGLE)])
    n = len(codes) - LEAST_PIECE + 1
    long = _mixed([short[i:i + n] for i in range(0, LEAST_PIECE, SHINGLE)])
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    room = ends[text] - np.arange(len(codes))
    found = []
    for hashes, words, stretch in ((short, SHINGLE, STRETCH), (long, LEAST_PIECE, LONG_STRETCH)):
        hashes[room[:len(hashes)] < words] = np.iinfo(np.uint64).max
        at = _smallest(hashes, stretch)
        at = at[room[at] >= words]
        chosen = hashes[at]
        new = np.append(True, (np.diff(chosen) != 0) | (np.diff(text[at]) != 0))[:len(at)]
        if words == LEAST_PIECE:  # of a run of one repeated shingle, as many as cover it, and the last
            piece = (at - np.append(0, ends)[text[at]]) // (LEAST_PIECE // 2)
            new |= np.append(np.diff(piece) != 0, True)[:len(at)] | np.append(new[1:], True)[:len(at)]
        found.append((chosen[new].view(np.int64), at[new], np.full(new.sum(), words == LEAST_PIECE)))
    return tuple(map(np.concatenate, zip(*found)))


def chains(xs: list[int], ys: list[int]) -> list[list[int]]:
    """Split matches, ascending in ``xs`` then ``ys``, into chains ascending in both; returns match numbers.

    A match is worth a shingle's words; each word skipped between two matches,
    in either text, costs ``SKIP_COST``. The best chains are taken first, and
    cut where they skip more than ``LONGEST_SKIP`` words.
    """
    ranks = {y: r for r, y in enumerate(sorted(set(ys)), 1)}
    size = len(ranks) + 1
    tree = [(-1e18, -1)] * size  # best score, skipped words added back, of matches up to a rank
    scores, before = [0.0] * len(xs), [-1] * len(xs)
    waiting: list[int] = []
    for i, (x, y) in enumerate(zip(xs, ys)):
        if waiting and xs[waiting[0]] < x:
            for j in waiting:
                entry = scores[j] + SKIP_COST * (xs[j] + ys[j]), j
                r = ranks[ys[j]]
                while r < size:
                    if entry > tree[r]:
                        tree[r] = entry
                    r += r & -r
            waiting = []
        best, r = (-1e18, -1), ranks[y] - 1
        while r:
            if tree[r] > best:
                best = tree[r]
            r &= r - 1
        gain = best[0] - SKIP_COST * (x + y)
        scores[i] = SHINGLE + max(0.0, gain)
        if gain > 0:
            before[i] = best[1]
        waiting.append(i)
    used = [False] * len(xs)
    found = []
    for i in sorted(range(len(xs)), key=lambda i: -scores[i]):
        chain: list[int] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if chain and max(xs[chain[-1]] - xs[i], ys[chain[-1]] - ys[i]) > LONGEST_SKIP + SHINGLE:
                found.append(chain[::-1])
                chain = []
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def align(a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Which words of ``a`` agree with ``b`` in an alignment through the matches (``xs``, ``ys``).

    Between two matches on different diagonals the alignment changes over at
    the place that leaves most words equal.
    """
    same = np.zeros(len(a), bool)
    turns = np.flatnonzero(np.diff(xs - ys)) + 1
    starts, ends = np.append(0, turns), np.append(turns, len(xs)) - 1
    low = max(0, xs[0] - ys[0])  # the first diagonal reaches back to the start of a text
    for n, (s, e) in enumerate(zip(starts, ends)):
        shift = xs[s] - ys[s]
        if n + 1 == len(starts):
            high = min(len(a), len(b) + shift)
            same[low:high] = a[low:high] == b[low - shift:high - shift]
            break
        next_x, next_y = xs[e + 1], ys[e + 1]
        low_x, room = xs[e], min(next_x - xs[e], next_y - ys[e])
        same[low:low_x] = a[low:low_x] == b[low - shift:low_x - shift]
        left = a[low_x:low_x + room] == b[ys[e]:ys[e] + room]
        right = a[next_x - room:next_x] == b[next_y - room:next_y]
        cut = int(np.argmax(np.append(0, np.cumsum(left)) + np.append(np.cumsum(right[::-1])[::-1], 0)))
        same[low_x:low_x + cut] = left[:cut]
        same[next_x - room + cut:next_x] = right[cut:]
        low = next_x
    return same


def similar_stretches(same: np.ndarray, least_words: int = LEAST_PIECE) -> list[tuple[int, int]]:
    """Stretches of at least ``least_words`` of which four words in five agree, the best first.

    A low price for words that differ finds where a changed passage ends; where
    too few words agree in between, the full price splits it.
    """
    full = LEAST_SIMILARITY / (1 - LEAST_SIMILARITY)
    found = []
    waiting = [(0, len(same), LOW_PRICE)]
    while waiting:
        low, high, price = waiting.pop()
        if high - low < least_words:
            continue
        sums = np.append(0.0, np.cumsum(np.where(same[low:high], 1.0, -price)))
        lowest = np.minimum.accumulate(sums)
        end = int(np.argmax(sums - lowest))
        start = int(np.argmin(sums[:end + 1]))
        if price < full and same[low + start:low + end].sum() < LEAST_SIMILARITY * (end - start):
            waiting.append((low, high, full))
        elif end - start >= least_words:
            found.append((low + start, low + end))
            waiting += [(low, low + start, price), (low + end, high, price)]
    return found


def repeated_passages(docs: DataFrame, least_words: int = 50, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier text holds, too.

    One row per passage: ``doc_id``, ``text_hash`` (of the whole text, to tell
    texts with one id apart), ``start_word``, ``n_words`` and
    ``source_doc_id``, the document that shares most of it. The first text with
    a passage, in the order of the table, keeps it and gets no row. Pieces that
    touch become one passage, also if they come from different texts. Words
    are compared with A-Z in lower case. A changed passage is found by runs of
    five words left as they were; one changed at every fifth word has none and
    is missed. Repeated rows of one document aren't
    held against each other; null and empty texts have no passages; other
    columns are ignored.
    """
    ship_code(docs.sparkSession)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for part in parts_of(batches):
            codes = [word_codes(text) for text in part.column(2).to_pylist()]
            starts = at + np.cumsum([0] + [len(c) for c in codes])
            yield pa.RecordBatch.from_arrays(
                [pa.array(starts[:-1]), part.column(0), part.column(1), pa.array([c.tobytes() for c in codes], pa.binary())],
                ["row", "doc_id", "text_hash", "words"])
            at = int(starts[-1])

    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).cast("long"), F.xxhash64(text), text.cast("binary"))
    texts, _ = stored(rows.mapInArrow(place, "row long, doc_id long, text_hash long, words binary").where(
        F.length("words") > 0), "word-places")

    def seeds_of(part: int):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in parts_of(batches, TEXTS_AT_ONCE):
                words = batch.column(1).to_pylist()
                ends = np.cumsum([len(w) // 2 for w in words], dtype=np.int64)
                found, at, long = seeds(np.frombuffer(b"".join(words), "<u2"), ends)
                mine = found % SLICES == part
                found, at, long = found[mine], at[mine], long[mine]
                text = np.searchsorted(ends, at, "right")
                row = batch.column(0).to_numpy()[text]
                place = at - np.append(0, ends)[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(row), pa.array(place.astype(np.int32)), pa.array(long)],
                    ["seed", "row", "place", "long"])
        return find

    # A slice of the seeds at a time, so that only its shuffle files lie on disk.
    slices = []
    for part in range(SLICES):
        occurrences, path = stored(texts.select("row", "words").mapInArrow(
            seeds_of(part), "seed long, row long, place int, long boolean"), "passage-seeds")
        first = occurrences.groupBy("seed").agg(
            F.min("row").alias("source"), F.min(F.col("row") + F.col("place")).alias("source_at"), F.max("row").alias("last")).where(
                F.col("last") > F.col("source")).drop("last")
        # Most occurrences match nothing, so they are looked up and not sorted.
        slices.append(stored(occurrences.join(first.hint("shuffle_hash"), "seed").where(F.col("row") > F.col("source")).select(
            "row", "source", (F.col("row") + F.col("place")).alias("at"), "source_at", "long"), "passage-matches")[0])
        remove_stored(docs.sparkSession, path)
    # A long match counts as two neighbouring short ones, which make a chain by themselves.
    step = F.explode(F.when(F.col("long"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    matches = reduce(DataFrame.union, slices).withColumn("step", step).select(
        "row", "source", (F.col("at") + F.col("step")).alias("at"), (F.col("source_at") + F.col("step")).alias("source_at"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 4), np.int64)

        def chained(rows: np.ndarray) -> pa.RecordBatch:
            rows = rows[np.append(True, (np.diff(rows, axis=0) != 0).any(axis=1))]
            bounds = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
            out = []
            for group in np.split(rows, bounds):
                if len(group) > 1:
                    row, source = group[0, :2].tolist()
                    xs, ys = (group[:, 2] - row).tolist(), (group[:, 3] - source).tolist()
                    out += [(row, source, [xs[i] for i in c], [ys[i] for i in c]) for c in chains(xs, ys) if len(c) > 1]
            columns = list(zip(*out)) or [()] * 4
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:2]), *(pa.array(c, pa.list_(pa.int64())) for c in columns[2:])],
                ["row", "source", "xs", "ys"])

        for batch in batches:
            kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            if len(kept):
                end = int(np.searchsorted(kept[:, 0], kept[-1, 0]))  # the last text may go on in the next batch
                if end:
                    yield chained(kept[:end])
                    kept = kept[end:]
        if len(kept):
            yield chained(kept)

    order = ("row", "source", "at", "source_at")
    chained, _ = stored(matches.repartition("row").sortWithinPartitions(*order).mapInArrow(
        chain, "row long, source long, xs array<long>, ys array<long>"), "passage-chains")

    def part_of(places: str) -> tuple:
        """First word and number of words around a chain, some words on either side included."""
        low = F.greatest(F.lit(0), F.col(places)[0] - MARGIN)
        return low, F.element_at(places, -1) + SHINGLE + MARGIN - low

    sides = [texts.select(F.col("row").alias(key), F.col("words").alias(f"{key}_words"),
                          F.col("doc_id").alias(f"{key}_id"), F.col("text_hash").alias(f"{key}_hash"))
             for key in ("row", "source")]
    cut = chained
    for key, places, side in (("row", "xs", sides[0]), ("source", "ys", sides[1])):
        low, length = part_of(places)
        cut = cut.join(side, key).withColumn(f"{key}_low", low).withColumn(
            f"{key}_words", F.substring(F.col(f"{key}_words"), 2 * low.cast("int") + 1, 2 * length.cast("int")))
    cut = cut.where(~(F.col("row_id").eqNullSafe(F.col("source_id")) & (F.col("row_hash") == F.col("source_hash"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts_of(batches):
            out = []
            matched = [np.split(c.flatten().to_numpy(), c.offsets.to_numpy()[1:-1] - c.offsets[0].as_py()) for c in batch.columns[6:8]]
            plain = [c.to_pylist() for c in batch.columns[:6] + batch.columns[8:]]
            for row, doc_id, text_hash, source_id, a, b, low_a, low_b, xs, ys in zip(*plain, *matched):
                same = align(np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2"), xs - low_a, ys - low_b)
                out += [(row, doc_id, text_hash, source_id, s + low_a, e + low_a) for s, e in similar_stretches(same)]
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["row", "doc_id", "text_hash", "source_id", "low", "high"])

    pieces = cut.select("row", "row_id", "row_hash", "source_id", "row_words", "source_words", "xs", "ys", "row_low",
                        "source_low").mapInArrow(
        compare, "row long, doc_id long, text_hash long, source_id long, low long, high long")
    # Pieces that touch or overlap become one passage.
    earlier = Window.partitionBy("row").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.when(F.col("low") <= F.max("high").over(earlier), 0).otherwise(1)
    upto = Window.partitionBy("row").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, 0)
    passages = pieces.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(upto))
    return passages.groupBy("row", "doc_id", "text_hash", "passage").agg(
        F.min("low").alias("start_word"), (F.max("high") - F.min("low")).alias("n_words"),
        F.max_by("source_id", F.col("high") - F.col("low")).alias("source_doc_id")).where(
            F.col("n_words") >= least_words).select("doc_id", "text_hash", "start_word", "n_words", "source_doc_id")


def remove_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words of ``passages`` (from ``repeated_passages``), the rest of each text as it was.

    Texts of which nothing is left go; texts without passages stay untouched,
    null and empty ones included.
    """
    spans = passages.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start_word", "n_words"))).alias("spans"))

    @F.pandas_udf("string")
    def without(texts, spans):
        return texts.combine(spans, cut_words)

    own, text = F.struct("*").alias("own"), F.col(text_column).cast("string")
    rows = docs.select(own, F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("hash"))
    # Spans are stored first, so that Spark knows their size when it picks the join.
    spans, _ = stored(spans, "passage-spans")
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    own_text = F.col(f"own.{text_column}")
    untouched = joined.where("spans is null").select("own.*")
    shortened = joined.where("spans is not null").withColumn(
        "own", F.col("own").withField(text_column, without(own_text, F.col("spans"))))
    return untouched.union(shortened.where(F.length(F.trim(own_text)) > 0).select("own.*"))


def cut_words(text: str, spans) -> str:
    """``text`` without the words, and the white space after them, of each (first word, number of words)."""
    places = [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [len(text)]
    kept, at = [], 0
    for span in spans:
        start, words = (span["start_word"], span["n_words"])
        kept.append(text[at:places[start]])
        at = places[start + words]
    return "".join(kept) + text[at:]
