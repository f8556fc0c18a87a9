"""Text probability under a hidden Markov model whose states are trained on the corpus.

The model emits one symbol per word: one of the 65,000 most frequent words, or
"rare", which a unigram estimate over all rarer words then spells out. So the
model stays of one size while what it knows about words grows with the corpus:
counts of rare words are joined, never broadcast.

Training is Baum-Welch: every partition adds up expected counts over all its
training texts, the cluster sums them per symbol, and the next round starts
from the new estimates. Scoring runs the forward recursion, scaled at every
word, over each whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.runtime import parts_of, ship_code, stored

STATES = 8
ROUNDS = 6
FREQUENT_WORDS = 65_000
FREQUENT_WORD_BYTES = 64
COUNTED_WORDS = 500_000
SEGMENT = 512
SYMBOLS_AT_ONCE = 1 << 18
END = b""


def text_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end of the text, which is no other word."""
    return [*(text or b"").lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "count"])

    for batch in batches:
        for text in batch.column(0):
            found.update(text_words(text.as_py()))
            if len(found) > COUNTED_WORDS:
                yield counts()
                found.clear()
    yield counts()


@dataclass
class HiddenMarkovModel:
    """Probabilities of a text's first state, of the next state, and of each symbol (a row) in each state."""

    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of texts that lie one after another in ``symbols``; each has at least one."""
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        falling = lengths[order]
        total = np.zeros(len(lengths))
        state = np.zeros((len(lengths), 0))
        active = len(lengths)
        for t in range(int(falling[0]) if active else 0):
            while falling[active - 1] <= t:
                active -= 1
            state = (state[:active] @ self.follow if t else self.start) * self.emit[symbols[starts[:active] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:active] += np.log10(scale)
        out = np.empty_like(total)
        out[order] = total
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums over whole texts of symbols: first states, transitions and emissions.

        Long texts are cut in segments, and all are worked on side by side. What the
        rest of its text says about a segment comes in at both ends.
        """
        segments, lengths, first = _segments(texts)
        emit = self.emit.astype(np.float32)
        before, ended, behind = self._borders(segments, lengths, first, emit)
        begins = np.empty_like(before)
        moves, emissions = np.zeros((len(self.start),) * 2), np.zeros_like(self.emit)
        for part in _alike(lengths, np.arange(len(segments))):
            begins[part], inner, emitted = self._within(segments[part, :lengths[part[0]]], before[part], behind[part], emit)
            moves += inner
            emissions += emitted
        # Moves from one segment's last word to the next one's first.
        on = np.flatnonzero(~first)
        moves += ended[on - 1].T @ (begins[on] / (ended[on - 1] @ self.follow)) * self.follow
        return begins[first].sum(axis=0), moves, emissions

    def _borders(self, segments: np.ndarray, lengths: np.ndarray, first: np.ndarray,
                 emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State probabilities before a segment's first word and at its last, given the text so far, and the
        weight that the rest of the text gives each state at its last word."""
        states = len(self.start)
        follow = self.follow.astype(np.float32)
        passed = np.empty((len(segments), states, states), np.float32)
        # Texts of one segment have no borders inside.
        for rows in _alike(lengths, np.flatnonzero(~(first & np.append(first[1:], True)))):
            part = segments[rows, :lengths[rows[0]]]
            emitted = emit[part.T]
            emitted[(part < 0).T] = 1.0
            # From each state before the segment to each state at its end.
            way = np.eye(states, dtype=np.float32) * emitted[0][:, None, :]
            for t in range(1, part.shape[1]):
                way = (way.reshape(-1, states) @ follow).reshape(way.shape) * emitted[t][:, None, :]
                way /= way.sum(axis=(1, 2), keepdims=True)
            passed[rows] = way
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(segments)))
        before = np.tile(self.start, (len(segments), 1))
        ended = np.empty_like(before)
        behind = np.ones_like(before)
        for k in range(1, int(sizes.max(initial=0))):
            here = starts[sizes > k] + k
            state = np.einsum("ni,nij->nj", before[here - 1], passed[here - 1])
            ended[here - 1] = state / state.sum(axis=1, keepdims=True)
            state = ended[here - 1] @ self.follow
            before[here] = state / state.sum(axis=1, keepdims=True)
        for k in range(int(sizes.max(initial=0)) - 1, 0, -1):
            here = starts[sizes > k] + k
            weight = np.einsum("nij,nj->ni", passed[here], behind[here]) @ self.follow.T
            behind[here - 1] = weight / weight.sum(axis=1, keepdims=True)
        return before, ended, behind

    def _within(self, segments: np.ndarray, before: np.ndarray, behind: np.ndarray,
                emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each segment's states at its first word, and sums of its transitions and emissions; padding is symbol -1."""
        steps, states = segments.shape[1], len(self.start)
        real = (segments >= 0).T
        emitted = emit[segments.T]
        emitted[~real] = 1.0
        follow = self.follow.astype(np.float32)
        ahead = np.empty((steps, len(segments), states), np.float32)
        scale = np.empty((steps, len(segments), 1), np.float32)
        state = before.astype(np.float32)
        for t in range(steps):
            state = (state @ follow if t else state) * emitted[t]
            scale[t, :, 0] = state.sum(axis=1)
            state = state / scale[t]
            ahead[t] = state
        emitted /= scale
        behind = (behind / (ahead[-1] * behind).sum(axis=1, keepdims=True)).astype(np.float32)
        seen = np.empty_like(ahead)
        seen[-1] = ahead[-1] * behind
        for t in range(steps - 1, 0, -1):
            emitted[t] *= behind
            behind = emitted[t] @ follow.T
            seen[t - 1] = ahead[t - 1] * behind
        inner = real[1:].ravel()
        moves = ahead[:-1].reshape(-1, states)[inner].T @ emitted[1:].reshape(-1, states)[inner] * follow
        kept = real.ravel()
        symbols = segments.T.ravel()[kept]
        weights = seen.reshape(-1, states)[kept]
        emissions = np.stack([np.bincount(symbols, weights[:, k], len(self.emit)) for k in range(states)], axis=1)
        return seen[0], moves, emissions


def _segments(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut in rows of up to ``SEGMENT`` symbols, padded with -1; the rows' lengths; which rows begin a text."""
    sizes = np.array([len(t) for t in texts])
    rows = -(-sizes // SEGMENT)
    ends = np.cumsum(rows)
    first = np.zeros(ends[-1], bool)
    first[ends - rows] = True
    lengths = np.full(len(first), SEGMENT)
    lengths[ends - 1] = sizes - (rows - 1) * SEGMENT
    out = np.full((len(first), SEGMENT), -1, np.int32)
    for text, end, n in zip(texts, ends, rows):
        out[end - n:end].reshape(-1)[:len(text)] = text
    return out, lengths, first


def _alike(lengths: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """``rows``, the longest first, in groups that hold up to ``SYMBOLS_AT_ONCE`` symbols with their padding."""
    rows = rows[np.argsort(-lengths[rows], kind="stable")]
    while len(rows):
        n = max(1, SYMBOLS_AT_ONCE // int(lengths[rows[0]]))
        yield rows[:n]
        rows = rows[n:]


def train(texts: DataFrame, frequencies: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over a ``symbols`` column (unsigned 16-bit integers) of all training texts.

    ``frequencies`` are the symbols' counts. The start favours staying in a state and slightly different words
    in each; the same corpus always gives the same model.
    """
    share = (frequencies + 0.5) / (frequencies + 0.5).sum()
    noise = np.random.default_rng(0).uniform(0.5, 1.5, (len(share), states))
    emit = share[:, None] * noise
    model = HiddenMarkovModel(np.full(states, 1 / states),
                              np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(axis=0))
    size = len(share)
    sums = [F.sum(F.col("counts")[k]).alias(f"s{k}") for k in range(states)]
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            # Rows: one per symbol, then one per state that is left, then the first states.
            total = np.zeros((size + states + 1, states))
            for batch in batches:
                texts = [np.frombuffer(s, "<u2") for s in batch.column(0).to_pylist()]
                if texts:
                    starts, moves, emissions = model.expected_counts(texts)
                    total[:size] += emissions
                    total[size:size + states] += moves
                    total[-1] += starts
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.FixedSizeListArray.from_arrays(
                pa.array(total[rows].ravel()), states).cast(pa.list_(pa.float64()))], ["row", "counts"])

        # As many rows as the model has, however large the corpus.
        counts = texts.mapInArrow(expect, "row long, counts array<double>").groupBy("row").agg(*sums).toPandas()
        total = np.zeros((size + states + 1, states))
        total[counts["row"].to_numpy(np.int64)] = counts.drop(columns="row").to_numpy()
        emit = total[:size] + share[:, None]
        follow = total[size:size + states] + 0.1
        start = total[-1] + 0.1
        model = HiddenMarkovModel(start / start.sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from all texts that aren't ``held_out`` and score every whole text.

    Columns: ``doc_id``, ``held_out`` (false where the condition is null),
    ``n_tokens`` with the end of the text, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (a smoothed unigram model) and
    ``score`` (the hidden Markov model), both as the text's log10 probability.
    A null or empty text is its end alone. Repeated rows and null ids are
    scored like others; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_code(spark)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_column).cast("string").cast("binary").alias("text"))
    counts, _ = stored(rows.where("not held_out").select("text").mapInArrow(_count_words, "word binary, count long")
                       .groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    distinct, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    frequent = counts.where((F.length("word") > 0) & (F.length("word") <= FREQUENT_WORD_BYTES)).orderBy(
        F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    ends = counts.where(F.length("word") == 0).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    # Symbol 0 is the end, the last one any rare word.
    symbol_of = {END: 0, **{bytes(r["word"]): i for i, r in enumerate(frequent, 1)}}
    known = np.array([ends, *(r["count"] for r in frequent)], np.float64)
    rare_tokens = tokens - int(known.sum())
    rare_distinct = max(0, distinct - len(frequent) - (ends > 0))
    rare = len(known)
    base_norm = float(np.log10(tokens + 0.5 * (distinct + 1)))
    rare_norm = float(np.log10(rare_tokens + 0.5 * (rare_distinct + 1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        logs = np.append(np.log10(known + 0.5), 0.0)
        seen = np.append(known > 0, False)
        for part in parts_of(batches):
            symbols, rest, rest_counts, logged, n_known, n_tokens = [], [], [], [], [], []
            for text in part.column(2).to_pylist():
                words = text_words(text)
                ids = np.array([symbol_of.get(w, rare) for w in words], "<u2")
                others = Counter(words[i] for i in np.flatnonzero(ids == rare))
                symbols.append(ids.tobytes())
                rest.append(list(others))
                rest_counts.append(list(others.values()))
                logged.append(float(logs[ids].sum()))
                n_known.append(int(seen[ids].sum()))
                n_tokens.append(len(words))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + len(symbols)), pa.int64()), part.column(0), part.column(1),
                pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(logged, pa.float64()),
                pa.array(symbols, pa.binary()), pa.array(rest, pa.list_(pa.binary())),
                pa.array(rest_counts, pa.list_(pa.int64()))],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "logged", "symbols", "rare", "rare_counts"])
            row += len(symbols)

    texts, _ = stored(rows.mapInArrow(
        encode, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logged double, "
                "symbols binary, rare array<binary>, rare_counts array<long>"), "word-symbols")
    model = train(texts.where("not held_out").select("symbols"), np.append(known, float(rare_tokens)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = batch.column(batch.num_columns - 1).to_pylist()
            lengths = np.array([len(s) // 2 for s in symbols], np.int64)
            found = model.log10_likelihood(np.frombuffer(b"".join(symbols), "<u2"), lengths)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())],
                                             [*batch.schema.names[:-1], "found"])

    own = ("row", "doc_id", "held_out", "n_tokens", "n_known", "logged")
    scored = texts.select(*own, "symbols").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logged double, found double")
    words = texts.select("row", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("rare_counts").alias("n"))).alias("w"))
    words = words.select("row", "w.word", "w.n").join(counts, "word", "left")
    spelled = words.groupBy("row").agg(
        F.sum("n").alias("n_rare"), F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.5))).alias("rare_logged"))
    spelled = scored.join(spelled, "row", "left").na.fill(0, ["n_rare", "rare_known", "rare_logged"])
    return spelled.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logged") + F.col("rare_logged") - base_norm * F.col("n_tokens")).alias("base_score"),
        (F.col("found") + F.col("rare_logged") - rare_norm * F.col("n_rare")).alias("score"))
