"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed by estimated accuracy.

No rule decides alone. Expectation-maximisation looks at which votes occur
together over all documents and estimates, without labels, how often each
rule is right; a document's posterior probability of being good then follows
from its votes. Only DataFrame
functions are used: documents with equal votes are counted together, so every
step of the estimate reads a table of at most three to the power of the
number of rules rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.runtime import remove_stored, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stops", "n_capitals")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(_without(text, characters))).cast("long")


def text_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct column ``features`` of counts over each whole text; a null text counts as empty.

    ``n_repeat_words`` is the number of words that lie in an eight-word window
    occurring more than once in the text, the first occurrence included.
    """
    own = {name: f"__{name}" for name in ("text", "words", "lines", "windows", "sorted", "starts")}
    text, words, lines, windows, ordered, starts = (F.col(c) for c in own.values())
    df = docs.withColumn(own["text"], F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    df = df.withColumns({
        own["words"]: F.when(trimmed != "", F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>")),
        own["lines"]: F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
    })
    last = F.size(words) - (WINDOW_WORDS - 1)
    df = df.withColumn(own["windows"], F.when(last > 0, F.transform(
        F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))))
    # Sorted by hash, equal windows are neighbours. Only texts that repeat a window are sorted.
    df = df.withColumn(own["sorted"], F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn(own["starts"], F.sort_array(F.transform(F.filter(ordered, lambda w, k: F.coalesce(
        F.get(ordered, k - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(
            F.get(ordered, k + 1)["h"] == w["h"], F.lit(False))), lambda w: w["i"])))
    covered = F.transform(starts, lambda i, k: F.least(F.lit(WINDOW_WORDS), F.get(starts, k + 1) - i))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0))
    features = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        _count_of(text, ".!?").alias("n_stops"),
        _count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"))
    # Exploding the one struct keeps the optimiser from computing it anew for every field that is used.
    return df.select(*(df[c] for c in docs.columns if c != "features"), F.explode(F.array(features)).alias("features"))


def base_failed(features: Column) -> Column:
    """Texts that no vote can save: under 20 words, or over 30 % of the words in repeated windows."""
    n = features["n_words"]
    return (n < 20) | (100 * features["n_repeat_words"] > 30 * n)


def quality_votes(features: Column) -> dict[str, Column]:
    """Each rule's vote: 1 for a good text, -1 for a bad one, 0 where it has nothing to say.

    Two rules speak for texts without symbols or running capitals, one for the
    rhythm of their sentences and one for their variety; the others each speak
    against one fault.
    """
    n, chars, stops = features["n_words"], features["word_chars"], features["n_stops"]
    plain = ((n >= 20) & chars.between(2 * n, 14 * n) & (50 * features["n_symbols"] < n)
             & (5 * features["n_capitals"] < chars))
    in_favour = {
        "sentences": plain & (60 * stops > n) & (3 * stops < n),
        "variety": plain & (10 * features["n_repeat_words"] <= n),
    }
    against = {
        "short": n < 20,
        "word_length": ~chars.between(2 * n, 14 * n),
        "symbols": 10 * features["n_symbols"] > n,
        "repeated_lines": 4 * features["n_dup_lines"] > features["n_lines"],
        "repeated_words": 10 * features["n_repeat_words"] > 3 * n,
        "no_sentences": (200 * stops < n) | (2 * stops > n),
        "capitals": 2 * features["n_capitals"] > chars,
    }
    return {**{rule: F.when(virtue, 1).otherwise(0) for rule, virtue in in_favour.items()},
            **{rule: F.when(fault, -1).otherwise(0) for rule, fault in against.items()}}


@dataclass(frozen=True)
class VoteModel:
    """How often each rule is right when it votes. Without votes, good and bad are equally likely."""

    right: dict[str, float]

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability that a text with these votes is good."""
        weighed = (vote * log(self.right[rule] / (1 - self.right[rule])) for rule, vote in votes.items())
        return 1 / (1 + F.exp(-reduce(add, weighed)))


def fit_votes(votes: DataFrame, rounds: int = 20, tolerance: float = 1e-4) -> VoteModel:
    """Estimate the model from the vote columns of all documents by expectation-maximisation.

    Every rule starts out right nine times in ten. Estimates stay between 0.6
    and 0.99: a rule is taken to be better than chance, and no single vote is
    ever final. Without documents the start is returned.
    """
    rules = votes.columns
    patterns, path = stored(votes.groupBy(*rules).count().coalesce(1), "vote-patterns")
    model = VoteModel(dict.fromkeys(rules, 0.9))
    for _ in range(rounds):
        good = model.posterior({rule: F.col(rule) for rule in rules})
        right = {rule: F.when(F.col(rule) == 1, good).when(F.col(rule) == -1, 1 - good) for rule in rules}
        # A rule that never votes has nothing to average and keeps its estimate.
        shares = patterns.agg(*((F.sum(F.col("count") * right[rule]) / F.nullif(F.sum(F.col("count") * F.abs(rule)), F.lit(0))).alias(rule)
                                for rule in rules)).first().asDict()
        fitted = {rule: model.right[rule] if shares[rule] is None else min(0.99, max(0.6, shares[rule]))
                  for rule in rules}
        moved = max(abs(fitted[rule] - model.right[rule]) for rule in rules)
        model = VoteModel(fitted)
        if moved < tolerance:
            break
    remove_stored(votes.sparkSession, path)
    return model


def score_features(featured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (the posterior probability) and ``kept`` to rows with ``features``.

    The rules' accuracies are estimated from the same rows, those that fail
    the base included.
    """
    votes = quality_votes(F.col("features"))
    model = fit_votes(featured.select(*(vote.alias(rule) for rule, vote in votes.items())))
    failed = base_failed(F.col("features"))
    return featured.withColumns({"base_failed": failed, "quality": model.posterior(votes)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def good_documents(docs: DataFrame, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns only.

    Rows are stored with their features, which takes as much disk as they do:
    the rules' accuracies are then estimated without reading a text, and each
    row is judged where it lies, so no text is shuffled or joined. A null or
    empty text has no words and goes; repeated rows are judged alike.
    """
    own = "__text_features"
    featured, _ = stored(text_features(docs.select(F.struct("*").alias(own)), f"{own}.{text_column}"), "text-features")
    return score_features(featured, threshold).where("kept").select(f"{own}.*")
