"""Match names that are written differently: cities by spelling, committees by the words of their name.

Neither comparison looks at all pairs. Spellings one slip apart share a text
with one character taken out, and names that share half their words share one
of their rarest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger.config import DEFAULT, Settings
from civicledger.operators.identities import tidy
from civicledger.operators.lookups import registered_state_ids
from civicledger.scratch import remove_stored, stored

LEAST_LIKENESS = 0.5


def _one_slip_apart(a: Column, b: Column) -> Column:
    """Whether adding, removing or replacing a character, or swapping two neighbours, makes one text the other."""
    length = F.char_length(a)
    # The first place where they differ; a swap leaves everything else alike.
    same = F.aggregate(F.sequence(F.lit(1), length), F.lit(0), lambda n, i: F.when(
        (n == i - 1) & (F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))), i).otherwise(n))
    one, two = F.lit(1), F.lit(2)
    swapped = F.concat(F.substring(a, one, same), F.substring(a, same + 2, one), F.substring(a, same + 1, one),
                       F.substring(a, same + 3, length))
    return (F.levenshtein(a, b, 1) == 1) | ((length == F.char_length(b)) & (length >= two) & (a != b) & (swapped == b))


def _neighbours(places: DataFrame) -> DataFrame:
    """Each place with every neighbour of more rows: ``place``, ``other``, ``other_lines``."""
    text = F.col("place")
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    keys = places.withColumn("_key", F.explode(F.array_distinct(F.transform(
        F.concat(F.array(text), shorter), lambda t: F.xxhash64(t)))))
    others = keys.select("_key", F.col("place").alias("other"), F.col("lines").alias("other_lines"))
    met = keys.join(others, "_key").where("other_lines > lines").select("place", "other", "other_lines").distinct()
    return met.where(_one_slip_apart(F.col("place"), F.col("other")))


def city_spellings(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every city as written, with the spelling it stands for and whether the list of misspellings has it.

    A place points at its neighbour with most rows, which in turn may be a
    misspelling; pointers are followed to the end by doubling their length.
    """
    city = F.get("addresses", F.lit(0))["city"]
    cities, _ = stored(transactions.select(city.alias("city"), tidy(city).alias("place")).where("place is not null").groupBy(
        "city", "place").agg(F.count(F.lit(1)).alias("lines")), "cities")
    most = F.min_by("city", F.struct(-F.col("lines"), F.col("city")))
    places, _ = stored(cities.groupBy("place").agg(F.sum("lines").alias("lines"), most.alias("spelling")), "places")
    pointers, path = stored(_neighbours(places).groupBy("place").agg(
        F.min_by("other", F.struct(-F.col("other_lines"), F.col("other"))).alias("stands_for")), "spellings")
    while True:
        further = pointers.select(F.col("place").alias("stands_for"), F.col("stands_for").alias("_next"))
        moved, new_path = stored(pointers.join(further, "stands_for", "left").select(
            "place", F.coalesce("_next", "stands_for").alias("stands_for"), F.col("_next").isNotNull().alias("_moved")), "spellings")
        remove_stored(transactions.sparkSession, path)
        pointers, path = moved.drop("_moved"), new_path
        if moved.where("_moved").isEmpty():
            break
    spelled = places.select("place", "spelling").join(pointers, "place", "left").withColumn("stands_for", F.coalesce("stands_for", "place"))
    canonical = spelled.select("place", "stands_for").join(
        places.select(F.col("place").alias("stands_for"), F.col("spelling").alias("canonical")), "stands_for")
    return cities.join(canonical, "place").select(
        "city", "lines", "canonical", (X.canonical_city(F.col("city"), settings) == F.col("canonical")).alias("known"))


def _filled(text: Column) -> Column:
    """Text without outer white space; null if blank."""
    return F.nullif(X.strip(text), F.lit(""))


def _words(name: Column) -> Column:
    return F.array_distinct(F.filter(F.split(tidy(name), " "), lambda word: word != ""))


def _alike(repairs: DataFrame, committees: DataFrame) -> DataFrame:
    """Names that share at least half their words: ``filer_name``, ``filer_nid``, ``likeness``.

    Such names share one of each name's rarest words, so only those are joined.
    """
    names = repairs.select("filer_name", _words(F.col("filer_name")).alias("words")).distinct()
    known = committees.select("filer_nid", _words(F.col("committee_name")).alias("words")).distinct()
    known, _ = stored(known.where(F.size("words") > 0), "committee-names")
    spread = known.select(F.explode("words").alias("word")).groupBy("word").count()

    def rarest(df: DataFrame, key: str) -> DataFrame:
        ranked = df.select(key, "words", F.explode("words").alias("word")).join(spread, "word", "left").groupBy(key, "words").agg(
            F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))).alias("_ranked"))
        enough = F.size("words") - F.ceil(F.size("words") * LEAST_LIKENESS).cast("int") + 1
        return ranked.select(key, "words", F.explode(F.slice("_ranked", F.lit(1), enough)["word"]).alias("word"))

    met = rarest(names, "filer_name").join(rarest(known, "filer_nid").withColumnRenamed("words", "other"), "word").select(
        "filer_name", "filer_nid", "words", "other").distinct()
    likeness = F.size(F.array_intersect("words", "other")) / F.size(F.array_union("words", "other"))
    return met.groupBy("filer_name", "filer_nid").agg(F.max(likeness).alias("likeness")).where(F.col("likeness") >= LEAST_LIKENESS)


def roster_repairs(roster: DataFrame, filers: DataFrame, filings: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Committees that a roster row without a matching state id may mean, by the first evidence that finds any."""
    row = ["sos_id", "local_agency_id", "filer_name"]
    repairs, _ = stored(roster.select(*row).distinct().join(
        registered_state_ids(filers, settings), F.col("sos_id") == F.col("_sos"), "left_anti"), "roster-repairs")

    registered = lambda key: _filled(F.try_element_at(F.col("registrations"), F.lit(key)))
    filed = filings.select(
        F.col("filerMeta.filerId").alias("filer_nid"), F.col("filerMeta.commonName").alias("committee_name"),
        _filled(F.try_element_at(F.col("filerMeta.strings"), F.lit(settings.filing_sos_key))).alias("id")).join(
            filers.select(F.col("filerNid").alias("filer_nid")), "filer_nid", "left_semi").distinct()
    state_ids = filers.select(F.col("filerNid").alias("filer_nid"), registered(settings.sos_registration_key).alias("id")).union(
        filed.select("filer_nid", "id"))
    local_ids = filers.select(F.col("filerNid").alias("filer_nid"), registered("Local Agency Id").alias("id"))

    def by_id(evidence: int, ids: DataFrame, column: str) -> DataFrame:
        return repairs.withColumn("id", _filled(F.col(column))).join(ids.distinct(), "id").select(
            *row, "filer_nid", F.lit(evidence).alias("evidence"), F.lit(None).cast("double").alias("likeness"))

    alike = _alike(repairs, filed)
    best = alike.groupBy("filer_name").agg(F.max("likeness").alias("likeness"))
    by_name = repairs.join(alike.join(best, ["filer_name", "likeness"]), "filer_name").select(
        *row, "filer_nid", F.lit(3).alias("evidence"), "likeness")
    found, _ = stored(by_id(1, state_ids, "sos_id").union(by_id(2, local_ids, "local_agency_id")).union(by_name), "roster-matches")

    first = found.groupBy(*row).agg(F.min("evidence").alias("_first")).select(*(F.col(c).alias(f"_{c}") for c in row), "_first")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in row]
    chosen = found.join(first, [*same, F.col("evidence") == F.col("_first")]).select(
        *row, "filer_nid", F.element_at(F.array(*map(F.lit, ("state_id", "local_id", "name"))), F.col("evidence")).alias("evidence"),
        "likeness")
    unknown = repairs.join(first, same, "left_anti").select(
        *row, *(F.lit(None).cast(t).alias(c) for c, t in (("filer_nid", "string"), ("evidence", "string"), ("likeness", "double"))))
    return chosen.distinct().union(unknown)
