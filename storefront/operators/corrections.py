"""Suggestions for searches that find nothing: the catalog name or word probably meant.

Comparing every such term with every name would be terms x names, and both grow. Instead, texts
that differ by few edits meet on a shared key, by an equi-join, and the edit distance then decides:

- Two texts at most two edits apart become equal once up to two characters are deleted from each.
  Short names are filed under all texts that such deletions give.
- That is too many for long names. Of two edits, at most one falls into the first half of the name,
  or both do and the second half is unchanged. So the first half is filed under what at most one
  deletion gives, the second half only as it is, and both are looked up with every start or end of
  the term that may correspond to them.

No near name is missed, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.operators.search import SEARCHED_FIELDS, search_term, search_terms, without_results
from storefront.session import materialize

MAX_EDITS = 2

# Names up to this length are filed whole, longer ones by their halves.
SHORT_NAME = 10


def _without_each(text: Column) -> Column:
    """The texts left when one character is deleted, for each place."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _up_to_one_deleted(text: Column) -> Column:
    return F.concat(F.array(text), _without_each(text))


def _up_to_two_deleted(text: Column) -> Column:
    return F.concat(F.array(text), F.flatten(F.transform(_without_each(text), _up_to_one_deleted)))


def _keys(part: str, texts: Column) -> Column:
    """Keys as 4-byte numbers: short to shuffle, and a chance collision only costs one comparison."""
    return F.transform(texts, lambda text: F.hash(F.lit(part), text))


def _name_keys(name: Column) -> Column:
    half = F.floor(F.length(name) / 2).cast("int")
    by_halves = F.concat(
        _keys("start", _up_to_one_deleted(F.substring(name, F.lit(1), half))),
        _keys("end", F.array(F.substring(name, half + 1, F.length(name)))),
    )
    whole = _keys("whole", _up_to_two_deleted(name))
    return F.array_distinct(F.when(F.length(name) <= SHORT_NAME, whole).otherwise(by_halves))


def _term_keys(term: Column) -> Column:
    """All keys under which a name at most MAX_EDITS from the term can be filed."""
    size = F.length(term)
    none = F.array().cast("array<int>")
    # The name is at most MAX_EDITS longer or shorter than the term, so the place in the term that
    # corresponds to the name's middle is at most one character from the term's own middle.
    middle = F.floor(size / 2).cast("int")
    lengths = F.sequence(F.greatest(middle - 1, F.lit(0)), middle + 1)
    starts = F.transform(lengths, lambda n: F.substring(term, F.lit(1), n))
    ends = F.transform(lengths, lambda n: F.substring(term, n + 1, size))
    by_halves = F.concat(_keys("start", F.flatten(F.transform(starts, _up_to_one_deleted))), _keys("end", ends))
    return F.array_distinct(
        F.concat(
            F.when(size <= SHORT_NAME + MAX_EDITS, _keys("whole", _up_to_two_deleted(term))).otherwise(none),
            F.when(size > SHORT_NAME - MAX_EDITS, by_halves).otherwise(none),
        )
    )


def catalog_words(catalog: DataFrame) -> DataFrame:
    """(candidate, tracks): every name of the catalog and every word of one, in the form of
    search terms, with the number of tracks that have it among their names and words."""
    names = F.filter(F.array(*[search_term(F.col(c)) for c in SEARCHED_FIELDS]), lambda name: name.isNotNull())
    words = F.flatten(F.transform(names, lambda name: F.split(name, r"(?U)\s+")))
    return (
        catalog.select(F.explode(F.array_distinct(F.concat(names, words))).alias("candidate"))
        .where(F.length("candidate") > 0)
        .groupBy("candidate")
        .agg(F.count(F.lit(1)).alias("tracks"))
    )


def nearest_words(terms: DataFrame, words: DataFrame) -> DataFrame:
    """(term, suggestion, distance) for each term with a candidate at most MAX_EDITS away and nearer
    than the term is long. Ties go to the candidate of more tracks, then to the first in order."""
    distance = F.levenshtein("term", "candidate", MAX_EDITS)  # -1 if farther
    asked = terms.select("term", F.explode(_term_keys(F.col("term"))).alias("key"))
    filed = words.select("candidate", "tracks", F.explode(_name_keys(F.col("candidate"))).alias("key"))
    # A table of keys is far larger than the texts it is made from, by which Spark judges
    # whether to send it whole to every executor; a sort-merge join keeps it distributed.
    near = (
        asked.join(filed.hint("merge"), "key")
        .select("term", "candidate", "tracks", distance.alias("distance"))
        .where((F.col("distance") >= 0) & (F.col("distance") < F.length("term")))
    )
    best = F.min(F.struct("distance", (-F.col("tracks")).alias("fewer"), "candidate")).alias("best")
    return near.groupBy("term").agg(best).select(
        "term", F.col("best.candidate").alias("suggestion"), F.col("best.distance").cast("int").alias("distance")
    )


def search_corrections(catalog: DataFrame, shop_event: DataFrame) -> DataFrame:
    """Each search term that finds no track, how often it was searched, and the name or word
    probably meant; without a suggestion, the catalog has a gap rather than the visitor a typing error."""
    terms = materialize(
        search_terms(shop_event).groupBy("term").agg(F.count(F.lit(1)).alias("searches")), "search-terms"
    )
    missed = without_results(catalog, terms.withColumnRenamed("term", "query")).withColumnRenamed("query", "term")
    missed = materialize(missed, "missed-terms")
    return missed.join(nearest_words(missed, catalog_words(catalog)).hint("merge"), "term", "left").select(
        "term", "searches", "suggestion", "distance"
    )
