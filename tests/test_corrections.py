"""Corrections of searches against a comparison of every term with every name."""

import random

from pyspark.sql import functions as F

from storefront import schemas
from storefront.operators import catalog, corrections
from tests.shop_rows import T0, catalog_tables, frame, joined_by_merge


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(terms, words):
    out = {}
    for term in terms:
        near = [(edits(term, w), -n, w) for w, n in words.items()]
        near = [x for x in near if x[0] <= 2 and x[0] < len(term)]
        if near:
            best = min(near)
            out[term] = (best[2], best[0])
    return out


def changed(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = rng.choice([text[:at] + rng.choice("abé%") + text[at:], text[:at] + text[at + 1:],
                           text[:at] + rng.choice("abé_") + text[at + 1:]])
    return text


def test_nearest_words_equal_a_full_comparison(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abcdeé", k=rng.randint(1, 30))): rng.randint(1, 3) for _ in range(300)}
    words |= {"".join(rng.choices("ab", k=n)): rng.randint(1, 3) for n in range(1, 16) for _ in range(6)}
    terms = {changed(rng, w, rng.randint(0, 3)) for w in words} | {"a", "\\", "a" * 300}
    terms = sorted(t for t in terms if t)
    got = corrections.nearest_words(
        spark.createDataFrame([(t,) for t in terms], "term string"),
        spark.createDataFrame(list(words.items()), "candidate string, tracks bigint"),
    )
    assert {r["term"]: (r["suggestion"], r["distance"]) for r in got.collect()} == expected(terms, words)


def test_long_texts_have_few_keys_and_still_meet_every_near_name(spark):
    name = "abcdefghijklmnopqrst"
    near = [name[:i] + x + name[i + d:j] + y + name[j + e:]
            for i in range(0, 18, 3) for j in range(i + 1, 20, 2)
            for x, d in (("", 1), ("#", 0), ("#", 1)) for y, e in (("", 1), ("#", 0), ("#", 1))]
    terms = spark.createDataFrame([(t,) for t in [*near, "", None]], "term string")
    words = spark.createDataFrame([(name, 1), (None, 1)], "candidate string, tracks bigint")
    got = corrections.nearest_words(terms, words).collect()
    assert {r["term"]: r["distance"] for r in got} == {t: edits(t, name) for t in near}
    keys = words.where("candidate is not null").select(
        F.size(corrections._name_keys(F.col("candidate"))), F.size(corrections._term_keys(F.col("candidate")))
    )
    # One key for each character of the first half, and two; for a term, three such halves and three ends.
    assert all(n <= limit for n, limit in zip(keys.first(), (12, 39), strict=True))


def test_keys_of_names_are_never_sent_whole(spark):
    terms = spark.createDataFrame([("thundr",)], "term string")
    near = corrections.nearest_words(terms, spark.createDataFrame([("thunder", 1)], "candidate string, tracks bigint"))
    assert [tuple(r) for r in near.collect()] == [("thundr", "thunder", 1)]
    assert joined_by_merge(near, "key")


def test_only_searches_without_results_are_corrected(spark):
    track, album, artist, genre = catalog_tables(spark)
    inner = catalog.catalog_inner(track, album, artist, genre)
    typed = ["Thunder", " thundr ", "THUNDR", "jaz", "jaxx", "volt prade", "éléctra", "electra", "polka", "  ", None, "rokk"]
    columns = schemas.SHOP_EVENT.fieldNames()
    rows = [
        tuple({"event_id": i, "session_id": 1, "ts": T0, "action": "search", "query": q}.get(c) for c in columns)
        for i, q in enumerate(typed)
    ]
    rows.append(rows[1])  # delivered twice
    got = corrections.search_corrections(inner, frame(spark, schemas.SHOP_EVENT, rows))
    assert {r["term"]: tuple(r)[1:] for r in got.collect()} == {
        "thundr": (2, "thunder", 1),
        "jaxx": (1, "jazz", 2),
        "volt prade": (1, "volt parade", 1),
        "éléctra": (1, "électra", 1),
        "electra": (1, "électra", 1),
        "polka": (1, None, None),
        "rokk": (1, "rock", 1),
    }
