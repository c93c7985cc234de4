"""Training-data operators on small made-up rows, against brute force or an exact round trip."""

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefront.llm import bpe, chat, decontamination, jobs, language, near_duplicates, quality, repeats, sharding, topk, warc
from storefront.llm.suffix_array import common_prefixes, suffix_array

WORDS = [a + b + c for a in ("ba", "ko", "mi") for b in ("ra", "lu", "ne") for c in ("t", "n", "s", "")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, short, repeated, periodic, accented and long texts; ids with gaps."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    made = [None, "", " \n", "one two", base, base, " ".join(near), prose(2, 80), "x" * 450, "é" * 120,
            prose(3, 3000), prose(4, 40) + " " + base, "ab " * 100]
    return [(3 * i - 6, text) for i, text in enumerate(made)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").withColumns({"score": F.lit("x"), "shard": F.lit("y")})


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(0)
    for n in range(1, 80):
        data = draw.integers(0, 1 + n % 4, n).astype(np.uint8)
        order = sorted(range(n), key=lambda i: data[i:].tobytes())
        assert suffix_array(data).tolist() == order
        shared = common_prefixes(data, np.array(order))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:].tobytes(), data[b:].tobytes()]))


def test_repeated_passages_against_brute_force(documents, texts):
    got = {r.doc_id: r for r in repeats.repeats_by_document(documents).collect()}
    seen = set()
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        kept = bytes(b for b, out in zip(data, gone) if not out)
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(data), int(gone.sum()))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    whole = repeats.cut_repeats(documents.select("doc_id", "text"), letters=True)
    assert "�" not in "".join(r.text for r in whole.collect())


def test_a_phrase_in_most_texts_is_not_compared_in_one_piece(spark, monkeypatch):
    """Phrases shorter and longer than a window, with other words around them in each text."""
    short, long_ = prose(70, 15)[:70], prose(71, 40)[:150]
    texts = [f"{prose(100 + i, 30)} {short} {prose(400 + i, 30)} {long_} {prose(700 + i % 200, 30)}" for i in range(300)]
    compare, most = repeats._compare_fragments, 8_000

    def watched(batches, size):
        held = Counter()
        for batch in batches:
            for anchor, data in zip(batch["anchor"].to_pylist(), batch["data"].to_pylist()):
                held[anchor] += len(data)
            assert max(held.values(), default=0) <= most
            yield from compare(iter([batch]), size)

    monkeypatch.setattr(repeats, "SHARD_BYTES", most)
    monkeypatch.setattr(repeats, "_compare_fragments", watched)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.kept_sha256 for r in repeats.repeats_by_document(table).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        assert got[doc_id] == hashlib.sha256(bytes(b for b, out in zip(data, gone) if not out)).hexdigest()


def test_near_duplicates(documents):
    classes = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(documents).collect()}
    assert len(classes) == 13
    assert classes[6] == classes[9] == classes[12] == 6
    assert classes[15] == 15 and classes[27] == 27
    assert classes[-6] == classes[-3] == classes[0] == -6


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    """Copies of copies: many are similar to some other text of the group, but not to its head."""
    draw, made = random.Random(5), [prose(50, 90).split()]
    for i in range(150):
        text = list(draw.choice(made))
        for _ in range(draw.randint(1, 3)):
            text[draw.randrange(len(text))] = f"new{i}x{draw.randrange(99)}"
        made.append(text)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in made]
    root = list(range(len(made)))
    for b in range(len(made)):
        for a in range(b):
            if root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(table).collect()}
    assert len(set(root)) > 1
    assert [got[i] for i in range(len(made))] == root


def test_benchmark_leaks(spark, documents):
    items = [(1, " ".join(prose(3, 3000).split()[500:530]).upper()), (2, prose(99, 30)), (3, "one two"), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for in_pass in (1, 100):
        found = decontamination.find_leaks(documents, benchmark, in_pass).collect()
        assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(24, 1, 1.0)]


def test_benchmark_leaks_in_accented_capitals(spark):
    """Accented, Greek and Cyrillic words; the lower case of İ and Ⱥ has more bytes, that of ẞ fewer."""
    item = " ".join(f"{a}{b}" for a in ("é", "ñandú", "über", "σοφόσ", "жук", "ⱥ", "i̇") for b in ("ra", "lu", "ße", "çõ"))
    copy = item.replace("i̇", "İ").replace("ß", "ẞ").upper()
    assert copy.lower() == item and len(copy.encode()) != len(item.encode())
    documents = spark.createDataFrame([(1, f"Où: {copy}. Fin")], "doc_id long, text string")
    (found,) = decontamination.find_leaks(documents, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert (found.item_id, found.similarity) == (5, 1.0)
    assert documents.first().text.encode()[found.start_byte : found.end_byte].decode() == copy


def test_fingerprint_lookup_misses_no_item_within_the_radius():
    draw = random.Random(2)
    index = decontamination.BenchmarkIndex([prose(i, 30) for i in range(40)])
    for _ in range(200):
        item = draw.randrange(40)
        changed = index.prints[item]
        for bit in draw.sample(range(64), draw.randint(0, decontamination.RADIUS)):
            changed ^= 1 << bit
        assert item in index.within_radius(30, changed)


def test_exact_top_k(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(0, 0.2, 12).tolist()) for i in range(300)] + [(i, [0.5] * 12) for i in range(300, 340)]
    odd = [(400, None), (401, [float("nan")] * 12), (402, [None] * 12), (403, [0.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = topk.whole_vectors(table)
    held = {r.vec_id: np.array(r.vector) for r in whole.collect()}
    assert len(held) == 341
    got = {}
    for r in topk.exact_top_k(whole, F.col("vec_id") % 50 == 0, 5, block_rows=60, query_rows=3).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, best in got.items():
        scores = sorted((-int(v @ held[query]), i) for i, v in held.items() if i != query)[:5]
        assert best == [(i, -s) for s, i in scores]
    assert len(got) == 7


def test_shards(documents):
    rows = sharding.shuffle_into_shards(documents.unionByName(documents), 4, bucket_bytes=2000).collect()
    assert Counter(r.doc_id for r in rows) == {3 * i - 6: 2 for i in range(13)}
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} == {6, 7}


def test_reply_trees(spark):
    """Made-up turns: 1 <- 2 <- 3 and 1 <- 4, where the shorter branch scores higher."""
    rows = [(7, 1, None, "user", "a <turn:user> &lt; é", 0.5), (7, 2, 1, "assistant", "low", 0.1), (7, 3, 2, "user", None, 0.1),
            (7, 4, 1, "assistant", "</turn>\n high", 0.9)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    out = chat.format_branches(messages, branches=2).orderBy("rank")
    assert [r.leaf_id for r in out.collect()] == [4, 3]
    best = out.select(chat.read_turns(F.col("formatted")).alias("turns"), "formatted", "loss_spans").first()
    assert [tuple(t) for t in best.turns] == [("user", rows[0][4]), ("assistant", rows[3][4])]
    (span,) = best.loss_spans
    assert best.formatted.encode()[span.start : span.start + span.length] == b"&lt;/turn&gt;\n high"
    assert chat.format_branches(messages.limit(0)).count() == 0


def test_archives_round_trip(spark):
    html = {1: None, 2: "", 3: "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\ny", 4: "same é", 5: "same é"}
    pages = spark.createDataFrame([(i, None if i == 3 else "http://a.example/\n", h) for i, h in html.items()], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 2, 2: None, 3: None, 4: 5, 5: None}
    for i, row in rows.items():
        data = (html[i] or "").encode()
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_tokens_equal_the_tokenizers_library(documents, texts):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path()
    known = Tokenizer.from_file(path)
    odd = ["a<|endoftext|>b", "ΑΣ ΣΑ İ", "a\x1cb", "日本 ½ 12", "it's WE'LL ''d", "🤦🏽‍♂️ é"]
    table = documents.select("text").unionByName(documents.sparkSession.createDataFrame([(t,) for t in odd], "text string"))
    for row in bpe.decode_tokens(bpe.encode_texts(table, path), path).collect():
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_quality_and_language_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = jobs.table(spark, tables, "labels")
    rated = jobs.document_quality(spark, tables).where("held_out").join(labels, "doc_id")
    assert rated.where("predicted = quality").count() >= 0.9 * rated.count()
    told = jobs.document_languages(spark, tables).where("held_out").join(jobs.table(spark, tables, "documents"), "doc_id")
    assert told.where("lang_pred = lang").count() >= 0.97 * told.count()


def test_a_rare_language_is_learned(spark):
    """Made-up languages: two common ones, and one that a single text is written in."""
    rare = "wyxu vyzzu xywu zuvy wuzxy"
    rows = [(i, prose(i, 20) if i % 2 else prose(i, 20).translate(str.maketrans("abkmi", "odghe")), "ab"[i % 2]) for i in range(2000)]
    documents = spark.createDataFrame([*rows, (2000, rare, "c")], "doc_id long, text string, lang string")
    model = language.fit_language(documents, max_rows=60)
    assert model.languages == ["a", "b", "c"]
    asked = documents.where("doc_id >= 1990").drop("lang")
    told = {r.doc_id: r.lang_pred for r in language.predict_language(asked, model).collect()}
    assert told == {i: "ab"[i % 2] for i in range(1990, 2000)} | {2000: "c"}


def test_models_without_training_rows(documents):
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("quality"))
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()
    assert {r.score for r in scored} == {0.5}
    model = language.fit_language(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.predict_language(documents, model).collect()} == {language.UNKNOWN}


def test_empty_tables(documents):
    none = documents.limit(0)
    assert repeats.repeats_by_document(none).count() == 0
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert sharding.shuffle_into_shards(none, 3).count() == 0
