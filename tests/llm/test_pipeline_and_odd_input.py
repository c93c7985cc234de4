"""The corpus pipeline on small made-up tables, and operators on input they seldom meet."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storefront.llm import bpe, chat, language, quality, warc
from storefront.llm.jobs import tokenizer_path

SYLLABLES = ["ba", "ko", "mi", "ra", "lu", "ne", "to", "si"]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(SYLLABLES) for _ in range(3)) for _ in range(n))


def folder_of(spark, folder, documents, benchmark=()):
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("extra", [["n_chars", "score"], []])
def test_pipeline_keeps_clean_documents(spark, scratch, extra):
    clean, item, passage = prose(1, 200), prose(2, 30), prose(3, 60)
    near = clean.split()
    near[100] = "changed"
    texts = [
        clean, None, "", clean, " ".join(near), f"{prose(4, 50)} {item} {prose(5, 50)}",
        f"{prose(6, 90)} {passage}", f"{prose(7, 90)} {passage} {prose(8, 20)}", "short text",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for name in extra:
        documents = documents.withColumn(name, F.length("text") if name == "n_chars" else F.lit("kept"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, folder_of(spark, scratch, documents, [(1, item)])).collect()}
    assert set(kept) - {2} == {0, 1, 6, 7, 8}  # a null and an empty text may count as copies
    assert kept[0].text == clean and kept[6].text == texts[6]
    assert passage not in kept[7].text and kept[7].text.startswith(prose(7, 90))
    assert len(kept[0].token_ids) > 0 and kept[0].decoded.replace("</w>", "").replace(" ", "") == clean.replace(" ", "")
    if extra:
        assert kept[7].n_chars == len(kept[7].text) and kept[7].score == "kept"


def test_pipeline_of_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    assert corpus_pipeline.run(spark, folder_of(spark, scratch, empty)).count() == 0


def test_one_learned_language_and_signs_that_are_no_letters(spark):
    rows = [(i, prose(i, 20), "xx") for i in range(20)] + [(90, "½ ² Ⅷ 12 _", None), (91, None, None), (92, "ok", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_language(documents, language.fit_language(documents)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: "und" if i in (90, 91) else "xx" for i, *_ in rows}


@pytest.mark.parametrize("labelled", [1, 2, 6])
def test_quality_from_very_few_labels(spark, labelled):
    documents = spark.createDataFrame([(i, prose(i, 30)) for i in range(20)] + [(20, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(labelled)], "doc_id long, quality int")
    scores = [r.score for r in quality.score_quality(documents, quality.fit_quality(documents, labels)).collect()]
    assert len(scores) == 21 and all(0 <= s <= 1 for s in scores)


def test_archives_of_every_version_are_read(spark, scratch):
    payloads = [b"one", b"two WARC/1.0\r\n WARC/ three", b"", b"four"]
    records = b"".join(
        b"WARC/%s\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (version, i, len(p), p)
        for i, (version, p) in enumerate(zip([b"1.0", b"1.1", b"1.0", b"0.18"], payloads))
    )
    with gzip.open(f"{scratch}/old.warc.gz", "wb") as file:
        file.write(records)
    found = {r.record_id: bytes(r.payload) for r in warc.read_records(spark, f"{scratch}/old.warc.gz").collect()}
    assert found == {f"<urn:{i}>": p for i, p in enumerate(payloads)}


def test_replies_in_a_cycle_start_at_their_smallest_message(spark):
    links = [("a", "c"), ("b", "a"), ("c", "b"), ("d", "b"), ("x", None), ("y", "x"), ("s", "s")]
    messages = spark.createDataFrame(links, "message_id string, parent_id string")
    paths = {}
    for r in chat.root_to_leaf_paths(messages).collect():
        paths.setdefault(r.leaf_id, []).append((-r.up, r.message_id))
    assert {leaf: "".join(m for _, m in sorted(path)) for leaf, path in paths.items()} == {
        "c": "abc", "d": "abd", "y": "xy", "s": "s",
    }


def test_encoding_and_decoding_at_once(spark):
    documents = spark.createDataFrame([(1, prose(1, 40)), (2, None), (3, "")], "doc_id long, text string")
    tokenizer = tokenizer_path()
    apart = bpe.decode_tokens(bpe.encode_texts(documents, tokenizer), tokenizer).orderBy("doc_id")
    assert bpe.encode_and_decode(documents, tokenizer).orderBy("doc_id").collect() == apart.collect()
