"""Word runs, token files and hash trees on small made-up rows, against plain Python."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storefront.llm import jobs, merkle, periods, token_files
from storefront.session import new_stage_folder

DOCUMENT = "doc_id long, source string, lang string, n_chars int, text string, runs string, place string"


def runs_by_comparison(words, min_words, min_periods):
    """Every stretch of equal distance, by comparing all words; the smallest period of each."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - start >= max(min_words, min_periods * period):
                found.setdefault((start, i - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_text(draw):
    words = [str(draw.randrange(draw.choice([1, 2, 20]))) for _ in range(draw.choice([0, 5, 40, 160]))]
    for _ in range(3 if words else 0):
        first, period = draw.randrange(len(words)), draw.randrange(1, 12)
        for i in range(first + period, min(len(words), first + draw.randrange(80))):
            words[i] = words[i - period]
    return "".join(word + draw.choice([" ", "  ", "\n", "\t\x0b"]) for word in words)


@pytest.mark.parametrize("min_words,min_periods", [(24, 3), (1, 4)])
def test_runs_of_words_against_comparing_all_words(spark, min_words, min_periods):
    draw = random.Random(min_words)
    texts = [None, "", " \n ", "é" * 50, "no blank " * 30, "one " * 40_000, *(periodic_text(draw) for _ in range(250))]
    documents = spark.createDataFrame([(i, None, None, None, t, "x", "y") for i, t in enumerate(texts)], DOCUMENT)
    rows = {r.doc_id: r for r in periods.collapse_runs(documents, "text", min_words, min_periods).collect()}
    reports = {r.doc_id: r for r in periods.report_runs(documents, min_words, min_periods).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        wanted = [(0, 40_000, 1)] if len(words) == 40_000 else runs_by_comparison(words, min_words, min_periods)
        dropped = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert [tuple(r) for r in rows[doc_id].runs] == wanted
        assert rows[doc_id].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(wanted, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        report = reports[doc_id]
        assert (report.n_runs, report.start, report.length, report.period) == (len(wanted), *best)
        assert report.exponent_milli == (1000 * best[1] // best[2] if wanted else None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in wanted)
        assert report.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_runs_of_an_empty_table(spark):
    assert periods.report_runs(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark):
    """Odd blanks, special tokens, punctuation and long texts, over several files."""
    draw = random.Random(5)
    pieces = [" ", "  ", "\n", " ", " ", "\u0085", "\x1c", "a", "b", "é", "漢", "<|endoftext|>", "'s", "12", "..", ",", "!"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(30))) for _ in range(1500)]
    rows = [(3 * i, text) for i, text in enumerate([*texts, "", "long text, " * 20_000])] + [(-5, None), (3, "twice"), (None, "first")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"ids": F.lit(1), "file": F.lit(2)})
    name = jobs.tokenizer_path(name=jobs.BYTE_TOKENIZER)
    path = new_stage_folder(spark, "test-token-files")
    token_files.write_token_files(documents.repartition(5), name, path, end_id=7, file_bytes=40_000)
    stored = token_files.read_token_files(spark, path)
    assert spark.read.orc(path).select("file").distinct().count() > 3
    got = sorted(stored.collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(name), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in token_files.with_checksums(stored).collect()}
    assert sums == {(r.doc_id, r.start): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}


def test_token_files_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.store_tokens(empty, jobs.tokenizer_path(name=jobs.BYTE_TOKENIZER)).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*fields):
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, leaf):
    for level in levels[:-1]:
        run = leaf - leaf % 3
        yield level[run:leaf], level[leaf + 1 : run + 3]
        leaf //= 3


@pytest.mark.parametrize("block", [9, merkle.BLOCK])
def test_hash_tree_against_one_built_whole(spark, block):
    draw = random.Random(block)
    sources = [None, "", "é", "z", *["hot"] * 8, *map(str, range(30))]
    texts = [None, "", "same", "a\nb"]
    rows = [(2 * i - 9, draw.choice(sources), None, draw.choice([None, 3]), draw.choice(texts), "x", "y") for i in range(400)]
    documents = spark.createDataFrame(rows, DOCUMENT).repartition(5).withColumn("found_text", F.replace("text", F.lit("\n")))
    got = {r.doc_id: r for r in merkle.verify_documents(documents, block=block).collect()}
    assert len(got) == len(rows)
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {name: [r[:5] for r in rows if r[1] == name] for name in names}
    trees = {name: levels_of([record(*r) for r in own[name]]) for name in names}
    top = levels_of([trees[name][-1][0] for name in names])
    for place, name in enumerate(names):
        for i, row in enumerate(own[name]):
            text = row[4] and row[4].replace("\n", "")
            version, proof = [record(*row[:4], text)], []
            for before, after in [*siblings(trees[name], i), *siblings(top, place)]:
                proof += before + after
                version.append(sha(*before, version[-1], *after))
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (trees[name][0][i], trees[name][-1][0], top[-1][0])
            assert (found.proof_sha256, found.version) == (sha(*proof), version)
            assert found.verified == (text == row[4])


def test_hash_tree_of_few_or_equal_rows(spark):
    one = (1, None, None, None, None, "x", "y")
    for rows in ([], [one], [one, one, (2, *one[1:])]):
        documents = spark.createDataFrame(rows, DOCUMENT).withColumn("found_text", F.col("text"))
        got = merkle.verify_documents(documents).collect()
        assert len(got) == len(rows) and all(r.verified for r in got)
    leaves = sorted((r.doc_id, r.leaf) for r in got)
    assert got[0].root == sha(*(leaf for _, leaf in leaves))
