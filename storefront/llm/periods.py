"""Find runs of words that repeat with a fixed period, and cut them to one period.

A run is a stretch of consecutive words in which words `period` apart are equal and
that cannot be made longer. Each word is matched with the latest earlier place where
the phrase that starts at it stands already. The distance to that place is a lag (a
diagonal of the table of all pairs of words). A word with the same lag as its neighbour
makes the diagonal's match one longer, and a diagonal that ends long enough is a run.

One earlier place is enough if the phrase has the right size: in a run of at least three
periods, a phrase no shorter than the period cannot stand any closer before itself. So
phrases of 1, 2, 4, ... words find all periods up to their own size, and only phrases
that stand twice in a text grow further. The work is n log n for a text of n words, also
when all its words are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.textbytes import Texts, runs_of_texts

MIN_WORDS = 24
MIN_PERIODS = 3

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_ARROW_RUN = pa.struct([(name, pa.int64()) for name in RUN.fieldNames()])


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first byte, end) of every word: a maximal piece without blank, tab or line break."""
    inside = (texts.data != 32) & ((texts.data < 9) | (texts.data > 13))
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.bounds] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    end = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    return np.searchsorted(texts.bounds, start, "right") - 1, start, end


def word_numbers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One number for each distinct word."""
    sizes = end - start
    bounds = np.r_[0, np.cumsum(sizes)]
    letters = data[np.repeat(start - bounds[:-1], sizes) + np.arange(bounds[-1])]
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def find_runs(
    row: np.ndarray, word: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, smallest period) of all runs, by first word, then period.

    `row` tells the text of each word and ascends; no run crosses texts. A run has at
    least `min_words` words and `min_periods` (3 or more) periods.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    n = len(word)
    found = [np.zeros((3, 0), np.int64)]
    size, at = 1, np.arange(n)
    phrase = row * (word.max(initial=0) + 1) + word
    longest = np.bincount(row).max(initial=0)
    while len(at) and min_periods * (size // 2 + 1) <= longest:
        order = np.argsort(phrase, kind="stable")
        again = phrase[order[1:]] == phrase[order[:-1]]
        lag = np.zeros(len(at), np.int64)
        lag[order[1:][again]] = at[order[1:][again]] - at[order[:-1][again]]
        own = np.flatnonzero((lag > size // 2) & (lag <= size))
        if len(own):
            place, step = at[own], lag[own]
            fresh = np.r_[True, (np.diff(place) != 1) | (np.diff(step) != 0)]
            first = np.flatnonzero(fresh)
            matched = np.diff(np.r_[first, len(own)])
            length = matched - 1 + size + step[first]
            found.append(np.stack([place[first] - step[first], length, step[first]]))
        number = np.empty(len(at), np.int64)
        number[order] = np.cumsum(np.r_[0, ~again])
        twice = np.zeros(len(at), bool)
        twice[order[1:][again]] = twice[order[:-1][again]] = True
        known = np.full(n + size, -1)
        known[at[twice]] = number[twice]
        at = at[twice]
        at = at[known[at + size] >= 0]
        phrase = known[at] * len(number) + known[at + size]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    enough = length >= np.maximum(min_words, min_periods * period)
    order = np.lexsort((period[enough], start[enough]))
    return start[enough][order], length[enough][order], period[enough][order]


def _collapsed(texts: Texts, row, start, end, kept) -> list[bytes]:
    """The kept words of each text, joined by one blank."""
    change = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(change, start[kept], 1)
    np.add.at(change, end[kept], -1)
    stays = np.cumsum(change[:-1]) > 0
    later = start[kept][1:][row[kept][1:] == row[kept][:-1]] - 1
    stays[later] = True
    data = texts.data.copy()
    data[later] = 32
    ends = np.r_[0, np.cumsum(stays)][texts.bounds]
    joined = data[stays].tobytes()
    return [joined[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _runs_of(texts: Texts, min_words: int, min_periods: int) -> tuple[list[list[dict]], list[bytes]]:
    row, start, end = word_spans(texts)
    first, length, period = find_runs(row, word_numbers(texts.data, start, end), min_words, min_periods)
    repeats = np.zeros(len(row) + 1, np.int64)
    np.add.at(repeats, first + period, 1)
    np.add.at(repeats, first + length, -1)
    words_before = np.searchsorted(row, np.arange(texts.rows))
    runs: list[list[dict]] = [[] for _ in range(texts.rows)]
    if len(first):
        owner = row[first]
        for r, s, n, p in zip(*(v.tolist() for v in (owner, first - words_before[owner], length, period))):
            runs[r].append({"start": s, "length": n, "period": p})
    return runs, _collapsed(texts, row, start, end, np.cumsum(repeats[:-1]) == 0)


def collapse_runs(
    documents: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Add `runs` (start, length and period in words, by start, then period) and `collapsed`.

    `collapsed` holds the text's words joined by one blank, without those that only repeat
    the first period of a run. Null, empty and blank texts have no runs and collapse to
    ''. Equal rows give equal results. Columns already named runs or collapsed are replaced.
    """
    documents = documents.drop("runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in runs_of_texts(batch[text]):
                runs, collapsed = _runs_of(texts, min_words, min_periods)
                part = batch.slice(texts.first, texts.rows)
                yield part.append_column("runs", pa.array(runs, pa.list_(_ARROW_RUN))).append_column(
                    "collapsed", pa.array(collapsed, pa.binary()).cast(pa.string())
                )

    added = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, *added]))


def _strongest(runs: str) -> Column:
    """The run with the most periods; ties go to the smallest start, then period."""
    return F.reduce(
        F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))),
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def report_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Per document: the number of runs, the one with the most periods, and digests of all runs
    and of the collapsed text. Without runs, the columns of the strongest one are null."""
    found = collapse_runs(documents.select("doc_id", "text"), "text", min_words, min_periods).drop("text")
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[name].cast("string") for name in RUN.fieldNames()]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.withColumn("best", _strongest("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
