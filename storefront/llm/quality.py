"""Score how likely a text is good training material.

Words get vectors by random indexing: every word has a fixed sparse random index
vector, and a word's context vector sums those of its neighbours. A document is the
mean over its words; a two-layer network, trained in numpy, turns it into a score,
and one temperature, fitted on rows the network did not see, makes scores read as
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.textbytes import Texts, mixed, prefix_hashes, runs_of_texts, substring_hashes

DIMENSIONS = 48
HIDDEN = 32
VOCABULARY = 20_000
TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 32_000
REPEATED = np.uint64(1)
_KIND = np.full(256, 2, np.uint8)  # 0 white space, 1 letters, digits and non-ASCII bytes, 2 marks
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1


class QualityModel(NamedTuple):
    """All a scoring task needs: known words, their vectors, network weights, temperature."""

    keys: np.ndarray
    vectors: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float


def terms_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every word and every run of marks, in order; case counts.

    A word that repeats the one before it gives the key REPEATED.
    """
    kind = _KIND[texts.data]
    first = np.ones(len(kind), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    start = np.flatnonzero(first)
    end = np.r_[start[1:], len(kind)][: len(start)]
    filled = kind[start] > 0
    start, end = start[filled], end[filled]
    row = np.searchsorted(texts.bounds, start, "right") - 1
    key = substring_hashes(prefix_hashes(texts.data), start, end)
    again = np.flatnonzero((row[1:] == row[:-1]) & (key[1:] == key[:-1])) + 1
    key[again] = REPEATED
    return row, key


def index_vectors(keys: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Fixed sparse random vectors: four entries of 1 or -1 for each key."""
    out = np.zeros((len(keys), dimensions), np.float32)
    draws = mixed(keys + np.uint64(1))
    rows = np.arange(len(keys))
    for i in range(4):
        part = (draws >> np.uint64(16 * i)) & np.uint64(0xFFFF)
        out[rows, (part >> np.uint64(1)).astype(np.int64) % dimensions] += 1 - 2 * (part & np.uint64(1)).astype(np.float32)
    return out


def word_vectors(runs: list[tuple[np.ndarray, np.ndarray]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Context vectors of the most frequent `size` keys over (row, key) runs."""
    keys, counts = np.unique(np.concatenate([k for _, k in runs]), return_counts=True)
    keys = np.sort(keys[np.argsort(-counts, kind="stable")[:size]])
    context = np.zeros((len(keys), DIMENSIONS), np.float32)
    own = index_vectors(keys)
    for row, key in runs:
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = keys[at] == key
        for apart in (1, 2):
            near = (row[apart:] == row[:-apart]) & known[apart:] & known[:-apart]
            a, b = at[:-apart][near], at[apart:][near]
            np.add.at(context, a, own[b])
            np.add.at(context, b, own[a])
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    return keys, own / 2 + context


def pooled(texts: Texts, keys: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean vector of its known words, the share of unknown ones and of distinct ones."""
    row, key = terms_of(texts)
    n = np.bincount(row, minlength=texts.rows).astype(np.float32)
    out = np.zeros((texts.rows, vectors.shape[1] + 3), np.float32)
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    known = keys[at] == key
    pair, counts = np.unique(row[known] * len(keys) + at[known], return_counts=True)
    owner, word = pair // len(keys), pair % len(keys)
    if len(pair):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        out[owner[starts], :-3] = np.add.reduceat(vectors[word] * counts[:, None].astype(np.float32), starts)
    total = np.maximum(n, 1)
    out[:, :-3] /= total[:, None]
    unknown = np.bincount(row[~known], minlength=texts.rows)
    out[:, -3] = unknown / total
    out[:, -2] = (np.bincount(owner, minlength=texts.rows) + unknown) / total
    out[:, -1] = np.log1p(n) / 8
    return out


def forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    """Log-odds of the two-layer network."""
    mean, spread, w1, b1, w2, b2 = weights
    return np.maximum((x - mean) / spread @ w1 + b1, 0) @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, rounds: int = 150, seed: int = 5) -> tuple[np.ndarray, ...]:
    """Logistic loss, mini-batches, Adam steps with weight decay."""
    random = np.random.default_rng(seed)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / spread
    params = [
        random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(()),
    ]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(rounds):
        for part in np.array_split(random.permutation(len(x)), len(x) // 256 + 1):
            a, step = x[part], step + 1
            hidden = np.maximum(a @ params[0] + params[1], 0)
            error = (1 / (1 + np.exp(-(hidden @ params[2] + params[3]))) - y[part]) / max(1, len(part))
            back = np.outer(error, params[2]) * (hidden > 0)
            slopes = [a.T @ back + 1e-3 * params[0], back.sum(0), hidden.T @ error + 1e-3 * params[2], error.sum()]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                params[i] = params[i] - 0.003 * move
    return (mean, spread, *params)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the log-odds with the least logistic loss."""
    if not len(y):
        return 1.0
    choices = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, np.where(y > 0, -1, 1) * logits / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, max_text_bytes: int = MAX_TRAINING_BYTES
) -> QualityModel:
    """Learn from documents with a label (doc_id, quality 0 or 1).

    The fit runs on the Spark driver, so its input is bounded: about `max_rows` labelled
    rows, drawn evenly by a hash of doc_id, of texts up to `max_text_bytes`. Without any
    usable row every text scores 0.5.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = min(1.0, max_rows / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_text_bytes)
    sample = texts.join(drawn.dropDuplicates(["doc_id"]), "doc_id").orderBy("doc_id").select("text", "quality").toArrow()
    if not sample.num_rows:
        return QualityModel(np.zeros(1, np.uint64), np.zeros((1, DIMENSIONS), np.float32), (), 1.0)
    runs = [t for chunk in sample["text"].chunks for t in runs_of_texts(chunk)]
    keys, vectors = word_vectors([terms_of(t) for t in runs], VOCABULARY)
    x = np.concatenate([pooled(t, keys, vectors) for t in runs])
    y = sample["quality"].to_numpy()
    checked = np.arange(len(x)) % 5 == 4
    weights = train_network(x[~checked], y[~checked])
    return QualityModel(keys, vectors, weights, fit_temperature(forward(weights, x[checked]), y[checked]))


def score_quality(documents: DataFrame, model: QualityModel, to: str = "score") -> DataFrame:
    """Add `to`: the calibrated probability (0 to 1) that a text is good.

    Every text counts whole; null reads as empty and gets the score of an empty text. A
    column already named `to` is replaced. The broadcast model holds VOCABULARY words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, vectors, weights, temperature = shared.value
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            for texts in runs_of_texts(batch["text"]) if weights else ():
                odds = np.clip(forward(weights, pooled(texts, keys, vectors)) / temperature, -30, 30)
                scores[texts.first : texts.first + texts.rows] = 1 / (1 + np.exp(-odds))
            yield batch.append_column(to, pa.array(scores))

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField(to, T.DoubleType())]))


def held_out(doc_id: str, parts: int, part: int) -> F.Column:
    """Whether a document is kept out of training: crc32 of its id as text, modulo `parts`."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def rate_documents(documents: DataFrame, labels: DataFrame, good: float = 0.7) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out quarter's labels."""
    model = fit_quality(documents, labels.where(~held_out("doc_id", 4, 2)))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= good).cast("int").alias("predicted"),
    )
