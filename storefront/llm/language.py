"""Tell a text's language with a recurrent network over its bytes.

Two gated recurrent layers read each word's bytes, one from either end, and label
every position with language probabilities; a text's language has the largest sum of
log-probabilities over all its positions. The state starts anew at each word (long
ones are cut), so a word that occurs often is read once.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
HIDDEN = 12
MAX_WORD_BYTES = 24
TRAINING_ROWS = 3_000
TRAINING_WORDS = 24_000
CACHED_WORDS = 250_000
_DRAWS = (1 << 53) - 1
_LETTERS = regex.compile(r"\p{L}+")
_CUT = re.compile(rb".{1,%d}" % MAX_WORD_BYTES, re.S)


class LanguageModel(NamedTuple):
    name: str
    languages: list[str]
    weights: dict[str, np.ndarray]


def padded_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of byte values (256: past the end), and which places are filled."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    filled = np.arange(int(sizes.max(initial=1)))[None, :] < sizes[:, None]
    out = np.full(filled.shape, 256)
    out[filled] = np.frombuffer(b"".join(words), np.uint8)
    return out, filled


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(weights: dict[str, np.ndarray], way: str, x: np.ndarray, filled: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states (place, word, unit) of one layer; padding leaves the state as it is."""
    embed, gates, new = weights[f"{way}_in"], weights[f"{way}_gates"], weights[f"{way}_new"]
    h = np.zeros((len(x), HIDDEN), np.float32)
    states = np.empty((x.shape[1], *h.shape), np.float32)
    places = range(x.shape[1]) if way == "right" else range(x.shape[1] - 1, -1, -1)
    for t in places:
        drive = embed[x[:, t]]
        both = _sigmoid(drive[:, : 2 * HIDDEN] + h @ gates)
        update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        fresh = np.tanh(drive[:, 2 * HIDDEN :] + (reset * h) @ new)
        step = update * filled[:, t, None]
        if trace is not None:
            trace.append((t, h, update, reset, fresh, step))
        h = h + step * (fresh - h)
        states[t] = h
    return states


def label_positions(weights: dict[str, np.ndarray], x: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Log-probabilities (place, word, language) of every position."""
    scores = _read(weights, "right", x, filled) @ weights["right_out"] + _read(weights, "left", x, filled) @ weights["left_out"]
    scores += weights["bias"]
    scores -= scores.max(2, keepdims=True)
    return scores - np.log(np.exp(scores).sum(2, keepdims=True))


def _back(weights: dict[str, np.ndarray], way: str, x: np.ndarray, filled: np.ndarray, trace: list, slope: np.ndarray, out: dict) -> None:
    """Backpropagation through time of one layer; slope: loss by hidden state at each place."""
    gates, new = weights[f"{way}_gates"], weights[f"{way}_new"]
    d_in, d_gates, d_new = (np.zeros_like(weights[f"{way}_{k}"]) for k in ("in", "gates", "new"))
    carried = np.zeros((len(x), HIDDEN), np.float32)
    drives, values = [], []
    for t, h, update, reset, fresh, step in reversed(trace):
        dh = slope[t] + carried
        d_fresh = dh * step * (1 - fresh**2)
        d_mixed = d_fresh @ new.T
        d_update = dh * (fresh - h) * filled[:, t, None] * update * (1 - update)
        d_reset = d_mixed * h * reset * (1 - reset)
        d_both = np.concatenate([d_update, d_reset], 1)
        d_gates += h.T @ d_both
        d_new += (reset * h).T @ d_fresh
        drives.append(np.concatenate([d_both, d_fresh], 1))
        values.append(x[:, t])
        carried = dh * (1 - step) + d_both @ gates.T + d_mixed * reset
    value = np.concatenate(values)
    order = np.argsort(value, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(value[order]) > 0])
    d_in[value[order[starts]]] = np.add.reduceat(np.concatenate(drives)[order], starts)
    out |= {f"{way}_in": d_in, f"{way}_gates": d_gates, f"{way}_new": d_new}


def train(words: list[bytes], languages: np.ndarray, classes: int, rounds: int = 6, seed: int = 3) -> dict[str, np.ndarray]:
    """Fit both layers on words with a language each, by Adam on every position's label."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.25, shape).astype(np.float32)
    weights = {f"{way}_{k}": draw(*shape) for way in ("right", "left") for k, shape in (
        ("in", (257, 3 * HIDDEN)), ("gates", (HIDDEN, 2 * HIDDEN)), ("new", (HIDDEN, HIDDEN)), ("out", (HIDDEN, classes)))}
    weights["bias"] = np.zeros(classes, np.float32)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second, step = {k: np.zeros_like(v) for k, v in weights.items()}, 0
    batches = len(words) // 384 + 1
    for round_ in range(rounds):
        for part in np.array_split(random.permutation(len(words)), batches):
            if not len(part):
                continue
            x, filled = padded_bytes([words[i] for i in part])
            traces, states, slopes = {"right": [], "left": []}, {}, {}
            for way, trace in traces.items():
                states[way] = _read(weights, way, x, filled, trace)
            scores = states["right"] @ weights["right_out"] + states["left"] @ weights["left_out"] + weights["bias"]
            scores = np.exp(scores - scores.max(2, keepdims=True))
            error = scores / scores.sum(2, keepdims=True)
            error[:, np.arange(len(part)), languages[part]] -= 1
            error *= (filled.T[:, :, None] / filled.sum()).astype(np.float32)
            slopes["bias"] = error.sum((0, 1))
            for way, trace in traces.items():
                slopes[f"{way}_out"] = states[way].reshape(-1, HIDDEN).T @ error.reshape(-1, classes)
                _back(weights, way, x, filled, trace, error @ weights[f"{way}_out"].T, slopes)
            step += 1
            rate = 0.015 * (1 - round_ / rounds)
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                weights[k] = weights[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def words_of(chunk: str) -> list[str]:
    """The runs of letters in a piece of text, in lower case."""
    chunk = chunk.lower()
    return [chunk] if chunk.isalpha() else _LETTERS.findall(chunk)


def word_pieces(word: str) -> list[bytes]:
    """A word's bytes with its bounds marked, cut to at most MAX_WORD_BYTES."""
    return _CUT.findall(b" " + word.encode("utf-8", "replace") + b" ")


def fit_language(
    documents: DataFrame, max_rows: int = TRAINING_ROWS, max_words: int = TRAINING_WORDS, max_text_bytes: int = 32_000
) -> LanguageModel:
    """Learn from the texts and `lang` of documents, where both are given.

    The fit runs on the Spark driver, so its input is bounded: about `max_rows` texts, of
    long ones the first `max_text_bytes` letters, and `max_words` words of them. Every
    language gets an equal part of both and at least one text, however rare it is.
    """
    usable = documents.select("doc_id", F.substring("text", 1, max_text_bytes).alias("text"), "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    usable = usable.withColumn("draw", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(_DRAWS)))
    found = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min("draw").alias("least")).collect()
    each = max_rows / max(1, len(found))
    bounds = [(r.lang, max(r.least, int(min(1.0, each / r.n) * _DRAWS))) for r in found]
    shares = documents.sparkSession.createDataFrame(bounds, "lang string, bound long")
    drawn = usable.join(F.broadcast(shares), "lang").where("draw <= bound")
    rows = drawn.orderBy("doc_id").select("text", "lang").toArrow().to_pylist()
    name, languages = uuid.uuid4().hex, sorted({r["lang"] for r in rows})
    said = [(word, languages.index(r["lang"])) for r in rows for word in words_of(r["text"])]
    if not said:
        return LanguageModel(name, languages, {})
    random = np.random.default_rng(1)
    of = np.array([language for _, language in said])
    # Words of a rare language are repeated, or the network would hardly ever choose it.
    each = min(max(1, max_words // len(languages)), int(np.bincount(of).max()))
    chosen = np.concatenate([np.resize(random.permutation(np.flatnonzero(of == i)), each) for i in range(len(languages))])
    pieces = [(piece, of[i]) for i in chosen for piece in word_pieces(said[i][0])]
    weights = train([p for p, _ in pieces], np.array([n for _, n in pieces]), len(languages))
    return LanguageModel(name, languages, weights)


class _Reader:
    """Adds up the labels of whole texts; keeps those of words and pieces of text read before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, np.ndarray] = {}
        self.place: dict[str, int] = {}
        self.sums = np.zeros((0, len(self.model.languages)), np.float32)
        self.lettered = np.zeros(0, bool)

    def read_words(self, words: list[str]) -> None:
        pieces = [word_pieces(w) for w in words]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, pieces), np.int64, len(words)))
        flat = [p for word in pieces for p in word]
        sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        sums = np.zeros((len(words), len(self.model.languages)), np.float32)
        for part in np.array_split(np.argsort(sizes, kind="stable"), len(flat) // 1024 + 1):
            if len(part):
                x, filled = padded_bytes([flat[i] for i in part])
                labels = label_positions(self.model.weights, x, filled)
                np.add.at(sums, owner[part], (labels * filled.T[:, :, None]).sum(0))
        self.words |= zip(words, sums)

    def learn(self, chunks: set[str]) -> None:
        if len(self.place) > CACHED_WORDS:
            self.forget()
        fresh = list(chunks.difference(self.place))
        words = [words_of(c) for c in fresh]
        self.read_words(list(set().union(*words).difference(self.words)))
        sums = np.zeros((len(fresh), self.sums.shape[1]), np.float32)
        owner = np.repeat(np.arange(len(fresh)), np.fromiter(map(len, words), np.int64, len(fresh)))
        if len(owner):
            np.add.at(sums, owner, np.stack([self.words[w] for part in words for w in part]))
        self.place |= {c: len(self.place) + i for i, c in enumerate(fresh)}
        self.sums = np.concatenate([self.sums, sums])
        self.lettered = np.concatenate([self.lettered, [len(w) > 0 for w in words]]).astype(bool)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        chunks = [(t or "").split() for t in texts]
        if self.model.weights:
            self.learn(set().union(*chunks))
        names, scores = [], []
        for text, parts in zip(texts, chunks):
            places = np.fromiter(map(self.place.__getitem__, parts), np.int64, len(parts)) if self.model.weights else []
            if not len(places) or not self.lettered[places].any():
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self.sums[places].sum(0, dtype=np.float64)
            share = np.exp((total - total.max()) / max(1, len(text)) ** 0.5)
            best = int(np.argmax(share))
            names.append(self.model.languages[best])
            scores.append(float(share[best] / share.sum()))
        return names, scores


_readers: dict[str, _Reader] = {}


def _reader(model: LanguageModel) -> _Reader:
    """A worker process keeps its reader, and the words it knows, from task to task."""
    if model.name not in _readers:
        _readers.clear()
        _readers[model.name] = _Reader(model)
    return _readers[model.name]


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) from the whole text; other columns play no part.

    A null text, or one without any letter, is `und` with score 0. Columns already named
    lang_pred or score are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, scores = reader.predict(part["text"].to_pylist())
                yield part.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores))

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, *added]))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_language(documents.where(~kept_out))
    return predict_language(documents.select("doc_id", "text"), model).select(
        "doc_id", kept_out.alias("held_out"), "lang_pred", "score"
    )
