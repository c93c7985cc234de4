"""Encode texts with a published byte-pair vocabulary, and decode them again.

A tokenizer file (tokenizers JSON, word-end suffix, byte-level letters) gives the
vocabulary. Instead of merging pairs step by step, a word's tokens are guessed by
longest match and the guess is verified: it is the true encoding exactly when no
pair of neighbours would have merged across their boundary. Only words that fail
are merged step by step. Distinct words are encoded once per task and reused.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.llm.textbytes import prefix_hashes, substring_hashes

NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 100_000
BATCH_BYTES = 1 << 20
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_CHUNK = re.compile(f"[^{_SPACE}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else the next free one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    spare = iter(range(256, 512))
    return [letters[b] if b in letters else chr(next(spare)) for b in range(256)]


class WordPairVocabulary:
    """Vocabulary, merge ranks and the tables that verification needs."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.left = np.full(size, -1)
        self.right = np.full(size, -1)
        self.born = np.full(size, -1)
        self.letters = byte_letters()
        self.by_rank = np.zeros(len(model["merges"]), np.int64)
        for rank, pair in enumerate(model["merges"]):
            first, second = pair if isinstance(pair, list) else pair.split(" ")
            whole = self.by_rank[rank] = self.ids[first + second]
            self.left[whole], self.right[whole], self.born[whole] = self.ids[first], self.ids[second], rank
        merged = np.flatnonzero(self.born >= 0)
        keys = self.left[merged] * size + self.right[merged]
        order = np.argsort(keys)
        self._pairs, self._pair_rank = keys[order], self.born[merged][order]
        self.size = size
        self._find_matchable(merged[np.argsort(self.born[merged])])
        self.byte_ids = np.array([self.ids[c] for c in self.letters])
        self.last_byte_ids = np.array([self.ids[c + self.suffix] for c in self.letters])

    def _find_matchable(self, merged: np.ndarray) -> None:
        """Keep for longest match only tokens that encode to themselves."""
        intact = self.compatible(self.left[merged], self.right[merged], inner=True)
        sound = np.ones(self.size, bool)
        for token, whole in zip(merged.tolist(), intact.tolist()):
            sound[token] = whole and sound[self.left[token]] and sound[self.right[token]]
        byte_of = {letter: b for b, letter in enumerate(self.letters)}
        tokens = [(t.removesuffix(self.suffix), t.endswith(self.suffix), i) for t, i in self.ids.items() if sound[i]]
        raw = [bytes(map(byte_of.__getitem__, t)) for t, _, _ in tokens]
        ends = np.cumsum(list(map(len, raw)))
        data = np.frombuffer(b"".join(raw), np.uint8)
        keys = substring_hashes(prefix_hashes(data), np.r_[0, ends[:-1]], ends)
        keys += np.array([last for _, last, _ in tokens]).astype(np.uint64)
        order = np.argsort(keys)
        self.match_keys, self.match_ids = keys[order], np.array([i for _, _, i in tokens])[order]
        self.reach = np.full(1 << 24, 2, np.int8)
        for t in raw:
            if len(t) > 2:
                start = int.from_bytes(t[:3], "big")
                self.reach[start] = max(self.reach[start], len(t))

    def _merge_rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first * self.size + second
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._pair_rank[at], NEVER)

    def compatible(self, first: np.ndarray, second: np.ndarray, inner: bool = False) -> np.ndarray:
        """Whether each pair of neighbours stays two tokens.

        The pieces next to the boundary are followed back in time: a piece lives from
        the merge that made it to the merge that took it in. If two facing pieces lived
        at the same time and their own merge fell into it, they merged. Equal merges
        happen from left to right. `inner` leaves the pair's own merge out of account.
        """
        a, b = first.copy(), second.copy()
        a_end, b_end = np.full(len(a), NEVER), np.full(len(b), NEVER)
        if inner:
            a_end = b_end = self._merge_rank(a, b)
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self._merge_rank(x, y)
            meet = (rank < a_end[open_]) & (rank <= b_end[open_]) & (rank < NEVER)
            if inner:
                meet &= (x != first[open_]) | (y != second[open_])
            fine[open_[meet]] = False
            born_x, born_y = self.born[x], self.born[y]
            back_x = born_x >= born_y
            on = ~meet & (np.maximum(born_x, born_y) >= 0)
            left, right = open_[on & back_x], open_[on & ~back_x]
            a_end = _set(a_end, left, self.born[a[left]])
            a[left] = self.right[a[left]]
            b_end = _set(b_end, right, self.born[b[right]])
            b[right] = self.left[b[right]]
            open_ = open_[on]
        return fine

    def _longest_match(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy tokens of many words, as (word, token) in the order of each word."""
        sums = prefix_hashes(data)
        padded = np.r_[data, 0, 0].astype(np.int64)
        start = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
        word = np.arange(len(bounds) - 1)
        at, end = bounds[:-1].copy(), bounds[1:]
        found = []
        while len(word):
            size = np.minimum(self.reach[start[at]], end[word] - at)
            token = np.full(len(word), -1)
            open_ = np.arange(len(word))
            while len(open_):
                a, b = at[open_], at[open_] + size[open_]
                key = substring_hashes(sums, a, b) + (b == end[word[open_]]).astype(np.uint64)
                i = np.minimum(np.searchsorted(self.match_keys, key), len(self.match_keys) - 1)
                hit = self.match_keys[i] == key
                token[open_[hit]] = self.match_ids[i[hit]]
                open_ = open_[~hit]
                size[open_] -= 1
            found.append((word, token))
            at = at + size
            more = at < end[word]
            word, at = word[more], at[more]
        return np.concatenate([w for w, _ in found]), np.concatenate([t for _, t in found])

    def _merge(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words at once, as (word, token).

        Each round joins, in every word, the pair of lowest rank (the leftmost of
        equals), until no word has a pair that merges.
        """
        word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        last = bounds[1:] - 1
        tokens = self.byte_ids[data]
        tokens[last] = self.last_byte_ids[data[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(tokens), NEVER)
        ranks[:-1] = self._merge_rank(tokens[:-1], tokens[1:])
        ranks[last] = NEVER
        while len(tokens):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            least = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            settled = least == NEVER
            done.append((word[settled], tokens[settled]))
            hits = np.flatnonzero((ranks == least) & ~settled)
            if not len(hits):
                break
            hits = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]]
            tokens[hits] = self.by_rank[ranks[hits]]
            keep = ~settled
            keep[hits + 1] = False
            ranks[hits] = ranks[hits + 1]
            at = np.cumsum(keep)[hits] - 1
            tokens, ranks, word = tokens[keep], ranks[keep], word[keep]
            follows = at[np.r_[word[1:] == word[:-1], False][at]]
            ranks[follows] = self._merge_rank(tokens[follows], tokens[follows + 1])
            before = at[(at > 0) & (word[at - 1] == word[at])] - 1
            ranks[before] = self._merge_rank(tokens[before], tokens[before + 1])
        return np.concatenate([w for w, _ in done]), np.concatenate([t for _, t in done])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed token ids of normalized words."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        bounds = np.cumsum([0, *map(len, raw)])
        word, token = self._longest_match(data, bounds)
        order = np.argsort(word, kind="stable")
        word, token = word[order], token[order]
        inside = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.zeros(len(words), bool)
        wrong[word[inside[~self.compatible(token[inside], token[inside + 1])]]] = True
        if wrong.any():
            failed = np.flatnonzero(wrong)
            sizes = np.diff(bounds)
            exact_word, exact = self._merge(data[np.repeat(wrong, sizes)], np.r_[0, np.cumsum(sizes[failed])])
            right = ~wrong[word]
            word, token = np.r_[word[right], failed[exact_word]], np.r_[token[right], exact]
            order = np.argsort(word, kind="stable")
            word, token = word[order], token[order]
        packed = token.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def split(self, chunk: str) -> list[str]:
        """The words of a piece of text without white space, normalized."""
        normal = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [normal] if normal.isalpha() else self.words.findall(normal)


def _set(values: np.ndarray, at: np.ndarray, new: np.ndarray) -> np.ndarray:
    values = values.copy()
    values[at] = new
    return values


class _Encoder:
    """Packed token ids of whole texts, with the pieces and words met before kept in memory."""

    def __init__(self, definition: str):
        self.vocabulary = WordPairVocabulary(definition)
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def learn(self, chunks: set[str]) -> None:
        fresh = list(chunks.difference(self.known))
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        split = [self.vocabulary.split(c) for c in fresh]
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        new = list({w for words in split for w in words if w not in self.words})
        for word, ids in zip(new, self.vocabulary.encode_words(new)):
            self.words[word] = ids
        for chunk, words in zip(fresh, split):
            self.known[chunk] = self.words[words[0]] if len(words) == 1 else b"".join([self.words[w] for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Texts are cut at special tokens, then at white space; no word spans either."""
        v = self.vocabulary
        parts = []
        for text in texts:
            marked = v.split_special is not None and any(s in text for s in v.special)
            parts.append(
                [
                    (piece, None) if piece in v.special else (None, _chunks(piece))
                    for piece in (v.split_special.split(text) if marked else [text])
                ]
            )
        self.learn(set().union(*(chunks for text in parts for _, chunks in text if chunks)))
        for token, i in v.special.items():
            self.known.setdefault("\n" + token, np.array([i], "<u4").tobytes())
        get = self.known.__getitem__
        return [
            b"".join(get("\n" + mark) if mark else b"".join(map(get, chunks)) for mark, chunks in text) for text in parts
        ]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """A worker process keeps its encoder, and the words it knows, from task to task."""
    return _Encoder(definition)


def _chunks(text: str) -> list[str]:
    return _CHUNK.findall(text) if _ODD_SPACE.search(text) else text.split()


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts of a few MB of that column."""
    sizes = np.cumsum([0, *(len(v.as_buffer()) if v.is_valid else 0 for v in batch[column].cast(pa.binary()))])
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BATCH_BYTES, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def _shared_definition(rows: DataFrame, tokenizer_file: str) -> Broadcast:
    """The tokenizer file's text (a few MB) for all executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, tokenizer_file: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add `to`: the text's token ids as little-endian unsigned 32-bit integers, packed.

    Special tokens written out in a text count as such; none are added. Null and empty
    texts, and texts of white space, have no tokens. A column already named `to` is
    replaced.
    """
    definition = _shared_definition(documents, tokenizer_file)
    documents = documents.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for part in _slices(batch, text):
                ids = encoder.encode([t or "" for t in part[text].to_pylist()])
                yield part.append_column(to, pa.array(ids, pa.binary()))

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField(to, T.BinaryType())]))


def decode_tokens(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add `to`: the tokens joined by blanks, word ends shown, special tokens kept."""
    definition = _shared_definition(encoded, tokenizer_file)
    encoded = encoded.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _encoder(definition.value).vocabulary.tokens.__getitem__
        for batch in batches:
            for part in _slices(batch, ids):
                texts = [" ".join(map(token, np.frombuffer(b or b"", "<u4").tolist())) for b in part[ids].to_pylist()]
                yield part.append_column(to, pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(to, T.StringType())]))


def encode_and_decode(
    documents: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """Both of the above at once, so that a task needs one Python process instead of two."""
    definition = _shared_definition(documents, tokenizer_file)
    documents = documents.drop(ids, decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        token = encoder.vocabulary.tokens.__getitem__
        for batch in batches:
            for part in _slices(batch, text):
                packed = encoder.encode([t or "" for t in part[text].to_pylist()])
                texts = [" ".join(map(token, np.frombuffer(b, "<u4").tolist())) for b in packed]
                yield part.append_column(ids, pa.array(packed, pa.binary())).append_column(decoded, pa.array(texts, pa.string()))

    added = [T.StructField(ids, T.BinaryType()), T.StructField(decoded, T.StringType())]
    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, *added]))


def token_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every document; list token counts and digests of both results."""
    encoded = encode_texts(documents.select("doc_id", "text"), tokenizer_file).drop("text")
    decoded = decode_tokens(encoded, tokenizer_file)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
