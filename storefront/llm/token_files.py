"""Store token ids as ORC files that are read in parallel, in document order.

The texts are sorted by doc_id into files of bounded size and encoded there. ORC packs
each list of ids with its integer run-length encoding. Row indexes and Bloom filters on
doc_id let a reader skip all stripes without the documents it wants, and single stripes
can be read by different tasks. Every row knows its place in its file. The place in the
whole sequence of ids follows from the sizes of the files before, which the reader adds
up from one small column.

Encoding is done by the tokenizers library, once for each distinct phrase of a task: a
blank after another character always begins a new token, and so does a comma or full stop
after a letter, so a text can be cut there.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from storefront.llm.textbytes import Texts, runs_of_texts
from storefront.session import new_stage_folder

END_ID = 0
FILE_BYTES = 64 << 20
STRIPE_BYTES = 16 << 20
RUN_BYTES = 4 << 20
KNOWN_PHRASES = 500_000
ENCODED_TOGETHER = 20_000
#: A text may be cut before one of these after a letter or digit.
MARKS = ",.;:!?)"
_ALPHANUMERIC = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


class PhraseEncoder:
    """Token ids of texts; phrases met before are looked up."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        special = "".join(added.values())
        if any(c.isspace() for c in special):
            raise ValueError("a special token holds a blank, so texts cannot be cut at blanks")
        self.marks = np.array([c in MARKS and c not in special for c in map(chr, range(256))])
        #: Bytes that each token stands for; a vocabulary of bytes has one letter for each.
        self.width = np.zeros(self.tokenizer.get_vocab_size() + len(added), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(added[i].encode()) if i in added else len(token)
        self._keep(np.zeros(0, np.int64))

    def _keep(self, numbers: np.ndarray) -> None:
        """Forget all phrases but these."""
        if len(numbers):
            self.known = self.known.take(pa.array(numbers))
            self.ids, self.size = _gather(self.ids, self.first[numbers], self.size[numbers]), self.size[numbers]
        else:
            self.known = pa.array([], pa.large_string())
            self.ids, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.first = np.cumsum(self.size) - self.size

    def _learn(self, phrases: pa.Array) -> np.ndarray:
        """The number of each phrase, under which its ids are kept."""
        number = pc.index_in(phrases, self.known)
        unknown = np.flatnonzero(number.is_null())
        number = number.fill_null(-1).to_numpy().astype(np.int64)
        fresh = phrases.take(pa.array(unknown))
        plain = pc.match_substring_regex(fresh, r"^[ \n\t](?s:.*)[\p{L}\p{N}]$").to_numpy(zero_copy_only=False)
        for part, encode in ((plain, self._encode_joined), (~plain, self._encode_each)):
            number[unknown[part]] = len(self.known) + np.arange(part.sum())
            for start in range(0, part.sum(), ENCODED_TOGETHER):
                some = fresh.filter(pa.array(part)).slice(start, ENCODED_TOGETHER)
                sizes, ids = encode(some)
                self.known = pa.concat_arrays([self.known, some])
                self.size, self.ids = np.r_[self.size, sizes], np.r_[self.ids, ids]
        self.first = np.cumsum(self.size) - self.size
        if len(self.known) > KNOWN_PHRASES + len(phrases):
            self._keep(number)
            return np.arange(len(phrases))
        return number

    def _encode_each(self, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each phrase, all ids)."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(phrases.to_pylist(), add_special_tokens=False)]
        return np.array([len(ids) for ids in found]), np.fromiter(chain.from_iterable(found), np.int32)

    def _encode_joined(self, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for phrases from a blank to a letter or digit, which stay apart in one text."""
        joined = "".join(phrases.to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32)
        ends = np.cumsum(pc.binary_length(phrases).to_numpy())
        last = np.searchsorted(np.cumsum(self.width[ids]), ends) + 1
        return np.diff(last, prepend=0), ids

    def phrase_starts(self, texts: Texts) -> np.ndarray:
        """First byte of every phrase: a text's start, an ASCII blank after a character that is
        none, or a punctuation mark after an ASCII letter or digit.

        Characters up to U+00BF and from U+1000 to U+3FFF hold all other blanks, so no
        phrase starts after one of those.
        """
        data = texts.data
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        filled = np.zeros(len(data) + 1, bool)
        filled[1:] = data > 32
        filled[2:] &= data[:-1] != 0xC2
        filled[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        starts = blank & filled[:-1]
        starts[1:] |= self.marks[data[1:]] & _ALPHANUMERIC[data[:-1]]
        starts[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
        return np.flatnonzero(starts)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(bounds, ids): the ids of text i are ids[bounds[i]:bounds[i + 1]], with the end id."""
        start = self.phrase_starts(texts)
        cuts = pa.py_buffer(np.r_[start, len(texts.data)].astype(np.int64))
        phrases = pa.Array.from_buffers(pa.large_string(), len(start), [None, cuts, pa.py_buffer(texts.data)])
        coded = phrases.dictionary_encode()
        phrase = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        size = self.size[phrase]
        row = np.searchsorted(texts.bounds, start, "right") - 1
        bounds = np.r_[0, np.cumsum(np.bincount(row, size, texts.rows).astype(np.int64))]
        ids = np.insert(_gather(self.ids, self.first[phrase], size), bounds[1:], end_id)
        return bounds + np.arange(texts.rows + 1), ids


def _gather(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """values[first:first + size] of each pair, one after another."""
    ends = np.cumsum(size)
    return values[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PhraseEncoder:
    """A worker process keeps its encoder, and the phrases it knows, from task to task."""
    return PhraseEncoder(definition)


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    path: str,
    end_id: int = END_ID,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write doc_id, ids, n_tokens, file and place (ids before it in its file), by doc_id.

    `end_id` follows the ids of each document, so null and empty texts have one id. Rows of
    equal doc_id are documents of their own, in the order of their texts; those without
    doc_id come first. Other columns are left out. An empty table writes no ids.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    files = int(total // file_bytes) + 1
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    schema = T.StructType(
        [
            rows.schema["doc_id"],
            T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("place", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = _encoder(definition.value), 0
        for batch in batches:
            for texts in runs_of_texts(batch["text"], RUN_BYTES):
                bounds, ids = encoder.encode(texts, end_id)
                columns = [
                    batch["doc_id"].slice(texts.first, texts.rows),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                    pa.array(np.diff(bounds)),
                    pa.array(bounds[:-1] + place),
                ]
                place += int(bounds[-1])
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    encoded = ordered.mapInArrow(run, schema).withColumn("file", F.spark_partition_id())
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each document.

    A filter on doc_id reaches the files and skips the stripes without it.
    """
    stored = spark.read.orc(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    first = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    by_file = F.broadcast(first)  # one small row for each file
    return stored.join(by_file, "file").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame, ids: str = "ids", to: str = "ids_crc32") -> DataFrame:
    """Replace the list of ids by the unsigned CRC-32 of its little-endian 32-bit integers."""
    kept = [f for f in tokens.schema.fields if f.name not in (ids, to)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[ids]
            bounds, data = column.offsets.to_pylist(), column.values.to_numpy().astype("<i4", copy=False)
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
            yield batch.select([f.name for f in kept]).append_column(to, sums)

    return tokens.mapInArrow(run, T.StructType([*kept, T.StructField(to, T.LongType())]))


def store_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' token files, read them back and list what each document has there."""
    path = new_stage_folder(documents.sparkSession, "token-files")
    write_token_files(documents, tokenizer_file, path)
    return with_checksums(read_token_files(documents.sparkSession, path))
