"""Token-ID output: Parquet files of token lists in document order, and their read-back."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolake.session import scratch_dir

END_ID = 2
#: Words whose ids a worker remembers before it starts anew (about 150 MB).
REMEMBERED_WORDS = 800_000
#: Token ids repeat, so they are stored by dictionary; ids and offsets rise, so they are stored as differences.
WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
}
_COLUMNS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def _byte_letters() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - printable))}


class _Remembered(dict[bytes, bytes]):
    """Ids by word; a word's first look-up encodes it."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered, as most of a corpus is
    repeated words. Words of letters alone, with at most one closing mark, go
    straight to the tokenizer's vocabulary model, if a trial shows that this
    gives the same ids; all others go through the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known = _Remembered(self._learn)
        self.letters: dict[str, bytes] = {}
        self.byte_letters = _byte_letters()
        self.marks = {m: self._ids(m) for m in ".,"}
        trial = "Straßenbähnchen Éventuellement unquestionably"
        self.direct = all(self._ids(w + m) == self._from_model(w.lower()) + self.marks[m] for w in trial.split() for m in self.marks)

    def _ids(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _from_model(self, letters: str) -> bytes:
        """Ids of a lower-case word of letters."""
        ids = self.letters.get(letters)
        if ids is None:
            spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.byte_letters)
            ids = self.letters[letters] = array("i", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        mark = self.marks.get(text[-1])
        letters = text if mark is None else text[:-1]
        if self.direct and letters.isalpha():
            lower = letters.lower()
            # Sigma has two lower-case forms, so it is left to the tokenizer.
            if letters.isascii() or (lower.isalpha() and is_normalized("NFC", letters) and "Σ" not in letters):
                ids = self._from_model(lower)
                return ids if mark is None else ids + mark
        return self._ids(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.letters.clear()
        return [b"".join(map(self.known.__getitem__, t.encode().split())) for t in texts]


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The worker's encoder for a file; workers outlive tasks, and so do the words they know."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _encode(path: str, end_id: int, rows: int = 500) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], np.int32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, encoder = TaskContext.get().partitionId(), 0, _encoder(path)
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                encoded = [x + end for x in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
                sizes = np.array([len(x) // 4 for x in encoded], np.int64)
                ends = np.cumsum(sizes)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                starts = pa.array(start + ends - sizes, pa.int64())
                start += int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(sizes), part), pa.int32()), starts, pa.array(sizes), ids], ["doc_id", "part", "start_in_part", "n_tokens", "ids"]
                )

    return run


def write_token_ids(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Write one row per document to Parquet files under ``path``, in ascending ``doc_id`` order.

    Files follow each other in order of ``part``; ``start_in_part`` counts the
    ids before a document in its file. Row groups and pages are small and
    indexed, so single documents and single columns can be read alone. A null
    text is empty and has the end id only; rows without a ``doc_id`` come
    first, and rows that share one are ordered by text.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_encode(tokenizer_file, end_id), _COLUMNS).write.options(**WRITER_OPTIONS).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from written files."""
    files = spark.read.schema(_COLUMNS).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: bounded by the number of write tasks.
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    start = F.col("offset") + F.col("start_in_part")
    return files.join(F.broadcast(offsets), "part").select("doc_id", start.alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``read_token_ids`` with an unsigned CRC-32 of each document's little-endian ids in place of the ids."""
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(documents: DataFrame, tokenizer_file: str, path: str | None = None) -> DataFrame:
    """Write the token files, to a new folder beside the checkpoints unless ``path`` is given, and read them back."""
    spark = documents.sparkSession
    path = path or scratch_dir(spark, "token-ids")
    write_token_ids(documents, tokenizer_file, path)
    return read_token_ids(spark, path)
