"""Line dedup: drops lines that many documents repeat, with levelled sorted runs of line hashes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.llm.storage import stored
from radiolake.session import scratch_dir

#: Shortest line key, in code points, that counts as repeated, and in how many documents.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
#: Runs of one level that are merged into one of the next.
FANOUT = 2

_SPACE = " \t\n\x0b\x0c\r"
_LINE = "hi long, lo long, doc_id long"


def _key(line: str) -> bytes | None:
    """128-bit hash of the line without outer white space and with A-Z lower-cased; None for short lines."""
    line = line.strip(_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= MIN_CHARS else None


def _halves(key: bytes) -> tuple[int, int]:
    return int.from_bytes(key[:8], "big", signed=True), int.from_bytes(key[8:], "big", signed=True)


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hi, lo, ids = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for key in {_key(line) for line in (text.as_py() or "").split("\n")} - {None}:
                h, l = _halves(key)
                hi.append(h)
                lo.append(l)
                ids.append(doc_id)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (hi, lo, ids)], ["hi", "lo", "doc_id"])


_RUN = "hi long, lo long, n long, keeper long"
_STATE = "version int, level int, run string"


def line_keys(documents: DataFrame) -> DataFrame:
    """Hash (``hi``, ``lo``) and ``doc_id`` of every different long line of each document, stored."""
    return stored(documents.select("doc_id", "text").mapInArrow(_line_keys, _LINE), "line-keys")


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hi", "lo").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))


class LineRuns:
    """The lines of all documents seen so far, as sorted runs by level in a folder that later jobs can reopen.

    A run has the hash of each line, the number ``n`` of documents that hold
    it, and its ``keeper``, the largest ``doc_id`` of these. A line may stand
    in several runs, whose numbers add up. Once a run alone shows that a line
    is repeated, later batches leave the line out, unless they bring a larger
    keeper: ``n`` is then at least ``MIN_DOCUMENTS``, but no exact count.

    ``<folder>/state`` names the runs in use. Runs that were merged into
    others stay in the folder and can be deleted by whoever owns it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (folder or scratch_dir(spark, "line-runs")).rstrip("/")
        self.version = 0
        self.levels: list[list[str]] = []

    @classmethod
    def reopen(cls, spark: SparkSession, folder: str) -> LineRuns:
        """The runs that earlier jobs left in ``folder``. A job that was stopped while adding documents left no trace in them."""
        runs = cls(spark, folder)
        states = spark.read.schema(_STATE).parquet(f"{runs.folder}/state")
        runs.version = states.agg(F.max("version")).first()[0]
        # One row for each run in use.
        for row in states.where(F.col("version") == runs.version).orderBy("level", "run").collect():
            runs.levels += [[] for _ in range(row.level + 1 - len(runs.levels))]
            runs.levels[row.level].append(row.run)
        return runs

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(_RUN).parquet(*[f"{self.folder}/{name}" for name in names])

    def _put(self, level: int, run: DataFrame) -> None:
        """Write a range-partitioned run; merge the runs of its level once they are ``FANOUT``."""
        name = f"run-{level}-{uuid.uuid4().hex[:12]}"
        run.sortWithinPartitions("hi", "lo").write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)
        if len(self.levels[level]) == FANOUT:
            merged = self._read(self.levels[level]).repartitionByRange("hi", "lo")
            self.levels[level] = []
            self._put(level + 1, _added_up(merged))

    def add(self, keys: DataFrame, batches: int = BATCHES) -> None:
        """Add the ``line_keys`` of documents that the runs do not have yet, in batches of falling ids."""
        shares = F.array(*[F.lit(i / batches) for i in range(1, batches)])
        cuts = (keys.agg(F.percentile_approx("doc_id", shares)).first()[0] or []) if batches > 1 else []
        # Batch 0 has the largest ids; rows without an id come last.
        cuts = sorted(set(cuts), reverse=True)
        place = F.lit(len(cuts))
        for k, cut in reversed(list(enumerate(cuts))):
            place = F.when(F.col("doc_id") >= cut, k).otherwise(place)
        for k in range(len(cuts) + 1):
            own = keys.where(place == k).groupBy("hi", "lo").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
            names = [name for level in self.levels for name in level]
            if names:
                settled = self._read(names).where(F.col("n") >= MIN_DOCUMENTS).select("hi", "lo", F.col("keeper").alias("_keeper")).hint("merge")
                same = (own.hi == settled.hi) & (own.lo == settled.lo)
                own = own.join(settled, same & (own.keeper.isNull() | (settled._keeper >= own.keeper)), "left_anti")
            self._put(0, own.repartitionByRange("hi", "lo"))
        self.version += 1
        rows = [(self.version, level, name) for level, names in enumerate(self.levels) for name in names]
        self.spark.createDataFrame(rows, _STATE).coalesce(1).write.mode("append").parquet(f"{self.folder}/state")

    def repeated(self) -> DataFrame:
        """``hi``, ``lo`` and ``keeper`` of the lines that at least ``MIN_DOCUMENTS`` documents hold."""
        names = [name for level in self.levels for name in level]
        rows = self._read(names) if len(names) == 1 else _added_up(self._read(names))
        return rows.where(F.col("n") >= MIN_DOCUMENTS).select("hi", "lo", "keeper")


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, dropped, kept, digests = [], [], [], []
        for text, keys in zip(batch.column(1), batch.column(2)):
            text = text.as_py() or ""
            lines = text.split("\n")
            gone = {(k["hi"], k["lo"]) for k in keys.as_py() or ()}
            if gone:
                stay = [line for line in lines if (key := _key(line)) is None or _halves(key) not in gone]
                text = "\n".join(stay)
            total.append(len(lines))
            dropped.append(len(lines) - len(stay) if gone else 0)
            kept.append(text)
            digests.append(hashlib.sha256(text.encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept", "kept_sha256"],
        )


def drop_repeated_lines(documents: DataFrame, runs: LineRuns | None = None, batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped``, the ``kept`` text and its ``kept_sha256``.

    A line of at least 40 code points that at least 5 documents hold stays
    only in the largest ``doc_id`` that holds it; there all its occurrences
    stay. Other lines stay as they are. With ``runs`` of earlier documents,
    these count as well, and the new ones are added to the runs.

    A null or empty text is one empty line. Rows that share an id count as
    several documents and keep a line together. A row without an id counts
    too, but loses and keeps nothing.
    """
    keys = line_keys(documents)
    runs = runs or LineRuns(documents.sparkSession)
    runs.add(keys, batches)
    return without_repeated_lines(documents, keys, runs)


def without_repeated_lines(documents: DataFrame, keys: DataFrame, runs: LineRuns) -> DataFrame:
    """``drop_repeated_lines`` for documents that ``runs`` already have; ``keys`` are their ``line_keys``."""
    # Stored before the join, so that Spark can split a line that very many documents hold.
    repeated = stored(runs.repeated(), "repeated-lines")
    losing = keys.join(repeated.hint("merge"), ["hi", "lo"]).where(F.col("keeper") != F.col("doc_id"))
    drops = stored(losing.groupBy("doc_id").agg(F.collect_set(F.struct("hi", "lo")).alias("drops")), "dropped-lines")
    # The drops grow with the corpus, so texts are always shuffled to them.
    joined = documents.select("doc_id", "text").join(drops.hint("merge"), "doc_id", "left").select("doc_id", "text", "drops")
    return joined.mapInArrow(_without_lines, "doc_id long, n_lines long, n_dropped long, kept string, kept_sha256 string")
