"""Benchmark decontamination: finds benchmark passages inside training documents.

Windows of 13 normalised benchmark words are hashed into a table that every
task holds. Each document's windows are looked up, hits are confirmed word for
word, and the words inside confirmed windows are marked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.llm.storage import small_or_shuffled, stored
from radiolake.llm.words import alphanumeric_words, window_hashes, word_hashes

WINDOW = 13
#: Benchmark bytes whose windows one task holds at once (about ten times that in memory).
BLOCK_BYTES = 8_000_000

_FOUND = "n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>"


class WindowTable:
    """The windows of some benchmark items, by hash; an item shorter than a window is one window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.ids = [i for i, _ in items]
        self.words = [alphanumeric_words(text) for _, text in items]
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for k, words in enumerate(self.words):
            if words:
                length = min(window, len(words))
                found.setdefault(length, []).append((window_hashes(word_hashes(words), length), k))
        for length, parts in found.items():
            hashes = np.concatenate([h for h, _ in parts])
            item = np.concatenate([np.full(len(h), k) for h, k in parts])
            at = np.concatenate([np.arange(len(h)) for h, _ in parts])
            # An item that repeats a window has it once.
            order = np.lexsort((at, item, hashes))
            order = order[np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(item[order]) != 0))]
            seen = np.zeros(1 << 20, bool)
            seen[hashes >> np.uint64(44)] = True
            self.by_length[length] = (hashes[order], item[order], at[order], seen)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """Number of words, marked word spans (end exclusive, merged) and the items found."""
        words = alphanumeric_words(text)
        hashes = word_hashes(words)
        marked, items = np.zeros(len(words) + 1, np.int64), set()
        for length, (known, item, at, seen) in self.by_length.items():
            own = window_hashes(hashes, length)
            # Windows of this text that were found before: all their items are known already.
            found: dict[int, list[bytes]] = {}
            for i in np.flatnonzero(seen[own >> np.uint64(44)]).tolist():
                value, window = int(own[i]), words[i : i + length]
                hit = found.get(value) == window
                k = len(known) if hit else int(np.searchsorted(known, own[i]))
                while k < len(known) and known[k] == own[i]:
                    j, start = int(item[k]), int(at[k])
                    if window == self.words[j][start : start + length]:
                        items.add(j)
                        hit = True
                        found[value] = window
                    k += 1
                if hit:
                    marked[i] += 1
                    marked[i + length] -= 1
        inside = np.concatenate([[0], np.cumsum(marked[:-1]) > 0, [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(inside)).tolist()
        return len(words), list(zip(edges[::2], edges[1::2])), items


def _scanner(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: WindowTable = table.value
        for batch in batches:
            sizes, spans, ids = [], [], []
            for text in batch.column(batch.schema.get_field_index("_text")):
                n, marked, items = windows.scan(text.as_py() or b"")
                sizes.append(n)
                spans.append([{"start": a, "end": b} for a, b in marked])
                ids.append(sorted({windows.ids[k] for k in items} - {None}))
            kept = [c for c in batch.schema.names if c != "_text"]
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(ids, pa.list_(pa.string()))],
                [*kept, "n_words", "spans", "item_ids"],
            )

    return scan


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, word ``spans`` inside benchmark windows and the ``item_ids`` found, one row per document.

    Item ids are strings in code-point order, each once; an item without an id
    marks words but is not named. Texts without words, null texts and an empty
    benchmark give no spans. A benchmark beyond ``block_bytes`` is scanned in
    blocks of about that size, one pass over the documents each, so no task
    ever holds more than a block.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("_text"))
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1

    def scanned(df: DataFrame, block: int) -> DataFrame:
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        table = spark.sparkContext.broadcast(WindowTable([(r[0], bytes(r[1])) for r in own.collect()], window))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name != "_text")
        return df.mapInArrow(_scanner(table), f"{schema}, {_FOUND}")

    if blocks == 1:
        return scanned(texts, 0)
    keyed = texts.withColumn("_key", F.xxhash64("_text"))
    base = stored(scanned(keyed, 0), "passages")
    hits = [stored(scanned(keyed, b).where(F.size("spans") > 0).distinct(), "passages") for b in range(1, blocks)]
    more = hits[0]
    for h in hits[1:]:
        more = more.union(h)
    more = more.groupBy("doc_id", "_key").agg(F.flatten(F.collect_list("spans")).alias("_spans"), F.flatten(F.collect_list("item_ids")).alias("_ids"))
    same = base["doc_id"].eqNullSafe(more["doc_id"]) & (base["_key"].eqNullSafe(more["_key"]))
    return base.join(more, same, "left").select(
        base["doc_id"],
        "n_words",
        _merged(F.concat("spans", F.coalesce("_spans", F.array()))).alias("spans"),
        F.array_sort(F.array_distinct(F.concat("item_ids", F.coalesce("_ids", F.array())))).alias("item_ids"),
    )


def _merged(spans):
    """Overlapping and touching spans joined, in order."""
    empty = F.array().cast("array<struct<start:long,end:long>>")

    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when((F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < s["start"]), F.concat(done, F.array(s))).otherwise(joined)

    return F.aggregate(F.array_sort(spans), empty, add)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``find_passages`` with ``n_hit`` marked words and ``contaminated``: a twentieth of the words or more are marked."""
    found = find_passages(documents, benchmark, window, block_bytes)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that are not contaminated, with all their columns.

    Rows with few marked words stay as they are. Rows that share an id go or
    stay together; rows without an id stay.
    """
    found = contamination(documents, benchmark)
    bad = stored(found.where("contaminated").select("doc_id").distinct(), "contaminated")
    return documents.join(small_or_shuffled(bad), "doc_id", "left_anti")
