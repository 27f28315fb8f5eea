"""Ranked search for many items at once: partial scores travel from one owner of terms to the next.

An index lists, for each term of any item and each block of documents, what
the term adds to their scores. Terms belong to owners by how common they are.
Items go through the owners in bundles, the rare terms first: at each stage
the scores that a bundle has gathered so far are grouped together with the
owner's lists of the same block, and the lists are added. Scores are whole
numbers, so the order of additions changes nothing.

What the later owners can add at most is known. Documents that cannot reach an
item's ten best any more are left behind, which loses none of these ten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.llm.storage import small_or_shuffled, stored
from radiolake.llm.words import alphanumeric_words, word_hashes
from radiolake.operators.indexing import dense_index

TOP = 10
#: Most documents in a block, different terms in all its documents, and items in a bundle.
BLOCK_DOCUMENTS = 8192
BLOCK_TERMS = 4_000_000
BUNDLE = 256
#: Each owner has the terms found in up to this share of the documents, and not in a rarer owner's.
OWNERS = (1 / 64, 1 / 8, 1.0)
#: Slots of the filter that keeps terms of no item out of the index: a megabyte for any number of items.
SLOT_BITS = 20
#: Uses of terms by items that one broadcast may hold: about 20 MB.
BROADCAST_USES = 300_000

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_INDEX = "block long, term long, docs array<int>, parts array<long>, ids array<long>"
_HELD = "bundle long, block long, slot int, docs array<int>, scores array<long>, best array<long>"
_RANKED = "bundle long, slot int, doc_id long, score long"


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.empty(0, kind.to_pandas_dtype())]), kind))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, terms, times = [], [], []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found, count = np.unique(word_hashes(alphanumeric_words(text.as_py())), return_counts=True)
            items += [item] * len(found)
            terms += found.view(np.int64).tolist()
            times += count.tolist()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (items, terms, times)], ["item", "term", "times"])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SLOT_BITS)


def _indexed(total: int, words: int, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Builds the index of a partition, block by block. Blocks are numbered by partition, so a repeated task gives the same ones."""

    def finished(block: int, ids: list, found: list) -> pa.RecordBatch:
        terms = np.concatenate([t for t, _ in found])
        docs = np.repeat(np.arange(len(found), dtype=np.int32), [len(t) for t, _ in found])
        order = np.argsort(terms, kind="stable")
        terms, docs, parts = terms[order], docs[order], np.concatenate([p for _, p in found])[order]
        starts = np.flatnonzero(np.diff(terms, prepend=terms[:1] + np.uint64(1)))
        ends = pa.array(np.append(starts, len(terms)).astype(np.int32))
        n = len(starts)
        nothing = pa.ListArray.from_arrays(pa.array([0, 0], pa.int32()), pa.array([], pa.int32()))
        columns = [
            pa.array(np.full(n + 1, block)),
            pa.array([*terms[starts].view(np.int64).tolist(), None], pa.int64()),
            pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array(docs)), nothing]),
            pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array(parts)), nothing.cast(pa.list_(pa.int64()))]),
            pa.array([*[None] * n, ids], pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "term", "docs", "parts", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = word_hashes(alphanumeric_words(text.as_py() or b""))
                if not len(hashes):
                    continue
                long = 100 - 75 + 75 * len(hashes) * total // words
                terms, times = np.unique(hashes[wanted[_slot(hashes)]], return_counts=True)
                ids.append(doc_id)
                found.append((terms, 1_000_000_000 * times // (1000 * times + 8 * long)))
                size += len(terms)
                if len(ids) == BLOCK_DOCUMENTS or size >= BLOCK_TERMS:
                    yield finished(block, ids, found)
                    block, ids, found, size = block + 1, [], [], 0
        if ids:
            yield finished(block, ids, found)

    return run


def _values(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Ends and flat values of a list column without nulls."""
    column = table.column(name).combine_chunks()
    return np.asarray(column.offsets), column.values


def _added(last: bool) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Adds one owner's lists of a block to the scores that a bundle has there."""

    def add(key: tuple, held: pa.Table, lists: pa.Table) -> pa.Table:
        bundle, block = key[0].as_py(), key[1].as_py()
        terms = lists.filter(pc.is_valid(lists.column("term")))
        use_ends, uses = _values(terms, "uses")
        limits = {}
        for slot, before, after, least in zip(*[np.asarray(uses.field(f)).tolist() for f in ("slot", "before", "after", "least")]):
            limits[slot] = (before, after, least)
        for slot, before, after, least in zip(*[held.column(f).to_pylist() for f in ("slot", "before", "after", "least")]):
            limits[slot] = (before, after, least)
        slots = np.array(sorted(limits), np.int64)
        before, after, least = np.array([limits[s] for s in slots.tolist()], np.int64).reshape(-1, 3).T
        ends, docs = _values(terms, "docs")
        held_ends, held_docs = _values(held, "docs")
        docs, held_docs = np.asarray(docs), np.asarray(held_docs)
        size = int(max(docs.max(initial=-1), held_docs.max(initial=-1))) + 1
        scores = np.zeros((len(slots), size), np.int64)
        known = np.zeros((len(slots), size), bool)
        gathered = np.asarray(_values(held, "scores")[1])
        for k, row in enumerate(np.searchsorted(slots, np.asarray(held.column("slot"))).tolist()):
            own = slice(held_ends[k], held_ends[k + 1])
            scores[row, held_docs[own]] = gathered[own]
            known[row, held_docs[own]] = True
        parts, weights = np.asarray(_values(terms, "parts")[1]), np.asarray(terms.column("weight"))
        rows, times = np.searchsorted(slots, np.asarray(uses.field("slot"))), np.asarray(uses.field("times"))
        for k in range(terms.num_rows):
            own, by = slice(ends[k], ends[k + 1]), slice(use_ends[k], use_ends[k + 1])
            scores[rows[by][:, None], docs[own]] += times[by][:, None] * (weights[k] * parts[own])
        # Where a new document could not get among the best, only those already known go on.
        scores[(before < least)[:, None] & ~known] = 0
        if size > TOP:
            least = np.maximum(least, np.partition(scores, size - TOP, axis=1)[:, size - TOP])
        kept = (scores > 0) & (scores + after[:, None] >= least[:, None])
        if last:
            return _best_of_block(bundle, slots, scores, kept, lists)
        found = [np.flatnonzero(row) for row in kept]
        some = [k for k, at in enumerate(found) if len(at)]
        values = [scores[k, found[k]] for k in some]
        columns = [
            pa.array([bundle] * len(some), pa.int64()),
            pa.array([block] * len(some), pa.int64()),
            pa.array(slots[some], pa.int32()),
            _lists([found[k] for k in some], pa.int32()),
            _lists(values, pa.int64()),
            _lists([np.sort(v)[-TOP:] for v in values], pa.int64()),
        ]
        return pa.Table.from_arrays(columns, ["bundle", "block", "slot", "docs", "scores", "best"])

    return add


def _best_of_block(bundle: int, slots: np.ndarray, scores: np.ndarray, kept: np.ndarray, lists: pa.Table) -> pa.Table:
    ids = lists.filter(pc.is_null(lists.column("term"))).column("ids").combine_chunks().values
    # A null id comes after all others.
    by_id = np.empty(len(ids), np.int64)
    by_id[np.asarray(pc.sort_indices(ids))] = np.arange(len(ids))
    own, docs = [], []
    for k, row in enumerate(kept):
        at = np.flatnonzero(row)
        at = at[np.lexsort((by_id[at], -scores[k, at]))][:TOP]
        own += [k] * len(at)
        docs += at.tolist()
    columns = [pa.array([bundle] * len(own), pa.int64()), pa.array(slots[own], pa.int32()), ids.take(pa.array(docs, pa.int64())), pa.array(scores[own, docs], pa.int64())]
    return pa.Table.from_arrays(columns, ["bundle", "slot", "doc_id", "score"])


def _remaining(terms: DataFrame) -> Column:
    """What the owners from each stage on can add at most to a document's score for an item."""
    most = F.col("times") * F.col("weight") * F.col("most")
    return F.array(*[F.sum(F.when(F.col("owner") >= k, most).otherwise(0)) for k in range(len(OWNERS) + 1)])


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the ``top`` best documents of each item, up to 10.

    Terms are runs of letters A to Z in any case, digits and characters beyond
    ASCII. With N documents that have terms, L terms in all of them, n in one,
    and a term in df documents and tf times in this one, it adds
    ``w * (10^9 tf div (1000 tf + 8 m))`` for each time the item has it, where
    ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and ``m = 25 + 75 n N div L``.
    Equal scores rank by ascending ``doc_id``, null last; documents that score
    0 are left out.

    Terms are told apart by 64-bit hashes. Items without terms, such as a null
    text, find nothing. Equal item rows are one item; rows that share an id but
    not their text are ranked each for itself, and so are documents that share
    an id.
    """
    if not 0 < top <= TOP:
        raise ValueError(f"top must be from 1 to {TOP}")
    spark = documents.sparkSession
    known = items.where("text is not null").select(F.col("item_id"), "text").distinct()
    known = stored(dense_index(known, ["item_id", "text"], "item"), "items")
    used = stored(known.select("item", F.col("text").cast("binary")).mapInArrow(_item_terms, "item long, term long, times long"), "item-terms")
    slots = used.select(F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")).distinct().toArrow().column("slot").to_numpy()
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[slots] = True
    n_terms = F.regexp_count("text", F.lit(_TERM)).cast("long")
    total, words = documents.select(n_terms.alias("n")).where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    index = stored(texts.mapInArrow(_indexed(total, words, wanted), _INDEX), "index")

    found = index.where("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("df"), F.max(F.array_max("parts")).alias("most"))
    weight = F.floor(1000 * F.log((2.0 * total + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.when(F.col("df") > share * total, 1).otherwise(0) for share in OWNERS[:-1]), F.lit(0))
    terms = stored(used.join(found, "term").select("item", "term", "times", "most", weight.alias("weight"), owner.alias("owner")).where("weight > 0"), "weighted-terms")
    place = [F.floor(F.col("item") / BUNDLE).alias("bundle"), F.pmod("item", F.lit(BUNDLE)).cast("int").alias("slot")]
    limits = stored(terms.groupBy("item").agg(_remaining(terms).alias("rest")).select("item", *place, "rest"), "limits")
    bundles = -(-known.count() // BUNDLE) or 1
    broadcast = F.broadcast if terms.count() <= BROADCAST_USES else lambda df: df

    held = spark.createDataFrame([], _HELD)
    best = held.select("bundle", "slot", F.lit(0).cast("long").alias("least"))
    for stage in range(len(OWNERS)):
        last = stage == len(OWNERS) - 1
        bounds = limits.join(best, ["bundle", "slot"], "left").select(
            "item", "bundle", "slot", F.get("rest", F.lit(stage)).alias("before"), F.get("rest", F.lit(stage + 1)).alias("after"), F.coalesce("least", F.lit(0)).alias("least")
        )
        bounds = stored(bounds, "bounds")
        use = F.struct("slot", "times", "before", "after", "least")
        uses = terms.where(F.col("owner") == stage).join(bounds, "item").groupBy("bundle", "term", "weight").agg(F.collect_list(use).alias("uses"))
        nothing = F.array().cast("array<struct<slot:int,times:long,before:long,after:long,least:long>>")
        lists = index.join(broadcast(uses), "term").select("bundle", "block", "term", "docs", "parts", "ids", "weight", "uses")
        if last:
            names = index.where("term is null").withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1))))
            lists = lists.union(names.select("bundle", "block", "term", "docs", "parts", "ids", F.lit(0).cast("long"), nothing))
        gathered = held.join(small_or_shuffled(bounds.drop("item")), ["bundle", "slot"])
        together = gathered.groupBy("bundle", "block").cogroup(lists.groupBy("bundle", "block"))
        held = stored(together.applyInArrow(_added(last), _RANKED if last else _HELD), f"scores-{stage}")
        if not last:
            order = Window.partitionBy("bundle", "slot").orderBy(F.col("score").desc())
            tops = held.select("bundle", "slot", F.explode("best").alias("score")).withColumn("rank", F.row_number().over(order))
            best = tops.where(F.col("rank") == TOP).select("bundle", "slot", F.col("score").alias("least"))
    order = Window.partitionBy("bundle", "slot").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = held.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(known.select("item_id", *place), ["bundle", "slot"]).select("item_id", "rank", "doc_id", "score")
