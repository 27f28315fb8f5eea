"""Periodic runs of words: stretches that repeat the same few words over and over.

A run of period p holds a Lyndon word of length p (one that is smaller than all
its own proper suffixes) at which it can be found, under the usual order of
words or under the reverse one. Baier's grouping, the first phase of his suffix
sorter, gives the longest Lyndon word at every position; each is extended to
both sides as far as the words keep repeating.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.llm.words import window_hashes, word_hashes

#: Shortest run in words. A run also holds its period at least twice.
MIN_LENGTH = 12

_FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def lyndon_lengths(symbols: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position of ``symbols``.

    Positions lie in groups with a common prefix, in ascending order. From the
    highest group down, each member lengthens the prefix of the nearest
    position before it that lies in a lower group. Positions lengthened
    equally often leave their group for a new one just above it.
    """
    n = len(symbols)
    length = [1] * n
    order = sorted(set(symbols))
    name = {s: g for g, s in enumerate(order)}
    group = [name[s] for s in symbols]
    members: list[list[int]] = [[] for _ in order]
    for i, g in enumerate(group):
        members[g].append(i)
    lower = list(range(-1, len(order) - 1))
    higher = list(range(1, len(order) + 1))
    # before[i + 1] leads to the nearest position up to i that is still in a lower group; 0 stands for none.
    before = list(range(n + 1))
    top = len(order) - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        for i in own:
            before[i + 1] = i
        times: dict[int, int] = {}
        for i in own:
            j = i
            while before[j] != j:
                before[j] = before[before[j]]
                j = before[j]
            if j:
                times[j - 1] = times.get(j - 1, 0) + 1
        if times:
            grown = length[own[0]]
            split: dict[tuple[int, int], list[int]] = {}
            for j, k in times.items():
                length[j] += k * grown
                split.setdefault((k, group[j]), []).append(j)
            # The most often lengthened are the highest, so they are placed first and others below them.
            for k, g in sorted(split, reverse=True):
                new = len(members)
                members.append(split[k, g])
                for j in split[k, g]:
                    group[j] = new
                lower.append(g)
                higher.append(higher[g])
                lower[higher[g]] = new
                higher[g] = new
        members[top] = []
        top = lower[top]
    return np.array(length, np.int64)


class Repeats:
    """How far two positions of a sequence continue alike, exactly, from names of all stretches of 1, 2, 4, ... words."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
        while 2 << (len(self.names) - 1) <= self.n:
            last, step = self.names[-1], 1 << (len(self.names) - 1)
            both = last[:-step] * (self.n + 1) + last[step:]
            self.names.append(np.unique(both, return_inverse=True)[1].astype(np.int64))

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of the stretches that start at ``a`` and at ``b`` (``a < b``)."""
        common = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            fits = np.flatnonzero(b + common < len(names))
            same = fits[names[(a + common)[fits]] == names[(b + common)[fits]]]
            common[same] += 1 << level
        return common

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of the stretches that end just before ``a`` and just before ``b`` (``a < b``)."""
        common = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, step = self.names[level], 1 << level
            fits = np.flatnonzero(a - common >= step)
            same = fits[names[(a - common)[fits] - step] == names[(b - common)[fits] - step]]
            common[same] += step
        return common


def sequence_runs(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of ``symbols`` as rows of start, length and period, by start and then period."""
    ranks = np.unique(symbols, return_inverse=True)[1]
    repeats = Repeats(ranks)
    found = []
    for values in (ranks, -ranks):
        period = lyndon_lengths(values.tolist())
        start = np.arange(len(period))
        inner = start + period < len(period)
        start, period = start[inner], period[inner]
        left = repeats.backward(start, start + period)
        length = left + period + repeats.forward(start, start + period)
        whole = length >= np.maximum(2 * period, min_length)
        found.append(np.stack([start - left, length, period], 1)[whole])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(hashes: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Runs of a text from the hashes of its words.

    Every word of a run lies in a window of half the least length that the
    text has twice. Only stretches of such windows are searched; most texts
    have none.
    """
    half = min_length // 2
    windows = window_hashes(hashes, half)
    _, name, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[name] > 1)
    if not len(again):
        return np.empty((0, 3), np.int64)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + half, -1)
    covered = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    found = []
    for start, end in zip(np.flatnonzero(covered == 1).tolist(), np.flatnonzero(covered == -1).tolist()):
        runs = sequence_runs(hashes[start:end], min_length)
        found.append(runs + [start, 0, 0])
    return np.concatenate(found)


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that any run holds after its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        sizes, ends, parts, texts = [], [0], [], []
        for text in batch.column(1):
            words = (text.as_py() or b"").split()
            runs = text_runs(word_hashes(words))
            sizes.append(len(words))
            ends.append(ends[-1] + len(runs))
            parts.append(runs)
            texts.append(_collapsed(words, runs).decode())
        flat = np.concatenate([np.empty((0, 3), np.int64), *parts])
        values = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(struct))
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), runs, pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every document, in one pass without a shuffle.

    Words are what ASCII white space separates, numbered from 0; letter case
    counts. A run is a stretch of at least 12 words in which words ``period``
    apart are the same, for the smallest such period, which fits into it twice
    or more; no neighbouring word continues it. Runs are ordered by start and
    then period. ``collapsed`` joins by single spaces the words that no run
    holds after its first period.

    A null, empty or blank text has no words, no runs and an empty
    ``collapsed``. Repeated rows and rows without an id are searched like any
    other; further columns are left out.
    """
    texts = documents.select("doc_id", documents["text"].cast("binary").alias("text"))
    return texts.mapInArrow(_searched, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_FOUND}")


def run_report(found: DataFrame) -> DataFrame:
    """``doc_id``, ``n_runs``, the longest run's numbers and hashes of all runs and of the collapsed text.

    Takes the rows of ``find_runs``. Of equally long runs the first is named,
    then the one of the shorter period; without runs ``start``, ``length``,
    ``period`` and ``exponent_milli`` (a thousand times length by period,
    rounded down) are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
