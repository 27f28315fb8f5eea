"""Periodic runs against a search of every period, on small texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from radiolake.llm import runs


def every_run(words, least):
    """Runs found by trying every period at every place."""
    n, found = len(words), set()
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            whole = words[i : j + p]
            if len(whole) >= max(2 * p, least) and not any(whole[q:] == whole[:-q] for q in range(1, p)):
                found.add((i, len(whole), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sample(random_state, letters):
    n = random_state.randint(1, 60)
    words = [random_state.choice(letters) for _ in range(n)]
    start, period = random_state.randrange(n), random_state.randint(1, 9)
    return words[:start] + [words[min(n - 1, start + i % period)] for i in range(n - start)]


def test_lyndon_words_are_smaller_than_their_suffixes():
    r = random.Random(3)
    for _ in range(500):
        s = [ord(c) for c in sample(r, "abc")]
        for i, length in enumerate(runs.lyndon_lengths(s).tolist()):
            assert all(s[k:] > s[i:] for k in range(i + 1, i + length))
            assert i + length == len(s) or s[i + length :] < s[i:]


def test_all_runs_are_found():
    r = random.Random(4)
    for _ in range(500):
        s = sample(r, "abcd"[: r.randint(1, 4)])
        for least in (2, 12):
            assert [tuple(x) for x in runs.sequence_runs(np.array([ord(c) for c in s]), least).tolist()] == every_run(s, least)


def test_documents_of_all_kinds(spark):
    r = random.Random(5)
    texts = {i: " ".join(sample(r, ["ab", "Ab", "é", "x-1"])) for i in range(200)}
    texts |= {200: None, 201: "", 202: " \n\t ", 203: "a b " * 20, 204: "\n".join(["one two  three"] * 9), 205: "word " * 30_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "go " * 12, "x"), (7, texts[7], "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = runs.find_runs(df).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [w for w in (texts.get(row.doc_id) or "").replace("\n", " ").replace("\t", " ").split(" ") if w] if row.doc_id is not None else ["go"] * 12
        assert row.n_words == len(words)
        if row.doc_id == 205:
            assert [tuple(x) for x in row.runs] == [(0, 30_000, 1)] and row.collapsed == "word"
            continue
        want = every_run(words, 12)
        assert [tuple(x) for x in row.runs] == want
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    report = {x.doc_id: x for x in runs.run_report(runs.find_runs(df.where("doc_id >= 200"))).collect()}
    assert tuple(report[204])[1:6] == (1, 0, 27, 3, 9000)
    assert tuple(report[200])[1:6] == (0, None, None, None, None)
    assert runs.find_runs(df.where(F.lit(False))).collect() == []
