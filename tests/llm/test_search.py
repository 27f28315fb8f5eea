"""Ranked search against a plain scorer over texts made up for the test."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from radiolake.llm import queries, search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(TERM, lower)


def ranked(docs, items, top=10):
    counted = [(i, Counter(t), len(t)) for i, t in ((i, terms(text)) for i, text in docs) if t]
    total, words = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 100 - 75 + 75 * n * total // words
            s = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if s > 0:
                scores.append((-s, i is None, i or 0, i))
        out |= {(item, k, i, -s) for k, (s, _, _, i) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.fixture
def corpus():
    r = random.Random(7)
    vocabulary = [f"t{int(r.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(r.choices(vocabulary, k=r.randint(0, 60)))) for i in range(700)]
    docs += [(700 + i, docs[5][1].upper()) for i in range(30)] + [(800, None), (801, ""), (802, " ?! "), (None, docs[6][1]), (803, docs[7][1] * 200)]
    items = [(f"q{i}", " ".join(r.choices(vocabulary, k=r.randint(1, 25)))) for i in range(40)]
    items += [("copy", docs[5][1]), ("none", None), ("empty", ""), ("unknown", "zzz"), (None, docs[6][1]), ("twice", "t1 T1 t2 é")]
    return docs, items


def test_ranking_equals_a_plain_scorer(spark, corpus, monkeypatch):
    docs, items = corpus
    d = spark.createDataFrame([(i, t, 1.0) for i, t in docs], "doc_id long, text string, score double")
    q = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(search, "BUNDLE", 16)
    rows = search.ranked_documents(d, q.union(q.limit(3))).collect()
    assert {tuple(r) for r in rows} == ranked(docs, items) and len(rows) == len(set(rows))
    assert {tuple(r) for r in search.ranked_documents(d, q, 3).collect()} == ranked(docs, items, 3)


def test_small_blocks_and_empty_tables(spark, corpus):
    docs, items = corpus
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(40)
    q = spark.createDataFrame(items, "item_id string, text string")
    assert {tuple(r) for r in search.ranked_documents(d, q).collect()} == ranked(docs, items)
    assert search.ranked_documents(d.where("false"), q).count() == 0
    assert search.ranked_documents(d, q.where("false")).count() == 0


def test_item_search_equals_its_sql(spark, data_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    assert sorted(tuple(r) for r in queries.item_search(spark, data_dir).collect()) == sorted(con.execute(queries.RANKED_DOCUMENTS_SQL).fetchall())
