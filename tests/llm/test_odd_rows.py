"""Nulls, empty tables, repeated rows, long texts and clashing columns, on rows made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from radiolake.llm import chat, decontamination, fingerprints, lines, mixing, privacy, quality, queries, similarity, tokens, urls

SCHEMA = "doc_id long, text string, source string, spans string, item_ids int, _copies int, n_words int, kept string"
PASSAGE = " ".join(f"word{k}" for k in range(30))
JOBS = {
    "decontamination": lambda d, b: decontamination.contamination(d, b),
    "removal": lambda d, b: decontamination.remove_contaminated(d, b),
    "mix": lambda d, b: mixing.mixed_documents(d),
    "fingerprints": lambda d, b: fingerprints.document_fingerprints(d),
    "groups": lambda d, b: similarity.near_duplicate_groups(d),
    "lines": lambda d, b: lines.drop_repeated_lines(d),
    "quality": lambda d, b: quality.good_documents(d, d.select("doc_id", F.lit(1).alias("quality"))),
    "tokens": lambda d, b: tokens.tokenized(d, queries.tokenizer_file()),
    "privacy": lambda d, b: privacy.sanitized(privacy.find_personal_data(d)),
}


@pytest.mark.parametrize("name", JOBS)
def test_odd_documents(spark, name):
    texts = [None, "", " \n ", "a", PASSAGE, PASSAGE, PASSAGE + " x", "x" * 200_000, "a b " * 50_000]
    rows = [(k, t, None if k % 2 else "s", "", 1, 2, 3, "") for k, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[4], (None, PASSAGE, None, None, None, None, None, None)], SCHEMA)
    benchmark = spark.createDataFrame([(1, PASSAGE), (None, "a"), (2, None), (2, "")], "item_id long, text string")
    found = JOBS[name](documents, benchmark).count()
    if name in ("removal", "mix", "quality"):
        assert found <= 22
    else:
        assert found == 11
    assert JOBS[name](documents.limit(0), benchmark.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    other = " ".join(f"other{k}" for k in range(30))
    third = " ".join(f"third{k}" for k in range(30))
    rows = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE + " x"), (None, PASSAGE), (5, other), (5, other), (None, third), (None, third), (None, ""), (None, "")]
    kept = similarity.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in kept)) == sorted([(1, PASSAGE), (5, other), (0, third), (0, ""), (0, "")])


def test_texts_that_share_an_id_are_grouped_each_for_itself(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(1, a, 0, "x"), (1, b, 0, "y"), (2, c, 0, "z"), (3, c + " end", 0, "z"), (0, b + " end", 0, "y"), (9, b, 0, "u"), (9, None, 0, "v")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, key int, row string")
    for _ in range(2):
        found = sorted(tuple(r)[::2] for r in similarity.near_duplicate_groups(documents).collect())
        assert found == [(0, 0), (1, 0), (1, 1), (2, 2), (3, 2), (9, 0), (9, 9)]
        kept = similarity.without_near_duplicates(documents)
        assert kept.columns == documents.columns
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 9]
    assert similarity.without_near_duplicates(documents.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(k if k % 2 else None, f"word{k} " * 10, "s", k, "mine") for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int, _source string")
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    found = mixed.collect()
    assert {tuple(r) for r in found} <= set(rows)
    # Rows without an id are drawn one by one, so both halves come near one and a half times their size.
    assert all(240 < sum((r.doc_id is None) == missing for r in found) < 360 for missing in (True, False))


def test_links_of_every_form_are_followed(spark):
    link = lambda url: f'<html><head><link rel="canonical" href="{url}"></head></html>'
    pages = [
        (1, "http://a.org/x/y?q", link("//b.net/es/1")),
        (2, "http://b.net/it/z", link("../es/2")),
        (3, "http://b.net/x.html", link("es/3")),
        (4, "http://b.net/it/", link("./other")),
        (5, "http://b.net/it/5", link("mailto:es/5")),
        (6, "http://c.org", link("http://b.net/es/6")),
        (7, "http://b.net/it/7", link("#es")),
    ]
    found = {r.page_id: r.verdict for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow"}


def test_repeated_words_are_compared_once():
    class Counted(bytes):
        compared = 0

        def __eq__(self, other):
            Counted.compared += 1
            return bytes(self) == other

        __hash__ = bytes.__hash__

    table = decontamination.WindowTable([("a", b"word " * 5_000), ("b", b"word " * 20)])
    table.words = [[Counted(w) for w in words] for words in table.words]
    assert table.scan(b"word " * 5_000) == (5_000, [(0, 5_000)], {0, 1})
    assert Counted.compared < 100


def test_benchmark_in_blocks_equals_one_block(spark):
    documents = spark.createDataFrame([(k, f"start{k} {PASSAGE} other passage here {k}") for k in range(6)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, "other passage here"), (3, "word3 word4")], "item_id long, text string")
    whole = decontamination.contamination(documents, benchmark)
    blocks = decontamination.contamination(documents, benchmark, block_bytes=60)
    key = lambda df: sorted((r.doc_id, r.n_hit, tuple(r.item_ids), r.contaminated) for r in df.collect())
    assert key(whole) == key(blocks)


def test_blocks_follow_aliases_and_allow_wins(spark):
    link = lambda url: f'<html><head><link rel="canonical" href="{url}"></head></html>'
    pages = [
        (1, "http://a.org/x", link("http://b.net/es/1")),
        (2, "http://c.org/y", link("http://b.net/es/2")),
        (3, "http://d.com/z", link("http://b.net/es/2")),
        (4, None, None),
    ]
    found = {r.page_id: r.verdict for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow", 4: "allow"}


def test_pages_that_differ_in_their_query_have_their_own_aliases(spark):
    link = '<html><head><link rel="canonical" href="http://b.net/es/1"></head></html>'
    own = '<html><head><link rel="canonical" href="/view?id=7&amp;p=1"></head></html>'
    pages = [(1, "http://site.org/view?id=7&p=1#top", link), (2, "http://site.org/view?id=8", ""), (3, "http://site.org/seven", own)]
    found = {r.page_id: r.verdict for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "allow", 3: "block"}


def test_terms_near_one_address_are_marked(spark):
    texts = [f"filler{k} text zorblax a.b@c.example more{k} filler" for k in range(4)] + [f"plain text {k} filler more" for k in range(40)] + ["zorblax alone"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in privacy.find_personal_data(documents).select("doc_id", privacy.as_text(F.col("spans")).alias("spans")).collect()}
    assert spans[44] == "term:0:7" and spans[10] == ""


def marked_terms(spark, texts):
    """Lower-cased terms marked in each text."""
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    spans = F.filter("spans", lambda s: s["kind"] == "term")
    found = privacy.find_personal_data(documents).select("doc_id", F.transform(spans, lambda s: F.lower(s["value"])).alias("terms"))
    return {r.doc_id: set(r.terms) for r in found.collect()}


def test_name_beside_an_address_that_occurs_once_is_marked(spark):
    """The names and the address are made up for the test. Words that one text alone has count only near the address."""
    far, near = "Quixby " + "plain text " * 20, "Zorblax at a.b@c.example"
    found = marked_terms(spark, [far + near, *[f"plain text at {k % 7}" for k in range(400)]])
    assert found[0] == {"zorblax"} and not any(found[k] for k in range(1, 401))


def test_long_text_with_an_address_keeps_its_words(spark):
    """The address is made up for the test."""
    words = [f"unique{k}" for k in range(8_000)]
    found = marked_terms(spark, [" ".join([*words[:4_000], "a.b@c.example", *words[4_000:]]), *[f"plain text {k}" for k in range(2_000)]])
    assert found[0] == {f"unique{k}" for k in range(3_997, 4_003)}


def disclosing(texts):
    """The terms that the rule marks, from plain counts over different texts whose identifiers are addresses."""
    texts = sorted(set(texts))
    split = [t.split() for t in texts]
    held = [{w for w in words if "@" in w} for words in split]
    terms = [{w for w in words if "@" not in w} for words in split]
    vocabulary = set().union(*terms)
    where = {t: {k for k, own in enumerate(terms) if t in own} for t in vocabulary}
    holding = {k for k, ids in enumerate(held) if ids}
    tested = [t for t in vocabulary if len(where[t]) > 1 and len(where[t] & holding) >= len(texts) ** (privacy.DISCLOSURE - 1) * len(where[t])]
    marked = set()
    for name in set().union(*held):
        own = {k for k, ids in enumerate(held) if name in ids}
        for t in tested:
            both, n = len(own & where[t]), len(where[t])
            if both and len(own) < len(texts) and math.log(both * len(texts) / len(own) / n) >= privacy.DISCLOSURE * math.log(len(texts) / len(own)) - 1e-12:
                if math.comb(n, both) * (len(own) / len(texts)) ** both * len(tested) <= privacy.CHANCE:
                    marked.add(t)
    for words in split:
        for k, w in enumerate(words):
            if "@" in w:
                marked |= {t for t in words[max(0, k - privacy.REACH) : k + privacy.REACH + 1] if "@" not in t and len(where[t]) == 1}
    return marked


def test_terms_equal_plain_counts(spark):
    """Names and addresses are made up for the test: each person's name stands in most of the texts with their address."""
    r = random.Random(11)
    texts = []
    for k in range(600):
        words = [f"w{int(r.paretovariate(0.8))}" for _ in range(r.randint(3, 25))]
        if k % 6 == 0:
            person = r.randrange(12)
            for extra in (f"p{person}@mail.example", *([f"name{person}"] if r.random() < 0.9 else [])):
                words.insert(r.randrange(len(words)), extra)
        texts.append(" ".join(words))
    want = disclosing(texts)
    found = marked_terms(spark, texts + texts[:50])
    assert {f"name{k}" for k in range(12)} & want
    assert {k: v for k, v in found.items() if k < 600} == {k: want & set(t.split()) for k, t in enumerate(texts)}


def test_copies_of_a_text_do_not_hide_its_terms(spark):
    """The name and the address are made up for the test."""
    plain = [f"plain text {k}" for k in range(400)]
    found = marked_terms(spark, ["zorblax a.b@c.example", "zorblax text a.b@c.example", "zorblax plain", *["zorblax text plain a.b@c.example"] * 50, *plain])
    assert found[0] == found[2] == {"zorblax"}


def test_chat_with_odd_turns(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 1, "ann", "hi"), (None, 0, "bob", "x"), (2, 0, "system", "s")], "conv_id long, turn long, role string, text string")
    assert chat.rotate_perspectives(turns).count() == 3
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0
