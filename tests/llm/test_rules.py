"""Rule counts against plain loops, the exact binomial test, and what certified cutoffs promise. All texts are made up."""

import math
import random
import re

from pyspark.sql import functions as F

from radiolake.llm import rules

SPACE = r"[\x20\x09-\x0D]"


def counted(text):
    text = text or ""
    words = [w for w in re.split(SPACE + "+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts(spark):
    r = random.Random(1)
    letters = ["ab", "é#", "C", "|", "Ab", "x"]
    texts = ["".join(r.choice(letters) + r.choice(["  ", " ", "\n", "\t", "\x1f"]) for _ in range(r.randint(0, 80))) for _ in range(300)]
    texts += [None, "", " \n ", "a b c d e", "a b c d e a b c d e", "\n\n", "w " * 5_000, " ".join(map(str, range(20_000)))]
    df = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)] + [(None, "x y", None, 0), (3, "x y", "en", 0)], "doc_id long, text string, lang string, n_words int")
    rows = rules.measured(df).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "x y" if row.doc_id is None or (row.doc_id == 3 and row.n_words == 2) else texts[row.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == counted(text)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (7, 400), (0, 5_000), (260, 5_000)]
    df = spark.createDataFrame(cases, "k long, n long").withColumn("tail", F.exp(rules.log_binomial_tail(F.col("k"), F.col("n"), 0.05)))
    for k, n, tail in df.collect():
        want = sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) if n < 1000 else math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.05) + (n - i) * math.log(0.95)) for i in range(k + 1))
        assert math.isclose(tail, want, rel_tol=1e-6)


def corpus(spark, n):
    """Good texts of plain words, bad ones with symbols; stratum ``b`` has very few documents."""
    r = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        bad = i % 5 == 0
        words = [f"w{r.randint(0, 10**6)}" + ("***" if bad and r.random() < 0.8 else "") for _ in range(40)]
        docs.append((i, " ".join(words), "b" if i % 100 == 1 else "a"))
        labels.append((i, 0 if bad else 1))
    return spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_cutoffs_reject_bad_documents_and_few_good_ones(spark):
    docs, labels = corpus(spark, 2_000)
    kept = {r.doc_id: r.kept for r in rules.judge_documents(docs, labels).collect()}
    good = [kept[i] for i in range(2_000) if i % 5]
    assert sum(good) >= (1 - rules.RISK) * len(good)
    assert not any(kept[i] for i in range(0, 2_000, 5))
    strata = [r.stratum for r in rules.certified_cutoffs(rules.measured(docs), labels).collect()]
    assert strata == ["a"]


def test_without_labels_the_base_rules_decide(spark):
    docs, labels = corpus(spark, 100)
    odd = docs.union(spark.createDataFrame([(None, None, None), (1, "few words", "a")], docs.schema))
    for marks in (labels.where("false"), labels.withColumn("quality", F.lit(None).cast("int"))):
        rows = rules.judge_documents(odd, marks).collect()
        assert len(rows) == 102 and all(r.kept != r.base_failed for r in rows)
    assert rules.judge_documents(docs.where("false"), labels).count() == 0
