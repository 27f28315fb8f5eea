"""Fingerprints against plain winnowing over texts made up for the test."""

import random
import struct

import xxhash

from radiolake.llm import fingerprints


def chained(values):
    """Spark's hash of several numbers: each is hashed with the hash before it as seed."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(struct.pack("<Q", v), seed)
    return seed


def winnowed(text):
    words = [xxhash.xxh64_intdigest(w, 42) for w in (text or "").encode().split()]
    length = min(len(words), fingerprints.GRAM)
    grams = [(chained(words[i : i + length]) >> 33, -i) for i in range(len(words) - length + 1)] if words else []
    window = min(len(grams), fingerprints.WINDOW)
    kept = sorted({min(grams[i : i + window]) for i in range(len(grams) - window + 1)}, key=lambda g: -g[1]) if grams else []
    return ",".join(f"{h:X}@{-i}" for h, i in kept)


def test_fingerprints_equal_plain_winnowing(spark):
    r = random.Random(2)
    texts = [" ".join(r.choices(["a", "b", "é", "Long-word", "x"], k=r.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " \n\t ", "one", "a " * 3_000, "\n a b\x0bc d e\r"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    assert {r.doc_id: r.fingerprint for r in fingerprints.document_fingerprints(df).collect()} == {k: winnowed(t) for k, t in enumerate(texts)}
