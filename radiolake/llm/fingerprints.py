"""Document fingerprints by winnowing, in column expressions only.

Every run of five words is hashed; of each four neighbouring hashes the
smallest is kept, the rightmost on ties, with its position. Two texts that
share eight words in a row always share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 4
_POSITION_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def word_hash_array(text: Column) -> Column:
    """Hashes of the words between ASCII white space."""
    trimmed = F.trim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(F.transform(words, lambda w: F.xxhash64(w)))


def gram_hash_array(words: Column, gram: int = GRAM) -> Column:
    """A number for each word run: 31 bits of its hash above 31 bits that fall as the position rises.

    The smallest number of a window is then its smallest hash, at the
    rightmost position. Fewer words than a run are one run.
    """
    def packed(hashed: Column, i: Column) -> Column:
        return F.shiftleft(F.shiftrightunsigned(hashed, 33), _POSITION_BITS).bitwiseOR(F.lit(_LAST_POSITION) - i)

    def run(i: Column) -> Column:
        return packed(F.xxhash64(*[F.get(words, i + j) for j in range(gram)]), i.cast("long"))

    n = F.size(words)
    return (
        F.when(n == 0, F.array().cast("array<bigint>"))
        .when(n < gram, F.array(packed(F.xxhash64(words), F.lit(0).cast("long"))))
        .otherwise(F.transform(F.sequence(F.lit(0), n - gram), run))
    )


def window_minima(grams: Column, window: int = WINDOW) -> Column:
    """The distinct minima of all windows, in text order; fewer runs than a window are one window."""
    n = F.size(grams)
    lowest = F.transform(F.sequence(F.lit(0), n - window), lambda i: F.least(*[F.get(grams, i + j) for j in range(window)]))
    return F.when(n == 0, grams).when(n < window, F.array(F.array_min(grams))).otherwise(F.array_distinct(lowest))


def kept_hashes(minima: Column) -> Column:
    return F.array_distinct(F.transform(minima, lambda x: F.shiftright(x, _POSITION_BITS).cast("int")))


def as_text(minima: Column) -> Column:
    """Kept runs as ``hash@position``, comma-joined in text order; positions count words from 0."""
    one = lambda x: F.concat_ws("@", F.hex(F.shiftright(x, _POSITION_BITS)), (F.lit(_LAST_POSITION) - x.bitwiseAND(F.lit(_LAST_POSITION))).cast("string"))
    return F.array_join(F.transform(minima, one), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of kept hashes that two fingerprints have in common; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def with_fingerprint(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add ``<prefix>fingerprint`` (text) and ``<prefix>hashes`` (distinct kept hashes) of a non-null text column."""
    words, grams, minima = f"_{prefix}words", f"_{prefix}grams", f"_{prefix}minima"
    return (
        df.withColumn(words, word_hash_array(F.col(text)))
        .withColumn(grams, gram_hash_array(F.col(words)))
        .withColumn(minima, window_minima(F.col(grams)))
        .withColumn(f"{prefix}fingerprint", as_text(F.col(minima)))
        .withColumn(f"{prefix}hashes", kept_hashes(F.col(minima)))
        .drop(words, grams, minima)
    )


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and distinct kept ``hashes`` of every document's whole text, without a shuffle.

    A text without words, or a null one, has an empty fingerprint. Rows that
    share an id, or have none, are fingerprinted each for itself.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    return with_fingerprint(texts, "_text").select("doc_id", "fingerprint", "hashes")
