"""Quality rules whose cutoffs keep a promise: few good documents are rejected, in every language.

Rules measure symptoms of junk, such as symbols between the words. How much is
too much is learned from labelled documents. One half of them proposes
cutoffs, from mild to strict; the other half certifies them. A cutoff counts
only if an exact binomial test shows that it rejects no more than ``RISK`` of a
stratum's good documents. Cutoffs are tested in order and the first failure
ends the sequence, and strata share the permitted error, so that with
probability ``1 - ERROR`` the promise holds in all strata at once.

Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.llm.storage import small_or_shuffled, stored

#: Largest share of a stratum's good documents that the rules may reject, and probability that any stratum exceeds it.
RISK = 0.05
ERROR = 0.05
#: Words in a window that a text may repeat.
REPEAT = 5
#: Proposed cutoffs, from mild to strict: shares of good documents above them, for each rule alone.
LEVELS = (0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.05)

_SPACE = r"[\x20\x09-\x0D]"


def _per(count: str, total: str) -> Column:
    return F.col(count) / F.greatest(F.col(total), F.lit(1))


#: What the rules limit.
RULES = {
    "symbols": lambda: _per("n_symbols", "n_words"),
    "capitals": lambda: _per("n_capitals", "word_chars"),
    "repeated_lines": lambda: _per("n_dup_lines", "n_lines"),
    "repeated_words": lambda: _per("n_repeat_words", "n_words"),
    "word_length": lambda: _per("word_chars", "n_words"),
}


def _repeated_words(windows: Column, by_hash: Column) -> Column:
    """Words inside windows that occur twice or more. ``by_hash`` has hash and position of each window, by hash."""

    def again(window: Column, k: Column) -> Column:
        same = lambda other: F.coalesce(F.get(by_hash, other)["hash"] == window["hash"], F.lit(False))
        return F.when(same(k - 1) | same(k + 1), window["at"])

    places = F.array_compact(F.transform(by_hash, again))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def cover(done: Column, at: Column) -> Column:
        return F.struct((at + REPEAT).alias("end"), (done["words"] + at + REPEAT - F.greatest(done["end"], at)).alias("words"))

    return F.when(F.size(by_hash) > 0, F.aggregate(F.sort_array(places), start, cover)["words"]).otherwise(F.lit(0).cast("long"))


def measured(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum``, the counts that rules use and ``base_failed``, one row per document.

    Words are what ASCII white space separates. ``word_chars`` are their code
    points, ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines`` lines with a
    word, ``n_dup_lines`` those that equal an earlier one, and
    ``n_repeat_words`` the words inside windows of 5 that the text has twice or
    more. ``base_failed``: fewer than 10 words, or over a fifth repeated. A null
    text is empty and fails.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("_text", _SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    one_window = lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(REPEAT)])
    windows = F.when(F.size("_words") >= REPEAT, F.transform(F.sequence(F.lit(0), F.size("_words") - REPEAT), one_window))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.when(repeats, F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at")))))
    return (
        documents.select("doc_id", F.col(stratum).alias("stratum"), text.alias("_text"))
        .withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_lines", lines)
        .withColumn("_windows", windows)
        .withColumn("_by_hash", by_hash)
        .select(
            "doc_id",
            "stratum",
            F.size("_words").cast("long").alias("n_words"),
            (F.char_length("_text") - F.regexp_count("_text", F.lit(_SPACE))).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated_words(F.col("_windows"), F.col("_by_hash")), F.lit(0)).alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    )


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Logarithm of the exact probability of ``k`` or fewer among ``n`` events of probability ``p``."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(term, done["total"]), F.least(term, done["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), add)["total"]


def certified_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum`` and ``cuts``, one value for each rule, for the strata where a cutoff keeps the promise.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    left out, a document labelled both ways is bad). Of all certified cutoffs
    a stratum takes the one that best tells bad from good documents in the
    half that proposed them. ``n_good`` and ``n_rejected`` state its test. A
    stratum with too few labelled documents has no row.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rates = [rule().alias(name) for name, rule in RULES.items()]
    labelled = stored(
        measures.where("not base_failed").join(marks, "doc_id").select("stratum", (F.col("quality") == 1).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes"), *rates),
        "labelled-rates",
    )
    shares = F.array(*[F.lit(1.0 - level) for level in LEVELS])
    proposed = labelled.where("good and proposes").groupBy("stratum").agg(*[F.percentile_approx(name, shares, F.lit(10_000)).alias(f"cut_{name}") for name in RULES])
    proposed = stored(proposed, "proposed-cutoffs").withColumnRenamed("stratum", "_stratum")
    both = labelled.join(small_or_shuffled(proposed), F.col("stratum").eqNullSafe(F.col("_stratum")))

    def outcome(level: int) -> list[Column]:
        rejected = F.lit(False)
        for name in RULES:
            rejected = rejected | (F.col(name) > F.get(f"cut_{name}", F.lit(level)))
        tested, seen = F.col("good") & ~F.col("proposes"), F.col("proposes")
        counts = {"n_good": tested, "n_rejected": tested & rejected, "bad": seen & ~F.col("good"), "bad_rejected": seen & ~F.col("good") & rejected, "good": seen & F.col("good"), "good_rejected": seen & F.col("good") & rejected}
        return [F.struct(F.lit(level).alias("level"), *[F.count_if(test).alias(name) for name, test in counts.items()])]

    levels = both.groupBy("stratum").agg(F.array(*[c for level in range(len(LEVELS)) for c in outcome(level)]).alias("levels"))
    tests = stored(levels.select("stratum", F.inline("levels")), "cutoff-tests")
    strata = max(proposed.count(), 1)
    so_far = Window.partitionBy("stratum").orderBy("level")
    p_value = F.exp(log_binomial_tail(F.col("n_rejected"), F.col("n_good"), risk))
    passed = tests.withColumn("p_value", p_value).withColumn("worst", F.max("p_value").over(so_far)).where(F.col("worst") <= error / strata)
    gain = F.col("bad_rejected") / F.greatest("bad", F.lit(1)) - F.col("good_rejected") / F.greatest("good", F.lit(1))
    best = passed.groupBy("stratum").agg(F.max(F.struct(gain.alias("gain"), (-F.col("level")).alias("milder"), "n_good", "n_rejected")).alias("best"))
    cuts = F.struct(*[F.get(f"cut_{name}", -F.col("best.milder")).alias(name) for name in RULES])
    return best.join(proposed, F.col("stratum").eqNullSafe(F.col("_stratum"))).select("stratum", cuts.alias("cuts"), "best.n_good", "best.n_rejected")


def judge_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The counts of ``measured`` and ``kept``: whether a document passes the base rules and its stratum's cutoffs.

    Strata are the values of the column ``stratum``, null among them. Where no
    cutoff is certified, as with an empty ``labels``, the base rules alone
    decide. Rows that share an id are judged each by its own text.
    """
    measures = stored(measured(documents, stratum), "rule-measures")
    cutoffs = stored(certified_cutoffs(measures, labels), "cutoffs").select(F.col("stratum").alias("_stratum"), "cuts")
    joined = measures.join(small_or_shuffled(cutoffs), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    rejected = F.lit(False)
    for name, rule in RULES.items():
        rejected = rejected | (rule() > F.col(f"cuts.{name}"))
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(rejected, F.lit(False))).select(*measures.columns, "kept")
