"""Personal data: patterned identifiers, and terms that give an identifier away, in column expressions only.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
The corpus then tells which other terms disclose one of them: a term t
discloses an identifier c when knowing t supplies most of the information that
c itself carries, ``PMI(c; t) >= DISCLOSURE * IC(c)``. Such terms are marked
wherever they occur.

Every word that only one text has meets this for the identifiers in that text,
and most such words say nothing about them. So two kinds of evidence count: a
term that several texts have must share the identifier's texts more often than
chance explains, given how many terms are tested; a term that one text alone
has must stand within ``REACH`` words of an identifier. In a corpus of few texts
hardly anything is beyond chance, and the second kind is all there is.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.llm.storage import brief_or_shuffled, small_or_shuffled, stored

#: Share of an identifier's information content that a term may supply.
DISCLOSURE = 0.9
#: Highest probability that any term shares as many texts with an identifier by chance.
CHANCE = 0.01
#: Words before and after an identifier that count as close to it.
REACH = 3

# The look-behinds keep long runs linear and change no match: a run matches from its start or not at all.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TERM = r"[\p{L}\p{N}]+"
#: Stands for an identifier while its neighbours are read; no character has this code.
_MARK = "\uffff"
_CLOSE = rf"(?:{_TERM}[^\p{{L}}\p{{N}}{_MARK}]+){{0,{REACH}}}{_MARK}(?:[^\p{{L}}\p{{N}}{_MARK}]+{_TERM}){{0,{REACH}}}"
_SPAN = "array<struct<start:long,rank:int,end:long,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the digits' weighted sum, every second one from the right doubled, is a multiple of ten."""
    reverse = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _valid_spans(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _located(text: Column, found: Column, pattern: Column, kind: str, rank: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Spans of all matches ``found`` of a pattern, or of the ``wanted`` ones: each starts after the texts between and before them."""
    before = F.transform(F.split(text, pattern, -1), F.char_length)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))
    pieces = F.zip_with(before, found, lambda skipped, value: F.struct(skipped.alias("skipped"), value.alias("value")))

    def place(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["skipped"]
        end = begin + F.char_length(piece["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        longer = F.array_append(done["spans"], span)
        return F.struct(end.alias("at"), (longer if wanted is None else F.when(wanted(piece["value"]), longer).otherwise(done["spans"])).alias("spans"))

    spans = F.aggregate(F.slice(pieces, 1, F.size(found)), start, place)["spans"]
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPAN))


def with_identifiers(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``: spans of identifiers in a non-null text, by start and then in the order of ``PATTERNS``.

    Matches of a kind are leftmost and do not overlap; those that fail the
    kind's test (parts up to 255, Luhn, number of digits) are dropped.
    """
    for kind, pattern in PATTERNS.items():
        df = df.withColumn(f"_{kind}", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        located = _located(F.col(text), F.col(f"_{kind}"), F.lit(pattern), kind, rank)
        spans.append(_valid_spans(located, kind))
    return df.withColumn("base", F.array_sort(F.concat(*spans))).drop(*[f"_{kind}" for kind in PATTERNS])


def _replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with the label of each span in its place. Where spans overlap, the first one stands for all."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def add(done: Column, s: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["text"], between, label(s)).alias("text"))
        )

    return F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0)))


def _identifier_places(documents: DataFrame) -> DataFrame:
    """``text_key``, ``identifier`` and ``n_identifier``, its number of texts, one row for each text of an identifier.

    Of identifiers that stand in exactly the same texts, one is kept: the same
    terms disclose them all. A long list of addresses thus counts as one.
    """
    places = stored(documents.select("text_key", F.explode("base.value").alias("identifier")).distinct(), "identifier-places")
    texts = [F.bit_xor(F.xxhash64(F.lit(seed), "text_key")).alias(f"texts{seed}") for seed in range(2)]
    known = places.groupBy("identifier").agg(F.count(F.lit(1)).alias("n_identifier"), *texts)
    kept = known.groupBy("n_identifier", "texts0", "texts1").agg(F.min("identifier").alias("identifier"))
    return places.join(kept.select("identifier", "n_identifier"), "identifier")


def disclosing_terms(documents: DataFrame) -> DataFrame:
    """Terms (``term``) that disclose an identifier, from the texts of the whole corpus that hold either or both.

    ``documents`` has non-null ``text`` and ``base``. Probabilities are shares
    of different texts: copies count once.
    """
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    texts = stored(keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")), "text-copies")
    total = texts.count()
    copied = small_or_shuffled(texts.where("copies > 1"))
    # Each copy is its share of one text, so that texts need not be gathered to count them once.
    part = 1 / F.coalesce("copies", F.lit(1))
    holds = F.size("base") > 0
    marked = F.when(holds, _replaced(F.col("text"), F.col("base"), lambda s: F.lit(f" {_MARK} "))).otherwise(F.col("text"))
    words = keyed.join(copied, "text_key", "left").select("text_key", part.alias("part"), holds.alias("holds"), F.explode(_terms(marked)).alias("term"))
    # A term that discloses anything has at least this share of its texts in common with identifiers.
    least = float(max(total, 1)) ** (DISCLOSURE - 1)
    counts = words.groupBy("term").agg(F.round(F.sum("part")).alias("n_term"), F.round(F.sum(F.when(F.col("holds"), F.col("part")))).alias("n_holding"))
    candidates = stored(counts.where(F.col("n_holding") >= least * F.col("n_term")).select("term", "n_term"), "identifier-terms")

    around = F.array_join(F.regexp_extract_all(marked, F.lit(_CLOSE), F.lit(0)), " ")
    close = stored(keyed.where(holds).select(F.explode(_terms(around)).alias("term")).distinct(), "close-terms")
    single = candidates.where("n_term <= 1").join(brief_or_shuffled(close, F.octet_length("term")), "term").select("term")

    tested = candidates.where("n_term > 1")
    shared = words.where("holds").join(brief_or_shuffled(tested, F.octet_length("term")), "term").select("text_key", "term", "n_term").distinct()
    pairs = shared.join(_identifier_places(keyed), "text_key").groupBy("identifier", "n_identifier", "term", "n_term").agg(F.count(F.lit(1)).alias("n_both"))
    information = -F.log(F.col("n_identifier") / total)
    supplied = F.log(F.col("n_both") * float(total) / (F.col("n_identifier") * F.col("n_term")))
    by_chance = _log_choices(F.col("n_term"), F.col("n_both")) - F.col("n_both") * information + math.log(max(tested.count(), 1))
    several = pairs.where((information > 0) & (supplied >= DISCLOSURE * information) & (by_chance <= math.log(CHANCE))).select("term")
    return single.union(several).distinct()


def _log_choices(n: Column, k: Column) -> Column:
    """Logarithm of the number of ways to choose k of n, by Stirling's bound."""
    rest = n - k
    return F.when(rest <= 0, 0.0).otherwise(n * F.log(n) - k * F.log(k) - rest * F.log(rest) + F.log(n / (2 * math.pi * k * rest)) / 2)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, identifier spans ``base`` and ``spans``, which adds disclosing terms (kind ``term``).

    Offsets count code points, ends are exclusive. A term inside an identifier
    is not marked again. A null text is empty. Rows that share an id are
    searched for each other's terms.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(with_identifiers(rows), "identifiers")
    terms = stored(disclosing_terms(found), "disclosing-terms")
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))).alias("term")
    if terms.isEmpty():
        return found.withColumn("spans", F.col("base"))
    held = rows.select("doc_id", words).join(brief_or_shuffled(terms, F.octet_length("term")), "term").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    held = stored(held, "documents-with-terms")
    marked = found.join(brief_or_shuffled(held, F.octet_length(F.array_join("terms", " ")) + 20 * F.size("terms")), "doc_id", "left")
    marked = marked.withColumn("_words", F.when(F.col("terms").isNotNull(), F.regexp_extract_all("text", F.lit(_TERM), F.lit(0))))
    known = lambda word: F.array_contains("terms", F.lower(word))
    more = F.when(F.size("_words") > 0, _located(F.col("text"), F.col("_words"), F.lit(_TERM), "term", len(PATTERNS), known)).otherwise(F.array().cast(_SPAN))
    outside = F.filter(more, lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return marked.withColumn("spans", F.array_sort(F.concat("base", outside))).select("doc_id", "text", "base", "spans")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitized(found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with identifiers generalised to their kind and disclosing terms removed.

    Takes the rows of ``find_personal_data``. Where spans overlap, the first
    one stands for all.
    """
    label = lambda s: F.when(s["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    return found.select("doc_id", _replaced(F.col("text"), F.col("spans"), label).alias("text"))
