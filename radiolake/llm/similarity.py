"""Near-duplicate groups: an exact Jaccard join on five-word shingles with adaptive prefixes.

With shingles in one global order, two documents whose sets overlap by 80 %
share at least m of their first ``n - ceil(0.8 n) + m`` shingles, for any m. A
larger m costs a longer prefix and leaves fewer pairs to compare.

Every document first sends a short prefix in hash order; most share too little
of it with the rest of the corpus and are done. The others send a longer one,
now ordered from rare to common, so that passages found in many documents come
last. There each document gets the m with the lowest estimated cost, from how
common its prefix shingles are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.llm.components import connected_components
from radiolake.llm.storage import small_or_shuffled, stored
from radiolake.llm.words import shingles

SHINGLE = 5
#: Documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Matches that the short and the long prefix allow for, as percentages of the set.
SHORT, LONG = 5, 30
#: Cost of comparing two texts, in prefix rows read.
COMPARE_COST = 50.0
#: Rounds in which groups are joined through leaders, and leaders drawn for each shingle in a round.
ROUNDS = 1
LEADERS = 4
#: Documents in a block, and shingles in one step of its matrix product.
BLOCK = 256
COLUMNS = 4096


def _required(n):
    """Shingles that a set of n must share with any linked set."""
    return -(-n * PERCENT // 100)


def _prefixes(share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sizes, set keys and hash-ordered prefixes that allow for ``1 + share %`` of the set in matches."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, parts = [], [], []
            for text in batch.column(1):
                own = shingles(text.as_py() or b"", SHINGLE)
                n = len(own)
                sizes.append(n)
                keys.append(xxhash.xxh3_128_digest(own.tobytes()) if n else None)
                parts.append(own[: n - _required(n) + 1 + n * share // 100].view(np.int64))
            ends = np.cumsum([0, *map(len, parts)])
            flat = np.concatenate([*parts, np.empty(0, np.int64)])
            prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), prefix], ["doc_id", "n_shingles", "set_key", "prefix"]
            )

    return build


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs of texts that link. Neighbouring rows often share their first text."""
    last, first = None, np.empty(0, np.uint64)
    for batch in batches:
        linked = []
        for a, b in zip(batch.column(2), batch.column(3)):
            left = a.as_py()
            if left != last:
                last, first = left, shingles(left, SHINGLE)
            second = shingles(b.as_py(), SHINGLE)
            common = len(np.intersect1d(first, second, assume_unique=True))
            linked.append(100 * common >= PERCENT * (len(first) + len(second) - common) > 0)
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole texts reach the similarity."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_compared, "a long, b long")


def _partner_matches(share: int) -> Column:
    """Matches that the prefix of the smallest possible partner allows for."""
    return 1 + F.floor(F.ceil(F.col("n") * PERCENT / 100) * share / 100)


def _adapted(ranked: DataFrame, base: Column, most: Column) -> DataFrame:
    """Prefix rows of the documents that can still link, cut to each document's cheapest match count ``m``.

    For any m up to ``most``, linked documents share m of their first ``base +
    m`` shingles by ``rank``. A document that shares fewer with the rest of
    the corpus, for whichever m, has no partner.
    """
    options = [F.lit(1).cast("long"), F.ceil(most / 8), F.ceil(most / 3), most]
    read = [F.sum(F.when(F.col("rank") < base + m, F.col("df") - 1).otherwise(0)) for m in options]
    found = [F.count_if(F.col("rank") < base + m) for m in options]
    stats = ranked.groupBy("doc_id", "n").agg(
        *[r.alias(f"read{i}") for i, r in enumerate(read)], *[f.alias(f"found{i}") for i, f in enumerate(found)]
    )
    costs = [F.struct((F.col(f"read{i}") * (1 + COMPARE_COST / m)).alias("cost"), m.alias("m")) for i, m in enumerate(options)]
    possible = F.lit(True)
    for i, m in enumerate(options):
        possible = possible & (F.col(f"found{i}") >= m)
    chosen = stats.where(possible).select("doc_id", F.least(*costs)["m"].alias("m"))
    return ranked.join(chosen, "doc_id").where(F.col("rank") < base + F.col("m")).select("token", "doc_id", "n", "m")


def _tokens(sets: DataFrame) -> DataFrame:
    """One row for each prefix shingle; ``rank`` counts from 0 in hash order."""
    return sets.where("doc_id is not null").select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("rank", "token"))


def _repeated(tokens: DataFrame) -> DataFrame:
    """Rows whose token occurs in several documents, with that number as ``df``.

    Here and below, what is known of a token is stored before it is joined to
    the token's rows: only then can Spark split those of a very common one.
    """
    counts = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1), "token-counts")
    return tokens.join(counts, "token")


def _sizes_fit(a: Column, b: Column) -> Column:
    return (100 * F.least(a, b)) >= (PERCENT * F.greatest(a, b))


def _with_groups(tokens: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with their document's group so far (``grp``), where a shingle occurs in several groups."""
    own = tokens.join(groups, tokens["doc_id"] == groups["node"], "left").select("token", "doc_id", "n", "m", F.coalesce("component", "doc_id").alias("grp"))
    mixed = own.groupBy("token").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).where(F.col("lo") < F.col("hi"))
    return own.join(stored(mixed.select("token"), "mixed-tokens"), "token")


def _nearest_leaders(own: DataFrame, seed: int) -> DataFrame:
    """For each group the pair that shares most shingles between one of its documents and a leader of another group.

    Each shingle has ``LEADERS`` leaders, drawn from its documents by seeded
    hash. One pair a group and round joins large groups of edited copies
    without pairing their members.
    """
    drawn = [F.min(F.struct(F.xxhash64(F.lit(seed), F.lit(k), "doc_id").alias("draw"), "doc_id", "n", "m", "grp")) for k in range(LEADERS)]
    leaders = stored(own.groupBy("token").agg(F.array_distinct(F.transform(F.array(*drawn), lambda x: x.dropFields("draw"))).alias("lead")), "leaders")
    shared = (
        own.join(leaders, "token")
        .withColumn("lead", F.explode("lead"))
        .where((F.col("lead.grp") != F.col("grp")) & _sizes_fit(F.col("n"), F.col("lead.n")))
        .groupBy("grp", "doc_id", F.col("lead.doc_id").alias("leader"), F.least("m", "lead.m").alias("m"), F.least("n", "lead.n").alias("n"))
        .count()
        .where(F.col("count") >= F.col("m"))
    )
    best = shared.groupBy("grp").agg(F.max(F.struct((F.col("count") / F.col("n")).alias("share"), "doc_id", "leader")).alias("best"))
    return best.select(F.col("best.leader").alias("a"), F.col("best.doc_id").alias("b"))


def _block_links(key: tuple, batch: pa.Table) -> pa.Table:
    """Links between the documents of one block pair, as a star for each connected set.

    All set intersections of the block are one matrix product over the
    shingles that several of its documents have.
    """
    ids, sets = batch.column("doc_id").to_numpy(), [np.asarray(x.values) for x in batch.column("prefix")]
    sizes = np.array([len(x) for x in sets])
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    several = np.bincount(column, minlength=len(tokens)) > 1
    place = np.cumsum(several) - 1
    row, column = row[several[column]], place[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(several.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[lo:hi], column[lo:hi] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(axis=1, initial=len(sets))
        lower = np.minimum(lower, root)
        if (lower == root).all():
            break
        root = lower
    member = np.flatnonzero(root != np.arange(len(sets)))
    return pa.table({"a": pa.array(ids[root[member]], pa.int64()), "b": pa.array(ids[member], pa.int64())})


def _across_groups(own: DataFrame, near: DataFrame) -> DataFrame:
    """Links between documents of different groups that may share enough prefix shingles.

    Documents connected through any shared shingle form a family. A family is
    cut into blocks of about ``BLOCK`` documents, and each pair of blocks is
    compared in one task; blocks inside one group are not compared with each
    other. No pair of documents is ever a row.
    """
    first = stored(own.groupBy("token").agg(F.min("doc_id").alias("a")), "first-documents")
    families = connected_components(own.join(first, "token").select("a", F.col("doc_id").alias("b")).where("a <> b"))
    docs = stored(
        own.select("doc_id", "grp").distinct().join(families, F.col("doc_id") == F.col("node")).select("doc_id", "grp", F.col("component").alias("family")), "families"
    )
    sizes = docs.groupBy("family", "grp").agg(F.count(F.lit(1)).alias("members"))
    large = F.when(F.col("members") >= BLOCK, F.col("grp"))
    rest = sizes.where(F.col("members") < BLOCK).groupBy("family").agg(F.sum("members").alias("others"))
    cuts = F.ceil(F.coalesce(F.when(large.isNotNull(), F.col("members")), F.col("others")) / BLOCK)
    spread = F.when(large.isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("grp"))
    blocks = stored(
        docs.join(sizes, ["family", "grp"]).join(rest, "family", "left").select("doc_id", "family", large.alias("large"), F.pmod(spread, cuts).alias("part")), "blocks"
    )
    kinds = blocks.select("family", F.xxhash64("large", "part").alias("block"), "large").distinct()
    x, y = kinds.toDF("family", "x", "lx"), kinds.toDF("family", "y", "ly")
    pairs = x.join(y, "family").where((F.col("x") <= F.col("y")) & ~F.coalesce(F.col("lx") == F.col("ly"), F.lit(False)))
    members = pairs.select("family", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    found = "doc_id long, n_shingles long, set_key binary, prefix array<long>"
    sets = near.join(small_or_shuffled(docs.select("doc_id")), "doc_id", "left_semi").mapInArrow(_prefixes(100), found).select("doc_id", "prefix")
    placed = blocks.select("doc_id", "family", F.xxhash64("large", "part").alias("block")).join(sets, "doc_id")
    return members.join(placed, ["family", "block"]).select("family", "x", "y", "doc_id", "prefix").groupBy("family", "x", "y").applyInArrow(_block_links, "a long, b long")


#: Keys from here on stand for rows whose id does not name one text.
_STAND_IN = 1 << 62


def _keyed(documents: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``text`` and the whole ``row``: the key is the id if it names one text.

    Rows whose id several texts share, or that have none, get a key by id and
    text, so that every text of an id is compared.
    """
    texts = documents.where("doc_id is not null").select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
    several = texts.groupBy("doc_id").agg(F.min("text").alias("lo"), F.max("text").alias("hi")).where((F.col("lo") < F.col("hi")) | (F.col("doc_id") >= _STAND_IN))
    shared = small_or_shuffled(stored(several.select(F.col("doc_id").alias("shared")), "shared-ids"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    stand_in = F.xxhash64("row.doc_id", "row.text").bitwiseAND(F.lit(_STAND_IN - 1)).bitwiseOR(F.lit(_STAND_IN))
    own = F.when(F.col("shared").isNull() & F.col("row.doc_id").isNotNull(), F.col("row.doc_id")).otherwise(stand_in)
    return rows.join(shared, F.col("row.doc_id") == F.col("shared"), "left").select(own.alias("key"), "row.doc_id", "row.text", "row")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per document.

    ``component_id`` is the smallest ``doc_id`` reachable over links. A text
    without words, or a null one, has no shingles and no links. Rows that
    share an id but not their text are grouped each by its own text. A row
    without an id takes part as well; where no linked row has an id either,
    its ``component_id`` is null.
    """
    keyed = _keyed(documents.select("doc_id", "text"))
    groups = stored(_grouped(keyed.select(F.col("key").alias("doc_id"), "text")), "groups").withColumnRenamed("doc_id", "key")
    names = stored(keyed.where(F.col("key") >= _STAND_IN).select(F.col("key").alias("node"), F.col("doc_id").alias("name")).distinct(), "stand-ins")
    named = groups.join(small_or_shuffled(names), F.col("key") == F.col("node"), "left")
    doc_id = F.when(F.col("key") < _STAND_IN, F.col("key")).otherwise(F.col("name"))
    # The smallest key of a group is its smallest unshared id; a shared one may be smaller.
    least = stored(named.where("node is not null").groupBy("component_id").agg(F.min("name").alias("least")), "shared-least")
    own = F.when(F.col("component_id") < _STAND_IN, F.col("component_id"))
    labelled = named.join(small_or_shuffled(least), "component_id", "left")
    return labelled.select(doc_id.alias("doc_id"), "n_shingles", F.least(own, "least").alias("component_id"))


def _grouped(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of rows whose ids are not null and name one text each."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = "doc_id long, n_shingles long, set_key binary, prefix array<long>"
    sets = stored(texts.mapInArrow(_prefixes(SHORT), found), "shingle-sets")
    classes = stored(
        sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("members")).where("members > 1"), "set-classes"
    )
    copies = sets.select("doc_id", "set_key").join(classes, "set_key").where(F.col("doc_id") != F.col("class_id")).select("doc_id")

    required = F.ceil(F.col("n") * PERCENT / 100)
    short = _tokens(sets)
    shared = stored(_repeated(short).drop("df").join(copies, "doc_id", "left_anti"), "shared-shingles")
    hopeful = stored(_adapted(_repeated(shared), F.col("n") - required, _partner_matches(SHORT)).select("doc_id").distinct(), "hopeful")
    near = stored(texts.join(small_or_shuffled(hopeful), "doc_id").dropDuplicates(["doc_id"]), "near-texts")

    long = _tokens(near.mapInArrow(_prefixes(LONG), found))
    rare_first = Window.partitionBy("doc_id").orderBy("df", "token")
    alone = F.col("n") - required + 1 + F.floor(F.col("n") * LONG / 100) - F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    ranked = _repeated(long).withColumn("rank", alone + F.row_number().over(rare_first) - 1)
    base = F.col("n") - required + 1 + F.floor(F.col("n") * LONG / 100) - _partner_matches(LONG)
    kept = stored(_adapted(ranked, base, _partner_matches(LONG)), "kept-shingles")

    links = spark.createDataFrame([], "a long, b long")
    groups = links.toDF("node", "component")
    for seed in range(ROUNDS):
        own = stored(_with_groups(kept, groups), "mixed-shingles")
        links = links.union(stored(_linked(_nearest_leaders(own, seed), near), "links"))
        groups = connected_components(links)
    more = _across_groups(stored(_with_groups(kept, groups), "mixed-shingles"), near)
    same_class = sets.select("doc_id", "set_key").join(classes, "set_key").select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))
    components = connected_components(links.union(more).union(same_class))
    return (
        sets.select("doc_id", "n_shingles")
        .join(components, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, of the document with the smallest id, with all its columns.

    Rows that share an id but not their text are different documents; they stay
    only where no other document of the group has an id of its own. Rows equal
    in both stay once; those that have neither an id nor words all stay.
    """
    keyed = _keyed(documents)
    groups = stored(_grouped(keyed.select(F.col("key").alias("doc_id"), "text")), "groups")
    extra = groups.where("component_id != doc_id").select(F.col("doc_id").alias("key")).distinct()
    kept = keyed.join(small_or_shuffled(stored(extra, "near-duplicates")), "key", "left_anti")
    several = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("words")).where("n > 1")
    marked = kept.join(small_or_shuffled(stored(several.select(F.col("doc_id").alias("key"), "words"), "repeated-rows")), "key", "left")
    once = F.coalesce((F.col("words") > 0) | (F.col("words").isNotNull() & F.col("doc_id").isNotNull()), F.lit(False))
    one = marked.where(once).groupBy("key").agg(F.min_by("row", F.xxhash64("row")).alias("row"))
    return marked.where(~once).select("row.*").union(one.select("row.*"))
