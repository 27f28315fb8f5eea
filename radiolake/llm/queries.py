"""Corpus jobs over the tables of a data folder, each with its report columns."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.llm import chat, decontamination, lines, mixing, privacy, quality, rules, search, similarity, tokens, urls
from radiolake.llm.storage import stored
from radiolake.session import read_table

TOKENIZER = "word_bpe_49k.json"
#: States ``item_search`` in SQL.
RANKED_DOCUMENTS_SQL = Path(__file__).with_name("ranked_documents.sql").read_text()


def tokenizer_file() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside 13-word benchmark passages, and whether they are a twentieth of it."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), names.alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    documents = read_table(spark, data_dir, "documents")
    sized = stored(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sized")
    drawn = mixing.with_copies(sized, mixing.source_targets(sized))
    return drawn.select(
        "doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), (F.col("_copies") * F.col("size")).alias("taken"), F.col("_copies").alias("copies")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once for each speaker, with that speaker as the assistant."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return similarity.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because many others repeat them."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents")).drop("kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~quality.held_out(F.col("doc_id")))
    model = quality.fit_quality(documents, labels)
    scored = documents.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(documents, model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= quality.THRESHOLD, 1).otherwise(0))


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the written files."""
    return tokens.token_checksums(tokens.tokenized(read_table(spark, data_dir, "documents"), tokenizer_file()))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: identifiers by kind, and terms that disclose one."""
    found = privacy.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [privacy.count_kind(F.col("base"), k).alias(f"n_{k}") for k in privacy.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(privacy.as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"), privacy.as_text(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address and those of its aliases."""
    return urls.judge_pages(read_table(spark, data_dir, "pages"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    judged = rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
