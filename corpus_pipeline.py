"""From raw documents to token ids: quality, near duplicates, benchmark passages, source mix, tokens.

Each stage takes the documents its predecessor kept and returns the columns of
``documents``; the last returns token ids. ``run`` writes every stage's result
beside the checkpoints before the next one starts, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiolake.llm import decontamination, mixing, quality, similarity, tokens
from radiolake.llm.queries import tokenizer_file
from radiolake.llm.storage import stored
from radiolake.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return similarity.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its target share."""
    return mixing.mixed_documents(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids and return them as read back."""
    return tokens.tokenized(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
