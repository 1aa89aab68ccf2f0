"""Runnable corpus jobs: each reads the tables under ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from shift_audit.llm import (
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    passage_dedup,
    piece_sampling,
    simhash,
    token_shards,
    toxicity,
    whitening,
)
from shift_audit.session import new_work_dir
from shift_audit.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Id written after each document.
END_ID = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return posixpath.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def sampled_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return piece_sampling.sample_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def token_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards, and list each document's place as read back."""
    path = new_work_dir(spark, "token-shards")
    documents = read_table(spark, data_dir, "documents")
    token_shards.write_token_shards(documents, path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID)
    return token_shards.read_token_index(spark, path)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among texts that are equal but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share, one row for each place."""
    return passage_dedup.shared_passages(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))
