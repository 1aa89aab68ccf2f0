"""From raw documents to token ids: the stages a training corpus goes through.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
every stage's result to the shared checkpoint folder and gives the next stage the
written table, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_audit.llm import decontamination, line_dedup, piece_sampling, simhash, toxicity
from shift_audit.llm.jobs import PIECE_MODEL, tokenizer_path
from shift_audit.session import saved
from shift_audit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occur earlier, their ``n_chars`` counted anew; those with no line left go."""
    shorter = line_dedup.drop_repeated_lines(docs).filter("removed_lines = 0 or text != ''")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        shorter = shorter.withColumn("n_chars", F.when(F.col("removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return shorter.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each SimHash group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of every document."""
    return piece_sampling.sample_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Rows with a null text or doc_id and repeated rows pass through as each stage
    defines; an empty table gives an empty result with the last stage's columns.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
