"""From raw documents to training sequences: five stages, each over all that the last one kept.

``python -m corpus_pipeline FOLDER OUTPUT`` runs them on a folder of Parquet tables."""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.batches import read_table
from fieldcast.llm.decontamination import without_benchmark
from fieldcast.llm.line_dedup import remove_repeated_lines
from fieldcast.llm.near_duplicates import without_near_duplicates
from fieldcast.llm.packing import pack
from fieldcast.llm.quality import accepted
from fieldcast.session import build_session, write_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted(docs, read_table(spark, sf_dir, "labels"))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occurred earlier in the corpus, with their new length."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, packed into sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("lines", remove_lines),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
