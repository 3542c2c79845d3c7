"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``
and returns a DataFrame, which is written and read back as the next one's
``docs``; all but the last return the columns they were given. A lost executor
therefore costs no more than the step at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import line_dedup, near_duplicates, packing, personal_data, quality_rules
from farebox.session import run_folder
from farebox.sources.tables import read_table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents that the quality rules think good."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds.

    A document that loses lines and has no word left was a copy, and goes.
    """
    cut = line_dedup.drop_repeated_lines(docs)
    return _with_length(cut.where(r"n_dropped = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_length(personal_data.mask_personal_data(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 4096.

    The vocabulary comes from the folder that ``TOKENIZER_DIR`` names.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
