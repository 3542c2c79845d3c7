"""Named jobs over a folder of stored tables.

Each takes ``(spark, tables_dir)``, applies one operator to its whole table
and returns the result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    centroid_clusters,
    chat_perspectives,
    hidden_markov,
    html_text,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    segmentation,
    toxicity,
    vector_search,
)
from farebox.session import run_folder
from farebox.sources.tables import read_table


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines go because another document holds them, and what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (line_dedup.drop_repeated_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of texts that share four fifths of their four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, shingle_words=4)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096.

    Reads the vocabulary ``word_bpe_49k.json`` from the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary,
                                  with_ids=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its text measures, the probability that it is good, and the verdict."""
    folder = run_folder(spark, "document_quality")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    quality_rules.measure_texts(docs).drop("text").write.parquet(folder)
    measured = spark.read.parquet(folder)
    probability = quality_rules.fit_rules(measured).probability()
    failed = quality_rules.basic_failure()
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (probability >= 0.5)).alias("kept"),
        probability.alias("good_probability"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0")


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation told from the side of each participant."""
    return chat_perspectives.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds, and where."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(personal_data.of_kind("base", k)).cast("long").alias(f"n_{k}")
              for k in personal_data.KINDS]
    both = F.concat(*[F.sort_array(personal_data.of_kind(F.concat("base", "discovered"), k))
                      for k in personal_data.KINDS])
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(both).alias("spans"))


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four most probable ways to cut each document into vocabulary pieces.

    Reads the vocabulary ``piece_bpe_32k.model`` from the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.best_segmentations(read_table(spark, tables_dir, "documents"), vocabulary)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a language model trained on four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return hidden_markov.score_texts(read_table(spark, tables_dir, "documents"), held_out)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be toxic, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of sixteen centroids for every vector."""
    return centroid_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
