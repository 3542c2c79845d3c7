"""Dropping lines that other documents already hold.

Lines are compared by key: the line without surrounding white space, A-Z in
lower case. Line hashes are range-partitioned and sorted by document and
position, and a stream over each partition keeps a key's first document. The
text itself never takes part: the result is a bitmap per document with one bit
for each line, 64 lines to a word.

A key that a large share of all documents hold is dealt out in slices by
document. Each slice finds its own first document, and a second, small pass
compares the slices' winners.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.words import BLANKS
from farebox.llm.words import unused_name
from farebox.session import run_folder

MIN_KEY_CHARS = 10
SLICES = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same line."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase,
                       string.ascii_lowercase)


def dropped_line_bitmaps(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """One row per document that loses lines: ``doc_id``, ``text_hash``, ``dropped``.

    ``dropped`` is an array of 64-bit words; bit ``i % 64`` of word ``i / 64``
    is set when line ``i`` goes. The array ends with its last non-zero word, and
    documents that keep every line have no row.

    A key of at least ``min_key_chars`` characters held by two or more
    documents stays only in the one with the smallest ``doc_id``, where all its
    lines stay. Rows that share a ``doc_id`` count as one document. Rows
    without a ``doc_id`` take no part and keep their lines.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line_dedup")
    (docs.where("doc_id IS NOT NULL")
     .select("doc_id", F.xxhash64("text").alias("text_hash"),
             F.posexplode(_lines(F.col("text"))).alias("position", "line"))
     .select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("key"))
     .where(F.char_length("key") >= min_key_chars)
     .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("hash_a"),
             F.xxhash64(F.lit(1), "key").alias("hash_b"),
             F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
     .write.parquet(f"{folder}/hashes"))

    in_slice = Window.partitionBy("hash_a", "hash_b", "slice").orderBy("doc_id", "position")
    (spark.read.parquet(f"{folder}/hashes")
     .repartitionByRange("hash_a", "slice")
     .sortWithinPartitions("hash_a", "hash_b", "slice", "doc_id", "position")
     .withColumn("first", F.first("doc_id").over(in_slice) == F.col("doc_id"))
     .write.parquet(f"{folder}/slices"))

    sliced = spark.read.parquet(f"{folder}/slices")
    of_key = Window.partitionBy("hash_a", "hash_b").orderBy("doc_id")
    beaten = (sliced.where("first")
              .withColumn("winner", F.first("doc_id").over(of_key))
              .where(F.col("winner") != F.col("doc_id")))
    columns = ["doc_id", "text_hash", "position"]
    bit = F.expr("bit_or(shiftleft(1L, position % 64))")
    by_word = (sliced.where(~F.col("first")).select(*columns).unionAll(beaten.select(*columns))
               .groupBy("doc_id", "text_hash", F.expr("position div 64").alias("word"))
               .agg(bit.alias("bits")))
    filled = F.expr("transform(sequence(0L, array_max(map_keys(words))),"
                    " w -> coalesce(try_element_at(words, w), 0L))")
    return (by_word.groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
            .select("doc_id", "text_hash", filled.alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Every row of ``docs`` with ``text`` cut to its kept lines, plus two counts.

    ``n_lines`` counts the lines before, ``n_dropped`` those that went. A NULL
    or empty text is one empty line and comes back as the empty text. Other
    columns pass through; existing ones named as the counts are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    doc_id, text_hash, dropped = (unused_name(docs.columns, x) for x in ("of_doc", "of_text", "dropped_lines"))
    bitmaps = dropped_line_bitmaps(docs, min_key_chars).toDF(doc_id, text_hash, dropped)
    joined = docs.join(bitmaps, (F.col("doc_id") == F.col(doc_id))
                       & (F.xxhash64("text") == F.col(text_hash)), "left")
    kept = F.expr(rf"""array_join(filter(split(coalesce(text, ''), '\n', -1), (line, i) ->
        coalesce(getbit(get({dropped}, cast(i div 64 AS int)), i % 64), 0) = 0), '\n')""")
    return (joined
            .withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
            .withColumn("n_dropped", F.expr(
                f"coalesce(aggregate({dropped}, 0L, (n, w) -> n + bit_count(w)), 0L)"))
            .withColumn("text", F.when(F.col(dropped).isNull(),
                                       F.coalesce("text", F.lit(""))).otherwise(kept))
            .drop(doc_id, text_hash, dropped))
