"""Near-duplicate documents by b-bit MinHash over word shingles.

Each document's distinct shingles are reduced to 128 minima. Groups of four
minima form 32 band keys that propose candidates; of each minimum only the low
four bits are kept, packed into eight 64-bit words. The share of equal
four-bit fields, corrected for fields equal by chance, estimates a candidate
pair's similarity, and pairs that may reach the threshold are confirmed on
their full shingle sets. A pair at similarity 0.8 shares a band with
probability 1 - 5e-8.

Texts with equal shingle sets are first folded into one node. Each node is then
compared with the smallest document it shares a bucket with, after that with
the smallest of its other buckets where that may join two groups. A large group
of copies so costs about one comparison for each member. Buckets that still
hold several groups are searched once more between groups, so no link inside a
bucket is lost; a longer signature there tells pairs just below the threshold
from those above without reading their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.words import split_words, text_slices
from farebox.session import run_folder

MINIMA = 128
#: Minima behind the longer signature of documents in buckets with several groups.
FINE_MINIMA = 1024
BAND_ROWS = 4
FIELD_BITS = 4
#: Standard deviations by which an estimate may fall short before a pair is given up.
MARGIN = 5.0

_RANDOM = np.random.default_rng(20240101)
_FACTORS = _RANDOM.integers(0, 1 << 32, (FINE_MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (FINE_MINIMA, 1), dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

SKETCH = ("doc_id long, n_shingles long, fingerprint binary, signature array<long>,"
          " bands array<long>")


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    A text with fewer words than ``size`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words = split_words(texts)
    names = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    hashes = hashes[words.codes]
    count = max(len(hashes) - size + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for i in range(size):
        rolled = rolled * _STEP + hashes[i:i + count]
    rolled = _mix(rolled)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            for value in hashes[start:end]:
                whole = _mix(np.array([whole]) * _STEP + value)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _minima(shingles: np.ndarray, count: int = MINIMA) -> np.ndarray:
    lowest = np.full(count, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(lowest, (short[i:i + 4096] * _FACTORS[:count] + _SHIFTS[:count]).min(axis=1), out=lowest)
    return lowest


def _packed(minima: np.ndarray) -> pa.ListArray:
    """The low four bits of each row's minima, sixteen to a 64-bit word."""
    low = (minima & np.uint32(15)).astype(np.uint8)
    return _lists((low[:, 0::2] | (low[:, 1::2] << 4)).copy().view(np.int64))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            minima = np.stack([_minima(x) for x in sets])
            rows = minima.astype(np.uint64).reshape(len(sets), -1, BAND_ROWS)
            bands = _mix((_mix(rows) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
                         + np.arange(rows.shape[1], dtype=np.uint64)).view(np.int64)
            prints = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(prints, pa.binary()), _packed(minima), _lists(bands)],
                ["doc_id", "n_shingles", "fingerprint", "signature", "bands"])
    return run


def _lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width),
                                    pa.array(matrix.ravel()))


def _fine_signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            minima = np.stack([_minima(x, FINE_MINIMA) for x in shingle_sets(batch.column("text"), size)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _packed(minima)], ["doc_id", "fine"])
    return run


def estimated_similarity(a: str, b: str, minima: int = MINIMA) -> Column:
    """Similarity estimated from two packed signatures, given as column names.

    Counts the four-bit fields that differ and removes the share of unequal
    minima that agree in their low bits by chance.
    """
    differing = F.expr(f"""aggregate(zip_with({a}, {b}, (x, y) -> x ^ y), 0, (n, d) -> n + bit_count(
        (d | shiftrightunsigned(d, 1) | shiftrightunsigned(d, 2) | shiftrightunsigned(d, 3))
        & 1229782938247303441L))""")
    return 1 - differing / minima / (1 - 2.0 ** -FIELD_BITS)


def _may_reach(threshold: float, name: str, minima: int) -> Column:
    least = threshold - MARGIN * (threshold * (1 - threshold) / minima) ** 0.5
    return estimated_similarity(f"{name}_a", f"{name}_b", minima) >= least


def _plausible(threshold: float) -> Column:
    """Whether the pair's sizes and signatures allow ``threshold``."""
    return ((F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (threshold - 1e-9))
            & _may_reach(threshold, "signature", MINIMA))


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", 2 << 20):
            linked = []
            for x, y in zip(shingle_sets(batch.column("text_a"), size),
                            shingle_sets(batch.column("text_b"), size)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``a, b`` whose texts have similar shingle sets, read back from ``folder``."""
    spark = texts.sparkSession
    pairs.select("a", "b").distinct().write.parquet(f"{folder}/pairs")
    (spark.read.parquet(f"{folder}/pairs")
     .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
     .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
     .mapInArrow(_confirmed(size, percent), "a long, b long")
     .write.parquet(f"{folder}/links"))
    return spark.read.parquet(f"{folder}/links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` with the group of similar documents it belongs to.

    Two documents are linked when their shared shingles make up at least
    ``percent`` per cent of all shingles in either; groups are the connected
    components of the links. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (true for
    that document). Documents with a NULL or blank text are linked with nothing.
    Rows that share a ``doc_id`` count as one document; rows without one stay
    alone, are kept and have no ``component_id``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    threshold = percent / 100
    (docs.select("doc_id", "text").mapInArrow(_sketches(shingle_words), SKETCH)
     .write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")
    (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("fingerprint")
     .agg(F.min(F.struct("doc_id", "n_shingles", "signature", "bands")).alias("node"))
     .select("fingerprint", "node.*").write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    def end(name: str) -> DataFrame:
        return nodes.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("signature").alias(f"signature_{name}"))

    members = nodes.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("size"))
               .where("size > 1"))
    members.join(buckets, "bucket").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    # Documents with a possible partner grow with the corpus, so they are merged at every size.
    (docs.select("doc_id", "text").hint("merge")
     .join(members.select("doc_id").distinct(), "doc_id", "left_semi").write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    members.where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct().write.parquet(f"{folder}/stars")
    stars = spark.read.parquet(f"{folder}/stars")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        likely = pairs.join(end("a"), "a").join(end("b"), "b").where(_plausible(threshold))
        return _links(likely, texts, shingle_words, percent, f"{folder}/{name}")

    def group_of(name: str) -> DataFrame:
        return groups.select(F.col("node").alias(name), F.col("component").alias(f"component_{name}"))

    links = confirmed(stars.groupBy("b").agg(F.min("a").alias("a")), "nearest")
    groups = connected_components(links)
    apart = F.coalesce("component_a", "a") != F.coalesce("component_b", "b")
    links = links.unionAll(confirmed(
        stars.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left").where(apart), "others"))
    groups = connected_components(links)

    grouped = (members.where("size > 2")
               .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    open_buckets = (grouped.groupBy("bucket")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("bucket"))
    (grouped.where("a <> doc_id").join(open_buckets, "bucket").select("bucket", "doc_id", "component")
     .write.parquet(f"{folder}/open"))
    still = spark.read.parquet(f"{folder}/open")
    (texts.join(still.select("doc_id").distinct(), "doc_id", "left_semi")
     .mapInArrow(_fine_signatures(shingle_words), "doc_id long, fine array<long>")
     .dropDuplicates(["doc_id"]).write.parquet(f"{folder}/fine"))
    still = (still.join(nodes.select("doc_id", "n_shingles", "signature", "bands"), "doc_id")
             .join(spark.read.parquet(f"{folder}/fine"), "doc_id"))
    left, right = (still.select("bucket", *[F.col(old).alias(f"{new}_{x}") for old, new in (
        ("n_shingles", "n"), ("signature", "signature"), ("fine", "fine"), ("bands", "bands"), ("component", "component"))],
        F.col("doc_id").alias(x)) for x in "ab")
    # A pair may share many buckets; the first one brings it up.
    first_shared = F.expr("get(filter(zip_with(bands_a, bands_b, (x, y) -> IF(x = y, x, NULL)), x -> x IS NOT NULL), 0)")
    across = left.join(right, (left["bucket"] == right["bucket"]) & (F.col("a") < F.col("b"))
                       & (F.col("component_a") != F.col("component_b")) & _plausible(threshold)
                       & _may_reach(threshold, "fine", FINE_MINIMA) & (left["bucket"] == first_shared))
    more = _links(across, texts, shingle_words, percent, f"{folder}/across")
    if more.limit(1).count():
        groups = connected_components(links.unionAll(more))

    of_print = (nodes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("fingerprint", F.coalesce("component", "doc_id").alias("found")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "fingerprint").join(of_print, "fingerprint", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller ``doc_id``."""
    folder = run_folder(docs.sparkSession, "near_duplicate_losers")
    (near_duplicate_groups(docs, shingle_words, percent).where("NOT kept").select("doc_id")
     .write.parquet(folder))
    return docs.join(docs.sparkSession.read.parquet(folder), "doc_id", "left_anti").select(*docs.columns)
