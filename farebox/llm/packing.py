"""Packing tokenized documents into sequences of fixed capacity.

Documents are tokenized once, on the executors. Only the histogram of piece
lengths, which has no more entries than the capacity, reaches the driver. A
best-fit plan over those counts reserves runs of slots for each length, and
every piece takes the slot that matches its rank among pieces of its length.
Ranks come from per-partition counts, so a length shared by a large part of
all documents is never sorted in one task.
"""

from __future__ import annotations

import bisect
import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.words import split_words, text_slices
from farebox.session import run_folder

CAPACITY = 4096
END_ID = 1
#: Words whose ids a worker remembers before it forgets those not met since the last time.
REMEMBERED_WORDS = 100_000
#: A last letter and the ASCII punctuation after it, apostrophes apart. Lower-casing
#: U+0130 ends it in a mark, which belongs to the punctuation.
TRAILING = r"([^\PL\x{130}])([!-&(-/:-@\[-`{-~]+)$"
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids binary,"
          " block int, rank long")


def _gather(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` that ``codes`` name, joined, and where each begins and ends."""
    starts, counts = np.cumsum(sizes) - sizes, sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    return flat[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])], ends


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that never joins words across white space.

    Each distinct word of a batch is encoded by itself, in lower case and apart
    from punctuation after its last letter, where such a vocabulary splits
    anyway. The ids are those that encoding the whole text would give. Words
    that may hold the name of a special token are encoded as they stand. Words
    that keep coming up are remembered, so memory does not grow with the texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_file(path).encode_batch_fast
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and where each text's begin and end."""
        words = split_words(texts, lower=False)
        split = pc.replace_substring_regex(pc.ascii_lower(words.dictionary), TRAILING, r"\1 \2")
        special = pc.match_substring(words.dictionary, "<|")
        parts = split_words(pc.if_else(special, words.dictionary, split), lower=False)
        names = parts.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._older = {}, self._known
        new = []
        for name in names:
            if name not in self._known:
                if name in self._older:
                    self._known[name] = self._older[name]
                else:
                    new.append(name)
        for start in range(0, len(new), 2_000):
            some = new[start:start + 2_000]
            for name, encoded in zip(some, self._encode(some, add_special_tokens=False)):
                self._known[name] = array("I", encoded.ids).tobytes()
        coded = [self._known[x] for x in names]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat, ends = _gather(np.frombuffer(b"".join(coded), np.uint32), sizes, parts.codes)
        flat, ends = _gather(flat, np.diff(ends[parts.bounds]), words.codes)
        return flat, ends[words.bounds]


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _pieces(path: str, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, block = _tokenizer(path), TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches, "text"):
            ids, bounds = tokenizer.ids(batch.column("text"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                for piece, at in enumerate(range(0, len(own), 4 * capacity)):
                    part = own[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part),
                                 part if with_ids else None, block, ranks[length]))
                    ranks[length] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                     pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "block", "rank"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
    return run


def plan_slots(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing over counts of lengths.

    Returns runs ``(length, first_rank, first_sequence, offset)``, ordered by
    length and rank: the pieces of a length from ``first_rank`` on take
    consecutive sequences from ``first_sequence`` on, each at ``offset``.
    """
    runs: list[tuple[int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, count)
    free: list[int] = []
    opened = 0

    def keep(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in room:
                room[left] = []
                bisect.insort(free, left)
            room[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, waiting = 0, histogram[length]
        while waiting:
            at = bisect.bisect_left(free, length)
            if at == len(free):
                fresh = -(-waiting // (capacity // length))
                keep(capacity, opened, fresh)
                opened += fresh
                continue
            left = free[at]
            first, count = room[left].pop()
            if not room[left]:
                del room[left], free[at]
            taken = min(count, waiting)
            runs.append((length, rank, first, capacity - left))
            keep(left - length, first, taken)
            keep(left, first + taken, count - taken)
            rank, waiting = rank + taken, waiting - taken
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _slots(runs: np.ndarray):
    keys = runs[:, 0] << 44 | runs[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            found = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1
            slot = runs[found]
            named = {x: batch.column(x) for x in batch.schema.names if x != "rank"}
            named["sequence_id"] = pa.array(slot[:, 2] + rank - slot[:, 1])
            named["offset"] = pa.array(slot[:, 3])
            yield pa.RecordBatch.from_pydict(named)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Place the token ids of every document in as few sequences as best-fit finds.

    A document is the ids of its text (NULL: none) followed by ``end_id``. Only
    documents longer than ``capacity`` are cut, every ``capacity`` ids. Returns a
    row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` and ``ids`` (little-endian 32-bit
    integers; left out unless ``with_ids``), ``sequence_id`` and ``offset``.
    Repeated rows and rows without a ``doc_id`` are packed like any other.

    ``tokenizer_file`` is read on the executors and must be a vocabulary that
    drops white space.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    (docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer_file, capacity, end_id, with_ids), PIECES)
     .write.parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")
    if not with_ids:
        pieces = pieces.drop("ids")
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("pieces"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    histogram = {r.length: r.pieces for r in
                 counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "block",
                           F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = (pieces.join(before, ["length", "block"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "block")
              .select(*[c for c in pieces.columns if c != "block"]))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(_slots(plan_slots(histogram, capacity)),
                             f"{kept}, sequence_id long, offset long")
