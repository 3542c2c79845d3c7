"""A hidden Markov language model for scoring texts.

Hidden states emit word classes, and a class emits its words by how often the
training texts use them. A word's class follows from its first and last
letters and its length, so it needs no table. The states learn what separates
languages and kinds of text.

Texts are encoded once, in blocks that carry their own word lists. The lists
meet in one shuffle to add up word counts and go back to their blocks, so no
task holds the whole vocabulary. Baum-Welch counts have the size of the model
and are summed over all partitions; they are all that the driver sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.words import split_words, text_slices
from farebox.session import run_folder

STATES = 8
CLASSES = 4096
ROUNDS = 10
#: Training cuts texts into stretches of this many tokens; scoring does not.
STRETCH = 128
#: Stands for the end of a text among the words; no word holds a space.
END = " "

BLOCKS = ("block long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, codes binary,"
          " words array<struct<word:string,class:int,uses:long>>, classes binary")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base double, emitted double,"
          " hidden double")


def word_classes(words: pa.Array) -> np.ndarray:
    """The class of each word; the last class is the end's alone."""
    length = np.minimum(pc.utf8_length(words).to_numpy(zero_copy_only=False), 9).astype(np.uint64)
    value = length
    for part in (pc.utf8_slice_codeunits(words, 0, 2), pc.utf8_slice_codeunits(words, -2)):
        part = part.dictionary_encode()
        hashed = pd.util.hash_array(part.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashed[part.indices.to_numpy()]
    return ((value >> np.uint64(20)) % np.uint64(CLASSES - 1)).astype(np.int32)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in text_slices(batches, "text"):
        words = split_words(batch.column("text"))
        ends = words.bounds[1:]
        codes = np.insert(words.codes, ends, len(words.dictionary)).astype(np.int32)
        sizes = np.diff(words.bounds) + 1
        held = batch.column("held_out").to_numpy(zero_copy_only=False)
        uses = np.bincount(codes[~np.repeat(held, sizes)], minlength=len(words.dictionary) + 1)
        classes = np.append(word_classes(words.dictionary) if len(words.dictionary) else [], CLASSES - 1)
        names = pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([END])])
        listed = pa.StructArray.from_arrays(
            [names, pa.array(classes.astype(np.int32)), pa.array(uses.astype(np.int64))],
            ["word", "class", "uses"])

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), one(batch.column("doc_id")), one(batch.column("held_out")),
             one(pa.array(sizes.astype(np.int32))), pa.array([codes.tobytes()]), one(listed),
             pa.array([classes.astype(np.int16).tobytes()])],
            ["block", "doc_ids", "held_out", "sizes", "codes", "words", "classes"])
        block += 1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start and transition probabilities of the states, and the classes each emits."""

    start: np.ndarray
    middle: np.ndarray  # where a training stretch begins within a text
    moves: np.ndarray
    emits: np.ndarray

    def log_likelihoods(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each of several class sequences laid end to end."""
        order = np.argsort(-sizes, kind="stable")
        starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
        emits, logs = np.ascontiguousarray(self.emits.T), np.zeros(len(sizes))
        state = np.repeat(self.start[None], len(sizes), axis=0)
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for step, count in enumerate(active):
            state = state[:count] @ self.moves if step else state
            state = state * emits[classes[starts[:count] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:count] += np.log10(scale)
        result = np.empty_like(logs)
        result[order] = logs
        return result

    def expected_counts(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Baum-Welch counts over the sequences: starts, middles, moves and emissions, flattened."""
        states = len(self.start)
        totals = [np.zeros((2, states)), np.zeros((states, states)), np.zeros((states, CLASSES))]
        per_text = -(-sizes // STRETCH)
        place = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begins = np.repeat(np.cumsum(sizes) - sizes, per_text) + place * STRETCH
        lengths = np.minimum(np.repeat(sizes, per_text) - place * STRETCH, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        emits, moves = np.ascontiguousarray(self.emits.T, np.float32), self.moves.astype(np.float32)
        for i in range(0, len(order), 4096):
            own = order[i:i + 4096]
            width, first = int(lengths[own[0]]), place[own] == 0
            steps = np.arange(width)[:, None]
            real = steps < lengths[own]
            seen = np.where(real, classes[np.minimum(begins[own] + steps, len(classes) - 1)], CLASSES)
            given = np.concatenate([emits, np.ones((1, states), np.float32)])[seen]
            ahead = np.empty_like(given)
            scale = np.empty(given.shape[:2] + (1,), np.float32)
            state = np.where(first[:, None], self.start, self.middle).astype(np.float32)
            for t in range(width):
                state = (state @ moves if t else state) * given[t]
                scale[t] = state.sum(axis=1, keepdims=True)
                state = state / scale[t]
                ahead[t] = state
            back = np.ones_like(state)
            for t in range(width - 1, -1, -1):
                if t < width - 1:
                    back = given[t + 1] * back / scale[t + 1]
                    totals[1] += moves * (ahead[t].T @ (back * real[t + 1][:, None]))
                    back = back @ moves.T
                ahead[t] *= back
            totals[0] += [ahead[0][first].sum(axis=0), ahead[0][~first].sum(axis=0)]
            shown = seen.ravel()
            for k in range(states):
                totals[2][k] += np.bincount(shown, ahead[:, :, k].ravel(), CLASSES + 1)[:CLASSES]
        return np.concatenate([x.ravel() for x in totals])

    @staticmethod
    def from_counts(counts: np.ndarray, states: int) -> HiddenMarkovModel:
        """The model that explains the counts best, a little smoothed."""
        edges, moves, emits = np.split(counts, [2 * states, (2 + states) * states])
        edges, moves, emits = edges.reshape(2, -1) + 1, moves.reshape(states, -1) + 1, emits.reshape(states, -1)
        usual = (emits.sum(axis=0) + 1) / (emits.sum() + CLASSES)
        emits = emits + usual * 10
        edges, moves, emits = (x / x.sum(axis=1, keepdims=True) for x in (edges, moves, emits))
        return HiddenMarkovModel(edges[0], edges[1], moves, emits)


def _sequences(row: dict) -> tuple[np.ndarray, np.ndarray]:
    classes = np.frombuffer(row["classes"], np.int16)[np.frombuffer(row["codes"], np.int32)]
    return classes, np.array(row["sizes"], np.int64)


def _count(model: HiddenMarkovModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for row in batch.to_pylist():
                classes, sizes = _sequences(row)
                held = np.array(row["held_out"], bool)
                if not held.all():
                    total = total + model.expected_counts(classes[~np.repeat(held, sizes)], sizes[~held])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["item", "value"])
    return run


def train(blocks: DataFrame, class_uses: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all training texts in ``blocks``, from randomly disturbed class frequencies."""
    rng = np.random.default_rng(3)
    size = (2 + states) * states
    counts = np.concatenate([np.zeros(size), (class_uses * rng.gamma(1.0, size=(states, CLASSES))).ravel()])
    counts[2 * states:size] = (np.eye(states) * 20 * states).ravel()
    model = HiddenMarkovModel.from_counts(counts, states)
    for _ in range(rounds):
        rows = (blocks.select("held_out", "sizes", "codes", "classes")
                .mapInArrow(_count(model), "item long, value double")
                .groupBy("item").agg(F.sum("value").alias("value")).toArrow())
        if not rows.num_rows:
            break
        counts = np.zeros(len(counts))
        counts[rows["item"].to_numpy()] = rows["value"].to_numpy()
        model = HiddenMarkovModel.from_counts(counts, states)
    return model


def _score(model: HiddenMarkovModel, class_weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                known = one.column("known").flatten()
                places, uses = (known.field(x).to_numpy() for x in ("place", "uses"))
                per_word = np.zeros(len(places))
                per_word[places] = uses
                row = one.drop_columns(["known"]).to_pylist()[0]
                codes = np.frombuffer(row["codes"], np.int32)
                classes, sizes = _sequences(row)
                starts = np.cumsum(sizes) - sizes
                base = np.add.reduceat(np.log10(per_word + 0.5)[codes], starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(sizes),
                     pa.array(np.add.reduceat((per_word > 0).astype(np.int64)[codes], starts)), pa.array(base),
                     pa.array(base - np.add.reduceat(class_weight[classes], starts)),
                     pa.array(model.log_likelihoods(classes, sizes))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "emitted", "hidden"])
    return run


def score_texts(docs: DataFrame, held_out: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Learn from the texts that are not ``held_out`` and score all of them.

    Tokens are the words, A-Z in lower case, and one end for each text (NULL:
    no words). Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed token counts alone) and ``score`` (by the model). A
    word that training never saw counts as one more word of its class. Rows
    whose ``held_out`` is NULL are learnt from; repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "hidden_markov")
    (docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
     .mapInArrow(_encode, BLOCKS).write.option("compression", "zstd").parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks")

    same_word = Window.partitionBy("word")
    (blocks.select("block", F.posexplode("words").alias("place", "one"))
     .select("block", "place", "one.*")
     .select("block", "place", "class", F.sum("uses").over(same_word).alias("uses"),
             (F.row_number().over(same_word.orderBy("block")) == 1).alias("first"))
     .write.parquet(f"{folder}/uses"))
    uses = spark.read.parquet(f"{folder}/uses")
    per_class = (uses.where("first AND uses > 0").groupBy("class")
                 .agg(F.sum("uses").alias("uses"), F.count("*").alias("words")).toArrow())
    totals = np.zeros((2, CLASSES))
    totals[:, per_class["class"].to_numpy()] = per_class["uses"].to_numpy(), per_class["words"].to_numpy()
    tokens, words = map(int, totals.sum(axis=1))

    model = train(blocks, totals[0], states, rounds)
    known = uses.groupBy("block").agg(F.collect_list(F.struct("place", "uses")).alias("known"))
    scored = (blocks.select("block", "doc_ids", "held_out", "sizes", "codes", "classes").join(known, "block")
              .mapInArrow(_score(model, np.log10(totals[0] + 0.5 * (totals[1] + 1))), SCORES))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (words + 1)))).alias("base_score"),
        (F.col("emitted") + F.col("hidden")).alias("score"))
