"""Toxic texts, found by a support vector machine over letter subsequences.

Strings are alike when they share subsequences of letters; every letter skipped
in between halves what a subsequence counts. An insult with letters put in, left
out or spread apart therefore stays close to the insult. The machine learns from
the words of labelled sentences, described by their likeness to some landmark
words (the Nystroem method). A text is as toxic as its most toxic word.

The machine's weighted sum of likenesses is also one weight for each subsequence
of the landmarks. Scoring looks up those weights, so its cost does not depend on
the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import Words, split_words, text_slices
from farebox.session import run_folder

#: Letters in a subsequence, and the most letters from its first to its last.
SPANS = {4: 8}
SKIP_COST = 0.9
#: Longer words are read in pieces of this many letters, each starting in the middle of the last.
PIECE = 32
#: Bits of the number that stands for a subsequence.
BITS = 20
LANDMARKS = 400
#: A letter that no word holds.
STRANGE = "\uffff"
#: Words that the machine is fitted on: the most telling ones, and others chosen by hash.
TELLING_WORDS, OTHER_WORDS = 2_000, 20_000

#: Each way to pick letters: how far back from the last one the others lie, and what it counts.
_PICKS = [(back, SKIP_COST ** (back[-1] + 1 - letters))
          for letters, span in SPANS.items() for back in combinations(range(1, span), letters - 1)]


def _subsequences(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The string's place, the number and the worth of each distinct subsequence of each string.

    Worths are scaled so that every string is exactly 1 like itself.
    """
    lengths = np.array([len(s) for s in strings], np.int64)
    letters = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(strings), dtype=np.uint64), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys, worths = [], []
    for back, worth in _PICKS:
        last = np.flatnonzero(place >= back[-1])
        number = letters[last]
        for distance in back:
            number = number * np.uint64(0x9E3779B97F4A7C15) + letters[last - distance]
            number ^= number >> np.uint64(29)
        number = number * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)
        keys.append(owner[last] << np.uint64(BITS) | number)
        worths.append(np.full(len(last), worth))
    key, worth = np.concatenate(keys).astype(np.int64), np.concatenate(worths)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    worth = np.add.reduceat(worth[order], first) if len(first) else worth
    owner, number = key[first] >> BITS, key[first] & (1 << BITS) - 1
    own = np.sqrt(np.bincount(owner, worth ** 2, len(strings)))
    return owner, number, worth / own[owner]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of subsequences, and the line that turns a text's margin into log odds."""

    numbers: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    level: float

    def margins(self, strings: list[str]) -> np.ndarray:
        table = np.zeros(1 << BITS)
        table[self.numbers] = self.weights
        owner, number, worth = _subsequences(strings)
        return np.bincount(owner, table[number] * worth, len(strings)) + self.offset

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.level, -500, 500)))


def _pieces(word: str) -> list[str]:
    return [word[i:i + PIECE] for i in range(0, max(len(word) - PIECE // 2, 1), PIECE // 2)]


def _text_pieces(words: Words) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Pairs of a text's place and a piece's place, each once, and the pieces.

    Marks inside words are left out. Three or more single letters in a row also
    count as one word, written apart.
    """
    plain = pc.replace_substring_regex(words.dictionary, r"[^\pL\pM\pN]+", "")
    dictionary = plain.to_pylist()
    long = pc.greater(pc.utf8_length(plain), PIECE).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    single = np.array([len(w) == 1 for w in dictionary], bool)
    apart = np.zeros(len(owner) + 2, bool)
    apart[1:-1] = single[words.codes] if dictionary else False
    cuts = np.flatnonzero(np.diff(apart.astype(np.int8)))
    extra: list[tuple[int, str]] = []
    for start, end in zip(cuts[::2], cuts[1::2]):
        for text in np.unique(owner[start:end]):
            inside = slice(max(start, words.bounds[text]), min(end, words.bounds[text + 1]))
            if inside.stop - inside.start >= 3:
                extra += [(text, p) for p in _pieces("".join(dictionary[c] for c in words.codes[inside]))]
    pairs = np.unique(owner * np.int64(len(dictionary) + 1) + words.codes)
    texts, codes = pairs // (len(dictionary) + 1), pairs % (len(dictionary) + 1)
    for text, code in zip(texts[long[codes]], codes[long[codes]]) if len(codes) else ():
        extra += [(text, p) for p in _pieces(dictionary[code])]
    short = [w if not cut else "" for w, cut in zip(dictionary, long)]
    return (np.concatenate([texts, np.array([t for t, _ in extra], np.int64)]),
            np.concatenate([codes, len(short) + np.arange(len(extra))]), short + [p for _, p in extra])


def _sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean sentences of a slice of texts hold each word."""
    for batch in text_slices(batches, "text"):
        sentences = pc.split_pattern_regex(pc.fill_null(batch.column("text"), ""), r"[.!?\n]+")
        toxic = batch.column("toxic").to_numpy()[pc.list_parent_indices(sentences).to_numpy()]
        texts, codes, pieces = _text_pieces(split_words(sentences.flatten()))
        counts = [np.bincount(codes[toxic[texts] == label], minlength=len(pieces)) for label in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), *map(pa.array, counts)],
                                         ["word", "n_toxic", "n_clean"])


def _fit_machine(words: list[str], toxic: np.ndarray, clean: np.ndarray, telling: np.ndarray) -> ToxicityModel:
    """Fit squared hinge losses by Newton steps, in the space that the landmarks span.

    The most telling words are also shown with a strange letter put in at each
    place, all together as often as the word itself.
    """
    rng = np.random.default_rng(5)
    best = np.argsort(-telling, kind="stable")[:LANDMARKS // 2]
    chosen = np.union1d(best, rng.choice(len(words), min(LANDMARKS // 2, len(words)), replace=False))
    owner, number, worth = _subsequences([words[i] for i in chosen])
    numbers, column = np.unique(number, return_inverse=True)
    landmarks = np.zeros((len(chosen), len(numbers) + 1))
    np.add.at(landmarks, (owner, column), worth)
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    real = values > 1e-4 * max(values[-1], 1e-12)
    spanned = landmarks.T @ (vectors[:, real] / np.sqrt(values[real]))
    altered = [(i, words[i][:at] + STRANGE + words[i][at:]) for i in best for at in range(1, len(words[i]))]
    source = np.array([i for i, _ in altered], np.int64)
    share = 1 / np.maximum(np.array([len(words[i]) - 1 for i in source]), 1)
    words = words + [w for _, w in altered]
    toxic, clean = (np.concatenate([x, x[source] * share]) for x in (toxic, clean))
    rows = np.ones((len(words), spanned.shape[1] + 1))
    for start in range(0, len(words), 250):
        owner, number, worth = _subsequences(words[start:start + 250])
        column = np.searchsorted(numbers, number)
        known = np.append(numbers, -1)[column] == number
        block = np.zeros((min(250, len(words) - start), len(numbers) + 1))
        np.add.at(block, (owner[known], column[known]), worth[known])
        rows[start:start + 250, :-1] = block @ spanned
    # Frequent words count more, but only by the root of how frequent they are.
    toxic, clean = (x / np.sqrt(toxic + clean) for x in (toxic, clean))
    solution = np.zeros(rows.shape[1])
    small = np.diag([1.0] * (rows.shape[1] - 1) + [1e-6])
    for _ in range(50):
        margin = rows @ solution
        below, above = toxic * (margin < 1), clean * (margin > -1)
        step = np.linalg.solve(rows.T @ (rows * (below + above)[:, None]) + small, rows.T @ (below - above))
        done = np.abs(step - solution).max() < 1e-6
        solution = step
        if done:
            break
    weights = spanned @ solution[:-1]
    return ToxicityModel(numbers, weights[:-1], float(solution[-1]), 1.0, 0.0)


def _fit_line(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and level of the log odds.

    Targets lie equally far inside 0 and 1. Where the margins part both kinds of
    text, the even odds then fall midway, which leaves room for altered insults.
    """
    target = np.where(toxic == 1, 0.98, 0.02)
    rows, line = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        step = np.linalg.solve((rows.T * (p * (1 - p))) @ rows + 1e-3 * np.eye(2), rows.T @ (target - p) - 1e-3 * line)
        line += np.clip(step, -2, 2)
    return float(max(line[0], 0)), float(line[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> ToxicityModel:
    """Learn from the ``toxic`` labels (1 or 0) of documents.

    At most ``max_texts`` labelled documents are used, chosen by a hash of their
    ``doc_id``; a quarter of them only sets how margins become probabilities.
    Other labels, and documents without one, are ignored. If either label is
    missing, every text gets the share of toxic ones as its score, 0 without any.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "toxicity")
    # At most max_texts short rows, so the join can send them to every task.
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw"))
              .orderBy("draw", "doc_id").limit(max_texts))
    (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
     .withColumn("for_line", F.pmod("draw", F.lit(4)) == 0).drop("doc_id", "draw").write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    counts = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    (texts.where("NOT for_line").select("text", "toxic")
     .mapInArrow(_sentence_words, "word string, n_toxic long, n_clean long")
     .where("word <> ''").groupBy("word").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    n_toxic, n_clean = words.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    if not n_toxic or not n_clean:
        share = min(max(counts[1] / max(counts[0], 1), 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0, 0.0, float(np.log(share / (1 - share))))
    telling = ((F.col("n_toxic") - F.col("n_clean") * (n_toxic / n_clean))
               / F.sqrt(F.col("n_toxic") + F.col("n_clean") + 1))
    rated = words.select("*", telling.alias("telling"))
    first = rated.orderBy(F.desc("telling"), "word").limit(TELLING_WORDS)
    others = rated.where("n_toxic + n_clean > 1").orderBy(F.xxhash64("word"), "word").limit(OTHER_WORDS)
    fitted = first.union(others).distinct().orderBy("word").toArrow()
    model = _fit_machine(fitted["word"].to_pylist(), *(fitted[c].to_numpy().astype(float)
                                                       for c in ("n_toxic", "n_clean", "telling")))
    line = (texts.where("for_line").select("text", "toxic")
            .mapInArrow(_text_margins(model, "toxic"), "toxic int, margin double").toArrow())
    toxic = line["toxic"].to_numpy()
    if 0 < toxic.sum() < len(toxic):
        slope, level = _fit_line(line["margin"].to_numpy(), toxic)
        return ToxicityModel(model.numbers, model.weights, model.offset, slope, level)
    return model


def _text_margins(model: ToxicityModel, kept: str):
    """The margin of each text's most toxic word; a text without words has that of an empty word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, codes, pieces = _text_pieces(split_words(batch.column("text")))
            margin = np.full(batch.num_rows, -np.inf)
            np.maximum.at(margin, texts, model.margins(pieces)[codes])
            yield pa.RecordBatch.from_arrays(
                [batch.column(kept), pa.array(np.where(np.isinf(margin), model.offset, margin))], [kept, "margin"])
    return run


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that its text is toxic, for every row.

    Whole texts are read. NULL, empty and blank texts get the score of a text
    unlike any insult. Repeated rows each get a row; other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_margins(model, "doc_id")(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.probability(batch.column("margin").to_numpy()))],
                ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
