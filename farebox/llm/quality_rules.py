"""Judging document quality by rules that vote, without labelled documents.

Each rule looks at a few measures of a text and votes for good, votes for bad
or abstains. How far each rule can be trusted is learnt from how the rules
agree: expectation-maximisation over the counts of vote patterns, which are
all the fit needs. There are at most 3 to the number of rules such patterns,
whatever the number of documents. The result is a probability that a document
is good, in which a reliable rule weighs more than a weak one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import BLANKS, split_words, text_slices

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that mark-up and tables are made of",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur more than once",
    "n_echo_words": "words that equal the word before",
    "n_capital_words": "words of two or more letters, all capitals",
    "n_plain_words": "words of letters, at most one punctuation mark after them",
}
#: Each rule: the value it looks at, from where on it votes bad, and up to where good.
RULES = {
    "symbols": ("n_symbols / n_words", 0.10, 0.01),
    "capitals": ("n_capital_words / n_words", 0.40, 0.05),
    "echoes": ("n_echo_words / n_words", 0.10, 0.02),
    "repeats": ("n_repeat_words / n_words", 0.20, 0.02),
    "repeated_lines": ("n_dup_lines / n_words", 0.05, 0.001),
    "odd_words": ("1 - n_plain_words / n_words", 0.25, 0.05),
    "word_length": ("abs(word_chars / n_words - 6)", 8.0, 3.0),
}
#: How often a rule may vote bad on good documents, at most. Without this bound a
#: rule that no other rule agrees with would count for nothing.
MOST_FALSE_ALARMS = 0.01
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _repeated(windows: np.ndarray) -> int:
    """Words covered by windows that occur more than once."""
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(windows) + WINDOW, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts = batch.column("text")
        words = split_words(texts, lower=False)
        names, codes, bounds = words.dictionary, words.codes, words.bounds

        def total(per_name) -> np.ndarray:
            values = np.asarray(per_name, np.int64)[codes]
            return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

        capital = pc.match_substring_regex(names, r"^\PL*\p{Lu}\PL*\p{Lu}[\p{Lu}\PL]*$")
        plain = pc.match_substring_regex(names, r"^[\"'(]?[\pL\pM'-]+[.,;:!?)\"']?$")
        mixed = (np.arange(len(names), dtype=np.uint64) + np.uint64(1)) * _STEP
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(32)))[codes]
        windows = np.zeros(max(len(codes) - WINDOW + 1, 0), np.uint64)
        for i in range(WINDOW):
            windows = windows * _STEP + mixed[i:i + len(windows)]
        echo = np.concatenate([[0, 0], np.cumsum(codes[1:] == codes[:-1])])[:len(codes) + 1]
        firsts = np.minimum(bounds[:-1] + 1, bounds[1:])
        repeats, lines = [], []
        for text, a, b in zip(texts.to_pylist(), bounds[:-1], bounds[1:]):
            repeats.append(_repeated(windows[a:b - WINDOW + 1]) if b - a > WINDOW else 0)
            full = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
            lines.append(len(full) - len(set(full)))
        values = [np.diff(bounds), total(pc.utf8_length(names)),
                  total(pc.count_substring_regex(names, SYMBOLS)), lines, repeats,
                  echo[bounds[1:]] - echo[firsts], total(capital), total(plain)]
        columns = {x: batch.column(x) for x in batch.schema.names}
        columns |= {x: pa.array(np.asarray(v, np.int64)) for x, v in zip(MEASURES, values)}
        yield pa.RecordBatch.from_pydict(columns)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the measures of its ``text`` (NULL: no words) added.

    Columns of ``docs`` named like a measure are replaced.
    """
    docs = docs.drop(*MEASURES)
    added = ", ".join(f"{x} long" for x in MEASURES)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_measure, f"{kept}, {added}")


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains. Texts without words get no votes."""
    found = {}
    for name, (value, bad, good) in RULES.items():
        value = F.expr(value.replace("/ n_words", "/ nullif(n_words, 0)"))
        found[name] = F.when(value >= bad, -1).when(value <= good, 1).otherwise(0)
    return found


@dataclass(frozen=True)
class RuleModel:
    """Learnt log-odds of good: a start value, and each rule's weight for each vote."""

    start: float
    weights: dict[str, dict[int, float]]

    def probability(self) -> Column:
        """Probability that a measured document is good."""
        odds = F.lit(self.start)
        for name, vote in votes().items():
            weight = self.weights[name]
            odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(measured: DataFrame, rounds: int = 100) -> RuleModel:
    """Learn how far to trust each rule from measured documents.

    Rules are taken to vote independently once it is known whether a document
    is good. The fit starts from rules that catch a fifth of the bad documents,
    and holds false alarms on good ones to ``MOST_FALSE_ALARMS``. An abstention says nothing. With no
    documents the start values are returned.
    """
    columns = votes()
    rows = (measured.select(*[v.alias(k) for k, v in columns.items()]).groupBy(*columns)
            .agg(F.count("*").alias("documents")).collect())
    pattern = np.array([[r[k] for k in columns] for r in rows]).reshape(-1, len(columns))
    counts = np.array([r.documents for r in rows], float)
    bad_if_good, bad_if_bad, good = np.full(len(columns), 0.005), np.full(len(columns), 0.2), 0.8
    bad_vote, good_vote = pattern == -1, pattern == 1

    def odds() -> tuple[np.ndarray, np.ndarray]:
        return np.log((1 - bad_if_good) / (1 - bad_if_bad)), np.log(bad_if_good / bad_if_bad)

    for _ in range(rounds if len(rows) else 0):
        for_good, for_bad = odds()
        total = np.log(good / (1 - good)) + good_vote @ for_good + bad_vote @ for_bad
        share = 1 / (1 + np.exp(-total))
        in_good, in_bad = counts * share, counts * (1 - share)
        good = np.clip((in_good.sum() + 8) / (counts.sum() + 10), 0.05, 0.95)
        # A few imagined documents keep a rule that hardly votes near its start values.
        bad_if_good = np.minimum((in_good @ bad_vote + 0.05) / (in_good @ (bad_vote | good_vote) + 10),
                                 MOST_FALSE_ALARMS)
        bad_if_bad = (in_bad @ bad_vote + 2) / (in_bad @ (bad_vote | good_vote) + 10)
    for_good, for_bad = odds()
    return RuleModel(float(np.log(good / (1 - good))),
                     {k: {1: float(a), -1: float(b)} for k, a, b in zip(columns, for_good, for_bad)})


def basic_failure(min_words: int = 10, repeat_percent: int = 20) -> Column:
    """Whether a measured text is too short or mostly repeats itself."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")))


def keep_good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the basic checks and are good with probability ``least``.

    The texts are measured twice, once to fit the rules and once to apply them,
    which moves no text between executors.
    """
    model = fit_rules(measure_texts(docs.select("text")))
    measured = measure_texts(docs).where(~basic_failure() & (model.probability() >= least))
    return measured.select(*docs.columns)
