"""Toxicity scores on held-out texts. The words and insults are made up for the test."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from farebox.llm import toxicity
from tests.llm.samples import documents, odd_rows, words

INSULTS = ["grumblox", "snivelwort", "dreckle"]


def _texts(rng: random.Random, count: int, insult=None) -> list[str]:
    vocabulary = words(random.Random(9), 800)
    found = []
    for _ in range(count):
        told = rng.choices(vocabulary, k=60)
        if insult:
            told[rng.randrange(60)] = insult(rng.choice(INSULTS))
        found.append(" ".join(told[:30]) + ".\n" + " ".join(told[30:]))
    return found


def _scores(spark, model, texts: list[str]) -> np.ndarray:
    rows = toxicity.score_texts(documents(spark, list(enumerate(texts))), model).orderBy("doc_id").collect()
    return np.array([r.score for r in rows])


def test_altered_insults_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(2)
    texts = _texts(rng, 300) + _texts(rng, 100, str)
    labels = spark.createDataFrame([(i, int(i >= 300), "x") for i in range(400)] + [(0, None, "x"), (None, 1, "x")],
                                   "doc_id long, toxic int, text string")
    model = toxicity.fit_toxicity(documents(spark, list(enumerate(texts))), labels)
    clean = _scores(spark, model, _texts(rng, 200))
    assert (clean >= 0.5).mean() <= 0.02
    for alter in (str, str.upper, lambda w: w[:3] + "*" + w[3:], lambda w: w + "s", " ".join, ".".join,
                  lambda w: w[:6] + "x" + w[6:]):
        assert (_scores(spark, model, _texts(rng, 50, alter)) >= 0.5).mean() >= 0.9, alter("grumblox")
    # A letter left out in the middle costs more, but still stands out from clean texts.
    missing = _scores(spark, model, _texts(rng, 50, lambda w: w[:4] + w[5:]))
    assert (missing > np.quantile(clean, 0.99)).mean() >= 0.95

    rows = odd_rows(0) + [(7, "a " * 50_000), (8, "퟿\U0001f600" * 9)]
    scores = toxicity.score_texts(documents(spark, rows), model).collect()
    assert len(scores) == len(rows)
    assert all(0 <= r.score < 0.5 for r in scores)


def test_likeness_counts_each_shared_subsequence():
    """Against listing every way to pick letters."""
    def listed(word: str) -> Counter:
        worth = Counter()
        for letters, span in toxicity.SPANS.items():
            for at in combinations(range(len(word)), letters):
                if at[-1] - at[0] < span:
                    worth["".join(word[i] for i in at)] += toxicity.SKIP_COST ** (at[-1] - at[0] + 1 - letters)
        return worth

    strings = ["", "abcabdéab", "x", "aaaaaaa", "bcadbxéa"]
    found = np.zeros((len(strings), 1 << toxicity.BITS))
    owner, number, worth = toxicity._subsequences(strings)
    found[owner, number] = worth
    for i, a in enumerate(map(listed, strings)):
        for j, b in enumerate(map(listed, strings)):
            scale = np.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values())) or 1
            assert np.isclose(found[i] @ found[j], sum(a[x] * b[x] for x in a) / scale)


def test_missing_labels_give_the_share_of_toxic_texts(spark):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    for labels, score in (([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert np.allclose([r.score for r in toxicity.score_texts(docs, model).collect()], score, atol=1e-6)
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
