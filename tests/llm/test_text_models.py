"""Segmentation and the language model against enumeration, quality rules on built texts."""

from __future__ import annotations

import itertools
import os
import random
from array import array

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import hidden_markov, quality_rules
from farebox.llm.segmentation import SPACE, PieceLattice, applied, best_segmentations, lattice
from tests.llm.samples import DOC_SCHEMA, documents, odd_rows, words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_scores(pieces, text):
    """Scores of every way to cut ``text``, best first."""
    if not text:
        return [0.0]
    found = []
    for end in range(1, len(text) + 1):
        piece = pieces.pieces.get(text[:end])
        if end == 1 and not piece:
            piece = pieces.spell(text[0])
        if piece:
            found += [piece[0] + x for x in all_scores(pieces, text[end:])]
    return sorted(found, reverse=True)


def test_best_segmentations_match_enumeration(spark):
    texts = ["the other", "an error, then", "日本 x\n", "  two  spaces", "a", ""]
    pieces = lattice(MODEL)
    rows = best_segmentations(documents(spark, list(enumerate(texts))), MODEL, 4).collect()
    for row in rows:
        text = texts[row.doc_id]
        expected = all_scores(pieces, SPACE + text.replace(" ", SPACE))[:4]
        assert np.allclose([row.score, *(x.score for x in row.others)], expected)
        choices = [list(row.ids)] + [applied(row.ids, [c.asDict() for c in x.changes]) for x in row.others]
        assert len({tuple(x) for x in choices}) == len(choices)
        assert row.decodes and all(pieces.decode(x) == text for x in choices)
    assert all(r.decodes for r in best_segmentations(documents(spark, odd_rows(0)), MODEL).collect())


def test_repeated_letters_do_not_multiply_choices():
    pieces = lattice(MODEL)
    short = SPACE + "a" * 12
    assert np.allclose([x for x, _ in pieces.best(short, 5)], all_scores(pieces, short)[:5])
    for text in ("a" * 100_000, "-" * 20_000, "ab" * 20_000):
        ids, score, others = pieces.segment(text, 4)
        assert pieces.decode(array("i", ids)) == text and len(others) == 3
        assert score >= others[0]["score"] >= others[-1]["score"]


def test_words_of_the_same_letters_share_their_lookups():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    pieces = PieceLattice(MODEL)
    pieces.pieces = Counted(pieces.pieces)
    made_up = ["".join(x) for x in itertools.product(["zqa", "xvu", "qji", "wzo"], repeat=4)]
    text = " ".join(made_up)
    ids, _, _, decodes = pieces.segment_and_decode(text, 1)
    assert decodes and pieces.decode(array("i", ids)) == text
    assert pieces.pieces.asked < len(text)
    assert not pieces.segment_and_decode("a" + SPACE + "b", 1)[3]


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(1)
    states, classes, sizes = 3, np.array([5, 9, 7, 5, 1]), np.array([1, 4])
    draw = lambda *shape: rng.dirichlet(np.ones(shape[-1]), shape[:-1])
    model = hidden_markov.HiddenMarkovModel(draw(states), draw(states), draw(states, states),
                                            draw(states, hidden_markov.CLASSES))
    expected = []
    for sequence in (classes[:1], classes[1:]):
        total = 0.0
        for path in itertools.product(range(states), repeat=len(sequence)):
            chance = model.start[path[0]] * model.emits[path[0], sequence[0]]
            for a, b, seen in zip(path, path[1:], sequence[1:]):
                chance *= model.moves[a, b] * model.emits[b, seen]
            total += chance
        expected.append(np.log10(total))
    assert np.allclose(model.log_likelihoods(classes, sizes), expected)


def test_model_beats_token_counts_on_held_out_texts(spark):
    rng = random.Random(4)
    tongues = [words(rng, 60), words(rng, 60)]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], k=60))) for i in range(300)] + odd_rows(1000)
    scored = hidden_markov.score_texts(documents(spark, rows), F.col("doc_id") % 5 == 1, states=4).collect()
    assert len(scored) == len(rows)
    held = [r for r in scored if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert {r.train_tokens for r in scored} == {sum(r.n_tokens for r in scored if not r.held_out)}
    assert hidden_markov.score_texts(spark.createDataFrame([], DOC_SCHEMA), F.lit(False)).collect() == []


def test_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(6)
    prose = [" ".join(words(rng, 80)) + "." for _ in range(200)]
    junk = [" ".join(x + "###" for x in t.split()) for t in prose[:20]] + [t.upper() for t in prose[20:40]]
    rows = list(enumerate(prose + junk)) + [(999, "word " * 50)] + odd_rows(1000)
    kept = {r.doc_id for r in quality_rules.keep_good_documents(documents(spark, rows)).collect()}
    assert set(range(200)) <= kept and not kept & {*range(200, 240), 999, 1000, 1001, 1002, 1003}
    assert quality_rules.keep_good_documents(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
