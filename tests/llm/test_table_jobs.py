"""Jobs over a stored table against plain loops, and the whole pipeline.

All personal data in the texts is made up for the test.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from farebox.llm import queries
from tests.llm.samples import documents, odd_rows, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PERSONAL = ["jo.b+x@mail.example.org", "a@b", "10.0.0.255", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112",
            "+44 (20) 7946-0958", "+1 2", "x@y.z,", "5500000000000004"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A folder with a documents table, and its rows."""
    rng = random.Random(7)
    rows = []
    for i in range(300):
        told = words(rng, rng.randint(0, 120)) + rng.choices(PERSONAL, k=rng.randrange(3)) + ["#"] * rng.randrange(2)
        rng.shuffle(told)
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "\t "]) for w in told)
        rows.append((i, text + "\n" + text[:60] if i % 7 == 0 else text))
    copied = " ".join(words(rng, 100))
    rows += [(400 + i, copied) for i in range(6)] + [r for r in odd_rows(1000) if r[0] is not None]
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, rows).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, [(i, t or "") for i, t in rows]


def test_word_counts_give_the_base_scores(spark, stored):
    folder, rows = stored
    tokens = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)] + [None]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    total = sum(counts.values())
    expected = sorted((i, held_out(i), len(tokens(text)), sum(t in counts for t in tokens(text)), total,
                       pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                                         for t in tokens(text)), abs=1e-6)) for i, text in rows)
    found = queries.text_likelihoods(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found) == expected


def _luhn(digits: str) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_personal_data_of_known_form(spark, stored):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    expected = []
    for i, text in stored[1]:
        spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(form, text) if real(m)] for kind, form, real in kinds]
        expected.append((i, *map(len, spans), hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()))
    found = queries.personal_data_spans(spark, stored[0]).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected)
    assert sum(r.n_email > 0 for r in found) > 20 and sum(r.n_card > 0 for r in found) > 20


def test_quality_measures(spark, stored):
    expected = []
    for i, text in stored[1]:
        told = WORD.findall(text)
        windows = [tuple(told[k:k + 5]) for k in range(len(told) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(told) < 10 or 100 * len(repeated) > 20 * len(told)
        expected.append((i, len(told), sum(map(len, told)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated), failed))
    found = queries.document_quality(spark, stored[0]).collect()
    assert sorted(tuple(r)[:7] for r in found) == sorted(expected)
    assert not any(r.kept and r.base_failed for r in found)


def test_pipeline_packs_each_kept_document_once(spark, stored):
    packed = corpus_pipeline.run(spark, stored[0]).collect()
    kept = {r.doc_id for r in packed}
    copies = set(range(400, 406))
    assert len(kept & copies) == 1 and not kept & {1000, 1001, 1002, 1003}
    assert len(kept) > 100 and len({(r.doc_id, r.piece) for r in packed}) == len(packed)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
