"""Near-duplicate groups against a comparison of all pairs of a small table."""

from __future__ import annotations

import itertools
import random

from farebox.llm.near_duplicates import near_duplicate_groups
from tests.llm.samples import DOC_SCHEMA, documents, odd_rows, words


def shingles(text, size):
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not parts:
        return set()
    return {tuple(parts[i:i + size]) for i in range(max(len(parts) - size + 1, 1))}


def expected(rows, size):
    sets = [shingles(t, size) for _, t in rows]
    root = {i: i for i, _ in rows if i is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, (i, _)), (b, (j, _)) in itertools.combinations(enumerate(rows), 2):
        if i is None or j is None or not sets[a] or not sets[b]:
            continue
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    return sorted(((i, len(s), None if i is None else find(i)) for (i, _), s in zip(rows, sets)), key=repr)


def changed(rng, text, count):
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), count):
        parts[i] = "changed" + str(rng.random())
    return " ".join(parts)


def test_matches_all_pairs(spark):
    rng = random.Random(11)
    rows = [(i, " ".join(words(rng, rng.randint(1, 120)))) for i in range(120)]
    for i in range(100, 400, 3):
        base = " ".join(words(rng, 100))
        rows += [(1000 + i, base), (1001 + i, changed(rng, base, rng.randint(1, 6))), (1002 + i, base.upper())]
    passage = " ".join(words(rng, 200))
    rows += [(3000 + i, passage + " " + " ".join(words(rng, rng.randint(10, 120)))) for i in range(60)]
    rows += [(4000 + i, changed(rng, passage, 4)) for i in range(80)]
    rows += odd_rows(9000)
    for size in (4, 5):
        got = near_duplicate_groups(documents(spark, rows), size).collect()
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == expected(rows, size)
        assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
