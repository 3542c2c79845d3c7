"""Shared beginnings of conversations against a plain tree walk. All chat turns are made up for the test."""

import hashlib
import random
import re

from farebox.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_words int, row int, shared string"


def _expected(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id in sorted(turns):
        for depth in range(len(turns[conv_id]) + 1):
            members.setdefault(tuple(turns[conv_id][:depth]), []).append(conv_id)
    found = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(i) for i in ids if len(turns[i]) == len(path))
        found.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children),
                   len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_nodes_match_a_tree_walk(spark):
    rng = random.Random(3)
    turns = {i: [(rng.choice("ab"), rng.choice(["yes", "no way", ""])) for _ in range(rng.choice([1, 2, 3, 9, 17]))]
             for i in rng.sample(range(1_000_000), 50)}
    longest = [("a", f"line {i}") for i in range(40)]
    turns |= {2_000_000 + i: longest[:40 - i % 2] + [("b", str(i // 3))] * (i % 3) for i in range(12)}
    turns |= {3_000_000 + 700 * i: [("a", "the same")] for i in range(9)}
    # Turn numbers start below zero and leave gaps; a NULL role or text counts as empty.
    rows = [(c, 3000 * n - 4000, r, t or None, 1, 2, "x") for c, told in turns.items() for n, (r, t) in enumerate(told)]
    numbered = prefix_trie.number_turns(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA))
    everyone = spark.createDataFrame([(c,) for c in [*turns, 77]], "conv_id long")
    found = [tuple(r) for r in prefix_trie.shared_beginnings(numbered, everyone).collect()]
    expected = _expected(turns | {77: []})
    assert len(found) == len(expected)
    assert set(found) == expected


def test_unnumbered_and_repeated_turns_keep_a_place(spark):
    rows = [(1, None, "a", f"t{i}", 0, 0, "") for i in range(300)] + [(1, 5, "a", "again", 0, 0, "")] * 3
    rows += [(1, 4, None, None, 0, 0, ""), (None, 1, "a", "lost", 0, 0, "")]
    found = prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 305))
    assert [r.n_words for r in found[300:]] == [0, 1, 1, 1]
    assert len({r.turn_id for r in found}) == 302


def test_no_conversations_have_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.shared_beginnings(prefix_trie.number_turns(empty), empty.select("conv_id")).count() == 0
