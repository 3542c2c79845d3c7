"""Line deduplication against a plain loop over the same documents."""

from __future__ import annotations

import random
from collections import defaultdict

from farebox.llm.line_dedup import drop_repeated_lines
from tests.llm.samples import DOC_SCHEMA, documents, odd_rows

BLANKS = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows):
    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or min(holders[key(x)]) == i]
        result.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def collected(df):
    return [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect()]


def test_matches_a_plain_loop(spark):
    rng = random.Random(5)
    pool = [f"  Shared passage number {i}" for i in range(40)] + ["short", "Über Änderung éé", "über änderung éé"]
    rows = [(i, "\n".join(rng.choice([x, x.upper(), x + "\t\x0b", f"own line {i} {rng.random()}"])
                          for x in rng.choices(pool, k=rng.randint(1, 150)))) for i in range(300)]
    rows += [(1000 + i, "A notice that every page carries\nbody " + str(i)) for i in range(400)]
    rows += odd_rows(5000)
    got = collected(drop_repeated_lines(documents(spark, rows)))
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_empty_table_and_clashing_column(spark):
    assert collected(drop_repeated_lines(spark.createDataFrame([], DOC_SCHEMA))) == []
    docs = documents(spark, [(1, "a line of text"), (2, "a line of text\nmore")]).selectExpr(
        "*", "'x' AS n_dropped", "'y' AS position", "'z' AS key", "'i' AS of_doc", "'h' AS of_text_",
        "'t' AS Of_Text", "'d' AS dropped_lines", "'_' AS _id")
    out = drop_repeated_lines(docs)
    assert {(r.doc_id, r.text, r.n_dropped, r.position, r.key) for r in out.collect()} == {
        (1, "a line of text", 0, "y", "z"), (2, "more", 1, "y", "z")}
