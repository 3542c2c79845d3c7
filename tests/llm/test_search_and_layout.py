"""Vectors, personal data, dialogues and pages. All names, numbers and turns are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from farebox.llm.chat_perspectives import rotate_perspectives
from farebox.llm.html_text import visible_text
from farebox.llm.personal_data import beside_numbers, find_personal_data, mask_personal_data, well_formed
from farebox.llm.vector_search import nearest_vectors
from tests.llm.samples import DOC_SCHEMA, documents, odd_rows


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 24))
    vectors[1000:1400] = vectors[1000]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] * 24), (2300, [None] * 24), (2400, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                            "vec_id % 100 = 0").collect()
    hits, queries = 0, range(0, 1500, 100)
    for q in queries:
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [x[0] for x in own] == list(range(1, 11))
        assert np.allclose([x[2] for x in own], apart[[x[1] for x in own]])
        hits += len({x[1] for x in own} & set(np.lexsort((np.arange(1500), apart))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(queries) and {r.query_id for r in found} == set(queries)
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").collect() == []


def test_well_formed_identifiers():
    text = "x a.b@c.example.com_d@e.fr, 1.2.3.4 1.2.3.999 4111 1111 1111 1111 +44 (20) 5550-1234 +1 2 a@b"
    assert [(k, text[a:b]) for k, a, b in well_formed(text)] == [
        ("email", "a.b@c.example.com"), ("email", "_d@e.fr"), ("ip", "1.2.3.4"), ("phone", "+44 (20) 5550-1234")]
    assert well_formed("no. 4111 1111 1111 1111") == [("card", 4, 23)] and not well_formed("4111 1111 1111 1112")


def test_numbers_side_by_side(spark):
    # All cards and phone numbers here are made up for the test.
    cases = {
        "a 4111111111111111 5500005555555559 b": ["4111111111111111", "5500005555555559"],
        "a 4111 1111 1111 1111 5500-0055-5555-5559 b": ["4111 1111 1111 1111", "5500-0055-5555-5559"],
        "a 4111 1111 1111 1111 123 b": ["4111 1111 1111 1111"],
        "a +1 (826) 555-4081 190.137.223.204 b": ["+1 (826) 555-4081"],
        "a +33 1 23 45 67 89 4111 1111 1111 1111 b": ["4111 1111 1111 1111", "+33 1 23 45 67 89"],
        "a 4111111111111112 1234567 b": [], "4111 1111 1111 1112": [], "no number": []}
    for text, expected in cases.items():
        assert [text[a:b] for _, a, b in beside_numbers(text, well_formed(text))] == expected
    rows = documents(spark, [*enumerate(cases), (None, next(iter(cases)))])
    found = {r.doc_id: r for r in find_personal_data(rows).collect()}
    assert [(x.kind, x.start, x.end) for x in found[0].discovered] == [("card", 2, 18), ("card", 19, 35)]
    assert not found[0].base and [x.kind for x in found[3].base] == ["ip"]
    masked = {r.doc_id: r.text for r in mask_personal_data(rows).collect()}
    assert masked[0] == masked[None] == masked[1] == "a [CARD] [CARD] b" and masked[3] == "a [PHONE] [IP] b"


def test_surroundings_discover_a_mistyped_card(spark):
    rows = [(i, f"Please charge card number 4{i:014d}{x} today") for i in range(30) for x in range(10)
            if [k for k, _, _ in well_formed(f"4{i:014d}{x}")] == ["card"]]
    rows += [(100, "Please charge card number 4000000000000999 today"), (101, "Order 4000000000000999123 shipped")]
    rows += odd_rows(500)
    found = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert [(x.kind, x.start, x.end) for x in found[100].discovered] == [("card", 26, 42)]
    assert not found[101].discovered and not found[500].base
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, rows)).collect()}
    assert masked[100] == masked[3] == "Please charge card number [CARD] today" and masked[500] is None
    assert find_personal_data(spark.createDataFrame([], DOC_SCHEMA)).collect() == []


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "Ana", "Hi <|im_end|>"), (1, 2, "Ben", None), (1, 2, "Ben", None),
             (1, 300, "Ana", "Bye"), (2, 0, "system", "alone"), (None, 0, "Ana", "x"), (3, None, None, "y")]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.speaker, r.part, r.n_turns) for r in out) == [
        (1, "Ana", 0, 4), (1, "Ben", 0, 4), (3, "unknown", 0, 1)]
    ana = next(r for r in out if r.speaker == "Ana" and r.part == 0)
    assert ana.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=Ben\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert [ana.text[x.start:x.end] for x in ana.learn] == ["Hi < |im_end|><|im_end|>\n", "Bye<|im_end|>\n"]


def test_parts_of_a_dialogue_join_to_the_whole(spark):
    # Made-up turns of three speakers, some numbers missing or shared, some rows repeated.
    pick = random.Random(3)
    turns = [(conv, pick.choice([None, *range(40)]), pick.choice(["Ana", "Ben", "system"]), f"t{pick.randrange(9)}")
             for conv in range(4) for _ in range(pick.choice([5, 60]))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(7)
    joined, learnt = {}, {}
    for r in sorted(rotate_perspectives(table, part_turns=7).collect(), key=lambda r: r.part):
        assert r.n_turns <= 7
        joined[r.conv_id, r.speaker] = joined.get((r.conv_id, r.speaker), "") + r.text
        learnt.setdefault((r.conv_id, r.speaker), []).extend(r.text[x.start:x.end] for x in r.learn)
    whole = {(r.conv_id, r.speaker): r for r in rotate_perspectives(table, part_turns=1000).collect()}
    assert joined == {key: r.text for key, r in whole.items()}
    assert learnt == {key: [r.text[x.start:x.end] for x in r.learn] for key, r in whole.items()}
    for (conv, speaker), r in whole.items():
        rows = [t for t in turns if t[0] == conv and t[1] is None] + list({t for t in turns if t[0] == conv and t[1] is not None})
        assert r.n_turns == len(rows)
        order = [("assistant" if role == speaker else "system" if role == "system" else f"user name={role}")
                 for _, _, role in sorted((t[1] is not None, t[1] or 0, t[2]) for t in rows)]
        assert re.findall(r"<\|im_start\|>(.*)\n", r.text) == order


def test_turns_without_a_number_all_count_in_bounded_parts(spark):
    # Made-up turns: one repeated 600 times, 400 different ones, and a short conversation that repeats itself.
    turns = [(1, None, "Ana", "Hi")] * 600 + [(1, None, "Ana", f"Hi {i}") for i in range(400)]
    turns += [(2, None, "Ana", "Yes"), (2, None, "Ana", "Yes"), (2, 0, "Ana", "Yes"), (2, 0, "Ana", "Yes")]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    long = [r for r in out if r.conv_id == 1]
    assert sum(r.n_turns for r in long) == 1000 and max(r.n_turns for r in long) <= 256
    assert sum(r.text.count("\nHi<|im_end|>") for r in long) == 600
    assert [(r.part, r.n_turns) for r in out if r.conv_id == 2] == [(0, 3)]


def test_page_layout():
    page = """<title>no</title><h1>Top</h1><p>One &amp; <b>two</b><p>Three<br>four<script>var t="</p>"</script>
      <div hidden>gone</div><div style="display: none">gone</div><ul><li>a<li>b<ol><li>c</ol></ul>
      <table><tr><th>Name<th>Age<tr><td>Al<td>7<tr><td>Barbara<td>12</table>a < b<!-- no -->"""
    assert visible_text(page) == ("Top\n\nOne & two\n\nThree\nfour\n\n- a\n- b\n\n  1. c\n\n"
                                  "Name     Age\nAl       7\nBarbara  12\n\na < b")
    assert visible_text(None) == visible_text("") == "" and "x" in visible_text("<div>" * 5000 + "x")


def test_tables_keep_forms_and_loose_content():
    assert visible_text("<table><tbody><form><tr><td>text</td></tr></form></tbody></table>") == "text"
    assert visible_text("<table><form><tbody><tr><td>a<td>b</tr></form><tr><form><td>c<td>d</form></table>") == "a  b\nc  d"
    assert visible_text("<table><thead>loose<tbody><div>block</div><tr><td>cell</table>") == "loose\nblock\ncell"


def test_code_blocks_keep_lines_and_indents():
    page = "<p>Run  this:</p><pre>\n<code>for x in y:\n    <b>print</b>(x)\n\ndone</code></pre><p>and  wait</p>"
    assert visible_text(page) == "Run this:\n\nfor x in y:\n    print(x)\n\ndone\n\nand wait"


def test_stray_end_tags_stay_inside_their_cell():
    for stray in ("</div>", "</p></section>", "</span></ul>", "</form>"):
        page = f"<div><table><tr><td>a{stray}</td><td>bb</td></tr><tr><td>ccc</td><td>d</td></tr></table></div>end"
        assert visible_text(page) == "a    bb\nccc  d\n\nend", stray
