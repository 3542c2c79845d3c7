"""Small document tables made up for the tests, with the odd rows every job must take."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(count)]


def documents(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame(
        [(i, t, "en", "made-up", len(t or "")) for i, t in rows], DOC_SCHEMA)


def odd_rows(start: int) -> list[tuple[int | None, str | None]]:
    """NULL, empty, blank, repeated and very long texts, and rows without an id."""
    long_text = " ".join(words(random.Random(1), 30_000))
    return [(start, None), (start + 1, ""), (start + 2, " \n\t\n"), (start + 3, "one"),
            (start + 4, "one"), (start + 5, "one"), (start + 5, "one"), (start + 6, long_text),
            (start + 7, "\n".join(["Same line here"] * 70)), (None, "a row without an id\nand two lines"),
            (None, None)]
