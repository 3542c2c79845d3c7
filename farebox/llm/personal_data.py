"""Finding personal data by form, and by the company it keeps.

E-mail addresses, IP addresses, payment cards and phone numbers that are well
formed are found by their form and serve as seeds. So are cards and phone numbers that
stand right next to another number. The words around seeds become patterns. Patterns and the identifiers they surround make up a graph,
on which Spark scores patterns by how many of their identifiers are known and
identifiers by the patterns that surround them, in turns. Numbers and
addresses of no known form that stand in high-confidence patterns are then
reported as well, such as a card number with a typing error after "card no".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import text_slices, unused_name
from farebox.session import run_folder

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: A pattern counts once it surrounds this many different identifiers, and discovers from this confidence on.
LEAST_SUPPORT = 5
LEAST_CONFIDENCE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_DIGITS = re.compile(r"[0-9]+")
#: Sizes of the groups in which a card's digits are written, if not as one.
_CARD_GROUPS = frozenset([(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 3, 3, 3), (8, 8), (6, 13)])
#: What may be an identifier though its form is not a known one.
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9])+")
#: What may be one in a row of numbers that is too long for a single one.
_PIECE = re.compile(r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{7,19})(?![0-9])")
_ADDRESS = re.compile(r"(?<![^\s<(\[\"':=,;])[^\s@<(\[\"':=,;]++@[^\s@>)\]\"',;]++")
_WORD = re.compile(r"[^\s]+")

_SPAN = "struct<kind:string,start:long,end:long>"
SCAN = (f"row long, doc_id long, text_hash long, base array<{_SPAN}>, beside array<{_SPAN}>,"
        " seen array<struct<kind:string,start:long,end:long,value:string,patterns:array<string>>>")


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _is_card(number: str) -> bool:
    digits = number.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def well_formed(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all identifiers of known form, by kind and start.

    Matches of one kind do not overlap; those of different kinds may.
    """
    found: list[tuple[str, int, int]] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if _is_card(m[0]):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with line ends in place of all characters of ``spans``."""
    parts, at = [], 0
    for start, end in sorted((a, b) for _, a, b in spans):
        if end > at:
            start = max(start, at)
            parts += [text[at:start], "\n" * (end - start)]
            at = end
    return "".join([*parts, text[at:]])


def _cards_in_row(text: str, groups: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The cards among groups of digits that follow each other.

    Where a row can be read in several ways, cards are taken from left to
    right, and then every other reading that these do not cover in full.
    """
    readings = []
    for i in range(len(groups)):
        for j in range(i + 1, min(i + 5, len(groups)) + 1):
            sizes = tuple(b - a for a, b in groups[i:j])
            if (j == i + 1 or sizes in _CARD_GROUPS) and _is_card(text[groups[i][0]:groups[j - 1][1]]):
                readings.append((i, j))
    first, covered, at = set(), set(), 0
    for i, j in readings:
        if i >= at:
            first.add((i, j))
            covered.update(range(i, j))
            at = j
    return [(groups[i][0], groups[j - 1][1]) for i, j in readings
            if (i, j) in first or not covered.issuperset(range(i, j))]


def beside_numbers(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Cards and phone numbers that ``well_formed`` misses because another number stands next to them.

    ``spans`` is what it found in ``text``; the result overlaps none of it. A
    phone number ends before a card that follows it, or else takes as many
    groups of digits as its country code allows.
    """
    if not _DIGIT.search(text):
        return []
    rest = _blanked(text, spans)
    cards = []
    for m in _CARD.finditer(rest):
        if len(m[0]) >= 13:
            cards += [m.span()] if _is_card(m[0]) else _cards_in_row(
                rest, [x.span() for x in _DIGITS.finditer(rest, *m.span())])
    starts = {a for a, _ in cards}
    phones = []
    for m in _PHONE.finditer(rest):
        groups = [x.span() for x in _DIGITS.finditer(rest, *m.span())]
        most = 11 if m[0][1] in "17" else 15
        count, best = 0, (False, 0)
        for (start, end), (following, _) in zip(groups, [*groups[1:], (-1, -1)]):
            count += end - start
            if count > most:
                break
            if count >= 9:
                best = max(best, (following in starts, end))
        if best[1]:
            phones.append((m.start(), best[1]))
    return [("card", *x) for x in cards] + [("phone", *x) for x in phones]


def _surroundings(text: str, start: int, end: int) -> list[str]:
    """The patterns an identifier stands in: its neighbouring words, digits blurred."""
    def blurred(words: list[str]) -> str:
        return _DIGIT.sub("0", " ".join(words).lower())

    reach, before = 80, []
    while len(before) < 3:  # the first one found may be cut
        before = _WORD.findall(text, max(start - reach, 0), start)
        if reach >= start:
            break
        reach *= 4
    following = _WORD.search(text, end)
    before, after = before[-2:], [following[0]] if following else []
    return [f"{blurred(before)} _", f"{blurred(before[-1:])} _ {blurred(after)}"]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in text_slices(batches, "text"):
        base, beside, seen = [], [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans = well_formed(text)
            more = beside_numbers(text, spans)
            for column, found in ((base, spans), (beside, more)):
                column.append([dict(zip(("kind", "start", "end"), x)) for x in found])
            spans += more
            others = []
            if "@" in text or _DIGIT.search(text):
                rest = _blanked(text, spans)
                others += [m.span() for m in _ADDRESS.finditer(rest)] if "@" in rest else []
                for m in _NUMBER.finditer(rest):
                    count = len(_DIGIT.findall(m[0]))
                    if 7 <= count <= 19:
                        others.append(m.span())
                    elif count > 19:
                        others += [x.span() for x in _PIECE.finditer(rest, *m.span())]
            at = 0
            for a, b in sorted(others):
                if a >= at:
                    spans.append((None, a, b))
                    at = b
            seen.append([{"kind": k, "start": a, "end": b, "value": text[a:b].lower(),
                          "patterns": _surroundings(text, a, b)} for k, a, b in spans])
        kinds = [pa.int64(), pa.int64()]
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        full = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(row, row + batch.num_rows), kinds[0]), batch.column("doc_id"),
             batch.column("text_hash"), pa.array(base, pa.list_(span)),
             pa.array(beside, pa.list_(span)), pa.array(seen, pa.list_(full))],
            ["row", "doc_id", "text_hash", "base", "beside", "seen"])
        row += batch.num_rows


def of_kind(spans: Column | str, kind: str) -> Column:
    """Those of an array of spans that are of one kind."""
    return F.filter(spans, lambda x: x["kind"] == kind)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where personal data lies in the ``text`` of each row of ``docs``.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``base``, the
    spans of known form, and ``discovered``, those found next to other numbers
    or by their surroundings alone. Both are arrays of ``kind``, ``start`` and ``end`` (characters, end
    excluded), ordered by kind as in ``KINDS`` and by start; discovered spans
    overlap no base span. NULL and empty texts have none, repeated rows each
    give a row.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "personal_data")
    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
     .mapInArrow(_scan, SCAN).write.parquet(f"{folder}/scan"))
    scan = spark.read.parquet(f"{folder}/scan")
    seen = scan.select("row", F.explode("seen").alias("one")).select("row", "one.*")
    (seen.select(F.explode("patterns").alias("pattern"), "value", "kind")
     .groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
     .write.parquet(f"{folder}/graph"))
    graph = spark.read.parquet(f"{folder}/graph")
    wide = graph.groupBy("pattern").agg(F.count("*").alias("support")).where(F.col("support") >= LEAST_SUPPORT)
    graph.join(wide, "pattern").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    unknown = None
    for turn in range(ROUNDS):
        known = edges.where("kind IS NOT NULL").select("pattern", "support", "kind", F.lit(1.0).alias("score"))
        if unknown is not None:
            known = known.unionAll(edges.where("kind IS NULL").drop("kind").join(unknown, "value")
                                   .select("pattern", "support", "kind", "score"))
        patterns = (known.groupBy("pattern", "kind")
                    .agg((F.sum("score") / (F.first("support") + 0.5)).alias("confidence")))
        (edges.where("kind IS NULL").select("pattern", "value").join(patterns, "pattern")
         .groupBy("value", "kind")
         .agg((1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))).alias("score"),
              F.max("confidence").alias("confidence"))
         .write.parquet(f"{folder}/scores-{turn}"))
        unknown = spark.read.parquet(f"{folder}/scores-{turn}")

    best = (unknown.where(F.col("confidence") >= LEAST_CONFIDENCE).groupBy("value")
            .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))
    (seen.where("kind IS NULL").drop("kind").join(best, "value")
     .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("discovered"))
     .write.parquet(f"{folder}/discovered"))
    none = F.expr(f"cast(array() AS array<{_SPAN}>)")
    both = F.concat("beside", F.coalesce("discovered", none))
    ordered = F.concat(*[F.sort_array(of_kind(both, k)) for k in KINDS])
    return (scan.select("row", "doc_id", "text_hash", "base", "beside")
            .join(spark.read.parquet(f"{folder}/discovered"), "row", "left")
            .select("doc_id", "text_hash", "base", ordered.alias("discovered")))


def _masked(discovered: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = []
            for text, more in zip(batch.column("text").to_pylist(), batch.column(discovered).to_pylist()):
                spans = well_formed(text or "")
                spans += beside_numbers(text or "", spans) + [(x["kind"], x["start"], x["end"]) for x in more or []]
                parts, at = [], 0
                for start, end, kind in sorted((a, b, k) for k, a, b in spans):
                    if start >= at:
                        parts += [text[at:start], f"[{kind.upper()}]"]
                    at = max(at, end)
                texts.append(text if text is None else "".join([*parts, text[at:]]))
            columns = {x: batch.column(x) for x in batch.schema.names if x != discovered}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})
    return run


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as ``[EMAIL]``.

    NULL and empty texts stay as they are, repeated rows each stay, and other
    columns pass through.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "personal_data_masks")
    doc_id, text_hash, discovered = (unused_name(docs.columns, x) for x in ("of_doc", "of_text", "discovered"))
    (find_personal_data(docs).where("size(discovered) > 0 AND doc_id IS NOT NULL")
     .groupBy(F.col("doc_id").alias(doc_id), F.col("text_hash").alias(text_hash))
     .agg(F.first("discovered").alias(discovered)).write.parquet(folder))
    joined = docs.join(spark.read.parquet(folder), (F.col("doc_id") == F.col(doc_id))
                       & (F.xxhash64("text") == F.col(text_hash)), "left").drop(doc_id, text_hash)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(_masked(discovered), kept)
