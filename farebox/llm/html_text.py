"""The visible text of web pages, laid out as a browser would show it.

Pages are read into a tree with the rules for tags that authors leave out.
The tree is then laid out as plain text: blocks stand on their own lines,
paragraphs are set apart, list items carry bullets or numbers, and the cells
of a table line up in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.words import text_slices

#: Elements nested deeper than this become siblings, as in browsers.
MAX_DEPTH = 200
#: Cells wider than this do not widen their column, which bounds the padding.
MAX_COLUMN = 60

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object audio video canvas".split())
RAW = frozenset("script style noscript iframe textarea title xmp noembed noframes".split())
HEAD = frozenset("base link meta title script style noscript template".split())
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCK = PARAGRAPH | frozenset(
    "html body address article aside details dialog dd div dt fieldset figcaption footer form header"
    " hgroup hr legend li main menu nav option optgroup search section summary tr caption".split())
CELLS = frozenset("td th caption".split())
TABLE_PARTS = CELLS | frozenset("table thead tbody tfoot tr colgroup".split())
#: Elements whose line breaks and blanks count, also inside what they hold.
SPACED = frozenset("pre textarea xmp".split())
#: Which open elements a start tag ends, and the elements beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
} | {x: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for x in ("thead", "tbody", "tfoot")}

_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*(?:>|\Z)", re.S)
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        own = self.attributes
        return not (self.tag in HIDDEN or "hidden" in own or self.tag == "dialog" and "open" not in own
                    or "style" in own and _UNSEEN.search(own["style"]))

    def number(self, name: str, most: int) -> int:
        value = self.attributes.get(name, "")
        return min(max(int(value), 1), most) if value.isascii() and value.isdigit() and len(value) < 9 else 1


def parse(page: str) -> Element:
    """The tree of a page. A tag that the page's end cuts off is dropped."""
    root = Element("html", {})
    stack = [root]

    def close(tags, beyond) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in beyond:
                return

    def add_text(text: str) -> None:
        if stack[-1].tag == "head" and not text.isspace():
            stack.pop()
        stack[-1].children.append(html.unescape(text) if "&" in text else text)

    at, size = 0, len(page)
    while at < size:
        start = page.find("<", at)
        if start < 0:
            start = size
        if start > at:
            add_text(page[at:start])
        if start == size:
            break
        ahead = page[start + 1:start + 3]
        if not (ahead[:1].isascii() and ahead[:1].isalpha()
                or ahead[:1] == "/" and ahead[1:].isascii() and ahead[1:].isalpha()):
            skipped = _COMMENT.match(page, start) if ahead[:1] in ("!", "?", "/") and ahead else None
            if not skipped:
                add_text("<")
            at = skipped.end() if skipped else start + 1
            continue
        found = _TAG.match(page, start)
        if not found:
            break
        at, tag = found.end(), found[2].lower()
        if found[1]:
            if tag == "br":
                stack[-1].children.append(Element("br", {}))
            elif tag not in ("html", "body"):
                close({tag}, () if tag == "table" else {"table"} if tag in TABLE_PARTS else {"table", *CELLS})
            continue
        if tag == "html" or tag == "body":
            close({"head"}, ())
            continue
        if stack[-1].tag == "head" and tag not in HEAD:
            stack.pop()
        if tag in ENDS:
            close(*ENDS[tag])
        elif tag in BLOCK:
            close({"p"}, {"td", "th", "table", "button", "caption", "object"})
            if tag[0] == "h" and tag[1:].isdigit() and stack[-1].tag[0] == "h" and stack[-1].tag[1:].isdigit():
                stack.pop()
        attributes = {}
        if found[3] and not found[3].isspace():
            for name, *values in _ATTRIBUTE.findall(found[3]):
                attributes.setdefault(name.lower(), "".join(values))
        element = Element(tag, attributes)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
            stop = end.start() if end else size
            if tag not in HIDDEN:
                element.children.append(html.unescape(page[at:stop]))
            closing = page.find(">", stop)
            at = closing + 1 if closing >= 0 else size
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
    return root


class _Lines:
    """Text laid out so far: finished lines, the open line and the gap wanted before the next."""

    def __init__(self):
        self.done: list[str] = []
        self.open: list[str] = []
        self.gap = 0
        self.prefix = ""

    def words(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.open or self.open[-1][-1:] == " "):
            text = text[1:]
        if text:
            self.open.append(text)

    def end_line(self, gap: int = 0, keep_empty: bool = False) -> None:
        line = "".join(self.open).rstrip(" ")
        self.open = []
        if line or keep_empty:
            self.put(line)
        self.gap = max(self.gap, gap)

    def put(self, line: str) -> None:
        if self.done:
            self.done.extend([""] * self.gap)
        self.gap = 0
        self.done.append(self.prefix + line if line else "")
        self.prefix = " " * len(self.prefix)


def _lay_out(element: Element, lines: _Lines, spaced: bool = False) -> None:
    """Add what an element shows to ``lines``; ``spaced`` keeps line breaks and blanks."""
    tag = element.tag
    spaced = spaced or tag in SPACED
    apart = 1 if tag in PARAGRAPH else 0
    block = tag in BLOCK
    if block:
        lines.end_line(apart)
    if tag == "table":
        _lay_out_table(element, lines, spaced)
        lines.gap = 1
        return
    number = element.number("start", 10 ** 8) if tag == "ol" else 0
    for place, child in enumerate(element.children):
        if isinstance(child, str):
            if spaced:
                first = tag in SPACED and not place
                for i, line in enumerate((child.removeprefix("\n") if first else child).split("\n")):
                    if i:
                        lines.end_line(keep_empty=True)
                    lines.open.append(line)
            else:
                lines.words(child)
        elif child.tag == "br":
            lines.end_line(keep_empty=True)
        elif not child.visible() or (tag == "details" and "open" not in element.attributes
                                     and child.tag != "summary"):
            continue
        elif child.tag == "li":
            inner = _Lines()
            _lay_out(child, inner, spaced)
            inner.end_line()
            lines.end_line()
            mark = f"{number}. " if tag == "ol" else "- "
            number += 1
            for i, line in enumerate(inner.done):
                lines.put((mark if not i else " " * len(mark)) + line if line else "")
        else:
            _lay_out(child, lines, spaced)
    if block:
        lines.end_line(apart)


def _table_children(part: Element) -> Iterator[Element | str]:
    """What a table, row group or row holds. A form there encloses nothing, as in browsers."""
    for child in part.children:
        if isinstance(child, Element) and child.tag == "form":
            yield from _table_children(child)
        else:
            yield child


def _lay_out_table(table: Element, lines: _Lines, spaced: bool) -> None:
    rows, below = [], {}
    groups = [[]]
    for child in _table_children(table):
        if isinstance(child, Element) and child.tag in ("thead", "tbody", "tfoot"):
            groups += [list(_table_children(child)) if child.visible() else [], []]
        else:
            groups[-1].append(child)
    loose = [x for group in groups for x in group
             if not isinstance(x, Element) or x.tag not in ("tr", "td", "th", "colgroup")]
    for child in loose:
        if isinstance(child, str):
            lines.words(child)
        elif child.visible():
            _lay_out(child, lines, spaced)
    lines.end_line()
    for group in groups:
        bare = [x for x in group if isinstance(x, Element) and x.tag in ("td", "th")]
        found = [_table_children(x) for x in group if isinstance(x, Element) and x.tag == "tr" and x.visible()]
        for row in ([bare] if bare else []) + found:
            cells, column = {}, 0
            for cell in row:
                if isinstance(cell, str) or not cell.visible():
                    if isinstance(cell, str) and not cell.isspace():
                        cells.setdefault(column, []).append(_SPACE.sub(" ", cell).strip())
                    continue
                while below.get(column, 0) > 0:
                    column += 1
                inner = _Lines()
                _lay_out(cell, inner, spaced)
                inner.end_line()
                cells.setdefault(column, []).extend(inner.done)
                down, across = cell.number("rowspan", 1000), cell.number("colspan", 100)
                for i in range(column, column + across):
                    below[i] = max(below.get(i, 0), down)
                column += across
            below = {k: v - 1 for k, v in below.items() if v > 1}
            if any(cells.values()):
                rows.append(cells)
    widths: dict[int, int] = {}
    for cells in rows:
        for column, text in cells.items():
            widths[column] = max(widths.get(column, 0), *(len(x) for x in text if len(x) <= MAX_COLUMN), 0)
    for cells in rows:
        for i in range(max(map(len, cells.values()))):
            line = [(cells.get(c, [])[i] if i < len(cells.get(c, [])) else "").ljust(widths[c])
                    for c in sorted(widths)]
            lines.put("  ".join(line).rstrip(" "))


def visible_text(page: str | None) -> str:
    """The text a reader of the page sees; empty for a NULL or empty page."""
    lines = _Lines()
    _lay_out(parse(page or ""), lines)
    lines.end_line()
    while lines.done and not lines.done[-1]:
        lines.done.pop()
    return "\n".join(lines.done).lstrip("\n")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        columns = {x: batch.column(x) for x in batch.schema.names}
        columns["text"] = pa.array([visible_text(x) for x in columns["html"].to_pylist()], pa.string())
        del columns["html"]
        yield pa.RecordBatch.from_pydict(columns)


def extract_text(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` with its ``html`` replaced by the visible ``text``.

    A NULL page gives an empty text. Other columns pass through; an existing
    ``text`` column is replaced.
    """
    pages = pages.drop("text")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html"]
    return pages.mapInArrow(_extract, ", ".join([*kept, "text string"]))
