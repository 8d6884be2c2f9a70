"""Render web pages to the text a reader would see, keeping their layout.

A small tree builder follows HTML's implied tags (an item ends where the next one begins, a paragraph
ends before a block, the head before what can't stand in it) and drops what isn't shown: scripts, styles, the head, comments and hidden
elements.  The renderer walks the tree and keeps blocks apart, marks list items, and aligns the cells
of tables in columns.  Nothing visible is left out, navigation and footers included.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
UNSEEN = frozenset("head script style title template noscript iframe datalist audio video canvas svg object".split())
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table ul""".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An opening tag ends these open elements, unless one of the second group lies between.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "tr": ("tr td th", "table"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
    "thead": ("thead tbody tfoot tr td th", "table"), "tbody": ("thead tbody tfoot tr td th", "table"), "tfoot": ("thead tbody tfoot tr td th", "table"),
}
IMPLIED_ENDS = {tag: (frozenset(ends.split()), frozenset(stops.split())) for tag, (ends, stops) in IMPLIED_ENDS.items()}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_UNSEEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|(?:content-)?visibility\s*:\s*hidden)\b", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element; its children are elements and strings."""

    __slots__ = ("tag", "children", "shown", "attributes")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children, self.attributes = tag, [], attributes
        self.shown = tag not in UNSEEN and not (attributes and _hides(attributes))


def parse_attributes(source: str) -> dict[str, str]:
    """Values by lower-case name, empty for a name alone; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _hides(source: str) -> bool:
    if not _MAY_HIDE.search(source):
        return False
    attributes = parse_attributes(source)
    return "hidden" in attributes or attributes.get("type", "").strip().lower() == "hidden" or bool(_UNSEEN_STYLE.search(attributes.get("style", "")))


class Open(list):
    """The open elements, innermost last, and how many of each tag there are inside the innermost table."""

    def __init__(self, root: Node):
        super().__init__([root])
        self.counts = [Counter()]

    def push(self, node: Node) -> None:
        if node.tag == "table":
            self.counts.append(Counter())
        self.counts[-1][node.tag] += 1
        self.append(node)

    def end(self, depth: int) -> None:
        """End the element at ``depth`` and all within it."""
        while len(self) > depth:
            tag = self.pop().tag
            self.counts[-1][tag] -= 1
            if tag == "table":
                self.counts.pop()

    def has(self, *tags: str) -> bool:
        return any(self.counts[-1][tag] for tag in tags)


def build_tree(source: str) -> Node:
    """Parse a page leniently: unclosed elements end where HTML implies it, stray end tags are ignored."""
    root = Node("html")
    stack, at = Open(root), 0
    while at < len(source):
        token = _TOKEN.search(source, at)
        if not token:
            _add_text(stack, source[at:])
            break
        if token.start() > at:
            _add_text(stack, source[at:token.start()])
        at = token.end()
        closing, tag, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3) or ""
        if not tag:
            continue
        if closing:
            if stack.has(tag):
                stack.end(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth].tag == tag))
            continue
        _end_implied(stack, tag)
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>|\Z", re.I).search(source, at)
            if node.shown:
                node.children.append(html.unescape(source[at:end.start()]))
            at = end.end()
        elif tag not in VOID and not attributes.endswith("/"):
            stack.push(node)
            if tag == "pre" and source.startswith(("\n", "\r\n"), at):
                at = source.index("\n", at) + 1  # a line break right behind the tag doesn't count
    return root


def _add_text(stack: Open, text: str) -> None:
    if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
        stack.end(len(stack) - 1)
    stack[-1].children.append(html.unescape(text))


def _end_implied(stack: Open, tag: str) -> None:
    if stack[-1].tag == "head" and tag not in IN_HEAD:
        stack.end(len(stack) - 1)
    if tag in BLOCKS and stack.has("p"):
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == "p":
                stack.end(depth)
                break
            if stack[depth].tag in BLOCKS or stack[depth].tag in ("td", "th"):
                break
    if tag == "body":
        stack.end(1 + (len(stack) > 1 and stack[1].tag == "html"))
    ends, stops = IMPLIED_ENDS.get(tag, ((), ()))
    for depth in range(len(stack) - 1, 0, -1):
        if not stack.has(*ends) or stack[depth].tag in stops:
            break
        if stack[depth].tag in ends:
            stack.end(depth)


class Page:
    """Lines of text under construction.  A list item's ``mark`` waits for the item's first text."""

    def __init__(self):
        self.lines, self.line, self.gap, self.mark = [], "", 0, ""

    def write(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if self.line.endswith((" ", "\n")) or not self.line:
            text = text.lstrip(" ")
        if text and self.mark:
            self.line, self.mark = self.mark, ""
        self.line += text

    def write_kept(self, text: str) -> None:
        """Text that keeps its spaces and line breaks."""
        *lines, last = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        for line in lines:
            self._add_line(self.mark + self.line + line)
            self.line = self.mark = ""
        if last and self.mark:
            self.line, self.mark = self.mark, ""
        self.line += last

    def _add_line(self, line: str) -> None:
        if self.lines and self.gap:
            self.lines.append("")
        self.lines.append(line.rstrip(" "))
        self.gap = 0

    def end_line(self, blank_after: bool = False) -> None:
        if self.line.strip(" "):
            self._add_line(self.line)
        self.line = ""
        self.gap |= blank_after and not self.mark

    def end_mark(self) -> None:
        """Give an item that has no text of its own so far a line for its mark."""
        if self.mark:
            self.line, self.mark = self.mark, ""
            self.end_line()

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def render(root: Node) -> str:
    """The visible text.  An explicit stack replaces recursion, so any nesting depth works."""
    page, numbers, tables = Page(), [], []
    todo: list = [root]
    kept = 0  # how many open elements keep spaces and line breaks
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            page.write_kept(item) if kept else page.write(item)
        elif isinstance(item, tuple):
            kept -= item[0].tag == "pre"
            page = _close(item[0], page, numbers, tables)
        elif item.shown:
            kept += item.tag == "pre"
            page = _open(item, page, numbers, tables)
            todo.append((item,))
            todo.extend(reversed(item.children))
    return page.text()


def _open(node: Node, page: Page, numbers: list, tables: list) -> Page:
    tag = node.tag
    if tag in ("br", "option", "optgroup"):
        page.end_line()
    elif tag == "img":
        page.write(parse_attributes(node.attributes).get("alt", ""))
    elif tag in ("td", "th") and tables:
        tables[-1][1].append([]) if not tables[-1][1] else None
        tables[-1][2].append(page)
        return Page()
    elif tag == "tr" and tables:
        tables[-1][1].append([])
    elif tag in BLOCKS:
        page.end_line(tag in SPACED)
        if tag in ("ul", "ol", "menu"):
            page.end_mark()
            page.gap &= not numbers
            numbers.append(0 if tag == "ol" else None)
        elif tag == "li":
            depth = max(0, len(numbers) - 1)
            if numbers and numbers[-1] is not None:
                numbers[-1] += 1
            page.end_mark()
            page.mark = "  " * depth + (f"{numbers[-1]}. " if numbers and numbers[-1] else "- ")
        elif tag == "table":
            tables.append((page, [], []))
            return Page()
    return page


def _close(node: Node, page: Page, numbers: list, tables: list) -> Page:
    tag = node.tag
    if tag in ("td", "th") and tables:
        page.end_mark()
        tables[-1][1][-1].append(Cell(page.text().split("\n"), *_spans(node)))
        return tables[-1][2].pop()
    if tag == "table":
        outer, rows, _ = tables.pop()
        outer.end_mark()
        loose = page.text()  # a caption, or text outside the cells
        for line in [*loose.split("\n"), *align(rows)]:
            outer.line = line
            outer.end_line()
        outer.gap = 1
        return outer
    if tag in ("option", "optgroup"):
        page.end_line()
    if tag in BLOCKS:
        page.end_mark() if tag == "li" else None
        page.end_line(tag in SPACED)
        if tag in ("ul", "ol", "menu") and numbers:
            numbers.pop()
            page.gap &= not numbers
    return page


class Cell(NamedTuple):
    lines: list[str]
    columns: int = 1
    rows: int = 1


def _spans(node: Node) -> tuple[int, int]:
    """Over how many columns and rows a cell goes; what isn't a number counts as 1."""
    values = parse_attributes(node.attributes) if "span" in node.attributes.lower() else {}
    sizes = [values.get(name, "").strip() for name in ("colspan", "rowspan")]
    columns, rows = (int(size) if re.fullmatch("[0-9]{1,5}", size) else 1 for size in sizes)
    return min(max(columns, 1), 1000), max(rows, 1)


def place(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Each row's cells with their first column; a cell from a row above pushes them aside."""
    placed, held = [], []
    for row in rows:
        column, above, cells = 0, iter([*held, (float("inf"), 0, 0)]), []
        start, end, _ = next(above)
        for cell in row:
            while start <= column:
                column = max(column, end)
                start, end, _ = next(above)
            cells.append((column, cell))
            column += cell.columns
        placed.append(cells)
        held = sorted([(start, end, left - 1) for start, end, left in held if left > 1]
                      + [(column, column + cell.columns, cell.rows - 1) for column, cell in cells if cell.rows > 1])
    return placed


def align(rows: list[list[Cell]]) -> Iterator[str]:
    """Lines of a table whose cells start in the same columns; a cell of several lines takes as many."""
    placed = place([row for row in rows if row])
    starts = sorted({column for row in placed for column, _ in row})
    widths: dict[int, dict[int, int]] = {}  # of the widest cell, by the column behind it and its own
    for row in placed:
        for column, cell in row:
            before = widths.setdefault(column + cell.columns, {})
            before[column] = max(before.get(column, 0), *map(len, cell.lines))
    ends, offsets, at = deque(sorted(widths)), {}, 0
    for start in starts:
        while ends and ends[0] <= start:
            at = max(at, *(offsets[column] + width + 2 for column, width in widths[ends.popleft()].items()))
        offsets[start] = at
    for row in placed:
        for k in range(max(len(cell.lines) for _, cell in row)):
            line = ""
            for column, cell in row:
                if k < len(cell.lines) and cell.lines[k]:
                    line = ((line + "  ") if line else "").ljust(offsets[column]) + cell.lines[k]
            yield line.rstrip(" ")


def visible_text(source: Column) -> Column:
    """The rendered text of each page; a null or empty page gives an empty text."""

    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([render(build_tree(page)) for page in pages], dtype=object)

    return rendered(F.coalesce(source, F.lit("")))
