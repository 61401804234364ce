"""Render the visible content of HTML pages as plain text, with a layout similar to a text browser's."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.llm.corpus import to_documents
from ledgerwatch.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    Element,
    parse,
    tag_set,
)
from ledgerwatch.llm.tasks import Columns, map_texts, decode_texts

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_LINE_BREAKING_TAGS = BLOCKS | CELLS | tag_set("caption option tr")
_BLOCK_DISPLAYS = tag_set("block flex grid list-item table table-row")
_INDENT = "    "
_COLUMN_GAP = 2


class LayoutLimits(NamedTuple):
    """Limits that keep the output size proportional to the input size. None of them drops any text.

    Attributes:
        column_width: Cells wider than this are word-wrapped, except for the last cell of a row.
        padding_ratio: Maximum ratio of a table's padded grid size to its content size (cells plus text).
            Tables above it are rendered without column alignment.
        max_depth: Maximum nesting depth. Deeper elements are flattened into siblings, as in browsers.
    """

    column_width: int = 80
    padding_ratio: int = 32
    max_depth: int = 128


class _TextBuffer:
    """Accumulates lines of text. Newlines are deferred until more text arrives, so adjacent block margins collapse."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._owed_lines, self._owed_space = 0, False

    def margin(self, newlines: int) -> None:
        self._owed_lines = max(self._owed_lines, newlines)

    def line_break(self) -> None:
        self._owed_lines += 1

    def words(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._owed_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.verbatim(stripped)
            self._owed_space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        if content := text.rstrip("\n"):
            if self._parts:
                self._parts.append("\n" * self._owed_lines or " " * self._owed_space)
            self._parts.append(content)
            self._owed_lines, self._owed_space = 0, False
        self._owed_lines += len(text) - len(content)

    def lines(self) -> list[str]:
        return "".join(self._parts).split("\n") if self._parts else []


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""))
    return int(match[0]) if match else default


class _ListMarkers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, owner: Element) -> None:
        self._numbered = owner.tag == "ol"
        self._step = -1 if "reversed" in owner.attributes else 1
        n_items = sum(
            isinstance(child, Element) and child.tag == "li" for child in owner.children
        )
        self._next = _get_int_attribute(
            owner, "start", n_items if self._step < 0 else 1
        )

    def of(self, item: Element) -> str:
        if not self._numbered:
            return "* "
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. "


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    limits: LayoutLimits
    preformatted: bool = False
    markers: _ListMarkers | None = None


def _get_margin(element: Element, context: _LayoutContext) -> int:
    """Return the number of newlines around an element: 2 for paragraphs, 1 for other blocks, 0 for inline elements."""
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in PARAGRAPHS:
        return 1 if element.tag in LISTS and context.markers else 2
    return int(element.tag in _LINE_BREAKING_TAGS or display in _BLOCK_DISPLAYS)


def _lay_out(
    nodes: list[Element | str], buffer: _TextBuffer, context: _LayoutContext
) -> _TextBuffer:
    for node in nodes:
        if isinstance(node, str):
            (buffer.verbatim if context.preformatted else buffer.words)(node)
        elif node.tag == "br":
            buffer.line_break()
        else:
            buffer.margin(margin := _get_margin(node, context))
            _lay_out_content(node, buffer, context)
            buffer.margin(margin)
    return buffer


def _lay_out_content(
    element: Element, buffer: _TextBuffer, context: _LayoutContext
) -> None:
    tag, children = element.tag, element.children
    if tag in PREFORMATTED or element.style.get("white-space", "").startswith("pre"):
        context = context._replace(preformatted=True)
        if children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
    if tag in LISTS:
        context = context._replace(markers=_ListMarkers(element))

    if tag == "table":
        _lay_out_table(element, buffer, context)
    elif tag in ("li", "dd", "blockquote"):
        marker = (
            _INDENT
            if tag != "li"
            else context.markers.of(element) if context.markers else "* "
        )
        if lines := _lay_out(children, _TextBuffer(), context).lines():
            buffer.verbatim(marker + ("\n" + " " * len(marker)).join(lines))
    else:
        _lay_out(children, buffer, context)


class _Cell(NamedTuple):
    lines: list[str]
    align: str
    span: int
    height: int
    column: int = 0


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        0 if combining(char) else 2 if east_asian_width(char) in "FW" else 1
        for char in text
    )


def _rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield each row's cells, header first and footer last.

    Captions and misplaced content are appended to ``non_cell_nodes``.
    """
    section_order = {"thead": -1, "tfoot": 1}
    for child in sorted(
        parent.children, key=lambda node: section_order.get(getattr(node, "tag", ""), 0)
    ):
        if isinstance(child, str):
            non_cell_nodes.append(child)
        elif child.tag == "tr":
            non_cell_nodes += [
                node for node in child.children if getattr(node, "tag", "") not in CELLS
            ]
            yield [node for node in child.children if getattr(node, "tag", "") in CELLS]
        elif any(
            getattr(node, "tag", "") in ("tr", "tbody") for node in child.children
        ):
            yield from _rows(child, non_cell_nodes)
        else:
            non_cell_nodes.append(child)


def _wrap_line(line: str, max_width: int) -> Iterator[str]:
    words, line_width = [], -1
    for word in line.split(" "):
        if (
            word
            and line_width > 0
            and line_width + 1 + _display_width(word) > max_width
        ):
            yield " ".join(words)
            words, line_width = [], -1
        words.append(word)
        line_width += 1 + _display_width(word)
    yield " ".join(words)


def _render_cells(row: list[Element], context: _LayoutContext) -> Iterator[_Cell]:
    for element in row:
        lines = _lay_out(element.children, _TextBuffer(), context).lines()
        if element is not row[-1]:
            lines = [
                part
                for line in lines
                for part in _wrap_line(line, context.limits.column_width)
            ]
        align = (
            element.style.get("text-align")
            or element.attributes.get("align", "").lower()
        )
        yield _Cell(
            lines,
            align,
            max(_get_int_attribute(element, "colspan", 1), 1),
            _get_int_attribute(element, "rowspan", 1),
        )


def _build_grid(rows: list[list[_Cell]], max_columns: int) -> list[list[_Cell]] | None:
    """Assign each cell a column, skipping those occupied by rowspans. Return None if ``max_columns`` is exceeded."""
    occupied_until: dict[int, int] = {}
    grid: list[list[_Cell]] = [[] for _ in rows]
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            if column + cell.span > max_columns:
                return None
            if (rowspan := cell.height or len(rows)) > 1:
                occupied_until |= dict.fromkeys(
                    range(column, column + cell.span), row_index + rowspan
                )
            grid[row_index].append(cell._replace(column=column))
            column += cell.span
    return grid


def _compute_column_offsets(grid: list[list[_Cell]], column_width: int) -> list[int]:
    """Return each column's start offset, followed by the total width.

    The last cell of a row may overflow, so the width it requires is capped at ``column_width``.
    """
    required_widths = []
    for row in grid:
        for cell in (c for c in row if c.lines):
            width = max(map(_display_width, cell.lines))
            required_widths.append(
                (
                    cell.span,
                    cell.column,
                    min(width, column_width) if cell is row[-1] else width,
                )
            )
    widths = [0] * max(
        (row[-1].column + row[-1].span for row in grid if row), default=0
    )
    for span, column, width in sorted(required_widths):
        widths[column + span - 1] += max(
            width + _COLUMN_GAP - sum(widths[column : column + span]), 0
        )
    return [0, *accumulate(widths)]


def _render_row(row: list[_Cell], offsets: list[int] | None) -> Iterator[str]:
    """Render a row's lines, aligning cells to the column ``offsets`` if given, or else separating them by a gap."""
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        left, right = (
            (offsets[cell.column], offsets[cell.column + cell.span] - _COLUMN_GAP)
            if offsets
            else (0, 0)
        )
        for line_index, text in enumerate(cell.lines):
            free_space = max(right - left - (width := _display_width(text)), 0)
            start = left + {"right": free_space, "center": free_space // 2}.get(
                cell.align, 0
            )
            padding = max(
                start - line_widths[line_index], _COLUMN_GAP if lines[line_index] else 0
            )
            lines[line_index] += [" " * padding, text]
            line_widths[line_index] += padding + width
    return map("".join, lines)


def _lay_out_table(
    table: Element, buffer: _TextBuffer, context: _LayoutContext
) -> None:
    non_cell_nodes: list[Element | str] = []
    rows = [list(_render_cells(row, context)) for row in _rows(table, non_cell_nodes)]
    content_size = sum(
        1 + sum(len(line) - line.count(" ") for line in cell.lines)
        for row in rows
        for cell in row
    )
    height = sum(max([1, *(len(cell.lines) for cell in row)]) for row in rows)
    max_width = context.limits.padding_ratio * content_size // max(height, 1)
    grid = _build_grid(rows, max_width)
    offsets = grid and _compute_column_offsets(grid, context.limits.column_width)
    _lay_out(non_cell_nodes, buffer, context)
    for row in grid or rows:
        buffer.margin(1)
        buffer.verbatim(
            "\n".join(
                _render_row(
                    row, offsets if offsets and offsets[-1] <= max_width else None
                )
            )
        )


def render(html: str, limits: LayoutLimits = LayoutLimits()) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    title, root = parse(html, limits.max_depth)
    lines = _lay_out(root.children, _TextBuffer(), _LayoutContext(limits)).lines()
    return title, "\n".join(
        line.replace("\xa0", " ").rstrip(" ") for line in lines
    ).strip("\n")


def render_pages(
    pages: DataFrame,
    id_column: str = "page_id",
    html_column: str = "html",
    limits: LayoutLimits = LayoutLimits(),
) -> DataFrame:
    """Return each page's ``page_id``, ``title`` (null if missing) and visible ``text``. Rendering needs no shuffle.

    Blocks get their own lines and paragraphs are separated by blank lines. List items get bullets or numbers and
    a hanging indent, preformatted text keeps its whitespace, and table cells are padded into columns. Scripts,
    comments, collapsed ``<details>`` content and anything hidden by the page's CSS or the ``hidden`` attribute
    are excluded. Null or empty pages produce empty text. Malformed, very long or deeply nested pages keep all
    their text. Rows with the same id are treated as one page.
    """

    def render_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], *zip(
            *(render(html, limits) for html in decode_texts(batch["text"]))
        )

    docs = to_documents(pages, id_column, html_column)
    return map_texts(docs, render_batch, "page_id long, title string, text string")
