"""Extract the visible text of web pages, rendered as in a text browser.

Block elements start new lines, and paragraphs, headings, lists and tables are separated by a blank line. List
items get bullets or numbers with a hanging indent, and table cells are padded into columns. No boilerplate removal
is performed. Stylesheets and scripts are ignored; the ``hidden`` attribute and inline styles are applied.
"""

import itertools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwind.llm.batches import map_texts, expand_struct
from ledgerwind.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_page,
)

# Adversarial nesting and spans could cause excessive padding. Beyond these limits, text is kept but not aligned.
MAX_NESTING = 12
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_COLUMNS = 40

_PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"legend", "option", "textarea"}
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_EXTRACTED_PAGE_TYPE = pa.struct(
    [(name, pa.string()) for name in ("text", "title", "declared_language")]
)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's full visible ``text``, ``title`` and ``declared_language`` as columns, without a shuffle.

    A null or empty page yields empty text, and a missing title or language is null. Malformed markup is repaired,
    never rejected. All rows are preserved, existing columns with these names are replaced, and empty input
    returns an empty DataFrame.
    """

    def extract_batch(sources: list[bytes]) -> pa.Array:
        parsed_pages = (
            parse_page(source.decode(errors="replace")) for source in sources
        )
        return pa.array(
            [
                (render_text(page.body), page.title, page.language)
                for page in parsed_pages
            ],
            _EXTRACTED_PAGE_TYPE,
        )

    result_type = "struct<text: string, title: string, declared_language: string>"
    return expand_struct(pages, map_texts(extract_batch, html, result_type))


def render_text(body: Element) -> str:
    """Render an element tree as text. Uses an explicit stack because nesting depth is unbounded."""
    buffer = _TextBuffer()
    stack = [_render_element(body, _Context(buffer))]
    while stack:
        if step := next(stack[-1], None):
            stack.append(step)
        else:
            stack.pop()
    return "\n".join(buffer.finish())


@dataclass(slots=True)
class _TextBuffer:
    """A buffer of rendered lines. Spaces and blank lines are deferred until there is text on both sides."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    owes_space: bool = False
    owes_empty_line: bool = False

    def add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for index, line in enumerate(text.split("\n")):
                if index:
                    self.break_line()
                self._write(line)
            return
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self.owes_space |= text.startswith(" ")
        self._write(text.strip(" "))
        self.owes_space |= text.endswith(" ")

    def add_lines(self, lines: list[str]) -> None:
        for line in lines:
            self._write(line)
            self.break_line()

    def break_line(self) -> None:
        if self.line or self.lines:
            self.lines.append("".join(self.line).rstrip(" "))
        self.line = []

    def separate(self, add_blank_line: bool) -> None:
        if self.line:
            self.break_line()
        self.owes_empty_line |= add_blank_line

    def finish(self) -> list[str]:
        self.separate(False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def _write(self, text: str) -> None:
        if not text:
            return
        if self.owes_empty_line and self.lines and self.lines[-1]:
            self.lines.append("")
        self.line.append(f" {text}" if self.owes_space and self.line else text)
        self.owes_space = self.owes_empty_line = False


class _Context(NamedTuple):
    """Inherited rendering state: the output buffer, nesting depth, whitespace mode and enclosing list's markers."""

    box: _TextBuffer
    nesting: int = 0
    preformatted: bool = False
    markers: "_Markers | None" = None

    def inner(self) -> "_Context":
        return _Context(
            _TextBuffer(), self.nesting + 1, self.preformatted, self.markers
        )


class _Markers:
    """Generates the bullets or numbers for the items of a list."""

    def __init__(self, element: Element) -> None:
        self.numbered = element.name == "ol"
        self.step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            getattr(child, "name", None) == "li" for child in element.children
        )
        self.number = (
            _parse_int_attribute(element, "start", 1 if self.step > 0 else num_items)
            - self.step
        )

    def mark(self, item: Element) -> str:
        self.number = _parse_int_attribute(item, "value", self.number + self.step)
        return f"{self.number}. " if self.numbered else "- "


class _TableCell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_element(element: Element, context: _Context) -> Iterator[Iterator]:
    """Render an element to its buffer, yielding child generators that the caller must exhaust before resuming."""
    tag = element.name
    buffer = context.box
    display = element.style.get("display", "")
    is_block = (
        display in ("block", "flex", "grid", "list-item", "table")
        or tag in _LINE_BREAK_TAGS
        and "inline" not in display
    )
    add_blank_line = tag in _PARAGRAPH_TAGS and not (
        tag in LIST_TAGS and context.markers
    )
    if tag in LIST_TAGS:
        context = context._replace(markers=_Markers(element))
    if white_space := element.style.get(
        "white-space", "pre" if tag in _PREFORMATTED_TAGS else ""
    ):
        context = context._replace(preformatted=white_space.startswith("pre"))

    if is_block:
        buffer.separate(add_blank_line)
    can_nest = is_block and context.nesting < MAX_NESTING
    if tag == "br":
        buffer.break_line()
    elif can_nest and tag == "table":
        yield _render_table(element, context)
    elif can_nest and (tag == "li" or tag in _INDENTS):
        child_context = context.inner()
        marker = _INDENTS.get(tag) or (
            context.markers.mark(element) if context.markers else "- "
        )
        yield from _render_children(element, child_context)
        prefixes = itertools.chain([marker], itertools.repeat(" " * len(marker)))
        buffer.add_lines(
            [
                prefix + line
                for prefix, line in zip(prefixes, child_context.box.finish())
            ]
        )
    else:
        yield from _render_children(element, context)
    if is_block:
        buffer.separate(add_blank_line)


def _render_children(element: Element, context: _Context) -> Iterator[Iterator]:
    is_collapsed = element.name == "details" and "open" not in element.attributes
    for index, child in enumerate(element.children):
        if isinstance(child, Element):
            yield _render_element(child, context)
        elif not is_collapsed:
            text = (
                child.removeprefix("\n")
                if index == 0 and element.name in _PREFORMATTED_TAGS
                else child
            )
            context.box.add_text(text, context.preformatted)


def _render_table(table: Element, context: _Context) -> Iterator[Iterator]:
    """Render the caption and any other content outside the cells, followed by the rows."""
    non_cell_content = Element("div")

    def partition_children(
        parent: Element, tags: frozenset[str] | set[str]
    ) -> Iterator[Element]:
        for child in parent.children:
            if getattr(child, "name", None) in tags:
                yield child
            else:
                non_cell_content.children.append(child)

    rows = []
    for group in sorted(
        partition_children(table, ROW_GROUP_TAGS),
        key=lambda group: ("thead", "tbody", "tfoot").index(group.name),
    ):
        next_free_row = {}
        for row_index, row in enumerate(partition_children(group, {"tr"})):
            cells, column = [], 0
            for cell in partition_children(row, CELL_TAGS):
                while next_free_row.get(column, 0) > row_index:
                    column += 1
                cell_context = context.inner()
                yield _render_element(cell, cell_context)
                span = max(
                    1,
                    min(
                        _parse_int_attribute(cell, "colspan", 1),
                        MAX_ALIGNED_COLUMNS - column,
                    ),
                )
                if column < MAX_ALIGNED_COLUMNS:
                    next_free_row |= dict.fromkeys(
                        range(column, column + span),
                        row_index + _parse_int_attribute(cell, "rowspan", 1),
                    )
                cells.append(_TableCell(column, span, cell_context.box.finish()))
                column += span
            rows.append([cell for cell in cells if cell.lines])
    yield _render_element(non_cell_content, context)
    context.box.add_lines(_align_columns(rows))


def _align_columns(rows: list[list[_TableCell]]) -> list[str]:
    """Format table rows as lines of text with left-aligned columns."""
    column_starts = [0] * (MAX_ALIGNED_COLUMNS + 1)
    for cell in sorted(
        itertools.chain.from_iterable(rows), key=lambda cell: cell.column
    ):
        if (next_column := cell.column + cell.span) <= MAX_ALIGNED_COLUMNS:
            min_start = (
                column_starts[cell.column]
                + min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
                + _COLUMN_GAP
            )
            if min_start > column_starts[next_column]:
                column_starts[next_column:] = [
                    max(start, min_start) for start in column_starts[next_column:]
                ]

    lines = []
    for cells in filter(None, rows):
        height = max(len(cell.lines) for cell in cells)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in cells:
            start = column_starts[min(cell.column, MAX_ALIGNED_COLUMNS)]
            for index, text in enumerate(cell.lines):
                padding = max(
                    start - line_widths[index], _COLUMN_GAP if line_parts[index] else 0
                )
                line_parts[index].append(" " * padding + text)
                line_widths[index] += padding + _display_width(text)
        lines += map("".join, line_parts)
    return lines


def _display_width(text: str) -> int:
    """Return the monospace display width, counting wide characters as two and combining characters as zero."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in text
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
