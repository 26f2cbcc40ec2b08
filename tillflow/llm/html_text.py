"""Extraction of visible text from HTML pages, with a browser-like plain-text layout."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.frames import struct_array, sanitize_text, with_arrow_columns
from tillflow.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# Defaults from the user-agent stylesheet, assuming scripting is enabled.
_HIDDEN_TAGS = frozenset(
    """audio canvas colgroup datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p plaintext pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset({"listing", "plaintext", "pre", "textarea", "xmp"})
_INDENTS = {"blockquote": "  ", "dd": "  "}

# Wider cells are written in full, but the rest of the column isn't padded to match.
MAX_ALIGNED_CELL_WIDTH = 60
# Cells starting past this offset aren't aligned, which keeps a table's output size proportional to its source.
MAX_ALIGNED_LINE_WIDTH = 1_000
_GUTTER = 2
_MAX_COLSPAN = 100
_MAX_ALIGNED_COLUMNS = MAX_ALIGNED_LINE_WIDTH // (1 + _GUTTER)

_SPACES = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|list-style(?:-type)?)\s*:\s*([a-z-]+)"
)
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text in ``html``, or "" if the page is null or has no visible text.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a new line. List items
    get a bullet or number, and table cells are padded into columns. Boilerplate such as menus and footers is retained.
    Visibility is determined by tag names, the ``hidden`` attribute and inline styles; stylesheets are ignored.
    """
    return with_arrow_columns(
        pages, _render_batch, "text string", sanitize_text("html")
    )


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    writer = _TextWriter()
    _draw(parse(html), writer, _Style())
    return "\n".join(writer.finish())


def _render_batch(pages: pa.Array) -> pa.Array:
    return struct_array(text=pa.array(map(render, pages.to_pylist()), pa.string()))


class _Style(NamedTuple):
    """Computed style of an element. All fields except ``display`` are inherited."""

    display: str | None = None
    visible: bool = True
    keeps_space: bool = False
    bullets: bool = True


class _TextWriter:
    """Line buffer that defers line breaks and list markers until the next text, so empty blocks produce no output."""

    def __init__(self):
        self.indent = ""
        self.marker = ""
        self._lines: list[list[str]] = []
        self._breaks = 1
        self._space = False

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.write_exactly(stripped)
            self._space = text.endswith(" ")

    def write_exactly(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._breaks += line_index > 0
            if line and self._breaks:
                self._lines += [
                    [] for _ in range(self._breaks - 1 if self._lines else 0)
                ]
                self._lines.append([self.marker.ljust(len(self.indent))])
                self.marker, self._breaks, self._space = "", 0, False
            if line:
                self._lines[-1].append(" " + line if self._space else line)
                self._space = False

    def separate(self, breaks: int) -> None:
        """Queue line breaks. Spacing between adjacent blocks collapses, and no blank line follows a pending marker."""
        self._breaks = max(self._breaks, min(breaks, 1) if self.marker else breaks)

    def finish(self) -> list[str]:
        return ["".join(fragments).rstrip(" ") for fragments in self._lines]


def _compute_style(element: Element, parent: _Style) -> _Style:
    name = element.name
    attributes = element.attributes
    declarations = (
        dict(_CSS_DECLARATION.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    hidden = "hidden" in attributes or (name == "dialog" and "open" not in attributes)
    visibility = declarations.get("visibility")
    white_space = declarations.get("white-space")
    list_style = declarations.get("list-style-type", declarations.get("list-style"))
    return _Style(
        (
            "none"
            if name in _HIDDEN_TAGS
            else declarations.get("display", "none" if hidden else None)
        ),
        visibility == "visible"
        or (parent.visible and visibility not in ("hidden", "collapse")),
        (
            white_space.startswith(("pre", "break"))
            if white_space
            else parent.keeps_space or name in _PREFORMATTED_TAGS
        ),
        list_style != "none" if list_style else parent.bullets or name in LIST_TAGS,
    )


def _displayed_children(
    element: Element, style: _Style
) -> Iterator[tuple[str | Element, _Style]]:
    """Yield each child that participates in layout, with its computed style."""
    is_collapsed = element.name == "details" and "open" not in element.attributes
    for child in element.children:
        if is_collapsed and getattr(child, "name", None) != "summary":
            continue
        if isinstance(child, str):
            yield child, style
        elif (child_style := _compute_style(child, style)).display != "none":
            yield child, child_style


def _draw(node: str | Element, writer: _TextWriter, style: _Style) -> None:
    if isinstance(node, str):
        if style.visible:
            (writer.write_exactly if style.keeps_space else writer.write)(node)
    elif node.name == "body":
        if (style := _compute_style(node, style)).display != "none":
            _render_children(node, writer, style)
    elif node.name == "br":
        writer.write_exactly("\n")
    else:
        breaks = _spacing(node, style, nested=bool(writer.indent))
        writer.separate(breaks)
        if node.name == "table":
            _render_table(node, writer, style)
        elif node.name == "li":
            _render_list_item(node, writer, style, "- ")
        else:
            _render_children(node, writer, style)
        writer.separate(breaks)


def _spacing(element: Element, style: _Style, nested: bool) -> int:
    """Return the number of line breaks around an element: 0 for inline, 1 for a new line, 2 for a blank line."""
    if style.display and style.display.startswith(("inline", "contents")):
        return 0
    if element.name in _BLANK_LINE_TAGS and not (nested and element.name in LIST_TAGS):
        return 2
    return int(element.name in _LINE_BREAK_TAGS or style.display is not None)


def _render_children(element: Element, writer: _TextWriter, style: _Style) -> None:
    outer_indent = writer.indent
    writer.indent += _INDENTS.get(element.name, "")
    children = list(_displayed_children(element, style))
    if (
        element.name in _PREFORMATTED_TAGS
        and children
        and isinstance(children[0][0], str)
    ):
        children[0] = children[0][0].removeprefix("\n"), style
    if element.name == "ol":
        _render_ordered_list(element, children, writer)
    else:
        for child, child_style in children:
            _draw(child, writer, child_style)
    writer.indent = outer_indent


def _render_ordered_list(
    element: Element, children: list[tuple[str | Element, _Style]], writer: _TextWriter
) -> None:
    item_mask = [getattr(child, "name", None) == "li" for child, _ in children]
    step = -1 if "reversed" in element.attributes else 1
    number = _parse_int_attribute(element, "start", 1 if step > 0 else sum(item_mask))
    for (child, style), is_item in zip(children, item_mask):
        if is_item and style.display is None:
            number = _parse_int_attribute(child, "value", number)
            writer.separate(1)
            _render_list_item(child, writer, style, f"{number}. ")
            writer.separate(1)
            number += step
        else:
            _draw(child, writer, style)


def _render_list_item(
    item: Element, writer: _TextWriter, style: _Style, marker: str
) -> None:
    outer_indent = writer.indent
    pending_marker = writer.marker
    if style.bullets and style.display in (None, "list-item"):
        writer.marker = pending_marker.ljust(len(outer_indent)) + marker
        writer.indent += " " * len(marker)
    _render_children(item, writer, style)
    writer.indent, writer.marker = outer_indent, pending_marker if writer.marker else ""


class _Cell(NamedTuple):
    column: int
    end_column: int
    lines: list[str]
    right_aligned: bool


def _render_table(table: Element, writer: _TextWriter, style: _Style) -> None:
    rows = _layout_cells(list(_iter_table_rows(table, writer, style)))
    # Offset each column boundary far enough to fit all cells that end there.
    offsets = {0: 0}
    cells_by_end_column: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_end_column.setdefault(cell.column, [])
        cells_by_end_column.setdefault(cell.end_column, []).append(cell)
    offset = 0
    for column, cells in sorted(cells_by_end_column.items()):
        cell_ends = (
            offsets[cell.column]
            + min(max(map(_display_width, cell.lines)), MAX_ALIGNED_CELL_WIDTH)
            + _GUTTER
            for cell in cells
        )
        offsets[column] = offset = min(
            max([offset, *cell_ends]), MAX_ALIGNED_LINE_WIDTH
        )
    for row in filter(None, rows):
        writer.separate(1)
        writer.write_exactly("\n".join(_format_row_lines(row, offsets)))


def _iter_table_rows(
    element: Element, writer: _TextWriter, style: _Style
) -> Iterator[list[tuple[Element, _Style]]]:
    """Yield each row's cells, header first and footer last. Captions and other non-cell content render above the table."""
    cells = []
    order = {"thead": -1, "tfoot": 1}
    for child, child_style in sorted(
        _displayed_children(element, style),
        key=lambda pair: order.get(getattr(pair[0], "name", None), 0),
    ):
        name = getattr(child, "name", None)
        if name in CELL_TAGS:
            cells.append((child, child_style))
        elif name == "tr" or name in ROW_GROUP_TAGS:
            yield from _iter_table_rows(child, writer, child_style)
        else:
            _draw(child, writer, child_style)
    if cells:
        yield cells


def _layout_cells(rows: list[list[tuple[Element, _Style]]]) -> list[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan, and return the non-empty cells of each row."""
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for element, style in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            end = column + min(
                max(_parse_int_attribute(element, "colspan", 1), 1), _MAX_COLSPAN
            )
            if (rowspan := _parse_int_attribute(element, "rowspan", 1)) != 1:
                spanned_columns = range(column, min(end, _MAX_ALIGNED_COLUMNS))
                occupied_until.update(
                    dict.fromkeys(spanned_columns, row_index + (rowspan or len(rows)))
                )
            _render_children(element, cell_writer := _TextWriter(), style)
            if lines := cell_writer.finish():
                grid[-1].append(
                    _Cell(
                        column,
                        end,
                        lines,
                        element.attributes.get("align", "").lower() == "right",
                    )
                )
            column = end
    return grid


def _format_row_lines(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max(len(cell.lines) for cell in row)
    fragments = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        for line_index, line in enumerate(cell.lines):
            start = offsets[cell.column]
            if cell.right_aligned:
                start = max(
                    start, offsets[cell.end_column] - _GUTTER - _display_width(line)
                )
            padding = max(
                start - line_widths[line_index],
                _GUTTER if line_widths[line_index] else 0,
            )
            fragments[line_index] += [" " * padding, line]
            line_widths[line_index] += padding + _display_width(line)
    return ["".join(line) for line in fragments]


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in line
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
