"""Extract the visible text of web pages, laid out as in a text-mode browser."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.llm.batches import BatchColumns, with_text_columns
from chartloom.llm.html_styles import StyleResolver
from chartloom.llm.html_tables import Cell, RowspanGrid, render_table
from chartloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    decode_entities,
    parse_page,
    tag_set,
)

# Cap list and blockquote indentation at this column to keep output size linear in page size.
MAX_MARGIN = 400

_HIDDEN_TAGS = tag_set(
    """audio canvas colgroup datalist defs desc iframe metadata noembed noframes rp script style
    template title video"""
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_LIST_TAGS = tag_set("dir menu ol ul")
_PARAGRAPH_TAGS = (
    HEADING_TAGS | _LIST_TAGS | tag_set("blockquote dl figure hr p pre table")
)
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | TABLE_PART_TAGS | tag_set("legend optgroup option textarea")
)
_INDENTS = {"blockquote": "> ", "dd": "  ", **dict.fromkeys(_PREFORMATTED_TAGS, "")}
# These render as separate inline boxes; "text" is the SVG text element.
_SPACE_SEPARATED_TAGS = tag_set("button input text")
_INPUTS_WITHOUT_TEXT = tag_set("checkbox color file hidden image password radio range")
_BUTTON_LABELS = {"submit": "Submit", "reset": "Reset"}
_TABLE_SECTION_ORDER = {"thead": -1, "tfoot": 1}
# Roman numerals and their values.
_ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}

_SPACES = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_LINE_END = re.compile(r"\r\n?|\n")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of the ``html`` column; see ``render``.

    A null or empty page yields an empty string. All rows are preserved, including duplicates, and
    empty input gives empty output. An existing ``text`` column is replaced. Each page is rendered
    in a single task, regardless of size or nesting depth, in linear time and memory.
    """

    def render_batch(html_batch: pa.Array) -> BatchColumns:
        return {"text": [render(html) for html in html_batch.to_pylist()]}

    return with_text_columns(pages, render_batch, "text string", text="html")


def render(html: str) -> str:
    """Return all visible text of a page, including navigation and footers.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line
    break. List items are indented and get a bullet or number, table cells are wrapped and padded to
    the column width (see ``html_tables``), and preformatted text keeps its whitespace. Cells of a
    layout table are rendered as blocks. Form fields show their value. Scripts are not executed, so
    ``noscript`` content is included.

    Text can be hidden by its element type, the ``hidden`` attribute, a closed dialog or details
    element, or ``display`` and ``visibility`` in an inline style or style sheet (see
    ``html_styles``). The page as a whole is never treated as hidden, because pages only hide
    themselves until their scripts have run.
    """
    page, writer = parse_page(html), _TextWriter()
    styles = StyleResolver(page.style_sheets)
    for ancestor in (page.root, page.body) if styles else ():
        styles.enter(ancestor)
    stack = [_Layout(styles).write(page.body.children, _InheritedState(writer))]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)
    return writer.text()


# A generator that yields subtasks for an element's children instead of recursing (a trampoline),
# so deeply nested pages cannot exceed Python's recursion limit.
_RenderTask = Iterator["_Work"]


class _InheritedState(NamedTuple):
    flow: _TextWriter
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbering: _ListNumbering | None = None
    table: _Table | None = None


class _ListNumbering:
    """Generates the item markers of an ordered list."""

    def __init__(self, ordered_list: Element):
        self._kind = ordered_list.attributes.get("type", "1")
        self._step, default_start = 1, 1
        if "reversed" in ordered_list.attributes:
            self._step = -1
            default_start = sum(
                child.tag == "li" for child in _child_elements(ordered_list)
            )
        self._next = _parse_int_attribute(ordered_list, "start", default_start)

    def marker(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        marker_type = item.attributes.get("type", self._kind)
        self._next = number + self._step
        ordinal = _format_ordinal(number, marker_type.lower())
        return f"{ordinal.upper() if marker_type.isupper() else ordinal}. "


class _Table:
    """The table rows collected so far and the rowspan grid of the current row group."""

    def __init__(self) -> None:
        self.rows: list[list[Cell]] = [[]]
        self.grid = RowspanGrid()


class _IndentBlock(NamedTuple):
    """An indented block's first-line prefix, continuation prefix and preceding line break count."""

    first: str
    others: str
    breaks: int


class _TextWriter:
    """An output buffer that defers spaces, line breaks and markers until more text is written."""

    def __init__(self) -> None:
        self.is_rigid = False
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False
        self._empty_boxes: list[_IndentBlock] = []
        self._margins = [""]

    def write(self, text: str) -> None:
        if not text:
            return
        margin = self._margins[-1]
        breaks = self._empty_boxes[0].breaks if self._empty_boxes else self._breaks
        if self._parts and breaks:
            self._parts.append(f"\n{margin.rstrip()}" * (breaks - 1) + f"\n{margin}")
        elif self._parts and self._space:
            self._parts.append(" ")
        for block in self._empty_boxes:
            margin += block.others * (len(margin) < MAX_MARGIN)
            self._margins.append(margin)
            self._parts.append(block.first)
        self._parts.append(text)
        self._breaks, self._space, self._empty_boxes = 0, False, []

    def write_collapsed(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_lines(self, lines: Iterable[str]) -> None:
        self.is_rigid = True
        for index, line in enumerate(lines):
            self._breaks += index > 0
            self.write(line)

    def new_line(self) -> None:
        self._breaks += 1

    def set_off(self, breaks: int, needs_space: bool) -> None:
        self._breaks, self._space = (
            max(self._breaks, breaks),
            self._space or needs_space,
        )

    def open_box(self, first_prefix: str, continuation_prefix: str) -> None:
        self._empty_boxes.append(
            _IndentBlock(first_prefix, continuation_prefix, self._breaks)
        )

    def close_box(self) -> None:
        """Close a block, dropping leading and trailing line breaks. Empty blocks emit nothing."""
        if self._empty_boxes:
            self._breaks = self._empty_boxes.pop().breaks
        else:
            self._breaks = 0
            self._margins.pop()

    def text(self) -> str:
        return "".join(self._parts).replace("\xa0", " ")


class _Layout:
    def __init__(self, styles: StyleResolver):
        self._styles = styles
        self._has_rules = bool(styles)

    def write(
        self, nodes: Iterable[Element | str], inherited: _InheritedState
    ) -> _RenderTask:
        writer = inherited.flow
        for child in nodes:
            if isinstance(child, str):
                if inherited.visible and inherited.preformatted:
                    writer.write_lines(_LINE_END.split(child))
                elif inherited.visible:
                    writer.write_collapsed(child)
                continue
            tag, attributes = child.tag, child.attributes
            if tag in _HIDDEN_TAGS or (tag == "dialog" and "open" not in attributes):
                continue
            is_styled = (
                self._has_rules or "style" in attributes or "hidden" in attributes
            )
            style = self._styles.enter(child) if is_styled else {}
            if style.get("display") != "none":
                state, breaks = _apply_style(tag, style, inherited)
                writer.set_off(breaks, tag in _SPACE_SEPARATED_TAGS)
                yield from self._write_element(child, state)
                writer.set_off(breaks, tag in _SPACE_SEPARATED_TAGS)
            if is_styled:
                self._styles.leave()

    def _write_element(self, element: Element, state: _InheritedState) -> _RenderTask:
        tag = element.tag
        children = element.children
        writer = state.flow
        if tag == "br":
            writer.new_line()
        elif tag == "input":
            yield self.write([_form_field_text(element)], state)
        elif tag == "table":
            table = None if element.is_frame else _Table()
            parts = sorted(
                _child_elements(element),
                key=lambda part: _TABLE_SECTION_ORDER.get(part.tag, 0),
            )
            yield self.write(parts, state._replace(table=table))
            writer.write_lines(render_table(table.rows) if table else ())
        elif tag in TABLE_PART_TAGS and state.table:
            yield from self._write_table_part(element, state, state.table)
        elif tag == "li":
            marker = state.numbering.marker(element) if state.numbering else "- "
            writer.open_box(marker, " " * len(marker))
            yield self.write(children, state._replace(in_list=True))
            writer.close_box()
        elif tag in _INDENTS:
            writer.open_box(_INDENTS[tag], _INDENTS[tag])
            yield self.write(children, state)
            writer.close_box()
        elif tag in _LIST_TAGS:
            numbering = _ListNumbering(element) if tag == "ol" else None
            yield self.write(children, state._replace(numbering=numbering))
        elif tag == "details" and "open" not in element.attributes:
            summaries = [
                child for child in _child_elements(element) if child.tag == "summary"
            ]
            yield self.write(summaries[:1], state)
        else:
            yield self.write(children, state)

    def _write_table_part(
        self, part: Element, state: _InheritedState, table: _Table
    ) -> _RenderTask:
        """Collect cells into rows. Captions are written immediately, so they precede the table."""
        if part.tag in CELL_TAGS:
            cell_writer = _TextWriter()
            rowspan = _parse_int_attribute(part, "rowspan", 1)
            span = table.grid.place(
                max(_parse_int_attribute(part, "colspan", 1), 1),
                1 if rowspan < 0 else rowspan,
            )
            yield self.write(part.children, state._replace(flow=cell_writer))
            if text := cell_writer.text():
                table.rows[-1].append(
                    Cell(*span, text.split("\n"), cell_writer.is_rigid)
                )
        elif part.tag in ROW_GROUP_TAGS:
            table.grid = RowspanGrid()
            yield self.write(part.children, state)
            table.grid = RowspanGrid()
        else:
            if part.tag == "tr":
                table.rows.append([])
                table.grid.next_row()
            yield self.write(part.children, state)


def _apply_style(
    tag: str, style: dict[str, str], inherited: _InheritedState
) -> tuple[_InheritedState, int]:
    """Return the state an element's children inherit and the number of line breaks around it."""
    is_nested_list = tag in _LIST_TAGS and inherited.in_list
    breaks = (
        2
        if tag in _PARAGRAPH_TAGS and not is_nested_list
        else int(tag in _LINE_BREAK_TAGS)
    )
    state = (
        inherited._replace(preformatted=True)
        if tag in _PREFORMATTED_TAGS
        else inherited
    )
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        state = state._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        state = state._replace(preformatted=style["white-space"].startswith("pre"))
    if display := style.get("display"):
        breaks = 0 if display.startswith("inline") and tag != "li" else max(breaks, 1)
    return state, breaks


def _form_field_text(field: Element) -> str:
    attributes = field.attributes
    input_type = attributes.get("type", "").lower()
    display_text = (
        attributes.get("value")
        or _BUTTON_LABELS.get(input_type)
        or attributes.get("placeholder", "")
    )
    return "" if input_type in _INPUTS_WITHOUT_TEXT else decode_entities(display_text)


def _child_elements(parent: Element) -> list[Element]:
    return [child for child in parent.children if isinstance(child, Element)]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_ordinal(number: int, marker_type: str) -> str:
    """Format a number as letters (type ``a``) or Roman numerals (``i``), falling back to digits."""
    ordinal = ""
    if marker_type == "a":
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            ordinal = string.ascii_lowercase[letter_index] + ordinal
    elif marker_type == "i" and 0 < number < 4000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            ordinal += numeral * count
    return ordinal or str(number)
