"""Lay out table cells on a grid and render them as aligned text columns.

Columns are always represented as intervals, so the cost of a span does not depend on its size.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

CELL_SEPARATOR = " | "
# Text is wrapped at spaces to this width. Longer words are not split and widen their column.
CELL_WIDTH = 80
# Tables whose padding-to-text ratio would exceed this limit are rendered without padding.
MAX_PADDING_RATIO = 100


class Cell(NamedTuple):
    """A table cell spanning columns [``start``, ``end``). ``is_rigid`` disables line wrapping."""

    start: int
    end: int
    lines: list[str]
    is_rigid: bool = False


class RowspanGrid:
    """Tracks which columns in a row group are occupied by rowspans from earlier rows."""

    def __init__(self) -> None:
        self._row = self._column = 0
        # Alternating starts and ends of occupied column intervals; adjacent intervals are merged.
        self._edges: list[int] = []
        self._freed_at: dict[int, list[int]] = defaultdict(list)
        # Cells that overlap an earlier cell and take over its columns if its rowspan ends first.
        self._overlapping: list[tuple[int, int, int]] = []

    def next_row(self) -> None:
        self._row, self._column = self._row + 1, 0
        if freed_edges := self._freed_at.pop(self._row, ()):
            for edge in freed_edges:
                self._toggle(edge)
            pending, self._overlapping = self._overlapping, []
            for start, end, end_row in pending:
                if not 0 < end_row <= self._row:
                    self._take(start, end, end_row)

    def place(self, colspan: int, rowspan: int) -> tuple[int, int]:
        """Place the next cell and return its (start, end). ``rowspan`` 0 spans the rest of the group."""
        edge_idx = bisect_right(self._edges, self._column)
        start = self._edges[edge_idx] if edge_idx % 2 else self._column
        self._column = start + colspan
        if rowspan != 1:
            self._take(start, self._column, rowspan and self._row + rowspan)
        return start, self._column

    def _take(self, start: int, end: int, end_row: int) -> None:
        edge_idx = bisect_right(self._edges, start)
        inner_edges = self._edges[edge_idx : bisect_left(self._edges, end)]
        if inner_edges or edge_idx % 2:
            self._overlapping.append((start, end, end_row))
        for free_interval in list(pairwise([start, *inner_edges, end]))[
            edge_idx % 2 :: 2
        ]:
            self._freed_at[end_row] += free_interval
            for edge in free_interval:
                self._toggle(edge)

    def _toggle(self, edge: int) -> None:
        edge_idx = bisect_left(self._edges, edge)
        if self._edges[edge_idx : edge_idx + 1] == [edge]:
            del self._edges[edge_idx]
        else:
            self._edges.insert(edge_idx, edge)


def render_table(rows: list[list[Cell]]) -> Iterator[str]:
    """Render rows of non-empty cells as lines of text, collapsing columns in which no cell starts.

    Output size is bounded by a fixed multiple of the cell text. If alignment would exceed that, as
    with staggered rowspans, padding is omitted and each run of empty columns is written once.
    """
    start_columns = sorted({cell.start for row in rows for cell in row})

    def reindex_and_wrap(cell: Cell) -> Cell:
        no_wrap = cell.is_rigid or len(start_columns) == 1
        lines = (
            cell.lines
            if no_wrap
            else [part for line in cell.lines for part in _wrap_line(line)]
        )
        return Cell(
            bisect_left(start_columns, cell.start),
            bisect_left(start_columns, cell.end),
            lines,
        )

    rows = [list(map(reindex_and_wrap, row)) for row in rows]
    lines = [line for row in rows for line in _iter_row_lines(row)]
    offsets = _column_offsets(rows, len(start_columns))
    content_length = sum(len(text) + 1 for line in lines for _, text in line)
    if (
        sum(offsets[line[-1][0].start] for line in lines)
        > MAX_PADDING_RATIO * content_length
    ):
        return map(_format_unpadded_line, lines)
    blank_row = "".join(
        CELL_SEPARATOR.rjust(end - start) for start, end in pairwise(offsets)
    )
    return (_format_padded_line(line, offsets, blank_row) for line in lines)


def display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_chars
    )


def _wrap_line(line: str) -> Iterator[str]:
    words, width = [], -1
    for word in line.split(" "):
        width += 1 + display_width(word)
        if words and width > CELL_WIDTH:
            yield " ".join(words)
            words, width = [], display_width(word)
        words.append(word)
    yield " ".join(words)


def _iter_row_lines(row: list[Cell]) -> Iterator[list[tuple[Cell, str]]]:
    """Yield the (cell, text) pairs for each line of a row, skipping cells with no lines left."""
    line_idx = 0
    while row := [cell for cell in row if line_idx < len(cell.lines)]:
        yield [(cell, cell.lines[line_idx]) for cell in row]
        line_idx += 1


def _column_offsets(rows: list[list[Cell]], n_columns: int) -> list[int]:
    """Return the smallest start offset for each column, followed by the last column's end offset."""
    cells_by_end: dict[int, list[Cell]] = defaultdict(list)
    for cell in (cell for row in rows for cell in row):
        cells_by_end[cell.end].append(cell)
    offsets = [0]
    for end in range(1, n_columns + 1):
        text_ends = (
            offsets[c.start] + max(map(display_width, c.lines))
            for c in cells_by_end[end]
        )
        offsets.append(max((offsets[-1], *text_ends)) + len(CELL_SEPARATOR))
    return offsets


def _format_padded_line(
    line: list[tuple[Cell, str]], offsets: list[int], blank_row: str
) -> str:
    """Pad each text to its cell width and fill the gaps between cells from ``blank_row``."""
    parts, text_end, cell_end = [], 0, 0
    for cell, text in line:
        parts += (
            " " * (cell_end - text_end),
            blank_row[cell_end : offsets[cell.start]],
            text,
        )
        text_end = offsets[cell.start] + display_width(text)
        cell_end = offsets[cell.end] - len(CELL_SEPARATOR)
    return "".join(parts).rstrip(" ")


def _format_unpadded_line(line: list[tuple[Cell, str]]) -> str:
    texts, prev_end = [], 0
    for cell, text in line:
        texts += ["", text] if cell.start > prev_end else [text]
        prev_end = cell.end
    return CELL_SEPARATOR.join(texts).rstrip(" ")
