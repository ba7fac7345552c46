"""Plain-text layout: whitespace collapsing, margins between blocks, and table column alignment."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

# Longer lines overflow their cell instead of widening the column, which limits the padding in layout tables.
MAX_COLUMN_WIDTH = 80
_COLUMN_GAP = 2
_SPACE_RUNS = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


class Canvas:
    """A line buffer for rendered text. Adjacent margins collapse, and leading and trailing margins are dropped."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._open_line: list[str] = []
        self._margin = 0

    def write(self, text: str, preformatted: bool = False) -> None:
        """Append inline text, collapsing whitespace unless it is ``preformatted``."""
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._open_line.append(line)
                self.break_line()
        else:
            if "  " in text or not text.isprintable():
                text = _SPACE_RUNS.sub(" ", text)
            if not self._open_line or self._open_line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._open_line.append(text)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        line, self._open_line = "".join(self._open_line), []
        self.place([line.replace("\xa0", " ").rstrip(" ")])

    def separate(self, margin: int) -> None:
        """Start a new line, preceded by at least ``margin`` blank lines."""
        if self._open_line:
            self.break_line()
        self._margin = max(self._margin, margin)

    def place(self, lines: Iterable[str]) -> None:
        """Append complete lines, applying any pending margin."""
        for line in lines:
            if self._lines and self._lines[-1]:
                self._lines += [""] * self._margin
            if line or self._lines:
                self._lines.append(line)
            self._margin = 0

    def finish(self) -> list[str]:
        """Flush the current line and return all lines, without trailing blank ones."""
        self.separate(0)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


class Cell(NamedTuple):
    """A rendered table cell."""

    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"


def render_table(rows: Sequence[Sequence[Cell]]) -> list[str]:
    """Render table rows as lines of text with aligned columns."""
    grid = _build_grid(rows)
    offsets = _compute_column_offsets(grid)
    lines = []
    for row in grid:
        height = max((len(cell.lines) for _, cell in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for column, cell in row:
            cell_width = offsets[column + cell.columns] - offsets[column] - _COLUMN_GAP
            for line_index, line in enumerate(cell.lines):
                text_width = _display_width(line)
                free_width = max(cell_width - text_width, 0)
                start = offsets[column] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.align, 0)
                padding = max(
                    start - line_widths[line_index],
                    _COLUMN_GAP if line_parts[line_index] else 0,
                )
                line_parts[line_index] += " " * padding, line
                line_widths[line_index] += padding + text_width
        lines += ["".join(line).rstrip(" ") for line in line_parts]
    return lines


def _build_grid(rows: Sequence[Sequence[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Assign each cell its starting column, skipping columns occupied by a rowspan from an earlier row."""
    grid, next_free_row = [], {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            grid[-1].append((column, cell))
            if cell.rows > 1:
                next_free_row |= dict.fromkeys(
                    range(column, column + cell.columns), row_index + cell.rows
                )
            column += cell.columns
    return grid


def _compute_column_offsets(grid: list[list[tuple[int, Cell]]]) -> list[int]:
    """Return each column's start offset. A cell that does not fit its colspan widens the last column it spans."""
    widths = defaultdict(int)
    for column, cell in sorted(
        (entry for row in grid for entry in row), key=lambda entry: entry[1].columns
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
            if cell.lines
            else 0
        )
        spanned = range(column, column + cell.columns)
        widths[spanned[-1]] += max(
            required_width - sum(widths[index] for index in spanned), 0
        )
    return [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0) + 1)),
    ]


def _display_width(line: str) -> int:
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
