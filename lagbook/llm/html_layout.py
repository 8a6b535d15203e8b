"""Fixed-width text layout for lines, boxes and tables.

A box stores only the positions of its parts. The text is assembled once, at the end, so it is not
copied at each level of nesting.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

CELL_WIDTH = 80
# Cap padding so that maliciously nested markup cannot make the output grow quadratically.
MAX_GAP = 1000

_COLUMN_GAP = 2
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


class Box(NamedTuple):
    """A rectangular region whose ``parts`` are strings or nested boxes at (row, column) offsets."""

    parts: list[tuple[int, int, "str | Box"]]
    height: int
    width: int

    def text(self) -> str:
        lines: list[list[str]] = [[] for _ in range(self.height)]
        last_starts = [0] * self.height
        stack = [(0, 0, self)]
        while stack:
            row, column, part = stack.pop()
            if isinstance(part, Box):
                stack += (
                    (row + y, column + x, child) for y, x, child in reversed(part.parts)
                )
                continue
            line = lines[row]
            gap = column - (last_starts[row] + _display_width(line[-1]) if line else 0)
            line += " " * min(gap, MAX_GAP), part
            last_starts[row] = column
        return "\n".join(map("".join, lines))


class Cell(NamedTuple):
    """A table cell spanning columns ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int
    box: Box


class _Line(NamedTuple):
    blanks_before: int
    indent: int
    marker: str
    content: list[str] | Box
    may_wrap: bool


class LineBuilder:
    """Accumulates lines of text, deferring breaks and spaces until visible content follows.

    Inside a table cell, blank lines are dropped and normal text is wrapped to ``CELL_WIDTH``.
    """

    def __init__(self, in_cell: bool = False):
        self._lines: list[_Line] = []
        self._in_cell = in_cell
        self._breaks = 0
        self._space = False
        self.indent, self.marker = 0, ""

    def end_block(self, breaks: int) -> None:
        if not self.marker:
            self._breaks = max(self._breaks, breaks)

    def end_line(self) -> None:
        self._breaks += 1

    def flow(self, text: str) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(stripped, self._in_cell)
            self._space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            if line:
                self._put(line, False)

    def put_box(self, box: Box) -> None:
        """Append a box as a separate block."""
        self.end_block(1)
        if box.height:
            self._start_line(box, False)
            self.end_block(1)

    def box(self) -> Box:
        """Return the accumulated content as a box. Width is computed only for table cells."""
        parts, row = [], 0
        for blank_lines, indent, marker, content, may_wrap in self._lines:
            row += blank_lines
            if marker:
                parts.append((row, indent - len(marker), marker))
            if isinstance(content, Box):
                parts.append((row, indent, content))
                row += content.height
                continue
            for text in (
                _wrap_text("".join(content)) if may_wrap else ["".join(content)]
            ):
                parts.append((row, indent, text))
                row += 1
        right_edges = (column + _display_width(part) for _, column, part in parts)
        return Box(parts, row, max(right_edges, default=0) if self._in_cell else 0)

    def _put(self, text: str, may_wrap: bool) -> None:
        if self._breaks or not self._lines:
            self._start_line([text], may_wrap)
        else:
            self._lines[-1].content.append(" " * self._space + text)
        self._space = False

    def _start_line(self, content: list[str] | Box, may_wrap: bool) -> None:
        blank_lines = (
            max(0, self._breaks - 1) if self._lines and not self._in_cell else 0
        )
        self._lines.append(
            _Line(blank_lines, self.indent, self.marker, content, may_wrap)
        )
        self._breaks, self.marker = 0, ""


def layout_table(rows: list[list[Cell]]) -> Box:
    """Lay out table rows in one box, placing each column as far left as preceding cells allow."""
    cells_by_stop = defaultdict(list)
    for cell in (cell for row in rows for cell in row):
        cells_by_stop.setdefault(cell.start, [])
        cells_by_stop[cell.stop].append(cell)
    offsets, left = {}, 0
    for column in sorted(cells_by_stop):
        min_offsets = (
            offsets[cell.start] + cell.box.width + _COLUMN_GAP
            for cell in cells_by_stop[column]
        )
        offsets[column] = left = max([left, *min_offsets])

    parts, top = [], 0
    for row in rows:
        parts += ((top, offsets[cell.start], cell.box) for cell in row)
        top += max((cell.box.height for cell in row), default=0)
    return Box(parts, top, max(0, left - _COLUMN_GAP))


def _display_width(part: str | Box) -> int:
    """Return the width of a box or string in monospace columns."""
    if isinstance(part, Box):
        return part.width
    if part.isascii():
        return len(part)
    spacing_chars = (c for c in part if unicodedata.category(c) not in ("Mn", "Cf"))
    return sum(
        2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in spacing_chars
    )


def _wrap_text(text: str) -> Iterator[str]:
    """Wrap text at spaces to ``CELL_WIDTH`` columns. Longer words are not split."""
    line, line_width = [], 0
    for word in text.split(" "):
        word_width = _display_width(word)
        if line and line_width + word_width > CELL_WIDTH:
            yield " ".join(line)
            line, line_width = [], 0
        line.append(word)
        line_width += word_width + 1
    yield " ".join(line)
