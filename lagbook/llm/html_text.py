"""Extract visible text from HTML, with a layout similar to a text browser's."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from lagbook.llm.html_layout import Cell, LineBuilder, layout_table
from lagbook.llm.html_styles import Styles, AncestorContext
from lagbook.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    parse_html,
)
from lagbook.llm.texts import map_text

# Elements whose content is not rendered by a browser with scripts and media enabled.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas colgroup datalist defs desc iframe metadata noembed noframes noscript rp script"
    " style template title video".split()
)
_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"caption", "option", "textarea"}
_INDENTS = {"blockquote": 2, "dd": 2}
# The HTML standard clamps colspan to this value.
_MAX_COLSPAN = 1000

# Roman numerals in descending order of value.
_ROMAN_NUMERALS = dict(
    M=1000, CM=900, D=500, CD=400, C=100, XC=90, L=50, XL=40, X=10, IX=9, V=5, IV=4, I=1
)


class _ListCounter:
    """Numbers ordered list items, ascending or descending, in digits, letters or Roman numerals."""

    def __init__(self, element: Element):
        self._type = element.attributes.get("type", "1")
        self._step = -1 if "reversed" in element.attributes else 1
        item_count = sum(_get_tag(child) == "li" for child in element.children)
        self._next = _get_int_attribute(
            element, "start", item_count if self._step < 0 else 1
        )

    def label(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._next)
        self._next, label = number + self._step, ""
        if self._type in ("a", "A"):
            while number > 0:
                number, letter = divmod(number - 1, 26)
                label = chr(ord("A") + letter) + label
        elif self._type in ("i", "I") and 0 < number < 4000:
            for numeral, value in _ROMAN_NUMERALS.items():
                count, number = divmod(number, value)
                label += numeral * count
        return (label.lower() if self._type.islower() else label) or str(number)


class _RenderContext(NamedTuple):
    """Inherited rendering state: output builder, text style, list state and ancestor context."""

    lines: LineBuilder
    visible: bool = True
    verbatim: bool = False
    in_list: bool = False
    has_markers: bool = True
    numbers: _ListCounter | None = None
    around: AncestorContext = AncestorContext()


# To avoid recursion, render methods yield each child and resume once it has been rendered.
_RenderSteps = Iterator[tuple[Element | str, _RenderContext]]


class _Renderer:
    def __init__(self, style_sheets: list[Element]):
        self._styles = Styles(style_sheets)

    def render(self, root: Element) -> str:
        builder = LineBuilder()
        stack = [self._element(root, _RenderContext(builder))]
        while stack:
            node, context = next(stack[-1], (None, None))
            if node is None:
                stack.pop()
            elif not isinstance(node, str):
                stack.append(self._element(node, context))
            elif context.visible:
                (context.lines.verbatim if context.verbatim else context.lines.flow)(
                    node
                )
        return builder.box().text().replace("\xa0", " ").replace("\xad", "")

    def _enter(
        self, element: Element, context: _RenderContext
    ) -> tuple[_RenderContext | None, str]:
        """Return an element's render context (``None`` if not displayed) and its display type."""
        style, ancestor_context = self._styles.of(element, context.around)
        if ancestor_context is not context.around:
            context = context._replace(around=ancestor_context)
        if element.tag in ("html", "body"):
            # Always render these: pages hide them only until their scripts have loaded.
            return context, "block"
        attributes = element.attributes
        if "hidden" in attributes or (
            element.tag == "dialog" and "open" not in attributes
        ):
            style.setdefault("display", "none")
        if element.tag in _NON_RENDERED_TAGS or style.get("display") == "none":
            return None, "none"
        if "list-style" in style or element.tag in LISTS:
            context = context._replace(has_markers=style.get("list-style") != "none")
        if "visibility" in style:
            context = context._replace(
                visible=style["visibility"] not in ("hidden", "collapse")
            )
        if "white-space" in style or element.tag in ("pre", "textarea", "xmp"):
            context = context._replace(
                verbatim=style.get("white-space", "pre").startswith("pre")
            )
        return context, style.get(
            "display", "block" if element.tag in _LINE_BREAKING_TAGS else "inline"
        )

    def _element(
        self, element: Element, parent_context: _RenderContext
    ) -> _RenderSteps:
        context, display = self._enter(element, parent_context)
        if context is None:
            return
        tag, builder, children = element.tag, context.lines, element.children
        is_spaced = tag in SPACED_BLOCKS and not (tag in LISTS and context.in_list)
        breaks = 0 if display.startswith(("inline", "contents")) else 1 + is_spaced
        builder.end_block(breaks)
        saved_indent = builder.indent
        if tag == "br":
            builder.end_line()
        elif tag in LISTS:
            counter = _ListCounter(element) if tag == "ol" else None
            context = context._replace(in_list=True, numbers=counter)
        elif tag == "li" and breaks and context.has_markers:
            marker = f"{context.numbers.label(element)}. " if context.numbers else "- "
            builder.marker += marker
            builder.indent += len(marker)
        elif tag in _INDENTS:
            builder.indent += _INDENTS[tag]
        elif tag == "details" and "open" not in element.attributes:
            children = [child for child in children if _get_tag(child) == "summary"][:1]

        if tag == "table":
            yield from self._table(element, context)
        else:
            yield from ((child, context) for child in children)
        builder.indent = saved_indent
        if tag == "li":
            builder.marker = ""
        builder.end_block(breaks)

    def _table(self, table: Element, context: _RenderContext) -> _RenderSteps:
        """Set each cell apart and then the grid. Captions and stray content come before it."""
        rows: list[list[Cell]] = []
        # Maps each column covered by a rowspan to the spanning cell's exclusive end (row, column).
        rowspan_ends: dict[int, tuple[int, int]] = {}
        column = 0
        for node, node_context in self._table_parts(table, context):
            if _get_tag(node) == "tr":
                rows.append([])
                column = 0
            elif _get_tag(node) not in CELLS:
                yield node, node_context
            elif self._enter(node, node_context)[0]:
                cell_builder = LineBuilder(in_cell=True)
                yield node, node_context._replace(lines=cell_builder)
                while column in rowspan_ends and rowspan_ends[column][0] > len(rows):
                    column = rowspan_ends[column][1]
                stop = column + min(
                    max(1, _get_int_attribute(node, "colspan", 1)), _MAX_COLSPAN
                )
                if (rowspan := _get_int_attribute(node, "rowspan", 1)) > 1:
                    rowspan_ends |= dict.fromkeys(
                        range(column, stop), (len(rows) + rowspan, stop)
                    )
                rows[-1].append(Cell(column, stop, cell_builder.box()))
                column = stop
        context.lines.put_box(layout_table(rows))

    def _table_parts(self, parent: Element, context: _RenderContext) -> _RenderSteps:
        """Yield each displayed table row followed by its children, flattening row groups."""
        for child in parent.children:
            if _get_tag(child) != "tr" and _get_tag(child) not in ROW_GROUPS:
                yield child, context
            elif child_context := self._enter(child, context)[0]:
                if child.tag == "tr":
                    yield child, child_context
                yield from self._table_parts(child, child_context)


def _get_tag(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def render_html(html: str) -> str:
    """Render a page's visible content as plain text.

    Blocks start a new line, and blank lines surround paragraphs, headings, lists and tables. List
    items get a dash or number and a hanging indent. Table cells are aligned in columns and wrapped
    if long. Scripts, metadata, comments and content hidden by attributes or CSS are omitted.
    """
    root, style_sheets = parse_html(html)
    return _Renderer(style_sheets).render(root)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the visible text of each row's full ``html``.

    Null or empty HTML yields an empty string, and malformed markup is repaired at any depth. Rows
    are processed independently, without a shuffle: duplicates are kept and empty input stays empty.
    """
    return pages.withColumn("text", map_text(render_html, "string", "html"))
