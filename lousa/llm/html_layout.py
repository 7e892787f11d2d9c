"""Render the visible content of an HTML tree as plain text, laid out as in a text browser."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from lousa.llm.html_lists import Numbering
from lousa.llm.html_style import Styles
from lousa.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    tag_set,
)

# Element defaults from a browser's user-agent stylesheet.
_INVISIBLE_TAGS = tag_set(
    """audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template
    title video"""
)
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | tag_set("legend optgroup option")
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p plaintext pre table xmp")
)
_INDENTED_TAGS = tag_set("blockquote dd")
_PREFORMATTED_TAGS = tag_set("listing plaintext pre textarea xmp")

_INDENT = "  "
_BULLET = "* "
_CELL_GAP = 2
# These limits cap the whitespace a malicious page can generate. Exceeding them never drops text.
_MAX_INDENT = 80
_MAX_COLUMN_WIDTH = 120
_MAX_TABLE_WIDTH = 1000
_MAX_SPAN = 1000
_MAX_TABLE_DEPTH = 8

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


class _Context(NamedTuple):
    """Inherited rendering state. ``numbering`` is set when the enclosing list is ordered."""

    styles: Styles
    indent: str = ""
    is_visible: bool = True
    is_preformatted: bool = False
    is_in_list: bool = False
    numbering: Numbering | None = None
    table_depth: int = 0


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


class _Canvas:
    """Output buffer that defers line breaks, spaces and bullets until text follows them."""

    def __init__(self):
        self._parts: list[str] = []
        self._n_breaks = 0
        self._has_space = False
        self.bullet = ""

    def end_line(self, n_breaks: int) -> None:
        """Ensure at least ``n_breaks`` line breaks before the next text, collapsing margins."""
        self._n_breaks = max(self._n_breaks, n_breaks)

    def add_break(self) -> None:
        """Add one more line break before the next text."""
        self._n_breaks += 1

    def write(self, text: str, context: _Context) -> None:
        """Append text, collapsing each run of whitespace to one space unless it is preformatted."""
        if context.is_preformatted:
            for line_index, line in enumerate(text.split("\n")):
                self._n_breaks += line_index > 0
                self.put(line, context.indent)
        else:
            text = _WHITE_SPACE.sub(" ", text)
            self._has_space |= text.startswith(" ")
            self.put(text.strip(" "), context.indent)
            self._has_space |= text.endswith(" ")

    def put(self, text: str, indent: str) -> None:
        """Append single-line text verbatim."""
        if not text:
            return
        if self._n_breaks or not self._parts:
            margin = self.bullet.rjust(len(indent))
            self._parts.append(
                "\n" * self._n_breaks + margin if self._parts else margin
            )
        elif self._has_space:
            self._parts.append(" ")
        self._parts.append(text)
        self._n_breaks, self._has_space, self.bullet = 0, False, ""

    def text(self) -> str:
        """Return the text written so far."""
        return "".join(self._parts)


# A render task yields a subtask for each child node, which must finish before the task resumes.
_RenderTask = Iterator["_Drawing"]


def render(root: Element) -> str:
    """Return the visible text of a tree. Traversal is iterative, so any depth is supported."""
    canvas = _Canvas()
    # Ignore styles on the root: pages that hide it do so only until a script has run.
    context = _Context(Styles(root))
    stack = [(_render_node(child, canvas, context) for child in root.children)]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return (
        canvas.text().replace("\N{NO-BREAK SPACE}", " ").replace("\N{SOFT HYPHEN}", "")
    )


def _render_node(
    node: Element | str, canvas: _Canvas, parent_context: _Context
) -> _RenderTask:
    if isinstance(node, str):
        if parent_context.is_visible:
            canvas.write(node, parent_context)
        return
    tag, attributes, children = node
    n_breaks, context = _resolve_style(node, parent_context)
    if context is None:
        return
    canvas.end_line(n_breaks)
    if tag == "br":
        canvas.add_break()
    elif tag in LIST_TAGS:
        numbering = _init_numbering(node, context) if tag == "ol" else None
        context = context._replace(is_in_list=True, numbering=numbering)
    elif tag == "li":
        bullet = _next_bullet(attributes, context.numbering)
        canvas.bullet = (canvas.bullet + bullet)[-_MAX_INDENT:]
        context = _add_indent(context, " " * len(bullet))
    elif tag in _INDENTED_TAGS:
        context = _add_indent(context, _INDENT)
    elif tag == "details" and "open" not in attributes:
        children = [child for child in children if _get_tag(child) == "summary"]
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]

    if tag == "table" and context.table_depth < _MAX_TABLE_DEPTH:
        yield _render_table(node, canvas, context)
    else:
        for child in children:
            yield _render_node(child, canvas, context)
    if tag == "li":
        canvas.bullet = ""
    canvas.end_line(n_breaks)


def _resolve_style(element: Element, context: _Context) -> tuple[int, _Context | None]:
    """Return the number of line breaks around an element and its context (None if not displayed)."""
    tag, attributes, _ = element
    is_nested_list = tag in LIST_TAGS and context.is_in_list
    n_breaks = (tag in _LINE_BREAK_TAGS) + (
        tag in _BLANK_LINE_TAGS and not is_nested_list
    )
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    ):
        return 0, None
    if tag in _PREFORMATTED_TAGS:
        context = context._replace(is_preformatted=True)
    if not (style := context.styles.of(element)):
        return n_breaks, context
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(
            is_preformatted=style["white-space"].startswith("pre")
        )
    if "display" in style:
        n_breaks = (
            0
            if style["display"].startswith(("inline", "contents"))
            else max(n_breaks, 1)
        )
    return n_breaks, None if style.get("display") == "none" else context


def _render_table(table: Element, canvas: _Canvas, context: _Context) -> _RenderTask:
    """Render a table using one canvas per cell. Content outside cells is emitted before the table."""
    rows: list[list[_Cell]] = []
    # Maps the start column of an earlier cell to its last row and exclusive end column.
    spans: dict[int, tuple[int, int]] = {}

    def collect_cells(parent: Element, parent_context: _Context) -> _RenderTask:
        for child in parent.children:
            tag = _get_tag(child)
            if tag != "tr" and tag not in CELL_TAGS and tag not in ROW_GROUP_TAGS:
                yield _render_node(child, canvas, parent_context)
            elif (child_context := _resolve_style(child, parent_context)[1]) is None:
                continue
            elif tag in CELL_TAGS:
                cell_canvas = _Canvas()
                yield _render_node(
                    child,
                    cell_canvas,
                    child_context._replace(
                        indent="", table_depth=child_context.table_depth + 1
                    ),
                )
                add_cell(child.attributes, cell_canvas.text().expandtabs().split("\n"))
            else:
                if tag == "tr":
                    rows.append([])
                yield collect_cells(child, child_context)

    def add_cell(attributes: dict[str, str], lines: list[str]) -> None:
        column = rows[-1][-1].end_column if rows[-1] else 0
        while column in spans and spans[column][0] >= len(rows):
            column = spans[column][1]
        n_rows, n_columns = (
            min(max(_get_int_attribute(attributes, name, 1), 1), _MAX_SPAN)
            for name in ("rowspan", "colspan")
        )
        spans[column] = len(rows) + n_rows - 1, column + n_columns
        rows[-1].append(_Cell(column, column + n_columns, lines))

    yield collect_cells(table, context)
    for line in _align_columns(rows):
        canvas.end_line(1)
        canvas.put(line, context.indent)
        canvas.add_break()


def _align_columns(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padding cells so that each column is left-aligned."""
    widths: dict[tuple[int, int], int] = {}
    for row in rows:
        for start, end, lines in row:
            width = min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH)
            widths[end, start] = max(
                width and width + _CELL_GAP, widths.get((end, start), 0)
            )
    offsets, max_offset = {0: 0}, 0
    for (end, start), width in sorted(widths.items()):
        max_offset = offsets[end] = min(
            max(max_offset, offsets[start] + width), _MAX_TABLE_WIDTH
        )

    for row in rows:
        cells = [cell for cell in row if any(cell.lines)]
        for line_index in count():
            if not (cells := [cell for cell in cells if line_index < len(cell.lines)]):
                break
            parts, width = [], 0
            for start, _, lines in cells:
                if text := lines[line_index]:
                    padding = max(offsets[start] - width, _CELL_GAP if parts else 0)
                    parts.append(" " * padding + text)
                    width += padding + _display_width(text)
            yield "".join(parts)


def _display_width(text: str) -> int:
    """Return the terminal width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    n_wide = sum(unicodedata.east_asian_width(character) in "WF" for character in text)
    return (
        len(text)
        + n_wide
        - sum(unicodedata.combining(character) > 0 for character in text)
    )


def _init_numbering(ordered_list: Element, context: _Context) -> Numbering:
    """Create a list's counter. Reversed lists count down, by default from their displayed item count."""
    _, attributes, children = ordered_list
    default_start, step = 1, 1
    if "reversed" in attributes:
        items = (child for child in children if _get_tag(child) == "li")
        default_start = sum(
            _resolve_style(item, context)[1] is not None for item in items
        )
        step = -1
    return Numbering(
        _get_int_attribute(attributes, "start", default_start),
        step,
        attributes.get("type", ""),
    )


def _next_bullet(attributes: dict[str, str], numbering: Numbering | None) -> str:
    if numbering is None:
        return _BULLET
    return (
        numbering.mark(_get_int_attribute(attributes, "value", numbering.next_number))
        + ". "
    )


def _add_indent(context: _Context, indent: str) -> _Context:
    return context._replace(indent=(context.indent + indent)[:_MAX_INDENT])


def _get_int_attribute(attributes: dict[str, str], name: str, default: int) -> int:
    match = _NUMBER.match(attributes.get(name, ""))
    return int(match[1]) if match else default


def _get_tag(node: Element | str) -> str | None:
    return None if isinstance(node, str) else node.tag
