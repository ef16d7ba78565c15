"""Extract visible text from HTML pages while preserving its layout."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tunehouse.llm.documents import limit_arrow_batch_size, map_texts
from tunehouse.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    build_tree,
)

# Wider cells overflow their column, so that one long cell cannot add padding to every row.
MAX_COLUMN_WIDTH = 80

_BYTES_PER_BATCH = 4 << 20
_COLUMN_GAP = 2
_MAX_SPAN = 1000
_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# Default browser styles.
_LISTS = frozenset(("ul", "ol", "menu", "dir"))
_BLOCK_LAYOUT_TAGS = BLOCKS | TABLE_PARTS | {"option", "optgroup", "textarea"}
_MARGIN_TAGS = (
    HEADINGS | _LISTS | {"p", "blockquote", "dl", "figure", "hr", "pre", "table"}
)
_INDENTED = frozenset(("blockquote", "dd"))
_PREFORMATTED = frozenset(("pre", "listing", "xmp", "textarea"))
_PRESERVES_SPACES = frozenset(("pre", "pre-wrap", "break-spaces"))
_PRESERVES_LINE_BREAKS = _PRESERVES_SPACES | {"pre-line"}

# Maps the HTML type attribute to a list marker style.
_LIST_STYLES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
    **{
        name: name
        for name in ("none", "disc", "circle", "square", "lower-latin", "upper-latin")
    },
}
_ROMAN = dict(
    zip(
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
        "m cm d cd c xc l xl x ix v iv i".split(),
    )
)


def extract_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the visible text of each page.

    Block elements start new lines, and blank lines separate paragraphs, headings, lists and tables.
    List items get markers and are indented by depth, table cells are padded into columns, and
    preformatted text keeps its whitespace. Scripts, templates, closed dialogs and details are omitted,
    as is content hidden by the ``hidden`` attribute, an inline style or an embedded style sheet.
    Linked style sheets are not fetched, and text that is hidden only on some screens is kept.

    Null HTML yields null, and a page with no visible text yields an empty string. Malformed markup is repaired,
    never rejected. Each page is rendered independently and in full, so duplicates are kept and there is no shuffle.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [html and render(html) for html in batch.to_pylist()], pa.string()
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(
        output_col,
        map_texts(
            make_valid_utf8(pages[html_col]), render_batch, "string", _BYTES_PER_BATCH
        ),
    )


def render(html: str) -> str:
    """Render one HTML page as plain text."""
    tree = build_tree(
        html.replace("\r\n", "\n").replace("\0", "").removeprefix("\ufeff")
    )
    return "\n".join(_FlowLayout().lines_of(tree.children))


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str


class _ListMarkers:
    """Generates the bullets or numbers for one list."""

    def __init__(self, list_element: Element):
        self._style = _get_list_style(
            list_element, "decimal" if list_element.tag == "ol" else "disc"
        )
        self._step = -1 if "reversed" in list_element.attributes else 1
        default_start = (
            1
            if self._step > 0
            else sum(_get_tag(child) == "li" for child in list_element.children)
        )
        self._next = _parse_signed_int(
            list_element.attributes.get("start", ""), default_start
        )

    def of(self, item: Element) -> str:
        """Return the next item's marker, including its trailing space, and advance the counter."""
        number = _parse_signed_int(item.attributes.get("value", ""), self._next)
        style = _get_list_style(item, self._style)
        self._next = number + self._step
        if style == "decimal" or "-" in style:
            numeral = _format_numeral(number, style)
            return f"{numeral.upper() if style.startswith('upper') else numeral}. "
        return "" if style == "none" else "* "


class _FlowLayout:
    """Lays out one box as lines of text. Margins collapse between blocks and are dropped at the top and bottom."""

    def __init__(self, white_space: str = "normal", in_item: bool = False):
        self._white_space = white_space
        self._in_item = in_item
        self._lines: list[str] = []
        self._line: list[str] = []
        self._blank_line_due = False
        self._markers: _ListMarkers | None = None

    def lines_of(self, nodes: Iterable[Element | str]) -> list[str]:
        """Lay out ``nodes`` and return the rendered lines."""
        self._add(nodes)
        self._end_block(spaced=False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _add(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(node)
            elif node.tag == "br":
                self._end_line()
            else:
                self._add_element(node)

    def _add_text(self, text: str) -> None:
        if self._white_space in _PRESERVES_LINE_BREAKS:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._add_text(line)
                self._end_line()
        if self._white_space not in _PRESERVES_SPACES:
            text = (
                _WHITE_SPACE.sub(" ", text)
                if "  " in text or not text.isprintable()
                else text
            )
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _add_element(self, element: Element) -> None:
        tag, attributes, children = element.tag, element.attributes, element.children
        display = element.style.get("display")
        is_block = (
            not display.startswith(("inline", "contents"))
            if display
            else tag in _BLOCK_LAYOUT_TAGS
        )
        has_margin = tag in _MARGIN_TAGS and not (tag in _LISTS and self._in_item)
        saved_state = self._white_space, self._markers
        self._white_space = element.style.get(
            "white-space", "pre" if tag in _PREFORMATTED else self._white_space
        )
        if tag in _LISTS:
            self._markers = _ListMarkers(element)
        if tag == "details" and "open" not in attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]

        if is_block:
            self._end_block(has_margin)
        if tag == "table":
            self._add_table(element)
        elif tag == "li" and is_block:
            marker = (self._markers or _ListMarkers(element)).of(element)
            self._add_box(
                _FlowLayout(self._white_space, in_item=True).lines_of(children), marker
            )
        elif tag in _INDENTED or tag in _PREFORMATTED:
            self._add_box(
                _FlowLayout(self._white_space).lines_of(children),
                "  " if tag in _INDENTED else "",
            )
        elif tag in _BLOCK_LAYOUT_TAGS and not is_block:
            # Block elements displayed inline are separated by margins; represent these as spaces.
            self._add([" ", *children, " "])
        else:
            self._add(children)
        if is_block:
            self._end_block(has_margin)
        self._white_space = saved_state[0]
        if tag in _LISTS:
            self._markers = saved_state[1]

    def _add_table(self, table: Element) -> None:
        """Render a table, placing its caption and any other non-cell content above the grid."""
        non_cell_nodes: list[Element | str] = []
        rows = list(_rows(table, non_cell_nodes))
        self._add(non_cell_nodes)
        self._add_box(
            list(_render_grid_lines(_place_cells(rows, self._white_space))), ""
        )

    def _add_box(self, lines: list[str], marker: str) -> None:
        self._end_block(spaced=False)
        for line_index, line in enumerate(lines):
            self._line = [" " * len(marker) if line_index else marker, line]
            self._end_line()

    def _end_block(self, spaced: bool) -> None:
        if self._line:
            self._end_line()
        self._blank_line_due |= spaced

    def _end_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip(" ")
        if self._blank_line_due and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._line, self._blank_line_due = [], False


def _get_list_style(element: Element, default: str) -> str:
    css_styles = [
        token
        for token in element.style.get("list-style", "").split()
        if token in _LIST_STYLES.values()
    ]
    return (
        css_styles[0]
        if css_styles
        else _LIST_STYLES.get(element.attributes.get("type"), default)
    )


def _format_numeral(number: int, style: str) -> str:
    """Format a number as a lowercase Roman or alphabetic numeral, using digits for other styles or out-of-range values."""
    letters = ""
    if style.endswith("roman") and 0 < number < 4000:
        for value, symbol in _ROMAN.items():
            count, number = divmod(number, value)
            letters += symbol * count
    elif style.endswith(("alpha", "latin")):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            letters = ascii_lowercase[letter_index] + letters
    return letters or str(number)


def _rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield each row's cells, header first and footer last, appending other content to ``non_cell_nodes``."""
    nodes = sorted(
        parent.children,
        key=lambda node: {"thead": -1, "tfoot": 1}.get(_get_tag(node), 0),
    )
    for node in nodes:
        if _get_tag(node) in ROW_GROUPS:
            yield from _rows(node, non_cell_nodes)
        elif _get_tag(node) == "tr":
            non_cell_nodes.extend(
                child for child in node.children if _get_tag(child) not in CELLS
            )
            yield [child for child in node.children if _get_tag(child) in CELLS]
        else:
            non_cell_nodes.append(node)


def _place_cells(rows: list[list[Element]], white_space: str) -> list[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    grid, next_free_row = [], defaultdict(int)
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while next_free_row[column] > row_index:
                column += 1
            colspan = min(_number(cell.attributes.get("colspan"), 1) or 1, _MAX_SPAN)
            rowspan = _number(cell.attributes.get("rowspan"), 1) or len(rows)
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), row_index + rowspan)
            )
            align = (
                cell.style.get("text-align")
                or cell.attributes.get("align", "left").lower()
            )
            cells.append(
                _Cell(
                    column,
                    colspan,
                    _FlowLayout(white_space).lines_of(cell.children),
                    align,
                )
            )
            column += colspan
        grid.append([cell for cell in cells if cell.lines])
    return grid


def _render_grid_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[cell.column + cell.span - 1] += max(
            required_width - sum(widths[cell.column : cell.column + cell.span]), 0
        )
    offsets = list(accumulate(widths, initial=0))

    for row in rows:
        lines = defaultdict(list)
        line_widths = defaultdict(int)
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                free_width = max(
                    offsets[cell.column + cell.span]
                    - offsets[cell.column]
                    - _COLUMN_GAP
                    - _display_width(text),
                    0,
                )
                start = offsets[cell.column] + {
                    "right": free_width,
                    "center": free_width // 2,
                }.get(cell.align, 0)
                padding = max(
                    start - line_widths[line_index],
                    _COLUMN_GAP if line_widths[line_index] else 0,
                )
                lines[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
        yield from map("".join, lines.values())


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


def _number(text: str | None, default: int) -> int:
    return int(text) if text and text.isdecimal() and len(text) < 10 else default


def _parse_signed_int(text: str, default: int) -> int:
    return (
        -_number(text[1:], -default) if text.startswith("-") else _number(text, default)
    )


def _get_tag(node: Element | str) -> str:
    return node.tag if isinstance(node, Element) else ""
