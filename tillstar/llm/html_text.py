"""Extract visible text from HTML pages, approximating browser layout."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import with_computed_columns
from tillstar.llm.html_layout import Canvas, Cell, render_table
from tillstar.llm.html_style import (
    HIDDEN_STYLE_VALUES,
    Style,
    apply_style_sheets,
    parse_declarations,
)
from tillstar.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    build_tree,
)

# Default browser rendering rules.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_LINE_BREAKING_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_MARGIN_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = frozenset("blockquote dd".split())
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
# Inherited properties that affect text. ``in-list`` is not a CSS property, but is inherited the same way.
_INHERITED_PROPERTIES = ("in-list", "visibility", "white-space")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_MAX_CELL_SPAN = 1000


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of ``html``, including menus and footers.

    Block elements start new lines, and paragraphs, headings, lists and tables are surrounded by blank lines. List
    items are indented and bulleted or numbered, table cells are aligned in columns, and preformatted text keeps its
    whitespace. The output excludes the head, scripts, comments, closed dialogs and details, and anything hidden by
    the ``hidden`` attribute, an inline style or a simple embedded CSS rule. External style sheets are not fetched.

    Null HTML yields null, and a page with no visible text yields an empty string. Malformed, very long and deeply
    nested pages are processed in full. Rows are rendered independently, so duplicate rows get the same result and
    empty input yields empty output. An existing ``text`` column is overwritten.
    """

    def render_batch(html_batch: pa.Array) -> tuple:
        encoded = html_batch.cast(pa.large_binary()).to_pylist()
        return (
            [
                (
                    None
                    if html is None
                    else extract_visible_text(html.decode(errors="replace"))
                )
                for html in encoded
            ],
        )

    return with_computed_columns(pages, F.col("html"), render_batch, "text string")


def extract_visible_text(html: str) -> str:
    """Return the visible text of a single HTML page."""
    tree = build_tree(html)
    apply_style_sheets(tree)
    return "\n".join(_lines(tree, {}))


def _lines(element: Element, style: Style) -> list[str]:
    canvas = Canvas()
    _render_children(element, style, canvas)
    return canvas.finish()


def _get_rendered_children(
    element: Element, style: Style
) -> list[tuple[Element | str, Style]]:
    """Return a (child, computed style) pair for each child that participates in layout."""
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    is_text_visible = (
        not is_collapsed
        and style.get("visibility") not in HIDDEN_STYLE_VALUES["visibility"]
    )
    inherited_style = {
        name: style[name] for name in _INHERITED_PROPERTIES if name in style
    }
    if element.tag in LISTS:
        inherited_style["in-list"] = element.tag
    rendered_children = []
    for child in element.children:
        if isinstance(child, str):
            rendered_children += [(child, style)] * is_text_visible
        elif child.tag not in _NON_RENDERED_TAGS and (
            not is_collapsed or child.tag == "summary"
        ):
            child_style = inherited_style | _get_element_style(child)
            rendered_children += [(child, child_style)] * (
                child_style.get("display") != "none"
            )
    return rendered_children


def _get_element_style(element: Element) -> Style:
    tag, attributes, _ = element
    style = {"display": "block"} if tag in _LINE_BREAKING_TAGS else {}
    if tag in PREFORMATTED:
        style["white-space"] = "pre"
    if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
        style["display"] = "none"
    if "align" in attributes:
        style["text-align"] = attributes["align"].lower()
    return (
        style | parse_declarations(attributes["style"])
        if "style" in attributes
        else style
    )


def _render_children(element: Element, style: Style, canvas: Canvas) -> None:
    item_number = _parse_int_attribute(element, "start", 1)
    for child, child_style in _get_rendered_children(element, style):
        marker = "* "
        if element.tag == "ol" and not isinstance(child, str) and child.tag == "li":
            item_number = _parse_int_attribute(child, "value", item_number)
            marker = f"{item_number}. "
            item_number = item_number + 1
        _render_node(child, child_style, canvas, marker)


def _render_node(
    node: Element | str, style: Style, canvas: Canvas, marker: str = "* "
) -> None:
    if isinstance(node, str):
        canvas.write(node, style.get("white-space", "").startswith("pre"))
    elif node.tag == "br":
        canvas.break_line()
    elif node.tag != "table" and style.get("display") not in _BLOCK_DISPLAYS:
        _render_children(node, style, canvas)
    else:
        margin = int(
            node.tag in _MARGIN_TAGS and not (node.tag in LISTS and "in-list" in style)
        )
        canvas.separate(margin)
        if node.tag == "table":
            rows = _rows(node, style, canvas)
            canvas.separate(0)
            canvas.place(render_table(rows))
        elif node.tag == "li" or node.tag in _INDENTED_TAGS:
            canvas.place(
                _apply_hanging_indent(
                    _lines(node, style), marker if node.tag == "li" else "  "
                )
            )
        else:
            _render_children(node, style, canvas)
        canvas.separate(margin)


def _apply_hanging_indent(lines: list[str], marker: str) -> list[str]:
    return [
        (" " * len(marker) if index else marker) + line if line else ""
        for index, line in enumerate(lines)
    ]


def _rows(element: Element, style: Style, canvas: Canvas) -> list[list[Cell]]:
    """Collect the table rows in ``element``. Captions and other content outside cells are rendered above the rows."""
    cells, rows = [], []
    for child, child_style in _get_rendered_children(element, style):
        tag = "" if isinstance(child, str) else child.tag
        if tag in CELLS:
            spans = (
                min(max(_parse_int_attribute(child, name, 1), 1), _MAX_CELL_SPAN)
                for name in ("colspan", "rowspan")
            )
            cells.append(
                Cell(
                    _lines(child, child_style),
                    *spans,
                    child_style.get("text-align", "left"),
                )
            )
        elif tag in ROW_GROUPS or tag in ("form", "tr"):
            rows += _rows(child, child_style, canvas)
        else:
            _render_node(child, child_style, canvas)
    return [cells, *rows] if cells or element.tag == "tr" else rows


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and _NUMBER.match(
        element.attributes[attribute]
    )
    return int(match[1]) if match else default
