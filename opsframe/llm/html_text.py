"""Visible text of web pages, laid out as a text browser would: blocks, lists, preformatted parts and aligned tables.

A small tree builder follows the rules that matter for text: elements that close themselves when others open
(``<p>``, ``<li>``, table parts, ``<option>``), void elements, raw-text elements, and end tags without a start.
Elements that are never shown, or hidden by attribute or inline style, are left out with all they contain.

Null and empty pages have an empty text. Broken markup never fails: what cannot be a tag is text. Nesting beyond
``DEPTH`` levels is kept flat. Rows may repeat, and all other columns are passed through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from opsframe.llm.words import slices

DEPTH = 200

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
NEVER_SHOWN = frozenset("head script style template noscript title iframe object datalist noembed noframes audio video canvas".split())
# Drawings and formulas are shown, but for their descriptions and the parts that are only drawn where others refer to them.
FOREIGN = frozenset(("svg", "math"))
FOREIGN_UNSEEN = frozenset("title desc defs metadata symbol clippath mask pattern marker annotation annotation-xml".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
LISTS = frozenset(("ol", "ul", "menu"))

# A start tag closes these open elements, unless an element of the second set lies between.
_TABLE_PARTS = frozenset(("tr", "td", "th", "thead", "tbody", "tfoot", "caption"))
CLOSES = {
    "li": (frozenset(("li",)), LISTS),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (frozenset(("td", "th")), frozenset(("table", "tr"))),
    "th": (frozenset(("td", "th")), frozenset(("table", "tr"))),
    "tr": (frozenset(("tr", "td", "th", "caption")), frozenset(("table",))),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_TABLE_PARTS, frozenset(("table",)))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
}
_CELLS = frozenset(("td", "th", "caption"))
# Inside these, only parts of the table have a place of their own.
_GRID = frozenset(("table", "thead", "tbody", "tfoot", "tr"))
_P_CLOSERS = BLOCKS - {"html", "body", "dd", "dt", "li", "legend", "summary"} | {"li", "dd", "dt"}
_P_BOUNDS = frozenset(("td", "th", "caption", "button", "object", "table"))

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_UNENDED = re.compile("<[!?]")
_SPACE = re.compile(r"[ \t\r\n\f]+")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}


class Element:
    __slots__ = ("attributes", "children", "name", "shown", "start")

    def __init__(self, name: str, shown: bool = True, start: int = 1, attributes: dict[str, str] | None = None):
        self.name, self.shown, self.start, self.attributes, self.children = name, shown, start, attributes or {}, []


def _attributes(source: str) -> dict[str, str]:
    """Names and values of a tag's attributes; of repeated names, the first counts."""
    found = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _hides(attributes: dict[str, str]) -> bool:
    """Whether an element is hidden; a ``display`` in its style overrules the attribute ``hidden``."""
    style: dict[str, tuple[bool, str]] = {}
    for declaration in _CSS_COMMENT.sub("", attributes.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, mark, _ = value.partition("!")
        if bool(mark) >= style.get(name.strip(), (False,))[0]:
            style[name.strip()] = bool(mark), value.strip()
    display, visibility = (style.get(name, (False, ""))[1] for name in ("display", "visibility"))
    return display == "none" or visibility in ("hidden", "collapse") or (not display and "hidden" in attributes)


def build_tree(html: str) -> Element:
    """The elements and texts of a page, with omitted end tags put in."""
    root = Element("#page")
    open_ = [root]

    def close(names: frozenset, bounds: frozenset) -> None:
        for at in range(len(open_) - 1, 0, -1):
            if open_[at].name in names:
                del open_[at:]
                # a new row also ends the cell around an ended one, so look once more
                return close(names, bounds) if len(names) > 1 else None
            if open_[at].name in bounds:
                return None
        return None

    # Behind the last ">" no tag can end, so none is looked for there.
    at, last = 0, html.rfind(">") + 1
    while found := _TAG.search(html, at, last):
        if found.start() > at:
            open_[-1].children.append(html[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(html)  # a comment without an end hides the rest
            continue
        if found[1]:
            # An end tag in a cell does not end what the table stands in.
            bounds = () if name == "table" else ("table",) if name in _TABLE_PARTS else _CELLS | {"table"}
            at_end = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name or open_[i].name in bounds), 0)
            if at_end and open_[at_end].name == name:
                del open_[at_end:]
            elif name == "p":
                open_[-1].children.append(Element("p"))
            continue
        if name in _P_CLOSERS:
            close(frozenset(("p",)), _P_BOUNDS)
        if name in CLOSES:
            close(*CLOSES[name])
        if name in _TABLE_PARTS:
            # what stands open between the parts of a table ends where the next part begins
            part = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name in _GRID or open_[i].name in _CELLS), 0)
            if part and open_[part].name in _GRID:
                del open_[part + 1 :]
        attributes = _attributes(found[3]) if found[3] and (name in ("ol", "select", "option") or _MAY_HIDE.search(found[3])) else {}
        start = re.match(r"\s*(-?\d{1,9})", attributes.get("start", ""))
        closed = found[3].endswith("/")
        foreign = (closed or name in FOREIGN_UNSEEN) and any(x.name in FOREIGN for x in open_) or closed and name in FOREIGN
        shown = name not in NEVER_SHOWN and not (foreign and name in FOREIGN_UNSEEN) and not (attributes and _hides(attributes))
        element = Element(name, shown, int(start[1]) if start else 1, attributes)
        open_[-1].children.append(element)
        if closed and foreign:
            continue
        if name in RAW:
            end = _RAW_END[name].search(html, at)
            element.children.append(html[at : end.start() if end else len(html)])
            at = end.start() if end else len(html)
            open_.append(element)
        elif name not in VOID and len(open_) < DEPTH and not (name == "form" and open_[-1].name in _GRID):
            open_.append(element)
    if at < len(html):
        open_[-1].children.append(_UNENDED.split(html[at:], maxsplit=1)[0])
    return root


class _Page:
    """Lines of text, with the breaks between blocks worked out."""

    def __init__(self, item: bool) -> None:
        self.item = item  # lists follow the text of a list item without a blank line
        self.lines: list[str] = []
        self.line: list[str] = []

    def text(self, value: str) -> None:
        value = _SPACE.sub(" ", unescape(value))
        if not self.line or self.line[-1].endswith(" "):
            value = value.removeprefix(" ")
        if value:
            self.line.append(value)

    def end_line(self, always: bool = False) -> None:
        value = "".join(self.line).rstrip(" ")
        if value or always:
            self.lines.append(value)
        self.line = []

    def end_block(self, spaced: bool) -> None:
        self.end_line()
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(2 if east_asian_width(c) in "WF" else 1 for c in text)


def _render(children: list, page: _Page) -> None:
    for child in children:
        if isinstance(child, str):
            page.text(child)
            continue
        name = child.name
        if not child.shown:
            continue
        if name == "br":
            page.end_line(always=True)
        elif name == "hr":
            page.end_block(True)
            page.lines += ["---", ""]
        elif name == "img":
            continue
        elif name == "select":
            for option in _options(child):
                page.text(" ")
                _render(option.children, page)
                page.text(" ")
        elif name == "text":  # a label in a drawing
            page.text(" ")
            _render(child.children, page)
            page.text(" ")
        elif name in ("pre", "textarea"):
            page.end_block(True)
            page.lines += unescape(_plain(child)).removeprefix("\n").rstrip("\n").split("\n")
            page.end_block(True)
        elif name == "table":
            page.end_block(True)
            page.lines += _table(child)
            page.end_block(True)
        elif name in LISTS:
            page.end_block(not page.item)
            _list(child, page)
            page.end_block(not page.item)
        elif name in BLOCKS:
            page.end_block(name in SPACED)
            if name == "blockquote":
                page.lines += [f"> {line}".rstrip() for line in _lines(child.children)]
            else:
                _render(child.children, page)
            page.end_block(name in SPACED)
        else:
            _render(child.children, page)


def _lines(children: list, item: bool = False) -> list[str]:
    page = _Page(item)
    _render(children, page)
    return page.finish()


def _options(select: Element) -> list[Element]:
    """The options that are seen: all of a list box, and the chosen one of a drop-down list, which is the first unless marked."""
    options, groups = [], [select]
    while groups:
        group = groups.pop()
        if isinstance(group, Element) and group.shown:
            if group.name == "option":
                options.append(group)
            else:
                groups += reversed(group.children)
    size = select.attributes.get("size", "").strip()
    if "multiple" in select.attributes or (size.isdecimal() and int(size) > 1):
        return options
    chosen = [x for x in options if "selected" in x.attributes]
    return chosen[-1:] or [x for x in options if "disabled" not in x.attributes][:1]


def _plain(element: Element) -> str:
    if element.name == "select":
        return " ".join(map(_plain, _options(element)))
    return "".join(x if isinstance(x, str) else "\n" if x.name == "br" else _plain(x) if x.shown else "" for x in element.children)


def _list(element: Element, page: _Page) -> None:
    number = element.start
    for child in element.children:
        if isinstance(child, str) or child.name != "li":
            _render([child], page)
            continue
        if not child.shown:
            continue
        page.end_line()
        mark = f"{number}. " if element.name == "ol" else "- "
        number += 1
        for row, line in enumerate(_lines(child.children, item=True)):
            page.lines.append(f"{mark if not row else ' ' * len(mark)}{line}".rstrip())


def _rows(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element) and child.shown:
            if child.name in ("thead", "tbody", "tfoot"):
                yield from _rows(child)
            else:
                yield child


def _outside(element: Element) -> Iterator[str | Element]:
    """What stands in a table but in none of its cells."""
    for child in element.children:
        if isinstance(child, str) or child.name not in _TABLE_PARTS:
            yield child
        elif child.shown and child.name in _GRID:
            yield from _outside(child)


def _table(element: Element) -> list[str]:
    """The table's rows with cells padded to the width of their column, after all that stands outside the cells."""
    before, grid = _lines(list(_outside(element))), []
    for row in _rows(element):
        if row.name == "tr":
            cells = [_lines(x.children) or [""] for x in row.children if isinstance(x, Element) and x.shown and x.name in ("td", "th")]
            for line in range(max(map(len, cells), default=0)):
                grid.append([cell[line] if line < len(cell) else "" for cell in cells])
        elif row.name in _CELLS:
            before += _lines([row])
    widths = [max(_width(row[i]) for row in grid if i < len(row)) for i in range(max(map(len, grid), default=0))]
    return before + [" | ".join(x + " " * (w - _width(x)) for x, w in zip(row, widths, strict=False)).rstrip() for row in grid]


def page_text(html: str | None) -> str:
    """All visible text of one page."""
    return "\n".join(_lines(build_tree(html).children)) if html else ""


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the page source in column ``html`` by its visible text in column ``text``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            found = pa.array([page_text(x) for x in batch.column(html).to_pylist()], pa.string())
            kept = [n for n in batch.schema.names if n != html]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), found], [*kept, text])

    rows = pages if text == html else pages.drop(text)
    return rows.mapInArrow(extract, T.StructType([*rows.drop(html).schema.fields, T.StructField(text, T.StringType())]))
