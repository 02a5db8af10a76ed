"""Visible text of HTML pages, laid out as a reader sees it.

The page is read into a tree that supplies the tags authors leave out. Each
element is laid out when it ends: blocks stand apart, list items get their
marks and indents, and table cells line up in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = frozenset("head title script style template noscript iframe object svg datalist".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What can stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Blocks with the blank lines they keep from others.
BLOCKS = dict.fromkeys(
    "address article aside body details dialog div dt dd fieldset figcaption footer form header html legend li main nav "
    "option section summary caption tr table".split(), 0,
) | dict.fromkeys("p h1 h2 h3 h4 h5 h6 blockquote figure hr ul ol dl pre".split(), 1)

#: A start tag ends an open element of the first kind, unless one of the
#: second kind stands between.
_LIST, _TABLE = ("ul", "ol"), ("table",)
ENDS = {
    "li": (("li",), _LIST), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select",)), "td": (("td", "th"), _TABLE), "th": (("td", "th"), _TABLE),
    "tr": (("tr",), _TABLE), "tbody": (("thead", "tbody", "tfoot"), _TABLE),
    "thead": (("thead", "tbody", "tfoot"), _TABLE), "tfoot": (("thead", "tbody", "tfoot"), _TABLE),
    "body": (("head",), ()),
}
_ENDS_PARAGRAPH = frozenset(BLOCKS) - {"html", "body", "tr", "caption", "option"}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Deeper list levels and wider columns are not padded further.
MOST_INDENT, MOST_PAD = 20, 60


class _Element:
    __slots__ = ("tag", "hidden", "parts", "rows", "mark", "span")

    def __init__(self, tag: str, hidden: bool):
        self.tag, self.hidden = tag, hidden
        self.parts: list = []  # text, blank lines wanted (int), finished lines (tuple), or more parts (list)
        self.rows: list = []  # of a table or a row
        self.mark, self.span = 0, 1


def _lines(parts: list) -> list[str]:
    """Lay out what an element holds."""
    out: list[str] = []
    line: list[str] = []
    gap = 0

    def end_line(force: bool = False) -> None:
        nonlocal gap
        text = _SPACE.sub(" ", "".join(line)).strip(" ")
        line.clear()
        if text or force:
            out.extend([""] * gap if out else [])
            out.append(text)
            gap = 0

    stack = [iter(parts)]
    while stack:
        for part in stack[-1]:
            if isinstance(part, str):
                line.append(part)
            elif isinstance(part, list):
                stack.append(iter(part))
                break
            elif isinstance(part, int):
                if part < 0:
                    end_line(force=True)
                else:
                    end_line()
                    gap = max(gap, part)
            else:
                end_line()
                out.extend([""] * gap if out else [])
                out.extend(part)
                gap = 0
        else:
            stack.pop()
    end_line()
    while out and not out[-1]:
        out.pop()
    return out


def _table(rows: list[list[tuple[list[str], int]]]) -> tuple[str, ...]:
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for cell, span in row:
            if span == 1:
                widths[column] = max(widths.get(column, 0), min(max(map(len, cell), default=0), MOST_PAD))
            column += span
    out = []
    for row in rows:
        for i in range(max((len(cell) for cell, _ in row), default=0)):
            line, column = [], 0
            for cell, span in row:
                width = sum(widths.get(c, 0) for c in range(column, column + span)) + 2 * (span - 1)
                line.append((cell[i] if i < len(cell) else "").ljust(width))
                column += span
            out.append("  ".join(line).rstrip())
    return tuple(out)


#: Elements in which a slash ends a tag.
_FOREIGN = ("svg", "math")


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", False)]
        self.open = {"": 1}  # how many of each tag

    def handle_starttag(self, tag, attrs):
        if self.stack[-1].tag == "head" and tag not in IN_HEAD:
            self._end()
        if self.open.get("p") and tag in _ENDS_PARAGRAPH:
            self._end_nearest(("p",), ("td", "th", "li", "table", "button"))
        if tag in ENDS:
            self._end_nearest(*ENDS[tag])
        if tag in ("td", "th") and self.open.get("table") and not self._inside("tr", _TABLE):
            self._start("tr", {})
        if tag == "br":
            self.stack[-1].parts.append(-1)
        elif tag == "hr":
            self.stack[-1].parts.append(1)
        elif tag not in EMPTY:
            self._start(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        foreign = tag in _FOREIGN or any(self.open.get(t) for t in _FOREIGN)
        self.handle_starttag(tag, attrs)
        if foreign and tag not in EMPTY and tag not in ("br", "hr"):
            self.handle_endtag(tag)  # elsewhere HTML ignores the slash

    def handle_endtag(self, tag):
        if tag == "br" or tag == "p" and not self.open.get("p"):
            self.stack[-1].parts.append(-1 if tag == "br" else 1)
        elif self.open.get(tag) and tag not in ("", "body", "html"):
            self._end_nearest((tag,), () if tag in ("table", "td", "th") else ("table",) if tag not in ENDS else ENDS[tag][1])

    def handle_data(self, data):
        if self.stack[-1].tag == "head" and _SPACE.sub("", data):
            self._end()
        top = self.stack[-1]
        if top.hidden:
            return
        if top.tag == "pre" or self.open.get("pre"):
            first, *rest = data.split("\n")
            top.parts.append(first.replace(" ", "\0"))
            for line in rest:
                top.parts += [-1, line.replace(" ", "\0")]
        else:
            top.parts.append(data)

    def _start(self, tag, attrs):
        style = attrs.get("style") or ""
        hidden = (self.stack[-1].hidden or tag in HIDDEN or "hidden" in attrs
                  or bool(style and _INVISIBLE.search(style)))
        element = _Element(tag, hidden)
        number = attrs.get("start" if tag == "ol" else "colspan") or ""
        if number.isascii() and number.isdigit():
            element.mark = int(number[:9]) - 1
            element.span = min(max(int(number[:9]), 1), 100)
        self.stack.append(element)
        self.open[tag] = self.open.get(tag, 0) + 1

    def _inside(self, tag, stop) -> bool:
        for e in reversed(self.stack):
            if e.tag == tag or e.tag in stop:
                return e.tag == tag
        return False

    def _end_nearest(self, tags, stop):
        if not any(self.open.get(t) for t in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                while len(self.stack) > i:
                    self._end()
                return
            if self.stack[i].tag in stop:
                return

    def _end(self):
        e = self.stack.pop()
        self.open[e.tag] -= 1
        above = self.stack[-1]
        if e.hidden:
            return
        if e.tag in ("td", "th") and above.tag == "tr":
            above.rows.append((_lines(e.parts), e.span))
        elif e.tag == "tr" and e.rows:
            table = next((x for x in reversed(self.stack) if x.tag == "table"), None)
            if any(not isinstance(x, str) or _SPACE.sub("", x) for x in e.parts):
                (table or above).parts += [0, e.parts, 0]  # text beside the cells goes before the table
            if table is None:
                above.parts.append(_table([e.rows]))
            else:
                table.rows.append(e.rows)
        elif e.tag == "table":
            above.parts += [1, e.parts, 0, _table(e.rows), 1]
        elif e.tag == "li":
            owner = next((x for x in reversed(self.stack) if x.tag in _LIST), None)
            if owner is not None and owner.tag == "ol":
                owner.mark += 1
                mark = f"{owner.mark}. "
            else:
                mark = "- "
            indent = " " * len(mark) if self.open.get("li", 0) < MOST_INDENT else ""
            lines = _lines(e.parts)
            above.parts.append(tuple((indent if i else mark) + x if x else x for i, x in enumerate(lines)) if lines else 0)
        elif e.tag in BLOCKS:
            gap = BLOCKS[e.tag] if not (e.tag in ("ul", "ol") and self.open.get("li")) else 0
            above.parts += [gap, e.parts, gap]
        else:
            above.parts.append(e.parts)

    def text(self) -> str:
        while len(self.stack) > 1:
            self._end()
        return "\n".join(_lines(self.stack[0].parts)).replace("\0", " ")


def visible_text(html: str | None) -> str | None:
    """The visible text of a page; null stays null."""
    if html is None:
        return None
    page = _Page()
    page.feed(html.replace("\0", ""))
    page.close()
    return page.text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(id, text) of every page, from its whole markup.

    Null pages have a null text, and pages without visible text an empty
    one. Markup that is cut off or badly nested is read as far as it goes.
    Scripts, styles and elements hidden by attribute or inline style are
    left out; style sheets are not applied.
    """

    def batch(frames):
        for frame in frames:
            yield pd.DataFrame({id_col: frame[id_col], "text": [visible_text(x) for x in frame["html"]]})

    kind = pages.select(id_col).schema[0].dataType.simpleString()
    return pages.select(id_col, F.col(html_col).alias("html")).mapInPandas(batch, f"`{id_col}` {kind}, text string")
