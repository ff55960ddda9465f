"""Render the visible text of HTML pages with its layout.

Pages are read as browsers read them: end tags may be missing, elements may be
nested wrongly, and some elements end others.  What a browser wouldn't show is
left out.  Blocks stand on lines of their own, paragraphs between blank lines,
list items behind their mark, and table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One attribute: only a value, after its equals sign, can begin with a quote.
_PAIR = r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)?"""
_ATTRIBUTE = re.compile(_PAIR)
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|</[^a-zA-Z][^>]*(?:>|\Z)"
_TOKEN = re.compile(rf"{_COMMENT}|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]+|{_PAIR})*+)(?:>|\Z)", re.DOTALL)
#: White space that isn't a single blank already.
_SPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*| [ \t\n\r\f]+")
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that are never shown, with all they hold.
HIDDEN = frozenset("head script style title template noscript iframe noembed noframes audio video canvas datalist".split())
#: Elements that may stand in a head; any other start tag ends it, as text does.
HEAD = frozenset("base link meta noframes noscript script style template title".split())
#: Elements of svg drawings that aren't drawn where they stand, with all they hold.
UNDRAWN = frozenset("clippath defs desc marker mask metadata pattern symbol".split())
#: Elements of drawings and formulas of which only the first child is shown.
FIRST_ONLY = frozenset("maction semantics switch".split())
#: Elements whose start tag ends an open drawing.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split())
#: Elements that begin and end a line, and those with a blank line around them.
BLOCK = frozenset("address article aside body center dd details dialog dir div dt fieldset figcaption figure footer form header hgroup html legend li main nav optgroup option search section summary tr caption".split())
SPACED = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
#: Elements whose start tag ends an open element, up to the one that bounds it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "body": ({"head"}, set()),
}
#: Elements that collapse in a table, with all they hold.
ROWS = frozenset("tr thead tbody tfoot".split())
#: Elements that an end tag of another element doesn't close.
WALLS = frozenset({"table", "td", "th", "caption"})
#: Columns and rows that one cell spans at most, by the HTML standard.
COLUMNS_SPANNED = 1000
ROWS_SPANNED = 65_534
#: Blanks for each cell that may be spent on aligning a column, besides as many as the table has text.
CELL_BLANKS = 60


@dataclass
class Flow:
    """Text of one block, cell or list item: parts of text and breaks between them."""

    parts: list[str | int] = field(default_factory=list)

    def lines(self) -> list[str]:
        """The text's lines, white space reduced, without empty lines at the ends."""
        done: list[str] = []
        run: list[str] = []
        gap = 0

        def close() -> None:
            nonlocal gap
            text = _SPACE.sub(" ", "".join(run)).strip(" ")
            run.clear()
            if text:
                if done and gap > 1:
                    done.append("")
                done.extend(text.replace("\x01", " ").replace("\x02", "\n").split("\n"))
                gap = 0

        for part in self.parts:
            if isinstance(part, int):
                close()
                gap = max(gap, part)
            else:
                run.append(part)
        close()
        return done


class Grid:
    """The cells of a table by row and column."""

    def __init__(self) -> None:
        #: Each row's cells as column and text, and the column after its last cell.
        self.rows: list[list[tuple[int, str]]] = []
        self.ends: list[int] = []
        #: Cells that reach into this row (the last ones first), and into those below.
        self.here: list[tuple[int, int]] = []
        self.below: list[tuple[int, int, int]] = []

    def row(self) -> None:
        self.rows.append([])
        self.ends.append(0)
        self.here = sorted(((begin, end) for begin, end, _ in self.below), reverse=True)
        self.below = [(begin, end, rows - 1) for begin, end, rows in self.below if rows > 1]

    def end_group(self) -> None:
        """Cells don't reach from one group of rows into the next."""
        self.below = []

    def cell(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        begin = self.ends[-1]
        while self.here and self.here[-1][0] <= begin:
            begin = max(begin, self.here.pop()[1])
        self.rows[-1].append((begin, text))
        self.ends[-1] = begin + columns
        if rows > 1:
            self.below.append((begin, begin + columns, rows - 1))

    def _widths(self) -> dict[int, int]:
        """Each column's width: that of its widest cell for which the blanks stay in proportion.

        Else one very long cell would multiply the length of a page with many rows.
        """
        cells: dict[int, list[int]] = {}
        for row in self.rows:
            for column, text in row:
                cells.setdefault(column, []).append(max(map(len, text.split("\n"))))
        spare = sum(map(sum, cells.values())) + CELL_BLANKS * len(self.rows)
        return {column: max((n for n in cells[column] if n * len(self.rows) <= spare), default=0) for column in sorted(cells)}

    def lines(self) -> list[str]:
        """The rows as lines, with the columns one below the other."""
        widths = self._widths()
        order, lines = list(widths), []
        for row, end in zip(self.rows, self.ends, strict=True):
            cells = {column: text.split("\n") for column, text in row}
            columns = order[: bisect_left(order, end)]
            for k in range(max(map(len, cells.values()), default=0)):
                texts = (cells[column][k] if k < len(cells.get(column, ())) else "" for column in columns)
                lines.append(" | ".join(text.ljust(widths[column]) for column, text in zip(columns, texts, strict=True)).rstrip())
        return [line for line in lines if line.strip(" |")]


@dataclass
class Element:
    """An open element: where its text goes, and what its kind needs to know."""

    name: str
    flow: Flow
    hidden: bool = False
    #: Not shown itself, though elements inside can be.
    unseen: bool = False
    verbatim: bool = False
    grid: Grid | None = None
    number: int | None = None
    #: Columns and rows that a cell spans.
    spans: tuple[int, int] = (1, 1)
    #: ``math``, ``svg`` (whose text isn't drawn), ``text`` (in a drawing), or empty for HTML.
    within: str = ""


def _attributes(raw: str) -> dict[str, str]:
    found = _ATTRIBUTE.findall(raw) if raw and not raw.isspace() else ()
    return {name.lower(): html.unescape(value[1:-1] if value[:1] in ("'", '"') else value) for name, value in reversed(found)}


def _span(value: str, most: int) -> int:
    return min(int(value), most) if re.fullmatch("[0-9]{1,9}", value) else 1


def _verbatim(lines: list[str]) -> str:
    """Finished lines as one part of text, safe from the reduction of white space."""
    return "\n".join(lines).replace(" ", "\x01").replace("\n", "\x02")


class Page:
    """Builds a page's tree of open elements and renders each as it closes."""

    def __init__(self) -> None:
        self.root = Flow()
        self.open = [Element("", self.root)]
        #: Where elements of each name are open, outermost first.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def text(self, raw: str) -> None:
        if self.open[-1].name == "head" and raw and not raw.isspace():
            self._close()
        here = self.open[-1]
        if here.hidden or here.unseen or here.within == "svg" or not raw or (here.grid is not None and raw.isspace()):
            return
        text = html.unescape(raw) if "&" in raw else raw
        if "\x01" in text or "\x02" in text:  # these mark finished white space here
            text = text.replace("\x01", "").replace("\x02", "")
        if here.verbatim:
            text = _verbatim(text.expandtabs(8).replace("\r\n", "\n").split("\n"))
        here.flow.parts.append(text)

    def _break(self, name: str) -> None:
        if name in SPACED or name in BLOCK:
            self.open[-1].flow.parts.append(2 if name in SPACED else 1)
        elif name in ("text", "foreignobject") and self.open[-1].within == "svg" and not self.open[-1].hidden:
            self.open[-1].flow.parts.append(1)

    def _nearest(self, names: set[str] | frozenset[str], walls: set[str] | frozenset[str]) -> int | None:
        """Place of the innermost open element with one of the names, if no wall is inside it."""
        at = max((self.places[name][-1] for name in names if self.places[name]), default=0)
        wall = max((self.places[name][-1] for name in walls if self.places[name]), default=0)
        return at if at and at >= wall else None

    def start(self, name: str, raw: str) -> None:
        if self.open[-1].name == "head" and name not in HEAD:
            self._close()
        while self.open[-1].within in ("svg", "text") and name in ENDS_DRAWING:
            self._close()
        if name in ENDS and (at := self._nearest(*ENDS[name])) is not None:
            self._close_from(at)
        elif (name in SPACED or name in BLOCK) and (at := self._nearest({"p"}, WALLS | {"button"})) is not None:
            self._close_from(at)
        if name in ("td", "th"):
            if self._nearest({"table"}, set()) is None:
                return  # outside tables, browsers ignore the tag and show the text
            if self._nearest({"tr"}, {"table"}) is None:
                self.start("tr", "")
        if name == "br":
            self.open[-1].flow.parts.append(1)
            return
        attributes = _attributes(raw)
        above = self.open[-1]
        self._break(name)
        if name in VOID:
            return
        style = {key.lower(): value.lower() for key, value in _STYLE.findall(attributes.get("style", ""))}
        visibility = style.get("visibility", attributes.get("visibility", "") if above.within in ("svg", "text") else "")
        hidden = (
            above.hidden or name in HIDDEN or "hidden" in attributes or (name == "dialog" and "open" not in attributes)
            or style.get("display") == "none" or (visibility == "collapse" and name in ROWS))
        unseen = above.unseen if visibility in ("", "inherit", "unset") else visibility in ("hidden", "collapse")
        element = Element(name, above.flow, hidden, unseen, above.verbatim or name in ("pre", "textarea"))
        if name in ("td", "th", "li", "table", "caption"):
            element.flow = Flow()
        if name == "table":
            element.grid = Grid()
        if name == "tr" and (at := self._nearest({"table"}, set())) is not None and not hidden:
            self.open[at].grid.row()
        if name == "ol":
            start = attributes.get("start", "")
            element.number = int(start) if re.fullmatch("-?[0-9]{1,9}", start) else 1
        if name in ("td", "th"):
            columns, rows = _span(attributes.get("colspan", ""), COLUMNS_SPANNED), _span(attributes.get("rowspan", ""), ROWS_SPANNED)
            element.spans = columns or 1, rows or ROWS_SPANNED  # no rows: all that are left
        foreign = above.within or name in ("math", "svg")
        if foreign:
            self._place(element, above, attributes)
        self.places[name].append(len(self.open))
        self.open.append(element)
        if foreign and raw.endswith("/"):
            self._close()

    @staticmethod
    def _place(element: Element, above: Element, attributes: dict[str, str]) -> None:
        """Say what an element of a drawing or formula holds, and whether it is shown."""
        name, drawn = element.name, above.within in ("svg", "text")
        if name in ("math", "svg"):
            element.within = name
        elif drawn and name in ("foreignobject", "desc", "title"):
            element.within = ""
        else:
            element.within = "text" if drawn and name == "text" else above.within
        if above.within and above.name in FIRST_ONLY:
            element.hidden |= above.number is not None
            above.number = 1
        if drawn:
            element.hidden |= name in UNDRAWN or attributes.get("display") == "none"
            if name == "tspan" and not element.hidden and ("x" in attributes or "y" in attributes):
                above.flow.parts.append(1)
        element.hidden |= name == "mphantom"

    def _close(self) -> None:
        element = self.open.pop()
        self.places[element.name].pop()
        above = self.open[-1]
        if element.hidden:
            return
        if element.name in ("td", "th") and (at := self._nearest({"table"}, set())) is not None:
            self.open[at].grid.cell("\n".join(element.flow.lines()), *element.spans)
        elif element.name in ("thead", "tbody", "tfoot") and (at := self._nearest({"table"}, set())) is not None:
            self.open[at].grid.end_group()
        elif element.name == "li":
            at = self._nearest({"ol", "ul", "menu", "dir"}, {"table"})
            mark = "- "
            if at is not None and self.open[at].number is not None:
                mark = f"{self.open[at].number}. "
                self.open[at].number += 1
            mark = " " * len(mark) if element.unseen else mark
            if lines := element.flow.lines():
                indent = " " * len(mark)
                above.flow.parts.append(_verbatim([mark + lines[0], *((indent + line) if line else "" for line in lines[1:])]))
        elif element.name == "table":
            lines = element.flow.lines()
            if lines or element.grid.rows:
                above.flow.parts.append(_verbatim([*lines, *element.grid.lines()]))
        elif element.name == "caption":
            above.flow.parts += [1, _verbatim(element.flow.lines()), 1]
        self._break(element.name)

    def _close_from(self, at: int) -> None:
        while len(self.open) > at:
            self._close()

    def end(self, name: str) -> None:
        if name in ("p", "br") and (name == "br" or self._nearest({"p"}, WALLS) is None):
            self._break("p" if name == "p" else "div")  # browsers show these end tags alone as an empty element
            return
        if (at := self._nearest({name}, WALLS - {name} if name not in ("table", "tr", "thead", "tbody", "tfoot") else {"table"} - {name})) is not None:
            self._close_from(at)

    def result(self) -> str:
        self._close_from(1)
        return "\n".join(line.rstrip() for line in self.root.lines())


def render(page: str) -> str:
    """The visible text of one page, with its layout."""
    tree, at = Page(), 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        tree.text(page[at : token.start() if token else len(page)])
        if not token:
            break
        at = token.end()
        if not token[2]:
            if tree.open[-1].within and page.startswith("<![CDATA[", token.start()):
                end = page.find("]]>", token.start())
                tree.text(page[token.start() + 9 : end if end >= 0 else len(page)].replace("&", "&amp;"))
                at = end + 3 if end >= 0 else len(page)
            continue
        name = token[2].lower()
        if token[1]:
            tree.end(name)
            continue
        tree.start(name, token[3])
        if name in RAW and tree.open[-1].name == name:
            close = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
            end = close.start() if close else len(page)
            tree.text(page[at:end])
            at = end
        elif name == "plaintext":
            tree.text(page[at:].replace("&", "&amp;"))
            break
    return tree.result()


def extract_text(pages: DataFrame, key: str = "page_id", markup: str = "html") -> DataFrame:
    """Render the visible text of every page.

    Returns ``key``'s column and ``text`` for every row.  A null or empty page, or
    one that shows nothing, has an empty text; text without any tags is returned
    with its white space reduced.  Repeated rows are each rendered; other columns
    are ignored.  Pages are rendered where they are read, one at a time.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = [render(page or "") for page in part.column(1).to_pylist()]
                yield pa.record_batch({"key": part.column(0), "text": pa.array(texts, pa.string())})

    chosen = pages.select(F.col(key).cast("long").alias("key"), F.col(markup).alias("html"))
    return chosen.mapInArrow(rows, "key long, text string").withColumnRenamed("key", key)
