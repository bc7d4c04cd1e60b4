"""Visible text of web pages, laid out as a browser would show it in plain text.

A small tree builder applies the implied tags of HTML (an open paragraph ends
where a block begins, a list item where the next one does); hidden elements are
left out. Rendering keeps blank lines between blocks, marks and indents list
items, and aligns the cells of a table in columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Their content is text up to the end tag, never elements.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template"}
UNSEEN = {"head", "script", "style", "title", "noscript", "iframe", "template", "datalist", "object", "audio", "video", "canvas", "svg"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCKS = SPACED | {
    "address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption",
    "footer", "form", "header", "html", "legend", "li", "main", "nav", "option", "section", "summary", "tr",
}
# A start tag ends these open elements, unless one of the second group stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
BARRIERS = {"table", "td", "th", "button", "caption"}

MARKUP = re.compile(r"<!--(?:.*?-->|.*)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)|<[!?/][^>]*+>", re.DOTALL)
DECLARATION = re.compile(r"<[!?/][^>]*+>")
QUOTED = r"\"[^\"]*+\"|'[^']*+'"
INSIDE = re.compile(rf"(?:[^>\"']++|{QUOTED})*+")
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
# Elements below this depth are laid out as if they stood side by side; they open, close and hide like all others.
DEEPEST = 200
WIDEST = 60
MOST_COLUMNS = 1000
SPACES = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    name: str
    hidden: bool = False
    start: int = 1
    columns: int = 1
    children: list = field(default_factory=list)


def attributes(rest: str) -> dict[str, str]:
    return {k.lower(): html.unescape((v or "").strip("\"'")) for k, v in ATTRIBUTE.findall(rest)}


def is_hidden(name: str, given: dict[str, str]) -> bool:
    return (
        name in UNSEEN or "hidden" in given or bool(HIDING.search(given.get("style", "")))
        or name == "input" or name == "dialog" and "open" not in given
    )


def whole(value: str, least: int, most: int, other: int) -> int:
    """An attribute's number within its limits, or ``other`` if it is none."""
    return min(max(int(value), least), most) if re.fullmatch(r"-?[0-9]{1,9}", value) else other


class Tags:
    """Finds where tags end. A tag whose last quote isn't closed is none, and its ``<`` is text."""

    def __init__(self, page: str):
        self.page = page
        # Stretches that a search has passed outside quotes without finding an end: a later one there fails too.
        self.failed: list[tuple[list[int], list[int]]] = []

    def end(self, start: int) -> int | None:
        """The place of the ``>`` that ends a tag whose attributes begin at ``start``."""
        for begins, ends in self.failed:
            if (at := bisect_right(begins, start) - 1) >= 0 and start <= ends[at]:
                return None
        stop = INSIDE.match(self.page, start).end()
        if self.page[stop : stop + 1] == ">":
            return stop
        quotes = [m.span() for m in re.finditer(QUOTED, self.page[start:stop])]
        self.failed.append(([start, *(start + b for _, b in quotes)], [*(start + a for a, _ in quotes), stop]))
        return None


class OpenElements:
    """The elements that are open at a place in the page, with the places of each name."""

    def __init__(self, root: Element):
        self.stack, self.places = [root], {}

    def innermost(self, names: set[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=0)

    def push(self, element: Element) -> None:
        self.places.setdefault(element.name, []).append(len(self.stack))
        self.stack.append(element)

    def close(self, depth: int) -> None:
        """End the element at this depth and all in it."""
        while len(self.stack) > depth:
            name = self.stack.pop().name
            self.places[name].pop()
            if len(self.stack) >= DEEPEST and name in BLOCKS:
                self.stack[-1].children.append(Element("div"))  # what follows starts a line


def build_tree(page: str) -> Element:
    """The element tree of a page; tags left open or closed twice are mended as browsers do."""
    root = Element("#page")
    opened, tags, at, seek = OpenElements(root), Tags(page), 0, 0
    stack, tags_end = opened.stack, page.rfind(">") + 1

    def close(names: set[str], barriers: set[str]) -> None:
        # An inner element of the group may lie in an outer one: a cell in a row.
        while (depth := opened.innermost(names)) > opened.innermost(barriers - names):
            opened.close(depth)

    def text(piece: str) -> None:
        if piece:
            stack[-1].children.append(html.unescape(piece))

    while match := MARKUP.search(page, seek, tags_end):
        begin, seek, rest = match.start(), match.end(), ""
        if match["name"]:
            if (stop := tags.end(match.end())) is None:
                if not (match := DECLARATION.match(page, begin)):
                    seek = begin + 1
                    continue
                text(page[at:begin])
                at = seek = match.end()
                continue
            rest, seek = page[match.end() : stop], stop + 1
        text(page[at:begin])
        at = seek
        if not match["name"]:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                return root  # a comment without an end
            continue
        name = match["name"].lower()
        if match["end"]:
            if name == "br":
                stack[-1].children.append(Element("br"))
            elif depth := opened.innermost({name}):
                opened.close(depth)
            continue
        if name in BLOCKS:
            close({"p"}, BARRIERS)
        if name in ENDS:
            close(*ENDS[name])
        given = attributes(rest) if rest.strip(" /") else {}
        element = Element(name, is_hidden(name, given), whole(given.get("start", ""), -(10**9), 10**9, 1),
                          whole(given.get("colspan", ""), 1, MOST_COLUMNS, 1))
        if len(stack) < DEEPEST or name in VOID or name in RAW:
            stack[-1].children.append(element)
        elif not element.hidden:
            element.children = stack[-1].children  # its text goes on in the text around it
            if name in BLOCKS:
                element.children.append(Element("div"))
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(page, at)
            if name == "textarea":
                element.children.append(html.unescape(page[at : end.start() if end else len(page)]))
            at = seek = end.end() if end else len(page)
        elif name not in VOID:
            opened.push(element)
    text(page[at:].partition("<!--")[0])
    return root


class Lines:
    """Text under layout: the lines so far, the open one, and whether a blank line is due."""

    def __init__(self, tight: bool):
        self.done: list[str] = []
        self.open, self.due, self.tight = "", False, tight

    def say(self, text: str) -> None:
        """Running text: white space is one space, and none starts a line."""
        text = SPACES.sub(" ", text)
        self.open += text.lstrip(" ") if not self.open or self.open[-1] == " " else text

    def put(self, lines: list[str]) -> None:
        if self.due and lines:
            self.done.append("")
            self.due = False
        self.done += lines

    def end_line(self) -> None:
        if self.open.strip():
            self.put([self.open.rstrip(" ")])
        self.open = ""

    def end_block(self) -> None:
        """After this a blank line follows, but in list items and table cells."""
        self.end_line()
        self.due = bool(self.done) and not self.tight


def lay_out(nodes: list, tight: bool = False) -> list[str]:
    """The lines of a run of nodes."""
    out = Lines(tight)
    fill(nodes, out)
    out.end_line()
    return out.done


def fill(nodes: list, out: Lines) -> None:
    for node in nodes:
        if isinstance(node, str):
            out.say(node)
        elif node.hidden:
            continue
        elif node.name == "br":
            out.put([out.open.rstrip(" ")])
            out.open = ""
        elif node.name in SPACED:
            out.end_block()
            if node.name == "pre":
                out.put(plain(node).strip("\n").split("\n"))
            elif node.name == "table":
                out.put(table_lines(node))
            elif node.name in ("ul", "ol"):
                out.put(list_lines(node))
            else:
                fill(node.children, out)
            out.end_block()
        elif node.name in BLOCKS:
            out.end_line()
            fill(node.children, out)
            out.end_line()
        else:
            fill(node.children, out)
            if node.name in ("td", "th"):  # a cell outside any table
                out.say(" ")


def plain(node: Element) -> str:
    """Text with its white space as written."""
    return "".join(
        x if isinstance(x, str) else "" if x.hidden else "\n" if x.name == "br" else plain(x) for x in node.children
    )


def list_lines(node: Element) -> list[str]:
    """List items, marked and indented; what stands between items keeps its place."""
    lines, number = [], node.start
    for child in node.children:
        if isinstance(child, str) or child.name != "li":
            lines += lay_out([child], tight=True)
        elif not child.hidden:
            mark = f"{number}. " if node.name == "ol" else "- "
            number += 1
            inner = lay_out(child.children, tight=True)
            lines += [(mark if k == 0 else " " * len(mark)) + x for k, x in enumerate(inner)]
    return lines


def table_lines(node: Element) -> list[str]:
    """Rows with their columns aligned; wide columns are padded to ``WIDEST`` characters only."""
    lines, rows = [], []

    def gather(nodes: list) -> None:
        for child in nodes:
            if isinstance(child, str) or child.name not in ("thead", "tbody", "tfoot", "tr", "colgroup"):
                lines.extend(lay_out([child], tight=True))
            elif not child.hidden and child.name == "tr":
                rows.append([(lay_out([x] if isinstance(x, str) else x.children, tight=True), 1 if isinstance(x, str) else x.columns)
                             for x in child.children if (x.strip() if isinstance(x, str) else not x.hidden)])
            elif not child.hidden:
                gather(child.children)

    gather(node.children)
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for cell, columns in row:
            if columns == 1:  # a wider cell takes the room of its columns
                widths[column] = max(widths.get(column, 0), *(min(len(x), WIDEST) for x in cell), 0)
            column += columns
    for row in rows:
        starts = [0, *accumulate(columns for _, columns in row)]
        rooms = [sum(widths.get(k, 0) + 2 for k in range(a, b)) - 2 for a, b in zip(starts, starts[1:])]
        for at in range(max((len(cell) for cell, _ in row), default=0)):
            parts = [(cell[at] if at < len(cell) else "").ljust(room) for (cell, _), room in zip(row, rooms)]
            lines.append("  ".join(parts).rstrip(" "))
    return lines


def page_text(page: str | None) -> str:
    """All visible text of a page; empty for a null or empty page."""
    return "\n".join(lay_out(build_tree(page or "").children))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, visible text and its length for every row; other columns are not read."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["html"].map(page_text).astype(object)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": texts.map(len).astype("int64")})

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"page_id {kind}, url string, text string, n_chars long")


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of all pages."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
