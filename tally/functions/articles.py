"""The text of a news page's article without reader comments, notices and forms.

Python's own parser splits the page into tags and text. What is left to do is to keep
the open elements, since many end without a tag of their own: a paragraph ends where a
block starts, a list item where the next one does. The rules and the groups of elements
are those of the HTML standard. An inline element that is ended inside a block of its own
goes on to where it ends anyway.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that do not start and end a line.
INLINE = frozenset("a b em i span strong".split())
LEFT_OUT_CLASSES = frozenset(("comments", "notice"))

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks: they end an open paragraph, and their end tag also ends what is open inside.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header "
    "hgroup listing main menu nav ol pre search section summary ul".split()
)
ENDS_PARAGRAPH = BLOCKS | frozenset("p li dd dt hr table".split())
CELLS, GROUPS = frozenset(("td", "th")), frozenset(("tbody", "thead", "tfoot"))
TERMS = frozenset(("dd", "dt"))
ITEMS = {"li": frozenset(("li",)), "dd": TERMS, "dt": TERMS}
TABLE_PARTS = {"td": CELLS, "th": CELLS, "tr": frozenset(("tr",)), **dict.fromkeys(GROUPS, GROUPS)}
PARAGRAPH, OPTION = frozenset(("p",)), frozenset(("option",))
# Where the search for an open element stops.
SCOPE = frozenset("applet caption html marquee object table td template th".split())
PARAGRAPH_SCOPE = SCOPE | {"button"}
LIST_SCOPE = SCOPE | {"ol", "ul"}
TABLE_SCOPE = frozenset(("table", "template"))
# Elements that an inline end tag or a new list item does not reach through.
SPECIAL = ENDS_PARAGRAPH | SCOPE | GROUPS | frozenset("button iframe noscript script select style textarea title tr".split())
ITEM_SCOPE = SPECIAL - {"address", "div", "p"}
CODE = frozenset(("script", "style"))
# A tag or comment without end: it takes the rest of the page with it.
UNFINISHED = re.compile("<[a-zA-Z/!?]")
OUTERMOST = frozenset(("html", "head", "body"))


class Article(NamedTuple):
    has_comments: bool
    has_notices: bool
    has_forms: bool
    text: str


class _Open(NamedTuple):
    tag: str
    in_article: bool
    left_out: bool


class _ArticleParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")  # what looks like a tag in them is text

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("html", False, False)]
        self.count = defaultdict[str, int](int)  # open elements by tag, to search only for those there are
        self.form: _Open | None = None
        self.found: set[str] | None = None  # kinds of left-out elements; None before the article
        self.lines: list[str] = []
        self.parts: list[str] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.parts).split())
        if line:
            self.lines.append(line)
        self.parts.clear()

    def end_element(self, tags: frozenset[str], stop: frozenset[str]) -> bool:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``stop`` lies between."""
        if not any(self.count[tag] for tag in tags):
            return False
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.open[place].tag
            if tag in tags:
                ended = [element.tag for element in self.open[place:]]
                del self.open[place:]
                for tag in ended:
                    self.count[tag] -= 1
                if not INLINE.issuperset(ended):
                    self.end_line()
                return True
            if tag in stop:
                break
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in OUTERMOST or (tag == "form" and self.form):  # a form inside a form is none
            return
        if tag in ITEMS:
            self.end_element(ITEMS[tag], ITEM_SCOPE)
        if tag in TABLE_PARTS:
            self.end_element(TABLE_PARTS[tag], TABLE_SCOPE)
        if tag in ENDS_PARAGRAPH:
            self.end_element(PARAGRAPH, PARAGRAPH_SCOPE)
        if tag == "option" and self.open[-1].tag == "option":
            self.end_element(OPTION, SPECIAL)
        if tag not in INLINE:
            self.end_line()
        around = self.open[-1]
        kinds = set()
        if around.in_article:
            classes = next((value for name, value in attrs if name == "class"), None) or ""
            kinds = LEFT_OUT_CLASSES.intersection(classes.split()) | ({"form"} & {tag})
            self.found |= kinds
        first_article = tag == "article" and self.found is None
        if first_article:
            self.found = set()
        if tag not in VOID:
            left_out = around.left_out or bool(kinds) or tag in CODE
            self.open.append(_Open(tag, around.in_article or first_article, left_out))
            self.count[tag] += 1
            if tag == "form":
                self.form = self.open[-1]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag == "form":
            # Only the form itself ends: blocks still open inside it remain parts of it.
            place = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k] is self.form), None)
            self.form = None
            if place is not None:
                self.end_line()
                while self.open[-1].tag in ("p", "li", "dd", "dt", "option"):
                    self.count[self.open.pop().tag] -= 1
                del self.open[place]
                self.count[tag] -= 1
        elif tag == "p":
            if not self.end_element(PARAGRAPH, PARAGRAPH_SCOPE):
                self.end_line()  # stands for an empty paragraph
        elif tag == "br":
            self.end_line()
        elif tag in HEADINGS:
            self.end_element(HEADINGS, SCOPE)
        elif tag in ITEMS:
            self.end_element(frozenset((tag,)), LIST_SCOPE if tag == "li" else SCOPE)
        elif tag in BLOCKS or tag == "button":
            self.end_element(frozenset((tag,)), SCOPE)
        elif tag in TABLE_PARTS or tag == "table":
            self.end_element(frozenset((tag,)), TABLE_SCOPE)
        else:
            self.end_element(frozenset((tag,)), SPECIAL)

    def handle_data(self, data: str) -> None:
        if self.open[-1].in_article and not self.open[-1].left_out:
            self.parts.append(unescape(data) if self.cdata_elem else data)


def read_article(page: str | None) -> Article | None:
    """The first article of a page and which kinds of left-out elements it holds; None without an article.

    Forms, elements of class ``comments`` or ``notice``, scripts and styles are left out of the
    text. Other elements than links and emphasis stand on lines of their own, in which each run
    of white space is one space; empty lines are dropped.
    """
    parser = _ArticleParser()
    parser.feed(page or "")
    if parser.cdata_elem or not UNFINISHED.match(parser.rawdata):  # what the parser still holds
        parser.close()
    parser.end_line()
    if parser.found is None:
        return None
    return Article("comments" in parser.found, "notice" in parser.found, "form" in parser.found, "\n".join(parser.lines))
