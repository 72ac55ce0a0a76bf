"""Cutting a page into its leaf blocks of text, each with the path of elements around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>", re.DOTALL
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is not text of the page.
RAW = ("script", "style", "title", "template", "noscript", "textarea", "svg", "iframe")
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What an element ends when it starts, and how far out that may be, as in browsers.
CELLS, GROUPS = frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
ENDS = {
    "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "option": frozenset(("option",)),
    "td": CELLS, "th": CELLS, "tr": frozenset(("tr",)), "thead": GROUPS, "tbody": GROUPS, "tfoot": GROUPS,
}
INSIDE_ITEMS = INLINE | {"p", "div", "address"}
CONTAINERS = frozenset(("table", "template", "html"))
# Elements nested deeper become neighbours, so that unclosed ones cannot pile up.
MOST_DEPTH = 100


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    link_share: float


def _labels(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag, and the parts of its class, id and role names."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes)) if attributes else ""
    return (tag, *(f".{part}" for part in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())))


def _end_others(stack: list[tuple[str, tuple[str, ...]]], tag: str) -> None:
    """Close what may be left unclosed before ``tag``: a paragraph, and earlier items, cells or rows of the same list or table."""
    innermost = next((depth for depth in range(len(stack) - 1, -1, -1) if stack[depth][0] not in INLINE), None)
    if innermost is not None and stack[innermost][0] == "p":
        del stack[innermost:]
    ended = ENDS.get(tag, ())
    in_table = tag in CELLS or tag in GROUPS or tag == "tr"
    for depth in range(len(stack) - 1, -1, -1) if ended else ():
        open_tag = stack[depth][0]
        if open_tag in ended:
            del stack[depth:]
            return
        if open_tag in CONTAINERS or not (in_table or open_tag in INSIDE_ITEMS):
            return


def blocks(page: str | None) -> list[Block]:
    """The blocks in page order; character references decoded, white space turned into single blanks.

    Inline elements do not end a block. List items, cells, rows and paragraphs may be left
    unclosed; other unclosed and misnested elements are taken as they come.
    """
    page = page or ""
    result: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []  # open elements, each with the labels down to it
    parts: list[str] = []
    linked = in_link = 0

    def end() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            result.append(Block(stack[-1][1] if stack else (), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    at = 0
    while True:
        token = TOKEN.search(page, at)
        piece = page[at : token.start() if token else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) * bool(in_link)
        if token is None:
            break
        at = token.end()
        if token[2] is None:
            continue
        closing, tag = token[1], token[2].lower()
        if tag not in INLINE:
            end()
        if tag == "a":
            in_link = 0 if closing else 1
        if closing:
            if any(open_tag == tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID and not token[3].rstrip().endswith("/"):
            if tag not in INLINE:
                _end_others(stack, tag)
            del stack[MOST_DEPTH - 1 :]
            around = stack[-1][1] if stack else ()
            stack.append((tag, around if tag in INLINE else around + _labels(tag, token[3])))
    end()
    return result
