"""Extraction from stored HTML pages with native regular expressions.

Pages are parsed inside the JVM (no Python per row): comments are removed,
the first ``<select>`` with a given ``name`` is located and its ``<option>``
elements are listed in document order, the first text-only ``<b>`` that
contains the word ``registros`` gives the result count, and the lines of result
tables are read cell by cell.

Entities are decoded with Apache Commons Text, which ships with Spark, through
the ``reflect`` expression; it covers named HTML 4 entities and the decimal and
hexadecimal numeric forms.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT_PATTERN = r"(?s)<!--.*?-->"
# A <b> element (tag name in any case) whose content has no child element.
TEXT_ONLY_BOLD_PATTERN = r"(?i)<b(?:\s[^>]*)?>([^<]*)</b\s*>"
# One <option> start tag together with the label text that follows it.
OPTION_PATTERN = r"(?is)<option\b[^>]*>[^<]*"
OPTION_ATTRS_PATTERN = r"(?is)^<option\b([^>]*)>"
OPTION_LABEL_PATTERN = r"(?is)^<option\b[^>]*>(.*)$"
# The value attribute, double-, single- or unquoted.
VALUE_ATTR_PATTERN = r"""(?is)(?:^|\s)value\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""
# Content of a table line and of a cell; the next one may follow without an end tag.
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)(?=</?tr\b|\z)"
CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)(?=</?td\b|\z)"
TAG_PATTERN = r"<[^>]*>"
# White space by its Unicode property, no-break spaces included.
WHITE_SPACE_PATTERN = r"(?U)\s+"
TOKEN_PATTERN = r"(?U)\S+"
DIGITS_PATTERN = r"^[0-9]+$"

# The word a result-count element has to contain (case-sensitive).
COUNT_WORD = "registros"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_entities(text: Column | str) -> Column:
    """HTML entities (named, decimal and hexadecimal) replaced by their characters."""
    return F.reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        _col(text),
    )


def strip_comments(html: Column | str) -> Column:
    """The page without ``<!-- ... -->`` comments."""
    return F.regexp_replace(_col(html), COMMENT_PATTERN, "")


def select_body(html: Column | str, name: str) -> Column:
    """Inner HTML of the first ``<select>`` outside comments whose name attribute is exactly ``name``.

    Null when the page has no such control.
    """
    n = re.escape(name)
    pattern = (
        r"(?is)<select\b[^>]*?\sname\s*=\s*"
        rf"""(?:"(?-i:{n})"|'(?-i:{n})'|(?-i:{n})(?=[\s/>]))"""
        r"[^>]*>(.*?)</select\s*>"
    )
    h = strip_comments(html)
    return F.when(h.rlike(pattern), F.regexp_extract(h, pattern, 1))


def option_items(html: Column | str, name: str) -> Column:
    """Raw ``<option ...>label`` strings of a control, in document order.

    Null when the control is absent; an empty array when it has no options.
    """
    body = select_body(html, name)
    return F.when(body.isNotNull(), F.regexp_extract_all(body, F.lit(OPTION_PATTERN), 0))


def option_value(item: Column | str) -> Column:
    """The value attribute of one raw option, quotes removed; null when absent."""
    attrs = F.regexp_extract(_col(item), OPTION_ATTRS_PATTERN, 1)
    raw = F.regexp_extract(attrs, VALUE_ATTR_PATTERN, 1)
    value = (
        F.when(raw.startswith('"'), F.regexp_extract(raw, r'^"(.*)"$', 1))
        .when(raw.startswith("'"), F.regexp_extract(raw, r"^'(.*)'$", 1))
        .otherwise(raw)
    )
    return F.when(attrs.rlike(VALUE_ATTR_PATTERN), value)


def option_label(item: Column | str) -> Column:
    """Entity-decoded label text of one raw option, untrimmed."""
    return decode_entities(F.regexp_extract(_col(item), OPTION_LABEL_PATTERN, 1))


def count_text(html: Column | str) -> Column:
    """Text of the first text-only ``<b>`` outside comments containing ``registros``.

    Later matching elements are never tried; null when none exists.
    """
    texts = F.regexp_extract_all(strip_comments(html), F.lit(TEXT_ONLY_BOLD_PATTERN), 1)
    return F.get(F.filter(texts, lambda t: t.contains(COUNT_WORD)), 0)


def fourth_token(text: Column | str) -> Column:
    """Fourth white-space separated token of the entity-decoded text, or null."""
    tokens = F.regexp_extract_all(decode_entities(text), F.lit(TOKEN_PATTERN), 0)
    return F.get(tokens, 3)


def count_from_token(token: Column | str) -> Column:
    """The token as a count when it is only ASCII digits, else 0."""
    t = _col(token)
    return F.coalesce(F.when(t.rlike(DIGITS_PATTERN), t.try_cast("long")), F.lit(0).cast("long"))


def table_rows(html: Column | str, css_class: str) -> Column:
    """Raw cells of each line of the tables of a class, in document order; comments are left out."""
    n = re.escape(css_class)
    pattern = (
        r"(?is)<table\b[^>]*?\sclass\s*=\s*"
        rf"""(?:"(?:[^">]*\s)?(?-i:{n})(?:\s[^">]*)?"|'(?:[^'>]*\s)?(?-i:{n})(?:\s[^'>]*)?'|(?-i:{n})(?=[\s>]))"""
        r"[^>]*>(.*?)</table\s*>"
    )
    tables = F.regexp_extract_all(strip_comments(html), F.lit(pattern), 1)
    rows = F.flatten(F.transform(tables, lambda table: F.regexp_extract_all(table, F.lit(ROW_PATTERN), 1)))
    return F.transform(rows, lambda row: F.regexp_extract_all(row, F.lit(CELL_PATTERN), 1))


def cell_text(cell: Column | str) -> Column:
    """Text of a raw cell: no tags, entities decoded, each run of white space one blank, trimmed."""
    text = decode_entities(F.regexp_replace(_col(cell), TAG_PATTERN, ""))
    return F.trim(F.regexp_replace(text, WHITE_SPACE_PATTERN, " "))
