"""String column expressions: Unicode trimming, literal regex quoting and label suffixes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around titles and header values: the characters Python's
# str.isspace() accepts (ASCII whitespace, the separators U+001C to U+001F,
# NEXT LINE, NO-BREAK SPACE, the Unicode space separators, LINE and PARAGRAPH
# SEPARATOR, and IDEOGRAPHIC SPACE).
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


def strip(col: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, as Python's ``str.strip()`` does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def remove_whitespace(col: Column | str) -> Column:
    """Remove every whitespace character, Unicode ones included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, WHITESPACE_CLASS, "")


def regex_quote(text: str) -> str:
    """Quote ``text`` for a Java regular expression: ASCII punctuation is escaped."""
    return re.sub(r"([^A-Za-z0-9\u0080-\U0010ffff])", r"\\\1", text)


def drop_prefix(col: Column | str, n: int) -> Column:
    """The text after the first ``n`` characters (empty when shorter)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, n + 1, 1 << 30)


def number_text(col: Column | str = "number") -> Column:
    """A PR number as text, the sort key of every release-note table ('100' before '99')."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
