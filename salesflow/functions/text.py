"""Text expressions: Unicode-aware stripping, NA tokens and NULL-safe pattern tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: ASCII blanks and controls
# (tab, line feed, vertical tab, form feed, carriage return, space), next line,
# no-break space, Ogham space mark, the en quad to hair space range, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Written as Java regex escapes.
WHITESPACE_CLASS = r"[\t\n\u000B\f\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


# The same characters as a plain string, for the character-set trim.
WHITESPACE_CHARS = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text and NULL are unchanged.

    A character-set trim, not a regular expression, so it stays cheap in generated code."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def null_if_token(col: Column, tokens: Iterable[str]) -> Column:
    """NULL where the value equals one of ``tokens`` exactly (no trimming, case-sensitive)."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``, a final line break included; NULL values
    give False, never NULL."""
    return F.coalesce(col.rlike(rf"\A(?:{pattern})\z"), F.lit(False))


def starts_with(col: Column, prefix: str) -> Column:
    """Case-sensitive literal prefix test that is False, not NULL, for a NULL value."""
    return F.coalesce(col.startswith(prefix), F.lit(False))
