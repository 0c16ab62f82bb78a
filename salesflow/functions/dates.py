"""Date expressions for local (time-zone free) timestamps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _iso_shaped(text: Column) -> Column:
    # Every digit in its place; a character translation, not a regular expression.
    return F.translate(text, "123456789", "000000000") == "0000-00-00 00:00:00"


def parse_local_datetime(text: Column, formats: Iterable[tuple[str, str]], what: str) -> Column:
    """Parse text into a TIMESTAMP_NTZ, trying each ``(shape_regex, pattern)`` in order.

    The value keeps its wall-clock time; no session time zone is applied. NULL stays NULL.
    Text that matches no shape, or matches a shape but is not a valid date-time, fails the
    job with an error naming the value, also when ANSI mode is off. The ISO layout is
    recognised by its digits and separators and parsed with a cast, Spark's fastest path.
    """
    parsed = None
    for shape, pattern in formats:
        if pattern == ISO_PATTERN:
            test, branch = _iso_shaped(text), text.cast("timestamp_ntz")
        else:
            test, branch = text.rlike(shape), F.to_timestamp_ntz(text, F.lit(pattern))
        parsed = F.when(test, branch) if parsed is None else parsed.when(test, branch)
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), text, F.lit("'")))
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(), failure).otherwise(parsed)


def is_local_datetime(text: Column, formats: Iterable[tuple[str, str]]) -> Column:
    """Whether :func:`parse_local_datetime` accepts the text; it accepts NULL."""
    readable = text.isNull()
    for shape, pattern in formats:
        if pattern == ISO_PATTERN:
            readable = readable | (_iso_shaped(text) & text.try_cast("timestamp_ntz").isNotNull())
        else:
            readable = readable | (text.rlike(shape) & F.try_to_timestamp(text, F.lit(pattern)).isNotNull())
    return readable


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp, built from its fields so no time-zone rule can shift it."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)
