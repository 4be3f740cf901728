"""Splitting a log line into positional fields.

Lines are split at every tab; trailing empty fields do not count, while
leading and inner empty fields do. There is no quoting and nothing is trimmed
except the trailing tabs, which ``rtrim`` with a tab as the trim character
removes without a regex. Splitting on a single literal tab takes the JDK's
non-regex fast path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _without_trailing_tabs(line: Column) -> Column:
    return F.rtrim(line, F.lit("\t"))


def split_fields(line: Column | str) -> Column:
    """The line's fields as ``array<string>``; an empty or all-tab line has none."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = _without_trailing_tabs(line)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\t", -1))


def field_count(fields: Column | str) -> Column:
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.size(fields)


def field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position, or null when the line is shorter."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, position)
