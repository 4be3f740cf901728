"""The integer grammar of numeric log fields.

Integer text is an optional ``+`` or ``-`` followed by one or more decimal
digits, with nothing else: no spaces, decimal points or carriage returns.
Any Unicode decimal digit counts (full-width ``０``-``９`` included), as it
does for ``Long.parseLong`` on the ad servers. The value must fit the target
column type; text beyond it is not an integer.

Digits are mapped to ASCII with one ``translate`` whose tables are derived
from the Unicode database by rule (every character of category ``Nd`` maps to
its decimal value), then checked with a regex and cast with ``try_cast``,
which yields null on overflow. ``try_cast`` alone is not enough: it accepts
surrounding whitespace.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = "[+-]?[0-9]+"


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """(non-ASCII decimal digits, their ASCII values), derived from ``unicodedata``."""
    digits = [
        chr(cp)
        for cp in range(0x80, sys.maxunicode + 1)
        if unicodedata.category(chr(cp)) == "Nd"
    ]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


def ascii_digits(text: Column) -> Column:
    source, target = decimal_digit_table()
    return F.translate(text, source, target)


def is_integer_text(text: Column, dtype: T.DataType = T.LongType()) -> Column:
    """True when ``text`` is integer text whose value fits ``dtype``."""
    return integer_or_null(text, dtype).isNotNull()


def integer_or_null(text: Column, dtype: T.DataType = T.LongType()) -> Column:
    """The value of integer text, or null when the text is not one.

    Plain ASCII integer text, the common case, is cast directly; only other
    text goes through the digit translation.
    """
    pattern = "\\A" + INTEGER_PATTERN + "\\z"
    normalised = ascii_digits(text)
    return F.when(text.rlike(pattern), text.try_cast(dtype)).otherwise(
        F.when(normalised.rlike(pattern), normalised.try_cast(dtype))
    )


def lenient_integer(text: Column, dtype: T.DataType, default: int) -> Column:
    """The value of integer text, or ``default`` when the text is not one (never null)."""
    return F.coalesce(integer_or_null(text, dtype), F.lit(default).cast(dtype))
