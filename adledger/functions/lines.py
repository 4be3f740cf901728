"""Formatting typed rows back into log lines.

Lines are rebuilt from parsed values, never passed through: integers are
written in plain decimal (so ``+0300`` becomes ``300`` and full-width digits
become ASCII) and text verbatim. ``concat_ws`` skips nulls, which would shift
positions; ingest never produces nulls in these columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adledger.schema import CHARGE_CODE, SEARCH_CODE, SEARCH_FIELDS


def search_line(prefix: str = "") -> Column:
    """The 20-field search line of the row's 19 search columns."""
    parts = [F.lit(str(SEARCH_CODE))]
    for f in SEARCH_FIELDS:
        c = F.col(prefix + f.name)
        parts.append(c.cast("string") if f.is_integer else c)
    return F.concat_ws("\t", *parts)


def charge_line(expose_ts: str = "expose_ts", prefix: str = "") -> Column:
    """The 22-field charge line: ``2``, the exposure time, then the search line."""
    return F.concat_ws("\t", F.lit(str(CHARGE_CODE)), F.col(expose_ts).cast("string"), search_line(prefix))
