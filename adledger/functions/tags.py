"""Targeting tag lists.

``tag_ids`` holds comma-separated ``tagType:tagId`` pairs. A piece counts only
when both sides are ASCII digit runs whose values fit 32 bits; anything else
(empty pieces, ``-``, spaces, stray text) is skipped. Order and repeats are
kept. An array of structs is used rather than a map because tag types repeat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_STRUCT = "struct<tag_type:int,tag_id:int>"


def parse_tags(tag_ids: Column | str) -> Column:
    """``array<struct<tag_type:int,tag_id:int>>``; empty, never null, for non-null input."""
    tag_ids = F.col(tag_ids) if isinstance(tag_ids, str) else tag_ids
    pieces = F.split(tag_ids, ",", -1)
    shaped = F.filter(pieces, lambda p: p.rlike("\\A[0-9]+:[0-9]+\\z"))
    pairs = F.transform(
        shaped,
        lambda p: F.struct(
            F.substring_index(p, ":", 1).try_cast("int").alias("tag_type"),
            F.substring_index(p, ":", -1).try_cast("int").alias("tag_id"),
        ),
    )
    kept = F.filter(pairs, lambda t: t["tag_type"].isNotNull() & t["tag_id"].isNotNull())
    return F.coalesce(kept, F.array().cast(f"array<{TAG_STRUCT}>"))
