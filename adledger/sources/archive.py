"""Archived ad-server log files, for backfills.

Log files are copied per day and hour as
``archive/dt=YYYY-MM-DD/hour=HH/<server>.log``. Each file begins with a
one-field ``#fields`` comment and then mixes search, exposure and charge lines
in time order. A file occasionally gets uploaded twice, the copy under the
rotated name ``<name>.log.1``; its lines then repeat under that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

ROTATED_SUFFIX = ".1"


def read_log_files(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """Read log files as ``path, line_no, value``.

    Lines end at ``\\n`` and keep everything else, a carriage return
    included. Line numbers come from a window over the file path ordered by
    the split offset and the position within the split, so they are 1-based
    and contiguous per file; one file (an hour of one server) is the largest
    group. ``path`` is made relative to ``base`` when given, matching the
    archive layout.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            "value",
        )
    )
    in_file = Window.partitionBy("path").orderBy("_block", "_pos")
    numbered = raw.select("path", F.row_number().over(in_file).cast("long").alias("line_no"), "value")
    if base is not None:
        prefix = base.rstrip("/") + "/"
        numbered = numbered.withColumn(
            "path", F.regexp_replace("path", "^.*?" + _regex_quote(prefix.lstrip("/")), "")
        )
    return numbered


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def drop_rotated_copies(lines: DataFrame) -> DataFrame:
    """Count a line repeated under a rotated path (``<path>.1``) once.

    A line is dropped when its path ends in ``.1`` and the same line number
    with the same text exists under the path without the suffix. This is an
    anti join on (original path, line number, text): an equi-join whose keys
    are close to unique, so it shuffles evenly.
    """
    rotated = lines.where(F.col("path").endswith(ROTATED_SUFFIX)).select(
        F.expr(f"substring(path, 1, length(path) - {len(ROTATED_SUFFIX)})").alias("_orig"),
        F.col("path").alias("_rot"),
        F.col("line_no").alias("_ln"),
        F.col("value").alias("_val"),
    )
    originals = lines.select(
        F.col("path").alias("_orig"), F.col("line_no").alias("_ln"), F.col("value").alias("_val")
    )
    copies = rotated.join(originals, ["_orig", "_ln", "_val"], "left_semi").select(
        F.col("_rot").alias("path"), F.col("_ln").alias("line_no")
    )
    return lines.join(copies, ["path", "line_no"], "left_anti")
