"""Arrival batches of the deployed micro-batch job, on tables.

The live job cuts both logs into 10 s arrival batches. Per batch it keeps one
exposure per sid, then removes sids that *survived* the previous batch; a
search stays visible for its own batch and the next.

Suppression is a recurrence, ``K(b) = D(b) - K(b-1)`` (``D`` the sids
exposed in batch ``b``, ``K`` the survivors). Within a run of consecutive
batches holding a sid, the 1st, 3rd, 5th... batch therefore survive, and a
batch without the sid ends the run. That closed form needs no iteration: one
window over the sid ordered by batch marks run starts with ``lag`` and
carries them forward with a running ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import floor_div
from adledger.schema import BATCH_MS


def assign_batch(df: DataFrame, time_col: str = "arrival_ms", batch_ms: int = BATCH_MS,
                 name: str = "batch") -> DataFrame:
    """Add ``batch = floor(time / batch_ms)``."""
    return df.withColumn(name, floor_div(time_col, batch_ms))


def dedup_in_batch(exposures: DataFrame) -> DataFrame:
    """One row per (sid, batch): the least ``expose_ts`` and the record count.

    A hash aggregate with map-side partial aggregation, so a hot sid (the
    ``-`` placeholder) is combined before the shuffle and cannot swamp a task.
    """
    return exposures.groupBy("sid", "batch").agg(
        F.min("expose_ts").alias("expose_ts"), F.count(F.lit(1)).alias("exposures")
    )


def suppress_repeats(deduped: DataFrame) -> DataFrame:
    """Survivors of cross-batch suppression: ``sid, batch, expose_ts``.

    Input has at most one row per (sid, batch), so one sid's window holds at
    most one row per 10 s of the time span covered, whatever its traffic.
    """
    by_sid = Window.partitionBy("sid").orderBy("batch")
    run_start = F.when(
        F.lag("batch").over(by_sid).isNull() | (F.lag("batch").over(by_sid) != F.col("batch") - 1),
        F.col("batch"),
    )
    so_far = by_sid.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        deduped.withColumn("_start", run_start)
        .withColumn("_run", F.max("_start").over(so_far))
        .where(((F.col("batch") - F.col("_run")) % 2) == 0)
        .select("sid", "batch", "expose_ts")
    )


def visible_batches(survivors: DataFrame, window_batches: int = 2, name: str = "search_batch") -> DataFrame:
    """Each survivor once per search batch that can see it.

    A search of batch ``b`` is visible while batches ``b .. b+window-1`` are
    processed, so a survivor of batch ``e`` meets searches of batches
    ``e-window+1 .. e``. Expanding the survivors (one narrow row per sid and
    batch) instead of the wide search rows keeps the join an equi-join on
    ``(sid, batch)``, which spreads a hot sid over its batches.
    """
    offsets = F.sequence(F.lit(0), F.lit(window_batches - 1))
    return (
        survivors.withColumn("_lag", F.explode(offsets))
        .withColumn(name, F.col("batch") - F.col("_lag"))
        .drop("_lag")
    )


def slide_searches(searches: DataFrame, window_batches: int = 2, name: str = "visible_batch") -> DataFrame:
    """Each search once per batch whose processing can see it: ``b .. b+window-1``.

    The live job's sliding window (20 s long, 10 s step) in integer form.
    Joining these rows with the survivors on ``(sid, visible_batch)`` gives
    the same matches as ``visible_batches``; the charging rule uses that
    mirror form because it copies the narrow survivor rows instead of the
    wide search rows.
    """
    offsets = F.sequence(F.lit(0), F.lit(window_batches - 1))
    return (
        searches.withColumn("_lag", F.explode(offsets))
        .withColumn(name, F.col("batch") + F.col("_lag"))
        .drop("_lag")
    )
