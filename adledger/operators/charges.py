"""The two charging rules, on tables.

``micro_batch_charges`` is what the deployed streaming job bills: exposures
are cut into 10 s arrival batches, reduced to one per sid and batch, then
suppressed across batches; each search meets the survivors of its own batch
and the next. Event times are never compared.

``event_time_charges`` is the documented rule: each distinct search row is
charged once, at its earliest exposure within 20 s after the search; arrival
plays no part.

Both take typed searches (``sid`` .. ``bid`` plus ``arrival_ms`` for the
micro-batch rule) and typed exposures (``sid, expose_ts`` plus
``arrival_ms``) and return charges: ``expose_ts`` then the 19 search columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adledger.operators.batches import assign_batch, dedup_in_batch, suppress_repeats, visible_batches
from adledger.operators.horizon import earliest_exposure_within_horizon
from adledger.schema import BATCH_MS, CHARGE_COLUMNS, HORIZON_MS, SEARCH_COLUMNS


def surviving_exposures(exposures: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """``sid, batch, expose_ts`` of exposures surviving dedup and suppression."""
    return suppress_repeats(dedup_in_batch(assign_batch(exposures.select("sid", "expose_ts", "arrival_ms"),
                                                        batch_ms=batch_ms)))


def batched_searches(searches: DataFrame, batch_ms: int = BATCH_MS, record_key: tuple[str, ...] | None = None,
                     columns: tuple[str, ...] = SEARCH_COLUMNS) -> DataFrame:
    """``columns`` (all search columns by default; ``sid`` is always kept) plus ``search_batch``, partitioned for the charge join.

    With ``record_key`` (e.g. ``("partition", "offset")``), redelivered copies
    of a search record (equal in every column) are removed inside the join's
    own ``(sid, batch)`` partitioning: the wide search rows are then shuffled
    once, not once for the dedup and again for the join.
    """
    keep = ["sid", *[c for c in columns if c != "sid"], "arrival_ms", *(record_key or ())]
    s = assign_batch(searches.select(*keep), batch_ms=batch_ms, name="search_batch")
    return s.repartition("sid", "search_batch").distinct() if record_key else s


def charge_survivors(batched: DataFrame, survivors: DataFrame, window_batches: int = 2,
                     with_batch: bool = False, columns: tuple[str, ...] = SEARCH_COLUMNS) -> DataFrame:
    """Join batched searches with surviving exposures: the micro-batch charges.

    An equi-join on ``(sid, batch)``, which spreads a hot sid over its
    batches; the survivors side holds one narrow row per key and batch it
    is visible in.
    """
    visible = visible_batches(survivors, window_batches).withColumnRenamed("batch", "_expose_batch")
    joined = batched.join(visible, ["sid", "search_batch"], "inner")
    cols = ["expose_ts", *columns] + (["_expose_batch"] if with_batch else [])
    out = joined.select(*cols)
    return out.withColumnRenamed("_expose_batch", "batch") if with_batch else out


def micro_batch_charges(
    searches: DataFrame,
    exposures: DataFrame,
    batch_ms: int = BATCH_MS,
    window_batches: int = 2,
    with_batch: bool = False,
    record_key: tuple[str, ...] | None = None,
    columns: tuple[str, ...] = SEARCH_COLUMNS,
) -> DataFrame:
    """Charges of the micro-batch rule; repeated search rows are charged each time.

    A search row is charged at most once: survivors of one sid are never in
    consecutive batches, and a search sees two. ``record_key`` removes
    redelivered search records (see ``batched_searches``); ``with_batch``
    adds ``batch``, the exposure's arrival batch. ``columns`` selects the search
    columns of the result, so that a total over a few of them shuffles no others.
    """
    return charge_survivors(
        batched_searches(searches, batch_ms, record_key, columns),
        surviving_exposures(exposures, batch_ms),
        window_batches,
        with_batch,
        columns,
    )


def event_time_charges(searches: DataFrame, exposures: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Charges of the documented rule, one per distinct search row."""
    return earliest_exposure_within_horizon(
        searches.select(*SEARCH_COLUMNS), exposures.select("sid", "expose_ts"), list(SEARCH_COLUMNS), horizon_ms
    ).select(*CHARGE_COLUMNS)
