"""Exact top-k search by inner product, with distributed histogram selection.

All rows are scored against a block of queries in each pass. Histograms of the
scores, summed over all partitions, narrow the range that holds each query's kth
score. A last pass keeps the scores from there up and ranks them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

SCALE = 1024
TOP = 10
QUERY_EVERY = 100
#: Queries per pass: the part of the query set that the driver and each task hold at a time.
BLOCK = 1024
BUCKETS = 256
#: A range is narrow enough when no more than this many scores per wanted one lie above its lower end.
SLACK = 4


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if one is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def scores(batch: pd.DataFrame, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products (queries by rows), and which of them count: all but a query's own row."""
    rows = np.stack(batch["v"].to_numpy()).astype(np.int64)
    size = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    # Products of doubles are exact as long as no sum passes 2 ** 53.
    product = (queries.astype(float) @ rows.T.astype(float)).astype(np.int64) if size < 2**53 else queries @ rows.T
    return product, ids[:, None] != batch["vec_id"].to_numpy()[None, :]


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, top: int) -> DataFrame:
    """The ``top`` best rows of ``vectors(vec_id, v)`` for each query of one block."""
    n = len(ids)
    norm = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0] or 0.0
    bound = np.ceil(np.sqrt((queries.astype(float) ** 2).sum(axis=1) * norm)).astype(np.int64) + 1
    low, width, above = -bound, (2 * bound) // BUCKETS + 1, np.zeros(n, dtype=np.int64)
    # Scores from ``end`` up are in ``above``; the buckets of a narrowed range may reach past it.
    end = bound + 1
    active = np.ones(n, dtype=bool)
    while active.any():

        def count(batches: Iterator[pd.DataFrame], low=low, width=width, end=end, active=active) -> Iterator[pd.DataFrame]:
            which = np.nonzero(active)[0]
            total = np.zeros(len(which) * BUCKETS, dtype=np.int64)
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    product, counts = scores(batch.iloc[at : at + 1024], ids[which], queries[which])
                    bucket = (product - low[which, None]) // width[which, None]
                    counts &= (bucket >= 0) & (bucket < BUCKETS) & (product < end[which, None])
                    total += np.bincount((bucket + np.arange(len(which))[:, None] * BUCKETS)[counts], minlength=len(total))
            held = np.nonzero(total)[0]
            yield pd.DataFrame({"query": which[held // BUCKETS], "bucket": held % BUCKETS, "n": total[held]})

        histogram = vectors.mapInPandas(count, "query int, bucket int, n long").groupBy("query", "bucket").agg(F.sum("n").alias("n"))
        # At most BLOCK * BUCKETS counts, whatever the number of rows.
        counted = np.zeros((n, BUCKETS), dtype=np.int64)
        found = histogram.toArrow()
        counted[found["query"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
        upper = above[:, None] + counted[:, ::-1].cumsum(axis=1)[:, ::-1]
        for q in np.nonzero(active)[0]:
            reached = np.nonzero(upper[q] >= top)[0]
            if not len(reached):  # fewer scores than wanted: all of them count
                active[q] = False
                continue
            at = reached[-1]
            low[q] += at * width[q]
            end[q] = min(end[q], low[q] + width[q])
            active[q] = width[q] > 1 and upper[q, at] > SLACK * top
            above[q] = upper[q, at] - counted[q, at]
            width[q] = -(-width[q] // BUCKETS)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.iloc[at : at + 1024]
                product, counts = scores(some, ids, queries)
                q, row = np.nonzero(counts & (product >= low[:, None]))
                out = pd.DataFrame({"query_id": ids[q], "vec_id": some["vec_id"].to_numpy()[row], "score": product[q, row]})
                # Ties may be many: no row beyond a batch's own best can be among the best of all.
                yield out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(top)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    hits = vectors.mapInPandas(best, "query_id long, vec_id long, score long")
    return hits.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``top`` rows by inner product.

    Both tables hold ``vec_id`` and ``v``, an array of whole numbers; equal scores
    rank by the smaller vec_id. Rows whose array is null or empty, or whose id is
    null, take no part, and a query meets only rows of its own length. A query id
    that repeats is asked once, with its smallest vector, and never matches rows
    of its own id. Other columns are ignored.
    """
    vectors = stored(vectors.select("vec_id", "v").where("vec_id is not null and size(v) > 0"))
    asked = stored(queries.where("vec_id is not null and size(v) > 0").groupBy("vec_id").agg(F.min("v").alias("v")))
    found = []
    block: list = []

    def finish() -> None:
        ids, numbers = np.array([r["vec_id"] for r in block]), np.array([r["v"] for r in block], dtype=np.int64)
        found.append(stored(search_block(vectors.where(F.size("v") == numbers.shape[1]), ids, numbers, top)))
        block.clear()

    for row in asked.orderBy(F.size("v"), "vec_id").toLocalIterator():
        if block and (len(block) == BLOCK or len(block[0]["v"]) != len(row["v"])):
            finish()
        block.append(row)
    if block:
        finish()
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.union, found)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
