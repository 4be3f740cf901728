"""Landed log tables.

A landing folder holds one Parquet table per source, as written by the
landing job or a Kafka-to-Parquet export:

* ``search_topic.parquet``, ``expose_topic.parquet``: records of the
  ``ad-search`` and ``ad-expose`` topics in Spark's Kafka source schema;
* ``search_topic_b.parquet``: records of the second ad-server site's searches
  (topic ``ad-search-b``, same line format, its own partitions and offsets);
* ``archive_lines.parquet``: ``path, line_no, value`` lines of archived
  ad-server log files, for backfills.

Only the columns a job needs are read; Parquet prunes the rest at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SEARCH_TABLE = "search_topic.parquet"
SECOND_SITE_TABLE = "search_topic_b.parquet"
EXPOSE_TABLE = "expose_topic.parquet"
ARCHIVE_TABLE = "archive_lines.parquet"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, name))


def search_records(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, SEARCH_TABLE)


def second_site_records(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, SECOND_SITE_TABLE)


def expose_records(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, EXPOSE_TABLE)


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Both topic tables as one DataFrame; ``topic`` tells them apart."""
    return search_records(spark, root).unionByName(expose_records(spark, root))


def archive_table(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, ARCHIVE_TABLE)
