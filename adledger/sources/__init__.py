"""Where log records come from: landed topic tables, archived log files and
live Kafka topics or sockets. Every reader yields Spark DataFrames."""

from adledger.sources.landed import archive_table, expose_records, search_records, topic_records
from adledger.sources.topics import drop_redelivered, kafka_lines

__all__ = [
    "archive_table",
    "drop_redelivered",
    "expose_records",
    "kafka_lines",
    "search_records",
    "topic_records",
]
