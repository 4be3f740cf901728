"""adledger: ad-serving log billing on Apache Spark.

Turns tab-separated ad *search* and *exposure* log lines into *charges*:
one billed exposure per matched search. Everything is expressed with the
DataFrame API so that Catalyst plans it and it scales out with the data:

* ``sources``    read landed Kafka topic tables, archived log files, live topics
* ``functions``  column expressions: field splitting, integer grammar, tags, lines
* ``operators``  DataFrame -> DataFrame building blocks (ingest, batches, joins)
* ``plans``      the named reports and jobs, each ``(spark, landed_root) -> DataFrame``
* ``streaming``  Structured Streaming forms of the charging and landing jobs
"""

__version__ = "0.1.0"
