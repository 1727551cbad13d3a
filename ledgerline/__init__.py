"""ledgerline: retail event feeds to clean facts and regional financial summaries on Spark.

Layers:

* ``sources``   read message tables (batch, file stream or Kafka) and decode them.
* ``functions`` column-level helpers (JSON fields, calendar, money, labels, keys).
* ``operators`` DataFrame -> DataFrame building blocks (parse, deduplicate,
  validate, roll up, type-2 history) that work on batch and streaming input.
* ``sinks``     replay-safe writers (partition overwrite, run markers, snapshots).
* ``plans``     the published queries, each a function of ``(spark, root)`` where
  ``root`` is the folder holding the message tables.
* ``streaming`` the incremental jobs: landing, cleaning, windowed summaries,
  dimension upkeep and the end-to-end refresh.
"""

__version__ = "0.1.0"
