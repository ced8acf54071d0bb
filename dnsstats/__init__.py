"""dnsstats: DNS traffic analytics on Apache Spark.

Packet captures become typed DataFrames (``dnsstats.sources``); name
expressions and entropy aggregates (``dnsstats.functions``) build the
operators (``dnsstats.operators``): name and suffix frequencies, global,
per-suffix, per-group and joint entropies, rankings and bounded-memory
estimates.  ``dnsstats.plans`` holds the end-to-end reports and the stored
packet table, ``dnsstats.streaming`` the Structured Streaming jobs, and
``dnsstats.jobs`` ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
