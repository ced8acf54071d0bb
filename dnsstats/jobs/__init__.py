"""Ready-made jobs over a folder of Parquet tables.

Every job is a function ``(spark, folder) -> DataFrame``:

* ``packets``: over the decoded packet table ``dns_packets`` (and
  ``sensors``, ``label_lists``, ``pages``): projections, counts,
  entropies, rankings, hourly and per-level views, deduplication and
  reports.  Each has a ``*_SQL`` DuckDB statement of its result beside it.
* ``captures``: over ``capture_files`` (delivered capture files) and
  ``capture_frames`` (frames already cut out): scans, decoding, file
  validation and summaries, the capture report and the packet-table ingest.
* ``estimates``: bounded-memory estimates and sampled entropy.
"""
