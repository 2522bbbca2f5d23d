"""carelake: batch jobs for patient records collected across many health sites.

The library pulls source tables into an append-only target as cleaned, numbered
snapshots; refreshes staging tables and runs site reports for all sites in one
pass; merges, archives and publishes report files; and reconciles the patient
ids an external API reports against the register. Every job is a Spark
DataFrame plan: sites are a column to group and partition by, never a loop on
the driver.

Layout:

- ``functions``: column expressions (id text, CSV fields, JSON ids, dates).
- ``operators``: DataFrame-to-DataFrame steps (cleaning, pulls, reports, ...).
- ``sources`` and ``sinks``: reading and writing tables, CSV files, the API.
- ``plans``: whole jobs that take ``(spark, root)``, where ``root`` is the
  folder holding the tables as ``<name>.parquet``.
- ``streaming``: Structured Streaming jobs over arriving visit rows.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
