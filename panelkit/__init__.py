"""panelkit: Spark jobs for daily per-location epidemic panels.

The package turns raw case and vaccination deliveries into clean typed
tables and answers the analyses, views and dashboard datasets built on them.
Every public function is a declarative DataFrame transformation, so Catalyst
prunes columns, pushes filters into the Parquet scans and plans the shuffles.

Layout:

- ``functions``  Column expressions: exact rounded ratios, text-to-number and
  text-to-date parsing, white-space cleaning.
- ``operators``  DataFrame building blocks: filters, the panel join, grouped
  aggregates, running and trailing windows, data-quality steps.
- ``sources``    Table readers with explicit schemas, CSV delivery loader.
- ``plans``      The analyses, published views, dashboard datasets,
  diagnostics and the silver batch build.
- ``streaming``  Exactly-once ingestion of deliveries and the streaming
  upsert into silver.
- ``jobs``       One function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
