"""encore: a PySpark engine for music-listening analytics.

It reads plays, a song catalogue and user records, profiles and cleans them,
joins them into enriched plays and computes KPIs per genre and per hour of day,
then loads the results into a warehouse table while retiring each input file
once. Every step is a DataFrame transformation, so Catalyst plans the whole run
and the work spreads over the cluster.

Subpackages:

- ``functions``: column expressions (time parsing, null tokens, paths, JSON).
- ``sources``: table, CSV, landing-bucket, JDBC and payload readers.
- ``operators``: joins, KPIs, rankings, sketches, profiling and data checks.
- ``sinks``: CSV, Parquet-table and JDBC writers.
- ``plans``: end-to-end batch jobs and report functions over a table folder.
- ``streaming``: Structured Streaming ingestion and running KPIs.
"""

__version__ = "0.1.0"
