"""cambista: Spark jobs for market-price snapshots and official exchange-rate archives.

The package is organised by role:

- ``functions``: column expressions (price parsing, strict decimals, exact rounding,
  canonical number text, ISO time text) that stay inside Spark's generated code.
- ``sources``: typed scans of the landed tables and of published CSV/JSON archives,
  and the partitioned sinks that write them.
- ``operators``: ``DataFrame -> DataFrame`` jobs (bars, snapshots, history, rates,
  documents, backfill).
- ``plans``: end-to-end jobs of ``(spark, base_dir)`` that read the landed tables and
  compose operators.
- ``streaming``: Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"
