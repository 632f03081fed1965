"""stockyard: stock-market ELT and analytics as composable Spark DataFrame functions.

Raw exchange feeds (company lists, quote snapshots, broker holdings, stored API
responses and scraped pages) are landed, cleaned, deduplicated, kept as
incremental history and turned into dimensions, market reports, rolling
indicators and broker sentiment.  Every model is a pure ``DataFrame -> DataFrame``
function in :mod:`stockyard.plans`; reading and writing happen at the edges in
:mod:`stockyard.sources` and :mod:`stockyard.sinks`; :mod:`stockyard.jobs` wires
them into runnable jobs over a folder of landed Parquet tables.
"""

__version__ = "0.1.0"
