"""sitescope: Spark-native data work around bulk web-page audits.

The library turns stored audit inputs (scan requests, URL lists, fetched robots.txt and
sitemap bodies, run-folder listings, JSON audit reports and the auditor's event log) into
audit targets, audit plans, typed metrics, per-device summaries and reports.  Every step is a
function from DataFrames to a DataFrame built from Spark's built-in operators, so Catalyst
plans it and it runs on any cluster size.
"""

__version__ = "0.1.0"
