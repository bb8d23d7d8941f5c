"""cadence: software-delivery metrics on Apache Spark.

Loads merged pull requests and team ownership from landed API pages into
Parquet tables, and computes lead time (first commit to merge) and release
frequency for an organisation and for each team, as daily trailing-window
series with exact percentiles, plus reports and data-quality checks.
"""

__version__ = "0.1.0"
