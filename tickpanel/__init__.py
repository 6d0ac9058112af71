"""tickpanel: Spark DataFrame jobs for intraday panel data.

The package turns delivered intraday bars and daily risk rows into a
per-instrument, per-day feature table (forward target, lagged returns and
volumes, liquidity weights, a market-regime label), scores stored feature
rows with a regression-tree ensemble and reports weighted R².

Layout:

* ``functions``  column expressions (time parsing, finite values, file dates)
* ``sources``    table readers, date-range scans, writers and upserts
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      batch jobs composed from operators, one per published query
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from tickpanel.config import PanelConfig

__all__ = ["PanelConfig"]
