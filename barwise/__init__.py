"""barwise: daily stock-bar loading, cleaning and analytics on Spark.

The package turns landed market-data vendor responses into a deduplicated
price history and builds the analysis tables on top of it: volatility
profiles, volume-spike outcomes and seasonal (January-effect) patterns,
together with the data tests that guard them.

Everything is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
