"""marquee: Spark-native analytics for catalogs of film and TV titles.

The library is a set of composable ``DataFrame -> DataFrame`` operators and the
jobs built from them: typed ingestion of tab-separated title files, profiling,
catalog queries (aggregates, top-k, joins, windows), rating-feed merges, MLlib
models and CSV export, plus Structured Streaming variants of the incremental
jobs. Nothing here creates a session or collects a table to the driver; the
caller supplies the ``SparkSession`` and the paths.
"""

__version__ = "0.1.0"

__all__ = ["schema", "__version__"]
