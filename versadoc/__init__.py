"""versadoc: versioned JSON document tables on Spark.

A document table is an ordinary columnar table with one row per document
version (``uri``, ``version``, ``collections``, ``content`` and optional
placement columns).  The package reads such tables as of a chosen version,
fetches and upserts documents by URI, turns relational rows into JSON
documents and documents back into typed rows, splits work into bounded
batches balanced over hosts and shards, and trains, scores and evaluates
random-forest classifiers whose results are stored back as documents.

Every operator is a plain function from DataFrames to a DataFrame, so it
composes with ``DataFrame.transform`` and is planned by Catalyst.
"""

__version__ = "0.1.0"
