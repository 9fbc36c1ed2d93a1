"""geopulse: location-tagged mobile network event analytics on Spark.

The package turns raw ``;``-delimited event lines into validated records,
location and demographic counts (per batch, running, seeded, filtered),
JSON documents for a dashboard, and the enriched test feeds built from the
weekly extracts.  Every transform is a function over DataFrames built from
Spark's own column expressions, so the same code serves tables and streams.

Layout:

* ``functions``  column expressions (line splitting, keys, typed casts,
  report time, JSON documents, line encoding)
* ``operators``  DataFrame transforms (parsing, counts, joins, positions,
  sampling, summaries, sketches, forecasts, clusters)
* ``sources``    table, delimited file and line stream readers
* ``streaming``  replay of tables as arrival batches, snapshot and document
  sinks, restart-safe running counts
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
