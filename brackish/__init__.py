"""brackish: sensor time-series cleaning, features and forecasting for water-quality data on Spark.

Subpackages: `functions` (column expressions), `operators` (table transformations), `sources`
(export readers), `plans` (named jobs over whole tables) and `streaming` (incremental ingest).
"""
