"""loadlens: hourly load forecasting, classifier evaluation and run-history analytics on Spark.

The package is organised by role:

* ``sources``   - declared schemas and readers for the input tables and file stores
* ``functions`` - column expressions (NaN handling, epoch arithmetic, run-name parsing)
* ``operators`` - DataFrame -> DataFrame building blocks (time series, metrics, history, models)
* ``plans``     - named jobs that read a folder of tables and return one result DataFrame
* ``sinks``     - append and snapshot writers for the tracking tables
* ``streaming`` - Structured Streaming jobs over the reading feed and the metric log
"""

__version__ = "0.1.0"
