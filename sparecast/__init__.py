"""Demand forecasting and forecast evaluation over very many time series, on Spark.

The package is a set of DataFrame-to-DataFrame functions on long tables:

* ``sources``   -- fixed schemas, Parquet / CSV / JDBC readers and result-table sinks
* ``functions`` -- column expressions (date keys, rounding, error bands, calendar fields)
* ``operators`` -- cleaning, aggregation, gap filling, windows, reshaping, per-series
  autoregression, scaling and evaluation
* ``plans``     -- end-to-end jobs (forecast runs, accuracy reports, feature tables, profiles)
* ``streaming`` -- continuous ingestion and continuously updated daily demand
"""

__version__ = "0.1.0"
