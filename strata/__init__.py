"""strata: layered (bronze, silver, gold) batch and streaming jobs on Apache Spark.

The package loads landing deliveries (CSV and JSON files or Parquet tables), keeps an
incremental watermark ledger, cleans and flattens records, merges them into stored
tables and computes loan, movie-rating and ad-campaign analyses. Every step is a
DataFrame plan, so Catalyst and AQE choose the physical strategy.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
