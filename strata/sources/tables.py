"""Landing tables stored as Parquet, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landing_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the landing table ``name`` (``<base_dir>/<name>.parquet``).

    Only the columns and rows a job uses are read: Catalyst prunes the Parquet
    columns and pushes filters into the scan.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
