"""Tables stored under a name in Spark's catalog, so that others can query them by it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database if it is missing; its tables are stored below ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def save(df: DataFrame, database: str, table: str) -> DataFrame:
    """Store ``df`` as the named table, replacing an earlier one, and return the table."""
    df.write.mode("overwrite").saveAsTable(f"`{database}`.`{table}`")
    return df.sparkSession.table(f"`{database}`.`{table}`")


def row_counts(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """``table_name`` and ``row_count`` of the named tables."""
    return reduce(DataFrame.unionByName, [
        spark.table(f"`{database}`.`{table}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "row_count") for table in tables])
