"""Stored tables addressed by path: create, overwrite, append and stage.

Tables are plain Parquet (or another file format) folders, so they work on any
shared file system without a metastore. Tables that must survive a stopped write, or are
replaced by content computed from them, are kept by ``operators.commits`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.session import scratch_path


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as the JVM's path object, with the file system that holds it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a table folder exists at ``path`` (a file-system check, no Spark job)."""
    jvm_path, fs = hadoop_path(spark, path)
    return bool(fs.exists(jvm_path))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of ``schema`` built on the JVM side (no Python worker)."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet",
              partition_by: list[str] | None = None) -> None:
    """Create or fully replace the table at ``path`` with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet",
           partition_by: list[str] | None = None) -> None:
    """Add rows without deduplication; creates the table on first use."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stage(df: DataFrame, purpose: str = "stage") -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder below the shared checkpoint root and read it back.

    The returned DataFrame no longer depends on how ``df`` was computed (a lost
    executor re-reads the staged files), and unlike ``checkpoint()`` the plan runs once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and forget how it was computed."""
    return stage(df, "lineage")[0]
