"""Delivery files: typed CSV scans, incremental scans by file time, JSON arrays, lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.sinks import stage
from strata.session import scratch_path
from strata.sources.json_arrays import json_array_records

# CSV dialect of the deliveries: a header row, RFC 4180 quoting ("" inside quotes),
# values kept exactly as written (no trimming), UTF-8 text. An unquoted empty field
# is NULL and a quoted empty field ("") is the empty string; Spark's default would
# read both as NULL, so the NULL marker is set to a character no delivery contains.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}

# JSON arrays up to this size are left to one task each.
SPLIT_JSON_ABOVE = 512 * 2**20


def file_modified() -> Column:
    """Modification time of the file a row was read from."""
    return F.col("_metadata.file_modification_time")


def file_name() -> Column:
    """Name (last path segment) of the file a row was read from."""
    return F.col("_metadata.file_name")


def csv_reader(spark: SparkSession, schema: StructType):
    """A CSV reader with a fixed schema: columns bind by position, bad values become NULL."""
    return spark.read.schema(schema).options(**CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every headed CSV file below ``path`` with a fixed schema."""
    return csv_reader(spark, schema).csv(path)


def modified_between(df: DataFrame, after: dt.datetime | None,
                     until: dt.datetime | None) -> DataFrame:
    """Keep rows of files modified in ``(after, until]``.

    The filter is on file metadata, so Spark skips the other files at listing time.
    The upper bound makes a file that lands while a batch runs wait for the next batch
    instead of being read twice.
    """
    if after is not None:
        df = df.where(file_modified() > F.lit(after))
    if until is not None:
        df = df.where(file_modified() <= F.lit(until))
    return df


def read_csv_incremental(spark: SparkSession, path: str, schema: StructType,
                         after: dt.datetime | None, until: dt.datetime | None,
                         file_column: str = "inputFile",
                         file_time_column: str | None = None) -> DataFrame:
    """Read only the CSV files modified in ``(after, until]``, with their file name."""
    df = modified_between(read_csv(spark, path, schema), after, until)
    cols = [F.col(c) for c in schema.fieldNames()] + [file_name().alias(file_column)]
    if file_time_column:
        cols.append(file_modified().alias(file_time_column))
    return df.select(*cols)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType | None = None,
                     file_column: str | None = None, split_above: int = SPLIT_JSON_ABOVE) -> DataFrame:
    """Read whole-file JSON documents; a top-level array gives one row per element.

    Without a schema the fields are inferred (an extra pass over the files); passing
    the schema skips that pass. Unknown fields are kept when inferring. ``file_column``
    names a column for each row's file name. A file is read by one task, unless one is larger than
    ``split_above`` bytes: then all are cut at their records, and must be arrays of objects.
    """
    sizes = spark.read.format("binaryFile").load(path).select(F.max("length")).first()
    if (sizes[0] or 0) > split_above:
        records = json_array_records(spark, path)
        if schema is None:
            records, _ = stage(records, "json-records")
            lines = scratch_path(spark, "json-lines")
            records.select(F.regexp_replace("record", r"[\r\n]", " ")).write.text(lines)
            schema = spark.read.json(lines).schema
        rows = records.select(F.from_json("record", schema).alias("row"), "file_name")
        names = [F.col("file_name").alias(file_column)] if file_column else []
        return rows.select("row.*", *names)
    reader = spark.read.option("multiLine", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.json(path)
    return rows.withColumn(file_column, file_name()) if file_column else rows


def with_lineage(df: DataFrame, file_column: str, time_column: str,
                 load_time: dt.datetime | Column) -> DataFrame:
    """Stamp each row with its source file name and one load time for the whole batch."""
    stamp = load_time if isinstance(load_time, Column) else F.lit(load_time).cast("timestamp")
    return df.withColumn(file_column, file_name()).withColumn(time_column, stamp)
