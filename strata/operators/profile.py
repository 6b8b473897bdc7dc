"""Profiles of tables: what each column holds, whatever its type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, MapType, StringType, StructType

from strata.functions.text import unicode_trim


def _as_text(name: str, kind: DataType) -> Column:
    """A text that differs exactly where the values differ; NULL stays NULL."""
    column = F.col(f"`{name}`")
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(column, {"ignoreNullFields": "false"})
    if isinstance(kind, (DoubleType, FloatType)):
        return F.when(column == 0, "0.0").otherwise(column.cast("string"))
    return column.cast("string")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its rows, NULLs, blank texts, number of different values,
    and the rows that hold the most frequent one.

    Each table is read once. Equal values are counted before they are shuffled, so neither a
    frequent value nor a table's number of columns makes a large group. An empty table's columns
    have zeros. Texts are compared exactly, NaN equals itself, and 0.0 equals -0.0.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [(table, field.name, isinstance(field.dataType, StringType))
             for table, rows in tables.items() for field in rows.schema.fields]
    columns = spark.createDataFrame(names, "table_name string, column_name string, is_text boolean")
    cells = reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), _as_text(f.name, f.dataType).alias("value"))
            for f in rows.schema.fields])).alias("cell")).select("table_name", "cell.*")
        for table, rows in tables.items()])
    values = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    counts = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.sum(F.when(unicode_trim("value") == "", F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"), F.max(F.when(known, F.col("n"))).alias("most_common_rows"))
    blanks = F.when(F.col("is_text"), F.col("blanks")).alias("blanks")
    return (columns.join(counts, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "row_count", "nulls", blanks, "distinct_values",
                    "most_common_rows").fillna(0))
