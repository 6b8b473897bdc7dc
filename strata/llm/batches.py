"""Arrow batches cut to a size whose intermediate results fit a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 1000
BATCH_BYTES = "8m"


def limit_batches(spark: SparkSession) -> None:
    """Let the session send Python workers at most BATCH_BYTES at a time, besides a single row.

    Rows with whole sets are large, and a batch takes its size several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
