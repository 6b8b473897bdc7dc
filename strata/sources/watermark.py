"""The watermark ledger: one row per source with the time of its last loaded batch.

The ledger is a small control table (``process``, ``process_timestamp``). An update that is
stopped leaves the ledger as it was, and applications update it one after another, so none
loses what another has written. It is unrelated to Structured Streaming's event-time watermark: it
bookmarks which delivery files an incremental batch load has already read. Only the
scalar watermark of one source is ever collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from strata.operators import commits, sinks

LEDGER_SCHEMA = StructType([
    StructField("process", StringType(), True),
    StructField("process_timestamp", TimestampType(), True),
])

# Default seed: the epoch, so a newly registered source loads every delivered file.
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Loads of different sources may run in parallel threads of one application; their
# read-modify-write updates of the shared ledger are serialized.
_LEDGER_LOCK = threading.RLock()
# An application that holds the ledger for longer counts as stopped. An update takes a second.
CLAIM_SECONDS = 60.0


def read_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ledger, or an empty one when it has not been created yet."""
    if commits.exists(spark, path):
        return commits.read(spark, path, fmt)
    return sinks.empty_frame(spark, LEDGER_SCHEMA)


def to_micros(t: dt.datetime) -> int:
    """Microseconds since the epoch; unlike local times, these have no repeated hour."""
    return (t.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)


def from_micros(micros: int) -> dt.datetime:
    """The UTC time that lies ``micros`` microseconds after the epoch."""
    return EPOCH + dt.timedelta(microseconds=micros)


def _frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The ledger rows as literals (JVM side; a ledger holds a handful of rows)."""
    frames = [spark.range(1).select(
        F.lit(p).cast("string").alias("process"),
        F.timestamp_micros(F.lit(t).cast("long")).alias("process_timestamp"))
              for p, t in rows]
    if not frames:
        return sinks.empty_frame(spark, LEDGER_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@contextmanager
def _exclusive(spark: SparkSession, path: str) -> Iterator[None]:
    """Wait until no other thread or application is updating the ledger, and keep them waiting."""
    with _LEDGER_LOCK:
        attempt, since = 0, time.monotonic()
        before = commits.newest(spark, path)
        while not commits.claim(spark, path, attempt):
            time.sleep(0.05)
            if (last := commits.newest(spark, path)) != before:
                attempt, since, before = 0, time.monotonic(), last
            elif time.monotonic() - since > CLAIM_SECONDS:
                attempt, since = attempt + 1, time.monotonic()
        yield


def _write(spark: SparkSession, path: str, rows: list[tuple], fmt: str) -> None:
    commits.replace(_frame(spark, rows).coalesce(1), path, fmt=fmt)


def _rows(spark: SparkSession, path: str, fmt: str) -> list[tuple]:
    # The ledger holds one row per source, so it is read into the Spark driver whole.
    return [tuple(r) for r in read_ledger(spark, path, fmt).select(
        "process", F.unix_micros("process_timestamp")).collect()]


def register(spark: SparkSession, path: str, names: Sequence[str], seed: dt.datetime = EPOCH,
             fmt: str = "parquet") -> DataFrame:
    """Create the ledger if missing and add ``(name, seed)`` for each unregistered name.

    Existing rows stay unchanged; a name listed twice is added once; registering
    again changes nothing. Returns the stored ledger.
    """
    missing = lambda rows: [(n, to_micros(seed)) for n in dict.fromkeys(names)
                            if n not in {r[0] for r in rows}]
    if not commits.exists(spark, path) or missing(_rows(spark, path, fmt)):
        with _exclusive(spark, path):
            rows = _rows(spark, path, fmt)
            _write(spark, path, rows + missing(rows), fmt)
    return read_ledger(spark, path, fmt)


def lookup_row(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The ledger row of ``name`` (one of them if there are several); fails if absent."""
    rows = read_ledger(spark, path, fmt).where(F.col("process") == F.lit(name)).limit(1)
    if rows.isEmpty():
        raise KeyError(f"no watermark registered for {name!r}")
    return rows


def lookup(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> dt.datetime | None:
    """The stored watermark time of ``name``; fails if the name has no row."""
    with _LEDGER_LOCK:
        times = [t for p, t in _rows(spark, path, fmt) if p == name]
    if not times:
        raise KeyError(f"no watermark registered for {name!r}")
    return None if times[0] is None else from_micros(times[0])


def advance(spark: SparkSession, path: str, name: str, ts: dt.datetime,
            fmt: str = "parquet") -> None:
    """Set every row of ``name`` to ``ts``; an unknown name changes nothing."""
    with _exclusive(spark, path):
        rows = _rows(spark, path, fmt)
        _write(spark, path, [(p, to_micros(ts) if p == name else t) for p, t in rows], fmt)


def reset(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Empty the ledger, keeping its two columns.

    A full reload after a reset must also start from empty bronze tables, otherwise
    the reloaded files are appended a second time.
    """
    with _exclusive(spark, path):
        commits.replace(sinks.empty_frame(spark, LEDGER_SCHEMA), path, fmt=fmt)
