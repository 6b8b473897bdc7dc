"""Stored tables whose writes take effect as a whole or not at all.

A table is a folder of numbered commits, each a complete folder of files:

* ``full-<number>-<marks>`` replaces everything stored before it;
* ``part-<number>-<marks>`` replaces the buckets it holds;
* ``more-<number>-<marks>`` adds rows to what is stored.

Spark writes a commit's ``_SUCCESS`` file last, so a commit without one belongs to a write
that was stopped and is never read; the next write takes a new number. A replaced table may
be the input of its own replacement, because the files it is read from stay as they are.
Marks are whole numbers in the folder's name that say how far the table has come, such as
the newest batch it holds. They become visible in the same moment as the rows.

Large tables that batches change are dealt out by a hash of their key, into folders
``of_<buckets>=<bucket>`` of each commit. A batch then reads and rewrites only the buckets of
the keys it brings. Their number grows with the table, so a bucket keeps its size.

Replaced versions are kept until ``drop_replaced`` or you delete them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import upsert
from strata.operators.sinks import hadoop_path

#: A table has so many buckets that each holds up to about this; a smaller one has none.
BUCKET_BYTES = 256 << 20

_NAME = re.compile(r"(full|part|more)-(\d+)-([\d_]*)")
_BUCKET = re.compile(r"of_(\d+)=(\d+)")
#: Commit folders that this process has begun to write.
_written: set[str] = set()


class Commit(NamedTuple):
    """One write of a table; ``complete`` is False when it was stopped."""

    number: int
    kind: str
    marks: tuple[int, ...]
    path: str
    complete: bool


def history(spark: SparkSession, path: str) -> list[Commit]:
    """All commits below ``path``, stopped ones included, oldest first."""
    folder, fs = hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    done = {s.getPath().getParent().getName()
            for s in fs.globStatus(hadoop_path(spark, f"{path}/*/_SUCCESS")[0])}
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if match := _NAME.fullmatch(name):
            kind, number, marks = match.groups()
            found.append(Commit(int(number), kind,
                                tuple(int(m) for m in marks.split("_") if m),
                                f"{path}/{name}", name in done))
    return sorted(found)


def current(spark: SparkSession, path: str) -> list[Commit]:
    """The commits that hold the table's rows: the newest full one and all later ones."""
    done = [c for c in history(spark, path) if c.complete]
    start = max((i for i, c in enumerate(done) if c.kind == "full"), default=0)
    return done[start:]


def newest(spark: SparkSession, path: str) -> Commit | None:
    """The last complete commit, or None when nothing has been stored."""
    return next(reversed(current(spark, path)), None)


def exists(spark: SparkSession, path: str) -> bool:
    return newest(spark, path) is not None


def claim(spark: SparkSession, path: str, attempt: int = 0) -> bool:
    """Reserve the next commit of a table; False if another application has done so.

    The reservation is a file that only one application can create. It ends with the commit.
    """
    last = newest(spark, path)
    folder, fs = hadoop_path(spark, f"{path}/_claims")
    fs.mkdirs(folder)
    name = f"{last.number if last else 0:06d}-{attempt}"
    return bool(fs.createNewFile(hadoop_path(spark, f"{path}/_claims/{name}")[0]))


class Layout(NamedTuple):
    """Where a table's rows lie: for each bucket, or for None without buckets, its folders."""

    buckets: int
    folders: dict[int | None, list[tuple[Commit, str]]]


def layout(spark: SparkSession, path: str) -> Layout:
    """The folders that hold the table's rows, by bucket."""
    found, buckets, by_commit = {}, 0, {}
    root, fs = hadoop_path(spark, f"{path}/*/of_*=*")
    for status in fs.globStatus(root) or ():
        folder = status.getPath()
        by_commit.setdefault(folder.getParent().getName(), []).append(folder.getName())
    for commit in current(spark, path):
        names = by_commit.get(commit.path.rsplit("/", 1)[-1])
        if not names:
            found.setdefault(None, []).append((commit, commit.path))
        for name in names or ():
            buckets, bucket = map(int, _BUCKET.fullmatch(name).groups())
            if commit.kind != "more":
                found[bucket] = []
            found.setdefault(bucket, []).append((commit, f"{commit.path}/{name}"))
    return Layout(buckets, found)


def bucket_of(key: str | Column, buckets: int) -> Column:
    """The bucket that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read(spark: SparkSession, path: str, fmt: str = "parquet", after: int | None = None,
         buckets: Iterable[int] | None = None) -> DataFrame:
    """The table's rows; with ``after``, only from commits whose first mark is greater, and with
    ``buckets``, only those of a table that has them."""
    folders = layout(spark, path).folders
    chosen = [folder for bucket in (folders if buckets is None else buckets)
              for commit, folder in folders.get(bucket, ())
              if after is None or commit.marks[0] > after]
    if not chosen:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.format(fmt).load(chosen)


def _write(df: DataFrame, path: str, kind: str, marks: Sequence[int], fmt: str) -> None:
    number = max((c.number for c in history(df.sparkSession, path)), default=0) + 1
    target = f"{path}/{kind}-{number:06d}-{'_'.join(map(str, marks))}"
    _written.add(target)
    dealt = [name for name in df.columns if re.fullmatch(r"of_\d+", name)]
    if dealt:  # files of one bucket each; large buckets get several
        df = df.hint("rebalance", *dealt)
    df.write.format(fmt).mode("errorifexists").partitionBy(*dealt).save(target)


def replace(df: DataFrame, path: str, marks: Sequence[int] = (), fmt: str = "parquet") -> None:
    """Make ``df`` the table's whole content; it may be computed from that content."""
    _write(df, path, "full", marks, fmt)


def replace_buckets(df: DataFrame, path: str, marks: Sequence[int] = (), fmt: str = "parquet") -> None:
    """Replace the buckets in ``df``, which has a column ``of_<buckets>``; the others stay."""
    _write(df, path, "part", marks, fmt)


def add(df: DataFrame, path: str, marks: Sequence[int] = (), fmt: str = "parquet") -> None:
    """Add the rows of ``df``; creates the table on first use."""
    _write(df, path, "more", marks, fmt)


def _dealt(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(f"of_{buckets}", bucket_of(key, buckets))


def rewrite(path: str, key: str, changed: DataFrame,
            update: Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame],
            marks: Sequence[int] = (), fmt: str = "parquet") -> None:
    """Update the buckets of a table that the keys in ``changed`` belong to.

    ``update`` gets the stored rows of these buckets, and a function that reduces any table with
    the column ``key`` to them. It returns the buckets' new rows: no bucket may lose all of its.
    """
    spark = changed.sparkSession
    buckets, folders = layout(spark, path)
    needed = sum(_bytes(spark, folder) for rows in folders.values() for _, folder in rows) / BUCKET_BYTES
    if needed > max(1, buckets) or not buckets:
        rows = update(read(spark, path, fmt), lambda table: table)
        if needed > 1:
            rows = _dealt(rows, key, 1 << math.ceil(math.log2(2 * needed)))
        return replace(rows, path, marks, fmt)
    touched = sorted(row[0] for row in changed.select(bucket_of(key, buckets)).distinct().collect())
    stored = (read(spark, path, fmt, buckets=touched) if any(b in folders for b in touched)
              else read(spark, path, fmt).where("false"))
    rows = update(stored, lambda table: table.where(bucket_of(key, buckets).isin(touched)))
    _write(_dealt(rows, key, buckets), path, "part", marks, fmt)


def merge(df: DataFrame, path: str, key: str, marks: Sequence[int] = (),
          fmt: str = "parquet") -> None:
    """Let rows with unique keys take the place of stored rows with these keys, or join them.

    Only the buckets of these keys are read and rewritten. NULL keys are never equal, so such
    rows are added. The table must be written by this function alone.
    """
    if exists(df.sparkSession, path):
        rewrite(path, key, df, lambda stored, _: upsert(stored, df, [key], target_keys_unique=True),
                marks, fmt)
    else:
        replace(df, path, marks, fmt)


def _bytes(spark: SparkSession, path: str) -> int:
    folder, fs = hadoop_path(spark, path)
    return fs.getContentSummary(folder).getLength()


def drop_replaced(spark: SparkSession, path: str) -> list[str]:
    """Delete all commits that hold none of the table's rows and were written by this process.

    Returns the others, which were written by earlier runs and are yours to delete. No job may be
    reading the table's older versions.
    """
    used = {commit.path for rows in layout(spark, path).folders.values() for commit, _ in rows}
    unused = [c.path for c in history(spark, path) if c.path not in used]
    for old in set(unused) & _written:
        folder, fs = hadoop_path(spark, old)
        fs.delete(folder, True)
    return sorted(set(unused) - _written)
