"""Tables in buckets: what a small batch rewrites, and what a stopped write leaves."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.operators import commits

KEYS = 400


@pytest.fixture()
def stored(spark, scratch, monkeypatch):
    """A table of one row per key whose second write deals it out into buckets."""
    monkeypatch.setattr(commits, "BUCKET_BYTES", 1000)
    path = os.path.join(scratch, "table")
    rows = spark.range(KEYS).select(F.col("id").cast("string").alias("key"), F.lit("old").alias("value"))
    commits.merge(rows, path, "key", [1])
    commits.merge(rows.where("key = '0'"), path, "key", [2])
    return path


def _values(spark, path):
    return {row.key: row.value for row in commits.read(spark, path).collect()}


def _changed(spark, rows):
    return spark.createDataFrame(rows, "key string, value string")


def test_one_key_rewrites_one_bucket(spark, stored):
    buckets, before = commits.layout(spark, stored)
    assert buckets >= 4 and len(before) == buckets
    commits.merge(_changed(spark, [("7", "new")]), stored, "key", [3])
    _, after = commits.layout(spark, stored)
    assert sum(before[b] != after[b] for b in before) == 1
    assert _values(spark, stored) == {str(k): "new" if k == 7 else "old" for k in range(KEYS)}
    assert commits.newest(spark, stored).marks == (3,)


def test_stopped_bucket_write_changes_nothing(spark, stored):
    commits.merge(_changed(spark, [("7", "new"), ("x", "new")]), stored, "key", [3])
    os.remove(os.path.join(commits.newest(spark, stored).path, "_SUCCESS"))
    assert set(_values(spark, stored).values()) == {"old"}
    commits.merge(_changed(spark, [("7", "later")]), stored, "key", [4])
    assert _values(spark, stored) == {str(k): "later" if k == 7 else "old" for k in range(KEYS)}


def test_rows_without_a_key_are_added_to_their_bucket(spark, stored):
    for _ in range(2):
        commits.merge(_changed(spark, [(None, "none"), ("new key", "new")]), stored, "key", [3])
    rows = commits.read(spark, stored)
    assert rows.count() == KEYS + 3
    assert rows.where("key is null").count() == 2


def test_buckets_grow_with_the_table(spark, stored):
    before, _ = commits.layout(spark, stored)
    key = F.sha2(F.col("id").cast("string"), 256)
    rows = spark.range(2 * KEYS).select(key.alias("key"), F.lit("x").alias("value"))
    commits.merge(rows, stored, "key", [3])
    commits.merge(_changed(spark, [("7", "new")]), stored, "key", [4])
    after, _ = commits.layout(spark, stored)
    assert after > before and after & after - 1 == 0
    assert commits.read(spark, stored).count() == 3 * KEYS


def test_replaced_versions_are_deleted_if_written_here(spark, stored, monkeypatch):
    commits.merge(_changed(spark, [("7", "new")]), stored, "key", [3])
    values = _values(spark, stored)
    first = commits.history(spark, stored)[0].path
    monkeypatch.setattr(commits, "_written", commits._written - {first})  # as if an earlier run's
    assert commits.drop_replaced(spark, stored) == [first]
    assert len(glob.glob(f"{stored}/*-*")) == 3 and _values(spark, stored) == values
