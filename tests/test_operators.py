"""Merges, parsers and rounding on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.parsing import day_first_date, iso_instant, whole_number
from strata.functions.text import normalized_tag
from strata.operators.merge import additive_merge, has_multiple_matches, latest_per_key, upsert


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_upsert_has_merge_semantics(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (3, "y"), (3, "z"), (None, "w")], "k int, v string")
    got = _rows(upsert(target, source, ["k"]))
    assert got == _rows(spark.createDataFrame(
        [(1, "x"), (1, "x"), (2, "c"), (3, "y"), (3, "z"), (None, "d"), (None, "w")],
        "k int, v string"))


def test_merge_fails_on_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y"), (2, "p"), (2, "q")], "k int, v string")
    assert has_multiple_matches(target, source, ["k"])
    assert not has_multiple_matches(target, source.where("k = 2"), ["k"])


def test_additive_merge_doubles_matched_groups_and_repeats_null_keys(spark):
    summary = spark.createDataFrame([("a", 1, 2.0), ("b", None, 3.0), (None, 2, None)],
                                    "k1 string, k2 int, m double")
    got = _rows(additive_merge(summary, summary, ["k1", "k2"], ["m"]))
    assert got == _rows(spark.createDataFrame(
        [("a", 1, 4.0), ("b", None, 3.0), ("b", None, 3.0), (None, 2, None), (None, 2, None)],
        "k1 string, k2 int, m double"))


def test_latest_per_key_keeps_newest_and_all_null_keys(spark):
    df = spark.createDataFrame(
        [("c1", 1, "old"), ("c1", 2, "new"), ("c1", 2, "new"), (None, 1, "n1"), (None, 1, "n1")],
        "k string, t int, v string")
    assert _rows(latest_per_key(df, ["k"], ["t"])) == [
        ("c1", 2, "new"), (None, 1, "n1"), (None, 1, "n1")]


def test_day_first_dates_are_strict(spark):
    df = spark.createDataFrame([("01/02/2024",), ("31/02/2024",), ("1/2/2024",), ("2024-01-05",),
                                (None,)], "d string")
    got = [r[0] for r in df.select(day_first_date("d")).collect()]
    assert got == [dt.date(2024, 2, 1), None, None, None, None]


def test_iso_instants_apply_offsets(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00.000-02:00",), ("2024-03-05T14:22:31Z",),
                                ("2024/03/05 14:22:31",), ("2024-03-05",)], "t string")
    out = df.select(iso_instant("t").alias("ts")).select(F.to_date("ts"), F.hour("ts")).collect()
    assert tuple(out[0]) == (dt.date(2024, 1, 2), 1)
    assert tuple(out[1]) == (dt.date(2024, 3, 5), 14)
    assert tuple(out[2]) == (None, None) and tuple(out[3]) == (None, None)


def test_whole_numbers(spark):
    df = spark.createDataFrame([(" 7 ",), ("x",), ("1.5",), ("n/a",), (None,), ("-3",)], "s string")
    assert [r[0] for r in df.select(whole_number("s")).collect()] == [7, None, None, None, None, -3]


def test_rounded_mean_is_half_up(spark):
    from strata.plans.movies import _rounded_mean

    df = spark.createDataFrame([(1.0,)] * 39 + [(2.0,)], "r double")  # mean 41/40 = 1.025
    assert df.agg(_rounded_mean("r")).first()[0] == 1.03


def test_tags_fold_case_and_unicode_space(spark):
    df = spark.createDataFrame([("  Dark Humor ",), ("DARK HUMOR",), ("café",), (" ",)], "t string")
    assert [r[0] for r in df.select(normalized_tag("t")).collect()] == [
        "dark humor", "dark humor", "café", None]


def test_upsert_fast_path_matches_general_form_for_unique_targets(spark):
    target = spark.createDataFrame([(1, "a"), (2, "c"), (None, "d"), (None, "e")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (3, "y"), (None, "w")], "k int, v string")
    assert _rows(upsert(target, source, ["k"], target_keys_unique=True)) == \
        _rows(upsert(target, source, ["k"]))


def test_ledger_advances_one_row(spark, scratch):
    from strata.sources import watermark

    path = f"{scratch}/ledger"
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    watermark.register(spark, path, ["a", "b", "c"])
    watermark.advance(spark, path, "c", t1)
    watermark.advance(spark, path, "c", t2)
    watermark.advance(spark, path, "zz", t2)
    rows = {r.process: r.process_timestamp for r in watermark.read_ledger(spark, path).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["c"].astimezone(dt.timezone.utc) == t2
    assert rows["a"].astimezone(dt.timezone.utc) == watermark.EPOCH
    with pytest.raises(KeyError):
        watermark.lookup(spark, path, "zz")
