import json
import random
from operator import itemgetter

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.sources.files import read_json_arrays
from strata.sources.json_arrays import json_array_records

# Made-up texts that look like JSON structure.
TRICKY = ['},{"id": 1', '"', '\\', '\\"}', "[{]}", "}", "{", "a\nb", "", "é 漢字", '"},{"', "\\\\"]


def _records(n):
    rng = random.Random(5)
    return [{"id": i, "text": "".join(rng.choices(TRICKY, k=rng.randint(0, 6))),
             "inner": {"list": [{"x": rng.choice(TRICKY)}] * rng.randint(0, 3), "empty": {}}}
            for i in range(n)]


@pytest.fixture()
def small_blocks(spark):
    """Cuts files every few hundred bytes, inside records, strings and characters."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "331")
    spark.conf.set(names[1], "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_of_a_split_array_equal_a_json_parser(spark, tmp_path, small_blocks):
    first, second = _records(300), _records(40)
    first[7]["text"] = "}{" * 1500  # one record over several blocks
    (tmp_path / "a.json").write_text(json.dumps(first, ensure_ascii=False), "utf-8")
    (tmp_path / "b.json").write_text(json.dumps(second, indent=2), "utf-8")
    (tmp_path / "c.json").write_text("[]", "utf-8")
    found = json_array_records(spark, str(tmp_path)).collect()
    for name, expected in (("a.json", first), ("b.json", second), ("c.json", [])):
        got = [json.loads(r.record) for r in found if r.file_name == name]
        assert sorted(got, key=lambda r: r["id"]) == expected


@pytest.mark.parametrize("schema", [None, StructType([StructField("id", LongType()),
                                                      StructField("text", StringType())])])
def test_large_files_give_the_rows_of_small_ones(spark, tmp_path, small_blocks, schema):
    records = _records(60)
    (tmp_path / "a.json").write_text(json.dumps(records), "utf-8")
    whole = read_json_arrays(spark, str(tmp_path), schema, "came_from")
    split = read_json_arrays(spark, str(tmp_path), schema, "came_from", split_above=1000)
    assert split.columns == whole.columns and split.count() == 60
    assert sorted(split.collect(), key=itemgetter("id")) == sorted(whole.collect(), key=itemgetter("id"))


def test_a_file_cut_off_keeps_its_other_records(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"id": 1, "text": "x"}, {"id": 23', "utf-8")
    schema = StructType([StructField("id", LongType()), StructField("text", StringType())])
    rows = read_json_arrays(spark, str(tmp_path), schema, split_above=1).collect()
    assert (1, "x") in [tuple(r) for r in rows] and len(rows) == 2
