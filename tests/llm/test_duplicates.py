"""Duplicate operators against direct computations on small, odd tables."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from strata.llm.components import connected_components
from strata.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates
from strata.llm.links import bitmap
from strata.llm.near_duplicates import near_duplicates
from strata.llm.similarity_join import part_keys, similar_documents

SCHEMA = "doc_id long, text string, best string, node string"


def _rows(frame, *columns):
    return sorted(tuple(row) for row in frame.select(*columns).collect())


def test_exact_duplicates_match_sql(spark):
    texts = ["a b", "ab", " a\tb\n", None, "", " ", "é", "é ", "A b", "x" * 50_000] + ["hot"] * 300
    docs = spark.createDataFrame([(k, text, "x", "y") for k, text in enumerate(texts)], SCHEMA)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    wanted = con.execute(EXACT_DUPLICATES_SQL).fetchall()
    assert _rows(exact_duplicates(docs), *columns) == sorted(wanted)


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    assert [row.kept for row in exact_duplicates(docs).collect()].count(True) == 1
    assert exact_duplicates(docs.limit(0)).count() == 0


def _components_directly(rows, width, similarity):
    sets, label = {}, {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = ({tuple(words[k:k + width]) for k in range(len(words) - width + 1)}
                        or ({tuple(words)} if words else set()))
        label[doc_id] = doc_id
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return sorted((k, len(sets[k]), label[k], label[k] == k) for k in sets)


def _copies_and_others():
    """Made-up texts: odd ones, copies of a page with few to many changes, and unrelated ones."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    base = [rng.choice(words) for _ in range(200)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one two"]
    for _ in range(150):  # copies with none to many words replaced
        copy = [word if rng.random() > 0.04 * rng.random() else rng.choice(words) for word in base]
        texts.append(" ".join(copy[:rng.choice([200, 200, 185, 170])]))
    texts += [" ".join(rng.choice(words) for _ in range(50)) for _ in range(30)]
    return list(enumerate(texts, 10))


@pytest.mark.parametrize(("width", "similarity"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, similarity):
    rows = _copies_and_others()
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = near_duplicates(docs, width, similarity)
    assert (_rows(found, "doc_id", "n_shingles", "component_id", "kept")
            == _components_directly(rows, width, similarity))


def test_near_duplicates_of_a_document_without_id(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(None, text), (7, text), (5, text), (6, text), (9, text + " more"), (8, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert {tuple(row) for row in found} == {
        (None, 5, False), (5, 5, True), (6, 5, False), (7, 5, False), (9, 5, False), (8, 8, True)}
    copies = near_duplicates(docs.where("text not like '% more'")).where("kept")
    assert sorted(row.doc_id for row in copies.collect()) == [5, 8]


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, 101), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert Counter(row.label for row in found) == {0: 61, 100: 2}


@pytest.mark.parametrize(("width", "similarity", "tile_rows"), [(3, 90, 1000), (5, 80, 7)])
def test_similarity_join_matches_all_pairs(spark, monkeypatch, width, similarity, tile_rows):
    monkeypatch.setattr("strata.llm.links.TILE_ROWS", tile_rows)
    rng = random.Random(9)
    words = " ".join(f"v{k}" for k in range(40)).split()
    rows = _copies_and_others()
    for _ in range(200):  # short texts, of which many differ in one word or two
        own = words[:rng.randrange(5, 30)]
        own[rng.randrange(len(own))] = rng.choice(words)
        rows.append((len(rows) + 10, " ".join(own)))
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    found = similar_documents(docs, width, similarity)
    wanted = [row[:3] for row in _components_directly(rows, width, similarity)]
    assert _rows(found, "doc_id", "n_shingles", "component_id") == wanted


@pytest.mark.parametrize("similarity", [90, 80, 50])
def test_linked_sets_share_a_tile(similarity):
    rng = np.random.default_rng(1)
    for size in [*range(1, 40), 100, 517, 3000]:
        for _ in range(20):
            common = rng.integers(0, 1 << 64, size, dtype=np.uint64)
            most = size * 100 // similarity - size  # so many others at most keep the two alike
            split = rng.integers(0, most + 1)
            others = rng.integers(0, 1 << 64, most, dtype=np.uint64)
            a, b = (np.sort(np.append(common, own)) for own in (others[:split], others[split:]))
            assert not most or np.intersect1d(part_keys(a, similarity), part_keys(b, similarity)).size
            if len(bitmap(a)) == len(bitmap(b)):
                bits = [np.frombuffer(bitmap(s), dtype=np.uint8) for s in (a, b)]
                assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= most


def test_similarity_join_of_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(None, text), (7, text), (5, text), (9, text + " more"), (9, text + " more"), (8, "other"),
            (1, None), (2, ""), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(row) for row in similar_documents(docs).select("doc_id", "component_id").collect()]
    assert Counter(found) == Counter([(None, 5), (7, 5), (5, 5), (9, 5), (9, 5), (8, 8), (1, 1), (2, 2),
                                      (None, None)])
    assert similar_documents(docs.limit(0)).count() == 0
