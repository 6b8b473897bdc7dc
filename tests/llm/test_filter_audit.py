"""The filter audit against a direct count over all orders. All texts are made up for the tests."""

import re
from collections import defaultdict
from itertools import permutations

import duckdb

from strata.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters

DOCS = "doc_id long, text string, lang string, failed string, n long, good string"
LABELS = "doc_id long, quality int, toxic int, part string"


def _failed(row, rows):
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": row[0] is not None and any(
            other[0] is not None and other[0] < row[0] and (other[1] or "") == text for other in rows),
    }.items() if fails)


def _directly(rows, labels):
    marked = {(k, kind) for k, quality, toxic, _ in labels
              for kind, value in (("good", quality), ("toxic", toxic)) if value == 1 and k is not None}
    found, shapley = defaultdict(lambda: [0] * 6), defaultdict(int)
    for row in rows:
        part, failed = row[2] or "", _failed(row, rows)
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                counts = found[part, "".join(order), step]
                removed = name in failed and not gone
                counts[0] += not gone and not removed
                counts[1] += removed
                counts[2] += name in failed and gone
                counts[3] += failed == name
                counts[4] += removed and (row[0], "good") in marked
                counts[5] += removed and (row[0], "toxic") in marked
                shapley[part, name] += removed
                gone = gone or removed
    return sorted((*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items())


def _tables(spark):
    distinct = " ".join(f"w{k}" for k in range(120))
    texts = [None, "", " \n", "ABC def", distinct, distinct, distinct + " 100 %", "a " * 300,
             distinct.upper(), distinct.upper(), "É" * 50 + "#", " x", distinct + " |", "w1 " + distinct]
    rows = [(k, text, "en" if k % 3 else None) for k, text in enumerate(texts)]
    rows += [(50 + k, distinct, "en") for k in range(40)]  # a group of copies
    rows += [(7, "a " * 300, "en"), (7, "a " * 300, "de"), (None, distinct, "en"), (None, None, None)]
    labels = [(k, k % 2, (k + 1) % 3 % 2, "x") for k in range(0, 60, 2)]
    labels += [(4, 1, 0, "x"), (5, 0, 1, "x"), (5, 1, None, "x"), (None, 1, 1, "x"), (999, 1, 1, "x")]
    return [(*row, "x", 1, "x") for row in rows], labels


def test_filter_audit_matches_direct_count(spark):
    rows, labels = _tables(spark)
    found = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    assert sorted(tuple(row) for row in found.collect()) == _directly(rows, labels)


def test_filter_audit_matches_sql(spark):
    rows, labels = _tables(spark)
    rows = [row for row in rows if row[0] is not None]
    docs, marks = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "lang").toPandas())
    con.register("labels", marks.toPandas())
    wanted = con.execute(FILTER_AUDIT_SQL).fetchall()
    assert sorted(tuple(row) for row in audit_filters(docs, marks).collect()) == sorted(wanted)


def test_filter_audit_of_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
