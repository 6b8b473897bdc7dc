"""Repeated stretches of words against a search of every period. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from strata.llm.periodic_runs import periodic_runs, summarize_runs

SCHEMA = "doc_id long, text string, runs long, start string"


def _directly(words):
    """All runs, from every period and every stretch with it."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[k] == words[k + period] for k in range(len(words) - period)] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                stretch, begin, start = words[start:k + period], start, None
                smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
                if len(stretch) >= max(6, 4 * period) and not smaller:
                    runs.append((begin, len(stretch), period))
    runs.sort(key=lambda run: (run[0], run[2]))
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return runs, " ".join(word for k, word in enumerate(words) if k not in dropped)


def _texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a b " * 4, "A a " * 9 + "A b",
             "a a " * 6, "x " * 700, "a a a a a a b " * 5, "ab c\x0bd\re " * 4]
    for size in (20, 60, 300):
        for letters in (1, 2, 3, 20):
            texts += [" ".join(str(rng.randrange(letters)) for _ in range(size)) for _ in range(12)]
    for _ in range(80):  # a repeated passage between others, sometimes with one word changed
        passage = [str(rng.randrange(30)) for _ in range(rng.randrange(1, 40))]
        words = [str(rng.randrange(30)) for _ in range(rng.randrange(30))]
        words += (passage * 9)[:rng.randrange(3 * len(passage), 9 * len(passage) + 1)]
        words += [str(rng.randrange(30)) for _ in range(rng.randrange(30))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "odd"
        texts.append(" ".join(words))
    return texts


def test_runs_match_search_of_every_period(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)], SCHEMA)
    found = {row.doc_id: row for row in periodic_runs(docs.repartition(2)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        runs, collapsed = _directly(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert ([tuple(run) for run in found[k].runs], found[k].collapsed) == (runs, collapsed), text


@pytest.mark.parametrize(("text", "longest", "lines", "collapsed"), [
    ("say no no no no no no", (1, 6, 1, 6000), "1,6,1\n", "say no"),
    ("a b c " * 4 + "a", (0, 13, 3, 4333), "0,13,3\n", "a b c"),
    ("a a a a a a b b b b b b", (0, 6, 1, 6000), "0,6,1\n6,6,1\n", "a b"),
    ("no repetition", (None,) * 4, "", "no repetition"),
    (None, (None,) * 4, "", ""),
])
def test_summary(spark, text, longest, lines, collapsed):
    docs = spark.createDataFrame([(3, text, 1, "x"), (3, text, 1, "y"), (None, text, 1, "")], SCHEMA)
    digests = [hashlib.sha256(value.encode()).hexdigest() for value in (lines, collapsed)]
    wanted = (lines.count("\n"), *longest, *digests)
    assert [tuple(row) for row in summarize_runs(docs).collect()] == [
        (3, *wanted), (3, *wanted), (None, *wanted)]


def test_runs_of_no_documents(spark):
    assert summarize_runs(spark.createDataFrame([], SCHEMA)).count() == 0
