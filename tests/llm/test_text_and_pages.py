"""Operators on pages and single texts. All pages and texts here are made up for the tests."""

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import html_text, language, licenses, sharding, vector_search, warc
from strata.session import scratch_path

PAGE = """<!doctype html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></li><li><a href=/b>More</a></li></ul></nav>
<div class="ad">Buy this thing now</div><article><h1>Big  news</h1><p>First &amp; <b>bo</b>ld
text<br>here.</p><aside><p>Related stories</p></aside><p>Second &eacute;.</p></article>
<footer>&copy; Somebody</footer></body></html>"""
TEXT = "Big news\nFirst & bold text here.\nSecond é."


def test_main_text(spark):
    bare = PAGE.replace("<article>", "").replace("</article>", "")
    sources = [PAGE, bare, None, "", "<article></article>", "<p", PAGE.replace("</p>", "")]
    pages = spark.createDataFrame([(k, "u", s, 5) for k, s in enumerate(sources)],
                                  "page_id long, url string, html string, text int")
    found = {row.page_id: (row.text, row.n_chars)
             for row in html_text.extract_main_text(pages).collect()}
    assert found[0] == found[1] == (TEXT, len(TEXT))
    assert found[2] == found[3] == found[4] == ("", 0)
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("frame", [
    '<form action="/">{}</form>', '<div class="content has-sidebar">{}</div>',
    '<div class="banner">{}</div>', "<nav>{}"])
def test_main_text_inside_a_frame(frame):
    weights = html_text.learn_weights([PAGE])
    body = PAGE[PAGE.index("<nav>"):PAGE.index("</body>")]
    assert html_text.main_text(PAGE.replace(body, frame.format(body)), weights) == TEXT
    if "form" in frame or "has-" in frame:
        bare = body.replace("<article>", "").replace("</article>", "")
        assert html_text.main_text(PAGE.replace(body, frame.format(bare)), weights) == TEXT


@pytest.mark.parametrize("box", [
    '<div class="notice">{}</div>', "<aside><ul><li>{}</li><li><a>x</a></li></ul></aside>",
    "<form><p>{}</p></form>"])
def test_main_text_around_a_long_box(box):
    weights = html_text.learn_weights([PAGE] * 20)
    article = "<h1>Head</h1><p>" + "word " * 80 + "</p>" + box.format("buy " * 60) + "<p>The end.</p>"
    before, after = PAGE.split("<article>")[0], PAGE.split("</article>")[1]
    wanted = "Head\n" + " ".join(["word"] * 80) + "\nThe end."
    assert html_text.main_text(f"{before}<article>{article}</article>{after}", weights) == wanted
    assert html_text.main_text(before + article + after, weights) == wanted


def test_weights_come_from_enough_of_few_labelled_pages(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(html_text, "learn_weights", lambda sources: learned.extend(sources) or {})
    sources = [f"<p>{k}" for k in range(3000)] + [f"<main>{k % 60}" for k in range(600)]
    pages = spark.createDataFrame([(k, "u", s) for k, s in enumerate(sources)],
                                  "page_id long, url string, html string")
    html_text.extract_main_text(pages, 40)
    assert 25 <= len(learned) <= 55 and all(source.startswith("<main>") for source in learned)


def test_names_of_asides():
    page = ('<body class="no-sidebar menu"><p>Some text here</p>'
            '<div class="{}">and some more of it</div></body>')
    for name, text in {"x ad-slot": "Some text here", "comments": "Some text here",
                       "with-sidebar": "Some text here\nand some more of it"}.items():
        assert html_text.main_text(page.format(name), {}) == text


def test_cut_off_pages_leave_no_markup():
    page = "<main><p>Some text with a few words</p><p>and more of it"
    for end in ("<", "</", "</p", "<div", '<div class="x y" data-a="b" title="cut off he', "<!-- note", "<!doc",
                "<script>let a = 1", "<a " + 'title="x" ' * 10_000, "<a " + "title='\"' " * 10_000 + '"'):
        started = time.monotonic()
        assert html_text.main_text(page + end, {}) == "Some text with a few words\nand more of it"
        assert time.monotonic() - started < 1


def test_best_stretch_matches_every_stretch():
    rng = np.random.default_rng(8)
    for size in [0, 1, 2, *range(3, 60)]:
        given = rng.integers(-5, 5, size).astype(float).tolist()
        every = [sum(given[a:b]) for a in range(size) for b in range(a, size + 1)]
        assert sum(given[html_text.best_stretch(given)]) == max(every, default=0)


def test_archives_hold_pages_without_an_id(spark):
    text = "x" * 1000
    pages = spark.createDataFrame([(None, "u", text), (3, "u", text), (1, "u", text), (None, None, None)],
                                  "page_id long, url string, html string")
    found = warc.round_trip(pages).select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (None, "response", None, 1000), (3, "response", None, 1000), (1, "revisit", 3, 1000),
        (None, "response", None, 0)], key=str)


def test_archive_folders_may_have_hadoop_names():
    for path in ("s3a://bucket/pages", "s3n://bucket/pages", "s3://bucket/pages"):
        files, root = warc._file_system(path + "?region=eu-west-1")
        assert (files.type_name, root) == ("s3", "bucket/pages")


def test_archives_store_equal_pages_once(spark):
    long, other = "é" * 700, "b" * 1000
    sources = {1: long, 2: other, 3: long, 4: "short", 5: "short", 6: None, 7: long, 8: ""}
    pages = spark.createDataFrame([(k, f"http://x/{k} a" if k != 2 else None, s, "z")
                                   for k, s in sources.items()],
                                  "page_id long, url string, html string, payload string")
    path = scratch_path(spark, "archives")
    warc.archive_pages(pages, path)
    found = {row.page_id: row for row in warc.archived_pages(spark, path).collect()}
    assert {k: row.refers_to for k, row in found.items()} == {
        k: 7 if k in (1, 3) else None for k in sources}
    for k, source in sources.items():
        payload = (source or "").encode()
        assert found[k].payload_bytes == len(payload)
        assert found[k].payload_digest == hashlib.sha1(payload).hexdigest()
        assert found[k].record_type == ("revisit" if k in (1, 3) else "response")
    stored = warc.read_archives(spark, path).where("record_type = 'response'")
    assert {bytes(row.payload).decode() for row in stored.collect()} == {
        source or "" for source in sources.values()}


def test_archives_keep_every_version_of_a_page(spark):
    a, b, c = "a" * 1000, "b" * 1000, "c" * 1000
    rows = [(1, a), (1, b), (2, a), (3, b), (4, c), (1, c + "d")]
    pages = spark.createDataFrame([(k, "http://x/", s) for k, s in rows],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "archives")
    warc.archive_pages(pages, path)
    digest = {s: hashlib.sha1(s.encode()).hexdigest() for _, s in rows}
    found = warc.archived_pages(spark, path).select("page_id", "payload_digest", "refers_to")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(k, digest[s], {a: 2, b: 3}[s] if k == 1 and s in (a, b) else None) for k, s in rows],
        key=str)
    stored = warc.read_archives(spark, path).where("record_type = 'response'").collect()
    assert sorted(bytes(row.payload).decode() for row in stored) == [a, b, c, c + "d"]


def test_shards_fit_and_split_only_when_oversized(spark):
    sizes = [(k % 7 if k % 3 else None, (k * 37) % 90 if k % 11 else None) for k in range(2000)]
    rows = spark.createDataFrame([*sizes, (1, 5000)], "key long, size long")
    found = sharding.assign_shards(rows, "key", F.col("size"), 1000).toPandas()
    shards = found.groupby("shard").agg(bytes=("bytes", "sum"), said=("shard_bytes", "max"),
                                        rows=("bytes", "size"))
    assert len(found) == 2001 and (shards.bytes == shards.said).all()
    assert (shards.bytes[shards.rows > 1] <= 1000).all() and (shards.bytes > 1000).sum() == 1
    shared = found[found.bytes <= 1000]
    for shard in set(shared["shard"]):
        assert shared.bytes[shared["shard"].str.startswith(shard[:-1])].sum() > 1000
    small = sharding.assign_shards(rows.limit(3), "key", F.col("size"), 1000).collect()
    assert {row.shard for row in small} == {""}
    assert sharding.assign_shards(rows.limit(0), "key", F.col("size")).count() == 0


def test_shards_of_rows_with_equal_hashes(spark, monkeypatch):
    monkeypatch.setattr(sharding.F, "monotonically_increasing_id", lambda: F.lit(1))
    rows = spark.createDataFrame([(1, 700), (1, 600), (1, 50), (2, 10), (3, 2000), (3, 3000)], "key long, size long")
    found = sharding.assign_shards(rows, "key", F.col("size"), 1000).toPandas()
    assert sorted(found.bytes) == [10, 50, 600, 700, 2000, 3000]
    shards = found.groupby("shard").agg(bytes=("bytes", "sum"), said=("shard_bytes", "max"))
    assert (shards.bytes == shards.said).all()
    assert sorted(shards.bytes[shards.bytes > 1000]) == [2000, 3000]


def test_nearest_skips_blocks_that_bounds_rule_out():
    rng = np.random.default_rng(2)
    blocks = [(np.arange(10 * k, 10 * k + 10), rng.integers(100 * k, 100 * k + 50, (10, 4))) for k in range(6)]
    query = np.ones(4, dtype=np.int64)
    bounds = np.array([(vectors.max(axis=0) @ query) for _, vectors in blocks])
    wanted = sorted((-int(v @ query), i) for ids, vectors in blocks for i, v in zip(ids.tolist(), vectors))[:5]
    blocks[:5] = [(ids, None) for ids, _ in blocks[:5]]  # reading one of these would fail
    found = vector_search.best_of_blocks(-1, query, bounds, blocks, 5)
    assert found == [(-score, i) for score, i in wanted]


def test_nearest_without_ids(spark):
    vectors = spark.createDataFrame([(None, [9]), (50, [1]), (2, [3])], "vec_id long, vector array<long>")
    found = vector_search.nearest(vectors, vectors.where("vec_id = 50 or vec_id is null"), 5)
    assert [tuple(row) for row in found.collect()] == [(50, 1, 2, 3)]


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.integers(-3, 4, 8).tolist()) for k in range(1500)] + [(9000, None), (9001, [])]
    vectors = spark.createDataFrame([(*row, 1) for row in rows],
                                    "vec_id long, vector array<long>, score int")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
    padded = {k: np.array(v + [0] * (8 - len(v))) for k, v in rows if v is not None}
    wanted = []
    for query in (k for k in padded if k % 50 == 0):
        best = sorted((-int(padded[query] @ v), k) for k, v in padded.items() if k != query)[:5]
        wanted += [(query, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_components_become_whole_numbers(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None],), (None,)],
                                 "v array<float>")
    assert [row[0] for row in rows.select(vector_search.whole_components(F.col("v"))).collect()] == [
        [128, -1], None, None, None]


@pytest.mark.parametrize(("text", "base", "labels", "n_base"), [
    ("Released under the MIT License.", "mit", "mit,mit-notice", 1),
    ("the mit license mit license", "mit", "mit", 2),
    ("Licensed under the Apache-License, Version 2.0", "apache", "apache,apache-2.0", 1),
    ("licensed under the terms of the GNU General Public License version 3", "gpl",
     "gpl,gpl-notice", 1),
    ("licensed beneath the Apache License", "apache", "apache", 1),
    ("Licensed under CC BY-NC 4.0.", "", "cc-by-nc", 0), ("submit license", "", "", 0), ("", "", "", 0)])
def test_licenses(text, base, labels, n_base):
    automata = {name: licenses.compile_template(t) for name, t in licenses.TEMPLATES.items()}
    found = licenses.scan(text, automata)
    assert (found["base_labels"], found["labels"], found["n_base"]) == (base, labels, n_base)


ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""
ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


@pytest.mark.parametrize(("text", "labels"), [
    (f"{ISC_GRANT}. {ISC_END}", "0bsd"), (ISC_GRANT, ""),
    (f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all "
     f"copies. {ISC_END}", "isc"),
    ("""Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: all names must be kept""", ""),
    ("Licensed under CC BY 3.0", "cc-by"), ("released under a CC-BY-SA 4.0 license", "cc-by-sa"),
    ("licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
     "cc-by-nc-nd"), ("available under Creative Commons Attribution-Share Alike 2.5", "cc-by-sa")])
def test_whole_license_wordings(text, labels):
    automata = {name: licenses.compile_template(t) for name, t in licenses.TEMPLATES.items()}
    assert licenses.scan(text, automata)["labels"] == labels


def test_repeated_license_names_take_linear_time():
    started = time.monotonic()
    found = licenses.scan("mit license " * 90_000, {})
    assert (found["n_base"], found["last_word"]) == (90_000, 179_998)
    assert time.monotonic() - started < 1


def test_license_rows(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (2, "x mit license", 3.0)],
                                 "doc_id long, text string, score double")
    rows = {row.doc_id: row for row in licenses.find_licenses(docs).collect()}
    assert (rows[1].n_words, rows[1].first_word, rows[1].labels) == (0, None, "")
    assert (rows[2].n_words, rows[2].first_word, rows[2].last_word) == (3, 1, 1)


def test_language_accuracy_on_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.learn(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — ½ !"), (4, "the and of " * 9000)],
                                "doc_id long, text string")
    answers = {row.doc_id: row for row in language.identify(odd, model).collect()}
    assert [answers[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3
    assert answers[4].lang_pred == "en" and 0 < answers[4].score <= 1


def test_language_sample_counts_copies_once(spark, monkeypatch):
    monkeypatch.setattr(language, "train", lambda texts, labels: list(zip(texts, labels)))
    rows = [(f"un {k % 80}", "fr") for k in range(8000)] + [(f"one {k}", "en") for k in range(500)]
    rows += [("eins", "de")] * 3000
    found = language.learn(spark.createDataFrame(rows, "text string, lang string"), 40)
    sizes = {lang: sum(own == lang for _, own in found) for lang in ("fr", "en", "de")}
    assert len(set(found)) == len(found) and sizes["de"] == 1
    assert 20 <= sizes["fr"] <= 60 and 20 <= sizes["en"] <= 60


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.learn(docs)).first().lang_pred == "und"
