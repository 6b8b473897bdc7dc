"""Exact join of documents by the Jaccard similarity of their word shingles.

Sets are joined in tiles: groups of similar size that have a part of their shingles in
common. The hash range is cut into more parts than two linked sets can differ in, so every
linked pair agrees in a part, and meets in its tile. Bands of sizes set the number of parts.

Within a tile, bitmaps of hashed shingles bound the overlap of two sets before their full
sorted sets are intersected (see ``links``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import limit_batches, small_batches
from strata.llm.links import components_of_sets
from strata.llm.shingles import WordHasher, mix64, shingle_sets
from strata.operators.sinks import stage

WORDS = 5
SIMILARITY = 80

_BAND_WIDTH = 1.5


def _band(size: int) -> int:
    return int(np.log(size) / np.log(_BAND_WIDTH))


def part_keys(shingles: np.ndarray, similarity: int) -> np.ndarray:
    """The tiles of a set, given as sorted hashes: one for each band and part of it.

    A band holds all pairs whose smaller set has a size of the band. At most ``differing``
    shingles are in only one set of such a pair, so in at least ``parts - differing`` parts the
    two are equal. Parts without a shingle would bring unrelated sets together; they only
    count for the rare sets that have so many of them that no other part need be equal.
    """
    keys, n = [np.empty(0, dtype=np.uint64)], len(shingles)
    sums = np.append(np.uint64(0), np.cumsum(shingles, dtype=np.uint64))
    for band in range(_band(-(-n * similarity // 100)), _band(n) + 1) if n else ():
        differing = int(_BAND_WIDTH ** (band + 1) + 1) * (100 - similarity) // similarity
        if not differing:
            continue  # only equal sets are similar enough
        parts = differing + 2 + differing // 16
        edges = np.arange(parts + 1, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        ends = np.append(np.searchsorted(shingles, edges[:-1]), n)
        filled = ends[1:] > ends[:-1]
        if parts - filled.sum() >= parts - differing:
            filled[:] = True
        names = mix64(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
        keys.append(mix64((sums[ends[1:]] - sums[ends[:-1]]) ^ names)[filled])
    return np.concatenate(keys)


def _signed(width: int, similarity: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()),
                        ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("tiles", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            sizes, names, tiles = [], [], []
            for shingles in shingle_sets(batch["text"], width, hasher):
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles, digest_size=16).digest())
                tiles.append(part_keys(shingles, similarity).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                 pa.array(names, pa.binary()), pa.array(tiles, pa.list_(pa.int64()))], schema=schema)

    return sign


def similar_documents(docs: DataFrame, width: int = WORDS,
                      similarity: int = SIMILARITY) -> DataFrame:
    """The group of documents that links by Jaccard similarity connect each document with.

    Takes ``doc_id`` and ``text``; other columns are ignored. Documents are linked when their
    sets of ``width``-word shingles are at least ``similarity`` percent alike (50 or more). No
    link is missed. Words are runs of characters other than ASCII white space; A-Z count as
    a-z. A shorter text is one shingle.

    Returns a row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to, its own included. Null texts and texts without words are linked with
    nothing. Rows that repeat an id and a text get equal results. A null id is never the
    smallest. An empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    signed, _ = stage(texts.mapInArrow(
        _signed(width, similarity), "doc_id long, text_hash long, n_shingles long,"
                                    " set_id binary, tiles array<long>"), "signatures")
    components = components_of_sets(signed, texts, width, similarity)
    return signed.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
