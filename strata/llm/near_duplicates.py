"""Near-duplicate documents by circulant MinHash, with every link confirmed on full sets.

A signature needs many permutations of the shingle universe. Here two give them all: the
first scatters a shingle over a ring of positions, and coordinate k reads the second one k
places further on. Its coordinates for a shingle are thus one contiguous slice of a table.

Documents that agree in a band of coordinates share a bucket, and only those are compared
(see ``links``).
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
#: At similarity 0.8, documents share none of 24 bands of 4 coordinates once in 300,000 cases.
BANDS, ROWS = 24, 4

_RING_BITS = 20
#: Shingles whose table slices are read at a time.
_SLICE = 2048


def _ring() -> np.ndarray:
    """Row i holds all coordinates of a shingle at position i."""
    second = np.random.default_rng(97).permutation(1 << _RING_BITS).astype(np.uint32)
    width = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.append(second, second[:width]), width)


def signature(shingles: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate over a non-empty set of shingle hashes."""
    places = (mix64(shingles) >> np.uint64(64 - _RING_BITS)).astype(np.int64)
    return np.min([ring[places[k:k + _SLICE]].min(axis=0)
                   for k in range(0, len(places), _SLICE)], axis=0)


def _signed(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()),
                        ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("tiles", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, ring = WordHasher(), _ring()
        bands = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))
        places = mix64(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in small_batches(batches):
            sizes, names, buckets = [], [], []
            for shingles in shingle_sets(batch["text"], width, hasher):
                sizes.append(len(shingles))
                names.append(hashlib.blake2b(shingles, digest_size=16).digest())
                if len(shingles):
                    rows = signature(shingles, ring).reshape(BANDS, ROWS).astype(np.uint64)
                    keys = mix64((rows * places).sum(axis=1, dtype=np.uint64) ^ bands)
                    buckets.append(keys.view(np.int64))
                else:
                    buckets.append(np.empty(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                 pa.array(names, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                schema=schema)

    return sign


def near_duplicates(docs: DataFrame, width: int = WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Documents are linked when the
    Jaccard similarity of their sets of ``width``-word shingles is at least ``similarity``
    percent. Words are runs of characters other than ASCII white space; A-Z count as a-z. A
    shorter text is one shingle.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, its own included), ``kept`` (whether that is its own id) and
    ``text_hash`` (of the text, to tell rows that repeat an id apart). Null texts and texts
    without words are linked with nothing. Rows that repeat an id and a text get equal
    results. A null id is never the smallest. An empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    signed, _ = stage(texts.mapInArrow(
        _signed(width), "doc_id long, text_hash long, n_shingles long, set_id binary,"
                        " tiles array<long>"), "signatures")
    components = components_of_sets(signed, texts, width, similarity)
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("tiles").join(components, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")
