"""Tokenizing operators against the libraries whose vocabularies they use."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from strata.llm import byte_bpe, packing

TEXTS = [None, "", " ", "It's  a test\n\n\tof 12３ ½ words… ", "<|endoftext|> a<|endoftext|>",
         "naïve 日本語 👩‍👩‍👧 \x00\x1c", "a" * 5000, "word " * 3000, "z", "z"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, text, 0, "x") for k, text in enumerate(TEXTS)],
                                 "doc_id long, text string, length int, task string")


def test_bpe_matches_tiktoken_and_decodes(docs):
    ranks = byte_bpe.Codec(byte_bpe._vocabulary(None)).ranks
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    encoded = byte_bpe.encode_documents(docs)
    assert {row.doc_id: row.ids for row in encoded.collect()} == {
        k: library.encode_ordinary(text or "") for k, text in enumerate(TEXTS)}
    decoded = {row.doc_id: bytes(row.bytes)
               for row in byte_bpe.decode_documents(encoded).collect()}
    assert decoded == {k: (text or "").encode() for k, text in enumerate(TEXTS)}


def test_round_trip_with_long_words(spark):
    rng = random.Random(4)
    texts = [*TEXTS, "".join(rng.choice("etaoinshr") for _ in range(5000)), "日本" * 2000, "=" * 700 + "x" * 300]
    found = byte_bpe.round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    ranks = byte_bpe.Codec(byte_bpe._vocabulary(None)).ranks
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    ids = [library.encode_ordinary(text or "") for text in texts]
    assert sorted(map(tuple, found.collect())) == [
        (k, len(ids[k]), digest(",".join(map(str, ids[k])).encode()), digest((text or "").encode()))
        for k, text in enumerate(texts)]


def test_packing_holds_every_token_once(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, with_ids=True).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    for k, text in enumerate(TEXTS):
        own = sorted(pieces[k], key=lambda row: row.piece)
        assert [row.start for row in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(row.length == packing.CAPACITY for row in own[1:])
        assert sum((row.ids for row in own), []) == library.encode(
            text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_near_the_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, [1025, 300, 600, 1025, 90, 1025][seed], [4000, 900, 7, 1, 5000, 60][seed])
    histogram = Counter(lengths.tolist())
    batches, packed = packing.plan(histogram), Counter()
    for times, held in batches:
        assert sum(length * n for length, n in held) <= packing.CAPACITY
        for length, n in held:
            packed[length] += times * n
    assert packed == histogram
    bound = max(-(-int(lengths.sum()) // packing.CAPACITY), int((lengths > 512).sum()))
    assert sum(times for times, _ in batches) <= 1.03 * bound + 1
