"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each task.

Spark deals the documents out. In a task, the distinct words of a batch become one table.
Each round of a recursive query joins all neighbouring tokens with the merge table and
contracts every word's leftmost pair of the lowest rank, until no word has such a pair.
Documents are then put together from their words' tokens. Decoding joins tokens with the
vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Words and bytes encoded by one query at most; a longer word has its own.
BLOCK, BLOCK_BYTES = 50_000, 1 << 20
#: Distinct words a Python worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Longer words (in bytes) are first cut wherever no merge can lead across. A word takes a round
#: for each merge, and each round rewrites all of it.
LONG = 100
#: Pieces that are still longer would take minutes, so these are left to the tiktoken library.
LONGEST = 20_000

ENCODE = """
with recursive rounds(word, tokens, pair) as (
  select word, list(token order by position), 0::bigint from bytes group by word
  union all
  select rounds.word,
         case when best.pair is null then tokens
              else tokens[:best.pair % 16777216 - 1] || [(best.pair // 16777216)::int]
                   || tokens[best.pair % 16777216 + 2:] end,
         best.pair
  from rounds left join (
    select word, min(merges.token::bigint * 16777216 + position) as pair
    from (select word, unnest(tokens[:-2]) as first, unnest(tokens[2:]) as second,
                 unnest(range(1, len(tokens))) as position
          from rounds where pair is not null) neighbours
    join merges using (first, second) group by word) best on rounds.word = best.word
  where rounds.pair is not null
)
select array_to_string(tokens, ',') as ids from rounds where pair is null order by word
"""

DECODE = """
select unhex(string_agg(vocabulary.bytes, '' order by position)) as bytes
from (select row, unnest(ids)::int as token, unnest(range(len(ids))) as position
      from (select row, string_split(ids, ',') as ids from runs) split) tokens
join vocabulary using (token) group by row order by row
"""


class Codec:
    """Encodes words to comma-joined ids and decodes these."""

    def __init__(self, vocabulary: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._neighbours = np.zeros((256, 256), dtype=bool)
        for token in self.ranks:
            self._neighbours[list(token[:-1]), list(token[1:])] = True
        merges = [(self.ranks[token[:k]], self.ranks[token[k:]], rank)
                  for token, rank in self.ranks.items() for k in range(1, len(token))
                  if token[:k] in self.ranks and token[k:] in self.ranks]
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        self._store("merges", dict(zip(("first", "second", "token"),
                                       zip(*merges, strict=True), strict=True)))
        self._store("vocabulary", {"token": list(self.ranks.values()),
                                   "bytes": [token.hex() for token in self.ranks]})
        self._whole = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN,
                                        mergeable_ranks=self.ranks, special_tokens={})

    def _store(self, name: str, columns: dict) -> None:
        self._db.register("given", pa.table(columns))
        self._db.execute(f"create table {name} as select * from given")
        self._db.unregister("given")

    def _query(self, sql: str, name: str, table: pa.Table) -> list:
        self._db.register(name, table)
        rows = self._db.sql(sql).to_arrow_table().column(0).to_pylist()
        self._db.unregister(name)
        return rows

    def encode(self, words: list[str]) -> list[str]:
        """The comma-joined ids of each word."""
        pieces = [self._cut(word.encode()) for word in words]
        ids = {piece: str(self.ranks[piece]) if piece in self.ranks else None
               for cut in pieces for piece in cut}
        left = sorted((piece for piece, known in ids.items() if known is None), key=len)
        while left and len(left[-1]) > LONGEST:
            piece = left.pop()
            ids[piece] = ",".join(map(str, self._whole._encode_single_piece(piece)))
        sizes = np.array([len(piece) for piece in left], dtype=np.int64)
        start, ends = 0, np.cumsum(sizes)
        while start < len(left):
            most = BLOCK_BYTES + (ends[start - 1] if start else 0)
            stop = max(start + 1, min(start + BLOCK, int(np.searchsorted(ends, most, side="right"))))
            block, lengths = left[start:stop], sizes[start:stop]
            word = np.repeat(np.arange(len(block)), lengths)
            position = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            data = np.frombuffer(b"".join(block), dtype=np.uint8)
            table = pa.table({"word": word, "position": position, "token": self._bytes[data]})
            ids.update(zip(block, self._query(ENCODE, "bytes", table), strict=True))
            start = stop
        return [ids[cut[0]] if len(cut) == 1 else ",".join([ids[piece] for piece in cut])
                for cut in pieces]

    def _cut(self, word: bytes) -> list[bytes]:
        """A long word in pieces, cut between bytes that no token has next to each other."""
        if len(word) <= LONG or word in self.ranks:
            return [word]
        data = np.frombuffer(word, dtype=np.uint8)
        cuts = (np.flatnonzero(~self._neighbours[data[:-1], data[1:]]) + 1).tolist()
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def decode(self, runs: list[str]) -> list[bytes]:
        """The bytes of each non-empty run of comma-joined ids."""
        decoded = []
        for start in range(0, len(runs), BLOCK):
            block = runs[start:start + BLOCK]
            decoded += self._query(DECODE, "runs", pa.table({
                "row": range(len(block)), "ids": pa.array(block, pa.string())}))
        return decoded


class _Documents:
    """Splits texts into words and keeps what the distinct ones are encoded to."""

    def __init__(self, codec: Codec) -> None:
        self.codec = codec
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self._number: defaultdict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__
        self.ids: list[str] = []
        self.decoded: list[bytes] = []

    def words(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text as numbers of words, whose ids are then in ``ids``."""
        if len(self._number) > REMEMBERED:
            self._forget()
        found = []
        for text in texts:
            words = self._split(text.as_py() or "")
            found.append(np.fromiter(map(self._number.__getitem__, words), np.uint32, len(words)))
        self.ids += self.codec.encode(list(self._number)[len(self.ids):])
        return found


@lru_cache(maxsize=1)
def _documents(vocabulary: bytes) -> _Documents:
    """Kept by a Python worker from task to task, so that common words are encoded once."""
    return _Documents(Codec(vocabulary))


def _vocabulary(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every document's ``text``.

    ``vocabulary`` is a file of token ranks, by default that in the folder TOKENIZER_DIR.
    The strings of special tokens are ordinary text. Null and empty texts give no ids.
    Other columns are ignored and repeated rows stay. An empty table gives an empty result.
    """
    ranks = _vocabulary(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _documents(ranks)
        for batch in batches:
            ids = [[int(i) for word in words.tolist() for i in documents.ids[word].split(",")]
                   for words in documents.words(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and the decoded ``bytes`` of every row's ``ids``; null or no ids give none."""
    ranks = _vocabulary(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks)
        for batch in batches:
            ids = [",".join(map(str, row or [])) for row in batch["ids"].to_pylist()]
            decoded = iter(codec.decode([row for row in ids if row]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([next(decoded) if row else b"" for row in ids],
                                           pa.binary())], ["doc_id", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, bytes binary")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both.

    A row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the comma-joined ids)
    and ``decoded_sha256``. Does the work of ``encode_documents`` and ``decode_documents``
    in one pass, without moving the ids between processes; texts are treated as there.
    """
    ranks = _vocabulary(vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _documents(ranks)
        for batch in batches:
            found = documents.words(batch["text"])
            ids, decoded = documents.ids, documents.decoded
            decoded += documents.codec.decode(ids[len(decoded):])
            counts, ids_sha256, decoded_sha256 = [], [], []
            for words in found:
                words = words.tolist()
                joined = ",".join([ids[k] for k in words]).encode()
                counts.append(joined.count(b",") + 1 if joined else 0)
                ids_sha256.append(hashlib.sha256(joined).hexdigest())
                text = b"".join([decoded[k] for k in words])
                decoded_sha256.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha256, pa.string()),
                 pa.array(decoded_sha256, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
