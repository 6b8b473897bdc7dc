"""Training sequences of a fixed token length, packed from whole documents.

Lengths are whole numbers up to the sequence length, so a histogram of them describes a
corpus of any size exactly. The packing is planned on it by linear grouping: large lengths
are cut into groups of equally many pieces and rounded up to their group's largest, a
linear program finds the best contents for sequences of so few sizes, and the real lengths
then take the places of the rounded ones. What is left, the small pieces above all, goes by
best fit into the room that remains. Spark then deals all pieces out by this plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.batches import small_batches
from strata.operators.sinks import stage

CAPACITY = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Pieces above this share of a sequence count as large.
LARGE = 1 / 8
#: Groups that large lengths are rounded into.
GROUPS = 24
#: Shares of a sequence that its large pieces may leave free, tried in turn.
ROOM_KEPT = (1, 1 / 8, 1 / 32, 1 / 128, 1 / 512, 0)

#: So many sequences, and what each of them holds: lengths, with how many pieces of each.
Batch = tuple[int, list[tuple[int, int]]]


# --- Planning on the histogram of lengths ----------------------------------------------


def _best_contents(values: np.ndarray, sizes: list[int], capacity: int) -> np.ndarray:
    """How many of each size a sequence should hold for the greatest total value."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room], last[room] = best[room - 1], -1
        for k, size in enumerate(sizes):
            if size <= room and best[room - size] + values[k] > best[room] + 1e-12:
                best[room], last[room] = best[room - size] + values[k], k
    contents, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            contents[last[room]] += 1
            room -= sizes[last[room]]
    return contents


def configurations(sizes: list[int], counts: list[int],
                   capacity: int) -> list[tuple[int, list[int]]]:
    """Whole numbers of sequences, with their contents by size, that use up nearly all pieces.

    The linear program over all possible contents is solved by column generation: it
    starts with sequences of one size and takes in better contents while there are any.
    """
    contents = np.diag([float(capacity // size) for size in sizes])
    times = np.array(counts) / np.diag(contents)
    for _ in range(100 * len(sizes)):
        values = np.linalg.solve(contents.T, np.ones(len(sizes)))
        better = _best_contents(values, sizes, capacity)
        if values @ better <= 1 + 1e-7:
            break
        change = np.linalg.solve(contents, better)
        ratios = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(np.argmin(ratios))
        times = np.maximum(times - ratios[leaving] * change, 0)
        times[leaving] = ratios[leaving]
        contents[:, leaving] = better
    return [(int(n + 1e-6), column.astype(int).tolist())
            for n, column in zip(times, contents.T, strict=True) if n + 1e-6 >= 1]


def _grouped(histogram: dict[int, int]) -> list[list[list[int]]]:
    """Lengths in descending order, cut into GROUPS lists of [length, count] with equal counts."""
    share = -(-sum(histogram.values()) // GROUPS)
    groups, room = [], 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not room:
                groups.append([])
                room = share
            taken = min(left, room)
            groups[-1].append([length, taken])
            left, room = left - taken, room - taken
    return groups


def _take(group: list[list[int]], count: int) -> list[tuple[int, int]]:
    """Take ``count`` pieces off a group: the position where each length ends, and the length."""
    taken, end = [], 0
    while group and end < count:
        length, left = group[0]
        now = min(left, count - end)
        end += now
        taken.append((end, length))
        group[0][1] -= now
        if not group[0][1]:
            group.pop(0)
    return taken


def _pack_large(groups: list[list[list[int]]], capacity: int) -> list[Batch]:
    """Sequences of large pieces, which are taken off ``groups``."""
    batches = []
    sizes = [group[0][0] for group in groups]
    counts = [sum(n for _, n in group) for group in groups]
    for times, contents in configurations(sizes, counts, capacity):
        places = [_take(groups[k], times) for k, n in enumerate(contents) for _ in range(n)]
        cuts = sorted({0, times, *(end for place in places for end, _ in place)})
        for start, end in pairwise(cuts):
            held = Counter(next((length for upto, length in place if upto > start), 0)
                           for place in places)
            held.pop(0, None)
            batches.append((end - start, list(held.items())))
    return batches


def _best_fit(batches: list[Batch], rest: dict[int, int], capacity: int) -> list[Batch]:
    """Put the rest, largest first, where it leaves the least room; open sequences as needed."""
    by_room = defaultdict(list)
    for times, held in batches:
        by_room[capacity - sum(length * n for length, n in held)].append((times, held))
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            room = next((r for r in range(length, capacity) if by_room[r]), capacity)
            times, held = by_room[room].pop() if by_room[room] else (left, [])
            each = min(room // length, left)
            used = min(times, left // each)
            if used < times and held:
                by_room[room].append((times - used, held))
            by_room[room - each * length].append((used, [*held, (length, each)]))
            left -= used * each
    return [batch for room in by_room.values() for batch in room]


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Batch]:
    """Sequences for so many pieces of each length, as few as can be found.

    Rounding leaves some sequences of large pieces with much room. Where too few small
    pieces exist to fill it, it is better to break these up and pack their pieces by best
    fit as well, so this is tried for several amounts of room.
    """
    large = {length: n for length, n in histogram.items() if capacity * LARGE < length < capacity}
    groups = _grouped(large) if large else []
    batches = _pack_large(groups, capacity) if groups else []
    plans = []
    for most_room in ROOM_KEPT:
        rest = Counter({length: n for length, n in histogram.items() if length not in large})
        for length, n in (run for group in groups for run in group):
            rest[length] += n
        kept = []
        for times, held in batches:
            if capacity - sum(length * n for length, n in held) <= capacity * most_room:
                kept.append((times, held))
            else:
                for length, n in held:
                    rest[length] += times * n
        plans.append(_best_fit(kept, rest, capacity))
    return min(plans, key=lambda batches: sum(times for times, _ in batches))


# --- Tokens and places, on Spark --------------------------------------------------------


def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def _tokens(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a million spaces in a row are too much for its pattern matcher
        special = "|".join(map(re.escape, SPECIAL_TOKENS))
        ids = []
        for part in re.split(f"({special})", text):
            if part in SPECIAL_TOKENS:
                ids.append(SPECIAL_TOKENS[part])
            else:
                for word in regex.findall(SPLIT_PATTERN, part):
                    ids += encoder._encode_single_piece(word)
        return np.array(ids, dtype=np.uint32)


def _cut(vocabulary: bytes, capacity: int, with_ids: bool):
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("task", pa.int32()), ("nth", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = _encoder(vocabulary), Counter()
        task = TaskContext.get().partitionId()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text")),
                                    strict=True):
                ids = np.append(_tokens(encoder, text or ""), np.uint32(END_OF_DOCUMENT))
                ids = ids.astype("<u4", copy=False)
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    own = ids[start:end]
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own), task,
                                 seen[len(own)], own.view("<i4") if with_ids else None))
                    seen[len(own)] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in
                 zip(zip(*rows, strict=True) if rows else [[]] * len(schema), schema, strict=True)],
                schema=schema)

    return cut


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is the rank file
    of the byte-level BPE, by default that in the folder TOKENIZER_DIR. A document is its
    token ids and an end token, so a null or empty text is the end token alone. Only a
    document above the capacity is cut; its first piece takes what full pieces leave.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id``,
    ``offset`` and, with ``with_ids``, ``ids``. Repeated rows are packed once each. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    pieces, _ = stage(docs.select("doc_id", "text").mapInArrow(
        _cut(ranks, capacity, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long,"
        " ids array<int>"), "pieces")

    by_task, _ = stage(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")),
                       "piece-counts")
    histogram = {row.length: row.n for row in by_task.groupBy("length").agg(
        F.sum("n").alias("n")).collect()}  # at most one row per length up to the capacity
    places, sequence, ranked = [], 0, Counter()
    for times, held in plan(histogram, capacity):
        offset = 0
        for length, each in held:
            first = ranked[length]
            ranked[length] += times * each
            places.append((length, first, ranked[length], each, sequence, offset))
            offset += length * each
        sequence += times
    places = spark.createDataFrame(
        places, "length long, first long, last long, each long, sequence long, place long")

    earlier = (Window.partitionBy("length").orderBy("task")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0))
                            .alias("before"))
    rank = F.col("nth") + F.col("before")
    nth = F.col("rank") - F.col("first")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (pieces.join(before, ["length", "task"]).withColumn("rank", rank)
            .join(F.broadcast(places), "length").where("rank >= first and rank < last")
            .select(*columns,
                    (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
                    *(["ids"] if with_ids else [])))
