"""Stretches of a text that repeat the same words over and over, found by pattern matching.

A stretch with period q that lasts for 4 q words holds a whole block of B words, for the
power of two with q < B <= 2 q, that starts at a multiple of B. That block occurs again q words before
or after itself, and nowhere nearer. So each such block asks for its nearest occurrences:
equal blocks lie side by side in the suffix array, and a wavelet tree over the array finds
the next larger and next smaller position among them. A distance of B/2 to B is a candidate
period, whose stretch is then followed in both directions.

All texts of a batch are searched at once. They share no word numbers, so no repetition
leads from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stretches count from this many words, and from this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Text searched at a time; a longer text is searched on its own.
BATCH_BYTES = 1 << 20

Runs = list[tuple[int, int, int]]


class WaveletTree:
    """Positions in a given order, split by one bit after another."""

    def __init__(self, positions: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(len(positions).bit_length())):
            ones = (positions >> bit & 1).astype(bool)
            self._levels.append((bit, np.append(0, np.cumsum(~ones)).astype(np.int32)))
            positions = np.concatenate((positions[~ones], positions[ones]))

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many positions in places ``low`` to ``high`` (not included) are below ``limit``."""
        count = np.zeros(len(limit), dtype=np.int64)
        for bit, zeros in self._levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = (limit >> bit & 1).astype(bool)
            count += np.where(one, high_zeros - low_zeros, 0)
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return count

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The position with ``rank`` smaller ones in places ``low`` to ``high`` (not included)."""
        found = np.zeros(len(rank), dtype=np.int64)
        for bit, zeros in self._levels:
            low_zeros, high_zeros = zeros[low], zeros[high]
            one = rank >= high_zeros - low_zeros
            rank = np.where(one, rank - (high_zeros - low_zeros), rank)
            found += one.astype(np.int64) << bit
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
        return found


def suffix_array(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``longest`` words or more, and blocks that occur again.

    The blocks have rows ``start``, ``length`` and the places in the array, from and up to,
    where suffixes begin with the same words. Lengths are powers of two up to ``longest``,
    and starts are multiples of the length.
    """
    n, length, blocks = len(words), 1, [np.empty((4, 0), dtype=np.int64)]
    order = np.argsort(words, kind="stable")
    keys, places, rank = words[order], np.arange(n), np.empty(n, dtype=np.int64)
    while True:
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(heads, len(keys)))
        begins, sizes = np.repeat(places[heads], sizes), np.repeat(sizes, sizes)
        rank[order[places]] = begins
        repeated = sizes > 1
        places, begins, sizes = places[repeated], begins[repeated], sizes[repeated]
        starts = order[places]
        if length > 1:
            whole = starts % length == 0
            blocks.append(np.array([starts[whole], np.full(whole.sum(), length), begins[whole],
                                    (begins + sizes)[whole]]))
        if not len(places) or 2 * length > longest:
            return order, np.concatenate(blocks, axis=1)
        after = starts + length
        keys = begins * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        resorted = np.argsort(keys, kind="stable")
        order[places], keys = starts[resorted], keys[resorted]
        length *= 2


def _candidates(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows ``period``, ``start`` and ``length``: this many words recur one period later."""
    order, (start, length, low, high) = suffix_array(words, longest)
    tree = WaveletTree(order)
    below = tree.count_below(low, high, start)
    found = []
    for there, rank in ((below + 1 < high - low, below + 1), (below > 0, below - 1)):
        other = tree.ranked(low[there], high[there], rank[there])
        period = np.abs(other - start[there])
        near = (period < length[there]) & (2 * period >= length[there])
        found.append(np.array([period, np.minimum(other, start[there]), length[there]])[:, near])
    return np.concatenate(found, axis=1)


def _common(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items two arrays have in common."""
    done, step, n = 0, 64, min(len(left), len(right))
    while done < n:
        same = left[done:min(n, done + step)] == right[done:min(n, done + step)]
        if not same.all():
            return done + int(np.argmin(same))
        done, step = done + len(same), 4 * step
    return n


def find_runs(words: np.ndarray, longest: int) -> Runs:
    """``start``, ``length`` and smallest ``period`` of every long enough stretch, in this order.

    ``words`` holds a number for each word; no text in it has over ``longest`` words.
    """
    if longest < LEAST_WORDS:
        return []
    candidates = _candidates(words, longest // 2)
    runs, last_period, end = [], 0, 0
    for period, start, length in candidates[:, np.lexsort(candidates[1::-1])].T.tolist():
        if period == last_period and start + length + period <= end:
            continue  # lies in the stretch before
        begin = start - _common(words[:start][::-1], words[period:start + period][::-1])
        end = start + length + period
        end += _common(words[end - period:], words[end:])
        last_period = period
        if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs.append((begin, end - begin, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _searched(texts: list[bytes]) -> tuple[list[Runs], list[bytes]]:
    """For each text its runs, and its words without the repetitions, joined by one space."""
    vocabulary, numbers, ends = [], [], [0]
    for text in texts:
        known: dict[bytes, int] = {}
        base = len(vocabulary)
        numbers += [known.setdefault(word, base + len(known)) for word in text.split()]
        vocabulary += known
        ends.append(len(numbers))
    words, ends = np.array(numbers, dtype=np.int64), np.array(ends)
    kept, runs = np.ones(len(words), dtype=bool), [[] for _ in texts]
    for start, length, period in find_runs(words, int(np.diff(ends).max(initial=0))):
        kept[start + period:start + length] = False
        text = int(np.searchsorted(ends, start, side="right")) - 1
        runs[text].append((start - int(ends[text]), length, period))
    collapsed = [b" ".join([vocabulary[k] for k in words[a:b][kept[a:b]].tolist()])
                 for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
    return runs, collapsed


def _parts(texts: list[bytes]) -> Iterator[slice]:
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BATCH_BYTES:
            yield slice(start, k)
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        for part in _parts(texts):
            runs, collapsed = _searched(texts[part])
            columns = [list(column) for column in zip(*(r for own in runs for r in own))] or [[]] * 3
            lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum([len(own) for own in runs])).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(run)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][part], lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every stretch of words that repeats with some period, and each text without repetitions.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs of characters
    other than ASCII white space, numbered from 0, and compared as they stand. A run is a
    stretch whose words equal those one period later, for its smallest such period, that
    can't be extended, and that has at least 6 words and 4 periods.

    Returns a row per input row: ``doc_id``, ``runs`` (structs of ``start``, ``length`` and
    ``period``, by start, then period) and ``collapsed``: the words, joined by one space,
    without those that follow the first period of a run. Null texts are empty texts and have
    no runs. Repeated rows get equal results. An empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _search, "doc_id long, runs array<struct<start: long, length: long, period: long>>,"
                 " collapsed string")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with digests of all runs and of the collapsed text.

    Returns a row per row of ``docs``: ``doc_id``, ``n_runs``; ``start``, ``length``, ``period``
    and ``exponent_milli`` (thousandths of how often the period fits) of the longest run, of
    equal ones the first, or null without a run; ``runs_sha256`` of a line
    ``start,length,period`` for each run; ``collapsed_sha256`` of the text without repetitions.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
