"""Read one large JSON array with many tasks, cut at its records.

Spark gives a whole multi-line JSON file to one task. Here the text reader cuts a file after every
``}``, in blocks that many tasks read. Whether a brace ends a record depends on the text before it:
it may stand in a string or close an inner object. A first pass therefore adds up each block's
quotes and braces, for a block that begins outside a string and for one that begins inside. One row
a block then tells where every block begins, and a second pass cuts out the records. Only those
that lie across blocks are shuffled, to be put together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ships this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS = "file string, block long, odd_quotes boolean, change_outside long, change_inside long"
CUTS = "file string, block long, part int, whole boolean, ends boolean, text string"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Rows of one block at a time, with their joined text; a block may come in several runs."""
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block = batch["file"], batch["block"]
        new = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
        edges = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            run = batch.slice(start, end - start)
            # The pieces lie one after another in Arrow's buffer.
            pieces = run["piece"].cast(pa.large_string())
            _, offsets, data = pieces.buffers()
            ends = np.frombuffer(offsets, np.int64)[[pieces.offset, pieces.offset + len(pieces)]]
            yield run, data[ends[0]:ends[1]].to_pybytes()


def _structure(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: the quotes up to it, odd or even, and 1 for ``{``, -1 for ``}``."""
    bare = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    odd = np.logical_xor.accumulate(bare == ord('"'))
    return odd, (bare == ord("{")).astype(np.int8) - (bare == ord("}"))


def _block_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run of a block adds to the depth, if its block begins outside or in a string."""
    current, odd_before = None, False
    for run, text in _runs(batches):
        key = (run["file"][0].as_py(), run["block"][0].as_py())
        odd_before = odd_before and key == current
        current = key
        odd, braces = _structure(text)
        odd_quotes = bool(odd[-1])
        sides = [int(braces[odd == odd_before].sum()), int(braces[odd != odd_before].sum())]
        odd_before ^= odd_quotes
        yield pa.RecordBatch.from_pylist([dict(zip(
            ("file", "block", "odd_quotes", "change_outside", "change_inside"),
            (*key, odd_quotes, *sides)))])


def _cut(text: bytes, in_string: bool, depth: int) -> np.ndarray:
    """Where records end in a text that begins in the given state: positions after their braces."""
    odd, braces = _structure(text)
    braces[odd != in_string] = 0
    at = np.flatnonzero(braces)
    return at[(depth + np.cumsum(braces[at], dtype=np.int64) == 0) & (braces[at] < 0)] + 1


def _rows(key: tuple, part: int, whole: bool, ends: bool, text: bytes,
          cuts: np.ndarray) -> pa.RecordBatch:
    """One row for each stretch of ``text`` between two ``cuts``."""
    n = len(cuts) - 1
    texts = pa.Array.from_buffers(pa.large_string(), n, [
        None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(text)]).cast(pa.string())
    constants = [pa.repeat(pa.scalar(value, kind), n) for value, kind in (
        (key[0], pa.string()), (key[1], pa.int64()), (part, pa.int32()), (whole, pa.bool_()),
        (ends, pa.bool_()))]
    return pa.RecordBatch.from_arrays([*constants, texts],
                                      ["file", "block", "part", "whole", "ends", "text"])


def _block_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records of each block, and the parts of records at its edges.

    ``rest`` is the text after the last record so far. The last piece of a run always stays in it,
    as the text reader does not tell whether a file's last piece had a brace.
    """
    key, last, state, rest = None, False, (False, 0), b""

    def finish() -> Iterator[pa.RecordBatch]:
        text = rest[:-1] if last else rest
        cuts = _cut(text, *state)
        done = len(cuts) > 0 and cuts[-1] == len(text) and not last
        if text:
            if done and state == (False, 0):
                yield _rows(key, 1, True, True, text, np.array([0, len(text)]))
            else:
                yield _rows(key, 1, False, done, text, np.array([0, len(text)]))

    for run, text in _runs(batches):
        here = (run["file"][0].as_py(), run["block"][0].as_py())
        if here != key:
            yield from finish()
            key, last, rest = here, run["last_block"][0].as_py(), b""
            state = (run["in_string"][0].as_py(), run["depth"][0].as_py())
        text = rest + text
        cuts = _cut(text, *state)
        cuts = cuts[cuts < len(text)]
        if len(cuts) and state != (False, 0):
            yield _rows(key, 0, False, True, text, np.array([0, cuts[0]]))
        elif len(cuts):
            cuts = np.concatenate([[0], cuts])
        if len(cuts) > 1:
            yield _rows(key, 0, True, True, text, cuts)
        if len(cuts):
            state, text = (False, 0), text[cuts[-1]:]
        rest = text
    yield from finish()


def json_array_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The objects of top-level JSON arrays as text: (``file_name``, ``record``), in any order.

    Strings may hold braces, brackets and escaped quotes, and objects may be nested. The last
    record of a file that was cut off stays incomplete text, so a parser sees the damage.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.concat("value", F.lit("}")).alias("piece"))
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    starts = (_totals_of_blocks(pieces)
              .withColumn("in_string", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
              .withColumn("change", F.when(F.col("in_string"), F.col("change_inside"))
                          .otherwise(F.col("change_outside")))
              .select("file", "block", "in_string",
                      F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("depth"),
                      F.lead("block").over(in_file).isNull().alias("last_block")))
    # One small row a block: under 100 MB even for 100 TB of files. A broadcast keeps the pieces in order.
    cut = pieces.join(F.broadcast(starts), ["file", "block"]).mapInArrow(_block_records, CUTS)
    parts = Window.partitionBy("file").orderBy("block", "part")
    joined = (cut.where(~F.col("whole"))
              .withColumn("record", F.coalesce(F.sum(F.col("ends").cast("int")).over(
                  parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("block", "part", "text"))).alias("parts"))
              .select("file", F.array_join("parts.text", "").alias("text")))
    return (cut.where("whole").select("file", "text").unionByName(joined)
            .select(F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B")))
                    .alias("file_name"), F.regexp_replace("text", r"\A[^{]*", "").alias("record"))
            .where(F.col("record") != ""))


def _totals_of_blocks(pieces: DataFrame) -> DataFrame:
    return pieces.mapInArrow(_block_totals, TOTALS).groupBy("file", "block").agg(
        F.sum(F.col("odd_quotes").cast("int")).alias("quotes"),
        F.sum("change_outside").alias("change_outside"), F.sum("change_inside").alias("change_inside"))
