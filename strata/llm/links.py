"""Groups of linked shingle sets, from the tiles in which linked sets may meet.

In a tile, each set is first compared with the most typical one, which settles most copies of
a page. Sets that this leaves in separate groups are then compared by bitmaps: differing bits
bound the overlap from above. Pairs within the bound are confirmed on their full sorted sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import small_batches
from strata.llm.components import connected_components
from strata.llm.lookup import texts_of
from strata.llm.shingles import WordHasher, shingle_sets
from strata.operators.sinks import stage

#: Sets in a tile that are compared in one piece; larger tiles are split.
TILE_ROWS = 1000
MOST_BITS = 1 << 16


def bitmap(shingles: np.ndarray) -> bytes:
    """Bits at the hashed places of all shingles, in a power of two of at least 8 a shingle.

    The largest sets have fewer, so that a piece of a tile stays small.
    """
    n_bits = min(MOST_BITS, max(64, 1 << (8 * len(shingles) - 1).bit_length()))
    bits = np.zeros(n_bits, dtype=np.uint8)
    bits[shingles & np.uint64(n_bits - 1)] = 1
    return np.packbits(bits).tobytes()


def _same_width(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit numbers, the wider ones folded to the narrowest."""
    width = min(map(len, bitmaps))
    folded = (b if len(b) == width else np.bitwise_or.reduce(
        np.frombuffer(b, dtype=np.uint64).reshape(-1, width // 8)).tobytes() for b in bitmaps)
    return np.frombuffer(b"".join(folded), dtype=np.uint64).reshape(len(bitmaps), -1)


def _sets(width: int):
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64())),
                        ("bitmap", pa.binary())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            found = list(shingle_sets(batch["text"], width, hasher))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                 pa.array([bitmap(s) for s in found], pa.binary())], schema=schema)

    return sets


def _confirmed(similarity: int):
    """Keep pairs whose full sets, sorted as unsigned numbers, are similar enough."""

    def lists(column: pa.ListArray) -> Iterator[np.ndarray]:
        values, ends = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        return (values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            similar = []
            for left, right in zip(lists(batch["left"]), lists(batch["right"]), strict=True):
                places = np.minimum(np.searchsorted(left, right), len(left) - 1)
                common = int(np.count_nonzero(left[places] == right))
                similar.append(100 * common >= similarity * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return confirm


def _links(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        _confirmed(similarity), "a long, b long")


def _within_bound(similarity: int, only_best: bool):
    """Pairs in a tile that are in separate groups and may be similar enough, by their bitmaps.

    With ``only_best``, a set gets one partner in each other group, the most similar by the bound.
    """

    def compare(tile: pa.Table) -> pa.Table:
        order = np.argsort(tile["n"].to_numpy(), kind="stable")
        nodes, labels, sizes, left, right = (
            tile[name].to_numpy()[order] for name in ("node", "label", "n", "is_left", "is_right"))
        bits = _same_width(tile["bitmap"].to_pylist())[order]
        found = [np.empty((2, 0), dtype=np.int64)]
        for k in np.flatnonzero(left).tolist():
            low = np.searchsorted(sizes, -(-sizes[k] * similarity // 100))
            high = np.searchsorted(sizes, sizes[k] * 100 // similarity, side="right")
            total = sizes[low:high] + sizes[k]
            most = (total - np.bitwise_count(bits[low:high] ^ bits[k]).sum(axis=1, dtype=np.int64)) // 2
            fits = right[low:high] & (labels[low:high] != labels[k])
            chosen = np.flatnonzero(fits & (100 * most >= similarity * (total - most)))
            if only_best:
                chosen = chosen[np.argsort(-most[chosen] / total[chosen], kind="stable")]
                chosen = chosen[np.unique(labels[low:high][chosen], return_index=True)[1]]
            other = nodes[low:high][chosen]
            found.append(np.array([np.minimum(other, nodes[k]), np.maximum(other, nodes[k])]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return compare


def _cross_pairs(members: DataFrame, bitmaps: DataFrame, similarity: int,
                 only_best: bool) -> DataFrame:
    """Pairs in a common tile but in separate groups whose bitmaps allow a link.

    ``members`` has ``tile``, ``node``, its group ``label``, its set's size ``n``, and the group
    ``main`` of the tile's most typical set. One set of such a pair is always outside ``main``,
    so only those are compared with all others, in pieces of about TILE_ROWS sets.
    """
    outside = F.col("label") != F.col("main")
    mixed = (members.groupBy("tile").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(outside, 1)).alias("n_outside"))
        .where("n_outside > 0").select(
            "tile", F.ceil(F.col("rows") / TILE_ROWS).alias("across"),
            F.ceil(F.col("n_outside") / TILE_ROWS).alias("down")))
    rows, draw = members.join(mixed, "tile"), F.xxhash64("node")
    every_row, every_column = (F.sequence(F.lit(0), F.col(n) - 1) for n in ("down", "across"))
    row, column = F.pmod(draw, "down"), F.pmod(draw, "across")
    columns = ["tile", "node", "label", "n"]
    left = rows.where(outside).select(*columns, row.alias("row"), F.explode(every_column).alias("column"),
                                      F.lit(1).alias("is_left"), F.lit(0).alias("is_right"))
    right = rows.select(*columns, F.explode(every_row).alias("row"), column.alias("column"),
                        F.lit(0).alias("is_left"), F.lit(1).alias("is_right"))
    pieces = left.union(right).groupBy(*columns, "row", "column").agg(
        (F.max("is_left") == 1).alias("is_left"), (F.max("is_right") == 1).alias("is_right"))
    return (pieces.join(bitmaps, "node").groupBy("tile", "row", "column")
            .applyInArrow(_within_bound(similarity, only_best), "a long, b long"))


def _one_tile_each(members: DataFrame) -> DataFrame:
    """The rows of one tile of all those that hold the same nodes."""
    marks = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark_{k}") for k in range(2)]
    same = members.groupBy("tile").agg(F.count(F.lit(1)).alias("rows"), *marks)
    chosen = same.groupBy("rows", "mark_0", "mark_1").agg(F.min("tile").alias("tile"))
    return members.join(chosen.select("tile"), "tile", "left_semi")


def _groups(nodes: DataFrame, texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """``node`` and ``label`` of all nodes that share a tile with another."""
    members = nodes.select("node", F.explode("tiles").alias("tile"))
    shared = members.groupBy("tile").count().where("count > 1").select("tile")
    members, _ = stage(members.join(shared, "tile"), "tiles")
    wanted = members.groupBy("node").agg(F.count(F.lit(1)).alias("n_tiles"))
    rows = nodes.select("node", F.col("n_shingles").alias("n"), F.size("tiles").alias("all_tiles"),
                        "doc_id", "text_hash")
    wanted, _ = stage(wanted.join(rows, "node").withColumn(
        "typical", F.col("n_tiles") / F.col("all_tiles")), "wanted")
    sets, _ = stage(texts_of(texts, wanted).mapInArrow(
        _sets(width), "node long, shingles array<long>, bitmap binary"), "shingles")

    members = _one_tile_each(members).join(wanted.select("node", "n", "typical"), "node")
    hubs = members.groupBy("tile").agg(
        F.max(F.struct("typical", "node"))["node"].alias("hub"))
    members, _ = stage(members.drop("typical").join(hubs, "tile"), "tiles")
    spokes = members.where("node != hub").select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    labels = connected_components(_links(spokes, sets, similarity))
    label_of, _ = stage(wanted.select("node").join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")), "labels")

    # One link joins two groups, so the best pairs come first. All others follow, but only where
    # groups are still separate.
    for only_best in (True, False):
        grouped = members.join(label_of, "node").join(label_of.toDF("hub", "main"), "hub")
        pairs = _cross_pairs(grouped, sets.select("node", "bitmap"), similarity, only_best).distinct()
        pairs, _ = stage(pairs, "pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        compared, _ = stage(sets.select("node", "shingles").join(ends, "node", "left_semi"), "compared")
        ends = (_links(pairs, compared, similarity).join(label_of.toDF("a", "a_label"), "a")
                .join(label_of.toDF("b", "b_label"), "b")
                .select(F.col("a_label").alias("a"), F.col("b_label").alias("b")))
        merged = connected_components(ends).toDF("label", "merged")
        label_of, _ = stage(label_of.join(merged, "label", "left").select(
            "node", F.coalesce("merged", "label").alias("label")), "labels")
    return label_of


def components_of_sets(signed: DataFrame, texts: DataFrame, width: int,
                       similarity: int) -> DataFrame:
    """``set_id`` and ``component_id``, the smallest document id that links lead to.

    ``signed`` has a row per document: ``doc_id``, ``text_hash``, ``n_shingles``, ``set_id`` (equal
    for equal sets) and ``tiles``. Only sets that share a tile are compared. ``texts`` has
    ``doc_id``, ``text`` and ``text_hash``. Documents without shingles are left out.
    """
    first = F.min(F.struct("doc_id", "text_hash", "n_shingles", "tiles")).alias("first")
    nodes, _ = stage(signed.where("n_shingles > 0").groupBy("set_id")
                     .agg(first, F.min("doc_id").alias("smallest_id"))
                     .select("set_id", F.monotonically_increasing_id().alias("node"),
                             "smallest_id", "first.*"), "distinct-sets")
    labelled, _ = stage(nodes.join(_groups(nodes, texts, width, similarity), "node", "left").select(
        "set_id", "smallest_id", F.coalesce("label", "node").alias("label")), "groups")
    smallest = labelled.groupBy("label").agg(F.min("smallest_id").alias("component_id"))
    return labelled.join(smallest, "label").select("set_id", "component_id")
