"""Exact nearest vectors by inner product, block by block.

Vectors lie in blocks of neighbouring ids. A block keeps the greatest and smallest value of
each component, and from these no vector in it can score above a bound that costs one
product. A query reads blocks by falling bound and stops when the bound is below the worst
score it already holds. Stated queries meet every block, in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 512
#: Vectors and queries that one task compares.
TASK_ROWS, TASK_QUERIES = 16_384, 2_048


def whole_components(vector: F.Column) -> F.Column:
    """Each component x as floor(256 x); null for a vector with a missing or non-finite one."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.when(F.forall(vector, finite),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), size), dtype=np.int64)
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _pack(size: int):
    def pack(batches):
        task = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([task], pa.int32()),
                    "ids": pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())),
                    "vectors": pa.array([_matrix(part["vector"], size).tobytes()], pa.binary())})

    return pack


def best_of_blocks(query_id: int, query: np.ndarray, bounds: np.ndarray,
                   blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[int, int]]:
    """The ``k`` best (score, id) by falling score, then id; the query's own id is left out."""
    ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for block in np.argsort(-bounds, kind="stable"):
        if len(ids) == k and bounds[block] < scores[-1]:
            break
        own_ids, vectors = blocks[block]
        found = (vectors @ query).astype(np.int64)
        able = own_ids != query_id
        if len(ids) == k:
            able &= found >= scores[-1]
        ids, scores = np.append(ids, own_ids[able]), np.append(scores, found[able])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
    return list(zip(scores.tolist(), ids.tolist(), strict=True))


def _search(size: int, k: int):
    def search(key: tuple, blocks: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if len(blocks) and len(queries):
            asked = np.vstack([_matrix(c, size) for c in queries["vector"].chunks])
            stored = [(np.array(ids.as_py()), np.frombuffer(vectors.as_py(), np.int64)
                       .reshape(-1, size)) for ids, vectors in zip(blocks["ids"],
                                                                   blocks["vectors"], strict=True)]
            high = np.array([vectors.max(axis=0) for _, vectors in stored])
            low = np.array([vectors.min(axis=0) for _, vectors in stored])
            largest = float(np.abs(asked).max(initial=0)) * float(max(high.max(initial=0),
                                                                     -low.min(initial=0)))
            if largest * size < 2 ** 53:  # then sums of doubles are exact, and much faster
                asked, high, low = (x.astype(np.float64) for x in (asked, high, low))
                stored = [(ids, vectors.astype(np.float64)) for ids, vectors in stored]
            bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
            for query_id, query, bound in zip(queries["query_id"].to_pylist(), asked, bounds,
                                              strict=True):
                rows += [(query_id, vec_id, score) for score, vec_id in
                         best_of_blocks(query_id, query, bound, stored, k)]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.table([pa.array(column, pa.int64()) for column in columns],
                        ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for every query.

    Both tables have ``vec_id`` and ``vector`` (array<long>); other columns are ignored. A
    vector is no neighbour of a query with its id. Null vectors and rows without an id take no part, and shorter
    vectors count as ending in zeros. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. A query gets fewer rows where there are fewer
    others. Repeated rows each count. Empty tables give an empty result.
    """
    complete = "vector is not null and vec_id is not null"
    vectors = vectors.where(complete).select("vec_id", "vector")
    queries = queries.where(complete).select(F.col("vec_id").alias("query_id"),
                                                         "vector")
    rows, size = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(1, size or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    groups = -(-queries.count() // TASK_QUERIES) or 1
    parts = -(-rows // TASK_ROWS) or 1
    blocks = (vectors.repartitionByRange(parts, "vec_id").sortWithinPartitions("vec_id")
              .mapInArrow(_pack(size), "part int, ids array<long>, vectors binary")
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    asked = (queries.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    found = (blocks.groupBy("part", "group").cogroup(asked.groupBy("part", "group"))
             .applyInArrow(_search(size, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
