"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree is a sorted array of long hash strings, whose bits say on which side of random
planes a vector lies.  A query descends to the longest prefix it shares with any vector,
and then all trees ascend together, one bit at a time, until the subtrees at that prefix
length hold enough candidates.  Candidates are ranked by their exact inner product.

Each distinct vector is indexed once, with the ids that have it, so that copies don't fill
the subtrees; they are listed again when the answers are ranked.

Vectors are dealt to shards of bounded size and queries to blocks.  Each shard answers
each block by itself, and the answers are merged, so no task holds more than one of both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

TREES = 256
BITS = 20
CANDIDATES = 0.4
#: A query compares at least so many different vectors, or all that its shard has.
LEAST_CANDIDATES = 256
SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
NEAREST = 20
#: The ids of one vector are first gathered in so many parts, as a large group of copies may have it.
ID_PARTS = 64


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite components, and isn't all zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


class Forest:
    """Sorted hashes of the vectors of one shard, for each of ``trees`` draws of random planes."""

    def __init__(self, vectors: np.ndarray, share: float = CANDIDATES, trees: int = TREES, seed: int = 7) -> None:
        draw = np.random.Generator(np.random.PCG64(seed))
        self.size, self.entries = len(vectors), max(2 * NEAREST * trees // 8, share * len(vectors))
        self.least = min(len(vectors), LEAST_CANDIDATES)
        self.powers = (1 << np.arange(BITS - 1, -1, -1)).astype(np.int64)
        self.trees, points = [], _units(vectors)
        for _ in range(trees):
            planes = draw.standard_normal((vectors.shape[1], BITS), dtype=np.float32)
            hashes = (points @ planes > 0) @ self.powers
            order = np.argsort(hashes, kind="stable")
            self.trees.append((planes, order.astype(np.int32), hashes[order].astype(np.int32)))

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """For each query (rows) whether each vector (columns) is a candidate."""
        asked, depths = _units(queries), np.arange(BITS + 1)
        low, high = [], []
        for planes, _, hashes in self.trees:
            # The subtree under each prefix of a query's hash is a range of the sorted array.
            prefix = ((asked @ planes > 0) @ self.powers)[:, None] >> (BITS - depths)
            low.append(np.searchsorted(hashes, (prefix << (BITS - depths)).astype(np.int32)))
            high.append(np.searchsorted(hashes, ((prefix + 1) << (BITS - depths)).astype(np.int32)))
        low, high = np.stack(low), np.stack(high)
        enough = (high - low).sum(0) >= self.entries
        depth = BITS - np.argmax(enough[:, ::-1], axis=1)
        depth[~enough.any(1)] = 0
        found = np.zeros((len(queries), self.size), bool)
        for q, row in enumerate(found):
            # Trees may hold the same few vectors, so the ascent goes on until enough different ones are found.
            for bits in range(depth[q], -1, -1):
                for (_, order, _), a, b in zip(self.trees, low[:, q, bits].tolist(), high[:, q, bits].tolist(), strict=True):
                    if b > a:
                        row[order[a:b]] = True
                if row.sum() >= self.least:
                    break
        return found


def _units(x: np.ndarray) -> np.ndarray:
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Each ``embedding`` once, with the ``most`` least of its distinct ``vec_id`` as ``ids``."""
    least = lambda ids: F.slice(F.sort_array(ids), 1, most).alias("ids")
    parts = rows.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(ID_PARTS))).agg(least(F.collect_set("vec_id")))
    return parts.groupBy("embedding").agg(least(F.flatten(F.collect_list("ids"))))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, share: float = CANDIDATES) -> DataFrame:
    """The ``nearest`` vectors found for each query, by largest inner product.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first and ties to the
    smaller ``vec_id``.  A query's own id is no candidate.  Rows whose vector isn't
    ``usable``, whose length differs from the commonest, or whose id is null take no part.  Rows that
    repeat both id and vector count once.
    """
    good = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows, asked = good(vectors), good(queries)
    size = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    rows, asked = rows.where(F.size("embedding") == F.lit(size)), asked.where(F.size("embedding") == F.lit(size))
    # One id more than wanted, as the query's own may be among them.
    rows = stored(distinct_vectors(rows, nearest + 1))
    shards, blocks = 1 + rows.count() // SHARD_ROWS, 1 + asked.count() // BLOCK_QUERIES
    dealt = lambda vec_id, n: F.pmod(F.xxhash64(vec_id), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("ids", "embedding", dealt(F.get("ids", F.lit(0)), shards).alias("shard"), every(blocks).alias("block"))
    wanted = asked.select("vec_id", "embedding", every(shards).alias("shard"), dealt("vec_id", blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            held, points = left["ids"].combine_chunks(), _matrix(left["embedding"])
            ids, copies = held.flatten().to_numpy(), held.value_lengths().to_numpy()
            first, forest = np.cumsum(copies) - copies, Forest(points, share)
            for begin in range(0, len(right), 512):
                part = right.slice(begin, 512)
                questions = _matrix(part["embedding"])
                for i, (query, found) in enumerate(zip(part["vec_id"].to_pylist(), forest.candidates(questions), strict=True)):
                    at = np.flatnonzero(found & ((copies > 1) | (ids[first] != query)))
                    rough = points[at] @ questions[i]
                    if len(at) > nearest:  # rounding may differ by place, so near ties are summed again alike
                        at = at[rough >= np.partition(rough, -nearest)[-nearest] - 1e-9 * np.abs(rough).max()]
                    score = (points[at] * questions[i]).sum(1)
                    n = copies[at]
                    each, score = ids[np.arange(n.sum()) + np.repeat(first[at] - np.cumsum(n) + n, n)], np.repeat(score, n)
                    top = np.lexsort((each, -score))
                    top = top[each[top] != query][:nearest]
                    out.append((np.full(len(top), query), each[top], score[top]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    found = held.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
