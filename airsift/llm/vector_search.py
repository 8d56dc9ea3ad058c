"""Exact top-k search by integer inner product, with a KD-tree per shard of the vectors.

Shards are chunks of rows. Each holds a tree made by median splits whose leaves keep tight
bounding boxes. A query first searches one shard, which gives it a k-th score to beat; with
that score it visits the others, best box first, and skips every box whose bound is lower.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airsift import session

# Components are scaled by this before they are rounded down.
SCALE = 1024
SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 4096, 512, 128


class Tree:
    """Vectors in leaves of at most ``LEAF_ROWS`` rows, each with its bounding box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.vectors, self.leaves = ids, vectors, []
        todo = [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            low, high = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
            if len(rows) <= leaf_rows or (low == high).all():
                self.leaves.append(rows)
                continue
            along = int(np.argmax(high - low))
            half = np.argpartition(vectors[rows, along], len(rows) // 2)
            todo += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
        self.low = np.array([vectors[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([vectors[rows].max(axis=0) for rows in self.leaves])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray) -> list[list[tuple]]:
        """Each query's best ``(score, -id)`` pairs, at most ``k``, that reach its ``least``
        score; ``own`` has the ids that the queries must not find."""
        # No vector in a box scores more than the box's best corner.
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for query, me, bound, floor in zip(queries, own, bounds, least):
            best: list[tuple[int, int]] = []
            for leaf in np.argsort(-bound, kind="stable"):
                if bound[leaf] < floor:
                    break
                rows = self.leaves[leaf]
                scores = self.vectors[rows] @ query
                close = np.flatnonzero((scores >= floor) & (self.ids[rows] != me))
                for score, i in zip(scores[close].tolist(), self.ids[rows[close]].tolist()):
                    if len(best) < k:
                        heapq.heappush(best, (score, -i))
                    else:
                        heapq.heappushpop(best, (score, -i))
                if len(best) == k:  # the k-th score bounds what is left
                    floor = max(floor, best[0][0])
            found.append(best)
        return found


def top_k(vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
          every: int = 100) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each id divisible by ``every``, the ``k`` rows of
    other ids with the highest scores (all, if fewer), ties going to the smaller id.

    The score is the inner product of the vectors after each component x became
    ``floor(1024 * x)``; it is exact below 2 ** 53 in size. Rows whose id or vector is null,
    or whose vector is empty or holds null or non-finite components, take no part, and
    vectors of different lengths never meet. A row that is repeated is found as often as it
    occurs; of several query vectors under one id the smallest is taken.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("v")) \
        .filter("id is not null and size(v) > 0") \
        .filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    scaled = usable.select("id", F.transform("v", lambda x: F.floor(x * SCALE).cast("double")).alias("v"))
    queries = scaled.filter(F.col("id") % every == 0).groupBy("id").agg(F.min("v").alias("v"))
    shards = session.saved(_packed(scaled, "shard", SHARD_ROWS), "shards")
    blocks = session.saved(_packed(queries, "block", BLOCK_QUERIES), "query-blocks")

    # Which block meets which shard: ids only. The first shard of a length is searched first.
    pairs = blocks.select("block", "dims").join(
        shards.groupBy("dims").agg(F.min("shard").alias("home")), "dims")
    first = session.saved(_searched(pairs.select("block", F.col("home").alias("shard")), blocks, shards, k), "first-hits")
    kth = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")) \
        .filter(F.col("n") >= k).select("query_id", "least")
    rest = pairs.join(shards.select("dims", "shard"), "dims").filter("shard <> home").select("block", "shard")
    second = _searched(rest, _with_least(blocks, kth), shards, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(second).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _packed(rows: DataFrame, name: str, most: int) -> DataFrame:
    """``rows`` (``id, v``) in chunks of up to ``most`` vectors of one length, as arrays in bytes."""
    def pack(batches):
        import uuid

        import pyarrow as pa

        waiting: dict[int, list] = {}

        def chunk(dims):
            ids, vectors = zip(*waiting.pop(dims))
            return pa.RecordBatch.from_pylist([{
                name: uuid.uuid4().hex, "dims": dims, "ids": np.array(ids, np.int64).tobytes(),
                "vectors": np.concatenate(vectors).tobytes(), "least": None}], schema)

        schema = pa.schema([(name, pa.string()), ("dims", pa.int32()), ("ids", pa.binary()),
                            ("vectors", pa.binary()), ("least", pa.binary())])
        for batch in batches:
            lists = batch.column("v")
            values, at = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for i, a, b in zip(batch.column("id").to_pylist(), at[:-1], at[1:]):
                waiting.setdefault(int(b - a), []).append((i, values[a:b]))
                if len(waiting[b - a]) == most:
                    yield chunk(int(b - a))
        for dims in list(waiting):
            yield chunk(dims)

    return rows.mapInArrow(pack, f"{name} string, dims int, ids binary, vectors binary, least binary")


def _with_least(blocks: DataFrame, kth: DataFrame) -> DataFrame:
    """Blocks with the score that each of their queries has to reach, in the queries' order."""
    def unpack(batches):
        import pyarrow as pa

        for batch in batches:
            for block, ids in zip(batch.column("block").to_pylist(), batch.column("ids").to_pylist()):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(ids)), pa.array(ids), pa.array(np.arange(len(ids)))],
                    ["block", "query_id", "place"])

    def pack(batches):
        import pyarrow as pa

        for batch in batches:
            scores = [np.array([s["least"] for s in found], np.float64).tobytes()
                      for found in batch.column("found").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(scores, pa.binary())], ["block", "least"])

    members = blocks.select("block", "ids").mapInArrow(unpack, "block string, query_id long, place long")
    least = F.coalesce(F.col("least").cast("double"), F.lit(float("-inf")))
    # At most BLOCK_QUERIES scores a block.
    scores = members.join(kth, "query_id", "left").groupBy("block") \
        .agg(F.array_sort(F.collect_list(F.struct("place", least.alias("least")))).alias("found")) \
        .mapInArrow(pack, "block string, least binary")
    return blocks.drop("least").join(scores, "block")


def _searched(pairs: DataFrame, blocks: DataFrame, shards: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of every query's best hits in the shards it is paired with."""
    def search(batches):
        import pyarrow as pa

        name, tree = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != name:  # rows come shard by shard, mostly
                    ids = np.frombuffer(row["shard_ids"], np.int64)
                    name, tree = row["shard"], Tree(ids, np.frombuffer(row["shard_vectors"]).reshape(len(ids), -1))
                own = np.frombuffer(row["ids"], np.int64)
                least = np.full(len(own), -np.inf) if row["least"] is None else np.frombuffer(row["least"])
                found = tree.search(np.frombuffer(row["vectors"]).reshape(len(own), -1), own, k, least)
                hits = [(q, -i, int(score)) for q, best in zip(own.tolist(), found) for score, i in best]
                columns = zip(*hits) if hits else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["query_id", "vec_id", "score"])

    held = shards.select("shard", F.col("ids").alias("shard_ids"), F.col("vectors").alias("shard_vectors"))
    return pairs.join(blocks, "block").join(held, "shard") \
        .select("shard", "shard_ids", "shard_vectors", "ids", "vectors", "least") \
        .mapInArrow(search, "query_id long, vec_id long, score long")
