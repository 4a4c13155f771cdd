"""Exact nearest neighbours by a block matrix join over 8-bit vectors.

Vectors are cut into blocks, and every block of queries meets every block of candidates in
one tile. A tile's distances come from a matrix product of vectors rounded to 8 bits. The
rounding error of each vector is known, so each distance has a lower and an upper bound,
and only pairs that can still be among the nearest are computed from the original vectors.
Heaps merge what the tiles of a task find.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import read_table, stored

CANDIDATES, QUERIES = 4096, 1024  # vectors in a block


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors in blocks of about ``size`` of one dimension: dim, name, ids, packed (64-bit floats)."""
    counts = vectors.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    dealt = vectors.join(F.broadcast(counts), "dim").withColumn(name, F.pmod(F.xxhash64("vec_id"), "blocks"))
    return stored(dealt.groupBy("dim", name).agg(F.collect_list("vec_id").alias("ids"), F.collect_list("vector").alias("vectors")), name)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scale, and the length of what rounding took away."""
    scale = np.abs(vectors).max(axis=1) / 127.0
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def tile_survivors(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """True for pairs that can be among a query's k nearest (and more when bounds tie)."""
    q, qs, qe = _rounded(queries)
    c, cs, ce = _rounded(candidates)
    # Products of 8-bit values are whole numbers; float32 holds them exactly up to 2**24.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    dots = (q.astype(exact) @ c.astype(exact).T).astype(np.float64) * qs[:, None] * cs
    norms = [(x.astype(np.float64) ** 2).sum(axis=1) * s * s for x, s in ((q, qs), (c, cs))]
    near = np.sqrt(np.maximum(norms[0][:, None] + norms[1] - 2 * dots, 0))
    slack = (qe[:, None] + ce) + 1e-6 * (np.sqrt(norms[0])[:, None] + np.sqrt(norms[1]))
    if candidates.shape[0] <= k:
        return np.ones_like(near, dtype=bool)
    limit = np.partition(near + slack, k - 1, axis=1)[:, k - 1]
    return near - slack <= limit[:, None]


def _tiles(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list] = {}
        for batch in batches:
            for tile in batch.itertuples():
                q, c = np.stack(tile.q_vectors).astype(np.float64), np.stack(tile.vectors).astype(np.float64)
                # One more than k, because a query can meet itself.
                rows, cols = np.nonzero(tile_survivors(q, c, k + 1))
                for at in range(0, len(rows), 100_000):
                    r, s = rows[at:at + 100_000], cols[at:at + 100_000]
                    scores = np.sqrt(((q[r] - c[s]) ** 2).sum(axis=1))
                    for i, j, d in zip(r, s, scores, strict=True):
                        query, other = int(tile.q_ids[i]), int(tile.ids[j])
                        if query != other:
                            heap, entry = heaps.setdefault(query, []), (-float(d), -other)
                            if len(heap) < k:
                                heapq.heappush(heap, entry)
                            elif entry > heap[0]:
                                heapq.heapreplace(heap, entry)
            if len(heaps) > 50_000:
                yield _rows(heaps)
                heaps = {}
        yield _rows(heaps)
    return search


def _rows(heaps: dict[int, list]) -> pd.DataFrame:
    rows = [(q, -v, -s) for q, heap in heaps.items() for s, v in heap]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors to each query by Euclidean distance, computed in double precision.

    Both tables have vec_id and embedding (an array of numbers); other columns are
    ignored. Returns query_id, rank (from 1), vec_id and score (the distance), nearest
    first, ties to the smaller vec_id. A vector is no neighbour of its own vec_id. Vectors
    that are null, empty or all zero, or hold a null, NaN or infinite component, take no
    part. Only vectors of equal dimension meet. Fewer than ``k`` candidates are all
    returned. Of rows that share a vec_id, the one with the smallest vector counts, component
    by component.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null and vector is not null")
                .where(fine & F.exists("vector", lambda x: x != 0))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector")))

    tables = _blocks(usable(vectors), CANDIDATES, "part")
    asked = _blocks(usable(queries), QUERIES, "group").select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # Each block of queries is sent once to each block of candidates.
    parts = tables.groupBy("dim").agg(F.collect_set("part").alias("parts"))
    asked = asked.join(parts, "dim").withColumn("part", F.explode("parts")).drop("parts")
    tiles = tables.join(asked, ["dim", "part"]).select("ids", "vectors", "q_ids", "q_vectors")
    found = tiles.mapInPandas(_tiles(k), "query_id long, vec_id long, score double")
    order = F.struct("score", "vec_id")
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("near"))
    return (ranked.select("query_id", F.posexplode("near").alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth stored vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
