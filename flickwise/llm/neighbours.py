"""Approximate nearest neighbours from low-dimensional stable projections.

Every vector is projected onto a few random Gaussian directions. Projected
distances, relative to true ones, follow a chi-square law, so projected
neighbours are good candidates. Vectors are dealt into cells by the top splits of
a kd-tree over the projections; each cell is cut into blocks of bounded size, and
a block carries its own kd-tree leaves. A search takes projected neighbours in
order of distance and measures each on the original vectors, until by the
chi-square test a closer vector would have shown up already.

A query first searches the cell it falls into. The distance found there limits
how far away in the projection other cells can matter, and only those are searched
next.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flickwise.llm.tables import stored
from flickwise.session import run_dir

DIRECTIONS = 8
# Chance with which a vector as near as the k-th found so far would already have been met when a search ends.
CONFIDENCE = 0.95
# Rows per block, vectors the top splits are learned from, and most cells.
BLOCK_ROWS, SAMPLE_ROWS, MOST_CELLS = 20_000, 20_000, 4096
LEAF_ROWS = 64
# Queries that travel together.
QUERY_ROWS = 1000
BLOCK_SCHEMA = ("cell long, block long, vectors binary, ids array<long>, owners array<long>, low array<double>, "
                "high array<double>")
NEAR_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, freedom: int) -> float:
    """Value below which a chi-square variable of even ``freedom`` falls with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        terms = itertools.accumulate(range(1, freedom // 2), lambda t, k: t * x / 2 / k, initial=1.0)
        low, high = (x, high) if 1 - np.exp(-x / 2) * sum(terms) < share else (low, x)
    return low


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, DIRECTIONS))


def top_splits(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Median splits of a kd-tree in heap order: the axis of widest spread, and where it is cut."""
    splits, groups = [], [points]
    for _ in range(depth):
        below = []
        for p in groups:
            axis = int(np.argmax(p.std(axis=0))) if len(p) else 0
            cut = float(np.median(p[:, axis])) if len(p) else 0.0
            splits.append((axis, cut))
            below += [p[p[:, axis] < cut], p[p[:, axis] >= cut]]
        groups = below
    return splits


def cell_of(points: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    node = np.zeros(len(points), np.int64)
    axes, cuts = (np.array(x) for x in zip(*splits)) if splits else (None, None)
    for _ in range((len(splits) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] >= cuts[node])
    return node - len(splits)


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of a kd-tree's leaves, cut at medians of the widest axis."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        p = points[rows]
        order = np.argsort(p[:, int(np.argmax(np.ptp(p, axis=0)))], kind="stable")
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def common_length(vectors: DataFrame, key: str, vector: str) -> int:
    """The length most usable vectors have; 0 if there are none."""
    size = (vectors.where(finite(F.col(vector)) & F.col(key).isNotNull()).groupBy(F.size(vector).alias("size")).count()
            .orderBy(F.desc("count"), F.desc("size")).first())
    return size["size"] if size else 0


def finite(value: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    return (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(value, lambda x: x != 0))


def usable(vectors: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """``(id, v)`` of vectors that have ``size`` finite components, not all zero."""
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & (F.size("v") == size) & finite(F.col("v"))))


def search_block(queries: np.ndarray, ids: np.ndarray, reach: np.ndarray, vectors: np.ndarray, points: np.ndarray,
                 members: list[np.ndarray], k: int, limit: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, and rows and distances of the nearest vectors of a block.

    ``members`` has the ids of each distinct vector, smallest first; ``reach`` is
    the distance already reached for each query, beyond which nothing is wanted.
    """
    groups = leaves(points)
    low = np.array([points[g].min(axis=0) for g in groups])
    high = np.array([points[g].max(axis=0) for g in groups])
    projected = queries @ directions(queries.shape[1])
    sizes = np.fromiter(map(len, members), np.int64, len(members))
    own = {i: row for row, m in enumerate(members) for i in m.tolist()}
    for q, (query, spot) in enumerate(zip(queries, projected)):
        gap = (np.maximum(0, np.maximum(low - spot, spot - high)) ** 2).sum(axis=1)
        order = np.argsort(gap)
        rows, scores, best = np.zeros(0, np.int64), np.zeros(0), reach[q]
        waiting, far = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order) or len(waiting):
            # Open leaves, then take the waiting points that no closed leaf can precede.
            opened = order[at:at + step]
            at, step = at + step, min(2 * step, 64)
            if len(opened):
                new = np.concatenate([groups[g] for g in opened])
                waiting = np.concatenate([waiting, new])
                far = np.concatenate([far, ((points[new] - spot) ** 2).sum(axis=1)])
            edge = gap[order[at]] if at < len(order) else np.inf
            if min(far.min(initial=np.inf), edge) > limit * best ** 2:
                break
            ready = (far <= edge) & (far <= limit * best ** 2)
            taken = waiting[ready]
            waiting, far = waiting[~ready], far[~ready]
            if not len(taken) and at >= len(order):
                break
            rows = np.concatenate([rows, taken])
            scores = np.concatenate([scores, np.sqrt(((vectors[taken] - query) ** 2).sum(axis=1))])
            counts = sizes[rows] - (rows == own.get(ids[q], -1))  # a query is no neighbour of its own
            nearest = np.argsort(scores, kind="stable")
            enough = np.searchsorted(np.cumsum(counts[nearest]), k)
            if enough < len(rows):
                best = min(best, scores[nearest[enough]])
                keep = scores <= best
                rows, scores = rows[keep], scores[keep]
        yield q, rows, scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding",
            key: str = "vec_id") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` nearest vectors of each query by Euclidean distance.

    ``queries`` has the same columns as ``vectors``; a query is never its own
    neighbour. Ties go to the smaller id. Vectors that are null, zero, of another
    length than most, or not finite take no part, nor do rows without an id. An id
    given more than once counts with the nearest of its vectors.
    """
    folder = run_dir(vectors.sparkSession, "neighbours")
    size = common_length(vectors, key, vector)
    if not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fit = usable(vectors, key, vector, size)
    n = fit.count()
    sample = fit.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // SAMPLE_ROWS))) == 0).limit(2 * SAMPLE_ROWS)
    sample = np.array(sample.select("v").toArrow()["v"].to_pylist(), float).reshape(-1, size)
    cells = min(MOST_CELLS, max(1, -(-n // BLOCK_ROWS)))
    splits = top_splits(sample @ directions(size), cells.bit_length() - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(-1, size)
            yield pa.record_batch([*batch.columns, pa.array(cell_of(v @ directions(size), splits))],
                                  names=[*batch.schema.names, "cell"])

    placed = stored(fit.mapInArrow(place, "id long, v array<double>, cell long"), folder, "placed")
    asked = stored(usable(queries, key, vector, size).distinct()
                   .mapInArrow(place, "id long, v array<double>, cell long"), folder, "queries")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        """A block as one row: its distinct vectors, and the smallest ids of each (a query may skip one, its own)."""
        v = np.stack(rows["v"].to_numpy())
        distinct, owner = np.unique(v, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([owner.ravel(), rows["id"].to_numpy()]), axis=1)
        place_in_owner = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
        owner, ids = pairs[:, place_in_owner <= k]
        p = distinct @ directions(size)
        return pd.DataFrame({"cell": [rows["cell"][0]], "block": [rows["block"][0]], "vectors": [distinct.tobytes()],
                             "ids": [ids], "owners": [owner], "low": [p.min(axis=0)], "high": [p.max(axis=0)]})

    # Equal vectors share a cell; where a cell is cut into blocks, ids are dealt evenly.
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    index = stored(placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
                   .groupBy("cell", "block").applyInPandas(pack, BLOCK_SCHEMA), folder, "index")
    limit = chi_square_quantile(CONFIDENCE, DIRECTIONS)

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        v = np.frombuffer(block["vectors"][0]).reshape(-1, size)
        members = np.split(block["ids"][0], np.flatnonzero(np.diff(block["owners"][0])) + 1)
        ids, found = asked["id"].to_numpy(), []
        for q, rows, scores in search_block(np.stack(asked["v"].to_numpy()), ids, asked["reach"].to_numpy(), v,
                                            v @ directions(size), members, k, limit):
            near = [(s, i) for r, s in zip(rows.tolist(), scores.tolist()) for i in members[r].tolist() if i != ids[q]]
            found += [(ids[q], i, s) for s, i in sorted(near)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64"})

    def searched(visits: DataFrame) -> DataFrame:
        """Search all blocks of the cells to visit; the queries of a cell travel in groups of bounded size."""
        groups = visits.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("groups"))
        visits = visits.join(groups, "cell").withColumn("part", F.pmod(F.xxhash64("id", "v"), F.col("groups")))
        number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part")
        targets = index.join(groups, "cell").select("cell", "block", "vectors", "ids", "owners", number)
        places = index.select("cell", (F.col("block") + 0).alias("block"))  # a new column, as the other side has it too
        visits = visits.join(places, "cell").select("cell", "block", "part", "id", "v", "reach")
        on = ["cell", "block", "part"]
        return visits.groupBy(*on).cogroup(targets.groupBy(*on)).applyInPandas(search, NEAR_SCHEMA)

    first = stored(searched(asked.withColumn("reach", F.lit(float("inf")))), folder, "first")
    reached = first.groupBy(F.col("query_id").alias("id")).agg(F.get(F.sort_array(F.collect_list("score")), F.lit(k - 1)).alias("reach"))
    sides = [F.min(F.get("low", F.lit(i))) for i in range(DIRECTIONS)] + [F.max(F.get("high", F.lit(i))) for i in range(DIRECTIONS)]
    corners = np.array([list(r) for r in index.groupBy("cell").agg(*sides).collect()], float).reshape(-1, 1 + 2 * DIRECTIONS)

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells, but for a query's own, that reach into the distance in which a nearer vector may lie."""
        for batch in batches:
            spots = batch.column("v").flatten().to_numpy().reshape(-1, size) @ directions(size)
            low, high = corners[:, 1:1 + DIRECTIONS], corners[:, 1 + DIRECTIONS:]
            for i, (own, reach) in enumerate(zip(batch.column("cell").to_pylist(), batch.column("reach").to_pylist())):
                gap = (np.maximum(0, np.maximum(low - spots[i], spots[i] - high)) ** 2).sum(axis=1)
                there = corners[(gap <= limit * reach ** 2) & (corners[:, 0] != own), 0].astype(np.int64)
                one = pa.array(np.full(len(there), i))
                yield pa.record_batch([batch.column("id").take(one), batch.column("v").take(one), pa.array(there),
                                       batch.column("reach").take(one)], names=["id", "v", "cell", "reach"])

    visits = (asked.join(reached, "id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
              .select("id", "v", "cell", "reach").mapInArrow(other_cells, "id long, v array<double>, cell long, reach double"))
    second = searched(stored(visits, folder, "visits"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (first.unionByName(second).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
