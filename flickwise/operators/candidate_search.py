"""Predicted ratings from neighbour lists too large to send to every task.

A contribution is one rated movie with one of its neighbours. These are a hundred times as
many as the ratings, so none is shuffled. Users and recommended movies are dealt into
blocks, and each task gets the ratings of one block of users and the neighbours in one block of
movies: all contributions to its candidates. It adds them up a few million at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.operators.pair_search import block_of, in_order, pack, places, unpack, unpack_narrow

# Ratings, and neighbours, that a task holds.
ROWS_PER_BLOCK = 16_000_000
CONTRIBUTIONS_AT_ONCE = 1_000_000
SCORES = "user_id long, movie_id long, score double, support long"
REASONS = ", because_movie_id long, because_rating double, share double"


def dealt(rows: DataFrame, by: int, blocks: int) -> DataFrame:
    """Packed runs of the three columns of ``rows``, each with rows of one ``block`` of column ``by``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            block = block_of(columns[by], blocks)
            order = in_order(columns[0])[1]
            order = order[in_order(block[order])[1]]
            for run in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(order) else []:
                yield pa.record_batch([pa.array(block[run[:1]], pa.int32()), *(pa.array([pack(c[run].view(np.int64))]) for c in columns)],
                                      names=["block", "first", "second", "third"])

    return rows.dropna().mapInArrow(packed, "block int, first binary, second binary, third binary")


def greatest_parts(group: np.ndarray, part: np.ndarray, movie: np.ndarray) -> np.ndarray:
    """The place of each group's greatest part, that of the smallest movie among equal ones."""
    order = np.lexsort((movie, -part, group))
    return order[np.flatnonzero(np.diff(group[order], prepend=-1))]


def starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))[:len(groups)]


def found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``wanted`` among ``known`` values, which are in order and not empty, and whether they are there."""
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def scored(ratings: list[np.ndarray], neighbours: list[np.ndarray], min_support: int, best: int | None, reasons: bool,
           limit: int) -> Iterator[list[np.ndarray]]:
    """Columns of the result for (user, movie, rating) and (movie, similar movie, weight).

    Only the rows themselves are held for all users; everything else for about ``limit`` ratings at a time.
    """
    movies = np.unique(neighbours[1])
    of, order = in_order(neighbours[0])
    similar, weight = np.searchsorted(movies, neighbours[1]).astype(np.int32)[order], neighbours[2][order]
    first = starts(of)
    lists = of[first], np.append(first, len(of)), similar, weight
    del of, order, neighbours
    order = in_order(ratings[0])[1]
    first = starts(ratings[0][order])
    cuts = first[1:][np.diff(first // limit) > 0]
    for low, high in zip([0, *cuts], [*cuts, len(order)]):
        yield from scored_users(*(column[order[low:high]] for column in ratings), movies.astype(np.int64), lists, min_support, best, reasons, limit)


def scored_users(user: np.ndarray, movie: np.ndarray, rating: np.ndarray, movies: np.ndarray, lists: tuple[np.ndarray, ...],
                 min_support: int, best: int | None, reasons: bool, limit: int) -> Iterator[list[np.ndarray]]:
    """``scored`` for some users with all their ratings; ``lists`` are movies, the bounds of their neighbours, and these with their weights."""
    with_list, bounds, similar, weight = lists
    # Movies are looked up in their order, which is much faster, before the ratings are put in order of users.
    movie, order = in_order(movie)
    place, has = found(with_list, movie)
    start, size = bounds[place], np.where(has, bounds[place + 1] - bounds[place], 0)
    own, here = found(movies, movie)
    own[~here] = -1  # cannot be recommended here
    user, by_user = in_order(user[order])
    movie, start, size, own, rating = movie[by_user], start[by_user], size[by_user], own[by_user], rating[order[by_user]]
    first = starts(user)
    before = np.cumsum(size) - size
    cuts = first[1:][np.diff(before[first] // limit) > 0]
    for low, high in zip([0, *cuts], [*cuts, len(user)]):
        number = np.cumsum(np.append(0, user[low + 1:high] != user[low:high - 1])) * len(movies)
        at = places(start[low:high], size[low:high])
        if not len(at):
            continue
        key, order = in_order(np.repeat(number, size[low:high]) + similar[at])
        source, at = np.repeat(np.arange(low, high), size[low:high])[order], at[order]
        part = weight[at] * rating[source]
        group = np.flatnonzero(np.diff(key, prepend=-1))
        support = np.diff(np.append(group, len(key)))
        rated = (number + own[low:high])[own[low:high] >= 0]
        place, listed = found(key[group], rated)
        wanted = support >= min_support
        wanted[place[listed]] = False
        total = np.add.reduceat(part, group)
        score = total / np.add.reduceat(weight[at].astype(np.int64), group)
        keep = np.flatnonzero(wanted)
        if best:
            whose = key[group[keep]] // len(movies)
            keep = keep[np.lexsort((key[group[keep]], -score[keep], whose))]  # ``whose`` stays in order
            begins = np.flatnonzero(np.diff(whose, prepend=-1))
            rank = np.arange(len(keep)) - np.repeat(begins, np.diff(np.append(begins, len(keep))))
            keep = np.sort(keep[rank < best])
        columns = [user[source[group[keep]]].astype(np.int64), movies[key[group[keep]] % len(movies)], score[keep], support[keep]]
        if reasons:
            inside = places(group[keep], support[keep])
            top = inside[greatest_parts(np.repeat(np.arange(len(keep)), support[keep]), part[inside], movie[source[inside]])]
            columns += [movie[source[top]].astype(np.int64), rating[source[top]], part[top] / total[keep]]
        yield columns


def grid(n_ratings: int, n_neighbours: int, tasks: int) -> tuple[int, int]:
    """Blocks of users and of movies for at least so many tasks.

    Ratings are sent once for each block of movies, and neighbours once for each block of
    users. Both come to about the same then, unless the rows that a task holds ask for more blocks.
    """
    even = min(tasks, round(math.sqrt(tasks * n_neighbours / max(1, n_ratings))))
    movie_blocks = max(1, -(-n_neighbours // ROWS_PER_BLOCK), even)
    return max(1, -(-n_ratings // ROWS_PER_BLOCK), -(-tasks // movie_blocks)), movie_blocks


def scored_candidates(prefs: DataFrame, neighbours: DataFrame, n_neighbours: int, min_support: int, best: int | None = None,
                      reasons: bool = False) -> DataFrame:
    """The rows of ``recommend.candidate_scores``; with ``best``, at least so many of each user's best ones."""
    user_blocks, movie_blocks = grid(prefs.count(), n_neighbours, 3 * prefs.sparkSession.sparkContext.defaultParallelism)
    schema, limit = SCORES + REASONS * reasons, CONTRIBUTIONS_AT_ONCE
    names = [field.split()[0] for field in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {True: ([], [], []), False: ([], [], [])}
        for batch in batches:
            for is_rating, *columns in zip(*(batch.column(c).to_pylist() for c in ("is_rating", "first", "second", "third"))):
                for k, (column, values) in enumerate(zip(held[is_rating], columns)):
                    column.append(unpack(values).view(np.float64) if is_rating and k == 2 else unpack_narrow(values))
        if not (held[True][0] and held[False][0]):
            return
        ratings, near = ([np.concatenate(column) for column in held.pop(kind)] for kind in (True, False))
        for columns in scored(ratings, near, min_support, best, reasons, limit):
            for k in range(0, len(columns[0]), 100_000):
                yield pa.record_batch([pa.array(c[k:k + 100_000]) for c in columns], names=names)

    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    runs = ["first", "second", "third"]
    ratings = (dealt(prefs.select("user_id", "movie_id", "rating"), 0, user_blocks).select("*", each(movie_blocks).alias("other"))
               .select((F.col("block") * movie_blocks + F.col("other")).alias("cell"), F.lit(True).alias("is_rating"), *runs))
    near = (dealt(neighbours.select("movie_id", "similar_movie_id", "weight"), 1, movie_blocks).select("*", each(user_blocks).alias("other"))
            .select((F.col("other") * movie_blocks + F.col("block")).alias("cell"), F.lit(False).alias("is_rating"), *runs))
    return ratings.unionByName(near).repartitionById(user_blocks * movie_blocks, "cell").mapInArrow(rows, schema)
