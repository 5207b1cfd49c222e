"""The closest movies of each movie, counted where all users of a movie are together.

Pairs of movies are far more numerous than ratings, so none is shuffled or sorted as a
row. Movies are dealt into blocks. Each user's list of movies goes once to every block
that holds one of them, which then knows all users of its own movies: it counts their
pairs a few million at a time and hands on only those that can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.functions.similarity import ESTIMATES

# Pairs of one user's movies that a task counts at a time.
PAIRS_AT_ONCE = 1_000_000
PACKED = "block int, n long, numbers binary, movies binary"
PAIRS = "a long, b long, n_both long, na long, nb long"


def pack(values: np.ndarray) -> bytes:
    """Numbers of eight bytes as four parts, each together as its values are alike; parts without any bit set are left out."""
    parts = np.ascontiguousarray(values.astype(np.int64, copy=False)).view(np.uint16).reshape(-1, 4)
    used = [k for k in range(4) if parts[:, k].any()] or [0]
    return np.uint16(sum(1 << k for k in used)).tobytes() + b"".join(parts[:, k].tobytes() for k in used)


def unpack(data: bytes) -> np.ndarray:
    return unpack_narrow(data).astype(np.int64, copy=False)


def unpack_narrow(data: bytes) -> np.ndarray:
    """The packed numbers, in half the memory if they fit."""
    used = [k for k in range(4) if data[0] >> k & 1]
    parts = np.frombuffer(data, np.uint16, offset=2).reshape(len(used), -1)
    values = np.zeros((parts.shape[1], 4 if used[-1] > 1 else 2), np.uint16)
    for k, part in zip(used, parts):
        values[:, k] = part
    return values.view(np.int64 if used[-1] > 1 else np.uint32).ravel()


def block_of(movies: np.ndarray, blocks: int) -> np.ndarray:
    mixed = movies.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(blocks)).astype(np.int64)


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers sorted, and the places they had; equal ones keep their order.

    Sorting numbers is several times faster than sorting places by them, so each number
    carries its place in its low bits if both fit.
    """
    keys = keys.astype(np.int64, copy=False)
    bits = len(keys).bit_length()
    low = keys.min(initial=0)
    if int(keys.max(initial=0)) - int(low) >> 63 - bits:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = (keys - low << bits) + np.arange(len(keys))
    packed.sort()
    return (packed >> bits) + low, packed & (1 << bits) - 1


def lists_by_block(prefs: DataFrame, blocks: int) -> DataFrame:
    """Each user's movies, once for every block that holds one of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("movies")
            movies, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            wanted = np.unique(block_of(movies, blocks) * len(sizes) + np.repeat(np.arange(len(sizes)), sizes))
            block, user = np.divmod(wanted, max(1, len(sizes)))
            for users in np.split(user, np.flatnonzero(np.diff(block)) + 1) if len(user) else []:
                own = block[0]
                block = block[len(users):]
                yield pa.record_batch([pa.array([own], pa.int32()), pa.array([None], pa.int64()), pa.array([pack(sizes[users])]),
                                       pa.array([pack(movies[places(starts[users], sizes[users])])])],
                                      names=["block", "n", "numbers", "movies"])

    lists = (prefs.where("user_id is not null and movie_id is not null").groupBy("user_id")
             .agg(F.array_sort(F.collect_list("movie_id")).alias("movies")))
    return lists.where(F.size("movies") > 1).select("movies").mapInArrow(rows, PACKED)


def counts_for_blocks(counts: DataFrame, blocks: int) -> DataFrame:
    """``counts`` (``movie_id``, ``n_users`` and the number of all users, ``n``) for every block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([pa.array([0], pa.int32()), batch.column("n")[:1], pa.array([pack(batch["n_users"].to_numpy())]),
                                       pa.array([pack(batch["movie_id"].to_numpy())])], names=["block", "n", "numbers", "movies"])

    packed = counts.where("movie_id is not null").select("movie_id", "n_users", "n").mapInArrow(rows, PACKED)
    return packed.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "n", "numbers", "movies")


def counted_pairs(movies: np.ndarray, sizes: np.ndarray, own: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(a, b, n_both)``, sorted, for the movies marked in ``own``; all pairs of a movie come together.

    ``movies`` are the users' lists in a row, as numbers from 0 on, and ``sizes`` their lengths.
    """
    at = np.flatnonzero(own[movies])
    at = at[in_order(movies[at])[1]]
    ends = np.cumsum(sizes)
    user = np.searchsorted(ends, at, side="right")
    width = len(own)
    # A movie with many pairs has a counter for each other movie. The pairs of the others are sorted.
    often = np.bincount(movies[at], sizes[user], width) > width / 4
    known = movies[at]
    for a in np.flatnonzero(often):
        users = user[slice(*np.searchsorted(known, np.array([a, a + 1], known.dtype)))]
        n = np.zeros(width, np.int64)
        for turn in np.split(users, np.flatnonzero(np.diff(np.cumsum(sizes[users]) // limit)) + 1):
            n += np.bincount(movies[places(ends[turn] - sizes[turn], sizes[turn])], minlength=width)
        n[a] = 0
        b = np.flatnonzero(n)
        yield np.full(len(b), a), b, n[b]
    at, user = at[~often[movies[at]]], user[~often[movies[at]]]
    part = np.cumsum(sizes[user]) // limit
    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for turn in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
        size = sizes[user[turn]]
        pairs = np.repeat(movies[at[turn]].astype(np.int64) * width, size) + movies[places(ends[user[turn]] - size, size)]
        pairs, n = np.unique(pairs, return_counts=True)
        if len(held[0]):
            same = np.searchsorted(pairs, (held[0][0] // width + 1) * width)
            first, again = np.unique(np.concatenate([held[0], pairs[:same]]), return_inverse=True)
            both = np.bincount(again, np.concatenate([held[1], n[:same]])).astype(np.int64)
            pairs, n = np.concatenate([first, pairs[same:]]), np.concatenate([both, n[same:]])
        # The last movie may have more users in the next part.
        done = np.searchsorted(pairs, pairs[-1] // width * width) if len(pairs) and turn[-1] + 1 < len(at) else len(pairs)
        held = pairs[done:], n[done:]
        a, b = np.divmod(pairs[:done], width)
        yield a[a != b], b[a != b], n[:done][a != b]


def may_be_best(a: np.ndarray, weight: np.ndarray, doubt: np.ndarray | float, best: int) -> np.ndarray:
    """Mark the pairs that can be among the ``best`` of their ``a`` by whole weight, then order.

    ``weight`` is exact but for ``doubt``. Where that leaves the whole number open, a pair is
    placed by the highest one possible and pushes no other out.
    """
    place = np.floor(weight + doubt).astype(np.int64)
    sure = place == np.floor(weight - doubt)
    first = np.flatnonzero(np.diff(a, prepend=-1))
    group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(a))))
    order = in_order(group * (place.max(initial=0) + 1) - place)[1]
    ahead = np.cumsum(sure[order]) - sure[order]
    keep = np.zeros(len(a), bool)
    keep[order] = ahead - ahead[first][group] < best
    return keep


def best_pairs(prefs: DataFrame, counts: DataFrame, measure: str, best: int, blocks: int) -> DataFrame:
    """``(a, b, n_both, na, nb)``: for each movie ``a`` its ``best`` closest movies ``b``, and a few more where rounding decides.

    ``prefs`` has one row per user and movie; ``counts`` has ``movie_id``, ``n_users`` and the number of all users, ``n``.
    """
    limit = PAIRS_AT_ONCE

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lists, block, n = [], [], None, None
        for batch in batches:
            for own, total, numbers, movies in zip(*(column.to_pylist() for column in batch.columns)):
                block, n = own, n if total is None else total
                (lists if total is None else known).append((unpack_narrow(numbers), unpack_narrow(movies)))
        if not lists:
            return
        users, ids = (np.concatenate(part).astype(np.int64) for part in zip(*known))
        ids, order = in_order(ids)
        users, weight_of = users[order], ESTIMATES[measure](n)
        sizes = np.concatenate([size for size, _ in lists]).astype(np.int64)
        flat = np.empty(sizes.sum(), np.int32)
        end = len(flat)
        while lists:
            movies, order = in_order(lists.pop()[1])  # lookups in order are much faster
            end -= len(movies)
            flat[end + order] = np.searchsorted(ids, movies)
        for a, b, both in counted_pairs(flat, sizes, block_of(ids, blocks) == block, limit):
            weight, doubt = weight_of(both, users[a], users[b])
            keep = may_be_best(a, weight, doubt, best)
            a, b, both = a[keep], b[keep], both[keep]
            for k in range(0, len(a), 100_000):
                part = slice(k, k + 100_000)
                yield pa.record_batch([pa.array(x[part]) for x in (ids[a], ids[b], both, users[a], users[b])],
                                      names=["a", "b", "n_both", "na", "nb"])

    packed = lists_by_block(prefs, blocks).unionByName(counts_for_blocks(counts, blocks))
    return packed.repartitionById(blocks, "block").mapInArrow(rows, PAIRS)
