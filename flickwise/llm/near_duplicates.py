"""Near-duplicate documents: sketches find candidates, full shingle sets decide.

1. Documents with equal shingle sets become one; only distinct sets go on.
2. Each set gets a sketch of fixed size by fast similarity sketching: every
   round throws all shingles into the sketch's bins by another hash, and a bin
   keeps the smallest value of the first round that reached it. Rounds go on
   until every bin is filled, so no coordinate is empty however small the set,
   and equal coordinates estimate the similarity with the bounds of independent
   hashing.
3. Sets that agree on a band of coordinates meet in a bucket, and each is
   compared with the bucket's leader on the full sets. Where that leaves a bucket
   in several unconnected parts, all members of different parts are compared.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.llm.batches import by_size
from flickwise.llm.tables import few, linked_groups, stored
from flickwise.session import run_dir

# Bands of coordinates. Of sets as similar as 0.8, one pair in 150,000 shares no band; of those at 0.3, one in 14 shares one.
BANDS, ROWS = 30, 5
# Sets of one bucket that are compared with each other in one task.
BLOCK = 500

# Odd constants for mixing 64-bit values (the golden ratio and the finaliser of splitmix64).
GOLDEN, MIX_1, MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text as 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle has its whole sequence as the only one; a
    text without words has none.
    """
    codes: dict[bytes, int] = {}
    runs = [[codes.setdefault(w, len(codes)) for w in t.encode().lower().split()] if t else [] for t in texts]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, codes), np.uint64, len(codes))
    sets = []
    for run in runs:
        words = hashes[run] if run else hashes[:0]
        width = min(size, len(words))
        shingles = np.full(max(0, len(words) - width + 1) if width else 0, width, np.uint64)
        for k in range(width):
            shingles = mix(shingles * GOLDEN + words[k:len(words) - width + 1 + k])
        sets.append(np.unique(shingles))
    return sets


def sketch(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Fast similarity sketch of each non-empty set: one row of ``bins`` coordinates per set.

    The high bits of a coordinate are the round that filled it, so the smallest
    value is that of the first round. The second half of the rounds sends all
    shingles to one bin after another, which fills what chance left empty.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    found = np.full(len(sets) * bins, np.iinfo(np.uint64).max, np.uint64)
    items, owner = np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.repeat(np.arange(len(sets)), sizes)
    low = np.uint64((1 << 48) - 1)
    for turn in range(2 * bins):
        h = mix(items + np.uint64((turn + 1) * int(GOLDEN) & 0xFFFFFFFFFFFFFFFF))
        place = (h >> np.uint64(48)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        np.minimum.at(found, owner * bins + place.astype(np.int64), (np.uint64(turn) << np.uint64(48)) | (h & low))
        open_ = (found.reshape(-1, bins) == np.iinfo(np.uint64).max).any(axis=1)
        keep = open_[owner]
        items, owner = items[keep], owner[keep]
        if not len(items):
            break
    return found.reshape(-1, bins)


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common elements are similar enough."""
    return 100 * shared >= percent * (a + b - shared)


def signatures(documents: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``(key, n_shingles, node, bands)``: the size and hash of each document's set, and its bucket in each band."""
    salts = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            sets = shingle_sets(batch.column(text).to_pylist(), words)
            filled = [k for k, s in enumerate(sets) if len(s)]
            bands = (sketch([sets[k] for k in filled], BANDS * ROWS).reshape(-1, BANDS, ROWS) * salts).sum(
                axis=2, dtype=np.uint64)
            counts = np.zeros(len(sets), np.int32)
            counts[filled] = BANDS
            yield pa.record_batch({
                key: batch.column(key),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                                                  pa.array(mix(bands).ravel().view(np.int64)))})

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(rows, f"`{key}` {kind}, n_shingles long, node long, bands array<long>")


def full_sets(documents: DataFrame, wanted: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``(node, shingles)`` for the nodes in ``wanted``, which names one document of each."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            sets = [s.tobytes() for s in shingle_sets(batch.column(text).to_pylist(), words)]
            own = np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)
            # Rows may share an id and differ in text: only the text that gave the node counts.
            same = own == batch.column("node").to_numpy()
            yield pa.record_batch({"node": pa.array(own[same]),
                                   "shingles": pa.array([s for s, ok in zip(sets, same) if ok], pa.binary())})

    found = documents.select(key, text).join(few(wanted), key).select("node", text)
    return found.mapInArrow(rows, "node long, shingles binary").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(bool(similar(shared, len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "set_a", "set_b").mapInArrow(rows, "a long, b long")


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Common elements of each set in ``a`` with each in ``b``, by products of 0/1 tables of some elements at a time."""
    sizes = np.fromiter(map(len, a + b), np.int64, len(a) + len(b))
    _, code = np.unique(np.concatenate(a + b), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    shared = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, int(code[-1]) + 1, 4096):
        start, end = np.searchsorted(code, [low, low + 4096])
        table = np.zeros((len(sizes), 4096), np.float32)
        table[owner[start:end], code[start:end] - low] = 1
        shared += table[:len(a)] @ table[len(a):].T
    return shared.astype(np.int64)


def across_parts(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links between unconnected parts of a bucket: at least one for each two parts that have any.

    The members outside a bucket's largest part are compared with all its
    members, in blocks, so a large bucket that is almost connected costs little
    more than its size.
    """
    members = (members.where("n > 2").join(roots, "node", "left")
               .select("bucket", "node", F.coalesce("root", "node").alias("part")))
    parts = members.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("bucket").agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"),
                                           F.sum("n").alias("n"))
               .where("parts > 1")
               .select("bucket", F.col("top.part").alias("main"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
                       F.ceil((F.col("n") - F.col("top.n")) / BLOCK).alias("chunks")))
    members = stored(members.join(largest, "bucket"), folder, "parts")
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    all_ = members.select("bucket", "node", "part", F.lit(False).alias("outside"),
                          place("blocks").alias("block"), every("chunks").alias("chunk"))
    outside = members.where("part <> main").select("bucket", "node", "part", F.lit(True).alias("outside"),
                                                   every("blocks").alias("block"), place("chunks").alias("chunk"))

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        a, b = unit[unit["outside"]], unit[~unit["outside"]]
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        x, y = ([np.frombuffer(s, np.uint64) for s in t["shingles"]] for t in (a, b))
        n_x, n_y = (np.fromiter(map(len, t), np.int64, len(t)) for t in (x, y))
        linked = similar(shared_counts(x, y), n_x[:, None], n_y[None, :], percent)
        linked &= a["part"].to_numpy()[:, None] != b["part"].to_numpy()[None, :]
        i, j = np.nonzero(linked)
        links = pd.DataFrame({"a": a["node"].to_numpy()[i], "b": b["node"].to_numpy()[j],
                              "p": a["part"].to_numpy()[i], "q": b["part"].to_numpy()[j]})
        return links.drop_duplicates(["p", "q"])[["a", "b"]]

    return (all_.unionByName(outside).join(sets, "node")
            .groupBy("bucket", "block", "chunk").applyInPandas(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row.

    Documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` percent of their union; ``component_id`` is the smallest key
    reachable over links, and the document with that key is kept. Texts that are
    null or without words are linked with nothing. Rows with equal keys are one
    document; a row without a key gives its group no id, and has none itself if
    it is alone.
    """
    folder = run_dir(documents.sparkSession, "near-duplicates")
    signed = stored(signatures(documents, key, text, words), folder, "signatures")
    nodes = signed.where(f"n_shingles > 0 and `{key}` is not null").groupBy("node").agg(
        F.min(key).alias(key), F.any_value("bands").alias("bands"))
    entries = nodes.select("node", key, F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(buckets, "bucket"), folder, "members")
    wanted = stored(members.select("node", key).distinct(), folder, "wanted")
    sets = stored(full_sets(documents, wanted, key, text, words), folder, "sets")

    pairs = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(confirmed(pairs, sets, percent), folder, "links")
    roots = linked_groups(links, f"{folder}/first")
    more = stored(across_parts(members, roots, sets, percent, folder), folder, "more-links")
    if not more.isEmpty():
        roots = linked_groups(links.unionByName(more), f"{folder}/all")

    groups = signed.where("n_shingles > 0").select(key, "node").join(roots, "node", "left")
    groups = groups.select(key, "node", F.coalesce("root", "node").alias("root"))
    smallest = groups.groupBy("root").agg(F.min(key).alias("component_id"))
    named = groups.select("node", "root").distinct().join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key))
    return (signed.join(named, "node", "left")
            .select(key, "n_shingles", component.alias("component_id"), (F.col(key) == component).alias("kept")))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One document of each group, with all its columns; rows without a key stay as they are."""
    folder = run_dir(documents.sparkSession, "distinct-documents")
    groups = stored(near_duplicates(documents, words, percent, key, text).where(F.col(key).isNotNull()), folder, "groups")
    keys = groups.groupBy(key).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n"))
    dropped = stored(keys.where("not kept or n > 1").select(key, "kept"), folder, "dropped")
    # Rows that share the key of a kept document: the first of them stands for all.
    repeated = documents.join(few(dropped.where("kept").select(key)), key, "left_semi").dropDuplicates([key])
    once = documents.join(few(dropped.select(key)), key, "left_anti")
    return once.select(*documents.columns).unionByName(repeated.select(*documents.columns))
