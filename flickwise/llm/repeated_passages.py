"""Removal of long byte strings that occur more than once, within or across texts.

Every string of the wanted length starts somewhere, its window. A window is
represented by its anchor, the piece of 64 bytes in it with the smallest hash: equal
windows have equal anchors at equal places. So only anchors whose piece occurs again
can belong to repeated windows, and only the bytes around those are compared.

Texts around anchors with equal pieces are put in order twice, by what follows the
anchor and by what precedes it, with deep-shallow sorting. Two windows are equal if
they agree on both sides, which the common prefixes of both orders tell for every
offset at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.llm.batches import by_size
from flickwise.llm.near_duplicates import GOLDEN, mix
from flickwise.llm.suffix_sort import deep_shallow_sort
from flickwise.llm.tables import few, stored
from flickwise.session import run_dir

PIECE = 64
# Surroundings compared in one task. A piece with more than CROWD anchors is compared window by window instead.
TASK_ANCHORS, CROWD = 20_000, 50_000
LOW_HALF = np.uint64(0xFFFFFFFF)
POWERS = np.cumprod(np.full(PIECE, GOLDEN | np.uint64(1)))


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 64 bytes from each place on, doubled up from single bytes."""
    h = mix(data.astype(np.uint64) + np.uint64(1))
    size = 1
    while size < PIECE:
        h = h[:-size] * POWERS[size - 1] + h[size:]
        size *= 2
    return mix(h)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows: piece hash, place, first and last window; and spans repeated close by.

    In periodic stretches each window equals one a few bytes earlier. Those are
    found here by comparing the text with itself moved by the period, and only the
    first period's windows go on to meet other texts.
    """
    hashes = piece_hashes(data)
    ranked = (hashes & ~LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    width, size = length - PIECE + 1, 1
    low = ranked
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    windows = len(data) - length + 1
    place = (np.minimum(low[:windows], low[width - size:width - size + windows]) & LOW_HALF).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    own = place[first]
    again = np.flatnonzero((hashes[own[1:]] == hashes[own[:-1]]) & (np.diff(own) < length))
    keep, spans = np.ones(windows, bool), []
    for shift in np.unique(np.diff(own)[again]).tolist():
        differs = np.flatnonzero(data[:-shift] != data[shift:])
        edges = np.concatenate([[-1], differs, [len(data) - shift]])
        for k in np.flatnonzero(np.diff(edges) > length).tolist():
            start, end = edges[k] + 1, edges[k + 1]
            spans.append((start, end + shift))
            keep[start + shift:end + shift - length + 1] = False
    if spans:
        left = np.flatnonzero(keep)
        new = np.append(True, (place[left][1:] != place[left][:-1]) | (np.diff(left) > 1)) if len(left) else np.zeros(0, bool)
        first, last = left[new], left[np.append(new[1:], True)] if len(left) else left
        own = place[first]
    else:
        last = np.append(first[1:] - 1, windows - 1)
    return hashes[own].view(np.int64), own, first, last, np.array(spans, np.int64).reshape(-1, 2)


ANCHOR_SCHEMA = "node long, piece long, at int, first int, last int"


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Anchors of all windows; rows without a piece are spans ``[first, last)`` that a text repeats close by."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            found = []
            for node, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                piece, at, first, last, spans = anchors(data, length)
                n = len(piece)
                found.append((np.full(n + len(spans), node), np.append(piece, np.zeros(len(spans), np.int64)),
                              np.append(at, np.full(len(spans), -1)), np.append(first, spans[:, 0]),
                              np.append(last, spans[:, 1])))
            node, piece, *rest = (np.concatenate(c) for c in zip(*found))
            yield pa.record_batch([pa.array(node), pa.array(piece, mask=rest[0] < 0),
                                   *(pa.array(c.astype(np.int32)) for c in rest)],
                                  names=["node", "piece", "at", "first", "last"])

    return texts.select("node", "text").mapInArrow(rows, ANCHOR_SCHEMA)


def repeated_windows(around: list[bytes], piece: np.ndarray, before: np.ndarray, near: np.ndarray, far: np.ndarray,
                     length: int) -> np.ndarray:
    """Which windows occur again: a table of anchors by offset, the anchor's distance from the window's start.

    ``around`` is the text from ``before`` bytes ahead of the anchor; windows at
    offsets ``near`` to ``far`` belong to an anchor.
    """
    n = len(around)
    after = [s[b:] for s, b in zip(around, before.tolist())]
    ahead = [s[:b][::-1] for s, b in zip(around, before.tolist())]
    ranks = []
    for strings in (after, ahead):
        order, common = deep_shallow_sort(strings, piece)
        back = np.empty(n, np.int64)
        back[order] = np.arange(n)
        ranks.append((common, back))
    repeated = np.zeros((n, int(far.max()) + 1), bool)
    (follow, place_f), (precede, place_p) = ranks
    for offset in range(int(near.min()), repeated.shape[1]):
        live = np.flatnonzero((near <= offset) & (offset <= far))
        # Strings between two that agree on so many bytes agree with both, so classes are runs in each order.
        same = (np.cumsum(follow < length - offset)[place_f[live]] * np.int64(n + 1)
                + np.cumsum(precede < offset)[place_p[live]])
        order = np.argsort(same, kind="stable")
        equal = same[order][1:] == same[order][:-1]
        twice = np.append(equal, False) | np.append(False, equal)
        repeated[live[order[twice]], offset] = True
    return repeated


def spans_of(places: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Bytes covered by windows that start at sorted ``places``."""
    if not len(places):
        return []
    cut = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.append(0, cut + 1)].tolist(), (places[np.append(cut, len(places) - 1)] + length).tolist()))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlap; touching ones become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def repeated_spans(texts: DataFrame, length: int, folder: str, crowd: int = CROWD) -> DataFrame:
    """``(node, start, end)`` of bytes in repeated strings; ``texts`` has distinct texts of at least ``length`` bytes."""
    found = stored(find_anchors(texts, length), folder, "anchors")
    place = F.xxhash64("node", "at")
    pieces = (found.where("piece is not null").groupBy("piece")
              .agg(F.min(place).alias("one"), F.max(place).alias("other"), F.count("*").alias("n"))
              .where("one <> other").select("piece", "n"))
    shared = stored(found.join(pieces, "piece").distinct(), folder, "shared")
    nodes = stored(shared.select("node").distinct(), folder, "nodes")
    places = shared.groupBy("node").agg(F.collect_list(F.struct("piece", "at", "first", "last", "n")).alias("anchors"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """An anchor with the text its windows cover; for crowded pieces one row for each window, keyed by all of it."""
        for batch in by_size(batches, "text"):
            for row in batch.to_pylist():
                data, out = row["text"].encode(), []
                for a in row["anchors"]:
                    if a["n"] <= crowd:
                        out.append((a["piece"], a["at"], a["first"], a["last"], data[a["first"]:a["last"] + length]))
                    else:
                        for p in range(a["first"], a["last"] + 1):
                            digest = hashlib.blake2b(data[p:p + length], digest_size=16).digest()
                            out.append((int.from_bytes(digest[:8], "big", signed=True), -1, p, p, digest))
                piece, at, first, last, around = zip(*out)
                yield pa.record_batch({
                    "node": pa.array([row["node"]] * len(out), pa.int64()), "piece": pa.array(piece, pa.int64()),
                    "at": pa.array(at, pa.int32()), "first": pa.array(first, pa.int32()),
                    "last": pa.array(last, pa.int32()), "around": pa.array(around, pa.binary())})

    held = texts.join(few(nodes), "node", "left_semi").dropDuplicates(["node"])
    around = held.join(places, "node").select("node", "text", "anchors").mapInArrow(surroundings, ANCHOR_SCHEMA + ", around binary")
    around = stored(around, folder, "surroundings")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        at, first, last = (group[c].to_numpy().astype(np.int64) for c in ("at", "first", "last"))
        repeated = repeated_windows(group["around"].tolist(), group["piece"].to_numpy(), at - first, at - last, at - first, length)
        out = []
        for k in np.flatnonzero(repeated.any(axis=1)).tolist():
            out += [(group["node"][k], *s) for s in spans_of(at[k] - np.flatnonzero(repeated[k])[::-1], length)]
        return pd.DataFrame(out, columns=["node", "start", "end"]).astype("int64")

    tasks = max(1, -(-shared.count() // TASK_ANCHORS))
    compared = (around.where("at >= 0").groupBy(F.pmod(F.xxhash64("piece"), F.lit(tasks)))
                .applyInPandas(compare, "node long, start long, end long"))
    crowded = around.where("at < 0").select("node", "first", "around")
    twice = crowded.groupBy("around").agg(F.count("*").alias("n")).where("n > 1").select("around")
    crowded = crowded.join(twice, "around").select("node", F.col("first").cast("long").alias("start"),
                                                   (F.col("first") + length).cast("long").alias("end"))
    close = found.where("piece is null").select("node", F.col("first").cast("long").alias("start"), F.col("last").cast("long").alias("end"))
    return stored(compared.unionByName(crowded).unionByName(close), folder, "spans")


def cut(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``(node, spans, kept)``: merged spans and the remaining bytes of each text that has any."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            cuts, kept = [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, own = text.encode(), merged([(s["start"], s["end"]) for s in own])
                ends = [0, *(e for _, e in own)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(s for s, _ in own), len(data)])))
                cuts.append([{"start": a, "end": b} for a, b in own])
            yield pa.record_batch({"node": batch.column("node"), "kept": pa.array(kept, pa.binary()), "spans": pa.array(
                cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    lists = spans.groupBy("node").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    nodes = few(spans.select("node").distinct())
    held = texts.join(nodes, "node", "left_semi").dropDuplicates(["node"]).join(lists, "node")
    return held.select("node", "text", "spans").mapInArrow(
        rows, "node long, kept binary, spans array<struct<start:long,end:long>>")


def remove_repeats(documents: DataFrame, length: int = 400, text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Add ``removed`` (spans of bytes) and ``kept`` (the other bytes) to every row, in place of the text.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same text or another; overlapping occurrences count, and
    strings are judged on the texts as given. A repeated text of at least that
    length goes as a whole. A null text is an empty one.
    """
    folder = run_dir(documents.sparkSession, "repeats")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.withColumn("_node", F.xxhash64(content))
    long_ = (documents.select(F.xxhash64(content).alias("node"), content.alias("text"))
             .where(F.octet_length("text") >= length))
    copies = long_.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    copies = stored(copies, folder, "copies")
    kept = cut(long_.join(few(copies), "node", "left_anti"),
               repeated_spans(long_, length, folder, crowd).join(few(copies), "node", "left_anti"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length(content).cast("long").alias("end")))
    none = F.array().cast("array<struct<start:long,end:long>>")
    return (rows.join(copies.select(F.col("node").alias("_node"), F.lit(True).alias("_copied")), "_node", "left")
            .join(kept.select(F.col("node").alias("_node"), F.col("spans").alias("_spans"), F.col("kept").alias("_kept")), "_node", "left")
            .withColumns({"removed": F.when(F.col("_copied"), whole).otherwise(F.coalesce("_spans", none)),
                          "kept": F.when(F.col("_copied"), F.lit(b"")).otherwise(F.coalesce("_kept", content.cast("binary")))})
            .drop("_node", "_copied", "_spans", "_kept", text))
