"""Language-model scores by context-tree weighting over bytes.

A text is read as a run of bytes: its words in lower case, each closed by a
space, and one more space at its end. Every byte is predicted bit by bit from
the bytes before it, across words. For each context and each bit, counts of the
training texts give a Krichevsky-Trofimov estimate, and context-tree weighting
mixes the estimates of all depths by how well each predicted those texts.

The tree is a table with one row for each context and bit. It is weighted from
the deepest contexts up, each level grouped by the context that is one byte
shorter, and mixed on the way down again. No context is left out. Texts are
gathered in blocks, and only the distinct byte runs of a block meet the tree. They
travel packed, many to a row, and are added up and matched inside tasks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from flickwise.llm.batches import by_size
from flickwise.llm.tables import few, stored
from flickwise.operators.pair_search import pack, unpack
from flickwise.session import run_dir

# Bytes of context; a run is a context and the byte after it, in one long.
DEPTH = 5
# Text that shares one look-up of runs. A longer text makes a block of its own.
BLOCK_BYTES = 32 << 20
# Runs are dealt into so many slices by their remainder; a prime spreads them evenly.
SLICES = 1021
# Words looked up in memory, none longer than LONGEST bytes; the rest is joined.
FREQUENT, LONGEST = 200_000, 64
# Distinct words a task counts before it hands them on.
HELD_WORDS = 400_000
SPACE = b" "


def tokens(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case, and the empty word that ends a text."""
    return [*(text or "").encode().lower().split(), b""]


def in_blocks(documents: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep``, the text as the ``line`` of bytes to predict, a number for each ``row``, and its ``block``."""
    kept = documents.select(*keep).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = block = uuid.uuid4().int >> 66 << 1
        held = 0
        for batch in by_size(batches, text):
            lines = [SPACE.join(tokens(t)) + SPACE for t in batch.column(text).to_pylist()]
            size = sum(map(len, lines))
            if held and held + size > BLOCK_BYTES:
                block, held = row, 0
            held += size
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(lines, pa.binary()),
                                   pa.array(np.arange(row, row + len(lines))), pa.array(np.full(len(lines), block))],
                                  names=[*keep, "line", "row", "block"])
            row += len(lines)

    schema = kept.add("line", "binary").add("row", "long").add("block", "long")
    return documents.select(*keep, text).mapInArrow(rows, schema)


def split_words(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all lines in a row, and how many each line has."""
    lists = pc.split_pattern(lines, SPACE)
    sizes = pc.list_value_length(lists).to_numpy()
    inside = np.ones(sizes.sum(), bool)
    inside[np.cumsum(sizes) - 1] = False  # what follows the last space
    return lists.flatten().filter(pa.array(inside)), sizes - 1


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` for every word of all texts; ``n`` counts those of texts that are not held out."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added_up() -> pa.Table:
            return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).select(["word", "n_sum"]).rename_columns(["word", "n"])

        for batch in by_size(batches, "line"):
            for out in (False, True):
                found = split_words(batch.column("line").filter(pc.equal(batch.column("held_out"), out)))[0].value_counts()
                n = found.field("counts")
                held.append(pa.table({"word": found.field("values"), "n": pc.multiply(n, 0) if out else n}))
                size += len(n)
            if size > 2 * HELD_WORDS:
                held = [added_up()]
                size = len(held[0])
                if size > HELD_WORDS:
                    yield from held[0].to_batches()
                    held, size = [], 0
        if held:
            yield from added_up().to_batches()

    return (texts.select("line", "held_out").mapInArrow(rows, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def byte_runs(lines: list[bytes]) -> np.ndarray:
    """For every byte of the lines, its context (nearest byte highest) and itself as one number.

    What precedes a line is taken for spaces, as after the end of another text.
    """
    pad = SPACE * DEPTH
    flat = np.frombuffer(pad + pad.join(lines), np.uint8)
    ends = np.cumsum(np.fromiter((len(line) + DEPTH for line in lines), np.int64, len(lines)))
    runs = np.zeros(len(flat) - DEPTH, np.int64)
    for back in [*range(1, DEPTH + 1), 0]:
        runs <<= 8
        runs |= flat[DEPTH - back:len(flat) - back]
    inside = np.ones(len(runs), bool)
    inside[(ends[:-1, None] - DEPTH + np.arange(DEPTH)).ravel()] = False
    return runs[inside]


def add_up(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order, with the sums of their counts."""
    every = np.concatenate(runs)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first)


def count_runs(texts: DataFrame) -> DataFrame:
    """The distinct runs of each block, packed as ``(block, slice, runs, counts)``; texts held out count nothing.

    A block that two tasks read has some runs twice, with a part of the count each.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs, counts = None, [], []

        def batch_of() -> pa.RecordBatch:
            run, n = add_up(runs, counts)
            order = np.argsort(run % SLICES, kind="stable")
            own, first = np.unique(run[order] % SLICES, return_index=True)
            packed = lambda values: pa.array([pack(part) for part in np.split(values[order], first[1:])], pa.binary())
            return pa.record_batch({"block": pa.array(np.full(len(own), current)), "slice": pa.array(own), "runs": packed(run), "counts": packed(n)})

        for batch in by_size(batches, "line"):
            lines = np.array([*batch.column("line").to_pylist(), None], object)[:-1]
            blocks = batch.column("block").to_numpy()
            out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for block in dict.fromkeys(blocks.tolist()):
                if runs and block != current:
                    yield batch_of()
                    runs, counts = [], []
                current = block
                for held_out in (False, True):
                    if len(own := lines[(blocks == block) & (out == held_out)].tolist()):
                        run, n = np.unique(byte_runs(own), return_counts=True)
                        runs.append(run)
                        counts.append(n * (not held_out))
                if len(runs) > 8:
                    runs, counts = ([part] for part in add_up(runs, counts))
        if runs:
            yield batch_of()

    return texts.select("block", "held_out", "line").mapInArrow(rows, "block long, slice long, runs binary, counts binary")


def log_gamma(x: Column) -> Column:
    """Stirling's series after eight steps of the recurrence; exact to about 1e-12."""
    steps = math.prod([x + k for k in range(1, 8)], start=x)
    y = x + 8
    return (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - F.ln(steps)


def kt_log_probability(zeros: Column, ones: Column) -> Column:
    """Log probability of a bit sequence with these counts under the Krichevsky-Trofimov estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _bits(runs: DataFrame) -> DataFrame:
    """Eight rows for each run: the ``node`` (the bits of the byte decided so far, after a leading 1) and the next bit."""
    places = F.explode(F.array(*map(F.lit, range(8)))).alias("place")
    return runs.select("*", places).select(
        *runs.columns,
        F.expr("cast(shiftright(256 | (run & 255), 8 - place) as int)").alias("node"),
        F.expr("shiftright(run & 255, 7 - place) & 1 = 1").alias("bit"))


def score_runs(runs: DataFrame, folder: str) -> DataFrame:
    """``(run, score)``: the log10 probability of each run's last byte after the others, from the counts ``n`` of all runs.

    Runs with a count of 0 are scored, too. Where a context never met a bit in
    training, the weight left for it goes to the longest shorter one that did.
    """
    count = lambda bit: F.sum(F.when(F.col("bit") == bit, F.col("n")).otherwise(0)).cast("double")
    runs = runs.withColumn("context", F.shiftright("run", 8))
    # All bits of a context are counted where it lies, so that runs are shuffled and not their bits.
    level = (_bits(runs.repartition("context")).groupBy("context", "node").agg(count(False).alias("zeros"), count(True).alias("ones"))
             .withColumn("weight", kt_log_probability(F.col("zeros"), F.col("ones"))).withColumn("stop", F.lit(1.0)))
    levels = [stored(level, folder, f"level-{DEPTH}", "zstd")]
    for depth in range(DEPTH - 1, -1, -1):
        level = (levels[0].groupBy(F.shiftright("context", 8).alias("context"), "node")
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weight").alias("longer"))
                 .withColumn("own", kt_log_probability(F.col("zeros"), F.col("ones"))))
        high, low = F.greatest("own", "longer"), F.least("own", "longer")
        level = (level.withColumn("weight", high + F.log1p(F.exp(low - high)) - math.log(2))
                 .withColumn("stop", F.exp(F.col("own") - math.log(2) - F.col("weight"))).drop("own", "longer"))
        levels.insert(0, stored(level, folder, f"level-{depth}", "zstd"))

    mixed = None
    for depth, level in enumerate(levels):
        if mixed is None:
            level = level.withColumns({"sum": F.lit(0.0), "left": F.lit(1.0), "before": F.lit(0.5)})
        else:
            shorter = mixed.select(F.col("context").alias("shorter"), "node", "sum", "left", F.col("one").alias("before"))
            level = level.withColumn("shorter", F.shiftright("context", 8)).join(few(shorter), ["shorter", "node"])
        own = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        mixed = stored(level.select(
            "context", "node",
            F.when(F.col("zeros") + F.col("ones") > 0, F.col("sum") + F.col("left") * own).otherwise(F.col("before")).alias("one"),
            (F.col("sum") + F.col("left") * F.col("stop") * own).alias("sum"),
            (F.col("left") * (1 - F.col("stop"))).alias("left")), folder, f"mixed-{depth}", "zstd")
    bits = _bits(runs.drop("n")).join(mixed.select("context", "node", "one"), ["context", "node"])
    return bits.groupBy("run").agg(F.sum(F.log10(F.when(F.col("bit"), F.col("one")).otherwise(1 - F.col("one")))).alias("score"))


def score_lines(texts: DataFrame, folder: str) -> DataFrame:
    """``(row, n_bytes, score)``: bytes to predict and the log10 probability of all of them."""
    in_block = stored(count_runs(texts), folder, "runs", "zstd")

    def total(packed: pa.Table) -> pa.Table:
        run, n = add_up(*([unpack(data) for data in packed[c].to_pylist()] for c in ("runs", "counts")))
        return pa.table({"run": run, "n": n})

    runs = stored(in_block.select("slice", "runs", "counts").groupBy("slice").applyInArrow(total, "run long, n long"), folder, "all-runs", "zstd")
    scores = stored(score_runs(runs, folder), folder, "run-scores")

    def look_up(packed: pa.Table, scores: pa.Table) -> pa.Table:
        order = np.argsort(scores["run"].to_numpy())
        run, score = scores["run"].to_numpy()[order], scores["score"].to_numpy()[order]
        own = [score[np.searchsorted(run, unpack(data))].tobytes() for data in packed["runs"].to_pylist()]
        return pa.table({"block": packed["block"], "runs": packed["runs"], "scores": pa.array(own, pa.binary())})

    needed = (in_block.select("slice", "block", "runs").groupBy("slice")
              .cogroup(scores.select((F.col("run") % SLICES).alias("slice"), "run", "score").groupBy("slice"))
              .applyInArrow(look_up, "block long, runs binary, scores binary"))

    def rate(texts: pa.Table, needed: pa.Table) -> pa.Table:
        run, first = np.unique(np.concatenate([unpack(data) for data in needed["runs"].to_pylist()]), return_index=True)
        place, score = pd.Index(run), np.frombuffer(b"".join(needed["scores"].to_pylist()))[first]
        found = []
        for batch in by_size(texts.combine_chunks().to_batches(), "line"):
            lines = batch.column("line").to_pylist()
            sizes = np.fromiter(map(len, lines), np.int64, len(lines))
            logs = score[place.get_indexer(byte_runs(lines))]
            found.append(pa.record_batch({"row": batch.column("row"), "n_bytes": pa.array(sizes),
                                          "score": pa.array(np.add.reduceat(logs, np.cumsum(sizes) - sizes))}))
        return pa.Table.from_batches(found)

    return (texts.select("block", "row", "line").groupBy("block").cogroup(needed.groupBy("block"))
            .applyInArrow(rate, "row long, n_bytes long, score double"))


def score_texts(documents: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row under models of the texts that are not held out.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (single words with one added to
    every count) and ``score`` (context tree), both log10 probabilities of the
    whole text, and ``bits_per_byte``, the tree's code length. A null or empty
    text is its end alone; without training texts nothing is known and all bits
    are even.
    """
    folder = run_dir(documents.sparkSession, "text-scores")
    documents = documents.select(F.col(key), text, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = stored(in_blocks(documents, text, [key, "held_out"]), folder, "texts", "zstd")
    scores = stored(score_lines(texts, folder), folder, "scores")
    words = stored(count_words(texts), folder, "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    top = (words.where((F.col("n") > 0) & (F.octet_length("word") <= LONGEST))
           .orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow())
    known, logs = top["word"].combine_chunks(), np.append(np.log10(top["n"].to_numpy() + 1.0), 0.0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "line"):
            own, sizes = split_words(batch.column("line"))
            place = pc.fill_null(pc.index_in(own, value_set=known), len(known)).to_numpy()
            rare = place == len(known)
            starts = np.cumsum(sizes) - sizes
            n_rare = np.add.reduceat(rare, starts, dtype=np.int64)
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), own.filter(pa.array(rare)))
            yield pa.record_batch([*(batch.column(c) for c in ("row", key, "held_out")), pa.array(sizes, pa.int64()),
                                   pa.array(sizes - n_rare, pa.int64()), pa.array(np.add.reduceat(logs[place], starts)), rest],
                                  names=["row", key, "held_out", "n_tokens", "n_known", "base", "rest"])

    schema = (texts.select("row", key, "held_out").schema.add("n_tokens", "long").add("n_known", "long")
              .add("base", "double").add("rest", ArrayType(BinaryType())))
    rows = stored(texts.select("row", key, "held_out", "line").mapInArrow(look_up, schema), folder, "rows", "zstd")
    others = (rows.select("row", F.explode("rest").alias("word")).join(words, "word")
              .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more_known"),
                                  F.sum(F.log10(F.col("n") + 1.0)).alias("more_base")))
    zero = lambda column: F.coalesce(column, F.lit(0))
    return rows.drop("rest").join(scores, "row").join(others, "row", "left").select(
        key, "held_out", "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        "score", (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
