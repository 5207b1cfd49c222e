"""Removal of lines that many documents share, such as menus, licences and footers.

Documents come in batches. What was seen so far lies in runs: tables of line digests,
cut into buckets by digest, in which every digest stands once. A new batch is merged with
the runs bucket by bucket. Digests that no run holds become a run of their own; for the
others the batch only adds to their count. A few runs of one level are compacted to
one of the next, so their number grows with the logarithm of the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.llm.batches import by_size
from flickwise.llm.tables import BROADCAST_KEYS, stored
from flickwise.session import run_dir

# Runs of one level before they are compacted.
FANOUT = 3
WHITE = " \t\n\v\f\r"
# Stands for a null id: smaller than any other.
NO_ID = -(1 << 63)


def line_digests(text: str, min_chars: int) -> list[bytes | None]:
    """Digest of every line without outer white space and with A-Z in lower case; None for shorter ones."""
    keys = (line.strip(WHITE) for line in text.split("\n"))
    return [blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_chars else None for key in keys]


class LineRuns:
    """Digests of all lines seen so far, with the number of rows that hold them and the largest id among these."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[tuple[int, str]] = []
        self.batches: list[str] = []
        self.tables: list[str] = []

    def write(self, rows: DataFrame) -> str:
        """Save digests as a bucketed table; joins on the digest then need no shuffle of it."""
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.partitionBy("known").bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.tables.append(name)
        return name

    def rows(self, name: str, known: bool = False) -> DataFrame:
        return self.spark.table(name).where(F.col("known") == known).drop("known")

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: one row (``doc``, ``digest``) for each different line of a document."""
        own = lines.groupBy("digest").agg(F.count("*").alias("n"), F.max("doc").alias("last"))
        known = F.lit(False)
        for k, (_, run) in enumerate(self.runs):
            own = own.join(self.rows(run).select("digest", F.lit(True).alias(f"in_{k}")), "digest", "left")
            known = known | F.col(f"in_{k}").isNotNull()
        self.batches.append(self.write(own.select("digest", "n", "last", known.alias("known"))))
        self.runs.append((0, self.batches[-1]))
        while len(full := [r for r in self.runs if r[0] == self.runs[-1][0]]) == FANOUT:
            merged = self.rows(full[0][1])
            for _, run in full[1:]:
                merged = merged.unionByName(self.rows(run))
            merged = merged.repartition(self.buckets, "digest").withColumn("known", F.lit(False))
            self.runs = [r for r in self.runs if r not in full] + [(full[0][0] + 1, self.write(merged))]

    def shared(self, least: int) -> DataFrame:
        """``(digest, n, last)`` of lines in at least so many rows."""
        again = self.rows(self.batches[0], known=True)
        for name in self.batches[1:]:
            again = again.unionByName(self.rows(name, known=True))
        again = stored(again.groupBy("digest").agg(F.sum("n").alias("more"), F.max("last").alias("later")), self.folder, "again")
        found = None
        for _, run in self.runs:
            total = (self.rows(run).join(again, "digest", "left")
                     .select("digest", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"), F.greatest("last", "later").alias("last"))
                     .where(F.col("n") >= least))
            found = total if found is None else found.unionByName(total)
        return found

    def close(self) -> None:
        """Take the tables out of the session's catalog; their files stay in the folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE {name}")


def holders(lines: DataFrame, shared: DataFrame, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Lines that are in ``shared`` (stored), with its columns.

    All digests are broadcast if they are few enough; else those in so many rows that
    there can only be that many of them, and the others meet their lines by a shuffle.
    """
    if shared.count() <= broadcast_keys:
        return lines.join(F.broadcast(shared), "digest")
    often = F.col("n") > lines.count() // broadcast_keys
    return lines.join(F.broadcast(shared.where(often)), "digest").unionByName(lines.join(shared.where(~often), "digest"))


def drop_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40,
                      min_documents: int = 5, batches: int = 4, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Drop lines that at least ``min_documents`` rows hold, except from the row with the largest id among them.

    Lines end at ``\\n`` and are compared without outer ASCII white space and with A-Z in
    lower case; those under ``min_chars`` characters stay. Returns all rows with the
    remaining lines in ``text``, and ``n_lines`` (before) and ``n_dropped``. A null text is
    one empty line. Each row counts as a document: of rows that share the largest id all
    keep the line. A null id is smaller than any other. ``key`` holds whole numbers.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "shared-lines")
    doc = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))
    texts = documents.select(doc.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def digests(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(found, "text"):
            rows = [(i, d) for i, t in zip(batch["doc"].to_pylist(), batch["text"].to_pylist())
                    for d in {*line_digests(t, min_chars)} if d]
            yield pa.record_batch([pa.array([i for i, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.binary())],
                                  names=["doc", "digest"])

    lines = (texts.where(F.length("text") >= min_chars).mapInArrow(digests, "doc long, digest binary")
             .withColumn("batch", F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int")))
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for k in range(batches):
        runs.add(lines.where(F.col("batch") == k).drop("batch"))
    shared = stored(runs.shared(min_documents), folder, "shared")
    runs.close()
    drops = (holders(lines.drop("batch"), shared, broadcast_keys).where("doc < last")
             .groupBy("doc").agg(F.collect_set("digest").alias("drops")))

    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(found, "text"):
            kept, n_lines, n_dropped = [], [], []
            for t, drops in zip(batch["text"].to_pylist(), batch["drops"].to_pylist()):
                n_lines.append(t.count("\n") + 1)
                if drops:
                    drops, own = set(drops), t.split("\n")
                    own = [line for line, d in zip(own, line_digests(t, min_chars)) if d not in drops]
                    kept.append("\n".join(own))
                    n_dropped.append(n_lines[-1] - len(own))
                else:
                    kept.append(t)
                    n_dropped.append(0)
            yield pa.record_batch([batch["row"], pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                  names=["row", "text", "n_lines", "n_dropped"])

    rest = [c for c in documents.columns if c not in (text, "n_lines", "n_dropped")]
    whole = documents.select(doc.alias("doc"), F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = whole.join(drops, "doc", "left").select("row", "text", "drops")
    schema = whole.select("row", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    cleaned = whole.mapInArrow(cut, schema)
    return cleaned.select(*[F.col("row")[c].alias(c) if c in rest else F.col("text").alias(c)
                            for c in documents.columns if c in rest or c == text], "n_lines", "n_dropped")
