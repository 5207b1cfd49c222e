"""Append-only batch logs: how streaming jobs write keyed results exactly once.

Each micro-batch appends its rows under ``<path>/epoch=<e>/batch_id=<n>/``, an
epoch being a fixed number of batches. Nothing is rewritten or deleted. A replayed batch (after a failure between the write
and the checkpoint commit) recomputes the same rows from the same input
offsets and restored state, so readers resolve the log deterministically:

* ``read_log`` drops the identical rows a replay adds;
* ``latest_per_key`` keeps each key's row from its newest batch, which turns
  a log of changed totals into the current keyed table.

A job whose readers need the outcome, not the history, calls ``compact`` with
each batch. When an epoch begins, the outcome of all earlier batches becomes a
snapshot beside the log, and from then on ``read_log`` takes that snapshot and
the current epoch alone. Reading a stream's totals thus costs the same after a
year as after a day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickwise.sinks import serving

BATCH_ID, EPOCH = "batch_id", "epoch"
# Batches between two snapshots. A log keeps the number it was begun with.
EPOCH_BATCHES = 100


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_ID, T.LongType())])


def create_log(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty log folder so readers work before the first batch lands."""
    (spark.createDataFrame([], _with_batch(schema)).withColumn(EPOCH, F.lit(0))
     .write.mode("append").partitionBy(EPOCH, BATCH_ID).parquet(path))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows to the log."""
    (df.withColumns({EPOCH: F.lit(batch_id // EPOCH_BATCHES), BATCH_ID: F.lit(batch_id).cast("bigint")})
     .write.mode("append").partitionBy(EPOCH, BATCH_ID).parquet(path))


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}.snapshots"


def compact(spark: SparkSession, path: str, schema: T.StructType, batch_id: int,
            resolve: Callable[[DataFrame], DataFrame], by: tuple[str, ...] = ()) -> None:
    """Save the outcome of all earlier batches if ``batch_id`` begins an epoch; call it before appending that batch.

    ``resolve`` turns logged rows into the fewer rows that matter, of the same
    columns. All earlier batches are committed by then, so a replay of this one
    finds the snapshot and leaves it. ``by`` splits snapshots into folders, for
    readers that filter on these columns.
    """
    epoch = batch_id // EPOCH_BATCHES
    if epoch <= 0 or batch_id % EPOCH_BATCHES or int(serving.newest_version(spark, _snapshots(path)) or 0) >= epoch:
        return
    # The new epoch's folder exists before readers are sent there.
    (spark.createDataFrame([], _with_batch(schema)).write.mode("append").partitionBy(BATCH_ID)
     .parquet(f"{path}/{EPOCH}={epoch}"))
    serving.publish(resolve(read_log(spark, path, schema)), _snapshots(path), f"{epoch:012d}", ensure=False, by=by)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Logged rows with their batch id; rows repeated by a replayed batch appear once.

    Of a compacted log these are the newest snapshot and the batches after it.
    """
    full = _with_batch(schema)
    reader = spark.read.schema(full).option("basePath", path)
    epoch = serving.newest_version(spark, _snapshots(path))
    if epoch is None:
        return reader.parquet(path).select(*full.names).distinct()
    tail = reader.parquet(f"{path}/{EPOCH}={int(epoch)}").select(*full.names)
    return serving.read_current(spark, _snapshots(path), full).select(*full.names).unionByName(tail).distinct()


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from the newest batch that wrote the key."""
    newest = F.max_by(F.struct(*values), F.col(BATCH_ID))
    return (log.groupBy(*keys).agg(newest.alias("_v"), F.max(BATCH_ID).alias(BATCH_ID))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], BATCH_ID))


def log_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None
               ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending (optionally transformed) batches to a log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch) if transform else batch, path, batch_id)
    return write
