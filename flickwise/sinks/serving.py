"""Keyed serving tables stored as Parquet snapshots.

A serving table is a folder of immutable versions, ``<path>/version=<id>/``.
Publishing appends a complete new version and then names it in the table of
published versions beside it, ``<path>.published``; readers take the newest
version named there, so they never see a half-written one. No file is ever
rewritten or deleted: a rerun publishes an equal version instead of duplicating
rows, and an older version stays readable until an operator retires it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
# Version id of the empty snapshot written when a table is first created; it
# sorts before every timestamped version.
EMPTY_VERSION = "00000000T000000000000"


def new_version() -> str:
    """A version id that sorts in publication order (UTC, microseconds)."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _with_version(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(VERSION, T.StringType())])


def _published(path: str) -> str:
    return f"{path.rstrip('/')}.published"


def _mark_published(spark: SparkSession, path: str, version: str) -> None:
    spark.range(1).select(F.lit(version).alias(VERSION)).coalesce(1).write.mode("append").parquet(_published(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a serving table with a published version."""
    try:
        return not spark.read.parquet(_published(path)).isEmpty()
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create the table with an empty first version when it is missing.

    Returns True when the table was created by this call.
    """
    if table_exists(spark, path):
        return False
    # A partitioned write of no rows leaves no file behind; writing the empty
    # version's folder directly leaves one schema-only file, so the table is
    # visible (and typed) from now on.
    empty = spark.createDataFrame([], schema)
    empty.coalesce(1).write.mode("append").parquet(f"{path}/{VERSION}={EMPTY_VERSION}")
    _mark_published(spark, path, EMPTY_VERSION)
    return True


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Id of the newest published version; None when there is no such table."""
    try:
        return spark.read.schema(f"{VERSION} string").parquet(_published(path)).agg(F.max(VERSION)).first()[0]
    except AnalysisException:
        return None


def publish(df: DataFrame, path: str, version: str | None = None, ensure: bool = True,
            by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new complete version of the table at ``path``.

    The version's files are put into folders by the columns ``by``, which readers can filter on.
    """
    if ensure:
        ensure_table(df.sparkSession, path, df.schema)
    version = version or new_version()
    (df.withColumn(VERSION, F.lit(version))
     .write.mode("append").partitionBy(VERSION, *by).parquet(path))
    _mark_published(df.sparkSession, path, version)
    return version


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest published version of a serving table.

    The newest version id is a scalar subquery over the published ones, and
    the filter on it prunes every other version's files from the scan.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_with_version(schema))
    table = reader.parquet(path)
    newest = spark.read.schema(f"{VERSION} string").parquet(_published(path)).select(F.max(VERSION)).scalar()
    return table.filter(F.col(VERSION) == newest).drop(VERSION)


def keyed_upsert(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows of ``current`` whose key appears in ``changes`` and insert new keys.

    Keys not in ``changes`` keep their rows. A left anti join plus a union:
    one shuffle of each side by key, or a broadcast of the changed keys when
    they are small.
    """
    kept = current.join(changes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def lookup(table: DataFrame, keys: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is among ``keys``; a key asked for often gives its rows once."""
    return table.join(keys.select(*key_columns), key_columns, "left_semi")


def stamp(df: DataFrame, column: str = "updated_at", as_of=None) -> DataFrame:
    """Add the write time (one value for the whole write) as ``column``."""
    value = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(column, value)
