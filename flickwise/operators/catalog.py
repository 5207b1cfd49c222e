"""The movie catalog: change application and the wide-column cell view.

Catalog changes are applied set-wise: the last change of each movie is found
with one aggregation (greatest ``changed_at``, then ``update_id``), and the
new version is the old catalog minus changed movies plus upserted ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT, DELETE = "upsert", "delete"
FAMILY = "d"
CATALOG_QUALIFIERS = ("title", "genres")


def catalog_rows(movies: DataFrame) -> DataFrame:
    """The catalog keyed by movie id, text exactly as stored."""
    return movies.select("movie_id", "title", "genres")


def last_changes(updates: DataFrame) -> DataFrame:
    """Each movie's last upsert or delete; op compares without case."""
    op = F.lower(F.col("op"))
    latest = F.max(F.struct("changed_at", "update_id", op.alias("op"), "title", "genres"))
    return (updates.filter(op.isin(UPSERT, DELETE))
            .groupBy("movie_id").agg(latest.alias("_c"))
            .select("movie_id", "_c.op", "_c.title", "_c.genres", "_c.changed_at"))


def apply_catalog_changes(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalog after its changes: deletes remove, upserts replace or insert.

    Movies without changes keep their values with a null ``changed_at``.
    Applying the same changes again gives the same catalog.
    """
    changes = last_changes(updates)
    kept = (catalog_rows(movies).join(changes.select("movie_id"), "movie_id", "left_anti")
            .withColumn("changed_at", F.lit(None).cast("timestamp")))
    upserted = changes.filter(F.col("op") == UPSERT).select("movie_id", "title", "genres", "changed_at")
    return kept.unionByName(upserted)


def catalog_differences(delivered: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies that a delivered catalog adds, changes or removes, with their new and old text.

    Text compares exactly; a null differs from an empty text and equals a null.
    """
    new = delivered.select("movie_id", F.struct("title", "genres").alias("_new"))
    old = movies.select("movie_id", F.struct("title", "genres").alias("_old"))
    same = F.col("_new.title").eqNullSafe(F.col("_old.title")) & F.col("_new.genres").eqNullSafe(F.col("_old.genres"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~same, "changed"))
    return (new.join(old, "movie_id", "full").withColumn("change", change).filter(F.col("change").isNotNull())
            .select("movie_id", "change", "_new.title", "_new.genres", F.col("_old.title").alias("old_title"),
                    F.col("_old.genres").alias("old_genres")))


def cell_writes(df: DataFrame, row_key: str, family: str, names: Sequence[str],
                values: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Turn columns into (row_key, family, qualifier, value) cells.

    ``names`` are the qualifiers and ``values`` the columns written under them;
    they must match in number. Values are cast to text, nulls stay null.
    ``order`` columns are carried along to pick the winning write per cell.
    """
    if len(names) != len(values):
        raise ValueError(f"{len(names)} cell names but {len(values)} values")
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("qualifier"), F.col(v).cast("string").alias("value"))
        for n, v in zip(names, values)]))
    return df.select(F.col(row_key).cast("string").alias("row_key"), F.lit(family).alias("family"),
                     *order, cells.alias("_cell")).select(
        "row_key", "family", "_cell.qualifier", "_cell.value", *order)


def catalog_cells(movies: DataFrame) -> DataFrame:
    """Start cells of the wide-column catalog: title and genres per movie."""
    return cell_writes(movies, "movie_id", FAMILY, CATALOG_QUALIFIERS, CATALOG_QUALIFIERS)


def cell_upsert(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply cell writes: per cell the greatest (changed_at, update_id) wins.

    Cells never written keep their value; a null value is written as null.
    """
    key = ["row_key", "family", "qualifier"]
    winners = (writes.groupBy(*key)
               .agg(F.max(F.struct("changed_at", "update_id", "value")).alias("_w"))
               .select(*key, F.col("_w.value").alias("value")))
    kept = cells.join(winners.select(*key), key, "left_anti")
    return kept.unionByName(winners)


def catalog_cell_upsert(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Write each upsert's title and genres cells into the catalog's cells."""
    upserts = updates.filter(F.lower(F.col("op")) == UPSERT)
    writes = cell_writes(upserts, "movie_id", FAMILY, CATALOG_QUALIFIERS, CATALOG_QUALIFIERS,
                         order=("changed_at", "update_id"))
    return cell_upsert(catalog_cells(movies), writes)


def cell_lookup(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """The value of each requested (row_key, family, qualifier); null when absent."""
    key = ["row_key", "family", "qualifier"]
    return requests.join(cells.select(*key, "value"), key, "left")
