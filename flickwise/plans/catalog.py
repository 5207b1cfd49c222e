"""Catalog jobs and the combined publication of the serving tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
publishing jobs take their output folders, defaulting to a new folder under
the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickwise.operators import catalog, recommend
from flickwise.session import materialize, run_dir
from flickwise.sinks import serving
from flickwise.sources import catalog_files
from flickwise.sources.tables import MOVIES, read_table

SIMILAR_ITEMS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("neighbours", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()),
        T.StructField("similar_movie_id", T.LongType()),
        T.StructField("similarity", T.DoubleType())]))),
])
USER_RECOMMENDATIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("recommendations", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("score", T.DoubleType())]))),
])
REFRESHES_SCHEMA = T.StructType([T.StructField("published_at", T.TimestampType())])


def catalog_load(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load the catalog into a keyed serving table; a rerun publishes an equal version."""
    table_path = table_path or f"{run_dir(spark, 'catalog')}/table"
    serving.ensure_table(spark, table_path, MOVIES)
    serving.publish(catalog.catalog_rows(read_table(spark, tables_dir, "movies")), table_path, ensure=False)
    return serving.read_current(spark, table_path, MOVIES)


def catalog_files_load(spark: SparkSession, path: str, table_path: str | None = None,
                       rejects_path: str | None = None) -> DataFrame:
    """Load a catalog from headerless CSV files of movie id, title and genres into a serving table.

    Values may be quoted, with quotes inside them doubled, and then hold commas
    and line breaks. Records that cannot be read go to a rejects table.
    """
    base = run_dir(spark, "catalog")
    table_path = table_path or f"{base}/table"
    rows, rejects = catalog_files.read_catalog(spark, path)
    rejects.write.mode("errorifexists").parquet(rejects_path or f"{base}/rejects")
    serving.publish(rows, table_path)
    return serving.read_current(spark, table_path, MOVIES)


def catalog_files_refresh(spark: SparkSession, path: str, movies: DataFrame, table_path: str | None = None,
                          rejects_path: str | None = None) -> DataFrame:
    """Publish a full catalog delivered as CSV files, and report what it changes in ``movies``.

    One row per movie that was added, changed or removed, with its new and old text.
    """
    return catalog.catalog_differences(catalog_files_load(spark, path, table_path, rejects_path), movies)


def catalog_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply catalog changes and publish the new catalog version to its own folder.

    The input catalog is only read; the new version goes to ``table_path``, so
    the job never overwrites what it is reading.
    """
    table_path = table_path or f"{run_dir(spark, 'catalog_versions')}/table"
    updated = catalog.apply_catalog_changes(read_table(spark, tables_dir, "movies"),
                                            read_table(spark, tables_dir, "movie_updates"))
    serving.publish(updated, table_path)
    return serving.read_current(spark, table_path)


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog changes written as title and genres cells of a wide-column catalog."""
    return catalog.catalog_cell_upsert(read_table(spark, tables_dir, "movies"),
                                       read_table(spark, tables_dir, "movie_updates"))


def cell_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored title cell asked for by each catalog change, null when absent."""
    cells = catalog.catalog_cells(read_table(spark, tables_dir, "movies"))
    requests = read_table(spark, tables_dir, "movie_updates").select(
        "update_id", F.col("movie_id").cast("string").alias("row_key"),
        F.lit(catalog.FAMILY).alias("family"), F.lit("title").alias("qualifier"))
    return catalog.cell_lookup(requests, cells).select("update_id", "row_key", "family", "qualifier", "value")


def serving_tables_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create the serving tables if missing and publish catalog, similar items and
    recommendations as one refresh.

    All three tables get the same version id; the refresh becomes visible to
    ``read_refresh`` only when its marker is appended to ``<root>/refreshes``
    after all three are written. Returns one row per table with its version
    and row count.
    """
    root = root or run_dir(spark, "serving")
    paths = {name: f"{root}/{name}" for name in ("catalog", "similar_items", "user_recommendations")}
    schemas = {"catalog": MOVIES, "similar_items": SIMILAR_ITEMS_SCHEMA,
               "user_recommendations": USER_RECOMMENDATIONS_SCHEMA}
    for name, path in paths.items():
        serving.ensure_table(spark, path, schemas[name])
    serving.ensure_table(spark, f"{root}/refreshes", REFRESHES_SCHEMA)

    movies = read_table(spark, tables_dir, "movies")
    prefs = materialize(recommend.rating_preferences(read_table(spark, tables_dir, "movie_ratings")))
    scored = materialize(recommend.scored_pairs(materialize(recommend.cap_latest(prefs)), best=recommend.DEFAULT_SCORING_NEIGHBOURS))
    top5 = recommend.as_similarity(recommend.top_neighbours(scored, recommend.DEFAULT_TOP_NEIGHBOURS, directed=True))
    neighbours = materialize(recommend.top_neighbours(scored, recommend.DEFAULT_SCORING_NEIGHBOURS, directed=True))
    recs = recommend.top_recommendations(recommend.candidate_scores(prefs, neighbours, best=recommend.DEFAULT_RECOMMENDATIONS))

    version = serving.new_version()
    tables = {
        "catalog": catalog.catalog_rows(movies),
        "similar_items": recommend.pack_ranked(top5, "movie_id", "neighbours", "similar_movie_id", "similarity"),
        "user_recommendations": recommend.pack_ranked(recs, "user_id", "recommendations", "movie_id", "score"),
    }
    for name, df in tables.items():
        serving.publish(df, paths[name], version, ensure=False)
    serving.publish(spark.range(1).select(F.current_timestamp().alias("published_at")),
                    f"{root}/refreshes", version, ensure=False)

    counts = [read_refresh(spark, root, name, schemas[name])
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), F.lit(version).alias("version"), "row_count")
              for name in paths]
    summary = counts[0]
    for more in counts[1:]:
        summary = summary.unionByName(more)
    return summary


def read_refresh(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One serving table as of the newest complete refresh under ``root``."""
    marker = spark.read.schema(T.StructType(list(REFRESHES_SCHEMA.fields) + [
        T.StructField(serving.VERSION, T.StringType())])).parquet(f"{root}/refreshes")
    newest = marker.select(F.max(serving.VERSION)).scalar()
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(serving.VERSION, T.StringType())]))
    table = reader.parquet(f"{root}/{name}")
    return table.filter(F.col(serving.VERSION) == newest).drop(serving.VERSION)


# Reference SQL (DuckDB) over tables registered as views under their names.
CATALOG_LOAD_SQL = """
SELECT movie_id, title, genres FROM movies
"""

CATALOG_UPSERT_SQL = """
WITH last AS (
  SELECT movie_id, lower(op) AS op, title, genres, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM movie_updates WHERE lower(op) IN ('upsert', 'delete')) u
  WHERE rn = 1)
SELECT m.movie_id, m.title, m.genres, CAST(NULL AS TIMESTAMPTZ) AS changed_at
FROM movies m WHERE m.movie_id NOT IN (SELECT movie_id FROM last)
UNION ALL
SELECT movie_id, title, genres, changed_at FROM last WHERE op = 'upsert'
"""

_START_CELLS_SQL = """
SELECT CAST(movie_id AS VARCHAR) AS row_key, 'd' AS family, 'title' AS qualifier, title AS value FROM movies
UNION ALL
SELECT CAST(movie_id AS VARCHAR), 'd', 'genres', genres FROM movies
"""

CELL_UPSERT_SQL = f"""
WITH writes AS (
  SELECT CAST(movie_id AS VARCHAR) AS row_key, 'd' AS family, 'title' AS qualifier, title AS value,
         changed_at, update_id FROM movie_updates WHERE lower(op) = 'upsert'
  UNION ALL
  SELECT CAST(movie_id AS VARCHAR), 'd', 'genres', genres, changed_at, update_id
  FROM movie_updates WHERE lower(op) = 'upsert'),
win AS (
  SELECT row_key, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY changed_at DESC, update_id DESC) AS rn FROM writes) w
  WHERE rn = 1)
SELECT s.* FROM ({_START_CELLS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.row_key = s.row_key AND win.family = s.family
                  AND win.qualifier = s.qualifier)
UNION ALL
SELECT * FROM win
"""

CELL_LOOKUP_SQL = f"""
SELECT u.update_id, CAST(u.movie_id AS VARCHAR) AS row_key, 'd' AS family, 'title' AS qualifier, s.value
FROM movie_updates u LEFT JOIN ({_START_CELLS_SQL}) s
  ON s.row_key = CAST(u.movie_id AS VARCHAR) AND s.family = 'd' AND s.qualifier = 'title'
"""
