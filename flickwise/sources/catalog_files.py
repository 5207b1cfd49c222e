"""The movie catalog in headerless CSV files of movie id, title and genres.

Text comes back as it was written: quotes, commas, backslashes, line breaks and
surrounding spaces included. A null is an empty field, an empty text is ``""``. A
record can span lines, so each file is read by one task; deliver many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickwise.session import materialize
from flickwise.sources.tables import MOVIES

FORMAT = {"header": "false", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false"}
RECORD = "_record"
# What the parser puts in place of an empty field. The default, an empty text, could not be told from ``""``.
ABSENT = "\0absent\0"


def write_catalog(movies: DataFrame, path: str) -> str:
    """Write a catalog as CSV files in the new folder ``path``."""
    movies.select(*MOVIES.names).write.mode("errorifexists").options(**FORMAT).csv(path)
    return path


def read_catalog(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read all CSV files of ``path`` as (movies, rejects).

    Rejected are records with another number of fields, and those whose movie id
    is not a whole number; ``record`` has what was read. Of several records for one
    movie the one with the greatest title and genres counts.
    """
    schema = T.StructType([*MOVIES, T.StructField(RECORD, T.StringType())])
    rows = (spark.read.schema(schema).options(**FORMAT, multiLine="true", nullValue=ABSENT, columnNameOfCorruptRecord=RECORD)
            .csv(path).withColumn("file_name", F.col("_metadata.file_path")))
    rows = materialize(rows)
    readable = F.col(RECORD).isNull() & F.col("movie_id").isNotNull()
    rejects = rows.filter(~readable).select("file_name", F.coalesce(RECORD, F.concat_ws(",", F.lit(""), "title", "genres")).alias("record"))
    movies = rows.filter(readable).groupBy("movie_id").agg(F.max(F.struct("title", "genres")).alias("_m"))
    return movies.select("movie_id", "_m.title", "_m.genres"), rejects
