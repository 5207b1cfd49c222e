"""Plain text exports: one line per row, written by Spark's parallel text writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, line_column: str = "line") -> str:
    """Write ``line_column`` as text files in the new folder ``path``.

    Each task writes its own part file, so the export scales with the cluster;
    readers take the whole folder, not a single part file.
    """
    df.select(F.col(line_column).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write rows as headerless delimited text files in the new folder ``path``."""
    df.write.mode("errorifexists").option("header", "false").option("sep", sep).csv(path)
    return path
