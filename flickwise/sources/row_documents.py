"""JSON row exports of a wide-column store, flattened to one decoded row per cell.

A document is ``{"Row":[{"key":b64,"Cell":[{"column":b64,"timestamp":n,"$":b64}]}]}``.
Every row and every cell is kept (not only the first); keys, column names and
values are base64 of UTF-8 text and decode to null when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickwise.functions.text import utf8_text

CELL = T.StructType([
    T.StructField("column", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("$", T.StringType()),
])
ROW = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("Cell", T.ArrayType(CELL)),
])
DOCUMENT = T.StructType([T.StructField("Row", T.ArrayType(ROW))])


def decode_b64_text(col):
    """Base64 text decoded to UTF-8; null when absent, not base64 or not UTF-8."""
    return utf8_text(F.try_to_binary(col, F.lit("base64")))


# Only what the JSON standard allows.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text):
    """True if a text is exactly one valid JSON value.

    The parser stops at the end of the first value, whatever follows. So the text is
    read once as the only element of an array and once as the value of a field: what
    could end one of them early is an error in the other.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", STRICT)
    return F.coalesce((F.size(alone) == 1) & (field["value"].isNotNull() | (F.trim(text) == "null")), F.lit(False))


def parse_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (parsed, rejects); rejects are not valid JSON.

    Valid documents without rows, or of another form, are parsed and simply have none.
    """
    parsed = docs.withColumn("_doc", F.from_json("body", DOCUMENT, STRICT))
    valid = is_json(F.col("body"))
    rejects = parsed.filter(~valid).select("doc_id", "table_name", "fetched_at", "body",
                                           F.lit("invalid_json").alias("reason"))
    return parsed.filter(valid), rejects


def flatten_cells(parsed: DataFrame) -> DataFrame:
    """One row per cell with 1-based row and cell indexes and decoded text."""
    rows = parsed.select("doc_id", "table_name", F.posexplode("_doc.Row").alias("_ri", "_row"))
    cells = rows.select("doc_id", "table_name", "_ri", "_row.key",
                        F.posexplode("_row.Cell").alias("_ci", "_cell"))
    column = decode_b64_text(F.col("_cell.column"))
    has_colon = F.instr(column, ":") > 0
    return cells.select(
        "doc_id", "table_name",
        (F.col("_ri") + 1).cast("int").alias("row_index"),
        (F.col("_ci") + 1).cast("int").alias("cell_index"),
        decode_b64_text(F.col("key")).alias("row_key"),
        F.substring_index(column, ":", 1).alias("family"),
        F.when(has_colon, F.substr(column, F.instr(column, ":") + F.lit(1))).alias("qualifier"),
        F.col("_cell.timestamp").alias("cell_timestamp"),
        decode_b64_text(F.col("_cell.$")).alias("value"))
