"""Line-oriented text inputs: ratings files, the positional web log and messages.

Each parser keeps the line's file and line number, returns accepted rows and
a rejects table with a reason, and is made of built-in column expressions so
it runs inside whole-stage code generation on every partition of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickwise.functions.text import decimal_or_null, integer_or_null, split_spaces_keep_leading, trim_ws, utf8_text

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with the file each line came from."""
    return (spark.read.schema(LINE_SCHEMA).text(path)
            .withColumn("file_name", F.input_file_name()))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows (file_name, line_no, line), numbering lines from 1 within each file.

    Large files are split across tasks, so no task sees a whole file. A line's
    number is its position inside its split plus the lines of the same file's
    earlier splits. Within a task's partition a split's lines are read in
    order and ``monotonically_increasing_id`` counts them consecutively, so
    the position is the id minus the split's first id. The per-split table --
    first id, line count and lines before it -- has one row per split (about
    one per 128 MB of input), so it stays small and is joined back to the
    lines; only that table is aggregated and windowed per file.
    """
    raw = spark.read.schema(LINE_SCHEMA).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "_split").agg(F.min("_id").alias("_first"),
                                                    F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "_split", "_first",
                           F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return raw.join(splits, ["file_name", "_split"]).select(
        "file_name", (F.col("_id") - F.col("_first") + F.col("_before") + F.lit(1)).alias("line_no"), "line")


# --- ratings files --------------------------------------------------------

# Epoch seconds up to the end of the year 9999.
LAST_SECOND = 253402300799


def parse_rating_lines(lines: DataFrame, timed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split exported ratings lines into (ratings, rejects).

    A line is cut at every maximal run of ':' or ',' (so '7::::4::9' reads as
    user 7, movie 4, rating 9) and each piece is trimmed. Accepted: at least
    three pieces, non-empty user and movie, and a plain decimal rating; further
    pieces are ignored. Ids stay text exactly as written after trimming.

    With ``timed`` a line also needs a rating from 0.5 to 5.0 and, as its fourth
    piece, a whole number of epoch seconds from 1970 on, which gives ``rated_at``.
    """
    pieces = F.transform(F.split(F.col("line"), "[:,]+", -1), lambda p: trim_ws(p))
    staged = lines.withColumn("_p", pieces)
    user, movie, rating_text = (F.get(F.col("_p"), i) for i in range(3))
    rating = decimal_or_null(rating_text)
    reason = (F.when(F.size("_p") < 3, F.lit("too_few_fields"))
              .when((F.length(user) == 0) | (F.length(movie) == 0), F.lit("empty_id"))
              .when(rating.isNull(), F.lit("rating_not_a_number")))
    time = []
    if timed:
        epoch = integer_or_null(F.get(F.col("_p"), 3))
        reason = (reason.when(~rating.between(0.5, 5.0), F.lit("rating_out_of_range"))
                  .when(~F.coalesce(epoch.between(0, LAST_SECOND), F.lit(False)), F.lit("no_valid_time")))
        time = [F.timestamp_seconds(epoch).alias("rated_at")]
    staged = staged.withColumn("_reason", reason)
    accepted = staged.filter(F.col("_reason").isNull()).select(
        "file_name", "line_no", user.alias("user_id"), movie.alias("movie_id"), rating.alias("rating"), *time)
    rejects = staged.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return accepted, rejects


# --- positional tab-separated web log -------------------------------------

WEBLOG_FIELDS = 13

# One field of a tab-separated line with a tab put before it: a double-quoted run
# (which may hold tabs and doubled quotes) or plain text up to the next tab. The
# repeats never give back what they took, so long fields need no deep stack.
_FIELD_PATTERN = r'\t("[^"]*+(?:""[^"]*+)*+"|[^\t]*+)'


def split_tab_fields(line):
    """Fields of a tab-separated line with double-quote quoting, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD_PATTERN), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substr(f, F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def parse_weblog(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split web log lines into (named fields c0..c12 plus extra, rejects).

    Lines with fewer than 13 fields, empty lines included, are rejected.
    """
    staged = lines.withColumn("_f", split_tab_fields(F.col("line")))
    ok = F.size("_f") >= WEBLOG_FIELDS
    accepted = staged.filter(ok).select(
        "log_file", "line_no",
        *[F.get(F.col("_f"), i).alias(f"c{i}") for i in range(WEBLOG_FIELDS)],
        F.slice(F.col("_f"), WEBLOG_FIELDS + 1, F.size("_f")).alias("extra"))
    rejects = staged.filter(~ok).select("log_file", "line_no", "line",
                                        F.lit("fewer_than_13_fields").alias("reason"))
    return accepted, rejects


def weblog_event_counts(parsed: DataFrame, field: str = "c12") -> DataFrame:
    """Accepted log lines per value of one field, exactly as written."""
    return parsed.groupBy(F.col(field).alias("key")).agg(F.count(F.lit(1)).alias("line_count"))


# --- message values -------------------------------------------------------

def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded as UTF-8 text (null when not valid)."""
    return messages.select("topic", "partition", "offset",
                           utf8_text(F.col("key")).alias("key"),
                           utf8_text(F.col("value")).alias("value"))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One message per (topic, partition, offset); redelivered copies are identical."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def filter_contains(lines: DataFrame, needle: str, column: str = "value") -> DataFrame:
    """Rows whose text holds ``needle`` as a literal, case-sensitive substring."""
    return lines.filter(F.col(column).contains(F.lit(needle)))


def substring_line_counts(lines: DataFrame, needles: list[str], column: str = "value") -> DataFrame:
    """Lines holding each needle, all counted in one pass over the input."""
    counts = lines.agg(*[F.count_if(F.col(column).contains(F.lit(n))).alias(f"_n{i}")
                         for i, n in enumerate(needles)])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("needle"),
                                           F.col(f"_n{i}").cast("bigint").alias("line_count"))
                                  for i, n in enumerate(needles)]))
    return counts.select(stacked.alias("s")).select("s.needle", "s.line_count")


def tokenize(lines: DataFrame, keys: list[str], column: str = "value") -> DataFrame:
    """One row per space-separated token with its 1-based position.

    Leading and inner empty tokens are kept and trailing ones dropped; no case
    folding, and tabs and punctuation stay inside tokens.
    """
    return (lines.select(*keys, F.posexplode(split_spaces_keep_leading(F.col(column)))
                         .alias("_pos", "token"))
            .select(*keys, (F.col("_pos") + 1).cast("int").alias("position"), "token"))
