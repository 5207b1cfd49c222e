"""Jobs over exported text: ratings files, web logs, messages, recommender exports
and JSON row exports.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame;
jobs that write take their output folders, defaulting to a new folder under
the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickwise.functions.formats import counts_line
from flickwise.operators import counters, enrich, funnel, recommend
from flickwise.session import materialize, run_dir
from flickwise.sinks import serving, text
from flickwise.sources import exports, row_documents
from flickwise.sources import text as lines_src
from flickwise.sources.tables import read_table

DEFAULT_NEEDLE = "twist"
DEFAULT_NEEDLES = ("a", "b")


# --- ratings files --------------------------------------------------------

def ratings_dat_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean three-field rating rows from exported ratings lines.

    Writes the accepted rows as headerless 'user,movie,rating' files and the
    rejected lines, with file, line number and reason, as a rejects table.
    """
    return _clean_rating_lines(spark, read_table(spark, tables_dir, "rating_lines"), out_dir)


def ratings_files_clean(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The same cleaning applied to ratings files read from ``path`` (a file, folder or glob).

    Lines are numbered within each file, so rejects point at the file and line.
    """
    return _clean_rating_lines(spark, lines_src.numbered_lines(spark, path), out_dir)


def _clean_rating_lines(spark: SparkSession, lines: DataFrame, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "ratings_clean")
    accepted, rejects = lines_src.parse_rating_lines(lines)
    text.write_csv(accepted.select("user_id", "movie_id", "rating"), f"{out_dir}/ratings_csv")
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return accepted


def batch_popularity(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                     rejects_path: str | None = None) -> DataFrame:
    """Count accepted ratings lines per movie, add stored live totals, and publish.

    The combined table is created when missing and upserted by movie id with
    one ``updated_at`` for the whole run. The stored totals are only read, so
    a rerun gives the same counts.
    """
    base = run_dir(spark, "batch_popularity")
    table_path = table_path or f"{base}/combined_counts"
    rejects_path = rejects_path or f"{base}/rejects"
    accepted, rejects = lines_src.parse_rating_lines(read_table(spark, tables_dir, "rating_lines"))
    rejects.write.mode("errorifexists").parquet(rejects_path)
    counts = accepted.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    combined = serving.stamp(counters.batch_plus_realtime(
        counts, read_table(spark, tables_dir, "realtime_totals")))
    serving.ensure_table(spark, table_path, combined.schema)
    merged = serving.keyed_upsert(serving.read_current(spark, table_path, combined.schema),
                                  combined, ["movie_id"])
    serving.publish(merged, table_path, ensure=False)
    return serving.read_current(spark, table_path)


# --- web log --------------------------------------------------------------

def weblog_parse(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Named fields of the positional web log; short lines go to a rejects table."""
    return _parse_weblog(spark, read_table(spark, tables_dir, "weblog_lines"), rejects_path)


def weblog_files_parse(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """The same fields from web log files read from ``path`` (a file, folder or glob)."""
    lines = lines_src.numbered_lines(spark, path).withColumnRenamed("file_name", "log_file")
    return _parse_weblog(spark, lines, rejects_path)


def _parse_weblog(spark: SparkSession, lines: DataFrame, rejects_path: str | None) -> DataFrame:
    rejects_path = rejects_path or f"{run_dir(spark, 'weblog_parse')}/rejects"
    parsed, rejects = lines_src.parse_weblog(lines)
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return parsed


def weblog_field_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted log lines per event name (field 12), written as '(key,count)' text lines."""
    out_dir = out_dir or run_dir(spark, "weblog_field_counts")
    parsed, rejects = lines_src.parse_weblog(read_table(spark, tables_dir, "weblog_lines"))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    counts = materialize(lines_src.weblog_event_counts(parsed))
    text.write_lines(counts.select(counts_line(F.col("key"), F.col("line_count")).alias("line")),
                     f"{out_dir}/counts")
    return counts


def weblog_title_funnel(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Per movie, the web visitors who viewed its page, then played it, then rated it."""
    return _title_funnel(weblog_parse(spark, tables_dir, rejects_path), read_table(spark, tables_dir, "movies"))


def weblog_files_title_funnel(spark: SparkSession, path: str, movies: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """The same from web log files read from ``path`` (a file, folder or glob)."""
    return _title_funnel(weblog_files_parse(spark, path, rejects_path), movies)


def _title_funnel(parsed: DataFrame, movies: DataFrame) -> DataFrame:
    return funnel.title_funnel(materialize(funnel.step_events(parsed)), movies)


# --- messages -------------------------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_src.decoded_messages(read_table(spark, tables_dir, "topic_messages"))


def filter_contains(spark: SparkSession, tables_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Message lines holding ``needle``; repeated rows are kept each time."""
    return (lines_src.filter_contains(_messages(spark, tables_dir), needle)
            .select("topic", "partition", "offset", "value"))


def substring_line_counts(spark: SparkSession, tables_dir: str,
                          needles: tuple[str, ...] = DEFAULT_NEEDLES) -> DataFrame:
    """Message lines holding each needle, in one pass."""
    return lines_src.substring_line_counts(_messages(spark, tables_dir), list(needles))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated tokens of each distinct message, with positions."""
    messages = lines_src.distinct_positions(read_table(spark, tables_dir, "topic_messages"))
    return lines_src.tokenize(lines_src.decoded_messages(messages), ["topic", "partition", "offset"])


# --- recommender exports --------------------------------------------------

def _export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def _export_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return lines_src.numbered_lines(spark, path).withColumn("export_kind", F.lit(kind))


def recommendations_import(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                           rejects_path: str | None = None) -> DataFrame:
    """Flatten exported recommendation lists to one row per recommended movie.

    Malformed lines go to a rejects table; one list per user (its greatest
    file and line) is loaded into a user recommendations serving table.
    """
    return _import_recommendations(spark, _export_lines(spark, tables_dir), table_path, rejects_path)


def recommendations_files_import(spark: SparkSession, path: str, table_path: str | None = None,
                                 rejects_path: str | None = None) -> DataFrame:
    """The same import from the text files of an export folder at ``path``."""
    return _import_recommendations(spark, _export_files(spark, path, "user_lists"), table_path, rejects_path)


def _import_recommendations(spark: SparkSession, lines: DataFrame, table_path: str | None,
                            rejects_path: str | None) -> DataFrame:
    base = run_dir(spark, "recommendations_import")
    table_path = table_path or f"{base}/user_recommendations"
    rejects_path = rejects_path or f"{base}/rejects"
    elements, rejects = exports.parse_user_lists(lines)
    rejects.write.mode("errorifexists").parquet(rejects_path)
    serving.publish(exports.latest_user_lists(lines, elements), table_path)
    return elements


def similarity_import(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                      symmetric: bool = False) -> DataFrame:
    """Group exported similar-item pairs into ranked neighbour lists per movie.

    Malformed lines are set aside; the ranked lists are loaded into a similar
    items serving table, one row per movie.
    """
    return _import_similarity(spark, _export_lines(spark, tables_dir), table_path, symmetric)


def similarity_files_import(spark: SparkSession, path: str, table_path: str | None = None,
                            symmetric: bool = False) -> DataFrame:
    """The same import from the text files of an export folder at ``path``."""
    return _import_similarity(spark, _export_files(spark, path, "item_pairs"), table_path, symmetric)


def _import_similarity(spark: SparkSession, lines: DataFrame, table_path: str | None, symmetric: bool) -> DataFrame:
    base = run_dir(spark, "similarity_import")
    table_path = table_path or f"{base}/similar_items"
    pairs, rejects = exports.parse_item_pairs(lines)
    rejects.write.mode("errorifexists").parquet(f"{base}/rejects")
    ranked = materialize(exports.rank_pairs(pairs, symmetric=symmetric))
    packed = recommend.pack_ranked(ranked, "movie_id", "neighbours", "similar_movie_id", "similarity")
    serving.publish(packed, table_path)
    return ranked.select("movie_id", "similar_movie_id", "similarity", "rank")


def similarity_import_symmetric(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Import pairs written once per pair, restoring both directions before ranking."""
    return similarity_import(spark, tables_dir, table_path, symmetric=True)


def exports_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish an external recommender's exports as lists with titles, one table for users and one for movies."""
    return _publish_exports(spark, _export_lines(spark, tables_dir), read_table(spark, tables_dir, "movies"), root)


def export_files_publish(spark: SparkSession, users_path: str, pairs_path: str, movies: DataFrame,
                         root: str | None = None) -> DataFrame:
    """The same from the text files of two export folders."""
    lines = _export_files(spark, users_path, "user_lists").unionByName(_export_files(spark, pairs_path, "item_pairs"))
    return _publish_exports(spark, lines, movies, root)


def _publish_exports(spark: SparkSession, lines: DataFrame, movies: DataFrame, root: str | None) -> DataFrame:
    """New lists replace those with the same key in ``<root>/user_lists`` and ``<root>/movie_lists``; others stay."""
    base = run_dir(spark, "exports_publish")
    root = root or base
    elements, bad_lists = exports.parse_user_lists(lines)
    pairs, bad_pairs = exports.parse_item_pairs(lines)
    bad_lists.unionByName(bad_pairs).write.mode("errorifexists").parquet(f"{base}/rejects")
    found = {"user": exports.titled_user_lists(lines, elements, movies),
             "movie": exports.titled_item_lists(exports.rank_pairs(pairs), movies)}
    published = None
    for kind, lists in found.items():
        path, lists = f"{root}/{kind}_lists", materialize(lists)
        serving.ensure_table(spark, path, lists.schema)
        serving.publish(serving.keyed_upsert(serving.read_current(spark, path, lists.schema), lists, ["list_key"]), path, ensure=False)
        rows = serving.read_current(spark, path, lists.schema).select(F.lit(kind).alias("list_kind"), "list_key", "entries")
        published = rows if published is None else published.unionByName(rows)
    return published


def explode_similar_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per neighbour tuple of exported neighbour bags."""
    return exports.explode_item_bags(_export_lines(spark, tables_dir))


def item_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported list elements resolved to catalog title and genres, keeping order."""
    elements, _ = exports.parse_user_lists(_export_lines(spark, tables_dir))
    return enrich.item_details(elements, read_table(spark, tables_dir, "movies"))


# --- JSON row exports -----------------------------------------------------

def flatten_row_exports(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One decoded row per cell of the JSON row exports; invalid JSON is set aside."""
    rejects_path = rejects_path or f"{run_dir(spark, 'row_exports')}/rejects"
    parsed, rejects = row_documents.parse_documents(read_table(spark, tables_dir, "row_documents"))
    rejects.write.mode("errorifexists").parquet(rejects_path)
    return row_documents.flatten_cells(parsed)


def row_export_user_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' recommendation lists recovered from JSON row exports."""
    parsed, _ = row_documents.parse_documents(read_table(spark, tables_dir, "row_documents"))
    cells = (row_documents.flatten_cells(parsed)
             .filter((F.col("table_name") == "user_lists") & (F.col("family") == "d")
                     & (F.col("qualifier") == "recommendation") & F.col("value").isNotNull())
             .select("doc_id", "row_index", "cell_index", F.col("row_key").alias("user_id"),
                     exports.bracketed_inside(F.col("value")).alias("_inside"))
             .filter(F.col("_inside").isNotNull()))
    return exports.explode_list(cells, ["doc_id", "row_index", "cell_index", "user_id"], "_inside")


# Reference SQL (DuckDB) over tables registered as views under their names.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
_DECIMAL_RE = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
_INT_RE = "'[+-]?[0-9]+'"

RATINGS_DAT_CLEAN_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, list_transform(regexp_split_to_array(line, '[:,]+'), lambda x: trim(x, {_WS})) AS p
  FROM rating_lines)
SELECT file_name, line_no, p[1] AS user_id, p[2] AS movie_id, CAST(p[3] AS DOUBLE) AS rating
FROM s
WHERE len(p) >= 3 AND p[1] <> '' AND p[2] <> '' AND regexp_full_match(p[3], {_DECIMAL_RE})
"""

BATCH_POPULARITY_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS batch_count FROM ({RATINGS_DAT_CLEAN_SQL}) a GROUP BY movie_id)
SELECT c.movie_id, c.batch_count, COALESCE(t.rating_count, 0) AS realtime_count,
       c.batch_count + COALESCE(t.rating_count, 0) AS rating_count
FROM c LEFT JOIN realtime_totals t ON t.movie_id = c.movie_id
"""

_FIELDS_SQL = """
list_transform(regexp_extract_all(line, '(?:^|\\t)("(?:[^"]|"")*"|[^\\t]*)', 1),
  lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END)
"""

WEBLOG_PARSE_SQL = f"""
SELECT log_file, line_no, {", ".join(f"f[{i + 1}] AS c{i}" for i in range(13))},
       f[14:] AS extra
FROM (SELECT log_file, line_no, {_FIELDS_SQL} AS f FROM weblog_lines) s
WHERE len(f) >= 13
"""

WEBLOG_FIELD_COUNT_SQL = f"""
SELECT c12 AS key, count(*) AS line_count FROM ({WEBLOG_PARSE_SQL}) w GROUP BY c12
"""

FILTER_CONTAINS_SQL = """
SELECT topic, "partition", "offset", decode(value) AS value FROM topic_messages
WHERE contains(decode(value), 'twist')
"""

SUBSTRING_LINE_COUNTS_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(decode(value), 'a')) AS line_count FROM topic_messages
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(decode(value), 'b')) FROM topic_messages
"""

TOKENIZE_LINES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM topic_messages),
t AS (
  SELECT topic, "partition", "offset",
         CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(v, ' '), ' ') END AS toks
  FROM m)
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS position, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
"""

RECOMMENDATIONS_IMPORT_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, trim(split_part(line, chr(9), 1), {_WS}) AS user_id,
         trim(substr(line, strpos(line, chr(9)) + 1), {_WS}) AS body
  FROM export_lines WHERE export_kind = 'user_lists' AND strpos(line, chr(9)) > 0),
ok AS (
  SELECT file_name, line_no, user_id, body[2:length(body) - 1] AS inside FROM l
  WHERE length(body) >= 2 AND starts_with(body, '[') AND ends_with(body, ']')),
el AS (
  SELECT file_name, line_no, user_id, string_split(inside, ',') AS parts FROM ok
  WHERE trim(inside, {_WS}) <> ''),
x AS (
  SELECT file_name, line_no, user_id, i AS position, trim(parts[i], {_WS}) AS e
  FROM el, range(1, len(parts) + 1) r(i))
SELECT file_name, line_no, CAST(position AS INTEGER) AS position, user_id,
       trim(split_part(e, ':', 1), {_WS}) AS movie_id,
       CASE WHEN strpos(e, ':') > 0 AND regexp_full_match(trim(substr(e, strpos(e, ':') + 1), {_WS}), {_DECIMAL_RE})
            THEN CAST(trim(substr(e, strpos(e, ':') + 1), {_WS}) AS DOUBLE) END AS score
FROM x
"""

_PAIRS_SQL = f"""
SELECT f[1] AS movie_id, f[2] AS similar_movie_id, CAST(f[3] AS DOUBLE) AS similarity
FROM (SELECT list_transform(string_split(line, chr(9)), lambda x: trim(x, {_WS})) AS f
      FROM export_lines WHERE export_kind = 'item_pairs') s
WHERE len(f) = 3 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], {_DECIMAL_RE})
"""


def _ranked_pairs_sql(source: str) -> str:
    return f"""
SELECT movie_id, similar_movie_id, similarity,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC,
            TRY_CAST(similar_movie_id AS DECIMAL(38, 0)) ASC NULLS LAST, similar_movie_id ASC) AS INTEGER) AS rank
FROM (SELECT movie_id, similar_movie_id, max(similarity) AS similarity FROM ({source}) p GROUP BY 1, 2) c
"""


SIMILARITY_IMPORT_SQL = _ranked_pairs_sql(_PAIRS_SQL)

SIMILARITY_IMPORT_SYMMETRIC_SQL = _ranked_pairs_sql(f"""
SELECT movie_id, similar_movie_id, similarity FROM ({_PAIRS_SQL}) a WHERE movie_id <> similar_movie_id
UNION ALL
SELECT similar_movie_id, movie_id, similarity FROM ({_PAIRS_SQL}) b WHERE movie_id <> similar_movie_id
""")

EXPLODE_SIMILAR_BAGS_SQL = f"""
WITH b AS (
  SELECT file_name, line_no, trim(split_part(line, chr(9), 1), {_WS}) AS movie_id,
         regexp_extract_all(substr(line, strpos(line, chr(9)) + 1), '\\(([^()]*)\\)', 1) AS tuples
  FROM export_lines WHERE export_kind = 'item_bags' AND strpos(line, chr(9)) > 0),
x AS (SELECT file_name, line_no, movie_id, i AS position, string_split(tuples[i], ',') AS parts
      FROM b, range(1, len(tuples) + 1) r(i))
SELECT file_name, line_no, CAST(position AS INTEGER) AS position, movie_id,
       trim(parts[2], {_WS}) AS similar_movie_id,
       CASE WHEN regexp_full_match(trim(parts[3], {_WS}), {_INT_RE}) THEN CAST(trim(parts[3], {_WS}) AS BIGINT) END
         AS count
FROM x
"""

ITEM_DETAILS_SQL = f"""
SELECT r.file_name, r.line_no, r.position, r.movie_id, m.title, m.genres,
       CASE WHEN m.title IS NOT NULL AND m.genres IS NOT NULL THEN m.title || chr(9) || m.genres END AS details
FROM ({RECOMMENDATIONS_IMPORT_SQL}) r LEFT JOIN movies m ON CAST(m.movie_id AS VARCHAR) = r.movie_id
"""

_DOC_TYPE = """'{"Row":[{"key":"VARCHAR","Cell":[{"column":"VARCHAR","timestamp":"BIGINT","$":"VARCHAR"}]}]}'"""

FLATTEN_ROW_EXPORTS_SQL = f"""
WITH d AS (
  SELECT doc_id, table_name, from_json(body, {_DOC_TYPE}) AS doc
  FROM row_documents WHERE json_valid(body)),
r AS (SELECT doc_id, table_name, i AS row_index, doc."Row"[i] AS rw
      FROM d, range(1, len(doc."Row") + 1) t(i) WHERE doc."Row" IS NOT NULL),
c AS (SELECT doc_id, table_name, row_index, j AS cell_index, rw."key" AS k, rw."Cell"[j] AS cell
      FROM r, range(1, len(rw."Cell") + 1) t(j) WHERE rw."Cell" IS NOT NULL),
x AS (SELECT doc_id, table_name, row_index, cell_index,
             TRY(decode(TRY(from_base64(k)))) AS row_key,
             TRY(decode(TRY(from_base64(cell."column")))) AS col,
             cell."timestamp" AS cell_timestamp,
             TRY(decode(TRY(from_base64(cell."$")))) AS value
      FROM c)
SELECT doc_id, table_name, CAST(row_index AS INTEGER) AS row_index, CAST(cell_index AS INTEGER) AS cell_index,
       row_key, split_part(col, ':', 1) AS family,
       CASE WHEN strpos(col, ':') > 0 THEN substr(col, strpos(col, ':') + 1) END AS qualifier,
       cell_timestamp, value
FROM x
"""

ROW_EXPORT_USER_LISTS_SQL = f"""
WITH c AS (
  SELECT doc_id, row_index, cell_index, row_key AS user_id, trim(value, {_WS}) AS body
  FROM ({FLATTEN_ROW_EXPORTS_SQL}) f
  WHERE table_name = 'user_lists' AND family = 'd' AND qualifier = 'recommendation' AND value IS NOT NULL),
ok AS (SELECT doc_id, row_index, cell_index, user_id, body[2:length(body) - 1] AS inside FROM c
       WHERE length(body) >= 2 AND starts_with(body, '[') AND ends_with(body, ']')),
el AS (SELECT *, string_split(inside, ',') AS parts FROM ok WHERE trim(inside, {_WS}) <> ''),
x AS (SELECT doc_id, row_index, cell_index, user_id, i AS position, trim(parts[i], {_WS}) AS e
      FROM el, range(1, len(parts) + 1) r(i))
SELECT doc_id, row_index, cell_index, CAST(position AS INTEGER) AS position, user_id,
       trim(split_part(e, ':', 1), {_WS}) AS movie_id,
       CASE WHEN strpos(e, ':') > 0 AND regexp_full_match(trim(substr(e, strpos(e, ':') + 1), {_WS}), {_DECIMAL_RE})
            THEN CAST(trim(substr(e, strpos(e, ':') + 1), {_WS}) AS DOUBLE) END AS score
FROM x
"""

_FIRST_STEP = "SELECT visitor, movie_id, min(happened) AS since FROM steps WHERE step = 'page_view' GROUP BY visitor, movie_id"
_NEXT_STEP = """
SELECT s.visitor, s.movie_id, min(s.happened) AS since FROM steps s JOIN {before} b ON b.visitor = s.visitor AND b.movie_id = s.movie_id
WHERE s.step = '{step}' AND s.happened >= b.since GROUP BY s.visitor, s.movie_id"""
WEBLOG_TITLE_FUNNEL_SQL = f"""
WITH steps AS (
  SELECT c1 AS visitor, c10 AS movie_id, lower(trim(c12, ' ' || chr(9) || chr(13) || chr(10))) AS step,
         TRY_STRPTIME(c2, '%Y-%m-%d %H:%M:%S') AS happened
  FROM ({WEBLOG_PARSE_SQL}) w WHERE c1 <> '' AND c10 NOT IN ('', '-') AND regexp_full_match(c2, '.{{19}}')),
viewed AS ({_FIRST_STEP}),
played AS ({_NEXT_STEP.format(before="viewed", step="play_start")}),
rated AS ({_NEXT_STEP.format(before="played", step="rate")})
SELECT v.movie_id, any_value(m.title) AS title, count(*) AS viewers, count(p.visitor) AS players, count(r.visitor) AS raters
FROM viewed v LEFT JOIN played p USING (visitor, movie_id) LEFT JOIN rated r USING (visitor, movie_id)
LEFT JOIN movies m ON CAST(m.movie_id AS VARCHAR) = v.movie_id
WHERE v.since IS NOT NULL GROUP BY v.movie_id
"""

EXPORTS_PUBLISH_SQL = f"""
WITH accepted AS (
  SELECT file_name, line_no, trim(split_part(line, chr(9), 1), ' ' || chr(9) || chr(13) || chr(10)) AS list_key,
         trim(substr(line, strpos(line, chr(9)) + 1), ' ' || chr(9) || chr(13) || chr(10)) AS body
  FROM export_lines WHERE export_kind = 'user_lists' AND strpos(line, chr(9)) > 0),
newest AS (SELECT * FROM accepted WHERE body LIKE '[%' AND body LIKE '%]' AND length(body) > 1
           QUALIFY row_number() OVER (PARTITION BY list_key ORDER BY file_name DESC, line_no DESC) = 1),
entries AS (
  SELECT 'user' AS list_kind, n.list_key, e.position, e.movie_id, e.score
  FROM newest n LEFT JOIN ({RECOMMENDATIONS_IMPORT_SQL}) e ON e.file_name = n.file_name AND e.line_no = n.line_no
  UNION ALL SELECT 'movie', movie_id, rank, similar_movie_id, similarity FROM ({SIMILARITY_IMPORT_SQL}) s)
SELECT list_kind, list_key,
       COALESCE(list({{'position': position, 'movie_id': e.movie_id, 'title': title, 'genres': genres, 'score': score}}
                     ORDER BY position) FILTER (position IS NOT NULL), []) AS entries
FROM entries e LEFT JOIN movies m ON CAST(m.movie_id AS VARCHAR) = e.movie_id GROUP BY list_kind, list_key
"""
