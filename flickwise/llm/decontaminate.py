"""Benchmark items inside documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units after numbers, and capitalised words
within a sentence turn into typed slots. Windows of template words are hashed
and joined to those of the benchmark. Matches along one alignment count only if
the slots agree, that is, each value of the item always stands for one value in
the document: "5 apples and 5 pears" may have become "7 apples and 7 pears", but
not "7 apples and 9 pears".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flickwise.session import materialize

WINDOW, MIN_SHARE = 5, 0.8
# So many distinct window hashes (about 60 MB) are sent to every executor; with more, windows are joined by a shuffle.
BROADCAST_HASHES = 1_000_000
# First character of a slot word, from a range that texts don't use.
NUMBER, UNIT, NAME = "", "", ""
UNITS = ("km m cm mm mi miles mile ft feet inches inch kg g mg lb lbs pounds oz l ml litres liters gallons h hours hour "
         "min minutes minute s seconds days day weeks week months years percent dollars euros cents degrees mph kmh").split()
# Control characters, spaces, and ASCII, general and CJK punctuation; plain ranges are quicker than letter classes.
SEPARATORS = r"[\x00-/:-@\[-`{-¿\u2000-\u206F\u3000-\u303F]+"
# Thai to Burmese, Khmer, kana and Chinese characters: written without spaces, so each one is a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
# Words of a window that must not be slots; with fewer, it says too little.
MIN_LITERALS = 2


def template_words(text: Column) -> Column:
    """Words of a text in order; slot words begin with their type's character and keep their value."""
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    text = F.coalesce(text, F.lit(""))
    numbers = F.regexp_replace(F.regexp_replace(text, r"(\d)[.,](?=\d)", "$1"),
                               rf"(\d+)(?:\x20?({units})(?![\p{{L}}\d]))?", f" {NUMBER}$1 {UNIT}$2 ")
    text = F.when(text.rlike(r"\d"), numbers).otherwise(text)
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\d,;] \p{Lu})\p{Ll}+", f"{NAME}$0")
    words = F.split(F.lower(text), SEPARATORS)
    return F.array_remove(F.array_remove(words, ""), UNIT)  # a number without a unit leaves the bare sign


def is_slot(word: Column) -> Column:
    return word.between(F.lit(NUMBER), F.lit(NAME + "￿"))


def _windows(texts: DataFrame, key: str, text: str, sizes: list[int]) -> DataFrame:
    """One row per window of each size: ``(key, words, at, size, hash)``, ``at`` counted from 0.

    Where no window of a size begins, the hash is null. Written so that each
    step runs once per text: columns used twice are not merged into the step
    above, and an outer explode gets no filter below it. Windows are hashed
    after the explode, where the expression is compiled.
    """
    words = texts.select(F.col(key), template_words(F.col(text)).alias("words"))
    hashed = words.select(key, "words", F.transform("words", lambda w: F.xxhash64(
        F.when(is_slot(w), F.substring(w, 1, 1)).otherwise(w))).alias("hashes"))
    last = F.size("hashes") - min(sizes)
    starts = hashed.select("*", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    own = [(F.lit(size).alias("size"),
            F.when(F.col("at") + size <= F.size("words"),
                   F.xxhash64(*[F.get("hashes", F.col("at") + k) for k in range(size)])).alias("hash")) for size in sizes]
    if len(own) == 1:
        return starts.select(key, "words", "at", *own[0])
    return starts.select(key, "words", "at", F.inline(F.array(*[F.struct(*window) for window in own])))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Windows of the benchmark's items with at least two literal words, and how many each item has.

    An item shorter than a window has one window of its own length.
    """
    own = F.slice("words", F.col("at") + 1, F.col("size"))
    windows = (_windows(benchmark.where(F.col(item).isNotNull()), item, text, [*range(MIN_LITERALS, WINDOW + 1)])
               .where(F.col("hash").isNotNull() & (F.col("size") == F.least(F.lit(WINDOW), F.size("words"))))
               .select(F.col(item).alias("item_id"), F.col("at").alias("item_at"), "size", "hash", own.alias("item_words"))
               .where(F.size(F.filter("item_words", lambda w: ~is_slot(w))) >= MIN_LITERALS))
    sizes = windows.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))
    return windows.join(sizes, "item_id")


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of document and benchmark item: ``(key, item_id, share)``.

    ``share`` is the part of the item's windows that the document holds with
    agreeing slots; pairs from ``min_share`` on are returned, each once. Items
    of fewer than five words are searched as a whole. Those without windows of
    at least two literal words are too general to search for. Null texts and null keys match nothing, and
    rows with equal keys count as one document.
    """
    index = materialize(benchmark_windows(benchmark))
    sizes = [row["size"] for row in index.select("size").distinct().collect()]
    hashes = index.select("hash").distinct()
    windows = _windows(documents.where(F.col(key).isNotNull()), key, text, sorted(sizes) or [WINDOW])
    if hashes.count() <= BROADCAST_HASHES:
        windows = windows.join(F.broadcast(hashes), "hash")
    # A window takes along its own slots, not the words of its whole text.
    own = F.filter(F.slice("words", F.col("at") + 1, F.col("size")), is_slot)
    found = (windows.where(F.col("hash").isNotNull()).select(key, "at", "hash", own.alias("own")).join(index, "hash")
             .select(key, "item_id", "n_windows", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
                     F.arrays_zip(F.filter("item_words", is_slot).alias("item"), "own").alias("slots")))
    aligned = (found.groupBy(key, "item_id", "n_windows", "shift")
               .agg(F.collect_set("item_at").alias("held"),
                    F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
               .where(F.size("slots") == F.size(F.array_distinct(F.col("slots.item")))))
    return (aligned.groupBy(key, "item_id", "n_windows")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("n_held"))
            .select(key, "item_id", (F.col("n_held") / F.col("n_windows")).alias("share"))
            .where(F.col("share") >= min_share))


def drop_leaked(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents that hold no benchmark item. Equal texts share one decision; null texts stay."""
    keyed = documents.withColumn("_content", F.md5(text))
    leaks = find_leaks(keyed, benchmark, "_content", text).select("_content").distinct()
    return keyed.join(leaks, "_content", "left_anti").select(*documents.columns)
