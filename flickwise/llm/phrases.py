"""Frequent phrases of a corpus and how strongly their words belong together.

Each task indexes its shard of the texts by words, and the counts are summed over all
shards. A first pass counts neighbouring pairs of words by their hashes. A phrase can only
be frequent if all its pairs are, so the second pass cuts the texts at rare pairs and
indexes what is left. The index is a bidirectional FM-index: a phrase is an interval of the
sorted places in the text and one of the sorted places in the text read backwards,
and both intervals follow when a word is added on either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flickwise.llm.batches import by_size
from flickwise.llm.near_duplicates import GOLDEN, mix
from flickwise.llm.tables import stored
from flickwise.session import run_dir

# Words indexed at a time.
SHARD_WORDS = 2_000_000
# Bits of the filter that tells tasks which words and pairs may be frequent (16 MB). Where
# frequent ones are so many that it fills up, more rare phrases are counted; results stay the same.
FILTER_BITS, SEGMENT_BITS = 27, 20
BREAK = "."  # ends pieces, so it is never part of a word


def tokens(texts: pa.Array) -> pa.Array:
    """Words of all texts in a row, in lower case, with a break before and after each piece."""
    cut = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n\v\f\r]", " . ")
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(".", cut, ".", " ")).flatten()


class Shard:
    """A run of texts of one language: its different words, and the text as their numbers; 0 is a break."""

    def __init__(self, lang: str, parts: list[pa.Array]):
        coded = pa.chunked_array([pa.array([BREAK]), *parts]).dictionary_encode().unify_dictionaries().combine_chunks()
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        self.words, self.ids = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
        seed = xxhash.xxh3_64_intdigest(lang) & 0xFFFFFFFF
        self.hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in self.words.to_pylist()), np.uint64, len(self.words))

    def pair_hashes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix(self.hashes[left] * GOLDEN + self.hashes[right])


def shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[str, Shard]]:
    """Collect the texts of a task by language until they have ``limit`` words, then index them."""
    held: dict[str, list[pa.Array]] = {}
    n = 0
    for batch in by_size(batches, "text"):
        langs = batch["lang"].dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            held.setdefault(lang, []).append(tokens(batch["text"].filter(pc.equal(langs.indices, k))))
            n += len(held[lang][-1])
        if n >= limit:
            yield from ((lang, Shard(lang, parts)) for lang, parts in held.items())
            held, n = {}, 0
    yield from ((lang, Shard(lang, parts)) for lang, parts in held.items())


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of a text, ordered by the first ``depth`` words or more from there on."""
    rank, size, order = text.astype(np.int64), 1, None
    while order is None or size < depth:
        after = np.zeros_like(rank)
        after[:-size] = rank[size:]
        both = rank * (rank.max() + 1) + after
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.append(0, both[order][1:] != both[order][:-1]))
        size *= 2
    return order


class Index:
    """FM-index: the word before each place, in the places' order, and where the text from that word on stands."""

    def __init__(self, text: np.ndarray, depth: int):
        self.before = text[suffix_order(text, depth) - 1].astype(np.int64)
        self.step = np.empty(len(text), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(text))

    def extend(self, low: np.ndarray, size: np.ndarray, twin: np.ndarray) -> tuple[np.ndarray, ...]:
        """All phrases with one more word before them: the phrase extended, the word, and the new intervals.

        ``twin`` is where the phrases' intervals start in the index of the text read the other way.
        """
        start = np.cumsum(size) - size
        of = np.repeat(np.arange(len(low)), size)
        at = np.arange(len(of)) + (low - start)[of]
        width = self.before.max(initial=0) + 1
        found, first, n = np.unique(of * width + self.before[at], return_index=True, return_counts=True)
        of, word = np.divmod(found, width)
        smaller = np.cumsum(n) - n - start[of]  # places of the phrase that have a smaller word there
        real = word > 0
        return tuple(x[real] for x in (of, word, self.step[at[first]], n, twin[of] + smaller))


def phrases(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of 2 to ``longest`` words between breaks: rows of words, and how often each occurs."""
    if not len(text):
        return
    back, ahead = Index(text, longest), Index(text[::-1], longest)
    n = np.bincount(text)
    words = np.flatnonzero(n)[1:] if n[0] else np.flatnonzero(n)
    low = (np.cumsum(n) - n)[words]
    found, size, twin = words[:, None], n[words], low
    for length in range(2, longest + 1):
        if length % 2:
            of, word, low, size, twin = back.extend(low, size, twin)
            found = np.column_stack([word, found[of]])
        else:
            of, word, twin, size, low = ahead.extend(twin, size, low)
            found = np.column_stack([found[of], word])
        yield found, size


def sliced(rows: pa.RecordBatch, size: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Hand rows over in parts, so that Spark need not hold them all at once."""
    for k in range(0, len(rows), size):
        yield rows.slice(k, size)


def hashed_counts(documents: DataFrame, limit: int) -> DataFrame:
    """``(key, n)``: how often words and pairs of neighbours occur, by hash, a row for each shard."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in shards(batches, limit):
            ids = shard.ids.astype(np.int64)
            n = np.bincount(ids)[1:]
            yield from sliced(pa.record_batch([pa.array(shard.hashes[1:].view(np.int64)), pa.array(n)], names=["key", "n"]))
            pairs = (ids[:-1] * len(shard.words) + ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)]
            pairs, n = np.unique(pairs, return_counts=True)
            key = shard.pair_hashes(*np.divmod(pairs, len(shard.words)))
            yield from sliced(pa.record_batch([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"]))

    return documents.mapInArrow(rows, "key long, n long")


def frequent_filter(counts: DataFrame, least: int) -> np.ndarray:
    """A bit for each hash that occurs often enough; of fixed size, so other hashes may share a bit."""
    bit = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    often = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    often = often.select(F.shiftright(bit, SEGMENT_BITS).alias("segment"), bit.bitwiseAND((1 << SEGMENT_BITS) - 1).alias("bit"))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        bits[rows["bit"].to_numpy()] = True
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bits = np.zeros((1 << FILTER_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for row in often.distinct().groupBy("segment").applyInArrow(pack, "segment long, bits binary").collect():
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def may_be_frequent(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def phrase_counts(documents: DataFrame, longest: int = 5, least: int = 100, limit: int = SHARD_WORDS) -> DataFrame:
    """``(lang, phrase, n)``: phrases of up to ``longest`` words that occur ``least`` times or more.

    The phrase '' has the number of all words. ``documents`` has ``lang`` and ``text`` without nulls.
    """
    folder = run_dir(documents.sparkSession, "phrases")
    documents = documents.select("lang", "text")
    bits = documents.sparkSession.sparkContext.broadcast(frequent_filter(hashed_counts(documents, limit), least))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:

        def table(phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array([lang] * len(n), pa.string()), phrase, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

        for lang, shard in shards(batches, limit):
            ids = shard.ids
            n = np.bincount(ids, minlength=len(shard.words))
            yield table(pa.array([""]), n[1:].sum(keepdims=True))
            often = np.flatnonzero(may_be_frequent(bits.value, shard.hashes))
            often = often[often > 0]
            yield table(shard.words.take(pa.array(often)), n[often])
            tied = (ids[:-1] > 0) & (ids[1:] > 0)
            tied[tied] = may_be_frequent(bits.value, shard.pair_hashes(ids[:-1][tied], ids[1:][tied]))
            last, first = np.append(tied, False), np.append(False, tied)  # has a partner after, before it
            inside = last | first
            text = np.zeros(2 * inside.sum() + 1, ids.dtype)  # a break may follow each word
            text[1::2] = ids[inside]
            goes_on = np.zeros(len(text), bool)
            goes_on[2::2] = last[inside]
            for found, n in phrases(text[~goes_on], longest):
                for k in range(0, len(n), 100_000):
                    words = [shard.words.take(pa.array(column)) for column in found[k:k + 100_000].T]
                    yield table(pc.binary_join_element_wise(*words, " "), n[k:k + 100_000])

    counted = documents.mapInArrow(rows, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where((F.col("n") >= least) | (F.col("phrase") == "")), folder, "counts")


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, limit: int = SHARD_WORDS) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Texts end pieces at ``. , ; : ! ?`` and line breaks; words are what spaces and tabs
    separate, with A-Z in lower case. A phrase occurs ``a`` times. Cut after some word, its
    parts occur ``l`` and ``r`` times, and with ``n`` words in all the cut scores
    ``floor(1000 * a * n / (l * r))``; the lowest-scoring cut counts, the first of equal ones.
    Phrases that only occur inside one longer phrase are left out. Null texts are empty,
    documents without a language are those of ``und``; an empty table gives no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = phrase_counts(texts, longest, least, limit)
    known = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    long_ = known.where(F.size("words") > 1)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    size = F.size("words")
    # Occurrences of the phrases one word longer, on either side: if one has as many, so has no other context.
    around = (long_.where(size > 2).select("lang", "n", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    free = long_.join(around, ["lang", "phrase"], "left").where("longer is null or longer < n")
    cuts = free.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size).alias("tail"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
            .join(counts.where("phrase = ''").select("lang", F.col("n").alias("n")), "lang"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    cuts = cuts.withColumns({"over": wide["a"] * wide["n"] * 1000, "under": wide["l"] * wide["r"]})
    best = (cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase")
            .agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
