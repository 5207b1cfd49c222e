"""Secrets in texts: known token forms, and credential values that would be costly to guess.

Three fixed patterns find assignments, access keys and long hexadecimal runs.
Beyond them, every value that stands where a credential is given (``pwd: ...``,
``user:...@host``) is rated by how many guesses an informed attacker needs: the
cheapest way to build it from words, dates, repeats, keyboard walks and
brute-force spans. Values above a threshold are secrets; placeholders such as
``password: changeme`` are not. The words are a few that passwords are known for
and the most frequent ones of the texts themselves.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Kinds in the order in which spans with equal starts are listed.
BASE_KINDS = ("assign", "access", "hex")
GUESSED = "credential"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

# Places where a credential is given, beside those of ASSIGN: more names, any
# printable value, and the password part of a URL.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[ _-]?key)
                         ["']?\x20*[:=]\x20*(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"',;<>]+))
                         |://[^\s/:@]+:([^\s/@]+)@""", re.IGNORECASE | re.ASCII | re.VERBOSE)

# Log10 of guesses from which a value counts as a secret: out of reach of an
# attack with ten guesses a second for centuries.
MIN_GUESSES = 10.0
# Words people build passwords from, most common first; the rank is the number of guesses.
COMMON_WORDS = ("password pass admin welcome login user root test guest master secret letmein changeme default example "
                "dragon monkey football baseball sunshine princess shadow superman iloveyou hello love summer winter "
                "spring autumn company office server database mysql postgres oracle system manager access internet "
                "computer samsung google apple token none null true false your here insert placeholder redacted").split()
RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
# The texts' own words, most frequent first, follow those above; of so many, any two in a row stay below MIN_GUESSES.
CORPUS_WORDS, MIN_COUNT = 40_000, 5
SHORTEST_WORD, LONGEST_WORD, LONGEST_WALK, LONGEST_REPEAT = 3, 20, 26, 16
LEET = str.maketrans("01345@$7", "oleasast")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {a + b for row in KEY_ROWS for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}
YEAR, MONTH, DAY = "(?:19|20)\\d\\d", "(?:0[1-9]|1[0-2])", "(?:0[1-9]|[12]\\d|3[01])"
# Forms of dates, and how many dates each has.
DATES = ((re.compile(YEAR), 120), (re.compile(f"{YEAR}[-/.]?{MONTH}[-/.]?{DAY}"), 120 * 366),
         (re.compile(f"{DAY}[-/.]?{MONTH}[-/.]?{YEAR}"), 120 * 366))


def _char_guesses(char: str) -> float:
    return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def guess_cost(value: str, ranks: dict[str, int] = RANK) -> float:
    """Log10 of the guesses for a value: the cheapest split into spans an attacker would try.

    A dynamic program over end positions. Each span multiplies the guesses by
    its own and, as the attacker does not know the split, by two. Spans are
    the words of ``ranks`` (also with digits for letters, doubled for capitals),
    dates, keyboard walks, repeats of what stands before them, and single characters.
    """
    plain = value.lower()
    words = plain.translate(LEET)
    n, split = len(value), math.log10(2)
    best = [0.0] + [math.inf] * n
    dates: dict[int, list[tuple[int, int]]] = {}
    for start in range(n):
        for form, guesses in DATES:
            if found := form.match(value, start):
                dates.setdefault(found.end(), []).append((start, guesses))
    walk_start = 0
    for i in range(1, n + 1):
        best[i] = min(best[i], best[i - 1] + _char_guesses(value[i - 1]))
        if i >= 2 and plain[i - 2:i] not in NEXT_KEYS:
            walk_start = i - 1
        for size in range(3, min(LONGEST_WALK, i - walk_start) + 1):
            best[i] = min(best[i], best[i - size] + split + math.log10(50 * 2 * size))
        for size in range(SHORTEST_WORD, min(LONGEST_WORD, i) + 1):
            rank = min(ranks.get(words[i - size:i], math.inf), ranks.get(plain[i - size:i], math.inf))
            if rank < math.inf:
                cased = 2 if value[i - size:i] != plain[i - size:i] else 1
                best[i] = min(best[i], best[i - size] + split + math.log10(rank * cased))
        for size in range(1, min(LONGEST_REPEAT, i // 2) + 1):
            if value[i - size:i] == value[i - 2 * size:i - size]:
                # Once more of the same: one choice of length, however often it was repeated before.
                best[i] = min(best[i], best[i - size] + math.log10(1.1))
        for start, guesses in dates.get(i, ()):
            best[i] = min(best[i], best[start] + split + math.log10(guesses))
    return best[n]


def learn_words(documents: DataFrame, text: str = "text", most: int = CORPUS_WORDS) -> dict[str, int]:
    """Ranks of the words that passwords are built from: the common ones, then the texts' ``most`` frequent.

    All texts are counted. What follows a colon or an equals sign is left out,
    so that a credential that many texts repeat does not become a known word.
    Null or empty texts and an empty table add no words.
    """
    spoken = F.regexp_replace(F.lower(text), r"[:=]\x20*[^\s]+", " ")
    words = documents.select(F.explode(F.split(spoken, r"[^\p{L}]+")).alias("word"))
    top = (words.where(F.length("word").between(SHORTEST_WORD, LONGEST_WORD) & ~F.col("word").isin(COMMON_WORDS))
           .groupBy("word").count().where(F.col("count") >= MIN_COUNT)
           .orderBy(F.desc("count"), "word").limit(most).toArrow())
    return RANK | {word: rank for rank, word in enumerate(top["word"].to_pylist(), len(RANK) + 1)}


def find_spans(text: str, ranks: dict[str, int] = RANK, min_guesses: float = MIN_GUESSES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind; spans of different kinds may overlap."""
    spans = []
    credentials = ":" in text or "=" in text
    if credentials:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if credentials:
        known = [(a, b) for _, a, b in spans]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if not any(a < end and start < b for a, b in known) and guess_cost(text[start:end], ranks) >= min_guesses:
                spans.append((GUESSED, start, end))
    order = {kind: k for k, kind in enumerate((*BASE_KINDS, GUESSED))}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


def secret_spans(text: str = "text", ranks: dict[str, int] = RANK, min_guesses: float = MIN_GUESSES) -> Column:
    """Column of the secrets in a text column, with ``ranks`` from ``learn_words``; a null text has none."""

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t or "", ranks, min_guesses)]
                          for t in texts])

    return spans(F.coalesce(F.col(text), F.lit("")))


def of_kinds(spans: str, *kinds: str) -> Column:
    """The spans of some kinds, in order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def redact(documents: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret by ``mask``; overlapping secrets become one.

    Texts without secrets stay as they are, null and empty ones too; an empty table stays empty.
    """
    ranks = learn_words(documents, text)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else _mask(t, mask, ranks))

    return documents.withColumn(text, masked(F.col(text)))


def _mask(text: str, mask: str, ranks: dict[str, int]) -> str:
    out, at = [], 0
    for _, start, end in find_spans(text, ranks):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
