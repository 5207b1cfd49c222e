"""Quality classifier trained without hand-made labels for quality.

Heuristics vote on every document: does it shout, consist of symbols, repeat
itself, hold abusive words? They overlap and err, so expectation-maximisation
estimates from all votes together how often each one fires on good and on bad
documents, and from that how likely each document is to be bad. A linear scorer
over hashed features learns these posteriors and then judges every document.

What counts as an abusive word is learned from labelled examples: words that
stand far more often in abusive texts than in others. Words are taken whole, as
in many languages abusive and harmless words begin alike.
"""

from __future__ import annotations

import operator
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flickwise.llm.batches import by_size

WORD = re.compile(r"[^\W_]+")
# Beginnings of this length stand for all forms of a word; the scorer sees them beside the whole words.
BEGINNING = 4
LETTERS, CAPITALS = string.ascii_letters.encode(), string.ascii_uppercase.encode()
SYMBOLS = b"!#$%&*+<=>@[]^_{|}~\\"
ENDS = set(".!?:;\"')…。！？")
FEATURES = 1 << 22
# Probability of being bad from which a document is rejected.
REJECT_FROM = 0.5
# Upper bounds of the samples that fit the word list (abusive and other documents each) and the scorer; everything
# else covers all documents.
LABELLED_DOCUMENTS = TRAINING_DOCUMENTS = 20_000
# A word belongs to the word list if it stands so many times as often in abusive documents as elsewhere, and if a
# likelihood-ratio test finds the two rates to differ by this much (20: by chance in 1 of 100,000 words).
MIN_RATIO, MIN_EVIDENCE = 100.0, 20.0
# Documents whose features training sums at a time.
DOCUMENTS_AT_ONCE = 2_000
# Votes by aspect. Aspects are rated apart, as a text may fail in one and not in the other.
# Labellers are built to spare good documents: none fires on more than this share of them. Without the bound, the
# estimate may take a labeller that overlaps little with the others for one that errs at random.
MAX_FALSE_RATE = 0.001
# A labeller fires when the share it measures is above its limit.
LIMITS = {"shouts": 0.3, "symbols": 0.04, "repeats_words": 0.1, "few_words": 0.6, "repeats_lines": 0.4,
          "no_sentences": 0.5}
NOISE = tuple(LIMITS)
ABUSE = ("one_abusive_word", "two_abusive_words", "three_abusive_words")
VOTES = (*NOISE, *ABUSE)


def feature(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % FEATURES


class Known(dict):
    """Features of names met so far."""

    def __missing__(self, name: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[name] = found = feature(name)
        return found


def words_of(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def cast_votes(text: str, own: set[str], abusive: frozenset[str]) -> list[bool]:
    """Votes of all labellers on a text with the words ``own``."""
    words, lines, raw = text.split(), [line for line in text.split("\n") if line], text.encode("utf-8", "replace")
    n = max(1, len(words))
    share = lambda some, of: (len(raw) - len(raw.translate(None, some))) / max(1, of)
    shape = {
        "shouts": share(CAPITALS, len(raw) - len(raw.translate(None, LETTERS))),
        "symbols": share(SYMBOLS, len(raw)),
        "repeats_words": sum(map(operator.eq, words, words[1:])) / n,
        "few_words": 1 - len(set(words)) / n if n >= 40 else 0,
        "repeats_lines": 1 - len(set(lines)) / len(lines) if len(lines) >= 4 else 0,
        "no_sentences": sum(line[-1] not in ENDS for line in lines) / len(lines) if n >= 40 and lines else 0,
    }
    hits = len(own & abusive)
    return [v > LIMITS[k] for k, v in shape.items()] + [hits >= 1, hits >= 2, hits >= 3]


def measure(text: str, known: Known, abusive: frozenset[str]) -> tuple[np.ndarray, list[bool]]:
    """Hashed features of a text (its words, their beginnings and the votes on it), and the votes."""
    own = words_of(text)
    votes = cast_votes(text, own, abusive)
    names = [*own, *{f"{w[:BEGINNING]}-" for w in own}, *(f"#{k}" for k, v in zip(VOTES, votes) if v)]
    return np.unique(np.fromiter(map(known.__getitem__, names), np.int32, len(names))), votes


@dataclass
class Classifier:
    """Weights by hashed feature, the constant, what the labellers were found to be worth, and the abusive words."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, tuple[float, float]]
    abusive: frozenset[str]

    def bad(self, features: np.ndarray) -> float:
        """Probability that a document is bad."""
        return float(1 / (1 + np.exp(-np.clip(self.weights[features].sum() + self.bias, -50, 50))))


def rate_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns and how many documents have each.

    Returns the posterior of "bad" for each pattern, and for each labeller the
    rates at which it fires on bad and on good documents. Documents that no
    labeller objects to are good; of the others it first believes that they are bad.
    """
    objected = votes.any(axis=1)
    bad = np.where(objected, 0.9, 0.0)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        mass = np.stack([bad * counts, (1 - bad) * counts])
        rates = (mass @ votes + [[0.5], [0.01]]) / (mass.sum(axis=1, keepdims=True) + 1)
        rates[1] = np.minimum(rates[1], MAX_FALSE_RATE)
        prior = (mass.sum(axis=1) + 1) / (counts.sum() + 2)
        odds = np.log(prior)[:, None] + np.log(rates) @ votes.T + np.log1p(-rates) @ (1 - votes.T)
        new = objected / (1 + np.exp(np.clip(odds[1] - odds[0], -700, 700)))
        if np.abs(new - bad).max() < 1e-9:
            break
        bad = new
    return bad, rates


def train_scorer(features: list[np.ndarray], bad: np.ndarray, rounds: int = 200,
                 penalty: float = 2.0) -> tuple[np.ndarray, float]:
    """Logistic regression on hashed features with a penalty on absolute weights, which leaves most at zero.

    Accelerated proximal gradient; each weight's step comes from a bound on its
    curvature, so every step is safe. Sums run over some documents at a time, which keeps
    memory near the size of the features.
    """
    # Each document pulls a weight by less than one, so features of few documents can't overcome the penalty.
    seen = np.zeros(FEATURES, np.int32)
    for f in features:
        seen[f] += 1
    used = np.flatnonzero(seen > penalty)
    last = len(used)  # the last weight is the constant
    kept = (np.append(np.searchsorted(used, f[seen[f] > penalty]), last).astype(np.int32) for f in features)
    parts = [(np.concatenate(some), np.fromiter(map(len, some), np.int64, len(some)))
             for some in iter(lambda: list(islice(kept, DOCUMENTS_AT_ONCE)), [])]

    def add_up(pulls: Iterator[np.ndarray]) -> np.ndarray:
        """For each weight the sum of what the documents that have its feature pull."""
        return sum(np.bincount(index, np.repeat(pull, sizes), last + 1) for (index, sizes), pull in zip(parts, pulls))

    def errors(weights: np.ndarray) -> Iterator[np.ndarray]:
        done = 0
        for index, sizes in parts:
            z = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights.take(index), len(sizes))
            yield 1 / (1 + np.exp(-np.clip(z, -50, 50))) - bad[done:done + len(sizes)]
            done += len(sizes)

    step = 1 / np.maximum(0.25 * add_up(sizes.astype(float) for _, sizes in parts), 1e-9)
    shrink = penalty * step
    shrink[last] = 0
    weights = ahead = np.zeros(last + 1)
    pace = 1.0
    for _ in range(rounds):
        moved = ahead - step * add_up(errors(ahead))
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        faster = (1 + (1 + 4 * pace ** 2) ** 0.5) / 2
        ahead = new + (pace - 1) / faster * (new - weights)
        weights, pace = new, faster
    by_feature = np.zeros(FEATURES, np.float32)
    by_feature[used] = weights[:last]
    return by_feature, float(weights[last])


def _sample(table: DataFrame, rows: int, *key) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash so that a rerun chooses the same. They stay where they lie."""
    share = max(1, -(-table.count() // rows))
    return table.where(F.pmod(F.xxhash64(*key), F.lit(share)) == 0)


def evidence(hits: np.ndarray, others: np.ndarray, abusive: int, rest: int) -> np.ndarray:
    """Likelihood-ratio statistic of two rates: ``hits`` of ``abusive`` documents against ``others`` of ``rest``."""
    share = (hits + others) / (abusive + rest)
    cells = [(hits, abusive * share), (others, rest * share),
             (abusive - hits, abusive * (1 - share)), (rest - others, rest * (1 - share))]
    return 2 * sum(n * np.log(np.where(n > 0, n, 1) / np.where(n > 0, expected, 1)) for n, expected in cells)


def learn_word_list(documents: DataFrame, labels: DataFrame, text: str = "text") -> frozenset[str]:
    """Words that mark abusive texts, from labelled documents (``doc_id``, ``toxic``).

    Abusive ones are rare, so they are sampled apart from the others: all are
    taken up to about 20,000. Copies of a text count once.
    """
    labels = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    known = (_sample(labels.where("toxic = 1"), LABELLED_DOCUMENTS, "doc_id")
             .unionByName(_sample(labels.where("toxic <> 1"), LABELLED_DOCUMENTS, "doc_id"))
             .limit(4 * LABELLED_DOCUMENTS))
    examples = documents.select("doc_id", text).join(F.broadcast(known), "doc_id").dropDuplicates([text, "toxic"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            seen = Counter(), Counter()
            for t, toxic in zip(batch.column(text).to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic == 1].update(words_of(t or ""))
                seen[toxic == 1][""] += 1  # no word is empty, so this counts the documents
            words = list(seen[0] | seen[1])
            yield pa.record_batch({"word": pa.array(words), "abusive": pa.array([seen[1][w] for w in words], pa.int64()),
                                   "others": pa.array([seen[0][w] for w in words], pa.int64())})

    counts = (examples.select(text, "toxic").mapInArrow(count, "word string, abusive long, others long")
              .groupBy("word").agg(F.sum("abusive").alias("abusive"), F.sum("others").alias("others"))
              .where("abusive > 1 or word = ''").toArrow())
    hits, others = counts["abusive"].to_numpy(), counts["others"].to_numpy()
    total = pc.equal(counts["word"], "").to_numpy()
    if not total.any():
        return frozenset()
    abusive, rest = int(hits[total][0]), int(others[total][0])
    marks = (hits * rest >= MIN_RATIO * others * abusive) & (evidence(hits, others, abusive, rest) >= MIN_EVIDENCE)
    return frozenset(counts["word"].filter(pa.array(marks & ~total)).to_pylist())


def fit(documents: DataFrame, labels: DataFrame, text: str = "text") -> Classifier:
    """Rate the labellers on all documents and train the scorer on at most about 20,000 of them."""
    abusive = learn_word_list(documents, labels, text)

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in by_size(batches, text):
            for t in batch.column(text).to_pylist():
                seen[sum(v << k for k, v in enumerate(cast_votes(t or "", words_of(t or ""), abusive)))] += 1
        yield pa.record_batch({"pattern": pa.array(list(seen), pa.int64()), "n": pa.array(list(seen.values()), pa.int64())})

    # At most 2 ** 10 patterns come back, whatever the number of documents.
    found = documents.select(text).mapInArrow(patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).collect()
    votes = np.array([[p >> k & 1 for k in range(len(VOTES))] for p, _ in found], float).reshape(-1, len(VOTES))
    counts = np.array([n for _, n in found], float)
    noise, noise_rates = rate_labellers(votes[:, :len(NOISE)], counts)
    abuse, abuse_rates = rate_labellers(votes[:, len(NOISE):], counts)
    bad = dict(zip([p for p, _ in found], 1 - (1 - noise) * (1 - abuse)))
    rates = np.concatenate([noise_rates, abuse_rates], axis=1).T

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known()
        for batch in by_size(batches, text):
            rows = [measure(t or "", known, abusive) for t in batch.column(text).to_pylist()]
            own = [bad[sum(v << k for k, v in enumerate(votes))] for _, votes in rows]
            yield pa.record_batch({"bad": pa.array(own, pa.float64()),
                                   "features": pa.array([f.tobytes() for f, _ in rows], pa.binary())})

    # With the id in the hash, copies of a text are chosen one by one and keep their share.
    examples = _sample(documents.select("doc_id", text), TRAINING_DOCUMENTS, "doc_id", text)
    examples = examples.select(text).mapInArrow(labelled, "bad double, features binary").limit(2 * TRAINING_DOCUMENTS).toArrow()
    features = [np.frombuffer(f.as_buffer(), np.int32) for f in examples["features"]]
    if not features:
        return Classifier(np.zeros(FEATURES, np.float32), 0.0, {}, abusive)
    weights, bias = train_scorer(features, examples["bad"].to_numpy())
    return Classifier(weights, bias, {name: tuple(r) for name, r in zip(VOTES, rates.tolist())}, abusive)


def score(documents: DataFrame, model: Classifier, text: str = "text", into: str = "bad_score") -> DataFrame:
    """Add the probability that a document is bad. A null text is judged as an empty one."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        known = Known()
        return texts.map(lambda t: model.bad(measure(t, known, model.abusive)[0]))

    return documents.withColumn(into, scores(F.coalesce(F.col(text), F.lit(""))))
