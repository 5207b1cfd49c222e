"""Manifest proofs, shared lines and phrases on small rows, against direct computations. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from flickwise.llm import manifest, phrases, shared_lines

DOCUMENTS = "doc_id long, lang string, text string, root string, row int, n_lines int"


def sha(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def merkle(nodes: list[str], place: int = 0) -> tuple[str, list[str]]:
    """Root, and the siblings of one leaf, by rebuilding every level."""
    siblings = []
    while len(nodes) > 1:
        pair = nodes[place // 2 * 2:place // 2 * 2 + 2]
        siblings += [x for k, x in enumerate(pair) if k != place % 2]
        nodes, place = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], place // 2
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [12, 1, 2])
def test_manifest_matches_rebuilt_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, lang, f"{lang} {i} é", None, i, 0) for lang, n in (("b", 21), (None, 1), ("a", 8), ("é", 5), ("", 2)) for i in range(n)]
    rows += [(3, "b", "another text with the same id", None, 3, 0), (None, "a", None, None, None, None)]
    random.Random(1).shuffle(rows)
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    columns = ["doc_id", "lang", "text"]
    received = documents.withColumn("received", F.struct("doc_id", "lang", F.when(F.col("doc_id") == 4, "x").otherwise(F.col("text")).alias("text")))
    found = manifest.check_copies(received, "received", columns).withColumn("hash", manifest.proof_hash(F.col("proof"))).collect()

    def leaf(row):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    roots = [merkle([x[-1] for x in sorted(groups[g])])[0] for g in names]
    expected = Counter()
    for k, name in enumerate(names):
        root, above = merkle(roots, k)
        leaves = sorted(groups[name])
        for place, (filled, doc, own) in enumerate(leaves):
            siblings = merkle([x[-1] for x in leaves], place)[1] + above
            expected[doc if filled else None, own, roots[k], root, sha(*siblings), not (filled and doc == 4)] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.hash, r.verified) for r in found) == expected
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_manifest_keeps_other_columns_and_takes_empty_tables(spark):
    rows = spark.createDataFrame([(1, "x", "t", "old", 7, 2)], DOCUMENTS)
    hashed = rows.withColumn("leaf", manifest.row_hash(F.col("text")))
    only = manifest.manifest(hashed, "lang", "doc_id", "leaf").first()
    assert (only.row, only.n_lines, only.root, only.subroot, only.proof) == (7, 2, only.leaf, only.leaf, [])
    assert manifest.manifest(hashed.limit(0), "lang", "doc_id", "leaf").count() == 0


def line_documents(spark):
    common = "This footer line stands in very many of the documents here"
    rng = random.Random(3)
    long_ = [f"Line number {k} is long enough to be compared with others" for k in range(12)]
    rows = [(i, None, "\n".join([*rng.choices(long_, k=rng.randint(0, 5)), "short", f" \t{common.upper()}\r" if i % 3 else common, common]),
             "r", 1, 1) for i in range(40)]
    rows += [(i, None, t, "r", 1, 1) for i, t in ((90, None), (91, ""), (92, "\n\n"), (None, common), (39, common + "\n" + "é" * 40),
                                                  (93, "\n".join(["ä" * 39, *["É" * 40] * 3])), (94, "é" * 40), (95, "\xa0" + common))]
    return rows, spark.createDataFrame(rows, DOCUMENTS)


@pytest.mark.parametrize("batches, broadcast_keys", [(4, 500_000), (1, 500_000), (7, 3)])
def test_shared_lines_stay_in_the_newest_document_only(spark, batches, broadcast_keys):
    rows, documents = line_documents(spark)
    ascii_lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(" \t\n\v\f\r").translate(ascii_lower)
    order = lambda doc: -1 if doc is None else doc
    holders = defaultdict(list)
    for doc, _, text, *_ in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(order(doc))
    expected = Counter()
    for doc, _, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == order(doc)]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = shared_lines.drop_shared_lines(documents, batches=batches, broadcast_keys=broadcast_keys)
    assert found.columns == ["doc_id", "lang", "text", "root", "row", "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected
    assert any(r[3] for r in expected)


def test_shared_lines_of_an_empty_table(spark):
    assert shared_lines.drop_shared_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_index_finds_all_phrases_with_their_counts():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 60, 400):
        text = np.concatenate([[0], rng.integers(0, 4, size), [0]])
        for length, (found, n) in enumerate(phrases.phrases(text, 5), 2):
            expected = Counter(w for k in range(len(text) - length + 1) if all(w := tuple(text[k:k + length].tolist())))
            assert dict(zip(map(tuple, found.tolist()), n.tolist())) == expected


@pytest.mark.parametrize("limit, bits", [(2_000_000, 27), (50, 20)])
def test_collocations_match_direct_counts(spark, monkeypatch, limit, bits):
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    rng = random.Random(7)
    words = ["new", "York", "city", "Ärger", "the", "of", "a\x1cb", "o\xa0k"]
    texts = [" ".join(rng.choices(words, [8, 6, 4, 1, 9, 5, 2, 2], k=rng.randint(0, 40))) for _ in range(120)]
    texts = [re.sub("the of", rng.choice(["the, of", "the  of", "the\tof", "the\nof", "san jose bay area fog"]), t) for t in texts]
    rows = [(i, rng.choice(["en", "und", None, "fr"]), t, None, 0, 0) for i, t in enumerate([*texts, None, "", " ", ".", texts[0], "word " * 3000])]
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    ascii_lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ascii_lower)):
            own = re.findall("[^ \t]+", piece)
            total[lang] += len(own)
            counts[lang].update(tuple(own[i:i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    expected = {}
    for lang, f in counts.items():
        scored = []
        often = [p for p in f if len(p) > 1 and f[p] >= 10]
        for p in often:
            if any(len(q) > len(p) and f[q] >= f[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in often):
                continue
            score, _, l, r = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:30], 1):
            expected[lang, rank] = (phrase.decode(), -a, l, r, total[lang], -score)
    found = phrases.collocations(documents, least=10, top=30, limit=limit).collect()
    assert {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == expected
    assert len(expected) > 30


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0
