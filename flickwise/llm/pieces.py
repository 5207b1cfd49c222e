"""SentencePiece encoding and decoding with a unigram model.

A text is cut where spaces begin; every part, with its spaces written as the
marker U+2581, is split into the pieces with the highest sum of scores
(Viterbi). The pieces are held in a double-array trie over UTF-8 bytes. The
parts of a whole slice of texts go through the trie together, one step for all
parts of equal length, so the work per byte is a few array operations.
Characters that no piece covers are written as byte pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from flickwise.llm.batches import by_size

MARKER = "▁"
# Bytes of text, or piece ids, that a task works on at a time.
SLICE = 2 << 20
PART = re.compile(f"{MARKER}+[^{MARKER}]*")


@dataclass
class Pieces:
    """Surface bytes and scores by id, the ids of the 256 byte pieces, and the trie."""

    surface: list[bytes]
    score: np.ndarray
    byte_ids: np.ndarray
    unknown: float
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def load(model: bytes) -> Pieces:
    """Read pieces and scores from a model file's bytes and index them."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    surface, score, byte_ids, words = [], [], np.full(256, -1), {}
    for i in range(reader.vocab_size()):
        name = reader.id_to_piece(i)
        score.append(reader.get_score(i))
        if reader.is_byte(i):
            byte_ids[int(name[3:5], 16)] = i
            surface.append(bytes([int(name[3:5], 16)]))
        elif reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i):
            surface.append(b"")
        else:
            surface.append(name.encode())
            words[name.encode()] = i
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces")
    scores = np.array(score)
    # Cutting where a run of spaces begins loses nothing as long as no piece runs on over one.
    if any(MARKER in w.decode().lstrip(MARKER) for w in words):
        raise ValueError("the model has pieces that run over spaces, so texts can't be cut there")
    # As in the library: an uncovered character is worse than any piece by a margin of ten.
    unknown = min(scores[list(words.values())]) - 10.0
    return Pieces(surface, scores, byte_ids, unknown, *double_array(words))


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie as arrays: from state ``s``, byte ``b`` leads to ``t = base[s] + b`` if ``check[t] == s``.

    ``piece[t]`` is the id of the word that ends in ``t``, or -1. State 0 is the root.
    """
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, i in words.items():
        node = 0
        for b in word:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][b]
        ends[node] = i
    size = len(children) * 2 + 512
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = bytearray(b"\x01") * size
    free[0] = 0
    first, queue = 1, [(0, 0)]
    for node, state in queue:
        if not (steps := children[node]):
            continue
        low = min(steps)
        at = free.index(1, first)
        if len(steps) == 1:
            first = at
        while at - low < 0 or any(not free[at - low + b] for b in steps):
            at = free.index(1, at + 1)
        base[state] = at - low
        for b, child in steps.items():
            target = at - low + b
            free[target], check[target], piece[target] = 0, state, ends[child]
            queue.append((child, target))
    return base, check, piece


def viterbi(parts: list[bytes], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each part: all ids one after another, and the number of ids of each part.

    Of splits with equal scores, the one whose last differing piece starts
    earlier wins.
    """
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    order = np.argsort(lengths, kind="stable")
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        if lengths[group[0]]:
            block = np.frombuffer(b"".join([parts[i] for i in group.tolist()]), np.uint8).reshape(len(group), -1)
            found.append((group, *_equal_lengths(np.ascontiguousarray(block.T), pieces)))
    counts = np.zeros(len(parts), np.int64)
    for group, _, n in found:
        counts[group] = n
    starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.int32)
    for group, own, n in found:
        ids[np.repeat(starts[group] - (np.cumsum(n) - n), n) + np.arange(len(own))] = own
    return ids, counts


def _equal_lengths(text: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """``text[i, k]`` is byte ``i`` of part ``k``. Returns ids by part, and their number."""
    length, n = text.shape
    best = np.full((length + 1, n), -np.inf)
    best[0] = 0
    last, start = np.full((length + 1, n), -1, np.int32), np.zeros((length + 1, n), np.int32)
    lead = (text & 0xC0) != 0x80
    width = np.where(text < 0x80, 1, np.where(text < 0xE0, 2, np.where(text < 0xF0, 3, 4)))
    for i in range(length):
        rows = np.flatnonzero(lead[i])
        state = np.zeros(len(rows), np.int32)
        covered = np.zeros(n, bool)
        for j in range(i, length):
            target = pieces.base[state] + text[j, rows]
            on = pieces.check[target] == state
            rows, state = rows[on], target[on]
            if not len(rows):
                break
            ids = pieces.piece[state]
            ends = ids >= 0
            at, ids = rows[ends], ids[ends]
            covered[at[width[i, at] == j - i + 1]] = True
            score = best[i, at] + pieces.score[ids]
            better = score > best[j + 1, at]
            at = at[better]
            best[j + 1, at], last[j + 1, at], start[j + 1, at] = score[better], ids[better], i
        rest = np.flatnonzero(lead[i] & ~covered)
        if len(rest):
            end = np.minimum(i + width[i, rest], length)
            score = best[i, rest] + pieces.unknown
            better = score > best[end, rest]
            end, rest = end[better], rest[better]
            best[end, rest], last[end, rest] = score[better], -1
    # Back from the end, one piece of every part at a time. No piece ends inside a
    # character, so an uncovered one gives the byte pieces from its last byte to its first.
    out, at, live = [], np.full(n, length), np.arange(n)
    while len(live):
        end = at[live]
        ids, begin = last[end, live], start[end, live]
        bare = ids < 0
        ids[bare] = pieces.byte_ids[text[end[bare] - 1, live[bare]]]
        begin[bare] = end[bare] - 1
        out.append((live, ids))
        at[live] = begin
        live = live[begin > 0]
    counts = np.bincount(np.concatenate([k for k, _ in out]), minlength=n)
    ids = np.empty(counts.sum(), np.int32)
    ends = np.cumsum(counts)
    for step, (k, own) in enumerate(out, 1):
        ids[ends[k] - step] = own
    return ids, counts


def encode_texts(texts: list[str | None], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and where each text's ids start (with the total at the end)."""
    codes: defaultdict[str, int] = defaultdict(count().__next__)
    runs, counts = [], []
    for text in texts:
        parts = PART.findall(MARKER + text.replace(" ", MARKER)) if text else []
        runs.append(np.fromiter(map(codes.__getitem__, parts), np.int64, len(parts)))
        counts.append(len(parts))
    ids, sizes = viterbi([p.encode() for p in codes], pieces)
    begins = np.cumsum(sizes) - sizes
    run = np.concatenate(runs) if runs else np.zeros(0, np.int64)
    own = sizes[run]
    ends = np.cumsum(own)
    flat = ids[np.repeat(begins[run] - (ends - own), own) + np.arange(own.sum())]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    return flat, bounds


def decode_lists(lists: pa.ListArray, pieces: Pieces) -> list[str | None]:
    """Texts of lists of piece ids: markers become spaces, and the one before the text goes."""
    starts = lists.offsets.to_numpy()
    ids = lists.values.slice(starts[0], starts[-1] - starts[0])
    surface = pa.array(pieces.surface, pa.large_binary()).take(ids)
    # The pieces lie one after another in one buffer; a text is the range between two of its offsets.
    _, offsets, data = surface.buffers()
    ends = np.frombuffer(offsets, np.int64)[surface.offset:][starts - starts[0]].tolist()
    data = memoryview(data or b"")
    return [str(data[a:b], "utf-8", "replace").replace(MARKER, " ").removeprefix(" ") if valid else None
            for a, b, valid in zip(ends, ends[1:], lists.is_valid().to_pylist())]


def _with_columns(documents: DataFrame, added: dict[str, str], source: str, make) -> DataFrame:
    """Add (or replace) the columns, given with their types, that ``make`` computes from slices of the table."""
    rest = documents.drop(*added)
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields]
    types += [f"`{name}` {kind}" for name, kind in added.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, source, SLICE):
            yield pa.RecordBatch.from_arrays([*batch.columns, *make(batch.column(source))], [*batch.schema.names, *added])

    return rest.mapInArrow(run, ", ".join(types))


def encode(documents: DataFrame, pieces: Pieces, text: str = "text", into: str = "piece_ids",
           decoded: str | None = None) -> DataFrame:
    """Add the piece ids of every whole text. Null and empty texts have none.

    With ``decoded``, a column of that name holds what the ids decode to, made in
    the same tasks, which saves passing texts and ids to Python once more.
    """

    def ids(column: pa.Array) -> list[pa.Array]:
        flat, bounds = encode_texts(column.to_pylist(), pieces)
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))
        return [lists, pa.array(decode_lists(lists, pieces), pa.string())] if decoded else [lists]

    return _with_columns(documents, {into: "array<int>"} | ({decoded: "string"} if decoded else {}), text, ids)


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text of the piece ids. Null ids give null."""
    return _with_columns(encoded, {into: "string"}, ids,
                         lambda column: [pa.array(decode_lists(column, pieces), pa.string())])
