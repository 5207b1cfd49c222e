"""Deep-shallow sorting of byte strings, with the lengths of common prefixes.

The first bytes are sorted in full, eight at a time as one number, which splits
all open groups at once. Strings that still agree after the
shallow depth usually agree for long, so each such group goes into a blind trie: it
stores only the places where strings part, finds a string's neighbour by looking at
those places alone, and compares whole strings once for each insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 32


def blind_order(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of a group, and the common prefix of each string with the one before it (0 for the first)."""
    width = 8 * max(map(len, strings))
    values = [int.from_bytes(s, "big") << (width - 8 * len(s)) for s in strings]
    # Inner nodes are [bit, zero side, one side]; leaves are lists of equal strings.
    root: list = [0]
    leaf_type = int
    for i in range(1, len(strings)):
        value, node = values[i], root
        while type(node[0]) is not leaf_type:
            node = node[2] if value >> (width - 1 - node[0][0]) & 1 else node[1]
        differing = values[node[0]] ^ value
        if not differing:
            node.append(i)
            continue
        bit = width - differing.bit_length()
        parent, side, node = None, 0, root
        while type(node[0]) is not leaf_type and node[0][0] < bit:
            side = 2 if value >> (width - 1 - node[0][0]) & 1 else 1
            parent, node = node, node[side]
        new = [(bit,), node, [i]] if value >> (width - 1 - bit) & 1 else [(bit,), [i], node]
        if parent is None:
            root = new
        else:
            parent[side] = new
    order, common, open_ = [], [], [(root, 0)]
    while open_:
        node, shared = open_.pop()
        if type(node[0]) is leaf_type:
            node.sort(key=lambda i: len(strings[i]))
            order += node
            common += [shared] + [width // 8] * (len(node) - 1)
        else:
            open_ += [(node[2], node[0][0] // 8), (node[1], shared)]
    for k in range(1, len(order)):
        common[k] = min(common[k], len(strings[order[k]]), len(strings[order[k - 1]]))
    return order, common


def deep_shallow_sort(strings: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group, then string, and the common prefix of each string with the one before it.

    The first string of a group has a common prefix of -1.
    """
    n = len(strings)
    lengths = np.fromiter(map(len, strings), np.int64, n)
    heads = np.frombuffer(b"".join([s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings]), ">u8").reshape(n, -1)
    order = np.argsort(groups, kind="stable")
    open_ = np.append(True, groups[order][1:] != groups[order][:-1])
    common = np.where(open_, -1, SHALLOW)
    for k in range(heads.shape[1]):
        part = np.cumsum(open_)
        order = order[np.lexsort([heads[order, k], part])]
        word = heads[order, k].astype(np.uint64)
        parts = np.append(False, word[1:] != word[:-1]) & ~open_
        differing = word[parts] ^ word[np.flatnonzero(parts) - 1]
        equal_bytes = sum(((differing >> np.uint64(8 * b)) == 0).astype(np.int64) for b in range(1, 8))
        common[parts] = 8 * k + equal_bytes
        open_ |= parts
    starts = np.append(np.flatnonzero(open_), n)
    for low, high in zip(starts[:-1][np.diff(starts) > 1].tolist(), starts[1:][np.diff(starts) > 1].tolist()):
        members = order[low:high]
        own, shared = blind_order([strings[i] for i in members.tolist()])
        order[low:high] = members[own]
        common[low + 1:high] = shared[1:]
    inner = common[1:] >= 0
    common[1:][inner] = np.minimum(common[1:], np.minimum(lengths[order][1:], lengths[order][:-1]))[inner]
    return order, common
