"""BPE merging with a segment tree over the byte positions of a pre-token.

Symbols form a doubly linked list, indexed by the position of their first byte. Leaf `i` stores
`rank << 32 | i` for the pair starting at `i`, and each internal node stores the minimum of its
children, so the root identifies the leftmost lowest-ranked pair. A merge updates three leaves:
the left neighbour, the merged symbol and the removed right symbol. A pre-token of n bytes thus
takes O(n log n) steps. Position 0 and the position after the last byte are sentinels.

A token's rank is also its id.
"""

from collections.abc import Mapping

import numpy as np

from airtrace.llm.arrays import lengths_to_offsets, positions_in_row, row_indices
from airtrace.llm.pretokens import NO_RANK, NO_SYMBOL, PairRanks

_POSITION_MASK = 2**32 - 1
_NO_PAIR = NO_RANK << 32


def tree_height(length: np.ndarray | int) -> np.ndarray:
    """Return the number of levels above the leaves for a pre-token of `length` bytes."""
    return np.frexp(length + 1)[1]


def merge_pretoken(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single pre-token of any length and return its token ids."""
    data, n_bytes = b"\0" + pretoken, len(pretoken)
    n_leaves = 1 << int(tree_height(n_bytes))
    next_pos = list(range(1, n_bytes + 3))
    prev_pos = list(range(-1, n_bytes + 1))

    def leaf_key(pos: int) -> int:
        if pos == 0 or next_pos[pos] > n_bytes:
            return _NO_PAIR
        return ranks.get(data[pos : next_pos[next_pos[pos]]], NO_RANK) << 32 | pos

    def update_leaf(pos: int, key: int) -> None:
        node = n_leaves + pos
        while node and tree[node] != key:
            tree[node] = key
            key = min(key, tree[node ^ 1])
            node >>= 1

    tree = [_NO_PAIR] * (2 * n_leaves)
    tree[n_leaves : n_leaves + n_bytes] = map(leaf_key, range(n_bytes))
    for node in reversed(range(1, n_leaves)):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < _NO_PAIR:
        pos = tree[1] & _POSITION_MASK
        right_pos = next_pos[pos]
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        update_leaf(right_pos, _NO_PAIR)
        update_leaf(prev_pos[pos], leaf_key(prev_pos[pos]))
        update_leaf(pos, leaf_key(pos))
    token_ids, pos = [], 1
    while pos <= n_bytes:
        token_ids.append(ranks[data[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return token_ids


def merge_pretoken_batch(
    byte_ids: np.ndarray, offsets: np.ndarray, ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of many short pre-tokens, using vectorized tree updates.

    Takes and returns a ragged array. Level `k` of all trees is stored in one array, and the parent
    of entry `i` is entry `i // 2` of the next level. The last level holds the roots.
    """
    height = int(tree_height(np.diff(offsets).max()))
    n_leaves = (len(offsets) - 1) << height
    symbols = np.full(n_leaves + 1, NO_SYMBOL, np.int32)
    byte_pos = (row_indices(offsets) << height) + positions_in_row(offsets) + 1
    symbols[byte_pos] = byte_ids
    next_pos = np.arange(1, n_leaves + 1)
    prev_pos = np.arange(-1, n_leaves - 1)

    def leaf_keys(pos: np.ndarray) -> np.ndarray:
        return ranks(symbols[pos], symbols[next_pos[pos]]).astype(np.int64) << 32 | pos

    levels = [np.full(n_leaves, _NO_PAIR)]
    levels[0][byte_pos] = leaf_keys(byte_pos)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    roots = levels[-1]
    while len(roots := roots[roots < _NO_PAIR]):
        pos = roots & _POSITION_MASK
        right_pos = next_pos[pos]
        symbols[pos], symbols[right_pos] = roots >> 32, NO_SYMBOL
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        changed_pos = np.concatenate([prev_pos[pos], pos])
        levels[0][changed_pos], levels[0][right_pos] = leaf_keys(changed_pos), _NO_PAIR
        nodes = np.concatenate([changed_pos, right_pos])
        for children, parents in zip(levels, levels[1:], strict=False):
            min_keys = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = min_keys
        roots = levels[-1][pos >> height]
    token_pos = np.flatnonzero(symbols != NO_SYMBOL)
    counts = np.bincount(token_pos >> height, minlength=len(offsets) - 1)
    return symbols[token_pos], lengths_to_offsets(counts)
