"""Vectorized deep-shallow suffix sorting (Manzini and Ferragina, 2004) over multiple buckets.

Multikey quicksort orders suffixes by their first few bytes. Suffixes that remain tied share a long
prefix that quicksort would scan repeatedly, so each tied group is sorted with a blind trie.
Both phases process all buckets and groups in lockstep using array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from docsync.llm.batches import sizes_to_offsets

SHALLOW_DEPTH = 16
KEY_BYTES = 8


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes within each bucket.

    Returns the suffix array, as indices into `starts`, and a mask of entries that equal their
    predecessor. The sort is stable. Each suffix must be at least `depth` bytes long.
    """
    shallow_depth = min(SHALLOW_DEPTH, (depth - 1) // KEY_BYTES * KEY_BYTES)
    ranks, tied, group_sizes = _multikey_quicksort(
        data, starts, bucket_sizes, shallow_depth
    )
    if len(tied):
        ranks[tied] += _BlindTries(
            data, starts[tied], group_sizes, shallow_depth, depth
        ).ranks()
    sorted_keys = np.sort(ranks << 32 | np.arange(len(starts)))
    return sorted_keys & 0xFFFFFFFF, np.diff(sorted_keys >> 32, prepend=-1) == 0


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank suffixes by three-way partitioning around random pivots.

    The partition equal to the pivot advances to the next key. Returns each suffix's rank (the
    number of suffixes strictly before it), the indices of suffixes tied on their first `max_depth`
    bytes, concatenated by group, and the sizes of those groups.
    """
    num_keys = max(len(data) - KEY_BYTES + 1, 0)
    keys = np.ndarray(num_keys, ">u8", data, strides=1).astype(np.uint64)
    rng = np.random.default_rng(0)
    ranks = np.empty(len(starts), np.int64)
    indices, base_ranks, depths = (
        np.arange(len(starts)),
        sizes_to_offsets(sizes)[:-1],
        np.zeros_like(sizes),
    )
    tied, tied_sizes = [], []
    while True:
        is_done = (sizes <= 1) | (depths >= max_depth)
        is_suffix_done = np.repeat(is_done, sizes)
        done_indices = indices[is_suffix_done]
        done_sizes = sizes[is_done]
        ranks[done_indices] = np.repeat(base_ranks[is_done], done_sizes)
        tied.append(done_indices[np.repeat(done_sizes > 1, done_sizes)])
        tied_sizes.append(done_sizes[done_sizes > 1])
        if is_done.all():
            return ranks, np.concatenate(tied), np.concatenate(tied_sizes)
        indices = indices[~is_suffix_done]
        base_ranks = base_ranks[~is_done]
        sizes = sizes[~is_done]
        depths = depths[~is_done]

        offsets = sizes_to_offsets(sizes)[:-1]
        key = keys[starts[indices] + np.repeat(depths, sizes)]
        pivot = np.repeat(key[offsets + (rng.random() * sizes).astype(np.int64)], sizes)
        masks = key < pivot, key == pivot, key > pivot
        num_less, num_equal = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks[:2]
        )
        indices = np.concatenate([indices[np.flatnonzero(mask)] for mask in masks])
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + num_less, base_ranks + num_less + num_equal]
        )
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        depths = np.concatenate([depths, depths + KEY_BYTES, depths])


class _BlindTries:
    """One blind trie per group of suffixes with a common prefix of `prefix_len` bytes.

    Each node stores its branching depth and one representative suffix from its subtree. A lookup
    inspects only the bytes at branching depths, then does one full comparison against the final
    node's representative. Suffixes that are equal up to `max_depth` share a leaf.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        prefix_len: int,
        max_depth: int,
    ):
        self._data = data
        self._limit = max_depth
        self._roots = len(sizes)
        self._prefixes = sliding_window_view(data, max_depth)
        self._trie, self._parent, self._depth, self._sample = np.empty(
            (4, 2 * len(starts) + len(sizes)), np.int64
        )
        self._nodes = 0
        self._leaf_of = np.full(len(starts), -1)

        trie_ids = np.arange(len(sizes))
        group_offsets = sizes_to_offsets(sizes)[:-1]
        roots = self._add(trie_ids, trie_ids, prefix_len, starts[group_offsets])
        self._leaf_of[group_offsets] = self._add(
            trie_ids, roots, max_depth, starts[group_offsets]
        )
        suffix_trie_ids = np.repeat(trie_ids, sizes)
        pending = np.flatnonzero(self._leaf_of < 0)
        while len(pending):
            self._leaf_of[pending] = leaves = self._insert(
                suffix_trie_ids[pending], starts[pending]
            )
            pending = pending[leaves < 0]

    def _add(
        self,
        trie_ids: np.ndarray,
        parents: np.ndarray,
        depths: np.ndarray | int,
        samples: np.ndarray,
    ) -> np.ndarray:
        new_nodes = slice(self._nodes, self._nodes + len(trie_ids))
        self._trie[new_nodes], self._parent[new_nodes] = trie_ids, parents
        self._depth[new_nodes], self._sample[new_nodes] = depths, samples
        self._nodes = new_nodes.stop
        return np.arange(new_nodes.start, new_nodes.stop)

    def _edge(self, nodes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the key of the outgoing edge that each suffix follows from its node."""
        return nodes * 256 + self._data[suffixes + self._depth[nodes]]

    def _by_edge(self, children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges = self._edge(self._parent[children], self._sample[children])
        order = np.argsort(edges, kind="stable")
        return edges[order], children[order]

    def _descend(self, trie_ids: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        is_active = np.zeros(self._roots, bool)
        is_active[trie_ids] = True
        active_nodes = (
            np.flatnonzero(is_active[self._trie[self._roots : self._nodes]])
            + self._roots
        )
        edges, children = self._by_edge(active_nodes)
        nodes = trie_ids.copy()
        pending = np.arange(len(trie_ids))
        while len(pending):
            target_edges = self._edge(nodes[pending], suffixes[pending])
            positions = np.minimum(np.searchsorted(edges, target_edges), len(edges) - 1)
            found = edges[positions] == target_edges
            pending = pending[found]
            nodes[pending] = children[positions[found]]
            pending = pending[self._depth[nodes[pending]] < self._limit]
        return nodes

    def _insert(self, trie_ids: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Insert suffixes and return their leaves, or -1 where a conflict requires a retry."""
        nodes = self._descend(trie_ids, suffixes)
        mismatches = self._prefixes[suffixes] != self._prefixes[self._sample[nodes]]
        lcp = mismatches.argmax(axis=1)
        is_new = mismatches[np.arange(len(lcp)), lcp]
        leaves = np.where(is_new, -1, nodes)
        new_indices = np.flatnonzero(is_new)
        nodes, lcp = nodes[new_indices], lcp[new_indices]
        while (
            ascend := (nodes >= self._roots) & (self._depth[self._parent[nodes]] >= lcp)
        ).any():
            nodes[ascend] = self._parent[nodes[ascend]]

        # A suffix either branches at a node or splits its incoming edge. Only one suffix can be
        # inserted at each position per pass.
        is_split = self._depth[nodes] > lcp
        positions = np.where(
            is_split, -nodes, nodes * 256 + self._data[suffixes[new_indices] + lcp]
        )
        selected = np.unique(positions, return_index=True)[1]
        new_indices = new_indices[selected]
        nodes = nodes[selected]
        lcp = lcp[selected]
        is_split = is_split[selected]
        children = nodes[is_split]
        nodes[is_split] = self._parent[children] = self._add(
            self._trie[children],
            self._parent[children],
            lcp[is_split],
            self._sample[children],
        )
        leaves[new_indices] = self._add(
            trie_ids[new_indices], nodes, self._limit, suffixes[new_indices]
        )
        return leaves

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank: the number of strictly smaller suffixes in its group."""
        parent, depth = self._parent, self._depth
        children = np.arange(self._roots, self._nodes)
        nodes_by_depth = children[np.argsort(depth[children], kind="stable")]
        levels = np.split(
            nodes_by_depth, np.flatnonzero(np.diff(depth[nodes_by_depth])) + 1
        )
        subtree_sizes = np.bincount(self._leaf_of, minlength=self._nodes)
        for level in reversed(levels):
            np.add.at(subtree_sizes, parent[level], subtree_sizes[level])

        siblings = self._by_edge(children)[1]
        offsets = sizes_to_offsets(subtree_sizes[siblings])[:-1]
        is_first_child = np.diff(parent[siblings], prepend=-1) != 0
        node_ranks = np.zeros(self._nodes, np.int64)
        node_ranks[siblings] = offsets - np.maximum.accumulate(offsets * is_first_child)
        for level in levels:
            node_ranks[level] += node_ranks[parent[level]]
        return node_ranks[self._leaf_of]
