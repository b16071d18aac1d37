"""A HAT-trie (Askitis and Sinha, ACSC 2007) with vectorized batch inserts, used to count phrases within a task.

A key is a sequence of 1-based word ids packed into 63 bits, with the first word in the most significant bits and zero
padding after the last. Each trie node partitions its keys by one word. Its children are hash containers, each covering
a range of that word's ids. A full container is split into two ranges or, if it holds only one id, burst into a node
that branches on the next word. Frequent prefixes therefore get their own subtrees, rare ones share containers, and
every container stays small enough to be filled and sorted within the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablework.llm.text import HASH_BASE


class Container:
    """An open-addressing hash table of key counts with a maximum load factor of 0.5. Key 0 marks an empty slot."""

    def __init__(self) -> None:
        self.keys = np.zeros(2, np.int64)
        self.counts = np.zeros(2, np.int64)
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts for a batch of distinct keys, resizing the table if needed."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            existing_entries = self.entries()
            n_slots = 2 << (self.size + len(keys) - 1).bit_length()
            self.keys, self.counts, self.size = (
                np.zeros(n_slots, np.int64),
                np.zeros(n_slots, np.int64),
                0,
            )
            self._place(*existing_entries)
        self._place(keys, counts)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and their counts in arbitrary order."""
        occupied_slots = np.flatnonzero(self.keys)
        return self.keys[occupied_slots], self.counts[occupied_slots]

    def in_order(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys and their counts as a single batch, sorted by key."""
        keys, counts = self.entries()
        order = np.argsort(keys)
        yield keys[order], counts[order]

    def _place(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Upsert keys with vectorized quadratic probing. If keys collide on an empty slot, the last write wins."""
        slot_mask, stride = len(self.keys) - 1, 0
        slots = (
            keys.view(np.uint64) * np.uint64(HASH_BASE)
            >> np.uint64(64 - slot_mask.bit_length())
        ).view(np.int64)
        while len(keys):
            is_empty = self.keys[slots] == 0
            self.keys[slots[is_empty]] = keys[is_empty]
            is_match = self.keys[slots] == keys
            self.counts[slots[is_match]] += counts[is_match]
            self.size += int(np.count_nonzero(is_empty & is_match))
            pending = np.flatnonzero(~is_match)
            stride = stride + 1
            keys = keys[pending]
            counts = counts[pending]
            slots = (slots[pending] + stride) & slot_mask


class HatTrie:
    """A trie node (root or subtree) for keys with ``n_words`` words of ``word_bits`` bits left to branch on.

    A container with more than ``capacity`` keys is split or burst.
    """

    def __init__(self, n_words: int, word_bits: int, capacity: int):
        self._n_words = n_words
        self._word_bits = word_bits
        self._capacity = capacity
        # Pairs of (inclusive lower bound of the key range, child).
        self.children: list[tuple[int, Container | HatTrie]] = [(0, Container())]

    @property
    def size(self) -> int:
        """The number of distinct keys."""
        return sum(child.size for _, child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts for distinct keys, which must be sorted so each child gets a contiguous slice."""
        offsets = [
            *np.searchsorted(
                keys, [lower_bound for lower_bound, _ in self.children]
            ).tolist(),
            len(keys),
        ]
        children = []
        for (lower_bound, child), start, end in zip(
            self.children, offsets, offsets[1:]
        ):
            if start < end:
                child.add(keys[start:end], counts[start:end])
            is_full = isinstance(child, Container) and child.size > self._capacity
            children += (
                self._split(lower_bound, *next(child.in_order()))
                if is_full
                else [(lower_bound, child)]
            )
        self.children = children

    def in_order(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys and their counts in key order, one batch per container."""
        for _, child in self.children:
            yield from child.in_order()

    def _split(
        self, lower_bound: int, keys: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, Container | HatTrie]]:
        """Range-partition sorted keys into new children, bursting any oversized range with a single word id."""
        suffix_bits = (self._n_words - 1) * self._word_bits
        min_id, median_id, max_id = (
            int(key) >> suffix_bits for key in keys[[0, len(keys) // 2, -1]]
        )
        if len(keys) > self._capacity and min_id < max_id:
            pivot = max(median_id, min_id + 1) << suffix_bits
            idx = np.searchsorted(keys, pivot)
            return self._split(lower_bound, keys[:idx], counts[:idx]) + self._split(
                pivot, keys[idx:], counts[idx:]
            )
        should_burst = len(keys) > self._capacity
        child = (
            HatTrie(self._n_words - 1, self._word_bits, self._capacity)
            if should_burst
            else Container()
        )
        child.add(keys, counts)
        return [(lower_bound, child)]
