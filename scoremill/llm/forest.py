"""LSH Forest over MinHash signatures of word shingles (Bawa, Condie and Ganesan, WWW 2005)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from scoremill.llm.arrays import (
    BASE,
    TokenizedWords,
    distinct,
    mix_hashes,
    sizes_to_offsets,
    ranges,
)


@dataclass(frozen=True)
class LSHForest:
    """Jaccard similarity search using ``trees`` prefix tries of ``depth`` MinHash values each.

    ``target_recall`` is the required probability of finding a pair whose similarity is exactly
    ``threshold``. Recall is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    depth: int = 8
    target_recall: float = 0.99999

    def __post_init__(self):
        if self.recall(1) < self.target_recall:
            raise ValueError("no prefix reaches the target recall; use more trees")

    def recall(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix in at least one tree.

        The prefix is ``prefix_len`` MinHash values long.
        """
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The shortest prefix length a search needs: the longest that meets the target recall."""
        return max(
            p for p in range(1, self.depth + 1) if self.recall(p) >= self.target_recall
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = TokenizedWords(texts)
        hashes = np.append(words.hashes(), np.zeros(self.shingle_words, np.uint64))
        counts = (np.diff(words.offsets) - self.shingle_words + 1).clip(1)
        starts = ranges(words.offsets[:-1], counts)
        ends = np.repeat(words.offsets[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = shingles * BASE + hashes[starts + offset] * (
                starts + offset < ends
            )
        shingles = mix_hashes(shingles)
        return [
            distinct(shingles[a:b])
            for a, b in pairwise(sizes_to_offsets(counts).tolist())
        ]

    def signatures(self, sets: list[np.ndarray], prefix_len: int) -> np.ndarray:
        """Return the first ``prefix_len`` 16-bit MinHash values, indexed by set, tree and level."""
        shingles = (np.concatenate(sets) >> 32).astype(np.uint32)
        starts = sizes_to_offsets([len(s) for s in sets])[:-1]
        seeds = mix_hashes(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64) * BASE
        )
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.trees, self.depth)
        minhashes = np.empty((self.trees, prefix_len, len(sets)), np.uint32)
        permuted = np.empty_like(shingles)
        for idx in np.ndindex(self.trees, prefix_len):
            np.multiply(shingles, multipliers[idx], out=permuted)
            np.minimum.reduceat(permuted, starts, out=minhashes[idx])
        return minhashes.transpose(2, 0, 1).astype(np.uint16)

    def branches(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a bucket key per set and tree: a hash of the shallowest trie node searched."""
        keys = np.tile(np.arange(1, self.trees + 1, dtype=np.uint64), (len(sets), 1))
        for level in self.signatures(sets, self.shortest_prefix).transpose(2, 0, 1):
            keys = mix_hashes(keys * BASE + level)
        return keys.view(np.int64)

    def search(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate ``left``/``right`` pairs that share a prefix in any trie.

        Each trie is stored as sorted signatures, where a node is a run with a common prefix. The
        search starts at the leaves and shortens the prefix until all candidates have matched or
        the target recall is reached.
        """
        tries = np.concatenate([left, right]).transpose(1, 0, 2)
        order = np.lexsort(tries.transpose(2, 0, 1)[::-1])
        leaves = np.take_along_axis(tries, order[:, :, None], axis=1)
        lcp = (leaves[:, 1:] == leaves[:, :-1]).cumprod(axis=2).sum(axis=2)
        node_ids = np.zeros(order.shape, np.int32)
        for prefix_len in range(self.depth, 0, -1):
            np.put_along_axis(
                node_ids, order[:, 1:], (lcp < prefix_len).cumsum(axis=1), axis=1
            )
            same_node = node_ids[:, : len(left), None] == node_ids[:, None, len(left) :]
            matched = candidates & same_node.any(axis=0)
            if (
                np.array_equal(matched, candidates)
                or self.recall(prefix_len) >= self.target_recall
            ):
                break
        return matched
