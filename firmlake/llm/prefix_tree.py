"""A trie of sorted token sets for batched set similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from firmlake.llm.arrays import lengths_to_offsets

_INITIAL_EDGE_LENGTH = 64
_MATRIX_CELLS = 1 << 25


@dataclass
class _Node:
    """A trie node and its incoming edge.

    Attributes:
        edge: Tokens on the incoming edge; non-branching paths are compressed.
        smallest: Minimum set size in the subtree.
        remaining: Maximum number of tokens after this node for any set in the subtree.
        members: Indices of the sets that end at this node.
    """

    edge: np.ndarray
    smallest: int
    remaining: int
    members: list[int]
    children: list = field(default_factory=list)


class PrefixTree:
    """A trie that stores each set as a path of ascending token IDs.

    A set's size may exceed its stored token count, because tokens unique to it can be omitted.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, vocabulary: int
    ) -> None:
        self._sizes, self._vocabulary = sizes, vocabulary
        self._roots: list[_Node] = []
        sorted_ids = sorted(
            range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, branch in groupby(
                set_ids, key=lambda i, depth=depth: sets[i][depth]
            ):
                branch = list(branch)
                # Edges start short and double in length, so non-matching paths are pruned early.
                span = slice(depth, 2 * depth + _INITIAL_EDGE_LENGTH)
                edge = _common_prefix(sets[branch[0]][span], sets[branch[-1]][span])
                end = depth + len(edge)
                max_length = max(len(sets[i]) for i in branch)
                members = [i for i in branch if len(sets[i]) == end]
                siblings.append(
                    _Node(edge, sizes[branch].min(), max_length - end, members)
                )
                stack.append((siblings[-1].children, branch[len(members) :], end))

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (stored set index, probe indices) with Jaccard similarity at least `threshold`."""
        batch_size = max(1, _MATRIX_CELLS // self._vocabulary)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, probe_ids in self._traverse(
                probes[batch], sizes[batch], threshold
            ):
                yield set_id, probe_ids + start

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie once for all probes, sharing each prefix's overlap across its subtree.

        A probe is pruned from a subtree when its overlap upper bound cannot meet the threshold. The
        bound assumes a full match of the probe's suffix or the subtree's longest suffix, whichever
        is shorter.
        """

        def meets_threshold(
            overlap: np.ndarray, size: int, candidates: np.ndarray
        ) -> np.ndarray:
            union_size = size + sizes[candidates] - overlap
            return overlap * threshold.denominator >= union_size * threshold.numerator

        lengths = [len(probe) for probe in probes]
        tokens = np.concatenate(probes)
        probe_ids = np.repeat(np.arange(len(probes)), lengths)
        has_token = np.zeros((self._vocabulary, len(probes)), bool)
        has_token[tokens, probe_ids] = True
        token_keys = probe_ids * self._vocabulary + tokens
        ends = lengths_to_offsets(lengths)[1:]

        stack = [(root, np.arange(len(probes)), 0) for root in self._roots]
        while stack:
            node, candidates, overlap = stack.pop()
            overlap = overlap + has_token[node.edge].sum(axis=0, dtype=np.int32)[
                candidates
            ].astype(np.int64)
            suffix_starts = np.searchsorted(
                token_keys, candidates * self._vocabulary + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                ends[candidates] - suffix_starts, node.remaining
            )
            can_match = meets_threshold(max_overlap, node.smallest, candidates)
            candidates, overlap = candidates[can_match], overlap[can_match]
            if len(candidates):
                stack.extend((child, candidates, overlap) for child in node.children)
                for set_id in node.members:
                    yield set_id, candidates[
                        meets_threshold(overlap, self._sizes[set_id], candidates)
                    ]


def _common_prefix(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    length = min(len(first), len(last))
    mismatches = np.flatnonzero(first[:length] != last[:length])
    return first[: mismatches[0] if len(mismatches) else length]
