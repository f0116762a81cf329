"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Smoothing uses a Dirichlet prior (MacKay and Peto, "A hierarchical Dirichlet language model",
1995). If h' is the history h without its first token, then

    P(w | h) = (count(h w) + prior * P(w | h')) / (count(h) + prior).

Each observed n-gram is an arc with that weight, and the failure arc from h to h' has weight
prior / (count(h) + prior). Unigrams use add-one (Laplace) smoothing.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

from firmlake.llm.arrays import extend_hashes

# End-of-text token and initial history of the next text. Uses the empty string, never a real word.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))

_ROOT = 0
_LANE_SIZE = 256


def hash_ngrams(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of the n-grams in `tokens` for each length up to `order`.

    `tokens` holds the token hashes of texts, each terminated by `END`. `END` can only be the first
    or last token of an n-gram.
    """
    hashes = tokens
    is_valid = np.ones(len(tokens), bool)
    for length in range(1, order + 1):
        if length > 1:
            hashes = extend_hashes(np.roll(hashes, 1), tokens)
        if length > 2:
            is_valid = np.roll(is_valid & (tokens != END), 1)
        yield np.flatnonzero(is_valid).astype(np.int32), hashes[is_valid]


class BackoffAutomaton:
    """The subset of a model's automaton that is reachable from the given texts.

    Args:
        tokens: Token hashes in the format expected by `hash_ngrams`.
        counts: For each length, the training counts of the texts' distinct n-grams, sorted by hash.
        unigram_mass: The training token count plus the vocabulary size plus one for unknown tokens.
        prior: The weight of the lower-order prediction, as a pseudocount.

    Attributes:
        labels: The arc label of each token, which is its index among the distinct tokens.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counts: Sequence[np.ndarray],
        unigram_mass: int,
        prior: float,
    ) -> None:
        self._order = len(counts)
        self._alphabet = len(counts[0])
        # The root has ID 0, followed by the n-grams in order of length.
        all_counts = np.concatenate([[0], *counts])
        probabilities = np.zeros(len(all_counts))
        self._fallback = np.zeros(len(all_counts), np.int32)
        self._failure_weight = np.log10(
            prior / (all_counts[: len(all_counts) - len(counts[-1])] + prior)
        )

        arcs = []
        id_offset = 1
        ngram_ending_at = np.full(len(tokens), _ROOT, np.int32)
        for length, (end_positions, hashes) in enumerate(
            hash_ngrams(tokens, self._order), 1
        ):
            ngram_counts = counts[length - 1]
            inverse_idx = np.unique(hashes, return_inverse=True)[1].astype(np.int32)
            sample_positions = np.empty(len(ngram_counts), np.int32)
            sample_positions[inverse_idx] = end_positions
            if length == 1:
                self.labels = inverse_idx
                selected_idx = np.arange(len(ngram_counts))
                start_state = id_offset + inverse_idx[-1] if self._order > 1 else _ROOT
            else:
                selected_idx = np.flatnonzero(ngram_counts)
            positions = sample_positions[selected_idx]
            ngram_ids = id_offset + selected_idx
            history = ngram_ending_at[positions - 1]
            suffix = ngram_ending_at[positions]
            if length == 1:
                probabilities[ngram_ids] = (ngram_counts + 1) / unigram_mass
            else:
                smoothed_counts = (
                    ngram_counts[selected_idx] + prior * probabilities[suffix]
                )
                probabilities[ngram_ids] = smoothed_counts / (
                    all_counts[history] + prior
                )
            self._fallback[ngram_ids] = suffix
            target = np.where(
                tokens[positions] == END,
                start_state,
                ngram_ids if length < self._order else suffix,
            )
            key = self._arc_key(history, self.labels[positions])
            arcs.append(
                (key, np.log10(probabilities[ngram_ids]), target.astype(np.int32))
            )
            ngram_ending_at[end_positions] = id_offset + inverse_idx
            id_offset += len(ngram_counts)

        keys, weights, targets = map(np.concatenate, zip(*arcs, strict=True))
        sort_idx = np.argsort(keys)
        self._keys = keys[sort_idx]
        self._weights = weights[sort_idx]
        self._targets = targets[sort_idx]

    def _arc_key(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._alphabet + labels

    def traverse(self) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right pass.

        Tokens are split into lanes for vectorised processing. A state depends only on the last
        `order - 1` tokens, so each lane first reads that many preceding tokens to set its state.
        """
        lane_starts = np.arange(0, len(self.labels), _LANE_SIZE)
        states = np.full(len(lane_starts), _ROOT, np.int32)
        step_weights = [
            self._advance(states, self.labels.take(lane_starts + offset, mode="wrap"))
            for offset in range(1 - self._order, min(_LANE_SIZE, len(self.labels)))
        ]
        return np.stack(step_weights[self._order - 1 :], axis=1).ravel()[
            : len(self.labels)
        ]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance `states` in place, backing off until each label has an arc; return weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            query_keys = self._arc_key(states[pending], labels[pending])
            # Sort for cache locality: consecutive binary searches then share most of their path.
            sort_idx = np.argsort(query_keys)
            query_keys = query_keys[sort_idx]
            pending = pending[sort_idx]
            arc_idx = np.searchsorted(self._keys, query_keys).clip(
                max=len(self._keys) - 1
            )
            found = self._keys[arc_idx] == query_keys
            matched = pending[found]
            arc_idx = arc_idx[found]
            pending = pending[~found]
            weights[matched] += self._weights[arc_idx]
            states[matched] = self._targets[arc_idx]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._fallback[states[pending]]
        return weights
