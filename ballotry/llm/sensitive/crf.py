"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ballotry.llm.common.arrays import find_runs

OUTSIDE, BEGIN, INSIDE = range(3)


@dataclass(frozen=True)
class LinearChainCRF:
    """A BIO sequence tagger.

    ``weights[f]`` holds the BEGIN and INSIDE scores, relative to OUTSIDE, for a token with feature ``f``.
    ``transitions[a, b]`` scores tag ``b`` after tag ``a``. Sequences are implicitly padded with OUTSIDE at both ends.
    Feature arrays have one row per template and one column per token. ``sequence_ids`` maps each token to its
    sequence and is sorted in ascending order.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sequence_ids: np.ndarray,
        tags: np.ndarray,
        n_features: int,
        l2_penalty: float = 0.3,
        steps: int = 60,
    ) -> LinearChainCRF:
        """Maximise the L2-regularised conditional likelihood of ``tags`` using RMSProp with momentum."""
        batch = _SequenceBatch(sequence_ids)
        one_hot_tags = np.eye(3)[tags]
        observed = batch.transition_counts(one_hot_tags)
        parameters = np.zeros(2 * n_features + 9)
        model = cls(parameters[9:].reshape(n_features, 2), parameters[:9].reshape(3, 3))
        squared_grads = np.full_like(parameters, 1.0)
        velocity = np.zeros_like(parameters)
        for _ in range(steps):
            marginals, expected = batch.expectations(
                model.emissions(features), model.transitions
            )
            errors = (marginals - one_hot_tags).T.copy()
            grads_by_tag = [
                sum(np.bincount(row, error, n_features) for row in features)
                for error in errors[1:]
            ]
            gradient = np.concatenate(
                [(expected - observed).ravel(), np.transpose(grads_by_tag).ravel()]
            )
            gradient += l2_penalty * parameters
            squared_grads = 0.8 * squared_grads + gradient**2
            velocity = 0.6 * velocity + gradient / np.sqrt(squared_grads + 1)
            parameters -= 0.15 * velocity
        return cls(
            model.weights.astype(np.float32),
            model.transitions - model.transitions[OUTSIDE, OUTSIDE],
        )

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission scores for BEGIN and INSIDE."""
        scores = self.weights.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.weights.take(row, axis=0)
        return scores.astype(float)

    def decode(self, emissions: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most likely tags for all sequences.

        On the optimal path, every span of BEGIN/INSIDE tags scores at least as high as tagging it OUTSIDE. Tokens
        that cannot be in such a span must be OUTSIDE and are pruned, so Viterbi runs only on the segments between.
        """
        scores = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        start_scores = np.maximum(*(emissions + scores[OUTSIDE, 1:]).T)
        prefix_sums = np.cumsum(np.maximum(*(emissions + scores[1:, 1:].max(axis=0)).T))
        upper_bounds = (
            np.maximum.accumulate(start_scores - prefix_sums)
            + np.maximum.accumulate(prefix_sums[::-1])[::-1]
        )
        tags = np.full(len(sequence_ids), OUTSIDE, np.int8)
        for start, stop in zip(
            *find_runs(upper_bounds + scores[1:, OUTSIDE].max() > -1e-6, sequence_ids)
        ):
            tags[start:stop] = viterbi(emissions[start:stop], scores)
        return tags


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the most likely tags for one sequence, assuming an OUTSIDE tag before and after it."""
    best_scores = np.array([0.0, -np.inf, -np.inf])
    backpointers = []
    for scores in np.column_stack([np.zeros(len(emissions)), emissions]):
        path_scores = best_scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + scores
    tags = [int(np.argmax(best_scores + transitions[:, OUTSIDE]))]
    for backpointer in backpointers[:0:-1]:
        tags.append(int(backpointer[tags[-1]]))
    return tags[::-1]


class _SequenceBatch:
    """A batch of sequences processed together, one time step at a time."""

    def __init__(self, sequence_ids: np.ndarray):
        self._firsts, stops = find_runs(np.ones(len(sequence_ids), bool), sequence_ids)
        self._lasts = stops - 1
        lengths = stops - self._firsts
        self._later = [
            self._firsts[lengths > offset] + offset
            for offset in range(1, lengths.max())
        ]
        self._followers = np.setdiff1d(np.arange(len(sequence_ids)), self._firsts)

    def transition_counts(self, tags: np.ndarray) -> np.ndarray:
        return self._with_ends(
            tags[self._followers - 1].T @ tags[self._followers], tags
        )

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts using scaled forward-backward."""
        exp_emissions = np.exp(np.column_stack([np.zeros(len(emissions)), emissions]))
        exp_transitions = np.exp(transitions)
        forward = np.empty_like(exp_emissions)
        backward = np.empty_like(exp_emissions)
        forward[self._firsts] = _normalise_rows(
            exp_transitions[OUTSIDE] * exp_emissions[self._firsts]
        )
        for tokens in self._later:
            forward[tokens] = _normalise_rows(
                forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
            )
        backward[self._lasts] = exp_transitions[:, OUTSIDE]
        for tokens in reversed(self._later):
            backward[tokens - 1] = _normalise_rows(
                backward[tokens] * exp_emissions[tokens] @ exp_transitions.T
            )
        prev_forward = forward[self._followers - 1]
        next_backward = (backward * exp_emissions)[self._followers]
        totals = (prev_forward @ exp_transitions * next_backward) @ np.ones((3, 1))
        marginals = _normalise_rows(forward * backward)
        return marginals, self._with_ends(
            (prev_forward / totals).T @ next_backward * exp_transitions, marginals
        )

    def _with_ends(self, counts: np.ndarray, tags: np.ndarray) -> np.ndarray:
        counts[OUTSIDE] += tags[self._firsts].sum(axis=0)
        counts[:, OUTSIDE] += tags[self._lasts].sum(axis=0)
        return counts


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
