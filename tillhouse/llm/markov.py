"""Forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorised over batches of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from tillhouse.llm.arrays import Lists

# Initialisation: the self-transition weight, and the approximate factor by which emissions vary between states.
INITIAL_PERSISTENCE = 0.9
INITIAL_SPREAD = 2.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities `start[state]`, `transition[state, next_state]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        noise = INITIAL_SPREAD ** np.random.default_rng(seed).standard_normal(
            (len(frequencies), num_states)
        )
        transition = (
            INITIAL_PERSISTENCE * np.eye(num_states)
            + (1 - INITIAL_PERSISTENCE) / num_states
        )
        return cls.from_counts(
            np.ones(num_states), transition, frequencies[:, None] * noise
        )

    @classmethod
    def from_counts(
        cls, start: np.ndarray, transition: np.ndarray, emission: np.ndarray
    ) -> "HiddenMarkovModel":
        return cls(
            start / start.sum(),
            transition / transition.sum(axis=1)[:, None],
            emission / emission.sum(axis=0),
        )

    @property
    def parameters(self) -> int:
        return self.start.size + self.transition.size + self.emission.size

    def log10_likelihoods(self, sequences: Lists) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths, using memory linear in the symbol count."""
        symbols, step_offsets, packed_indices = _pack_time_major(sequences)
        scales = np.empty(len(symbols))
        for step, _, scale in self._forward(symbols, step_offsets):
            scales[step] = scale
        return sequences.holding(np.log10(scales)[packed_indices]).reduce()

    def expected_counts(self, sequences: Lists) -> np.ndarray:
        """Return the Baum-Welch start, transition and emission counts as one vector, summable across partitions."""
        symbols, step_offsets, _ = _pack_time_major(sequences)
        steps = list(starmap(slice, pairwise(step_offsets.tolist())))
        posterior = np.empty((len(symbols), len(self.start)), self.emission.dtype)
        for step, filtered, _ in self._forward(symbols, step_offsets):
            posterior[step] = filtered

        # Backward pass: convert the filtered state probabilities to smoothed posteriors in place.
        transition_weights = np.zeros(self.transition.shape)
        transition_transposed = self.transition.T.copy()
        for step, prev_step in pairwise(reversed(steps)):
            prev_posterior = posterior[prev_step][: step.stop - step.start]
            smoothing_ratio = posterior[step] / (prev_posterior @ self.transition)
            transition_weights += prev_posterior.T @ smoothing_ratio
            prev_posterior *= smoothing_ratio @ transition_transposed
        emission_counts = np.zeros(self.emission.size, posterior.dtype)
        row_offsets = symbols.astype(np.intp)[:, None] * len(self.start)
        state_indices = np.arange(len(self.start))
        for step in steps:
            np.add.at(
                emission_counts,
                (row_offsets[step] + state_indices).ravel(),
                posterior[step].ravel(),
            )
        return np.concatenate(
            [
                posterior[steps[0]].sum(axis=0),
                (transition_weights * self.transition).ravel(),
                emission_counts,
            ]
        )

    def reestimated(self, counts: np.ndarray) -> "HiddenMarkovModel":
        """Re-estimate the model from expected counts (the M-step), adding pseudocounts to avoid zero probabilities."""
        num_states = len(self.start)
        start, transition, emission = np.split(
            counts.reshape(-1, num_states), [1, 1 + num_states]
        )
        occupancy = emission.sum(axis=0) + 1
        return self.from_counts(
            start[0] + 1,
            transition + 1 / num_states,
            emission + occupancy / occupancy.sum(),
        )

    def in_single_precision(self) -> "HiddenMarkovModel":
        """Return a float32 copy, which halves memory traffic and is accurate enough for expected counts."""
        return HiddenMarkovModel(
            *[
                probs.astype(np.float32)
                for probs in (self.start, self.transition, self.emission)
            ]
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, normalised state probabilities and scale factors P(symbol | earlier symbols)."""
        predicted = self.start[None, :]
        ones = np.ones_like(self.start)
        for step in starmap(slice, pairwise(step_offsets)):
            filtered = self.emission.take(symbols[step], axis=0)
            filtered *= predicted[: len(filtered)]
            scale = filtered @ ones
            filtered /= scale[:, None]
            yield step, filtered, scale
            predicted = filtered @ self.transition


def _pack_time_major(sequences: Lists) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols in time-major order, the time step offsets, and each input symbol's packed index.

    Sequences are sorted by descending length, so those active at a step are always a prefix of the previous step's.
    """
    lengths = sequences.sizes
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = np.cumulative_sum(active_counts, include_initial=True)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[Lists.ranges(0, lengths).values] + sequences.spread(
        ranks
    )
    symbols = np.empty_like(sequences.values)
    symbols[packed_indices] = sequences.values
    return symbols, step_offsets, packed_indices
