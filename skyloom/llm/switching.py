"""Viterbi decoding with zero-cost self-transitions and a constant penalty for switching states."""

import numpy as np

_LANE_LENGTH = 128


def viterbi_spans(
    scores: np.ndarray, observations: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start step and state of each span in the best paths, sorted by start.

    Sequence `i` covers steps `offsets[i]` to `offsets[i + 1]`, and step `t` has the integer score
    `scores[state, observations[t]]`. Ties favour staying in the current state and ending in the
    lowest-numbered state.
    """
    non_empty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][non_empty]
    stops = offsets[1:][non_empty]
    if not seq_starts.size:
        return seq_starts, seq_starts
    relative_scores = _forward_pass(scores, observations, seq_starts, penalty)
    is_switch = np.roll(relative_scores < -penalty, 1, axis=1)
    is_switch[:, seq_starts] = True
    entry_steps = np.maximum.accumulate(
        is_switch * np.arange(len(observations), dtype=np.int32), axis=1
    )
    starts, states = [], []
    while stops.size:
        states.append(relative_scores[:, stops - 1].argmax(axis=0))
        starts.append(entry_steps[states[-1], stops - 1])
        unfinished = starts[-1] > seq_starts
        seq_starts = seq_starts[unfinished]
        stops = starts[-1][unfinished]
    starts = np.concatenate(starts)
    states = np.concatenate(states)
    order = starts.argsort()
    return starts[order], states[order]


def _forward_pass(
    scores: np.ndarray, observations: np.ndarray, seq_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the best path score for each state and step, relative to the best score at that step.

    Steps are split into lanes that are processed in parallel, so one long sequence costs no more
    than many short ones. A lane is recomputed until its initial scores match the previous lane's
    final scores. This is exact and converges quickly, as paths soon stop depending on their initial
    scores (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank
    convergence", 2014).
    """
    padded = np.pad(observations, (0, -len(observations) % _LANE_LENGTH))
    is_continuation = np.ones(len(padded), bool)
    is_continuation[seq_starts] = False
    padded = padded.reshape(-1, _LANE_LENGTH).T
    is_continuation = is_continuation.reshape(-1, _LANE_LENGTH).T
    relative_scores = np.empty((len(scores), *padded.shape), scores.dtype)
    initial_scores = np.zeros((len(scores), padded.shape[1]), scores.dtype)
    stale_lanes = np.arange(padded.shape[1])
    while stale_lanes.size:
        lane_scores = scores.take(padded[:, stale_lanes], axis=1)
        carry_mask = is_continuation.take(stale_lanes, axis=1)
        path_scores = initial_scores[:, stale_lanes]
        for step in range(_LANE_LENGTH):
            path_scores = (
                np.maximum(path_scores, -penalty) * carry_mask[step]
                + lane_scores[:, step]
            )
            lane_scores[:, step] = path_scores = path_scores - path_scores.max(axis=0)
        relative_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = 1 + np.flatnonzero(
            (initial_scores[:, 1:] != relative_scores[:, -1, :-1]).any(axis=0)
        )
        initial_scores[:, 1:] = relative_scores[:, -1, :-1]
    return relative_scores.transpose(0, 2, 1).reshape(len(scores), -1)[
        :, : len(observations)
    ]
