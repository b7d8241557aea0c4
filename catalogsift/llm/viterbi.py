"""Batched Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

from catalogsift.llm.arrays import counts_to_offsets, owners, concat_ranges, run_bounds


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each item's label on the highest-scoring path through its sequence.

    ``scores`` has one row per item, with the sequences concatenated, and one column per label. A
    score of ``-inf`` disallows the label, and each item must allow at least one. Tie-breaking is
    deterministic and independent of the other sequences in the batch.
    """
    return _decode(*_split_at_unambiguous_runs(scores, lengths, penalty), penalty)


def _split_at_unambiguous_runs(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences to reduce the number of decoding steps without changing the optimal labels.

    If a run of items shares a top label and their margins sum to more than twice the penalty, an
    optimal path uses that label. The sequence can then be split inside the run, with the label
    fixed on both sides.
    """
    item_indices = np.arange(len(scores))
    top_labels = scores.argmax(axis=1)
    other_scores = scores.T.copy()
    other_scores[top_labels, item_indices] = -np.inf
    margins = scores[item_indices, top_labels] - other_scores.max(axis=0)
    bounds = run_bounds(owners(lengths) * scores.shape[1] + top_labels)
    is_unambiguous = (np.add.reduceat(margins, bounds[:-1]) > 2 * penalty) & (
        np.diff(bounds) > 1
    )
    split_points = bounds[:-1][is_unambiguous] + 1
    constrained_scores = scores.copy()
    for boundary_rows in (split_points - 1, split_points):
        constrained_scores[boundary_rows] = -np.inf
        constrained_scores[boundary_rows, top_labels[boundary_rows]] = 0
    return constrained_scores, np.diff(
        np.sort(np.concatenate([counts_to_offsets(lengths), split_points]))
    )


def _decode(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    # Sort by descending length so the active sequences at each step form a prefix of the batch.
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.sort(lengths).searchsorted(
        np.arange(lengths.max(initial=0)) + 1
    )
    item_indices = counts_to_offsets(lengths)[longest_first][
        concat_ranges(0, n_active)
    ] + owners(n_active)
    steps = list(zip(counts_to_offsets(n_active).tolist(), n_active.tolist()))

    # Forward pass: store the best path score for each item and label, minus the row maximum.
    path_scores = scores[item_indices]
    incoming_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, size in steps:
        step_scores = path_scores[start : start + size]
        step_scores += incoming_scores[:size]
        step_scores -= step_scores.max(axis=1, keepdims=True)
        incoming_scores = np.maximum(step_scores, -penalty)

    best_labels = path_scores.argmax(axis=1)
    keep_label = (path_scores >= -penalty).ravel()
    row_offsets = np.arange(len(item_indices)) * scores.shape[1]
    next_labels = best_labels[:0]
    for start, size in reversed(steps):
        continuing = slice(start, start + len(next_labels))
        np.copyto(
            best_labels[continuing],
            next_labels,
            where=keep_label[row_offsets[continuing] + next_labels],
        )
        next_labels = best_labels[start : start + size]
    labels = np.empty_like(best_labels)
    labels[item_indices] = best_labels
    return labels
