"""Log-likelihood gains from moving a word to another class in a class bigram model (Kneser and Ney, 1993)."""

from __future__ import annotations

import numpy as np

# A word's context holds per-class counts of its successors, its predecessors, and its self-transitions.
SIDES = FOLLOWS, PRECEDES, ITSELF = range(3)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from class bigram counts."""
    return (
        _x_log_x(transitions).sum()
        - _x_log_x(transitions.sum(0)).sum()
        - _x_log_x(transitions.sum(1)).sum()
    )


def _row_gains(
    transitions: np.ndarray,
    is_current: np.ndarray,
    current_diag: np.ndarray,
    row_counts: np.ndarray,
    col_counts: np.ndarray,
) -> np.ndarray:
    """Compute the gain from adding a word's context counts, ``row_counts``, to each class's row.

    ``col_counts`` holds the context counts for the opposite side. Outside the word's current class, the gain depends
    only on the neighbours' (class, count) pairs, which many words share.
    """
    num_classes = len(transitions)
    current_classes = is_current.argmax(axis=1)
    current_row = np.where(
        is_current, current_diag, transitions[current_classes] - row_counts
    )
    current_col = np.where(
        is_current, current_diag, transitions.T[current_classes] - col_counts
    )
    word_idx, class_idx = np.nonzero(row_counts * ~is_current)
    pair_keys, pair_idx = np.unique(
        row_counts[word_idx, class_idx] * num_classes + class_idx, return_inverse=True
    )
    pair_gains = _x_log_x_delta(
        transitions.T[pair_keys % num_classes], (pair_keys // num_classes)[:, None]
    )

    gains = _x_log_x_delta(current_col, row_counts[is_current][:, None])
    starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
    gains[word_idx[starts]] += np.add.reduceat(pair_gains[pair_idx], starts)
    gains[is_current] = _x_log_x_delta(current_row, row_counts).sum(axis=1)
    return gains


def compute_move_gains(
    transitions: np.ndarray, current_classes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood, up to a constant, after moving each word to each class with all other words fixed.

    ``contexts`` holds integer counts indexed by word, side and class.
    """
    outgoing = contexts[:, FOLLOWS]
    incoming = contexts[:, PRECEDES]
    self_counts = contexts[:, ITSELF].sum(1, keepdims=True)
    is_current = np.arange(len(transitions)) == current_classes[:, None]
    current_diag = (transitions.diagonal() - outgoing - incoming - self_counts)[
        is_current
    ][:, None]
    diagonal = np.where(is_current, current_diag, transitions.diagonal())
    gains = _x_log_x_delta(
        diagonal + outgoing, incoming + self_counts
    ) - _x_log_x_delta(diagonal, incoming)
    for counts, row_counts, col_counts in (
        (transitions, outgoing, incoming),
        (transitions.T, incoming, outgoing),
    ):
        occurrences = row_counts.sum(axis=1, keepdims=True) + self_counts
        gains += _row_gains(counts, is_current, current_diag, row_counts, col_counts)
        gains -= _x_log_x_delta(
            counts.sum(axis=1) - is_current * occurrences, occurrences
        )
    return gains
