"""Exchange clustering: assign words to classes to maximize a class bigram model's likelihood.

Up to a constant, the log likelihood is the sum of `n log n` over the class bigram counts, minus the
same sum over the row and column marginals. Each word in turn is removed from its class and
reassigned to the class that increases the sum most (Martin, Liermann and Ney, 1998).
"""

import numpy as np

# Unit 0 is the text boundary. It is the only member of class 0.
BOUNDARY_UNIT = 0


def cluster(bigrams: np.ndarray, num_classes: int, max_sweeps: int) -> np.ndarray:
    """Return the class of each unit, given a matrix of unit bigram counts.

    The likelihood never decreases, and sweeps stop early once no unit changes class.
    """
    by_frequency = 1 + np.argsort(-bigrams.sum(axis=0)[1:], kind="stable")
    assignments = np.full(len(bigrams), BOUNDARY_UNIT)
    assignments[by_frequency] = 1 + np.arange(len(by_frequency)) % (num_classes - 1)
    return refine_clusters(bigrams, assignments, num_classes, len(bigrams), max_sweeps)


def refine_clusters(
    bigrams: np.ndarray,
    assignments: np.ndarray,
    num_classes: int,
    num_movable: int,
    max_sweeps: int,
) -> np.ndarray:
    """Refine `assignments` with exchange sweeps, moving only units below index `num_movable`."""
    row_totals = bigrams.sum(axis=1)
    column_totals = bigrams.sum(axis=0)
    by_frequency = 1 + np.argsort(-column_totals[1:num_movable], kind="stable")
    assignments = assignments.copy()
    pair_counts = class_bigrams(bigrams, assignments, num_classes)

    for _ in range(max_sweeps):
        prev_assignments = assignments.copy()
        for unit in by_frequency[column_totals[by_frequency] > 0]:
            current_class = assignments[unit]
            repeats = bigrams[unit, unit]
            following = np.bincount(assignments, bigrams[unit], num_classes)
            preceding = np.bincount(assignments, bigrams[:, unit], num_classes)
            following[current_class] -= repeats
            preceding[current_class] -= repeats
            _add_pair_counts(
                pair_counts, current_class, -following, -preceding, -repeats
            )

            diagonal = pair_counts.diagonal()
            gains = (
                _n_log_n_delta(pair_counts, following).sum(axis=1)
                + _n_log_n_delta(pair_counts, preceding[:, None]).sum(axis=0)
                + _n_log_n_delta(diagonal, following + preceding + repeats)
                - _n_log_n_delta(diagonal, following)
                - _n_log_n_delta(diagonal, preceding)
                - _n_log_n_delta(pair_counts.sum(axis=1) + preceding, row_totals[unit])
                - _n_log_n_delta(
                    pair_counts.sum(axis=0) + following, column_totals[unit]
                )
            )
            best_class = 1 + gains[1:].argmax()
            if gains[best_class] > gains[current_class] + 1e-9 * abs(
                gains[current_class]
            ):
                assignments[unit] = best_class
            _add_pair_counts(
                pair_counts, assignments[unit], following, preceding, repeats
            )
        if np.array_equal(assignments, prev_assignments):
            break
    return assignments


def move_gains(
    pair_counts: np.ndarray,
    assignments: np.ndarray,
    context_counts: np.ndarray,
    repeats: np.ndarray,
) -> np.ndarray:
    """Compute each word's log likelihood gain in every class, once removed from its current class.

    Words are evaluated independently. `context_counts[word]` counts the classes that follow and
    precede a word, excluding its bigrams with itself, which are given in `repeats`.
    """
    num_classes = len(pair_counts)
    words = np.arange(len(assignments))
    flat_counts = context_counts.reshape(len(assignments), -1)
    stacked_counts = np.concatenate([pair_counts.T, pair_counts])
    word, column = np.divmod(np.flatnonzero(flat_counts != 0), 2 * num_classes)
    n = flat_counts[word, column]

    # Most counts are 1 and are handled by one matrix product. The rest have few distinct values,
    # so each delta is computed only once.
    gains = (flat_counts == 1).astype(float) @ _n_log_n_delta(stacked_counts, 1)
    above_one = np.flatnonzero(n > 1)
    unique_keys, key_ids = np.unique(
        n[above_one].astype(int) * len(stacked_counts) + column[above_one],
        return_inverse=True,
    )
    deltas = _n_log_n_delta(
        stacked_counts[unique_keys % len(stacked_counts)],
        (unique_keys // len(stacked_counts))[:, None],
    )
    rank_in_word = np.arange(len(above_one)) - np.searchsorted(
        word[above_one], word[above_one]
    )
    for batch in np.split(
        np.argsort(rank_in_word), np.cumsum(np.bincount(rank_in_word))[:-1]
    ):
        gains[word[above_one[batch]]] += deltas[key_ids[batch]]

    # Correct the cells linking the new and current classes: the word's counts are removed first.
    direction, other_class = np.divmod(column, num_classes)
    cell_counts = stacked_counts[column, assignments[word]]
    added = context_counts[word, 1 - direction, assignments[word]]
    idx = np.flatnonzero(added)
    correction = _n_log_n_delta(cell_counts[idx] - n[idx], added[idx]) - _n_log_n_delta(
        cell_counts[idx], added[idx]
    )
    np.add.at(gains, (word[idx], other_class[idx]), correction)

    # Following, preceding and repeat counts all add to the new class's diagonal cell.
    idx = np.nonzero(
        (context_counts[:, 0] > 0) & (context_counts[:, 1] > 0) | (repeats > 0)[:, None]
    )
    diagonal = pair_counts.diagonal()[idx[1]]
    following = context_counts[:, 0][idx]
    preceding = context_counts[:, 1][idx]
    gains[idx] += (
        _n_log_n_delta(diagonal, following + preceding + repeats[idx[0]])
        - _n_log_n_delta(diagonal, following)
        - _n_log_n_delta(diagonal, preceding)
    )

    # Row and column marginals are equal, for both words and classes.
    word_totals = context_counts[:, 0].sum(axis=1) + repeats
    class_totals = pair_counts.sum(axis=1)
    unique_totals, total_ids = np.unique(word_totals, return_inverse=True)
    gains -= (2 * _n_log_n_delta(class_totals, unique_totals[:, None]))[total_ids]

    within_class = context_counts[words, :, assignments].sum(axis=1) + repeats
    gains[words, assignments] = (
        np.bincount(
            word,
            _n_log_n_delta(cell_counts - n, n) * (other_class != assignments[word]),
            len(assignments),
        )
        + _n_log_n_delta(
            pair_counts[assignments, assignments] - within_class, within_class
        )
        - 2 * _n_log_n_delta(class_totals[assignments] - word_totals, word_totals)
    )
    return gains


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the log likelihood for the given class bigram counts, up to a constant."""
    cell_term, row_term, column_term = (
        _n_log_n_delta(0, n).sum()
        for n in (pair_counts, pair_counts.sum(1), pair_counts.sum(0))
    )
    return cell_term - row_term - column_term


def class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    one_hot = np.eye(num_classes)[assignments]
    return one_hot.T @ bigrams @ one_hot


def _add_pair_counts(
    pair_counts: np.ndarray,
    class_id: int,
    following: np.ndarray,
    preceding: np.ndarray,
    repeats: float,
) -> None:
    pair_counts[class_id] += following
    pair_counts[:, class_id] += preceding
    pair_counts[class_id, class_id] += repeats


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Return the increase in `n log n`, in a form that is numerically stable for large counts."""
    log_new_counts = np.log(np.maximum(counts + added, 1))
    return added * log_new_counts + counts * np.log1p(added / np.maximum(counts, 1))
