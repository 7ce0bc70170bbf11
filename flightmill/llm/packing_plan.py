"""Plan sequence packing from a histogram of chunk lengths.

Planning cost depends on the sequence length, not on the corpus size.
"""

from bisect import bisect_right

import numpy as np

# The chunk lengths in one sequence, and the number of sequences packed that way.
Pattern = tuple[tuple[int, ...], int]


def plan_sequences(histogram: np.ndarray) -> list[Pattern]:
    """Return packing patterns that hold exactly ``histogram[n]`` chunks of each length ``n``.

    The histogram's last index is the sequence length. Non-negative least squares fits a repeat
    count to each combination of up to three lengths that fills a sequence exactly. The counts are
    rounded and capped by the available chunks, and the remaining chunks are packed greedily.
    """
    combinations = enumerate_exact_combinations(len(histogram) - 1)
    combinations = combinations[
        ((histogram[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    repeats = fit_repeats(combinations, histogram.astype(float))
    remaining, patterns = histogram.tolist(), []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = tuple(length for length in combinations[idx].tolist() if length)
        patterns.append(_allocate_pattern(remaining, lengths, round(repeats[idx])))
    return [pattern for pattern in patterns if pattern[1]] + pack_greedily(remaining)


def enumerate_exact_combinations(seq_len: int) -> np.ndarray:
    """Return all length triples that sum to ``seq_len``, longest first, with 0 for unused slots."""
    middle, shortest = np.tril_indices(seq_len // 2 + 1, m=seq_len // 3 + 1)
    triples = np.column_stack([seq_len - middle - shortest, middle, shortest])
    return triples[triples[:, 0] >= middle]


def fit_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the histogram with Lawson-Hanson non-negative least squares.

    This active-set method uses at most one combination per length, so little is lost in rounding.
    The inverse Gram matrix is updated incrementally as combinations enter and leave the basis.
    """
    size = len(histogram)
    slots = np.ascontiguousarray(combinations.T)
    tolerance = 0.01 + 1e-7 * histogram.max()
    basis, repeats, inverse = np.zeros(0, int), np.zeros(0), np.zeros((size, size))

    def compute_residual() -> np.ndarray:
        residual = histogram - np.bincount(
            combinations[basis].ravel(), repeats.repeat(3), size
        )
        residual[0] = 0
        return residual

    error = np.inf
    while len(combinations) and (residual := compute_residual()) @ residual < error:
        error = residual @ residual
        gains = residual[slots].sum(axis=0)
        best, count = gains.argmax(), len(basis)
        chunk_counts = np.bincount(combinations[best], minlength=size) * (
            np.arange(size) > 0
        )
        overlaps = chunk_counts[combinations[basis]].sum(axis=1).astype(float)
        projection = np.append(inverse[:count, :count] @ overlaps, -1)
        schur_complement = chunk_counts @ chunk_counts - overlaps @ projection[:-1]
        if gains[best] <= tolerance or schur_complement < 1e-9:
            break
        inverse[count], inverse[:, count] = 0, 0
        inverse[: count + 1, : count + 1] += np.outer(
            projection / schur_complement, projection
        )
        basis, repeats = np.append(basis, best), np.append(repeats, 0)
        while True:
            count = len(basis)
            step = inverse[:count, :count] @ compute_residual()[
                combinations[basis]
            ].sum(axis=1)
            step_limits = np.divide(
                repeats, -step, out=np.full(count, np.inf), where=step < 0
            )
            repeats = np.maximum(repeats + min(step_limits.min(), 1) * step, 0)
            if step_limits.min() > 1:
                break
            # Drop the combination whose repeat count hit zero and move the last one into its slot.
            drop, last = step_limits.argmin(), count - 1
            column = inverse[:count, drop].copy()
            inverse[:count, :count] -= np.outer(column / column[drop], column)
            inverse[drop], basis[drop], repeats[drop] = (
                inverse[last],
                basis[last],
                repeats[last],
            )
            inverse[:, drop] = inverse[:, last]
            basis, repeats = basis[:last], repeats[:last]
    return np.bincount(basis, repeats, len(combinations))


def pack_greedily(remaining: list[int]) -> list[Pattern]:
    """Fill each sequence with the longest chunks that fit, consuming ``remaining`` in place."""
    patterns = []
    while available := [length for length, count in enumerate(remaining) if count]:
        lengths = []
        capacity = len(remaining) - 1
        end = len(available)
        while end := bisect_right(available, capacity, hi=end):
            length, end = available[end - 1], end - 1
            copies = min(remaining[length], capacity // length)
            lengths += [length] * copies
            capacity -= length * copies
        patterns.append(_allocate_pattern(remaining, tuple(lengths), max(remaining)))
    return patterns


def _allocate_pattern(
    remaining: list[int], lengths: tuple[int, ...], limit: int
) -> Pattern:
    """Allocate up to ``limit`` sequences, as ``remaining`` allows, and deduct their chunks."""
    repeats = min(
        limit, *(remaining[length] // lengths.count(length) for length in set(lengths))
    )
    for length in lengths:
        remaining[length] -= repeats
    return lengths, repeats
