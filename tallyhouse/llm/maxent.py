"""Training and inference for a hashed maximum-entropy model with a class-factored softmax.

The output space has ``SLOTS`` slots, split into ``WIDTH`` classes of ``WIDTH`` slots each, and

    P(slot | history) = P(class | history) * P(slot | class, history).

Each factor is a softmax over the log prior plus one weight row per history feature. The row is
selected by hashing the feature, combined with the class for the second factor. With all weights
zero, the model reduces to its prior. See Goodman, "Classes for Fast Maximum Entropy Training"
(2001), and Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models"
(2011).
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.batches import hash_pairs

WIDTH = 32
SLOTS = WIDTH * WIDTH

# Look-back offsets of each feature's context tokens: a bigram, a trigram, and a skip-gram.
FEATURES = ((1,), (1, 2), (2,))
HISTORY = max(map(max, FEATURES))

# Each feature has its own rows, so the many rare trigrams do not collide with other features.
_ROWS_PER_FEATURE = 1 << 14
ROWS = len(FEATURES) * _ROWS_PER_FEATURE
_FEATURE_ROW_OFFSETS = np.arange(0, ROWS, _ROWS_PER_FEATURE)[:, None]

_BATCH_TOKENS = 1000
# Features are hashed for several batches at once.
_BLOCK_TOKENS = 8 * _BATCH_TOKENS
# Initial update count for each row, which damps its first gradient steps.
_PRIOR_VISITS = 25.0

_PAIRS_PER_ROW = WIDTH // 2
_PAIR_COLUMNS = np.tile(np.arange(_PAIRS_PER_ROW), _BATCH_TOKENS)
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))


class MaxEntModel:
    """A maximum-entropy model with a slot prior proportional to ``prior_mass``.

    The model holds its own copy of ``weights``. Its methods take a sequence of ``token_ids``, the
    ``positions`` to predict (each at least ``HISTORY``), and the ``target_slots`` observed there.
    """

    def __init__(self, prior_mass: np.ndarray, weights: np.ndarray):
        # The priors are stored as log probabilities to keep the softmax from overflowing.
        slot_probs = np.maximum(prior_mass / prior_mass.sum(), 1e-20).reshape(
            WIDTH, WIDTH
        )
        class_probs = slot_probs.sum(axis=1)
        # One row of P(slot | class) per class, followed by one row of P(class).
        prior_probs = np.vstack([slot_probs / class_probs[:, None], class_probs])
        self._priors = np.log(prior_probs).astype(np.float32)
        self.weights = _aligned_copy(weights)

    def log10_probabilities(
        self, token_ids: np.ndarray, positions: np.ndarray, target_slots: np.ndarray
    ) -> np.ndarray:
        """Return log10 P(slot | history) for each position."""
        log_probs = np.zeros(len(positions))
        for batch, prior_rows, rows, target_indexes in _iter_factor_batches(
            token_ids, positions, target_slots
        ):
            scores, normalizer = self._softmax(
                prior_rows, self.weights.take(rows, axis=0)
            )
            log_probs[batch] += np.log10(scores.take(target_indexes) / normalizer)
        return log_probs

    def learn(
        self,
        token_ids: np.ndarray,
        positions: np.ndarray,
        target_slots: np.ndarray,
        rate: float,
    ) -> None:
        """Run one epoch of mini-batch gradient ascent on the log likelihood, in input order.

        A row's step size decays with the square root of its update count. It also decreases with
        the row's updates within the batch, which are applied at once and would otherwise overshoot.
        """
        update_counts = np.full(ROWS, _PRIOR_VISITS, np.float32)
        for _, prior_rows, rows, target_indexes in _iter_factor_batches(
            token_ids, positions, target_slots
        ):
            batch_weights = self.weights.take(rows, axis=0)
            scores, normalizer = self._softmax(prior_rows, batch_weights)
            # Gradient w.r.t. the logits, scaled by -normalizer. The step size cancels that factor.
            scores.ravel()[target_indexes] -= normalizer
            counts_before = update_counts.take(rows)
            np.add.at(update_counts, rows.ravel(), np.float32(1))
            counts_after = update_counts.take(rows)
            step_sizes = -rate / (
                (np.sqrt(counts_after) + (counts_after - counts_before) / 4)
                * normalizer
            )
            for feature_rows, feature_weights, step_size in zip(
                rows, batch_weights, step_sizes
            ):
                _scatter_add_rows(
                    self.weights,
                    feature_rows,
                    feature_weights,
                    np.einsum("ij,i->ij", scores, step_size),
                )

    def _softmax(
        self, prior_rows: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalised probabilities under the feature weights, and their row sums."""
        logits = self._priors.take(prior_rows, axis=0)
        for feature_weights in weights:
            logits += feature_weights
        scores = np.exp(logits, out=logits)
        return scores, np.einsum("ij->i", scores)


def _iter_factor_batches(
    token_ids: np.ndarray, positions: np.ndarray, target_slots: np.ndarray
) -> Iterator[tuple]:
    """Yield, per batch and softmax factor: the batch slice, the prior rows, each feature's weight
    rows, and the indexes of the targets in the batch's flattened probabilities.
    """
    flat_offsets = np.arange(_BLOCK_TOKENS) % _BATCH_TOKENS * WIDTH
    for block in _iter_slices(len(positions), _BLOCK_TOKENS):
        classes = (target_slots[block] // WIDTH).astype(np.int64)
        prior_rows = np.stack([np.full_like(classes, WIDTH), classes])
        target_indexes = (
            np.stack([classes, target_slots[block] - classes * WIDTH])
            + flat_offsets[: len(classes)]
        )
        hashes = np.stack(
            [
                _hash_feature(token_ids, positions[block], offsets)
                for offsets in FEATURES
            ]
        )
        rows = (hashes.view(np.int64) + prior_rows[:, None]) & (_ROWS_PER_FEATURE - 1)
        for local_batch in _iter_slices(len(classes), _BATCH_TOKENS):
            batch = slice(
                block.start + local_batch.start, block.start + local_batch.stop
            )
            for factor_prior_rows, factor_rows, factor_targets in zip(
                prior_rows, rows, target_indexes
            ):
                yield batch, factor_prior_rows[local_batch], factor_rows[
                    :, local_batch
                ] + _FEATURE_ROW_OFFSETS, factor_targets[local_batch]


def _hash_feature(
    token_ids: np.ndarray, positions: np.ndarray, offsets: tuple[int, ...]
) -> np.ndarray:
    hashes = np.ones(len(positions), np.uint64)
    for offset in offsets:
        hashes = hash_pairs(
            hashes, token_ids.take(positions - offset).astype(np.uint64)
        )
    return hashes


def _scatter_add_rows(
    weights: np.ndarray, rows: np.ndarray, row_weights: np.ndarray, updates: np.ndarray
) -> None:
    """Apply ``weights[rows] += updates``, accumulating the updates for duplicate row indexes.

    ``row_weights`` must hold ``weights[rows]`` and is modified in place. Each row's last update is
    applied as a whole-row write. Earlier updates are then added element-wise, which is much slower,
    although viewing pairs of floats as complex numbers makes it twice as fast.
    """
    row_weights += updates
    weights.view(_ROW_DTYPE).ravel()[rows] = row_weights.view(_ROW_DTYPE).ravel()
    update_indexes = np.arange(len(rows), dtype=np.int16)
    last_update = np.empty(len(weights), np.int16)
    last_update[rows] = update_indexes
    (earlier_updates,) = (last_update.take(rows) != update_indexes).nonzero()
    flat_indexes = (rows.take(earlier_updates) * _PAIRS_PER_ROW).repeat(_PAIRS_PER_ROW)
    flat_indexes += _PAIR_COLUMNS[: len(flat_indexes)]
    update_pairs = updates.take(earlier_updates, axis=0).view(np.complex64)
    np.add.at(weights.view(np.complex64).ravel(), flat_indexes, update_pairs.ravel())


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-aligned copy, so that reading a row touches two cache lines, not three."""
    buffer = np.empty(weights.nbytes + _ROW_DTYPE.itemsize, np.uint8)
    offset = -buffer.ctypes.data % _ROW_DTYPE.itemsize
    aligned = np.ndarray(weights.shape, np.float32, buffer, offset)
    aligned[:] = weights
    return aligned


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))
