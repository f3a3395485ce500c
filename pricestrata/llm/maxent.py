"""Training and inference for a hashed maximum-entropy language model (Mikolov et al., 2011).

A two-level softmax predicts a symbol's class and then its index within the class (Goodman, 2001),
so the cost per token is twice the number of classes rather than its square. At each level, every
context feature is hashed to a row of a shared weight table, and those rows are added to the
unigram logits.
"""

from collections.abc import Iterator, Sequence
from copy import copy

import numpy as np

_BATCH_TOKENS = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOGIT_LIMIT = 40


class MaxEnt:
    """A language model over ``classes ** 2`` symbols, initialised to their unigram distribution.

    Each entry in ``features`` lists the distances back to the context symbols it combines:
    ``(1, 2)`` is a trigram, and ``(2,)`` skips the previous symbol. ``seen`` holds the number of
    training tokens for each row of the weight table.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        classes: int,
        features: Sequence[Sequence[int]],
        table_bits: int,
    ):
        self.classes = classes
        self.features = features
        self.table_bits = table_bits
        by_frequency = np.argsort(-frequencies, kind="stable")
        self._ranks = np.argsort(by_frequency)
        grid = frequencies[by_frequency].reshape(classes, classes)
        priors = np.vstack([grid.sum(axis=1), grid])
        self._unigram = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self.weights = np.zeros((1 << table_bits, classes), np.float32)
        self.seen = np.zeros(1 << table_bits)

    def __setstate__(self, state: dict) -> None:
        """Give a copied or unpickled model its own arrays, which NumPy allocates on huge pages."""
        vars(self).update(
            state, weights=state["weights"].copy(), seen=state["seen"].copy()
        )

    def copy(self) -> "MaxEnt":
        """Return a copy that can be trained without modifying this model."""
        return copy(self)

    def log10_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's log10 probability given the preceding symbols in its text.

        ``offsets`` holds the text boundaries within ``symbols``.
        """
        contexts = self._contexts(symbols, offsets)
        probs = np.ones(len(symbols))
        for softmax_ids, targets in self._steps(symbols):
            for batch in _batch_slices(len(symbols)):
                odds = self._odds(
                    self._rows(contexts[:, batch], softmax_ids[batch]),
                    softmax_ids[batch],
                )
                target_odds = odds.take(
                    np.arange(0, odds.size, self.classes) + targets[batch]
                )
                probs[batch] *= target_odds / np.einsum("ij->i", odds)
        return np.log10(probs)

    def learn(self, symbols: np.ndarray, offsets: np.ndarray, rate: float) -> None:
        """Run one epoch of stochastic gradient ascent on the log-likelihood, in shuffled batches.

        Tokens with the same context are pooled to share one softmax evaluation and one update.
        """
        contexts = self._contexts(symbols, offsets)
        context_keys = contexts.sum(axis=0).view(np.int64)
        for softmax_ids, targets in self._steps(symbols):
            order, pools = _assign_pools(context_keys + softmax_ids)
            for batch in _batch_slices(len(symbols)):
                indices = order[batch]
                pool_ids = pools[batch] - pools[batch.start]
                examples = np.empty(pool_ids[-1] + 1, np.intp)
                examples[pool_ids] = indices
                pool_softmax_ids = softmax_ids.take(examples)
                pool_sizes = np.bincount(pool_ids).astype(np.float64)
                rows = self._rows(contexts.take(examples, axis=1), pool_softmax_ids)
                odds = self._odds(rows, pool_softmax_ids)
                gradient = _scale_rows(odds, -pool_sizes / np.einsum("ij->i", odds))
                np.add.at(
                    gradient.ravel(),
                    pool_ids * self.classes + targets.take(indices),
                    np.float32(1),
                )
                self._ascend(
                    rows.ravel(), gradient, np.tile(pool_sizes, len(rows)), rate
                )

    def _contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash the context for each feature and token, padding each text's start with one symbol."""
        position = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        codes = (symbols + 1).astype(np.uint64)
        contexts = np.empty((len(self.features), len(symbols)), np.uint64)
        for feature_index, (hashes, distances) in enumerate(
            zip(contexts, self.features, strict=True)
        ):
            hashes[:] = (feature_index + 1) << 32
            for distance in distances:
                hashes[distance:] += codes[:-distance] * (
                    position[distance:] >= distance
                )
                hashes *= _HASH_MULTIPLIER
                hashes ^= hashes >> np.uint64(29)
        return contexts

    def _steps(self, symbols: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the softmax ids and targets for each of the two levels.

        Softmax 0 predicts the class, and softmax ``1 + class`` predicts the index within it.
        """
        classes, within_class = (
            part.take(symbols) for part in np.divmod(self._ranks, self.classes)
        )
        return [(np.zeros_like(classes), classes), (classes + 1, within_class)]

    def _rows(self, contexts: np.ndarray, softmax_ids: np.ndarray) -> np.ndarray:
        hashes = (contexts + softmax_ids.view(np.uint64)) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.table_bits)).view(np.int64)

    def _odds(self, rows: np.ndarray, softmax_ids: np.ndarray) -> np.ndarray:
        """Return the unnormalised output probabilities of each softmax."""
        logits = self._unigram.take(softmax_ids, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)

    def _ascend(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        token_counts: np.ndarray,
        rate: float,
    ) -> None:
        """Apply the same ``gradient`` to each feature's ``rows``, concatenated feature by feature.

        A row's step size decays with both its cumulative token count and its count in this batch.
        """
        prior_counts = self.seen.take(rows)
        np.add.at(self.seen, rows, token_counts)
        batch_counts = self.seen.take(rows) - prior_counts
        step_sizes = 1 / (
            np.sqrt(1 + prior_counts / self.classes) / rate + batch_counts / 2
        )

        def compute_updates(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            idx = np.flatnonzero(mask)
            return rows.take(idx), _scale_rows(
                gradient.take(idx, axis=0, mode="wrap"), step_sizes.take(idx)
            )

        # Overwrite rows that occur only once, which is much faster than a scatter-add.
        target_rows, updates = compute_updates(batch_counts == token_counts)
        updates += self.weights.take(target_rows, axis=0)
        row_dtype = f"V{self.weights[0].nbytes}"
        self.weights.view(row_dtype).put(target_rows, updates.view(row_dtype))

        # Scatter-add the repeated rows, using a complex64 view to update two weights per index.
        target_rows, updates = compute_updates(batch_counts != token_counts)
        num_pairs = self.classes // 2
        table, deltas = (
            values.view(np.complex64).ravel() for values in (self.weights, updates)
        )
        np.add.at(
            table,
            (target_rows[:, None] * num_pairs + np.arange(num_pairs)).ravel(),
            deltas,
        )


def _assign_pools(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool tokens by key. Return a shuffled token order with contiguous pools, and the pool ids.

    A key with n tokens is split into about sqrt(n) pools, so frequent contexts still get many
    gradient steps.
    """
    positions = np.arange(len(keys), dtype=np.uint64)
    index_bits = np.uint64(len(keys).bit_length())

    def group_by_hash(
        hashes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Packing the token index into the low bits of the hash and sorting is faster than argsort.
        packed = np.sort(
            hashes * _HASH_MULTIPLIER >> index_bits << index_bits | indices
        )
        hashes = packed >> index_bits
        return (
            packed ^ hashes << index_bits,
            np.r_[0, np.cumsum(hashes[1:] != hashes[:-1])],
        )

    order, group_ids = group_by_hash(keys.view(np.uint64), positions)
    num_pools = np.sqrt(np.bincount(group_ids)).astype(np.uint32).take(group_ids)
    order, pools = group_by_hash(
        group_ids.view(np.uint64) << index_bits
        | positions.astype(np.uint32) % num_pools,
        order,
    )
    return order.view(np.int64), pools


def _scale_rows(matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,i->ij", matrix, factors.astype(np.float32))


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _BATCH_TOKENS) for start in range(0, count, _BATCH_TOKENS)
    )
