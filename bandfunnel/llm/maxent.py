"""A hashed maximum-entropy language model with a class-factored softmax, on sparse NumPy batches.

The design follows Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011):

    P(word | history) = P(class | history) * P(bin | class, history) * P(word | bin)

The vocabulary is split into bins of similar total frequency, and consecutive bins form a class. The first two
factors are small softmaxes. Their logits start at the log frequencies, and each n-gram or skip-gram feature of the
history adds a row from a hashed weight table. The last factor is the word's relative frequency within its bin.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bandfunnel.llm import arrays

# The number of classes, and also the number of bins per class.
FAN_OUT = 16
BINS = FAN_OUT * FAN_OUT

# The input (word or class) and lookback distances of each feature: three n-grams and two skip-grams.
_FEATURES = (
    ("word", (1,)),
    ("word", (1, 2)),
    ("class", (1, 2, 3)),
    ("word", (2,)),
    ("class", (4, 5, 6)),
)
HISTORY = max(max(distances) for _, distances in _FEATURES)

# All features of a token are updated at once, so the step size is scaled down by the number of features.
_STEP = 2 / len(_FEATURES)
# Added to the denominator of each update to keep the weights of rare features near zero.
_DAMPING_COUNT = 12.0

_TOKENS_PER_ROW = 16
# At the maximum size, each task loads 42 MB of weights and emits 84 MB of counts.
_MIN_TABLE_BITS, _MAX_TABLE_BITS = 14, 16


def table_bits_for(n_tokens: int) -> int:
    """Return the log2 table size for about one row per 16 training tokens, clamped to fit in task memory."""
    return min(
        max((n_tokens // _TOKENS_PER_ROW).bit_length(), _MIN_TABLE_BITS),
        _MAX_TABLE_BITS,
    )


def compute_weight_update(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute a gradient ascent update, scaled per weight by its counts as in iterative scaling."""
    return (
        _STEP * (observed - expected) / ((observed + expected) / 2 + _DAMPING_COUNT)
    ).astype(np.float32)


class Tokens(NamedTuple):
    """Concatenated documents: each token's word hash and bin, and the document offsets (``borders``).

    The first ``context`` tokens are not predicted. They provide the history for a document split across chunks.
    """

    words: np.ndarray
    bins: np.ndarray
    borders: np.ndarray
    context: int = 0


class MaxEnt(NamedTuple):
    """Model parameters: each bin's smoothed count, and weights indexed by softmax, feature, hashed row and outcome."""

    bin_mass: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, bin_mass: np.ndarray, table_bits: int) -> "MaxEnt":
        """Create a model with zero weights, which predicts smoothed unigram frequencies."""
        return cls(
            bin_mass,
            np.zeros((2, len(_FEATURES), 1 << table_bits, FAN_OUT), np.float32),
        )

    def log10_bin_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each token's class and bin, given the preceding tokens in its document."""
        log_probs = np.zeros(len(tokens.bins) - tokens.context)
        for _, targets, probabilities in self._softmaxes(tokens):
            log_probs += np.log10(probabilities[np.arange(len(targets)), targets])
        return log_probs

    def count(self, tokens: Tokens, counts: np.ndarray) -> None:
        """Add each weight's observed and expected counts to ``counts``. Their difference is the gradient."""
        for level, (feature_rows, targets, probabilities) in enumerate(
            self._softmaxes(tokens)
        ):
            # Viewing float pairs as complex numbers adds two outcomes at once. The cost is independent of table size.
            pairs = probabilities.view(np.complex64).reshape(-1)
            width = FAN_OUT // 2
            columns = np.tile(np.arange(width), len(targets))
            for (observed, expected), rows in zip(
                counts[:, level].swapaxes(0, 1), feature_rows, strict=True
            ):
                np.add.at(observed.reshape(-1), rows * FAN_OUT + targets, np.float32(1))
                np.add.at(
                    expected.view(np.complex64).reshape(-1),
                    np.repeat(rows * width, width) + columns,
                    pairs,
                )

    def _softmaxes(
        self, tokens: Tokens
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """Yield the per-feature row indices, targets and probabilities of the class softmax, then the bin softmax."""
        classes, bins_in_class = np.divmod(tokens.bins[tokens.context :], FAN_OUT)
        mass = self.bin_mass.reshape(FAN_OUT, FAN_OUT).astype(np.float32)
        row_mask = self.weights.shape[2] - 1
        class_rows = [
            (hashes & row_mask).astype(np.intp) for hashes in _feature_hashes(tokens)
        ]
        class_salts = (
            arrays.mix_bits(np.arange(FAN_OUT, dtype=np.uint64)) & row_mask
        ).astype(np.intp)[classes]
        bin_rows = [rows ^ class_salts for rows in class_rows]
        yield class_rows, classes, _softmax(
            self.weights[0], class_rows, mass.sum(axis=1)
        )
        yield bin_rows, bins_in_class, _softmax(
            self.weights[1], bin_rows, mass.take(classes, axis=0)
        )


def _feature_hashes(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield the per-token hashes of each feature. History before the start of a document is zero-padded."""
    positions = np.arange(len(tokens.bins)) - np.repeat(
        tokens.borders[:-1], np.diff(tokens.borders)
    )
    inputs = {
        "word": tokens.words.astype(np.uint64) + 1,
        "class": tokens.bins.astype(np.uint64) // FAN_OUT + 1,
    }
    for kind, distances in _FEATURES:
        hashes = np.uint64(0)
        for distance in distances:
            hashes = (
                hashes + np.roll(inputs[kind], distance) * (positions >= distance)
            ) * arrays.HASH_MULTIPLIER
        yield hashes[tokens.context :] >> 32


def _softmax(
    tables: np.ndarray, feature_rows: list[np.ndarray], mass: np.ndarray
) -> np.ndarray:
    scores = tables[0].take(feature_rows[0], axis=0)
    for table, rows in zip(tables[1:], feature_rows[1:], strict=True):
        scores += table.take(rows, axis=0)
    # Clip to avoid float32 overflow and underflow. The result is still a valid distribution.
    np.exp(scores.clip(-25, 25, out=scores), out=scores)
    scores *= mass
    scores /= np.einsum("ij->i", scores)[:, None]
    return scores
