"""Two separate feature views for document classifiers: text content and page metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    regexp_count,
)

from bandfunnel.llm import arrays

_WORD_SLOTS = 128
_BYTE_SLOTS = 129
TEXT_WIDTH = _WORD_SLOTS + _BYTE_SLOTS + 2
METADATA_WIDTH = 256


def text_view(texts: pa.Array) -> np.ndarray:
    """Compute hashed word frequencies, byte frequencies, and word and bigram repetition ratios for each text.

    All features are square-root transformed to give more weight to rare signals of low quality.
    """
    data, byte_offsets = arrays.byte_view(texts)
    starts, ends = arrays.word_spans(~arrays.is_space(data), byte_offsets)
    word_hashes = arrays.word_hashes(data, starts, ends)
    word_rows = arrays.find_segment_indices(byte_offsets, starts)
    is_same_row = word_rows[:-1] == word_rows[1:]
    bigram_hashes = (word_hashes[:-1] * arrays.HASH_MULTIPLIER + word_hashes[1:])[
        is_same_row
    ]
    byte_rows = np.repeat(np.arange(len(texts)), np.diff(byte_offsets))
    features = [
        _slot_frequencies(
            word_rows,
            (word_hashes % _WORD_SLOTS).astype(np.int64),
            len(texts),
            _WORD_SLOTS,
        ),
        _slot_frequencies(
            byte_rows, np.minimum(data, _BYTE_SLOTS - 1), len(texts), _BYTE_SLOTS
        ),
        _repetition_ratio(word_rows, word_hashes, len(texts)),
        _repetition_ratio(word_rows[1:][is_same_row], bigram_hashes, len(texts)),
    ]
    return np.sqrt(np.hstack(features))


def metadata_slots(
    text: Column, categories: Sequence[str], sizes: Sequence[str]
) -> Column:
    """Return hashed feature indices for the categories, their feature cross, and log-binned size and layout metrics."""
    lines = regexp_count(text, lit("\n")) + 1
    category_cols = [col(name).cast("string") for name in categories]
    size_bins = [
        floor(2 * log2(size + 1.0))
        for size in (*map(col, sizes), lines, octet_length(text) / lines)
    ]
    features = [*category_cols, concat_ws("\n", *category_cols), *size_bins]
    return array(
        *[
            pmod(F.hash(lit(i), feature), lit(METADATA_WIDTH))
            for i, feature in enumerate(features)
        ]
    )


def metadata_view(indices: pa.Array) -> np.ndarray:
    """Multi-hot encode the feature indices from :func:`metadata_slots`."""
    encoded = np.zeros((len(indices), METADATA_WIDTH))
    encoded[
        np.repeat(np.arange(len(indices)), np.diff(indices.offsets)), indices.flatten()
    ] = 1
    return encoded


def _slot_frequencies(
    rows: np.ndarray, slots: np.ndarray, row_count: int, width: int
) -> np.ndarray:
    counts = np.bincount(rows * width + slots, minlength=row_count * width).reshape(
        row_count, width
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_ratio(
    rows: np.ndarray, hashes: np.ndarray, row_count: int
) -> np.ndarray:
    sorted_keys = np.sort(rows << 32 | (hashes >> 32).astype(np.int64))
    return _slot_frequencies(rows, np.diff(sorted_keys, prepend=-1) == 0, row_count, 2)[
        :, 1:
    ]
