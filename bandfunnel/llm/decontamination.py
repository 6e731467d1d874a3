"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its minimum k-gram hash. Identical windows select the same k-gram,
so every window that a document shares with a benchmark item yields a matching fingerprint.
The corpus is scanned once. Its fingerprints are filtered map-side against a bitset of benchmark fingerprints.
Each hit is expanded to the windows that selected it, and only those are joined to the benchmark on their exact words.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
)

from bandfunnel.llm import arrays
from bandfunnel.llm.corpus import (
    KEY_TYPE,
    covered_length,
    select_keyed_rows,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    text_or_empty,
)
from bandfunnel.operators.skew import salted_join
from bandfunnel.sources.scratch import materialize

# After ASCII lowercasing, a word is a run of digits, lowercase letters and non-ASCII characters.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_WORD = np.array([bool(_WORD.match(bytes([byte]))) for byte in range(256)])

_BATCH_BYTES = 1 << 20
_FILTER_BITS_PER_WINDOW = 1024
# Cap the broadcast at 32 MB. A denser bitset sends more false positives to the join but has no false negatives.
_MAX_FILTER_BITS = 1 << 28

_WINDOW = ("fingerprint", "words")
_WINDOW_COLUMNS = "begin int, end int, fingerprint bigint, words binary"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find all spans where a document shares ``window_words`` consecutive words with a benchmark item.

    A shorter, non-empty item counts as a single window. Null and empty texts never match, and an empty
    benchmark produces no matches. Duplicate items count once. Items with a null id still match but are
    omitted from ``item_ids``. Duplicate documents each produce an output row.

    Args:
        documents: ``doc_id`` and ``text``.
        benchmark: ``item_id`` and ``text``.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, the matched ``spans`` as word offsets, their word count
        ``n_hit``, the sorted ``item_ids`` as strings, ``contaminated``, and the original row as ``document``.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_windows = materialize(
        items.mapInArrow(
            partial(_hash_item_windows, window_words),
            f"item_id string, {_WINDOW_COLUMNS}",
        )
    )
    lengths = [
        length
        for (length,) in item_windows.select(col("end") - col("begin"))
        .distinct()
        .collect()
    ]
    bit_set = documents.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitset(item_windows)
    )

    scan = partial(_probe_documents, lengths, bit_set)
    scanned = materialize(
        select_keyed_texts(documents).mapInArrow(
            scan, f"key {KEY_TYPE}, n_words bigint, {_WINDOW_COLUMNS}"
        )
    )
    word_counts = scanned.where(col("n_words").isNotNull()).select("key", "n_words")
    candidates = scanned.where(col("n_words").isNull()).drop("n_words")
    matches = materialize(
        salted_join(
            candidates, item_windows.select(*_WINDOW).distinct(), _WINDOW, "left_semi"
        ).distinct()
    )

    results = word_counts.distinct().join(merge_spans(matches), "key", "left")
    results = results.join(_find_matched_items(matches, item_windows), "key", "left")
    return salted_join(
        select_keyed_rows(documents), results, ["key"], keys_from=word_counts
    ).select(
        col("key.id").alias("doc_id"),
        "n_words",
        spans_or_empty().alias("spans"),
        covered_length(spans_or_empty()).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("spans").isNotNull().alias("contaminated"),
        "document",
    )


def _find_matched_items(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the sorted ``item_ids`` per ``key``. Each document's windows are deduplicated before the join."""
    doc_windows = matches.select("key", *_WINDOW).distinct()
    matched_items = salted_join(
        doc_windows, item_windows.select("item_id", *_WINDOW).distinct(), _WINDOW
    )
    return matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _build_fingerprint_bitset(item_windows: DataFrame) -> np.ndarray:
    """Build a bitset of item fingerprints as a uint64 array of power-of-two length. False positives are possible."""
    n_bits = min(
        _MAX_FILTER_BITS,
        64 << (item_windows.count() * _FILTER_BITS_PER_WINDOW // 64).bit_length(),
    )
    bits = item_windows.select(pmod("fingerprint", lit(n_bits)).alias("bit"))
    bitmasks = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bit_set = np.zeros(n_bits // 64, np.int64)
    bit_set[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bit_set.view(np.uint64)


class _TokenizedBatch:
    """A batch of texts tokenized into words."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, byte_offsets = arrays.byte_view(pc.ascii_lower(texts))
        self._begins, self._ends = arrays.word_spans(
            _IN_WORD.take(self._data), byte_offsets
        )
        self._hashes = arrays.word_hashes(self._data, self._begins, self._ends)
        self._borders = np.searchsorted(self._begins, byte_offsets)
        self.counts = np.diff(self._borders)

    def windows(
        self, length: int, bit_set: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Return row indices and columns for windows of ``length`` words, optionally filtered by ``bit_set``."""
        fingerprints, first_window, window_count = self._winnow(length)
        if bit_set is not None:
            mask = (
                bit_set[(fingerprints >> 6) & (len(bit_set) - 1)] >> (fingerprints & 63)
                & 1
                == 1
            )
            fingerprints = fingerprints[mask]
            first_window = first_window[mask]
            window_count = window_count[mask]
        starts = arrays.concat_ranges(first_window, window_count)
        rows = arrays.find_segment_indices(self._borders, starts)
        in_bounds = starts + length <= self._borders[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        byte_spans = zip(
            self._begins[starts].tolist(),
            self._ends[starts + length - 1].tolist(),
            strict=True,
        )
        data = self._data.tobytes()
        return rows, [
            pa.array(starts - self._borders[rows], pa.int32()),
            pa.array(starts - self._borders[rows] + length, pa.int32()),
            pa.array(np.repeat(fingerprints, window_count)[in_bounds].view(np.int64)),
            pa.array(
                [
                    b" ".join(_WORD.findall(data, start, end))
                    for start, end in byte_spans
                ],
                pa.binary(),
            ),
        ]

    def _winnow(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each fingerprint with the start and length of the run of windows that selected it."""
        ngram_size = length // 2 + 1
        ngram_hashes = self._hashes
        for offset in range(1, ngram_size):
            ngram_hashes = (
                ngram_hashes[:-1] * arrays.HASH_MULTIPLIER + self._hashes[offset:]
            )
        min_indices = arrays.sliding_argmin(ngram_hashes, length - ngram_size + 1)
        first_window = np.flatnonzero(np.diff(min_indices, prepend=-1))
        return (
            ngram_hashes[min_indices[first_window]],
            first_window,
            np.diff(first_window, append=len(min_indices)),
        )


def _hash_item_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        tokenized = _TokenizedBatch(batch["text"])
        lengths = np.minimum(tokenized.counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows, columns = tokenized.windows(length)
            names = ["item_id", "begin", "end", "fingerprint", "words"]
            yield pa.record_batch(
                [batch["item_id"].take(rows), *columns], names
            ).filter(lengths[rows] == length)


def _probe_documents(
    lengths: Sequence[int], bit_set: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row with ``n_words`` per document and one row with null ``n_words`` per candidate window."""
    names = ["key", "n_words", "begin", "end", "fingerprint", "words"]
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        tokenized = _TokenizedBatch(batch["text"])
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int32(), pa.int32(), pa.int64(), pa.binary())
        ]
        yield pa.record_batch(
            [batch["key"], pa.array(tokenized.counts), *null_columns], names
        )
        for length in lengths:
            rows, columns = tokenized.windows(length, bit_set.value)
            yield pa.record_batch(
                [batch["key"].take(rows), pa.nulls(len(rows), pa.int64()), *columns],
                names,
            )
