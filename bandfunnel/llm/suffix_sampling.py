"""Minimizer sampling of the suffixes that must be sorted to find all duplicate substrings of a given length.

Each substring of that length is a window, represented by the suffix that starts at its minimizer (the short
substring with the smallest hash). Equal windows select the same relative position, and adjacent windows usually
select the same suffix, so a sparse suffix array of about one position in 85 finds every 200-byte duplicate.

All windows of a suffix contain its first bytes, called the core. The core's hash is the partition key for the
merge. If too many distinct suffixes share a core, as at the boundary of a very frequent passage, that hot core's
windows are split across several earlier suffixes with longer cores, down to one suffix per window if necessary.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from bandfunnel.llm import arrays

_BATCH_BYTES = 1 << 18
_SPLIT_WAYS = 4


class _Suffixes(NamedTuple):
    """Suffix ``start`` offsets, and the byte ranges ``[begin, end)`` covered by their windows."""

    start: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return self._make(column[mask] for column in self)


class _TextChunk:
    """Concatenated texts, or a slice of one long text, with prefix sums to hash any substring in constant time."""

    def __init__(
        self, keys: pa.Array, data: np.ndarray, offsets: np.ndarray, powers: np.ndarray
    ) -> None:
        self.keys = keys
        self.data = data
        self.borders = offsets
        self._inverse_powers = powers[1, : len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[0, : len(data)], out=self._sums[1:])

    def hashes(
        self, begins: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (
            (self._sums[ends] - self._sums[begins])
            * self._inverse_powers[begins]
            * arrays.HASH_MULTIPLIER
        )

    def rows(self, suffixes: _Suffixes, cores: pa.Array) -> pa.RecordBatch:
        text_indices = arrays.find_segment_indices(self.borders, suffixes.begin)
        positions = [
            pa.array(column - self.borders[text_indices], pa.int32())
            for column in suffixes
        ]
        return pa.record_batch(
            [self.keys.take(text_indices), cores, *positions],
            ["key", "core", *suffixes._fields],
        )


class SuffixSampler:
    """Samples suffixes for windows of ``window_length`` bytes from batches of ``key`` and ``text``."""

    def __init__(self, window_length: int) -> None:
        self._length = window_length
        self._seed_length = max(1, window_length // 6)
        # Maximum number of consecutive windows one suffix can represent, initially and after each split.
        self._reaches = [window_length - self._seed_length + 1]
        while self._reaches[-1] > 1:
            self._reaches.append(-(-self._reaches[-1] // _SPLIT_WAYS))

    def suffixes(
        self, hot_cores: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``key``, ``core``, ``start``, ``begin`` and ``end``. A null core marks a known duplicate."""
        for chunk in self._stretches(batches):
            suffixes, periodic = self._without_periods(
                chunk, self._at_least_hashes(chunk)
            )
            output_batches = [
                chunk.rows(periodic, pa.nulls(len(periodic.start), pa.int64()))
            ]
            for max_windows in self._reaches:
                suffixes = self._split(suffixes, max_windows)
                cores = self._cores(chunk, suffixes, max_windows)
                is_hot = (max_windows > 1) & (
                    hot_cores.searchsorted(cores, "right")
                    > hot_cores.searchsorted(cores)
                )
                output_batches.append(
                    chunk.rows(suffixes.where(~is_hot), pa.array(cores[~is_hot]))
                )
                if not is_hot.any():
                    break
                suffixes = suffixes.where(is_hot)
            yield pa.concat_batches(output_batches)

    def possible_cores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield every splittable ``core`` with the ``content`` hash of its suffix."""
        for chunk in self._stretches(batches):
            suffixes, _ = self._without_periods(chunk, self._at_least_hashes(chunk))
            for max_windows in self._reaches[:-1]:
                suffixes = self._split(suffixes, max_windows)
                content_hashes = chunk.hashes(suffixes.begin, suffixes.end).view(
                    np.int64
                )
                yield pa.record_batch(
                    [self._cores(chunk, suffixes, max_windows), content_hashes],
                    ["core", "content"],
                )

    def _stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_TextChunk]:
        """Yield chunks of bounded size. Chunks of a long text overlap so that each window is in exactly one."""
        chunk_size = _BATCH_BYTES + self._length - 1
        bases = np.array(
            [[arrays.HASH_MULTIPLIER], [pow(int(arrays.HASH_MULTIPLIER), -1, 1 << 64)]],
            np.uint64,
        )
        powers = np.cumprod(np.repeat(bases, chunk_size, axis=1), axis=1)
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            data, offsets = arrays.byte_view(batch["text"])
            for begin in range(0, len(data) - self._length + 1, _BATCH_BYTES):
                yield _TextChunk(
                    batch["key"],
                    data[begin : begin + chunk_size],
                    offsets - begin,
                    powers,
                )

    def _at_least_hashes(self, chunk: _TextChunk) -> _Suffixes:
        seed_hashes = chunk.hashes(
            slice(len(chunk.data) - self._seed_length + 1),
            slice(self._seed_length, None),
        )
        minimizers = arrays.sliding_argmin(seed_hashes, self._reaches[0])
        text_boundaries = np.concatenate(
            [chunk.borders, chunk.borders - self._length + 1]
        ).clip(0, len(minimizers))
        splits = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, text_boundaries
        )
        suffixes = _Suffixes(
            minimizers[splits[:-1]].astype(np.int64),
            splits[:-1],
            splits[1:] + self._length - 1,
        )
        return suffixes.where(
            suffixes.end
            <= chunk.borders[
                arrays.find_segment_indices(chunk.borders, suffixes.begin) + 1
            ]
        )

    def _without_periods(
        self, chunk: _TextChunk, suffixes: _Suffixes
    ) -> tuple[_Suffixes, _Suffixes]:
        """Drop redundant suffixes in periodic text, which would otherwise produce one suffix per period.

        Returns the remaining suffixes, including the first of each periodic span, and the periodic spans.
        """
        start, begin, end = suffixes
        content_hashes = chunk.hashes(begin, end)
        matches_next = (content_hashes[:-1] == content_hashes[1:]) & (
            end[:-1] - begin[1:] == self._length - 1
        )
        firsts, lasts = arrays.word_spans(matches_next, np.array([0]))
        keep_mask = np.ones(len(start), bool)
        is_periodic = np.zeros(len(firsts), bool)
        for i, (first, last) in enumerate(zip(firsts, lasts, strict=True)):
            passage = chunk.data[begin[first] : end[last]]
            period = begin[first + 1] - begin[first]
            if len(passage) >= self._length + 2 * period - 1 and np.array_equal(
                passage[period:], passage[:-period]
            ):
                keep_mask[first + 1 : last + 1], is_periodic[i] = False, True
        return suffixes.where(keep_mask), _Suffixes(
            start[firsts], begin[firsts], end[lasts]
        ).where(is_periodic)

    def _split(self, suffixes: _Suffixes, max_windows: int) -> _Suffixes:
        """Reassign each window to a suffix that starts fewer than ``max_windows`` bytes after the window's start."""
        start = suffixes.start[:, None] - max_windows * np.arange(_SPLIT_WAYS)
        begin = np.maximum(suffixes.begin[:, None], start - max_windows + 1)
        end = np.minimum(suffixes.end[:, None], start + self._length)
        return _Suffixes(start, begin, end).where(end - begin >= self._length)

    def _cores(
        self, chunk: _TextChunk, suffixes: _Suffixes, max_windows: int
    ) -> np.ndarray:
        return arrays.mix_bits(
            chunk.hashes(
                suffixes.start, suffixes.start + self._length - max_windows + 1
            )
        ).view(np.int64)
