"""Tokenize texts with a ``tokenizers`` file, caching the token ids of each distinct word.

Byte-level and word-level BPE never merge a word with the whitespace, comma or period that follows it. Splitting a
text at those boundaries and concatenating each word's token ids therefore gives the same result as encoding it whole.
"""

import os
from collections.abc import Callable
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bandfunnel.llm import arrays

# Approximate batch size at which encoding performs best.
BATCH_BYTES = 1 << 21

_REMEMBERED_BYTES = 48 << 20
_SLOTS = 1 << 23
_WORDS_PER_CALL = 64
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_PROBE = "It's  1,024 words.\n\n  Ünï\u00a0 code,\tof the end \r\n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of documents, with document boundary and sentence end offsets."""

    ids: np.ndarray
    borders: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Encodes documents without special tokens and appends ``end_id`` to each.

    Raises ``ValueError`` if the tokenizer encodes words differently in isolation.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        # Cached words, their token ids, and one word index per hash slot. Unused slots point to the empty word.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._places = np.zeros(_SLOTS, np.int32)
        self.id_limit = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE])).ids.tolist() != [*expected_ids, end_id]:
            raise ValueError(f"{path} does not encode a text word by word")

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null texts. A sentence ends at a line break, or with a word that ends in ``.!?``."""
        data, byte_offsets = arrays.byte_view(texts)
        word_offsets = _find_word_boundaries(data, byte_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = pc.dictionary_encode(words)
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)

        token_offsets = arrays.lengths_to_offsets(
            pc.list_value_length(ids_per_word).to_numpy()
        )
        doc_offsets = token_offsets[np.searchsorted(word_offsets, byte_offsets)]
        ids = np.insert(
            ids_per_word.flatten().to_numpy(), doc_offsets[1:], self._end_id
        )
        splits = word_offsets[1:-1]
        ends = token_offsets[1:-1][
            np.isin(data[splits - 1], _SENTENCE_ENDS)
            | np.isin(data[splits], list(b"\r\n"))
        ]
        ends = ends[(np.diff(ends, prepend=-1) > 0) & ~np.isin(ends, doc_offsets)]
        return EncodedBatch(
            ids,
            doc_offsets + np.arange(len(doc_offsets)),
            ends + arrays.find_segment_indices(doc_offsets, ends),
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            num_retained = len(self._words) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
            self._places[self._places >= num_retained] = 0
        data, offsets = arrays.byte_view(distinct_words)
        slots = arrays.word_hashes(data, offsets[:-1], offsets[1:]) % _SLOTS
        cache_indices = self._places[slots]
        is_miss = np.array(
            pc.not_equal(self._words.take(cache_indices), distinct_words), bool
        )
        if len(uncached_words := distinct_words.filter(is_miss)):
            self._ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
            self._places[slots[is_miss]] = cache_indices[is_miss] = len(
                self._words
            ) + np.arange(len(uncached_words))
            self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids, counts = [], []
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(np.concatenate(counts)), np.array(ids, np.uint32)
        )


def make_encoder_getter(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for the current Python worker's encoder, whose word cache is reused across tasks."""
    # Each worker keeps its own copy of a broadcast variable across tasks and releases it when the job ends.
    encoder_cache = spark.sparkContext.broadcast([])

    def get_encoder() -> Encoder:
        if not encoder_cache.value:
            # Each task has one CPU core, so tokenizer threads would only increase memory usage.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder_cache.value.append(Encoder(path, end_id))
        return encoder_cache.value[0]

    return get_encoder


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, ASCII whitespace after non-whitespace, and ``.`` or ``,`` after ``a-z``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] = (before > 0x20) & arrays.is_space(after)
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    is_boundary[2:] &= before != 0xC2
    is_boundary[3:] &= (before[:-1] < 0xE1) | (before[:-1] > 0xE3)
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
