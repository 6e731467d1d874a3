"""Tests for sparse suffix array deduplication against brute-force window counts, and its merge against a full sort."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandfunnel.llm import queries, string_merge, suffix_dedup
from bandfunnel.llm.string_merge import front_coded, merge_runs, shared_length
from bandfunnel.llm.suffix_dedup import remove_repeats
from bandfunnel.llm.suffix_sampling import SuffixSampler
from tests.llm import corpora
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, create_session


def _compute_duplicate_masks(texts, length):
    """Yield each text's bytes and a mask of those covered by a window that occurs more than once in the corpus."""
    encoded = [text.encode() for text in texts]
    counts = Counter(
        hash(text[start : start + length])
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    for text in encoded:
        mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = True
        yield np.frombuffer(text, np.uint8), mask


def _sample_suffixes(texts, hot_cores=()):
    batch = pa.record_batch({"key": list(range(len(texts))), "text": texts})
    return pa.Table.from_batches(
        SuffixSampler(200).suffixes(np.sort(np.int64(hot_cores)), [batch])
    ).to_pandas()


def test_removed_bytes_match_brute_force(result_of, corpus):
    documents = corpora.read_document_texts(corpus)
    expected = [
        (
            doc_id,
            len(data),
            mask.sum(),
            (np.diff(mask, prepend=0) == 1).sum(),
            sha256(data[~mask]).hexdigest(),
        )
        for (doc_id, _), (data, mask) in zip(
            documents,
            _compute_duplicate_masks([text for _, text in documents], 200),
            strict=True,
        )
    ]
    assert_same_rows(result_of(queries.repeated_passages, corpus), expected)


@pytest.mark.parametrize(
    ("length", "crowded", "in_memory"),
    [(2, 4096, 40), (14, 4096, 3), (14, 2, 999), (40, 3, 999)],
)
def test_removes_overlapping_repeats_from_small_alphabet_texts(
    spark, monkeypatch, length, crowded, in_memory
):
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_IN_MEMORY", in_memory)
    session = create_session(
        spark, LARGE_DATA_CONFIG | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab", k=rng.randrange(1, length + 9))) for _ in range(60)
    ]
    texts = [
        "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 9]) for _ in range(i % 6)
        )
        for i in range(90)
    ]
    texts += [
        "xy",
        "cd" * (length // 2 + 1),
        "efg" * length,
        "h" * length,
        "i" * (length + 1),
    ]
    result_df = remove_repeats(
        corpora.create_documents_df(session, texts), length, crowded
    )
    expected = enumerate(
        data[~mask].tobytes() for data, mask in _compute_duplicate_masks(texts, length)
    )
    assert_same_rows(result_df.select("doc_id", "kept_bytes"), expected)


def test_kept_text_drops_partial_utf8_characters(spark):
    result_df = remove_repeats(
        corpora.create_documents_df(spark, ["1 shared é!", "2 shared è?"]), min_bytes=8
    )
    assert_same_rows(
        result_df.select("kept_bytes", "kept_text"),
        [(b"1\xa9!", "1!"), (b"2\xa8?", "2?")],
    )


def test_sparse_suffixes_cover_each_window_exactly_once():
    text = corpora.prose(0, 100_000)
    suffixes = _sample_suffixes([text]).sort_values("begin")
    assert list(suffixes.begin) == [
        0,
        *(suffixes.end - 199)[:-1],
    ] and suffixes.end.max() == len(text.encode())
    assert (
        len(suffixes) < len(text) / 60 and len(_sample_suffixes(["la " * 50_000])) < 10
    )


def test_hot_core_suffixes_are_redistributed():
    shared_text = corpora.prose(999, 20)
    texts = [
        f"{corpora.prose(seed, 40)} {shared_text} {corpora.prose(seed + 300, 40)}"
        for seed in range(300)
    ]
    counts = _sample_suffixes(texts).core.value_counts()
    assert (
        counts.max() > 100
        and _sample_suffixes(texts, counts.index[counts > 10]).core.value_counts().max()
        <= 10
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_loser_tree_returns_sorted_order_and_common_prefix_lengths(runs):
    readers = list(map(iter, runs))
    merged = [
        (next(readers[run]), prefix_length)
        for run, prefix_length in merge_runs(list(map(front_coded, runs)))
    ]
    sorted_strings = sorted(string for run in runs for string in run)
    assert merged == [
        (pair[1], len(os.path.commonprefix(pair)))
        for pair in pairwise([b"", *sorted_strings])
    ]


def test_loser_tree_skips_known_common_prefixes(monkeypatch):
    strings = [b"p" * 500 + f"{i:04d}".encode() for i in range(800)]
    runs = [list(front_coded(strings[offset::8])) for offset in range(8)]
    bytes_compared = []

    def shared_length_spy(left, right, known_length):
        bytes_compared.append(shared_length(left, right, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(string_merge, "shared_length", shared_length_spy)
    assert len(list(merge_runs(runs))) == 800
    assert sum(bytes_compared) <= 7 * 500 + 4 * 800
