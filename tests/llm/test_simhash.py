"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import re

import numpy as np
import pytest
import xxhash

from bandfunnel.llm import queries
from bandfunnel.llm.hamming_trie import find_close_pairs
from bandfunnel.llm.simhash import find_hamming_edges
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import assert_same_rows, collect_rows


def _compute_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (np.uint64(hashes) >> bit & 1).sum() > len(hashes)
    )


def _find_near_duplicate_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )


def _find_connected_components(num_nodes, edges):
    labels = np.arange(num_nodes)
    for edge in edges:
        low, high = sorted(labels[list(edge)])
        labels[labels == high] = low
    return labels


def _make_clustered_fingerprints(seed, size):
    """Generate distinct fingerprints, most by flipping a few bits of an earlier one."""
    rng = np.random.default_rng(seed)
    fingerprints = [
        0,
        2**64 - 1,
        *rng.integers(2**64, size=5, dtype=np.uint64).tolist(),
    ]
    while len(fingerprints) < size:
        bits_to_flip = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.uint64(fingerprints))


def test_clusters_match_brute_force(result_of, corpus):
    documents = corpora.read_document_texts(corpus)
    fingerprints = np.uint64([_compute_simhash(text) for _, text in documents])
    labels = _find_connected_components(
        len(documents), _find_near_duplicate_pairs(fingerprints, 3)
    )
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, documents, strict=True)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    expected = [
        (row[0], f"{fingerprints[i]:016x}", min_id_by_label.get(labels[i]))
        for i, row in enumerate(documents)
    ]
    assert_same_rows(result_of(queries.near_duplicates, corpus), expected)


@pytest.mark.parametrize("budget", [0, 1, 3, 7])
def test_trie_join_finds_each_close_pair_once(budget):
    fingerprints = _make_clustered_fingerprints(budget, 3000)
    pairs = np.hstack(
        list(find_close_pairs(fingerprints, np.array([0, len(fingerprints)]), budget))
    ).T
    assert (
        sorted(pairs.tolist())
        == _find_near_duplicate_pairs(fingerprints, budget).tolist()
    )


def test_splitting_oversized_tries_preserves_connected_components(spark):
    fingerprints = _make_clustered_fingerprints(0, 1500)
    signed = fingerprints.view(np.int64).tolist()
    edges_df = find_hamming_edges(
        create_literal_df(spark, zip(signed), "fingerprint bigint"),
        max_distance=3,
        trie_size=40,
    )
    labels = _find_connected_components(
        len(fingerprints), [map(signed.index, edge) for edge in collect_rows(edges_df)]
    )
    assert (
        labels.tolist()
        == _find_connected_components(
            len(fingerprints), _find_near_duplicate_pairs(fingerprints, 3)
        ).tolist()
    )
