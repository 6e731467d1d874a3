"""Tests for sequence packing: minimum-cost splits and correct token positions."""

from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from bandfunnel.llm import queries
from bandfunnel.llm.corpus import read_table
from bandfunnel.llm.packing import (
    find_optimal_splits,
    renumber_sequences,
    pack_documents,
)
from bandfunnel.llm.tokens import get_tokenizer_path
from tests.llm import corpora

TOKENIZER_FILE = "word_bpe_49k.json"


def _encode_documents(corpus_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    return [
        (doc_id, (*tokenizer.encode(text).ids, 1))
        for doc_id, text in corpora.read_document_texts(corpus_dir)
    ]


def _unpack_sequences(sequences):
    """Reassemble documents from their pieces in sequence order, yielding ``(doc_id, token_ids)``."""
    token_ids = []
    for sequence in sorted(sequences):
        padded_ids = np.frombuffer(sequence.token_ids, "<u4")
        n_used = 0
        for piece in sequence.pieces:
            assert (piece.start, piece.offset) == (len(token_ids), n_used)
            n_used += piece.length
            token_ids += padded_ids[piece.offset : n_used].tolist()
            if len(token_ids) == piece.doc_tokens:
                yield piece.doc_id, tuple(token_ids)
                token_ids = []
        assert 0 < n_used <= len(padded_ids) and not padded_ids[n_used:].any()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_minimum(segments):
    sizes, penalties = zip((0, 0), *segments, strict=True)
    offsets = list(accumulate(sizes))

    def compute_cost(splits):
        windows = [
            (end - start, penalties[offsets.index(end)])
            for start, end in pairwise(splits)
        ]
        return sum(
            6 - size + penalty if size <= 6 else np.inf for size, penalty in windows
        )

    candidates = [
        (0, *inner, offsets[-1])
        for k in range(len(segments))
        for inner in combinations(offsets[1:-1], k)
    ]
    assert compute_cost(find_optimal_splits(offsets, penalties, 6)) == min(
        map(compute_cost, candidates)
    )


def test_sequences_contain_all_documents_in_id_order(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    unpacked = list(
        _unpack_sequences(
            pack_documents(
                docs_df, get_tokenizer_path(TOKENIZER_FILE), 1, block_bytes=300_000
            ).collect()
        )
    )
    assert Counter(unpacked) == Counter(_encode_documents(corpus))
    doc_ids = [-np.inf if doc_id is None else doc_id for doc_id, _ in unpacked]
    assert doc_ids == sorted(doc_ids)


def test_pieces_have_valid_checksums_and_low_padding(spark, sample_dir):
    tokens_by_doc = dict(_encode_documents(sample_dir))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, tokens_by_doc.values()))
        > 0.985 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_null_id_documents_span_blocks_and_sequences_are_renumbered_consecutively(
    spark,
):
    docs_df = corpora.create_documents_df(
        spark, list(map(corpora.prose, range(20)))
    ).withColumn("doc_id", lit(None))
    sequences_df = pack_documents(
        docs_df, get_tokenizer_path(TOKENIZER_FILE), 1, 256, block_bytes=7000
    )
    renumbered = sorted(
        renumber_sequences(
            sequences_df.selectExpr("sequence_id AS original", "sequence_id")
        ).collect()
    )
    assert [row.sequence_id for row in renumbered] == list(
        range(len(renumbered))
    ) and renumbered[-1].original >> 32 == 2


def test_splits_at_sentence_boundaries_regardless_of_partitioning(spark):
    texts = ["The cat sat down. It slept! " * (1 + i % 9) for i in range(60)]
    baseline, repartitioned = (
        sorted(
            pack_documents(
                docs_df, get_tokenizer_path(TOKENIZER_FILE), 1, 64, block_bytes=2000
            ).collect()
        )
        for docs_df in (
            corpora.create_documents_df(spark, texts, 1),
            corpora.create_documents_df(spark, texts, 5),
        )
    )
    assert (
        baseline == repartitioned
        and len(list(groupby(row.sequence_id >> 32 for row in baseline))) > 1
    )
    assert {piece.start % 8 for row in baseline for piece in row.pieces} <= {0, 5}
